"""Read incoming files as a stream, and replay stored tables through the same file source."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, when

from homeroom.sources.loads import (
    Load,
    compute_load_boundaries,
    pending_loads,
    get_remainder_at_watermark,
)
from homeroom.sources.schemas import (
    CANONICAL_COLUMN_NAMES,
    LOAD_TIMESTAMP,
    TABLE_SCHEMAS,
    conform_columns,
    to_ddl,
)
from homeroom.sources.storage import PARQUET_OPTIONS, Folder, write_partitions
from homeroom.sources.warehouse import Warehouse

# With the default maxFileAge, Spark skips files over a week older than the newest one it has seen.
FEED_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def read_feed(
    spark: SparkSession,
    inbox_path: str,
    table_name: str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream a source's Parquet files recursively from ``inbox_path``, with canonical column names.

    If ``batch_bytes`` is set, a backlog is processed in micro-batches of about that size, oldest
    files first.
    """
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name])).options(
        **FEED_OPTIONS
    )
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return conform_columns(reader.parquet(inbox_path))


def for_each_batch(
    stream: DataFrame, folder: str, process_batch: Callable[[str, DataFrame], None]
) -> None:
    """Process all data available since the checkpoint in ``folder``, then stop.

    ``process_batch`` receives a label and the new or updated rows of each micro-batch. An
    interrupted batch is retried on restart with the same label and rows.
    """
    (
        stream.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(f"batch-{batch_id}", batch_df)
        )
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def replay(
    warehouse: Warehouse,
    feeds: Mapping[str, Sequence[str]],
    update_fn: Callable[..., DataFrame],
    folder: str,
    loads: int,
) -> DataFrame:
    """Replay stored tables one load at a time, in arrival order, calling ``update_fn`` after each.

    This backfills a streaming job. ``feeds`` maps table names to the columns the job reads.
    ``update_fn`` receives one stream per table, then ``folder``, and returns the job's output table.
    A rerun after an interruption or new source data resumes from the last published load.
    """
    spark = warehouse.spark
    inboxes = {
        table_name: Folder(spark, f"{folder}/inbox/{table_name}")
        for table_name in feeds
    }
    publish_queues = [
        _stage_loads(
            warehouse.raw(table_name),
            columns,
            inboxes[table_name],
            f"{folder}/outbox",
            loads,
        )
        for table_name, columns in feeds.items()
    ]
    streams = [
        read_feed(spark, inbox.path, table_name)
        for table_name, inbox in inboxes.items()
    ]
    # Run one update even if no loads are pending, to complete any interrupted batch.
    for publish_fns in list(zip_longest(*publish_queues)) or [()]:
        for publish_fn in filter(None, publish_fns):
            publish_fn()
        result = update_fn(*streams, folder)
    return result


def _stage_loads(
    df: DataFrame, columns: Sequence[str], inbox: Folder, staging_root: str, loads: int
) -> list[Callable[[], None]]:
    """Stage the loads missing from ``inbox`` in one pass and return a callback to publish each."""
    inbox.create()
    required_columns = {*columns, LOAD_TIMESTAMP}
    df = df.select(
        *(
            name
            for name in df.columns
            if CANONICAL_COLUMN_NAMES.get(name, name) in required_columns
        )
    )
    completed_labels, staging_path, paths_by_label = (
        inbox.names(),
        f"{staging_root}/{uuid.uuid4().hex}",
        {},
    )

    reader = df.sparkSession.read.schema(df.schema).option("recursiveFileLookup", True)
    if remainder := get_remainder_at_watermark(
        df, reader.parquet(inbox.path), completed_labels
    ):
        label, remainder_df = remainder
        paths_by_label[label] = f"{staging_path}-rest"
        remainder_df.write.options(**PARQUET_OPTIONS).parquet(paths_by_label[label])
    if pending := pending_loads(compute_load_boundaries(df, loads), completed_labels):
        label_expr = coalesce(*(when(load.holds(), load.label) for load in pending))
        pending_df = df.filter(Load(pending[0].after, pending[-1].until).holds())
        write_partitions(
            pending_df.withColumn("load", label_expr), staging_path, "load"
        )
        paths_by_label |= {
            load.label: f"{staging_path}/load={load.label}" for load in pending
        }
    return [
        partial(inbox.move_in, source, label)
        for label, source in paths_by_label.items()
    ]

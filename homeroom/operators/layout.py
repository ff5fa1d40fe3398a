"""Partitioning helpers for iterative model training and full shuffles of the daily rows."""

from __future__ import annotations

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from homeroom.session import configured
from homeroom.sources.schemas import STUDENT_ID

# A daily row takes a few bytes in a file or a shuffle but about 200 in a sort or a hash table,
# so Spark's default partition sizes would cause spills.
ROWS_PER_TASK = 500_000
SCAN_BYTES, SHUFFLE_BYTES = 16 << 20, 8 << 20

# Each day's buckets (slices) are hash-partitioned, so a task needs several to balance the load.
ROWS_PER_SLICE = 125_000


def repartition_deterministically(
    rows: DataFrame, row_count: int, *keys: str
) -> DataFrame:
    """Repartition and sort ``rows`` by their unique ``keys`` so that training is reproducible.

    Iterative training incurs task overhead on every pass, so the number of partitions grows with
    the square root of ``row_count``: 2 for ten thousand rows, about 600 for a billion.
    """
    num_partitions = max(2, math.ceil(math.sqrt(row_count) / 50))
    return rows.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def repartition_by_day(daily: DataFrame) -> DataFrame:
    """Repartition daily rows by day and an added ``slice`` column, a hash bucket of the student id.

    An aggregation or window whose keys include both columns needs no further shuffle. Rows loaded
    together stay together and differ mainly in their id, so they compress far better than rows
    distributed individually. The rows are counted first, to choose bucket and partition counts
    that bound the partition size.
    """
    day_counts = daily.groupBy("date_key").count()
    total_rows, max_day_rows = (
        n or 1 for n in day_counts.agg(F.sum("count"), F.max("count")).first()
    )
    cores = daily.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(cores, math.ceil(total_rows / ROWS_PER_SLICE)),
        math.ceil(total_rows / ROWS_PER_TASK),
    )
    bucket = pmod(xxhash64(STUDENT_ID), lit(math.ceil(max_day_rows / ROWS_PER_SLICE)))
    return daily.withColumn("slice", bucket).repartition(
        num_partitions, "date_key", "slice"
    )


def limit_scan_partition_size(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that caps file scan partitions at ``SCAN_BYTES``."""
    return configured(
        spark, _cap_setting(spark, "spark.sql.files.maxPartitionBytes", SCAN_BYTES)
    )


def limit_shuffle_partition_size(rows: DataFrame) -> AbstractContextManager:
    """Return a context manager that sets enough shuffle partitions for the materialized ``rows``.

    Adaptive query execution still coalesces small partitions, but only up to ``SHUFFLE_BYTES``.
    """
    spark = rows.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    num_partitions = max(
        int(spark.conf.get(conf_key)), math.ceil(rows.count() / ROWS_PER_TASK)
    )
    aqe_conf = _cap_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", SHUFFLE_BYTES
    )
    return configured(spark, {conf_key: str(num_partitions), **aqe_conf})


def _cap_setting(spark: SparkSession, setting: str, limit: int) -> dict[str, str]:
    current_bytes = spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes(
        spark.conf.get(setting)
    )
    return {setting: str(limit)} if current_bytes > limit else {}

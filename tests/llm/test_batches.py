"""Tests for the size of the Arrow batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql.functions import lit, repeat

from homeroom.llm.batches import (
    BATCH_BYTES_CONFIG_KEY,
    CHUNK_BYTES,
    configure_arrow_batch_size,
)


def test_limits_arrow_batch_size_without_dropping_rows(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})

    session = spark.newSession()
    configure_arrow_batch_size(session)
    texts_df = session.range(2000, numPartitions=1).select(repeat(lit("word "), 2000))
    batch_stats = texts_df.mapInArrow(
        measure_batches, "rows bigint, size bigint"
    ).collect()
    assert sum(batch.rows for batch in batch_stats) == 2000
    assert max(batch.size for batch in batch_stats) < 3 * CHUNK_BYTES


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "1000")
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "1000"

"""Global running totals without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, spark_partition_id

from homeroom.sources.storage import materialize


def with_running_totals(
    df: DataFrame, order: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add a running total, including the current row, for each integer column in ``amounts``.

    ``order`` must be unique per row. The rows are range-partitioned into roughly equal partitions
    that are summed in parallel, and each partition is offset by the total of the preceding ones.
    Only the per-partition totals are collected to the driver.
    """
    partitioned = df.repartitionByRange(*order).withColumn(
        "range", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to keep them the same for both passes.
    partitioned = materialize(partitioned)
    sums = (F.sum(amount).alias(name) for name, amount in amounts.items())
    totals = {
        row["range"]: row for row in partitioned.groupBy("range").agg(*sums).collect()
    }
    window = (
        Window.partitionBy("range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {}
    for name, amount in amounts.items():
        offsets = [0]
        for index in range(max(totals, default=0)):
            offsets.append(
                offsets[-1] + (totals[index][name] if index in totals else 0)
            )
        running_totals[name] = get(lit(offsets), "range") + F.sum(amount).over(window)
    return partitioned.withColumns(running_totals).drop("range")

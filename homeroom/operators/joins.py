"""Joins from fact tables to student-level tables that avoid shuffling the facts where possible."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from homeroom.sources.schemas import STUDENT_ID
from homeroom.sources.storage import materialize

# Broadcast threshold for narrow rows (a few ids, dates and codes): about 100 MB as a hash table.
MAX_BROADCAST_ROWS = 1_000_000

# Salt buckets (slices) are hash-partitioned, so the load is balanced only if each task gets many.
SLICES_PER_TASK = 100


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to narrow, materialized ``rows`` if there are at most ``max_rows``.

    Larger inputs get a sort-merge join hint, regardless of their compressed size. That join can
    spill to disk, and adaptive query execution splits its skewed partitions.
    """
    return broadcast(rows) if rows.count() <= max_rows else rows.hint("merge")


def join_lookup(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join a narrow, materialized ``lookup``: broadcast if small, else salted."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return facts.join(broadcast(lookup), key, how)
    return salted_join(facts, lookup, key, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join that spreads each hot key, including null, over even salt buckets.

    A key is hot if its facts exceed one bucket, so the broadcast list of hot keys has fewer than
    ``SLICES_PER_TASK`` rows per task. Their ``lookup`` rows are replicated for each bucket.
    A fact's salt is a hash of its columns, so partitioning is deterministic across task retries.
    """
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_size = facts.count() // (SLICES_PER_TASK * num_partitions) + 1
    num_buckets = ceil(count("*") / bucket_size).alias("slices")
    hot_keys = materialize(
        facts.groupBy(col(key).alias("hot")).agg(num_buckets).filter("slices > 1")
    )
    salt_col = "salt_of_" + max(facts.columns + lookup.columns, key=len)

    def add_salt(rows: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        packed = rows.select(struct("*").alias("row"))
        joined = packed.join(
            broadcast(hot_keys), col("row")[key].eqNullSafe(col("hot")), "left"
        )
        return joined.select(
            "row.*", salt_fn(coalesce("slices", lit(1))).alias(salt_col)
        )

    salted_facts = add_salt(facts, lambda n: pmod(xxhash64("row"), n))
    salted_lookup = add_salt(lookup, lambda n: explode(sequence(lit(0), n - 1)))
    return salted_facts.join(salted_lookup.hint("merge"), [key, salt_col], how).drop(
        salt_col
    )


def prefilter_facts(
    facts: DataFrame, students: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Prefilter facts that will be aggregated and then joined to the materialized ``students``.

    If ``students`` is small enough to broadcast, a semi join drops all other facts at the scan.
    Otherwise the facts are returned unfiltered, since aggregating them is cheaper than shuffling
    them for the semi join.
    """
    if students.count() > max_rows:
        return facts
    return facts.join(broadcast(students.select(STUDENT_ID)), STUDENT_ID, "left_semi")

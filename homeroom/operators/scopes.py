"""Subtotals at several named levels in one aggregation, using grouping sets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when


def aggregate_by_scope(
    df: DataFrame, scopes: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate over named grouping sets, returning one row per non-empty group of each.

    ``scopes`` maps each name to its key columns. Keys that a scope does not group by are null.
    The ``scope`` column distinguishes these subtotals from groups whose key is actually null.
    """
    keys = list(dict.fromkeys(key for scope in scopes.values() for key in scope))
    scope_labels = []
    for name, scope_keys in scopes.items():
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in scope_keys
        )
        scope_labels.append(when(F.grouping_id() == grouping_id, name))
    grouped = df.groupingSets([list(scope) for scope in scopes.values()], *keys)
    return grouped.agg(coalesce(*scope_labels).alias("scope"), *aggregates)

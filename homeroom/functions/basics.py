"""General-purpose column expressions shared by business rules and jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, when


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return coalesce(condition, lit(False))


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise 0."""
    return when(denominator > 0, numerator / denominator).otherwise(0.0)


def name_at(names: Sequence[str], index: Column) -> Column:
    """Return the name at a zero-based index, or null if the index is null."""
    return get(lit(list(names)), index)

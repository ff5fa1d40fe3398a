"""Providers of the aggregated student lookup tables used to build features."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from homeroom.features import lookups
from homeroom.features.cohort import profile_summary
from homeroom.operators.joins import broadcast_if_small
from homeroom.periods import Period
from homeroom.session import map_concurrently
from homeroom.sources.schemas import STUDENT_ID
from homeroom.sources.storage import materialize
from homeroom.sources.warehouse import Warehouse

LOOKUP_SOURCES = (
    "scholar_profile",
    "withdrawals",
    "enrollment",
    "incidents",
    "commute",
)

# Maps a name in ``LOOKUP_SOURCES`` to its aggregated lookup table.
LookupProvider = Callable[[str], DataFrame]


def build_lazy_lookups(
    warehouse: Warehouse, periods: Sequence[Period]
) -> LookupProvider:
    """Return a provider whose lookup tables are computed lazily by each query that uses them."""
    builders = {
        "scholar_profile": profile_summary,
        "withdrawals": partial(lookups.last_days, periods=periods),
        "enrollment": partial(lookups.enrollment_kinds, periods=periods),
        "incidents": partial(lookups.conduct_to_date, periods=periods),
        "commute": lookups.commute_bands,
    }
    return lambda source: builders[source](warehouse[source])


def materialize_lookups(
    warehouse: Warehouse, periods: Sequence[Period]
) -> LookupProvider:
    """Eagerly materialize all lookup tables once, for jobs that read them repeatedly."""
    get_lookup = build_lazy_lookups(warehouse, periods)
    materialized = map_concurrently(
        warehouse.spark, lambda name: materialize(get_lookup(name)), LOOKUP_SOURCES
    )
    return dict(zip(LOOKUP_SOURCES, materialized)).get


def filter_lookups(sides: LookupProvider, students: DataFrame) -> LookupProvider:
    """Filter each lookup table with a semi-join on ``students``, which must be materialized."""
    student_ids = broadcast_if_small(students)
    return lambda source: sides(source).join(student_ids, STUDENT_ID, "left_semi")

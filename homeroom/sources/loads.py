"""Split a stored table into incremental loads by load timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from homeroom.functions.dates import local_timestamp_literal
from homeroom.sources.storage import materialize

DEFAULT_LOADS = 3

LABEL_FORMAT = "until-%Y%m%dT%H%M%S%f"
REMAINDER_MARKER = "-rest-of-"


@dataclass(frozen=True)
class Load:
    """A ``loaded_at`` range from ``after`` (exclusive, optional) to ``until`` (inclusive)."""

    after: datetime | None
    until: datetime

    @property
    def label(self) -> str:
        """A label that encodes the load's upper bound and sorts chronologically."""
        return self.until.strftime(LABEL_FORMAT)

    def holds(self) -> Column:
        """Return a predicate that matches the rows in this load."""
        loaded_at = col("loaded_at")
        within_upper_bound = loaded_at <= local_timestamp_literal(self.until)
        return (
            within_upper_bound
            if self.after is None
            else within_upper_bound & (loaded_at > local_timestamp_literal(self.after))
        )


def compute_load_boundaries(
    df: DataFrame, num_loads: int = DEFAULT_LOADS
) -> list[datetime]:
    """Return upper bounds that split the distinct timestamps evenly into up to ``num_loads`` loads."""
    quantiles = [i / num_loads for i in range(1, num_loads + 1)]
    timestamps = df.select("loaded_at").distinct()
    boundaries, max_timestamp = timestamps.agg(
        percentile_approx("loaded_at", quantiles), F.max("loaded_at")
    ).first()
    return sorted({*boundaries, max_timestamp}) if max_timestamp else []


def pending_loads(
    boundaries: Sequence[datetime], completed_labels: Sequence[str]
) -> list[Load]:
    """Return one load for each boundary past the watermark of ``completed_labels``.

    Loads start after the watermark, regardless of the boundaries an earlier run used. Rows that
    run may have missed at the watermark itself are handled by ``get_remainder_at_watermark``.
    """
    watermark = _get_watermark(completed_labels)
    upper_bounds = [
        boundary for boundary in boundaries if watermark is None or boundary > watermark
    ]
    return [
        Load(after, until)
        for after, until in zip([watermark, *upper_bounds], upper_bounds)
    ]


def get_remainder_at_watermark(
    source_df: DataFrame, ingested_df: DataFrame, completed_labels: Sequence[str]
) -> tuple[str, DataFrame] | None:
    """Return a label and the source rows at the watermark that are not yet ingested, or None.

    All rows of an upload share a timestamp, so a run may have ingested only part of an upload.
    Duplicate rows are compared by count. The label changes only if the upload has grown.
    """
    if not completed_labels:
        return None
    watermark = _get_watermark(completed_labels)
    at_watermark = col("loaded_at") == local_timestamp_literal(watermark)
    remainder_df = materialize(
        source_df.filter(at_watermark).exceptAll(
            ingested_df.filter(at_watermark).select(*source_df.columns)
        )
    )
    if remainder_df.isEmpty():
        return None
    return (
        f"{watermark:{LABEL_FORMAT}}{REMAINDER_MARKER}{source_df.filter(at_watermark).count()}",
        remainder_df,
    )


def _get_watermark(completed_labels: Sequence[str]) -> datetime | None:
    timestamps = (
        datetime.strptime(label.partition(REMAINDER_MARKER)[0], LABEL_FORMAT)
        for label in completed_labels
    )
    return max(timestamps, default=None)

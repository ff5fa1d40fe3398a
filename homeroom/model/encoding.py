"""Numeric encoding of the model's eleven features, and training set validation."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct

from homeroom.operators.joins import broadcast_if_small
from homeroom.operators.running import with_running_totals
from homeroom.session import map_concurrently
from homeroom.sources.storage import materialize

# The model's features, in order. Income status is reported but deliberately excluded here.
FEATURES = (
    "new_scholar",
    "scholar_grade",
    "gender_female",
    "ell_status",
    "sped_status",
    "tardy_percent",
    "absent_percent",
    "total_rep",
    "total_sus",
    "commute",
    "school_name",
)
FLAG_FEATURES = ("new_scholar", "gender_female", "ell_status", "sped_status")
RATE_FEATURES = ("tardy_percent", "absent_percent")
COUNT_FEATURES = ("total_rep", "total_sus")
CATEGORICAL_FEATURES = ("scholar_grade", "school_name")

UNKNOWN_FLAG = -1

# Category values are part of the model, so they are serialized with every task that applies it.
MAX_CATEGORY_VALUES = 50_000


class TrainingSetError(ValueError):
    """The training set is empty, or all of its students had the same outcome."""


def count_outcomes(training_df: DataFrame) -> tuple[int, int]:
    """Return the student and leaver counts; raise ``TrainingSetError`` if a class is missing."""
    num_students, num_leavers = training_df.agg(
        count("*"), count_if("attrited")
    ).first()
    if num_students == 0:
        raise TrainingSetError(
            "The training set is empty. Was there school 365 days before the run date? "
            "The job run_date_readiness lists the run dates that have a usable training cohort."
        )
    if num_leavers in (0, num_students):
        raise TrainingSetError(
            f"The training set has one class only: {num_leavers} of {num_students} students left."
        )
    return num_students, num_leavers


@dataclass(frozen=True)
class CategoryCodes:
    """Ordinal encoding of the ``CATEGORICAL_FEATURES`` values seen in training.

    A value's code is its index in code point order. Null and unseen values share the code after
    the last one.
    """

    values: dict[str, list[str]]

    @classmethod
    def learn(cls, training_df: DataFrame) -> CategoryCodes:
        """Fit the encoding on the distinct values in ``training_df``."""
        distinct_df = (
            training_df.unpivot([], list(CATEGORICAL_FEATURES), "feature", "value")
            .dropna()
            .distinct()
        )
        rows = distinct_df.orderBy("value").take(MAX_CATEGORY_VALUES + 1)
        if len(rows) > MAX_CATEGORY_VALUES:
            raise ValueError(
                f"More than {MAX_CATEGORY_VALUES} different grades and schools"
            )
        values = {
            name: [row.value for row in rows if row.feature == name]
            for name in CATEGORICAL_FEATURES
        }
        return cls(values)

    def other(self, feature: str) -> int:
        """Return the code for null and unseen values of ``feature``."""
        return len(self.values[feature])

    def matrix(self, rows: pa.StructArray) -> np.ndarray:
        """Encode a batch of ``inputs`` as a numeric matrix of shape (features, students)."""
        columns = dict(zip(FEATURES, rows.flatten()))
        for name, categories in self.values.items():
            codes = pc.index_in(columns[name], pa.array(categories, columns[name].type))
            columns[name] = codes.fill_null(self.other(name))
        return np.array(
            [column.to_numpy(zero_copy_only=False) for column in columns.values()],
            float,
        )


def inputs() -> Column:
    """Return a struct of the ``FEATURES``, with flags encoded and categories left as strings."""
    return struct(
        *(_encode_flag(name) if name in FLAG_FEATURES else name for name in FEATURES)
    )


def encode(rows: DataFrame, training_df: DataFrame) -> DataFrame:
    """Encode all ``FEATURES`` in ``rows`` as numbers, using category codes from ``training_df``.

    The codes are ranked and joined on the executors, so there is no limit on cardinality.
    """

    def build_lookup(name: str) -> tuple[DataFrame, int]:
        ranked_df = with_running_totals(
            training_df.select(name).dropna().distinct(), [name], place=lit(1)
        )
        lookup_df = materialize(
            ranked_df.select(name, (col("place") - 1).alias("code"))
        )
        return broadcast_if_small(lookup_df), lookup_df.count()

    lookups = map_concurrently(rows.sparkSession, build_lookup, CATEGORICAL_FEATURES)
    for name, (lookup_df, unknown_code) in zip(CATEGORICAL_FEATURES, lookups):
        code = coalesce("code", lit(unknown_code)).cast("int")
        rows = rows.join(lookup_df, name, "left").withColumn(name, code).drop("code")
    return rows.withColumns({name: _encode_flag(name) for name in FLAG_FEATURES})


def _encode_flag(name: str) -> Column:
    return coalesce(col(name).cast("int"), lit(UNKNOWN_FLAG)).alias(name)

"""Profiling of the current cohort: segments, percentiles and feature drift since last year."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    get,
    lit,
    log,
    percentile_approx,
    posexplode,
)

from homeroom.features.lookups import conduct_to_date, with_conduct
from homeroom.features.table import build_labelled_students, model_rows
from homeroom.model.clusters import with_cluster
from homeroom.model.encoding import COUNT_FEATURES, RATE_FEATURES
from homeroom.model.levels import unpivot_feature_levels
from homeroom.periods import (
    STANDARD_RUN_DATE,
    training_and_scoring_periods,
    scoring_period,
)
from homeroom.sources.schemas import STUDENT_ID
from homeroom.sources.storage import materialize
from homeroom.sources.warehouse import Warehouse

BEHAVIOUR_FEATURES = (*RATE_FEATURES, *COUNT_FEATURES)

PERCENTILES = (10, 25, 50, 75, 90, 99)

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

# Additive smoothing of the counts keeps the PSI finite when a level is missing from one cohort.
SMOOTHING = 0.5


def attendance_segments(
    spark: SparkSession,
    data_dir: str,
    run_date: date = STANDARD_RUN_DATE,
    segments: int = 5,
) -> DataFrame:
    """Cluster current students by attendance and conduct so that support can be targeted.

    Segment 1 is the largest. ``distance`` is measured to the centroid, in standard deviations.
    """
    students = _current_behaviour_features(Warehouse(spark, data_dir), run_date)
    clustered = with_cluster(
        materialize(students.select(STUDENT_ID, *BEHAVIOUR_FEATURES)),
        BEHAVIOUR_FEATURES,
        segments,
    )
    cluster_stats = (
        clustered.groupBy("cluster").agg(-F.count("*"), F.min(STUDENT_ID)).collect()
    )
    clusters_by_size = [
        row.cluster for row in sorted(cluster_stats, key=lambda row: row[1:])
    ]
    segment = array_position(lit(clusters_by_size).cast("array<int>"), col("cluster"))
    return clustered.select(
        STUDENT_ID,
        *BEHAVIOUR_FEATURES,
        segment.cast("int").alias("segment"),
        "distance",
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, run_date: date = STANDARD_RUN_DATE
) -> DataFrame:
    """Estimate each school's attendance and conduct percentiles for benchmarking students."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    percentile_exprs = (
        percentile_approx(
            col(name).cast("double"), probabilities, PERCENTILE_ACCURACY
        ).alias(name)
        for name in BEHAVIOUR_FEATURES
    )
    return (
        _current_behaviour_features(Warehouse(spark, data_dir), run_date)
        .groupBy("school_name")
        .agg(F.count("*").alias("students"), *percentile_exprs)
        .unpivot(
            ["school_name", "students"], list(BEHAVIOUR_FEATURES), "feature", "values"
        )
        .select("*", posexplode("values").alias("position", "approx_value"))
        .withColumn("percentile", get(lit(list(PERCENTILES)), "position"))
        .select("school_name", "feature", "percentile", "students", "approx_value")
    )


def feature_drift(
    spark: SparkSession, data_dir: str, run_date: date = STANDARD_RUN_DATE
) -> DataFrame:
    """Measure each feature's distribution drift between the training and scoring cohorts.

    ``feature_psi`` is the population stability index; ``psi_term`` is each level's contribution.
    """
    features_df = model_rows(
        Warehouse(spark, data_dir), training_and_scoring_periods(run_date)
    )
    is_current = col("run_date") == run_date
    feature_window = Window.partitionBy("feature")
    level_counts = (
        unpivot_feature_levels(features_df, "run_date")
        .groupBy("feature", "feature_value")
        .agg(
            count_if(~is_current).alias("training_students"),
            count_if(is_current).alias("scoring_students"),
        )
    )
    smoothed_counts = (
        col(name) + SMOOTHING for name in ("training_students", "scoring_students")
    )
    training_share, scoring_share = (
        count / F.sum(count).over(feature_window) for count in smoothed_counts
    )
    psi_terms = level_counts.withColumn(
        "psi_term",
        (scoring_share - training_share) * log(scoring_share / training_share),
    )
    return psi_terms.withColumn("feature_psi", F.sum("psi_term").over(feature_window))


def _current_behaviour_features(warehouse: Warehouse, run_date: date) -> DataFrame:
    periods = [scoring_period(run_date)]
    conduct = conduct_to_date(warehouse["incidents"], periods)
    return with_conduct(build_labelled_students(warehouse, periods), conduct)

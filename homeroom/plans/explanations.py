"""Model explainability reports at the student, school and network level."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    when,
)

from homeroom.functions.basics import name_at, share
from homeroom.functions.risk import DRIVER_COLUMNS, rank_attributions
from homeroom.model.encoding import FEATURES
from homeroom.model.ensemble import FEATURE_PAIRS
from homeroom.model.forecast import Forecast, forecast
from homeroom.periods import STANDARD_RUN_DATE
from homeroom.sources.schemas import STUDENT_ID
from homeroom.sources.warehouse import Warehouse

# Partial dependence grid: absence rates, in percentage points, at which every student is rescored.
ABSENCE_POINTS = tuple(range(0, 31, 2))


def tree_attributions(
    spark: SparkSession,
    data_dir: str,
    run_date: date = STANDARD_RUN_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Return the signed Shapley value of each feature for every student's score.

    ``base_value`` and a student's eleven attributions sum to their ``log_odds``.
    """
    run = forecast(Warehouse(spark, data_dir), run_date, model_path)
    base_value = lit(run.model.base_value).alias("base_value")
    return _ranked_attributions(run).select(
        STUDENT_ID, "feature", "attribution", "driver_rank", base_value, "log_odds"
    )


def school_driver_mix(
    spark: SparkSession,
    data_dir: str,
    run_date: date = STANDARD_RUN_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Summarize which features drive student scores at each school, and in which direction."""
    run = forecast(Warehouse(spark, data_dir), run_date, model_path)
    rank = col("driver_rank")
    attribution = col("attribution")
    is_top_driver = rank <= len(DRIVER_COLUMNS)
    return (
        _ranked_attributions(run)
        .groupBy("school_name", "feature")
        .agg(
            count("*").alias("students"),
            count_if(rank == 1).alias("as_first"),
            count_if(is_top_driver).alias("in_top_three"),
            count_if(is_top_driver & (attribution > 0)).alias("raising_risk"),
            avg(attribution).alias("mean_attribution"),
        )
    )


def global_feature_importance(
    spark: SparkSession,
    data_dir: str,
    run_date: date = STANDARD_RUN_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Rank features by mean absolute log-odds attribution across current students."""
    run = forecast(Warehouse(spark, data_dir), run_date, model_path)
    return _rank_means_by_position(
        run.students, run.model.attributions(), len(FEATURES)
    ).select(
        name_at(FEATURES, col("position")).alias("feature"),
        "students",
        col("mean").alias("mean_attribution"),
        col("mean_size").alias("mean_abs_attribution"),
        col("share").alias("importance_share"),
        col("rank").alias("importance_rank"),
    )


def attribution_interactions(
    spark: SparkSession,
    data_dir: str,
    run_date: date = STANDARD_RUN_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Rank feature pairs, such as new-student status and commute, by mean absolute interaction."""
    run = forecast(Warehouse(spark, data_dir), run_date, model_path)
    features_a, features_b = zip(*FEATURE_PAIRS)
    return _rank_means_by_position(
        run.students, run.model.interactions(), len(FEATURE_PAIRS)
    ).select(
        name_at(features_a, col("position")).alias("feature_a"),
        name_at(features_b, col("position")).alias("feature_b"),
        "students",
        col("mean_size").alias("mean_abs_interaction"),
        col("rank").alias("pair_rank"),
    )


def absence_partial_dependence(
    spark: SparkSession,
    data_dir: str,
    run_date: date = STANDARD_RUN_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Compute the partial dependence of risk on absence rate for new and returning students."""
    run = forecast(Warehouse(spark, data_dir), run_date, model_path)
    absent_points = col("absent_points")
    mean_probability = col("mean_probability")
    # The null scenario is the baseline: it keeps each student's actual absence rate.
    scenarios = run.students.withColumn(
        "absent_points", explode(lit([None, *ABSENCE_POINTS]))
    )
    scenario_features = scenarios.withColumn(
        "absent_percent", coalesce(absent_points / 100, "absent_percent")
    )
    baseline = F.max(when(absent_points.isNull(), mean_probability)).over(
        Window.partitionBy("new_scholar")
    )
    return (
        run.model.score(scenario_features)
        .groupBy("new_scholar", absent_points)
        .agg(
            count("*").alias("students"),
            avg("attrition_probability").alias("mean_probability"),
        )
        .withColumn("change_from_actual", mean_probability - baseline)
        .filter(absent_points.isNotNull())
    )


def _ranked_attributions(run: Forecast) -> DataFrame:
    """Return one row per student and ``feature``, with its ``attribution`` and ``driver_rank``."""
    ranked = posexplode(rank_attributions(run.model.attributions())).alias(
        "index", "entry"
    )
    exploded = run.scores().select("*", ranked)
    return exploded.withColumns(
        {
            "feature": name_at(FEATURES, col("entry.position")),
            "attribution": col("entry.attribution"),
            "driver_rank": col("index") + 1,
        }
    )


def _rank_means_by_position(
    students: DataFrame, values: Column, width: int
) -> DataFrame:
    """Rank the positions of an array column by mean absolute value.

    Each ``position`` gets its ``mean``, its mean absolute value (``mean_size``), and the latter's
    ``share`` of the total and ``rank``.
    """
    elements = [col("values")[position] for position in range(width)]
    means = students.select(values.alias("values")).agg(
        count("*").alias("students"),
        array(*map(avg, elements)).alias("means"),
        array(*(avg(F.abs(element)) for element in elements)).alias("sizes"),
    )
    mean_abs = col("entry.attribution")
    total = aggregate("sizes", lit(0.0), lambda acc, x: acc + x)
    return (
        means.filter(col("students") > 0)
        .select(
            "*", posexplode(rank_attributions(col("sizes"))).alias("index", "entry")
        )
        .select(
            "entry.position",
            "students",
            get("means", "entry.position").alias("mean"),
            mean_abs.alias("mean_size"),
            share(mean_abs, total).alias("share"),
            (col("index") + 1).alias("rank"),
        )
    )

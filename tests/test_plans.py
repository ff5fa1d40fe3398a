"""Test the physical plan properties that the jobs need to scale on a large cluster."""

import re

import pytest

from homeroom.cli import jobs
from homeroom.features.table import feature_table
from homeroom.periods import (
    STANDARD_RUN_DATE,
    training_and_scoring_periods,
    scoring_period,
)
from homeroom.plans.features import scoring_features
from homeroom.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows


@pytest.fixture
def plan_of(capsys, configured):
    """Disable automatic broadcast joins and return a function that captures a plan as text."""
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def steps_before_first_shuffle(plan, column_name):
    """Return the plan text between each scan that reads ``column_name`` and the next shuffle."""
    lines = plan.splitlines()
    scans = [
        n
        for n, line in enumerate(lines)
        if re.search(rf"FileScan.*{column_name}#", line)
    ]
    return ["\n".join(lines[:scan]).rpartition("Exchange")[2] for scan in scans]


def test_feature_plan_avoids_python_udfs_and_uses_only_equi_joins(
    spark, small_dir, plan_of
):
    plan = plan_of(
        feature_table(
            Warehouse(spark, small_dir), training_and_scoring_periods(STANDARD_RUN_DATE)
        )
    )
    assert not re.search("Python|Cartesian|NestedLoop|Broadcast|SinglePartition", plan)
    assert "loaded_at" not in plan


def test_assembled_feature_rows_are_not_shuffled_again(spark, small_dir, plan_of):
    features = feature_table(
        Warehouse(spark, small_dir), training_and_scoring_periods(STANDARD_RUN_DATE)
    )
    exchanges = re.findall(r"\) Exchange\nInput .*", plan_of(features, "formatted"))
    assert exchanges and not any(
        re.search("standing|tardy_percent", line) for line in exchanges
    )


def test_date_partitions_are_pruned_without_changing_features(
    spark, small_dir, tmp_path, plan_of
):
    warehouse = Warehouse(spark, small_dir)
    path = str(tmp_path / "daily_status.parquet")
    warehouse.raw("daily_status").write.partitionBy("date_key").parquet(path)
    partitioned = warehouse.replacing(
        daily_status=Warehouse(spark, str(tmp_path)).raw("daily_status")
    )
    features = feature_table(partitioned, [scoring_period(STANDARD_RUN_DATE)])
    partition_filters = re.findall(
        "PartitionFilters: .*", plan_of(features, "formatted")
    )
    assert len(partition_filters) == 2 and all(
        "2024-01-17" in line for line in partition_filters
    )
    assert_same_rows(features.toArrow(), scoring_features(spark, small_dir).toArrow())


@pytest.mark.parametrize(
    "name",
    [
        "attendance_rates",
        "point_in_time_features",
        "cohort_funnel",
        "chronic_absence_by_school",
        "absence_streaks",
        "rolling_attendance_rates",
        "school_transfer_flows",
        "incidents_by_school",
        "observed_term_dates",
        "exit_date_reconciliation",
        "status_history",
        "repeated_day_effects",
        "approx_students_served",
    ],
)
def test_fact_rows_are_reduced_before_shuffle(spark, small_dir, plan_of, name):
    plan = plan_of(jobs()[name](spark, small_dir))
    map_stages = steps_before_first_shuffle(plan, "date_key")
    assert map_stages and all(
        re.search("Aggregate|WindowGroupLimit", s) for s in map_stages
    )
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "name, evaluations",
    [
        ("attrition_report", 2),
        ("tree_attributions", 2),
        ("school_driver_mix", 1),
        ("attribution_interactions", 1),
        ("risk_rollup", 1),
    ],
)
def test_scores_and_attributions_are_computed_once(
    spark, small_dir, model_path, plan_of, name, evaluations
):
    plan = plan_of(jobs()[name](spark, small_dir, model_path=model_path))
    assert plan.count("apply_trees(") == evaluations

"""Tests for the shuffle, sort and storage costs of the most expensive jobs, on synthetic data."""

from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, date_add, lit, timestamp_seconds, when

from homeroom.features import attendance
from homeroom.features.table import model_rows
from homeroom.model.boosting import BoostingConfig
from homeroom.operators import layout
from homeroom.operators.student_days import build_school_candidates
from homeroom.periods import training_and_scoring_periods, scoring_period
from homeroom.plans import evaluation, intake, ledger, upkeep
from homeroom.sources.schemas import conform_columns
from homeroom.sources.warehouse import Warehouse
from homeroom.streaming import head_counts, scores
from homeroom.streaming.attendance import stream_latest_status
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.sample_tables import RUN_DAY
from tests.statements import STATEMENTS

STUDENTS, DAYS = 5000, 20


@pytest.fixture
def daily(spark):
    """Build one row per student and day, with one load timestamp per day and school."""
    row_id = col("id")
    day = (row_id / STUDENTS).cast("int")
    student = row_id % STUDENTS
    school = (student / 125).cast("int")
    loaded_at = timestamp_seconds(
        1_694_000_000 + day * 86_400 + F.hash(day, school) % 9000
    )
    flags = ("ell_status", "sped_status", "frpl_status")
    return spark.range(STUDENTS * DAYS, numPartitions=2).select(
        (student * 7919 % 100_003).alias("sa_scholar_id"),
        date_add(lit("2023-09-04").cast("date"), day).alias("date_key"),
        (student % 125 / 10).cast("int").cast("string").alias("scholar_grade"),
        concat(lit("School "), school).alias("school_cd"),
        *((F.hash(student, lit(flag)) % 8 == 0).alias(flag) for flag in flags),
        lit("2023-2024").alias("school_yr"),
        when(F.hash(row_id) % 10 == 0, "A").otherwise("P").alias("attendance_status"),
        lit("False").alias("excused"),
        loaded_at.cast("timestamp_ntz").alias("loaded_at"),
    )


@pytest.fixture
def shuffled_bytes(configured):
    """Return a function that executes a DataFrame and reports its total shuffle bytes written."""
    configured(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )

    def sum_shuffle_bytes(plan_node):
        metric = plan_node.metrics().get("shuffleBytesWritten")
        children = plan_node.children()
        node_bytes = metric.get().value() if metric.isDefined() else 0
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    def measure(df):
        df.toArrow()
        return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())

    return measure


@pytest.fixture
def settings_of_write(monkeypatch):
    """Return a function that gets the session config captured for the only write under a path."""
    writes = []

    def make_spy(write):
        def spy_write(writer, path, *args, **kwargs):
            writes.append((path, writer._spark.conf.getAll))
            write(writer, path, *args, **kwargs)

        return spy_write

    def get_write_conf(output_dir):
        (conf,) = (conf for path, conf in writes if path.startswith(str(output_dir)))
        return conf

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, make_spy(getattr(DataFrameWriter, name))
        )
    return get_write_conf


@pytest.fixture
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_SLICE", 5)
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 500)


def test_duplicate_check_shuffles_few_bytes_per_row(spark, daily, shuffled_bytes):
    orphans_df = spark.createDataFrame(
        [(0, True)], "sa_scholar_id bigint, orphan boolean"
    )
    failures_df = intake._find_rule_failures(
        "daily_status", conform_columns(daily), orphans_df
    )
    assert 0 < shuffled_bytes(failures_df) < 20 * STUDENTS * DAYS


def test_validation_failure_counts_match_sql_when_days_are_sliced(
    spark, messy_dir, tiny_tasks
):
    failures_df = intake.validate_sources(spark, messy_dir)
    assert_matches_sql(failures_df, STATEMENTS["validate_sources"], messy_dir)


def test_student_day_deduplication_shuffles_few_bytes_per_row(
    spark, daily, tmp_path, shuffled_bytes
):
    deduplicated_df = upkeep.student_days_table(spark, str(tmp_path))._settle(daily)
    assert 0 < shuffled_bytes(deduplicated_df) < 20 * STUDENTS * DAYS


def test_student_day_upsert_matches_sql_when_days_are_sliced(
    spark, messy_dir, tiny_tasks
):
    student_days_df = upkeep.upsert_student_days(spark, messy_dir)
    assert_matches_sql(student_days_df, STATEMENTS["upsert_student_days"], messy_dir)


def test_identical_weeks_are_aggregated_before_exploding_to_days(daily, monkeypatch):
    input_counts, each_day = [], head_counts.each_day

    def spy_each_day(weeks, *columns):
        input_counts.append(weeks.count())
        return each_day(weeks, *columns)

    monkeypatch.setattr(head_counts, "each_day", spy_each_day)
    candidates_df = build_school_candidates(conform_columns(daily))
    totals = (
        head_counts._compute_head_counts(candidates_df, -1)
        .agg(F.sum("listed"), F.sum("absent"))
        .first()
    )
    assert totals == (
        -STUDENTS * DAYS,
        -daily.filter("attendance_status = 'A'").count(),
    )
    assert input_counts[0] < candidates_df.count() / 3


def test_ledger_partition_count_scales_with_row_count(
    spark, configured, messy_dir, monkeypatch, tiny_tasks
):
    partition_counts = []
    materialize = ledger.materialize

    def spy_materialize(df):
        materialized_df = materialize(df)
        partition_counts.append(materialized_df.rdd.getNumPartitions())
        return materialized_df

    configured({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(layout, "SHUFFLE_BYTES", 1)
    monkeypatch.setattr(ledger, "materialize", spy_materialize)
    configured({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"})
    result_df = ledger.enrollment_ledger(spark, messy_dir)
    assert (
        partition_counts[0] > 1
        and spark.conf.get("spark.sql.shuffle.partitions") == "1"
    )
    assert_matches_sql(result_df, STATEMENTS["enrollment_ledger"], messy_dir)


def test_staging_allows_a_concurrent_file_writer_per_load(
    spark, messy_dir, tmp_path, settings_of_write
):
    latest_df = stream_latest_status(spark, messy_dir, loads=3, output=str(tmp_path))
    write_conf = settings_of_write(tmp_path / "outbox")
    assert int(write_conf.get("spark.sql.maxConcurrentOutputFileWriters", 0)) > 3
    assert_matches_sql(latest_df, STATEMENTS["stream_latest_status"], messy_dir)


def test_packed_and_unpacked_attendance_aggregates_match(spark, messy_dir):
    warehouse = Warehouse(spark, messy_dir)
    args = (
        warehouse["daily_status"],
        warehouse.terms,
        training_and_scoring_periods(RUN_DAY),
    )
    expected = attendance.stretches(*args).toArrow()
    assert expected.num_rows
    assert_same_rows(attendance.stretches(*args, packed=True).toArrow(), expected)


def test_streaming_scores_pack_daily_rows_for_training_and_every_batch(
    spark, messy_dir, monkeypatch
):
    aggregated_dfs = []
    packed_stretches = attendance._packed_stretches

    def spy_packed_stretches(*args):
        aggregated_dfs.append(packed_stretches(*args))
        return aggregated_dfs[-1]

    monkeypatch.setattr(attendance, "_packed_stretches", spy_packed_stretches)
    monkeypatch.setattr(
        scores,
        "fit_model",
        partial(scores.fit_model, settings=BoostingConfig(rounds=1)),
    )
    assert not scores.stream_risk_scores(spark, messy_dir, loads=2).isEmpty()
    assert len(aggregated_dfs) == 3


def test_packing_reduces_shuffle_with_one_row_per_student_per_task(
    daily, shuffled_bytes
):
    day = date(2023, 9, 4)
    terms = [Row(school_year="2023-2024", start_date=day, end_date=RUN_DAY)]
    args = conform_columns(daily), terms, [scoring_period(day)]
    packed_bytes = shuffled_bytes(attendance.stretches(*args, packed=True))
    assert 0 < packed_bytes < 0.9 * shuffled_bytes(attendance.stretches(*args))


def test_backfill_temporarily_overrides_copartition_and_writer_configs(
    spark, configured, messy_dir, tmp_path, settings_of_write
):
    copartition_conf = "spark.sql.requireAllClusterKeysForCoPartition"
    configured({copartition_conf: "true", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    history_df = upkeep.backfill_scoring_features(
        spark, messy_dir, RUN_DAY, RUN_DAY, output=str(tmp_path)
    )
    write_conf = settings_of_write(tmp_path / "history")
    assert (write_conf[copartition_conf], spark.conf.get(copartition_conf)) == (
        "false",
        "true",
    )
    assert int(write_conf["spark.sql.maxConcurrentOutputFileWriters"]) > 26
    assert_matches_sql(history_df, STATEMENTS["scoring_features"], messy_dir)


def test_pre_withdrawal_features_are_built_only_for_withdrawn_students(
    spark, messy_dir, monkeypatch
):
    feature_dfs = []
    warehouse = Warehouse(spark, messy_dir)

    def spy_model_rows(*args, **kwargs):
        feature_dfs.append(model_rows(*args, **kwargs))
        return feature_dfs[-1]

    monkeypatch.setattr(evaluation, "model_rows", spy_model_rows)
    periods = [scoring_period(RUN_DAY - timedelta(days)) for days in (365, 7, 0)]
    expected = (
        model_rows(warehouse, periods)
        .filter("attrited AND run_date < last_sa_day")
        .toArrow()
    )
    assert_same_rows(
        evaluation._model_rows_before_withdrawal(warehouse, periods).toArrow(), expected
    )
    withdrawals = warehouse["withdrawals"].filter("last_sa_day IS NOT NULL").collect()
    student_ids = {row.sa_scholar_id for row in feature_dfs[0].collect()}
    assert expected.num_rows and student_ids <= {
        row.sa_scholar_id for row in withdrawals
    }

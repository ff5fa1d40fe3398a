"""Test that stateful jobs restarted after an interruption match an uninterrupted run."""

import os
import shutil
import time
from datetime import date
from functools import partial
from statistics import mode

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from homeroom.cli import jobs
from homeroom.model.boosting import BoostingConfig
from homeroom.plans import report, upkeep, upkeep_sql
from homeroom.plans.features_sql import SCORING_FEATURES, scoring_features_sql
from homeroom.sources.loads import compute_load_boundaries, pending_loads
from homeroom.sources.schemas import TABLE_SCHEMAS, to_ddl
from homeroom.sources.storage import Folder, materialize
from homeroom.sources.versioned import VersionedTable
from homeroom.sources.warehouse import Warehouse
from homeroom.streaming.attendance import update_attendance_rates
from homeroom.streaming.feeds import read_feed
from homeroom.streaming.scores import stream_risk_scores
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.sample_tables import RUN_DAY, day_row, messy_tables
from tests.statements import STATEMENTS

STREAMING_JOBS = [name for name in STATEMENTS if name.startswith("stream_")]
MAINTENANCE_JOBS = [
    "backfill_scoring_features",
    "merge_current_features",
    "upsert_student_days",
]


@pytest.mark.parametrize("name", MAINTENANCE_JOBS + STREAMING_JOBS)
def test_recovers_from_failure_before_each_commit(
    spark, messy_dir, tmp_path, run_with_stops, name
):
    job = partial(jobs()[name], spark, messy_dir, output=str(tmp_path))
    assert_matches_sql(run_with_stops(job), STATEMENTS[name], messy_dir)
    assert_matches_sql(job(), STATEMENTS[name], messy_dir)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_batch_replay_after_missing_commit_is_idempotent(
    spark, messy_dir, tmp_path, name
):
    job = partial(jobs()[name], spark, messy_dir, loads=5, output=str(tmp_path))
    job()
    for commit_file in ("4", ".4.crc"):
        (tmp_path / "progress" / "commits" / commit_file).unlink()
    assert_matches_sql(job(), STATEMENTS[name], messy_dir)
    assert (tmp_path / "progress" / "commits" / "4").exists()


def test_streaming_scores_survive_restarts(
    spark, messy_dir, model_path, tmp_path, run_with_stops
):
    job = partial(
        stream_risk_scores,
        spark,
        messy_dir,
        model_path=model_path,
        output=str(tmp_path),
    )
    assert_matches_uninterrupted_run(
        "stream_risk_scores", run_with_stops(job), messy_dir
    )


def test_backfill_skips_completed_dates(spark, small_dir, tmp_path, monkeypatch):
    built_days = []
    feature_table = upkeep.feature_table

    def spy_feature_table(warehouse, periods):
        built_days.append([period.as_of.day for period in periods])
        return feature_table(warehouse, periods)

    monkeypatch.setattr(upkeep, "feature_table", spy_feature_table)
    backfill = partial(
        upkeep.backfill_scoring_features, spark, small_dir, output=str(tmp_path)
    )
    assert backfill(date(2024, 1, 13), date(2024, 1, 14), step_days=1).isEmpty()
    history = backfill(
        date(2024, 1, 12), date(2024, 1, 17), step_days=1, dates_per_pass=3
    )
    assert built_days == [[13, 14], [12, 15, 16], [17]]
    assert_matches_sql(
        history.filter("run_date = '2024-01-17'"), SCORING_FEATURES, small_dir
    )


def test_runs_can_be_merged_in_any_order(spark, small_dir, tmp_path):
    merge = partial(
        upkeep.merge_current_features, spark, small_dir, output=str(tmp_path)
    )
    current = merge(
        (date(2024, 2, 14), date(2023, 12, 13), date(2024, 1, 17), date(2023, 12, 13))
    )
    assert_matches_sql(current, upkeep_sql.CURRENT_FEATURES, small_dir)
    sunday_result = merge((date(2024, 2, 18),))
    assert_same_rows(
        sunday_result.toArrow(), current.withColumn("active", lit(False)).toArrow()
    )


def test_load_merges_are_order_independent_and_idempotent(
    spark, messy_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("homeroom.sources.layered.MAX_LAYERS", 3)
    daily_status = Warehouse(spark, messy_dir).raw("daily_status")
    table = upkeep.student_days_table(spark, str(tmp_path / "days"))
    loads = pending_loads(compute_load_boundaries(daily_status, 8), [])
    for load in reversed(loads):
        table.add(load.label, daily_status.filter(load.holds()))
    table.add("resent", daily_status.filter(loads[1].holds()))
    assert table.superseded()
    assert_matches_sql(table.read(), upkeep_sql.STUDENT_DAYS, messy_dir)


def tables_with_partial_upload(fraction):
    """Return the messy tables with each feed cut off at ``fraction`` of its largest 2024 upload."""
    rows = messy_tables(seed=1)
    for feed in ("daily_status", "incidents"):
        loaded_at = mode(row[-1] for row in rows[feed] if row[-1].year == 2024)
        upload_rows = [row for row in rows[feed] if row[-1] == loaded_at]
        earlier_rows = [row for row in rows[feed] if row[-1] < loaded_at]
        rows[feed] = earlier_rows + upload_rows[: int(fraction * len(upload_rows))]
    return rows


def assert_matches_uninterrupted_run(name, result, data_dir):
    if name != "stream_risk_scores":
        return assert_matches_sql(result, STATEMENTS[name], data_dir)
    features = result.drop("attrition_probability", "attrition_risk")
    sql = f"SELECT {', '.join(features.columns)} FROM ({SCORING_FEATURES})"
    return assert_matches_sql(features, sql, data_dir)


def assert_quarantined_once(spark, output, data_dir):
    quarantine = VersionedTable(
        spark, str(output / "quarantine"), to_ddl(TABLE_SCHEMAS["daily_status"])
    )
    null_keys_sql = "FROM daily_status WHERE sa_scholar_id IS NULL OR date_key IS NULL"
    assert_matches_sql(quarantine.read(), null_keys_sql, data_dir)


@pytest.fixture
def job(spark, request, tmp_path, name):
    """Return the job selected by the ``name`` parameter, configured to write to ``tmp_path``."""
    options = {"output": str(tmp_path), "loads": 2}
    if name == "stream_risk_scores":
        options["model_path"] = request.getfixturevalue("model_path")
    return partial(jobs()[name], spark, **options)


@pytest.mark.parametrize(
    "name", ["upsert_student_days", "stream_risk_scores", *STREAMING_JOBS]
)
def test_rerun_ingests_remainder_of_partial_upload(
    spark, job, messy_dir, tables, tmp_path, name
):
    for fraction in (0.3, 0.6):
        job(tables(**tables_with_partial_upload(fraction)), loads=1)
    assert_matches_uninterrupted_run(name, job(messy_dir), messy_dir)
    if name == "upsert_student_days":
        assert_quarantined_once(spark, tmp_path, messy_dir)


@pytest.mark.parametrize(
    "name",
    [
        "upsert_student_days",
        "stream_risk_scores",
        "stream_attendance_rates",
        "stream_latest_status",
        "stream_school_daily_attendance",
    ],
)
def test_late_arriving_rows_are_written_incrementally(job, tables, tmp_path, name):
    def count_rows_written():
        files = tmp_path.glob("*/data/**/*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    rows = messy_tables(seed=1)
    job(tables(**rows), loads=1)
    initial_count = count_rows_written()
    rows["daily_status"] += [
        day_row(7, day, late=900) for day in (date(2023, 8, 22), RUN_DAY)
    ]
    updated_dir = tables(**rows)
    assert_matches_uninterrupted_run(name, job(updated_dir), updated_dir)
    assert initial_count > 100 and 0 < count_rows_written() - initial_count < 30


def test_stream_ingests_file_with_old_modification_time(spark, tables, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for status, mtime in (("P", time.time()), ("T", 1)):
        source = tables(daily_status=[day_row(1, RUN_DAY, status)])
        input_file = shutil.copy(
            f"{source}/daily_status.parquet", input_dir / f"{status}.parquet"
        )
        os.utime(input_file, (mtime, mtime))
        feed = read_feed(spark, str(input_dir), "daily_status")
        rates = update_attendance_rates(feed, str(tmp_path / "job"))
    assert rates.select("total_days", "tardy_percent").collect() == [(2, 0.5)]


def test_backlog_is_split_into_micro_batches_by_byte_limit(spark, tables, tmp_path):
    source = f"{tables(daily_status=[day_row(1, RUN_DAY)])}/daily_status.parquet"
    (tmp_path / "inbox").mkdir()
    for i in range(4):
        shutil.copy(source, tmp_path / "inbox" / f"{i}.parquet")
    feed = read_feed(
        spark, str(tmp_path / "inbox"), "daily_status", 2 * os.path.getsize(source)
    )
    assert update_attendance_rates(feed, str(tmp_path)).first().total_days == 4
    assert Folder(spark, str(tmp_path / "progress" / "commits")).names() == ["0", "1"]


def test_rows_with_null_keys_are_quarantined_once(
    spark, messy_dir, tmp_path, run_with_stops
):
    run_with_stops(
        partial(upkeep.upsert_student_days, spark, messy_dir, output=str(tmp_path))
    )
    assert_quarantined_once(spark, tmp_path, messy_dir)


def test_republishing_overwrites_only_target_partition(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        report,
        "forecasts",
        partial(report.forecasts, settings=BoostingConfig(rounds=3)),
    )
    table_path = str(tmp_path)
    target_date = date(2024, 1, 17)
    other_date = date(2024, 1, 18)
    snapshots = report.publish_report_snapshots(spark, small_dir, output=table_path)
    features_sql = scoring_features_sql("['2024-01-17', '2024-01-18']")
    sql = f"SELECT run_date::VARCHAR AS ds, sa_scholar_id, absent_percent FROM ({features_sql})"
    assert snapshots.dtypes == list(report.REPORT_SCHEMA.items())
    assert_matches_sql(
        snapshots.select("ds", "sa_scholar_id", "absent_percent"), sql, small_dir
    )

    baseline = snapshots.toArrow()
    other_files = set((tmp_path / f"ds={other_date}").iterdir())
    target_df = spark.createDataFrame(baseline).filter(col("ds") == str(target_date))
    is_last_student = col("sa_scholar_id") == target_df.tail(1)[0].sa_scholar_id
    address = when(is_last_student, raise_error("lost")).otherwise("")
    failing_df = materialize(target_df.repartition(3)).withColumn("address", address)
    with pytest.raises(Exception, match="lost"):
        report.write_snapshot(failing_df, table_path, target_date)
    assert_same_rows(report.read_snapshots(spark, table_path).toArrow(), baseline)

    assert (
        report.daily_report(spark, small_dir, table_path, target_date).count()
        == target_df.count()
    )
    assert_same_rows(report.read_snapshots(spark, table_path).toArrow(), baseline)

    report.write_snapshot(target_df.limit(0), table_path, target_date)
    assert {row.ds for row in report.read_snapshots(spark, table_path).collect()} == {
        str(other_date)
    }
    assert set((tmp_path / f"ds={other_date}").iterdir()) == other_files

"""Compare each SQL-expressible job with its reference query on typical, messy and empty data."""

from datetime import date, datetime

import pytest

from homeroom.cli import jobs
from homeroom.operators import joins
from tests.comparing import assert_matches_sql
from tests.sample_tables import day_row, profile_row
from tests.statements import STATEMENTS

# Differs from the recommended session config: every join without an explicit size check shuffles.
OTHER_SETTINGS = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_typical_tables(spark, network_dir, name):
    assert_matches_sql(jobs()[name](spark, network_dir), STATEMENTS[name], network_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_messy_tables_with_alternate_config(
    spark, configured, messy_dir, name
):
    configured(OTHER_SETTINGS)
    assert_matches_sql(jobs()[name](spark, messy_dir), STATEMENTS[name], messy_dir)


@pytest.mark.parametrize(
    "name",
    [
        "absence_streaks",
        "rolling_attendance_rates",
        "chronic_absence_by_school",
        "absence_around_suspensions",
        "stream_school_daily_attendance",
    ],
)
def test_keeps_latest_record_across_dst_gap(spark, configured, tables, name):
    configured({"spark.sql.session.timeZone": "America/New_York"})
    daily = [day_row(1, date(2023, 2, day)) for day in range(1, 29)]
    daily += [day_row(1, date(2023, 3, day), "A", "False") for day in (8, 10)]
    for status, hour, minute in (("A", 2, 30), ("P", 3, 10)):
        row = day_row(1, date(2023, 3, 9), status, "False")
        daily.append((*row[:-1], datetime(2023, 3, 12, hour, minute)))
    suspension = (1, "SUSPENSION", date(2023, 3, 1), datetime(2023, 3, 1))
    data_dir = tables(
        daily_status=daily, scholar_profile=[profile_row(1)], incidents=[suspension]
    )
    assert_matches_sql(jobs()[name](spark, data_dir), STATEMENTS[name], data_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(jobs()[name](spark, empty_dir), STATEMENTS[name], empty_dir)


@pytest.mark.parametrize("name", ["cohort_history", "validate_sources"])
def test_matches_sql_above_broadcast_limit(spark, monkeypatch, messy_dir, name):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_matches_sql(jobs()[name](spark, messy_dir), STATEMENTS[name], messy_dir)

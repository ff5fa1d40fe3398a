"""Tests for the feature table on a handwritten dataset with manually computed expected values."""

import random
from datetime import date, datetime, timedelta

import pytest

from homeroom.plans.audits import cohort_funnel
from homeroom.plans.features import commute_buckets, scoring_features, training_features
from tests.comparing import assert_same_rows
from tests.sample_tables import (
    RUN_DAY,
    day_row,
    messy_tables,
    profile_row,
    write_tables,
)

(
    REGULAR,
    NO_PROFILE,
    PREREGISTERED,
    LEAVES_TODAY,
    LEAVES_TOMORROW,
    UNGRADED,
    NEVER_MARKED,
    ALWAYS_OFF_SITE,
    FIRST_WEEK_EXIT,
    TWO_GRADES,
    MOVER,
) = range(11)


def days_ago(days):
    return RUN_DAY - timedelta(days)


@pytest.fixture(scope="module")
def school_dir(tmp_path_factory):
    statuses = [("P", None)] * 4 + [("T", None)] * 2
    statuses += [("A", "False"), ("A", "True"), ("A", None), ("X", None)]
    default_attendance_ids = [
        NO_PROFILE,
        PREREGISTERED,
        LEAVES_TODAY,
        LEAVES_TOMORROW,
        FIRST_WEEK_EXIT,
    ]
    default_profile_ids = [
        UNGRADED,
        NEVER_MARKED,
        ALWAYS_OFF_SITE,
        FIRST_WEEK_EXIT,
        TWO_GRADES,
        MOVER,
    ]
    loaded_at = datetime(2024, 6, 1)
    return write_tables(
        tmp_path_factory.mktemp("school"),
        daily_status=[
            *(
                day_row(REGULAR, days_ago(offset), *status)
                for offset, status in enumerate(statuses)
            ),
            day_row(REGULAR, days_ago(-1), "A", "False"),
            day_row(REGULAR, date(2023, 8, 14), "A", "False"),
            *(day_row(student_id, RUN_DAY) for student_id in default_attendance_ids),
            day_row(UNGRADED, RUN_DAY, grade="PK"),
            day_row(NEVER_MARKED, RUN_DAY, "N/A"),
            day_row(NEVER_MARKED, days_ago(1), None),
            day_row(ALWAYS_OFF_SITE, RUN_DAY, "X", grade="K"),
            day_row(TWO_GRADES, RUN_DAY, grade="8"),
            day_row(TWO_GRADES, RUN_DAY, grade="9"),
            day_row(TWO_GRADES, date(2023, 8, 8), grade="8"),
            day_row(MOVER, RUN_DAY, "N/A", school="South"),
            day_row(MOVER, days_ago(1), school="North", ell=None),
            day_row(MOVER, days_ago(1), school=None, ell=True),
            day_row(MOVER, days_ago(2), school="East", ell=True),
        ],
        scholar_profile=[
            profile_row(REGULAR, "Female"),
            profile_row(REGULAR, "Female"),
            profile_row(MOVER, "Female"),
            profile_row(PREREGISTERED, preregistered="Yes"),
            profile_row(LEAVES_TODAY, last_day=RUN_DAY),
            profile_row(LEAVES_TODAY, preregistered="Yes"),
            profile_row(LEAVES_TOMORROW, last_day=days_ago(-1)),
            *map(profile_row, default_profile_ids),
        ],
        withdrawals=[
            (REGULAR, date(2024, 3, 1), "2023-2024"),
            (REGULAR, None, "2023-2024"),
            (LEAVES_TOMORROW, days_ago(-1), "2023-2024"),
            (FIRST_WEEK_EXIT, date(2023, 8, 21), "2023-2024"),
        ],
        enrollment=[
            (REGULAR, "2023-2024", "Returning", date(2023, 9, 1)),
            (REGULAR, "2023-2024", "New", date(2024, 5, 1)),
        ],
        contacts=[(REGULAR, "9 Elm St"), (REGULAR, "10 Elm St"), (REGULAR, None)],
        commute=[
            (REGULAR, "900", "300"),
            (MOVER, "", "300"),
            (TWO_GRADES, "no route", "300"),
        ],
        incidents=[
            (REGULAR, "REPRIMAND", date(2023, 8, 7), loaded_at),
            (REGULAR, "REPRIMAND", date(2023, 8, 7), loaded_at),
            (REGULAR, "SUSPENSION", date(2023, 8, 7), loaded_at),
            (REGULAR, "SUSPENSION - OUT", RUN_DAY, loaded_at),
            (REGULAR, "SUSPENSION - OUT", days_ago(-1), loaded_at),
            (REGULAR, "IN-SCHOOL SUSPENSION", RUN_DAY, loaded_at),
        ],
    )


@pytest.fixture(scope="module")
def features(spark, school_dir):
    return {
        row.sa_scholar_id: row for row in scoring_features(spark, school_dir).collect()
    }


def test_all_feature_columns_match_expected_values(features):
    assert features[REGULAR].asDict() == {
        "sa_scholar_id": REGULAR,
        "last_sa_day": None,
        "new_scholar": True,
        "start_date": date(2023, 8, 15),
        "end_date": date(2024, 6, 16),
        "run_date": RUN_DAY,
        "attrited": False,
        "gender_female": True,
        "ell_status": False,
        "sped_status": False,
        "frpl_status": False,
        "tardy_percent": 0.3333,
        "absent_percent": 0.125,
        "total_days": 8,
        "total_rep": 2,
        "total_sus": 1,
        "scholar_grade": "5",
        "school_name": "North",
        "address": "10 Elm St",
        "commute": 2,
    }


def test_cohort_funnel_reports_a_reason_for_every_exclusion(
    spark, school_dir, features
):
    outcomes = dict(
        cohort_funnel(spark, school_dir).select("sa_scholar_id", "outcome").collect()
    )
    assert set(features) == {
        REGULAR,
        LEAVES_TOMORROW,
        ALWAYS_OFF_SITE,
        TWO_GRADES,
        MOVER,
    }
    assert outcomes == dict.fromkeys(features, "included") | {
        NO_PROFILE: "no_profile",
        PREREGISTERED: "preregistered",
        LEAVES_TODAY: "already_left",
        UNGRADED: "unknown_grade",
        NEVER_MARKED: "no_valid_attendance",
        FIRST_WEEK_EXIT: "early_leaver",
    }


def test_withdrawal_after_run_date_sets_attrition_label(features):
    assert features[LEAVES_TOMORROW].attrited


def test_attendance_features_are_zero_without_countable_days(features):
    row = features[ALWAYS_OFF_SITE]
    assert (row.total_days, row.tardy_percent, row.absent_percent) == (0, 0, 0)
    assert (row.scholar_grade, row.new_scholar, row.commute, row.address) == (
        "0",
        True,
        7,
        None,
    )


def test_earliest_term_start_determines_grade_and_days_counted(features):
    assert (features[TWO_GRADES].scholar_grade, features[TWO_GRADES].total_days) == (
        "9",
        3,
    )


def test_status_fields_come_from_one_row_on_latest_attendance_day(features):
    assert (features[MOVER].school_name, features[MOVER].ell_status) == ("North", None)


def test_gender_female_is_false_when_profiles_conflict(features):
    assert features[MOVER].gender_female is False


def test_commute_falls_back_to_walking_time_only_when_transit_time_is_empty(
    spark, school_dir, tmp_path
):
    buckets = commute_buckets(spark, school_dir, quarantine=str(tmp_path)).collect()
    by_student = {row.sa_scholar_id: row.commute for row in buckets}
    assert by_student == {REGULAR: 2, MOVER: 1, TWO_GRADES: 7}
    assert spark.read.parquet(str(tmp_path)).collect() == [
        (TWO_GRADES, "no route", "300")
    ]


def test_each_run_overwrites_output_table(spark, school_dir, tmp_path):
    output = str(tmp_path / "features")
    assert scoring_features(spark, school_dir, output=output).count() == 5
    assert scoring_features(spark, school_dir, days_ago(2), output=output).count() == 2


def test_run_date_and_school_year_are_configurable(spark, school_dir, features):
    next_year = RUN_DAY + timedelta(365)
    assert set(training_features(spark, school_dir, next_year).collect()) == set(
        features.values()
    )
    assert scoring_features(spark, school_dir, school_year="2022-2023").isEmpty()


def test_features_are_independent_of_row_order_and_future_rows(
    spark, messy_dir, tables
):
    rows = messy_tables(seed=1)
    for name, date_index in (("daily_status", 1), ("incidents", 2)):
        rows[name] = [
            row for row in rows[name] if row[date_index] and row[date_index] <= RUN_DAY
        ]
    for table in rows.values():
        random.Random(0).shuffle(table)
    altered_df, original_df = (
        scoring_features(spark, path) for path in (tables(**rows), messy_dir)
    )
    assert original_df.count() > 50
    assert_same_rows(altered_df.toArrow(), original_df.toArrow())

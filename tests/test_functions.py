"""Boundary-value tests for the business rules."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, concat, explode, expr, lit, sequence

from homeroom.functions import commute, dates, day_sets, risk, students
from homeroom.functions.attendance import DAY_COUNT_COLUMNS, totals_and_rates
from homeroom.periods import (
    Period,
    training_and_scoring_periods,
    dates_between,
    training_period,
)


@pytest.fixture
def check(spark):
    """Check a column function against test cases of the form (*args, expected)."""

    def assert_cases(column_fn, arg_types, cases):
        schema = ", ".join(f"c{index} {dtype}" for index, dtype in enumerate(arg_types))
        df = spark.createDataFrame([case[:-1] for case in cases], schema)
        actual = df.select("*", column_fn(*map(col, df.columns))).collect()
        assert [tuple(row) for row in actual] == cases

    return assert_cases


def test_kindergarten_mapping_is_case_sensitive(check):
    check(
        students.normalize_grade,
        ["string"],
        [("K", "0"), ("k", "k"), ("7", "7"), (None, None)],
    )
    check(students.display_grade, ["string"], [("0", "K"), ("10", "10"), (None, None)])


def test_is_new_student(check):
    cases = [
        ("New", "9", True),
        ("new", "9", False),
        ("Returning", "0", True),
        ("Returning", "2", False),
        (None, "4", True),
        (None, "5", False),
        ("", "2", False),
        (None, None, False),
    ]
    check(students.is_new_student, ["string", "string"], cases)


def test_is_female_is_case_sensitive_and_never_null(check):
    check(
        students.is_female,
        ["string"],
        [("Female", True), ("female", False), (None, False)],
    )


def test_has_attrited_allows_seniors_to_leave_one_day_early(check):
    end = date(2023, 6, 7)
    cases = [
        ("12", date(2023, 6, 5), end, True),
        ("12", date(2023, 6, 6), end, False),
        ("11", date(2023, 6, 6), end, True),
        ("11", end, end, False),
        ("11", None, end, False),
        (None, date(2023, 1, 1), end, False),
    ]
    check(students.has_attrited, ["string", "date", "date"], cases)


def test_is_early_leaver_covers_first_week_grace_period(check):
    start = date(2022, 8, 15)
    cases = [
        (date(2022, 8, 21), start, True),
        (date(2022, 8, 22), start, False),
        (None, start, False),
    ]
    check(students.is_early_leaver, ["date", "date"], cases)


def test_commute_band_preserves_boundary_gaps(check):
    seconds = [
        -math.inf,
        -1,
        0,
        599,
        599.5,
        600,
        600.001,
        1199,
        1200,
        3000,
        3599,
        3600,
        1e300,
    ]
    bands = [1, 1, 1, 1, 7, 7, 2, 2, 7, 7, 6, 7, 7]
    above_boundary = [
        (math.nextafter(600.0 * band, math.inf), band + 1) for band in range(1, 7)
    ]
    cases = [
        *zip(map(float, seconds), bands),
        *above_boundary,
        (math.inf, 7),
        (None, 7),
    ]
    check(commute.commute_band, ["double"], cases)


def test_parse_number_accepts_only_decimal_strings(check):
    valid = [
        ("1260", 1260.0),
        ("\t.5\r\n", 0.5),
        ("5.", 5.0),
        ("-1E2", -100.0),
        ("+7", 7.0),
    ]
    invalid = [
        "",
        " ",
        ".",
        "1e",
        "1,260",
        "NaN",
        "Infinity",
        "0x10",
        "12f",
        " 5",
        "５",
        None,
    ]
    check(commute.parse_number, ["string"], valid + [(text, None) for text in invalid])


def test_commute_labels(check):
    cases = [
        (1, "0-10 min"),
        (6, "50-60 min"),
        (7, ">60 min"),
        (0, "0-10 min"),
        (None, "0-10 min"),
    ]
    check(commute.commute_label, ["int"], cases)


def test_risk_band_upper_bounds_are_inclusive(check):
    probs = [0.0, 0.2, 0.2001, 0.4, 0.6, 0.8, 0.8001, 1.0, None]
    bands = [
        "0-20%",
        "0-20%",
        "20-40%",
        "20-40%",
        "40-60%",
        "60-80%",
        ">80%",
        ">80%",
        None,
    ]
    check(risk.risk_band, ["double"], list(zip(probs, bands)))
    check(risk.predicts_leaving, ["double"], [(0.5, False), (0.5001, True)])


def test_drivers_are_ranked_by_magnitude_then_position(check):
    def concat_drivers(values):
        return concat(
            *risk.top_drivers(risk.rank_attributions(values), "abcd").values()
        )

    cases = [([0.5, -0.9, -0.5, 0.1], "bac"), ([-0.0, 0.0, -0.0, 0.0], "abc")]
    check(concat_drivers, ["array<double>"], cases)


@pytest.mark.parametrize("policy", ["CORRECTED", "EXCEPTION", "LEGACY"])
def test_parse_us_date_is_strict_under_every_parser_policy(check, configured, policy):
    configured({"spark.sql.legacy.timeParserPolicy": policy})
    valid = [("8-7-2023", date(2023, 8, 7)), ("02-29-2024", date(2024, 2, 29))]
    invalid = ["15-8-2022", "2-29-2023", "0-1-2023", "8-7-23", "8-7-2023 x", "", None]
    check(dates.parse_us_date, ["string"], valid + [(text, None) for text in invalid])


def test_school_year_starts_on_august_first(check):
    check(
        dates.year_start,
        ["date"],
        [(date(2023, 7, 31), 2022), (date(2023, 8, 1), 2023)],
    )


def test_day_set_bitmasks_support_31_day_months(check):
    july = date(2023, 7, 1)
    range_cases = [
        (july, date(2023, 7, 2), date(2023, 7, 3), 0b110),
        (july, date(2020, 1, 1), date(2030, 1, 1), 2**31 - 1),
        (july, date(2023, 8, 1), date(2023, 8, 9), 0),
    ]
    check(day_sets.days_between, ["date"] * 3, range_cases)
    mask = 2**30 + 4
    check(
        day_sets.first_day,
        ["date", "bigint"],
        [(july, mask, date(2023, 7, 3)), (july, 0, None)],
    )
    check(
        day_sets.last_day,
        ["date", "bigint"],
        [(july, mask, date(2023, 7, 31)), (july, 0, None)],
    )


def test_rates_round_half_up_for_counts_up_to_1000(spark):
    total, tardy = col("id"), col("tardy_days")
    counts = spark.range(1, 1001).withColumn(
        "tardy_days", explode(sequence(lit(0), total))
    )
    other_counts = {"present_days": total - tardy} | dict.fromkeys(
        DAY_COUNT_COLUMNS[2:], lit(0)
    )
    rates = counts.withColumns(other_counts).withColumns(totals_and_rates())
    expected = expr("((20000 * tardy_days + id) div (2 * id)) / 10000")
    assert rates.filter(col("tardy_percent") != expected).isEmpty()


def test_training_period_looks_back_365_days_across_leap_day():
    assert training_period(date(2024, 4, 17)).as_of == date(2023, 4, 18)
    assert [
        period.school_year for period in training_and_scoring_periods(date(2024, 7, 31))
    ] == [
        "2022-2023",
        "2023-2024",
    ]


def test_suspensions_from_defaults_to_august_first_for_unlisted_year():
    assert Period.on(date(2031, 2, 3)).suspensions_from == date(2030, 8, 1)


def test_dates_between_with_weekly_step():
    assert len(dates_between(date(2023, 8, 9), date(2024, 6, 19), 7)) == 46

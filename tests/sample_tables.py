"""Small source tables for tests. All students, schools and addresses are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from homeroom.periods import dates_between, school_year_of
from homeroom.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

TRAINING_DAY = date(2023, 1, 17)
RUN_DAY = date(2024, 1, 17)

# Grades 9 to 12 start a week before the others and end nine days before them.
CALENDAR = [
    (
        f"{year}-{year + 1}",
        str(grade),
        date(year, 8, 8 if grade >= 9 else 15),
        date(year + 1, 6, 7 if grade >= 9 else 16),
    )
    for year in (2022, 2023)
    for grade in range(13)
]


def write_tables(data_dir: Path, **rows: list[tuple]) -> str:
    """Write all source tables as Parquet. Omitted tables are empty, except for the calendar."""
    rows.setdefault("term_calendar", CALENDAR)
    for name, columns in TABLE_SCHEMAS.items():
        schema = pa.schema(
            (column, ARROW_TYPES[dtype]) for column, dtype in columns.items()
        )
        records = [dict(zip(columns, row, strict=True)) for row in rows.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def day_row(
    student, day, status="P", excused=None, grade="5", school="North", late=0, ell=False
):
    """Build a daily status row with a load time of 18:00, ``late`` days after ``day``."""
    loaded_at = datetime.combine(day + timedelta(late), time(18))
    year = school_year_of(day)
    return (
        student,
        day,
        grade,
        school,
        ell,
        False,
        False,
        year,
        status,
        excused,
        loaded_at,
    )


def profile_row(student, gender="Male", preregistered="No", last_day=None):
    """Build a profile row. By default, the student is still enrolled."""
    return (student, gender, preregistered, last_day)


def messy_tables(seed: int, num_students: int = 120) -> dict[str, list[tuple]]:
    """Generate random tables with many ties, duplicates, nulls, dirty strings and boundary dates.

    The data is skewed: one student accounts for about a third of every table's rows.
    Some IDs use all 64 bits.
    """
    rng = random.Random(seed)
    ids = [-(2**63), 2**63 - 1, 2**53 + 1, *range(-5, num_students - 8)]
    days = [
        day + timedelta(365 * year)
        for year in (0, 1)
        for day in (
            *dates_between(date(2022, 7, 27), date(2022, 8, 24)),
            *dates_between(date(2022, 12, 27), date(2023, 1, 20)),
            *dates_between(date(2023, 6, 4), date(2023, 6, 18)),
        )
    ]
    run_days = [
        TRAINING_DAY,
        RUN_DAY,
        date(2022, 9, 14),
        date(2023, 12, 13),
        date(2024, 2, 14),
    ]
    years = ["2022-2023", "2023-2024"]
    malformed_years = ["2022-23", "2023-2024 ", ""]
    grades = ["K", *map(str, range(13))]
    schools = ["North", "South", "north", "North ", "", "Ａ", "\U0001f3eb"]
    seconds = [
        "",
        " ",
        "599",
        "599.5",
        "600",
        " 601\t",
        "1.2e3",
        "+1799.",
        ".5",
        "-3",
        "3599",
    ]
    seconds += [
        "2400.01",
        "1e999",
        "-1e999",
        "NaN",
        "Infinity",
        "12d",
        "1,260",
        "٣",
        "700\n",
    ]
    addresses = [
        "",
        " ",
        "UNKNOWN",
        "Shelter",
        "Shelter",
        "É St",
        "é St",
        'a,"b"\\\r\nc ',
    ]

    def sample(common_values, edge_cases=()):
        draw = rng.random()
        return (
            None
            if draw < 0.03
            else rng.choice(edge_cases if edge_cases and draw < 0.15 else common_values)
        )

    def sample_student_id():
        return 7 if rng.random() < 1 / 3 else sample(ids)

    def sample_loaded_at(day):
        delay_days = rng.choice([0, 0, 0, 1, 1, 40, 150])
        time_of_day = rng.choice([time.min, time.max])
        return datetime.combine((day or RUN_DAY) + timedelta(delay_days), time_of_day)

    def make_daily_status():
        student_id = sample_student_id()
        day = sample(days, run_days)
        id_hash = (student_id or 0) % 997
        flags = (
            sample([id_hash % modulus == 0], [True, False]) for modulus in (2, 3, 5)
        )
        return (
            student_id,
            day,
            sample(
                [grades[(id_hash + (day or RUN_DAY).year) % 14]],
                [*grades, "PK", "k", "05", " 7"],
            ),
            sample([schools[id_hash % 3]], schools),
            *flags,
            sample([school_year_of(day or RUN_DAY)], [*years, *malformed_years]),
            sample(
                "PPPTAAA", ["N/A", "N/A", "S", "X", "", "p", " A", "A ", "PX", "T "]
            ),
            sample(["False", "False", "True"], ["false", ""]),
            sample_loaded_at(day),
        )

    def make_profile():
        gender = sample(["Female", "Female", "Male"], ["female", ""])
        exit_dates = [*days, *run_days * 9]
        return (
            sample_student_id(),
            gender,
            sample(["No"], ["Yes", "no"]),
            sample([None], exit_dates),
        )

    def make_contact():
        address = rng.choice(["{} Elm St", " {}  ELM\tst\n"]).format(
            rng.randrange(3 * num_students)
        )
        return (sample_student_id(), sample([address], addresses))

    def make_incident():
        incident_type = sample(
            ["REPRIMAND", "SUSPENSION - OUT"], ["reprimand", " SUSPENSION", "WARNING"]
        )
        day = sample(days, [date(1969, 12, 28), date(2023, 3, 12), date(2099, 12, 31)])
        return (sample_student_id(), incident_type, day, sample_loaded_at(day))

    def make_withdrawal():
        sentinel_dates = [date(1900, 1, 1), date(9999, 12, 31)]
        return (
            sample_student_id(),
            sample(days, sentinel_dates),
            sample(years, malformed_years),
        )

    def make_enrollment():
        return (
            sample_student_id(),
            sample(years, malformed_years),
            sample(["New", "Returning"], [""]),
            sample(days),
        )

    row_factories = {
        "daily_status": (make_daily_status, 200),
        "scholar_profile": (make_profile, 3),
        "withdrawals": (make_withdrawal, 2),
        "enrollment": (make_enrollment, 6),
        "contacts": (make_contact, 3),
        "commute": (lambda: (sample_student_id(), sample(seconds), sample(seconds)), 2),
        "incidents": (make_incident, 12),
    }
    tables = {}
    for name, (make_row, rows_per_student) in row_factories.items():
        rows = [make_row() for _ in range(rows_per_student * num_students)]
        tables[name] = rows + rng.choices(rows, k=len(rows) // 10)
    return tables

"""School years, run dates and the periods that feature tables are built for."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

# The default mid-year run date for analyses, and the corresponding training and scoring
# school years.
STANDARD_RUN_DATE = date(2024, 1, 17)
STANDARD_YEARS = ("2022-2023", "2023-2024")

# The model trains on students enrolled this long before the run date, even in leap years.
TRAINING_LAG = timedelta(days=365)

# School years begin on the first of this month.
SCHOOL_YEAR_START_MONTH = 8

# Start dates for counting reprimands and suspensions. Other years default to August 1.
INCIDENT_START_DATES = {
    "2022-2023": (date(2022, 8, 8), date(2022, 8, 8)),
    "2023-2024": (date(2023, 8, 7), date(2023, 8, 8)),
}


@dataclass(frozen=True, order=True)
class Period:
    """A school year as of a given date."""

    as_of: date
    school_year: str
    reprimands_from: date
    suspensions_from: date

    @classmethod
    def on(cls, as_of: date, school_year: str | None = None) -> Period:
        """Create the period ending on ``as_of``, by default in that date's school year."""
        school_year = school_year or school_year_of(as_of)
        first_day = date(int(school_year[:4]), SCHOOL_YEAR_START_MONTH, 1)
        incident_start_dates = INCIDENT_START_DATES.get(
            school_year, (first_day, first_day)
        )
        return cls(as_of, school_year, *incident_start_dates)


def school_year_of(day: date, years_back: int = 0) -> str:
    """Return the school year containing ``day``, e.g. ``2023-2024``, minus ``years_back`` years."""
    start_year = day.year - (day.month < SCHOOL_YEAR_START_MONTH) - years_back
    return f"{start_year}-{start_year + 1}"


def scoring_period(run_date: date, school_year: str | None = None) -> Period:
    """Return the scoring period for a run date."""
    return Period.on(run_date, school_year)


def training_period(run_date: date, school_year: str | None = None) -> Period:
    """Return the training period for a run date: the same point in the previous school year."""
    return Period.on(
        run_date - TRAINING_LAG, school_year or school_year_of(run_date, years_back=1)
    )


def training_and_scoring_periods(run_date: date) -> list[Period]:
    """Return the training and scoring periods for a run date, in that order."""
    return [training_period(run_date), scoring_period(run_date)]


def dates_between(start: date, end: date, step_days: int = 1) -> list[date]:
    """Return the dates from ``start`` to ``end`` inclusive, in steps of ``step_days``."""
    return [
        start + timedelta(offset)
        for offset in range(0, (end - start).days + 1, step_days)
    ]

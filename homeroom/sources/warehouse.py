"""Schema-validated access to the source tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from homeroom.session import map_concurrently
from homeroom.sources.schemas import (
    LOAD_TIMESTAMP,
    TABLE_SCHEMAS,
    check_schema,
    conform_columns,
    to_ddl,
)

# The calendar is maintained manually, with one row per school year and grade. Exceeding this
# limit indicates the wrong table.
MAX_CALENDAR_ROWS = 10_000


class Warehouse:
    """The source tables of one school network, each loaded and validated on first use.

    A table is read from ``<data_dir>/<name>.parquet`` (a file or a folder) unless it is passed by
    name as a DataFrame, for example from ``spark.table`` or a database query. Such a DataFrame
    may omit the load timestamp, which the features and the report do not use.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None = None, **tables: DataFrame
    ):
        self.spark = spark
        self._data_dir = data_dir
        self._tables = {}
        for name, df in tables.items():
            check_schema(name, df, stamped=LOAD_TIMESTAMP in df.columns)
            self._tables[name] = df.select(
                *(column for column in TABLE_SCHEMAS[name] if column in df.columns)
            )

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table with the canonical column names that all downstream steps expect."""
        return conform_columns(self.raw(name))

    def raw(self, name: str) -> DataFrame:
        """Return a table with its source system's column names."""
        if name not in self._tables:
            if self._data_dir is None:
                raise KeyError(
                    f"Table {name} was not given, and there is no folder to read from"
                )
            path = f"{self._data_dir}/{name}.parquet"
            check_schema(name, self.spark.read.parquet(path))
            self._tables[name] = self.spark.read.schema(
                to_ddl(TABLE_SCHEMAS[name])
            ).parquet(path)
        return self._tables[name]

    def open(self, *names: str) -> None:
        """Load and validate several tables concurrently, which is faster than doing so serially."""
        map_concurrently(
            self.spark, self.raw, [name for name in names if name not in self._tables]
        )

    def replacing(self, **tables: DataFrame) -> Warehouse:
        """Return a copy of this warehouse with the given raw tables replaced."""
        return Warehouse(self.spark, self._data_dir, **{**self._tables, **tables})

    @cached_property
    def terms(self) -> list[Row]:
        """The collected calendar rows. Using their dates as filter literals enables file skipping."""
        terms = self.raw("term_calendar").take(MAX_CALENDAR_ROWS + 1)
        if len(terms) > MAX_CALENDAR_ROWS:
            raise ValueError(
                f"Table term_calendar has more than {MAX_CALENDAR_ROWS} rows"
            )
        return terms

"""Load the warehouse source tables from a Spark catalog or a database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from homeroom.session import map_concurrently
from homeroom.sources.database import (
    DEFAULT_READERS,
    Connection,
    QueryError,
    describe_query,
    read_query,
)
from homeroom.sources.schemas import (
    LOAD_TIMESTAMP,
    SOURCES,
    TABLE_SCHEMAS,
    SchemaError,
    check_schema,
)
from homeroom.sources.storage import materialize
from homeroom.sources.warehouse import Warehouse


def open_warehouse(
    spark: SparkSession,
    calendar_dir: str,
    schema: str,
    tables: Mapping[str, str] | None = None,
    connection: Connection | None = None,
    readers: int = DEFAULT_READERS,
) -> Warehouse:
    """Load the seven sources from ``<schema>.<source>``, or from qualified names in ``tables``.

    Tables are read from the database if ``connection`` is set, and from the session catalog
    otherwise. Load timestamps are not required. The manually maintained calendar is read from
    ``calendar_dir``.
    """
    if unknown_sources := set(tables or ()) - set(SOURCES):
        raise SchemaError(
            f"There is no source named {', '.join(sorted(unknown_sources))}"
        )
    table_names = {source: f"{schema}.{source}" for source in SOURCES} | dict(
        tables or {}
    )

    def read_source(source: str) -> DataFrame:
        try:
            if connection is None:
                return _lowercase_column_names(spark.table(table_names[source]))
            return _snapshot_source_table(
                spark, source, table_names[source], connection, readers
            )
        except (AnalysisException, QueryError) as error:
            message = f"Table {table_names[source]}, for {source}, is missing or unreadable: {error}"
            raise SchemaError(message) from None

    return Warehouse(
        spark,
        calendar_dir,
        **dict(zip(SOURCES, map_concurrently(spark, read_source, SOURCES))),
    )


def _snapshot_source_table(
    spark: SparkSession, source: str, table: str, connection: Connection, readers: int
) -> DataFrame:
    """Materialize a table's declared columns so that all downstream steps see the same rows."""
    query = f"SELECT * FROM {table}"
    schema_df = describe_query(spark, query, connection)
    check_schema(source, _lowercase_column_names(schema_df), stamped=False)
    expected_schema = {
        name: dtype
        for name, dtype in TABLE_SCHEMAS[source].items()
        if name != LOAD_TIMESTAMP
    }
    partition_columns = [
        name
        for name in schema_df.columns
        if expected_schema.get(name.lower()) in ("bigint", "date")
    ]
    df = read_query(spark, query, connection, partition_columns, readers)
    return materialize(_lowercase_column_names(df).select(*expected_schema))


def _lowercase_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(column.lower() for column in df.columns))

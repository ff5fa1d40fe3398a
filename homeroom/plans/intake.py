"""Source ingestion: staging, data quality validation and date string parsing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from homeroom.functions.attendance import (
    ABSENT,
    EXCUSED,
    NOT_TAKEN,
    PRESENT,
    TARDY,
    UNEXCUSED,
)
from homeroom.functions.basics import is_true
from homeroom.functions.commute import is_invalid_number
from homeroom.functions.dates import parse_us_date
from homeroom.functions.students import KNOWN_GRADES
from homeroom.operators.joins import join_lookup
from homeroom.operators.layout import repartition_by_day, limit_scan_partition_size
from homeroom.operators.picks import first_row
from homeroom.session import map_concurrently
from homeroom.sources.schemas import SOURCES, STUDENT_ID
from homeroom.sources.storage import materialize, new_folder, replace_table
from homeroom.sources.warehouse import Warehouse

# The date column that must be non-null in each table.
REQUIRED_DATES = {
    "daily_status": "date_key",
    "enrollment": "date_key",
    "withdrawals": "last_sa_day",
    "incidents": "incident_dt",
}
UNIQUE_STUDENT_TABLES = ("scholar_profile", "commute")


def load_sources(
    spark: SparkSession, data_dir: str, staging: str | None = None
) -> DataFrame:
    """Stage the seven sources with canonical column names and return row, null and empty counts.

    Nothing is written unless all seven match their schemas. Returns one row per staged column.
    """
    warehouse, staging = Warehouse(spark, data_dir), staging or new_folder(
        spark, "staging"
    )
    tables = {name: warehouse[name] for name in SOURCES}

    def stage_table(table_name: str) -> DataFrame:
        return _column_counts(
            table_name, replace_table(tables[table_name], f"{staging}/{table_name}")
        )

    return reduce(DataFrame.union, map_concurrently(spark, stage_table, SOURCES))


def validate_sources(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Run data quality checks and quarantine source rows that would silently distort the features.

    The quarantine table has one row per table, rule and distinct failing ``record`` (as JSON), with
    its number of failing occurrences. Returns checked and failed row counts per table and rule.
    """
    warehouse = Warehouse(spark, data_dir)
    tables = {name: warehouse[name] for name in SOURCES}
    orphan_ids = materialize(_ids_without_profile(tables))
    failures = reduce(
        DataFrame.union,
        (_find_rule_failures(name, tables[name], orphan_ids) for name in SOURCES),
    )
    with limit_scan_partition_size(spark):
        quarantined = replace_table(
            failures, quarantine or new_folder(spark, "source-quarantine")
        )

    join_keys = ["table_name", "rule_name"]
    checked_counts = reduce(
        DataFrame.union, (_count_checked_rows(name, tables[name]) for name in SOURCES)
    )
    failed_counts = quarantined.groupBy(*join_keys).agg(
        F.sum("failed_rows").alias("failed_rows")
    )
    return checked_counts.join(failed_counts, join_keys, "left").fillna(
        0, ["failed_rows"]
    )


def parse_distinct_dates(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct month-day-year string in ``column`` with its parsed date and row count.

    Unparseable strings, such as a date mistakenly entered day-first, get a null ``parsed_date``.
    """
    value_counts = df.groupBy(col(column).alias("date_text")).agg(
        F.count("*").alias("text_count")
    )
    parsed_date = parse_us_date(col("date_text")).alias("parsed_date")
    return value_counts.select("date_text", parsed_date, "text_count")


def _column_counts(table_name: str, df: DataFrame) -> DataFrame:
    def build_counts(column: str, dtype: str) -> Column:
        is_empty = col(column) == "" if dtype == "string" else lit(False)
        return struct(
            lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            count_if(col(column).isNull()).alias("null_count"),
            count_if(is_empty).alias("empty_count"),
        )

    column_stats = df.agg(
        array(*(build_counts(*field) for field in df.dtypes)).alias("columns")
    )
    return column_stats.select(lit(table_name).alias("table_name"), inline("columns"))


def _ids_without_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Find orphan student ids. Unlike an anti join, grouping deduplicates before the shuffle."""
    ids_per_table = (
        df.select(STUDENT_ID, lit(name != "scholar_profile").alias("orphan"))
        for name, df in tables.items()
    )
    grouped_ids = reduce(DataFrame.union, ids_per_table).groupBy(STUDENT_ID)
    return grouped_ids.agg(bool_and("orphan").alias("orphan")).filter("orphan")


def _rule_failure_counts(table_name: str) -> dict[str, Column]:
    """Map each rule to an expression counting how many of a distinct row's ``copies`` fail it."""
    copies = col("copies")
    student_id = col(STUDENT_ID)
    violations = {"null_id": student_id.isNull()}
    if table_name != "scholar_profile":
        violations["no_profile"] = col("orphan")
    if table_name in REQUIRED_DATES:
        violations["null_date"] = col(REQUIRED_DATES[table_name]).isNull()
    if table_name == "daily_status":
        status = col("attendance_status")
        has_valid_excused_flag = is_true(col("excused").isin(EXCUSED, UNEXCUSED))
        violations["unknown_grade"] = ~is_true(col("scholar_grade").isin(*KNOWN_GRADES))
        violations["unknown_status"] = ~is_true(
            status.isin(PRESENT, TARDY, ABSENT, NOT_TAKEN)
        )
        violations["unclear_excuse"] = (status == ABSENT) & ~has_valid_excused_flag
    if table_name == "commute":
        transit_time = col("transit_time")
        walking_time = col("walking_time")
        violations["bad_number"] = is_invalid_number(transit_time) | is_invalid_number(
            walking_time
        )

    failure_counts = {
        rule: when(condition, copies).otherwise(0)
        for rule, condition in violations.items()
    }
    failure_counts["repeated_row"] = copies - 1
    if table_name in UNIQUE_STUDENT_TABLES:
        duplicate_count = copies - col("is_first").cast("int")
        failure_counts["repeated_id"] = when(
            student_id.isNotNull(), duplicate_count
        ).otherwise(0)
    return failure_counts


def _find_rule_failures(
    table_name: str, df: DataFrame, orphan_ids: DataFrame
) -> DataFrame:
    record = struct(*df.columns)
    failure_counts = _rule_failure_counts(table_name)
    if "no_profile" in failure_counts:
        df = join_lookup(df, orphan_ids, STUDENT_ID, "left")
    if table_name == "daily_status":
        df = repartition_by_day(df)
    rows = df.withColumn("is_first", lit(False))
    if "repeated_id" in failure_counts:
        # Union in each student's first row as a marker. A join would be skewed by hot student ids.
        first_rows = first_row(df, [STUDENT_ID], df.columns)
        rows = rows.union(first_rows.withColumn("is_first", lit(True)))
    rows = rows.groupBy(*df.columns).agg(
        count_if(~col("is_first")).alias("copies"),
        bool_or("is_first").alias("is_first"),
    )
    rule_results = (struct(lit(rule), count) for rule, count in failure_counts.items())
    return (
        rows.filter(greatest(*failure_counts.values()) > 0)
        .select(
            lit(table_name).alias("table_name"),
            inline(array(*rule_results)).alias("rule_name", "failed_rows"),
            to_json(record, {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}).alias(
                "record"
            ),
        )
        .filter(col("failed_rows") > 0)
    )


def _count_checked_rows(table_name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").alias("checked_rows")).select(
        lit(table_name).alias("table_name"),
        explode(lit(list(_rule_failure_counts(table_name)))).alias("rule_name"),
        "checked_rows",
    )

"""Jobs that build and publish the attrition report and its school-facing views."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, when

from homeroom.features.lookups import with_address
from homeroom.functions.commute import commute_label
from homeroom.functions.risk import (
    DRIVER_COLUMNS,
    predicts_leaving,
    risk_band,
    risk_band_index,
    rank_attributions,
    top_drivers,
)
from homeroom.functions.students import display_grade
from homeroom.model.encoding import FEATURES
from homeroom.model.ensemble import AttritionModel
from homeroom.model.forecast import Forecast, forecast, forecasts
from homeroom.operators.picks import top_n_per_group
from homeroom.operators.scopes import aggregate_by_scope
from homeroom.periods import STANDARD_RUN_DATE
from homeroom.sources.catalog import open_warehouse
from homeroom.sources.csv_files import read_csv, write_csv
from homeroom.sources.database import DEFAULT_READERS, Connection
from homeroom.sources.schemas import STUDENT_ID, to_ddl
from homeroom.sources.storage import (
    materialize,
    new_folder,
    replace_partitions,
    replace_table,
)
from homeroom.sources.warehouse import Warehouse

REPORT_SCHEMA = {
    "sa_scholar_id": "bigint",
    "scholar_grade": "string",
    "school_name": "string",
    "address": "string",
    "commute": "string",
    "new_scholar": "boolean",
    "gender_female": "boolean",
    "ell_status": "boolean",
    "sped_status": "boolean",
    "frpl_status": "boolean",
    "tardy_percent": "double",
    "absent_percent": "double",
    "total_sus": "bigint",
    "total_rep": "bigint",
    "attrition_probability": "double",
    "attrition_risk": "string",
    "first_driver": "string",
    "second_driver": "string",
    "third_driver": "string",
    "ds": "string",
}


def daily_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | None = None,
    return_df_no_writes: bool = False,
    schema: str | None = None,
    tables: tuple[str, ...] = (),
    from_database: bool = False,
    readers: int = DEFAULT_READERS,
) -> DataFrame:
    """Build the report for ``run_date`` (default: today) and publish it to the ``output`` table.

    This is the entry point for scheduled runs. Set ``return_df_no_writes`` to return the report
    without publishing it.

    If ``schema`` is set, only the calendar is read from ``data_dir``. Source tables are read from
    that schema in the session catalog or, with ``from_database``, in the database configured by the
    HOMEROOM_JDBC variables. ``tables`` overrides individual locations, as source=schema.table.
    """
    if schema is None and (tables or from_database):
        raise ValueError("Name the schema that holds the source tables")
    warehouse = Warehouse(spark, data_dir)
    if schema is not None:
        connection = Connection.from_environment() if from_database else None
        table_overrides = dict(entry.split("=", 1) for entry in tables)
        warehouse = open_warehouse(
            spark, data_dir, schema, table_overrides, connection, readers
        )
    return publish_report(warehouse, output, run_date, return_df_no_writes)


def publish_report(
    warehouse: Warehouse,
    output: str | None = None,
    run_date: date | None = None,
    return_df_no_writes: bool = False,
) -> DataFrame:
    """Run the equivalent of ``daily_report`` on a warehouse built from arbitrary DataFrames."""
    if output is None and not return_df_no_writes:
        raise ValueError("Name the report table in output, or set return_df_no_writes")
    run_date = run_date or date.today()
    reports = _publish_snapshots(warehouse, [run_date], output, return_df_no_writes)
    return reports.filter(col("ds") == run_date.isoformat())


def make_report(
    warehouse: Warehouse, run_date: date | None = None, model_path: str | None = None
) -> DataFrame:
    """Build the report for ``run_date`` (default: today): featurize, fit, score and explain."""
    contacts = warehouse["contacts"]
    return build_report_from_run(
        forecast(warehouse, run_date or date.today(), model_path), contacts
    )


def attrition_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = STANDARD_RUN_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Return each enrolled student's attrition probability, risk band and top three drivers.

    Unless ``model_path`` is set, the model is trained on the cohort from 365 days earlier.
    """
    return make_report(Warehouse(spark, data_dir), run_date, model_path)


def publish_report_snapshots(
    spark: SparkSession,
    data_dir: str,
    run_dates: tuple[date, ...] = (
        date(2024, 1, 17),
        date(2024, 1, 18),
        date(2024, 1, 17),
    ),
    output: str | None = None,
    return_df_no_writes: bool = False,
) -> DataFrame:
    """Publish a report snapshot for each of ``run_dates``, in order, and return the full table.

    Republishing a date, as the defaults do, overwrites only that date's partition. All reports
    share one scan of the sources, which keeps backfills cheap. Set ``return_df_no_writes`` for a
    dry run that returns the reports without modifying the table.
    """
    return _publish_snapshots(
        Warehouse(spark, data_dir), run_dates, output, return_df_no_writes
    )


def export_report_csv(
    spark: SparkSession,
    data_dir: str,
    run_date: date = STANDARD_RUN_DATE,
    model_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export the report as CSV files sorted by student ID, and return the data read back."""
    output = output or new_folder(spark, "report-csv")
    csv_schema = {name: dtype for name, dtype in REPORT_SCHEMA.items() if name != "ds"}
    report = attrition_report(spark, data_dir, run_date, model_path)
    write_csv(report.select(*csv_schema), output, order_by=STUDENT_ID)
    return read_csv(spark, output, to_ddl(csv_schema))


def school_watchlist(
    spark: SparkSession,
    data_dir: str,
    run_date: date = STANDARD_RUN_DATE,
    model_path: str | None = None,
    size: int = 25,
) -> DataFrame:
    """Return each school's highest-risk students and their risk drivers, for outreach.

    Feature attribution is far more expensive than scoring, so it runs only on the listed students.
    """
    run = forecast(Warehouse(spark, data_dir), run_date, model_path)
    risk_order = [desc("attrition_probability"), STUDENT_ID]
    watchlist_df = top_n_per_group(
        run.scores(), ["school_name"], risk_order, size, "risk_rank"
    )
    enrollment_df = (
        run.students.groupBy("school_name").count().toDF("school", "school_students")
    )
    return (
        _format_for_display(watchlist_df, run.model)
        .join(enrollment_df, col("school_name").eqNullSafe(col("school")))
        .select(
            "school_name",
            "risk_rank",
            "school_students",
            STUDENT_ID,
            "scholar_grade",
            "attrition_probability",
            "attrition_risk",
            *DRIVER_COLUMNS,
        )
    )


def risk_rollup(
    spark: SparkSession,
    data_dir: str,
    run_date: date = STANDARD_RUN_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Forecast attrition and year-end enrollment at the network, school and school-grade levels."""
    scores = forecast(Warehouse(spark, data_dir), run_date, model_path).scores()
    probability = col("attrition_probability")
    group_keys = ["school_name", "scholar_grade"]
    measures = {
        "students": count("*"),
        "expected_leavers": F.sum(probability),
        "expected_stayers": count("*") - F.sum(probability),
        "predicted_leavers": count_if(predicts_leaving(probability)),
    }
    return aggregate_by_scope(
        scores.withColumn("scholar_grade", display_grade(col("scholar_grade"))),
        {"network": [], "school": ["school_name"], "school_grade": group_keys},
        *(measure.alias(name) for name, measure in measures.items()),
    ).select("scope", *group_keys, *measures)


def risk_band_changes(
    spark: SparkSession,
    data_dir: str,
    earlier_run_date: date = date(2023, 12, 13),
    run_date: date = STANDARD_RUN_DATE,
) -> DataFrame:
    """Compare students' risk bands between two runs, flagging students who joined or left."""
    earlier_run, later_run = forecasts(
        Warehouse(spark, data_dir), [earlier_run_date, run_date]
    )
    return compare_risks(earlier_run.scores(), later_run.scores())


def compare_risks(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Compare two scored tables, such as published snapshots, with one row per student in either."""
    columns = [STUDENT_ID, "school_name", "attrition_probability"]
    earlier = earlier.select(*columns).toDF(
        STUDENT_ID, "earlier_school", "earlier_probability"
    )
    later = later.select(*columns).toDF(STUDENT_ID, "later_school", "later_probability")
    earlier_prob = col("earlier_probability")
    later_prob = col("later_probability")
    presence = (
        when(earlier_prob.isNull(), "joined")
        .when(later_prob.isNull(), "gone")
        .otherwise("both")
    )
    school = when(later_prob.isNull(), col("earlier_school")).otherwise(
        col("later_school")
    )
    return earlier.join(later, STUDENT_ID, "full").select(
        STUDENT_ID,
        presence.alias("presence"),
        school.alias("school_name"),
        earlier_prob,
        later_prob,
        risk_band(earlier_prob).alias("earlier_risk"),
        risk_band(later_prob).alias("later_risk"),
        (risk_band_index(later_prob) - risk_band_index(earlier_prob)).alias(
            "band_change"
        ),
    )


def build_report_from_run(run: Forecast, contacts: DataFrame) -> DataFrame:
    """Return one ``REPORT_SCHEMA`` row per current student, with the run date string in ``ds``."""
    return (
        _format_for_display(run.scores(), run.model)
        .transform(with_address, contacts)
        .withColumn("ds", lit(run.run_date.isoformat()))
        .select(*REPORT_SCHEMA)
    )


def write_snapshot(report: DataFrame, table_path: str, run_date: date) -> None:
    """Overwrite the run date's partition with ``report``, even if the report is empty."""
    if report.isEmpty():
        replace_table(report.drop("ds"), f"{table_path}/ds={run_date}")
    else:
        replace_partitions(report, table_path, "ds")


def read_snapshots(spark: SparkSession, table: str) -> DataFrame:
    """Read all published reports. The explicit schema stops Spark inferring ``ds`` as a date."""
    return spark.read.schema(to_ddl(REPORT_SCHEMA)).parquet(table)


def _publish_snapshots(
    warehouse: Warehouse, run_dates: Sequence[date], output: str | None, dry_run: bool
) -> DataFrame:
    contacts = warehouse["contacts"]
    reports = {
        run.run_date: build_report_from_run(run, contacts)
        for run in forecasts(warehouse, run_dates)
    }
    if dry_run:
        return reduce(DataFrame.union, reports.values())
    output = output or new_folder(warehouse.spark, "reports")
    for run_date in run_dates:
        write_snapshot(materialize(reports[run_date]), output, run_date)
    return read_snapshots(warehouse.spark, output)


def _format_for_display(scored_df: DataFrame, model: AttritionModel) -> DataFrame:
    """Add the risk band and top drivers, and format grade and commute as display strings."""
    return scored_df.withColumn(
        "ranked", rank_attributions(model.attributions())
    ).withColumns(
        {
            "attrition_risk": risk_band(col("attrition_probability")),
            "scholar_grade": display_grade(col("scholar_grade")),
            "commute": commute_label(col("commute")),
            **top_drivers(col("ranked"), FEATURES),
        }
    )

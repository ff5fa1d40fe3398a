"""Update risk scores incrementally from the attendance stream, without retraining."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from homeroom.features.attendance import merged_stretches, stretches
from homeroom.features.cohort import roster
from homeroom.features.sides import LookupProvider, filter_lookups, materialize_lookups
from homeroom.features.table import DailySummary, model_rows
from homeroom.functions.attendance import DAY_COUNT_COLUMNS
from homeroom.functions.risk import risk_band
from homeroom.model.boosting import fit_model
from homeroom.model.ensemble import AttritionModel
from homeroom.model.forecast import training_rows
from homeroom.periods import STANDARD_RUN_DATE, Period, scoring_period
from homeroom.sources.layered import KeyedTable, LayeredTable
from homeroom.sources.loads import DEFAULT_LOADS
from homeroom.sources.schemas import STUDENT_ID, to_ddl
from homeroom.sources.storage import Folder, ScratchFolder, new_folder
from homeroom.sources.warehouse import Warehouse
from homeroom.streaming.attendance import LATEST_STATUS_SCHEMA
from homeroom.streaming.feeds import for_each_batch, replay

DAILY_COLUMNS = (*LATEST_STATUS_SCHEMA, "scholar_grade", "attendance_status", "excused")

ROSTER_SCHEMA = {"as_of": "date", STUDENT_ID: "bigint", "scholar_grade": "string"}
INTERVALS_SCHEMA = {
    **LATEST_STATUS_SCHEMA,
    "stretch": "int",
    **dict.fromkeys(DAY_COUNT_COLUMNS, "bigint"),
}
SCORES_SCHEMA = {
    STUDENT_ID: "bigint",
    "scholar_grade": "string",
    "school_name": "string",
    "total_days": "bigint",
    "tardy_percent": "double",
    "absent_percent": "double",
    "attrition_probability": "double",
    "attrition_risk": "string",
}


def stream_risk_scores(
    spark: SparkSession,
    data_dir: str,
    run_date: date = STANDARD_RUN_DATE,
    model_path: str | None = None,
    loads: int = DEFAULT_LOADS,
    output: str | None = None,
) -> DataFrame:
    """Refresh student features and scores for a run date as attendance records arrive.

    If ``model_path`` is omitted, first fit a model on the warehouse tables and save it for reuse.
    """
    warehouse = Warehouse(spark, data_dir)
    folder = output or new_folder(spark, "risk-scores")
    if model_path is None:
        model_path = f"{folder}/model"
        if not Folder(spark, model_path).names():
            fit_model(training_rows(warehouse, run_date, packed=True)).save(
                spark, model_path
            )
    period = scoring_period(run_date)
    update_scores = partial(
        update_risk_scores,
        warehouse=warehouse,
        model=AttritionModel.load(spark, model_path),
        period=period,
        sides=materialize_lookups(warehouse, [period]),
    )
    return replay(
        warehouse, {"daily_status": DAILY_COLUMNS}, update_scores, folder, loads
    )


def update_risk_scores(
    daily: DataFrame,
    folder: str,
    warehouse: Warehouse,
    model: AttritionModel,
    period: Period,
    sides: LookupProvider,
) -> DataFrame:
    """Merge each micro-batch into a persisted summary, then rescore the affected students.

    The summary covers every student ID, so rows that arrive before a student enters the cohort
    are not lost. New rows never remove a student from the cohort, so upserts are sufficient.
    ``sides`` is the result of ``materialize_lookups`` for the period. Each micro-batch joins and
    writes only the students it contains.
    """
    spark, periods = daily.sparkSession, [period]
    roster_table = LayeredTable(
        spark, f"{folder}/roster", to_ddl(ROSTER_SCHEMA), DataFrame.distinct
    )
    intervals_table = LayeredTable(
        spark, f"{folder}/stretches", to_ddl(INTERVALS_SCHEMA), merged_stretches
    )
    scores_table = KeyedTable(
        spark, f"{folder}/scores", to_ddl(SCORES_SCHEMA), [STUDENT_ID]
    )

    def process_batch(batch_label: str, batch_df: DataFrame) -> None:
        with ScratchFolder(spark, "risk-batch") as scratch:
            new_roster = scratch.table(roster(batch_df, periods))
            new_intervals = scratch.table(
                stretches(batch_df, warehouse.terms, periods, packed=True)
            )
            affected_ids = new_roster.select(STUDENT_ID).union(
                new_intervals.select(STUDENT_ID)
            )
            affected_ids = scratch.table(affected_ids.distinct())
            if not affected_ids.isEmpty():
                roster_table.add(batch_label, new_roster, settled=True)
                intervals_table.add(batch_label, new_intervals, settled=True)
                rescore_students(batch_label, affected_ids)

    def rescore_students(batch_label: str, affected_ids: DataFrame) -> None:
        summary = DailySummary(
            roster_table.lookup(affected_ids), intervals_table.lookup(affected_ids)
        )
        scored_df = model.score(
            model_rows(warehouse, periods, summary, filter_lookups(sides, affected_ids))
        )
        risk_df = scored_df.withColumn(
            "attrition_risk", risk_band(col("attrition_probability"))
        )
        scores_table.upsert(batch_label, risk_df.select(*SCORES_SCHEMA))

    attendance_df = daily.filter(col("date_key") <= period.as_of).select(*DAILY_COLUMNS)
    for_each_batch(attendance_df, folder, process_batch)
    return scores_table.read()

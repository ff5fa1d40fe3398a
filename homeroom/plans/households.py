"""Household grouping by shared address, and household-level attrition."""

from __future__ import annotations

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_replace,
    translate,
    trim,
)

from homeroom.features.table import build_labelled_students
from homeroom.operators.components import connected_components
from homeroom.operators.picks import top_n_per_group
from homeroom.periods import STANDARD_RUN_DATE, training_period
from homeroom.sources.schemas import STUDENT_ID
from homeroom.sources.storage import materialize
from homeroom.sources.warehouse import Warehouse

# Addresses with more students than this are treated as shared residences, not households.
MAX_STUDENTS_PER_ADDRESS = 12

MISSING_ADDRESS_VALUES = ("", "unknown")


def household_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group students into households using connected components over shared addresses.

    This lets outreach contact each family once. ``household_id`` is the group's minimum student id.
    """
    contacts = Warehouse(spark, data_dir)["contacts"]
    assignments = _assign_household_ids(contacts)
    households = assignments.groupBy("household").agg(
        F.min(STUDENT_ID).alias("household_id"), count("*").alias("household_size")
    )
    # AQE can split a large household's skewed join partition only if neither side is an aggregate.
    members = assignments.join(materialize(households), "household")
    students = contacts.select(STUDENT_ID).dropna().distinct()
    return students.join(members, STUDENT_ID, "left").select(
        STUDENT_ID,
        coalesce("household_id", STUDENT_ID).alias("household_id"),
        coalesce("household_size", lit(1)).alias("household_size"),
    )


def household_attrition(
    spark: SparkSession, data_dir: str, run_date: date = STANDARD_RUN_DATE
) -> DataFrame:
    """Count households, by size, in which all, some or none of last year's students left.

    Households are built from all contacts, so a student outside the cohort can link two inside it.
    """
    warehouse = Warehouse(spark, data_dir)
    students = build_labelled_students(warehouse, [training_period(run_date)])
    member_count = col("members")
    leaver_count = col("left")
    household_count = count("*")
    return (
        students.join(_assign_household_ids(warehouse["contacts"]), STUDENT_ID, "left")
        .groupBy(coalesce("household", STUDENT_ID))
        .agg(count("*").alias("members"), count_if("attrited").alias("left"))
        .groupBy(member_count)
        .agg(
            household_count.alias("households"),
            count_if(leaver_count == member_count).alias("all_left"),
            count_if((leaver_count > 0) & (leaver_count < member_count)).alias(
                "some_left"
            ),
            count_if(leaver_count == 0).alias("none_left"),
            F.sum(leaver_count).alias("leavers"),
            (F.sum(leaver_count) / (member_count * household_count)).alias(
                "attrition_rate"
            ),
        )
    )


def normalize_address(address: Column) -> Column:
    """Trim and collapse whitespace in an address, and lowercase ASCII letters only."""
    trimmed = trim(regexp_replace(address, r"[ \t\r\n]+", " "))
    return translate(trimmed, ascii_uppercase, ascii_lowercase)


def _assign_household_ids(contacts: DataFrame) -> DataFrame:
    """Map each student who shares an address to a representative member's id, as ``household``."""
    residents = (
        contacts.select(STUDENT_ID, normalize_address(col("address")).alias("address"))
        .filter(
            col(STUDENT_ID).isNotNull() & ~col("address").isin(*MISSING_ADDRESS_VALUES)
        )
        .distinct()
    )
    # One row over the limit is enough to exclude an address, so no task needs all of its rows.
    ranked = top_n_per_group(
        residents, ["address"], [STUDENT_ID], MAX_STUDENTS_PER_ADDRESS + 1, "resident"
    )
    address_window = Window.partitionBy("address")
    # Link each resident to the minimum student id to connect them without generating all pairs.
    edges = ranked.select(
        F.min(STUDENT_ID).over(address_window).alias("a"),
        col(STUDENT_ID).alias("b"),
        F.max("resident").over(address_window).alias("residents"),
    ).filter(col("residents") <= MAX_STUDENTS_PER_ADDRESS)
    return connected_components(edges.select("a", "b")).toDF(STUDENT_ID, "household")

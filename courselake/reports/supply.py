"""Supply reports: scheduled runs over time and booking availability."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courselake.functions.dates import month_index, date_or_today
from courselake.functions.measures import count_distinct_non_empty, sum_positive
from courselake.models.context import with_course_context
from courselake.operators.intervals import count_interval_boundaries
from courselake.operators.joins import skew_join
from courselake.schemas import (
    AREA,
    FEE,
    INTAKE,
    POSTAL_CODE,
    REF,
    REGISTRATION_END,
    REGISTRATION_START,
    RUN,
    RUN_MODE,
    RUN_START,
    UEN,
)
from courselake.sources.catalogue import Catalogue


def compute_supply_by_month(
    runs: DataFrame, courses: DataFrame, areas: DataFrame
) -> DataFrame:
    """Count runs, seats and providers per area and start month, with year-over-year and rolling run metrics."""
    course_months = (
        runs.groupBy(REF, F.trunc(RUN_START, "month").alias("month_start"))
        .agg(F.count("*").alias("runs"), sum_positive(INTAKE).alias("seats"))
        .filter(F.col("month_start").isNotNull())
    )
    month_window = Window.partitionBy(AREA).orderBy(month_index("month_start"))
    total_runs = F.sum("count_course_runs")
    return (
        with_course_context(course_months, courses, areas)
        .groupBy(AREA, "month_start")
        .agg(
            F.sum("runs").alias("count_course_runs"),
            F.try_sum("seats").alias("count_seats"),
            count_distinct_non_empty(UEN).alias("count_providers"),
        )
        .withColumn(
            "runs_year_before",
            F.coalesce(total_runs.over(month_window.rangeBetween(-12, -12)), F.lit(0)),
        )
        .withColumn(
            "growth_rate", F.try_divide("count_course_runs", "runs_year_before") - 1
        )
        .withColumn(
            "runs_last_3_months", total_runs.over(month_window.rangeBetween(-2, 0))
        )
    )


def monthly_run_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs, seats and active providers per training area and month, with year-over-year run growth.

    Returns one row per area and month in which a run starts. Runs without an area form their own group,
    and months without runs count as 0 in the comparisons.
    """
    catalogue = Catalogue(spark, data_dir)
    return compute_supply_by_month(
        catalogue.runs(REF, RUN_START, INTAKE),
        catalogue.courses(UEN),
        catalogue.areas(),
    )


def build_registration_timeline(runs: DataFrame, areas: DataFrame) -> DataFrame:
    """Count open runs and seats per area on each day that a registration period opens or closes."""
    periods = skew_join(
        runs.filter(F.col(REGISTRATION_START) <= F.col(REGISTRATION_END)),
        areas,
        REF,
        "left",
    )
    return count_interval_boundaries(
        periods,
        [AREA],
        REGISTRATION_START,
        REGISTRATION_END,
        F.greatest(INTAKE, F.lit(0)),
    ).select(
        AREA,
        F.col("day").alias("calendar_date"),
        F.col("opening").alias("count_opening"),
        F.col("closing").alias("count_closing"),
        F.col("active").alias("count_open"),
        F.col("active_weight").alias("seats_open"),
    )


def open_registration_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of runs and seats open for registration in each training area over time.

    Returns one row per area and day on which a registration period opens or closes. The closing date is
    inclusive.
    """
    catalogue = Catalogue(spark, data_dir)
    return build_registration_timeline(
        catalogue.runs(REF, REGISTRATION_START, REGISTRATION_END, INTAKE),
        catalogue.areas(),
    )


def find_next_bookable_runs(
    runs: DataFrame, courses: DataFrame, positions: DataFrame, as_of: date
) -> DataFrame:
    """Find each course's earliest run that is open for registration on ``as_of`` and starts on or after it."""
    as_of_date = F.lit(as_of)
    is_open = as_of_date.between(F.col(REGISTRATION_START), F.col(REGISTRATION_END))
    next_runs = (
        runs.filter(is_open & (F.col(RUN_START) >= as_of_date))
        .groupBy(REF)
        .agg(
            F.count("*").alias("count_bookable_runs"),
            F.min(
                F.struct(RUN_START, RUN, REGISTRATION_END, RUN_MODE, POSTAL_CODE)
            ).alias("run"),
        )
        .join(courses, REF)
        .withColumn("postal_code", F.col("run")[POSTAL_CODE])
    )
    return skew_join(next_runs, positions, "postal_code", "left").select(
        REF,
        F.col(FEE).alias("course_fees_sgd"),
        "count_bookable_runs",
        *[f"run.{column}" for column in (RUN, RUN_START, REGISTRATION_END, RUN_MODE)],
        "latitude",
        "longitude",
    )


def next_bookable_run(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Report the next bookable run for each course, with its fee and coordinates.

    Courses with no bookable run are excluded. Ties on start date are broken by the lexicographically
    smallest run ID.
    """
    catalogue = Catalogue(spark, data_dir)
    runs = catalogue.runs(
        REF, RUN_START, REGISTRATION_START, REGISTRATION_END, RUN_MODE, POSTAL_CODE
    )
    return find_next_bookable_runs(
        runs, catalogue.courses(FEE), catalogue.positions(), date_or_today(as_of)
    )

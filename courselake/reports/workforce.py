"""Trainer workforce reports: age distribution and cohort retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courselake.functions.dates import month_index, date_or_today
from courselake.functions.identity import age_band
from courselake.functions.text import is_non_empty
from courselake.operators.joins import skew_join
from courselake.operators.latest import get_latest_per_key
from courselake.schemas import (
    AREA,
    ID_NUMBER,
    REF,
    RUN,
    RUN_START,
    ACCESSED_AT,
    TRAINER,
    TRAINERS,
)
from courselake.sources.catalogue import Catalogue


def compute_age_profile(
    trainer_log: DataFrame, assignments: DataFrame, areas: DataFrame, as_of: date
) -> DataFrame:
    """Count trainers per area and age band, deriving age from the ID number in each trainer's latest record."""
    identities = trainer_log.filter(is_non_empty(TRAINER)).select(
        TRAINER, REF, RUN, "trainer_id", ID_NUMBER, ACCESSED_AT
    )
    age_bands = get_latest_per_key(identities, [TRAINER]).select(
        TRAINER, age_band(F.col(ID_NUMBER), as_of).alias("age_band")
    )
    trainer_areas = (
        skew_join(assignments, areas.filter(is_non_empty(AREA)), REF)
        .select(TRAINER, AREA)
        .distinct()
    )
    return (
        skew_join(trainer_areas, age_bands, TRAINER)
        .groupBy(AREA, "age_band")
        .agg(F.count("*").alias("count_trainers"))
        .withColumn(
            "area_share",
            F.col("count_trainers")
            / F.sum("count_trainers").over(Window.partitionBy(AREA)),
        )
    )


def trainer_age_profile(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Report the trainer age distribution per training area, without exposing identity numbers.

    Returns one row per area and age band. A trainer is counted once in every area they have ever taught in.
    """
    catalogue = Catalogue(spark, data_dir)
    return compute_age_profile(
        catalogue.read(TRAINERS),
        catalogue.teaching(REF),
        catalogue.areas(),
        date_or_today(as_of),
    )


def compute_cohort_retention(assignments: DataFrame, runs: DataFrame) -> DataFrame:
    """Group trainers into cohorts by first active quarter and compute retention in each later quarter.

    ``collect_set`` holds only calendar quarters, so it stays small however many runs a trainer teaches.
    """
    run_quarters = runs.select(RUN, F.trunc(RUN_START, "quarter").alias("quarter"))
    quarter_offset = (month_index("quarter") - month_index("cohort_start")) / 3
    return (
        skew_join(assignments, run_quarters, RUN)
        .groupBy(TRAINER)
        .agg(
            F.min("quarter").alias("cohort_start"),
            F.collect_set("quarter").alias("quarters"),
        )
        .select("cohort_start", F.explode("quarters").alias("quarter"))
        .groupBy("cohort_start", quarter_offset.cast("int").alias("quarters_since"))
        .agg(F.count("*").alias("count_trainers"))
        .withColumn(
            "cohort_size",
            F.max("count_trainers").over(Window.partitionBy("cohort_start")),
        )
        .withColumn("retention_rate", F.col("count_trainers") / F.col("cohort_size"))
    )


def trainer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trainer retention by cohort, based on the quarter of each trainer's first run.

    Returns one row per cohort and quarter with at least one active trainer. Trainers who return after a
    gap are counted again.
    """
    catalogue = Catalogue(spark, data_dir)
    return compute_cohort_retention(catalogue.teaching(RUN), catalogue.runs(RUN_START))

"""Trainer workload and room utilisation reports, computed at daily granularity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courselake.functions.text import is_non_empty
from courselake.models.locations import filter_complete_addresses
from courselake.operators.intervals import (
    build_concurrency_segments,
    with_overlap_counts,
)
from courselake.operators.joins import skew_join
from courselake.schemas import ADDRESS, POSTAL_CODE, RUN, RUN_END, RUN_START, TRAINER
from courselake.sources.catalogue import Catalogue
from courselake.sources.scratch import checkpoint


def get_runs_with_valid_dates(catalogue: Catalogue, *columns: str) -> DataFrame:
    """Return runs with parseable dates where the start is on or before the end."""
    return catalogue.runs(RUN_START, RUN_END, *columns).filter(
        F.col(RUN_START) <= F.col(RUN_END)
    )


def get_trainer_assignments(catalogue: Catalogue) -> DataFrame:
    """Return trainer-run assignments for runs with valid dates."""
    return skew_join(catalogue.teaching(RUN), get_runs_with_valid_dates(catalogue), RUN)


def find_double_bookings(assignments: DataFrame) -> DataFrame:
    """Find assignments that overlap others for the same trainer, with their overlap counts."""
    overlap_counts = with_overlap_counts(
        checkpoint(assignments), [TRAINER], RUN_START, RUN_END, "count_overlapping_runs"
    )
    return overlap_counts.filter(F.col("count_overlapping_runs") > 0)


def trainer_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trainer assignments whose dates overlap another run of the same trainer.

    Returns one row per trainer and run. Start and end dates are inclusive, and runs with unparseable or
    reversed dates are ignored.
    """
    return find_double_bookings(get_trainer_assignments(Catalogue(spark, data_dir)))


def summarise_teaching_spells(assignments: DataFrame) -> DataFrame:
    """Summarise each trainer's spells of consecutive teaching days and the breaks between them (gaps and islands)."""
    is_break = F.col("load") == 0
    spell_id = F.count_if(is_break).over(Window.partitionBy(TRAINER).orderBy("day"))
    return (
        build_concurrency_segments(assignments, [TRAINER], RUN_START, RUN_END)
        .withColumn("spell", spell_id)
        .groupBy(TRAINER, "spell")
        .agg(
            F.sum("opening").alias("runs"),
            _sum_days_where(~is_break).alias("engaged"),
            F.max(F.when(is_break, F.col("days"))).alias("break_before"),
            F.min("day").alias("first"),
            F.max(F.date_add("day", F.col("days").cast("int") - 1)).alias("last"),
        )
        .groupBy(TRAINER)
        .agg(
            F.sum("runs").alias("count_course_runs"),
            F.count("*").alias("count_spells"),
            F.sum("engaged").alias("engaged_days"),
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
            F.max("engaged").alias("longest_spell_days"),
            F.max("break_before").alias("longest_break_days"),
        )
    )


def trainer_teaching_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each trainer's total teaching days, longest spell and longest break.

    Returns one row per trainer. A run that starts the day after another ends continues the same spell.
    ``longest_break_days`` is NULL for trainers with a single spell.
    """
    return summarise_teaching_spells(
        get_trainer_assignments(Catalogue(spark, data_dir))
    )


def compute_room_utilisation(runs: DataFrame) -> DataFrame:
    """Compute peak concurrent runs, first peak date, and days used and shared for each room with a postal code."""
    concurrent_runs = F.col("load")
    return (
        build_concurrency_segments(
            filter_complete_addresses(runs).filter(is_non_empty(POSTAL_CODE)),
            ADDRESS,
            RUN_START,
            RUN_END,
        )
        .groupBy(*ADDRESS)
        .agg(
            F.sum("opening").alias("count_course_runs"),
            F.max(concurrent_runs).alias("peak_load"),
            F.min_by("day", F.struct(-concurrent_runs, "day")).alias("peak_date"),
            _sum_days_where(concurrent_runs >= 1).alias("days_used"),
            _sum_days_where(concurrent_runs >= 2).alias("days_shared"),
        )
    )


def room_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each room's busiest day and the number of days it is used or shared by multiple runs.

    Returns one row per exact address. Online runs have no postal code and are excluded.
    """
    return compute_room_utilisation(
        get_runs_with_valid_dates(Catalogue(spark, data_dir), *ADDRESS)
    )


def _sum_days_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("days")).otherwise(0))

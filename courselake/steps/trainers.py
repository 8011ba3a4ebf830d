"""Intermediate steps for building trainer profiles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.dates import date_or_today
from courselake.functions.identity import age_label, birth_year
from courselake.models.trainers import (
    IDENTITY_COLUMNS,
    build_area_portfolios,
    build,
    get_trainer_rows_with_uuid,
    build_portfolios,
    build_profiles,
    count_runs_per_trainer,
    trainer_course_bridge,
)
from courselake.operators.joins import skew_join
from courselake.schemas import (
    AREA,
    AREA_TEXT,
    ID_NUMBER,
    REF,
    RUN,
    TRAINER,
    TRAINER_NAME,
    TRAINERS,
)
from courselake.sources.catalogue import Catalogue


def identified_trainer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current trainer rows that have a UUID. Only these contribute to a profile."""
    return get_trainer_rows_with_uuid(Catalogue(spark, data_dir))


def assignments_by_latest_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current trainer row that has a UUID to that trainer's latest ID number, ID type and name."""
    trainers_df = identified_trainer_rows(spark, data_dir)
    return skew_join(
        trainers_df.select(TRAINER, REF, RUN), _identities(trainers_df), TRAINER
    )


def trainer_birth_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the birth year from each trainer's latest ID number."""
    identities_df = _identities(identified_trainer_rows(spark, data_dir))
    return identities_df.select(
        TRAINER, birth_year(F.col(ID_NUMBER)).alias("year_of_birth")
    )


def trainer_ages(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Return the age label shown in each trainer's profile."""
    identities_df = _identities(identified_trainer_rows(spark, data_dir))
    return identities_df.select(
        TRAINER, age_label(F.col(ID_NUMBER), date_or_today(as_of)).alias("age")
    )


def _identities(trainers_df: DataFrame) -> DataFrame:
    return build_profiles(trainers_df).select(TRAINER, *IDENTITY_COLUMNS)


def trainer_attribute_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all email addresses, practice areas and experience entries for each trainer, with their run count."""
    catalogue = Catalogue(spark, data_dir)
    return (
        build_profiles(get_trainer_rows_with_uuid(catalogue))
        .drop(*IDENTITY_COLUMNS)
        .join(count_runs_per_trainer(catalogue.read(TRAINERS)), TRAINER)
    )


def trainer_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count courses per trainer and training area. Courses without an area form their own group."""
    counts_df = build_area_portfolios(trainer_course_bridge(spark, data_dir))
    return counts_df.select(TRAINER, AREA, AREA_TEXT, "count_by_area_of_training")


def trainer_primary_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training area in which each trainer has the most courses."""
    portfolios_df = build_portfolios(trainer_course_bridge(spark, data_dir))
    return portfolios_df.select(
        TRAINER, "primary_area_of_training_id", "primary_area_of_training_text"
    )


def trainer_area_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trainer's training areas with their course counts, and the number of known areas."""
    portfolios_df = build_portfolios(trainer_course_bridge(spark, data_dir))
    return portfolios_df.select(TRAINER, "areas_of_training", "count_areas_of_training")


def trainer_partner_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trainer's training partners (UEN and name) and the count of distinct UENs."""
    portfolios_df = build_portfolios(trainer_course_bridge(spark, data_dir))
    return portfolios_df.select(TRAINER, "training_partners", "count_training_partners")


def trainer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trainer's name with their run, course, area and partner counts."""
    count_columns = (
        "count_course_runs",
        "count_courses",
        "count_areas_of_training",
        "count_training_partners",
    )
    return build(Catalogue(spark, data_dir)).select(
        TRAINER, TRAINER_NAME, *count_columns
    )

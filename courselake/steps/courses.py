"""Intermediate steps of the course table and the provider scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.readers import COLUMN_PARSERS
from courselake.models import providers
from courselake.models.courses import (
    QUALIFICATION_COLUMNS,
    SOURCE_TABLES,
    load_course_sources,
    select_typed_details,
    select_typed_listing,
    collect_values_per_course,
)
from courselake.models.trainers import get_complete_partners
from courselake.operators.joins import star_outer_join
from courselake.plans.compaction import create_compacted_copy
from courselake.schemas import (
    AREA_TEXT,
    COURSE_DETAILS,
    COURSE_LANGUAGES,
    COURSES,
    FEE,
    INITIATIVE_TAGS,
    JOB_ROLES,
    LANGUAGE,
    RATING,
    REF,
    RESPONDENTS,
    ROLE,
    TAG,
)
from courselake.sources.catalogue import Catalogue
from courselake.sources.scratch import stored


def typed_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current listing rows with columns cast and renamed."""
    return select_typed_listing(Catalogue(spark, data_dir).current(COURSES))


def typed_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current detail rows with columns cast to their target types."""
    return select_typed_details(Catalogue(spark, data_dir).current(COURSE_DETAILS))


def parsed_course_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's raw respondent count, rating and fee alongside the parsed values."""
    columns = (RESPONDENTS, RATING, FEE)
    raw_df = Catalogue(spark, data_dir).current(COURSES, REF, *columns)
    return raw_df.withColumns(
        {f"{column}_read": COLUMN_PARSERS[column](F.col(column)) for column in columns}
    )


def course_qualifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's qualification, with empty values as NULL."""
    return select_typed_details(
        Catalogue(spark, data_dir).current(COURSE_DETAILS, REF, *QUALIFICATION_COLUMNS)
    )


def course_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest training mode per course reference."""
    return Catalogue(spark, data_dir).modes()


def course_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest training area per course reference."""
    return Catalogue(spark, data_dir).areas(AREA_TEXT)


def course_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both tag lists, each deduplicated separately. A tag in both lists appears twice."""
    return Catalogue(spark, data_dir).current(INITIATIVE_TAGS, REF, TAG)


def course_role_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sorted array of distinct job roles per course reference."""
    return collect_values_per_course(
        Catalogue(spark, data_dir).read(JOB_ROLES), ROLE, "job_roles"
    )


def course_language_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sorted array of distinct languages and their count per course reference."""
    df = collect_values_per_course(
        Catalogue(spark, data_dir).read(COURSE_LANGUAGES),
        LANGUAGE,
        "languages_of_instruction",
    )
    return df.withColumn(
        "count_languages", F.size("languages_of_instruction").cast("long")
    )


def course_row_sources(
    spark: SparkSession, data_dir: str, *, buckets: int = 8
) -> DataFrame:
    """Return each course row's original reference, even for orphan rows, and flags for its contributing sources.

    The sources are combined with a shuffle-free bucketed join, as in a bucketed warehouse.
    """
    with create_compacted_copy(
        Catalogue(spark, data_dir), SOURCE_TABLES, buckets
    ).bucketed(SOURCE_TABLES) as catalogue:
        sources = load_course_sources(catalogue)
        joined_df = star_outer_join("listing", sources, REF)
        return stored(
            joined_df.select(
                REF, *[F.col(name).isNotNull().alias(f"has_{name}") for name in sources]
            )
        )


def course_provider_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (course, provider) pairs with complete provider fields that the trainer model joins."""
    return get_complete_partners(Catalogue(spark, data_dir))


def scorecard_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-course metrics, including attendance, that the scorecard aggregates."""
    return providers.get_courses_with_attendance(Catalogue(spark, data_dir))


def provider_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return course, attendee and respondent counts per provider."""
    courses_df = scorecard_inputs(spark, data_dir)
    return providers.provider_scorecard(
        courses_df, "count_courses", "count_attendees", "count_quality_respondents"
    )


def provider_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average rating per provider, weighted by respondent count."""
    return _listing_measures(Catalogue(spark, data_dir), "average_rating_out_of_5")


def provider_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unweighted average course fee per provider."""
    return _listing_measures(Catalogue(spark, data_dir), "average_course_fees_sgd")


def provider_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest course creation dates per provider."""
    return _listing_measures(
        Catalogue(spark, data_dir),
        "earliest_course_created_date",
        "latest_course_created_date",
    )


def _listing_measures(catalogue: Catalogue, *measures: str) -> DataFrame:
    return providers.provider_scorecard(
        providers.get_course_metrics(catalogue), *measures
    )


def providers_by_attendees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return providers sorted by attendance, matching the published scorecard order."""
    return providers.sort_by_attendance(
        providers.provider_scorecard(
            scorecard_inputs(spark, data_dir), "count_attendees"
        )
    )

"""The wide course table: listings joined with their details, area, mode, languages, job roles and tags."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courselake.functions.measures import sorted_set
from courselake.functions.readers import cast_raw_columns
from courselake.functions.text import empty_to_null
from courselake.operators.joins import star_outer_join
from courselake.schemas import (
    AREA,
    AREA_TEXT,
    ATTENDEES,
    COURSE_DETAILS,
    COURSE_LANGUAGES,
    COURSES,
    FEE,
    FUNDING,
    HOURS,
    INITIATIVE_TAGS,
    JOB_ROLES,
    LANGUAGE,
    LISTING_TABLES,
    MODE,
    MODE_OF_TRAININGS,
    PROVIDER_NAME,
    RATING,
    REF,
    RESPONDENTS,
    ROLE,
    ACCESSED_AT,
    TAG,
    TITLE,
    UEN,
)
from courselake.sources.catalogue import Catalogue
from courselake.sources.warehouse import Warehouse

TABLE = "model.courses"

SOURCE_TABLES = (*LISTING_TABLES, COURSE_DETAILS, JOB_ROLES, MODE_OF_TRAININGS)

# Lineage columns omitted from the published table: each row's source reference, and whether it has a listing.
SOURCE_KEY, IS_LISTED = "_reference", "_is_listed"
LINEAGE_SCHEMA = StructType().add(SOURCE_KEY, "string").add(IS_LISTED, "boolean")

QUALIFICATION_COLUMNS = ("qualification_attained_id", "qualification_attained_name")


def select_typed_listing(courses: DataFrame) -> DataFrame:
    """Select and cast the listing columns used for analysis, and apply their published names."""
    selected_df = courses.drop(
        "course_uuid", "training_partner_course_reference", ACCESSED_AT
    )
    return cast_raw_columns(selected_df).withColumnsRenamed(
        {FEE: "course_fees_sgd", RESPONDENTS: "count_quality_respondents"}
    )


def select_typed_details(details: DataFrame) -> DataFrame:
    """Select and cast the detail columns used for analysis, converting empty qualifications to NULL."""
    selected_df = details.drop(TITLE, "training_days", ACCESSED_AT)
    return cast_raw_columns(selected_df).withColumns(
        {column: empty_to_null(column) for column in QUALIFICATION_COLUMNS}
    )


def collect_values_per_course(df: DataFrame, value: str, name: str) -> DataFrame:
    """Collect each course reference's distinct non-NULL values into an ascending array."""
    return df.groupBy(REF).agg(sorted_set(value).alias(name))


def load_course_sources(catalogue: Catalogue) -> dict[str, DataFrame]:
    """Load the course source tables, each reduced to one row per course reference."""
    return {
        "listing": select_typed_listing(catalogue.current(COURSES)),
        "details": select_typed_details(catalogue.current(COURSE_DETAILS)),
        "area": catalogue.areas(AREA_TEXT),
        "mode": catalogue.modes(),
        "languages": collect_values_per_course(
            catalogue.read(COURSE_LANGUAGES), LANGUAGE, "languages_of_instruction"
        ),
        "roles": collect_values_per_course(
            catalogue.read(JOB_ROLES), ROLE, "job_roles"
        ),
        "tags": collect_values_per_course(
            catalogue.read(INITIATIVE_TAGS), TAG, "initiatives_tags"
        ),
    }


def build_wide_courses(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per listed course, plus one unmatched row per source for each unlisted reference.

    An unmatched row has a NULL reference unless it comes from the details. The ``LINEAGE_SCHEMA`` columns come last.
    """
    return star_outer_join("listing", sources, REF).select(
        F.when(
            F.col("listing").isNotNull() | F.col("details").isNotNull(), F.col(REF)
        ).alias(REF),
        "listing.course_created_date",
        f"listing.{TITLE}",
        "details.course_objective",
        "details.course_content",
        "listing.course_fees_sgd",
        f"listing.{FUNDING}",
        "listing.course_nearest_start_date",
        f"mode.{MODE}",
        "languages.languages_of_instruction",
        F.array_size("languages.languages_of_instruction")
        .cast("long")
        .alias("count_languages"),
        "listing.course_duration",
        f"details.{HOURS}",
        "details.entry_requirement",
        *[f"details.{column}" for column in QUALIFICATION_COLUMNS],
        f"area.{AREA}",
        f"area.{AREA_TEXT}",
        "roles.job_roles",
        f"details.{ATTENDEES}",
        "listing.count_quality_respondents",
        f"listing.{RATING}",
        f"listing.{UEN}",
        f"listing.{PROVIDER_NAME}",
        "tags.initiatives_tags",
        F.col(REF).alias(SOURCE_KEY),
        F.col("listing").isNotNull().alias(IS_LISTED),
    )


def traceable(catalogue: Catalogue) -> DataFrame:
    return build_wide_courses(load_course_sources(catalogue))


def build(catalogue: Catalogue) -> DataFrame:
    return traceable(catalogue).drop(*LINEAGE_SCHEMA.names)


def model_courses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the wide course table and read it back.

    Returns one row per listed reference, including blank ones, plus the unmatched rows described in
    ``build_wide_courses``. No shuffle is needed when the source tables are compacted into buckets.
    """
    with Catalogue(spark, data_dir).bucketed(SOURCE_TABLES) as catalogue:
        return Warehouse(spark, warehouse_dir).replace(TABLE, build(catalogue))

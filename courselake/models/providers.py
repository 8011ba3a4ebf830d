"""The provider scorecard: attendance, fees and ratings for each training provider."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.measures import weighted_mean
from courselake.functions.readers import cast_raw_columns
from courselake.schemas import (
    ATTENDEES,
    COURSE_DETAILS,
    COURSES,
    FEE,
    PROVIDER_NAME,
    RATING,
    REF,
    RESPONDENTS,
    UEN,
)
from courselake.sources.catalogue import Catalogue
from courselake.sources.warehouse import Warehouse

TABLE = "model.training_providers"

PROVIDER_COLUMNS = (UEN, PROVIDER_NAME)


def scorecard_measures(*names: str) -> list[Column]:
    """Return the named aggregate expressions, or all by default. They expect one typed row per course."""
    measures = {
        "count_courses": F.count(REF),
        "count_attendees": F.try_sum(ATTENDEES),
        "count_quality_respondents": F.try_sum(RESPONDENTS),
        "average_rating_out_of_5": weighted_mean(RATING, RESPONDENTS),
        "average_course_fees_sgd": F.avg(FEE),
        "earliest_course_created_date": F.min("course_created_date"),
        "latest_course_created_date": F.max("course_created_date"),
    }
    return [measures[name].alias(name) for name in names or measures]


def get_course_metrics(catalogue: Catalogue) -> DataFrame:
    """Return typed listing metrics for every current course row, including blank references."""
    return cast_raw_columns(
        catalogue.current(
            COURSES,
            REF,
            *PROVIDER_COLUMNS,
            "course_created_date",
            RESPONDENTS,
            RATING,
            FEE,
        )
    )


def get_courses_with_attendance(catalogue: Catalogue) -> DataFrame:
    """Return course metrics joined with the attendee count from each course's current details."""
    attendance_df = cast_raw_columns(catalogue.current(COURSE_DETAILS, REF, ATTENDEES))
    return get_course_metrics(catalogue).join(attendance_df, REF, "left")


def provider_scorecard(courses: DataFrame, *measure_names: str) -> DataFrame:
    """Aggregate by exact registration number and name, so each spelling of a name gets its own row."""
    return courses.groupBy(*PROVIDER_COLUMNS).agg(*scorecard_measures(*measure_names))


def sort_by_attendance(scorecard_df: DataFrame) -> DataFrame:
    return scorecard_df.orderBy(F.desc_nulls_last(ATTENDEES), *PROVIDER_COLUMNS)


def records(catalogue: Catalogue) -> DataFrame:
    return provider_scorecard(get_courses_with_attendance(catalogue))


def build(catalogue: Catalogue) -> DataFrame:
    return sort_by_attendance(records(catalogue))


def model_providers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the provider scorecard and read it back.

    Returns one row per registration number and name. The rating is weighted by respondent count, and
    the denominator includes respondents of unrated courses.
    """
    return Warehouse(spark, warehouse_dir).replace(
        TABLE, build(Catalogue(spark, data_dir))
    )

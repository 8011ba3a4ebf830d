"""Market reports: facet counts, top-rated courses and provider concentration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.measures import count_distinct_non_empty
from courselake.functions.text import is_non_empty
from courselake.operators.joins import skew_join, union_all
from courselake.operators.latest import get_top_n_per_key
from courselake.schemas import (
    AREA,
    ATTENDEES,
    COURSE_LANGUAGES,
    FUNDING,
    INITIATIVE_TAGS,
    LANGUAGE,
    MODE,
    MODE_OF_TRAININGS,
    PROVIDER_NAME,
    RATING,
    REF,
    RESPONDENTS,
    TAG,
    TITLE,
    TRAINING_AREAS,
    UEN,
)
from courselake.sources.catalogue import Catalogue
from courselake.sources.scratch import checkpoint

# Single-valued search facets are course columns; multi-valued facets have their own log tables.
COLUMN_FACETS = {"duration": "course_duration", "funding": FUNDING}
TABLE_FACETS = {
    "area": (TRAINING_AREAS, AREA),
    "language": (COURSE_LANGUAGES, LANGUAGE),
    "tag": (INITIATIVE_TAGS, TAG),
    "mode": (MODE_OF_TRAININGS, MODE),
}


def count_facets(courses: DataFrame, facet_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count courses and providers per facet value. ``facet_dfs`` maps each table facet to (reference, value) rows."""
    courses = checkpoint(courses)
    column_facets_df = courses.unpivot(
        [REF, UEN],
        [F.col(column).alias(facet) for facet, column in COLUMN_FACETS.items()],
        "facet",
        "facet_value",
    )
    table_facets_df = union_all(
        df.toDF(REF, "facet_value").withColumn("facet", F.lit(name))
        for name, df in facet_dfs.items()
    )
    return (
        column_facets_df.unionByName(
            skew_join(table_facets_df.distinct(), courses.select(REF, UEN), REF)
        )
        .filter(is_non_empty("facet_value"))
        .groupBy("facet", "facet_value")
        .agg(
            F.count("*").alias("count_courses"),
            count_distinct_non_empty(UEN).alias("count_providers"),
        )
        .withColumn(
            "course_share", F.col("count_courses") / courses.agg(F.count("*")).scalar()
        )
    )


def catalogue_facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count courses by search facet: area, language, tag, mode, duration and funding.

    One row per facet and non-blank value. A course is counted under all of its current and historical
    areas, languages, tags and modes, so a facet's shares may not sum to 1.
    """
    catalogue = Catalogue(spark, data_dir)
    facet_dfs = {
        facet: catalogue.read(table).select(REF, column)
        for facet, (table, column) in TABLE_FACETS.items()
    }
    return count_facets(catalogue.courses(UEN, *COLUMN_FACETS.values()), facet_dfs)


def get_top_rated_courses(
    courses: DataFrame, areas: DataFrame, top_n: int, min_respondents: int
) -> DataFrame:
    """Return the ``top_n`` courses per area, ranked by rating, then respondent count, then course reference."""
    rated_courses = courses.filter(
        (F.col(RESPONDENTS) >= min_respondents) & F.col(RATING).between(1, 5)
    )
    order_by = [F.desc(RATING), F.desc(RESPONDENTS), REF]
    return get_top_n_per_key(
        rated_courses.join(areas.filter(is_non_empty(AREA)), REF),
        [AREA],
        order_by,
        top_n,
        "area_rank",
    ).select(
        AREA,
        "area_rank",
        REF,
        TITLE,
        PROVIDER_NAME,
        RATING,
        F.col(RESPONDENTS).alias("count_quality_respondents"),
    )


def top_courses_per_area(
    spark: SparkSession, data_dir: str, *, count: int = 10, min_respondents: int = 10
) -> DataFrame:
    """Return each training area's top-rated courses with at least ``min_respondents`` respondents.

    Ratings outside 1 to 5 are ignored. Ties are broken by descending respondent count, then ascending
    course reference.
    """
    catalogue = Catalogue(spark, data_dir)
    courses = catalogue.courses(TITLE, PROVIDER_NAME, RATING, RESPONDENTS)
    return get_top_rated_courses(courses, catalogue.areas(), count, min_respondents)


def compute_market_concentration(courses: DataFrame) -> DataFrame:
    """Compute each area's leading provider, top-five market share and Herfindahl-Hirschman index."""
    attendees = F.col(ATTENDEES).cast("double")
    provider_totals = checkpoint(
        courses.filter(is_non_empty(UEN) & is_non_empty(AREA) & (F.col(ATTENDEES) > 0))
        .groupBy(AREA, UEN)
        .agg(F.try_sum(ATTENDEES).alias(ATTENDEES))
    )
    area_totals = provider_totals.groupBy(AREA).agg(
        F.count("*").alias("count_providers"),
        F.try_sum(ATTENDEES).alias(ATTENDEES),
        F.sum(attendees * attendees).alias("squares"),
    )
    leaders = (
        get_top_n_per_key(provider_totals, [AREA], [F.desc(ATTENDEES), UEN], 5, "place")
        .groupBy(AREA)
        .agg(
            F.min_by(UEN, "place").alias("leader_uen"),
            F.max(attendees).alias("one"),
            F.sum(attendees).alias("five"),
        )
    )
    return area_totals.join(leaders, AREA).select(
        AREA,
        "count_providers",
        ATTENDEES,
        "leader_uen",
        (F.col("one") / attendees).alias("leader_share"),
        (F.col("five") / attendees).alias("top_five_share"),
        (F.col("squares") / (attendees * attendees)).alias("concentration_index"),
    )


def area_market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each training area's market concentration by provider share of attendees.

    One row per area. ``concentration_index`` is the sum of the providers' squared shares, and equals 1
    for a monopoly.
    """
    catalogue = Catalogue(spark, data_dir)
    return compute_market_concentration(
        catalogue.courses(UEN)
        .join(catalogue.details(ATTENDEES), REF)
        .join(catalogue.areas(), REF)
    )

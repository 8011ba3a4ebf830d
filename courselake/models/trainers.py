"""Trainer profiles: latest identity, contacts, partners, areas, courses and age."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.dates import date_or_today
from courselake.functions.identity import age_label, birth_year
from courselake.functions.measures import sorted_set
from courselake.functions.text import is_non_empty, null_to_empty
from courselake.models.context import with_course_context
from courselake.operators.latest import latest_first_sort_key
from courselake.schemas import (
    AREA,
    AREA_TEXT,
    COURSES,
    ID_NUMBER,
    PROVIDER_NAME,
    REF,
    RUN,
    TRAINER,
    TRAINER_NAME,
    TRAINERS,
    UEN,
)
from courselake.sources.catalogue import Catalogue
from courselake.sources.warehouse import Warehouse

TABLE = "model.trainers"

IDENTITY_COLUMNS = (ID_NUMBER, "trainer_id_type_code", TRAINER_NAME)
PROFILE_ATTRIBUTES = {
    "emails": "trainer_email",
    "practice_areas": "trainer_practice_area",
    "experiences": "trainer_experience",
}


def get_trainer_rows_with_uuid(catalogue: Catalogue, *columns: str) -> DataFrame:
    """Return current trainer rows with a non-empty UUID, including the placeholder trainer's."""
    return catalogue.current(TRAINERS, *columns).filter(is_non_empty(TRAINER))


def get_complete_partners(catalogue: Catalogue) -> DataFrame:
    """Return each course's provider, dropping rows with a NULL registration number or name."""
    return catalogue.current(COURSES, REF, UEN, PROVIDER_NAME).dropna(
        subset=[UEN, PROVIDER_NAME]
    )


def build_profiles(trainers_df: DataFrame) -> DataFrame:
    """Return each trainer's identity from their latest row, NULLs included, and all distinct attribute values.

    A first aggregation deduplicates attribute combinations across the cluster, so the task that
    builds a trainer's arrays receives only the distinct combinations rather than every row.
    """
    return (
        trainers_df.groupBy(TRAINER, *PROFILE_ATTRIBUTES.values())
        .agg(
            F.min(
                latest_first_sort_key(REF, RUN, "trainer_id", *IDENTITY_COLUMNS)
            ).alias("newest")
        )
        .groupBy(TRAINER)
        .agg(
            *[F.min("newest")[column].alias(column) for column in IDENTITY_COLUMNS],
            *[
                sorted_set(null_to_empty(column)).alias(name)
                for name, column in PROFILE_ATTRIBUTES.items()
            ],
        )
    )


def count_runs_per_trainer(trainers_df: DataFrame) -> DataFrame:
    """Count distinct runs per non-empty trainer UUID."""
    return (
        trainers_df.filter(is_non_empty(TRAINER))
        .groupBy(TRAINER)
        .agg(F.count_distinct(RUN).alias("count_course_runs"))
    )


def build_bridge_table(
    trainers_df: DataFrame, partners_df: DataFrame, areas_df: DataFrame
) -> DataFrame:
    """Return one row per trainer and course reference, with that course's area and partner."""
    return with_course_context(
        trainers_df.select(TRAINER, REF).distinct(), partners_df, areas_df
    )


def build_area_portfolios(bridge_df: DataFrame) -> DataFrame:
    """Aggregate courses and their partners by trainer and area, including the NULL area."""
    return bridge_df.groupBy(TRAINER, AREA, AREA_TEXT).agg(
        F.count(REF).alias("count_by_area_of_training"),
        F.collect_list(REF).alias("references"),
        F.collect_set(F.struct(UEN, PROVIDER_NAME)).alias("partners"),
    )


def build_portfolios(bridge_df: DataFrame) -> DataFrame:
    """Aggregate each trainer's partners, areas and courses. The primary area is the one with the most courses."""

    def count_distinct_non_null(array_column: str, field: str) -> Column:
        return F.size(
            F.array_distinct(F.array_compact(F.col(array_column)[field]))
        ).cast("long")

    # ``array_distinct`` is quadratic on structs, so deduplicate by comparing adjacent elements of the sorted array.
    distinct_partners = F.filter(
        "training_partners",
        lambda partner, index: ~partner.eqNullSafe(
            F.get("training_partners", index - 1)
        ),
    )
    course_count = F.col("count_by_area_of_training")
    area_sort_key = F.struct(
        (-course_count).alias("fewer"),
        F.col(AREA).isNull().alias("unknown"),
        AREA,
        AREA_TEXT,
    )
    return (
        build_area_portfolios(bridge_df)
        .groupBy(TRAINER)
        .agg(
            F.sort_array(F.flatten(F.collect_list("partners"))).alias(
                "training_partners"
            ),
            F.min(area_sort_key)[AREA].alias("primary_area_of_training_id"),
            F.min(area_sort_key)[AREA_TEXT].alias("primary_area_of_training_text"),
            F.sort_array(F.collect_list(F.struct(AREA, AREA_TEXT, course_count))).alias(
                "areas_of_training"
            ),
            F.sum(course_count).alias("count_courses"),
            F.sort_array(F.flatten(F.collect_list("references"))).alias(
                "course_reference_numbers"
            ),
        )
        .withColumns(
            {
                "training_partners": distinct_partners,
                "count_training_partners": count_distinct_non_null(
                    "training_partners", UEN
                ),
                "count_areas_of_training": count_distinct_non_null(
                    "areas_of_training", AREA
                ),
            }
        )
    )


def build_trainer_table(
    profiles_df: DataFrame,
    run_counts_df: DataFrame,
    portfolios_df: DataFrame,
    as_of: date,
) -> DataFrame:
    """Join profiles, run counts and portfolios into one row per trainer."""
    return (
        profiles_df.join(run_counts_df, TRAINER)
        .join(portfolios_df, TRAINER)
        .select(
            TRAINER,
            *IDENTITY_COLUMNS,
            "emails",
            "training_partners",
            "count_training_partners",
            "practice_areas",
            "experiences",
            "primary_area_of_training_id",
            "primary_area_of_training_text",
            "count_areas_of_training",
            "areas_of_training",
            "count_courses",
            "count_course_runs",
            "course_reference_numbers",
            birth_year(F.col(ID_NUMBER)).cast("string").alias("year_of_birth"),
            age_label(F.col(ID_NUMBER), as_of).alias("age"),
        )
    )


def records(catalogue: Catalogue, as_of: date | None = None) -> DataFrame:
    trainers_df = get_trainer_rows_with_uuid(catalogue)
    bridge_df = build_bridge_table(
        trainers_df, get_complete_partners(catalogue), catalogue.areas(AREA_TEXT)
    )
    return build_trainer_table(
        build_profiles(trainers_df),
        count_runs_per_trainer(trainers_df),
        build_portfolios(bridge_df),
        date_or_today(as_of),
    )


def build(catalogue: Catalogue, as_of: date | None = None) -> DataFrame:
    return records(catalogue, as_of).orderBy(F.desc("count_areas_of_training"), TRAINER)


def model_trainers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date | None = None,
) -> DataFrame:
    """Publish the trainer profiles, with ages as of a given date, and read them back.

    Returns one row per non-blank UUID, including the placeholder trainer. All arrays are sorted and
    deduplicated.
    """
    return Warehouse(spark, warehouse_dir).replace(
        TABLE, build(Catalogue(spark, data_dir), as_of)
    )


def trainer_course_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trainer-course bridge table, with each course's area and provider.

    There is one row per non-blank UUID and course reference. If a provider's registration number or
    name is NULL, both provider columns are NULL.
    """
    catalogue = Catalogue(spark, data_dir)
    return build_bridge_table(
        get_trainer_rows_with_uuid(catalogue, TRAINER, REF),
        get_complete_partners(catalogue),
        catalogue.areas(AREA_TEXT),
    )

"""Canonical provider names, needed because the scorecard treats each spelling as a separate provider."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.text import fold_spelling, is_non_empty
from courselake.operators.joins import skew_join
from courselake.operators.latest import get_first_per_key
from courselake.schemas import COURSES, PROVIDER_NAME, REF, ACCESSED_AT, UEN
from courselake.sources.catalogue import Catalogue


def map_name_variants(course_log: DataFrame, courses: DataFrame) -> DataFrame:
    """Map each of a provider's historical names to the most frequent name among its current courses."""
    names = (
        course_log.filter(
            is_non_empty(REF) & is_non_empty(UEN) & is_non_empty(PROVIDER_NAME)
        )
        .groupBy(UEN, PROVIDER_NAME)
        .agg(
            F.count_distinct(REF).alias("count_courses"),
            F.max(ACCESSED_AT).alias("last_seen_at"),
        )
    )
    name_counts = names.join(
        courses.groupBy(UEN, PROVIDER_NAME).count(), [UEN, PROVIDER_NAME], "left"
    )
    canonical_names = get_first_per_key(
        name_counts, [UEN], [F.desc_nulls_last("count"), PROVIDER_NAME]
    )
    variant_kind = (
        F.when(F.col(PROVIDER_NAME) == F.col("canonical_name"), "canonical")
        .when(
            fold_spelling(PROVIDER_NAME) == fold_spelling("canonical_name"), "spelling"
        )
        .otherwise("other_name")
    )
    return skew_join(
        names,
        canonical_names.select(UEN, F.col(PROVIDER_NAME).alias("canonical_name")),
        UEN,
    ).select(
        UEN,
        PROVIDER_NAME,
        "canonical_name",
        variant_kind.alias("variant_kind"),
        "count_courses",
        "last_seen_at",
    )


def provider_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every spelling and former name of a provider to one canonical name.

    One row per UEN and name. ``variant_kind`` is "canonical", "spelling" (differs from the canonical
    name only in case or whitespace) or "other_name".
    """
    catalogue = Catalogue(spark, data_dir)
    return map_name_variants(
        catalogue.read(COURSES), catalogue.courses(UEN, PROVIDER_NAME)
    )

"""Select, order and batch the courses whose details need to be fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.text import is_non_empty
from courselake.operators.ranking import with_global_row_number
from courselake.schemas import COURSE_DETAILS, COURSES, REF, ACCESSED_AT
from courselake.sources.catalogue import Catalogue

BATCH_SIZE = 100


def get_course_keys(courses: DataFrame, resume_key: str | None = None) -> DataFrame:
    """Return the distinct non-NULL course references as ``request_key``, optionally starting at ``resume_key``."""
    key_filter = (
        F.col(REF).isNotNull() if resume_key is None else F.col(REF) >= resume_key
    )
    return courses.filter(key_filter).select(F.col(REF).alias("request_key")).distinct()


def assign_batches(df: DataFrame, key: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add a 1-based ``fetch_order`` by ascending key, and a 0-based ``batch_id`` per ``batch_size`` rows."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    row_index = F.col("fetch_order")
    return with_global_row_number(df, [key], "fetch_order").withColumns(
        {"fetch_order": row_index + 1, "batch_id": F.floor(row_index / batch_size)}
    )


def find_courses_needing_details(courses: DataFrame, details: DataFrame) -> DataFrame:
    """Return the course references whose details are missing or older than their latest listing."""
    latest_listings = (
        courses.filter(is_non_empty(REF))
        .groupBy(REF)
        .agg(F.max(ACCESSED_AT).alias("listed_at"))
    )
    latest_details = details.groupBy(REF).agg(F.max(ACCESSED_AT).alias("detailed_at"))
    detailed_at = F.col("detailed_at")
    reason = F.when(detailed_at.isNull(), "missing").when(
        detailed_at < F.col("listed_at"), "outdated"
    )
    return (
        latest_listings.join(latest_details, REF, "left")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
    )


def detail_refetch_worklist(
    spark: SparkSession, data_dir: str, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return the courses whose details need refetching, with their fetch order and batch id.

    One row per non-blank reference, with a ``reason`` of "missing" or "outdated".
    """
    catalogue = Catalogue(spark, data_dir)
    return assign_batches(
        find_courses_needing_details(
            catalogue.read(COURSES), catalogue.read(COURSE_DETAILS)
        ),
        REF,
        batch_size,
    )

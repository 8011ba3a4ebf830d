"""Hourly fee benchmarks and outlier detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.text import is_non_empty
from courselake.operators.joins import skew_join
from courselake.operators.ranking import compute_exact_quantiles
from courselake.schemas import AREA, FEE, FUNDING, HOURS, REF
from courselake.sources.catalogue import Catalogue
from courselake.sources.scratch import checkpoint, stored

QUARTILES = {"lower_quartile": 0.25, "median_fee": 0.5, "upper_quartile": 0.75}

# Scale factor and outlier threshold for the modified z-score (Iglewicz and Hoaglin).
Z_SCALE = 0.6745
Z_THRESHOLD = 3.5
# Minimum course count and median absolute deviation (MAD) that an area needs for outlier detection.
MIN_COURSES = 10
MIN_SPREAD = 1e-6


def compute_hourly_fees(catalogue: Catalogue) -> DataFrame:
    """Return the area, funding method and ``hourly_fee`` of each course with a valid fee and duration."""
    return (
        catalogue.courses(FUNDING, FEE)
        .join(catalogue.details(HOURS), REF)
        .filter((F.col(FEE) >= 0) & (F.col(HOURS) > 0))
        .join(catalogue.areas(), REF, "left")
        .select(REF, AREA, FUNDING, FEE, F.try_divide(FEE, HOURS).alias("hourly_fee"))
    )


def compute_fee_quartiles(courses: DataFrame) -> DataFrame:
    """Compute exact hourly fee quartiles per area and funding method, per area, and overall."""

    def build_grouping_set(grain: str, *group_columns: str) -> Column:
        keys = [
            (
                F.col(key)
                if key in group_columns
                else F.lit(None).cast("string").alias(key)
            )
            for key in (AREA, FUNDING)
        ]
        return F.struct(F.lit(grain).alias("grain"), *keys)

    grouping_sets = F.array(
        build_grouping_set("area_funding", AREA, FUNDING),
        build_grouping_set("area", AREA),
        build_grouping_set("all"),
    )
    fees = courses.select(REF, "hourly_fee", F.inline(grouping_sets))
    quartiles = compute_exact_quantiles(
        fees, ["grain", AREA, FUNDING], "hourly_fee", QUARTILES, row_id=REF
    )
    return quartiles.withColumnRenamed("count_values", "count_courses")


def hourly_fee_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quartiles of the fee per training hour by area and funding method, with subtotals.

    ``grain`` distinguishes subtotal rows from groups whose area or funding method is NULL in the data.
    Free courses are included.
    """
    return compute_fee_quartiles(compute_hourly_fees(Catalogue(spark, data_dir)))


def flag_outliers(courses: DataFrame, threshold: float = Z_THRESHOLD) -> DataFrame:
    """Flag outliers among paid courses by the modified z-score of the log hourly fee within each area."""
    paid_courses = courses.filter((F.col(FEE) > 0) & is_non_empty(AREA))
    paid_courses = checkpoint(
        paid_courses.select(
            REF, AREA, "hourly_fee", F.log("hourly_fee").alias("log_fee")
        )
    )
    area_medians = stored(
        compute_exact_quantiles(
            paid_courses, [AREA], "log_fee", {"centre": 0.5}, row_id=REF
        ).drop("count_values")
    )
    deviations = skew_join(paid_courses, area_medians, AREA).withColumn(
        "deviation", F.abs(F.col("log_fee") - F.col("centre"))
    )
    area_mads = stored(
        compute_exact_quantiles(
            deviations, [AREA], "deviation", {"spread": 0.5}, row_id=REF
        )
    )
    is_scorable = (F.col("count_values") >= MIN_COURSES) & (
        F.col("spread") >= MIN_SPREAD
    )
    return skew_join(deviations, area_mads, AREA).select(
        REF,
        AREA,
        "hourly_fee",
        F.exp("centre").alias("typical_hourly_fee"),
        F.when(
            is_scorable, Z_SCALE * F.col("deviation") / F.col("spread") > threshold
        ).alias("is_outlier"),
    )


def fee_outliers(
    spark: SparkSession, data_dir: str, *, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Flag the courses whose hourly fee is an outlier within their training area.

    One row per paid course with a known duration and area. ``is_outlier`` is NULL if the area has too
    few courses or too little fee variation to score.
    """
    return flag_outliers(compute_hourly_fees(Catalogue(spark, data_dir)), threshold)

"""Reports built on mergeable sketches, so incremental loads do not need to rescan earlier data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courselake.functions.dates import days_between
from courselake.operators.joins import skew_join
from courselake.schemas import (
    AREA,
    REF,
    REGISTRATION_END,
    REGISTRATION_START,
    RUN,
    RUN_MODE,
    RUN_START,
    TRAINER,
    TRAINERS,
)
from courselake.sources.catalogue import Catalogue
from courselake.sources.warehouse import Warehouse

REACH_TABLE = "mart.trainer_reach_sketches"

# 2^14 HyperLogLog registers have a standard error of 0.8%.
REGISTER_BITS = 14

PERCENTILES = {"p50": 50, "p90": 90, "p99": 99}

MONITORED_COLUMNS = (REF, TRAINER, "trainer_email")
# Tracking 10,000 values bounds the frequent-items count error at 0.035% of the rows. A 0.45%
# threshold therefore reports every value in at least 0.5% of the rows and none in under 0.4%.
MAX_TRACKED_VALUES = 10_000
DOMINANT_SHARE = 0.0045
_MERGE_GROUPS = 256


def build_reach_sketches(
    assignments: DataFrame, runs: DataFrame, areas: DataFrame
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of trainers per area and quarter. Duplicate rows have no effect."""
    run_quarters = runs.dropna(subset=RUN_START).select(
        RUN, REF, F.trunc(RUN_START, "quarter").alias("quarter_start")
    )
    return (
        skew_join(assignments, skew_join(run_quarters, areas, REF, "left"), RUN)
        .groupBy(AREA, "quarter_start")
        .agg(F.hll_sketch_agg(TRAINER, REGISTER_BITS).alias("sketch"))
    )


def reach(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct trainers per area and quarter, per area, per quarter and overall."""
    grain = F.lit(["area_quarter", "area", "quarter", "all"])[
        F.grouping_id().cast("int")
    ]
    return (
        sketches.cube(AREA, "quarter_start")
        .agg(
            grain.alias("grain"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_trainers"),
        )
        .select("grain", AREA, "quarter_start", "approx_trainers")
    )


def approx_trainer_reach(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add this catalogue's sketches to the stored ones and estimate distinct trainers by area and quarter.

    Sketches from an earlier call with the same ``data_dir`` are replaced, since a run's area or quarter
    may have changed. ``grain`` gives the aggregation level of each row. A trainer active in several areas
    or quarters is counted once in a total.
    """
    catalogue = Catalogue(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    assignments = catalogue.people().select(TRAINER, RUN)
    sketches = build_reach_sketches(
        assignments, catalogue.runs(REF, RUN_START), catalogue.areas()
    )
    sketches = sketches.withColumn("source", F.lit(catalogue.root))
    if warehouse.exists(REACH_TABLE):
        sketches = sketches.unionByName(
            warehouse.read(REACH_TABLE).filter(F.col("source") != catalogue.root)
        )
    return reach(warehouse.replace(REACH_TABLE, sketches))


def compute_registration_percentiles(runs: DataFrame) -> DataFrame:
    """Compute percentiles of registration duration and notice period per training mode.

    Both are measured in whole days, so the histogram is exact and its size is bounded by the date range.
    """
    durations = [
        days_between(REGISTRATION_START, REGISTRATION_END).alias("registration_days"),
        days_between(REGISTRATION_END, RUN_START).alias("notice_days"),
    ]
    window = Window.partitionBy(RUN_MODE, "measure_name")
    return (
        runs.select(RUN_MODE, *durations)
        .unpivot(RUN_MODE, None, "measure_name", "days")
        .groupBy(RUN_MODE, "measure_name", "days")
        .agg(F.count("days").alias("runs"))
        .filter(F.col("runs") > 0)
        .withColumns(
            {
                "so_far": F.sum("runs").over(window.orderBy("days")),
                "count_values": F.sum("runs").over(window),
            }
        )
        .groupBy(RUN_MODE, "measure_name", "count_values")
        .agg(
            *[
                F.min(
                    F.when(
                        100 * F.col("so_far") >= percent * F.col("count_values"),
                        F.col("days"),
                    )
                ).alias(name)
                for name, percent in PERCENTILES.items()
            ]
        )
    )


def approx_registration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long registration stays open, and how long before the run it closes, per training mode.

    Returns one row per mode and measure, in days (possibly negative). Percentiles are observed values,
    not interpolated ones.
    """
    return compute_registration_percentiles(
        Catalogue(spark, data_dir).runs(
            RUN_START, REGISTRATION_START, REGISTRATION_END, RUN_MODE
        )
    )


def find_dominant_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find each string column's heavy hitters: values, including NULL, in about 0.5% or more of the rows.

    A single scan builds frequent-items sketches, and only the sketches are shuffled. They are merged in
    two stages so that no single task has to merge the sketches of every input partition.
    """
    merge_group = F.spark_partition_id() % _MERGE_GROUPS
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(MAX_TRACKED_VALUES)
    )
    top_values = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(int(2 / DOMINANT_SHARE))
    )
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .withColumn("merge_group", merge_group)
        .groupBy("column_name", "merge_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("value"), F.lit(MAX_TRACKED_VALUES)
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
        .groupBy("column_name")
        .agg(top_values.alias("top"), F.sum("rows").alias("total_rows"))
        .select(
            "column_name",
            F.inline("top").alias("column_value", "approx_rows"),
            "total_rows",
        )
        .filter(F.col("approx_rows") >= DOMINANT_SHARE * F.col("total_rows"))
    )


def approx_dominant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect high-volume courses, placeholder trainers and shared email addresses in the trainer log.

    Returns one row per column and value that appears in about 0.5% or more of the log, with its
    estimated row count.
    """
    return find_dominant_values(
        Catalogue(spark, data_dir).read(TRAINERS), MONITORED_COLUMNS
    )

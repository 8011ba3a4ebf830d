"""Sweep-line operators for date intervals.

Intervals are never self-joined or exploded into days. Their boundaries are first aggregated by key
and day, so each window partition has at most one row per calendar day, regardless of how many
intervals the key has. Start and end dates are both inclusive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courselake.functions.dates import days_between
from courselake.operators.joins import skew_join, union_all


def count_interval_boundaries(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    weight: Column | None = None,
) -> DataFrame:
    """Return one row per key and ``day`` on which an interval starts or ends.

    ``opening`` and ``closing`` count the intervals that start and end on that day. ``opened`` counts
    those that started on or before it, and ``closed`` those that ended before it. ``active`` is their
    difference, and ``active_weight`` is the total ``weight`` of the active intervals.
    """

    def build_boundary(day_col: str, is_start: bool) -> Column:
        return F.struct(F.col(day_col).alias("day"), F.lit(is_start).alias("opens"))

    weight = (F.lit(1) if weight is None else weight).cast("decimal(20, 0)")
    is_start = F.col("opens")
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_weight = F.sum(F.col("weight_in") - F.col("weight_out")).over(
        cumulative_window
    )
    return (
        intervals.select(
            *keys,
            weight.alias("weight"),
            F.inline(
                F.array(build_boundary(start_col, True), build_boundary(end_col, False))
            ),
        )
        .groupBy(*keys, "day")
        .agg(
            F.count_if(is_start).alias("opening"),
            F.count_if(~is_start).alias("closing"),
            F.sum(F.when(is_start, F.col("weight")).otherwise(0)).alias("weight_in"),
            F.sum(F.when(~is_start, F.col("weight")).otherwise(0)).alias("weight_out"),
        )
        .select(
            *keys,
            "day",
            "opening",
            "closing",
            F.sum("opening").over(cumulative_window).alias("opened"),
            (F.sum("closing").over(cumulative_window) - F.col("closing")).alias(
                "closed"
            ),
            (running_weight + F.col("weight_out"))
            .try_cast("long")
            .alias("active_weight"),
        )
        .withColumn("active", F.col("opened") - F.col("closed"))
    )


def build_concurrency_segments(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Split each key's timeline, from its first day to its last, into segments of constant concurrency.

    A segment starts on ``day``, lasts ``days`` and has ``load`` active intervals, of which ``opening``
    start on that day. Zero-load segments are never consecutive.
    """

    def build_event(day: Column, delta: int) -> Column:
        return F.struct(day.alias("day"), F.lit(delta).alias("change"))

    day_window = Window.partitionBy(*keys).orderBy("day")
    return (
        intervals.select(
            *keys,
            F.inline(
                F.array(
                    build_event(F.col(start_col), 1),
                    build_event(F.date_add(end_col, 1), -1),
                )
            ),
        )
        .groupBy(*keys, "day")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("opening"),
        )
        .select(
            *keys,
            "day",
            "opening",
            F.sum("change").over(day_window).alias("load"),
            days_between("day", F.lead("day").over(day_window)).alias("days"),
        )
        .filter(F.col("days").isNotNull())
    )


def with_overlap_counts(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    output_col: str,
) -> DataFrame:
    """Add a column counting the other intervals with the same key that overlap each interval.

    This is the number of other intervals that start on or before its end date, minus those that end before it starts.
    """
    boundaries = count_interval_boundaries(intervals, keys, start_col, end_col)
    with_counts = skew_join(
        intervals,
        boundaries.select(*keys, F.col("day").alias(end_col), "opened"),
        [*keys, end_col],
    )
    with_counts = skew_join(
        with_counts,
        boundaries.select(*keys, F.col("day").alias(start_col), "closed"),
        [*keys, start_col],
    )
    return with_counts.select(
        *intervals.columns, (F.col("opened") - F.col("closed") - 1).alias(output_col)
    )


def as_of_join(df: DataFrame, history: DataFrame, key: str, day_col: str) -> DataFrame:
    """Add the structs ``then`` (the key's history row as of ``day_col``) and ``latest`` (its most recent row).

    ``history`` must be unique by key and day. The distinct lookup dates in ``df`` are unioned with
    the history and forward-filled, so no row is compared with more than one history row.
    """
    values = F.struct(
        *[column for column in history.columns if column not in (key, day_col)]
    )
    lookup_dates = df.select(key, day_col, F.lit(True).alias("_asked")).distinct()
    timeline_window = Window.partitionBy(key).orderBy(
        day_col, F.asc_nulls_first("_asked")
    )
    last_non_null = F.last("_values", ignorenulls=True)
    as_of_values = (
        union_all([history.select(key, day_col, values.alias("_values")), lookup_dates])
        .select(
            key,
            day_col,
            "_asked",
            last_non_null.over(
                timeline_window.rowsBetween(Window.unboundedPreceding, 0)
            ).alias("then"),
            last_non_null.over(
                timeline_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ).alias("latest"),
        )
        .filter("_asked")
        .drop("_asked")
    )
    return skew_join(df, as_of_values, [key, day_col], "left")

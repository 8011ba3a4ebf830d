"""Time-ordered window operations that avoid sending all rows of a key to one task.

Each key's rows are split into hourly buckets that are processed independently. Only one or two rows
per hour go through a window over the whole key, so its size is bounded by the time span of the data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courselake.functions.dates import SECONDS_PER_HOUR, time_bucket
from courselake.operators.joins import union_all
from courselake.schemas import ACCESSED_AT

# An aggregate function that can merge its own partial results (sum, min or max), and its input expression.
Measure = tuple[Callable[[str], Column], Column]


def with_previous_row(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row, or NULL for its first row.

    Rows must be unique per key and timestamp.
    """
    values = F.struct(*columns)
    hourly_window = Window.partitionBy(*keys, "_hour").orderBy(ACCESSED_AT)
    lagged = df.withColumn(
        "_hour", time_bucket(ACCESSED_AT, SECONDS_PER_HOUR)
    ).withColumns(
        {
            "previous": F.lag(values).over(hourly_window),
            "_next": F.lead(ACCESSED_AT).over(hourly_window),
        }
    )
    is_boundary = F.col("previous").isNull() | F.col("_next").isNull()
    cross_hour_lag = F.lag(values).over(Window.partitionBy(*keys).orderBy(ACCESSED_AT))
    boundary_rows = lagged.filter(is_boundary).withColumn(
        "previous", F.coalesce("previous", cross_hour_lag)
    )
    return lagged.filter(~is_boundary).unionByName(boundary_rows).drop("_hour", "_next")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *,
    before: Mapping[str, Measure] | None = None,
    after: Mapping[str, Measure] | None = None,
) -> DataFrame:
    """Add running aggregates over each key's strictly earlier (``before``) or strictly later (``after``) rows.

    Rows must be unique per key and timestamp. An aggregate over an empty frame is NULL.
    """
    before, after = before or {}, after or {}
    measures = {**before, **after}

    def build_running_aggregates(
        window: WindowSpec, *order_by: str
    ) -> dict[str, Column]:
        def build_preceding_frame(direction: Callable[[str], Column]) -> WindowSpec:
            return window.orderBy(*map(direction, order_by)).rowsBetween(
                Window.unboundedPreceding, -1
            )

        return {
            name: aggregate(name).over(
                build_preceding_frame(
                    F.asc_nulls_first if name in before else F.desc_nulls_first
                )
            )
            for name, (aggregate, _) in measures.items()
        }

    inputs = {name: value for name, (_, value) in measures.items()}
    bucketed = df.withColumns(
        {"_hour": time_bucket(ACCESSED_AT, SECONDS_PER_HOUR), **inputs}
    )
    # One NULL-timestamp row per key and hour seeds the window with the aggregates of the earlier or later hours.
    seed_rows = (
        bucketed.groupBy(*keys, "_hour")
        .agg(
            *[aggregate(name).alias(name) for name, (aggregate, _) in measures.items()]
        )
        .withColumns(build_running_aggregates(Window.partitionBy(*keys), "_hour"))
    )
    return (
        union_all([bucketed, seed_rows])
        .withColumns(
            build_running_aggregates(Window.partitionBy(*keys, "_hour"), ACCESSED_AT)
        )
        .filter(F.col(ACCESSED_AT).isNotNull())
        .drop("_hour")
    )

"""Global row numbering, and exact quantiles computed from it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.sources.scratch import checkpoint, stored

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive, zero-based row numbers in the given order.

    An unpartitioned window would run in a single task. Instead, Spark sorts range partitions in parallel,
    and each is offset by the sizes of those before it; only one count per partition is collected.
    Range boundaries come from sampling, so the sorted rows are checkpointed to keep them stable.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id() % _IDS_PER_PARTITION,
            }
        )
    )
    partition_sizes = dict(sorted_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    offset = F.get(
        F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<long>"),
        F.col("_range"),
    )
    return sorted_df.withColumn(output_col, F.col(output_col) + offset).drop("_range")


def compute_exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *,
    row_id: str,
) -> DataFrame:
    """Compute ``count_values`` and each named quantile of the non-NULL values per group, using linear interpolation.

    Spark's ``percentile`` keeps all distinct values of a group in one task's memory. This instead does one
    range-partitioned sort and looks up the required positions. ``row_id`` uniquely identifies rows within
    a group, so even a heavily skewed value is spread across many partitions.
    """
    values = df.filter(F.col(value_col).isNotNull()).select(
        *group_cols, value_col, row_id
    )
    numbered = with_global_row_number(values, values.columns, "_position")
    group_extents = numbered.groupBy(*group_cols).agg(
        F.min("_position").alias("_first"), F.count("*").alias("count_values")
    )

    def get_bounding_positions(name: str, fraction: float) -> list[Column]:
        fractional_index = fraction * (F.col("count_values") - 1)
        return [
            F.struct(
                F.lit(name).alias("_quantile"),
                (F.col("_first") + round_fn(fractional_index)).alias("_position"),
                (fractional_index - F.floor(fractional_index)).alias("_weight"),
            )
            for round_fn in (F.floor, F.ceil)
        ]

    def interpolate_quantile(name: str) -> Column:
        matches_quantile = F.col("_quantile") == name
        low = F.min(F.when(matches_quantile, F.col(value_col)))
        high = F.max(F.when(matches_quantile, F.col(value_col)))
        weight = F.max(F.when(matches_quantile, F.col("_weight")))
        return (
            F.when(low == high, low).otherwise(low + (high - low) * weight).alias(name)
        )

    positions = [
        position
        for name, fraction in quantiles.items()
        for position in get_bounding_positions(name, fraction)
    ]
    return (
        stored(
            group_extents.select(
                *group_cols, "count_values", F.inline(F.array(*positions))
            )
        )
        .join(numbered.select("_position", value_col), "_position")
        .groupBy(*group_cols, "count_values")
        .agg(*[interpolate_quantile(name) for name in quantiles])
    )

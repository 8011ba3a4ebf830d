"""Pairwise co-occurrence counts: the number of groups that each pair of members shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.operators.joins import skew_join, spread

TILE_SIZE = 256


def shared_group_counts(
    memberships: DataFrame, group_col: str, member_col: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Count the groups ``shared`` by each co-occurring pair of members, with ``first`` < ``second``.

    This is a tiled sparse matrix product of ``memberships``, which must be distinct, with its transpose.
    Large groups are hashed into slices of about ``tile_size`` members and each pair of slices forms one
    tile, so no task holds an entire large group. Identical tiles, such as those from groups with the same
    members, are deduplicated into one weighted tile before being exploded. Every generated pair
    contributes to an output row, so there are no candidate pairs to discard later.
    """
    slice_counts = (
        memberships.groupBy(group_col)
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
        .select(group_col, F.ceil(F.col("size") / tile_size).alias("slices"))
    )
    own_slice = F.col("own")
    other_slice = F.col("other")

    def collect_members(slice_id: Column) -> Column:
        return F.sort_array(
            F.collect_list(F.when(own_slice == slice_id, F.col(member_col)))
        )

    tiles = (
        skew_join(memberships.select(group_col, member_col), slice_counts, group_col)
        .withColumn("own", F.pmod(F.xxhash64(member_col), "slices"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .groupBy(
            group_col,
            F.least(own_slice, other_slice),
            F.greatest(own_slice, other_slice),
        )
        .agg(
            collect_members(F.least(own_slice, other_slice)).alias("rows"),
            collect_members(F.greatest(own_slice, other_slice)).alias("columns"),
        )
        .groupBy("rows", "columns")
        .agg(F.count("*").alias("weight"))
    )
    return (
        spread(tiles, "rows", "columns")
        .withColumn("diagonal", F.col("rows") == F.col("columns"))
        .select("weight", "diagonal", "columns", F.explode("rows").alias("row"))
        .select("weight", "diagonal", "row", F.explode("columns").alias("column"))
        .filter(~F.col("diagonal") | (F.col("row") < F.col("column")))
        .groupBy(
            F.least("row", "column").alias("first"),
            F.greatest("row", "column").alias("second"),
        )
        .agg(F.sum("weight").alias("shared"))
    )


def symmetrize_pairs(pairs: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Emit each (``first``, ``second``) pair in both directions, preserving the other columns."""

    def build_directed_pair(from_col: str, to_col: str) -> Column:
        return F.struct(
            F.col(from_col).alias(source_col), F.col(to_col).alias(target_col)
        )

    other_columns = [
        column for column in pairs.columns if column not in ("first", "second")
    ]
    return pairs.select(
        F.inline(
            F.array(
                build_directed_pair("first", "second"),
                build_directed_pair("second", "first"),
            )
        ),
        *other_columns,
    )

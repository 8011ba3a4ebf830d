"""Frequent itemset mining using pattern growth over projected baskets.

Spark's built-in FP-growth serialises its trees recursively, so a basket with a few hundred frequent
items causes a stack overflow on the executor. Here, each tree level is a DataFrame built by aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.operators.joins import explode_range, skew_join, union_all
from courselake.sources.scratch import Store, scratch_space, stored

_SUFFIXES_PER_BLOCK = 64


def find_frequent_itemsets(
    memberships: DataFrame, basket_col: str, item_col: str, min_count: int
) -> DataFrame:
    """Find all itemsets of two or more items that occur in at least ``min_count`` baskets.

    Returns each itemset's ``items`` in ascending order and its support ``count``.

    ``memberships`` must be deduplicated. For each frequent itemset found so far, the baskets containing
    it are projected to their ``tail``: the items that sort after it and are still frequent with it.
    Identical tails are merged into one weighted row. Infrequent items are pruned first, so the size of
    a collected basket never exceeds the number of frequent items.
    """
    with scratch_space(memberships.sparkSession) as store:
        return stored(
            _grow_itemsets(memberships, basket_col, item_col, min_count, store)
        )


def _grow_itemsets(
    memberships: DataFrame, basket_col: str, item_col: str, min_count: int, store: Store
) -> DataFrame:
    frequent_items = store(
        memberships.groupBy(item_col).count().filter(F.col("count") >= min_count)
    )
    baskets = (
        skew_join(memberships, frequent_items, item_col, "semi")
        .groupBy(basket_col)
        .agg(F.sort_array(F.collect_list(item_col)).alias("tail"))
        .select(F.slice("tail", 1, 0).alias("prefix"), "tail", F.lit(1).alias("weight"))
    )
    projected = store(_project_baskets(baskets))
    levels = []
    while not levels or not projected.isEmpty():
        extensions = store(
            projected.select("prefix", "weight", F.explode("tail").alias("item"))
            .groupBy("prefix", "item")
            .agg(F.sum("weight").alias("count"))
            .filter(F.col("count") >= min_count)
        )
        levels.append(
            extensions.select(
                F.array_append("prefix", F.col("item")).alias("items"), "count"
            )
        )
        with_extensions = skew_join(
            projected,
            extensions.groupBy("prefix").agg(F.collect_list("item").alias("viable")),
            "prefix",
        )
        projected = store(
            _project_baskets(
                with_extensions.withColumn("tail", F.array_intersect("tail", "viable"))
            )
        )
    return union_all(levels)


def _project_baskets(baskets: DataFrame) -> DataFrame:
    return (
        explode_suffixes(baskets)
        .groupBy("prefix", "tail")
        .agg(F.sum("weight").alias("weight"))
    )


def explode_suffixes(baskets: DataFrame) -> DataFrame:
    """For each ``tail`` item except the last, append it to ``prefix`` and keep the items after it as the new tail.

    The total size of the suffixes is quadratic in the tail length, so long tails are split across tasks.
    """
    tail_length = F.size("tail")
    index = F.col("index")
    extendable = baskets.select("prefix", "tail", "weight").filter(tail_length > 1)
    return explode_range(
        extendable, F.lit(0), tail_length - 2, "index", _SUFFIXES_PER_BLOCK
    ).select(
        F.array_append("prefix", F.col("tail")[index]).alias("prefix"),
        F.slice("tail", index + 2, tail_length).alias("tail"),
        "weight",
    )

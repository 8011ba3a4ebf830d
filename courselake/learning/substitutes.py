"""Recommend substitute trainers for each course from existing teaching assignments.

Uses collaborative filtering with MinHash clustering (Das, Datar, Garg and Rajaram, 2007). Each hash
function assigns a course to the bucket (``pool``) of one of its trainers, so courses with similar
trainer sets share many buckets. Each of a course's buckets contributes its most active trainers not
yet on that course as candidates, and their votes are summed. There is no pairwise comparison of
courses or trainers, so the cost stays linear even for a course with a third of all trainers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.learning.evaluation import is_held_out, report_quality
from courselake.operators.joins import explode_range, skew_join
from courselake.operators.latest import get_top_n_per_key
from courselake.operators.ranking import with_global_row_number
from courselake.schemas import REF, TRAINER
from courselake.sources.catalogue import Catalogue
from courselake.sources.scratch import checkpoint
from courselake.sources.warehouse import Warehouse

HASH_FUNCTIONS = 16

# Fallback bucket containing every course. Its candidates, the most active trainers overall, fill any remaining ranks.
_GLOBAL_BUCKET = 0
# Activity weight that each course splits among its trainers. Integer weights make sums order-independent.
_ACTIVITY_SCALE = 1_000_000


def generate_candidates(assignments: DataFrame, count: int) -> DataFrame:
    """Return each course's candidate trainers with ``votes`` and, for global bucket candidates, ``popularity``."""
    bucket, size = F.col("pool"), F.col("size")
    minhashes = [
        F.min_by(F.xxhash64(TRAINER), F.xxhash64(F.lit(seed), TRAINER))
        for seed in range(HASH_FUNCTIONS)
    ]
    buckets = F.array_distinct(F.array(F.lit(_GLOBAL_BUCKET), *minhashes))
    course_buckets = checkpoint(
        assignments.groupBy(REF).agg(F.count("*").alias("size"), buckets.alias("pools"))
    )
    activity = (
        skew_join(assignments, course_buckets, REF)
        .withColumn("pool", F.explode("pools"))
        .groupBy(bucket, TRAINER)
        .agg(
            F.sum(
                F.when(bucket == _GLOBAL_BUCKET, 1).otherwise(
                    F.ceil(_ACTIVITY_SCALE / size)
                )
            ).alias("activity")
        )
    )
    ranked = with_global_row_number(
        activity, [bucket, F.desc("activity"), TRAINER], "position"
    )
    bucket_ranges = ranked.groupBy(bucket).agg(
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        F.sum("activity").alias("pool_activity"),
    )
    # A course's own trainers occupy at most ``size`` positions, so this covers ``count`` others if the bucket has them.
    last_position = F.least("last", F.col("first") + size + count - 1)
    course_ranges = skew_join(
        course_buckets.select(REF, size, F.explode("pools").alias("pool")),
        bucket_ranges,
        "pool",
    )
    positions = explode_range(course_ranges, F.col("first"), last_position, "position")
    return (
        skew_join(
            positions.select(REF, "pool_activity", "position"), ranked, "position"
        )
        .groupBy(REF, TRAINER)
        .agg(
            F.round(
                F.sum(
                    F.when(
                        bucket != _GLOBAL_BUCKET,
                        F.col("activity") / F.col("pool_activity"),
                    )
                ),
                9,
            ).alias("votes"),
            F.max(F.when(bucket == _GLOBAL_BUCKET, F.col("activity"))).alias(
                "popularity"
            ),
        )
        .join(assignments, [REF, TRAINER], "anti")
    )


def select_top_candidates(
    candidates: DataFrame, count: int, *score_cols: str
) -> DataFrame:
    order = [*map(F.desc_nulls_last, score_cols), TRAINER]
    return get_top_n_per_key(candidates, [REF], order, count, "suggestion_rank").select(
        REF, "suggestion_rank", TRAINER
    )


def suggest_substitutes(
    assignments: DataFrame, warehouse: Warehouse, count: int
) -> DataFrame:
    """Generate suggestions from the training split and report recall on the held-out assignments."""
    assignments = checkpoint(
        assignments.withColumn("held_out", is_held_out(TRAINER, REF))
    )
    training = assignments.filter(~F.col("held_out")).drop("held_out")
    candidates = checkpoint(generate_candidates(training, count))
    suggestions = select_top_candidates(candidates, count, "votes", "popularity")
    baseline = select_top_candidates(candidates, count, "popularity").withColumnRenamed(
        "suggestion_rank", "baseline_rank"
    )

    eval_pairs = assignments.filter("held_out")
    for key in (REF, TRAINER):
        eval_pairs = skew_join(eval_pairs, training.select(key).distinct(), key, "semi")
    report_quality(
        warehouse,
        "substitute_trainers",
        "share_suggested",
        eval_pairs.join(suggestions, [REF, TRAINER], "left").join(
            baseline, [REF, TRAINER], "left"
        ),
        model=F.try_divide(F.count("suggestion_rank"), F.count("*")),
        baseline=F.try_divide(F.count("baseline_rank"), F.count("*")),
    )
    return suggestions


def substitute_trainer_suggestions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    count: int = 5,
) -> DataFrame:
    """Suggest substitute trainers for each course, ranked best first.

    Returns ``count`` rows per course, or fewer if there are not enough trainers. Trainers assigned to
    the course in the training split are excluded.
    """
    return suggest_substitutes(
        Catalogue(spark, data_dir).teaching(REF), Warehouse(spark, warehouse_dir), count
    )

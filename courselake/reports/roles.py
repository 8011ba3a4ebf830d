"""Job role reports: training supply per role and associations between roles."""

from __future__ import annotations

import math
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.dates import date_or_today
from courselake.functions.measures import (
    count_distinct_non_empty,
    set_fingerprint,
    sorted_set,
)
from courselake.functions.text import is_non_empty
from courselake.operators.itemsets import find_frequent_itemsets
from courselake.operators.joins import skew_join
from courselake.operators.latest import get_top_n_per_key
from courselake.operators.pairs import symmetrize_pairs, shared_group_counts
from courselake.operators.ranking import compute_exact_quantiles
from courselake.operators.similarity import find_similar_items
from courselake.schemas import FEE, REF, ROLE, RUN_START, UEN
from courselake.sources.catalogue import Catalogue
from courselake.sources.scratch import checkpoint


def compute_supply_by_role(
    roles: DataFrame, courses: DataFrame, runs: DataFrame, as_of: date
) -> DataFrame:
    """Compute each role's course count, provider count, median fee and runs starting on or after ``as_of``."""
    upcoming_runs = (
        runs.filter(F.col(RUN_START) >= F.lit(as_of))
        .groupBy(REF)
        .agg(F.count("*").alias("upcoming"))
    )
    role_courses = checkpoint(
        skew_join(roles, courses.join(upcoming_runs, REF, "left"), REF)
    )
    totals = role_courses.groupBy(ROLE).agg(
        F.count("*").alias("count_courses"),
        count_distinct_non_empty(UEN).alias("count_providers"),
        F.sum(F.zeroifnull("upcoming")).alias("count_upcoming_runs"),
    )
    medians = compute_exact_quantiles(
        role_courses, [ROLE], FEE, {"median_fee": 0.5}, row_id=REF
    )
    return totals.join(medians, ROLE, "left").select(
        ROLE, "count_courses", "count_providers", "median_fee", "count_upcoming_runs"
    )


def job_role_supply(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Report the training supply for each job role: courses, providers, median fee and upcoming runs.

    Returns one row per role, using exact string matching. A course counts towards every role it has ever listed.
    """
    catalogue = Catalogue(spark, data_dir)
    courses = catalogue.courses(FEE, UEN)
    runs = catalogue.runs(REF, RUN_START)
    return compute_supply_by_role(
        catalogue.roles(), courses, runs, date_or_today(as_of)
    )


def rank_role_associations(roles: DataFrame, count: int) -> DataFrame:
    """Return each role's top ``count`` related roles by lift, requiring at least two shared courses.

    Roles with identical course sets form an equivalence class (the ``kind`` column). Pairs are counted
    between classes, which avoids a pair explosion when a few courses list very many roles. Each class
    contributes as candidates only the roles that could win the tie-break.
    """
    roles = checkpoint(roles)
    total_courses = roles.select(REF).distinct().count()
    role_stats = roles.groupBy(ROLE).agg(
        F.count("*").alias("courses"), set_fingerprint(REF).alias("kind")
    )
    role_stats = checkpoint(role_stats.filter(F.col("courses") >= 2))
    # Keep one extra candidate because self-matches are filtered out later.
    candidates = checkpoint(
        get_top_n_per_key(role_stats, ["kind"], [ROLE], count + 1, "place")
    )
    representatives = candidates.filter(F.col("place") == 1)

    cross_class_pairs = symmetrize_pairs(
        shared_group_counts(skew_join(roles, representatives, ROLE), REF, "kind"),
        "kind",
        "related_kind",
    )
    shared_count = F.col("count_shared_courses")
    pairs = cross_class_pairs.union(
        representatives.select("kind", "kind", "courses")
    ).withColumnRenamed("shared", "count_shared_courses")
    pairs = skew_join(
        pairs,
        candidates.toDF("related_role", "related_courses", "related_kind", "place"),
        "related_kind",
    )
    # For a given role, lift is proportional to this ratio. Its 25 decimal places distinguish any two
    # fractions of counts below 10^12, which double precision cannot.
    ratio = shared_count.cast("decimal(25, 12)") / F.col("related_courses").cast(
        "decimal(12, 0)"
    )
    order_by = [ratio.desc(), shared_count.desc(), "related_role"]
    lift = (
        shared_count.cast("double")
        * total_courses
        / (F.col("courses").cast("double") * F.col("related_courses"))
    )
    top_pairs = get_top_n_per_key(
        pairs.filter(shared_count >= 2), ["kind"], order_by, count + 1, "place"
    )
    related_roles = skew_join(
        role_stats, top_pairs, "kind", condition=F.col(ROLE) != F.col("related_role")
    )
    return get_top_n_per_key(
        related_roles, [ROLE], order_by, count, "related_rank"
    ).select(ROLE, "related_rank", "related_role", shared_count, lift.alias("lift"))


def related_job_roles(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Report the most strongly associated roles for each job role.

    Roles are ranked by lift: the number of courses listing both, divided by the number expected by chance.
    """
    return rank_role_associations(Catalogue(spark, data_dir).roles(), count)


def find_frequent_role_sets(
    roles: DataFrame, min_courses: int, min_share: float
) -> DataFrame:
    """Find all sets of two or more roles whose support meets both ``min_courses`` and ``min_share``."""
    roles = checkpoint(roles)
    total_courses = roles.select(REF).distinct().count()
    min_support = max(min_courses, math.ceil(Fraction(str(min_share)) * total_courses))
    return find_frequent_itemsets(roles, REF, ROLE, min_support).select(
        F.col("items").alias("job_roles"),
        F.size("items").alias("bundle_size"),
        F.col("count").alias("count_courses"),
        (F.col("count") / total_courses).alias("course_share"),
    )


def frequent_role_bundles(
    spark: SparkSession,
    data_dir: str,
    *,
    min_courses: int = 3,
    min_share: float = 0.001,
) -> DataFrame:
    """Report all sets of job roles that frequently co-occur in courses, with no limit on set size.

    Returns one row per set listed by at least ``min_courses`` courses and by at least ``min_share`` of the
    courses that have a role. Subsets of a frequent set are also included.
    """
    return find_frequent_role_sets(
        Catalogue(spark, data_dir).roles(), min_courses, min_share
    )


def find_alternative_courses(
    roles: DataFrame, courses: DataFrame, count: int
) -> DataFrame:
    """For each course, find up to ``count`` courses from other providers with role Jaccard similarity >= 0.5."""
    items = (
        roles.groupBy(REF)
        .agg(sorted_set(ROLE).alias("tokens"))
        .join(courses.filter(is_non_empty(UEN)), REF)
        .withColumnsRenamed({REF: "item", UEN: "owner"})
    )
    return find_similar_items(items, count).toDF(
        REF, "alternative_reference", "role_overlap"
    )


def alternative_courses(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Report courses from other providers that cover similar job roles.

    Returns up to ``count`` rows per course. ``role_overlap`` is the Jaccard similarity of the role sets and
    is always at least 0.5. The search is approximate: it has no false positives, but may miss a few
    matches, including the closest ones.
    """
    catalogue = Catalogue(spark, data_dir)
    return find_alternative_courses(catalogue.roles(), catalogue.courses(UEN), count)

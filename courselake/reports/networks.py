"""Graph reports: trainer identity resolution, co-teaching networks and links between providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.identity import ID_LENGTH
from courselake.functions.text import is_non_empty, strip
from courselake.operators.graphs import (
    connected_components,
    breadth_first_search,
    team_pagerank,
)
from courselake.operators.joins import skew_join
from courselake.operators.pairs import shared_group_counts
from courselake.schemas import ID_NUMBER, REF, RUN, TRAINER, TRAINER_NAME, UEN
from courselake.sources.catalogue import Catalogue
from courselake.sources.scratch import checkpoint, stored


def resolve_trainer_identities(trainers: DataFrame) -> DataFrame:
    """Cluster UUIDs that are transitively linked by a full ID number, or by both email and name.

    UUIDs that share a match key each get an edge to the smallest of them, rather than pairwise edges.
    """
    identities = checkpoint(
        trainers.select(TRAINER, ID_NUMBER, "trainer_email", TRAINER_NAME).distinct()
    )
    email = F.lower(strip("trainer_email"))
    name = F.lower(strip(TRAINER_NAME))
    match_keys = F.array(
        F.when(F.length(ID_NUMBER) == ID_LENGTH, F.array(F.lower(ID_NUMBER))),
        F.when(is_non_empty(email) & is_non_empty(name), F.array(email, name)),
    )
    trainer_keys = identities.select(
        F.col(TRAINER).alias("first"),
        F.explode(F.array_compact(match_keys)).alias("clue"),
    )
    edges = skew_join(
        trainer_keys,
        trainer_keys.groupBy("clue").agg(F.min("first").alias("second")),
        "clue",
    )

    components = connected_components(edges).withColumnRenamed("node", TRAINER)
    labelled_df = (
        identities.select(TRAINER).distinct().join(components, TRAINER, "left")
    )
    labelled_df = labelled_df.withColumn("component", F.coalesce("component", TRAINER))
    clusters = labelled_df.groupBy("component").agg(
        F.min(TRAINER).alias("person_uuid"), F.count("*").alias("count_uuids")
    )
    return skew_join(labelled_df, clusters, "component").drop("component")


def trainer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the trainer UUIDs that belong to the same person.

    One row per UUID, including unmatched ones. ``person_uuid`` is the smallest UUID in the cluster.
    Colleagues share email addresses, so an email alone is not a match.
    """
    return resolve_trainer_identities(Catalogue(spark, data_dir).people())


def coteaching_influence(
    spark: SparkSession, data_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each trainer's colleague count and PageRank in the co-teaching graph.

    One row per trainer with at least one colleague. Edges are weighted by the number of shared runs,
    and the scores sum to 1.
    """
    assignments = Catalogue(spark, data_dir).teaching(RUN)
    scores = team_pagerank(
        assignments, RUN, TRAINER, iterations=iterations, damping=damping
    )
    return scores.withColumnsRenamed(
        {"neighbours": "count_colleagues", "score": "influence"}
    )


def get_provider_trainers(assignments: DataFrame, courses: DataFrame) -> DataFrame:
    """Return the distinct (trainer, provider) pairs from teaching assignments."""
    return (
        skew_join(assignments, courses.filter(is_non_empty(UEN)), REF)
        .select(TRAINER, UEN)
        .distinct()
    )


def compute_trainer_overlaps(provider_trainers: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of trainer sets for each pair of providers that share a trainer."""
    provider_trainers = stored(provider_trainers)
    trainer_counts = provider_trainers.groupBy(UEN).count()
    pairs = shared_group_counts(provider_trainers, TRAINER, UEN).toDF(
        "first_uen", "second_uen", "count_shared_trainers"
    )
    for side in ("first", "second"):
        pairs = skew_join(
            pairs, trainer_counts.toDF(f"{side}_uen", f"{side}_staff"), f"{side}_uen"
        )
    shared_count = F.col("count_shared_trainers")
    return pairs.withColumn(
        "staff_overlap",
        shared_count / (F.col("first_staff") + F.col("second_staff") - shared_count),
    )


def provider_shared_trainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of providers that share trainers.

    One row per pair with at least one trainer in common, with the smaller UEN first.
    """
    catalogue = Catalogue(spark, data_dir)
    return compute_trainer_overlaps(
        get_provider_trainers(catalogue.teaching(REF), catalogue.courses(UEN))
    )


def compute_hops_from_largest_provider(
    assignments: DataFrame, courses: DataFrame
) -> DataFrame:
    """Compute each provider's hop count, via shared trainers, from the provider with the most courses."""
    courses = checkpoint(courses.filter(is_non_empty(UEN)))
    providers = courses.groupBy(UEN).count()
    largest_provider = providers.orderBy(F.desc("count"), UEN).limit(1)
    distances = breadth_first_search(
        largest_provider, get_provider_trainers(assignments, courses), TRAINER, UEN
    )
    return providers.join(distances, UEN, "left").select(
        UEN, "hops", F.col("via").alias("via_uen")
    )


def provider_network_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's shortest-path distance to the largest provider in the shared-trainer graph.

    One row per provider. ``hops`` is NULL if the provider is unreachable, and ``via_uen`` is the next
    provider on a shortest path to the largest one.
    """
    catalogue = Catalogue(spark, data_dir)
    return compute_hops_from_largest_provider(
        catalogue.teaching(REF), catalogue.courses(UEN)
    )

"""Connected components, breadth-first search and PageRank implemented as iterative joins.

Iterations are checkpointed to shared storage to keep query plans small and limit recomputation after executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselake.functions.measures import set_fingerprint
from courselake.operators.joins import skew_join, union_all
from courselake.operators.pairs import symmetrize_pairs, shared_group_counts
from courselake.sources.scratch import Store, checkpoint, scratch_space, stored

# Teams up to this size are expanded into pairwise edges. Larger teams are aggregated at team level.
LARGE_TEAM_THRESHOLD = 32

_ITERATIONS_PER_CHECKPOINT = 4
_LEVELS_PER_UNION = 32
# Reuse the hash seed so a hub adopts its neighbourhood's minimum hash in one step and absorbs the rest in the next.
_STEPS_PER_HASH = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to every ``node`` in the (``first``, ``second``) edge list, ignoring self-loops.

    Two nodes share a component if and only if a path connects them. Each step contracts every node
    into the node with the smallest hash among itself and its neighbours. This shrinks the graph by a
    constant factor on average, so even a long chain converges in O(log n) steps (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020).
    """
    with scratch_space(edges.sparkSession) as store:
        contractions: list[DataFrame] = []
        edges = store(_deduplicate_edges(edges))
        labels = edges.select(
            F.col("first").alias("node"), F.col("first").alias("component")
        ).limit(0)
        while not edges.isEmpty():
            contractions.append(
                store(
                    _select_representatives(
                        edges, seed=len(contractions) // _STEPS_PER_HASH
                    )
                )
            )
            for endpoint in ("first", "second"):
                edges = skew_join(
                    edges,
                    contractions[-1].withColumnRenamed("node", endpoint),
                    endpoint,
                )
                edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
            edges = store(_deduplicate_edges(edges))
        for representatives in reversed(contractions):
            labels = skew_join(
                representatives,
                labels.withColumnRenamed("node", "leader"),
                "leader",
                "left",
            )
            labels = labels.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        return stored(labels)


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    candidates = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("leader"),
        )
        for endpoint in ("node", "neighbour")
    ]
    representatives = (
        symmetrize_pairs(edges, "node", "neighbour")
        .groupBy("node")
        .agg(F.min(F.least(*candidates)).alias("winner"))
    )
    return representatives.select("node", "winner.leader")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    sorted_endpoints = [
        F.least("first", "second").alias("first"),
        F.greatest("first", "second").alias("second"),
    ]
    return (
        edges.filter(F.col("first") != F.col("second"))
        .select(*sorted_endpoints)
        .distinct()
    )


def breadth_first_search(
    source_nodes: DataFrame, memberships: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Run a breadth-first search in which members that share a group are neighbours.

    Returns each member reachable from ``source_nodes`` with its distance, ``hops``, and its smallest
    predecessor on a shortest path, ``via``. Each step traverses the bipartite graph from members to
    groups and back, so pairwise edges within a group are never generated.
    """
    shared_groups = memberships.groupBy(group_col).count().filter(F.col("count") > 1)
    with scratch_space(source_nodes.sparkSession) as store:
        links = store(skew_join(memberships, shared_groups, group_col, "semi"))
        null_predecessor = F.lit(None).cast(source_nodes.schema[member_col].dataType)
        levels = [
            store(
                source_nodes.select(
                    member_col, F.lit(0).alias("hops"), null_predecessor.alias("via")
                )
            )
        ]
        hops = 0
        while not levels[-1].isEmpty():
            hops += 1
            frontier_groups = skew_join(
                links, levels[-1].select(member_col), member_col, "semi"
            )
            frontier_groups = frontier_groups.groupBy(group_col).agg(
                F.min(member_col).alias("via")
            )
            neighbours = (
                skew_join(links, frontier_groups, group_col)
                .groupBy(member_col)
                .agg(F.min("via").alias("via"))
            )
            # Any visited neighbour of the frontier is in the last two levels, so only those need checking.
            unvisited = neighbours.join(union_all(levels[-2:]), member_col, "anti")
            levels.append(
                store(unvisited.select(member_col, F.lit(hops).alias("hops"), "via"))
            )
            if len(levels) > _LEVELS_PER_UNION:
                levels = [store(union_all(levels[:-2])), *levels[-2:]]
        return stored(union_all(levels))


def team_pagerank(
    memberships: DataFrame,
    team_col: str,
    member_col: str,
    *,
    iterations: int,
    damping: float,
    largest_team: int = LARGE_TEAM_THRESHOLD,
) -> DataFrame:
    """Compute the degree (``neighbours``) and PageRank ``score`` of each member with at least one teammate.

    The edge weight between two members is the number of teams they share. Teams with up to
    ``largest_team`` members are expanded into weighted edges. Larger teams would need quadratically
    many edges, so their contributions are summed per team and each member receives the total minus
    its own contribution, which gives exactly the same result.
    """
    memberships = memberships.select(
        F.col(team_col).alias("team"), F.col(member_col).alias("node")
    )
    with scratch_space(memberships.sparkSession) as store:
        scores = _pagerank(memberships, iterations, damping, largest_team, store)
        return stored(scores.withColumnRenamed("node", member_col))


def _pagerank(
    memberships: DataFrame,
    iterations: int,
    damping: float,
    largest_team: int,
    store: Store,
) -> DataFrame:
    team_sizes = (
        memberships.groupBy("team")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    members_with_size = store(skew_join(memberships, team_sizes, "team"))
    large_team_members_with_size = members_with_size.filter(
        F.col("size") > largest_team
    )
    large_team_members = large_team_members_with_size.drop("size")
    has_large_teams = not large_team_members.isEmpty()

    pairs = shared_group_counts(
        members_with_size.filter(F.col("size") <= largest_team), "team", "node"
    )
    team_edges = large_team_members.withColumn("shared", F.lit(1))
    self_corrections = large_team_members.groupBy("node").agg(
        F.col("node").alias("target"), (-F.count("*")).alias("shared")
    )
    weighted_degrees = store(
        members_with_size.groupBy("node").agg(
            F.sum(F.col("size") - 1).alias("strength")
        )
    )
    # Each edge points to either a ``target`` node or a ``team`` aggregate.
    edges = skew_join(
        union_all(
            [symmetrize_pairs(pairs, "node", "target"), self_corrections, team_edges]
        ),
        weighted_degrees,
        "node",
    )
    edges = store(
        edges.select(
            "node",
            "target",
            "team",
            (F.col("shared") / F.col("strength")).alias("share"),
        )
    )
    recipients = union_all(
        [
            large_team_members,
            weighted_degrees.select("node", F.col("node").alias("target")),
        ]
    )

    num_nodes = max(weighted_degrees.count(), 1)
    scores = weighted_degrees.select("node", F.lit(1 / num_nodes).alias("score"))
    for iteration in range(1, iterations + 1):
        inflows = skew_join(edges, scores, "node").groupBy("target", "team")
        inflows = inflows.agg(F.sum(F.col("share") * F.col("score")).alias("inflow"))
        if has_large_teams:
            node_inflows = skew_join(
                recipients, inflows, ["target", "team"], nulls_match=True
            )
            inflows = node_inflows.groupBy(F.col("node").alias("target")).agg(
                F.sum("inflow").alias("inflow")
            )
        score = (1 - damping) / num_nodes + damping * F.col("inflow")
        scores = inflows.select(F.col("target").alias("node"), score.alias("score"))
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)

    links = edges.filter(F.col("node") != F.col("target")).select("node", "target")
    degree_contributions = (
        _compute_degree_contributions(links, large_team_members_with_size)
        if has_large_teams
        else links.withColumn("gain", F.lit(1))
    )
    degrees = degree_contributions.groupBy("node").agg(
        F.sum("gain").alias("neighbours")
    )
    return degrees.join(scores, "node")


def _compute_degree_contributions(
    links: DataFrame, large_team_members: DataFrame
) -> DataFrame:
    """Return rows whose ``gain`` sums to each node's number of distinct neighbours.

    A node's large teams are ranked by descending size, and each contributes the teammates not already
    counted in an earlier one. That count depends only on ``path``, the fingerprint of the teams so far,
    so it is computed once per path, and a few very large teams produce only a few paths. An edge in
    ``links`` is counted only if its endpoints share no large team.
    """
    size_desc_window = Window.partitionBy("node").orderBy(F.desc("size"), "team")
    team_rank = F.row_number().over(size_desc_window)
    ranked_memberships = checkpoint(
        large_team_members.withColumns(
            {"turn": team_rank, "path": set_fingerprint("team", size_desc_window)}
        )
    )
    overlap_counts = (
        _filter_pairs_sharing_large_team(
            crowd_encounters(ranked_memberships), ranked_memberships
        )
        .groupBy("path")
        .count()
    )
    new_neighbour_count = F.col("size") - 1 - F.zeroifnull("count")
    team_contributions = skew_join(
        ranked_memberships, overlap_counts, "path", "left"
    ).select("node", new_neighbour_count.alias("gain"))

    team_counts = ranked_memberships.groupBy("node").agg(F.max("turn").alias("turns"))
    links_with_counts = skew_join(
        skew_join(links, team_counts, "node"),
        team_counts.toDF("target", "target_turns"),
        "target",
    )
    uncounted_links = links.join(
        _filter_pairs_sharing_large_team(links_with_counts, ranked_memberships),
        ["node", "target"],
        "anti",
    )
    return team_contributions.union(uncounted_links.select("node", F.lit(1)))


def crowd_encounters(ranked_memberships: DataFrame) -> DataFrame:
    """Pair one node per path with each other member of the path's last team, if both have an earlier large team."""
    later_memberships = ranked_memberships.filter(F.col("turn") > 1).withColumn(
        "turns", F.col("turn") - 1
    )
    path_representatives = later_memberships.groupBy("path", "team", "turns").agg(
        F.min("node").alias("node")
    )
    members = later_memberships.select("team", "node", "turns").toDF(
        "team", "target", "target_turns"
    )
    return skew_join(
        members,
        path_representatives,
        "team",
        condition=F.col("node") != F.col("target"),
    ).drop("team")


def _filter_pairs_sharing_large_team(
    pairs: DataFrame, ranked_memberships: DataFrame
) -> DataFrame:
    """Keep pairs that share a team among their first ``turns`` and ``target_turns`` large teams, respectively.

    The lookup enumerates the teams of whichever endpoint has fewer.
    """
    probe_from_node = F.col("turns") <= F.col("target_turns")
    probes = pairs.select(
        "*",
        F.when(probe_from_node, F.col("node")).otherwise(F.col("target")).alias("near"),
        F.when(probe_from_node, F.col("target")).otherwise(F.col("node")).alias("far"),
        F.explode(F.sequence(F.lit(1), F.least("turns", "target_turns"))).alias("turn"),
    )
    probes = skew_join(
        probes,
        ranked_memberships.select(F.col("node").alias("near"), "turn", "team"),
        ["near", "turn"],
    )
    matched = skew_join(
        probes,
        ranked_memberships.select(F.col("node").alias("far"), "team"),
        ["far", "team"],
        "semi",
    )
    return matched.select(*pairs.columns).distinct()

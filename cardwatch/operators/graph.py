"""Algorithms on undirected graphs represented as edge lists with columns ``a`` and ``b``.

Neighbours are only aggregated or joined, never collected into arrays, so a node may have any
degree. Loops that run until convergence materialize each iteration before starting the next.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    xxhash64,
)

from cardwatch.operators.joins import lookup, skewed_lookup
from cardwatch.sources.scratch import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, dropping self-loops and duplicates."""
    both_directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    return edges.where(col("a") != col("b")).select(inline(both_directions)).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with a representative node of its ``component``.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours, then
    contracts the resulting groups. Rehashing in each iteration keeps the iteration count
    logarithmic, even on long chains (Bögeholz, Brand and Todor: In-database connected component
    analysis, 2020).
    """

    def rank_by_hash(endpoint: str, iteration: int) -> Column:
        return struct(
            xxhash64(lit(iteration), endpoint).alias("rank"),
            col(endpoint).alias("node"),
        )

    def relabel(arcs: DataFrame, endpoint: str, labels: DataFrame) -> DataFrame:
        labelled = skewed_lookup(
            arcs, labels.withColumnRenamed("node", endpoint), endpoint, "inner"
        )
        return labelled.withColumn(endpoint, col("component")).drop("component")

    arcs, levels = materialize(_symmetrize_edges(edges)), []
    while not levels or not arcs.isEmpty():
        min_ranked = F.min(
            least(rank_by_hash("a", len(levels)), rank_by_hash("b", len(levels)))
        )
        labels = arcs.groupBy(col("a").alias("node")).agg(
            min_ranked["node"].alias("component")
        )
        levels.append(labels)
        contracted = relabel(relabel(arcs, "a", labels), "b", labels)
        arcs = materialize(contracted.where(col("a") != col("b")).distinct())

    def resolve_labels(coarse: DataFrame, fine: DataFrame) -> DataFrame:
        joined = skewed_lookup(fine, coarse.toDF("component", "final"), "component")
        return joined.select("node", coalesce("final", "component").alias("component"))

    return reduce(resolve_labels, reversed(levels))


def _contract_chains(arcs: DataFrame, sources: DataFrame) -> DataFrame:
    """Extend each arc along its chain to the next junction, summing ``length``.

    A junction is a source or a node of degree greater than 2. Returns the walks as arcs, with
    ``leaves_junction`` flagging those that also start at a junction.

    Uses pointer jumping: each pending walk appends the walk that continues from its end, doubling
    its length. Walks that reach a dead end or cycle without reaching a junction are dropped.
    """
    degrees = (
        arcs.groupBy("b")
        .count()
        .join(sources.withColumnRenamed("node", "b"), "b", "left")
    )
    is_junction = isnotnull("source") | (col("count") > 2)
    walks = materialize(
        skewed_lookup(arcs, degrees, "b", "inner")
        .where(is_junction | (col("count") == 2))
        .select(
            col("a").alias("node"),
            col("b").alias("first_step"),
            col("a").alias("last_step"),
            col("b").alias("end"),
            "length",
            is_junction.alias("arrived"),
        )
    )
    finished = walks.where("arrived")
    # If no walk reaches a junction in an iteration, none of the remaining walks ever will.
    while walks.agg(bool_or("arrived") & ~bool_and("arrived")).first()[0]:
        pending = walks.where("NOT arrived")
        head = pending.alias("head")
        tail = finished.union(pending).alias("tail")
        continues_walk = expr(
            "head.end = tail.node AND head.last_step <> tail.first_step"
        )
        walks = materialize(
            head.join(tail, continues_walk).selectExpr(
                "head.node",
                "head.first_step",
                "tail.last_step",
                "tail.end",
                "head.length + tail.length AS length",
                "tail.arrived",
            )
        )
        finished = finished.union(walks.where("arrived"))
    start_nodes = degrees.select(
        col("b").alias("a"), is_junction.alias("leaves_junction")
    )
    shortcuts = finished.selectExpr("node AS a", "end AS b", "length")
    return skewed_lookup(shortcuts, start_nodes, "a", "inner")


def _candidate_paths(arcs: DataFrame, best_paths: DataFrame) -> DataFrame:
    """Extend the ``best`` path of each arc's end node into a candidate path for its start node."""
    extended_path = col("best").withField(
        "distance", col("best.distance") + col("length")
    )
    joined = skewed_lookup(
        arcs, best_paths.withColumnRenamed("node", "b"), "b", "inner"
    )
    return joined.select(col("a").alias("node"), extended_path.alias("best"))


def _min_path_per_node(*paths: DataFrame) -> DataFrame:
    return (
        reduce(DataFrame.union, paths).groupBy("node").agg(F.min("best").alias("best"))
    )


def _relax_edges(arcs: DataFrame, start: DataFrame) -> DataFrame:
    """Find shortest paths by edge relaxation, materializing only the improved nodes each round."""
    frontier, batches = start, [(start, 1)]
    while not frontier.isEmpty():
        candidates = _min_path_per_node(_candidate_paths(arcs, frontier))
        known_paths = reduce(DataFrame.union, (paths for paths, _ in batches)).toDF(
            "node", "known"
        )
        frontier = materialize(
            lookup(candidates, known_paths, "node", "left_anti", expr("known <= best"))
        )
        batches.append((frontier, 1))
        # Tiered compaction: merging batches with equal round counts keeps the query plan small
        # and rewrites each row only O(log n) times.
        while len(batches) > 1 and batches[-1][1] == batches[-2][1]:
            (newer, rounds), (older, _) = batches.pop(), batches.pop()
            merged = newer.union(older)
            batches.append(
                (
                    materialize(_min_path_per_node(merged)) if rounds >= 4 else merged,
                    2 * rounds,
                )
            )
    return _min_path_per_node(*(paths for paths, _ in batches))


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its ``distance`` for each ``node`` that can reach one.

    ``sources`` must have one row per ``node``, with a ``source`` label. Ties are broken by the
    smallest label.

    Pruning dead ends and contracting chains by pointer jumping leaves a smaller graph of
    junctions. This repeats while the graph shrinks enough, so trees and chains of any length and
    branching take a logarithmic number of steps. Only the remaining core needs edge relaxation.
    """
    arcs = materialize(
        _symmetrize_edges(edges).withColumn("length", lit(1).cast("long"))
    )
    levels = []
    arc_count, prev_arc_count = arcs.count(), math.inf
    while 0 < arc_count < 0.8 * prev_arc_count:
        levels.append(materialize(_contract_chains(arcs, sources)))
        shortcuts = levels[-1].where("leaves_junction AND a <> b").groupBy("a", "b")
        arcs = materialize(shortcuts.agg(F.min("length").alias("length")))
        non_source_arcs = arcs.join(
            sources.withColumnRenamed("node", "a"), "a", "left_anti"
        )
        arc_count, prev_arc_count = non_source_arcs.count(), arc_count

    initial_path = struct(lit(0).cast("long").alias("distance"), "source")
    best_paths = sources.select("node", initial_path.alias("best"))
    if arc_count:
        best_paths = _relax_edges(arcs, best_paths)
    for walks in reversed(levels):
        best_paths = materialize(
            _min_path_per_node(best_paths, _candidate_paths(walks, best_paths))
        )
    return best_paths.select("node", "best.*")


def propagate_scores(
    edges: DataFrame, steps: int, restart: float
) -> dict[str, DataFrame]:
    """Propagate scores over a bipartite graph whose edges connect ``a`` nodes to ``b`` nodes.

    Each distinct edge carries the ``seed`` of its ``a`` node; ``b`` nodes have seed 0. Scores are
    initialized to the seeds. Each step sets a node's score to
    ``restart * seed + (1 - restart) * mean(neighbour scores)``. Returns a DataFrame per side with
    ``node``, ``degree`` and the final ``score``.

    Each side depends only on the other, so one pass over the edges propagates the scores of two
    consecutive steps, and the next pass propagates them back. ``edges`` should be materialized:
    the passes form a single query plan that reuses the two shuffles of the edges.
    """
    if steps < 1:
        raise ValueError("scores need at least one step to spread")
    degree = count("*").alias("degree")
    seed = F.max("seed")
    restart_terms = {"a": restart * seed, "b": lit(0.0)}
    source, target = "a", "b"
    scores = {
        "a": edges.groupBy("a").agg(
            degree, seed.alias("score"), restart_terms["a"].alias("next")
        )
    }
    for step in range(1, steps + 1):
        if step == steps:
            # Both outputs depend on this result and would otherwise recompute the earlier passes.
            scores[source] = materialize(scores[source])
        score_aggregates = [
            (restart_terms[target] + (1 - restart) * avg(name)).alias(name)
            for name in ("score", "next")
        ]
        messages = skewed_lookup(edges, scores[source].drop("degree"), source, "inner")
        scores[target] = messages.groupBy(target).agg(degree, *score_aggregates)
        source, target = target, source
    return {
        side: scores[side]
        .select(side, "degree", score_col)
        .toDF("node", "degree", "score")
        for side, score_col in ((source, "score"), (target, "next"))
    }

"""Iterative graph algorithms implemented as DataFrame joins, with a reliable checkpoint after every pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.operators.joins import fits_broadcast, lookup_join
from stayledger.session import checkpointed

_STEPS_PER_CHECKPOINT = 6


def find_roots(edges: DataFrame) -> DataFrame:
    """Add the ``root`` and ``depth`` of each ``node`` that has a ``parent`` in a forest.

    Uses pointer jumping: each pass replaces a node's known ancestor with that ancestor's own, doubling the distance
    covered, so a chain of a million edges takes twenty passes. The graph must be acyclic.
    """
    paths = checkpointed(
        edges.withColumns(
            {"root": F.col("parent"), "depth": F.lit(1), "settled": F.lit(False)}
        )
    )
    can_broadcast = fits_broadcast(paths)
    while not (unresolved_paths := paths.filter(~F.col("settled"))).isEmpty():
        ancestors = paths.select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "settled").alias("onward"),
        )
        extended_paths = lookup_join(
            unresolved_paths, ancestors, ["root"], "left", small=can_broadcast
        ).select(
            "node",
            "parent",
            F.coalesce("onward.root", "root").alias("root"),
            (F.col("depth") + F.coalesce("onward.depth", F.lit(0))).alias("depth"),
            F.coalesce("onward.settled", F.lit(True)).alias("settled"),
        )
        paths = checkpointed(
            paths.filter("settled")
            .unionByName(extended_paths)
            .hint("rebalance", "node")
        )
    return paths.drop("settled")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score``, given one edge with a ``weight`` per ``source`` and ``target``.

    The scores sum to 1, with an L1 error of at most ``tolerance``. Dangling nodes distribute their score
    uniformly. The uniform base score only scales the fixed point, so it can stay constant for several
    iterations, which then run as one plan. Renormalising the scores in between speeds up convergence.
    """
    node_count = nodes.count()
    transitions = checkpointed(_build_transitions(nodes, edges))
    transitions = (
        F.broadcast(transitions) if fits_broadcast(transitions) else transitions
    )
    scores = nodes.select("node", F.lit(1 / max(node_count, 1)).alias("score"))
    base_score = (1 - damping) / max(node_count, 1)
    error = 1.0
    while node_count and error > tolerance:
        for _ in range(_STEPS_PER_CHECKPOINT):
            scores = _step(scores, transitions, damping, base_score)
        scores = checkpointed(scores)
        score = F.col("score")
        prev_score = F.col("before")
        total, prev_total, delta = scores.agg(
            F.sum(score), F.sum(prev_score), F.sum(F.abs(score - prev_score))
        ).first()
        propagated_fraction = (total - base_score * node_count) / prev_total
        base_score = (1 - propagated_fraction) / node_count
        error = 2 * delta / total * damping / (1 - damping)
        scores = scores.select("node", (score / total).alias("score"))
    return scores


def _build_transitions(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each edge's transition probability as ``share``, plus null-share self-loops that retain every node."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    prob = F.col("weight") / F.col("outgoing")
    transitions = edges.join(out_weights, "source").select(
        F.col("source").alias("node"), "target", prob.alias("share")
    )
    return transitions.unionByName(
        nodes.select("node", F.col("node").alias("target")), allowMissingColumns=True
    )


def _step(
    scores: DataFrame, transitions: DataFrame, damping: float, base_score: float
) -> DataFrame:
    score = F.col("score")
    return (
        scores.join(transitions, "node")
        .groupBy(F.col("target").alias("node"))
        .agg(
            (F.sum(score * F.coalesce("share", F.lit(0))) * damping + base_score).alias(
                "score"
            ),
            F.sum(F.when(F.isnull("share"), score)).alias("before"),
        )
    )

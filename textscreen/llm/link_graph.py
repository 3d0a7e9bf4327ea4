"""Host trust and distrust scores, propagated over the link graph.

Trust propagates forwards from trusted hosts as a personalised PageRank (TrustRank; Gyongyi et al.,
2004). Distrust propagates backwards from blocked hosts to the hosts that link to them
(Anti-TrustRank; Krishnan and Raj, 2006). Both are computed in the same loop, using only Spark SQL
joins and aggregations.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from textscreen.errors import ConfigurationError
from textscreen.operators.skew import SaltedRows, with_group_totals
from textscreen.sources.workspace import CheckpointChain, materialize

DAMPING = 0.85
TOLERANCE = 0.01
STEPS_PER_CHECKPOINT = 5


def host_reputation(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from a seed.

    ``edges`` has ``source`` and ``target``; ``seeds`` has ``host``, ``trust`` and ``distrust``. A
    host's score is its seed weight plus ``damping`` times its incoming contributions, where each
    host splits its score evenly across its edges. Scores are therefore in units of seed weight,
    regardless of graph size. Iteration stops once the bound on the residual is below ``tolerance``
    times the total score.

    Edges are deduplicated, and self-loops and edges with a null endpoint are dropped. If a host has
    several seed rows, the maximum weights are used. Weights that are not positive and finite are
    treated as 0.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ConfigurationError("Damping must be below 1, and the tolerance above 0.")
    salted_edges = SaltedRows(
        materialize(_propagation_edges(edges)), "node", "receiver"
    )
    seed_scores = materialize(_seed_scores(seeds))
    # Also track each node's gain from the last iteration, which bounds all later gains.
    contribs = [
        (damping * col(name) / col("degree")).alias(name) for name in ("score", "gain")
    ]
    scores = seed_scores
    converged = False
    checkpoints = CheckpointChain()
    while not converged:
        for _ in range(STEPS_PER_CHECKPOINT):
            incoming = salted_edges.join(scores).select(
                col("receiver").alias("node"), *contribs
            )
            scores = (
                incoming.unionByName(seed_scores.withColumn("gain", lit(0.0)))
                .groupBy("node")
                .agg(F.sum("score").alias("score"), F.sum("gain").alias("gain"))
            )
        with checkpoints.step():
            scores = materialize(scores)
        above_tolerance = F.sum("gain") * damping / (1 - damping) > tolerance * F.sum(
            "score"
        )
        converged = (
            scores.groupBy("node.kind")
            .agg(above_tolerance.alias("open"))
            .where("open")
            .isEmpty()
        )
    return scores.groupBy("node.host").agg(
        *(
            F.sum(when(col("node.kind") == kind, col("score")).otherwise(0.0)).alias(
                kind
            )
            for kind in ("trust", "distrust")
        )
    )


def _node(kind: str, host_col: str) -> Column:
    return struct(lit(kind).alias("kind"), col(host_col).alias("host"))


def _propagation_edges(edges: DataFrame) -> DataFrame:
    """Build forward edges for trust and reversed edges for distrust, with the sender's ``degree``."""
    links = (
        edges.where(col("source") != col("target"))
        .select("source", "target")
        .distinct()
    )
    edge_structs = [
        struct(_node(kind, src).alias("node"), _node(kind, dst).alias("receiver"))
        for kind, src, dst in (
            ("trust", "source", "target"),
            ("distrust", "target", "source"),
        )
    ]
    directed_edges = materialize(links).select(inline(array(*edge_structs)))
    return with_group_totals(directed_edges, "node", "receiver", degree=(F.sum, lit(1)))


def _seed_scores(seeds: DataFrame) -> DataFrame:
    """Return the initial ``score`` of each seed node, with ``gain`` set to the same value."""
    weights = [
        struct(
            _node(kind, "host").alias("node"), col(kind).cast("double").alias("score")
        )
        for kind in ("trust", "distrust")
    ]
    return (
        seeds.where(col("host").isNotNull())
        .select(inline(array(*weights)))
        .where((col("score") > 0) & (col("score") < math.inf))
        .groupBy("node")
        .agg(F.max("score").alias("score"), F.max("score").alias("gain"))
    )

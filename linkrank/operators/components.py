"""Connected components of a link table, in about log(n) rounds.

Each round gives all nodes a new random order, points every node at the first
of itself and its neighbours, and merges nodes that point at the same one.
Long chains and large stars both shrink by a constant share per round. Each
round is written as a table, so plans stay short and Spark knows the true sizes.
(Checkpoints keep estimates, which every join multiplies: after ten rounds,
planning with them takes longer than the work.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.lineage import set_aside

JOB = "connected_components"


def connected_components(links: DataFrame) -> DataFrame:
    """``links(a, b)`` to ``(node, component)``, one row for each linked node.

    ``component`` is one of the component's nodes. Nulls, self-links and
    repeated links are ignored.
    """
    pairs = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    edges = set_aside(pairs.distinct(), JOB)
    labels = None
    turn = 0
    while not edges.isEmpty():
        turn += 1
        first = [F.struct(F.xxhash64(F.lit(turn), c).alias("h"), F.col(c).alias("to")) for c in ("a", "b")]
        lower = F.least(*first)
        moves = set_aside(
            edges.select(F.explode(F.array("a", "b")).alias("node"), lower.alias("best"))
            .groupBy("node")
            .agg(F.min("best").alias("best"))
            .select("node", F.col("best.to").alias("to")),
            JOB,
        )
        if labels is None:
            labels = moves.select("node", F.col("to").alias("component"))
        else:
            labels = set_aside(
                labels.join(moves.withColumnRenamed("node", "component"), "component", "left").select(
                    "node", F.coalesce("to", "component").alias("component")
                ),
                JOB,
            )
        for end in ("a", "b"):
            edges = edges.join(moves.select(F.col("node").alias(end), F.col("to").alias(f"new_{end}")), end)
        edges = set_aside(
            edges.where("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .distinct(),
            JOB,
        )
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels

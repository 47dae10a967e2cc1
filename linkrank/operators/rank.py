"""Iterative damped link ranking over :class:`LinkGraph` values.

Each round computes, for every vertex ``u``::

    score(u) = 0.15 + 0.85 * sum(score(v) * mult(v, u) / outdeg(v) for v -> u)

Scores start at 1.0, are not normalised, and a vertex without out-links passes
its score to no one.

Physical shape, chosen for large graphs:

* every vertex gets a 64-bit ``id``, a hash of its keys and title that is checked
  to be unique, so the rounds move short numbers instead of titles;
* the edges carry their loop-invariant weight ``mult / outdeg`` and are
  hash-partitioned by their source's id and persisted once;
* the vertices are hash-partitioned by id with the same count,
  so every round's join of edges to scores is co-partitioned and the only
  shuffle per round is the map-side-combined sum of shares by target;
* rounds are chained lazily and cut with a reliable ``checkpoint`` every few
  rounds, so the plan stays small and a lost executor costs at most those
  rounds.

Many graphs are ranked together by putting their key columns in ``keys``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.operators.graph import LinkGraph
from linkrank.operators.lineage import cut

BASE = 0.15
DAMPING = 0.85
START_SCORE = 1.0
CHECKPOINT_EVERY = 5


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


# A source with more distinct out-edges than this is split over SPLIT tasks.
HEAVY_EDGES = 100_000
SPLIT = 64


class PreparedGraph:
    """A graph laid out for the rank loop; call :meth:`release` when done.

    Normally the edges are partitioned by source. A source with more than
    ``heavy_edges`` distinct out-edges (a first link shared by many pages, a
    huge list page) would put all its edges into one task, so when any exists
    its edges are spread over ``split`` buckets by target, and each round
    sends that source's score to every bucket. The heavy-source table holds at
    most ``|E| / heavy_edges`` rows, which bounds what is broadcast.
    """

    def __init__(
        self,
        graph: LinkGraph,
        partitions: int | None = None,
        heavy_edges: int = HEAVY_EDGES,
        split: int = SPLIT,
    ):
        keys = list(graph.keys)
        n = partitions or _partitions(graph.edges)
        self.keys = keys
        self.partitions = n
        self.split = split
        sources = graph.source if isinstance(graph.source, list) else [graph.source] if graph.source is not None else []
        for src in sources:
            src.persist(StorageLevel.MEMORY_AND_DISK)
        # Sorted within partitions so each round's merge join with the inflow
        # sorts only the inflow, never the cached vertices.
        for salt in count():
            self.vertices = (
                graph.vertices.withColumn("id", self._id(salt, "title"))
                .repartition(n, "id")
                .sortWithinPartitions("id")
                .persist(StorageLevel.MEMORY_AND_DISK)
            )
            if self._ids_are_unique():
                break
            self.vertices.unpersist()
        # A null target takes its part of the source's score, and passes it to no one.
        edges = graph.edges.where("src IS NOT NULL").select(
            self._id(salt, "src").alias("src"), F.when(F.col("dst").isNotNull(), self._id(salt, "dst")).alias("dst"), "mult"
        )
        degrees = edges.groupBy("src").agg(F.sum("mult").alias("_outdeg"), F.count(F.lit(1)).alias("_targets"))
        heavy = degrees.where(F.col("_targets") > heavy_edges).select("src", F.lit(True).alias("_heavy"))
        self.heavy = heavy.persist(StorageLevel.MEMORY_AND_DISK) if heavy.limit(1).count() > 0 else None
        if self.heavy is None:
            self.edges = (
                edges.repartition(n, "src")
                .withColumn("weight", F.col("mult") / F.sum("mult").over(Window.partitionBy("src")))
                .select("src", "dst", "weight")
                .persist(StorageLevel.MEMORY_AND_DISK)
            )
        else:
            bucket = F.when(F.col("_heavy"), F.pmod(F.xxhash64("dst"), F.lit(split))).otherwise(0).cast("int")
            spread = edges.join(F.broadcast(self.heavy), "src", "left").withColumn("_b", bucket)
            per_bucket = self._fan_out(degrees.select("src", "_outdeg"))
            self.edges = (
                spread.join(per_bucket, ["src", "_b"])
                .repartition(n, "src", "_b")
                .select("src", "_b", "dst", (F.col("mult") / F.col("_outdeg")).alias("weight"))
                .persist(StorageLevel.MEMORY_AND_DISK)
            )
        if sources:
            self.edges.count()
            for src in sources:
                src.unpersist()

    def _id(self, salt: int, title: str) -> Column:
        return F.xxhash64(F.lit(salt), *self.keys, title)

    def _ids_are_unique(self) -> bool:
        """Whether no two different vertices share an id."""
        vertex = F.struct(*self.keys, "title")
        ends = self.vertices.groupBy("id").agg(F.min(vertex).alias("first"), F.max(vertex).alias("last"))
        return ends.where("NOT first <=> last").isEmpty()

    def _fan_out(self, by_source: DataFrame) -> DataFrame:
        """Copy rows of heavy sources to every bucket; other sources keep bucket 0."""
        flagged = by_source.join(F.broadcast(self.heavy), "src", "left")
        buckets = F.when(F.col("_heavy"), F.sequence(F.lit(0), F.lit(self.split - 1))).otherwise(F.array(F.lit(0)))
        return flagged.withColumn("_b", F.explode(buckets)).drop("_heavy")

    def seed(self, start: DataFrame | None = None) -> DataFrame:
        """Round-0 scores: ``start`` where it has a score, 1.0 elsewhere."""
        if start is None:
            return self.vertices.select(*self.keys, "title", "id", F.lit(START_SCORE).alias("score"))
        given = start.select(*self.keys, "title", F.col("score").alias("_given"))
        return self.vertices.join(given, [*self.keys, "title"], "left").select(
            *self.keys, "title", "id", F.coalesce("_given", F.lit(START_SCORE)).alias("score")
        )

    def inflow(self, ranks: DataFrame) -> DataFrame:
        """``(id, inflow)``: the sum of shares each target receives from the scored sources."""
        scored = ranks.select(F.col("id").alias("src"), "score")
        on = ["src"]
        if self.heavy is not None:
            scored = self._fan_out(scored)
            on = [*on, "_b"]
        shares = self.edges.join(scored, on).select(F.col("dst").alias("id"), (F.col("score") * F.col("weight")).alias("share"))
        return shares.groupBy("id").agg(F.sum("share").alias("inflow"))

    def step(self, ranks: DataFrame, prune: bool | str = False) -> DataFrame:
        """One synchronous round: ``(keys…, title, id, score)``, from the ``id`` and ``score`` of ``ranks``.

        Without ``prune`` every vertex is kept (0.15 when it receives nothing).
        With ``prune`` only vertices receiving a share from a scored vertex are
        scored; the others drop out for good.
        ``prune`` may also name a boolean column of the vertices, so graphs
        with either rule are ranked in one loop. A column ``base`` of the
        vertices replaces the base score of 0.15.
        """
        joined = self.vertices.join(self.inflow(ranks), "id", "inner" if prune is True else "left")
        if isinstance(prune, str):
            joined = joined.where(~F.col(prune) | F.col("inflow").isNotNull())
        base = F.col("base") if "base" in self.vertices.columns else F.lit(BASE)
        return joined.select(
            *self.keys, "title", "id", (base + DAMPING * F.coalesce("inflow", F.lit(0.0))).alias("score")
        )

    def release(self) -> None:
        self.edges.unpersist()
        self.vertices.unpersist()
        if self.heavy is not None:
            self.heavy.unpersist()


@contextmanager
def fixed_layout(spark) -> Iterator[None]:
    """Run the rounds without adaptive re-planning, restoring the setting after.

    The loop's partitioning is fixed by the cached edges and vertices, no join
    side of a round is skewed (one row per page, or one revision's links) and
    partial aggregation absorbs popular targets, so adaptive execution has
    nothing to change; re-planning after every stage only adds per-round cost.
    """
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _cut(df: DataFrame) -> DataFrame:
    return cut(df)


def rank_graph_rounds(
    graph: LinkGraph,
    wanted: set[int] | list[int],
    prune: bool | str = False,
    start: DataFrame | None = None,
    checkpoint_every: int = CHECKPOINT_EVERY,
    on_round: Callable[[int, DataFrame], None] | None = None,
    carry: Sequence[str] = (),
) -> dict[int, DataFrame]:
    """Scores after each round count in ``wanted``, from one run of the loop.

    Runs ``max(wanted)`` rounds and keeps the checkpointed scores of the
    wanted rounds, so requests for 5, 10 and 15 rounds of one graph cost 15
    rounds, not 30. ``on_round(i, ranks)`` is called with every round
    including round 0, and asking for it checkpoints every round. With
    ``carry``, its frames also hold these columns of the graph's vertices, without
    another shuffle, and are to be used during the call only.
    """
    rounds = sorted(set(wanted))
    if not rounds or rounds[0] < 1:
        raise ValueError("rounds must be at least 1")
    prepared = PreparedGraph(graph)
    kept: dict[int, DataFrame] = {}
    try:
        with fixed_layout(graph.edges.sparkSession):
            return _run_rounds(prepared, rounds, prune, start, checkpoint_every, on_round, kept, carry)
    finally:
        prepared.release()


def _run_rounds(
    prepared: PreparedGraph,
    rounds: list[int],
    prune: bool | str,
    start: DataFrame | None,
    checkpoint_every: int,
    on_round: Callable[[int, DataFrame], None] | None,
    kept: dict[int, DataFrame],
    carry: Sequence[str],
) -> dict[int, DataFrame]:
    ranks = prepared.seed(start)
    named = [*prepared.keys, "title", "score"]

    def report(i: int, ranks: DataFrame) -> None:
        if carry:
            ranks = prepared.vertices.join(ranks.select("id", "score"), "id")
        on_round(i, ranks.select(*named, *carry))

    if on_round is not None:
        ranks = _cut(ranks.select("id", "score") if carry else ranks)
        report(0, ranks)
    for i in range(1, rounds[-1] + 1):
        ranks = prepared.step(ranks, prune)
        if i in rounds or (on_round is not None and not carry):
            ranks = _cut(ranks)
        elif on_round is not None or i % checkpoint_every == 0:
            ranks = _cut(ranks.select("id", "score"))
        if on_round is not None:
            report(i, ranks)
        if i in rounds:
            kept[i] = ranks.select(*named)
    return kept


def rank_graph(
    graph: LinkGraph,
    rounds: int,
    prune: bool | str = False,
    start: DataFrame | None = None,
    checkpoint_every: int = CHECKPOINT_EVERY,
    on_round: Callable[[int, DataFrame], None] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Scores after ``rounds`` rounds, as ``(keys…, title, score)``.

    ``start`` optionally gives start scores (``keys…, title, score``) for some
    vertices; the others start at 1.0. ``on_round(i, ranks)`` is called with
    each materialised round, including round 0; asking for it checkpoints
    every round. ``carry`` is that of :func:`rank_graph_rounds`.
    """
    if rounds < 1:
        raise ValueError("rounds must be at least 1")
    return rank_graph_rounds(graph, {rounds}, prune, start, checkpoint_every, on_round, carry)[rounds]


def rank_history(graph: LinkGraph, rounds: int, prune: bool = False) -> DataFrame:
    """Scores after every round 0…``rounds``, as ``(iteration, keys…, title, score)``."""
    frames: list[DataFrame] = []
    rank_graph(graph, rounds, prune, on_round=lambda i, r: frames.append(r.withColumn("iteration", F.lit(i))))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("iteration", *graph.keys, "title", "score")


def rank_until_converged(graph: LinkGraph, tolerance: float = 1e-6, max_rounds: int = 100) -> tuple[DataFrame, int]:
    """Run rounds until no score moves by ``tolerance`` or more.

    Returns the final scores and the number of rounds run. Each round joins
    the new scores to the previous ones (both partitioned by id, so no
    extra shuffle), is stored, and brings back one number, the largest change.
    """
    prepared = PreparedGraph(graph)
    try:
        with fixed_layout(graph.edges.sparkSession):
            return _converge(prepared, tolerance, max_rounds)
    finally:
        prepared.release()


def _converge(prepared: PreparedGraph, tolerance: float, max_rounds: int) -> tuple[DataFrame, int]:
    ranks = _cut(prepared.seed().select("id", "score"))
    rounds = 0
    while rounds < max_rounds:
        rounds += 1
        score = BASE + DAMPING * F.coalesce("inflow", F.lit(0.0))
        # Stored each round: a cached frame was worked out again from the last stored one.
        moved = _cut(ranks.join(prepared.inflow(ranks), "id", "left").select("id", score.alias("next"), F.abs(score - F.col("score")).alias("delta")))
        ranks = moved.select("id", F.col("next").alias("score"))
        most = moved.agg(F.max("delta")).first()[0]
        if most is None or most < tolerance:
            break
    return _cut(prepared.vertices.join(ranks, "id").select(*prepared.keys, "title", "score")), rounds

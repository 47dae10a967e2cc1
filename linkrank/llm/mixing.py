"""Interleave sources so that every prefix keeps to their target weights.

Each source's documents, in a fixed shuffled order, are cut into blocks of about
``BLOCK_CHARS`` characters. With weight w, a source's i-th block (from 1) may not
come before slot floor((i - 1) / w) and is due by slot ceil(i / w). Giving every
slot to the released block with the earliest deadline keeps each source within
one block of its exact share at all times (Pfair scheduling).

Weights are whole parts of a period of ``PARTS`` slots (more, if there are many
sources), after which the schedule repeats. Only this one period is worked out, by
an expression over a single row; every block then looks up its slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.operators.lineage import cut

PARTS = 1000
BLOCK_CHARS = 65_536
SLOT = "mix_slot"
_CHUNK_BITS = 12  # a source's documents are numbered in 4096 chunks side by side


def tempered_weights(docs: DataFrame, power: float = 0.8) -> DataFrame:
    """``(source, weight)``: each source's share of all characters, to ``power``.

    Below 1, small sources gain at the cost of large ones.
    """
    chars = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("chars"))
    return chars.select("source", F.pow("chars", F.lit(power)).alias("weight"))


def whole_parts(weights: DataFrame, parts: int = PARTS) -> DataFrame:
    """``(source, parts)``: weights as whole numbers that sum to ``parts``.

    Every source gets at least 1. Weights that are null or not positive count as
    the smallest possible. There may be at most ``parts`` sources.
    """
    everything = Window.partitionBy(F.lit(0))  # one row for each source
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(F.lit(0.0))
    exact = weight / F.greatest(F.sum(weight).over(everything), F.lit(1e-300)) * (parts - F.count(F.lit(1)).over(everything))
    split = weights.select("source", exact.alias("exact")).withColumn("down", F.floor("exact"))
    missing = parts - F.sum(F.col("down") + 1).over(everything)
    turn = F.row_number().over(everything.orderBy((F.col("exact") - F.col("down")).desc(), F.col("source")))
    n = F.count(F.lit(1)).over(everything)
    extra = F.floor(missing / n) + F.when(turn <= missing % n, 1).otherwise(0)
    return split.select("source", (F.col("down") + 1 + extra).cast("int").alias("parts"))


def period_length(sources: int) -> int:
    """Slots of a period in which every source has one and can have more."""
    return max(PARTS, 2 * sources)


def _pick(done: Column, shares: Column, slot: Column, parts: int) -> Column:
    """Position (from 0) of the source whose next block is released at ``slot`` and due first."""
    due = F.transform(
        F.arrays_zip(done.alias("done"), shares.alias("parts")),
        lambda x, i: F.when(
            F.floor(x["done"] * F.lit(parts) / x["parts"]) <= slot,
            F.struct(F.ceil((x["done"] + 1) * F.lit(parts) / x["parts"]).alias("deadline"), i.alias("i")),
        ),
    )
    return F.array_min(due)["i"]


def one_period(shares: DataFrame, parts: int = PARTS) -> DataFrame:
    """``(source, parts, turn, slot)``: in which slot of a period a source's turn-th block (from 0) comes."""
    row = shares.agg(F.sort_array(F.collect_list(F.struct("source", "parts"))).alias("sources"))
    start = F.struct(
        F.transform("sources", lambda x: F.lit(0)).alias("done"),
        F.expr("cast(array() as array<struct<i:int,turn:int>>)").alias("slots"),
    )

    def step(state: Column, slot: Column) -> Column:
        # A one-element array binds the pick, which would else be made anew for every source.
        picked = F.array(_pick(state["done"], F.col("sources.parts"), slot, parts))
        return F.transform(picked, lambda i: taken(state, i))[0]

    def taken(state: Column, i: Column) -> Column:
        return F.struct(
            F.transform(state["done"], lambda n, j: n + F.when(j == i, 1).otherwise(0)).alias("done"),
            F.concat(state["slots"], F.array(F.struct(i.alias("i"), F.get(state["done"], i).alias("turn")))).alias("slots"),
        )

    filled = row.where(F.size("sources") > 0).select("sources", F.aggregate(F.sequence(F.lit(0), F.lit(parts - 1)), start, step)["slots"].alias("slots"))
    return filled.select("sources", F.posexplode("slots").alias("slot", "x")).select(
        F.get("sources", F.col("x.i"))["source"].alias("source"),
        F.get("sources", F.col("x.i"))["parts"].alias("parts"),
        F.col("x.turn").alias("turn"),
        "slot",
    )


def schedule(docs: DataFrame, weights: DataFrame, block_chars: int = BLOCK_CHARS, parts: int | None = None) -> DataFrame:
    """The slot of every document of ``docs(doc_id, text, source)``.

    Returns ``doc_id, source, n_chars, block`` (from 1, within the source),
    ``release, deadline, slot``. A document belongs to the block in which it
    starts. A null text has no characters; a null source is a source of its own;
    a source missing in ``weights`` gets no slots and is left out. Rows with equal ids
    and texts follow one another.
    """
    shuffled = F.xxhash64(F.lit("order"), "doc_id")
    rows = docs.select("doc_id", "source", F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("n_chars"), shuffled.alias("_order"))
    # A source may hold most rows, so its running sum is taken in chunks of the order.
    rows = rows.withColumn("_chunk", F.shiftright("_order", 64 - _CHUNK_BITS))
    in_chunk = Window.partitionBy("source", "_chunk").orderBy("_order", "doc_id", "n_chars").rowsBetween(Window.unboundedPreceding, -1)
    of_source = Window.partitionBy("source").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before_chunk = (
        rows.groupBy("source", "_chunk")
        .agg(F.sum("n_chars").alias("total"))
        .select(F.col("source").alias("c_source"), F.col("_chunk").alias("c_chunk"), F.coalesce(F.sum("total").over(of_source), F.lit(0)).alias("before"))
    )
    placed = rows.withColumn("_inside", F.coalesce(F.sum("n_chars").over(in_chunk), F.lit(0))).join(
        before_chunk, F.col("source").eqNullSafe(F.col("c_source")) & (F.col("_chunk") == F.col("c_chunk"))
    )
    block = F.floor((F.col("before") + F.col("_inside")) / block_chars)
    weights = cut(weights)
    parts = parts or period_length(weights.count())
    period = one_period(whole_parts(weights, parts), parts).withColumnRenamed("source", "p_source")
    slots = F.broadcast(period.groupBy("p_source").agg(F.max("parts").alias("parts"), F.sort_array(F.collect_list(F.struct("turn", "slot"))).alias("turns")))  # `parts` entries in all
    return (
        placed.withColumn("_block", block)
        .join(slots, F.col("source").eqNullSafe(F.col("p_source")))
        .select(
            "doc_id",
            "source",
            "n_chars",
            (F.col("_block") + 1).alias("block"),
            F.floor(F.col("_block") * parts / F.col("parts")).alias("release"),
            F.ceil((F.col("_block") + 1) * parts / F.col("parts")).alias("deadline"),
            (F.floor(F.col("_block") / F.col("parts")) * parts + F.get("turns", (F.col("_block") % F.col("parts")).cast("int"))["slot"]).alias("slot"),
        )
    )


def mixture(docs: DataFrame, weights: DataFrame, block_chars: int = BLOCK_CHARS, parts: int | None = None) -> DataFrame:
    """All rows of ``docs`` with their place in the mixture, ``mix_slot``.

    Read by ascending ``mix_slot``, sources follow one another at their weights for
    as long as they last; what large sources have beyond that comes at the end.
    Rows that repeat a ``doc_id`` (or have none) within a source share their first
    slot. Sources missing in ``weights`` have none. A column of that name in ``docs`` is
    replaced; all others stay.
    """
    docs = docs.drop(SLOT)
    slots = schedule(docs, weights, block_chars, parts).groupBy(F.col("doc_id").alias("m_id"), F.col("source").alias("m_source")).agg(F.min("slot").alias(SLOT))
    same = docs["doc_id"].eqNullSafe(slots["m_id"]) & docs["source"].eqNullSafe(slots["m_source"])
    return docs.join(slots, same, "left").drop(slots["m_id"], slots["m_source"])

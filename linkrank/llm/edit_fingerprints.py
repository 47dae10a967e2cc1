"""Fingerprints of texts that survive small edits, by random walks over characters.

Every text is walked by the same random rule: at each step the rule looks at the
step's number and the character at hand, and either stays or goes on to the next
one. What the walk sees, step by step, is the text's embedding. Two walks over
texts that differ in an edit fall out of step there, meet again soon after and
then see the same characters, so a small edit distance becomes a small Hamming
distance. Long texts are walked in stretches of ``STRETCH`` characters, a whole
block of stretches at a time; a walk that reaches the end of its stretch goes on
from the stretch's start.

A fingerprint samples ``SLOTS`` steps of the embedding and keeps one bit of the
character seen at each. The steps are dealt by consistent hashing on the length,
so texts of similar length are sampled at nearly the same steps, and texts of
any length can be compared.

Near copies are found by bands: samples of the fingerprint's bits that must all be
equal. The edit distance of the pairs that meet in a band is then worked out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from linkrank.operators.components import connected_components
from linkrank.operators.lineage import cut

STRETCH = 8192
SLOTS = 512
WORDS = SLOTS // 64
_SEED = 20
_STEPS = STRETCH * 9 // 4  # on average a walk moves on at every other step
_CHARS_AT_ONCE = 1 << 22
_ROWS_AT_ONCE = 1 << 10
# RandomState keeps its stream across versions, so stored fingerprints stay comparable.
_draw = np.random.RandomState(_SEED)
_goes_on = _draw.randint(0, 2, (_STEPS, 256)).astype(np.intp)
_bit = _draw.randint(0, 2, (SLOTS, 256)).astype(np.uint8)


def _slot_moves() -> list[np.ndarray]:
    """For each slot, at which lengths of the embedding it moves to a step newly added."""
    moves = []
    for _ in range(SLOTS):
        found = [0]
        while found[-1] < 1 << 40:
            found.append(int((found[-1] + 1) / (1 - _draw.random_sample())))
        moves.append(np.array(found, np.int64))
    return moves


_moves = _slot_moves()


def _characters(text: str) -> np.ndarray:
    """One byte for each character."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.where(points < 128, points, points * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)


def _embed(stretches: list[np.ndarray]) -> np.ndarray:
    """What the walk sees: a row for each stretch, a column for each step (9/4 of its length)."""
    order = np.argsort([-len(s) for s in stretches], kind="stable")
    lengths = np.array([len(stretches[i]) for i in order])
    steps = -(-lengths * 9 // 4)
    width = int(steps[0])
    round_ = np.zeros((len(order), width), np.uint8)  # each stretch over and over
    for row, i in enumerate(order):
        round_[row, : steps[row]] = np.resize(stretches[i], steps[row])
    seen = np.zeros((width, len(order)), np.uint8)
    flat, at = round_.ravel(), np.arange(len(order)) * width
    walking = np.searchsorted(-steps, -np.arange(width), "left")  # stretches with more steps than this one
    for step in range(width):
        here = at[: walking[step]]
        characters = flat[here]
        seen[step, : walking[step]] = characters
        here += _goes_on[step][characters]
    back = np.empty(len(order), np.int64)
    back[order] = np.arange(len(order))
    return seen.T[back]


def _sample(texts: Sequence[np.ndarray]) -> np.ndarray:
    stretches = [t[i : i + STRETCH] for t in texts for i in range(0, len(t), STRETCH)]
    found = np.zeros((len(texts), SLOTS), np.uint8)
    if not stretches:
        return found
    seen = _embed(stretches)
    length = np.array([len(t) for t in texts])
    first = np.cumsum(-(-length // STRETCH)) - -(-length // STRETCH)
    steps = length // STRETCH * _STEPS + -(-(length % STRETCH) * 9 // 4)
    full = np.flatnonzero(length)
    for slot, moves in enumerate(_moves):
        step = moves[np.searchsorted(moves, steps[full], "left") - 1]
        found[full, slot] = _bit[slot][seen[first[full] + step // _STEPS, step % _STEPS]]
    return found


def fingerprints(texts: Sequence[str | None], walk: int = 0) -> np.ndarray:
    """One row of ``SLOTS`` bits (0 or 1) for each text; a null or empty one has zeros. Equal texts are walked once.

    ``walk`` (0 to 255) picks the random rule; only fingerprints of one rule can be compared.
    """
    swap = np.uint8(walk * 157 % 256)  # characters trade places in the random tables
    which, different = pd.factorize(np.array([t or "" for t in texts], object))
    found, block, size = [], [], 0
    for text in different:
        block.append(_characters(text) ^ swap)
        size += len(text)
        if size >= _CHARS_AT_ONCE:
            found.append(_sample(block))
            block, size = [], 0
    return np.concatenate([*found, _sample(block)])[which]


def with_fingerprints(texts: DataFrame, columns: dict[str, str], walk: int = 0) -> DataFrame:
    """``texts`` with a fingerprint (``WORDS`` longs) for each of ``columns``, given as new name: text column.

    All other columns and every row stay. Rows keep their partition and order.
    """
    fields = texts.schema.fields + [StructField(name, ArrayType(LongType())) for name in columns]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(start, _ROWS_AT_ONCE)
                bits = fingerprints([t for c in columns.values() for t in part.column(c).to_pylist()], walk)
                words = np.packbits(bits, axis=1).view(">i8").astype(np.int64).reshape(len(columns), -1)
                added = [pa.FixedSizeListArray.from_arrays(pa.array(w), WORDS).cast(pa.list_(pa.int64())) for w in words]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], [f.name for f in fields])

    return texts.mapInArrow(add, StructType(fields))


def digits(fingerprint: str) -> Column:
    """A fingerprint column as hex digits."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda w: F.lpad(F.hex(w), 16, "0")), ""))


def likeness(a: str, b: str) -> Column:
    """How alike two fingerprint columns are: the share of steps that see the same, from 0 (no more than chance) to 1 (equal)."""
    differing = sum(F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(WORDS))
    return F.greatest(F.lit(0.0), 1 - 2 * differing / SLOTS)


def _bands(fingerprint: str, bands: int, bits: int) -> Column:
    """For each band, a hash of its number and of ``bits`` sampled bits."""
    draw = np.random.RandomState(_SEED + 1)
    chosen = np.zeros((bands, SLOTS), np.uint8)
    for band in chosen:
        band[draw.choice(SLOTS, bits, replace=False)] = 1
    masks = F.lit(np.packbits(chosen, axis=1).view(">i8").tolist())
    return F.transform(masks, lambda mask, band: F.xxhash64(F.lit(fingerprint), band, F.zip_with(fingerprint, mask, lambda w, m: w.bitwiseAND(m))))


def near_copies(docs: DataFrame, max_edits: int = 20, max_share: float = 0.03, walks: int = 4, bands: int = 16, band_bits: int = 32) -> DataFrame:
    """Every row's ``doc_id``, ``group_id`` and ``links``: which texts are a few edits apart.

    ``links`` counts the other texts found within ``max_edits`` insertions,
    deletions and replacements that are also at most ``max_share`` of the longer
    text's characters; ``group_id`` is the smallest ``doc_id`` that can be
    reached over such links. Only ``doc_id`` and ``text`` are read, a null text
    counts as empty, and rows with equal text share their group and links. Each
    different text is compared once, so exact copies cost nothing; texts that share a
    band and differ are compared pair by pair. A pair is found when the edits
    leave one of ``bands`` samples of ``band_bits`` bits untouched in one of ``walks``
    fingerprints. That is a matter of chance, as two walks now and then take long to
    meet again: more walks or bands, or fewer bits, find more and cost more. Every
    pair found is verified on the whole texts.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.md5(text).alias("digest"))
    texts = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.first("text").alias("text"))
    names = [f"walk{i}" for i in range(walks)]
    marked = texts
    for i, name in enumerate(names):
        marked = with_fingerprints(marked, {name: "text"}, i)
    marked = cut(marked)
    keys = F.concat(*[_bands(name, bands, band_bits) for name in names])
    posts = marked.select("digest", F.length("text").alias("size"), F.explode(keys).alias("band"))
    a, b = (posts.select("band", *[F.col(c).alias(f"{c}_{side}") for c in ("digest", "size")]) for side in "ab")
    close = (F.col("digest_a") < F.col("digest_b")) & (F.abs(F.col("size_a") - F.col("size_b")) <= max_edits)
    edits = F.levenshtein("text_a", "text_b", max_edits)  # -1 beyond the limit
    near = (edits >= 0) & (edits <= max_share * F.greatest(F.length("text_a"), F.length("text_b")))
    pairs = a.join(b, "band").where(close).select("digest_a", "digest_b").distinct()
    for side in "ab":
        pairs = pairs.join(marked.select(F.col("digest").alias(f"digest_{side}"), F.col("text").alias(f"text_{side}")), f"digest_{side}")
    links = cut(pairs.where(near).select(F.col("digest_a").alias("a"), F.col("digest_b").alias("b")))
    linked = links.select(F.explode(F.array("a", "b")).alias("digest")).groupBy("digest").agg(F.count(F.lit(1)).alias("links"))
    groups = (
        marked.select("digest", "first_id")
        .join(connected_components(links).withColumnRenamed("node", "digest"), "digest", "left")
        .join(linked, "digest", "left")
        .withColumn("component", F.coalesce("component", "digest"))
    )
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("group_id"))
    found = groups.join(smallest, "component").select("digest", "group_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("links"))
    return rows.select("doc_id", "digest").join(found, "digest").select("doc_id", "group_id", "links")

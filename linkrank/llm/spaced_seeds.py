"""Benchmark passages inside training texts, found by spaced seeds.

A seed is a fixed mask over consecutive words. It hashes the words at its ones
and ignores those at its zeros, so two passages that differ in single words
still share hashes. Hashes of benchmark items are joined with those of the
training texts; around each hit, the two texts are then laid side by side and
the longest overlap that holds up in spite of changed words is measured. An item too
short for a seed is hashed as a whole and found where it stands word for word.

Nearly all training hashes meet no benchmark item. A bitmap of fixed size that
holds the benchmark's hashes drops them where they are made; whatever passes
goes through the join, so the bitmap never decides a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import word_hashes

SEEDS = ("110110111011", "111010010111", "101111001101")
MIN_MATCHES = 13  # equal words in an overlap; of a shorter item, four fifths of its words
MIN_WORDS = 5  # of an item; fewer words are no passage
MISMATCH_COST = 2  # an overlap ends where changed words, at this cost, outweigh equal ones
_BITMAP_BITS = 25  # 4 MB
_SALTS = 8
_HITS = "doc_id bigint, at int, hash bigint"
_OVERLAPS = "doc_id bigint, item_id bigint, doc_start int, item_start int, n_words int, n_matches int"


def seed_hashes(words: np.ndarray, seed: str) -> np.ndarray:
    """The seed's hash at every position where it fits into ``words``."""
    n = len(words) - len(seed) + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, hash_of_seed(seed), np.uint64)
    for i, used in enumerate(seed):
        if used == "1":
            total = (total ^ (total >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + words[i : i + n]
    return total ^ (total >> np.uint64(32))


def hash_of_seed(seed: str) -> int:
    return int(seed, 2)


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _BITMAP_BITS)).astype(np.int64)


def _whole(words: np.ndarray, seeds: tuple[str, ...]) -> tuple[str, ...]:
    """The mask of an item that is too short for ``seeds``: all of its words."""
    return ("1" * len(words),) if MIN_WORDS <= len(words) < min(map(len, seeds)) else ()


def _short_masks(items: DataFrame, seeds: tuple[str, ...]) -> tuple[str, ...]:
    """The masks of all items that are too short for ``seeds``; no more than lengths below a seed's."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"mask": [mask for text in batch["text"] for mask in _whole(word_hashes(text), seeds)]}, dtype=object)

    return tuple(sorted(r["mask"] for r in items.select("text").mapInPandas(find, "mask string").distinct().collect()))


def _all_hits(doc_ids: pd.Series, texts: pd.Series, seeds: tuple[str, ...], bitmap: np.ndarray | None) -> Iterator[pd.DataFrame]:
    for doc_id, text in zip(doc_ids, texts):
        words = word_hashes(text)
        for seed in seeds if bitmap is not None else (*seeds, *_whole(words, seeds)):
            hashes = seed_hashes(words, seed)
            at = np.arange(len(hashes))
            if bitmap is not None:
                slot = _slot(hashes)
                at = np.flatnonzero(bitmap[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)
            if len(at):
                yield pd.DataFrame({"doc_id": doc_id, "at": at.astype(np.int32), "hash": hashes[at].view(np.int64)})


def _hits(table: DataFrame, id_column: str, seeds: tuple[str, ...], bitmap=None) -> DataFrame:
    """The seed hashes of every text, as of an item; with a broadcast ``bitmap``, only those in it."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = None if bitmap is None else np.frombuffer(bitmap.value, np.uint8)
        for batch in batches:
            found = list(_all_hits(batch[id_column], batch["text"], seeds, bits))
            if found:
                yield pd.concat(found)

    return table.where(F.col(id_column).isNotNull()).select(id_column, "text").mapInPandas(find, _HITS)


def _bitmap(item_hits: DataFrame) -> bytes:
    """The slots in use, gathered as at most 2^19 words of 64 bits."""
    slot = F.shiftrightunsigned("hash", 64 - _BITMAP_BITS)
    words = (
        item_hits.groupBy(F.shiftright(slot, 6).alias("word"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(hash, {64 - _BITMAP_BITS}) & 63))")).alias("bits"))
        .toPandas()
    )
    table = np.zeros(1 << (_BITMAP_BITS - 6), np.int64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return table.astype("<i8").tobytes()


def overlap(doc: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int, int]:
    """The best overlap of two word lists when ``doc[i + shift]`` stands beside ``item[i]``.

    Returns its start in the document and in the item, its length and the number
    of equal words. An equal word counts 1, a changed one ``-MISMATCH_COST``;
    the best overlap has the largest sum.
    """
    lo, hi = max(0, -shift), min(len(item), len(doc) - shift)
    same = doc[lo + shift : hi + shift] == item[lo:hi]
    sums = np.concatenate([[0], np.cumsum(np.where(same, 1, -MISMATCH_COST))])
    end = int(np.argmax(sums - np.minimum.accumulate(sums)))
    start = int(np.argmin(sums[: end + 1]))
    return lo + start + shift, lo + start, end - start, int(same[start:end].sum())


def _verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [f.split(" ")[0] for f in _OVERLAPS.split(", ")]
    for batch in batches:
        rows = []
        for row in batch.itertuples(index=False):
            doc, best = word_hashes(row.text), {}
            for hit in row.hits:
                item = word_hashes(hit["item_text"])
                found = overlap(doc, item, hit["shift"])
                if found[3] >= min(MIN_MATCHES, -(-4 * len(item) // 5)):
                    best[hit["item_id"]] = max(best.get(hit["item_id"], found), found, key=lambda o: (o[3], -o[0], -o[1]))
            rows += [(row.doc_id, item_id, *found) for item_id, found in best.items()]
        if rows:
            yield pd.DataFrame(rows, columns=names)


def benchmark_overlaps(docs: DataFrame, items: DataFrame, seeds: tuple[str, ...] = SEEDS) -> DataFrame:
    """Where texts of ``docs(doc_id, text)`` hold passages of ``items(item_id, text)``.

    One row for each document and item, with the longest overlap: where it starts
    in either text (in words, from 0), its length and its equal words. Words are
    compared in lower case and without punctuation. Items with equal texts count
    as one, under their smallest id. Items with fewer words than a seed must stand
    in the text word for word. Those with fewer than ``MIN_WORDS`` are too short to
    tell apart from ordinary text and give no rows; neither do null texts or ids. Of documents that repeat a ``doc_id``, the longest overlap counts.
    """
    spark = docs.sparkSession
    items = items.where(F.col("text").isNotNull()).groupBy("text").agg(F.min("item_id").alias("item_id"))
    item_hits = _hits(items, "item_id", seeds).withColumnsRenamed({"doc_id": "item_id", "at": "item_at"})
    bitmap = spark.sparkContext.broadcast(_bitmap(item_hits))
    # A passage may stand in very many documents: salts spread its hashes over tasks.
    salted_items = item_hits.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    doc_hits = _hits(docs, "doc_id", (*seeds, *_short_masks(items, seeds)), bitmap).withColumn("salt", F.pmod(F.hash("doc_id"), F.lit(_SALTS)))
    places = (
        doc_hits.join(salted_items, ["hash", "salt"])
        .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .distinct()
    )
    texts = items.select("item_id", F.col("text").alias("item_text"))
    to_check = (
        places.join(texts, "item_id")
        .groupBy(F.col("doc_id").alias("hit_doc_id"))
        .agg(F.collect_list(F.struct("item_id", "shift", "item_text")).alias("hits"))
    )
    found = docs.select("doc_id", "text").join(to_check, F.col("doc_id") == F.col("hit_doc_id")).select("doc_id", "text", "hits").mapInPandas(_verify, _OVERLAPS)
    longest = F.max_by(F.struct("doc_start", "item_start", "n_words", "n_matches"), F.struct("n_matches", -F.col("doc_start"), -F.col("item_start")))
    return found.groupBy("doc_id", "item_id").agg(longest.alias("best")).select("doc_id", "item_id", "best.*")


def drop_contaminated(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``benchmark_overlaps`` found."""
    hit = found.select(F.col("doc_id").alias("hit_id")).distinct()
    return docs.join(hit, docs["doc_id"] == hit["hit_id"], "left_anti")

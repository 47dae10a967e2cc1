"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits. Bit i is set when it is set in the hashes
of more than half of the document's word shingles, so texts that share most
shingles differ in few bits. To find every pair within ``max_bits`` without
comparing all pairs, fingerprints are cut into ``blocks`` blocks of bits. Two
fingerprints that differ in at most ``max_bits`` bits agree on at least
``blocks - max_bits`` whole blocks, so they meet in a join on one of the
choices of that many blocks; their distance is then counted exactly.

Only distinct fingerprints are joined. However many copies a text has, it
enters the join once, and a join key leaves few bits open.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linkrank.operators.components import connected_components
from linkrank.operators.lineage import cut

HASH_SEED = 42
_HASHES_AT_ONCE = 1 << 18


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text's lower-cased (A-Z) words, repeats included; 0 without words.

    Words are separated by ASCII white space. A text with fewer words than a
    shingle has one shingle of all its words.
    """
    words = text.encode().lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    if n == 1:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    set_bits = np.zeros(64, np.int64)
    for done in range(0, n, _HASHES_AT_ONCE):
        part = np.fromiter(hashes, np.uint64, min(n - done, _HASHES_AT_ONCE))
        bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, bits)`` for every row of ``docs``; a null text counts as empty."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = [fingerprint(t or "", shingle_words) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": np.array(values, np.uint64).view(np.int64)})

    return (
        docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
        .mapInPandas(add, "doc_id string, bits bigint")
        .select(F.col("doc_id").cast("bigint").alias("doc_id"), "bits")
    )


def _block_masks(max_bits: int, blocks: int) -> list[int]:
    """For each choice of ``blocks - max_bits`` blocks, the bits they cover, as signed longs."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    chosen = [sum(c) for c in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in chosen]


def close_fingerprints(bits: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """All pairs ``(a, b)`` of distinct values in ``bits(bits)`` that differ in 1 to ``max_bits`` bits."""

    def posted(name: str) -> DataFrame:
        keys: list[Column] = [F.struct(F.lit(i).alias("choice"), F.col("bits").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(_block_masks(max_bits, blocks))]
        return bits.select(F.col("bits").alias(name), F.explode(F.array(*keys)).alias("post")).select("post.*", name)

    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return posted("a").join(posted("b"), ["choice", "key"]).where((F.col("a") < F.col("b")) & near).select("a", "b")


def simhash_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, blocks: int = 6) -> DataFrame:
    """Every row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links,
    the document itself included. Only ``doc_id`` and ``text`` are read. Rows
    without words share fingerprint 0 and are linked like any other.
    """
    marked = cut(fingerprints(docs, shingle_words))
    distinct = cut(marked.groupBy("bits").agg(F.min("doc_id").alias("first_doc")))
    labels = connected_components(close_fingerprints(distinct.select("bits"), max_bits, blocks))
    grouped = distinct.join(labels.withColumnRenamed("node", "bits"), "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    members = grouped.join(smallest, "component").select("bits", "component_id")
    return marked.join(members, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without those that ``simhash_duplicates`` found to follow another of their component.

    Rows with a null ``doc_id`` stay.
    """
    later = found.where("component_id < doc_id").select(F.col("doc_id").alias("later_id")).distinct()
    return docs.join(later, docs["doc_id"] == later["later_id"], "left_anti")

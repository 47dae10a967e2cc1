"""URL rules answered by a Bloom filter cascade.

A rule names a host (with all its subdomains) and the start of a path. Whether a
key is a rule could be asked by a join of the corpus with the rule list. The
cascade answers it where the URLs lie: its first level is a Bloom filter of the
listed keys, the second one of those other keys of the corpus that wrongly pass
the first, the third of the listed keys that pass the second, and so on until
nothing passes wrongly. As it is built over every key that occurs in the corpus,
its answer for each of them is exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.lineage import cut

BITS_PER_KEY = 12
PROBES = 4
MAX_LEVEL_BYTES = 64 << 20
_VERDICTS = "page_id string, host string, path string, rule string, verdict string"


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _slots(first: np.ndarray, second: np.ndarray, level: int, probe: int, size: int) -> np.ndarray:
    mixed = first + second * np.uint64(2 * (level * PROBES + probe) + 1)
    mixed = (mixed ^ (mixed >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return (mixed >> np.uint64(11)) % np.uint64(size)


class Cascade:
    """Bitmaps of all levels. Keys are pairs of independent 64-bit hashes."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def passes(self, level: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        bits, ok = self.levels[level], np.ones(len(first), bool)
        for probe in range(PROBES):
            slot = _slots(first, second, level, probe, 8 * len(bits))
            ok &= (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return ok

    def contains(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """A key is listed if the first level that it fails is an odd one (from 0)."""
        member, open_ = np.zeros(len(first), bool), np.ones(len(first), bool)
        for level in range(len(self.levels)):
            open_ &= self.passes(level, first, second)
            member[open_] = level % 2 == 0
        return member


def build_cascade(keys: DataFrame) -> Cascade:
    """From ``keys(h1, h2, listed)``, one row for each key of the corpus and the list."""
    cascade = Cascade()
    while True:
        level = len(cascade.levels)
        side = keys.where(F.col("listed") == (level % 2 == 0))
        passing = side if level == 0 else _passing(side, cascade)
        n = passing.count()
        if not n:
            return cascade
        size = max(64, -(-n * BITS_PER_KEY // 8))
        if size > MAX_LEVEL_BYTES:
            raise ValueError(f"{n} keys need {size} bytes a level, over {MAX_LEVEL_BYTES}: split the list by a hash of the host")

        def slots(batches: Iterator[pd.DataFrame], level: int = level, size: int = size) -> Iterator[pd.DataFrame]:
            for b in batches:
                h1, h2 = (b[c].to_numpy(np.int64).view(np.uint64) for c in ("h1", "h2"))
                found = np.unique(np.concatenate([_slots(h1, h2, level, i, 8 * size) for i in range(PROBES)]))
                yield pd.DataFrame({"byte": found.astype(np.int64) >> 3, "bit": 1 << (found.astype(np.int64) & 7)})

        set_bytes = passing.select("h1", "h2").mapInPandas(slots, "byte bigint, bit bigint").groupBy("byte").agg(F.bit_or("bit").alias("bits")).toPandas()
        bits = np.zeros(size, np.uint8)
        bits[set_bytes["byte"].to_numpy(np.int64)] = set_bytes["bits"].to_numpy(np.uint8)
        cascade.levels.append(bits)


def _passing(keys: DataFrame, cascade: Cascade) -> DataFrame:
    """Keys that pass every level built so far."""
    shared = keys.sparkSession.sparkContext.broadcast(cascade.levels)

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        built = Cascade()
        built.levels = shared.value
        for b in batches:
            h1, h2 = (b[c].to_numpy(np.int64).view(np.uint64) for c in ("h1", "h2"))
            yield b[np.all([built.passes(i, h1, h2) for i in range(len(built.levels))], axis=0)]

    return keys.mapInPandas(keep, keys.schema)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every row of ``pages(page_id, url)`` by ``rules(rule, verdict)``.

    A rule is written ``host/path``. It fits its host and all subdomains if the
    URL's path starts with the rule's path. The longest fitting rule decides (of
    equally long ones, the one with the longer host), and ``default`` holds where
    none fits. Of rules listed with both verdicts, ``block`` wins. Null URLs, or
    those without ``://``, have an empty host and path. Returns ``page_id, host,
    path, rule, verdict``.
    """
    spark = pages.sparkSession
    listed = rules.where(F.col("rule").contains("/")).groupBy("rule").agg(F.max(F.col("verdict") == "block").alias("block"))
    lengths = [r[0] for r in listed.select((F.length("rule") - F.instr("rule", "/") + 1).alias("n")).distinct().collect()]  # at most the longest URL

    def keys_of(host: Column, path: Column) -> Column:
        """Every rule that could fit, the longest first."""
        labels = F.split(host, r"\.")
        hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
        starts = [F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in sorted(lengths)]
        both = F.flatten(F.transform(hosts, lambda h: F.array_compact(F.array(*[F.concat(h, s) for s in starts], F.lit(None).cast("string")))))
        ranked = F.transform(both, lambda k: F.struct((-F.length(k)).alias("n"), F.instr(k, "/").alias("at"), k.alias("key")))
        return F.transform(F.array_sort(ranked, lambda a, b: F.when(a["n"] != b["n"], a["n"] - b["n"]).otherwise(b["at"] - a["at"])), lambda r: r["key"])

    def hashes(key: Column) -> list[Column]:
        return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit("second"), key).alias("h2")]

    urls = pages.select(F.col("page_id").cast("string").alias("page_id"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.withColumn("keys", keys_of(F.col("host"), F.col("path")))
    universe = urls.select(F.explode("keys").alias("key")).select(*hashes(F.col("key"))).distinct()
    cascades = []
    for block in (True, False):
        mine = listed.where(F.col("block") == block).select(*hashes(F.col("rule")), F.lit(True).alias("listed"))
        keys = mine.unionByName(universe.withColumn("listed", F.lit(False))).groupBy("h1", "h2").agg(F.max("listed").alias("listed"))
        cascades.append(build_cascade(cut(keys)).levels)
    shared = spark.sparkContext.broadcast(cascades)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocked, allowed = Cascade(), Cascade()
        blocked.levels, allowed.levels = shared.value
        for b in batches:
            counts = b["keys"].map(len).to_numpy(np.int64)
            page = np.repeat(np.arange(len(b)), counts)
            keys = np.concatenate([*b["keys"], np.zeros(0, object)])
            h1, h2 = (np.concatenate([*b[c], np.zeros(0, np.int64)]).astype(np.int64).view(np.uint64) for c in ("h1", "h2"))
            block = blocked.contains(h1, h2)
            hit = np.flatnonzero(block | allowed.contains(h1, h2))
            hit = hit[np.unique(page[hit], return_index=True)[1]]  # the longest comes first
            rule, verdict = np.full(len(b), None, object), np.full(len(b), default, object)
            rule[page[hit]], verdict[page[hit]] = keys[hit], np.where(block[hit], "block", "allow")
            yield pd.DataFrame({"page_id": b["page_id"], "host": b["host"], "path": b["path"], "rule": rule, "verdict": verdict})

    hashed = {"h1": F.transform("keys", lambda k: hashes(k)[0]), "h2": F.transform("keys", lambda k: hashes(k)[1])}
    judged = urls.withColumns(hashed).mapInPandas(judge, _VERDICTS)
    return judged.withColumn("page_id", F.col("page_id").cast(pages.schema["page_id"].dataType))


def rules_table(pages: DataFrame, block: Sequence[str], allow: Sequence[str]) -> DataFrame:
    """Rules given as text, as a table."""
    rows = [(r, "block") for r in block] + [(r, "allow") for r in allow]
    return pages.sparkSession.createDataFrame(rows, "rule string, verdict string")

"""How far the sources of a language differ in the words they use.

Terms are runs of letters (every character beyond ASCII counts as one). Each task
counts the terms of many texts at once. Terms are dealt by length: up to 8 bytes
make one 64-bit word, up to 16 bytes make two, and these are put in order by a
radix sort and counted as runs. Longer terms go to buckets of similar length and
are sorted there by their bytes.

Counts become rates per thousand million with a small allowance for unseen terms,
all in whole numbers, so results do not depend on how texts are spread over
tasks. Two reports come from the rates: how much each pair of sources differs
over all terms, and which terms a source uses more than its language does.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.operators.lineage import cut

UNIT = 1_000_000_000  # rates are per so many terms
ALLOWANCE = 5  # added to each count
DIVERGENCE_SQL = (Path(__file__).parent / "source_divergence.sql").read_text()
_BYTES_AT_ONCE = 1 << 23
_CELLS_AT_ONCE = 1 << 16  # terms x sources compared in one task, at least
_COUNTS = "lang string, source string, term string, n bigint, docs bigint"
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32  # A to Z
_in_term = np.zeros(256, bool)
_in_term[97:123] = _in_term[128:] = True  # a to z, and every byte of a character beyond ASCII


def _radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by several unsigned keys, the last one first in rank; 16 bits at a time."""
    order = np.arange(len(keys[0]))
    for key in keys:
        for shift in range(0, 8 * key.itemsize, 16):
            digit = (key >> key.dtype.type(shift)).astype(np.uint16)
            if digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _runs(order: np.ndarray, keys: list[np.ndarray], doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of equal keys in ``order``: its first row, its length and its number of different ``doc``."""
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order[1:]] != k[order[:-1]] for k in keys], axis=0)
    new_doc = new.copy()
    new_doc[1:] |= doc[order[1:]] != doc[order[:-1]]
    first = np.flatnonzero(new)
    return order[first], np.diff(first, append=len(order)), np.add.reduceat(new_doc.astype(np.int64), first)


def _gathered(data: np.ndarray, at: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The bytes of many slices, one after another."""
    shift = at - np.cumsum(length) + length
    return data[np.arange(length.sum()) + np.repeat(shift, length)]


def count_terms(data: np.ndarray, text_starts: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """Terms of UTF-8 texts that lie one after another in ``data``.

    ``text_starts`` says where each text begins and ``group`` (unsigned) which group it
    belongs to. Yields, for each bucket of lengths, arrays with one element for
    each group and term: the group, the term, its occurrences and the number of
    texts that hold it.
    """
    size = len(data)
    data = np.concatenate([_lower[data], np.zeros(16, np.uint8)])
    inside = _in_term[data[: size + 1]]
    begins = np.zeros(size + 1, bool)
    begins[text_starts] = True
    before = np.concatenate([[False], inside[:-1]])
    start = np.flatnonzero(inside & (~before | begins))
    end = np.flatnonzero(before & (~inside | begins))
    length = end - start
    doc = np.searchsorted(text_starts, start, "right") - 1  # of equal starts the last; the others are empty
    words = np.ndarray(size + 9, ">u8", data, strides=(1,))  # the eight bytes from each position on
    bits = np.uint64(8)

    def word(at: np.ndarray, used: np.ndarray) -> np.ndarray:
        unused = bits * (8 - np.minimum(used, 8)).astype(np.uint64)
        return words[at].astype(np.uint64) >> unused << unused

    bucket = np.where(length <= 16, (length + 7) // 8, np.ceil(np.log2(np.maximum(length, 1))).astype(np.int64))
    bucket[(length > 16) & (bucket < 5)] = 5  # 17 to 32 bytes
    for b in np.unique(bucket):
        mine = np.flatnonzero(bucket == b)
        at, used, doc_, group_ = start[mine], length[mine], doc[mine], group[doc[mine]]
        if b <= 2:
            keys = [word(at, used)] if b == 1 else [word(at + 8, used - 8), word(at, used)]
            order = _radix_order([*keys, group_])
            rows, n, docs = _runs(order, [*keys, group_], doc_)
        else:
            width = int(used.max())
            letters = np.zeros((len(mine), width), np.uint8)
            letters[np.arange(width) < used[:, None]] = _gathered(data, at, used)
            text = letters.view(f"S{width}").ravel()
            order = np.argsort(text, kind="stable")
            order = order[np.argsort(group_[order], kind="stable")]
            rows, n, docs = _runs(order, [text, group_], doc_)
        ends = np.concatenate([[0], np.cumsum(used[rows])]).astype(np.int32)
        terms = pa.StringArray.from_buffers(len(rows), pa.py_buffer(ends), pa.py_buffer(_gathered(data, at[rows], used[rows])))
        yield group_[rows], terms, n, docs


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = batch.column("text").cast(pa.large_binary())
        ends = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
        data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
        group, names = pd.MultiIndex.from_arrays([batch.column(c).to_pandas() for c in ("lang", "source")]).factorize()
        group = group.astype(np.uint32)
        lang, source = (pa.array(names.get_level_values(i), pa.string()) for i in (0, 1))
        row = 0
        while row < len(text):  # whole texts only
            last = max(row + 1, int(np.searchsorted(ends, ends[row] + _BYTES_AT_ONCE, "right")) - 1)
            starts = ends[row:last] - ends[row]
            for found, terms, n, docs in count_terms(data[ends[row] : ends[last]], starts, group[row:last]):
                of = pa.array(found)
                yield pa.RecordBatch.from_arrays([lang.take(of), source.take(of), terms, pa.array(n), pa.array(docs)], ["lang", "source", "term", "n", "docs"])
            row = last


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences of each term and the number of texts that hold it.

    Nulls in ``text``, ``lang`` and ``source`` count as empty strings. Terms are
    lower-cased from A to Z only. Other columns are not read.
    """
    filled = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return filled.mapInArrow(_count_batches, _COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _rate(count: Column, total: Column, terms: Column) -> Column:
    wide = (count + ALLOWANCE).cast("decimal(38,0)") * F.lit(UNIT)
    return 1 + F.call_function("div", wide, total + ALLOWANCE * terms)


def _differences(mine: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Summed differences between all sources of a language over some of its terms."""
    groups = groups.sort_values("source", ignore_index=True)
    sources = pd.Index(groups["source"])
    term, terms = pd.factorize(mine["term"])
    most = int(mine["n"].max() + ALLOWANCE) if len(mine) else 0
    count = np.full((len(sources), len(terms)), ALLOWANCE, np.int64 if most < 2**63 // UNIT else object)
    count[sources.get_indexer(mine["source"]), term] += mine["n"].to_numpy()
    rate = (count * UNIT // np.maximum(1, groups["total"] + ALLOWANCE * groups["terms"]).to_numpy()[:, None]).astype(np.int64)
    return pd.concat(
        [pd.DataFrame({"lang": groups["lang"], "source": source, "item": sources, "value": np.abs(rate - rate[i]).sum(axis=1)}).drop(index=i) for i, source in enumerate(sources)]
    )


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for ``docs(text, lang, source)``.

    A language keeps the terms that at least ``min_docs`` of its documents hold. A
    term's rate in a source is ``1 + floor(10^9 * (n + 5) / (total + 5 * terms))``,
    where ``total`` sums n over the ``terms`` kept. Part ``pair`` has, for
    every other source of the language, the difference of rates summed over all
    kept terms (0 without any). Part ``term`` has the ``top`` terms that the source
    uses at a higher rate than its language. Ranks go by value, then by item.

    Nulls count as empty strings; an empty table has no rows; repeated rows count
    each time.
    """
    same_term = Window.partitionBy("lang", "term")
    counted = term_counts(docs).withColumn("in_lang", F.sum("n").over(same_term))
    kept = cut(
        counted.withColumn("lang_docs", F.sum("docs").over(same_term))
        .withColumn("one", (F.col("source") == F.min("source").over(same_term)).cast("bigint"))
        .where(F.col("lang_docs") >= min_docs)
        .select("lang", "source", "term", "n", "in_lang", "one")
    )
    names = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.sum("one").alias("ones"))
    same_lang = Window.partitionBy("lang")
    groups = cut(
        names.join(totals, ["lang", "source"], "left").fillna(0, ["total", "ones"])
        .withColumn("terms", F.sum("ones").over(same_lang))
        .withColumn("lang_total", F.sum("total").over(same_lang))
        .withColumn("sources", F.count(F.lit(1)).over(same_lang))
        .drop("ones")
    )
    cells, sources = groups.agg(F.max(F.col("terms") * F.col("sources")), F.max("sources")).first()
    deals = (cells or 0) // max(_CELLS_AT_ONCE, 16 * (sources or 0) ** 2) + 1  # a task returns a row for each pair of sources
    dealt = kept.select("lang", F.pmod(F.xxhash64("term"), F.lit(deals)).alias("deal"), "source", "term", "n")
    asked = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(deals - 1).cast("bigint"))).alias("deal"), "source", "total", "terms")
    pairs = (
        dealt.groupBy("lang", "deal").cogroup(asked.groupBy("lang", "deal"))
        .applyInPandas(_differences, "lang string, source string, item string, value bigint")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    excess = _rate(F.col("n"), F.col("total"), F.col("terms")) - _rate(F.col("in_lang"), F.col("lang_total"), F.col("terms"))
    terms = kept.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), excess.alias("value"))
    terms = terms.where(F.col("value") > 0).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return (
        pairs.withColumn("rank", F.row_number().over(best)).withColumn("part", F.lit("pair"))
        .unionByName(terms.withColumn("part", F.lit("term")))
        .select("lang", "source", "part", "item", "value", "rank")
    )

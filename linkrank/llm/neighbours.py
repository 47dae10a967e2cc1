"""Approximate nearest neighbours by a permutation index.

A vector is represented by the ``PREFIX`` pivots nearest to it, in order.
Vectors that lie close together see the pivots in nearly the same order. Each
pivot has an inverted file: which vectors list it, and at which place. A query
adds up, over the files of its own pivots, how far the places differ (Spearman's
footrule, where a pivot that is not listed stands at place ``PREFIX``), takes
the vectors with the smallest sums and ranks those by their exact cosine. How many
that must be depends on the data: evenly spread vectors need far more than
clustered ones. So each task first compares a sample of its queries with all its
vectors, and takes enough to hold nearly all the true neighbours found there.

The index is split by vectors into parts of bounded size. Every query visits
every part, so the work per task does not depend on how vectors are spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PIVOTS = 256  # vectors drawn as pivots, by a hash of their values
PREFIX = 32
PART_VECTORS = 8_192
PART_QUERIES = 4_096
RERANKED = 0.15  # least share of a part whose exact cosine is computed
SAMPLED = 128  # queries for which a task looks up where the true neighbours stand
FOUND = 0.97  # share of these neighbours that must be among the vectors taken
_FOUND = "query_id bigint, vec_id bigint, score double"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, v)`` without vectors that are null, all zero or hold null or non-finite components."""
    odd = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where("vec_id is not null and embedding is not null")
    return rows.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(~odd & F.exists("v", lambda x: x != 0))


def _unit(rows: pd.Series) -> np.ndarray:
    vectors = np.array(rows.tolist(), float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares in range
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :prefix]


class InvertedFiles:
    """For each pivot, which vectors of one part list it, and at which place."""

    def __init__(self, lists: np.ndarray, pivots: int):
        self.size, self.prefix = lists.shape
        order = np.argsort(lists, axis=None, kind="stable")
        self.vector, self.place = np.divmod(order, self.prefix)
        self.start = np.searchsorted(lists.ravel()[order], np.arange(pivots + 1))

    def footrule(self, query: np.ndarray) -> np.ndarray:
        """The distance of every vector's pivot list to the query's, up to a constant."""
        total = np.zeros(self.size, np.int64)
        for place, pivot in enumerate(query):
            part = slice(self.start[pivot], self.start[pivot + 1])
            listed = self.place[part]
            # Both list it: the places' difference replaces what either would add without the other.
            total[self.vector[part]] += np.abs(listed - place) - (self.prefix - listed) - (self.prefix - place)
        return total


def _cosines(units: np.ndarray, unit: np.ndarray) -> np.ndarray:
    return (units * unit).sum(axis=1)  # the same for equal vectors, unlike a matrix product


def _taken_for_recall(files: InvertedFiles, ids: np.ndarray, units: np.ndarray, queries: list[tuple], k: int) -> int:
    """How many vectors with the smallest sums hold ``FOUND`` of the ``k`` truly nearest of ``queries``."""
    places = []
    for query_id, unit, seen in queries:
        others = np.flatnonzero(ids != query_id)
        true = others[np.lexsort((ids[others], -_cosines(units[others], unit)))[:k]]
        place = np.empty(len(ids), np.int64)
        place[np.argsort(files.footrule(seen), kind="stable")] = np.arange(len(ids))
        places.extend(place[true])
    return int(np.quantile(places, FOUND, method="higher")) + 1 if places else 0


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, reranked: float = RERANKED) -> DataFrame:
    """Each query's ``k`` nearest of ``vectors(vec_id, embedding)``, other than itself.

    ``queries`` has the same columns. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, the cosine in double precision; equal scores are ordered by
    ``vec_id``. All vectors must have the same length; unusable ones (see
    ``usable_vectors``) take no part. Of rows that repeat a ``vec_id``, one counts.
    """
    usable = usable_vectors(vectors)
    asked = usable_vectors(queries).select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"))
    drawn = usable.select("v").distinct().orderBy(F.xxhash64("v"), "v").limit(PIVOTS).toPandas()
    if drawn.empty:
        return usable.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    pivots = _unit(drawn["v"])
    prefix = min(PREFIX, len(pivots))
    n_parts = -(-usable.count() // PART_VECTORS)
    n_groups = max(1, -(-asked.count() // PART_QUERIES))
    # Both sides need keys of one type: equal numbers of different types are sent to different tasks.
    parts = usable.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(n_parts)).cast("int")).withColumn("set", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))))
    groups = asked.withColumn("set", F.pmod(F.xxhash64("query_id"), F.lit(n_groups)).cast("int")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))))

    def search(mine: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if mine.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        mine = mine.sort_values("vec_id")
        ids, units, wanted = mine["vec_id"].to_numpy(), _unit(mine["v"]), _unit(asking["q"])
        files = InvertedFiles(_nearest_pivots(units, pivots, prefix), len(pivots))
        searched = list(zip(asking["query_id"], wanted, _nearest_pivots(wanted, pivots, prefix)))
        sample = searched[:: -(-len(searched) // SAMPLED)]
        take = min(len(ids), max(64 * k, int(reranked * len(ids)) + 1, _taken_for_recall(files, ids, units, sample, k)))
        rows = []
        for query_id, unit, seen in searched:
            ranked = files.footrule(seen) * len(ids) + np.arange(len(ids))  # of equal sums, the smallest ids
            near = np.argpartition(ranked, take - 1)[:take]
            near = near[ids[near] != query_id]
            score = _cosines(units[near], unit)
            best = np.lexsort((ids[near], -score))[:k]
            rows.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near[best]], "score": score[best]}))
        return pd.concat(rows)

    found = parts.groupBy("part", "set").cogroup(groups.groupBy("part", "set")).applyInPandas(search, _FOUND)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

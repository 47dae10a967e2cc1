"""Short codes for vectors: product quantisation in whole numbers.

A vector's components are scaled to integers and cut into equal parts. Each part
position has a small codebook of typical parts, and a vector is stored as the
number of the nearest entry in each. The codebooks are refined in rounds: every
part goes to its nearest entry, then every entry moves to the mean of its parts.

The nearest entry is found by intersecting slices. For each dimension the
entries' coordinates are kept in order, each with a mask of the entries up to
there. The distance to one entry at hand gives a radius, and no nearer entry can
lie further away than that in any dimension. Two look-ups in a dimension's order
therefore give the mask of the entries within reach, and the masks of all
dimensions ANDed together leave the few whose distance must be worked out.

All arithmetic is on integers, so the result does not depend on how the vectors
are spread over tasks. A round sends one sum per codebook component from each
task; what reaches the driver has the size of the codebooks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from linkrank.sources.tables import new_run_dir

SCALE = 4096
LARGEST = 1 << 27  # of a scaled component, so that squared distances fit a long
_ROWS_AT_ONCE = 1 << 13


class EntryMasks:
    """One codebook (entries x width), indexed by coordinate."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        count = len(entries)
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        bits = np.zeros((count, -(-count // 64)), np.uint64)
        bits[np.arange(count), np.arange(count) // 64] = np.uint64(1) << (np.arange(count) % 64).astype(np.uint64)
        self.up_to = np.zeros((entries.shape[1], count + 1, bits.shape[1]), np.uint64)
        for dim in range(entries.shape[1]):
            self.up_to[dim, 1:] = np.bitwise_or.accumulate(bits[order[:, dim]], axis=0)
        self.widest = int(np.argmax(self.sorted[-1] - self.sorted[0]))
        self.along_widest = order[:, self.widest]

    def within(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each point, which entries differ by at most its ``radius`` in every dimension (points x entries)."""
        found = None
        for dim, masks in enumerate(self.up_to):
            low = np.searchsorted(self.sorted[:, dim], points[:, dim] - radius, "left")
            high = np.searchsorted(self.sorted[:, dim], points[:, dim] + radius, "right")
            slice_ = masks[high] ^ masks[low]
            found = slice_ if found is None else found & slice_
        return np.unpackbits(found.astype("<u8").view(np.uint8), axis=1, count=len(self.entries), bitorder="little")

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point (ties: the first) and the squared distance to it."""
        near = np.searchsorted(self.sorted[:, self.widest], points[:, self.widest])
        at_hand = self.entries[self.along_widest[np.minimum(near, len(self.entries) - 1)]]
        radius = np.sqrt(((points - at_hand) ** 2).sum(axis=1)).astype(np.int64) + 1  # rounding can't make it too small
        point, entry = np.nonzero(self.within(points, radius))
        distance = np.full((len(points), len(self.entries)), np.iinfo(np.int64).max)
        distance[point, entry] = ((points[point] - self.entries[entry]) ** 2).sum(axis=1)
        best = distance.argmin(axis=1)
        return best, distance[np.arange(len(points)), best]


@dataclass
class CodedVectors:
    """``codes`` holds the kept columns, ``code`` and ``error``; ``codebooks`` is parts x entries x width."""

    codes: DataFrame
    codebooks: np.ndarray
    scale: int = SCALE

    def vector(self, code: str) -> np.ndarray:
        """The approximate vector that a code stands for."""
        entries = self.codebooks[np.arange(len(self.codebooks)), list(bytes.fromhex(code))]
        return (entries.ravel() + 0.5) / self.scale  # the middle of what was rounded down


def _scaled(vectors: DataFrame, keep: Sequence[str], scale: int) -> DataFrame:
    """``row`` (the ``keep`` columns), ``vec_id`` and ``v``, the scaled components, of every usable vector."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("embedding").isNotNull()).where(~odd)
    return usable.select(
        F.struct(*keep).alias("row"), "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v")
    )


def _matrix(column: pa.Array, parts: int) -> np.ndarray:
    """The vectors of a batch as rows x parts x width."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), parts, -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
            yield batch.slice(start, _ROWS_AT_ONCE)


def _moved(table: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = [EntryMasks(b) for b in books]
        total = np.zeros((parts, entries, width + 1), np.int64)  # the last one counts
        for block in _blocks(batches):
            vectors = _matrix(block.column("v"), parts)
            for part, mask in enumerate(masks):
                chosen, _ = mask.nearest(vectors[:, part])
                np.add.at(total[part, :, :width], chosen, vectors[:, part])
                total[part, :, width] += np.bincount(chosen, minlength=entries)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": used, "total": total.ravel()[used]})

    found = table.select("v").mapInArrow(sums, "cell bigint, total bigint").groupBy("cell").agg(F.sum("total").alias("total"))
    total = np.zeros(parts * entries * (width + 1), np.int64)
    for cell, value in found.collect():  # at most one row for each codebook component
        total[cell] = value
    total = total.reshape(parts, entries, width + 1)
    count = total[:, :, width:]
    return np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), books)


def _coded(table: DataFrame, books: np.ndarray) -> DataFrame:
    parts = len(books)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = [EntryMasks(b) for b in books]
        for block in _blocks(batches):
            vectors = _matrix(block.column("v"), parts)
            nearest = [mask.nearest(vectors[:, part]) for part, mask in enumerate(masks)]
            digits = np.stack([chosen for chosen, _ in nearest], axis=1).astype(np.uint8).tobytes().hex()
            codes = [digits[i : i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            error = np.sum([distance for _, distance in nearest], axis=0)
            yield pa.RecordBatch.from_arrays([block.column("row"), pa.array(codes, pa.string()), pa.array(error, pa.int64())], ["row", "code", "error"])

    columns = StructType([table.schema["row"], StructField("code", StringType()), StructField("error", LongType())])
    return table.select("row", "v").mapInArrow(code, columns).select("row.*", "code", "error")


def encode_vectors(
    vectors: DataFrame, keep: Sequence[str] = ("vec_id",), parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = SCALE
) -> CodedVectors:
    """Codes of all ``vectors(vec_id, embedding)`` and the codebooks they refer to.

    A component x counts as ``floor(scale * x)``. The codebooks start as the
    parts of the ``entries`` smallest ``vec_id`` (all, if there are fewer) and
    are refined ``rounds`` times; an entry without parts stays. ``code`` has two
    hex digits for each part, ``error`` is the squared distance between the
    scaled vector and its code's.

    Vectors that are null or hold null or non-finite components are left out.
    Repeated rows are coded like any other, and without usable vectors there are
    no codes and no codebooks. Columns other than ``keep`` are not read. Vectors
    whose length differs or does not divide into ``parts``, and components
    beyond 2^27 when scaled, raise a ``ValueError``.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    spark = vectors.sparkSession
    path = os.path.join(new_run_dir(spark, "vector-codes"), "scaled")
    _scaled(vectors, keep, scale).write.parquet(path)
    table = spark.read.parquet(path)
    shortest, longest, least, most = table.agg(
        F.min(F.size("v")), F.max(F.size("v")), F.min(F.array_min("v")), F.max(F.array_max("v"))
    ).first()
    if shortest is None:
        return CodedVectors(_coded(table, np.zeros((parts, 1, 1), np.int64)), np.zeros((parts, 0, 0), np.int64), scale)
    if shortest != longest or longest % parts or not longest:
        raise ValueError(f"vectors must have one length that divides into {parts} parts, found lengths {shortest} to {longest}")
    if max(-least, most) > LARGEST:
        raise ValueError(f"scaled components lie between {least} and {most}, beyond {LARGEST}")
    start = table.orderBy(F.col("vec_id").asc_nulls_last(), "v").limit(entries).select("v").collect()
    books = np.array([r["v"] for r in start], np.int64).reshape(len(start), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _moved(table, books)
    return CodedVectors(_coded(table, books), books, scale)

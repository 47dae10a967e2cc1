"""Token ids of a corpus as compressed bit-plane or byte-plane blocks.

The ids of all documents, in ascending ``doc_id`` order (or first by a column of
the caller's choice) and each closed by an end id, form one long sequence. It is stored in a folder of three tables:

* ``blocks``: fixed-size blocks of ids. A block's ids are transposed into
  planes (the lowest bits or bytes of all its ids, then the next ones, …) and
  each plane is compressed with zstandard on its own, since the high planes
  are almost constant. Every block also lists the documents it holds.
* ``shards``: where each shard's ids start in the whole sequence.
* ``chunks``: the chunk index; where each block starts, how many ids and
  bytes it holds and in which shard it lies.

Blocks are rows of Parquet files, so a lost executor's half-written output is
never read and any store that Spark reaches can hold them. A document with a
null text has only the end id. Rows with a null ``doc_id`` come first, rows
that repeat a ``doc_id`` are kept, in text order.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.llm.encoding import encoder_for

BLOCK_IDS = 65_536
END_ID = 2
_BLOCKS = (
    "shard int, block int, n_ids int, plane_bytes array<int>, planes binary, "
    "ordinals array<bigint>, doc_ids array<bigint>, offsets array<int>"
)
_PIECES = "shard int, ordinal bigint, doc_id bigint, block int, at int, n int, crc bigint, ids binary"


def to_planes(ids: np.ndarray, unit: str) -> list[bytes]:
    """32 bit planes or 4 byte planes of unsigned 32-bit ids, lowest first."""
    columns = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if unit == "byte":
        return [columns[:, i].tobytes() for i in range(4)]
    bits = np.unpackbits(columns, axis=1, bitorder="little")
    return [row.tobytes() for row in np.packbits(bits.T, axis=1)]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ids whose planes ``to_planes`` made; the number of planes tells the unit."""
    rows = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    if len(planes) == 32:
        bits = np.unpackbits(rows, axis=1, count=n)
        rows = np.packbits(bits.T, axis=1, bitorder="little").T
    return np.ascontiguousarray(rows.T).view("<u4").reshape(-1)


class _BlockBuilder:
    """Cuts a shard's ids into fixed-size blocks while they arrive."""

    def __init__(self, shard: int, block_ids: int, unit: str):
        self.shard, self.size, self.unit = shard, block_ids, unit
        self.block, self.filled, self.ordinal = 0, 0, 0
        self.parts: list[np.ndarray] = []
        self.documents: list[tuple] = []
        self.zstd = zstandard.ZstdCompressor(level=3)

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        while len(ids):
            part, ids = ids[: self.size - self.filled], ids[self.size - self.filled :]
            self.documents.append((self.ordinal, doc_id, self.filled))
            self.parts.append(part)
            self.filled += len(part)
            if self.filled == self.size:
                yield self.finish()
        self.ordinal += 1

    def finish(self) -> tuple:
        planes = [self.zstd.compress(p) for p in to_planes(np.concatenate(self.parts), self.unit)]
        ordinals, doc_ids, offsets = map(list, zip(*self.documents))
        row = (self.shard, self.block, self.filled, [len(p) for p in planes], b"".join(planes), ordinals, doc_ids, offsets)
        self.block, self.filled, self.parts, self.documents = self.block + 1, 0, [], []
        return row


def write_token_blocks(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    unit: str = "byte",
    block_ids: int = BLOCK_IDS,
    end_id: int = END_ID,
    shards: int | None = None,
    order: str | None = None,
) -> None:
    """Encode the ``text`` of ``docs`` and write the folder ``path``.

    With ``order``, documents follow that column, nulls last, and then ``doc_id``.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = [f.split(" ")[0] for f in _BLOCKS.split(", ")]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_for(tokenizer_file)
        builder = _BlockBuilder(TaskContext.get().partitionId(), block_ids, unit)
        for batch in batches:
            doc_ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
            for start in range(0, len(batch), 256):
                texts = batch["text"].iloc[start : start + 256].fillna("").tolist()
                rows = []
                for doc_id, ids in zip(doc_ids[start:], encoder.encode(texts)):
                    rows += builder.add(doc_id, np.append(ids, np.uint32(end_id)))
                if rows:
                    yield pd.DataFrame(rows, columns=names)
        if builder.filled:
            yield pd.DataFrame([builder.finish()], columns=names)

    tie = F.xxhash64("text")  # spreads rows that repeat one doc_id
    first = [order] if order else []
    keys = [*(F.col(c).asc_nulls_last() for c in first), "doc_id", "tie"]
    (
        docs.select(*first, "doc_id", "text", tie.alias("tie"))
        .repartitionByRange(shards, *keys)
        .sortWithinPartitions(*keys, "text")
        .select(F.col("doc_id").cast("string").alias("doc_id"), "text")
        .mapInPandas(encode, _BLOCKS)
        .write.option("compression", "none")
        .parquet(os.path.join(path, "blocks"))
    )
    blocks = spark.read.parquet(os.path.join(path, "blocks"))
    in_order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    blocks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids")).select(
        "shard", "n_ids", F.coalesce(F.sum("n_ids").over(in_order), F.lit(0)).alias("start")
    ).coalesce(1).write.parquet(os.path.join(path, "shards"))
    starts = spark.read.parquet(os.path.join(path, "shards")).select("shard", F.col("start").alias("shard_start"))
    blocks.join(starts, "shard").select(
        (F.col("shard_start") + F.col("block").cast("bigint") * block_ids).alias("start"),
        "n_ids",
        F.aggregate("plane_bytes", F.lit(0), lambda a, b: a + b).alias("bytes"),
        "shard",
        "block",
    ).write.parquet(os.path.join(path, "chunks"))


def _ids_of_block(row, zstd: zstandard.ZstdDecompressor) -> np.ndarray:
    ends = np.cumsum(row.plane_bytes)
    planes = [zstd.decompress(row.planes[e - n : e]) for e, n in zip(ends, row.plane_bytes)]
    return from_planes(planes, row.n_ids)


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The documents of each block. Only a document at a block's edge may go on elsewhere and needs its ids."""
    zstd = zstandard.ZstdDecompressor()
    names = [f.split(" ")[0] for f in _PIECES.split(", ")]
    for batch in batches:
        for row in batch.itertuples(index=False):
            ids = _ids_of_block(row, zstd).tobytes()
            ends = [*row.offsets[1:], row.n_ids]
            last = len(row.ordinals) - 1
            rows = []
            for i, (ordinal, doc_id, at, end) in enumerate(zip(row.ordinals, row.doc_ids, row.offsets, ends)):
                part = ids[4 * at : 4 * end]
                inner = 0 < i < last
                rows.append((row.shard, ordinal, doc_id, row.block, at, end - at, zlib.crc32(part) if inner else None, None if inner else part))
            out = pd.DataFrame(rows, columns=names)
            yield out.astype({"doc_id": "Int64", "crc": "Int64"})


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row for each stored document, from the files: ``doc_id``, ``start``
    (ids before it), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian
    unsigned 32-bit integers)."""
    blocks = spark.read.parquet(os.path.join(path, "blocks"))
    chunks = spark.read.parquet(os.path.join(path, "chunks")).select("shard", "block", "start")
    pieces = blocks.select("shard", "block", "n_ids", "plane_bytes", "planes", "ordinals", "doc_ids", "offsets").mapInPandas(_pieces, _PIECES)
    edge = F.when(F.col("ids").isNotNull(), F.struct("block", "ids"))
    whole = pieces.groupBy("shard", "ordinal").agg(
        F.min(F.struct("block", "at")).alias("first"),
        F.min("doc_id").alias("doc_id"),
        F.sum("n").cast("bigint").alias("n_tokens"),
        F.max("crc").alias("crc"),
        F.sort_array(F.collect_list(edge)).alias("edges"),
    )
    joined = F.concat(F.lit(b""), F.aggregate("edges", F.lit(b""), lambda a, b: F.concat(a, b["ids"])))
    return whole.join(chunks.withColumnRenamed("block", "first_block"), (whole.shard == chunks.shard) & (F.col("first.block") == F.col("first_block"))).select(
        "doc_id",
        (F.col("start") + F.col("first.at")).alias("start"),
        "n_tokens",
        F.coalesce("crc", F.crc32(joined)).alias("ids_crc32"),
    )

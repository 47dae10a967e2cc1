"""Token totals by source, language and tokenizer version, kept up to date by deltas.

A store is a folder of three append-only tables:

* ``ledger``: signed entries for each document. What a document counts now is
  the sum of its entries.
* ``deltas``: each batch's entries, summed by source, language and tokenizer
  version. Totals are the sums of these few rows; no document is read again.
* ``commits``: which attempt at a batch counts.

A batch writes its entries under a new attempt name and is committed last, by one
small row. A batch that broke off leaves entries that nothing reads, and a
batch that is applied again changes nothing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.encoding import encoder_for
from linkrank.operators.lineage import cut

_GROUP = ["source", "lang", "tokenizer_version"]
_ENTRY = "doc_id bigint, source string, lang string, tokenizer_version string, docs bigint, tokens bigint, attempt string"
_DELTA = "source string, lang string, tokenizer_version string, docs bigint, tokens bigint, attempt string"
_COMMIT = "batch_id string, attempt string"


def count_tokens(docs: DataFrame, tokenizer_file: str, version: str) -> DataFrame:
    """``(doc_id, source, lang, tokenizer_version, n_tokens)`` for every row; a null text has 0 tokens."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_for(tokenizer_file)
        for batch in batches:
            batch["n_tokens"] = np.array([len(ids) for ids in encoder.encode(batch.pop("text").fillna("").tolist())], np.int64)
            yield batch

    counted = docs.where("doc_id is not null").select("doc_id", "source", "lang", "text").mapInPandas(count, "doc_id bigint, source string, lang string, n_tokens bigint")
    return counted.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer_version"), "n_tokens")


def _read(spark: SparkSession, store: str, table: str, schema: str) -> DataFrame:
    """A table of the store, empty if it has not been written yet."""
    try:
        return spark.read.schema(schema).parquet(os.path.join(store, table))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _committed(spark: SparkSession, store: str, table: str, schema: str) -> DataFrame:
    chosen = _read(spark, store, "commits", _COMMIT).groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return _read(spark, store, table, schema).join(chosen.select("attempt"), "attempt", "left_semi")


def apply_changes(store: str, batch_id: str, changes: DataFrame) -> bool:
    """Apply one batch of ``changes(doc_id, source, lang, tokenizer_version, n_tokens)``.

    A row inserts its document or replaces what the tokenizer version counted for
    it before, also under another source or language. A null ``n_tokens`` deletes
    it. Of several rows for one document and version, the largest count holds.
    Rows without a ``doc_id`` are ignored. Returns False, without any change, if
    ``batch_id`` was applied before.
    """
    spark = changes.sparkSession
    if not _read(spark, store, "commits", _COMMIT).where(F.col("batch_id") == batch_id).isEmpty():
        return False
    attempt = uuid.uuid4().hex
    key = ["doc_id", "tokenizer_version"]
    # Read twice below, and counting tokens costs far more than writing the counts.
    latest = cut(
        changes.where("doc_id is not null")
        .groupBy(*key)
        .agg(F.max(F.struct(F.col("n_tokens").cast("bigint").alias("n_tokens"), "source", "lang")).alias("new"))
    )
    touched = _committed(spark, store, "ledger", _ENTRY).join(latest.select(*key), key, "left_semi")
    before = touched.groupBy("doc_id", *_GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).where("docs <> 0 or tokens <> 0")
    removed = before.select("doc_id", *_GROUP, (-F.col("docs")).alias("docs"), (-F.col("tokens")).alias("tokens"))
    added = latest.where("new.n_tokens is not null").select(
        "doc_id", "new.source", "new.lang", "tokenizer_version", F.lit(1).cast("bigint").alias("docs"), F.col("new.n_tokens").alias("tokens")
    )
    entries = removed.unionByName(added).withColumn("attempt", F.lit(attempt))
    entries.write.mode("append").parquet(os.path.join(store, "ledger"))
    written = _read(spark, store, "ledger", _ENTRY).where(F.col("attempt") == attempt)
    deltas = written.groupBy(*_GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).withColumn("attempt", F.lit(attempt))
    deltas.write.mode("append").parquet(os.path.join(store, "deltas"))
    commit = spark.range(1).select(F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"))
    commit.write.mode("append").parquet(os.path.join(store, "commits"))
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """``(source, lang, tokenizer_version, docs, tokens)`` after all committed batches, without empty groups."""
    deltas = _committed(spark, store, "deltas", _DELTA)
    return deltas.groupBy(*_GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).where("docs <> 0")

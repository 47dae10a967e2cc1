"""The operators as jobs on a warehouse folder, each ``job(spark, tables_dir)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import mixing, neighbours, personal_data, simhash, spaced_seeds, token_blocks, toxicity, url_filter, vector_codes
from linkrank.llm.encoding import default_tokenizer_file
from linkrank.llm.line_dedup import repeated_lines
from linkrank.llm.source_divergence import DIVERGENCE_SQL, source_divergence
from linkrank.operators.lineage import cut
from linkrank.sources.tables import new_run_dir, read_table

BLOCKED = ("net/", "example.com/de/")
ALLOWED = ("example.net/en/", "org/fr/")
QUERY_EVERY = 50  # every fiftieth vector is looked up


def encoded_documents(docs: DataFrame, order: str | None = None) -> DataFrame:
    """Write all texts as token blocks, by ``order`` if given, and list the documents read back from them."""
    spark = docs.sparkSession
    path = os.path.join(new_run_dir(spark, "token-blocks"), "tokens")
    token_blocks.write_token_blocks(docs, path, default_tokenizer_file(), order=order)
    return token_blocks.read_token_documents(spark, path)


def token_blocks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode ``documents`` into byte-plane blocks and describe each stored document."""
    return encoded_documents(read_table(spark, tables_dir, "documents"))


def simhash_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_duplicates(read_table(spark, tables_dir, "documents"))


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))


def benchmark_overlaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in documents."""
    return spaced_seeds.benchmark_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def source_mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The slot of every document in a run that keeps to tempered source weights."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.schedule(docs, mixing.tempered_weights(docs))


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed."""
    pages = read_table(spark, tables_dir, "pages")
    return url_filter.judge_urls(pages, url_filter.rules_table(pages, BLOCKED, ALLOWED))


def repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lines of each document repeat, or nearly repeat, an earlier line of the corpus."""
    return repeated_lines(read_table(spark, tables_dir, "documents"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probabilities of being poor and toxic, and the verdict ``toxic``."""
    docs = read_table(spark, tables_dir, "documents")
    chain = toxicity.fit_from_labels(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", chain.probabilities(F.col("text")).alias("p"))
    return scored.select("doc_id", F.col("p.poor").alias("p_poor"), F.col("p.toxic").alias("p_toxic"), (F.col("p.toxic") >= 0.5).alias("toxic"))


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document."""
    return personal_data.personal_data(read_table(spark, tables_dir, "documents"))


def vector_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's code and error, the error of all vectors with its label, and a digest of the codebooks."""
    coded = vector_codes.encode_vectors(read_table(spark, tables_dir, "embeddings"), keep=("vec_id", "label"))
    codes = cut(coded.codes)
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, coded.codebooks.ravel())).encode()).hexdigest()
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def source_divergence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the sources of each language differ, and the terms each source favours."""
    return source_divergence(read_table(spark, tables_dir, "documents"))

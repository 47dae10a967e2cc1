"""From a document table to training tokens, in five stages.

Each stage takes ``(spark, docs, tables_dir)``, works on all documents that the
stage before kept and returns the kept ones with their columns unchanged; mixing
keeps all of them and adds their place in the mixture. The last one returns a row for each document it encoded. ``run`` writes every
stage's result below the shared folder and reads it again for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import mixing, simhash, spaced_seeds, toxicity
from linkrank.llm.jobs import encoded_documents
from linkrank.sources.tables import new_run_dir, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier chain finds toxic."""
    chain = toxicity.fit_from_labels(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return docs.where(chain.probabilities(F.col("text"))["toxic"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.keep_one_of_each(docs, simhash.simhash_duplicates(docs))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of a benchmark."""
    return spaced_seeds.drop_contaminated(docs, spaced_seeds.benchmark_overlaps(docs, read_table(spark, tables_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its place in an order that keeps to the sources' target weights."""
    return mixing.mixture(docs, mixing.tempered_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents, in the order of the mixture if they have one."""
    return encoded_documents(docs, mixing.SLOT if mixing.SLOT in docs.columns else None)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("token_output", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, from ``documents`` in ``tables_dir``."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Skew-safe ordered operators and multi-cutoff snapshots against their plain forms."""

import os

import pytest
from pyspark.sql import functions as F
from linkrank.operators.snapshot import revision_as_of, revision_as_of_many


@pytest.fixture(scope="module")
def skewed(spark):
    # One group holds most rows, so it spans several range partitions.
    hot = spark.range(3000).select(F.lit("hot").alias("g"), (F.col("id") * 7 % 3001).alias("k"), F.col("id").alias("v"))
    cold = spark.range(60).select(F.concat(F.lit("g"), (F.col("id") % 6).cast("string")).alias("g"), F.col("id").alias("k"), F.col("id").alias("v"))
    return hot.unionByName(cold).repartition(5)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_many_cutoffs_equal_one_at_a_time(spark, data_dir):
    revisions = spark.read.parquet(os.path.join(data_dir, "odd", "revisions.parquet"))
    cutoffs = ["2019-01-01T00:00:00Z", "2003-01-01T00:00:00Z", "2011-06-30T12:00:00Z", "1999-01-01T00:00:00Z"]
    together = revision_as_of_many(revisions, cutoffs, ("rev_id", "main"), key="g")
    for i, cutoff in enumerate(cutoffs):
        alone = revision_as_of(revisions, cutoff, ("rev_id", "main"))
        assert _rows(together.where(F.col("g") == i), ["title", "rev_id"]) == _rows(alone, ["title", "rev_id"])

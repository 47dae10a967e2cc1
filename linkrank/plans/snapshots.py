"""Snapshot jobs: the wiki as it stands now, or as it stood at a moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import article_links
from linkrank.operators.snapshot import latest_revision, revision_as_of
from linkrank.plans.ranking import DEFAULT_CUTOFF
from linkrank.sources.tables import read_revisions

SNAPSHOT_COLUMNS = ("article_id", "rev_id", "ts", "main")


def latest_revision_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title the revision with the highest id: ``title, article_id, rev_id, ts, main``."""
    return latest_revision(read_revisions(spark, tables_dir), SNAPSHOT_COLUMNS)


def revision_as_of_job(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Per title the latest revision strictly before ``cutoff``."""
    return revision_as_of(read_revisions(spark, tables_dir), cutoff, SNAPSHOT_COLUMNS)


def dangling_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current pages whose chosen revision has no usable article link."""
    snap = latest_revision(read_revisions(spark, tables_dir), ("rev_id", "main"))
    return snap.where(F.size(article_links("main")) == 0).select(
        "title", "rev_id", F.col("main").isNull().alias("main_is_null")
    )

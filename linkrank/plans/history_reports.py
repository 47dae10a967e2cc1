"""Reports over the whole revision history (all revisions, not a snapshot).

The history may hold the same revision more than once (overlapping loads);
rows sharing a ``rev_id`` are copies, so reports that count revisions first
keep one row per ``rev_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import article_links
from linkrank.operators.ordered import previous_in_order
from linkrank.sources.tables import read_revisions


def one_row_per_revision(revisions: DataFrame, columns: list[str]) -> DataFrame:
    """Keep ``columns`` of one copy per ``rev_id`` (copies are identical)."""
    cols = columns if "rev_id" in columns else ["rev_id", *columns]
    return revisions.select(*cols).dropDuplicates(["rev_id"])


def _anonymous(c: str = "username"):
    return F.col(c).startswith("ip:")


def page_edit_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title: revisions, distinct editors, anonymous and minor edits, first and last time."""
    revs = one_row_per_revision(read_revisions(spark, tables_dir), ["title", "user_id", "username", "minor", "ts"])
    return revs.groupBy("title").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.countDistinct("user_id").alias("editors"),
        F.count(F.when(_anonymous(), True)).alias("anonymous"),
        F.count(F.when(F.col("minor"), True)).alias("minor"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def yearly_edit_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar year (UTC): revisions, pages touched, editors, anonymous edits."""
    revs = one_row_per_revision(
        read_revisions(spark, tables_dir).where(F.col("ts").isNotNull()), ["title", "user_id", "username", "ts"]
    )
    return revs.groupBy(F.year("ts").alias("year")).agg(
        F.count(F.lit(1)).alias("revisions"),
        F.countDistinct("title").alias("pages"),
        F.countDistinct("user_id").alias("editors"),
        F.count(F.when(_anonymous(), True)).alias("anonymous"),
    )


def duplicate_revision_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revision ids stored in more than one row, with how many distinct versions."""
    revisions = read_revisions(spark, tables_dir)
    others = [c for c in revisions.columns if c != "rev_id"]
    versions = revisions.groupBy("rev_id", *others).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("rev_id").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("distinct_versions")
    )
    return per_id.where(F.col("copies") >= 2).select(
        "rev_id", F.col("copies").cast("bigint"), F.col("distinct_versions").cast("bigint")
    )


def same_time_revisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(title, second) pairs holding two or more distinct revisions."""
    revs = read_revisions(spark, tables_dir).where(F.col("ts").isNotNull()).select("title", "ts", "rev_id")
    grouped = revs.groupBy("title", "ts").agg(F.sort_array(F.collect_set("rev_id")).alias("rev_ids"))
    return grouped.where(F.size("rev_ids") >= 2)


def revision_order_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles whose highest revision id is not their latest revision in time."""
    revs = read_revisions(spark, tables_dir).where(F.col("ts").isNotNull())
    picked = revs.groupBy("title").agg(
        F.max(F.struct("rev_id", "ts")).alias("by_id"),
        F.max(F.struct("ts", "rev_id")).alias("by_time"),
    )
    return picked.where(F.col("by_id.rev_id") != F.col("by_time.rev_id")).select(
        "title",
        F.col("by_id.rev_id").alias("max_rev_id"),
        F.col("by_id.ts").alias("max_ts"),
        F.col("by_time.rev_id").alias("latest_rev_id"),
        F.col("by_time.ts").alias("latest_ts"),
    )


def recreated_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles used by two or more article ids, with their distinct revision count."""
    revs = read_revisions(spark, tables_dir).select("title", "article_id", "rev_id")
    per_article = revs.groupBy("title", "article_id").agg(F.countDistinct("rev_id").alias("n"))
    per_title = per_article.groupBy("title").agg(
        F.sort_array(F.collect_list("article_id")).alias("article_ids"),
        F.sum("n").cast("bigint").alias("revisions"),
    )
    return per_title.where(F.size("article_ids") >= 2)


def renamed_articles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article ids seen under two or more titles, with the earliest title."""
    revs = read_revisions(spark, tables_dir).select("article_id", "title", "ts", "rev_id")
    earliest = F.min(F.when(F.col("ts").isNotNull(), F.struct("ts", "rev_id", "title")))
    per_article = revs.groupBy("article_id").agg(
        F.sort_array(F.collect_set("title")).alias("titles"), earliest.alias("first")
    )
    return per_article.where(F.size("titles") >= 2).select(
        "article_id", "titles", F.col("first.title").alias("first_title")
    )


def link_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links added and removed by every revision against the title's previous one.

    Revisions are ordered by (title, ts, rev_id) with a skew-safe neighbour
    lookup; exact copies of a revision sit next to each other in that order
    and are dropped there, which saves a separate shuffle to remove them.
    """
    revs = (
        read_revisions(spark, tables_dir)
        .where(F.col("ts").isNotNull())
        .select("title", "ts", "rev_id", F.array_distinct(article_links("main")).alias("links"))
    )
    paired = previous_in_order(revs, ["title"], ["ts", "rev_id"], ["rev_id", "links"])
    fresh = paired.where(F.col("prev_rev_id").isNull() | (F.col("prev_rev_id") != F.col("rev_id")))
    before = F.coalesce("prev_links", F.array().cast("array<string>"))
    return fresh.select(
        "rev_id",
        "title",
        F.size(F.array_except("links", before)).cast("bigint").alias("added"),
        F.size(F.array_except(before, "links")).cast("bigint").alias("removed"),
    )


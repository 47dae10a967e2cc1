"""Link periods: from when until when each page linked to each target.

The table answers for any moment which links stood then, without going through
the revisions again.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import article_links, cutoff_literal
from linkrank.operators.ordered import HEAVY_ROWS, previous_by_time
from linkrank.sources.tables import new_run_dir, read_revisions


def page_versions(revisions: DataFrame) -> DataFrame:
    """``(title, ts, links)``: the distinct links to other pages that a title had from each moment on.

    Revisions without a time are left out; of those at one moment the highest ``rev_id`` counts.
    """
    dated = revisions.where(F.col("ts").isNotNull())
    links = F.array_distinct(F.filter(article_links("main"), lambda x: x != F.col("title")))
    chosen = dated.groupBy("title", "ts").agg(F.max(F.struct("rev_id", "main")).alias("best")).select("title", "ts", "best.main")
    return chosen.select("title", "ts", links.alias("links"))


def link_periods(revisions: DataFrame, heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """``(src, dst, valid_from, valid_to)``: one row for each unbroken time a page had a link.

    ``valid_to`` is when the first revision without the link came, or null while
    it stands. Each revision is compared with the one before, so only links that
    came or went give rows, however often a page is edited.
    """
    versions = page_versions(revisions)
    none = F.array().cast("array<string>")
    changes = previous_by_time(versions, "title", "ts", ["links"], heavy_rows=heavy_rows).withColumn("prev_links", F.coalesce("prev_links", none))

    def marked(links: Column, starts: bool) -> Column:
        return F.transform(links, lambda x: F.struct(x.alias("dst"), F.lit(starts).alias("starts")))

    came, went = F.array_except("links", "prev_links"), F.array_except("prev_links", "links")
    events = changes.select(
        F.col("title").alias("src"), "ts", F.explode(F.concat(marked(came, True), marked(went, False))).alias("event")
    ).select("src", "event.dst", "ts", "event.starts")
    # A link's starts and ends take turns, so the nth end belongs to the nth start.
    lists = events.groupBy("src", "dst").agg(
        F.array_sort(F.collect_list(F.when(F.col("starts"), F.col("ts")))).alias("starts"),
        F.array_sort(F.collect_list(F.when(~F.col("starts"), F.col("ts")))).alias("ends"),
    )
    period = F.explode(F.arrays_zip("starts", "ends")).alias("period")
    return lists.select("src", "dst", period).select(
        "src", "dst", F.col("period.starts").alias("valid_from"), F.col("period.ends").alias("valid_to")
    )


def links_at(periods: DataFrame, moment: str | dt.datetime) -> DataFrame:
    """``(src, dst)`` of the links that stood just before ``moment``."""
    at = cutoff_literal(moment)
    return periods.where((F.col("valid_from") < at) & (F.col("valid_to").isNull() | (F.col("valid_to") >= at))).select("src", "dst")


def link_lifetimes_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the link periods of the whole history to ``link_periods`` and return them."""
    path = os.path.join(output_dir or new_run_dir(spark, "link_lifetimes"), "link_periods")
    link_periods(read_revisions(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)

"""What the edit history says about single links: where they led, which came back, who put them there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import article_links
from linkrank.operators.lineage import cut
from linkrank.operators.ordered import HEAVY_ROWS, latest_before, number_in_order, previous_by_time, previous_in_order
from linkrank.sources.tables import read_revisions


def link_targets_at_edit(revisions: DataFrame, heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """``(rev_id, link, target_rev_id, target_ts)``: the linked page's revision that was current when each edit was made.

    One row for each revision with a time and each of its distinct links. Both
    target columns are null where the link led nowhere yet. Of a page's revisions at one moment
    the highest ``rev_id`` counts; repeated rows change nothing.
    """
    dated = revisions.where(F.col("ts").isNotNull())
    lookups = dated.select("rev_id", "ts", F.explode(F.array_distinct(article_links("main"))).alias("link"))
    versions = dated.groupBy(F.col("title").alias("link"), "ts").agg(F.max("rev_id").alias("target"))
    found = latest_before(lookups, versions, "link", "ts", ["target", "ts"], heavy_rows=heavy_rows)
    # Copies of a revision give equal rows. They lie together already, as all rows of a link do.
    return found.select("rev_id", "link", F.col("found_target").alias("target_rev_id"), F.col("found_ts").alias("target_ts")).distinct()


def link_reverts(revisions: DataFrame) -> DataFrame:
    """``(rev_id, title, restored_rev_id, undone)``: revisions that bring back an earlier set of links.

    ``restored_rev_id`` is the page's latest earlier revision with the same links,
    and ``undone`` counts the revisions between the two, at least one. Pages without
    links restore nothing. Sets are compared by their SHA-256 digests.
    """
    links = F.array_sort(F.array_distinct(article_links("main")))
    digest = F.when(F.size(links) > 0, F.sha2(F.to_json(links), 256))
    versions = revisions.where(F.col("ts").isNotNull()).select("title", "ts", "rev_id", digest.alias("links")).distinct()
    numbered = number_in_order(versions, ["title"], ["ts", "rev_id"], name="n").where(F.col("links").isNotNull())
    same = previous_in_order(numbered.select("title", "links", "n", "rev_id"), ["title", "links"], ["n"], ["n", "rev_id"])
    undone = F.col("n") - F.col("prev_n") - 1
    return same.where(undone > 0).select("rev_id", "title", F.col("prev_rev_id").alias("restored_rev_id"), undone.alias("undone"))


def outside_link_origins(revisions: DataFrame, heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """For every outside address on a current page, the edit that put it there.

    Returns ``title, url, rev_id, ts, username, user_id, pages``; ``pages`` counts the
    current pages with the address. An address that was taken out and came back
    counts from its return. Revisions without a time are left out.

    Each revision is compared with the one before. An address stands now if the
    last thing that happened to it on the page is that it came.
    """
    dated = revisions.where(F.col("ts").isNotNull())
    urls = F.array_sort(F.array_distinct(article_links("external")))
    versions = dated.select("title", "ts", "rev_id", "username", "user_id", urls.alias("urls")).distinct()
    changes = previous_by_time(versions, "title", "ts", ["urls"], heavy_rows=heavy_rows, then=["rev_id"])
    changes = changes.withColumn("prev_urls", F.coalesce("prev_urls", F.array().cast("array<string>")))
    came, went = F.array_except("urls", "prev_urls"), F.array_except("prev_urls", "urls")
    event = F.explode(F.concat(
        F.transform(came, lambda u: F.struct(u.alias("url"), F.lit(True).alias("came"))),
        F.transform(went, lambda u: F.struct(u.alias("url"), F.lit(False).alias("came"))),
    ))
    last = F.max(F.struct("ts", "rev_id", "event.came", "username", "user_id")).alias("last")
    events = changes.select("title", "ts", "rev_id", "username", "user_id", event.alias("event"))
    standing = cut(events.groupBy("title", "event.url").agg(last).where("last.came").select("title", "url", "last.*").drop("came"))
    # Written first, so that the join can split an address that stands on very many pages.
    pages = cut(standing.groupBy("url").agg(F.count(F.lit(1)).alias("pages")))
    return standing.join(pages, "url").select("title", "url", "rev_id", "ts", "username", "user_id", "pages")


def link_targets_at_edit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revision that each link of each edit led to at the time."""
    return link_targets_at_edit(read_revisions(spark, tables_dir))


def link_reverts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits that restored an earlier set of links, and how many revisions they undid."""
    return link_reverts(read_revisions(spark, tables_dir))


def outside_link_origins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edit behind every outside address on the current pages."""
    return outside_link_origins(read_revisions(spark, tables_dir))

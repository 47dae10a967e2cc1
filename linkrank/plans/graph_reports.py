"""Reports on the current (or point-in-time) link graph.

They all start from one snapshot aggregation and the exploded link list;
every later step is an aggregation keyed by a page or a pair of pages, so the
largest group is bounded by the links of one revision or by the in-links of
one target (partial aggregation absorbs the latter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.functions import article_links
from linkrank.operators.graph import adjacency_lists, distinct_edges
from linkrank.operators.snapshot import latest_revision
from linkrank.plans.ranking import DEFAULT_CUTOFF, current_snapshot, snapshot_as_of
from linkrank.sources.tables import read_revisions


def link_occurrences(snapshot: DataFrame) -> DataFrame:
    """``(src, dst)`` once per link occurrence of each snapshot row."""
    return snapshot.select(F.col("title").alias("src"), F.explode(article_links("main")).alias("dst"))


def pair_counts(snapshot: DataFrame) -> DataFrame:
    """``(src, dst, occurrences)``: one row per distinct pair of the snapshot."""
    return link_occurrences(snapshot).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("occurrences"))


def snapshot_vertices(snapshot: DataFrame, pairs: DataFrame) -> DataFrame:
    return snapshot.select("title").unionByName(pairs.select(F.col("dst").alias("title"))).distinct()


def link_edges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct current links with how often each occurs in its page."""
    return pair_counts(current_snapshot(read_revisions(spark, tables_dir)))


def adjacency_lists_job(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Point-in-time adjacency: each page's sorted distinct non-self targets."""
    snap = snapshot_as_of(read_revisions(spark, tables_dir), cutoff)
    return adjacency_lists(distinct_edges(snap))


def out_degree_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link occurrences and distinct non-self targets of every current page.

    Both counts come from the page's own list, so no shuffle follows the
    snapshot aggregation.
    """
    snap = current_snapshot(read_revisions(spark, tables_dir))
    links = article_links("main")
    distinct_targets = F.size(F.array_distinct(F.filter(links, lambda x: x != F.col("title"))))
    return snap.select(
        "title",
        F.size(links).cast("bigint").alias("occurrences"),
        distinct_targets.cast("bigint").alias("distinct_targets"),
    )


def in_degree_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-links of every current vertex: distinct other linking pages, and occurrences."""
    snap = current_snapshot(read_revisions(spark, tables_dir))
    pairs = pair_counts(snap)
    incoming = pairs.groupBy(F.col("dst").alias("title")).agg(
        F.count(F.when(F.col("src") != F.col("dst"), True)).alias("linking_pages"),
        F.sum("occurrences").alias("occurrences"),
    )
    return snapshot_vertices(snap, pairs).join(incoming, "title", "left").select(
        "title",
        F.coalesce("linking_pages", F.lit(0)).cast("bigint").alias("linking_pages"),
        F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"),
    )


def backlinks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What links here: sorted distinct other current pages linking to each title."""
    snap = current_snapshot(read_revisions(spark, tables_dir))
    edges = distinct_edges(snap)
    return edges.groupBy(F.col("dst").alias("title")).agg(F.sort_array(F.collect_list("src")).alias("sources"))


def red_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current link targets that no revision ever had as its title."""
    revisions = read_revisions(spark, tables_dir)
    pairs = pair_counts(current_snapshot(revisions))
    wanted = pairs.groupBy(F.col("dst").alias("title")).agg(
        F.count(F.lit(1)).alias("linking_pages"), F.sum("occurrences").alias("occurrences")
    )
    known = revisions.select("title").distinct()
    return wanted.join(known, "title", "left_anti").select(
        "title", F.col("linking_pages").cast("bigint"), F.col("occurrences").cast("bigint")
    )


def orphan_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current pages no other current page links to."""
    snap = latest_revision(read_revisions(spark, tables_dir), ("article_id", "rev_id", "main"))
    # Deduplicated first: a hub linked from everywhere would otherwise send
    # every one of its in-links to the task that joins its title.
    linked = distinct_edges(snap).select(F.col("dst").alias("title")).distinct()
    return snap.join(linked, "title", "left_anti").select("title", "article_id", "rev_id")


def reciprocal_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unordered pairs of current pages linking to each other.

    Each distinct edge is folded onto its unordered pair with a direction
    flag; a pair seen in both directions is reciprocal. One aggregation, no
    self-join.
    """
    edges = distinct_edges(current_snapshot(read_revisions(spark, tables_dir)))
    folded = edges.select(
        F.least("src", "dst").alias("page_a"),
        F.greatest("src", "dst").alias("page_b"),
        (F.col("src") < F.col("dst")).alias("forward"),
    )
    both = folded.groupBy("page_a", "page_b").agg(F.countDistinct("forward").alias("directions"))
    return both.where(F.col("directions") == 2).select("page_a", "page_b")


def case_variant_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current vertices whose titles differ only by letter case."""
    snap = current_snapshot(read_revisions(spark, tables_dir))
    vertices = snapshot_vertices(snap, link_occurrences(snap))
    groups = vertices.groupBy(F.lower("title").alias("folded")).agg(
        F.sort_array(F.collect_list("title")).alias("titles")
    )
    return groups.where(F.size("titles") >= 2)


def template_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Templates of the current pages: pages using each, and total uses."""
    snap = latest_revision(read_revisions(spark, tables_dir), ("template",))
    uses = snap.select("title", F.explode(article_links("template")).alias("template"))
    per_page = uses.groupBy("template", "title").agg(F.count(F.lit(1)).alias("n"))
    return per_page.groupBy("template").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("n").cast("bigint").alias("uses")
    )


def related_pages_job(
    spark: SparkSession, tables_dir: str, top: int = 10, pages_at_once: int = 512
) -> DataFrame:
    """For every linked page, the ``top`` pages most often linked together with it by the current pages.

    ``similarity`` is the share of pages linking to either that link to both. A
    page's links are paired block by block, ``pages_at_once`` with as many others, so a long
    list is spread over tasks; each pair is counted once, for both of its pages.
    """
    edges = distinct_edges(latest_revision(read_revisions(spark, tables_dir), ("main",))).select("src", "dst")
    linkers = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("linkers"))
    members = edges.join(linkers, "dst").groupBy("src").agg(F.sort_array(F.collect_list(F.struct("dst", "linkers"))).alias("links"))
    blocks = F.ceil(F.size("links") / pages_at_once).cast("int")
    block = F.sequence(F.lit(0), blocks - 1)
    some = members.where(F.size("links") > 1).select("links", F.explode(block).alias("i"), blocks.alias("n"))
    both = some.select("links", "i", F.explode(F.sequence("i", F.col("n") - 1)).alias("j"))

    def part(number: str) -> Column:
        return F.slice("links", F.col(number) * pages_at_once + 1, F.lit(pages_at_once))

    pairs = (
        both.select(part("i").alias("one"), part("j").alias("other"))
        .select(F.explode("one").alias("a"), "other")
        .select("a", F.explode(F.filter("other", lambda b: b["dst"] > F.col("a.dst"))).alias("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("together"))
        .withColumn("similarity", F.col("together") / (F.col("a.linkers") + F.col("b.linkers") - F.col("together")))
    )
    sides = F.explode(F.array(*[F.struct(F.col(f"{x}.dst").alias("title"), F.col(f"{y}.dst").alias("related")) for x, y in ("ab", "ba")]))
    best = Window.partitionBy("title").orderBy(F.desc("similarity"), "related")
    ranked = pairs.select(sides.alias("side"), "together", "similarity").select("side.*", "together", "similarity")
    ranked = ranked.withColumn("position", F.row_number().over(best)).where(F.col("position") <= top)
    return ranked.select("title", "position", "related", "together", "similarity")

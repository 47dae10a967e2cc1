"""Ranking over a period: each link counts by how long it stood."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import article_links, cutoff_literal
from linkrank.operators.graph import LinkGraph
from linkrank.operators.ordered import HEAVY_ROWS, previous_by_time
from linkrank.operators.rank import rank_graph
from linkrank.plans.ranking import AS_OF_ROUNDS
from linkrank.sources.sinks import write_ranking
from linkrank.sources.tables import new_run_dir, read_revisions

PERIOD = ("2015-01-01T00:00:00Z", "2020-01-01T00:00:00Z")


def _seconds(begin: Column, end: Column) -> Column:
    """Wall-clock seconds between two times without zone."""
    span = end - begin
    return sum(F.extract(F.lit(part), span).cast("double") * n for part, n in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1)))


def period_graph(revisions: DataFrame, begin: str, end: str, heavy_rows: int = HEAVY_ROWS) -> LinkGraph:
    """The link graph from ``begin`` until ``end``, with edges weighted by time.

    Every version of a page shares the time for which it stood equally among its
    distinct links to other pages. A version without links gives its time to a
    null target. That is no vertex, so this part of the page's score goes to no one.
    """
    first, last = cutoff_literal(begin), cutoff_literal(end)
    dated = revisions.where(F.col("ts").isNotNull() & (F.col("ts") < last))
    # What stood before the period matters only as it stood at the beginning.
    since = F.greatest(F.col("ts"), first)
    versions = dated.groupBy("title", since.alias("since")).agg(F.max(F.struct("ts", "rev_id", "main")).alias("best"))
    links = F.array_distinct(F.filter(article_links("best.main"), lambda x: x != F.col("title")))
    versions = versions.select("title", "since", links.alias("links"))
    ends = versions.select("title").distinct().select("title", last.alias("since"), F.lit(None).cast("array<string>").alias("links"))
    stood = previous_by_time(versions.unionByName(ends), "title", "since", ["since", "links"], heavy_rows=heavy_rows).where("prev_since IS NOT NULL")
    share = _seconds(F.col("prev_since"), F.col("since")) / F.greatest(F.size("prev_links"), F.lit(1))
    parts = stood.select(F.col("title").alias("src"), share.alias("share"), F.explode_outer("prev_links").alias("dst"))
    edges = parts.groupBy("src", "dst").agg(F.sum("share").alias("mult"))
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("title")).where("title IS NOT NULL").distinct()
    return LinkGraph(edges, vertices)


def rank_over_period_job(
    spark: SparkSession, tables_dir: str, begin: str = PERIOD[0], end: str = PERIOD[1], rounds: int = AS_OF_ROUNDS, output_dir: str | None = None
) -> DataFrame:
    """Rank pages over a period, so that short-lived edits hardly count; write ``title score`` lines, best first."""
    ranks = rank_graph(period_graph(read_revisions(spark, tables_dir), begin, end), rounds)
    write_ranking(ranks, os.path.join(output_dir or new_run_dir(spark, "rank_over_period"), "ranking"))
    return ranks

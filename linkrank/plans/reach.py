"""Which pages of the current link graph hang together, and how far apart they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.components import connected_components
from linkrank.operators.graph import distinct_edges, page_vertices
from linkrank.operators.lineage import cut, set_aside
from linkrank.operators.paths import fewest_steps
from linkrank.plans.ranking import current_snapshot
from linkrank.sources.tables import read_revisions


def link_islands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The groups of current pages joined by links in either direction: ``title, island, size``.

    An island is named after its first title. A page without links from or to
    another page is an island of its own.
    """
    snapshot = set_aside(current_snapshot(read_revisions(spark, tables_dir)).select("title", "main"), "link_islands")
    edges = distinct_edges(snapshot)
    joined = connected_components(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    # Titles that link only to themselves are no one's target, but they are pages.
    members = page_vertices(snapshot, edges).join(joined.withColumnRenamed("node", "title"), "title", "left")
    members = cut(members.select("title", F.coalesce("component", "title").alias("component")))
    # Written first, so that the join can split the one island that holds most pages.
    islands = cut(members.groupBy("component").agg(F.min("title").alias("island"), F.count(F.lit(1)).alias("size")))
    return members.join(islands, "component").select("title", "island", "size")


def fewest_clicks_job(spark: SparkSession, tables_dir: str, start: str | None = None) -> DataFrame:
    """How many links a reader must follow from ``start`` to every page: ``title, clicks, previous``.

    ``previous`` is the last page on the way. Both are null for pages out of reach.
    By default the start is the page with the most links (ties: the first by
    name). Without any page there are no rows.
    """
    snapshot = current_snapshot(read_revisions(spark, tables_dir))
    edges = distinct_edges(snapshot)
    vertices = cut(page_vertices(snapshot, edges))
    if start is None:
        links = edges.groupBy("src").count()
        fullest = links.orderBy(F.desc("count"), "src").first() or vertices.orderBy("title").first()
        if fullest is None:
            return spark.createDataFrame([], "title string, clicks int, previous string")
        start = fullest[0]
    return vertices.join(fewest_steps(edges, start), "title", "left").select("title", "clicks", "previous")

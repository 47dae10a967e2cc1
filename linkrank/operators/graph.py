"""Turning snapshots into a directed link graph.

A graph is two DataFrames sharing optional *graph key* columns, so that many
graphs (one per cutoff, per request, per profile) are built and ranked by the
same jobs at once:

* ``edges(keys…, src, dst, mult)``: one row per distinct pair, ``mult`` the
  number of link occurrences it stands for (1 for the distinct-link rules);
* ``vertices(keys…, title)``: snapshot titles plus every link target.

All steps are narrow ``explode``/``filter`` work on snapshot rows plus
aggregations keyed by the source page, whose size is bounded by one
revision's link list.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions import article_links


@dataclass
class LinkGraph:
    """Edges and vertices of one or more graphs, told apart by ``keys``."""

    edges: DataFrame
    vertices: DataFrame
    keys: list[str] = field(default_factory=list)
    # The snapshot both frames derive from; the rank loop caches it while it
    # lays out edges and vertices, so the history is aggregated only once.
    source: DataFrame | list[DataFrame] | None = None


def union_graphs(graphs: list[LinkGraph]) -> LinkGraph:
    """Several keyed graphs (same key columns, distinct key values) as one."""
    edges, vertices = graphs[0].edges, graphs[0].vertices
    for g in graphs[1:]:
        edges = edges.unionByName(g.edges, allowMissingColumns=True)
        vertices = vertices.unionByName(g.vertices, allowMissingColumns=True)
    sources: list[DataFrame] = []
    for g in graphs:
        sources += g.source if isinstance(g.source, list) else [g.source] if g.source is not None else []
    return LinkGraph(edges, vertices, list(graphs[0].keys), sources)


def occurrence_edges(snapshot: DataFrame, keys: Sequence[str] = (), links: str = "main") -> DataFrame:
    """Every link occurrence as an edge from the page's title.

    Repeats and self-links count; ``mult`` says how often the pair occurs.
    """
    exploded = snapshot.select(*keys, F.col("title").alias("src"), F.explode(article_links(links)).alias("dst"))
    return exploded.groupBy(*keys, "src", "dst").agg(F.count(F.lit(1)).alias("mult"))


def link_targets(links: str = "main") -> Column:
    """A page's distinct links other than its own title."""
    return F.array_distinct(F.filter(article_links(links), lambda x: x != F.col("title")))


def distinct_edges(snapshot: DataFrame, keys: Sequence[str] = (), links: str = "main") -> DataFrame:
    """Distinct (title, link) pairs without self-links, each with ``mult`` 1."""
    exploded = snapshot.select(*keys, F.col("title").alias("src"), F.explode(link_targets(links)).alias("dst"))
    return exploded.withColumn("mult", F.lit(1).cast("bigint"))


def first_link_edges(snapshot: DataFrame, keys: Sequence[str] = (), links: str = "main") -> DataFrame:
    """Edges from each page's first link to its other distinct links.

    The page's own title takes no part, so a page with one link gives no edge
    and two pages sharing a first link add edges to the same source.
    """
    usable = article_links(links)
    first = F.get(usable, 0)
    targets = F.array_distinct(F.filter(usable, lambda x: x != first))
    exploded = snapshot.where(F.size(usable) > 0).select(
        *keys, first.alias("src"), F.explode(targets).alias("dst")
    )
    return exploded.distinct().withColumn("mult", F.lit(1).cast("bigint"))


def page_vertices(snapshot: DataFrame, edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Snapshot titles plus all link targets, once each."""
    return (
        snapshot.select(*keys, "title")
        .unionByName(edges.select(*keys, F.col("dst").alias("title")))
        .distinct()
    )


def edge_end_vertices(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Both ends of every edge, once each (the first-link rule's vertex set)."""
    return (
        edges.select(*keys, F.col("src").alias("title"))
        .unionByName(edges.select(*keys, F.col("dst").alias("title")))
        .distinct()
    )


def vertices_with_links(snapshot: DataFrame) -> DataFrame:
    """``(title, links)`` of every vertex: pages with all their links, and other link targets with none."""
    pages = snapshot.select("title", article_links("main").alias("links"))
    targets = pages.select(F.explode("links").alias("title")).distinct().join(pages.select("title"), "title", "left_anti")
    return pages.unionByName(targets.withColumn("links", F.array().cast("array<string>")))


def latest_graph(snapshot: DataFrame, keys: Sequence[str] = ()) -> LinkGraph:
    """Graph of the id-based snapshot: all occurrences, self-links kept."""
    edges = occurrence_edges(snapshot, keys)
    return LinkGraph(edges, page_vertices(snapshot, edges, keys), list(keys), snapshot)


def as_of_graph(snapshot: DataFrame, keys: Sequence[str] = ()) -> LinkGraph:
    """Graph of the ``as_of`` rule: distinct links other than the page itself."""
    edges = distinct_edges(snapshot, keys)
    return LinkGraph(edges, page_vertices(snapshot, edges, keys), list(keys), snapshot)


def first_link_graph(snapshot: DataFrame, keys: Sequence[str] = ()) -> LinkGraph:
    """Graph of the first-link rule: each page's first link is the source of its other links."""
    edges = first_link_edges(snapshot, keys)
    return LinkGraph(edges, edge_end_vertices(edges, keys), list(keys), snapshot)


def adjacency_lists(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Each source's distinct targets, sorted by binary string order."""
    return edges.groupBy(*keys, "src").agg(F.sort_array(F.collect_set("dst")).alias("links"))

"""Laws of the ranking loop, checked on the small tables."""

import os

import pytest
from pyspark.sql import functions as F

from linkrank.operators.graph import LinkGraph, first_link_graph, latest_graph
from linkrank.operators.rank import BASE, DAMPING, PreparedGraph, rank_graph, rank_history
from linkrank.operators.snapshot import latest_revision, revision_as_of
from linkrank.plans.state_jobs import state_graph
from linkrank.sources.state import last_state_per_title, state_rows


@pytest.fixture(scope="module")
def revisions(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "revisions.parquet"))


def test_total_follows_the_round_law(revisions):
    graph = latest_graph(latest_revision(revisions, ("main",)))
    history = rank_history(graph, 3).cache()
    sources = graph.edges.select(F.col("src").alias("title")).distinct()
    n = graph.vertices.count()
    for i in range(1, 4):
        prev_with_links = history.where(F.col("iteration") == i - 1).join(sources, "title").agg(F.sum("score")).first()[0]
        total = history.where(F.col("iteration") == i).agg(F.sum("score")).first()[0]
        assert total == pytest.approx(BASE * n + DAMPING * prev_with_links, rel=1e-12)
    assert history.agg(F.min("score")).first()[0] >= BASE - 1e-12


def test_a_directed_cycle_stays_at_one(spark):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 1), ("c", "a", 1)], "src string, dst string, mult bigint")
    vertices = spark.createDataFrame([("a",), ("b",), ("c",)], "title string")
    scores = [r["score"] for r in rank_graph(LinkGraph(edges, vertices), 7).collect()]
    assert scores == pytest.approx([1.0, 1.0, 1.0], abs=1e-12)


def test_resuming_equals_running_on(spark, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.001", "state_lines.parquet"))
    state = last_state_per_title(state_rows(lines, keep=("state_file", "line_no")))
    graph = state_graph(state)
    start = state.select("title", "score")
    straight = {r["title"]: r["score"] for r in rank_graph(graph, 5, start=start).collect()}
    two = rank_graph(graph, 2, start=start)
    resumed = {r["title"]: r["score"] for r in rank_graph(state_graph(state), 3, start=two).collect()}
    assert straight.keys() == resumed.keys()
    for t in straight:
        assert resumed[t] == pytest.approx(straight[t], rel=1e-12)


def test_partition_count_changes_nothing(spark, revisions):
    graph = latest_graph(latest_revision(revisions, ("main",)))
    a = {r["title"]: r["score"] for r in rank_graph(graph, 4).collect()}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r["title"]: r["score"] for r in rank_graph(latest_graph(latest_revision(revisions, ("main",))), 4).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a.keys() == b.keys()
    for t in a:
        assert b[t] == pytest.approx(a[t], rel=1e-12)


def test_splitting_heavy_sources_changes_nothing(spark, revisions):
    graph = first_link_graph(revision_as_of(revisions, "2015-01-01T00:00:00Z", ("main",)))
    plain, split = PreparedGraph(graph), PreparedGraph(graph, heavy_edges=3, split=4)
    assert plain.heavy is None and split.heavy is not None
    try:
        a, b = plain.seed(), split.seed()
        for _ in range(3):
            a, b = plain.step(a, True), split.step(b, True)
        want = {r["title"]: r["score"] for r in a.collect()}
        got = {r["title"]: r["score"] for r in b.collect()}
    finally:
        plain.release()
        split.release()
    assert want.keys() == got.keys()
    for t in want:
        assert got[t] == pytest.approx(want[t], rel=1e-12)

"""Physical plans of the rank loop: no Python, and the edges are never reshuffled."""

import os

import pytest
from pyspark.sql import functions as F

from linkrank.operators import rank
from linkrank.operators.graph import LinkGraph, latest_graph, vertices_with_links
from linkrank.operators.lineage import cut
from linkrank.operators.rank import PreparedGraph, fixed_layout, rank_graph, rank_until_converged
from linkrank.operators.snapshot import latest_revision, revision_as_of_many


@pytest.fixture(scope="module")
def revisions(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "revisions.parquet"))


@pytest.fixture(scope="module")
def prepared(revisions):
    graph = PreparedGraph(latest_graph(latest_revision(revisions, ("main",))))
    yield graph
    graph.release()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _node_names(plan) -> list[str]:
    """Operator names of a physical plan; cached frames are leaves, not walked into."""
    names = [plan.nodeName()]
    children = plan.children()
    for i in range(children.size()):
        names += _node_names(children.apply(i))
    return names


def _own_exchanges(df) -> int:
    return _node_names(df._jdf.queryExecution().executedPlan()).count("Exchange")


def test_rounds_run_no_python(prepared):
    ranks = prepared.seed()
    for _ in range(3):
        ranks = prepared.step(ranks)
    assert "EvalPython" not in _plan(ranks)


def test_each_round_adds_one_shuffle(spark, prepared):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with fixed_layout(spark):
            counts = []
            ranks = prepared.seed()
            for _ in range(3):
                ranks = prepared.step(ranks)
                counts.append(_own_exchanges(ranks))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert counts == [1, 2, 3]


def test_rounds_shuffle_ids_and_not_titles(spark, prepared):
    with fixed_layout(spark):
        nodes = [prepared.step(prepared.seed())._jdf.queryExecution().executedPlan()]
        for node in nodes:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    moved = [node.output().toString() for node in nodes if node.nodeName() == "Exchange"]
    assert moved and all("id#" in columns and "title#" not in columns for columns in moved)


def test_columns_carried_through_the_rounds_are_not_shuffled(spark, revisions):
    snapshot = latest_revision(revisions, ("main",))
    graph = latest_graph(snapshot)
    graph.vertices = vertices_with_links(snapshot)
    seen = []
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rank_graph(graph, 2, on_round=lambda i, ranks: seen.append((i, ranks.columns, _own_exchanges(ranks))), carry=["links"])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert seen == [(i, ["title", "score", "links"], 0) for i in range(3)]


def test_every_round_until_scores_settle_is_stored(revisions, monkeypatch):
    stored = []
    monkeypatch.setattr(rank, "_cut", lambda df: stored.append(df) or cut(df))
    _, rounds = rank_until_converged(latest_graph(latest_revision(revisions, ("main",))), 1e-2)
    assert rounds > 1 and len(stored) == rounds + 2  # and the first and last scores


def test_vertices_that_share_an_id_get_other_ids(spark, monkeypatch):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 1), ("c", "a", 1), ("c", "b", 1)], "src string, dst string, mult bigint")
    graph = LinkGraph(edges, spark.createDataFrame([("a",), ("b",), ("c",)], "title string"))
    expected = {r["title"]: r["score"] for r in rank_graph(graph, 3).collect()}
    plain = PreparedGraph._id
    monkeypatch.setattr(PreparedGraph, "_id", lambda self, salt, title: plain(self, salt, title) if salt else F.length(title).cast("bigint"))
    assert {r["title"]: r["score"] for r in rank_graph(graph, 3).collect()} == pytest.approx(expected)


def test_snapshots_at_many_moments_shuffle_no_copies(revisions):
    plan = revision_as_of_many(revisions, [f"{year}-01-01T00:00:00Z" for year in range(2005, 2025)], ("main",))
    plan = _plan(plan)
    assert plan.index("Generate explode") < plan.index("Exchange")  # plans list the last step first

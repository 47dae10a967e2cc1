"""Islands, shortest ways, heavy titles and settled rankings against plain versions."""

import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from linkrank.operators.components import connected_components
from linkrank.plans.link_history import link_targets_at_edit, outside_link_origins
from linkrank.plans.period_rank import period_graph
from linkrank.plans.ranking import current_snapshot
from linkrank.plans.reach import fewest_clicks_job, link_islands_job


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def links(spark, odd):
    pages = current_snapshot(spark.read.parquet(os.path.join(odd, "revisions.parquet"))).collect()
    found = {r["title"]: {x for x in r["main"] or [] if x} - {r["title"]} for r in pages}
    return {v: found.get(v, set()) for v in {*found, *(x for some in found.values() for x in some)}}


def _ways(links, start):
    clicks, newest = {start: (0, None)}, [start]
    while newest:
        step = defaultdict(set)
        for page in newest:
            for target in links[page]:
                step[target].add(page)
        depth = clicks[newest[0]][0] + 1
        newest = [t for t in step if t not in clicks]
        clicks |= {t: (depth, min(step[t], key=str.encode)) for t in newest}
    return clicks


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_islands_hold_what_links_join(spark, odd, links):
    both = defaultdict(set)
    for page, found in links.items():
        for target in found:
            both[page].add(target)
            both[target].add(page)
    expected = {}
    for page in links:
        if page not in expected:
            island = set(_ways(both, page))
            expected |= dict.fromkeys(island, (min(island, key=str.encode), len(island)))
    assert {r["title"]: (r["island"], r["size"]) for r in link_islands_job(spark, odd).collect()} == expected


def test_fewest_clicks_equal_a_plain_search(spark, odd, links):
    start = min(links, key=lambda p: (-len(links[p]), p.encode()))
    ways = _ways(links, start)
    expected = {p: ways.get(p, (None, None)) for p in links}
    assert {r["title"]: (r["clicks"], r["previous"]) for r in fewest_clicks_job(spark, odd).collect()} == expected


def test_long_ways_are_followed_to_their_end(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    chain = spark.range(25).select("id", F.concat(F.lit("p"), "id").alias("title"), F.array(F.concat(F.lit("p"), F.col("id") + 1)).alias("main"))
    chain.withColumnRenamed("id", "rev_id").write.parquet(os.path.join(folder, "revisions.parquet"))
    found = {r["title"]: r["clicks"] for r in fewest_clicks_job(spark, folder, start="p0").collect()}
    assert found == {f"p{i}": i for i in range(26)}


def test_pages_of_an_empty_history(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame([], "rev_id bigint, title string, main array<string>").write.parquet(os.path.join(folder, "revisions.parquet"))
    assert _rows(fewest_clicks_job(spark, folder)) == _rows(link_islands_job(spark, folder)) == []


def test_heavy_titles_change_nothing(spark, odd):
    revisions = spark.read.parquet(os.path.join(odd, "revisions.parquet"))
    for report in (link_targets_at_edit, outside_link_origins):
        assert _rows(report(revisions, heavy_rows=20)) == _rows(report(revisions))


def test_a_quiet_period_gives_the_links_at_its_end(spark):
    # Made-up pages; nothing is edited between the two moments.
    rows = [(1, "a", "2010-01-01", ["b", "c", "a"]), (2, "b", "2011-01-01", []), (3, "a", "2021-01-01", ["d"]), (4, "e", "2020-01-01", ["a"])]
    history = spark.createDataFrame(rows, "rev_id bigint, title string, day string, main array<string>").withColumn("ts", F.expr("cast(day as timestamp_ntz)"))
    graph = period_graph(history, "2015-01-01T00:00:00Z", "2020-01-01T00:00:00Z")
    shares = {(r["src"], r["dst"]): r["mult"] for r in graph.edges.collect()}
    assert shares[("a", "b")] == shares[("a", "c")] and set(shares) == {("a", "b"), ("a", "c"), ("b", None)}
    assert _rows(graph.vertices) == [("a",), ("b",), ("c",)]


def test_the_estimated_size_of_components_does_not_grow_with_their_rounds(spark):
    chain = spark.range(3000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain)
    assert found.select("component").distinct().count() == 1 and found.count() == 3001
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**40

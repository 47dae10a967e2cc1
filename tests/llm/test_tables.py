"""Source mixing, URL rules, vector search and token totals."""

import os

import numpy as np

from pyspark.sql import functions as F

from linkrank.llm.mixing import mixture, one_period, schedule, tempered_weights, whole_parts
from linkrank.llm.neighbours import nearest
from linkrank.llm.token_counts import apply_changes, token_totals
from linkrank.llm.url_filter import judge_urls, rules_table


def test_no_source_strays_a_whole_block_from_its_share(spark):
    weights = spark.createDataFrame([("a", 5.0), ("b", 3.0), (None, 1.7), ("d", 0.0), ("e", None)], "source string, weight double")
    shares = {r["source"]: r["parts"] for r in whole_parts(weights, 100).collect()}
    assert sum(shares.values()) == 100 and min(shares.values()) >= 1
    period = sorted(one_period(whole_parts(weights, 100), 100).collect(), key=lambda r: r["slot"])
    assert [r["slot"] for r in period] == list(range(100))
    taken = dict.fromkeys(shares, 0)
    for t, row in enumerate(period, 1):
        assert row["turn"] == taken[row["source"]]
        taken[row["source"]] += 1
        assert all(abs(taken[s] - t * n / 100) < 1 for s, n in shares.items())


def test_schedule_keeps_every_document_and_mixture_puts_the_surplus_last(spark):
    rows = [(i, "x" * 50, "big", 0) for i in range(300)] + [(i, "x" * 50, None, 0) for i in range(300, 400)]
    rows += [(400, None, "big", 0), (401, "y" * 900, "big", 0), (5, "x" * 50, "big", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, slot int")
    even = spark.createDataFrame([("big", 1.0), (None, 1.0)], "source string, weight double")
    slots = schedule(docs, even, block_chars=100, parts=10).collect()
    assert sorted(r["doc_id"] for r in slots) == sorted(r[0] for r in rows)
    assert all(r["release"] <= r["slot"] < r["deadline"] for r in slots)
    mixed = mixture(docs, even, block_chars=100, parts=10)
    assert mixed.columns == [*docs.columns, "mix_slot"]
    assert sorted(map(str, mixed.drop("mix_slot").collect())) == sorted(map(str, docs.collect()))
    in_time = mixed.where("mix_slot < 100")  # both sources last that long
    assert in_time.where("source is null").count() == 100
    assert 4900 <= sum(len(r["text"] or "") for r in in_time.where("source = 'big'").collect()) < 6000
    assert mixture(docs.limit(0), even).count() == 0


def test_small_sources_come_whole_and_early_in_a_mixture(spark):
    rows = [(i, "x" * 50, f"small{i % 30}") for i in range(60)] + [(i, "x" * 50, "big") for i in range(60, 1060)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixture(docs, tempered_weights(docs), block_chars=1000, parts=100).collect()
    assert sorted(r["doc_id"] for r in mixed) == list(range(1060))
    assert all(r["mix_slot"] < 100 for r in mixed if r["source"] != "big")


URLS = {
    1: (None, "", "", None), 2: ("nohost", "", "", None), 3: ("http://NET", "net", "", None), 4: ("http://a.NET/x?y", "a.net", "/x", "net/"),
    5: ("x://example.net/en/?q#", "example.net", "/en/", "example.net/en/"), 6: ("http://xnet/", "xnet", "/", None),
    7: ("http://b.example.com/de/a#/b", "b.example.com", "/de/a", "example.com/de/"), 8: ("http://example.com/DE/", "example.com", "/DE/", None),
    9: ("://org/fr/\nx", "org", "/fr/\nx", "org/fr/"), 10: ("http://a..net/://b/", "a..net", "/://b/", "net/"),
}


def test_url_rules(spark):
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in URLS.items()] * 2, "page_id bigint, url string, host string")
    rules = rules_table(pages, ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"])
    rows = judge_urls(pages, rules).collect()
    assert len(rows) == 2 * len(URLS)
    for r in rows:
        assert (r["host"], r["path"], r["rule"]) == URLS[r["page_id"]][1:]
        assert r["verdict"] == ("block" if r["rule"] in ("net/", "example.com/de/") else "allow")
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}


def test_cascade_is_exact_for_a_long_list(spark):
    pages = spark.createDataFrame([(i, f"http://h{i}.com/a") for i in range(4000)], "page_id bigint, url string")
    rules = rules_table(pages, [f"h{i}.com/" for i in range(0, 4000, 3)], [])
    assert {r["page_id"] for r in judge_urls(pages, rules).where("verdict = 'block'").collect()} == set(range(0, 4000, 3))


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(2)
    values = np.concatenate([rng.normal(size=(3000, 16)), np.ones((400, 16))]).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values)]
    odd = [(9000, None, "x"), (9001, [0.0] * 16, "x"), (9002, [float("nan")] * 16, "x"), (9003, [None] * 16, "x"), (9004, [float("inf")] * 16, "x")]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, score string")
    found = {}
    for r in nearest(vectors, vectors.where("vec_id % 50 = 0 or vec_id > 8999")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    units = values.astype(float) / np.linalg.norm(values.astype(float), axis=1, keepdims=True)
    hits = 0
    assert set(found) == set(range(0, 3400, 50))
    for q, ids in found.items():
        score = (units * units[q]).sum(axis=1)
        score[q] = -2
        best = np.lexsort((np.arange(len(score)), -score))[:5].tolist()
        hits += len(set(best) & set(ids))
        assert q < 3000 or ids == best  # equal vectors: the smallest ids
    assert hits >= 0.9 * 5 * len(found)
    few = nearest(vectors.where("vec_id < 3"), vectors.where("vec_id = 0"))
    assert few.count() == 2
    assert nearest(vectors.limit(0), vectors).count() == 0


def test_nearest_vectors_in_several_parts(spark):
    values = np.random.default_rng(5).normal(size=(9000, 64)) + 0.3
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id bigint, embedding array<double>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as with tables too large for one task
    try:
        found = {(r["query_id"], r["vec_id"]) for r in nearest(vectors, vectors.where("vec_id % 45 = 0")).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    units = values / np.linalg.norm(values, axis=1, keepdims=True)
    cosines = units[::45] @ units.T
    cosines[np.arange(200), np.arange(0, 9000, 45)] = -2
    true = {(45 * q, int(i)) for q, row in enumerate(cosines) for i in np.argsort(-row)[:5]}
    assert len(found & true) >= 0.95 * len(true)


def test_token_totals_follow_changes_and_ignore_repeats(spark, tmp_path):
    store = os.path.join(tmp_path, "store")
    schema = "doc_id bigint, source string, lang string, tokenizer_version string, n_tokens bigint"

    def batch(*rows):
        return spark.createDataFrame(list(rows), schema)

    def totals():
        return {tuple(r)[:3]: tuple(r)[3:] for r in token_totals(spark, store).collect()}

    assert totals() == {}
    first = batch((1, "a", "en", "v1", 10), (2, "a", "en", "v1", 5), (3, None, "de", "v1", 7), (None, "a", "en", "v1", 99), (1, "a", "en", "v2", 8))
    assert apply_changes(store, "one", first)
    assert totals() == {("a", "en", "v1"): (2, 15), (None, "de", "v1"): (1, 7), ("a", "en", "v2"): (1, 8)}
    second = batch((1, "a", "en", "v1", 12), (2, "a", "en", "v1", None), (3, "b", "de", "v1", 7), (8, "a", "en", "v1", None))
    assert apply_changes(store, "two", second)
    expected = {("a", "en", "v1"): (1, 12), ("b", "de", "v1"): (1, 7), ("a", "en", "v2"): (1, 8)}
    assert totals() == expected
    assert not apply_changes(store, "two", second)
    assert totals() == expected


def test_more_sources_than_usual_and_clashing_columns(spark):
    docs = spark.range(4500).select(
        F.col("id").alias("doc_id"), F.lit("x" * 10).alias("text"), (F.col("id") % 1500).cast("string").alias("source"),
        F.lit(7).alias("mix_slot"), F.lit("kept").alias("m_id"), F.lit("kept").alias("m_source"),
    )
    found = mixture(docs, tempered_weights(docs), block_chars=10)
    assert sorted(found.columns) == sorted(docs.columns)
    rows = found.orderBy("mix_slot").collect()
    assert {r["m_id"] for r in rows} == {r["m_source"] for r in rows} == {"kept"}
    assert len({r["mix_slot"] for r in rows}) == len(rows) == 4500
    assert all(abs(r["mix_slot"] // 1500 - turn // 1500) <= 1 for turn, r in enumerate(rows))
    first = {r["source"] for r in rows if r["mix_slot"] < 3000}
    assert len(first) == 1500  # every source has its turn within one period

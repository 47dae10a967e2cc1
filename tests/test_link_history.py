"""Link periods, article ranking and runs that break off, against plain versions."""

import os
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linkrank.operators.graph import distinct_edges
from linkrank.operators.snapshot import revision_as_of
from linkrank.plans.link_periods import link_periods, links_at
from linkrank.plans.ranking import rank_by_article_job, rank_profile
from linkrank.plans.saved_runs import continue_run, saved_rounds
from linkrank.plans.state_jobs import scan_state_files_job


@pytest.fixture(scope="module")
def revisions(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "odd", "revisions.parquet"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("heavy_rows", [20, 10**6])
def test_periods_give_the_links_of_any_moment(revisions, heavy_rows):
    periods = link_periods(revisions, heavy_rows).persist()
    some_edit = revisions.agg(F.percentile_approx("ts", 0.5)).first()[0]
    for cutoff in ("2004-02-29T00:00:00Z", "2007-12-03T12:12:12Z", some_edit, "2057-01-01T00:00:00Z"):
        expected = distinct_edges(revision_as_of(revisions, cutoff, ("main",))).select("src", "dst")
        assert _rows(links_at(periods, cutoff)) == _rows(expected)
    periods.unpersist()


def test_moved_pages_are_one_vertex(spark, data_dir, revisions):
    rows = revisions.select("rev_id", "article_id", "title", "main").distinct().orderBy("rev_id").collect()
    owner = {r["title"]: r["article_id"] for r in rows}  # the highest rev_id comes last
    current = {r["article_id"]: r for r in rows}
    links = {a: Counter(owner.get(x, x) for x in r["main"] or [] if x) for a, r in current.items()}
    score = dict.fromkeys({*current, *(x for found in links.values() for x in found)}, 1.0)
    for _ in range(15):
        inflow = defaultdict(float)
        for source, found in links.items():
            for target, n in found.items():
                inflow[target] += score[source] * n / found.total()
        score = {v: 0.15 + 0.85 * inflow[v] for v in score}
    names = {v: (v, current[v]["title"]) if isinstance(v, int) else (None, v) for v in score}
    found = {(r["article_id"], r["title"]): r["score"] for r in rank_by_article_job(spark, os.path.join(data_dir, "odd")).collect()}
    assert found == pytest.approx({names[v]: s for v, s in score.items()}, rel=1e-9)


@pytest.mark.parametrize("broke_off_after", [1, 10, 14])
def test_a_broken_run_ends_like_an_unbroken_one(spark, broke_off_after):
    # Made-up titles with characters that end fields or lines in text files.
    pages = [("A b", ["C\td", "E\nf", "A b", "E\nf"]), ("C\td", ["A b"]), ("E\nf", []), ("", ["nowhere"]), ("loop", None)]
    history = spark.createDataFrame([(i, t, m) for i, (t, m) in enumerate(pages)], "rev_id bigint, title string, main array<string>")
    run = tempfile.mkdtemp(prefix="run-")
    assert continue_run(spark, run, history, broke_off_after)[1] == 0
    saved = saved_rounds(spark, run)
    half = os.path.join(run, "state", f"version={broke_off_after + 1:06d}")
    saved.read().limit(2).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(half)
    before = {n: saved.version_path(n) for n in saved.versions()}
    nothing = history.limit(0)  # the saved state is enough
    scores, resumed = continue_run(spark, run, nothing, 15)
    assert resumed == broke_off_after and saved.versions() == list(range(16))
    assert all(saved.version_path(n) == path for n, path in before.items())
    unbroken = {r["title"]: r["score"] for r in rank_profile(history, "latest", 15).collect()}
    assert {r["title"]: r["score"] for r in scores.collect()} == pytest.approx(unbroken, rel=1e-12)
    assert continue_run(spark, run, nothing, 15)[1] == 15


def test_saved_text_state_resumes_from_its_last_complete_round(spark):
    run = tempfile.mkdtemp(prefix="state-")
    for name, score, done in (("round=9", 9.0, True), ("round=10", 10.0, True), ("round=11", 11.0, False)):
        lines = spark.createDataFrame([(f"page\t{score}",)], "value string").write
        lines.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", str(done).lower()).text(os.path.join(run, name))
    assert [r["score"] for r in scan_state_files_job(spark, run).collect()] == [10.0]
    assert [r["score"] for r in scan_state_files_job(spark, os.path.join(run, "round=9")).collect()] == [9.0]

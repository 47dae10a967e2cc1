"""Exact scores on an eleven-revision history where all four profiles differ.

The history and the expected values are worked out by hand with exact
fractions; every page name and time is made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linkrank.operators.snapshot import latest_revision, revision_as_of
from linkrank.plans.ranking import rank_profile

CUTOFF = "2007-01-01T00:00:00Z"
ROWS = [
    (1, 10, "Alpha", "2005-01-01", ["Beta"]),
    (1, 11, "Alpha", "2006-01-01", ["Beta", "Gamma", "Gamma", "Alpha"]),
    (2, 20, "Beta", "2005-06-01", ["Gamma", "Red"]),
    (2, 21, "Beta", "2007-01-01", ["Alpha"]),
    (3, 31, "Gamma", "2005-03-01", ["Beta"]),
    (3, 30, "Gamma", "2006-03-01", ["Alpha", "Delta"]),
    (4, 40, "Delta", "2005-01-01", ["Alpha"]),
    (4, 41, "Delta", "2006-01-01", []),
    (5, 50, "Source", "2005-01-01", ["Alpha", "Red"]),
    (6, 60, "Future", "2008-01-01", ["Alpha"]),
    (7, 70, "Island", "2005-01-01", []),
]
TITLES = ["Alpha", "Beta", "Gamma", "Delta", "Red", "Source", "Future", "Island"]
# Expected scores per profile and round count, in TITLES order; None = no row.
EXPECTED = {
    ("latest", 1): [2.4875, 1.2125, 0.575, 0.15, 0.575, 0.15, 0.15, 0.15],
    ("latest", 2): [1.90046875, 1.16734375, 1.2071875, 0.15, 0.21375, 0.15, 0.15, 0.15],
    ("latest", 3): [1.737341796875, 1.579958984375, 0.95769921875, 0.15, 0.21375, 0.15, 0.15, 0.15],
    ("as_of", 1): [1.0, 0.575, 1.0, 0.575, 1.0, 0.15, None, 0.15],
    ("as_of", 2): [0.63875, 0.575, 0.819375, 0.575, 0.458125, 0.15, None, 0.15],
    ("as_of", 3): [0.561984375, 0.42146875, 0.66584375, 0.498234375, 0.458125, 0.15, None, 0.15],
    ("as_of_pruned", 1): [1.0, 0.575, 1.0, 0.575, 1.0, None, None, None],
    ("as_of_pruned", 2): [0.575, 0.575, 0.819375, 0.575, 0.394375, None, None, None],
    ("as_of_pruned", 3): [0.498234375, 0.394375, 0.63875, 0.498234375, 0.394375, None, None, None],
    ("as_of_first_link", 1): [0.575, None, 0.575, 0.575, 1.425, None, None, None],
    ("as_of_first_link", 2): [None, None, None, 0.394375, 0.883125, None, None, None],
    ("as_of_first_link", 3): [None] * 8,
}


@pytest.fixture(scope="module")
def history(spark):
    rows = [
        (a, r, t, dt.datetime.fromisoformat(d), links) for a, r, t, d, links in ROWS
    ]
    return spark.createDataFrame(rows, "article_id bigint, rev_id bigint, title string, ts timestamp_ntz, main array<string>")


@pytest.mark.parametrize("profile, rounds", sorted(EXPECTED))
def test_exact_scores(history, profile, rounds):
    got = {r["title"]: r["score"] for r in rank_profile(history, profile, rounds, CUTOFF).collect()}
    want = {t: s for t, s in zip(TITLES, EXPECTED[(profile, rounds)]) if s is not None}
    assert set(got) == set(want)
    for title, score in want.items():
        assert got[title] == pytest.approx(score, abs=1e-12), title


def test_snapshot_picks(history):
    latest = {r["title"]: r["rev_id"] for r in latest_revision(history).collect()}
    assert sorted(latest.values()) == [11, 21, 31, 41, 50, 60, 70]
    as_of = {r["title"]: r["rev_id"] for r in revision_as_of(history, CUTOFF).collect()}
    assert sorted(as_of.values()) == [11, 20, 30, 41, 50, 70]


def test_cutoff_before_everything_gives_nothing(history):
    for profile in ("as_of", "as_of_pruned", "as_of_first_link"):
        assert rank_profile(history, profile, 10, "2000-12-03T12:12:12Z").count() == 0


def test_cutoff_ignores_session_time_zone(spark, history):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        kept = {r["rev_id"] for r in revision_as_of(history, CUTOFF).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert 21 not in kept and 20 in kept


def test_zero_rounds_is_an_error(history):
    with pytest.raises(ValueError):
        rank_profile(history, "latest", 0)


def test_row_order_and_copies_change_nothing(spark, history):
    doubled = history.unionByName(history).orderBy(F.rand(3)).repartition(5)
    a = {r["title"]: r["score"] for r in rank_profile(history, "latest", 3).collect()}
    b = {r["title"]: r["score"] for r in rank_profile(doubled, "latest", 3).collect()}
    assert a.keys() == b.keys()
    for t in a:
        assert a[t] == pytest.approx(b[t], rel=1e-12)

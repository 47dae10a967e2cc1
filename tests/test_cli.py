"""The command line runs a job on a warehouse folder."""

import os

import pytest

from linkrank.__main__ import main
from linkrank.plans import ranking


def test_runs_a_job(spark, data_dir, capsys):
    main(["top_pages", os.path.join(data_dir, "sf0.001"), "--cutoff", "2010-01-01T00:00:00Z", "--show", "3"])
    assert "position" in capsys.readouterr().out


def test_writes_where_it_is_told(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    main(["rank_latest", tables, "--rounds", "2", "--output", str(tmp_path / "latest")])
    main(["rank_as_of", tables, "--rounds", "2", "--output", str(tmp_path / "as_of")])
    scores = {r["title"]: r["score"] for r in ranking.rank_latest_job(spark, tables, rounds=2).collect()}
    lines = [r["value"].split("\t") for r in spark.read.text(str(tmp_path / "latest" / "scores")).collect()]
    assert {title: float(score) for title, score in lines} == pytest.approx(scores) and len(lines) == len(scores)
    ranked = []
    for part in sorted((tmp_path / "as_of" / "ranking").glob("part-*")):
        ranked += [line.rsplit(" ", 1) for line in part.read_text(encoding="utf-8").splitlines()]
    expected = {r["title"]: r["score"] for r in ranking.rank_as_of_job(spark, tables, rounds=2).collect()}
    assert {title: float(score) for title, score in ranked} == pytest.approx(expected) and len(ranked) == len(expected)
    assert [float(score) for _, score in ranked] == sorted((float(score) for _, score in ranked), reverse=True)


def test_rejects_an_option_the_job_lacks(spark, data_dir):
    with pytest.raises(SystemExit):
        main(["latest_revision", os.path.join(data_dir, "sf0.001"), "--rounds", "3"])

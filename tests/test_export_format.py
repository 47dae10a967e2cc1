"""Parsing, checking and writing the 13-line text export.

All records here are made up for the test.
"""

import os
import re
import tempfile

import pytest
from linkrank.plans.export_jobs import _without_copies

GOOD = "\n".join(
    [
        "REVISION 1 11 Alpha 2006-01-01T00:00:00Z ip:host.example.org ip:host.example.org",
        "CATEGORY Letters Greek",
        "IMAGE A.png A.png",
        "MAIN Beta Gamma Gamma Alpha",
        "TALK",
        "USER Editor_1",
        "USER_TALK",
        "OTHER",
        "EXTERNAL http://example.org/a",
        "TEMPLATE Stub Stub",
        "COMMENT add more links",
        "MINOR 1",
        "TEXTDATA 42",
    ]
)


def _record(**changes):
    lines = GOOD.split("\n")
    for index, text in changes.items():
        lines[int(index[1:])] = text
    return "\n".join(lines)


def test_only_repeated_rows_are_looked_at_for_copies(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c")], "rev_id bigint, title string")
    kept = _without_copies(rows, "rev_id", str(tmp_path / "repeated"))
    assert sorted(tuple(r) for r in kept.collect()) == [(1, "a"), (2, "b"), (3, "c")]
    assert [r["rev_id"] for r in spark.read.parquet(str(tmp_path / "repeated")).collect()] == [2]

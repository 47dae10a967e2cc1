"""Unusual values that must be refused or kept exactly. All are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from linkrank.functions.time import cutoff_literal, parse_export_time, parse_export_time_py
from linkrank.plans.export_jobs import export_record
from linkrank.sources.state import state_lines_from_files, state_rows
from linkrank.sources.tables import REVISIONS_SCHEMA

LINE_SEPARATOR = "\u2028"
RECORD = "REVISION 1 2 A 2007-01-01T00:00:00Z u 3\nCATEGORY\nIMAGE\nMAIN B C\nTALK\nUSER\nUSER_TALK\nOTHER\nEXTERNAL\nTEMPLATE\nCOMMENT %s\nMINOR 0\nTEXTDATA 5"


@pytest.mark.parametrize(
    "text, real",
    [
        ("2007-12-03T12:12:12Z", True),
        ("0999-01-01T00:00:00Z", True),
        ("2007-12-03T00:00:60Z", False),
        ("2007-12-03T12:12:12Z" + LINE_SEPARATOR, False),
        ("2007-12-03T12:12:12Z\n", False),
        ("0000-01-01T00:00:00Z", False),
    ],
)
def test_both_time_parsers_agree(spark, text, real):
    row = spark.createDataFrame([(text,)], "t string").select(parse_export_time("t").isNotNull().alias("real")).first()
    assert (row["real"], parse_export_time_py(text) is not None) == (real, real)
    if real:
        assert spark.range(1).where(cutoff_literal(text) == parse_export_time(F.lit(text))).count() == 1


def test_exported_time_ignores_the_session_time_zone(spark):
    empty = [[]] * 9
    row = (1, 2, "A", dt.datetime(2007, 3, 11, 2, 30), "u", "3", *empty, "c", False, 1)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        text = spark.createDataFrame([row], REVISIONS_SCHEMA).select(export_record()).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert text.split("\n")[0] == "REVISION 1 2 A 2007-03-11T02:30:00Z u 3"


def test_state_lines_end_at_line_feeds_only(spark, tmp_path):
    with open(os.path.join(tmp_path, "part-0"), "w", newline="") as f:
        f.write("A\rB\t1.0 C\nD\t2.0\n")
    found = {tuple(r)[:2] for r in state_rows(state_lines_from_files(spark, str(tmp_path))).collect()}
    assert found == {("A\rB", 1.0), ("D", 2.0)}

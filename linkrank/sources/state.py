"""Saved rank state: ``title<TAB>score link link …`` text lines.

A stopped ranking run leaves one line per vertex. Lines may carry stray
spaces (trailing, or two after the score), and the last lines of a part file
may be cut off where the run stopped; such lines are skipped when they no
longer parse.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import space_tokens

# A finite double in plain decimal or E notation, as the JVM prints scores.
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_state_line(line: Column) -> Column:
    """A struct ``(title, score, links)``, or null when the line is not usable.

    Usable: a non-empty title before the first TAB, then space-separated
    tokens whose first is a finite decimal or E-notation number.
    """
    tab = F.instr(line, "\t")
    title = F.substring_index(line, "\t", 1)
    after = F.substring(line, tab + 1, F.length(line))
    tokens = space_tokens(after)
    first = F.get(tokens, 0)
    score = first.try_cast("double")
    finite = score.isNotNull() & ~F.isnan(score) & (F.abs(score) < F.lit(float("inf")))
    usable = (tab > 1) & first.rlike(DOUBLE_PATTERN) & finite
    links = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    return F.when(usable, F.struct(title.alias("title"), score.alias("score"), links.alias("links")))


def state_rows(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """``(title, score, links)`` of every usable line, plus the ``keep`` columns."""
    parsed = lines.select(*keep, parse_state_line(F.col(line)).alias("_s")).where(F.col("_s").isNotNull())
    return parsed.select(*keep, "_s.title", "_s.score", "_s.links")


def latest_saved_round(spark: SparkSession, path: str) -> str:
    """The subfolder ``round=N`` of ``path`` with the highest N among those written completely; ``path`` itself if it has none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    for status in fs.listStatus(folder) if fs.exists(folder) else []:
        name = status.getPath().getName()
        if re.fullmatch("round=[0-9]+", name) and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found[int(name.removeprefix("round="))] = f"{path.rstrip('/')}/{name}"
    return found[max(found)] if found else path


def state_lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """``(state_file, block_start, line_no, line)`` of every line under a state folder.

    Of a folder that a run saved round by round, only the last complete round is read.
    ``(state_file, block_start, line_no)`` orders a file's lines: rows of a
    split keep file order, and splits are ordered by their start.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(latest_saved_round(spark, path), lineSep="\n")
    return raw.select(
        F.col("_metadata.file_path").alias("state_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("line_no"),
        F.col("value").alias("line"),
    )


def last_state_per_title(rows: DataFrame, order: tuple[str, ...] = ("state_file", "line_no")) -> DataFrame:
    """One ``(title, score, links)`` per title: its last usable line in ``order``."""
    last = F.max(F.struct(*[F.col(c) for c in order], F.col("score"), F.col("links"))).alias("last")
    return rows.groupBy("title").agg(last).select("title", "last.score", "last.links")

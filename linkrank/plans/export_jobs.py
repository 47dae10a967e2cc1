"""Writing the typed history back out in the 13-line text export format."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import article_links
from linkrank.sources.dump import LIST_LINES, TAGS
from linkrank.sources.tables import new_run_dir, read_revisions

_LINE_BREAK = r"[\r\n]"
_WHITE_SPACE = r"(?U)\s"


def _any_element(c: str, pattern: str) -> Column:
    return F.exists(F.coalesce(F.col(c), F.array().cast("array<string>")), lambda x: x.rlike(pattern))


def export_problem(revisions: DataFrame) -> Column:
    """Why a row cannot be written so that it reads back the same; null if it can."""
    lists = list(LIST_LINES)
    line_break = F.lit(False)
    for c in ["title", "username", "user_id", "comment"]:
        line_break = line_break | F.coalesce(F.col(c).rlike(_LINE_BREAK), F.lit(False))
    for c in lists:
        line_break = line_break | _any_element(c, _LINE_BREAK)
    spaced = F.lit(False)
    for c in ["title", "username", "user_id"]:
        spaced = spaced | F.coalesce(F.col(c).rlike(_WHITE_SPACE), F.lit(False))
    for c in lists:
        spaced = spaced | _any_element(c, _WHITE_SPACE)
    return (
        F.when(F.col("ts").isNull(), F.lit("ts is null"))
        .when(F.col("username").isNull(), F.lit("username is null"))
        .when(F.col("user_id").isNull(), F.lit("user_id is null"))
        .when(line_break, F.lit("a text holds a line break"))
        .when(spaced, F.lit("title, username, user_id or a list element holds white space"))
    )


def export_record() -> Column:
    """The 13-line record of a writable row (lines joined by LF, no final blank line)."""
    header = F.concat_ws(
        " ",
        F.lit("REVISION"),
        F.col("article_id").cast("string"),
        F.col("rev_id").cast("string"),
        F.col("title"),
        # Wall-clock text; a date format would go through the session's time zone.
        F.concat(F.replace(F.substring(F.col("ts").cast("string"), 1, 19), F.lit(" "), F.lit("T")), F.lit("Z")),
        F.col("username"),
        F.col("user_id"),
    )
    lines = [header]
    for tag, (column, _) in zip(TAGS[1:10], LIST_LINES.items()):
        values = article_links(column)
        lines.append(F.when(F.size(values) > 0, F.concat(F.lit(tag + " "), F.array_join(values, " "))).otherwise(F.lit(tag)))
    lines.append(F.when(F.col("comment").isNull(), F.lit("COMMENT")).otherwise(F.concat(F.lit("COMMENT "), F.col("comment"))))
    lines.append(F.when(F.col("minor"), F.lit("MINOR 1")).otherwise(F.lit("MINOR 0")))
    lines.append(F.concat(F.lit("TEXTDATA "), F.col("word_count").cast("string")))
    return F.concat_ws("\n", *lines)


def _without_copies(rows: DataFrame, key: str, scratch: str) -> DataFrame:
    """One row for each ``key``. The keys that repeat are written to ``scratch``, so only their rows need to be shuffled."""
    rows.groupBy(key).count().where("count > 1").select(key).write.parquet(scratch)
    repeated = rows.sparkSession.read.parquet(scratch)
    return rows.join(repeated, key, "left_anti").unionByName(rows.join(repeated, key, "left_semi").dropDuplicates([key]))


def export_records_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Render every writable revision as a record; write the export and the left-out report."""
    out = output_dir or new_run_dir(spark, "export_records")
    revisions = _without_copies(read_revisions(spark, tables_dir), "rev_id", new_run_dir(spark, "export_records_repeated"))
    checked = revisions.withColumn("problem", export_problem(revisions))
    checked.where(F.col("problem").isNotNull()).select("rev_id", F.col("problem").alias("reason")).write.parquet(
        os.path.join(out, "left_out")
    )
    records = checked.where(F.col("problem").isNull()).select("rev_id", export_record().alias("record"))
    records.write.parquet(os.path.join(out, "records"))
    written = spark.read.parquet(os.path.join(out, "records"))
    # The text writer ends each value with a line feed; the extra one makes the blank line.
    written.sortWithinPartitions("rev_id").select(F.concat("record", F.lit("\n")).alias("value")).write.text(
        os.path.join(out, "export")
    )
    return written

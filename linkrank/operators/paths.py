"""Shortest ways through a directed link table, found one click further in each round."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.lineage import cut

JOIN_LEVELS_EVERY = 20


def fewest_steps(edges: DataFrame, start: str) -> DataFrame:
    """``(title, clicks, previous)`` for everything within reach of ``start``, which itself has 0 clicks.

    ``previous`` is the first by name of the vertices with one click fewer that link
    to ``title``. Only the vertices found in the last round are followed further,
    so each edge is followed once, and the number of rounds is the longest of the shortest ways.
    """
    spark = edges.sparkSession
    by_source = edges.select("src", "dst").repartition("src").persist(StorageLevel.MEMORY_AND_DISK)
    newest = cut(spark.createDataFrame([(start, 0, None)], "title string, clicks int, previous string"))
    reached, clicks = newest, 0
    try:
        while not newest.isEmpty():
            clicks += 1
            ways = by_source.join(newest.select(F.col("title").alias("src")), "src").groupBy(F.col("dst").alias("title")).agg(F.min("src").alias("previous"))
            newest = cut(ways.join(reached.select("title"), "title", "left_anti").select("title", F.lit(clicks).alias("clicks"), "previous"))
            reached = reached.unionByName(newest)
            if clicks % JOIN_LEVELS_EVERY == 0:
                reached = cut(reached.coalesce(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    finally:
        by_source.unpersist()
    return reached

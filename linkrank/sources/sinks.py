"""Text and Parquet outputs of the ranking jobs.

All writers are distributed ``DataFrame.write`` calls; nothing is gathered on
the driver. ``mode`` defaults to ``errorifexists`` so a job never overwrites
an earlier result by accident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions import format_double


def write_scores_tsv(ranks: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """``title<TAB>score`` lines, in title order within each part file."""
    (
        ranks.sortWithinPartitions("title")
        .select(F.concat_ws("\t", "title", format_double("score")).alias("value"))
        .write.mode(mode)
        .text(path)
    )


def write_ranking(ranks: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """``title score`` lines, best score first (ties by title), across part files.

    The global order comes from a range-partitioned sort, so part ``i`` holds
    only better scores than part ``i + 1``.
    """
    (
        ranks.orderBy(F.desc("score"), F.asc("title"))
        .select(F.concat_ws(" ", "title", format_double("score")).alias("value"))
        .write.mode(mode)
        .text(path)
    )


def state_line(title: str = "title", score: str = "score", links: str = "links"):
    """``title<TAB>score`` followed by `` link`` for every link, no stray spaces."""
    tail = F.when(F.size(links) > 0, F.concat(F.lit(" "), F.array_join(links, " "))).otherwise(F.lit(""))
    return F.concat(F.col(title), F.lit("\t"), format_double(score), tail)


def write_state(state: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save ``(title, score, links)`` as rank-state text, title order per part."""
    state.sortWithinPartitions("title").select(state_line().alias("value")).write.mode(mode).text(path)


def write_history(history: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Per-round scores as Parquet, one folder per round (``iteration=i``)."""
    history.write.mode(mode).partitionBy("iteration").parquet(path)

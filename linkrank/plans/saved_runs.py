"""Ranking runs that can break off anywhere and be continued.

A run keeps its state in ``<run_dir>/state``: after every round, title, score and
links of each vertex, under the round's number. A round counts once all of it
is written; one that broke off half-way stays aside and is written anew. A run
started on a folder that holds complete rounds goes on from the highest of them
and needs nothing but that state.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.graph import latest_graph, vertices_with_links
from linkrank.operators.rank import START_SCORE, rank_graph
from linkrank.plans.ranking import LATEST_ROUNDS, current_snapshot
from linkrank.sources.sinks import write_scores_tsv
from linkrank.sources.tables import new_run_dir, read_revisions
from linkrank.sources.versioned import VersionedTable

STATE_SCHEMA = "title string, score double, links array<string>"


def saved_rounds(spark: SparkSession, run_dir: str) -> VersionedTable:
    """The rounds saved so far; version n is the state after round n."""
    return VersionedTable(spark, os.path.join(run_dir, "state"))


def _first_state(revisions: DataFrame) -> DataFrame:
    """Every vertex of the current link graph with its links and the start score."""
    return vertices_with_links(current_snapshot(revisions)).select("title", F.lit(START_SCORE).alias("score"), "links")


def continue_run(spark: SparkSession, run_dir: str, revisions: DataFrame, rounds: int = LATEST_ROUNDS) -> tuple[DataFrame, int]:
    """Scores of the current link graph after ``rounds`` rounds, and the round the run went on from.

    Starts from ``revisions`` if no round is saved yet (0). Every new round is
    saved. Where a run broke off makes no difference to the scores.
    """
    if rounds < 1:
        raise ValueError("rounds must be at least 1")
    saved = saved_rounds(spark, run_dir)
    complete = [n for n in saved.versions() if n <= rounds]
    if complete:
        done = complete[-1]
        state = saved.read(done)
    else:
        done = 0
        saved.commit(_first_state(revisions), version=0)
        state = saved.read(0)
    if done == rounds:
        return state.select("title", "score"), done

    def save(turn: int, ranks: DataFrame) -> None:
        if turn:
            saved.commit(ranks.where("title IS NOT NULL"), version=done + turn)

    graph = latest_graph(state.select("title", F.col("links").alias("main")))
    graph.vertices = state.select("title", "links")
    return rank_graph(graph, rounds - done, start=state.select("title", "score"), on_round=save, carry=["links"]), done


def ranking_run_job(spark: SparkSession, tables_dir: str, rounds: int = LATEST_ROUNDS, output_dir: str | None = None) -> DataFrame:
    """Rank the current link graph in a run that can be continued: ``title, score, resumed_from``.

    With the ``output_dir`` of a run that broke off, goes on from its last
    complete round. Writes ``title<TAB>score`` lines to a new folder below ``scores`` there.
    """
    run_dir = output_dir or new_run_dir(spark, "ranking_run")
    ranks, resumed = continue_run(spark, run_dir, read_revisions(spark, tables_dir), rounds)
    write_scores_tsv(ranks, os.path.join(run_dir, "scores", uuid.uuid4().hex[:12]))
    return ranks.withColumn("resumed_from", F.lit(resumed))

"""Jobs that read or continue a saved rank state."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import article_links
from linkrank.operators.graph import LinkGraph, latest_graph, occurrence_edges, page_vertices
from linkrank.operators.rank import rank_graph
from linkrank.operators.snapshot import latest_revision
from linkrank.plans.dump_jobs import merge_export
from linkrank.plans.ranking import LATEST_ROUNDS
from linkrank.sources.sinks import write_state
from linkrank.sources.state import last_state_per_title, state_lines_from_files, state_rows
from linkrank.sources.tables import new_run_dir, read_revisions, read_table

RESUME_ROUNDS = 5
UPDATE_ROUNDS = 10


def _state_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "state_lines")


def scan_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ``(title, score, links)`` of every usable line of the stored state table."""
    return state_rows(_state_lines(spark, tables_dir))


def scan_state_files_job(spark: SparkSession, state_dir: str) -> DataFrame:
    """Typed ``(title, score, links)`` of every usable line of a saved state folder."""
    return state_rows(state_lines_from_files(spark, state_dir))


def state_graph(state: DataFrame) -> LinkGraph:
    """The graph a saved state carries: each line's links, every occurrence an edge."""
    pages = state.select("title", F.col("links").alias("main"))
    edges = occurrence_edges(pages)
    return LinkGraph(edges, page_vertices(pages, edges), [])


def _with_links(ranks: DataFrame, links: DataFrame) -> DataFrame:
    return ranks.join(links, "title", "left").select(
        "title", "score", F.coalesce("links", F.array().cast("array<string>")).alias("links")
    )


def _resume(spark: SparkSession, lines: DataFrame, order: tuple[str, ...], rounds: int, out: str) -> DataFrame:
    lines = lines.persist()
    try:
        rows = state_rows(lines, keep=order)
        state = last_state_per_title(rows, order)
        skipped = lines.count() - rows.count()
        ranks = rank_graph(state_graph(state), rounds, start=state.select("title", "score"))
        write_state(_with_links(ranks, state.select("title", "links")), os.path.join(out, "state"))
        spark.createDataFrame([(skipped,)], "skipped_lines bigint").write.json(os.path.join(out, "report"))
        return ranks
    finally:
        lines.unpersist()


def resume_ranks_job(
    spark: SparkSession, tables_dir: str, rounds: int = RESUME_ROUNDS, output_dir: str | None = None
) -> DataFrame:
    """Continue a stopped run from the stored state table for ``rounds`` more rounds; save the new state."""
    out = output_dir or new_run_dir(spark, "resume_ranks")
    return _resume(spark, _state_lines(spark, tables_dir), ("state_file", "line_no"), rounds, out)


def resume_ranks_from_files_job(
    spark: SparkSession, state_dir: str, rounds: int = RESUME_ROUNDS, output_dir: str | None = None
) -> DataFrame:
    """Continue a stopped run from its saved state folder (text, stray spaces accepted)."""
    out = output_dir or new_run_dir(spark, "resume_ranks")
    lines = state_lines_from_files(spark, state_dir)
    return _resume(spark, lines, ("state_file", "block_start", "line_no"), rounds, out)


def incremental_rank_update_job(
    spark: SparkSession, tables_dir: str, rounds: int = UPDATE_ROUNDS, table_path: str | None = None
) -> DataFrame:
    """Merge the export, then rank the current graph warm-started from the saved state."""
    run = new_run_dir(spark, "incremental_rank_update")
    history = merge_export(
        spark, tables_dir, table_path or os.path.join(run, "revisions"), os.path.join(run, "quarantine")
    )
    snapshot = latest_revision(history, ("main",))
    saved = last_state_per_title(state_rows(_state_lines(spark, tables_dir), keep=("state_file", "line_no")))
    ranks = rank_graph(latest_graph(snapshot), rounds, start=saved.select("title", "score"))
    links = snapshot.select("title", article_links("main").alias("links"))
    write_state(_with_links(ranks, links), os.path.join(run, "state"))
    return ranks


def savable() -> Column:
    """Whether a state line can hold a vertex: fields end at a TAB, links at a space, lines at a line break."""
    fits = (F.col("title") != "") & ~F.col("title").rlike(r"[\t\r\n]")
    return fits & ~F.exists("links", lambda link: link.rlike(r"[ \t\r\n]"))


def state_round_trip_job(
    spark: SparkSession, tables_dir: str, rounds: int = LATEST_ROUNDS, output_dir: str | None = None
) -> DataFrame:
    """Rank the current graph, save its state as text and return ``title, score, links`` as read back.

    Vertices that the format cannot hold are ranked but not saved; their titles
    are written to ``left_out`` beside the ``state`` folder.
    """
    out = output_dir or new_run_dir(spark, "state_round_trip")
    snapshot = latest_revision(read_revisions(spark, tables_dir), ("main",))
    links = snapshot.select("title", article_links("main").alias("links"))
    state = _with_links(rank_graph(latest_graph(snapshot), rounds), links).persist()
    try:
        write_state(state.where(savable()), os.path.join(out, "state"))
        state.where(~savable()).select("title").write.parquet(os.path.join(out, "left_out"))
    finally:
        state.unpersist()
    return scan_state_files_job(spark, os.path.join(out, "state"))

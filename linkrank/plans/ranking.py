"""The ranking jobs: snapshot → link graph → damped rounds → outputs.

Four *profiles* decide how the graph is built and how the loop treats pages:

``latest``
    each title's highest ``rev_id``; every link occurrence is an edge (repeats
    and self-links count); every vertex is kept each round.
``as_of``
    each title's latest revision strictly before a cutoff (equal times go to
    the higher id); distinct non-self links; every vertex kept.
``as_of_pruned``
    the ``as_of`` graph, but a vertex that receives nothing in a round drops
    out for good.
``as_of_first_link``
    the ``as_of`` snapshot with edges from each page's first link to its other
    links, and the pruning loop.

The ``*_job(spark, tables_dir)`` functions are the runnable jobs: they read
the ``revisions`` table of a warehouse folder, write their text outputs to a
fresh folder below ``spark.checkpoint.dir`` (or ``output_dir``) and return the
scores.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.functions import article_links
from linkrank.operators.graph import LinkGraph, as_of_graph, first_link_graph, latest_graph, union_graphs
from linkrank.operators.rank import BASE, DAMPING, START_SCORE, rank_graph, rank_graph_rounds, rank_history, rank_until_converged
from linkrank.operators.snapshot import cutoff_literal_key, latest_revision, revision_as_of, revision_as_of_many
from linkrank.operators.topk import top_k
from linkrank.sources.sinks import write_history, write_ranking, write_scores_tsv
from linkrank.sources.tables import new_run_dir, read_revisions

PROFILES = ("latest", "as_of", "as_of_pruned", "as_of_first_link")
PRUNED_PROFILES = ("as_of_pruned", "as_of_first_link")
# Default moment of the point-in-time jobs.
DEFAULT_CUTOFF = "2007-12-03T12:12:12Z"
LATEST_ROUNDS = 15
AS_OF_ROUNDS = 10


def current_snapshot(revisions: DataFrame) -> DataFrame:
    """``(title, main)`` of each title's highest revision id."""
    return latest_revision(revisions, columns=("main",))


def snapshot_as_of(revisions: DataFrame, cutoff: str | dt.datetime) -> DataFrame:
    """``(title, main)`` of each title's latest revision before ``cutoff``."""
    return revision_as_of(revisions, cutoff, columns=("main",))


def profile_graph(revisions: DataFrame, profile: str, cutoff: str | dt.datetime | None = None) -> LinkGraph:
    """The link graph a profile ranks."""
    if profile == "latest":
        return latest_graph(current_snapshot(revisions))
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")
    if cutoff is None:
        raise ValueError(f"profile {profile!r} needs a cutoff")
    snap = snapshot_as_of(revisions, cutoff)
    return first_link_graph(snap) if profile == "as_of_first_link" else as_of_graph(snap)


def rank_profile(
    revisions: DataFrame, profile: str, rounds: int, cutoff: str | dt.datetime | None = None
) -> DataFrame:
    """``(title, score)`` of a profile after ``rounds`` rounds."""
    if rounds < 1:
        raise ValueError("rounds must be at least 1")
    return rank_graph(profile_graph(revisions, profile, cutoff), rounds, prune=profile in PRUNED_PROFILES)


def profile_graphs(revisions: DataFrame, specs: list[tuple[int, str, str | None]]) -> LinkGraph:
    """One keyed graph (key ``g``) holding a graph per ``(g, profile, cutoff)`` spec.

    The vertices carry a ``prune`` flag, so a single rank loop ranks every
    profile at once. All point-in-time snapshots come from one aggregation
    over the history, and the latest-revision snapshot from another. The
    spec table is broadcast: its size is the number of specs, not the data.
    """
    spark = revisions.sparkSession
    pruned = sorted(g for g, p, _ in specs if p in PRUNED_PROFILES)
    parts: list[LinkGraph] = []
    for g, profile, _ in specs:
        if profile == "latest":
            parts.append(latest_graph(current_snapshot(revisions).withColumn("g", F.lit(g)), ["g"]))
        elif profile not in PROFILES:
            raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")
    timed = [(g, p, c) for g, p, c in specs if p != "latest"]
    if timed:
        cutoffs = sorted({c for _, _, c in timed}, key=cutoff_literal_key)
        by_cutoff = revision_as_of_many(revisions, cutoffs, ("main",), key="c")
        table = spark.createDataFrame(
            [(g, cutoffs.index(c), p) for g, p, c in timed], "g int, c int, profile string"
        )
        for first_link in (False, True):
            if not any((p == "as_of_first_link") == first_link for _, p, _ in timed):
                continue
            chosen = table.where((F.col("profile") == "as_of_first_link") == F.lit(first_link))
            snap = by_cutoff.join(F.broadcast(chosen), "c").select("g", "title", "main")
            graph = first_link_graph(snap, ["g"]) if first_link else as_of_graph(snap, ["g"])
            parts.append(LinkGraph(graph.edges, graph.vertices, ["g"], by_cutoff))
    graph = union_graphs(parts)
    flagged = graph.vertices.withColumn("prune", F.col("g").isin(pruned) if pruned else F.lit(False))
    return LinkGraph(graph.edges, flagged, ["g"], graph.source)


def rank_profiles(
    revisions: DataFrame, specs: list[tuple[int, str, str | None]], rounds: set[int]
) -> dict[int, DataFrame]:
    """``(g, title, score)`` for every spec after each round count in ``rounds``, from one loop."""
    return rank_graph_rounds(profile_graphs(revisions, specs), rounds, prune="prune")


def rank_latest_job(
    spark: SparkSession, tables_dir: str, rounds: int = LATEST_ROUNDS, output_dir: str | None = None
) -> DataFrame:
    """Rank the current link graph and write ``title<TAB>score`` lines."""
    ranks = rank_profile(read_revisions(spark, tables_dir), "latest", rounds)
    write_scores_tsv(ranks, os.path.join(output_dir or new_run_dir(spark, "rank_latest"), "scores"))
    return ranks


def _point_in_time_job(
    spark: SparkSession, tables_dir: str, profile: str, rounds: int, cutoff: str, output_dir: str | None
) -> DataFrame:
    ranks = rank_profile(read_revisions(spark, tables_dir), profile, rounds, cutoff)
    write_ranking(ranks, os.path.join(output_dir or new_run_dir(spark, f"rank_{profile}"), "ranking"))
    return ranks


def rank_as_of_job(
    spark: SparkSession,
    tables_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    rounds: int = AS_OF_ROUNDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Rank the graph as it stood at ``cutoff``; write ``title score`` lines, best first."""
    return _point_in_time_job(spark, tables_dir, "as_of", rounds, cutoff, output_dir)


def rank_as_of_pruned_job(
    spark: SparkSession,
    tables_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    rounds: int = AS_OF_ROUNDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Point-in-time graph with the pruning loop; write ranked lines."""
    return _point_in_time_job(spark, tables_dir, "as_of_pruned", rounds, cutoff, output_dir)


def rank_as_of_first_link_job(
    spark: SparkSession,
    tables_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    rounds: int = AS_OF_ROUNDS,
    output_dir: str | None = None,
) -> DataFrame:
    """First-link edges with the pruning loop; write ranked lines."""
    return _point_in_time_job(spark, tables_dir, "as_of_first_link", rounds, cutoff, output_dir)


def top_ten_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best pages of the current graph after ten rounds."""
    ranks = rank_profile(read_revisions(spark, tables_dir), "latest", 10)
    return ranks.orderBy(F.desc(F.round("score", 9)), F.asc("title")).limit(10)


def top_pages_job(spark: SparkSession, tables_dir: str, k: int = 19, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The ``k`` best pages of the point-in-time ranking, numbered from 1."""
    ranks = rank_profile(read_revisions(spark, tables_dir), "as_of", AS_OF_ROUNDS, cutoff)
    return top_k(ranks, k).select(F.col("position").cast("int"), "title", "score")


def rank_history_job(spark: SparkSession, tables_dir: str, rounds: int = 5, output_dir: str | None = None) -> DataFrame:
    """Current-graph scores after every round 0…``rounds``, written partitioned by round."""
    history = rank_history(profile_graph(read_revisions(spark, tables_dir), "latest"), rounds)
    path = os.path.join(output_dir or new_run_dir(spark, "rank_history"), "history")
    write_history(history.withColumn("iteration", F.col("iteration").cast("int")), path)
    return spark.read.parquet(path).select(F.col("iteration").cast("int"), "title", "score")


def rank_until_converged_job(
    spark: SparkSession, tables_dir: str, tolerance: float = 1e-6, max_rounds: int = 100
) -> DataFrame:
    """Current-graph ranking run until no score moves by ``tolerance``."""
    ranks, rounds = rank_until_converged(profile_graph(read_revisions(spark, tables_dir), "latest"), tolerance, max_rounds)
    return ranks.withColumn("rounds", F.lit(rounds).cast("int"))


def category_rank_job(spark: SparkSession, tables_dir: str, rounds: int = LATEST_ROUNDS) -> DataFrame:
    """Current scores summed per category, with each category's best page."""
    snap = latest_revision(read_revisions(spark, tables_dir), ("main", "category"))
    ranks = rank_graph(latest_graph(snap), rounds)
    members = snap.select("title", F.explode(F.array_distinct(article_links("category"))).alias("category"))
    scored = members.join(ranks, "title")
    best = F.min(F.struct(-F.round("score", 9), F.col("title"))).alias("best")
    return scored.groupBy("category").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("score").alias("total_score"), best
    ).select("category", "pages", "total_score", F.col("best.title").alias("top_title"))


def top_pages_latest_job(spark: SparkSession, tables_dir: str, k: int = 18, rounds: int = LATEST_ROUNDS) -> DataFrame:
    """The ``k`` best pages of the current graph after ``rounds`` rounds, numbered from 1.

    The companion of :func:`top_pages` for the id-based snapshot.
    """
    ranks = rank_profile(read_revisions(spark, tables_dir), "latest", rounds)
    return top_k(ranks, k).select(F.col("position").cast("int"), "title", "score")


def topic_rank_job(
    spark: SparkSession, tables_dir: str, category: str | None = None, rounds: int = LATEST_ROUNDS
) -> DataFrame:
    """Current pages ranked from the viewpoint of one category: ``category, title, score``.

    Only the category's pages start with a score and receive the base score, so
    others score by how closely they are linked from them. By default the
    category is the one with the most pages (ties: the first by name); without
    any category there are no rows.
    """
    snap = latest_revision(read_revisions(spark, tables_dir), ("main", "category"))
    members = snap.select("title", F.explode(F.array_distinct(article_links("category"))).alias("category"))
    if category is None:
        largest = members.groupBy("category").count().orderBy(F.desc("count"), "category").first()
        if largest is None:
            return spark.createDataFrame([], "category string, title string, score double")
        category = largest["category"]
    graph = latest_graph(snap)
    topic = members.where(F.col("category") == category).select("title", F.lit(BASE).alias("base"))
    graph.vertices = graph.vertices.join(topic, "title", "left").fillna(0.0, ["base"])
    start = graph.vertices.select("title", F.when(F.col("base") > 0, START_SCORE).otherwise(0.0).alias("score"))
    return rank_graph(graph, rounds, start=start).select(F.lit(category).alias("category"), "title", "score")


def score_sources_job(spark: SparkSession, tables_dir: str, rounds: int = LATEST_ROUNDS) -> DataFrame:
    """How much of every current page's score comes from each page that links to it.

    Returns ``title, source, amount, share``. The amounts of a title and the base
    score add up to its score after ``rounds`` rounds, at least 2; ``share`` is the part of that score.
    """
    graph = latest_graph(current_snapshot(read_revisions(spark, tables_dir)))
    scores = rank_graph_rounds(graph, {rounds - 1, rounds})
    given = scores[rounds - 1].select(F.col("title").alias("src"), F.col("score").alias("given"))
    final = scores[rounds].withColumnRenamed("title", "dst")
    outdeg = F.sum("mult").over(Window.partitionBy("src"))  # one revision's links
    amount = DAMPING * F.col("mult") * F.col("given") / F.col("outdeg")
    passed = graph.edges.withColumn("outdeg", outdeg).join(given, "src").select("dst", "src", amount.alias("amount"))
    return passed.join(final, "dst").select(
        F.col("dst").alias("title"), F.col("src").alias("source"), "amount", (F.col("amount") / F.col("score")).alias("share")
    )


def article_graph(revisions: DataFrame) -> tuple[LinkGraph, DataFrame]:
    """The current link graph with articles as vertices, and ``(vertex, article_id, title)`` to name them.

    A title belongs to the article of its highest revision id, so links to a moved
    page's old titles lead to the page. Titles that no article ever had are
    vertices of their own. Vertices are named ``article <id>`` or ``title <title>``.
    """
    owners = latest_revision(revisions, ("article_id",)).select(F.col("title").alias("link"), "article_id")
    articles = revisions.groupBy("article_id").agg(F.max(F.struct("rev_id", "title", "main")).alias("now")).select("article_id", "now.title", "now.main")
    article = F.concat(F.lit("article "), F.col("article_id").cast("string"))
    # Each article's repeats are counted before the join, which meets popular titles once an article.
    links = articles.select(article.alias("src"), F.explode(article_links("main")).alias("link")).groupBy("src", "link").agg(F.count(F.lit(1)).alias("mult"))
    target = F.when(F.col("article_id").isNotNull(), article).otherwise(F.concat(F.lit("title "), F.col("link")))
    resolved = links.join(owners, "link", "left").select("src", target.alias("dst"), "mult", F.when(F.col("article_id").isNull(), F.col("link")).alias("unowned"))
    edges = resolved.groupBy("src", "dst").agg(F.sum("mult").alias("mult"))
    names = articles.select(article.alias("vertex"), "article_id", "title").unionByName(
        resolved.where(F.col("unowned").isNotNull())
        .select(F.col("dst").alias("vertex"), F.lit(None).cast("bigint").alias("article_id"), F.col("unowned").alias("title"))
        .distinct()
    )
    return LinkGraph(edges, names.select(F.col("vertex").alias("title"))), names


def rank_by_article_job(spark: SparkSession, tables_dir: str, rounds: int = LATEST_ROUNDS) -> DataFrame:
    """Current articles ranked as one vertex each, whatever titles they had: ``article_id, title, score``."""
    graph, names = article_graph(read_revisions(spark, tables_dir).select("article_id", "rev_id", "title", "main"))
    ranks = rank_graph(graph, rounds).withColumnRenamed("title", "vertex")
    return names.join(ranks, "vertex").select("article_id", "title", "score")

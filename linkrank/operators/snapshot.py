"""Picking one revision per title: the current page, or the page at a moment.

Both picks are a ``groupBy(title)`` over a ``max`` of a struct whose leading
fields are the ordering keys. A hash/sort aggregate combines map-side before
the shuffle, so a title holding a large share of all revisions still sends
at most one row per map task; a window over ``title`` would instead pull every
revision of that title into one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.functions import cutoff_literal, parse_export_time_py

DEFAULT_SNAPSHOT_COLUMNS = ("article_id", "rev_id", "ts", "main")


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    carried = [c for c in columns if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carried])).alias("best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"best.{c}").alias(c) for c in columns])


def latest_revision(
    revisions: DataFrame,
    columns: Sequence[str] = DEFAULT_SNAPSHOT_COLUMNS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Per title, the revision with the highest ``rev_id``; time plays no part.

    ``keys`` names extra grouping columns (for several histories at once).
    Rows that share a ``rev_id`` are copies, so which copy wins cannot matter.
    """
    return _pick(revisions, [*keys, "title"], ["rev_id"], columns)


def revisions_before(revisions: DataFrame, cutoff: str | dt.datetime) -> DataFrame:
    """Revisions with a known time strictly before ``cutoff`` (UTC wall time).

    The comparison is on ``timestamp_ntz`` values, so the session time zone
    cannot move a revision across the cutoff. The filter reaches the Parquet
    scan as a pushed predicate.
    """
    return revisions.where(F.col("ts").isNotNull() & (F.col("ts") < cutoff_literal(cutoff)))


def revision_as_of(
    revisions: DataFrame,
    cutoff: str | dt.datetime | None = None,
    columns: Sequence[str] = DEFAULT_SNAPSHOT_COLUMNS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Per title, the latest revision strictly before ``cutoff``.

    Equal times go to the higher ``rev_id``. A title with no earlier revision
    has no row, and a chosen revision without links is still the one kept.
    With ``cutoff=None`` the caller has already filtered (for example per
    cutoff in ``keys``) and only rows with a null time are dropped.
    """
    src = revisions.where(F.col("ts").isNotNull()) if cutoff is None else revisions_before(revisions, cutoff)
    return _pick(src, [*keys, "title"], ["ts", "rev_id"], columns)


def revision_as_of_many(
    revisions: DataFrame,
    cutoffs: Sequence[str | dt.datetime],
    columns: Sequence[str] = DEFAULT_SNAPSHOT_COLUMNS,
    key: str = "g",
) -> DataFrame:
    """:func:`revision_as_of` at several cutoffs at once, tagged by ``key``.

    ``key`` holds the cutoff's position in ``cutoffs`` (from 0). Each revision
    is first placed in the interval between consecutive sorted cutoffs and
    reduced to one row per title and interval (partial aggregation, no
    fan-out). Each of these rows holds until the title's next one, and is copied
    to the cutoffs in between where it lies, so the raw history is read once and
    no copies are shuffled, however many cutoffs there are.
    """
    order = sorted(range(len(cutoffs)), key=lambda i: cutoff_literal_key(cutoffs[i]))
    sorted_lits = F.array(*[cutoff_literal(cutoffs[i]) for i in order])
    # 1-based position of the first sorted cutoff after ts; 0 when none is.
    slot = F.array_position(F.transform(sorted_lits, lambda c: F.col("ts") < c), True)
    dated = revisions.where(F.col("ts").isNotNull()).withColumn("_slot", slot).where(F.col("_slot") > 0)
    per_slot = _pick(dated, ["title", "_slot"], ["ts", "rev_id"], columns)
    # A title has at most one row per cutoff here.
    following = F.lead("_slot", 1, len(cutoffs) + 1).over(Window.partitionBy("title").orderBy("_slot"))
    picked = per_slot.withColumn("_next", following).withColumn("_slot", F.explode(F.sequence("_slot", F.col("_next") - 1)))
    position = F.array(*[F.lit(i) for i in order])
    return picked.select(
        F.element_at(position, F.col("_slot").cast("int")).alias(key), "title", *columns
    )


def cutoff_literal_key(cutoff: str | dt.datetime) -> dt.datetime:
    """A cutoff as a naive datetime, for sorting cutoffs on the driver."""
    if isinstance(cutoff, dt.datetime):
        return cutoff.replace(tzinfo=None)
    value = parse_export_time_py(cutoff)
    if value is None:
        raise ValueError(f"cutoff must look like 2007-12-03T12:12:12Z, got {cutoff!r}")
    return value

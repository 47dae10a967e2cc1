"""Reading the stored tables, and the folders jobs write into."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

REVISIONS_SCHEMA = (
    "article_id bigint, rev_id bigint, title string, ts timestamp_ntz, username string, "
    "user_id string, category array<string>, image array<string>, main array<string>, "
    "talk array<string>, user_page array<string>, user_talk array<string>, "
    "other array<string>, external array<string>, template array<string>, "
    "comment string, minor boolean, word_count bigint"
)
REVISION_COLUMNS = [c.strip().split(" ")[0] for c in REVISIONS_SCHEMA.split(", ")]
LIST_COLUMNS = ["category", "image", "main", "talk", "user_page", "user_talk", "other", "external", "template"]


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table of a warehouse folder (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "revisions")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, as named by ``spark.checkpoint.dir``.

    Jobs write checkpoints and intermediate tables below it, never to a
    machine-local folder. Raises if the session names none.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            base = os.path.dirname(current.rstrip("/"))
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return base


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at the shared folder if not done yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(shared_dir(spark), "checkpoints"))


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return os.path.join(shared_dir(spark), "linkrank-runs", f"{job}-{uuid.uuid4().hex[:12]}")

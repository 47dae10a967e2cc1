"""Cutting lineage with reliable checkpoints in the shared folder, and deleting them when they are done with."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from linkrank.sources.tables import ensure_checkpoint_dir, new_run_dir


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Hold a session setting in this block, restoring it after."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each write or checkpoint in this block as soon as it is done.

    Otherwise they stay until the driver happens to collect its garbage, and the
    steps of a long job add up on the executors' disks. Only for steps whose
    result is stored: a frame that is read again would be shuffled again.
    """
    with setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        yield


_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _made(folder: str) -> None:
    if (folders := _passing.get()) is not None:
        folders.append(folder)


def _checkpoint_folder(df: DataFrame) -> str:
    return df._jdf.logicalPlan().rdd().getCheckpointFile().get()


@contextmanager
def passing_frames(spark: SparkSession) -> Iterator[None]:
    """Delete the files of all frames that :func:`cut` and :func:`set_aside` write in this block when it ends.

    Only for steps whose result is stored elsewhere by then.
    """
    folders: list[str] = []
    token = _passing.set(folders)
    try:
        yield
    finally:
        _passing.reset(token)
        for folder in folders:
            _delete(spark, folder)


def forget(df: DataFrame) -> None:
    """Delete the files of ``df``, as returned by :func:`cut`, once nothing reads it any more."""
    _delete(df.sparkSession, _checkpoint_folder(df))


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint below ``spark.checkpoint.dir``.

    Used after iterative rounds, and wherever a column that depends on the
    physical layout (partition ids, row positions) is read by more than one
    branch of a plan: every branch then reads the same written rows, even
    after an executor is lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    with brief_shuffles(df.sparkSession):
        written = df.select("*").checkpoint(eager=True)  # a new plan, which heeds the setting
    _made(_checkpoint_folder(written))
    return written


def set_aside(df: DataFrame, job: str) -> DataFrame:
    """``df``, written as a compressed table of its own so that it is worked out once.

    Takes far less room than a checkpoint or a cached frame. The shuffles
    that made it are deleted.
    """
    folder = f"{new_run_dir(df.sparkSession, job)}/rows"
    _made(folder)
    with brief_shuffles(df.sparkSession):
        df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)

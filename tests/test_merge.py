"""Upserting exports into the stored history: repeatable, and only what changed is written."""

import os
import tempfile
import time

from pyspark.sql import functions as F

from linkrank.operators.lineage import cut


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _files(folder):
    return {os.path.join(where, name): os.stat(os.path.join(where, name)).st_mtime_ns for where, _, names in os.walk(folder) for name in names}


def test_stored_steps_leave_no_shuffle_files(spark):
    def shuffled():
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {blocks.apply(i).getName() for i in range(blocks.size()) if blocks.apply(i).getName().startswith("shuffle_")}

    before = shuffled()
    kept = cut(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    deadline = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < deadline:  # files are deleted in the background
        time.sleep(0.2)
    assert not shuffled() - before and kept.count() == 7

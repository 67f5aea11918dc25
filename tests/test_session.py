"""What written intermediate results leave behind."""

from __future__ import annotations

import time

from riskframe.session import cut_lineage


def test_a_written_step_leaves_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}
    before = shuffled()
    written = cut_lineage(spark.range(1000).repartition(3, "id"))
    end = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffled() - before
    assert written.count() == written.distinct().count() == 1000

"""Calibration of scores by isotonic regression."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.metrics import score_counts
from riskframe.session import cut_lineage


def pool(ones: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The block number of each entry after neighbours whose means would fall are pooled."""
    blocks: list[list[int]] = []  # ones, rows, entries
    for one, row in zip(ones.tolist(), rows.tolist()):
        blocks.append([one, row, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.repeat(np.arange(len(blocks)), [entries for _, _, entries in blocks])


def isotonic(df: DataFrame, by: str, score: str) -> DataFrame:
    """``(by, score, n_rows, calibrated)`` for every distinct score of each group; ``y`` is the 0/1 outcome.

    Scores are laid out in order over all tasks.  Each batch pools its own neighbours; only the pooled blocks, far
    fewer than the scores, meet in one task per group, where pooling goes on.
    """
    counts = score_counts(df, [by], score).select(by, score, F.col("pos").cast("long").alias("ones"),
                                                  (F.col("pos") + F.col("neg")).cast("long").alias("n_rows"))
    laid = cut_lineage(counts.repartitionByRange(by, score).sortWithinPartitions(by, score).withColumn(
        "part", F.spark_partition_id()))
    schema = laid.schema.simpleString()[len("struct<"):-1]

    def within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, batch in enumerate(batches):
            for _, own in batch.groupby(by, dropna=False, sort=False):
                yield own.assign(batch=number, block=pool(own["ones"].to_numpy(), own["n_rows"].to_numpy()))

    pooled = cut_lineage(laid.mapInPandas(within, schema + ",batch:int,block:int"))
    place = ["part", "batch", "block"]
    blocks = pooled.groupBy(by, *place).agg(F.sum("ones").alias("ones"), F.sum("n_rows").alias("n_rows"))

    def across(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(place)
        total = group.groupby(pool(group["ones"].to_numpy(), group["n_rows"].to_numpy()))[["ones", "n_rows"]].transform("sum")
        return group[[by, *place]].assign(calibrated=total["ones"] / total["n_rows"])

    types = dict(pooled.dtypes)
    final = blocks.groupBy(by).applyInPandas(across, ", ".join(f"`{c}` {types[c]}" for c in [by, *place]) + ", calibrated double")
    return pooled.join(final, [by, *place]).select(by, score, "n_rows", "calibrated")

"""Precision against a grid of score thresholds across replicates, and quantile bands.

Rows are bucketed once on the grid (the last grid point at or below the score), so each
replicate contributes at most one aggregate row per grid point; curves are suffix sums over
500 points and bands are quantiles over replicates.  Nothing is sorted per replicate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRID_START = 0.05
GRID_STOP = 0.137
GRID_SIZE = 500
BAND_PROBS = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def grid_value(i: Column, start: float = GRID_START, stop: float = GRID_STOP,
               size: int = GRID_SIZE) -> Column:
    """t_i = start + i * (stop - start) / (size - 1), with the last point exactly ``stop``."""
    span = round(stop - start, 12)
    return F.when(i == size - 1, F.lit(stop)).otherwise(
        F.lit(start) + i.cast("double") * F.lit(span) / F.lit(size - 1))


def grid_index(score: Column, start: float = GRID_START, stop: float = GRID_STOP,
               size: int = GRID_SIZE) -> Column:
    """Largest i with t_i <= score (-1 below the grid), exact at the grid points."""
    span = round(stop - start, 12)
    guess = F.floor((score - F.lit(start)) * F.lit(size - 1) / F.lit(span)).cast("int")
    guess = F.least(F.greatest(guess, F.lit(-1)), F.lit(size - 1))
    up = F.least(guess + 1, F.lit(size - 1))
    g1 = F.when((guess < size - 1) & (grid_value(up, start, stop, size) <= score), up).otherwise(guess)
    return F.when((g1 >= 0) & (grid_value(g1, start, stop, size) > score), g1 - 1).otherwise(g1)


def grid_points(keys: DataFrame, size: int = GRID_SIZE, start: float = GRID_START,
                stop: float = GRID_STOP) -> DataFrame:
    """Every grid index and threshold for each row of ``keys``."""
    pts = keys.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(size - 1))))
    return pts.withColumn("threshold", grid_value(F.col("i"), start, stop, size))


def threshold_curve(scores: DataFrame, by: Sequence[str], score: str, outcome: str,
                    size: int = GRID_SIZE, start: float = GRID_START,
                    stop: float = GRID_STOP) -> DataFrame:
    """Rows at or above each threshold and their mean outcome (precision for 0/1)."""
    by = list(by)
    b = scores.withColumn("i", grid_index(F.col(score), start, stop, size)).where(F.col("i") >= 0)
    per = b.groupBy(*by, "i").agg(F.count("*").alias("_n"), F.sum(outcome).alias("_s"))
    grid = grid_points(scores.select(*by).distinct(), size, start, stop)
    j = grid.join(per, [*by, "i"], "left")
    w = Window.partitionBy(*by).orderBy(F.col("i").desc()).rowsBetween(Window.unboundedPreceding, 0)
    n = F.coalesce(F.sum("_n").over(w), F.lit(0))
    s = F.sum("_s").over(w)
    return j.select(*by, F.col("i").cast("int").alias("i"), "threshold",
                    n.cast("bigint").alias("n_rows"),
                    F.when(n > 0, s / n).alias("precision"))


def threshold_rates(scores: DataFrame, by: Sequence[str], score: str, outcome: str) -> DataFrame:
    """``recall`` and ``queue`` at each threshold: the shares of all outcomes, and of all rows, that score at or above it.

    Recall is null in a group whose outcomes add up to 0.
    """
    by = list(by)
    at = F.greatest(grid_index(F.col(score)), F.lit(-1))
    per = scores.groupBy(*by, at.alias("i")).agg(F.count("*").alias("_n"), F.sum(outcome).alias("_s"))
    points = grid_points(scores.select(*by).distinct())
    below = points.select(*by, F.lit(-1).alias("i"), F.lit(None).cast("double").alias("threshold")).distinct()
    rows = points.union(below).join(per, [*by, "i"], "left")
    up = Window.partitionBy(*by).orderBy(F.col("i").desc()).rowsBetween(Window.unboundedPreceding, 0)
    every = Window.partitionBy(*by)
    part = lambda column: F.coalesce(F.sum(column).over(up), F.lit(0)) / F.nullif(F.sum(column).over(every), F.lit(0))
    return rows.select(*by, F.col("i").cast("int").alias("i"), "threshold", part("_s").alias("recall"),
                       part("_n").alias("queue")).where("i >= 0")


def value_at_threshold(scores: DataFrame, by: Sequence[str], score: str, key: str,
                       value: str, size: int = GRID_SIZE, start: float = GRID_START,
                       stop: float = GRID_STOP) -> DataFrame:
    """For each threshold, the first row in (score, key) order with score >= threshold."""
    by = list(by)
    b = scores.withColumn("i", grid_index(F.col(score), start, stop, size)).where(F.col("i") >= 0)
    per = b.groupBy(*by, "i").agg(F.min(F.struct(score, key, value)).alias("_first"))
    grid = grid_points(scores.select(*by).distinct(), size, start, stop)
    j = grid.join(per, [*by, "i"], "left")
    w = Window.partitionBy(*by).orderBy("i").rowsBetween(0, Window.unboundedFollowing)
    first = F.min("_first").over(w)
    return j.select(*by, F.col("i").cast("int").alias("i"), "threshold",
                    first[key].alias(key), first[value].alias(value))


def mquantile(sorted_values: Column, n: Column, p: float) -> Column:
    """Quantile with plotting positions alpha = beta = 0.4 on a sorted array of n values.

    h = n p + 0.4 + 0.2 p, k = floor(clip(h, 1, n - 1)), g = clip(h - k, 0, 1),
    q = (1 - g) x[k] + g x[k + 1]; a single value is returned as is.
    """
    h = n * F.lit(p) + F.lit(0.4 + 0.2 * p)
    k = F.floor(F.least(F.greatest(h, F.lit(1.0)), n - 1)).cast("int")
    g = F.least(F.greatest(h - k, F.lit(0.0)), F.lit(1.0))
    xk = F.element_at(sorted_values, k)
    xk1 = F.element_at(sorted_values, k + 1)
    return F.when(n == 1, F.element_at(sorted_values, 1)).otherwise((1 - g) * xk + g * xk1)


def quantile_bands(values: DataFrame, by: Sequence[str], value: str,
                   probs: Sequence[float] = BAND_PROBS) -> DataFrame:
    """``q<p>`` quantiles of non-null ``value`` over the rows of each group.

    The per-group array holds one value per replicate, so its size is bounded by the
    replicate count, not by the data size.
    """
    by = list(by)
    v = values.where(F.col(value).isNotNull())
    per = v.groupBy(*by).agg(F.sort_array(F.collect_list(value)).alias("_x"),
                             F.count("*").alias("n_replicates"), F.avg(value).alias("mean"))
    n = F.col("n_replicates")
    return per.select(*by, "n_replicates", "mean",
                      *[mquantile(F.col("_x"), n, p).alias(f"q{int(round(p * 100)):02d}")
                        for p in probs])

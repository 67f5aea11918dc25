"""Repeatable splits, masks, folds and resamples driven by the hash uniform.

Every draw is ``uniform(purpose, key)``, so results depend only on row keys: they are the
same under any partitioning, and a rerun after a lost executor recomputes the same rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.hashing import DEFAULT_SEED, uniform
from riskframe.operators.ordering import ordered_scan


def bernoulli_split(df: DataFrame, key: str, train: float = 0.8, purpose: str = "split",
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Independent draw per row: ``part`` is 'train' when u < train, else 'test'."""
    u = uniform(purpose, key, seed)
    return df.withColumn("part", F.when(u < train, "train").otherwise("test"))


def _class_sizes(df: DataFrame, by: list[str]) -> DataFrame:
    return df.groupBy(*by).agg(F.count("*").alias("_n"))


def ranked_split(df: DataFrame, key: str, share: float, first: str, rest: str,
                 purpose: str, by: list[str] | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Rank rows by u (ties by key) within ``by``; the first ceil(share * n) get ``first``."""
    by = by or []
    ranked = ordered_scan(df.withColumn("_u", uniform(purpose, key, seed)), by, ["_u", key],
                          rank_col="_r")
    sizes = _class_sizes(df, by) if by else None
    if by:
        ranked = ranked.join(sizes, by)
        n = F.col("_n")
    else:
        n = df.select(F.count("*")).scalar()
    # ceil(share * n), rounded first so that 0.7 * 10 gives 7 and not 8
    cut = F.ceil(F.round(F.lit(share) * n, 9))
    out = ranked.withColumn("part", F.when(F.col("_r") <= cut, first).otherwise(rest))
    return out.drop("_u", "_r", "_n")


def holdout_split(df: DataFrame, key: str, test: float = 0.25, seed: int = DEFAULT_SEED,
                  purpose: str = "holdout") -> DataFrame:
    """Exactly ceil(test * n) rows, those with the smallest u, are 'test'."""
    return ranked_split(df, key, test, "test", "train", purpose, None, seed)


def stratified_split(df: DataFrame, key: str, label: str, train: float = 0.7,
                     seed: int = DEFAULT_SEED, purpose: str = "strat") -> DataFrame:
    """Per class, the ceil(train * n_c) rows with the smallest u are 'train'."""
    return ranked_split(df, key, train, "train", "test", purpose, [label], seed)


def downsample_class(df: DataFrame, key: str, label: str, fractions: dict, seed: int = DEFAULT_SEED,
                     purpose: str = "down") -> DataFrame:
    """Keep a row of class c when u < fractions[c]; classes not listed are kept whole."""
    u = uniform(purpose, key, seed)
    keep = F.lit(True)
    for cls, frac in fractions.items():
        keep = F.when(F.col(label) == F.lit(cls), u < frac).otherwise(keep)
    return df.where(keep)


def repeated_folds(df: DataFrame, key: str, k: int = 10, repeats: int = 5,
                   label: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fold ids 1..k per repeat: rank by u('fold<r>') within class, fold = (rank-1) mod k + 1."""
    rows = df.select(key, *([label] if label else [])).withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    rows = rows.withColumn("_u", uniform(F.concat(F.lit("fold"), F.col("repeat").cast("string")), key, seed))
    ranked = ordered_scan(rows, ["repeat"] + ([label] if label else []), ["_u", key], rank_col="_r")
    return ranked.select(key, *([label] if label else []), F.col("repeat").cast("int").alias("repeat"),
                         (((F.col("_r") - 1) % k) + 1).cast("int").alias("fold"))


def poisson_weight(u: Column, max_weight: int = 20) -> Column:
    """Smallest w >= 0 with P(X <= w) > u for X ~ Poisson(1), by inverting the CDF."""
    expr = F.lit(max_weight)
    cdf = []
    acc, term = 0.0, math.exp(-1.0)
    for w in range(max_weight):
        acc += term
        cdf.append(acc)
        term = term / (w + 1)
    for w in reversed(range(max_weight)):
        expr = F.when(u < F.lit(cdf[w]), F.lit(w)).otherwise(expr)
    return expr.cast("int")


def bootstrap_samples(df: DataFrame, key: str, trials: int = 100, seed: int = DEFAULT_SEED,
                      keep_zero: bool = False) -> DataFrame:
    """Rows of each trial with their Poisson(1) resampling weight (zero weights dropped)."""
    rows = df.withColumn("trial", F.explode(F.sequence(F.lit(1), F.lit(trials))))
    rows = rows.withColumn("trial", F.col("trial").cast("int"))
    u = uniform(F.concat(F.lit("boot"), F.col("trial").cast("string")), key, seed)
    out = rows.withColumn("weight", poisson_weight(u))
    return out if keep_zero else out.where(F.col("weight") > 0)


def mask_values(df: DataFrame, column: str, rate: float, key: str, purpose: str = "mask",
                seed: int = DEFAULT_SEED) -> DataFrame:
    """Blank ``column`` where u(purpose, key) < rate; other values are unchanged."""
    u = uniform(purpose, key, seed)
    return df.withColumn(column, F.when(u >= rate, F.col(column)))

"""Encoding and scaling, each as a fit step (a small statistics object collected once) and
an apply step (a projection), so statistics fitted on training rows can be reused."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.profile import present


def one_hot_long(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per input row, column and level: ``value`` 1 when the row has that level.

    The levels are the distinct non-null values; a null has none of them.
    """
    parts = []
    for c in columns:
        levels = df.select(F.array_sort(F.collect_set(c))).scalar()
        rows = df.select(key, F.col(c).alias("_v"), levels.alias("_levels"))
        parts.append(rows.select(key, "_v", F.explode("_levels").alias("level"))
                     .select(key, F.lit(c).alias("column"), "level",
                             F.concat(F.lit(c + "_"), F.col("level").cast("string")).alias("feature"),
                             F.coalesce((F.col("_v") == F.col("level")).cast("int"), F.lit(0)).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def label_codes(df: DataFrame, column: str) -> DataFrame:
    """(value, code) with codes 0..k-1 in code-point order of the distinct non-null values.

    The window runs over the distinct values only, whose number is a column's cardinality.
    """
    d = df.where(F.col(column).isNotNull()).select(column).distinct()
    return d.select(column, (F.row_number().over(Window.orderBy(column)) - 1).cast("int").alias("code"))


def label_encode(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out``, the code of ``column`` (null for null)."""
    codes = label_codes(df, column).withColumnRenamed("code", out)
    return df.join(codes, [column], "left")


@dataclass(frozen=True)
class RangeStats:
    lo: dict
    hi: dict


def fit_min_max(df: DataFrame, columns: Sequence[str]) -> RangeStats:
    row = df.agg(*[F.min(present(df, c)).alias(f"lo_{c}") for c in columns],
                 *[F.max(present(df, c)).alias(f"hi_{c}") for c in columns]).first()
    return RangeStats({c: row[f"lo_{c}"] for c in columns}, {c: row[f"hi_{c}"] for c in columns})


def min_max_expr(df: DataFrame, c: str, stats: RangeStats):
    lo, hi = stats.lo[c], stats.hi[c]
    x = present(df, c)
    if lo is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(lo)) / F.lit(hi - lo)


def min_max_scale(df: DataFrame, columns: Sequence[str], stats: RangeStats | None = None,
                  suffix: str = "") -> DataFrame:
    """(x - min) / (max - min) over non-null values; constant columns give 0."""
    stats = stats or fit_min_max(df, columns)
    scaled = {f"{c}{suffix}": min_max_expr(df, c, stats) for c in columns}
    return df.withColumns(scaled)


@dataclass(frozen=True)
class MomentStats:
    mean: dict
    sd: dict


def fit_standardize(df: DataFrame, columns: Sequence[str]) -> MomentStats:
    row = df.agg(*[F.avg(present(df, c)).alias(f"m_{c}") for c in columns],
                 *[F.stddev_pop(present(df, c)).alias(f"s_{c}") for c in columns]).first()
    return MomentStats({c: row[f"m_{c}"] for c in columns}, {c: row[f"s_{c}"] for c in columns})


def standardize(df: DataFrame, columns: Sequence[str], stats: MomentStats | None = None) -> DataFrame:
    """Z-scores with the population deviation over non-null values; constant columns give 0."""
    stats = stats or fit_standardize(df, columns)
    out = {}
    for c in columns:
        m, s = stats.mean[c], stats.sd[c]
        x = present(df, c)
        if m is None:
            out[c] = F.lit(None).cast("double")
        elif not s:
            out[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            out[c] = (x - F.lit(m)) / F.lit(s)
    return df.withColumns(out)


def variance_filter(df: DataFrame, columns: Sequence[str], threshold: float = 0.0) -> DataFrame:
    """Population variance of each column after 0..1 scaling; keeps those above ``threshold``."""
    scaled = min_max_scale(df, columns, suffix="__s")
    row = scaled.agg(*[F.var_pop(f"{c}__s").alias(c) for c in columns])
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("variance"))
                                for c in columns]))
    out = row.select(stack.alias("_r")).select("_r.*")
    return out.where(F.col("variance") > threshold)

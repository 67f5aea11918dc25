"""Table profiling: missing values, distinct counts, modes, group statistics, cross-tabs,
box-plot numbers, histograms and pairwise correlation.

Each profile is one aggregate job over the table (per-column statistics are computed side
by side in a single pass) and yields a small result; column lists come from the schema.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators.ordering import exact_quantiles

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType,
                 T.ByteType, T.DecimalType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for floating columns."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(df: DataFrame, name: str) -> Column:
    """The value, with NaN turned into null."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def rate_half_even(num: Column, den: Column, places: int = 3) -> Column:
    """num / den rounded to ``places`` decimals, halves to even, computed on integers so
    that the rounding does not depend on binary floating point."""
    scale = 10 ** places
    scaled = num.cast("bigint") * scale
    q = F.floor(scaled / den).cast("bigint")
    r = scaled - q * den
    up = (r * 2 > den) | ((r * 2 == den) & (q % 2 == 1))
    return F.when(den > 0, (q + F.when(up, 1).otherwise(0)).cast("double") / scale)


def _long(df: DataFrame, values: dict[str, Column], names: Sequence[str]) -> DataFrame:
    """One aggregate row with ``<stat>__<column>`` fields, turned into one row per column."""
    row = df.agg(*[c.alias(k) for k, c in values.items()])
    stats = sorted({k.split("__", 1)[0] for k in values})
    stack = F.explode(F.array(*[
        F.struct(F.lit(n).alias("column"), *[F.col(f"{s}__{n}").alias(s) for s in stats])
        for n in names]))
    return row.select(stack.alias("_r")).select("_r.*")


def missing_profile(df: DataFrame) -> DataFrame:
    """Missing cells per column and their share of all rows (3 places, halves to even)."""
    names = df.columns
    values = {"n__all": F.count("*")}
    for n in names:
        values[f"nmiss__{n}"] = F.count_if(is_missing(df, n))
    row = df.agg(*[c.alias(k) for k, c in values.items()])
    stack = F.explode(F.array(*[
        F.struct(F.lit(n).alias("column"), F.col(f"nmiss__{n}").cast("bigint").alias("n_missing"))
        for n in names]))
    out = row.select("n__all", stack.alias("_r")).select("n__all", "_r.*")
    return out.select("column", "n_missing",
                      rate_half_even(F.col("n_missing"), F.col("n__all")).alias("missing_rate"))


def column_profile(df: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Name, Spark SQL type, row count and distinct non-null count (NaN as null) per column.

    With ``approx`` the distinct count is a HyperLogLog++ estimate (one pass, bounded memory
    per column) instead of an exact count.
    """
    names = df.columns
    dtypes = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = [F.count("*").alias("n__rows")]
    for n in names:
        v = present(df, n)
        d = F.approx_count_distinct(v, rsd) if approx else F.count_distinct(v)
        aggs.append(d.alias(f"d__{n}"))
    row = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(n).alias("column"), F.lit(dtypes[n]).alias("dtype"),
                 F.col(f"d__{n}").cast("bigint").alias("n_distinct")) for n in names]))
    out = row.select(F.col("n__rows").cast("bigint").alias("n_rows"), stack.alias("_r"))
    return out.select("_r.column", "_r.dtype", "n_rows", "_r.n_distinct")


def long_values(df: DataFrame, columns: Sequence[str], key: str | None = None) -> DataFrame:
    """Stack ``columns`` into (column, value) rows; string-typed values."""
    arr = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                    for c in columns])
    keep = [key] if key else []
    return df.select(*keep, F.explode(arr).alias("_r")).select(*keep, "_r.column", "_r.value")


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Most frequent non-null value per column and its count; ties go to the smallest value."""
    counts = long_values(df, columns).where(F.col("value").isNotNull()).groupBy(
        "column", "value").agg(F.count("*").alias("n"))
    best = counts.groupBy("column").agg(
        F.min_by(F.struct("value", "n"), F.struct((-F.col("n")).alias("neg"), "value")).alias("_b"))
    return best.select("column", F.col("_b.value").alias("mode"), F.col("_b.n").alias("n"))


def group_means(df: DataFrame, by: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Means of ``values`` per key combination; rows with a null key are left out."""
    keep = df
    for b in by:
        keep = keep.where(F.col(b).isNotNull())
    return keep.groupBy(*by).agg(*[F.avg(present(df, v)).alias(f"mean_{v}") for v in values])


def group_counts(df: DataFrame, by: Sequence[str], non_null: Sequence[str] = ()) -> DataFrame:
    """Rows per key combination present in the data."""
    keep = df
    for b in non_null:
        keep = keep.where(F.col(b).isNotNull())
    return keep.groupBy(*by).agg(F.count("*").alias("n"))


def crosstab_margins(df: DataFrame, row: str, col: str, total: str = "All") -> DataFrame:
    """Long contingency table with zero cells and ``All`` row, column and grand total.

    Zero cells come from a pivot on the column levels (a bounded discovery of distinct
    values), not from a cross join of the two level sets.
    """
    keep = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    cells = keep.groupBy(row, col).agg(F.count("*").alias("n"))
    levels = [r[0] for r in cells.select(col).distinct().orderBy(col).collect()]
    wide = cells.groupBy(row).pivot(col, levels).agg(F.first("n")).na.fill(0, subset=levels)
    full = wide.select(row, F.explode(F.array(*[
        F.struct(F.lit(v).alias(col), F.col(f"`{v}`").cast("bigint").alias("n")) for v in levels
    ])).alias("_c")).select(row, "_c.*")
    row_tot = full.groupBy(row).agg(F.sum("n").alias("n")).select(row, F.lit(total).alias(col), "n")
    col_tot = full.groupBy(col).agg(F.sum("n").alias("n")).select(F.lit(total).alias(row), col, "n")
    grand = full.agg(F.sum("n").alias("n")).select(F.lit(total).alias(row), F.lit(total).alias(col), "n")
    return full.unionByName(row_tot).unionByName(col_tot).unionByName(grand).select(
        row, col, F.col("n").cast("bigint").alias("n"))


def crosstab_rates(table: DataFrame, row: str, col: str, total: str = "All") -> DataFrame:
    """Each cell of a margin table divided by its row total (the row's ``All`` cell)."""
    tot = table.where(F.col(col) == total).select(row, F.col("n").alias("_tot"))
    return table.join(tot, [row]).select(
        row, col, F.try_divide(F.col("n").cast("double"), F.col("_tot").cast("double")).alias("rate"))


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Quartiles (linear interpolation), whiskers at the last points within 1.5 IQR, and the
    number of points outside the whiskers, per group."""
    v = df.where(F.col(by).isNotNull()).select(by, present(df, value).alias("x")).where(
        F.col("x").isNotNull())
    at = lambda share: F.max(F.when(F.col("share") == share, F.col("quantile")))
    q = exact_quantiles(v, [by], "x", [0.25, 0.5, 0.75]).groupBy(by).agg(
        at(0.25).alias("q1"), at(0.5).alias("median"), at(0.75).alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = v.join(q, [by])
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    w = j.groupBy(by, "q1", "median", "q3").agg(
        F.min(F.when(F.col("x") >= lo, F.col("x"))).alias("whisker_low"),
        F.max(F.when(F.col("x") <= hi, F.col("x"))).alias("whisker_high"),
        F.count_if((F.col("x") < lo) | (F.col("x") > hi)).alias("n_outliers"))
    return w.select(by, "q1", "median", "q3", "whisker_low", "whisker_high",
                    F.col("n_outliers").cast("bigint").alias("n_outliers"))


def group_histogram(df: DataFrame, value: str, by: str, bins: int = 10) -> DataFrame:
    """Equal-width bins over each group's own range; the last bin holds the maximum.

    A constant group uses [value - 0.5, value + 0.5]; empty bins are listed with n = 0.
    """
    v = df.where(F.col(by).isNotNull()).select(by, present(df, value).alias("x")).where(
        F.col("x").isNotNull())
    rng = v.groupBy(by).agg(F.min("x").alias("_mn"), F.max("x").alias("_mx"))
    rng = rng.select(by, F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5)
                     .otherwise(F.col("_mn")).alias("lo"),
                     F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5)
                     .otherwise(F.col("_mx")).alias("hi"))
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    idx = F.least(F.floor((F.col("x") - F.col("lo")) / F.col("w")).cast("int") + 1, F.lit(bins))
    counts = v.join(rng, [by]).groupBy(by, idx.alias("bin")).agg(F.count("*").alias("n"))
    grid = rng.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    out = grid.join(counts, [by, "bin"], "left")
    return out.select(by, F.col("bin").cast("int").alias("bin"),
                      (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
                      (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair on pairwise-complete rows.

    Null when either side is constant over those rows or fewer than two rows exist.  Each
    partition adds up small matrices of pairwise counts, sums and products of the values less
    their means, so the cost per pair is a few vector operations and one row per partition.
    """
    cols = list(columns)
    values = df.select(*[present(df, c).cast("double").alias(f"v{k}") for k, c in enumerate(cols)])
    means = values.agg(*[F.coalesce(F.avg(c), F.lit(0.0)) for c in values.columns]).first()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, squares, products = np.zeros((4, len(cols), len(cols)))
        for batch in batches:
            x = np.stack([c.cast("double").to_numpy(zero_copy_only=False) for c in batch.columns], axis=1) - means
            there = (~np.isnan(x)).astype(float)
            x = np.where(there > 0, x, 0.0)
            n += there.T @ there
            sums += x.T @ there
            squares += (x * x).T @ there
            products += x.T @ x
        a, b = np.indices(n.shape).reshape(2, -1)
        columns = [a.astype(np.int32), b.astype(np.int32), *(m.ravel() for m in (
            n, sums, sums.T, squares, squares.T, products))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    names = ["a", "b", "n", "sx", "sy", "sxx", "syy", "sxy"]
    schema = "a int, b int, " + ", ".join(f"{c} double" for c in names[2:])
    total = values.mapInArrow(add_up, schema).groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in names[2:]])
    n = F.nullif("n", F.lit(0.0))
    spread_x, spread_y = F.col("sxx") - F.col("sx") ** 2 / n, F.col("syy") - F.col("sy") ** 2 / n
    # What is left of a constant's squares after rounding does not count as spread.
    ok = (F.col("n") >= 2) & (spread_x > 1e-12 * F.col("sxx")) & (spread_y > 1e-12 * F.col("syy"))
    corr = F.when(F.col("a") == F.col("b"), 1.0).otherwise(
        (F.col("sxy") - F.col("sx") * F.col("sy") / n) / F.sqrt(spread_x * spread_y))
    names_of = F.array(*[F.lit(c) for c in cols])
    return total.select(F.get(names_of, "a").alias("col_a"), F.get(names_of, "b").alias("col_b"),
                        F.when(ok, corr).alias("corr"))

"""Ranks and running sums over large ordered tables without a single-task window.

A window with no partition, or one partitioned by a low-cardinality column such as a model
name or a class, runs in one task per partition value.  ``ordered_scan`` instead:

1. range-partitions the rows on (group, order) so every task gets a balanced, contiguous
   slice (ties on the order key are split by the later keys), sorts within partitions and
   checkpoints that layout so both passes below see the same slices;
2. computes local ranks and running sums per slice with one vectorised pass per partition;
3. totals each (slice, group), turns the totals into offsets with a window over the small
   totals table, and adds the offsets back.

Order keys must make the order total (end with a unique key) for ranks to be repeatable.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.session import cut_lineage


def _sort_expr(spec: str | tuple[str, bool]) -> Column:
    if isinstance(spec, str):
        return F.col(spec).asc_nulls_last()
    name, ascending = spec
    return F.col(name).asc_nulls_last() if ascending else F.col(name).desc_nulls_last()


def ordered_scan(df: DataFrame, group_cols: Sequence[str], order: Sequence[str | tuple[str, bool]],
                 sum_cols: Sequence[str] = (), rank_col: str = "rank",
                 num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` (1-based, per group) and ``cum_<c>`` running sums (inclusive).

    ``order`` items are column names (ascending) or ``(name, ascending)`` pairs.
    """
    group_cols = list(group_cols)
    sum_cols = list(sum_cols)
    exprs = [F.col(g).asc_nulls_last() for g in group_cols] + [_sort_expr(o) for o in order]
    if num_partitions:
        laid = df.repartitionByRange(num_partitions, *exprs)
    else:
        laid = df.repartitionByRange(*exprs)
    laid = laid.sortWithinPartitions(*exprs).withColumn("_pid", F.spark_partition_id())
    laid = cut_lineage(laid)

    base_fields = list(laid.schema.fields)
    out_fields = base_fields + [T.StructField("_lrank", T.LongType(), False)] + [
        T.StructField(f"_lcum_{c}", T.DoubleType(), True) for c in sum_cols]
    out_schema = T.StructType(out_fields)

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows arrive sorted by (group, order); ranks and sums restart at each new group
        # and carry over Arrow batch boundaries.
        carry_key, carry_n, carry_sums = None, 0, [0.0] * len(sum_cols)
        for pdf in batches:
            if pdf.empty:
                continue
            if group_cols:
                g = pdf[group_cols]
                before = g.shift(1)
                change = ((g != before) & ~(g.isna() & before.isna())).any(axis=1).to_numpy()
                first_key, last_key = (tuple(None if pd.isna(x) else x for x in g.iloc[k]) for k in (0, -1))
            else:
                change = pd.Series(False, index=pdf.index).to_numpy()
                first_key = last_key = ()
            change[0] = True
            grp = change.cumsum()
            in_carry = (grp == 1) & (first_key == carry_key)
            rank = pd.Series(grp).groupby(grp).cumcount().to_numpy() + 1 + in_carry * carry_n
            pdf = pdf.copy()
            pdf["_lrank"] = rank.astype("int64")
            for j, c in enumerate(sum_cols):
                vals = pd.to_numeric(pdf[c], errors="coerce").fillna(0.0).astype("float64")
                cum = vals.groupby(grp).cumsum().to_numpy() + in_carry * carry_sums[j]
                pdf[f"_lcum_{c}"] = cum
            carry_key = last_key
            carry_n = int(pdf["_lrank"].iloc[-1])
            carry_sums = [float(pdf[f"_lcum_{c}"].iloc[-1]) for c in sum_cols]
            yield pdf

    loc = laid.mapInPandas(local, out_schema)
    totals = laid.groupBy("_pid", *group_cols).agg(
        F.count("*").alias("_tn"),
        *[F.sum(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(f"_tc_{c}") for c in sum_cols])
    w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *group_cols, F.coalesce(F.sum("_tn").over(w), F.lit(0)).alias("_on"),
        *[F.coalesce(F.sum(f"_tc_{c}").over(w), F.lit(0.0)).alias(f"_oc_{c}") for c in sum_cols])
    offsets = offsets.select(*[F.col(c).alias(f"_k_{c}") for c in ["_pid", *group_cols]],
                             "_on", *[f"_oc_{c}" for c in sum_cols])
    cond = None
    for c in ["_pid", *group_cols]:
        part = F.col(c).eqNullSafe(F.col(f"_k_{c}"))
        cond = part if cond is None else cond & part
    joined = loc.join(offsets, cond, "left")
    cols = [f.name for f in base_fields if f.name != "_pid"]
    return joined.select(
        *cols, (F.col("_lrank") + F.col("_on")).cast("bigint").alias(rank_col),
        *[(F.col(f"_lcum_{c}") + F.col(f"_oc_{c}")).alias(f"cum_{c}") for c in sum_cols])


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, shares: Sequence[float]) -> DataFrame:
    """``(by, share, quantile)``: quantiles by linear interpolation between order statistics, nulls left out.

    The position of share p among n values is p * (n - 1), counted from 0.  Values are ranked over all tasks, so a
    group may be of any size and hold any number of distinct or equal values.  Groups without values are left out.
    """
    by = list(by)
    rows = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_value"),
                                                     F.monotonically_increasing_id().alias("_tie"))
    ranked = ordered_scan(rows, by, ["_value", "_tie"], rank_col="_rank")
    place = F.col("_share") * (F.col("_n") - 1)
    wanted = rows.groupBy(*by).agg(F.count("*").alias("_n")).withColumn("_share", F.explode(F.array(*map(F.lit, shares))))
    part = place - F.floor(place)
    wanted = wanted.select(*by, "_share", F.explode(F.array(
        F.struct((F.floor(place) + 1).alias("rank"), (1 - part).alias("weight")),
        F.struct((F.floor(place) + 2).alias("rank"), part.alias("weight")))).alias("_at")).where("_at.weight > 0")
    wanted = wanted.select(*[F.col(c).alias(f"_by_{c}") for c in by], "_share", F.col("_at.rank").alias("_rank_at"), "_at.weight")
    match = F.col("_rank") == F.col("_rank_at")
    for c in by:
        match = match & F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    return ranked.join(wanted, match).groupBy(*by, F.col("_share").alias("share")).agg(
        F.sum(F.col("weight") * F.col("_value")).alias("quantile"))

"""Evaluation of scored rows: ROC, exact and binned AUC, the rescaled ranking score, and
error metrics.  Every metric takes ``by`` columns so that all models, folds or trials are
scored in one job.

Input rows carry a 0/1 label column ``y`` and a numeric score; ``binary_rows`` builds them.
Order-dependent metrics use score-level counts (partially aggregated) or ``ordered_scan``,
never a window over a whole model in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.ordering import ordered_scan


def binary_rows(df: DataFrame, label: str, positive, score: str) -> DataFrame:
    """Rows with a non-null score and ``y`` = 1 for the positive class, else 0."""
    return df.where(F.col(score).isNotNull() & ~F.isnan(score)).withColumn(
        "y", F.when(F.col(label) == F.lit(positive), 1).otherwise(0))


def _totals(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.groupBy(*by).agg(F.count("*").alias("n_rows"),
                               F.sum("y").cast("bigint").alias("n_pos"))


def score_counts(df: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    """Positives and negatives per (group, distinct score)."""
    return df.groupBy(*by, score).agg(F.sum("y").cast("double").alias("pos"),
                                      F.sum(1 - F.col("y")).cast("double").alias("neg"))


def _scan_scores(df: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    """Score-level counts with inclusive running sums from the highest score down."""
    counts = score_counts(df, by, score)
    return ordered_scan(counts, by, [(score, False)], ["pos", "neg"], rank_col="_r")


def roc_curve(df: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    """Sensitivity (score >= t among positives) and specificity (score < t among negatives)
    at every distinct score t; null when the class is absent.  ``by`` must not be empty."""
    by = list(by)
    scan = _scan_scores(df, by, score)
    tot = df.groupBy(*by).agg(F.sum("y").cast("double").alias("P"),
                              F.sum(1 - F.col("y")).cast("double").alias("N"))
    j = scan.join(tot, by)
    return j.select(*by, F.col(score).alias("threshold"),
                    F.try_divide(F.col("cum_pos"), F.col("P")).alias("sensitivity"),
                    F.try_divide(F.col("N") - F.col("cum_neg"), F.col("N")).alias("specificity"))


def roc_auc(df: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    """Exact AUC (Mann-Whitney, ties count half) per group with n_pos and n_neg."""
    by = list(by)
    scan = _scan_scores(df, by, score)
    # negatives strictly below a score = all negatives - negatives at or above it
    per = scan.groupBy(*by).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("pos") * (F.col("neg") * 0.5 - F.col("cum_neg"))).alias("_a"))
    auc = F.try_divide(F.col("_a") + F.col("P") * F.col("N"), F.col("P") * F.col("N"))
    return per.select(*by, F.col("P").cast("bigint").alias("n_pos"),
                      F.col("N").cast("bigint").alias("n_neg"),
                      F.when((F.col("P") > 0) & (F.col("N") > 0), auc).alias("auc"))


def binned_roc_auc(df: DataFrame, by: Sequence[str], score: str, bins: int = 1 << 16,
                   lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """AUC from counts in ``bins`` equal score bins (pairs in one bin count half).

    Each group holds at most ``bins`` rows after the aggregate, so the ordered window per
    group is bounded whatever the table size.
    """
    by = list(by)
    width = (hi - lo) / bins
    b = F.least(F.greatest(F.floor((F.col(score) - lo) / width), F.lit(0)), F.lit(bins - 1))
    counts = df.groupBy(*by, b.alias("_bin")).agg(
        F.sum("y").cast("double").alias("pos"), F.sum(1 - F.col("y")).cast("double").alias("neg"))
    w = Window.partitionBy(*by).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    below = counts.withColumn("_below", F.coalesce(F.sum("neg").over(w), F.lit(0.0)))
    per = below.groupBy(*by).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("pos") * (F.col("_below") + 0.5 * F.col("neg"))).alias("_a"))
    return per.select(*by, F.col("P").cast("bigint").alias("n_pos"),
                      F.col("N").cast("bigint").alias("n_neg"),
                      F.when((F.col("P") > 0) & (F.col("N") > 0),
                             F.col("_a") / (F.col("P") * F.col("N"))).alias("auc_approx"))


def precision_at_rank(df: DataFrame, by: Sequence[str], score: str, key: str) -> DataFrame:
    """Rank (score descending, ties by key), running positives and their share."""
    by = list(by)
    scan = ordered_scan(df, by, [(score, False), key], ["y"], rank_col="rank")
    return scan.select(*by, "rank", key, F.col("cum_y").cast("bigint").alias("positives"),
                       (F.col("cum_y") / F.col("rank")).alias("precision"))


def ranking_score(df: DataFrame, by: Sequence[str], score: str, key: str) -> DataFrame:
    """Mean precision over every rank, rescaled so random is 50 and perfect is 100.

    ap = mean_k c(k)/k, best = mean_k min(k, P)/k, random = P/n,
    worst = mean_k max(0, k - (n - P))/k; score = 50 ap/random below random, otherwise
    50 + 50 (ap - random)/(best - random); null with a single class.
    """
    by = list(by)
    ranked = precision_at_rank(df, by, score, key)
    tot = _totals(df, by)
    j = ranked.join(tot, by)
    k = F.col("rank").cast("double")
    per = j.groupBy(*by).agg(
        F.first("n_rows").alias("n_rows"), F.first("n_pos").alias("n_pos"),
        F.avg("precision").alias("ap"),
        F.avg(F.least(k, F.col("n_pos")) / k).alias("best"),
        F.avg(F.greatest(F.lit(0.0), k - (F.col("n_rows") - F.col("n_pos"))) / k).alias("worst"))
    random = F.col("n_pos") / F.col("n_rows")
    per = per.withColumn("random", random)
    valid = (F.col("n_pos") > 0) & (F.col("n_pos") < F.col("n_rows"))
    sc = F.when(F.col("ap") < F.col("random"), 50 * F.col("ap") / F.col("random")).otherwise(
        50 + 50 * F.try_divide(F.col("ap") - F.col("random"), F.col("best") - F.col("random")))
    return per.select(*by, F.col("n_rows").cast("bigint").alias("n_rows"),
                      F.col("n_pos").cast("bigint").alias("n_pos"), "ap", "best", "random",
                      "worst", F.when(valid, sc).alias("score"))


def regression_metrics(df: DataFrame, by: Sequence[str], label: str, prediction: str) -> DataFrame:
    """n_rows, RMSE, MAE and R^2 = 1 - SSE/SST (null when SST is 0) per group."""
    by = list(by)
    e = F.col(label) - F.col(prediction)
    per = df.groupBy(*by).agg(
        F.count("*").alias("n_rows"), F.avg(e * e).alias("_mse"), F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("_sse"), F.var_pop(label).alias("_var"))
    sst = F.col("_var") * F.col("n_rows")
    return per.select(*by, F.col("n_rows").cast("bigint").alias("n_rows"),
                      F.sqrt("_mse").alias("rmse"), "mae",
                      F.when(sst > 0, 1 - F.col("_sse") / sst).alias("r2"))


def accuracy(df: DataFrame, by: Sequence[str], label: str, prediction: str) -> DataFrame:
    """Share of rows whose prediction equals the label."""
    by = list(by)
    return df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def class_rates(df: DataFrame, by: Sequence[str], label: Column, predicted: Column) -> DataFrame:
    """Sensitivity and specificity of a hard 0/1 prediction per group."""
    by = list(by)
    return df.groupBy(*by).agg(
        F.try_divide(F.count_if((label == 1) & (predicted == 1)).cast("double"),
                     F.count_if(label == 1).cast("double")).alias("sensitivity"),
        F.try_divide(F.count_if((label == 0) & (predicted == 0)).cast("double"),
                     F.count_if(label == 0).cast("double")).alias("specificity"))


def summary_stats(df: DataFrame, by: Sequence[str], value: str, prefix: str) -> DataFrame:
    """Count, mean, exact median and sample standard deviation of ``value``."""
    by = list(by)
    return df.groupBy(*by).agg(
        F.count(value).alias(f"n_{prefix}s"), F.avg(value).alias(f"mean_{prefix}"),
        F.median(value).alias(f"median_{prefix}"), F.stddev_samp(value).alias(f"sd_{prefix}"))

"""Evaluation jobs over ``model_scores`` (held-out scores of several models) and
``score_reps`` (replicated validation scores).  Each job takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.operators import bands as B
from riskframe.operators import metrics as M
from riskframe.operators.calibration import isotonic
from riskframe.operators.ordering import ordered_scan
from riskframe.session import job_dir
from riskframe.sources.tables import read_table


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    ms = read_table(spark, data_dir, "model_scores")
    return M.binary_rows(ms, "obs", "pos", "p_pos")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and R^2 of each model's positive-class probability against the outcome."""
    return M.regression_metrics(_scored(spark, data_dir).withColumn("y", F.col("y").cast("double")),
                                ["model"], "y", "p_pos")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows whose predicted class equals the observed class, per model."""
    ms = read_table(spark, data_dir, "model_scores").where(F.col("pred").isNotNull())
    return M.accuracy(ms, ["model"], "obs", "pred")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensitivity and specificity at every distinct score of each model."""
    return M.roc_curve(_scored(spark, data_dir), ["model"], "p_pos")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of each model, ties counted as half."""
    return M.roc_auc(_scored(spark, data_dir), ["model"], "p_pos")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of each model from binned score counts, for very large scored tables."""
    return M.binned_roc_auc(_scored(spark, data_dir), ["model"], "p_pos")


def two_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the probability with sensitivity and specificity of the predicted class."""
    s = _scored(spark, data_dir)
    auc = M.roc_auc(s, ["model"], "p_pos").select("model", "auc")
    hard = s.where(F.col("pred").isNotNull())
    rates = M.class_rates(hard, ["model"], F.col("y"),
                          F.when(F.col("pred") == "pos", 1).otherwise(0))
    return auc.join(rates, ["model"], "full").select("model", "auc", "sensitivity", "specificity")


def ranking_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean precision over every rank, rescaled to 50 for random and 100 for perfect."""
    return M.ranking_score(_scored(spark, data_dir), ["model"], "p_pos", "case_id")


def common_cases(ms: DataFrame) -> DataFrame:
    """Rows of cases that every model present scored (non-null probability)."""
    models = ms.select(F.count_distinct("model")).scalar()
    scored = ms.where(F.col("p_pos").isNotNull())
    cases = scored.groupBy("case_id").agg(F.count_distinct("model").alias("_m")).where(
        F.col("_m") == models)
    return scored.join(cases.select("case_id"), ["case_id"], "left_semi")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, ranking score and positive count of each model on the commonly scored cases."""
    ms = read_table(spark, data_dir, "model_scores")
    s = M.binary_rows(common_cases(ms), "obs", "pos", "p_pos")
    auc = M.roc_auc(s, ["model"], "p_pos").select("model", "auc")
    rs = M.ranking_score(s, ["model"], "p_pos", "case_id").select("model", "n_rows", "n_pos", "score")
    return rs.join(auc, ["model"]).select("model", "n_rows", "n_pos", "auc", "score")


def precision_at_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank, running positives and precision at every rank of each model."""
    return M.precision_at_rank(_scored(spark, data_dir), ["model"], "p_pos", "case_id")


def compare_rankings(spark: SparkSession, data_dir: str, model_a: str = "gbm_tuned",
                     model_b: str = "logit_l2") -> DataFrame:
    """Observed classes of two models side by side, rank by rank."""
    s = read_table(spark, data_dir, "model_scores").where(
        F.col("p_pos").isNotNull() & F.col("model").isin(model_a, model_b))
    ranked = ordered_scan(s, ["model"], [("p_pos", False), "case_id"], rank_col="rank")
    a = ranked.where(F.col("model") == model_a).select("rank", F.col("obs").alias("obs_a"))
    b = ranked.where(F.col("model") == model_b).select("rank", F.col("obs").alias("obs_b"))
    return a.join(b, ["rank"]).select("rank", "obs_a", "obs_b")


def fold_auc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and sample standard deviation of per-fold AUC for each model."""
    auc = M.roc_auc(_scored(spark, data_dir), ["model", "fold"], "p_pos").where(
        F.col("auc").isNotNull())
    out = M.summary_stats(auc, ["model"], "auc", "auc")
    return out.select("model", F.col("n_aucs").cast("bigint").alias("n_folds"), "mean_auc",
                      "median_auc", "sd_auc")


def _reps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_reps")


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision of each replicate at the 500 grid thresholds."""
    return B.threshold_curve(_reps(spark, data_dir), ["replicate"], "pred", "actual")


def value_at_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of the first row, in score order, reaching each threshold, per replicate."""
    return B.value_at_threshold(_reps(spark, data_dir), ["replicate"], "pred", "row_no", "actual")


def quantile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles across replicates of precision at each threshold."""
    curve = B.threshold_curve(_reps(spark, data_dir), ["replicate"], "pred", "actual")
    q = B.quantile_bands(curve, ["i", "threshold"], "precision")
    return q.select("i", "threshold", "n_replicates", "q01", "q10", "q25", "q50", "q75", "q90", "q99")


def band_table(curve: DataFrame) -> DataFrame:
    """Median, mean and the 1-99, 10-90 and 25-75% bands per threshold."""
    q = B.quantile_bands(curve, ["i", "threshold"], "precision")
    return q.select("i", "threshold", "n_replicates", "mean", F.col("q50").alias("median"),
                    F.col("q01").alias("lo_99"), F.col("q99").alias("hi_99"),
                    F.col("q10").alias("lo_90"), F.col("q90").alias("hi_90"),
                    F.col("q25").alias("lo_50"), F.col("q75").alias("hi_50"))


def threshold_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The band job: bands of precision at 500 thresholds, written as a table and read back."""
    curve = B.threshold_curve(_reps(spark, data_dir), ["replicate"], "pred", "actual")
    bands = band_table(curve)
    path = job_dir(spark, "threshold_bands")
    bands.write.mode("errorifexists").parquet(path)
    return spark.read.schema(bands.schema).parquet(path)


def threshold_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of 500 cut-offs costs and catches: bands of queue rate and recall across replicates, as a table."""
    reps = _reps(spark, data_dir).where("not isnan(actual)")
    rates = B.threshold_rates(reps, ["replicate"], "pred", "actual")
    bands = [B.quantile_bands(rates, ["i", "threshold"], name, (0.1, 0.5, 0.9)).select(
        "i", "threshold", *[F.col(q).alias(f"{name}_{part}") for q, part in (("q10", "lo"), ("q50", "median"), ("q90", "hi"))])
        for name in ("recall", "queue")]
    path = job_dir(spark, "threshold_tradeoff")
    bands[1].join(bands[0], ["i", "threshold"], "left").select(
        "i", "threshold", "recall_lo", "recall_median", "recall_hi", "queue_lo", "queue_median", "queue_hi").write.parquet(path)
    return spark.read.parquet(path)


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's scores as probabilities: the non-decreasing step function closest to the observed outcomes."""
    rows = M.binary_rows(read_table(spark, data_dir, "model_scores"), "obs", "pos", "p_pos")
    return isotonic(rows, "model", "p_pos")


def assign_blocks(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """Cut rows ordered by position into blocks of ``size`` and rank each block by score."""
    reps = _reps(spark, data_dir)
    pos = ordered_scan(reps, [], ["row_no"], rank_col="_pos")
    blocks = pos.withColumn("block", F.floor((F.col("_pos") - 1) / size).cast("bigint"))
    w = Window.partitionBy("block").orderBy("pred", "row_no")
    return blocks.select("row_no", "block", F.row_number().over(w).cast("int").alias("rank_in_block"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_SCORED_SQL = """
WITH s AS (SELECT *, CASE WHEN obs = 'pos' THEN 1 ELSE 0 END AS y
           FROM model_scores WHERE p_pos IS NOT NULL AND NOT (lower(CAST(p_pos AS VARCHAR)) LIKE '%nan'))
"""

REGRESSION_METRICS_SQL = _SCORED_SQL + """
SELECT model, count(*)::BIGINT AS n_rows, sqrt(avg((y - p_pos) ^ 2)) AS rmse,
       avg(abs(y - p_pos)) AS mae,
       CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - p_pos) ^ 2) / (var_pop(y) * count(*)) END AS r2
FROM s GROUP BY model
"""

ACCURACY_SQL = """
SELECT model, count(*)::BIGINT AS n_rows, avg(CASE WHEN pred = obs THEN 1.0 ELSE 0.0 END) AS accuracy
FROM model_scores WHERE pred IS NOT NULL GROUP BY model
"""

ROC_CURVE_SQL = _SCORED_SQL + """
, t AS (SELECT DISTINCT model, p_pos AS threshold FROM s),
c AS (SELECT model, sum(y)::DOUBLE AS P, sum(1 - y)::DOUBLE AS N FROM s GROUP BY model)
SELECT t.model, t.threshold,
  CASE WHEN c.P > 0 THEN (SELECT count(*) FROM s WHERE s.model = t.model AND s.y = 1 AND s.p_pos >= t.threshold) / c.P END AS sensitivity,
  CASE WHEN c.N > 0 THEN (SELECT count(*) FROM s WHERE s.model = t.model AND s.y = 0 AND s.p_pos < t.threshold) / c.N END AS specificity
FROM t JOIN c USING (model)
"""

_AUC_SQL = """
, pairs AS (
  SELECT a.model, sum(CASE WHEN a.p_pos > b.p_pos THEN 1.0 WHEN a.p_pos = b.p_pos THEN 0.5 ELSE 0 END) AS w
  FROM s a JOIN s b ON a.model = b.model AND a.y = 1 AND b.y = 0 GROUP BY a.model),
cnt AS (SELECT model, sum(y)::BIGINT AS n_pos, sum(1 - y)::BIGINT AS n_neg FROM s GROUP BY model),
auc AS (SELECT cnt.model, cnt.n_pos, cnt.n_neg,
          CASE WHEN cnt.n_pos > 0 AND cnt.n_neg > 0 THEN coalesce(pairs.w, 0) / (cnt.n_pos * cnt.n_neg) END AS auc
        FROM cnt LEFT JOIN pairs USING (model))
"""

ROC_AUC_SQL = _SCORED_SQL + _AUC_SQL + "SELECT model, n_pos, n_neg, auc FROM auc\n"

TWO_CLASS_SUMMARY_SQL = _SCORED_SQL + _AUC_SQL + """
, r AS (SELECT model,
          count(*) FILTER (WHERE y = 1 AND pred = 'pos')::DOUBLE / nullif(count(*) FILTER (WHERE y = 1), 0) AS sensitivity,
          count(*) FILTER (WHERE y = 0 AND pred = 'neg')::DOUBLE / nullif(count(*) FILTER (WHERE y = 0), 0) AS specificity
        FROM s WHERE pred IS NOT NULL GROUP BY model)
SELECT coalesce(auc.model, r.model) AS model, auc.auc, r.sensitivity, r.specificity
FROM auc FULL JOIN r ON auc.model = r.model
"""

_RANK_SQL = """
, rk AS (SELECT model, case_id, y,
           row_number() OVER (PARTITION BY model ORDER BY p_pos DESC, case_id) AS k,
           sum(y) OVER (PARTITION BY model ORDER BY p_pos DESC, case_id ROWS UNBOUNDED PRECEDING) AS c
         FROM s)
"""

_RANKING_SCORE_SQL = """
, tot AS (SELECT model, count(*) AS n, sum(y) AS P FROM s GROUP BY model),
agg AS (SELECT rk.model, max(tot.n) AS n, max(tot.P) AS P, avg(c / k) AS ap,
          avg(least(k, tot.P)::DOUBLE / k) AS best,
          avg(greatest(0, k - (tot.n - tot.P))::DOUBLE / k) AS worst
        FROM rk JOIN tot USING (model) GROUP BY rk.model),
rs AS (SELECT model, n::BIGINT AS n_rows, P::BIGINT AS n_pos, ap, best, P::DOUBLE / n AS random, worst,
         CASE WHEN P = 0 OR P = n THEN NULL
              WHEN ap < P::DOUBLE / n THEN 50 * ap / (P::DOUBLE / n)
              ELSE 50 + 50 * (ap - P::DOUBLE / n) / (best - P::DOUBLE / n) END AS score
       FROM agg)
"""

RANKING_SCORE_SQL = _SCORED_SQL + _RANK_SQL + _RANKING_SCORE_SQL + "SELECT * FROM rs\n"

PRECISION_AT_RANK_SQL = _SCORED_SQL + _RANK_SQL + """
SELECT model, k::BIGINT AS rank, case_id, c::BIGINT AS positives, c / k AS precision FROM rk
"""

COMPARE_MODELS_SQL = """
WITH common AS (
  SELECT case_id FROM model_scores WHERE p_pos IS NOT NULL GROUP BY case_id
  HAVING count(DISTINCT model) = (SELECT count(DISTINCT model) FROM model_scores)),
s AS (SELECT *, CASE WHEN obs = 'pos' THEN 1 ELSE 0 END AS y FROM model_scores
      WHERE p_pos IS NOT NULL AND case_id IN (SELECT case_id FROM common))
""" + _AUC_SQL + _RANK_SQL + _RANKING_SCORE_SQL + """
SELECT rs.model, rs.n_rows, rs.n_pos, auc.auc, rs.score FROM rs JOIN auc USING (model)
"""

COMPARE_RANKINGS_SQL = """
WITH r AS (SELECT model, obs, row_number() OVER (PARTITION BY model ORDER BY p_pos DESC, case_id) AS k
           FROM model_scores WHERE p_pos IS NOT NULL AND model IN ('gbm_tuned', 'logit_l2'))
SELECT a.k::BIGINT AS rank, a.obs AS obs_a, b.obs AS obs_b
FROM r a JOIN r b ON a.k = b.k AND a.model = 'gbm_tuned' AND b.model = 'logit_l2'
"""

FOLD_AUC_SUMMARY_SQL = """
WITH s AS (SELECT *, CASE WHEN obs = 'pos' THEN 1 ELSE 0 END AS y
           FROM model_scores WHERE p_pos IS NOT NULL AND NOT (lower(CAST(p_pos AS VARCHAR)) LIKE '%nan')),
pairs AS (
  SELECT a.model, a.fold, sum(CASE WHEN a.p_pos > b.p_pos THEN 1.0 WHEN a.p_pos = b.p_pos THEN 0.5 ELSE 0 END) AS w
  FROM s a JOIN s b ON a.model = b.model AND a.fold = b.fold AND a.y = 1 AND b.y = 0
  GROUP BY a.model, a.fold),
cnt AS (SELECT model, fold, sum(y) AS P, sum(1 - y) AS N FROM s GROUP BY model, fold),
auc AS (SELECT cnt.model, coalesce(pairs.w, 0) / (cnt.P * cnt.N) AS auc
        FROM cnt LEFT JOIN pairs USING (model, fold) WHERE cnt.P > 0 AND cnt.N > 0)
SELECT model, count(*)::BIGINT AS n_folds, avg(auc) AS mean_auc, median(auc) AS median_auc,
       stddev_samp(auc) AS sd_auc
FROM auc GROUP BY model
"""

_GRID_SQL = """
WITH grid AS (
  SELECT i::INTEGER AS i,
         CASE WHEN i = 499 THEN 0.137::DOUBLE ELSE 0.05::DOUBLE + i::DOUBLE * 0.087::DOUBLE / 499 END AS threshold
  FROM range(500) t(i)),
reps AS (SELECT DISTINCT replicate FROM score_reps)
"""

_CURVE_SQL = """
, curve AS (
  SELECT r.replicate, g.i, g.threshold, count(s.row_no)::BIGINT AS n_rows, avg(s.actual) AS precision
  FROM reps r CROSS JOIN grid g
  LEFT JOIN score_reps s ON s.replicate = r.replicate AND s.pred >= g.threshold
  GROUP BY r.replicate, g.i, g.threshold)
"""

THRESHOLD_CURVE_SQL = _GRID_SQL + _CURVE_SQL + "SELECT * FROM curve\n"

VALUE_AT_THRESHOLD_SQL = _GRID_SQL + """
, firsts AS (
  SELECT r.replicate, g.i, g.threshold,
         arg_min(s.row_no, (s.pred, s.row_no)) AS row_no, arg_min(s.actual, (s.pred, s.row_no)) AS actual
  FROM reps r CROSS JOIN grid g
  LEFT JOIN score_reps s ON s.replicate = r.replicate AND s.pred >= g.threshold
  GROUP BY r.replicate, g.i, g.threshold)
SELECT * FROM firsts
"""

_MQ = """
  CASE WHEN n = 1 THEN x[1] ELSE
    (1 - least(greatest(n * {p} + 0.4 + 0.2 * {p} - floor(least(greatest(n * {p} + 0.4 + 0.2 * {p}, 1), n - 1)), 0), 1))
      * x[floor(least(greatest(n * {p} + 0.4 + 0.2 * {p}, 1), n - 1))::INTEGER]
    + least(greatest(n * {p} + 0.4 + 0.2 * {p} - floor(least(greatest(n * {p} + 0.4 + 0.2 * {p}, 1), n - 1)), 0), 1)
      * x[floor(least(greatest(n * {p} + 0.4 + 0.2 * {p}, 1), n - 1))::INTEGER + 1]
  END"""

_BANDS_SQL = _GRID_SQL + _CURVE_SQL + """
, arr AS (SELECT i, threshold, count(*)::BIGINT AS n, list_sort(list(precision)) AS x, avg(precision) AS mean
          FROM curve WHERE precision IS NOT NULL GROUP BY i, threshold)
"""

QUANTILE_BANDS_SQL = _BANDS_SQL + "SELECT i, threshold, n AS n_replicates, " + ", ".join(
    _MQ.format(p=f"{p}::DOUBLE") + f" AS q{int(round(p * 100)):02d}" for p in B.BAND_PROBS) + " FROM arr\n"

THRESHOLD_BANDS_SQL = _BANDS_SQL + "SELECT i, threshold, n AS n_replicates, mean, " + ", ".join(
    _MQ.format(p=f"{p}::DOUBLE") + f" AS {name}" for p, name in [
        (0.5, "median"), (0.01, "lo_99"), (0.99, "hi_99"), (0.1, "lo_90"), (0.9, "hi_90"),
        (0.25, "lo_50"), (0.75, "hi_50")]) + " FROM arr\n"

ASSIGN_BLOCKS_SQL = """
WITH p AS (SELECT *, (row_number() OVER (ORDER BY row_no) - 1) // 1000 AS block FROM score_reps)
SELECT row_no, block::BIGINT AS block,
       row_number() OVER (PARTITION BY block ORDER BY pred, row_no)::INTEGER AS rank_in_block
FROM p
"""

THRESHOLD_TRADEOFF_SQL = """
WITH reps AS (SELECT * FROM score_reps WHERE NOT isnan(pred) AND NOT isnan(actual)),
grid AS (SELECT i::INT AS i, CASE i WHEN 0 THEN 0.05::DOUBLE WHEN 499 THEN 0.137::DOUBLE
                             ELSE 0.05::DOUBLE + i::DOUBLE * 0.087::DOUBLE / 499::DOUBLE END AS threshold FROM range(500) t(i)),
rates AS (
  SELECT replicate, i, threshold, sum(actual) FILTER (pred >= threshold) AS caught, sum(actual) AS every,
         count(*) FILTER (pred >= threshold) / count(*) AS queue FROM reps, grid GROUP BY ALL),
lists AS (
  SELECT i, threshold, list(coalesce(caught, 0) / every ORDER BY coalesce(caught, 0) / every) FILTER (every != 0) AS recall,
         list(queue ORDER BY queue) AS queue FROM rates GROUP BY ALL)
SELECT i, threshold, """ + ", ".join(f"""
  CASE len({x}) WHEN 0 THEN NULL WHEN 1 THEN {x}[1] ELSE
    (1 - least(greatest(len({x}) * {p} + 0.4 + 0.2 * {p} - floor(least(greatest(len({x}) * {p} + 0.4 + 0.2 * {p}, 1), len({x}) - 1)), 0), 1))
      * {x}[floor(least(greatest(len({x}) * {p} + 0.4 + 0.2 * {p}, 1), len({x}) - 1))::INT]
    + least(greatest(len({x}) * {p} + 0.4 + 0.2 * {p} - floor(least(greatest(len({x}) * {p} + 0.4 + 0.2 * {p}, 1), len({x}) - 1)), 0), 1)
      * {x}[floor(least(greatest(len({x}) * {p} + 0.4 + 0.2 * {p}, 1), len({x}) - 1))::INT + 1] END AS {x}_{name}"""
    for x in ("recall", "queue") for p, name in ((0.1, "lo"), (0.5, "median"), (0.9, "hi"))) + " FROM lists"

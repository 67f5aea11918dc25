"""Card-transaction jobs: scaling, repeatable splits and folds, resampling, masking and
missing-value fills.  Each takes ``(spark, data_dir)`` and reads ``card_txns``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.hashing import uniform_sql
from riskframe.operators import encode as E
from riskframe.operators import impute as I
from riskframe.operators import sampling as R
from riskframe.operators.profile import present
from riskframe.sources.tables import COMPONENTS, read_table

KEY = "txn_id"
STUDIED = "v17"
KNN_FEATURES = [c for c in COMPONENTS if c != STUDIED] + ["amount"]


def _txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_txns")


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and time scaled to [0, 1]."""
    df = _txns(spark, data_dir)
    out = E.min_max_scale(df, ["amount", "time_s"], suffix="_scaled")
    return out.select(KEY, "amount_scaled", F.col("time_s_scaled").alias("time_scaled"))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the 28 components and the amount (population deviation)."""
    cols = list(COMPONENTS) + ["amount"]
    return E.standardize(_txns(spark, data_dir), cols).select(KEY, *cols)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """v17 with nulls replaced by the median of its observed values."""
    return I.impute_median(_txns(spark, data_dir), [STUDIED]).select(KEY, STUDIED)


def impute_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing v17 filled from the three nearest transactions that have it."""
    return I.knn_fill(_txns(spark, data_dir), KEY, STUDIED, KNN_FEATURES, k=3)


def approx_impute_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing v17 filled from near transactions, without comparing all of them."""
    return I.approx_knn_fill(_txns(spark, data_dir), KEY, STUDIED, KNN_FEATURES, k=3)


def mask_values(spark: SparkSession, data_dir: str, rate: float = 0.3) -> DataFrame:
    """v17 blanked where u('mask', txn_id) < rate."""
    return R.mask_values(_txns(spark, data_dir), STUDIED, rate, KEY).select(KEY, STUDIED)


def bernoulli_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train when u('split', txn_id) < 0.8, else test."""
    return R.bernoulli_split(_txns(spark, data_dir).select(KEY), KEY, 0.8)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ceil(n / 4) transactions with the smallest u('holdout') are test."""
    return R.holdout_split(_txns(spark, data_dir).select(KEY), KEY, 0.25).select(KEY, "part")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class, the ceil(0.7 n_c) transactions with the smallest u('strat') are train."""
    df = _txns(spark, data_dir).select(KEY, "class")
    return R.stratified_split(df, KEY, "class", 0.7).select(KEY, "class", "part")


def downsample_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fraud transactions and those others with u('down') < 0.1."""
    df = _txns(spark, data_dir).select(KEY, "class")
    return R.downsample_class(df, KEY, "class", {0: 0.1})


def repeated_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold ids for five repeats of ten-fold cross-validation stratified by class."""
    df = _txns(spark, data_dir).select(KEY, "class")
    return R.repeated_folds(df, KEY, 10, 5, "class").select(KEY, "repeat", "fold")


def bootstrap_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisson(1) resampling weights of every transaction in 100 trials."""
    df = _txns(spark, data_dir).select(KEY)
    return R.bootstrap_samples(df, KEY, 100).select("trial", KEY, "weight")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

def _present_sql(c: str) -> str:
    return f"CASE WHEN NOT (lower(CAST({c} AS VARCHAR)) LIKE '%nan') THEN {c} END"


MIN_MAX_SCALE_SQL = """
WITH s AS (SELECT min(amount) FILTER (WHERE NOT (lower(CAST(amount AS VARCHAR)) LIKE '%nan')) AS a0, max(amount) FILTER (WHERE NOT (lower(CAST(amount AS VARCHAR)) LIKE '%nan')) AS a1,
                  min(time_s) AS t0, max(time_s) AS t1 FROM card_txns)
SELECT txn_id,
  CASE WHEN (lower(CAST(amount AS VARCHAR)) LIKE '%nan') THEN NULL WHEN a1 = a0 THEN 0.0 ELSE (amount - a0) / (a1 - a0) END AS amount_scaled,
  CASE WHEN t1 = t0 THEN 0.0 ELSE (time_s - t0) / (t1 - t0) END AS time_scaled
FROM card_txns, s
"""

_STD_COLS = list(COMPONENTS) + ["amount"]

STANDARDIZE_SQL = ("WITH s AS (SELECT " + ", ".join(
    f"avg({c}) FILTER (WHERE NOT (lower(CAST({c} AS VARCHAR)) LIKE '%nan')) AS m_{c}, stddev_pop({c}) FILTER (WHERE NOT (lower(CAST({c} AS VARCHAR)) LIKE '%nan')) AS s_{c}"
    for c in _STD_COLS)
    + " FROM card_txns) SELECT txn_id, " + ", ".join(
    f"CASE WHEN s_{c} = 0 THEN (CASE WHEN {_present_sql(c)} IS NOT NULL THEN 0.0 END) "
    f"ELSE ({_present_sql(c)} - m_{c}) / s_{c} END AS {c}" for c in _STD_COLS) + " FROM card_txns, s")

IMPUTE_MEDIAN_SQL = """
SELECT txn_id, coalesce(CASE WHEN NOT (lower(CAST(v17 AS VARCHAR)) LIKE '%nan') THEN v17 END,
                        (SELECT median(v17) FROM card_txns WHERE NOT (lower(CAST(v17 AS VARCHAR)) LIKE '%nan'))) AS v17
FROM card_txns
"""

_U = uniform_sql

MASK_VALUES_SQL = f"SELECT txn_id, CASE WHEN {_U(chr(39) + 'mask' + chr(39), 'txn_id')} >= 0.3 THEN v17 END AS v17 FROM card_txns"

BERNOULLI_SPLIT_SQL = (f"SELECT txn_id, CASE WHEN {_U(chr(39) + 'split' + chr(39), 'txn_id')} < 0.8 "
                       "THEN 'train' ELSE 'test' END AS part FROM card_txns")

HOLDOUT_SPLIT_SQL = f"""
WITH r AS (SELECT txn_id, row_number() OVER (ORDER BY {_U("'holdout'", 'txn_id')}, txn_id) AS k FROM card_txns)
SELECT txn_id, CASE WHEN k <= ceil(round(0.25 * (SELECT count(*) FROM card_txns), 9)) THEN 'test' ELSE 'train' END AS part FROM r
"""

STRATIFIED_SPLIT_SQL = f"""
WITH r AS (SELECT txn_id, class, row_number() OVER (PARTITION BY class ORDER BY {_U("'strat'", 'txn_id')}, txn_id) AS k,
                  count(*) OVER (PARTITION BY class) AS n FROM card_txns)
SELECT txn_id, class, CASE WHEN k <= ceil(round(0.7 * n, 9)) THEN 'train' ELSE 'test' END AS part FROM r
"""

DOWNSAMPLE_CLASS_SQL = f"""
SELECT txn_id, class FROM card_txns WHERE class <> 0 OR {_U("'down'", 'txn_id')} < 0.1
"""

REPEATED_FOLDS_SQL = f"""
WITH rr AS (SELECT txn_id, class, r::INTEGER AS "repeat" FROM card_txns, range(1, 6) t(r)),
k AS (SELECT txn_id, "repeat", row_number() OVER (PARTITION BY "repeat", class
        ORDER BY {_U("'fold' || CAST(" + '"repeat"' + " AS VARCHAR)", 'txn_id')}, txn_id) AS k FROM rr)
SELECT txn_id, "repeat", (((k - 1) % 10) + 1)::INTEGER AS fold FROM k
"""


def _poisson_sql(u: str, max_weight: int = 20) -> str:
    import math
    acc, term, parts = 0.0, math.exp(-1.0), []
    for w in range(max_weight):
        acc += term
        parts.append(f"WHEN {u} < {acc!r} THEN {w}")
        term = term / (w + 1)
    return "CASE " + " ".join(parts) + f" ELSE {max_weight} END"


BOOTSTRAP_SAMPLES_SQL = f"""
WITH t AS (SELECT txn_id, r::INTEGER AS trial FROM card_txns, range(1, 101) g(r)),
w AS (SELECT trial, txn_id, ({_poisson_sql(_U("'boot' || CAST(trial AS VARCHAR)", 'txn_id'))})::INTEGER AS weight FROM t)
SELECT * FROM w WHERE weight > 0
"""

_KNN_CLEAN = "SELECT txn_id, v17, " + ", ".join(
    f"CASE WHEN (lower(CAST({c} AS VARCHAR)) LIKE '%nan') THEN NULL ELSE {c} END AS {c}" for c in KNN_FEATURES) + " FROM card_txns"

IMPUTE_KNN_SQL = f"""
WITH c AS ({_KNN_CLEAN}),
r AS (SELECT * FROM c WHERE v17 IS NULL OR (lower(CAST(v17 AS VARCHAR)) LIKE '%nan')),
d AS (SELECT * FROM c WHERE v17 IS NOT NULL AND NOT (lower(CAST(v17 AS VARCHAR)) LIKE '%nan')),
p AS (SELECT r.txn_id AS rid, d.txn_id AS did, d.v17 AS val, (""" + " + ".join(
    f"coalesce((r.{c} - d.{c}) ^ 2, 0)" for c in KNN_FEATURES) + ") / (" + " + ".join(
    f"CASE WHEN r.{c} IS NOT NULL AND d.{c} IS NOT NULL THEN 1 ELSE 0 END"
    for c in KNN_FEATURES) + """) AS dist FROM r CROSS JOIN d),
top AS (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY dist, did) AS k FROM p)
SELECT rid AS txn_id, sum(val / greatest(dist, 1e-6)) / sum(1 / greatest(dist, 1e-6)) AS v17
FROM top WHERE k <= 3 GROUP BY rid
"""

"""How well fraud models cope with a training column that goes missing and is filled again."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.hashing import uniform
from riskframe.operators import metrics as M
from riskframe.operators.boosting import fit_boosted
from riskframe.operators.encode import standardize
from riskframe.operators.impute import trial_fills
from riskframe.operators.ordering import exact_quantiles
from riskframe.operators.profile import present
from riskframe.operators.sampling import downsample_class
from riskframe.operators.trend import lowess
from riskframe.plans.fraud import FEATURES, KEY, MISSING
from riskframe.session import cut_lineage, job_dir
from riskframe.sources.tables import read_table

log = logging.getLogger(__name__)

TARGET = "v17"
TRIALS = 10
STEPS = 10
STRATEGIES = ("median", "constant", "knn")


def _draws(purpose: str) -> Column:
    """One uniform draw per trial."""
    return F.array(*[uniform(f"{purpose}{trial}", KEY) for trial in range(1, TRIALS + 1)])


def study_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All frauds and a tenth of the other transactions, with the splits and masks of every trial."""
    rows = downsample_class(read_table(spark, data_dir, "card_txns"), KEY, "class", {0: 0.1})
    rows = standardize(rows.withColumn("amount", present(rows, "amount")), ["amount"])
    clean = [present(rows, c) for c in FEATURES]
    others = [F.coalesce(c, F.lit(float("nan"))) for c, name in zip(clean, FEATURES) if name != TARGET]
    return cut_lineage(rows.select(
        F.col(KEY).alias("key"), F.col("class").alias("label"), present(rows, TARGET).alias("target"),
        F.array(*[F.coalesce(c, F.lit(MISSING)) for c in clean]).alias("features"), F.array(*others).alias("others"),
        F.transform(_draws("split"), lambda u: u < 0.8).alias("in_train"), _draws("mask").alias("mask")))


def _filled(model: Column, medians: dict[int, float]) -> Column:
    """The studied column as one model sees it; models count trials within missing rates within strategies.

    Test rows keep their values.  In training rows a blanked or missing value is filled; at the last rate all are 0.
    """
    slot = (model % ((STEPS + 1) * TRIALS)).cast("int")
    trial, step = slot % TRIALS, F.floor(slot / TRIALS)
    strategy = F.floor(model / ((STEPS + 1) * TRIALS))
    own, missing = F.coalesce("target", F.lit(MISSING)), F.lit(MISSING)
    median = F.coalesce(F.get(F.array(*[F.lit(medians.get(k)).cast("double") for k in range(STEPS * TRIALS)]), slot), missing)
    fill = F.when(strategy == 0, median).when(strategy == 1, missing).otherwise(F.coalesce(F.try_element_at("fills", slot), median))
    kept = F.col("target").isNotNull() & (F.get("mask", trial) >= step / STEPS)
    return F.when(~F.get("in_train", trial), own).when(step == STEPS, 0.0).when(kept, own).otherwise(fill)


def imputation_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC of fraud models per filling strategy, missing rate and trial.

    Ten trials share their splits and masks over all strategies.  Training values of one component are blanked at
    rates from 0 to 1 and filled with the median, a constant or the three nearest training rows that still have it.
    All 330 models are fitted together.  A summary per strategy and rate is written as a table.
    """
    rows = study_rows(spark, data_dir)
    slots = F.explode(F.sequence(F.lit(0), F.lit(STEPS * TRIALS - 1)))
    observed = rows.select("target", "in_train", "mask", slots.alias("slot")).where(
        F.expr(f"in_train[slot % {TRIALS}] and mask[slot % {TRIALS}] >= floor(slot / {TRIALS}) / {STEPS}"))
    medians = {r["slot"]: r["quantile"] for r in exact_quantiles(observed, ["slot"], "target", [0.5]).collect()}
    fills = trial_fills(rows, [step / STEPS for step in range(STEPS)])

    models = len(STRATEGIES) * (STEPS + 1) * TRIALS
    numbers = F.sequence(F.lit(0), F.lit(models - 1))
    ready = cut_lineage(rows.join(fills, "key", "left").select(
        "key", "label", "features", F.transform(numbers, lambda m: F.get("in_train", m % TRIALS)).alias("train"),
        F.transform(numbers, lambda m: _filled(m, medians)).alias("varied")))
    scores = fit_boosted(ready, models, varied_feature=FEATURES.index(TARGET))
    auc = M.roc_auc(scores.join(ready.select("key", F.col("label").cast("int").alias("y")), "key"), ["model"], "score")
    settings = spark.createDataFrame(
        [(m, STRATEGIES[m // ((STEPS + 1) * TRIALS)], m // TRIALS % (STEPS + 1) / STEPS, m % TRIALS + 1) for m in range(models)],
        "model int, strategy string, missing_rate double, trial int")
    path = job_dir(spark, "imputation_study")
    settings.join(auc, "model", "left").select("strategy", "missing_rate", "trial", "auc").write.parquet(os.path.join(path, "auc"))
    found = spark.read.parquet(os.path.join(path, "auc"))
    M.summary_stats(found, ["strategy", "missing_rate"], "auc", "auc").write.parquet(os.path.join(path, "summary"))
    log.info("summary of test AUC per strategy and missing rate in %s", os.path.join(path, "summary"))
    return found


def lowess_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed test AUC against the missing rate, per filling strategy of the imputation study."""
    study = imputation_study(spark, data_dir)
    return lowess(study, "strategy", "missing_rate", "auc", "trend")

"""Model fits on MLlib and their held-out evaluation.

The single-machine learners of the original workflows are re-aimed at distributed MLlib
estimators; fitted values therefore differ from theirs, while the evaluation metrics are
exact aggregates over the scored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators import metrics as M

SEED = 42
# Cells of the feature matrix that one task of a tree fit holds.
TASK_CELLS = 4_000_000


def assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")


def forest_classifier(trees: int = 70, depth: int = 2, seed: int = SEED, **kw) -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, labelCol="label", **kw)


def forest_regressor(trees: int = 30, depth: int = 5, min_leaf: int = 4, seed: int = SEED,
                     **kw) -> RandomForestRegressor:
    return RandomForestRegressor(numTrees=trees, maxDepth=depth, minInstancesPerNode=min_leaf,
                                 featureSubsetStrategy=kw.pop("featureSubsetStrategy", "all"),
                                 bootstrap=kw.pop("bootstrap", True), seed=seed, labelCol="label", **kw)


def boosted_classifier(seed: int = SEED, **kw) -> GBTClassifier:
    return GBTClassifier(seed=seed, labelCol="label", **kw)


def boosted_regressor(seed: int = SEED, **kw) -> GBTRegressor:
    return GBTRegressor(seed=seed, labelCol="label", **kw)


def spread_rows(train: DataFrame, features: Sequence[str] = ()) -> DataFrame:
    """Deal many rows to more tasks than their files would get.

    Sparse vectors take little room in files, but a tree fit keeps a number for every feature of every row and reads
    them again at each level.
    """
    first = None if features else train.select("features").first()
    width = len(features) or (first["features"].size if first else 0)
    tasks = -(-train.count() * width // TASK_CELLS)
    return train.repartition(tasks) if tasks > train.sparkSession.sparkContext.defaultParallelism else train


def fit(estimator, train: DataFrame, features: Sequence[str] = ()) -> PipelineModel:
    """Fit ``estimator`` after assembling ``features``, if any are named, into the vector ``features``."""
    train = spread_rows(train, features)
    return Pipeline(stages=[*([assembler(features)] if features else []), estimator]).fit(train)


def class_scores(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Kept columns with p0, p1 (class probabilities) and the predicted class."""
    out = model.transform(df)
    p = vector_to_array(F.col("probability"))
    return out.select(*keep, p[0].alias("p0"), p[1].alias("p1"),
                      F.col("prediction").cast("int").alias("prediction"))


def accuracy_report(model: PipelineModel, df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows and the share of them whose class is predicted, for any number of classes."""
    right = (F.col("prediction") == F.col("label")).cast("double")
    return model.transform(df).groupBy(*by).agg(F.count("*").alias("n_rows"), F.avg(right).alias("accuracy"))


def classifier_report(scored: DataFrame, by: Sequence[str], label: str = "label") -> DataFrame:
    """Rows, accuracy, AUC of the hard prediction and AUC of the class-1 probability."""
    by = list(by)
    s = scored.withColumn("y", F.col(label).cast("int"))
    acc = s.groupBy(*by).agg(F.count("*").alias("n_rows"),
                             F.avg((F.col("prediction") == F.col("y")).cast("double")).alias("accuracy"))
    auc_label = M.roc_auc(s.withColumn("_hard", F.col("prediction").cast("double")), by, "_hard") \
        .select(*by, F.col("auc").alias("auc_label"))
    auc_score = M.roc_auc(s, by, "p1").select(*by, F.col("auc").alias("auc_score"))
    return acc.join(auc_label, by).join(auc_score, by).select(
        *by, F.col("n_rows").cast("bigint").alias("n_rows"), "accuracy", "auc_label", "auc_score")


def regressor_report(model: PipelineModel, df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows, RMSE, MAE and R^2 (each set with its own mean) of a fitted regressor."""
    scored = model.transform(df).select(*by, F.col("label").cast("double").alias("label"),
                                        F.col("prediction").cast("double").alias("prediction"))
    return M.regression_metrics(scored, by, "label", "prediction")


def importances(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``features`` (with ``index``) and the impurity importance of each from the last (tree ensemble) stage."""
    values = [(k, float(v)) for k, v in enumerate(model.stages[-1].featureImportances.toArray())]
    table = features.sparkSession.createDataFrame(values, "index int, importance double")
    return features.join(table, "index").select("feature", "source_column", "importance")


def logistic(reg: float = 0.0, **kw) -> LogisticRegression:
    return LogisticRegression(regParam=reg, standardization=False, labelCol="label", maxIter=200, **kw)

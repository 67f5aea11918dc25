"""Manifest-driven feature screening of the loan table and the loan model fits.

The manifest is inferred from the data, edited by the user, validated, and then drives the
design matrix: eligible predictors, complete rows, one indicator per categorical level,
[0, 1] scaling fitted on training rows and constant features removed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import manifest as MF
from riskframe.operators import models as MD
from riskframe.operators import sampling as R
from riskframe.operators.encode import label_encode
from riskframe.operators.manifest import Edit
from riskframe.operators.profile import missing_profile
from riskframe.session import cut_lineage, job_dir
from riskframe.sources.tables import read_table

KEY = "app_id"

# Edits a user makes to the inferred loan manifest before screening.
SCREENING_EDITS = (Edit("bad_loan", "role", "binary"), Edit("loan_status", "role", "ignore"),
                   Edit("loss_amount", "role", "ignore"), Edit("app_id", "role", "identifier"))
# Edits that let the words of the loan description take part.
TEXT_EDITS = (Edit("loan_desc", "treatment", "text"), Edit("loan_desc", "role", "predictor"))
# A second set of edits, one of them outside the allowed values.
REVIEW_EDITS = (Edit("bad_loan", "role", "binary"), Edit("loan_desc", "role", "predictor"),
                Edit("app_id", "role", "identifier"), Edit("emp_title", "treatment", "bogus"))
# Label scenarios checked by ``validate_manifest``.
SCENARIOS = {
    "s1": (Edit("bad_loan", "role", "binary"),),
    "s2": (Edit("loan_status", "role", "binary"),),
    "s3": (Edit("loan_status", "role", "regression"),),
    "s4": (),
    "s5": (Edit("bad_loan", "role", "binary"), Edit("loss_amount", "role", "regression")),
}


def _loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_apps")


def edited(spark: SparkSession, df: DataFrame, edits) -> tuple[DataFrame, DataFrame]:
    """The inferred manifest after ``edits``, and the rejected edits.

    The manifest has one row per column, so it is collected once and rebuilt as a local
    table; later jobs reuse it without profiling the data again.
    """
    base = MF.infer_manifest(df)
    if edits:
        base, rejected = MF.override_manifest(base, MF.edits_frame(spark, list(edits)))
    else:
        rejected = MF.edits_frame(spark, [])
    local = spark.createDataFrame(base.collect(), MF.MANIFEST_SCHEMA)
    return local, rejected


def infer_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, distinct count, treatment and role of every loan column."""
    return MF.infer_manifest(_loans(spark, data_dir))


def save_manifest(manifest: DataFrame, path: str) -> None:
    manifest.coalesce(1).write.mode("errorifexists").json(path)


def load_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MF.MANIFEST_SCHEMA).json(path)


def override_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inferred loan manifest after the review edits; rejected edits are saved beside
    the edited manifest."""
    out, rejected = edited(spark, _loans(spark, data_dir), REVIEW_EDITS)
    root = job_dir(spark, "override_manifest")
    rejected.write.mode("errorifexists").json(os.path.join(root, "rejected"))
    save_manifest(out, os.path.join(root, "manifest"))
    return load_manifest(spark, os.path.join(root, "manifest"))


def validate_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings of five label scenarios against the loan data."""
    df = _loans(spark, data_dir)
    base, _ = edited(spark, df, ())
    parts = []
    for name, edits in SCENARIOS.items():
        m = MF.override_manifest(base, MF.edits_frame(spark, list(edits)))[0] if edits else base
        parts.append(MF.validate_manifest(df, m).select(F.lit(name).alias("scenario"), "code", "severity"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def eligible_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric and categorical predictors with a missing rate below 0.2."""
    df = _loans(spark, data_dir)
    m, _ = edited(spark, df, SCREENING_EDITS)
    return MF.eligible_predictors(df, m)


def manifest_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The confirmed manifest written to storage and read back with its declared schema."""
    m, _ = edited(spark, _loans(spark, data_dir), SCREENING_EDITS)
    path = job_dir(spark, "manifest")
    save_manifest(m, path)
    return load_manifest(spark, path)


def _predictors(df: DataFrame, manifest: DataFrame) -> dict[str, list[str]]:
    """Names of the numeric and categorical eligible predictors and of the text columns made predictors."""
    eligible = MF.eligible_predictors(df, manifest).select("column", "treatment")
    text = manifest.where("role = 'predictor' and treatment = 'text'").select("column", "treatment")
    treatments = {r["column"]: r["treatment"] for r in eligible.union(text).collect()}
    return {kind: [c for c in df.columns if treatments.get(c) == kind] for kind in ("numeric", "categorical", "text")}


def loan_design(spark: SparkSession, df: DataFrame, label: str, role: str, manifest: DataFrame) -> MF.Design:
    """The sparse design of the complete loan rows with ``label`` and ``part`` (holdout split of app_id).

    Repeated rows count once.  A class label becomes its number in sorted order, so it may be text.
    """
    names = _predictors(df, manifest)
    needed = [*names["numeric"], *names["categorical"]]
    rows = df.select(KEY, F.col(label).alias("label"), *needed, *names["text"])
    rows = rows.na.drop(how="any", subset=[KEY, "label", *needed]).dropDuplicates([KEY])
    if role != "regression":
        rows = label_encode(rows, "label", "code").drop("label").withColumnRenamed("code", "label")
    rows = cut_lineage(rows.withColumn("label", F.col("label").cast("double")))
    parts = R.holdout_split(rows.select(KEY), KEY, 0.25)
    return MF.build_design(cut_lineage(rows.join(parts, KEY)), KEY, **names)


def model_rows(spark: SparkSession, df: DataFrame, label: str, role: str,
               manifest: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows with a feature vector for model fits, and the table of features."""
    manifest = manifest if manifest is not None else edited(spark, df, SCREENING_EDITS)[0]
    design = loan_design(spark, df, label, role, manifest)
    return MF.write_vectors(design, KEY, job_dir(spark, "loan_vectors")), design.features


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse long design matrix (app_id, feature, source_column, value) of the complete loan rows: eligible
    predictors and the terms of the loan description."""
    df = _loans(spark, data_dir)
    manifest, _ = edited(spark, df, SCREENING_EDITS + TEXT_EDITS)
    return MF.design_long(loan_design(spark, df, "bad_loan", "binary", manifest), KEY)


def _forest_importances(spark: SparkSession, df: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    rows, features = model_rows(spark, df, "bad_loan", "binary", manifest)
    return MD.importances(MD.fit(MD.forest_classifier(70, 2), rows.where("part = 'train'")), features)


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each encoded loan feature from a 70-tree depth-2 forest."""
    return _forest_importances(spark, _loans(spark, data_dir)).orderBy(F.col("importance").desc(), "feature")


def rollup(imp: DataFrame, manifest: DataFrame) -> DataFrame:
    """Numeric columns keep their feature's importance; others get the mean of theirs."""
    j = imp.join(manifest.select(F.col("column").alias("source_column"), "treatment"), ["source_column"])
    return j.groupBy(F.col("source_column").alias("column")).agg(
        F.round(F.avg("importance"), 7).alias("importance"))


def rollup_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importances rolled up to the eligible source columns."""
    df = _loans(spark, data_dir)
    m, _ = edited(spark, df, SCREENING_EDITS)
    return rollup(_forest_importances(spark, df, m), m)


def screen(spark: SparkSession, df: DataFrame, edits, root: str) -> DataFrame:
    """The screening job: manifest, validation, features, model, report, enriched manifest."""
    manifest, _ = edited(spark, df, edits)
    findings = MF.validate_manifest(df, manifest)
    errors = [r["code"] for r in findings.collect() if r["severity"] == "error"]
    if errors:
        raise ValueError(f"manifest has errors: {errors}")
    save_manifest(manifest, os.path.join(root, "manifest"))
    manifest = load_manifest(spark, os.path.join(root, "manifest"))
    label_row = manifest.where(F.col("role").isin(*MF.LABEL_ROLES)).first()
    label, role = label_row["column"], label_row["role"]
    rows, features = model_rows(spark, df, label, role, manifest)
    model = MD.fit(MD.forest_regressor() if role == "regression" else MD.forest_classifier(70, 2),
                   rows.where("part = 'train'"))
    model.write().save(os.path.join(root, "model"))
    test = rows.where("part = 'test'")
    if role == "binary":
        report = MD.classifier_report(MD.class_scores(model, test, ["part", "label"]), ["part"])
    elif role == "multiclass":
        report = MD.accuracy_report(model, test, ["part"])
    else:
        report = MD.regressor_report(model, test, ["part"])
    report.withColumnRenamed("part", "eval_set").write.json(os.path.join(root, "report"))
    rolled = rollup(MD.importances(model, features), manifest)
    miss = missing_profile(df).select("column", "missing_rate")
    enc = (F.when((F.col("treatment") == "categorical") & (F.col("role") == "predictor"),
                  F.when(F.col("n_distinct") > MF.GROUP_MIN_LEVELS, "group by risk/size").otherwise("binarize")))
    out = (manifest.join(miss, ["column"], "left").join(rolled, ["column"], "left")
           .select("column", "dtype", "n_distinct", "treatment", "role", "missing_rate",
                   enc.alias("encoding"), "importance"))
    out.coalesce(1).write.mode("errorifexists").json(os.path.join(root, "enriched"))
    return spark.read.schema(out.schema).json(os.path.join(root, "enriched"))


def screen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole screening job on the loan table with the binary default label."""
    return screen(spark, _loans(spark, data_dir), SCREENING_EDITS, job_dir(spark, "screen_features"))


def fit_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """70-tree depth-2 forest on the default flag: accuracy and AUCs on train and test."""
    rows, _ = model_rows(spark, _loans(spark, data_dir), "bad_loan", "binary")
    model = MD.fit(MD.forest_classifier(70, 2), rows.where("part = 'train'"))
    return MD.classifier_report(MD.class_scores(model, rows, ["part", "label"]), ["part"]) \
        .withColumnRenamed("part", "eval_set")


def _regression(spark: SparkSession, data_dir: str, estimator) -> DataFrame:
    rows, _ = model_rows(spark, _loans(spark, data_dir), "loss_amount", "regression")
    model = MD.fit(estimator, rows.where("part = 'train'"))
    return MD.regressor_report(model, rows, ["part"]).withColumnRenamed("part", "eval_set")


def fit_forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-tree regression forest on loan loss: error on train and test."""
    return _regression(spark, data_dir, MD.forest_regressor(30, 5, 4))


def fit_boosted_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted regression trees with default settings on loan loss."""
    return _regression(spark, data_dir, MD.boosted_regressor())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

def _manifest_sql() -> str:
    from riskframe.plans.loans import COLUMN_PROFILE_SQL
    return f"""
WITH p AS ({COLUMN_PROFILE_SQL}),
t AS (SELECT "column", dtype, n_distinct,
        CASE WHEN dtype = 'string' THEN (CASE WHEN n_distinct > 1000 THEN 'text' WHEN n_distinct = 1 THEN 'ignore' ELSE 'categorical' END)
             WHEN dtype IN ('int', 'bigint', 'double') THEN 'numeric' ELSE 'ignore' END AS treatment FROM p),
m AS (SELECT *, CASE WHEN dtype = 'timestamp' OR treatment = 'text' THEN 'ignore'
                     WHEN contains("column", 'ID') THEN 'identifier' ELSE 'predictor' END AS role FROM t)
"""


INFER_MANIFEST_SQL = _manifest_sql() + "SELECT * FROM m"

OVERRIDE_MANIFEST_SQL = _manifest_sql() + """
SELECT "column", dtype, n_distinct, treatment,
  CASE "column" WHEN 'bad_loan' THEN 'binary' WHEN 'loan_desc' THEN 'predictor' WHEN 'app_id' THEN 'identifier' ELSE role END AS role
FROM m
"""

_SCREEN_MANIFEST_SQL = _manifest_sql() + """
, e AS (SELECT "column", dtype, n_distinct, treatment,
  CASE "column" WHEN 'bad_loan' THEN 'binary' WHEN 'loan_status' THEN 'ignore' WHEN 'loss_amount' THEN 'ignore'
                WHEN 'app_id' THEN 'identifier' ELSE role END AS role FROM m)
"""

MANIFEST_ROUNDTRIP_SQL = _SCREEN_MANIFEST_SQL + "SELECT * FROM e"


def _eligible_sql() -> str:
    from riskframe.plans.loans import MISSING_PROFILE_SQL
    return _SCREEN_MANIFEST_SQL + f""", mp AS ({MISSING_PROFILE_SQL})
SELECT e."column", e.treatment, mp.missing_rate FROM e JOIN mp ON mp."column" = e."column"
WHERE e.role = 'predictor' AND e.treatment IN ('numeric', 'categorical') AND mp.missing_rate < 0.2
"""


ELIGIBLE_PREDICTORS_SQL = _eligible_sql()

VALIDATE_MANIFEST_SQL = """
SELECT 's2' AS scenario, 'binary_not_two_values' AS code, 'error' AS severity
WHERE (SELECT count(DISTINCT loan_status) FROM loan_apps) <> 2
UNION ALL SELECT 's1', 'binary_not_two_values', 'error' WHERE (SELECT count(DISTINCT bad_loan) FROM loan_apps) <> 2
UNION ALL SELECT 's5', 'binary_not_two_values', 'error' WHERE (SELECT count(DISTINCT bad_loan) FROM loan_apps) <> 2
UNION ALL SELECT 's3', 'regression_not_numeric', 'error'
UNION ALL SELECT 's4', 'label_count', 'error'
UNION ALL SELECT 's5', 'label_count', 'error'
"""

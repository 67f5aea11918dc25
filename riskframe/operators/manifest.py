"""Column manifests: inferred types and roles, user edits, validation findings, eligibility
and the design matrix with its feature lineage.

A manifest is a small DataFrame with one row per column of a table; it reaches the driver
only to build plans (column lists), never with data rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators.ordering import ordered_scan
from riskframe.operators.profile import column_profile, missing_profile
from riskframe.operators.text import tfidf
from riskframe.session import cut_lineage

TREATMENTS = ("numeric", "categorical", "text", "ignore")
ROLES = ("predictor", "identifier", "ignore", "regression", "binary", "multiclass")
LABEL_ROLES = ("regression", "binary", "multiclass")
ENCODINGS = ("binarize", "group by risk/size", "assign risk score")
TEXT_MIN_DISTINCT = 1000
GROUP_MIN_LEVELS = 10
MULTICLASS_MAX = 100

MANIFEST_SCHEMA = T.StructType([
    T.StructField("column", T.StringType(), True), T.StructField("dtype", T.StringType(), True),
    T.StructField("n_distinct", T.LongType(), True), T.StructField("treatment", T.StringType(), True),
    T.StructField("role", T.StringType(), True)])

NUMERIC_DTYPES = ("int", "bigint", "double", "float", "smallint", "tinyint")


def infer_manifest(df: DataFrame) -> DataFrame:
    """Type, exact distinct count, treatment and role of every column (one profiling job)."""
    prof = column_profile(df)
    d, n = F.col("dtype"), F.col("n_distinct")
    treatment = (F.when(d == "string", F.when(n > TEXT_MIN_DISTINCT, "text")
                        .when(n == 1, "ignore").otherwise("categorical"))
                 .when(d.isin(*NUMERIC_DTYPES) | d.startswith("decimal"), "numeric")
                 .otherwise("ignore"))
    out = prof.select("column", "dtype", "n_distinct", treatment.alias("treatment"))
    role = (F.when(F.col("dtype").isin("timestamp", "date", "timestamp_ntz")
                   | (F.col("treatment") == "text"), "ignore")
            .when(F.col("column").contains("ID"), "identifier").otherwise("predictor"))
    return out.select("column", "dtype", "n_distinct", "treatment", role.alias("role"))


@dataclass(frozen=True)
class Edit:
    column: str
    field: str
    value: str


def edits_frame(spark: SparkSession, edits: Sequence[Edit]) -> DataFrame:
    schema = "column string, field string, value string"
    return spark.createDataFrame([(e.column, e.field, e.value) for e in edits], schema)


def _allowed(field: str):
    return {"treatment": TREATMENTS, "role": ROLES, "encoding": ENCODINGS}.get(field, ())


def split_edits(edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) edits; a value outside the allowed set is rejected."""
    ok = F.lit(False)
    for field in ("treatment", "role", "encoding"):
        ok = ok | ((F.col("field") == field) & F.col("value").isin(*_allowed(field)))
    return edits.where(ok), edits.where(~ok)


def override_manifest(manifest: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply accepted edits (last one per column and field wins); return (manifest, rejected)."""
    accepted, rejected = split_edits(edits)
    fields = [f for f in ("treatment", "role", "encoding") if f in manifest.columns or f != "encoding"]
    accepted = accepted.withColumn("_turn", F.monotonically_increasing_id())  # keeps the order of the edits
    wide = accepted.groupBy("column").agg(
        *[F.max_by("value", F.when(F.col("field") == f, F.col("_turn"))).alias(f"_e_{f}") for f in fields])
    j = manifest.join(wide, ["column"], "left")
    cols = []
    for c in manifest.columns:
        cols.append(F.coalesce(F.col(f"_e_{c}"), F.col(c)).alias(c) if c in fields else F.col(c))
    return j.select(*cols), rejected


def validate_manifest(df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Findings (code, severity) of a manifest against its table, computed in one job."""
    spark = df.sparkSession
    rows = manifest.collect()
    findings = []
    if not any(r["role"] == "predictor" for r in rows):
        findings.append(("no_predictor", "error"))
    if any(v is None or (isinstance(v, str) and v.strip() == "") for r in rows for v in r):
        findings.append(("empty_cell", "error"))
    labels = [r for r in rows if r["role"] in LABEL_ROLES]
    if len(labels) != 1:
        findings.append(("label_count", "error"))
    counts = {}
    if labels:
        agg = df.agg(*[F.count_distinct(r["column"]).alias(r["column"]) for r in labels]).first()
        counts = agg.asDict()
    for r in labels:
        if r["role"] == "regression" and r["dtype"] not in NUMERIC_DTYPES:
            findings.append(("regression_not_numeric", "error"))
        if r["role"] == "binary" and counts[r["column"]] != 2:
            findings.append(("binary_not_two_values", "error"))
        if r["role"] == "multiclass" and counts[r["column"]] > MULTICLASS_MAX:
            findings.append(("multiclass_over_100", "notice"))
    unique = sorted(set(findings))
    return spark.createDataFrame(unique, "code string, severity string")


def eligible_predictors(df: DataFrame, manifest: DataFrame, max_missing: float = 0.2) -> DataFrame:
    """Numeric or categorical predictors with a rounded missing rate below ``max_missing``."""
    miss = missing_profile(df).select("column", "missing_rate")
    m = manifest.where((F.col("role") == "predictor") & F.col("treatment").isin("numeric", "categorical"))
    return m.join(miss, ["column"]).where(F.col("missing_rate") < max_missing).select(
        "column", "treatment", "missing_rate")


@dataclass
class Design:
    """A sparse design matrix.

    ``rows``: key, label and ``part``; ``features``: index, feature, source_column, one row per feature;
    ``entries``: key, index, value of every cell that is not 0.
    """
    rows: DataFrame
    features: DataFrame
    entries: DataFrame


def build_design(rows: DataFrame, key: str, numeric: Sequence[str], categorical: Sequence[str],
                 text: Sequence[str] = ()) -> Design:
    """Encode complete ``rows`` (unique ``key``, ``label``, ``part`` and the given columns) in [0, 1].

    A numeric column is one feature, a level of a categorical column or a term of a text column one each.
    Features and their ranges are learned where ``part`` is 'train': a feature that is constant there is left
    out, and values of other rows beyond the range are clipped to it.  Levels stay in a table, however many.
    """
    def cell(source: str, level: Column | None, value: Column) -> Column:
        feature = F.lit(source) if level is None else F.concat(F.lit(f"{source}_"), level)
        return F.struct(F.lit(source).alias("source_column"), feature.alias("feature"), value.alias("value"))

    cells = F.array(*[cell(c, None, F.col(f"`{c}`").cast("double")) for c in numeric],
                    *[cell(c, F.col(f"`{c}`").cast("string"), F.lit(1.0)) for c in categorical])
    found = rows.select(key, "part", F.inline(cells)) if numeric or categorical else None
    for c in text:
        terms = tfidf(rows, key, c).join(rows.select(key, "part"), key)
        terms = terms.select(key, "part", F.inline(F.array(cell(c, F.col("term"), F.col("weight")))))
        found = terms if found is None else found.unionByName(terms)

    n = rows.where("part = 'train'").count()
    ranges = found.where("part = 'train'").groupBy("source_column", "feature").agg(
        F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
    whole = F.col("n") == n  # rows without an entry hold 0
    ranges = ranges.select("source_column", "feature", F.when(whole, F.col("low")).otherwise(F.least("low", F.lit(0.0))).alias("low"),
                           F.when(whole, F.col("high")).otherwise(F.greatest("high", F.lit(0.0))).alias("high"))
    features = cut_lineage(ordered_scan(ranges.where("low < high"), [], ["source_column", "feature"]))
    features = features.withColumn("index", (F.col("rank") - 1).cast("int"))
    scaled = (F.col("value") - F.col("low")) / (F.col("high") - F.col("low"))
    entries = found.join(features, ["source_column", "feature"]).select(
        key, "index", F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0)).alias("value")).where("value > 0")
    return Design(rows.select(key, "label", "part"), features.select("index", "feature", "source_column"), entries)


def write_vectors(design: Design, key: str, path: str) -> DataFrame:
    """The rows with all their features as one sparse vector column, written to ``path`` and read back."""
    size = design.features.count()
    cells = design.entries.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("index", "value"))).alias("cells"))
    rows = design.rows.join(cells, key, "left")
    cells = F.coalesce("cells", F.array().cast("array<struct<index:int,value:double>>"))
    # These are the stored fields of a vector, type 0 being sparse, so they can be read back as one.
    vector = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(size).alias("size"),
                      cells["index"].alias("indices"), cells["value"].alias("values"))
    rows.select(key, "label", "part", vector.alias("features")).write.parquet(path)
    schema = T.StructType([*design.rows.schema.fields, T.StructField("features", VectorUDT())])
    return design.rows.sparkSession.read.schema(schema).parquet(path)


def design_long(design: Design, key: str) -> DataFrame:
    """One row per cell that is not 0: key, feature, source_column, value."""
    return design.entries.join(design.features, "index").select(key, "feature", "source_column", "value")

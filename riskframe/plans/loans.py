"""Loan-application jobs: cleaning, derived screening features, profiling, cross-tabs,
encoding and text features.  Each takes ``(spark, data_dir)`` and reads ``loan_apps``."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions import scalars as S
from riskframe.operators import encode as E
from riskframe.operators import impute as I
from riskframe.operators import profile as P
from riskframe.operators import text as X
from riskframe.session import job_dir
from riskframe.sources.tables import SCHEMAS, read_table

CREDIT_BALANCES = ("tot_hi_cred_lim", "total_rev_hi_lim", "tot_cur_bal")
MODE_COLUMNS = ("grade", "emp_length", "home_ownership", "purpose", "addr_state")
REFERENCE_YEAR = 2014


def _loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_apps")


def _unique(df: DataFrame) -> DataFrame:
    """Collapse repeated rows; rows that share ``app_id`` are exact copies."""
    return df.dropDuplicates(["app_id"])


def clean_string_columns(df: DataFrame) -> DataFrame:
    """Every string column cleaned; other columns unchanged."""
    return df.withColumns({c: S.clean_string(F.col(c)) for c in P.string_columns(df)})


def clean_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """app_id and every string column with outer white space and commas removed."""
    df = _loans(spark, data_dir)
    strings = P.string_columns(df)
    return df.select("app_id", *[S.clean_string(F.col(c)).alias(c) for c in strings])


def parse_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan amount text as stored and as a number (null when it is not a number)."""
    df = _loans(spark, data_dir)
    return df.select("app_id", F.col("loan_amount").alias("loan_amount_text"),
                     S.parse_number(F.col("loan_amount")).alias("loan_amount"))


class DropReport:
    """Counts rows in and rows kept by ``drop_incomplete_rows`` once an action has run."""

    def __init__(self) -> None:
        self.rows_in = Observation("rows_in")
        self.rows_kept = Observation("rows_kept")

    def dropped(self) -> int:
        return int(self.rows_in.get["n"]) - int(self.rows_kept.get["n"])


def drop_incomplete_rows(df: DataFrame, columns: list[str],
                         report: DropReport | None = None) -> DataFrame:
    """Rows in which every listed column is present (empty strings count as present)."""
    if report is not None:
        df = df.observe(report.rows_in, F.count(F.lit(1)).alias("n"))
    kept = df.na.drop(how="any", subset=columns)
    if report is not None:
        kept = kept.observe(report.rows_kept, F.count(F.lit(1)).alias("n"))
    return kept


INCOMPLETE_COLUMNS = ["grade", "emp_length", "annual_inc", "dti"]


def drop_incomplete(spark: SparkSession, data_dir: str, report: DropReport | None = None) -> DataFrame:
    """Loan rows complete in grade, emp_length, annual_inc and dti.

    ``report`` counts the dropped rows when the result is computed; without one they are counted
    at once and logged.
    """
    df = _loans(spark, data_dir).select("app_id", *INCOMPLETE_COLUMNS)
    if report is None:
        dropped = df.count() - drop_incomplete_rows(df, INCOMPLETE_COLUMNS).count()
        logging.getLogger(__name__).warning("%d incomplete loan rows dropped", dropped)
    return drop_incomplete_rows(df, INCOMPLETE_COLUMNS, report)


def row_missing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells (null or NaN) in each loan row."""
    df = _loans(spark, data_dir)
    n = sum((P.is_missing(df, c).cast("bigint") for c in df.columns), F.lit(0).cast("bigint"))
    return df.select("app_id", n.alias("n_missing"))


def stack_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three credit balance columns stacked into (column, value), nulls dropped."""
    df = _loans(spark, data_dir)
    long = df.unpivot("app_id", list(CREDIT_BALANCES), "column", "value")
    return long.where(F.col("value").isNotNull())


def label_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revolving credit limit labelled low (< 3000), medium (< 20000) or high."""
    df = _loans(spark, data_dir)
    return df.select("app_id", "total_rev_hi_lim",
                     S.label_bins(F.col("total_rev_hi_lim")).alias("limit_bin"))


def screening_features(df: DataFrame, term: str = " 36 months") -> DataFrame:
    """Ordinal grade and tenure, sentinel fills, free cash flow, payment ratio, credit age."""
    d = df.where(F.col("term") == term)
    fills = {"mths_since_last_delinq": 3000.0, "mths_since_last_record": 3000.0,
             "revol_util": -100.0, "collections_12_mths": 0.0}
    fcf = S.free_cash_flow(F.col("annual_inc"), F.col("dti"))
    return d.select(
        "app_id", S.map_ordinal(F.col("grade"), S.GRADE_ORDINALS).alias("grade_num"),
        S.map_ordinal(F.col("emp_length"), S.TENURE_ORDINALS).alias("emp_num"),
        *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in fills.items()],
        fcf.alias("fcf"), S.safe_ratio(F.col("installment"), fcf).alias("inst_to_fcf"),
        S.years_since(F.col("earliest_cr_line"), REFERENCE_YEAR).alias("credit_years"))


def loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screening features of 36-month loans."""
    return screening_features(_loans(spark, data_dir))


def top_loans(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k loans with the highest interest rate (then income, then key)."""
    df = _unique(_loans(spark, data_dir))
    order = [F.col("int_rate").desc(), F.col("annual_inc").desc_nulls_last(), F.col("app_id").asc()]
    top = df.select("app_id", "int_rate", "annual_inc").orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "app_id", "int_rate", "annual_inc")


INGEST_COLUMNS = [f.name for f in SCHEMAS["loan_apps"].fields]


def ingest(raw: DataFrame, out_path: str, quarantine_path: str) -> DataFrame:
    """Clean strings, parse the amount, collapse copies; write the clean and quarantine tables."""
    cleaned = clean_string_columns(raw)
    parsed = cleaned.withColumn("_amount_text", F.col("loan_amount")).withColumn(
        "loan_amount", S.parse_number(F.col("loan_amount")))
    unique = _unique(parsed)
    bad = unique.where(F.col("_amount_text").isNotNull() & F.col("loan_amount").isNull())
    bad.select(*INGEST_COLUMNS, F.col("_amount_text").alias("loan_amount_text")).write.mode(
        "errorifexists").parquet(quarantine_path)
    clean = unique.select(*INGEST_COLUMNS)
    clean.write.mode("errorifexists").parquet(out_path)
    return raw.sparkSession.read.schema(clean.schema).parquet(out_path)


def ingest_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load loan applications with the declared schema and write a clean table."""
    root = job_dir(spark, "ingest_loans")
    return ingest(_loans(spark, data_dir), f"{root}/clean", f"{root}/quarantine")


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and rate of every loan column."""
    return P.missing_profile(_loans(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, row count and exact distinct count of every loan column."""
    return P.column_profile(_loans(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str, exact_below: int = 1000) -> DataFrame:
    """Column profile of the merchant edges with HyperLogLog++ distinct counts.

    A first pass estimates every column (bounded memory per column).  Columns whose estimate
    is near or below ``exact_below`` are then counted exactly in a second pass; their value
    sets are small, so the exact count is cheap.
    """
    edges = read_table(spark, data_dir, "merchant_edges")
    prof = P.column_profile(edges, approx=True, rsd=0.01)
    est = {r["column"]: r["n_distinct"] for r in prof.select("column", "n_distinct").collect()}
    small = [c for c, n in est.items() if n <= exact_below * 1.1]
    if small:
        exact = P.column_profile(edges.select(*small)).select(
            "column", F.col("n_distinct").alias("_exact"))
        prof = prof.join(exact, ["column"], "left").withColumn(
            "n_distinct", F.coalesce(F.col("_exact"), F.col("n_distinct")))
    return prof.select("column", "dtype", "n_rows", F.col("n_distinct").alias("n_distinct_approx"))


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value and its count of each categorical loan column."""
    return P.column_modes(_loans(spark, data_dir), MODE_COLUMNS)


def group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean interest rate, income and debt ratio per grade and term."""
    return P.group_means(_loans(spark, data_dir), ["grade", "term"], ["int_rate", "annual_inc", "dti"])


def group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans per grade, home ownership and label."""
    out = P.group_counts(_loans(spark, data_dir), ["grade", "home_ownership", "bad_loan"],
                         ["grade", "home_ownership"])
    return out.select("grade", "home_ownership", "bad_loan", F.col("n").cast("bigint"))


def crosstab_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade by home ownership counts with All margins and zero cells."""
    return P.crosstab_margins(_loans(spark, data_dir), "grade", "home_ownership")


def crosstab_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row shares of the grade by home ownership table."""
    table = P.crosstab_margins(_loans(spark, data_dir), "grade", "home_ownership")
    return P.crosstab_rates(table, "grade", "home_ownership")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of interest rate by grade."""
    return P.box_stats(_loans(spark, data_dir), "int_rate", "grade")


def group_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of annual income per home ownership group."""
    return P.group_histogram(_loans(spark, data_dir), "annual_inc", "home_ownership", 10)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric loan columns."""
    df = _loans(spark, data_dir)
    return P.correlation_matrix(df, P.numeric_columns(df, exclude=["app_id"]))


def _measures(df: DataFrame, section: str, column: Column, level: Column, **values: Column) -> DataFrame:
    """One row per measure: section, column, level, measure, value."""
    cells = [F.struct(F.lit(name).alias("measure"), v.cast("double").alias("value")) for name, v in values.items()]
    return df.select(F.lit(section).alias("section"), column.alias("column"), level.alias("level"),
                     F.inline(F.array(*cells)))


def explore_loans(spark: SparkSession, data_dir: str, label: str = "bad_loan") -> DataFrame:
    """The exploration report: section, column, level, measure, value.

    Strings are cleaned and the amount parsed first.  ``profile`` has the type (as level), distinct count and
    missing rate of each column, ``crosstab`` the home ownership shares of each grade, ``bins`` the size and label
    rate of each class of credit limit, ``drivers`` the numeric columns ranked by their correlation with the label.
    """
    df = clean_string_columns(_loans(spark, data_dir)).withColumn("loan_amount", S.parse_number(F.col("loan_amount")))
    profile = P.column_profile(df).join(P.missing_profile(df), "column")
    shares = P.crosstab_rates(P.crosstab_margins(df, "grade", "home_ownership"), "grade", "home_ownership")
    bins = df.groupBy(S.label_bins(F.col("total_rev_hi_lim")).alias("bin")).agg(
        F.count("*").alias("n"), F.avg(label).alias("rate"))
    corr = P.correlation_matrix(df, [label, *P.numeric_columns(df, exclude=["app_id", label])]).where(
        (F.col("col_a") == label) & (F.col("col_b") != label))
    rank = F.row_number().over(Window.orderBy(F.abs("corr").desc_nulls_last(), "col_b"))  # one row per column
    none = F.lit(None).cast("string")
    parts = [
        _measures(profile, "profile", F.col("column"), F.col("dtype"),
                  n_distinct=F.col("n_distinct"), missing_rate=F.col("missing_rate")),
        _measures(shares, "crosstab", F.concat_ws("=", F.lit("grade"), "grade"), F.col("home_ownership"), share=F.col("rate")),
        _measures(bins, "bins", F.lit("total_rev_hi_lim"), F.col("bin"), n=F.col("n"), label_rate=F.col("rate")),
        _measures(corr.withColumn("rank", rank), "drivers", F.col("col_b"), none, corr=F.col("corr"), rank=F.col("rank")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator rows for each level of grade and home ownership."""
    df = _loans(spark, data_dir)
    return E.one_hot_long(df, "app_id", ["grade", "home_ownership"])


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of purpose and home ownership in sorted order."""
    df = _loans(spark, data_dir).select("app_id", "purpose", "home_ownership")
    out = E.label_encode(E.label_encode(df, "purpose", "purpose_code"), "home_ownership", "home_code")
    return out.select("app_id", "purpose_code", "home_code")


def variance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric loan columns with non-zero variance after 0..1 scaling."""
    df = _loans(spark, data_dir)
    return E.variance_filter(df, P.numeric_columns(df, exclude=["app_id"]))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens of each loan description."""
    df = _loans(spark, data_dir)
    return df.select("app_id", X.tokenize(F.col("loan_desc")).alias("tokens"))


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights of the 100 most frequent description terms."""
    docs = _unique(_loans(spark, data_dir)).select("app_id", "loan_desc")
    return X.tfidf(docs, "app_id", "loan_desc")


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit-history nulls replaced by fixed sentinels."""
    df = _loans(spark, data_dir).select("app_id", *I.CREDIT_SENTINELS)
    return I.impute_constant(df, I.CREDIT_SENTINELS)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical nulls replaced by each column's mode."""
    cols = ["grade", "emp_length", "home_ownership"]
    df = _loans(spark, data_dir).select("app_id", *cols)
    return I.impute_mode(df, cols)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_STRING_COLS = [f.name for f in SCHEMAS["loan_apps"].fields if isinstance(f.dataType, T.StringType)]
_ALL_COLS = [f.name for f in SCHEMAS["loan_apps"].fields]
_DOUBLE_COLS = [f.name for f in SCHEMAS["loan_apps"].fields if isinstance(f.dataType, T.DoubleType)]
_NUM_COLS = [f.name for f in SCHEMAS["loan_apps"].fields
             if isinstance(f.dataType, (T.DoubleType, T.IntegerType, T.LongType)) and f.name != "app_id"]


def _clean_sql(c: str) -> str:
    return f"regexp_replace(replace({c}, ',', ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')"


def _number_sql(c: str) -> str:
    t = _clean_sql(c)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST({t} AS DOUBLE) END")


def _nan_sql(c: str) -> str:
    """NaN test by text form, robust to every NaN bit pattern."""
    return f"(lower(CAST({c} AS VARCHAR)) LIKE '%nan')"


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR (lower(CAST({c} AS VARCHAR)) LIKE '%nan'))" if c in _DOUBLE_COLS else f"({c} IS NULL)"


CLEAN_STRINGS_SQL = "SELECT app_id, " + ", ".join(
    f"{_clean_sql(c)} AS {c}" for c in _STRING_COLS) + " FROM loan_apps"

PARSE_NUMERIC_SQL = (f"SELECT app_id, loan_amount AS loan_amount_text, {_number_sql('loan_amount')} "
                     "AS loan_amount FROM loan_apps")

DROP_INCOMPLETE_SQL = """
SELECT app_id, grade, emp_length, annual_inc, dti FROM loan_apps
WHERE grade IS NOT NULL AND emp_length IS NOT NULL AND annual_inc IS NOT NULL AND dti IS NOT NULL
"""

ROW_MISSING_COUNT_SQL = "SELECT app_id, (" + " + ".join(
    f"CAST({_missing_sql(c)} AS BIGINT)" for c in _ALL_COLS) + ")::BIGINT AS n_missing FROM loan_apps"

STACK_BALANCES_SQL = """
SELECT app_id, 'tot_hi_cred_lim' AS "column", tot_hi_cred_lim AS value FROM loan_apps WHERE tot_hi_cred_lim IS NOT NULL
UNION ALL SELECT app_id, 'total_rev_hi_lim', total_rev_hi_lim FROM loan_apps WHERE total_rev_hi_lim IS NOT NULL
UNION ALL SELECT app_id, 'tot_cur_bal', tot_cur_bal FROM loan_apps WHERE tot_cur_bal IS NOT NULL
"""

LABEL_BINS_SQL = """
SELECT app_id, total_rev_hi_lim,
  CASE WHEN total_rev_hi_lim IS NULL THEN NULL WHEN total_rev_hi_lim < 3000 THEN 'low'
       WHEN total_rev_hi_lim < 20000 THEN 'medium' ELSE 'high' END AS limit_bin
FROM loan_apps
"""

LOAN_FEATURES_SQL = """
WITH d AS (SELECT * FROM loan_apps WHERE term = ' 36 months'),
f AS (SELECT *,
  CASE WHEN annual_inc IS NULL THEN -10000.0 ELSE
    (CASE WHEN annual_inc = 0 THEN 1.0 WHEN annual_inc <= 25000 THEN 0.97 WHEN annual_inc < 50000 THEN 0.92
          WHEN annual_inc < 100000 THEN 0.88 WHEN annual_inc < 200000 THEN 0.82
          WHEN annual_inc < 500000 THEN 0.72 ELSE 0.69 END)::DOUBLE * annual_inc / 12 - annual_inc * dti / 1200
  END AS fcf FROM d)
SELECT app_id,
  CASE grade WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4 WHEN 'E' THEN 5
             WHEN 'F' THEN 6 WHEN 'G' THEN 7 ELSE -10 END::INTEGER AS grade_num,
  CASE emp_length WHEN '< 1 year' THEN 0 WHEN '1 year' THEN 1 WHEN '2 years' THEN 2
    WHEN '3 years' THEN 3 WHEN '4 years' THEN 4 WHEN '5 years' THEN 5 WHEN '6 years' THEN 6
    WHEN '7 years' THEN 7 WHEN '8 years' THEN 8 WHEN '9 years' THEN 9 WHEN '10+ years' THEN 15
    ELSE -10 END::INTEGER AS emp_num,
  coalesce(mths_since_last_delinq, 3000) AS mths_since_last_delinq,
  coalesce(mths_since_last_record, 3000) AS mths_since_last_record,
  coalesce(revol_util, -100) AS revol_util, coalesce(collections_12_mths, 0) AS collections_12_mths,
  fcf, CASE WHEN fcf <> 0 THEN installment / fcf END AS inst_to_fcf,
  (2014 - year(try_strptime(earliest_cr_line, '%b-%Y')))::INTEGER AS credit_years
FROM f
"""

TOP_LOANS_SQL = """
WITH u AS (SELECT DISTINCT app_id, int_rate, annual_inc FROM loan_apps)
SELECT row_number() OVER (ORDER BY int_rate DESC, annual_inc DESC NULLS LAST, app_id)::INTEGER AS rank,
       app_id, int_rate, annual_inc
FROM u ORDER BY rank LIMIT 100
"""

INGEST_LOANS_SQL = "SELECT DISTINCT " + ", ".join(
    (f"{_number_sql('loan_amount')} AS loan_amount" if c == "loan_amount" else
     f"{_clean_sql(c)} AS {c}" if c in _STRING_COLS else c) for c in _ALL_COLS) + " FROM loan_apps"

MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {_missing_sql(c)})::BIGINT AS n_missing, "
    f"round_even(count(*) FILTER (WHERE {_missing_sql(c)})::DECIMAL(18, 0) / count(*), 3)::DOUBLE AS missing_rate "
    f"FROM loan_apps" for c in _ALL_COLS)

_DTYPE = {"StringType()": "string", "DoubleType()": "double", "LongType()": "bigint",
          "IntegerType()": "int", "TimestampType()": "timestamp"}

def _distinct_arg(c: str) -> str:
    return f"CASE WHEN NOT {_nan_sql(c)} THEN {c} END" if c in _DOUBLE_COLS else c


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS \"column\", '{_DTYPE[repr(f.dataType)]}' AS dtype, count(*)::BIGINT AS n_rows, "
    f"count(DISTINCT {_distinct_arg(f.name)})::BIGINT AS n_distinct "
    f"FROM loan_apps" for f in SCHEMAS["loan_apps"].fields)

COLUMN_MODES_SQL = " UNION ALL ".join(
    f"(SELECT '{c}' AS \"column\", {c} AS mode, count(*)::BIGINT AS n FROM loan_apps WHERE {c} IS NOT NULL "
    f"GROUP BY {c} ORDER BY n DESC, {c} LIMIT 1)" for c in MODE_COLUMNS)

GROUP_MEANS_SQL = """
SELECT grade, term, avg(CASE WHEN NOT (lower(CAST(int_rate AS VARCHAR)) LIKE '%nan') THEN int_rate END) AS mean_int_rate,
       avg(CASE WHEN NOT (lower(CAST(annual_inc AS VARCHAR)) LIKE '%nan') THEN annual_inc END) AS mean_annual_inc,
       avg(CASE WHEN NOT (lower(CAST(dti AS VARCHAR)) LIKE '%nan') THEN dti END) AS mean_dti
FROM loan_apps WHERE grade IS NOT NULL AND term IS NOT NULL GROUP BY grade, term
"""

GROUP_COUNTS_SQL = """
SELECT grade, home_ownership, bad_loan, count(*)::BIGINT AS n FROM loan_apps
WHERE grade IS NOT NULL AND home_ownership IS NOT NULL GROUP BY grade, home_ownership, bad_loan
"""

_CROSSTAB_SQL = """
WITH k AS (SELECT grade, home_ownership FROM loan_apps WHERE grade IS NOT NULL AND home_ownership IS NOT NULL),
g AS (SELECT DISTINCT grade FROM k), h AS (SELECT DISTINCT home_ownership FROM k),
cells AS (SELECT g.grade, h.home_ownership,
            (SELECT count(*) FROM k WHERE k.grade = g.grade AND k.home_ownership = h.home_ownership) AS n
          FROM g CROSS JOIN h),
tab AS (
  SELECT grade, home_ownership, n FROM cells
  UNION ALL SELECT grade, 'All', sum(n) FROM cells GROUP BY grade
  UNION ALL SELECT 'All', home_ownership, sum(n) FROM cells GROUP BY home_ownership
  UNION ALL SELECT 'All', 'All', sum(n) FROM cells)
"""

CROSSTAB_MARGINS_SQL = _CROSSTAB_SQL + "SELECT grade, home_ownership, n::BIGINT AS n FROM tab"

CROSSTAB_RATES_SQL = _CROSSTAB_SQL + """
SELECT t.grade, t.home_ownership, t.n::DOUBLE / m.n AS rate
FROM tab t JOIN tab m ON m.grade = t.grade AND m.home_ownership = 'All'
"""

BOX_STATS_SQL = """
WITH v AS (SELECT grade, int_rate AS x FROM loan_apps WHERE grade IS NOT NULL AND int_rate IS NOT NULL AND NOT (lower(CAST(int_rate AS VARCHAR)) LIKE '%nan')),
q AS (SELECT grade, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY grade)
SELECT q.grade, q.q1, q.median, q.q3,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))::BIGINT AS n_outliers
FROM v JOIN q USING (grade) GROUP BY q.grade, q.q1, q.median, q.q3
"""

GROUP_HISTOGRAM_SQL = """
WITH v AS (SELECT home_ownership, annual_inc AS x FROM loan_apps
           WHERE home_ownership IS NOT NULL AND annual_inc IS NOT NULL AND NOT (lower(CAST(annual_inc AS VARCHAR)) LIKE '%nan')),
r AS (SELECT home_ownership, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v GROUP BY home_ownership),
r2 AS (SELECT *, (hi - lo) / 10 AS w FROM r),
c AS (SELECT v.home_ownership, least(floor((x - lo) / w)::INTEGER + 1, 10) AS bin, count(*) AS n
      FROM v JOIN r2 USING (home_ownership) GROUP BY ALL),
b AS (SELECT r2.*, i::INTEGER AS bin FROM r2, range(1, 11) t(i))
SELECT b.home_ownership, b.bin, b.lo + (b.bin - 1) * b.w AS lower, b.lo + b.bin * b.w AS upper,
       coalesce(c.n, 0)::BIGINT AS n
FROM b LEFT JOIN c USING (home_ownership, bin)
"""


def _corr_sql() -> str:
    def val(c):
        return f"CASE WHEN NOT (lower(CAST({c} AS VARCHAR)) LIKE '%nan') THEN {c} END" if c in _DOUBLE_COLS else c
    parts = []
    for a in _NUM_COLS:
        for b in _NUM_COLS:
            x, y = val(a), val(b)
            corr = "1.0" if a == b else f"regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))"
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN regr_count({y}, {x}) >= 2 "
                f"AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 THEN {corr} END AS corr FROM loan_apps")
    return " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()

ONE_HOT_SQL = """
WITH lv AS (SELECT DISTINCT 'grade' AS "column", grade AS level FROM loan_apps WHERE grade IS NOT NULL
            UNION ALL SELECT DISTINCT 'home_ownership', home_ownership FROM loan_apps WHERE home_ownership IS NOT NULL)
SELECT l.app_id, lv."column", lv.level, lv."column" || '_' || lv.level AS feature,
       CASE WHEN (CASE lv."column" WHEN 'grade' THEN l.grade ELSE l.home_ownership END) = lv.level THEN 1 ELSE 0 END::INTEGER AS value
FROM loan_apps l CROSS JOIN lv
"""

LABEL_ENCODE_SQL = """
WITH p AS (SELECT purpose, (row_number() OVER (ORDER BY purpose) - 1)::INTEGER AS c FROM (SELECT DISTINCT purpose FROM loan_apps WHERE purpose IS NOT NULL)),
h AS (SELECT home_ownership, (row_number() OVER (ORDER BY home_ownership) - 1)::INTEGER AS c FROM (SELECT DISTINCT home_ownership FROM loan_apps WHERE home_ownership IS NOT NULL))
SELECT l.app_id, p.c AS purpose_code, h.c AS home_code
FROM loan_apps l LEFT JOIN p ON p.purpose = l.purpose LEFT JOIN h ON h.home_ownership = l.home_ownership
"""


def _variance_sql() -> str:
    parts = []
    for c in _NUM_COLS:
        x = f"CASE WHEN NOT (lower(CAST({c} AS VARCHAR)) LIKE '%nan') THEN {c} END" if c in _DOUBLE_COLS else c
        parts.append(
            f"SELECT '{c}' AS \"column\", var_pop(CASE WHEN mx = mn THEN 0.0 ELSE (x - mn) / (mx - mn) END) AS variance "
            f"FROM (SELECT {x} AS x, min({x}) OVER () AS mn, max({x}) OVER () AS mx FROM loan_apps)")
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE variance > 0"


VARIANCE_FILTER_SQL = _variance_sql()

TOKENIZE_SQL = """
SELECT app_id, regexp_extract_all(lower(coalesce(regexp_replace(loan_desc, '[0-9]', '', 'g'), 'SpecialTextMissingValue')), '[a-z]{2,}') AS tokens
FROM loan_apps
"""

IMPUTE_CONSTANT_SQL = """
SELECT app_id, coalesce(mths_since_last_delinq, 3000.0) AS mths_since_last_delinq,
  coalesce(mths_since_last_record, 3000.0) AS mths_since_last_record, coalesce(revol_util, -100.0) AS revol_util,
  coalesce(collections_12_mths, 0.0) AS collections_12_mths, coalesce(tot_cur_bal, -1000.0) AS tot_cur_bal
FROM loan_apps
"""

IMPUTE_MODE_SQL = """
WITH m AS (SELECT
  (SELECT grade FROM loan_apps WHERE grade IS NOT NULL GROUP BY grade ORDER BY count(*) DESC, grade LIMIT 1) AS g,
  (SELECT emp_length FROM loan_apps WHERE emp_length IS NOT NULL GROUP BY emp_length ORDER BY count(*) DESC, emp_length LIMIT 1) AS e,
  (SELECT home_ownership FROM loan_apps WHERE home_ownership IS NOT NULL GROUP BY home_ownership ORDER BY count(*) DESC, home_ownership LIMIT 1) AS h)
SELECT app_id, coalesce(grade, m.g) AS grade, coalesce(emp_length, m.e) AS emp_length,
       coalesce(home_ownership, m.h) AS home_ownership
FROM loan_apps, m
"""

TFIDF_SQL = """
WITH d AS (SELECT DISTINCT app_id, loan_desc FROM loan_apps),
tok AS (SELECT app_id, list_filter(regexp_extract_all(lower(coalesce(regexp_replace(loan_desc, '[0-9]', '', 'g'), 'SpecialTextMissingValue')), '[a-z]{2,}'),
          lambda t: t NOT IN ('a','an','and','are','as','at','be','by','for','from','i','in','is','it','my','of','off','on','or','that','the','this','to','was','we','with','you')) AS t
        FROM d),
terms AS (
  SELECT app_id, unnest(t) AS term FROM tok
  UNION ALL
  SELECT app_id, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM tok WHERE len(t) > 1),
tf AS (SELECT app_id, term, count(*) AS tf FROM terms GROUP BY ALL),
n AS (SELECT count(*) AS n FROM d),
st AS (SELECT term, count(*) AS df, sum(tf) AS total FROM tf GROUP BY term),
vocab AS (SELECT st.*, ln((1 + n.n) / (1 + st.df)) + 1 AS idf FROM st, n
          WHERE st.df >= 0.0005 * n.n AND st.df <= 0.5 * n.n ORDER BY total DESC, term LIMIT 100),
w AS (SELECT tf.app_id, tf.term, tf.tf * vocab.idf AS w FROM tf JOIN vocab USING (term))
SELECT app_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY app_id)) AS weight FROM w
"""


"""Keeping a loan model honest: risk scores for many-valued categories, and drift of the applications since its data."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.hashing import uniform, uniform_sql
from riskframe.operators.ordering import ordered_scan
from riskframe.operators.profile import present
from riskframe.session import cut_lineage, job_dir
from riskframe.sources.tables import SCHEMAS, read_table

CATEGORIES = ("sub_grade", "emp_length", "emp_title", "addr_state")
FOLDS = 10
PRIOR_LOANS = 20
SALTS = 16
DRIFT_TEXTS = ("term", "grade", "emp_length", "home_ownership", "purpose", "addr_state")
LEAST_SHARE = 0.0001


def _loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per application."""
    return read_table(spark, data_dir, "loan_apps").dropDuplicates(["app_id"])


def _risk(bad: Column, loans: Column, share: Column) -> Column:
    return (bad + PRIOR_LOANS * share) / (loans + PRIOR_LOANS)


def category_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of bad loans per value of each category, as seen from the loans of the other nine folds.

    Shares of rare values lean towards the overall share, as if 20 more loans had it.  A loan's own outcome never
    enters its score.  For new applications, each value's score over all loans is written as a table.
    """
    fold = F.floor(FOLDS * uniform("risk", "app_id")).cast("int")
    rows = cut_lineage(_loans(spark, data_dir).select("app_id", "bad_loan", fold.alias("fold"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in CATEGORIES])).alias("cell")).select(
        "app_id", "bad_loan", "fold", "cell.*"))
    per_fold = rows.groupBy("column", "value", "fold").agg(F.count("*").alias("loans"), F.sum("bad_loan").alias("bad"))
    by_fold = F.map_from_entries(F.collect_list(F.struct("fold", F.struct("loans", "bad"))))
    values = cut_lineage(per_fold.groupBy("column", "value").agg(
        F.sum("loans").alias("loans"), F.sum("bad").alias("bad"), by_fold.alias("folds")))
    first = values.where(F.col("column") == CATEGORIES[0])
    totals = first.select(F.explode("folds").alias("fold", "part")).groupBy("fold").agg(
        F.sum("part.loans").alias("loans"), F.sum("part.bad").alias("bad"))
    everything = totals.agg(F.sum("loans").alias("all_loans"), F.sum("bad").alias("all_bad"))
    rest = F.broadcast(totals.join(F.broadcast(everything)).select(
        "fold", F.try_divide(F.col("all_bad") - F.col("bad"), F.col("all_loans") - F.col("loans")).alias("share")))

    path = job_dir(spark, "category_risk_scores")
    share = F.try_divide(F.col("all_bad"), F.col("all_loans"))
    values.join(F.broadcast(everything)).select("column", "value", F.col("loans").alias("n"), _risk(
        F.col("bad"), F.col("loans"), share).alias("risk")).write.parquet(os.path.join(path, "values"))

    # A frequent value's rows are spread over several join keys.
    key = F.struct("column", "value")
    salted = values.select(key.alias("key"), "loans", "bad", "folds", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    found = rows.select("app_id", "fold", key.alias("key"), F.pmod(F.xxhash64("app_id"), F.lit(SALTS)).cast("int").alias("salt")).join(
        salted, ["key", "salt"]).join(rest, "fold")
    own = F.element_at("folds", F.col("fold"))
    loans, bad = F.col("loans") - own["loans"], F.col("bad") - own["bad"]
    return found.select("app_id", "key.column", "key.value", loans.alias("n"), _risk(bad, loans, F.col("share")).alias("risk"))


def _cuts(base: DataFrame, columns: list[str]) -> dict[str, list[float]]:
    """Nine cuts per column: the smallest value that at least k tenths of the values do not exceed."""
    long = base.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), present(base, c).alias("value"))
                                           for c in columns])).alias("cell")).select("cell.*").where("value is not null")
    long = long.withColumn("tie", F.monotonically_increasing_id())
    wanted = long.groupBy("column").agg(F.count("*").alias("n")).select(
        "column", F.explode(F.transform(F.sequence(F.lit(1), F.lit(9)), lambda k: F.expr("1L") * F.floor((k * F.col("n") + 9) / 10))).alias("place"))
    found = ordered_scan(long, ["column"], ["value", "tie"], rank_col="place").join(wanted.distinct(), ["column", "place"])
    cuts: dict[str, list[float]] = {c: [] for c in columns}
    for row in found.select("column", "value").distinct().collect():
        cuts[row["column"]].append(row["value"])
    return cuts


def loan_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each loan characteristic of every later year is from the first year's: the population stability index.

    Numbers are grouped by tenths of the first year's values, texts by value; missing values are a group of their own.
    """
    loans = _loans(spark, data_dir).where("issue_d is not null").withColumn("year", F.year("issue_d"))
    numbers = [f.name for f in SCHEMAS["loan_apps"] if isinstance(f.dataType, T.DoubleType) and f.name != "loss_amount"]
    loans = cut_lineage(loans.select("year", *numbers, *DRIFT_TEXTS))
    first = loans.agg(F.min("year")).first()[0]
    cuts = _cuts(loans.where(F.col("year") == F.lit(first)), numbers)

    def group(column: str) -> Column:
        value = present(loans, column)
        return F.when(value.isNotNull(), F.size(F.filter(
            F.array(*map(F.lit, cuts[column])).cast("array<double>"), lambda cut: cut < value)).cast("string"))

    cells = [F.struct(F.lit(c).alias("column"), group(c).alias("group")) for c in numbers]
    cells += [F.struct(F.lit(c).alias("column"), F.col(c).alias("group")) for c in DRIFT_TEXTS]
    counts = cut_lineage(loans.select("year", F.explode(F.array(*cells)).alias("cell")).groupBy(
        "year", "cell.column", F.struct("cell.group").alias("group")).agg(F.count("*").alias("n")))
    years = loans.groupBy("year").agg(F.count("*").alias("loans"))
    base = counts.where(F.col("year") == F.lit(first)).select("column", "group", F.col("n").alias("base_n"))
    total = years.where(F.col("year") == F.lit(first)).select(F.col("loans").alias("base_loans"))
    later = F.broadcast(years.where(F.col("year") > F.lit(first)).join(F.broadcast(total)))
    groups = counts.select("column", "group").distinct().join(later)
    share = lambda n, loans: F.greatest(F.coalesce(F.col(n), F.lit(0)) / F.col(loans), F.lit(LEAST_SHARE))
    a, b = share("n", "loans"), share("base_n", "base_loans")
    return groups.join(counts, ["year", "column", "group"], "left").join(base, ["column", "group"], "left").groupBy(
        "column", "year").agg(F.sum((a - b) * F.ln(a / b)).alias("drift"))


CATEGORY_RISK_SCORES_SQL = f"""
WITH loans AS (SELECT DISTINCT ON (app_id) *, floor(10 * {uniform_sql("'risk'", "app_id")})::INT AS fold FROM loan_apps),
cells AS ({" UNION ALL ".join(f"SELECT app_id, fold, bad_loan, '{c}' AS col, {c} AS value FROM loans" for c in CATEGORIES)}),
counts AS (
  SELECT *, count(*) OVER same - count(*) OVER same_fold AS n, sum(bad_loan) OVER same - sum(bad_loan) OVER same_fold AS bad,
         (sum(bad_loan) OVER whole - sum(bad_loan) OVER whole_fold)::DOUBLE
           / nullif(count(*) OVER whole - count(*) OVER whole_fold, 0) AS share
  FROM cells WINDOW same AS (PARTITION BY col, value), same_fold AS (PARTITION BY col, value, fold),
                    whole AS (PARTITION BY col), whole_fold AS (PARTITION BY col, fold))
SELECT app_id, col AS "column", value, n, (bad + 20 * share) / (n + 20) AS risk FROM counts
"""

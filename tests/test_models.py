"""Loan designs, screening and resampled regressions against their own laws and independent fits."""

from __future__ import annotations

import json
import os

import numpy as np

from riskframe.operators import manifest as MF
from riskframe.operators import models
from riskframe.operators.sampling import bootstrap_samples
from riskframe.plans import screening
from riskframe.sources.tables import read_table


def test_design_scales_levels_terms_and_numbers(spark):
    rows = [(1, 0.0, "train", 10.0, "a.b", "red car"), (2, 1.0, "train", 30.0, "A.B", "red house"),
            (3, 0.0, "train", 20.0, "a.b", None), (4, 1.0, "test", 90.0, "new", "blue house")]
    df = spark.createDataFrame(rows, "k bigint, label double, part string, x double, c string, t string")
    df = df.selectExpr("*", "7.0D as same")
    design = MF.build_design(df, "k", ["x", "same"], ["c"], ["t"])
    cells = {(r.k, r.feature): (r.source_column, r.value) for r in MF.design_long(design, "k").collect()}
    assert cells[2, "x"] == ("x", 1.0) and cells[3, "x"] == ("x", 0.5) and cells[4, "x"] == ("x", 1.0)
    assert (1, "x") not in cells and cells[1, "c_a.b"] == cells[2, "c_A.B"] == ("c", 1.0)
    assert {f for _, f in cells if f.startswith(("same", "c_new"))} == set()
    assert any(source == "t" and 0 < value <= 1 for source, value in cells.values())


def test_vectors_hold_the_cells_and_rows_without_any(spark, tmp_path):
    df = spark.createDataFrame([(1, 0.0, "train", 0.0, 5.0), (2, 1.0, "train", 4.0, 9.0), (3, 1.0, "test", 2.0, 1.0)],
                               "k bigint, label double, part string, x double, y double")
    design = MF.build_design(df, "k", ["x", "y"], [])
    rows = MF.write_vectors(design, "k", str(tmp_path / "vectors")).collect()
    assert {r.k: r.features.toArray().tolist() for r in rows} == {1: [0, 0], 2: [1, 1], 3: [0.5, 0]}


def test_fits_deal_wide_rows_to_more_tasks(spark, tmp_path, monkeypatch):
    df = spark.range(600).selectExpr("id as k", "double(id % 7) as label", "'train' as part", "double(id) as x", "double(id % 5) as y")
    rows = MF.write_vectors(MF.build_design(df, "k", ["x", "y"], []), "k", str(tmp_path / "vectors"))
    seen, fitted = [], models.Pipeline.fit
    monkeypatch.setattr(models, "TASK_CELLS", 100)
    monkeypatch.setattr(models.Pipeline, "fit", lambda self, train: seen.append(train.rdd.getNumPartitions()) or fitted(self, train))
    model = models.fit(models.boosted_regressor(maxIter=2), rows)
    assert seen == [12] and model.transform(rows).count() == 600


def test_screening_by_label_kind(spark, sf001, tmp_path):
    df = read_table(spark, sf001, "loan_apps")
    others = {"bad_loan": "ignore", "loss_amount": "ignore", "loan_status": "ignore", "app_id": "identifier"}
    for label, role, measure in (("loan_status", "multiclass", "accuracy"), ("loss_amount", "regression", "rmse"),
                                 ("bad_loan", "binary", "auc_score")):
        edits = [MF.Edit(c, "role", r) for c, r in (others | {label: role}).items()]
        root = tmp_path / label
        out = {r.column: r for r in screening.screen(spark, df, edits, str(root)).collect()}
        assert len(out) == len(df.columns) and out["int_rate"].importance >= 0 and out[label].importance is None
        report = [json.loads(line) for f in os.listdir(root / "report") if f.endswith(".json")
                  for line in open(root / "report" / f)]
        assert [r["eval_set"] for r in report] == ["test"] and measure in report[0]


def test_importances_sum_to_one_and_find_the_signal(spark, sf01):
    rows = screening.feature_importances(spark, sf01).collect()
    assert abs(sum(r.importance for r in rows) - 1) < 1e-9 and len({r.feature for r in rows}) == len(rows)
    assert {"grade", "sub_grade", "int_rate"} & {r.source_column for r in rows[:5]}


def test_exploration_report(spark, sf001):
    from riskframe.plans.loans import explore_loans

    rows = explore_loans(spark, sf001).collect()
    part = {name: [r for r in rows if r.section == name] for name in ("profile", "crosstab", "bins", "drivers")}
    columns = {r.column: r.level for r in part["profile"]}
    assert columns["loan_amount"] == "double" and columns["grade"] == "string"
    for grade in {r.column for r in part["crosstab"]}:
        assert abs(sum(r.value for r in part["crosstab"] if r.column == grade and r.level != "All") - 1) < 1e-9
    loans = read_table(spark, sf001, "loan_apps").count()
    assert sum(r.value for r in part["bins"] if r.measure == "n") == loans
    ranked = sorted((r.value, r.column) for r in part["drivers"] if r.measure == "rank")
    size = {r.column: abs(r.value or 0) for r in part["drivers"] if r.measure == "corr"}
    assert [size[c] for _, c in ranked] == sorted(size.values(), reverse=True)

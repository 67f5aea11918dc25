"""Joint boosted fits, imputation trials, quantiles by rank and local trends against independent computations."""

from __future__ import annotations

import time

import numpy as np
import pandas as pd
import pytest

from riskframe.operators import impute
from riskframe.operators.impute import _knn_block, approx_knn_fill, knn_fill, trial_fills
from riskframe.operators.kernels import kernel_cross_validation
from riskframe.operators.ordering import exact_quantiles
from riskframe.operators.trend import lowess


def auc(score: np.ndarray, label: np.ndarray) -> float:
    gap = score[label == 1][:, None] - score[label == 0]
    return float(np.mean((gap > 0) + 0.5 * (gap == 0)))


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(700, 4))
    x[rng.random((700, 4)) < 0.05] = -999.0
    label = (np.where(x[:, 0] > 0.3, x[:, 1] > 0, x[:, 2] > 1) ^ (rng.random(700) < 0.03)).astype(int)
    return x, label, rng.random((700, 3)) < 0.7


def frame(spark, x, label, train, varied=None):
    extra = varied if varied is not None else np.zeros((len(x), 0))
    rows = [(k, int(label[k]), x[k].tolist(), train[k].tolist(), extra[k].tolist()) for k in range(len(x))]
    return spark.createDataFrame(rows, "key long, label int, features array<double>, train array<boolean>, varied array<double>")


def scores(df) -> dict:
    return {(r.model, r.trees, r.key): r.score for r in df.collect()}


def test_nearest_rows_among_many_are_found_fast():
    rng = np.random.default_rng(3)
    rows = pd.DataFrame(rng.normal(size=(41_000, 20)), columns=[f"f{k}" for k in range(20)]).assign(t=1.0)
    rows.iloc[::50, 3] = np.nan
    rows["k"] = np.arange(len(rows))
    features, taker, giver = [f"f{k}" for k in range(20)], rows[:1000], rows[1000:]
    start = time.process_time()
    found = _knn_block(3, features, "k", "t")(taker, giver)
    assert time.process_time() - start < 10
    for row in (0, 1, 999):
        distance = np.nanmean((giver[features].to_numpy() - taker[features].to_numpy()[row]) ** 2, axis=1)
        assert found[found["_rid"] == row]["_did"].tolist() == (1000 + np.argsort(distance)[:3]).tolist()


def test_trial_fills_equal_a_search_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr("riskframe.operators.impute.TRIAL_BLOCK", 25)
    rng = np.random.default_rng(2)
    n, rates = 60, [0.0, 0.5, 0.8]
    x = rng.normal(size=(n, 3))
    x[rng.random((n, 3)) < 0.1] = np.nan
    target = [None if rng.random() < 0.1 else float(v) for v in rng.normal(size=n)]
    train, mask = rng.random((n, 2)) < 0.8, rng.random((n, 2))
    rows = spark.createDataFrame([(k, target[k], x[k].tolist(), train[k].tolist(), mask[k].tolist()) for k in range(n)],
                                 "key long, target double, others array<double>, in_train array<boolean>, mask array<double>")
    got = {(r.key, slot): v for r in trial_fills(rows, rates).collect() for slot, v in r.fills.items()}
    expected = {}
    for step, rate in enumerate(rates):
        for t in range(2):
            donors = [k for k in range(n) if train[k, t] and target[k] is not None and mask[k, t] >= rate]
            for k in range(n):
                if train[k, t] and (target[k] is None or mask[k, t] < rate):
                    near = sorted((float(np.nanmean((x[k] - x[d]) ** 2)), d) for d in donors if not np.isnan(x[k] - x[d]).all())[:3]
                    w = [1 / max(d, 1e-6) for d, _ in near]
                    expected[k, step * 2 + t] = sum(a * target[d] for a, (_, d) in zip(w, near)) / sum(w)
    assert got == pytest.approx(expected)


def test_trial_fills_meet_the_donors_of_every_block(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = spark.createDataFrame(
        [(k, float(k), rng.integers(0, 4, 3).astype(float).tolist(), [True], [float(rng.random())]) for k in range(90)],
        "key long, target double, others array<double>, in_train array<boolean>, mask array<double>")
    fills = lambda: {(r.key, slot): v for r in trial_fills(rows, [0.3, 0.9]).collect() for slot, v in r.fills.items()}
    whole, blanked = fills(), sum(r["mask"][0] < rate for r in rows.collect() for rate in (0.3, 0.9))
    monkeypatch.setattr("riskframe.operators.impute.TRIAL_BLOCK", 20)
    monkeypatch.setattr("riskframe.operators.impute.FIRST_DONORS", 6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert fills() == pytest.approx(whole) and len(whole) == blanked
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_trial_fills_keep_only_donors_within_reach(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = spark.createDataFrame(
        [(k, float(k), rng.normal(size=3).tolist(), [True], [float(rng.random())]) for k in range(900)],
        "key long, target double, others array<double>, in_train array<boolean>, mask array<double>")
    fills = lambda: {(r.key, slot): v for r in trial_fills(rows, [0.2, 0.9]).collect() for slot, v in r.fills.items()}
    monkeypatch.setattr(impute, "FIRST_DONORS", 900)
    whole, kept, search = fills(), [], impute._donors_within_reach
    monkeypatch.setattr(impute, "FIRST_DONORS", 20)
    monkeypatch.setattr(impute, "TRIAL_BLOCK", 100)

    def counted(takers, *rest):
        near = search(takers, *rest)
        kept.append(near.selectExpr("sum(length(near)) / count(distinct key) / 25").first()[0])
        return near

    monkeypatch.setattr(impute, "_donors_within_reach", counted)
    assert fills() == pytest.approx(whole)
    assert 15 < kept[0] < 25 and len(kept) > 1


def test_quantiles_by_rank(spark):
    rng = np.random.default_rng(3)
    groups = {"a": rng.integers(0, 5, 101) * 1.0, "b": rng.normal(size=50), None: np.array([7.0]), "c": np.array([1.0, 2.0])}
    df = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values] + [("a", None), ("none", None)],
                               "g string, x double").repartition(5)
    got = {(r.g, r.share): r.quantile for r in exact_quantiles(df, ["g"], "x", [0.0, 0.25, 0.5, 1.0]).collect()}
    assert got == pytest.approx({(g, p): np.quantile(v, p) for g, v in groups.items() for p in (0.0, 0.25, 0.5, 1.0)})
    assert exact_quantiles(df.where("x is null"), [], "x", [0.5]).collect() == []


def test_trend_is_robust_and_exact_on_a_line(spark):
    points = [("line", k / 10, 3 - k / 5) for k in range(11)] + [("same", 0.5, 1.0), ("same", 0.5, 3.0), ("line", 0.3, None)]
    points += [("outlier", k / 20, k / 20 + (50.0 if k == 7 else 0.001 * (-1) ** k)) for k in range(20)]
    rows = lowess(spark.createDataFrame(points, "s string, x double, y double"), "s", "x", "y", "trend").collect()
    got = {(r.s, r.x): r.trend for r in rows}
    assert len(got) == 11 + 1 + 20
    assert [got["line", k / 10] for k in range(11)] == pytest.approx([3 - k / 5 for k in range(11)])
    assert got["same", 0.5] == pytest.approx(2.0)
    assert all(abs(got["outlier", k / 20] - k / 20) < 0.01 for k in range(20))


def test_trend_of_one_pass_equals_weighted_least_squares(spark):
    rng = np.random.default_rng(4)
    x, y = np.repeat(np.arange(6.0), 4), rng.normal(size=24)
    df = spark.createDataFrame([("g", float(a), float(b)) for a, b in zip(x, y)], "g string, x double, y double")
    got = {r.x: r.t for r in lowess(df, "g", "x", "y", "t", passes=0).collect()}
    for place in range(6):
        distance = np.abs(x - place)
        reach = np.sort(distance)[15]
        weight = np.clip(1 - (distance / reach) ** 3, 0, 1) ** 3
        assert got[place] == pytest.approx(np.polyval(np.polyfit(x, y, 1, w=np.sqrt(weight)), place))


def test_fills_from_near_cells(spark, monkeypatch):
    monkeypatch.setattr("riskframe.operators.impute.DONORS_PER_CELL", 40)
    rng = np.random.default_rng(6)
    x = rng.normal(size=(900, 3)) + rng.integers(0, 9, 900)[:, None] * 8
    rows = [(k, None if k % 9 == 0 else float(x[k].sum()), *map(float, x[k])) for k in range(900)]
    rows += [(900, None, None, 8.0, 8.0)]
    df = spark.createDataFrame(rows, "k long, t double, a double, b double, c double")
    exact = {r.k: r.t for r in knn_fill(df, "k", "t", ["a", "b", "c"], block_rows=70).collect()}
    values = {k: t for k, t, *_ in rows if t is not None}
    for k in (0, 450):
        near = sorted((float(np.mean((x[k] - x[d]) ** 2)), d) for d in values)[:3]
        assert exact[k] == pytest.approx(sum(values[d] / e for e, d in near) / sum(1 / e for e, _ in near))
    found = {r.k: r.t for r in approx_knn_fill(df, "k", "t", ["a", "b", "c"], tried=50, block_rows=70).collect()}
    assert set(found) == set(exact) == {k for k, t, *_ in rows if t is None}
    assert np.mean([found[k] == pytest.approx(exact[k], rel=1e-9) for k in exact]) >= 0.9


def test_near_cells_follow_the_widest_feature(spark, monkeypatch):
    monkeypatch.setattr("riskframe.operators.impute.DONORS_PER_CELL", 100)
    searched, search = [], impute._nearest_in_cells
    monkeypatch.setattr(impute, "_nearest_in_cells", lambda rec, *rest: searched.append(rec.count()) or search(rec, *rest))
    rng = np.random.default_rng(7)
    x = rng.normal(size=(3000, 9)) * [300, *[1] * 8]
    x[rng.random(3000) < 0.01, 0] = np.nan
    names = [f"f{k}" for k in range(9)]
    df = spark.createDataFrame(pd.DataFrame(x, columns=names).assign(k=range(3000), t=np.where(np.arange(3000) % 10, x[:, 1], np.nan)))
    found, exact = ({r.k: r.t for r in fill(df, "k", "t", names).collect()} for fill in (approx_knn_fill, knn_fill))
    assert len(found) == 300 and np.mean([found[k] == pytest.approx(exact[k], rel=1e-9) for k in exact]) >= 0.9
    assert searched[1] <= 4 * 300  # a few of 27 cells for each row


def test_kernel_classifier_bends_and_never_sees_its_fold(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(600, 2))
    label = ((x ** 2).sum(1) > 1.4).astype(int)
    folds = rng.integers(1, 5, (600, 2))
    rows = [(int(label[k]), x[k].tolist(), folds[k].tolist()) for k in range(600)]
    df = spark.createDataFrame(rows, "class int, features array<double>, folds array<int>")
    got = kernel_cross_validation(df, 2, 4, 2, [0.5, 50.0], 0.5).toPandas()
    assert len(got) == 600 * 2 * 2
    for _, own in got.groupby(["repeat", "fold", "setting"]):
        assert auc(own["score"].to_numpy(), own["label"].to_numpy()) > 0.97
    noise = df.selectExpr("int(rand(4) < 0.5) as class", "features", "folds")
    blind = kernel_cross_validation(noise, 2, 4, 2, [50.0], 0.5).toPandas()
    assert abs(auc(blind["score"].to_numpy(), blind["label"].to_numpy()) - 0.5) < 0.1

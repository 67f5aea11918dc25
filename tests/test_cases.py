"""Small hand-checked cases for the exact semantics of the operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskframe.functions.hashing import uniform
from riskframe.operators import bands as B
from riskframe.operators import links as L
from riskframe.operators import metrics as M
from riskframe.operators import sampling as R
from riskframe.operators.ordering import ordered_scan

NEG = {6, 12, 15, 16, 18, 19}


def _ranking(spark, negatives):
    rows = [(k, 1.0 - k / 100.0, 0 if k in negatives else 1) for k in range(1, 21)]
    df = spark.createDataFrame(rows, "case_id long, score double, y int").withColumn("g", F.lit("m"))
    rs = M.ranking_score(df, ["g"], "score", "case_id").first()
    auc = M.roc_auc(df, ["g"], "score").first()["auc"]
    return rs, auc


@pytest.mark.parametrize("extra,ap,best,score,auc", [
    (set(), 0.861061, 0.942324, 83.232603, 0.773810),
    ({1, 20}, 0.678674, 0.896717, 63.257438, 0.739583),
    ({4, 17}, 0.761990, 0.896717, 77.297083, 0.739583),
    ({5, 6}, 0.785341, 0.921444, 74.929819, 0.692308),
    ({7, 14}, 0.782794, 0.896717, 80.802704, 0.739583),
    ({8, 13}, 0.786091, 0.896717, 81.358233, 0.739583),
])
def test_ranking_score_cases(spark, extra, ap, best, score, auc):
    rs, a = _ranking(spark, NEG | extra)
    assert rs["ap"] == pytest.approx(ap, abs=1e-6)
    assert rs["best"] == pytest.approx(best, abs=1e-6)
    assert rs["score"] == pytest.approx(score, abs=1e-6)
    assert a == pytest.approx(auc, abs=1e-6)


def test_ranking_score_below_random(spark):
    df = spark.createDataFrame([(1, 0.9, 0), (2, 0.8, 0), (3, 0.7, 1), (4, 0.6, 1)],
                               "case_id long, score double, y int").withColumn("g", F.lit("m"))
    rs = M.ranking_score(df, ["g"], "score", "case_id").first()
    assert rs["ap"] == pytest.approx(0.208333, abs=1e-6)
    assert rs["score"] == pytest.approx(20.833333, abs=1e-6)
    assert M.roc_auc(df, ["g"], "score").first()["auc"] == 0.0


def test_single_class_gives_null_score(spark):
    df = spark.createDataFrame([(1, 0.9, 1), (2, 0.8, 1)], "case_id long, score double, y int") \
        .withColumn("g", F.lit("m"))
    assert M.ranking_score(df, ["g"], "score", "case_id").first()["score"] is None


def test_band_quantiles(spark):
    df = spark.createDataFrame([(0, float(v)) for v in (1, 2, 4, 8, 16)], "i int, x double")
    q = B.quantile_bands(df, ["i"], "x").first()
    expected = {"q01": 1, "q10": 1, "q25": 1.7, "q50": 4, "q75": 10.4, "q90": 16, "q99": 16}
    for k, v in expected.items():
        assert q[k] == pytest.approx(v, abs=1e-9)


def test_hash_uniform(spark):
    v = spark.range(1).select((uniform("split", F.lit(7)) * 4294967296.0).cast("long")).first()[0]
    assert v == 3948244035


def test_grid_index_is_exact_at_grid_points(spark):
    df = spark.range(500).select(F.col("id").cast("int").alias("i"))
    df = df.withColumn("t", B.grid_value(F.col("i"))).withColumn("j", B.grid_index(F.col("t")))
    assert df.where(F.col("i") != F.col("j")).count() == 0
    assert df.where("i = 499").first()["t"] == 0.137


def test_ordered_scan_is_partition_independent(spark):
    df = spark.range(1000).select(F.col("id"), (F.col("id") % 3).alias("g"), ((F.col("id") * 7919) % 101).alias("s"))
    a = ordered_scan(df, ["g"], [("s", False), "id"], ["s"], num_partitions=3).orderBy("id").collect()
    b = ordered_scan(df.repartition(11), ["g"], [("s", False), "id"], ["s"], num_partitions=7).orderBy("id").collect()
    assert [(r["rank"], r["cum_s"]) for r in a] == [(r["rank"], r["cum_s"]) for r in b]


def test_splits_are_complete_and_exact(spark):
    df = spark.range(101).select(F.col("id").alias("k"), (F.col("id") % 2).alias("c"))
    h = R.holdout_split(df, "k", 0.25)
    assert h.where("part = 'test'").count() == 26
    s = R.stratified_split(df, "k", "c", 0.7)
    assert s.where("part = 'train' AND c = 0").count() == 36
    assert s.where("part = 'train' AND c = 1").count() == 35
    assert s.count() == 101


TS = dt.datetime


def _edge(e, attr, sub, value, start, source="onboarding", row=None):
    return (e, "merchant", source, row if row is not None else e * 100 + hash(value) % 50,
            attr, sub, value, start, None, start)


def _link_inputs(spark, edges, status=(), spine=()):
    from riskframe.sources.tables import SCHEMAS
    e = spark.createDataFrame(edges, SCHEMAS["merchant_edges"])
    st = spark.createDataFrame(list(status), SCHEMAS["merchant_status"])
    stop = spark.createDataFrame([("ip", None, "0.0.0.0")], SCHEMAS["stop_values"])
    sp = spark.createDataFrame(list(spine), SCHEMAS["link_spine"])
    return e, st, stop, sp


def test_link_boundaries(spark):
    t = TS(2020, 1, 1)
    edges = [
        _edge(1, "phone", "business", "p1", TS(2019, 1, 1)),
        _edge(2, "phone", "business", "p1", TS(2019, 1, 16)),   # 15 days later: both velocity flags
        _edge(3, "phone", "business", "p1", t),                 # starts exactly at as_of: no link
        _edge(4, "owner_surname", "owner", "smith", TS(2019, 1, 1)),
        _edge(1, "owner_surname", "owner", "smith", TS(2019, 1, 1)),  # surname only: no link
        _edge(5, "ip", None, "0.0.0.0", TS(2019, 1, 1)),
        _edge(1, "ip", None, "0.0.0.0", TS(2019, 1, 1)),          # stop value: no link
    ]
    status = [(2, "merchant", "fraud_application", TS(2019, 6, 1), t)]  # as_of == valid_to applies
    e, st, stop, sp = _link_inputs(spark, edges, status, [(1, t), (1, t), (9, t)])
    out = L.link_features(sp, e, st, stop).orderBy("entity_id").collect()
    assert len(out) == 3
    one = [r for r in out if r["entity_id"] == 1]
    assert all(r["link_ct"] == 1 and r["bad_ct"] == 1 and r["velocity_15_ct"] == 1 for r in one)
    assert all(r["fraud_application_ct"] == 1 and r["phone_business_ct"] == 1 for r in one)
    nine = [r for r in out if r["entity_id"] == 9][0]
    assert nine["link_ct"] == 0


def test_degree_cap_drops_hub_values(spark):
    t = TS(2020, 1, 1)
    edges = [_edge(i, "device", None, "hub", TS(2019, 1, 1)) for i in range(1, 1001)]
    edges += [_edge(1, "url", None, "u", TS(2019, 1, 1)), _edge(2, "url", None, "u", TS(2019, 2, 1))]
    e, st, stop, sp = _link_inputs(spark, edges, [], [(1, t)])
    r = L.link_features(sp, e, None, stop, ["link", "device", "url"]).first()
    assert (r["link_ct"], r["device_ct"], r["url_ct"]) == (1, 0, 1)
    r2 = L.link_features(sp, e, None, stop, ["link", "device"], config=L.LinkConfig(degree="as_of")).first()
    # all 1000 holders began before the spine time, so the hub value no longer links
    assert (r2["link_ct"], r2["device_ct"]) == (1, 0)


def test_as_of_degree_ignores_future_edges(spark):
    t = TS(2020, 1, 1)
    base = [_edge(1, "device", None, "d", TS(2019, 1, 1)), _edge(2, "device", None, "d", TS(2019, 1, 2))]
    future = [_edge(i, "device", None, "d", TS(2020, 6, 1)) for i in range(3, 1100)]
    cfg = L.LinkConfig(degree="as_of")
    e1, _, stop, sp = _link_inputs(spark, base, [], [(1, t), (1, TS(2021, 1, 1))])
    e2, _, _, _ = _link_inputs(spark, base + future, [], [])
    a = L.link_features(sp, e1, None, stop, ["link"], config=cfg).where(F.col("as_of") == t).first()
    b = L.link_features(sp, e2, None, stop, ["link"], config=cfg).where(F.col("as_of") == t).first()
    assert a["link_ct"] == b["link_ct"] == 1


def test_link_join_gets_more_tasks_as_edges_grow(spark, monkeypatch):
    monkeypatch.setattr(L, "EDGES_PER_TASK", 5)
    edges = [_edge(i, "device", None, f"d{i % 60}", TS(2019, 1, 1)) for i in range(1, 121)]
    e, _, stop, sp = _link_inputs(spark, edges, [], [(i, TS(2020, 1, 1)) for i in range(1, 121)])
    matches = L.link_stages(sp, e, stop).matches
    assert matches.rdd.getNumPartitions() >= 24
    assert matches.count() == 120


def test_holders_of_a_hub_value_link_until_it_is_full(spark):
    edges = [_edge(i, "device", None, "hub", TS(2019, 1, 1 + i % 20)) for i in range(1, 101)]
    edges += [_edge(i, "url", None, "u", TS(2019, 1, i)) for i in (1, 2, 3)] + [_edge(1, "url", None, "own", TS(2019, 1, 1))]
    e, _, stop, _ = _link_inputs(spark, edges, [], [])
    found = L.linkable_values(L.entity_values(L.usable_edges(e, stop)), L.LinkConfig(degree="as_of", max_entities=11)).collect()
    # the twelfth holder begins on the third day
    assert {r.entity_id for r in found if r.attr_value == "hub"} == {i for i in range(1, 101) if i % 20 < 2}
    assert {r.cutoff for r in found if r.attr_value == "hub"} == {TS(2019, 1, 3)}
    assert {(r.entity_id, r.cutoff) for r in found if r.attr_value != "hub"} == {(1, None), (2, None), (3, None)}


def test_ordered_scan_numbers_rows_of_a_null_group(spark):
    rows = [(None if k % 2 else "a", k, float(k)) for k in range(40)]
    df = spark.createDataFrame(rows, "g string, k int, x double").repartition(4)
    got = {(r.g, r.k): (r["rank"], r.cum_x) for r in ordered_scan(df, ["g"], ["k"], ["x"], num_partitions=3).collect()}
    for group, first in (("a", 0), (None, 1)):
        ranked = range(first, 40, 2)
        assert [got[group, k] for k in ranked] == [(n + 1, float(sum(ranked[:n + 1]))) for n in range(20)]


def test_correlation_with_nulls_and_constants(spark):
    import numpy as np
    import pandas as pd

    from riskframe.operators.profile import correlation_matrix

    random = np.random.default_rng(2)
    table = pd.DataFrame(random.normal(1e6, 1, (200, 3)), columns=["a", "b", "c"])
    table["d"] = table["a"] * 2 + random.normal(size=200)
    table.loc[::7, "b"] = np.nan
    table["same"] = 0.1
    table["mostly"] = np.where(table.index % 7 == 0, 5.0, 0.3)  # constant where b is present
    got = {(r.col_a, r.col_b): r["corr"] for r in correlation_matrix(
        spark.createDataFrame(table).repartition(3), list(table.columns)).collect()}
    want = table.corr()
    assert len(got) == 36 and got["b", "mostly"] is None and got["same", "same"] is None
    for a in "abcd":
        for b in "abcd":
            assert abs(got[a, b] - want.loc[a, b]) < 1e-9


def test_late_copy_counts_for_velocity_and_hubs_never_link(spark):
    first, late, near, end = (dt.datetime(2019, *day) for day in ((1, 1), (6, 1), (6, 10), (12, 1)))

    def edge(entity, row, source, value, start):
        return (entity, "merchant", source, row, "phone", "business", value, start, None, start)

    rows = [edge(1, 1, "onboarding", "555", first), edge(1, 1, "account_audit", "555", late),
            edge(2, 2, "onboarding", "555", near)]
    rows += [edge(k, k, "onboarding", "hub", first) for k in range(1, 1101)]
    edges = spark.createDataFrame(rows, "entity_id bigint, entity_type string, source string, source_row_id bigint, "
                                        "attr_type string, attr_subtype string, attr_value string, start_ts timestamp, "
                                        "end_ts timestamp, modified_ts timestamp")
    stop = spark.createDataFrame([], "attr_type string, attr_subtype string, attr_value string")
    spine = spark.createDataFrame([(1, end)], "entity_id bigint, as_of timestamp")
    pairs = L.link_stages(spine, edges, stop).pairs.collect()
    assert [(r.linked_id, r.n_shared, r.fast_15) for r in pairs] == [(2, 1, True)]


def test_last_edit_wins(spark):
    from riskframe.operators.manifest import ROLES, override_manifest

    older, newer = list(ROLES)[:2]
    manifest = spark.createDataFrame([("x", "numeric", "input")], "column string, treatment string, role string")
    edits = spark.createDataFrame([("x", "role", value) for value in (newer, older, older, newer)],
                                  "column string, field string, value string")
    applied, rejected = override_manifest(manifest, edits)
    assert applied.first().role == newer and rejected.count() == 0

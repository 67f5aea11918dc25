"""Merchant groups, network risk, status history, drift and calibration against plain Python over the odd tables."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pandas as pd
import pytest

from riskframe.operators import links as L
from riskframe.operators.calibration import isotonic
from riskframe.plans import loan_risk, merchants

EXCLUDED = ("marketing_list", "partner_feed")
BAD = ("closed_credit", "closed_loss", "closed_collections")


def table(folder: str, name: str) -> list[dict]:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet")).astype(object).where(lambda d: d.notna(), None).to_dict("records")


def latest(folder: str) -> datetime:
    return max(r["as_of"] for r in table(folder, "link_spine"))


def bad_at(folder: str, at: datetime) -> set:
    return {r["entity_id"] for r in table(folder, "merchant_status")
            if r["entity_type"] == "merchant" and r["status"] and (r["status"].startswith(("fraud_", "declined_")) or r["status"] in BAD)
            and r["valid_from"] < at and (r["valid_to"] is None or at <= r["valid_to"])}


def holders(folder: str, names: tuple) -> dict:
    """Distinct merchants per usable (attribute, value)."""
    key = lambda r: (r["attr_type"], r["attr_subtype"] if r["attr_type"] in ("bank", "taxid") else None, r["attr_value"])
    stop, at, held = {key(r) for r in table(folder, "stop_values")}, latest(folder), defaultdict(set)
    for r in table(folder, "merchant_edges"):
        sub = r["attr_subtype"]
        name = r["attr_type"] if sub in (None, "", "owner", r["attr_type"]) else f"{r['attr_type']}_{sub}"
        if (r["entity_type"] == "merchant" and r["source"] not in EXCLUDED and r["start_ts"] <= at and r["attr_value"] is not None
                and name in names and key(r) not in stop):
            held[name, r["attr_value"]].add(r["entity_id"])
    return held


def test_individual_groups(spark, odd):
    held = holders(odd, ("bank_account", "taxid_person", "owner"))
    group = {m: m for members in held.values() for m in members}

    def top(m):
        while group[m] != m:
            m = group[m]
        return m

    for members in held.values():
        if 2 <= len(members) <= 999:
            tops = {top(m) for m in members}
            for t in tops:
                group[t] = min(tops)
    bad, sizes = bad_at(odd, latest(odd)), Counter(top(m) for m in group)
    bad_sizes = Counter(top(m) for m in group if m in bad)
    got = {r.entity_id: (r.group_id, r.group_size, r.bad_ct) for r in merchants.individual_groups(spark, odd).collect()}
    assert got == {m: (top(m), sizes[top(m)], bad_sizes[top(m)]) for m in group}


def test_network_risk(spark, odd):
    held = [m for v, m in holders(odd, tuple(a for a in L.ATTRIBUTES if a != "owner_surname")).items() if 2 <= len(m) <= 999]
    values, bad = defaultdict(list), bad_at(odd, latest(odd))
    for members in held:
        for m in members:
            values[m].append(members)
    risk = {m: 0.0 for m in values}
    for _ in range(60):
        sums = {id(members): sum(risk[m] for m in members) for members in held}
        risk = {m: 0.5 * (m in bad) + 0.5 * sum((sums[id(o)] - risk[m]) / (len(o) - 1) for o in own) / len(own)
                for m, own in values.items()}
    got = {r.entity_id: (r.bad, r.risk) for r in merchants.network_risk(spark, odd).collect()}
    assert {m: b for m, (b, _) in got.items()} == {m: int(m in bad) for m in risk}
    assert {m: r for m, (_, r) in got.items()} == pytest.approx(risk, rel=1e-4, abs=0)


def test_status_history(spark):
    rng, day = random.Random(7), lambda k: datetime(2020, 1, 1) + timedelta(days=k)
    rows = []
    for entity in range(40):
        for _ in range(rng.randint(0, 6)):
            start = rng.randint(0, 20)
            rows.append((entity, rng.choice(["a", "b", "c", None]), day(start), rng.choice([None, day(start + rng.randint(-2, 9))])))
    rows += rows[:10]
    frame = spark.createDataFrame(rows, "entity_id long, status string, valid_from timestamp, valid_to timestamp")
    out = L.single_history(frame)
    periods = sorted(map(tuple, out.collect()))

    def status(records, entity, at):
        holding = [(f, s) for e, s, f, t in records if e == entity and s and f < at and (t is None or at <= t)]
        return max(holding)[1] if holding else None

    for entity in range(40):
        own = sorted((f, t or datetime.max, s) for e, s, f, t in periods if e == entity)
        assert all(a[1] <= b[0] and (a[1] < b[0] or a[2] != b[2]) for a, b in zip(own, own[1:]))
        for k in range(35):
            assert status(periods, entity, day(k)) == status(rows, entity, day(k))
    assert sorted(map(tuple, L.single_history(out).collect())) == periods


def test_loan_drift(spark, odd):
    loans = list({r["app_id"]: r for r in table(odd, "loan_apps")}.values())
    types = {f.name: f.dataType.simpleString() for f in loan_risk.SCHEMAS["loan_apps"]}
    numbers = [c for c, t in types.items() if t == "double" and c != "loss_amount"]
    year = lambda r: r["issue_d"].year
    first = min(map(year, loans))
    expected = {}
    for column in [*numbers, *loan_risk.DRIFT_TEXTS]:
        group = lambda v: v
        if column in numbers:
            base = sorted(r[column] for r in loans if year(r) == first and r[column] is not None)
            cuts = [base[-(-k * len(base) // 10) - 1] for k in range(1, 10)] if base else []
            group = lambda v: None if v is None else sum(c < v for c in set(cuts))
        counts = defaultdict(Counter)
        for r in loans:
            counts[year(r)][group(r[column])] += 1
        share = lambda y, g: max(counts[y][g] / sum(counts[y].values()), 0.0001)
        for y in counts:
            if y > first:
                groups = set(counts[y]) | set(counts[first])
                expected[column, y] = sum((share(y, g) - share(first, g)) * math.log(share(y, g) / share(first, g)) for g in groups)
    got = {(r["column"], r["year"]): r["drift"] for r in loan_risk.loan_drift(spark, odd).collect()}
    assert got == pytest.approx(expected, abs=1e-9)


def test_calibration(spark):
    rng = random.Random(3)
    rows = [("a", 0.1, 0), ("a", 0.2, 1), ("a", 0.3, 0), ("a", 0.4, 1)]
    rows += [("b", round(rng.random(), 2), int(rng.random() < 0.4)) for _ in range(500)] + [("c", 1 - k / 50, k % 3 // 2) for k in range(50)]
    got = {(r.m, r.s): (r.n_rows, r.calibrated) for r in isotonic(
        spark.createDataFrame(rows, "m string, s double, y int").repartition(4), "m", "s").collect()}
    assert [got["a", s][1] for s in (0.1, 0.2, 0.3, 0.4)] == [0, 0.5, 0.5, 1]
    for model in "abc":
        scores = sorted({s for m, s, _ in rows if m == model})
        ones, n = ([sum(f(y) for m, x, y in rows if (m, x) == (model, s)) for s in scores] for f in (int, lambda _: 1))
        # The least-squares fit at k is the greatest mean from i, over i <= k, of the least mean up to j, over j >= k.
        mean = lambda i, j: sum(ones[i:j + 1]) / sum(n[i:j + 1])
        for k, s in list(enumerate(scores))[::7]:
            best = max(min(mean(i, j) for j in range(k, len(scores))) for i in range(k + 1))
            assert got[model, s] == (n[k], pytest.approx(best))


def test_shared_values_are_numbered_with_their_other_holders(spark):
    held = spark.createDataFrame([(1, "url", "a"), (2, "url", "a"), (3, "url", "a"), (1, "email", "a"), (3, "email", "a")],
                                 "entity_id bigint, attribute string, attr_value string").repartition(3)
    found = {}
    for row in merchants.numbered_values(held).collect():
        found.setdefault((row.value, row.others), set()).add(row.entity_id)
    assert sorted((others, sorted(who)) for (_, others), who in found.items()) == [(1, [1, 3]), (2, [1, 2, 3])]

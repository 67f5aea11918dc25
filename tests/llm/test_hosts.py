"""Page verdicts against rules in plain Python and a dense walk over links."""

from __future__ import annotations

import numpy as np
import pytest

from riskframe.llm import hosts

RULES = [("net/", "block"), ("a.net/en/", "allow"), ("good.org/", "allow"), ("bad.org/", "block")]


def judged(spark, pages: list[tuple]) -> dict:
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, host string, rules int")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    return {r["page_id"]: r.asDict() for r in hosts.judge_pages(frame, rules).collect()}


def test_rules_and_addresses(spark):
    urls = ["http://X.A.net/en/1?q", "http://a.net/e", "http://a.net", "HTTP://bnet/", "b://u://c", None, "nothing", "http://a.net/en/1#x",
            "http://good.org.net/", "//a.net/", ""]
    rows = judged(spark, [(k, url, None, "x", 1) for k, url in enumerate(urls)])
    assert [(rows[k]["host"], rows[k]["path"], rows[k]["rule"]) for k in range(len(urls))] == [
        ("x.a.net", "/en/1", "a.net/en/"), ("a.net", "/e", "net/"), ("a.net", "", None), ("bnet", "/", None), ("u:", "//c", None),
        ("", "", None), ("", "", None), ("a.net", "/en/1", "a.net/en/"), ("good.org.net", "/", "net/"), ("", "", None), ("", "", None)]
    assert rows[0]["verdict"] == "allow" and rows[1]["verdict"] == "block" and rows[5]["verdict"] == "allow"
    assert judged(spark, []) == {}


def test_links_decide_where_rules_do_not(spark):
    link = lambda *names: "".join(f'<p><a class="x" href="https://{name}/y">z</a>' for name in names)
    pages = [("http://good.org/1", link("friend.com", "friend.com")), ("http://bad.org/1", link("victim.com")),
             ("http://farm.com/1", link("bad.org", "BAD.org")), ("http://friend.com/1", '<a href="/own">'),
             ("http://victim.com/1", None), ("http://alone.com/1", "")]
    rows = judged(spark, [(k, url, html, "x", 1) for k, (url, html) in enumerate(pages)])
    assert [rows[k]["verdict"] for k in range(6)] == ["allow", "block", "block", "allow", "allow", "allow"]


def test_propagation_equals_dense_walk(spark):
    rng = np.random.default_rng(3)
    n = 12
    weights = rng.integers(0, 4, (n, n)) * (rng.random((n, n)) < 0.3)
    np.fill_diagonal(weights, 0)
    weights[2] = 0
    seeds = np.stack([rng.random(n), rng.random(n)]) * (rng.random((2, n)) < 0.4)
    seeds[:, 0] = 1
    links = spark.createDataFrame([(f"h{i}", f"h{j}", int(weights[i, j])) for i, j in zip(*np.nonzero(weights))],
                                  "source string, target string, weight long")
    start = spark.createDataFrame([(f"h{i}", *map(float, seeds[:, i])) for i in range(n)], "host string, trust double, distrust double")
    got = {r["host"]: r for r in hosts.propagate(links, start, tolerance=1e-4).collect()}
    for name, matrix, seed in (("trust", weights, seeds[0]), ("distrust", weights.T, seeds[1])):
        seed = seed / seed.sum()
        total = matrix.sum(axis=1)
        walk = np.where(total[:, None] > 0, matrix / np.maximum(total, 1)[:, None], seed)
        score = seed
        for _ in range(300):
            score = 0.15 * seed + 0.85 * score @ walk
        assert [got[f"h{i}"][name] for i in range(n)] == pytest.approx(list(score), abs=1e-3)

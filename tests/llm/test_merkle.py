"""Manifest trees and proofs against plain hashing."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from riskframe.llm import merkle


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][k:k + 16])) for k in range(0, len(out[-1]), 16)])
    return out


def siblings(tree: list[list[str]], place: int) -> list[tuple[str, str]]:
    found = []
    for level in tree[:-1]:
        start = place // 16 * 16
        found.append(("".join(level[start:place]), "".join(level[place + 1:start + 16])))
        place //= 16
    return found


SIZES = {None: 3, "": 1, "a": 300, "é": 17, "b": 16, **{f"s{k:02d}": 2 for k in range(15)}}


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    rows = [(i, name, sha(f"{name}/{i}"), i * 2) for name, n in SIZES.items() for i in range(n)]
    path = str(tmp_path_factory.mktemp("manifest") / "tree")
    frame = spark.createDataFrame(rows[::-1], "id long, name string, leaf string, index long")
    merkle.write_manifest(frame, path, "name", "id", "leaf", ["index"])
    return path


def expected() -> dict:
    names = sorted(SIZES, key=lambda s: (s is not None, (s or "").encode()))
    trees = [levels([sha(f"{name}/{i}") for i in range(SIZES[name])]) for name in names]
    top = levels([tree[-1][0] for tree in trees])
    return {(name, i): (tree[-1][0], top[-1][0], siblings(tree, i) + siblings(top, k))
            for k, (name, tree) in enumerate(zip(names, trees)) for i in range(SIZES[name])}


def test_every_proof(spark, manifest):
    proofs = merkle.leaf_proofs(spark, manifest).withColumn("folded", merkle.fold("leaf", "siblings")).collect()
    want = expected()
    assert len(proofs) == len(want)
    for r in proofs:
        assert (r["subroot"], r["root"], [tuple(s) for s in r["siblings"]]) == want[r["name"], r["id"]]
        assert r["folded"] == r["root"] and r["index"] == 2 * r["id"]


def test_requested_leaves_only(spark, manifest):
    wanted = spark.read.parquet(f"{manifest}/leaves").where("row.name = 'a' and row.id in (0, 299)")
    rows = merkle.leaf_proofs(spark, manifest, wanted).collect()
    assert sorted((r["name"], r["id"]) for r in rows) == [("a", 0), ("a", 299)]
    assert all([tuple(s) for s in r["siblings"]] == expected()["a", r["id"]][2] for r in rows)


def test_altered_row_misses_the_root(spark, manifest):
    altered = merkle.leaf_proofs(spark, manifest).withColumn("other", F.sha2("leaf", 256))
    assert altered.where(merkle.fold("other", "siblings") == F.col("root")).isEmpty()


@pytest.mark.parametrize("rows", [[], [(None, None, "x")], [(1, "a", "x"), (1, "a", "x"), (None, "a", "y")]])
def test_small_tables(spark, tmp_path, rows):
    path = str(tmp_path / "tree")
    merkle.write_manifest(spark.createDataFrame(rows, "id long, name string, leaf string"), path, "name", "id", "leaf")
    proofs = merkle.leaf_proofs(spark, path).withColumn("folded", merkle.fold("leaf", "siblings")).collect()
    root = levels([leaf for _, _, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0]))])[-1]
    assert [(r["folded"], r["root"]) for r in proofs] == [(x, x) for x in root] * len(rows)


def test_row_digest(spark):
    row = spark.createDataFrame([(12, None, "é", "")], "a long, b string, c string, d string")
    got = row.select(merkle.row_digest(*map(F.col, "abcd"))).first()[0]
    assert got == sha("2:12-2:é0:")

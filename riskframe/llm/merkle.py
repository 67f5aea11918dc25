"""A dataset manifest as a content-addressed tree of digests, with a proof for every row.

Rows are leaves.  Within each group (say, a source) 16 consecutive nodes become the children of one node until
one is left; the groups' last nodes are joined in the same way up to the root.  The manifest stores one record per
node: its digest and those of its children.

A proof is found by descent from the root.  The digits of a leaf's rank, in base 16, say which child to follow; the
other children are collected on the way, and the collected segments are reversed to run from leaf to root.  Leaves
that share their leading digits share that part of the descent.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.session import cut_lineage

FANOUT = 16
DIGEST = 256


def row_digest(*values: Column) -> Column:
    """Digest of the values' texts, each after its length in bytes and a colon; null is a dash."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), DIGEST)


def _numbered(rows: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``index``, from 0 in the given order within each group, and ``size``, the rows of the group.

    A group of any size is spread over many tasks: each numbers its own stretch, and the stretches before it are
    added from a small table.
    """
    keys = [F.col(name).asc_nulls_first() for name in (*group, *order)]
    laid = cut_lineage(rows.repartitionByRange(*keys).withColumn("stretch", F.spark_partition_id()))
    of_group = Window.partitionBy(*group)
    sizes = laid.groupBy("stretch", *group).agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(of_group.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select(F.struct("stretch", *group).alias("part"), F.coalesce(before, F.lit(0)).alias("before"),
                         F.sum("rows").over(of_group).alias("size"))
    own = F.row_number().over(Window.partitionBy("part").orderBy(*[F.col(name).asc_nulls_first() for name in order]))
    numbered = laid.withColumn("part", F.struct("stretch", *group)).withColumn("own", own)
    return numbered.join(sizes, "part").withColumn("index", F.col("before") + F.col("own") - 1).drop(
        "part", "stretch", "own", "before")


def _grow(nodes: DataFrame, path: str, height: int) -> tuple[DataFrame, int]:
    """Join nodes ``(tree, index, size, digest)`` until every tree has one, and write the records of each height.

    Returns the last node of every tree and the greatest height reached.
    """
    spark, tops = nodes.sparkSession, nodes.where("size = 1")
    while not nodes.where("size > 1").isEmpty():
        height += 1
        parent = F.floor(F.col("index") / FANOUT).cast("long").alias("index")
        size = F.ceil(F.col("size") / FANOUT).cast("long").alias("size")
        children = F.transform(F.array_sort(F.collect_list(F.struct("index", "digest"))), lambda child: child["digest"])
        joined = nodes.where("size > 1").groupBy("tree", parent, size).agg(children.alias("children"))
        folder = os.path.join(path, "records", f"height={height}")
        joined.withColumn("digest", F.sha2(F.array_join("children", ""), DIGEST)).write.parquet(folder)
        nodes = spark.read.parquet(folder).select("tree", "index", "size", "digest")
        tops = tops.union(nodes.where("size = 1"))
    return tops, height


def write_manifest(rows: DataFrame, path: str, group: str, order: str, digest: str, keep: Sequence[str] = ()) -> None:
    """Write the tree over ``rows``, whose column ``digest`` holds their digests, to a new folder ``path``.

    Leaves of a group stand in the order of ``order``, ties by digest; groups stand in code-point order.  A null comes
    first in both.  Equal rows are leaves of their own.  ``keep`` names further columns to store with the leaves.  An
    empty table has no leaves and no root.
    """
    spark = rows.sparkSession
    leaves = _numbered(rows.select(F.col(group).alias("name"), F.col(order).alias("position"), F.col(digest).alias("digest"),
                                   F.struct(order, group, digest, *keep).alias("row")), ["name"], ["position", "digest"])
    groups = _numbered(leaves.select("name").distinct(), [], ["name"])
    groups = cut_lineage(groups.select("name", F.col("index").alias("tree"), F.col("size").alias("trees")))
    named = leaves.join(F.broadcast(groups) if groups.count() <= 100_000 else groups,
                        leaves["name"].eqNullSafe(groups["name"]))
    named.select("tree", "trees", "index", "size", "digest", "row").write.parquet(os.path.join(path, "leaves"))
    leaves = spark.read.parquet(os.path.join(path, "leaves"))
    tops, height = _grow(leaves.select("tree", "index", "size", "digest"), path, 0)
    tops = tops.join(groups.select("tree", "trees"), "tree").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("index"), F.col("trees").alias("size"), "digest")
    tops.write.parquet(os.path.join(path, "tops"))
    root, top_height = _grow(spark.read.parquet(os.path.join(path, "tops")), path, height)
    root.select("digest", F.lit(height).alias("group_height"), F.lit(top_height).alias("height")).write.parquet(
        os.path.join(path, "root"))


def _siblings(children: Column, place: Column) -> Column:
    """The children before and after the chosen one, each joined to one text."""
    text = lambda part: F.array_join(part, "")
    return F.struct(text(F.slice(children, 1, place)).alias("before"),
                    text(F.slice(children, place + 2, FANOUT)).alias("after"))


def leaf_proofs(spark: SparkSession, path: str, requests: DataFrame | None = None) -> DataFrame:
    """Every requested leaf's stored columns, ``subroot`` (its group's digest), ``root`` and ``siblings``.

    ``requests`` are rows of the manifest's table ``leaves``, all of them by default.  ``siblings`` runs from the leaf to
    the root; each entry holds the digests before and after the followed node.  Only records on the way to a
    requested leaf are expanded, each once.
    """
    requests = spark.read.parquet(os.path.join(path, "leaves")) if requests is None else requests
    runs = requests.groupBy("tree", F.floor(F.col("index") / FANOUT).cast("long").alias("index")).agg(
        F.collect_list(F.struct("index", "digest", "row")).alias("leaves"))
    root = spark.read.parquet(os.path.join(path, "root"))
    heights = root.first()
    if heights is None:
        heights = {"group_height": 0, "height": 0}

    def records(height: int) -> DataFrame:
        return spark.read.parquet(os.path.join(path, "records", f"height={height}")).select("digest", "children").distinct()

    def follow(nodes: DataFrame, height: int, counter: str) -> DataFrame:
        """Replace nodes of this height by their children; lower ones wait."""
        own = F.coalesce("children", F.array("digest"))
        found = nodes.join(records(height), "digest", "left")
        split = found.select(*[c for c in found.columns if c != "digest"], F.posexplode(own).alias("place", "digest"))
        segment = F.when(F.col("children").isNull(), F.array()).otherwise(F.array(_siblings(F.col("children"), F.col("place"))))
        index = F.when(F.col("children").isNull(), F.col(counter)).otherwise(F.col(counter) * FANOUT + F.col("place"))
        return split.withColumns({"segments": F.concat("segments", segment), counter: index}).drop("children", "place")

    nodes = root.select("digest", F.col("digest").alias("root"), F.lit(0).cast("long").alias("tree"),
                        F.expr("cast(array() as array<struct<before: string, after: string>>)").alias("segments"))
    for height in range(heights["height"], heights["group_height"], -1):
        asked = F.floor(F.col("tree") / FANOUT ** (height - 1 - heights["group_height"])).cast("long")
        nodes = follow(nodes, height, "tree").join(runs.select(asked.alias("tree")).distinct(), "tree", "left_semi")
    nodes = nodes.withColumns({"subroot": F.col("digest"), "index": F.lit(0).cast("long")})
    for height in range(heights["group_height"], 1, -1):
        asked = F.floor(F.col("index") / FANOUT ** (height - 2)).cast("long")
        nodes = follow(nodes, height, "index").join(runs.select("tree", asked.alias("index")).distinct(), ["tree", "index"],
                                                    "left_semi")
    if heights["group_height"]:
        nodes = nodes.join(records(1), "digest", "left").drop("digest")
    else:
        nodes = nodes.withColumn("children", F.lit(None).cast("array<string>")).drop("digest")
    found = nodes.join(runs, ["tree", "index"]).select("subroot", "root", "segments", "children", F.explode("leaves").alias("leaf"))
    last = _siblings(F.col("children"), (F.col("leaf.index") % FANOUT).cast("int"))
    way = F.when(F.col("children").isNull(), F.col("segments")).otherwise(F.concat("segments", F.array(last)))
    return found.select("leaf.row.*", "subroot", "root", F.reverse(way).alias("siblings"))


def proof_digest(siblings: str) -> Column:
    """Digest of all siblings from leaf to root."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), DIGEST)


def fold(digest: str, siblings: str) -> Column:
    """The root that a leaf with this digest leads to."""
    return F.aggregate(siblings, F.col(digest), lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), DIGEST))

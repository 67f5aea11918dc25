"""Near-duplicate vectors by learned binary codes and tables of code parts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.components import connected_components
from riskframe.session import cut_lineage

SIMILARITY = 0.98
SAMPLE_ROWS = 20_000
BITS, PART_BITS = 64, 16
MAX_FLIPS = 16
ROUNDS = 40


def learn_rotation(sample: np.ndarray, bits: int = BITS, rounds: int = ROUNDS, seed: int = 42) -> np.ndarray:
    """A projection from vectors to ``bits`` numbers whose signs are balanced and lose little.

    Starts from the main axes of the sample under a random rotation, then in turn takes the signs as
    codes and rotates to fit these codes best.
    """
    _, vectors = np.linalg.eigh(np.cov(sample, rowvar=False) + 1e-9 * np.eye(sample.shape[1]))
    axes = vectors[:, ::-1][:, :bits]
    projected = sample @ axes
    width = axes.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, width)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ rotation > 0, 1.0, -1.0).T @ projected)
        rotation = (left @ right).T
    return axes @ rotation


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _candidates(vectors: DataFrame, center: np.ndarray, projection: np.ndarray) -> DataFrame:
    """Pairs ``(a, b)`` of nodes of one label whose codes nearly agree in some part.

    A code has parts of 16 bits, and one table for each part.  Each vector is stored under its own part and
    looks up that part and all parts one bit away, so that both misses and buckets are few.
    """
    parts = BITS // PART_BITS

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(PART_BITS, dtype=np.int64)
        for batch in batches:
            if len(batch):
                signs = (_unit(_matrix(batch["vector"], len(center))) - center) @ projection > 0
                signs = np.pad(signs, ((0, 0), (0, BITS - signs.shape[1])))
                code = np.packbits(signs, axis=1, bitorder="little").view("<i8")[:, 0]
                cut = (signs.reshape(len(batch), parts, PART_BITS) * weights).sum(axis=2)
                cut = pa.ListArray.from_arrays(np.arange(0, cut.size + 1, parts, dtype=np.int32), cut.ravel())
                yield pa.RecordBatch.from_arrays([batch["node"], batch["label"], pa.array(code), cut],
                                                 names=["node", "label", "code", "parts"])

    codes = cut_lineage(vectors.select("node", "label", "vector").mapInArrow(
        encode, "node bigint, label string, code bigint, parts array<bigint>"))
    table = codes.select("label", F.posexplode("parts").alias("part", "key"), F.col("node").alias("b"),
                         F.col("code").alias("b_code"))
    flips = F.array(F.lit(0), *[F.lit(1 << k) for k in range(PART_BITS)])
    look = codes.select("label", F.posexplode("parts").alias("part", "own"), F.col("node").alias("a"), "code")
    look = look.withColumn("flip", F.explode(flips)).withColumn("key", F.col("own").bitwiseXOR(F.col("flip")))
    close = F.bit_count(F.col("code").bitwiseXOR(F.col("b_code"))) <= MAX_FLIPS
    near = look.join(table, ["label", "part", "key"]).where((F.col("a") != F.col("b")) & close)
    return near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def similar_vectors(vectors: DataFrame, similarity: float = SIMILARITY, sample: int = SAMPLE_ROWS) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``.

    Vectors of one label link when their cosine is at least ``similarity``.  Candidates come from binary codes, whose
    rotation is learned from at most ``sample`` vectors; every candidate is checked with the original numbers, so
    links may be missed (few, see the tests) but never wrong.  ``component_id`` is the least id that
    links reach and ``kept`` marks that row.

    Equal vectors of a label are one node with a count, so thousands of copies cost no pairs.  Null or
    zero vectors, vectors with null or non-finite parts or of another length than most, and rows without a
    label link with nothing.  Rows that repeat an id count as vectors of their own.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"), "embedding",
                          F.coalesce(usable, F.lit(False)).alias("usable"))
    width = rows.where("usable").groupBy(F.size("embedding").alias("width")).count().orderBy(
        F.desc("count"), "width").first()
    if width is None:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    width = width[0]
    usable = F.col("usable") & (F.size("embedding") == width)
    groups = rows.where(usable).groupBy("label", F.col("embedding").alias("vector")).agg(
        F.min("vec_id").alias("least"), F.count("*").alias("copies"))
    nodes = cut_lineage(groups.withColumn("node", F.monotonically_increasing_id()))
    picked = nodes.orderBy(F.xxhash64("vector")).limit(sample).select("vector").toArrow()["vector"]
    picked = _unit(_matrix(picked.combine_chunks(), width))
    center = picked.mean(axis=0)
    pairs = _candidates(nodes, center, learn_rotation(picked - center))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b = _matrix(batch["a_vector"], width), _matrix(batch["b_vector"], width)
                yield batch.select(["a", "b"]).filter(pa.array((_unit(a) * _unit(b)).sum(axis=1) >= similarity))

    sides = nodes.select("node", "vector")
    links = pairs.join(sides.toDF("a", "a_vector"), "a").join(sides.toDF("b", "b_vector"), "b")
    links = cut_lineage(links.select("a", "b", "a_vector", "b_vector").mapInArrow(compare, "a bigint, b bigint"))
    both = links.union(links.select("b", "a").toDF("a", "b")).toDF("node", "other")
    linked = both.join(nodes.select(F.col("node").alias("other"), "copies"), "other").groupBy("node").agg(
        F.sum("copies").alias("others"))
    nodes = nodes.join(linked, "node", "left").join(connected_components(links), "node", "left").select(
        "label", "vector", "least", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("part"))
    least = nodes.groupBy("part").agg(F.min("least").alias("component_id"))
    nodes = nodes.join(least, "part").select("label", F.col("vector").alias("embedding"), "n_links", "component_id")
    found = rows.where(usable).join(nodes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    rest = rows.where(~usable).select("vec_id", F.lit(0).cast("bigint"), "vec_id")
    return found.union(rest).toDF("vec_id", "n_links", "component_id").withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))

"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import cut_lineage

UNIT = 1 << 28
SPREAD = 1024
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3


def word_count(text: str | Column) -> Column:
    """Words of a text; 0 for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` from one row ``(source, source_size)`` per source.

    Sources in code-point order, null last, take the weights in turn and share the total size.  A
    target stops at ``max_repeats`` times its source's size and the excess is shared again by weight.
    In the end every source below its limit has the same target per weight (the level).  Sources
    reach their limits in the order of limit per weight, so running sums give the level at once.
    """
    order = [F.col("source").isNull(), F.col("source")]
    turn = (F.row_number().over(Window.orderBy(*order)) - 1) % len(weights)
    limit = F.col("source_size") * max_repeats
    rows = sizes.select("source", "source_size", limit.cast("double").alias("limit"),
                        F.element_at(F.array(*map(F.lit, weights)), turn + 1).alias("weight"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), *order)
    earlier, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    total = F.sum("source_size").over(everything)
    free = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    level = (total - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / free
    rows = rows.withColumn("level", level).withColumn("held", F.col("level") * F.col("weight") > F.col("limit"))
    level = F.max(F.when(~F.col("held"), F.col("level"))).over(everything)
    return rows.select("source", "source_size",
                       F.when(F.col("held"), F.col("limit")).otherwise(level * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                seed: int = 42) -> DataFrame:
    """``doc_id, text_id, source, size, source_size, target, copies``: how often the mix takes each document.

    Within a source every document is expected equally often: target by source size.  The documents
    lie on a line, each as long as its expected copies, in order of size; a document is taken once for
    every whole number that its piece crosses after a shift by one random offset.  Close neighbours
    are alike in size, so the words taken from a source miss its target by little more than one
    document.  Lengths are whole multiples of 2**-28, so sums are exact and reruns agree.

    A source may hold most rows.  Places on the line therefore come from counts of small cells (size
    to about 1%, then a hash of the id), and only a cell is ever sorted.  Null and empty texts have
    size 0; rows that repeat an id are documents of their own; an empty table gives an empty result.
    """
    bins = F.floor(F.log2(F.col("size") + 1) * 64)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "source", word_count("text").alias("size"))
    rows = rows.withColumn("cell", bins * SPREAD + F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)))
    rows = cut_lineage(rows)
    cells = rows.groupBy("source", "cell").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    targets = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)
    before = F.sum("n").over(Window.partitionBy("source").orderBy("cell")) - F.col("n")
    share = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(UNIT))
    cells = cells.select("source", "cell", before.alias("before")).alias("c")
    targets = targets.select("source", "source_size", "target", F.round(share * UNIT).cast("bigint").alias("piece"),
                             offset.alias("offset")).alias("t")
    places = cells.join(targets, F.col("c.source").eqNullSafe(F.col("t.source"))).select(
        F.col("c.source").alias("cell_source"), F.col("cell").alias("of_cell"), "before", "source_size",
        "target", "piece", "offset")
    placed = rows.withColumn("k", F.row_number().over(Window.partitionBy("source", "cell").orderBy("size", "doc_id", "text_id")))
    placed = placed.join(places, F.col("source").eqNullSafe(F.col("cell_source")) & (F.col("cell") == F.col("of_cell")))
    end = F.col("offset") + (F.col("before") + F.col("k")) * F.col("piece")
    copies = F.shiftright(end, 28) - F.shiftright(end - F.col("piece"), 28)
    return placed.select("doc_id", "text_id", "source", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                    max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix itself: every document as often as ``mix_sources`` takes it, with all its columns."""
    taken = mix_sources(docs, weights, max_repeats).groupBy("doc_id", "text_id", "source").agg(
        F.sum("copies").cast("int").alias("copies")).where("copies > 0").select(
        F.struct("doc_id", "text_id", "source").alias("key"), "copies")
    rows = docs.dropDuplicates(["doc_id", "text", "source"]).select(F.struct(*docs.columns).alias("row"))
    key = F.struct("row.doc_id", F.xxhash64("row.text").alias("text_id"), "row.source")
    rows = rows.withColumn("key", key).join(taken, "key")
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")

"""Benchmark passages in a corpus, found by spaced seeds in spite of replaced words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.exchange import small
from riskframe.session import cut_lineage

WINDOW, EQUAL = 13, 11
#: 1: the word counts, 0: it may differ.  Any 13 words with two replaced ones keep one of these whole.
MASKS = ("11010111", "111001011")


def word_hashes(text: str | Column) -> Column:
    """One hash for each lower-case word."""
    words = F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def seeds(rows: DataFrame, key: str, hashes: str) -> DataFrame:
    """``key, at, seed``: a hash for every mask at every place of a hash array where it fits."""
    span = max(map(len, MASKS))
    shifted = [F.slice(hashes, k + 1, F.greatest(F.size(hashes) - k, F.lit(0))).alias(f"w{k}") for k in range(span)]
    rows = rows.select(key, F.posexplode(F.arrays_zip(*shifted)).alias("at", "w"))
    each = []
    for number, mask in enumerate(MASKS):
        picked = [F.col(f"w.w{k}") for k, bit in enumerate(mask) if bit == "1"]
        each.append(F.when(picked[-1].isNotNull(), F.xxhash64(F.lit(number), *picked)))
    return rows.select(key, "at", F.explode(F.array(*each)).alias("seed")).where("seed is not null")


def word_runs(hashes: str, size: int) -> Column:
    """A hash for every ``size`` consecutive words; null where there are fewer."""
    places = F.sequence(F.lit(1), F.size(hashes) - size + 1)
    return F.when(F.size(hashes) >= size, F.transform(places, lambda k: F.xxhash64(F.slice(hashes, k, size))))


def whole_items(texts: DataFrame, items: DataFrame) -> DataFrame | None:
    """``text_id, item_id, n_equal``: texts that hold a whole item of fewer than 13 words, or None without such items.

    An item's hash is joined with those of all word runs of its length, so only lengths that occur cost anything.
    """
    items = items.where(F.size("item").between(1, WINDOW - 1))
    sizes = sorted(row[0] for row in items.select(F.size("item")).distinct().collect())  # 12 numbers at most
    if not sizes:
        return None
    runs = F.array_distinct(F.flatten(F.array_compact(F.array(*[word_runs("words", n) for n in sizes]))))
    wanted = small(cut_lineage(items.select("item_id", F.size("item").alias("n_equal"), F.xxhash64("item").alias("run"))))
    return texts.select("text_id", F.explode(runs).alias("run")).join(wanted, "run").select("text_id", "item_id", "n_equal")


def passages(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """``text_id, item_id, n_equal``: the passages of test items in each text, which its hash stands for."""
    tests = tests.select("item_id", word_hashes("text").alias("item"))
    items = cut_lineage(tests.where(F.size("item") >= WINDOW))
    probes = small(cut_lineage(seeds(items, "item_id", "item").toDF("item_id", "item_at", "seed").distinct()))
    texts = docs.select(F.xxhash64("text").alias("text_id"), word_hashes("text").alias("words"))
    hits = seeds(texts, "text_id", "words").join(probes, "seed")
    hits = hits.select("text_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    hits = small(cut_lineage(hits))
    # Written out, as the words of a text would else be hashed again for each of its hits.
    words = cut_lineage(texts.join(hits.select("text_id").distinct(), "text_id", "left_semi").dropDuplicates(["text_id"]))
    aligned = words.join(hits, "text_id").join(items, "item_id")
    left, right = F.greatest(-F.col("shift"), F.lit(0)), F.greatest(F.col("shift"), F.lit(0))
    both = F.greatest(F.least(F.size("item") - left, F.size("words") - right), F.lit(0))
    equal = F.zip_with(F.slice("item", left + 1, both), F.slice("words", right + 1, both),
                       lambda a, b: F.when(a == b, 1).otherwise(0))
    aligned = aligned.select("text_id", "item_id", equal.alias("equal")).where(F.size("equal") >= WINDOW)
    windows = F.transform(F.sequence(F.lit(1), F.size("equal") - WINDOW + 1), lambda k: F.aggregate(
        F.slice("equal", k, WINDOW), F.lit(0), lambda total, one: total + one))
    found = aligned.select("text_id", "item_id", F.array_max(windows).alias("n_equal")).where(F.col("n_equal") >= EQUAL)
    whole = whole_items(texts, tests)
    found = found if whole is None else found.union(whole)
    return cut_lineage(found.groupBy("text_id", "item_id").agg(F.max("n_equal").alias("n_equal")))


def contaminated_documents(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """``doc_id, item_id, n_equal``: documents with a passage of a test item.

    A document holds a passage if 13 of its consecutive words equal 13 words of the item in at least 11
    places.  ``n_equal`` is the number of equal words in the best such stretch.  Hashes of the test items under fixed masks
    are joined with those of all documents; each hit gives an alignment of a document and an item,
    and only aligned documents are read again to count equal words.

    An item of fewer than 13 words counts where a document holds all of it unchanged, so leave out items such as
    a single common word.  Case is ignored.  Null and empty texts are never part of a result.  Repeated rows count
    once, and documents without an id appear once for each item.  Seeds and hits are broadcast only after their
    number was checked.
    """
    found = small(passages(docs, tests))
    return docs.select("doc_id", F.xxhash64("text").alias("text_id")).join(found, "text_id").groupBy(
        "doc_id", "item_id").agg(F.max("n_equal").alias("n_equal"))


def without_contamination(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """The documents that hold no passage of a test item, with all their columns.

    Each row is judged by its own text, also where ids are missing or repeated.
    """
    found = passages(docs, tests).select(F.col("text_id").alias("found_text")).distinct()
    return docs.join(small(found), F.xxhash64(docs["text"]) == F.col("found_text"), "left_anti")

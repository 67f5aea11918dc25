"""Spelling variants: words that differ by one letter, grouped under their most frequent form.

Every letter is reduced to one of a few symbols, so that a word becomes a short string with few neighbours.
The one-edit neighbourhood of each reduced word is written out and joined with the reduced vocabulary; only
the pairs that meet there are compared letter by letter.  One edit of a word changes its reduced form by one
edit or not at all, so no pair is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.session import cut_lineage

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The letters of words: a to z, and U+00C0 to U+00FF as they are.
LETTERS = UPPER.lower() + "".join(map(chr, range(0xC0, 0x100)))
WORD = "[A-Za-zÀ-ÿ]+"
SYMBOLS = "01234567"
MIN_LETTERS = 6
MIN_COUNT = 5
FORM_FACTOR = 5


def words_of(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``(key, word)`` for every run of letters in ``text``, with A to Z in lower case.  Null texts have none."""
    text = F.translate("text", UPPER, UPPER.lower())
    return docs.select(key, F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word"))


def reduced(word: str) -> Column:
    """The word with each letter replaced by its symbol; letters are dealt to the symbols in turn."""
    return F.translate(word, LETTERS, "".join(SYMBOLS[k % len(SYMBOLS)] for k in range(len(LETTERS))))


def neighbourhood(code: str) -> Column:
    """Distinct reduced words that are equal to ``code``, lack one of its symbols or have a lower one in its place.

    Two neighbours always meet: the longer one reaches the shorter, and of two equally long ones the one with the
    higher symbol reaches the other.  So each pair is made once, from a third of the full neighbourhood.
    """
    places = F.sequence(F.lit(1), F.length(code))
    before = lambda i: F.substring(F.col(code), F.lit(1), i - 1)
    after = lambda i: F.substring(F.col(code), i + 1, F.length(code))
    shorter = F.transform(places, lambda i: F.concat(before(i), after(i)))
    symbols = F.array(*map(F.lit, SYMBOLS))
    lower = lambda i: F.filter(symbols, lambda s: s < F.substring(F.col(code), i, F.lit(1)))
    replaced = F.flatten(F.transform(places, lambda i: F.transform(lower(i), lambda s: F.concat(before(i), s, after(i)))))
    return F.array_distinct(F.concat(F.array(F.col(code)), shorter, replaced))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for all words of ``(word, n)`` that differ by exactly one letter, both ways round."""
    coded = vocabulary.select("word", "n", reduced("word").alias("code"))
    reached = coded.select(F.explode(neighbourhood("code")).alias("code"), F.col("word").alias("near"),
                           F.col("n").alias("near_n"), F.col("code").alias("near_code"))
    once = (F.col("near_code") != coded["code"]) | (F.col("near") < F.col("word"))
    pairs = coded.join(reached, "code").where(once & (F.levenshtein("word", "near", 1) == 1))
    return pairs.select(F.explode(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"),
                 F.col("n").alias("near_n")))).alias("pair")).select("pair.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the end of the chain of forms that starts at each word of ``(word, form)``.

    Every pass doubles the steps taken.  Each form is several times as frequent as its word, so chains are short.
    """
    ahead = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        next_ = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(ahead.join(next_, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                     F.col("next").isNotNull().alias("open")))
        ahead = moved.select("word", "root")
        if moved.where("open").isEmpty():
            return ahead


def spelling_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      factor: int = FORM_FACTOR) -> DataFrame:
    """One row per frequent word of ``words``, a table with one row per occurrence.

    ``n`` counts the word and ``n_near`` the words one letter away.  ``form`` is the most frequent of these (ties: the
    first in code-point order) if it is at least ``factor`` times as frequent, with its count ``form_n``; ``root`` is
    the last form of the chain, or the word itself.  Words that are null, shorter than ``min_letters`` or rarer than
    ``min_count`` are left out.  Words hold only ``LETTERS``.
    """
    counts = words.groupBy("word").agg(F.count("word").alias("n"))
    vocabulary = cut_lineage(counts.where((F.col("n") >= min_count) & (F.length("word") >= min_letters)))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = vocabulary.join(near, "word", "left")
    enough = -F.col("best.rank") >= factor * F.col("n")
    judged = cut_lineage(joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.form")).alias("form"),
        F.when(enough, -F.col("best.rank")).alias("form_n")))
    roots = last_forms(judged.where(F.col("form").isNotNull()))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Tokens and TF-IDF weights of free-text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MISSING_TEXT = "SpecialTextMissingValue"
TOKEN_PATTERN = "[a-z]{2,}"
# English stop words removed before n-grams are formed.
STOP_WORDS = ("a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "i", "in", "is",
              "it", "my", "of", "off", "on", "or", "that", "the", "this", "to", "was", "we",
              "with", "you")


def tokenize(c: Column) -> Column:
    """Delete digits, mark missing text, lower-case, and take runs of 2+ ASCII letters."""
    text = F.lower(F.coalesce(F.regexp_replace(c, "[0-9]", ""), F.lit(MISSING_TEXT)))
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def ngrams(tokens: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Unigrams and adjacent bigrams (space-joined) after stop words are removed."""
    kept = F.filter(tokens, lambda t: ~t.isin(*stop_words))
    bigrams = F.zip_with(kept, F.slice(kept, 2, F.greatest(F.size(kept) - 1, F.lit(0))),
                         lambda a, b: F.concat_ws(" ", a, b))
    bigrams = F.filter(bigrams, lambda b: b.contains(" "))
    return F.concat(kept, bigrams)


def tfidf(docs: DataFrame, key: str, text: str, top: int = 100, min_df: float = 0.0005,
          max_df: float = 0.5, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """(key, term, weight) for the ``top`` most frequent terms within the df limits.

    weight = tf * (ln((1 + n) / (1 + df)) + 1), L2-normalised over each document's kept
    terms.  The vocabulary is at most ``top`` rows, so joining it is a bounded broadcast.
    """
    terms = docs.select(key, F.explode(ngrams(tokenize(F.col(text)), stop_words)).alias("term"))
    tf = terms.groupBy(key, "term").agg(F.count("*").alias("tf"))
    n = docs.select(F.count("*")).scalar()
    stats = tf.groupBy("term").agg(F.count("*").alias("df"), F.sum("tf").alias("total"))
    stats = stats.where((F.col("df") >= F.lit(min_df) * n) & (F.col("df") <= F.lit(max_df) * n))
    vocab = stats.orderBy(F.col("total").desc(), F.col("term").asc()).limit(top)
    vocab = vocab.withColumn("idf", F.log((1 + n) / (1 + F.col("df"))) + 1)
    raw = tf.join(F.broadcast(vocab.select("term", "idf")), ["term"]).withColumn(
        "w", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(key)))
    out = raw.select(key, "term", (F.col("w") / norm).alias("weight"))
    return out.where(F.col("weight") > 0)

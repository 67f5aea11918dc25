"""The corpus operators applied to whole tables with their default parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import (contamination, embeddings, hosts, jaccard, markov, mixing, repeats, sharding, tokens,
                           toxicity)
from riskframe.session import job_dir
from riskframe.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def tokenizer_path() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def token_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token blocks and report each one's place and checksum from the files."""
    path = job_dir(spark, "tokens")
    tokens.token_blocks(_documents(spark, data_dir), tokenizer_path()).write.parquet(path)
    return tokens.token_checksums(tokens.read_tokens(spark, path))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix by source weights takes from each document."""
    mixed = mixing.mix_sources(_documents(spark, data_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "source", "copies")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and digest of each document without passages of 13 words from earlier documents."""
    cut = repeats.remove_repeats(_documents(spark, data_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents by four-word shingles."""
    return jaccard.similar_documents(_documents(spark, data_dir))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item."""
    return contamination.contaminated_documents(
        _documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    names = [f"shard-{k:03d}" for k in range(sharding.SHARDS)]
    return sharding.assign_shards(_documents(spark, data_dir).select("doc_id", "text"), names).select(
        "doc_id", "slot", "shard")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from three quarters of the labelled ones."""
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(part != 2)
    docs = _documents(spark, data_dir)
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), toxicity.fit_toxicity(docs, labels))
    return scored.select("doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"), "score", "predicted")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all embeddings with the same label."""
    return embeddings.similar_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihoods of all documents under a model of nine tenths of them."""
    rest = F.crc32(F.col("doc_id").cast("string")) % 10
    scored = markov.score_texts(_documents(spark, data_dir), rest != 0)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep, by rules and by the links of their hosts."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return hosts.judge_pages(spark.read.parquet(table_path(data_dir, "pages")), rules)

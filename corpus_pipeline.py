"""From raw documents to token blocks for training, in five stages.

Each stage works on what the one before kept.  Its result is written to the shared folder and read again,
so that a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm import contamination, jaccard, mixing, tokens, toxicity
from riskframe.llm.queries import tokenizer_path
from riskframe.session import job_dir
from riskframe.sources.tables import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without toxic language, as learned from the labelled ones."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return toxicity.without_toxicity(docs, toxicity.fit_toxicity(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose sets of five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard.one_of_each(docs, size=5, percent=80)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark."""
    return contamination.without_contamination(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their weights."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token blocks in the order of document ids."""
    return tokens.token_blocks(docs, tokenizer_path())


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmarks),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the token blocks."""
    docs, folder = spark.read.parquet(table_path(data_dir, "documents")), job_dir(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

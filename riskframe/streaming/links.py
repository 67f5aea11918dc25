"""Incremental link jobs on Structured Streaming and batch upserts.

- ``stream_link_counts``: spine rows arrive as files; each micro-batch is joined to the
  static edge, status and stop tables and its counts are written to a folder named by the
  batch id.  A rerun of a batch after a failure overwrites that folder, and the checkpoint
  records finished batches, so a restart neither loses nor doubles rows.
- ``stream_value_degree``: edges arrive as files; distinct (entity, attribute, value) are
  kept in streaming state and the per-value holder counts are emitted as an update log.
- ``upsert_edges``: batches of raw edges are merged into a versioned clean edge table; each
  version is committed by a marker written after its data.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators import links as L
from riskframe.sources.tables import SCHEMAS


def stream_link_counts(spark: SparkSession, spine_source: str, edges: DataFrame, status: DataFrame,
                       stop: DataFrame, horizon: Column, out_dir: str, checkpoint_dir: str,
                       files_per_batch: int = 1) -> DataFrame:
    """Append link and bad counts of arriving spine rows to ``out_dir``; return the table."""
    spine = (spark.readStream.schema(SCHEMAS["link_spine"])
             .option("maxFilesPerTrigger", files_per_batch).parquet(spine_source))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = L.link_features(batch, edges, status, stop, L.FEATURE_GROUPS["counts"],
                                 horizon=horizon)
        counts.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))

    q = (spine.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return read_batches(spark, out_dir)


def read_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType([T.StructField("entity_id", T.LongType()), T.StructField("as_of", T.TimestampType()),
                           T.StructField("link_ct", T.LongType()), T.StructField("bad_ct", T.LongType()),
                           T.StructField("batch", T.LongType())])
    return spark.read.schema(schema).parquet(out_dir).select("entity_id", "as_of", "link_ct", "bad_ct")


def stream_value_degree(spark: SparkSession, edge_source: str, stop: DataFrame, out_dir: str,
                        checkpoint_dir: str, files_per_batch: int = 1,
                        config: L.LinkConfig = L.DEFAULT_CONFIG) -> DataFrame:
    """Running distinct-holder counts per (attribute, value) of arriving edges."""
    edges = (spark.readStream.schema(SCHEMAS["merchant_edges"])
             .option("maxFilesPerTrigger", files_per_batch).parquet(edge_source))
    usable = L.usable_edges(edges, stop, None, config)
    holders = usable.select("entity_id", "attribute", "attr_value").dropDuplicates(
        ["entity_id", "attribute", "attr_value"])
    counts = holders.groupBy("attribute", "attr_value").agg(F.count("*").alias("n_entities"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            os.path.join(out_dir, f"batch={batch_id}"))

    q = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()
    return latest_degree(spark, out_dir)


def latest_degree(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last emitted count of every value in the update log."""
    log = spark.read.parquet(out_dir)
    best = log.groupBy("attribute", "attr_value").agg(
        F.max_by("n_entities", "batch_id").alias("n_entities"))
    return best.select("attribute", "attr_value", F.col("n_entities").cast("bigint").alias("n_entities"))


KEY = ["entity_id", "source_row_id", "attribute", "attr_value"]
_COMMIT_SCHEMA = "version bigint, batch string"


def _committed(spark: SparkSession, store: str) -> list:
    commits = os.path.join(store, "_commits")
    try:
        return spark.read.schema(_COMMIT_SCHEMA).parquet(commits).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def current_edges(spark: SparkSession, store: str) -> DataFrame | None:
    """The latest committed version of the clean edge table, or None before the first."""
    done = _committed(spark, store)
    if not done:
        return None
    v = max(r["version"] for r in done)
    return spark.read.parquet(os.path.join(store, "versions", f"v={v}"))


def upsert_edges(spark: SparkSession, store: str, batch: DataFrame, stop: DataFrame, batch_name: str,
                 config: L.LinkConfig = L.DEFAULT_CONFIG) -> DataFrame:
    """Merge one batch of raw edges into the store; reapplying a batch changes nothing.

    The new version is the per-key merge (min start, max end ignoring nulls, max modified)
    of the current version and the batch's usable edges.  It is written first and committed
    by a marker afterwards, so a stop between the two leaves the previous version current.
    """
    done = _committed(spark, store)
    if any(r["batch"] == batch_name for r in done):
        return current_edges(spark, store)
    fresh = L.clean_edges(L.usable_edges(batch, stop, None, config))
    cur = current_edges(spark, store)
    merged = fresh if cur is None else cur.unionByName(fresh)
    merged = merged.groupBy(*KEY).agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                                      F.max("modified_ts").alias("modified_ts"))
    version = 1 + max([r["version"] for r in done], default=0)
    path = os.path.join(store, "versions", f"v={version}")
    merged.write.mode("overwrite").parquet(path)
    spark.createDataFrame([(version, batch_name)], _COMMIT_SCHEMA).write.mode("append").parquet(
        os.path.join(store, "_commits"))
    return spark.read.parquet(path)

"""Incremental edge jobs over the merchant tables, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.plans.links import CLEAN_EDGES_SQL, VALUE_DEGREE_SQL
from riskframe.session import job_dir
from riskframe.sources.tables import read_table
from riskframe.streaming.links import upsert_edges


def merge_edge_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw edges arriving by year of modification, upserted batch by batch into a stored
    clean edge table; returns the final version."""
    edges = read_table(spark, data_dir, "merchant_edges")
    stop = read_table(spark, data_dir, "stop_values")
    store = job_dir(spark, "clean_edge_store")
    years = [r[0] for r in edges.select(F.year("modified_ts").alias("y")).distinct().orderBy("y").collect()]
    out = None
    for y in years:
        out = upsert_edges(spark, store, edges.where(F.year("modified_ts") == y), stop, f"year={y}")
    return out.select("entity_id", "source_row_id", "attribute", "attr_value", "start_ts", "end_ts",
                      "modified_ts")



# Reference SQL (DuckDB): the same usable edges with no time horizon.

_HORIZON = "AND e.start_ts <= (SELECT max(as_of) FROM link_spine)"
MERGE_EDGE_BATCHES_SQL = CLEAN_EDGES_SQL.replace(_HORIZON, "")
STREAMING_VALUE_DEGREE_SQL = VALUE_DEGREE_SQL.replace(_HORIZON, "")

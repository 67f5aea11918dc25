"""Link jobs over the merchant tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

Tables: ``merchant_edges`` (raw attribute edges), ``merchant_status`` (status intervals),
``stop_values`` (known junk values) and ``link_spine`` (observation points).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import links as L
from riskframe.session import job_dir
from riskframe.sources.tables import read_table

_HERE = os.path.dirname(__file__)


def _read(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "merchant_edges"),
            read_table(spark, data_dir, "merchant_status"),
            read_table(spark, data_dir, "stop_values"),
            read_table(spark, data_dir, "link_spine"))


def _stages(spark: SparkSession, data_dir: str, config: L.LinkConfig = L.DEFAULT_CONFIG):
    edges, _, stop, spine = _read(spark, data_dir)
    return L.link_stages(spine, edges, stop, config)


def clean_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (entity, source row, attribute, value) of usable edges, copies merged."""
    return _stages(spark, data_dir).clean.select(
        "entity_id", "source_row_id", "attribute", "attr_value", "start_ts", "end_ts",
        "modified_ts")


def value_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct entities per (attribute, value) among usable edges."""
    return L.value_degree(_stages(spark, data_dir).values)


def shared_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable entity values on values held by 2..999 entities, with their first start."""
    st = _stages(spark, data_dir)
    return L.shared_entity_values(st.values).select(
        "entity_id", "attribute", "attr_value", "first_start")


def edges_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct spine row's own shared values that began strictly before ``as_of``."""
    return _stages(spark, data_dir).seeds.select("entity_id", "as_of", "attribute", "attr_value")


def status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status rows applying at each distinct spine time; null status when none applies."""
    status = read_table(spark, data_dir, "merchant_status").distinct()
    spine = L.distinct_spine(read_table(spark, data_dir, "link_spine"))
    return L.status_as_of(spine, status).select("entity_id", "as_of", "status", "valid_from")


def link_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (spine row, linked entity): shared value count and velocity flags."""
    return _stages(spark, data_dir).pairs.select(
        "entity_id", "as_of", "linked_id", "n_shared", "fast_15", "fast_60")


def _counts(spark: SparkSession, data_dir: str, features: list[str], with_status: bool = True,
            config: L.LinkConfig = L.DEFAULT_CONFIG) -> DataFrame:
    edges, status, stop, spine = _read(spark, data_dir)
    return L.link_features(spine, edges, status if with_status else None, stop, features, config)


def link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per spine row: linked entities, and those in bad standing at the spine time."""
    return _counts(spark, data_dir, L.FEATURE_GROUPS["counts"])


def link_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per spine row: linked entities by status class at the spine time."""
    return _counts(spark, data_dir, L.FEATURE_GROUPS["status"])


def link_presence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per spine row: linked entities sharing each attribute, and either business name."""
    return _counts(spark, data_dir, L.FEATURE_GROUPS["presence"], with_status=False)


def link_relationship_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per spine row: links that look like the same individual, household or business."""
    return _counts(spark, data_dir, L.FEATURE_GROUPS["relationship"])


def link_suspicious_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per spine row: infrastructure-only, IP-only and address-only links, crossed with bad."""
    return _counts(spark, data_dir, L.FEATURE_GROUPS["suspicious"])


def link_velocity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per spine row: links whose shared attributes began within 15 or 60 days."""
    return _counts(spark, data_dir, L.FEATURE_GROUPS["velocity"])


def write_link_features(features: DataFrame, path: str,
                        partition_by: tuple[str, ...] = ("year", "month")) -> DataFrame:
    """Write the feature table partitioned by the spine date and read it back.

    Rows are range-partitioned on the date parts and entity first, so each task writes
    few partition folders and a busy date is split over several tasks.
    """
    out = L.with_date_parts(features)
    out = out.repartitionByRange(*partition_by, "day", "entity_id")
    out.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    spark = features.sparkSession
    back = spark.read.schema(out.schema).parquet(path)
    return back.select(*out.columns)


def link_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole link job: 55 counts per spine row plus year, month and day, written as a
    date-partitioned table in the shared folder and returned as read back."""
    edges, status, stop, spine = _read(spark, data_dir)
    feats = L.link_features(spine, edges, status, stop)
    return write_link_features(feats, job_dir(spark, "link_features"))


def link_features_as_of_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 55 counts where a value links only while fewer than 1,000 entities held it
    before the spine time, so no count depends on edges after that time."""
    edges, status, stop, spine = _read(spark, data_dir)
    return L.link_features(spine, edges, status, stop, config=L.LinkConfig(degree="as_of"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), over views named as the tables.
# ---------------------------------------------------------------------------

def _sql(name: str) -> str:
    with open(os.path.join(_HERE, "sql", name), encoding="utf-8") as fh:
        return fh.read()


USABLE_EDGES_SQL = _sql("usable_edges.sql")

CLEAN_EDGES_SQL = USABLE_EDGES_SQL + """
SELECT entity_id, source_row_id, attribute, attr_value, min(start_ts) AS start_ts,
       max(end_ts) AS end_ts, max(modified_ts) AS modified_ts
FROM usable GROUP BY entity_id, source_row_id, attribute, attr_value
"""

VALUE_DEGREE_SQL = USABLE_EDGES_SQL + """
SELECT attribute, attr_value, count(DISTINCT entity_id)::BIGINT AS n_entities
FROM usable GROUP BY attribute, attr_value
"""

SHARED_VALUES_SQL = USABLE_EDGES_SQL + """
, deg AS (SELECT attribute, attr_value FROM usable GROUP BY attribute, attr_value
          HAVING count(DISTINCT entity_id) > 1 AND count(DISTINCT entity_id) < 1000)
SELECT u.entity_id, u.attribute, u.attr_value, min(u.start_ts) AS first_start
FROM usable u JOIN deg USING (attribute, attr_value)
GROUP BY u.entity_id, u.attribute, u.attr_value
"""

EDGES_AS_OF_SQL = USABLE_EDGES_SQL + """
, deg AS (SELECT attribute, attr_value FROM usable GROUP BY attribute, attr_value
          HAVING count(DISTINCT entity_id) > 1 AND count(DISTINCT entity_id) < 1000)
SELECT DISTINCT s.entity_id, s.as_of, u.attribute, u.attr_value
FROM link_spine s JOIN usable u ON u.entity_id = s.entity_id AND u.start_ts < s.as_of
JOIN deg ON deg.attribute = u.attribute AND deg.attr_value = u.attr_value
"""

STATUS_AS_OF_SQL = """
WITH st AS (SELECT DISTINCT * FROM merchant_status WHERE entity_type = 'merchant'),
sp AS (SELECT DISTINCT entity_id, as_of FROM link_spine)
SELECT sp.entity_id, sp.as_of, st.status, st.valid_from
FROM sp LEFT JOIN st ON st.entity_id = sp.entity_id AND st.valid_from < sp.as_of
  AND (st.valid_to IS NULL OR sp.as_of <= st.valid_to)
"""

_LINK_COMMON_SQL = USABLE_EDGES_SQL + _sql("link_common.sql")
LINK_PAIRS_SQL = _LINK_COMMON_SQL + _sql("link_pairs.sql")
LINK_COUNTS_SQL = _LINK_COMMON_SQL + _sql("link_counts.sql")
LINK_FEATURES_SQL = _LINK_COMMON_SQL + _sql("link_features.sql")

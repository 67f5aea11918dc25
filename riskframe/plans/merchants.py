"""What links say about merchants: groups of one individual, closeness to bad merchants, and who will turn bad."""

from __future__ import annotations

import logging
import os
from dataclasses import replace

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.operators import links as L
from riskframe.operators import metrics as M
from riskframe.operators import models as MD
from riskframe.operators.components import connected_components
from riskframe.operators.sampling import holdout_split
from riskframe.session import cut_lineage, job_dir
from riskframe.sources.tables import read_table

log = logging.getLogger(__name__)

INDIVIDUAL = replace(L.DEFAULT_CONFIG, attributes=("bank_account", "taxid_person", "owner"))
RISK_TOLERANCE = 1e-6
PASSES_PER_WRITE = 5


def bad_merchants(status: DataFrame, spine: DataFrame) -> DataFrame:
    """Distinct merchants in bad standing at the latest observation time."""
    at = L.spine_horizon(spine)
    holds = (F.col("valid_from") < at) & (F.col("valid_to").isNull() | (at <= F.col("valid_to")))
    return status.where((F.col("entity_type") == "merchant") & L.is_bad() & holds).select("entity_id").distinct()


def individual_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants joined by a bank account, personal tax id or owner, directly or through others.

    ``group_id`` is the group's smallest merchant; a merchant without links is a group of its own.  The holders of a
    value are linked through the smallest of them, so a value adds no more links than it has holders.
    """
    edges, status, stop, spine = (read_table(spark, data_dir, name) for name in (
        "merchant_edges", "merchant_status", "stop_values", "link_spine"))
    held = cut_lineage(L.usable_edges(edges, stop, L.spine_horizon(spine), INDIVIDUAL).select(
        "entity_id", "attribute", "attr_value").distinct())
    least = F.min("entity_id").over(Window.partitionBy("attribute", "attr_value"))
    linked = L.shared_entity_values(held, INDIVIDUAL).select(F.col("entity_id").alias("a"), least.alias("b"))
    groups = connected_components(linked).withColumnRenamed("node", "entity_id")
    bad = bad_merchants(status, spine).withColumn("bad", F.lit(1))
    members = cut_lineage(held.select("entity_id").distinct().join(groups, "entity_id", "left").join(bad, "entity_id", "left").select(
        "entity_id", F.coalesce("component", "entity_id").alias("group_id"), F.coalesce("bad", F.lit(0)).alias("bad")))
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"), F.sum("bad").alias("bad_ct"))
    return members.join(sizes, "group_id").select("entity_id", "group_id", "group_size", "bad_ct")


def numbered_values(held: DataFrame) -> DataFrame:
    """``entity_id, value, others``: each distinct value as a number, and how many other entities hold it.

    Passes over the links then move and sort two numbers a row instead of texts.
    """
    rows = cut_lineage(held.withColumn("row", F.monotonically_increasing_id()))
    holders = Window.partitionBy("attribute", "attr_value")
    return cut_lineage(rows.select("entity_id", F.min("row").over(holders).alias("value"), (F.count("*").over(holders) - 1).alias("others")))


def network_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How close each merchant is to merchants in bad standing, through any number of shared values.

    A merchant's risk is half its own standing and half the mean, over its values, of the mean risk of the other
    holders.  Every pass adds chains one link longer, until no risk grows by more than a millionth of itself.
    """
    edges, status, stop, spine = (read_table(spark, data_dir, name) for name in (
        "merchant_edges", "merchant_status", "stop_values", "link_spine"))
    primary = [a for a in L.ATTRIBUTES if a != L.DEFAULT_CONFIG.secondary_attribute]
    usable = cut_lineage(L.usable_edges(edges, stop, L.spine_horizon(spine)).select("entity_id", "attribute", "attr_value").distinct())
    held = numbered_values(L.shared_entity_values(usable).where(F.col("attribute").isin(primary)))
    bad = bad_merchants(status, spine).withColumn("bad", F.lit(1))
    own = cut_lineage(held.select("entity_id").distinct().join(bad, "entity_id", "left").select(
        "entity_id", F.coalesce("bad", F.lit(0)).alias("bad")))
    holders = Window.partitionBy("value")
    mean = (F.sum("risk").over(holders) - F.col("risk")) / F.col("others")
    risks, growth = own.select("entity_id", "bad", (0.5 * F.col("bad")).alias("risk")), 1.0
    while growth > RISK_TOLERANCE:
        for _ in range(PASSES_PER_WRITE):
            around = held.join(risks, "entity_id").select("entity_id", "bad", "risk", mean.alias("mean"))
            risks = around.groupBy("entity_id", "bad").agg(
                (0.5 * F.col("bad") + 0.5 * F.avg("mean")).alias("risk"), F.first("risk").alias("before"))
        risks = cut_lineage(risks)
        growth = risks.agg(F.max(F.try_divide(F.col("risk") - F.col("before"), F.col("risk")))).first()[0] or 0.0
    return risks.select("entity_id", "bad", "risk")


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status at any time for each merchant, from records that may overlap.

    Where several hold, the latest to begin counts, then the greatest status.  Neighbouring periods of one status are
    one period; times without a record stay gaps.  A period holds after ``valid_from``, up to and including ``valid_to``.
    """
    return L.single_history(read_table(spark, data_dir, "merchant_status").where("entity_type = 'merchant'"))


def merchant_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score merchants the model never saw by how likely they are to turn bad, from the links they had at the time.

    A quarter of the merchants is held out.  A forest learns from the 55 link counts of the others; it is saved, and
    its AUC on the held-out merchants is written beside it and logged.
    """
    edges, status, stop, spine = (read_table(spark, data_dir, name) for name in (
        "merchant_edges", "merchant_status", "stop_values", "link_spine"))
    points = L.distinct_spine(spine)
    counts = L.link_features(points, edges, status, stop, config=L.LinkConfig(degree="as_of"))
    turned = status.where((F.col("entity_type") == "merchant") & L.is_bad()).groupBy("entity_id").agg(
        F.max("valid_from").alias("turned"))
    parts = holdout_split(points.select("entity_id").distinct(), "entity_id")
    features = [f"{name}_ct" for name in L.feature_names()]
    rows = counts.join(parts, "entity_id").join(turned, "entity_id", "left").select(
        "entity_id", "as_of", "part", F.coalesce((F.col("turned") >= F.col("as_of")).cast("int"), F.lit(0)).alias("label"), *features)
    path = job_dir(spark, "merchant_risk_model")
    rows.write.parquet(os.path.join(path, "rows"))
    rows = spark.read.parquet(os.path.join(path, "rows"))
    model = MD.fit(MD.forest_classifier(), rows.where("part = 'train'"), features)
    model.write().save(os.path.join(path, "model"))
    # A model that saw only label 0 has no probability of label 1.
    score = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    model.transform(rows.where("part = 'test'")).select("entity_id", "as_of", "label", score.alias("score")).write.parquet(
        os.path.join(path, "scores"))
    scores = spark.read.parquet(os.path.join(path, "scores"))
    M.roc_auc(scores.select(F.lit("test").alias("part"), F.col("label").alias("y"), "score"), ["part"], "score").write.parquet(
        os.path.join(path, "auc"))
    auc = spark.read.parquet(os.path.join(path, "auc")).first()
    log.info("AUC on held-out merchants %s; model in %s", auc and auc["auc"], path)
    return scores

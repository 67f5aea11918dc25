"""Placement of documents in shards by a lookup table that shards fill in turn."""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARDS, SLOTS = 100, 65_537


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard number of every slot.

    Each shard prefers the slots in an order of its own: from a start in steps, both hashed from its name.
    Shards take turns and each claims its next free choice, so their shares differ by one slot at
    most.  If a shard is added or goes, few slots of the others change.  ``slots`` must be a prime
    number, as only then every step visits all slots; it should be over 100 times the number of shards.
    """
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    if not 0 < len(shards) <= slots:
        raise ValueError("there must be from 1 to as many shards as slots")
    places = [xxhash.xxh64_intdigest(name, 0) % slots for name in shards]
    steps = [xxhash.xxh64_intdigest(name, 1) % (slots - 1) + 1 for name in shards]
    table = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while table[places[shard]] >= 0:
            places[shard] = (places[shard] + steps[shard]) % slots
        table[places[shard]] = shard
    return table


def lookup_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``slot, shard``: one row per slot."""
    text = " ".join(map(str, fill_table(shards, slots)))
    return spark.range(1).select(F.posexplode(F.split(F.lit(text), " ")).alias("slot", "shard")).select(
        "slot", F.col("shard").cast("int").alias("shard"))


def assign_shards(docs: DataFrame, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """All rows with ``slot`` and ``shard``; columns of these names are replaced.

    The slot is a hash of ``doc_id``, or of the text where there is no id, so repeated rows stay together and a
    large source spreads over all shards.  The table has one small row per slot, so it is broadcast.
    """
    table = F.broadcast(lookup_table(docs.sparkSession, shards, slots))
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    docs = docs.drop("shard").withColumn("slot", F.pmod(key, F.lit(slots)).cast("int"))
    return docs.join(table, "slot")

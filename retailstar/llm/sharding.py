"""Placing documents in shards through a lookup table that the shards fill in turns.

The data only meets DataFrame operations; the table, of fixed size, is filled once on the driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.common import read, spare_name

SLOTS = 65_537  # prime, so that any step visits every slot
SHARDS = 64


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the place in ``shards`` of the shard that owns it.

    A shard prefers the slots in an order given by its name alone: a start and
    a step. Shards take turns, each claiming the slot it likes best among the
    free ones. So all own nearly the same number of slots, and most slots keep
    their owner when a shard is added or removed. ``slots`` must be prime and
    at least the number of shards.
    """
    if len(set(shards)) != len(shards) or not 0 < len(shards) <= slots:
        raise ValueError("shard names must differ, and there must be a slot for each")
    digests = [hashlib.sha256(s.encode()).digest() for s in shards]
    at = [int.from_bytes(d[:8]) % slots for d in digests]
    step = [int.from_bytes(d[8:16]) % (slots - 1) + 1 for d in digests]
    owner, free = [-1] * slots, slots
    while free:
        for i in range(len(shards)):
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % slots
            owner[at[i]] = i
            free -= 1
            if not free:
                break
    return owner


def slot_of(*keys: str, slots: int = SLOTS) -> Column:
    """Slot of a row, from a hash of its keys; NULL keys hash like any other value."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def with_shard(docs: DataFrame, shards: list[str], *keys: str, slots: int = SLOTS, name: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row as a further column ``name``, with underscores added if that is taken.

    Rows with equal ``keys`` share a shard. The lookup table has ``slots``
    rows at any data size and is broadcast, so no document is shuffled.
    """
    owner = ",".join(map(str, lookup_table(shards, slots)))
    slot, name = spare_name(docs, "slot"), spare_name(docs, name)
    table = docs.sparkSession.range(1).select(F.posexplode(F.split(F.lit(owner), ",")).alias(slot, name))
    table = table.select(slot, F.element_at(F.array(*map(F.lit, shards)), F.col(name).cast("int") + 1).alias(name))
    return docs.withColumn(slot, slot_of(*keys, slots=slots)).join(F.broadcast(table), slot).select(*docs.columns, name)


def shard_names(n: int = SHARDS) -> list[str]:
    return [f"shard-{i:05d}" for i in range(n)]


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard of every document."""
    return with_shard(read(spark, source_dir, "documents").select("doc_id"), shard_names(), "doc_id")


def shard_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` with the shard that each belongs to."""
    return with_shard(docs, shard_names(), "doc_id")

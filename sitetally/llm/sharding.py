"""Spread rows over shards with a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose
size is prime.  The shards take turns, each claiming the first free slot on its
list, until the table is full: all shards hold the same number of slots, give
or take one.  A row's key is hashed to a slot, so placing it costs one lookup.
When a shard is added or removed, few slots change hands among the others.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally.llm.common import read_table

#: Slots of the table.  It is broadcast, so this also bounds what is sent.
SLOTS = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(100))


def is_prime(n: int) -> bool:
    return n > 1 and all(n % k for k in range(2, int(n**0.5) + 1))


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[str]:
    """The shard of each slot.  The order in which the shards are given does not matter."""
    names = sorted(set(shards))
    if not names or not is_prime(slots) or len(names) > slots:
        raise ValueError("needs at least one shard and a prime number of slots, no fewer than shards")
    start = [xxhash.xxh64_intdigest(name, 1) % slots for name in names]
    step = [xxhash.xxh64_intdigest(name, 2) % (slots - 1) + 1 for name in names]
    table: list[str | None] = [None] * slots
    left = slots
    while left:
        for k, name in enumerate(names[:left] if left < len(names) else names):
            while table[start[k]] is not None:
                start[k] = (start[k] + step[k]) % slots
            table[start[k]] = name
            left -= 1
    return table


def place(rows: DataFrame, key: Column, shards: Sequence[str] = SHARDS, slots: int = SLOTS,
          spare_key: Column | None = None) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard`` (replaced if they exist).

    Equal keys go to one shard.  Rows whose key is NULL are placed by
    ``spare_key``, so that many of them do not meet in one shard.
    """
    spare = spare_key if spare_key is not None else F.lit(0)
    slot = F.pmod(F.when(key.isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(spare)), F.lit(slots))
    table = rows.sparkSession.createDataFrame(
        list(enumerate(fill_slots(shards, slots))), "slot long, shard string")
    kept = [f"`{c}`" for c in rows.drop("slot", "shard").columns]
    return rows.drop("slot", "shard").withColumn("slot", slot).join(
        F.broadcast(table), "slot").select(*kept, "slot", "shard")


def sharding_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "n_chars")
    return place(docs, F.col("doc_id"), spare_key=F.struct("source", "n_chars")).select(
        "doc_id", "slot", "shard")

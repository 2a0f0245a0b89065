"""Placement of rows on shards through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own.  The shards take turns;
at its turn, a shard claims the first slot it prefers that is still free, until the table is full.
So each shard holds an equal share of the slots, give or take one, and when a shard leaves, few rows
of the others move.  A row's key hashes to a slot, which names its shard.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime well above a hundred slots for each of several hundred shards.
SLOTS = 65_537


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot of the table, the position in ``shards`` of the shard that claims it."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shard names must be given, differ, and not outnumber the slots")
    if any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime, so that every step visits them all")
    following = [zlib.crc32(f"offset {name}".encode()) % slots for name in shards]
    step = [zlib.crc32(f"step {name}".encode()) % (slots - 1) + 1 for name in shards]
    table, free = [-1] * slots, slots
    while True:
        for shard in range(len(shards)):
            while table[following[shard]] >= 0:
                following[shard] = (following[shard] + step[shard]) % slots
            table[following[shard]] = shard
            free -= 1
            if not free:
                return table


def slot_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """The lookup table as rows of ``slot`` and ``shard``."""
    claimed = F.split(F.lit(",".join(map(str, fill_slots(shards, slots)))), ",")
    names = F.array(*map(F.lit, shards))
    return spark.range(1).select(F.posexplode(claimed).alias("slot", "at")).select(
        "slot", F.element_at(names, F.col("at").cast("int") + 1).alias("shard"))


def place(df: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Append ``slot`` and ``shard`` to every row, by the hash of its key.

    Rows of one key share a shard.  Rows without a key are spread by all their columns.  Existing
    columns named ``slot`` or ``shard`` are replaced, and may not be the key.
    """
    hashed = F.when(F.col(key).isNull(), F.xxhash64(*df.columns)).otherwise(F.xxhash64(key))
    placed = df.withColumn("slot", F.pmod(hashed, F.lit(slots)).cast("int")).drop("shard")
    # the table has exactly `slots` short rows, whatever the data
    return placed.join(F.broadcast(slot_table(df.sparkSession, shards, slots)), "slot").select(
        *[c for c in placed.columns if c != "slot"], "slot", "shard")

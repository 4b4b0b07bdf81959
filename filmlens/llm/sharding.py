"""Placement of documents on shards through a look-up table.

Each shard has its own order of preference over the slots of a table of prime
size.  The shards take turns to claim the first free slot of their order, so
all get equally many, and most slots keep their shard when one joins or goes.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots of the table, a prime number far above the number of shards.
SLOTS = 65_537


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot the number of the shard that claimed it."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards must have different names, and no more than slots")
    places, skips = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        places.append(int.from_bytes(digest[:8], "big") % slots)
        skips.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1 if slots > 1 else 1)
    table, left = [-1] * slots, slots
    while left:
        for shard in range(min(len(shards), left)):
            while table[places[shard]] >= 0:
                places[shard] = (places[shard] + skips[shard]) % slots
            table[places[shard]] = shard
            left -= 1
    return table


def place_on_shards(docs: DataFrame, key: Column, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``docs`` with columns slot and shard, in place of any of these names.

    The key's hash picks the slot.  Rows with equal keys share a shard; pass
    a key that no large part of the rows has in common, null included."""
    claimed = F.split(F.lit(",".join(map(str, fill_slots(shards, slots)))), ",")
    table = docs.sparkSession.range(1).select(F.posexplode(claimed).alias("slot", "number"))
    names = F.element_at(F.array(*map(F.lit, shards)), F.col("number").cast("int") + 1)
    placed = docs.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    # The table has a fixed number of rows, so it can always be broadcast.
    return placed.join(F.broadcast(table.select("slot", names.alias("shard"))), "slot").select(*placed.columns, "shard")

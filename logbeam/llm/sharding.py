"""Sharding by fixed virtual slots.

Records hash into a fixed number of slots, far more than there are shards. The
bytes of each slot are summed once, and a small versioned map says which shard
owns each slot. Rebalancing edits the map: only the slots that it hands over
move. Everything runs as DataFrame functions; the driver sees one row a slot.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logbeam.llm.literals import long_array

SLOTS = 4096


def slot_of(*keys: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record; null keys are allowed. Records equal in all keys share a slot."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


@dataclass(frozen=True)
class SlotLoads:
    """Rows and bytes of every slot, in slot order; slots without rows count zero."""

    rows: tuple[int, ...]
    sizes: tuple[int, ...]


def measure(records: DataFrame, slot: Column, size: Column, slots: int = SLOTS) -> SlotLoads:
    """Sum rows and bytes for each slot. An empty table gives zeros."""
    rows, sizes = [0] * slots, [0] * slots
    totals = records.groupBy(slot.alias("_slot")).agg(F.count(F.lit(1)).alias("_rows"), F.sum(size).alias("_size"))
    for s, n, b in totals.collect():
        rows[s], sizes[s] = n, b or 0
    return SlotLoads(tuple(rows), tuple(sizes))


@dataclass(frozen=True)
class SlotMap:
    """Which shard owns each slot, at one version."""

    version: int
    shards: int
    owners: tuple[int, ...]

    @classmethod
    def balanced(cls, loads: SlotLoads, shards: int) -> SlotMap:
        """A first map: the heaviest slot left always goes to the lightest shard."""
        heap = [(0, s) for s in range(shards)]
        owners = [0] * len(loads.sizes)
        for slot in sorted(range(len(owners)), key=lambda i: (-loads.sizes[i], i)):
            total, shard = heapq.heappop(heap)
            owners[slot] = shard
            heapq.heappush(heap, (total + loads.sizes[slot], shard))
        return cls(1, shards, tuple(owners))

    def rebalanced(self, loads: SlotLoads, shards: int) -> SlotMap:
        """The next version for new loads or more shards, moving few slots.

        Shards above their even share hand over their lightest slots, which go
        to the lightest shards; every other slot stays where it is.
        """
        if shards < self.shards:
            raise ValueError("shards can be added, not removed")
        totals = [0] * shards
        owned: list[list[int]] = [[] for _ in range(shards)]
        for slot, shard in enumerate(self.owners):
            totals[shard] += loads.sizes[slot]
            owned[shard].append(slot)
        share = sum(totals) / shards
        moving = []
        for shard in range(shards):
            for slot in sorted(owned[shard], key=lambda i: (loads.sizes[i], i)):
                if totals[shard] - loads.sizes[slot] < share:
                    break
                totals[shard] -= loads.sizes[slot]
                moving.append(slot)
        owners = list(self.owners)
        heap = [(total, shard) for shard, total in enumerate(totals)]
        heapq.heapify(heap)
        for slot in sorted(moving, key=lambda i: (-loads.sizes[i], i)):
            total, shard = heapq.heappop(heap)
            owners[slot] = shard
            heapq.heappush(heap, (total + loads.sizes[slot], shard))
        return SlotMap(self.version + 1, shards, tuple(owners))

    def shard_of(self, slot: Column) -> Column:
        return F.get(long_array(self.owners), slot).cast("int")

    def first_places(self, loads: SlotLoads) -> tuple[int, ...]:
        """Where each slot's rows begin when a shard lays its slots end to end."""
        used = [0] * self.shards
        places = []
        for slot, shard in enumerate(self.owners):
            places.append(used[shard])
            used[shard] += loads.rows[slot]
        return tuple(places)

    def save(self, spark: SparkSession, root: str) -> None:
        """Store this version below ``root``; a version that is there already is never overwritten."""
        slot = F.col("id").cast("int")
        table = spark.range(0, len(self.owners), 1, 1).select(slot.alias("slot"), self.shard_of(slot).alias("shard"), F.lit(self.shards).alias("shards"))
        table.write.parquet(f"{root}/version={self.version}")

    @classmethod
    def load(cls, spark: SparkSession, root: str, version: int) -> SlotMap:
        rows = spark.read.parquet(f"{root}/version={version}").orderBy("slot").collect()
        return cls(version, rows[0]["shards"], tuple(r["shard"] for r in rows))


def place_in_shards(records: DataFrame, slot: Column, loads: SlotLoads, slot_map: SlotMap, order: list[Column]) -> DataFrame:
    """Add ``shard`` and ``place``, the record's number inside its shard, gapless from 0.

    Numbers are counted slot by slot, so no task ever holds a whole shard.
    Existing columns of these names are replaced.
    """
    number = F.row_number().over(Window.partitionBy("_slot").orderBy(*order))
    placed = records.withColumn("_slot", slot).withColumn("place", F.get(long_array(slot_map.first_places(loads)), F.col("_slot")) + number - 1)
    return placed.withColumn("shard", slot_map.shard_of(F.col("_slot"))).drop("_slot")

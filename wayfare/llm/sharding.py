"""Sharding over fixed virtual slots, with a versioned map from slots to shards.

Records hash into a fixed number of slots. Only the slots' total bytes decide
which shard a slot belongs to, so placing a corpus or rebalancing it edits a
map of a few thousand rows and never looks at single records.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.session import fresh_dir, stored

SLOTS = 4096
RECORD_BYTES = 8

MAP_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType()),
    T.StructField("virtual_slot", T.IntegerType()),
    T.StructField("shard", T.IntegerType()),
])


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text, null as none, plus 8) and ``virtual_slot`` from id and size.

    The size takes part in the hash so that rows sharing an id, or having
    none, still spread over the slots.
    """
    return docs.withColumns({
        "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_BYTES,
        "virtual_slot": F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(slots)).cast("int"),
    })


def slot_sizes(slotted: DataFrame) -> dict[int, int]:
    """Bytes per slot: at most as many entries as there are slots."""
    rows = slotted.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()
    return {r["virtual_slot"]: r["bytes"] for r in rows}


def rebalance(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """Return a slot-to-shard map with near-equal bytes, changing ``current`` as little as that allows.

    Slots keep their shard unless it is gone or too full; such a shard gives
    up its smallest slots for as long as it stays at the mean. The freed slots
    go, largest first, to the shard that is lightest by then.
    """
    mean = sum(sizes.values()) / shards
    load = dict.fromkeys(range(shards), 0)
    members: dict[int, list[int]] = {s: [] for s in load}
    free = []
    for slot in sorted(sizes):
        shard = (current or {}).get(slot)
        if shard in load:
            load[shard] += sizes[slot]
            members[shard].append(slot)
        else:
            free.append(slot)
    for shard, own in members.items():
        for slot in sorted(own, key=lambda s: (sizes[s], s)):
            if load[shard] - sizes[slot] < mean:
                break
            load[shard] -= sizes[slot]
            free.append(slot)
            own.remove(slot)
    placed = {slot: shard for shard, own in members.items() for slot in own}
    heap = [(size, shard) for shard, size in load.items()]
    heapq.heapify(heap)
    for slot in sorted(free, key=lambda s: (-sizes[s], s)):
        size, shard = heapq.heappop(heap)
        placed[slot] = shard
        heapq.heappush(heap, (size + sizes[slot], shard))
    return placed


def save_map(spark: SparkSession, path: str, version: int, placed: dict[int, int]) -> DataFrame:
    """Append one version of the map to the table at ``path`` and return that version."""
    rows = [(version, slot, shard) for slot, shard in sorted(placed.items())]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return load_map(spark, path, version)


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema(MAP_SCHEMA).parquet(path).where(F.col("version") == version)


def write_shards(docs: DataFrame, shards: int, path: str, slots: int = SLOTS) -> DataFrame:
    """Write all documents under ``path/records``, a folder per shard, and return them read back.

    Every row is kept, with its columns as they are, its ``size`` and its
    ``virtual_slot``; a column of ``docs`` that has one of these names, or
    ``shard``, is replaced. The map is version 1 of the table ``path/map``. An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    slotted = with_slots(docs.drop("shard"), slots)
    placed = save_map(spark, f"{path}/map", 1, rebalance(slot_sizes(slotted), shards))
    placed = placed.select("virtual_slot", "shard")
    # The map has at most one row a slot, so its size is bounded whatever the corpus.
    out = slotted.join(F.broadcast(placed), "virtual_slot").hint("rebalance", "shard")
    out.write.partitionBy("shard").parquet(f"{path}/records")
    return spark.read.schema(out.schema).parquet(f"{path}/records")


def positions(records: DataFrame) -> DataFrame:
    """Number the records of every shard from 0, in the order of their slots and, within a slot, of their ids.

    Numbering happens slot by slot; only the slots' row counts are added up
    across a shard.
    """
    counts = records.groupBy("shard", "virtual_slot").agg(F.count(F.lit(1)).alias("rows"))
    before = counts.selectExpr(
        "shard", "virtual_slot",
        "sum(rows) over (partition by shard order by virtual_slot) - rows as before")
    before = stored(before, "slot-offsets")
    names = ", ".join(c for c in records.columns if c not in ("shard", "virtual_slot"))
    numbered = records.selectExpr(
        "*", f"row_number() over (partition by shard, virtual_slot order by {names}) - 1 as within")
    return (numbered.join(F.broadcast(before), ["shard", "virtual_slot"])
            .withColumn("position", F.col("before") + F.col("within")).drop("before", "within"))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Shard ``docs`` into a fresh folder of the shared work root and return the records."""
    return write_shards(docs, shards, fresh_dir(docs.sparkSession, "shards"))

"""Shards of near-equal size through fixed virtual slots.

Every record hashes into one of a few thousand slots for good.  Shards own
slots, not records: a small, versioned slot-to-shard map says which.  To
rebalance, a new version of the map moves some slots; no record is hashed
again, and any earlier version can still be read.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared import stored, work_dir

SLOTS = 4096


def slot_rows(docs: DataFrame, id_col: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32`` and ``virtual_slot`` of every row.

    Size is the text's UTF-8 bytes plus 1, so a null text has size 1.  A null
    id falls into the slot of the hash of nothing.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(id_col), (F.octet_length(body) + 1).cast("long").alias("size"),
                       F.crc32(body.cast("binary")).alias("text_crc32"),
                       F.pmod(F.xxhash64(F.col(id_col)), F.lit(slots)).cast("int").alias("virtual_slot"))


def rebalance(slot_bytes: dict[int, int], shards: int, owners: dict[int, int] | None = None,
              tolerance: float = 0.001) -> dict[int, int]:
    """Assign slots to shards so that bytes are near equal.

    Slots that already have an owner below ``shards`` stay unless their shard
    is more than ``tolerance`` above the mean; then its smallest slots move.
    Free slots go, largest first, to the emptiest shard.  The inputs have one
    entry a slot, a few thousand however large the data.
    """
    kept = {s: o for s, o in (owners or {}).items() if o < shards}
    load = [0] * shards
    for s, o in kept.items():
        load[o] += slot_bytes.get(s, 0)
    limit = sum(slot_bytes.values()) / shards * (1 + tolerance)
    for s in sorted(kept, key=lambda s: (slot_bytes.get(s, 0), s)):
        if load[kept[s]] > limit and slot_bytes.get(s, 0):
            load[kept[s]] -= slot_bytes[s]
            del kept[s]
    heap = [(b, i) for i, b in enumerate(load)]
    heapq.heapify(heap)
    for s in sorted(set(slot_bytes) - set(kept), key=lambda s: (-slot_bytes[s], s)):
        b, i = heapq.heappop(heap)
        kept[s] = i
        heapq.heappush(heap, (b + slot_bytes[s], i))
    return kept


def save_map(spark: SparkSession, path: str, version: int, owners: dict[int, int]) -> DataFrame:
    """Write one version of the map below ``path`` and read it back."""
    rows = json.dumps([{"virtual_slot": s, "shard": o} for s, o in sorted(owners.items())])
    table = spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows), "array<struct<virtual_slot:int,shard:int>>")))
    table.write.parquet(f"{path}/version={version}")
    return read_map(spark, path, version)


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{path}/version={version}")


def assign(docs: DataFrame, shards: int, map_path: str | None = None, id_col: str = "doc_id",
           text: str = "text", slots: int = SLOTS) -> DataFrame:
    """Put every row into one of ``shards`` shards of near-equal bytes.

    Returns the id, ``size``, ``text_crc32``, ``shard``, ``slot`` (the row's
    place in its shard, from 0 without gaps) and ``virtual_slot``.  Version 0
    of the map deals slots out in turn; version 1 moves slots until the
    shards' bytes are near equal.  Repeated rows each get a place; an empty
    table gives no rows.
    """
    spark = docs.sparkSession
    rows = stored(slot_rows(docs, id_col, text, slots), "slot-rows")
    # One row a slot: bounded by the number of slots.
    counts = {r["virtual_slot"]: r for r in rows.groupBy("virtual_slot")
              .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()}
    path = map_path or work_dir(spark, "slot-map")
    first = {s: s % shards for s in range(slots)}
    save_map(spark, path, 0, first)
    slot_bytes = {s: int(counts[s]["bytes"]) if s in counts else 0 for s in range(slots)}
    owners = save_map(spark, path, 1, rebalance(slot_bytes, shards, first))

    # Rows before a slot within its shard, over the small slot table.
    per_slot = rows.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("rows")).join(owners, "virtual_slot")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slot.select("virtual_slot", "shard",
                              F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(id_col, "text_crc32")) - 1
    return (rows.withColumn("place", place).join(F.broadcast(offsets), "virtual_slot")
            .select(id_col, "size", "text_crc32", "shard",
                    (F.col("offset") + F.col("place")).cast("long").alias("slot"), "virtual_slot"))

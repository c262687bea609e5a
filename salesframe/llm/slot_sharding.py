"""Sharding a corpus over fixed virtual slots.

Records are hashed into thousands of slots once and for all. A small map says
which shard holds each slot. The map is balanced by the bytes per slot; when
data grows or shards are added, a new version moves as few slots as it can, and
readers of older versions still find every record.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.sources.tables import new_output_dir, write_table

SLOTS = 8192
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16
#: Slots are cut into so many parts to number their records in parallel.
SLOT_PARTS = 16


def balanced_map(slot_bytes: Sequence[int], shards: int) -> list[int]:
    """A shard for every slot: the heaviest slots first, each to the lightest shard."""
    loads = [(0, s) for s in range(shards)]
    placed = [0] * len(slot_bytes)
    for slot in sorted(range(len(slot_bytes)), key=lambda k: (-slot_bytes[k], k)):
        load, shard = loads[0]
        placed[slot] = shard
        heapq.heapreplace(loads, (load + slot_bytes[slot], shard))
    return placed


def rebalanced_map(slot_map: Sequence[int], slot_bytes: Sequence[int], shards: int) -> list[int]:
    """``slot_map`` edited for ``shards`` shards: slots move only from shards above the mean load.

    A shard number from ``shards`` on is given up, so all of its slots move. The
    slots that move go to the lightest shards, heaviest first.
    """
    share = sum(slot_bytes) / shards
    held: dict[int, list[int]] = {}
    for slot, shard in enumerate(slot_map):
        held.setdefault(shard, []).append(slot)
    edited, moving, loads = list(slot_map), [], []
    for shard in {*range(shards), *held}:
        load = 0
        for slot in sorted(held.get(shard, []), key=lambda k: (-slot_bytes[k], k)):
            if shard >= shards or load and load + slot_bytes[slot] > share:
                moving.append(slot)
            else:
                load += slot_bytes[slot]
        if shard < shards:
            loads.append((load, shard))
    heapq.heapify(loads)
    for slot in sorted(moving, key=lambda k: (-slot_bytes[k], k)):
        load, shard = loads[0]
        edited[slot] = shard
        heapq.heapreplace(loads, (load + slot_bytes[slot], shard))
    return edited


def store_map(spark: SparkSession, slot_map: Sequence[int], version: int, path: str) -> DataFrame:
    """Write one version of a map (version, virtual_slot, shard) to the new folder ``path``."""
    shard = F.element_at(F.lit(list(slot_map)), (F.col("id") + 1).cast("int"))
    rows = spark.range(len(slot_map)).select(
        F.lit(version).alias("version"), F.col("id").cast("int").alias("virtual_slot"), shard.alias("shard")
    )
    return write_table(rows, path)


def shard_documents(docs: DataFrame, shards: int, map_path: str | None = None) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text) into one of ``shards`` shards of nearly equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32,
    virtual_slot, shard, and slot: the record's place in its shard, without gaps
    from 0. A null text counts as empty. Rows with equal doc_id, or none, share a
    virtual slot. The slot map is stored as version 1 in ``map_path``, or in a new
    folder under the shared checkpoint folder.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    key = F.xxhash64("doc_id")
    records = docs.select(
        "doc_id",
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(key, F.lit(SLOTS)).cast("int").alias("virtual_slot"),
        F.pmod(F.shiftright(key, 32), F.lit(SLOT_PARTS)).cast("int").alias("part"),
    )
    parts = write_table(
        records.groupBy("virtual_slot", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("records")),
        new_output_dir(spark, "slot_sharding/parts"),
    )
    slot_bytes = [0] * SLOTS
    for row in parts.groupBy("virtual_slot").agg(F.sum("bytes").alias("bytes")).collect():
        slot_bytes[row.virtual_slot] = row.bytes
    slot_map = store_map(
        spark, balanced_map(slot_bytes, shards), 1, map_path or new_output_dir(spark, "slot_sharding/map")
    )
    before = Window.partitionBy("shard").orderBy("virtual_slot", "part").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        parts.join(F.broadcast(slot_map.drop("version")), "virtual_slot")
        .withColumn("first", F.coalesce(F.sum("records").over(before), F.lit(0)))
        .select("virtual_slot", "part", "shard", "first")
    )
    within = Window.partitionBy("virtual_slot", "part").orderBy("doc_id", "text_crc32", "size")
    return (
        records.withColumn("number", F.row_number().over(within) - 1)
        .join(F.broadcast(places), ["virtual_slot", "part"])
        .select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("first") + F.col("number")).alias("slot"))
    )

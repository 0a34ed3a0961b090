"""Deals documents out to shards of nearly equal size through fixed virtual slots.

A document's hash names one of ``SLOTS`` virtual slots for good. Bytes and rows are summed
per slot, and a map from slot to shard, stored with a version, evens out the shards'
bytes. Rebalancing edits that map: slots move, documents are never hashed anew. The map
has a fixed number of rows, so the driver plans it and every task gets all of it.

Defined results for odd input: a null text counts like an empty one; rows equal in id and
text share a slot; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vacancyscope.llm.stages import table
from vacancyscope.session import work_dir

SLOTS = 8192
#: Bytes that each record takes beside its text.
RECORD_BYTES = 8
_MAP = "slot int, slot_bytes long, slot_rows long, shard int, rows_before long"


@dataclass(frozen=True)
class Slot:
    slot: int
    size: int
    rows: int
    shard: int | None = None


def plan_shards(slots: list[Slot], shards: int) -> list[Slot]:
    """Give each slot a shard so that sizes come out nearly equal.

    Slots that have a shard keep it unless the shard is gone or moving the slot evens
    out the fullest and the emptiest shard; the others go, largest first, to whichever
    shard is emptiest.
    """
    held: dict[int, list[Slot]] = {s: [] for s in range(shards)}
    free = []
    for slot in slots:
        (held[slot.shard] if slot.shard in held else free).append(slot)
    load = {s: sum(x.size for x in own) for s, own in held.items()}
    queue = [(size, s) for s, size in load.items()]
    heapq.heapify(queue)
    for slot in sorted(free, key=lambda x: (-x.size, x.slot)):
        size, s = queue[0]
        heapq.heapreplace(queue, (size + slot.size, s))
        held[s].append(replace(slot, shard=s))
        load[s] += slot.size
    while True:
        full, empty = max(load, key=load.get), min(load, key=load.get)
        gap = load[full] - load[empty]
        movable = [x for x in held[full] if 0 < x.size < gap]
        if not movable:
            return sorted((x for own in held.values() for x in own), key=lambda x: x.slot)
        best = min(movable, key=lambda x: (abs(gap - 2 * x.size), x.slot))
        held[full].remove(best)
        held[empty].append(replace(best, shard=empty))
        load[full] -= best.size
        load[empty] += best.size


def store_map(spark: SparkSession, slots: list[Slot], folder: str, version: int) -> DataFrame:
    """Add one version of the slot map to ``folder``: slot, bytes, rows, shard, and how many rows of the
    shard lie in earlier slots."""
    seen: dict[int, int] = {}
    rows = []
    for x in slots:
        rows.append((x.slot, x.size, x.rows, x.shard, seen.get(x.shard, 0)))
        seen[x.shard] = seen.get(x.shard, 0) + x.rows
    path = f"{folder.rstrip('/')}/version={version}"
    spark.createDataFrame(rows, _MAP).coalesce(1).write.parquet(path)
    return spark.read.schema(_MAP).parquet(path)


def newest_map(spark: SparkSession, folder: str) -> tuple[int, DataFrame | None]:
    """Number and rows of the latest version in ``folder``; 0 and None before the first."""
    try:
        maps = spark.read.schema(f"{_MAP}, version int").parquet(folder)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None
    version = maps.agg(F.max("version")).first()[0]
    return (version, maps.where(F.col("version") == version)) if version else (0, None)


def _slotted(docs: DataFrame, keep: list[str]) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.struct(*keep).alias("doc"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(SLOTS)).cast("int").alias("slot"),
                       (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))


def slot_sizes(docs: DataFrame, current: DataFrame | None = None) -> list[Slot]:
    """Bytes and rows of each slot in use, with the shard that the map ``current`` gives it.

    Slots that are in the map but have no documents now keep their shard.
    """
    sums = _slotted(docs, ["doc_id"]).groupBy("slot").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    sums = sums.join(current.select("slot", "shard"), "slot", "full") if current else sums.withColumn("shard", F.lit(None))
    return [Slot(r["slot"], r["size"] or 0, r["rows"] or 0, r["shard"]) for r in sums.orderBy("slot").collect()]


def assign_shards(docs: DataFrame, keep: list[str], slot_map: DataFrame) -> DataFrame:
    """Each row's place: ``doc`` (a struct of the columns in ``keep``), size, text_crc32, virtual slot,
    shard, and position in the shard, counted from 0 without gaps."""
    order = Window.partitionBy("slot").orderBy("doc.doc_id", "text_crc32")
    return (_slotted(docs, keep).withColumn("place", F.row_number().over(order) - 1)
            .join(F.broadcast(slot_map), "slot")
            .select("doc", "size", "text_crc32", F.col("slot").alias("virtual_slot"), "shard",
                    (F.col("rows_before") + F.col("place")).alias("position")))


def shard_documents(docs: DataFrame, keep: list[str], shards: int = 24, maps: str | None = None) -> DataFrame:
    """Assign every row by a slot map for ``docs``.

    ``maps`` is the folder with the map's versions. Planning starts from the newest, so that few documents
    change their shard, and adds the next. By default a new folder gets a first version.
    """
    spark = docs.sparkSession
    folder = maps or work_dir(spark, "slot-maps")
    version, current = newest_map(spark, folder)
    return assign_shards(docs, keep, store_map(spark, plan_shards(slot_sizes(docs, current), shards), folder, version + 1))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document and its position there; shards are even in bytes."""
    return shard_documents(table(spark, data_dir, "documents"), ["doc_id"]).select(
        "doc.doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")

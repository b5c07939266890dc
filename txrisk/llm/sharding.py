"""Shards of near-equal size through a fixed set of virtual slots.

Every record hashes to one of a few thousand slots and stays there for good.
Which shard holds a slot is written in a small map. When shards fill unevenly,
or their number changes, a new version of the map moves as few slots as needed,
so most records stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.plans.workspace import run_dir

SLOTS = 4096
SHARDS = 8
TOLERANCE = 0.001


def slot_of(id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> Column:
    """A record's slot: a hash of its id, or of its text where it has no id."""
    key = F.when(F.col(id_col).isNotNull(), F.xxhash64(F.col(id_col))).otherwise(F.xxhash64(F.col(text_col)))
    return F.pmod(key, F.lit(slots)).cast("int")


def record_size(text_col: str = "text") -> Column:
    """UTF-8 bytes of the text (none for a null) and one for the record's end."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1


def slot_totals(docs: DataFrame, slots: int = SLOTS, id_col: str = "doc_id", text_col: str = "text") -> tuple[list[int], list[int]]:
    """Bytes and rows of every slot; the driver gets one row per slot, whatever the table's size."""
    rows = (
        docs.groupBy(slot_of(id_col, text_col, slots).alias("slot"))
        .agg(F.sum(record_size(text_col)).alias("size"), F.count("*").alias("n"))
        .collect()
    )
    sizes, counts = [0] * slots, [0] * slots
    for row in rows:
        sizes[row["slot"]], counts[row["slot"]] = row["size"], row["n"]
    return sizes, counts


def rebalance(slot_map: Sequence[int], sizes: Sequence[int], shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """Edit the map until the fullest and emptiest shard differ by at most ``tolerance`` of a mean shard.

    Each step moves one slot from the fullest to the emptiest shard: the one
    that comes closest to levelling the two. Slots of shards that no longer
    exist (``shards`` went down) are moved first. It stops early where no slot
    is small enough to help, as with one record larger than a shard.
    """
    slot_map = list(slot_map)
    load, held = [0] * shards, [set() for _ in range(shards)]
    homeless = []
    for slot, shard in enumerate(slot_map):
        if shard < shards:
            load[shard] += sizes[slot]
            held[shard].add(slot)
        else:
            homeless.append(slot)

    def put(slot: int, shard: int) -> None:
        slot_map[slot] = shard
        load[shard] += sizes[slot]
        held[shard].add(slot)

    for slot in sorted(homeless, key=lambda s: (-sizes[s], s)):
        put(slot, min(range(shards), key=lambda s: (load[s], s)))
    while True:
        full = max(range(shards), key=lambda s: (load[s], -s))
        empty = min(range(shards), key=lambda s: (load[s], s))
        gap = load[full] - load[empty]
        fitting = [s for s in held[full] if 0 < sizes[s] < gap]
        if gap <= tolerance * sum(load) / shards or not fitting:
            return slot_map
        slot = min(fitting, key=lambda s: (abs(2 * sizes[s] - gap), s))
        held[full].remove(slot)
        load[full] -= sizes[slot]
        put(slot, empty)


def _lookup(values: Sequence[int], slot: Column) -> Column:
    """``values[slot]`` as a constant array in the plan: no join, whatever columns the table has."""
    return F.element_at(F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>"), slot + 1)


def save_slot_map(spark: SparkSession, slot_map: Sequence[int], path: str, version: int) -> None:
    """Store the map as one version of the table at ``path``; a version is never overwritten."""
    slot = F.col("id").cast("int")
    rows = spark.range(0, len(slot_map), 1, 1).select(slot.alias("slot"), _lookup(slot_map, slot).cast("int").alias("shard"))
    rows.write.mode("errorifexists").parquet(f"{path}/version={version}")


def load_slot_map(spark: SparkSession, path: str, version: int | None = None) -> list[int]:
    """The map of the given version, or the latest."""
    table = spark.read.parquet(path)
    if version is None:
        version = table.agg(F.max("version")).first()[0]
    rows = table.where(F.col("version") == version).select("slot", "shard").collect()
    return [row["shard"] for row in sorted(rows)]


def shard_of(slot_map: Sequence[int], id_col: str = "doc_id", text_col: str = "text") -> Column:
    """The shard of a record under the given map."""
    return _lookup(slot_map, slot_of(id_col, text_col, len(slot_map))).cast("int")


def place_in_shard(slot_map: Sequence[int], counts: Sequence[int], slot_col: str, *order: str) -> Column:
    """A record's place in its shard, 0, 1, 2 and on, by slot and then by the columns of ``order``.

    The places before a slot are known from the slots' row counts, so rows are
    only numbered within a slot, never within a whole shard.
    """
    before, start = {}, []
    for slot, shard in enumerate(slot_map):
        start.append(before.get(shard, 0))
        before[shard] = start[-1] + counts[slot]
    within = F.row_number().over(Window.partitionBy(slot_col).orderBy(*order))
    return _lookup(start, F.col(slot_col)) + within - 1


def even_slot_map(spark: SparkSession, docs: DataFrame, shards: int = SHARDS, path: str | None = None) -> tuple[list[int], list[int]]:
    """Deal the slots out evenly, store that as version 1 and its rebalanced edit as version 2.

    Returns the edited map and the slots' row counts.
    """
    path = path or run_dir(spark, "slot_map")
    sizes, counts = slot_totals(docs)
    save_slot_map(spark, [slot % shards for slot in range(SLOTS)], path, 1)
    save_slot_map(spark, rebalance(load_slot_map(spark, path, 1), sizes, shards), path, 2)
    return load_slot_map(spark, path), counts


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard (0 to 7) with near-equal bytes per shard, and its place there.

    A null text counts as empty. Documents without an id are dealt by their
    text. An empty table gives an empty result.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    slot_map, counts = even_slot_map(spark, docs)
    # Texts are reduced to size and checksum before rows are numbered, so none is shuffled.
    rows = docs.select(
        "doc_id",
        record_size().alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        shard_of(slot_map).alias("shard"),
        slot_of().alias("virtual_slot"),
    )
    place = place_in_shard(slot_map, counts, "virtual_slot", "doc_id", "text_crc32")
    return rows.select("doc_id", "size", "text_crc32", "law", "shard", place.alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")

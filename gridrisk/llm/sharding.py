"""Shards of near-equal bytes by sampled splitters.

A sample of keys, drawn with chances in proportion to record size, gives splitters that cut
the key space into many ranges of like size. The ranges are then measured exactly. An overfull
range is subdivided by key; only a key that is too large by itself is subdivided by record id.
The pieces are dealt to the shards, largest first, each to the shard with the fewest bytes so
far. So records with equal keys stay in one shard, unless they fill a good part of one.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridrisk.llm.common import count_below, long_array, stored

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 8
#: Share of a shard beyond which a range is overfull, and the share its pieces aim at. A key
#: with more than a piece's share is subdivided.
OVERFULL, PIECE = 1 / 4, 1 / 16


def splitters(records: DataFrame, ranges: int) -> list[int]:
    """Boundaries of at most ``ranges`` key ranges of like size, from a size-weighted sample.

    ``records`` has ``key``, ``id`` and ``size``. The sample holds about
    SAMPLES_PER_RANGE keys for each range, however large the table is.
    """
    total = records.agg(F.sum("size")).first()[0] or 1
    chance = F.pmod(F.xxhash64("id", "key"), F.lit(1 << 40)) / float(1 << 40)
    drawn = records.where(chance * total < F.col("size") * (ranges * SAMPLES_PER_RANGE))
    cuts = [i / ranges for i in range(1, ranges)]
    found = drawn.agg(F.percentile_approx("key", cuts, 20 * ranges)).first()[0] if cuts else []
    return sorted(set(found or []))


def deal(sizes: list[int], shards: int) -> list[int]:
    """Shard of each piece: the largest first, to the shard with the fewest bytes."""
    heap, out = [(0, s) for s in range(shards)], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, shard = heapq.heappop(heap)
        out[i] = shard
        heapq.heappush(heap, (load + sizes[i], shard))
    return out


def assign_shards(records: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in its shard).

    ``records`` has ``id`` (long), ``key`` (long, equal for records to keep together) and
    ``size`` (bytes, positive); other columns are carried. It is read several times and must
    give the same rows each time: pass a stored table. Null ids and repeated rows are placed
    like any other; an empty table gives an empty result. More shards than records leaves
    some shards empty.
    """
    bounds = splitters(records, shards * RANGES_PER_SHARD)
    ranged = records.withColumn("_range", count_below(bounds, F.col("key")))
    bytes_in = {r["_range"]: r["bytes"] for r in ranged.groupBy("_range").agg(F.sum("size").alias("bytes")).collect()}
    share = sum(bytes_in.values()) / shards
    overfull = [r for r, b in bytes_in.items() if b > share * OVERFULL]
    by_key = ranged.where(F.col("_range").isin(overfull)).groupBy("_range", "key").agg(F.sum("size").alias("bytes"))
    large = by_key.where(F.col("bytes") > share * PIECE).collect() if overfull else []  # at most shards / PIECE keys
    for r in large:
        bytes_in[r["_range"]] -= r["bytes"]
    parts = lambda size: max(1, math.ceil(size / (share * PIECE)))
    pieces = [parts(bytes_in[r]) if r in overfull else 1 for r in range(len(bounds) + 1)] + [parts(r["bytes"]) for r in large]
    first = [0]
    for n in pieces:
        first.append(first[-1] + n)
    own = F.array_position(long_array([r["key"] for r in large]), F.col("key"))
    group = F.when(own > 0, len(bounds) + own).otherwise(F.col("_range")).cast("int")
    within = F.pmod(F.when(own > 0, F.xxhash64("id", F.lit("piece"))).otherwise(F.xxhash64("key")), F.get(long_array(pieces), group))
    placed = ranged.withColumn("_piece", F.get(long_array(first), group) + within)
    measured = {r["_piece"]: r for r in placed.groupBy("_piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()}
    shard_of = deal([measured[p]["bytes"] if p in measured else 0 for p in range(first[-1])], shards)
    filled, start = [0] * shards, []
    for p, s in enumerate(shard_of):
        start.append(filled[s])
        filled[s] += measured[p]["n"] if p in measured else 0
    order = Window.partitionBy("_piece").orderBy("key", "id")
    return placed.select(
        *records.columns,
        F.get(long_array(shard_of), F.col("_piece")).cast("int").alias("shard"),
        (F.get(long_array(start), F.col("_piece")) + F.row_number().over(order) - 1).alias("slot"))


def record_sizes(documents: DataFrame) -> DataFrame:
    """What sharding needs of each document: id, key (of its text), size (UTF-8 bytes plus 16)
    and the text's crc32. A null text counts as no bytes."""
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return documents.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64(raw).alias("key"),
                            (F.octet_length(raw) + 16).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"))


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """Placement of every document: id, key, size, text_crc32, shard, slot."""
    return assign_shards(stored(record_sizes(documents), "record-sizes"), shards)


def write_shards(documents: DataFrame, shards: int, folder: str) -> DataFrame:
    """Write the documents as ``folder/shard=N`` in slot order; returns their placement.

    Repeated (doc_id, text) rows are written once for each slot they fill.
    """
    placed = stored(shard_documents(documents, shards), "shards")
    copies = Window.partitionBy("id", "key").orderBy("slot", "shard")
    numbered = placed.withColumn("_copy", F.row_number().over(copies)).select(F.col("id").alias("_id"), F.col("key").alias("_key"), "_copy", "shard", "slot")
    rows = documents.drop("shard", "slot").withColumns({"_id": F.col("doc_id").cast("long"), "_key": F.xxhash64(F.coalesce(F.col("text"), F.lit("")).cast("binary"))})
    rows = rows.withColumn("_copy", F.row_number().over(Window.partitionBy("_id", "_key").orderBy(F.lit(0))))
    same = rows["_id"].eqNullSafe(numbered["_id"]) & (rows["_key"] == numbered["_key"]) & (rows["_copy"] == numbered["_copy"])
    out = rows.join(numbered, same).drop("_id", "_key", "_copy")
    out.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
    return placed

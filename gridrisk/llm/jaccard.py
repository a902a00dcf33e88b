"""Similarity join of documents on their word 5-grams (Jaccard).

Documents with equal shingle sets form one node. Nodes meet in tiles: for each of BANDS
groups of ROWS min-hash functions, nodes with the same minima share a tile; a pair at the
threshold meets in none with a chance below 1e-8. Within a tile only sets of compatible
sizes are compared. Hashed bitmaps go first: the bits in which two bitmaps differ bound the
overlap of the sets from above. Pairs that pass are intersected exactly.

Only groups are asked for, so a few rounds first compare the nodes of each tile with one of them.
Many texts that share a long passage, but are not alike, are still apart then. Two alike sets
must share one of the rarest quarter of their shingles, which such a passage does not hold; so
the remaining nodes are paired by these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridrisk.llm.common import sent_if_small, ship_package, slices, stored, text_buffer, text_or_empty
from gridrisk.llm.components import connected_components
from gridrisk.llm.rolling import BYTE_VALUES, Substrings, mixed

SHINGLE = 5
BANDS, ROWS = 36, 3
BITMAP_WORDS = 8
PERCENT = 75
NO_ID = (1 << 63) - 1
#: Rounds that compare the nodes of a tile with one of them, and bytes of text hashed at a time.
HEAD_ROUNDS = 2
PART = 250_000

_random = np.random.default_rng(7)
WORD_FACTORS = _random.integers(1, 1 << 63, SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)
MIN_HASH_FACTORS = _random.integers(1, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
#: Byte values with A-Z read as a-z; white space separates words.
FOLDED = BYTE_VALUES.copy()
FOLDED[65:91] = FOLDED[97:123]
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text in a byte buffer. A text of fewer than
    SHINGLE words has one shingle, its whole word sequence; one without words has none."""
    inside = ~IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = inside[begins]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[offsets[1:][offsets[:-1] < offsets[1:]] - 1] = inside[offsets[1:][offsets[:-1] < offsets[1:]] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    words = Substrings(data, FOLDED).hashes(starts, ends)
    grams = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
    for k in range(SHINGLE):
        grams += words[k:k + len(grams)] * WORD_FACTORS[k]
    grams = mixed(grams)
    bounds = np.searchsorted(starts, offsets).tolist()
    out = []
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= SHINGLE:
            out.append(np.unique(grams[a:b - SHINGLE + 1]))
        elif b > a:
            out.append(mixed((words[a:b] * WORD_FACTORS[:b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def signature(shingles: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Node id of a set, its hashed bitmap and its tile keys."""
    node = int(mixed(mixed(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles)))[0].astype(np.int64))
    bits = np.zeros(BITMAP_WORDS * 64, bool)
    bits[(shingles % np.uint64(len(bits))).astype(np.int64)] = True
    least = np.full(len(MIN_HASH_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 512):
        part = shingles[i:i + 512] ^ (shingles[i:i + 512] >> np.uint64(32))
        np.minimum(least, (MIN_HASH_FACTORS[:, None] * part).min(1), out=least)
    keys = mixed((least.reshape(BANDS, ROWS) * WORD_FACTORS[:ROWS]).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
    return node, np.packbits(bits, bitorder="little").view(np.int64), keys.view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", PART):
            sets = shingle_sets(*text_buffer(part.column("text")))
            rows = [signature(s) for s in sets]
            longs = lambda values: pa.array([v.tolist() for v in values], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"), pa.array([r[0] for r in rows], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 longs([r[1] for r in rows]), longs([r[2] for r in rows])], ["doc_id", "text_hash", "node", "n", "bitmap", "tiles"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", PART):
            sets = shingle_sets(*text_buffer(part.column("text")))
            yield pa.RecordBatch.from_arrays([part.column("node"), pa.array([s.view(np.int64).tolist() for s in sets], pa.list_(pa.int64()))], ["node", "shingles"])


def shingle_table(wanted: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The shingle sets of the nodes in ``wanted``: node, shingles."""
    source = stored(nodes.join(wanted, "node", "left_semi").select("id", "text_hash", "node"), "needed-sets")
    return stored(docs.join(sent_if_small(source), ["id", "text_hash"]).select("node", "text").mapInArrow(_sets, "node long, shingles array<long>"), "shingle-sets")


def sharing_rare_shingles(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes in different components that may reach the threshold.

    With shingles in one order for all, rarest first, sets as alike as that share one among the
    first n - ceil(PERCENT % of n) + 1 of each. A shingle of one node only pairs nothing.
    """
    each = sets.select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count("*").alias("uses")).where("uses > 1")
    of_node = Window.partitionBy("node")
    first = F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1
    ranked = each.join(shared, "shingle").withColumns({"alone": F.col("n") - F.count("*").over(of_node), "rank": F.row_number().over(of_node.orderBy("uses", "shingle"))})
    rare = stored(ranked.where(F.col("rank") + F.col("alone") <= first).join(components, "node").select("node", "n", "shingle", "component"), "rare-shingles")
    other = rare.select("shingle", F.col("node").alias("b"), F.col("component").alias("component_b"), F.col("n").alias("n_b"))
    fits = (100 * F.least("n", "n_b") >= PERCENT * F.greatest("n", "n_b")) & (F.col("component") < F.col("component_b"))
    return rare.withColumnRenamed("node", "a").join(other, (rare["shingle"] == other["shingle"]) & fits).select("a", "b").distinct()


def similar(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, sets: DataFrame | None = None) -> DataFrame:
    """The pairs (a, b) of nodes whose sets reach the threshold.

    ``nodes`` has node, n, bitmap and the id and text_hash of the document whose text stands
    for the node. ``sets`` are those of :func:`shingle_table`, if they are at hand.
    """
    left, right = (nodes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("bitmap").alias(f"bits_{x}")) for x in "ab")
    sized = pairs.join(left, "a").join(right, "b")
    apart = sum((F.bit_count(F.get("bits_a", F.lit(i)).bitwiseXOR(F.get("bits_b", F.lit(i)))) for i in range(BITMAP_WORDS)), F.lit(0))
    enough = lambda overlap: 100 * overlap >= PERCENT * (F.col("n_a") + F.col("n_b") - overlap)
    total = F.col("n_a") + F.col("n_b")
    likely = stored(sized.where(enough(F.least("n_a", "n_b"))).where(enough(F.floor((total - apart) / 2))).select("a", "b", "n_a", "n_b"), "likely-pairs")
    if sets is None:
        sets = shingle_table(likely.select(F.col("a").alias("node")).union(likely.select("b")).distinct(), nodes, docs)
    left, right = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    exact = likely.join(left, "a").join(right, "b").where(enough(F.size(F.array_intersect("set_a", "set_b"))))
    return stored(exact.select("a", "b"), "similar-pairs")


def _key() -> dict[str, Column]:
    """What tells documents apart: their id (the highest long for null) and their text's hash."""
    return {"id": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "text_hash": F.xxhash64(text_or_empty())}


def _grouped(documents: DataFrame) -> DataFrame:
    """doc_id, text_hash and n (shingles) of every row, and for rows with words the
    component, a number of their group, and least, the smallest doc_id in it."""
    docs = ship_package(documents).select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"), *(c.alias(k) for k, c in _key().items()))
    signed = stored(docs.mapInArrow(_signed, "doc_id long, text_hash long, node long, n long, bitmap array<long>, tiles array<long>"), "signatures")
    worded = signed.where("n > 0")
    chosen = worded.groupBy("node").agg(F.min(F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text_hash", "n", "bitmap")).alias("first"))
    nodes = stored(chosen.select("node", "first.*"), "nodes")
    members = worded.select("node", F.explode("tiles").alias("tile")).distinct()
    heads = members.groupBy("tile").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head <> last").select("tile", "head")
    shared = stored(members.join(heads, "tile"), "tiles")
    links = similar(shared.where("node <> head").select(F.col("head").alias("a"), F.col("node").alias("b")).distinct(), nodes, docs)
    for turn in range(1, HEAD_ROUNDS + 1):
        joined = connected_components(links)
        placed = shared.select("tile", "node").join(joined, "node", "left").select("tile", "node", F.coalesce("component", "node").alias("component"))
        # Another node of each tile becomes its head; tiles of one component are done.
        drawn = F.min_by(F.struct("node", "component"), F.xxhash64("node", F.lit(turn))).alias("head")
        heads = placed.groupBy("tile").agg(drawn, F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("tile", "head")
        shared = stored(placed.join(heads, "tile"), "open-tiles")
        if turn < HEAD_ROUNDS:
            apart = shared.where(F.col("component") != F.col("head.component"))
            links = links.union(similar(apart.select(F.least("node", "head.node").alias("a"), F.greatest("node", "head.node").alias("b")).distinct(), nodes, docs))
    components = shared.select("node", "component").distinct()
    sets = shingle_table(components.select("node"), nodes, docs)
    groups = connected_components(links.union(similar(sharing_rare_shingles(sets, components), nodes, docs, sets)))

    grouped = nodes.select("node", "id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = grouped.groupBy("component").agg(F.min("id").alias("least"))
    named = grouped.join(least, "component").select("node", "component", F.when(F.col("least") < NO_ID, F.col("least")).alias("least"))
    return signed.select("doc_id", "text_hash", "node", "n").join(named, "node", "left").drop("node")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose shingle sets link them, directly or through others.

    Returns for every row doc_id, text_hash (xxhash64 of the text), n_shingles and
    component_id, the smallest doc_id of its group. Documents without words are linked with
    nothing, not even each other. Rows with a null doc_id take part and are grouped, but
    their id can't name a group unless it has no other.
    """
    return _grouped(documents).select("doc_id", "text_hash", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))


def one_of_each(documents: DataFrame) -> DataFrame:
    """Keep one row of each near-duplicate group, with its columns: one with the smallest
    doc_id, a null id only if the group has no other. Documents without words are all kept."""
    rows = _grouped(documents).where("n > 0").groupBy("component", F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text_hash").agg(F.count("*").alias("copies"))
    rows = stored(rows, "grouped-rows")
    first = rows.groupBy("component").agg(F.min(F.struct("id", "text_hash")).alias("first"))
    marked = rows.join(first, "component").withColumn("kept", F.col("first") == F.struct("id", "text_hash"))
    # Rows alike in id and text can't be told apart by their key, so one of them is taken.
    marked = stored(marked.where("not kept or copies > 1").select("id", "text_hash", "kept"), "surplus-rows")
    keyed = documents.withColumns({f"_{k}": c for k, c in _key().items()})
    key = lambda table: table.select(*(F.col(k).alias(f"_{k}") for k in ("id", "text_hash")))
    single = keyed.join(sent_if_small(key(marked)), ["_id", "_text_hash"], "left_anti")
    copied = keyed.join(sent_if_small(key(marked.where("kept"))), ["_id", "_text_hash"], "left_semi").dropDuplicates(["_id", "_text_hash"])
    return single.union(copied.select(*single.columns)).select(*documents.columns)

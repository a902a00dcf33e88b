"""Remove long byte strings that occur more than once in a corpus.

A window is a run of ``length`` bytes within a text. Every window names the least hash of the
32-byte strings inside it; neighbouring windows mostly name the same one, so the windows of
the corpus fall into few runs. Equal windows name equal strings, which lets most of the work
happen on runs:

1. a run whose 32-byte string is named by no other run holds no repeated window;
2. a run whose whole content occurs again holds only repeated windows;
3. only runs that share the string but not the content, at the edges of repeated passages,
   are cut into blocks of windows at equal distances from the string. The bytes common to a
   block's windows now name it, and the same two rules decide; what is still open is cut into
   single windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from gridrisk.llm.common import sent_if_small, ship_package, slices, stored, text_buffer, text_or_empty
from gridrisk.llm.rolling import Substrings

NAME = 32
#: Text bytes whose hashes a task holds at once; each takes some 150 bytes of memory. A longer
#: text is hashed in overlapping blocks of this size.
PART = 250_000
KEY = ["doc_key", "text_hash"]
#: Windows per block where runs are cut further; the last cut must be 1.
STEPS = (16, 1)
PIECE = "doc_key long, text_hash long, first int, last int, anchor int, name long, content long"
POSITION_BITS = np.uint64(28)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours: running minima from both ends of blocks."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    shaped = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(shaped, 1).reshape(-1)
    behind = np.minimum.accumulate(shaped[:, ::-1], 1)[:, ::-1].reshape(-1)
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of windows that name the same string: text number, first and last window start
    and start of the string in it, hash of the string and hash of the run's whole content."""
    starts = np.repeat(np.arange(len(offsets) - 1), np.maximum(np.diff(offsets) - length + 1, 0))
    if not len(starts):
        return {k: np.zeros(0, np.int64) for k in ("text", "first", "last", "anchor", "name", "content")}
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    windows = np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[:-1][starts]
    table = Substrings(data)
    at = np.arange(len(data) - NAME + 1)
    names = table.hashes(slice(0, len(at)), slice(NAME, len(data) + 1))
    order = (names >> POSITION_BITS << POSITION_BITS) | at.astype(np.uint64)
    named = sliding_minimum(order, length - NAME + 1)[windows]
    change = np.flatnonzero((named[1:] != named[:-1]) | (starts[1:] != starts[:-1])) + 1
    first = np.concatenate([[0], change])
    last = np.concatenate([change, [len(windows)]]) - 1
    text, a, b = starts[first], windows[first], windows[last]
    where = (named[first] & ((np.uint64(1) << POSITION_BITS) - np.uint64(1))).astype(np.int64)
    return {"text": text, "first": a - offsets[text], "last": b - offsets[text], "anchor": where - offsets[text], "name": names[where].view(np.int64), "content": table.hashes(a, b + length).view(np.int64)}


def blocks(data: np.ndarray, starts: np.ndarray, first: np.ndarray, last: np.ndarray, anchor: np.ndarray, length: int, step: int) -> dict[str, np.ndarray]:
    """Cut runs into blocks of up to ``step`` windows; ``starts`` holds each run's text start.

    Borders lie at multiples of ``step`` bytes before the run's string, so equal windows fall
    into blocks named by the same bytes. Returns the run of each block beside its piece.
    """
    near, far = anchor - last, anchor - first
    counts = far // step - near // step + 1
    run = np.repeat(np.arange(len(first)), counts)
    border = ((near // step)[run] + np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)) * step
    at, a, b = anchor[run], anchor[run] - np.minimum(border + step - 1, far[run]), anchor[run] - np.maximum(border, near[run])
    table, text = Substrings(data), starts[run]
    core = table.hashes(text + at - border, text + at - border - step + 1 + length)
    return {"run": run, "first": a, "last": b, "anchor": at, "name": core.view(np.int64), "content": table.hashes(text + a, text + b + length).view(np.int64)}


def _pieces(part: pa.RecordBatch, owner: np.ndarray, found: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [*(part.column(k).take(pa.array(owner)) for k in KEY), *(pa.array(found[k].astype(np.int32)) for k in ("first", "last", "anchor")), pa.array(found["name"]), pa.array(found["content"])],
        [*KEY, "first", "last", "anchor", "name", "content"])


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", PART):
                data, offsets = text_buffer(part.column("text"))
                if part.num_rows > 1:
                    found = window_runs(data, offsets, length)
                    yield _pieces(part, found["text"], found)
                    continue
                for start in range(0, max(len(data) - length + 1, 0), PART):
                    block = data[start:start + PART + length - 1]
                    found = window_runs(block, np.array([0, len(block)]), length)
                    found |= {k: found[k] + start for k in ("first", "last", "anchor")}
                    yield _pieces(part, found["text"], found)
    return run


def _cut_further(length: int, step: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", PART):
                data, offsets = text_buffer(part.column("text"))
                owner = np.repeat(np.arange(part.num_rows), pc.list_value_length(part.column("runs")).to_numpy(zero_copy_only=False))
                runs = part.column("runs").flatten().to_numpy(zero_copy_only=False)
                first = runs >> 32
                last, anchor = first + (runs >> 16 & 0xFFFF), first + (runs & 0xFFFF)
                if part.num_rows > 1:
                    found = blocks(data, offsets[owner], first, last, anchor, length, step)
                    yield _pieces(part, owner[found["run"]], found)
                    continue
                for start in range(0, len(data), PART):
                    here = np.flatnonzero((first >= start) & (first < start + PART))
                    if len(here):
                        near = data[start:int(last[here].max()) + length]
                        found = blocks(near, np.zeros(len(here), np.int64), *(x[here] - start for x in (first, last, anchor)), length, step)
                        found |= {k: found[k] + start for k in ("first", "last", "anchor")}
                        yield _pieces(part, np.zeros(len(found["run"]), np.int64), found)
    return run


def keyed(documents: DataFrame) -> DataFrame:
    """Each document as ``row``, beside doc_key (its id, or the lowest long for null) and text_hash."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    return ship_package(documents).select(F.struct("*").alias("row"), key.alias("doc_key"), F.xxhash64(text_or_empty()).alias("text_hash"))


def repeated_spans(documents: DataFrame, length: int) -> DataFrame:
    """Parts of each text covered by ``length``-byte strings that also start anywhere else.

    ``documents`` comes from ``keyed``; ``length`` is below 65,536. Returns doc_key, text_hash
    and spans, an array of separate byte ranges, each as start << 32 | end. Texts without
    repeats have no row.
    """
    whole_number = lambda c: F.col(c).cast("long")
    run = F.shiftleft(whole_number("first"), 32) + F.shiftleft(F.col("last") - F.col("first"), 16) + F.col("anchor") - F.col("first")
    texts = documents.select(*KEY, text_or_empty("row.text").alias("text"))
    pieces, found = texts.mapInArrow(_cut(length), PIECE), []
    for step in STEPS:
        marked = _marked(stored(pieces, "window-runs"))
        found.append(marked.where("whole"))
        edges = stored(marked.where("edge").groupBy(*KEY).agg(F.collect_set(run).alias("runs")), "edge-runs")
        pieces = texts.join(sent_if_small(edges), KEY).mapInArrow(_cut_further(length, step), PIECE)
    windows = stored(pieces.select(*KEY, "first", "last", "content"), "edge-windows")
    found.append(windows.join(windows.groupBy("content").count().where("count > 1"), "content"))
    span = F.shiftleft(whole_number("first"), 32) + F.col("last") + length
    spans = reduce(DataFrame.union, (f.select(*KEY, span.alias("span")) for f in found))
    return stored(spans.groupBy(*KEY).agg(F.collect_list("span").alias("spans")).withColumn("spans", _merged("spans")), "repeated-spans")


def _marked(pieces: DataFrame) -> DataFrame:
    """Pieces that may hold repeated windows: ``whole`` if all of them are, ``edge`` if the
    piece must be cut further. Of equal pieces only one is, for others to be compared with."""
    contents = pieces.groupBy("name", "content").agg(F.count("*").alias("copies"), F.min(F.struct(*KEY, "first")).alias("one"))
    kinds = contents.groupBy("name").agg(F.count("*").alias("kinds"))
    repeated = contents.join(kinds, "name").where("copies > 1 or kinds > 1")
    return stored(pieces.join(repeated, ["name", "content"]).select(*KEY, "first", "last", "anchor", (F.col("copies") > 1).alias("whole"), (
        (F.col("kinds") > 1) & ((F.col("copies") == 1) | (F.col("one") == F.struct(*KEY, "first")))).alias("edge")), "repeated-runs")


@F.arrow_udf(ArrayType(LongType()))
def _merged(spans: pa.Array) -> pa.Array:
    """Join the overlapping and touching spans of each row."""
    flat = spans.flatten().to_numpy(zero_copy_only=False)
    if not len(flat):
        return spans
    row = np.repeat(np.arange(len(spans)), pc.list_value_length(spans).to_numpy(zero_copy_only=False)) << 32
    start, end = row | flat >> 32, row | flat & 0xFFFFFFFF
    order = np.argsort(start)
    start, reach = start[order], np.maximum.accumulate(end[order])
    first = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]]))
    last = np.append(first[1:], len(start)) - 1
    joined = (start[first] & 0xFFFFFFFF) << 32 | reach[last] & 0xFFFFFFFF
    ends = np.cumsum(np.bincount(start[first] >> 32, minlength=len(spans)))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(joined))


def kept_bytes(text: bytes, spans: list[int] | None) -> bytes:
    """The bytes outside all spans."""
    borders = [0, *(x for s in spans or () for x in (s >> 32, s & 0xFFFFFFFF)), len(text)]
    return b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True))


CUT = StructType([StructField("kept", BinaryType()), *(StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans"))])


@F.arrow_udf(CUT)
def _cut_out(texts: pa.Array, spans: pa.Array) -> pa.Array:
    raw = [t.encode() for t in texts.to_pylist()]
    kept = [kept_bytes(t, s) for t, s in zip(raw, spans.to_pylist(), strict=True)]
    removed = pc.fill_null(pc.list_value_length(spans), 0).cast(pa.int64())
    size = np.array([len(t) for t in raw], np.int64)
    left = np.array([len(k) for k in kept], np.int64)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(size), pa.array(size - left), removed],
                                      ["kept", "n_bytes", "n_removed", "n_spans"])


def _with_cuts(documents: DataFrame, length: int) -> DataFrame:
    """Each document as ``row``, beside what :func:`remove_repeats` says of it as ``cut``."""
    docs = keyed(documents)
    with_spans = docs.join(sent_if_small(repeated_spans(docs, length), 200_000), KEY, "left")
    return with_spans.select("row", _cut_out(text_or_empty("row.text"), "spans").alias("cut"))


def remove_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte out that lies in a string of ``length`` bytes which starts anywhere else
    too, in the same text or another.

    Returns every row with its columns and ``cut`` (which replaces a column of that name): kept
    (binary, as a cut can fall inside a character), n_bytes, n_removed and n_spans (removed
    runs). Null texts count as empty; texts shorter than ``length`` stay whole; of equal long
    texts nothing stays. Texts of any length are hashed in blocks.
    """
    return _with_cuts(documents, length).select(*(F.col("row")[c].alias(c) for c in documents.columns if c != "cut"), "cut")


def without_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """Documents with the repeated strings cut out of their text, as UTF-8 (pieces of cut
    characters go too). Documents of which nothing stays are left out."""
    found = _with_cuts(documents, length).where("cut.n_removed = 0 or cut.n_removed < cut.n_bytes")
    valid = F.replace(F.make_valid_utf8(F.col("cut.kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    text = F.when(F.col("cut.n_removed") > 0, valid).otherwise(text_or_empty("row.text"))
    return found.select(*((text if c == "text" else F.col("row")[c]).alias(c) for c in documents.columns))

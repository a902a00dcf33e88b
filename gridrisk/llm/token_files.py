"""Token-id files: one wavelet matrix per shard of documents.

A wavelet matrix stores a sequence of token ids as one bit-plane per bit of an id, highest
first; after each plane the sequence is split stably into the ids with a 0 there and those
with a 1. With a directory of bit counts, one compressed file answers which token stands at
a position, how often a token occurs before a position and where it occurs, without
unpacking the ids.

The files are rows of a Parquet folder, one blob each, so any storage that Spark writes can
hold them: ``part`` and ``seq`` order the files, ``doc_ids`` and ``lengths`` (ids per
document, end id included) index the documents, ``tokens`` is the wavelet matrix.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridrisk.llm.bpe import SPLIT, BytePairCodec, byte_letters, share_file
from gridrisk.llm.common import slices, text_or_empty

#: White space without a break that the fast encoder still takes; it gives up on far longer runs.
LONG_RUN = 100_000

FILE_COLUMNS = "part int, seq int, n_tokens long, doc_ids array<long>, lengths array<int>, tokens binary"
MAGIC = b"WVM1"
BLOCK = 64  # bytes of a plane between two entries of its bit-count directory


class WaveletMatrix:
    """Succinct sequence of token ids below ``2 ** bits``."""

    def __init__(self, n: int, planes: list[np.ndarray]):
        self.n, self.planes = n, planes
        self.counts = [np.concatenate([[0], np.cumsum(np.add.reduceat(np.bitwise_count(p), np.arange(0, len(p), BLOCK), dtype=np.int64))])
                       if len(p) else np.zeros(1, np.int64) for p in planes]
        self.zeros = [n - int(c[-1]) for c in self.counts]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes = []
        for shift in range(bits - 1, -1, -1):
            ones = (ids >> shift & 1).astype(bool)
            planes.append(np.packbits(ones, bitorder="little"))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), planes)

    def to_bytes(self) -> bytes:
        packed = [pa.compress(p.tobytes(), codec="zstd", asbytes=True) for p in self.planes]
        return b"".join([MAGIC, struct.pack("<QB", self.n, len(packed)), struct.pack(f"<{len(packed)}Q", *map(len, packed)), *packed])

    @classmethod
    def from_bytes(cls, blob: bytes) -> WaveletMatrix:
        if blob[:4] != MAGIC:
            raise ValueError("not a wavelet matrix file")
        n, bits = struct.unpack_from("<QB", blob, 4)
        at, planes = 13 + 8 * bits, []
        for size in struct.unpack_from(f"<{bits}Q", blob, 13):
            raw = pa.decompress(blob[at:at + size], (n + 7) // 8, codec="zstd", asbytes=True) if n else b""
            planes.append(np.frombuffer(raw, np.uint8))
            at += size
        return cls(n, planes)

    def _ones_before(self, level: int, i: int) -> int:
        plane, whole = self.planes[level], i >> 3
        block = whole // BLOCK
        ones = int(self.counts[level][block]) + int(np.bitwise_count(plane[block * BLOCK:whole]).sum())
        return ones + (int(plane[whole]) & ((1 << (i & 7)) - 1)).bit_count() if i & 7 else ones

    def access(self, i: int) -> int:
        """The token id at position ``i``."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        token = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[i >> 3]) >> (i & 7) & 1
            ones = self._ones_before(level, i)
            i = self.zeros[level] + ones if bit else i - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, lo: int, hi: int) -> tuple[int, int]:
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._ones_before(level, lo), self._ones_before(level, hi)
            if token >> (len(self.planes) - 1 - level) & 1:
                lo, hi = self.zeros[level] + a, self.zeros[level] + b
            else:
                lo, hi = lo - a, hi - b
        return lo, hi

    def count(self, token: int, lo: int = 0, hi: int | None = None) -> int:
        """Occurrences of ``token`` at positions ``lo`` to ``hi``, ``hi`` excluded."""
        lo, hi = self._range(token, lo, self.n if hi is None else hi)
        return hi - lo

    def positions(self, token: int) -> np.ndarray:
        """All positions of ``token``, ascending: its run in the last plane, followed upwards."""
        lo, hi = self._range(token, 0, self.n)
        at = np.arange(lo, hi)
        for level in range(len(self.planes) - 1, -1, -1):
            if not len(at):
                break
            bit = token >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, bit, at - self.zeros[level] * bit)
        return at

    def _select(self, level: int, bit: int, k: np.ndarray) -> np.ndarray:
        """Positions of the k-th (from 0) bits equal to ``bit`` of a plane, for ascending ``k``."""
        counts = self.counts[level]
        before = counts if bit else np.minimum(np.arange(len(counts)) * BLOCK * 8, self.n) - counts
        block = np.searchsorted(before, k, side="right") - 1
        out = np.empty(len(k), np.int64)
        for b, start, end in zip(*_runs(block), strict=True):
            bits = np.unpackbits(self.planes[level][b * BLOCK:(b + 1) * BLOCK], bitorder="little")[:self.n - b * BLOCK * 8]
            out[start:end] = b * BLOCK * 8 + np.flatnonzero(bits == bit)[k[start:end] - before[b]]
        return out

    def to_array(self) -> np.ndarray:
        """All ids in order: each plane's stable split is undone, lowest plane first."""
        ids = np.zeros(self.n, np.uint32)
        for shift, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.n, bitorder="little").astype(bool)
            zeros, merged = self.n - int(np.count_nonzero(ones)), np.empty(self.n, np.uint32)
            merged[~ones], merged[ones] = ids[:zeros], ids[zeros:] | np.uint32(1 << shift)
            ids = merged
        return ids


def _runs(values: np.ndarray) -> tuple[list[int], list[int], list[int]]:
    cuts = np.flatnonzero(np.diff(values)) + 1
    starts = np.concatenate([[0], cuts])
    return values[starts].tolist(), starts.tolist(), np.concatenate([cuts, [len(values)]]).tolist()


def byte_level_encoder(definition: str) -> tuple[tiktoken.Encoding, int]:
    """An encoder for a byte-level BPE vocabulary in the tokenizers library's JSON, and its size.

    The merge order of such a vocabulary is its id order, which the encoder relies on.
    """
    spec, letters = json.loads(definition), byte_letters()
    ranks = {bytes(letters[c] for c in w): i for w, i in spec["model"]["vocab"].items()}
    merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    ids = [spec["model"]["vocab"][a + b] for a, b in merges]
    if ids != sorted(ids):
        raise ValueError("the vocabulary's ids don't follow its merges")
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return tiktoken.Encoding("shard", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens=added), 1 + max([*ranks.values(), *added.values()])


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 0, tokens_per_file: int = 4_000_000) -> DataFrame:
    """Encode every text, append ``end_id`` to each document and write wavelet matrix files.

    Documents are laid out in ascending ``doc_id`` (null first). A task closes a file at
    ``tokens_per_file`` ids, so its memory doesn't grow with its share of the documents.
    Null texts hold the end id only. Returns the files as read back from ``folder``.
    """
    name = share_file(documents, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(SparkFiles.get(name), encoding="utf-8") as f:
            definition = f.read()
        (encoder, size), patient = byte_level_encoder(definition), None
        bits, part, seq = max(1, int(size - 1).bit_length()), TaskContext.get().partitionId(), 0
        kind = np.uint16 if bits <= 16 else np.uint32
        doc_ids, ids, held = [], [], 0

        def file() -> pa.RecordBatch:
            blob = WaveletMatrix.build(np.concatenate(ids), bits).to_bytes()
            row = {"part": part, "seq": seq, "n_tokens": held, "doc_ids": doc_ids, "lengths": [len(x) for x in ids], "tokens": blob}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("seq", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("lengths", pa.list_(pa.int32())), ("tokens", pa.binary())]))

        for batch in batches:
            for few in slices(batch, "text"):
                for doc, text in zip(few.column("doc_id").to_pylist(), few.column("text").to_pylist(), strict=True):
                    doc_ids.append(doc)
                    if len(text) > LONG_RUN and re.search(rf"\s{{{LONG_RUN}}}", text):
                        patient = patient or BytePairCodec(definition)
                        found = patient.encode_batch([text])[0]
                    else:
                        found = encoder.encode_to_numpy(text, allowed_special="all")
                    ids.append(np.append(found, end_id).astype(kind))
                    held += len(ids[-1])
                    if held >= tokens_per_file:
                        yield file()
                        doc_ids, ids, held, seq = [], [], 0, seq + 1
        if doc_ids:
            yield file()

    ordered = documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, FILE_COLUMNS).write.parquet(folder)
    return documents.sparkSession.read.schema(FILE_COLUMNS).parquet(folder)


def read_documents(files: DataFrame) -> DataFrame:
    """Per document of the files: doc_id, start (ids of all documents before it), n_tokens
    and ids_crc32, the checksum of its ids as little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                ids = WaveletMatrix.from_bytes(row["tokens"].as_py()).to_array().astype("<u4")
                lengths = np.array(row["lengths"].as_py(), np.int64)
                ends = np.cumsum(lengths)
                crc = [zlib.crc32(ids[e - n:e]) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                k = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(k, row["part"].as_py(), np.int32)), pa.array(np.full(k, row["seq"].as_py(), np.int32)),
                     pa.array(row["doc_ids"].as_py(), pa.int64()), pa.array(ends - lengths), pa.array(lengths), pa.array(crc, pa.int64())],
                    ["part", "seq", "doc_id", "within", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("part", "seq", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("offset"))
    found = files.select("part", "seq", "doc_ids", "lengths", "tokens").mapInArrow(
        run, "part int, seq int, doc_id long, within long, n_tokens long, ids_crc32 long")
    return found.join(offsets, ["part", "seq"]).select("doc_id", (F.col("offset") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def count_token(files: DataFrame, token: int) -> DataFrame:
    """Occurrences of a token id per file, answered from the bit-planes: part, seq, occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [WaveletMatrix.from_bytes(blob.as_py()).count(token) for blob in batch.column("tokens")]
            yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("seq"), pa.array(counts, pa.int64())], ["part", "seq", "occurrences"])

    return files.select("part", "seq", "tokens").mapInArrow(run, "part int, seq int, occurrences long")

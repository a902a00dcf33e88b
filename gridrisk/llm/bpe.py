"""Byte-level byte-pair encoding and decoding, many short words at a time.

A text is cut into words by the tokenizer's split pattern. The distinct words not seen yet
are encoded together: words of equal length form a matrix of part ids and a matrix of the
ranks of adjacent parts. Each step finds every word's lowest rank, deletes the boundary
there and refreshes the ranks of the two neighbouring pairs, until no word has a known pair
left. Long words, where scanning for the minimum would cost a square, use a heap instead.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from gridrisk.llm.common import ship_package, slices, text_or_empty

SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
NO_PAIR = np.iinfo(np.int32).max
#: Longest word, in bytes, that is encoded by scanning its rank array.
SHORT_WORD = 48
#: Distinct words kept by a task before it starts a new dictionary.
KEPT_WORDS = 400_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable Latin-1
    characters stand for themselves, the other bytes take the code points from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCodec:
    """Encodes and decodes with a byte-level BPE vocabulary in the tokenizers library's JSON.

    Added tokens written out in a text become their own id, as the library does by default.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab = spec["model"]["vocab"]
        letters = byte_letters()
        self.bytes_of = {i: bytes(letters[c] for c in w) for w, i in vocab.items()}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: w.encode() for w, i in self.added.items()}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.base = 1 + max(self.bytes_of)
        keys = np.array([vocab[a] * self.base + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.rank_of_key = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.byte_id = np.zeros(256, np.int32)
        for c, b in letters.items():
            self.byte_id[b] = vocab[c]
        self.decimal = [str(i) for i in range(self.base)]
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.ids: list = []

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of parts; NO_PAIR where the vocabulary has no such merge."""
        wanted = left.astype(np.int64) * self.base + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.rank_of_key[at], NO_PAIR)

    def _encode_equal(self, words: list[bytes], length: int) -> list[list[int]]:
        """Encode words that all have ``length`` bytes."""
        parts = self.byte_id[np.frombuffer(b"".join(words), np.uint8).reshape(-1, length)]
        out: list = [None] * len(words)
        rows = np.arange(len(words))
        ranks = self.ranks(parts[:, :-1], parts[:, 1:])
        while len(rows):
            if parts.shape[1] == 1:
                done = np.ones(len(rows), bool)
            else:
                cut = ranks.argmin(1)
                lowest = ranks[np.arange(len(rows)), cut]
                done = lowest == NO_PAIR
            if done.any():
                for i, ids in zip(rows[done].tolist(), parts[done].tolist(), strict=True):
                    out[i] = ids
                if done.all():
                    break
                keep = ~done
                rows, parts, ranks, cut, lowest = rows[keep], parts[keep], ranks[keep], cut[keep], lowest[keep]
            n, width = parts.shape
            every = np.arange(n)
            kept = np.arange(width - 1)
            parts = np.take_along_axis(parts, kept + (kept > cut[:, None]), 1)
            parts[every, cut] = self.merged[lowest]
            kept = np.arange(width - 2)
            ranks = np.take_along_axis(ranks, kept + (kept >= cut[:, None]), 1)
            before = cut > 0
            ranks[every[before], cut[before] - 1] = self.ranks(parts[every[before], cut[before] - 1], parts[every[before], cut[before]])
            after = cut < width - 2
            ranks[every[after], cut[after]] = self.ranks(parts[every[after], cut[after]], parts[every[after], cut[after] + 1])
        return out

    def _encode_long(self, word: bytes) -> list[int]:
        """Encode one long word: a heap of pair ranks over a linked list of parts."""
        parts = self.byte_id[np.frombuffer(word, np.uint8)].tolist()
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        first = self.ranks(np.array(parts[:-1]), np.array(parts[1:])).tolist()
        known: dict[tuple[int, int], int] = dict(zip(zip(parts, parts[1:]), first))
        heap = [(r, i, parts[i], parts[i + 1]) for i, r in enumerate(first) if r != NO_PAIR]
        heapq.heapify(heap)

        def push(i: int, j: int) -> None:
            pair = (parts[i], parts[j])
            if pair not in known:
                known[pair] = int(self.ranks(np.array(pair[:1]), np.array(pair[1:]))[0])
            if known[pair] != NO_PAIR:
                heapq.heappush(heap, (known[pair], i, *pair))

        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue
            parts[i], parts[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
                push(i, after[i])
            if before[i] >= 0:
                push(before[i], i)
        return [p for p in parts if p >= 0]

    def _learn(self, words: list[str]) -> None:
        by_length: dict[int, list[tuple[int, bytes]]] = {}
        self.ids.extend([None] * len(words))
        for w in words:
            raw, at = w.encode(), self.index[w]
            if len(raw) > SHORT_WORD:
                self.ids[at] = self._encode_long(raw)
            else:
                by_length.setdefault(len(raw), []).append((at, raw))
        for length, group in by_length.items():
            for (at, _), ids in zip(group, self._encode_equal([raw for _, raw in group], length), strict=True):
                self.ids[at] = tuple(ids)

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text."""
        if len(self.index) > KEPT_WORDS:
            self._forget()
        plain: list[tuple[int, list[str] | int]] = []
        for k, text in enumerate(texts):
            if self.split_added and any(t in text for t in self.added):
                for piece in self.split_added.split(text):
                    plain.append((k, self.added[piece] if piece in self.added else SPLIT.findall(piece)))
            else:
                plain.append((k, SPLIT.findall(text)))
        new = set().union(*(p for _, p in plain if not isinstance(p, int))).difference(self.index)
        self.index.update(zip(new, range(len(self.ids), len(self.ids) + len(new))))
        self._learn(list(new))
        out: list[list[int]] = [[] for _ in texts]
        index, ids = self.index, self.ids
        for k, piece in plain:
            if isinstance(piece, int):
                out[k].append(piece)
            else:
                for w in piece:
                    out[k] += ids[index[w]]
        return out

    def decode(self, ids: list[int]) -> str:
        """Text of token ids, added tokens included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def comma_joined(codec: BytePairCodec, ids: list[int]) -> str:
    return ",".join(map(codec.decimal.__getitem__, ids))


def share_file(df: DataFrame, path: str) -> str:
    """Send a small file that the session's machine has to every executor; its name there."""
    ship_package(df)
    df.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def round_trip(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every text and decode it again: doc_id, text, token ids and the decoded text.

    ``tokenizer`` is the path of a byte-level BPE vocabulary. A null text counts as empty.
    Columns of the input other than ``doc_id`` and ``text`` are not read; repeated rows stay.
    """
    name = share_file(documents, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(SparkFiles.get(name), encoding="utf-8") as f:
            codec = BytePairCodec(f.read())
        for batch in batches:
            for part in slices(batch, "text"):
                ids = codec.encode_batch(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text"), pa.array(ids, pa.list_(pa.int32())),
                     pa.array(map(codec.decode, ids), pa.string())], ["doc_id", "text", "ids", "decoded"])

    return documents.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        run, "doc_id long, text string, ids array<int>, decoded string")


def digests(documents: DataFrame, tokenizer: str) -> DataFrame:
    """As ``round_trip``, but only counts and digests leave the tasks: doc_id, n_tokens,
    ids_sha256 (decimal ids joined by commas) and decoded_sha256 (UTF-8), in lowercase hex."""
    name = share_file(documents, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(SparkFiles.get(name), encoding="utf-8") as f:
            codec = BytePairCodec(f.read())
        sha = lambda raw: hashlib.sha256(raw).hexdigest()
        for batch in batches:
            for part in slices(batch, "text"):
                ids = codec.encode_batch(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(map(len, ids), pa.int64()),
                     pa.array([sha(comma_joined(codec, x).encode()) for x in ids], pa.string()),
                     pa.array([sha(codec.decode(x).encode()) for x in ids], pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

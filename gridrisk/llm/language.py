"""Language identification by prediction by partial matching over bytes.

Every language has a tree of byte contexts, up to three bytes deep, with the counts of the
bytes seen after each context. A byte's code length is that of its longest known context;
a byte not seen there costs an escape and is coded in the next shorter context, down to a
uniform code over all byte values. The counts stay frozen while texts are scored, so the
code lengths of all contexts are tabulated once and a text costs a few table reads a byte.
The language that gives the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from gridrisk.llm.common import return_memory, ship_package, slices, text_buffer, text_or_empty

DEPTH = 3
UNDETERMINED = "und"
FOUND = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])


class ContextTrees:
    """Frozen byte-context trees of several languages.

    ``grams`` has one row per language and run of four bytes seen in training (``lang``,
    ``gram`` as a big-endian integer, ``n``). Texts are padded by DEPTH zero bytes in front.
    """

    def __init__(self, grams: pd.DataFrame):
        self.languages = sorted(grams["lang"].unique())
        code, gram = grams["lang"].map({x: i for i, x in enumerate(self.languages)}).to_numpy(np.int64), grams["gram"].to_numpy(np.int64)
        window = np.stack([gram >> s & 255 for s in (24, 16, 8, 0)], 1)
        known = np.union1d(window, [0])
        #: Class of each byte: one for every byte seen in training, and the last for all others.
        self.byte_class = np.full(256, len(known), np.int64)
        self.byte_class[known] = np.arange(len(known))
        k = self.k = len(known) + 1
        window, n = self.byte_class[window], grams["n"].to_numpy(np.float32)
        languages = len(self.languages)
        # Code lengths in bits, [context, next byte class, language], from the empty context down.
        costs = np.full((1, k, languages), 8.0, np.float32)
        contexts = np.zeros((k,) * DEPTH, np.int32)
        for depth in range(DEPTH + 1):
            key = np.zeros(len(window), np.int64)
            for j in range(DEPTH - depth, DEPTH):
                key = key * k + window[:, j]
            seen, at = np.unique(key, return_inverse=True)
            count = np.zeros((len(seen), k, languages), np.float32)
            np.add.at(count, (at, window[:, DEPTH], code), n)
            total, kinds = count.sum(1, keepdims=True), (count > 0).sum(1, keepdims=True)
            if depth:
                digits = np.stack([seen // k ** j % k for j in range(depth - 1, -1, -1)], 1)
                shorter = contexts[(0,) * (DEPTH - depth + 1) + tuple(digits[:, 1:].T)] if depth > 1 else np.zeros(len(seen), np.int64)
                below = costs[shorter]
            else:
                below = costs
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log2((total + kinds) / np.maximum(kinds, 1)), 0.0)
                own = np.where(count > 0, np.log2((total + kinds) / count), below + escape)
            if not depth:
                costs = own
                continue
            # A context's row is found by its bytes; unknown contexts keep their suffix's row.
            first = len(costs)
            costs = np.concatenate([costs, own])
            wider = np.broadcast_to(contexts[(0,) * (DEPTH - depth + 1)] if depth > 1 else np.int32(0), (k,) * depth).copy()
            wider[tuple(digits.T)] = np.arange(first, first + len(seen))
            contexts[(0,) * (DEPTH - depth)] = wider
        self.contexts, self.costs = contexts.reshape(-1), costs.astype(np.float32)

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits each language needs for each text, [text, language]."""
        lengths = np.diff(offsets)
        out = np.zeros((len(lengths), len(self.languages)))
        full = np.flatnonzero(lengths)
        if not len(full):
            return out
        at = self.byte_class[data]
        back = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
        context = np.zeros(len(data), np.int64)
        for j in range(DEPTH, 0, -1):
            before = np.zeros_like(at)
            before[j:] = at[:-j] if len(at) > j else at[:0]
            context = context * self.k + np.where(back >= j, before, self.byte_class[0])
        bits = self.costs[self.contexts[context], at]
        out[full] = np.add.reduceat(bits, offsets[:-1][full], axis=0, dtype=np.float64)
        return out


def context_counts(labelled: DataFrame) -> DataFrame:
    """Counts of four-byte runs by language over the texts of ``labelled``: lang, gram, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                langs = np.array(part.column("lang").to_pylist(), object)
                for lang in sorted(set(langs)):
                    data, offsets = text_buffer(part.column("text").filter(pa.array(langs == lang)))
                    spaced = np.insert(data, np.repeat(offsets[:-1], DEPTH), 0).astype(np.int64)
                    if len(spaced) <= DEPTH:
                        continue
                    gram = spaced[:-3] << 24 | spaced[1:-2] << 16 | spaced[2:-1] << 8 | spaced[3:]
                    gram, n = np.unique(gram[spaced[3:] != 0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram), pa.array(n.astype(np.int64))], ["lang", "gram", "n"])

    return labelled.select("lang", text_or_empty().alias("text")).mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def train(labelled: DataFrame, rows_per_language: int = 1500) -> ContextTrees:
    """Fit the trees on at most about ``rows_per_language`` texts of each language.

    Rows are taken by a hash of their text, so the same table gives the same trees, and
    copies of a text are taken or left together. Rows without a language or text are skipped;
    if no others are left, the trees know no language.
    """
    labelled = ship_package(labelled).where("lang is not null and text is not null").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    share = F.lit(False)
    for lang, n in sizes.items():
        share = share | ((F.col("lang") == lang) & (draw < int(1_000_000 * min(1.0, rows_per_language / n))))
    trees = ContextTrees(context_counts(labelled.where(share)).toPandas())
    return_memory()
    return trees


def identify(documents: DataFrame, trees: ContextTrees) -> DataFrame:
    """All columns of ``documents`` plus ``lang_pred`` and ``score``.

    The prediction reads the whole text and nothing else. ``score`` is the winner's share of
    the languages' likelihoods with the evidence of each text tempered by the root of its
    length. A null text, or one without a letter, is 'und' with score 0, and so is every text
    if the trees know no language. Columns of these names in the input are replaced.
    """
    if not trees.languages:
        return documents.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = ship_package(documents).sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf(FOUND)
    def predict(texts: pa.Array) -> pa.Array:
        model, bits = shared.value, []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", 500_000):
            data, offsets = text_buffer(part.column("text"))
            bits.append(model.code_lengths(data, offsets) / np.sqrt(np.maximum(np.diff(offsets), 1))[:, None])
        bits = np.concatenate(bits) if bits else np.zeros((0, len(model.languages)))
        share = np.exp2(bits.min(1, keepdims=True) - bits)
        best = pa.array(model.languages, pa.string()).take(pa.array(bits.argmin(1)))
        return pa.StructArray.from_arrays([best, pa.array(1 / share.sum(1))], ["lang_pred", "score"])

    found = documents.withColumn("_found", predict(text_or_empty()))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return found.withColumns({
        "lang_pred": F.when(letters, F.col("_found.lang_pred")).otherwise(UNDETERMINED),
        "score": F.when(letters, F.col("_found.score")).otherwise(0.0),
    }).drop("_found")

"""Find benchmark passages in documents by winnowed fingerprints.

A benchmark window is a run of ten words (a shorter item is one window). For runs of n words
the hashes of all k-grams of words are taken, and of every n - k + 1 neighbouring hashes the
least one is kept. Two texts that share a run of n words share the hash kept for it, so the
join of kept hashes finds every shared window. Each hit is then extended: the runs around the
matching k-gram are compared with the benchmark's windows word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridrisk.llm.common import sent_if_small, stored, text_or_empty

WINDOW = 10
#: Fingerprints of a benchmark up to which they are sent to every executor (8 bytes each).
BROADCAST_FINGERPRINTS = 1_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _with_shifted(array: Column, step: int, combine) -> Column:
    """Combine every element of an array with the one ``step`` places on. The array is bound
    to a lambda's argument, so that it is computed once however often it is named."""
    pairs = lambda a: F.zip_with(a, F.slice(a, step + 1, F.size(a)), combine)
    return F.get(F.transform(F.array(array), pairs), F.lit(0))


def kept_hashes(word_list: Column, run: int) -> Column:
    """Winnowed k-gram hashes of a word array such that any shared run of ``run`` words
    shares one of them. Grams cut short by the end of the text may add hashes, never lose one."""
    both, least = lambda a, b: F.xxhash64(a, b), lambda a, b: F.least(a, b)
    width = gram_size(run)
    grams, covered = F.transform(word_list, lambda w: F.xxhash64(w)), 1
    while covered < width:
        step = min(covered, width - covered)
        grams, covered = _with_shifted(grams, step, both), covered + step
    reach, covered = run - width + 1, 1
    while covered < reach:
        step = min(covered, reach - covered)
        grams, covered = _with_shifted(grams, step, least), covered + step
    return F.array_distinct(grams)


def gram_size(run: int) -> int:
    return (run + 1) // 2


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Every window of every item: item_id (string), length (words) and window (the words
    joined by spaces), without repeats. Items without words have none."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(text_or_empty()).alias("w")).where(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(WINDOW))
    starts = F.sequence(F.lit(1), F.size("w") - length + 1)
    return items.select("item_id", length.alias("length"), F.explode(F.transform(starts, lambda s: F.array_join(F.slice("w", s, length), " "))).alias("window")).distinct()


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark hits of every document.

    Returns one row per row of ``documents``: doc_id, text_hash (xxhash64 of the text),
    n_words, n_hit (words inside any occurrence of a benchmark window), items (ids of the
    items with occurring windows, as strings in order) and spans (start word and length of
    the occurring windows). Null texts have no words; repeated rows each get their result;
    an empty benchmark hits nothing.
    """
    windows = stored(benchmark_windows(benchmark), "benchmark-windows")
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())
    text = text_or_empty()
    kept = F.array_distinct(F.flatten(F.array(*(kept_hashes(F.col("w"), n) for n in lengths)))) if lengths else F.array().cast("array<bigint>")
    prints = stored(documents.select("doc_id", F.xxhash64(text).alias("text_hash"), words(text).alias("w")).select(
        "doc_id", "text_hash", F.size("w").cast("long").alias("n_words"), kept.alias("kept")), "fingerprints")
    summary = prints.select("doc_id", "text_hash", "n_words")
    if not lengths:
        return summary.withColumns({"n_hit": F.lit(0).cast("long"), "items": F.array().cast("array<string>"), "spans": F.array().cast("array<struct<start:int,length:int>>")})

    tested = stored(windows.select("length", F.split("window", " ").alias("w")).select(F.explode(
        F.coalesce(*(F.when(F.col("length") == n, kept_hashes(F.col("w"), n)) for n in lengths))).alias("hash")).distinct(), "benchmark-fingerprints")
    small = tested.count() <= BROADCAST_FINGERPRINTS
    matched = prints.select("doc_id", "text_hash", F.explode("kept").alias("hash")).join(F.broadcast(tested) if small else tested, "hash", "left_semi")
    hits = stored(matched.select("doc_id", "text_hash").distinct(), "matched-documents")

    # Extend: the runs of a document with a hit are compared with the windows themselves.
    near = documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))
    hits = sent_if_small(hits)
    near = near.join(hits, near["doc_id"].eqNullSafe(hits["doc_id"]) & (near["text_hash"] == hits["text_hash"]), "left_semi")
    near = near.select("doc_id", "text_hash", words(F.col("text")).alias("w"))
    runs = F.flatten(F.array(*(_runs(F.col("w"), n) for n in lengths)))
    near = near.select("doc_id", "text_hash", F.explode(runs).alias("run")).select("doc_id", "text_hash", "run.*")
    distinct = windows.select("length", "window").distinct()
    found = stored(near.join(F.broadcast(distinct) if small else distinct, ["length", "window"], "left_semi"), "occurrences")
    items = found.select("doc_id", "text_hash", "length", "window").distinct().join(windows, ["length", "window"]).groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set("item_id")).alias("items"))
    spans = found.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"))
    empty = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    reach = lambda at, x: F.struct(F.greatest(at["end"], x["start"] + x["length"]).alias("end"), (at["n"] + F.greatest(F.lit(0), x["start"] + x["length"] - F.greatest(at["end"], x["start"]))).alias("n"))
    spans = spans.withColumn("n_hit", F.aggregate("spans", empty, reach, lambda at: at["n"]).cast("long"))

    key = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_hash"] == b["text_hash"])
    with_spans = summary.join(spans, key(summary, spans), "left").select(summary["*"], F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("spans", F.array()).alias("spans"))
    return with_spans.join(items, key(with_spans, items), "left").select(
        with_spans["*"], F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _runs(word_list: Column, length: int) -> Column:
    run = lambda s: F.struct(s.alias("start"), F.lit(length).alias("length"), F.array_join(F.slice(word_list, s, length), " ").alias("window"))
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(word_list) - length + 1, F.lit(1))), run)


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with their columns."""
    hit = contamination(documents, benchmark).where("n_hit > 0").select("doc_id", "text_hash").distinct()
    return documents.join(hit, documents["doc_id"].eqNullSafe(hit["doc_id"]) & (F.xxhash64(F.coalesce(documents["text"], F.lit(""))) == hit["text_hash"]), "left_anti")

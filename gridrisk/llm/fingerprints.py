"""Document fingerprints: a Merkle tree over the sections and paragraphs of a text.

A text is cut into sections at blank lines and a section into paragraphs at line ends. A
paragraph's digest is the sha256 of its text; a node's digest covers the digests below it. Equal
roots mean equal texts; where roots differ, only branches with differing digests hold edits.

A fingerprint is text: ``root:section;section...``, a section is ``digest=paragraph|paragraph...``
and a paragraph ``digest>sentence.sentence...``, all in hex. Only the root's digest is whole. Short
hashes of the sentences (cut every 64 characters) serve to tell how like two texts are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridrisk.llm.common import count_below, text_or_empty

LEAF = r"[^.!?]{1,64}[.!?]*|[.!?]+"
#: Bytes of text that one sorted range of documents aims at.
RANGE_BYTES = 32_000_000


def sentences(text: Column) -> Column:
    """Short hashes of a text's sentences by section and paragraph: array<array<array<bigint>>>."""
    leaf = lambda x: F.xxhash64(x).bitwiseAND(F.lit(0xFFFFFFFF))
    paragraph = lambda p: F.transform(F.regexp_extract_all(p, F.lit(LEAF), F.lit(0)), leaf)
    return F.transform(F.split(text, "\n\n"), lambda s: F.transform(F.split(s, "\n"), paragraph))


def fingerprint(text: Column, leaves: Column) -> Column:
    """The fingerprint of a text whose :func:`sentences` are ``leaves``."""
    digests = F.transform(F.split(text, "\n\n"), lambda s: F.transform(F.split(s, "\n"), lambda p: F.sha2(p, 256)))
    above = lambda below: F.sha2(F.concat_ws(",", below), 256)
    named = lambda digest, end, below: F.concat(F.substring(digest, 1, 16), F.lit(end), below)
    paragraph = lambda digest, leaf: named(digest, ">", F.concat_ws(".", F.transform(leaf, lambda x: F.lower(F.hex(x)))))
    section = lambda digest, leaf: named(above(digest), "=", F.concat_ws("|", F.zip_with(digest, leaf, paragraph)))
    return F.concat(above(F.transform(digests, above)), F.lit(":"), F.concat_ws(";", F.zip_with(digests, leaves, section)))


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct sentences that two texts have in common (Dice), 0 to 1; equal texts have 1."""
    a, b = F.array_distinct(F.flatten(F.flatten(a))), F.array_distinct(F.flatten(F.flatten(b)))
    total = F.size(a) + F.size(b)
    return F.when(total == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)


def differing_paragraphs(a: Column, b: Column) -> Column:
    """Paragraphs of fingerprint ``a`` whose hashes are not in fingerprint ``b``: section and
    paragraph number from 1, found by descending only into sections that differ."""
    sections = lambda f: F.split(F.substring_index(f, ":", -1), ";")
    name = lambda x, end: F.substring_index(x, end, 1)
    known = F.transform(sections(b), lambda s: name(s, "="))
    paragraphs = lambda s: F.split(F.substring_index(s, "=", -1), r"\|")
    there = F.transform(F.flatten(F.transform(sections(b), paragraphs)), lambda p: name(p, ">"))
    changed = lambda s, i: F.when(F.array_contains(known, name(s, "=")), F.array().cast("array<struct<section:int,paragraph:int>>")).otherwise(
        F.filter(F.transform(paragraphs(s), lambda p, j: F.when(~F.array_contains(there, name(p, ">")), F.struct((i + 1).alias("section"), (j + 1).alias("paragraph")))), lambda x: x.isNotNull()))
    return F.flatten(F.transform(sections(a), changed))


def with_next_document(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the value of the document with the next lower ``doc_id``; the
    last document gets the first one's.

    The ids are cut into ranges that are sorted side by side. The first document of a range
    is also sent to the range before it, where it follows the last one. Null ids come last;
    rows with equal ids follow each other by the hash of their text.
    """
    position = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    total = documents.agg(F.sum(F.octet_length("text")), F.max(position)).first()
    if total[1] is None:
        return documents.select("*", *(F.col(c).alias(f"next_{c}") for c in columns))
    ranges = max(1, math.ceil((total[0] or 0) / RANGE_BYTES))
    cuts = [i / ranges for i in range(1, ranges)]
    inner = documents.agg(F.percentile_approx(position, cuts, max(10_000, 20 * ranges))).first()[0] if cuts else []
    bounds = sorted({*inner, total[1]})
    own = count_below(bounds, F.col("_position")).cast("int")
    heads = F.get(F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>"), F.col("_range")) == F.col("_position")
    copies = F.when(heads, F.array(
        F.struct(F.col("_range").alias("range"), F.lit(False).alias("extra")),
        F.struct(((F.col("_range") + 1) % len(bounds)).alias("range"), F.lit(True).alias("extra")))).otherwise(
        F.array(F.struct(F.col("_range").alias("range"), F.lit(False).alias("extra"))))
    placed = documents.withColumn("_position", position).withColumn("_range", own).withColumn("_copy", F.explode(copies))
    order = Window.partitionBy("_copy.range").orderBy("_copy.extra", F.desc("_position"), F.xxhash64("text"))
    following = placed.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return following.where("not _copy.extra").drop("_position", "_range", "_copy")


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every document and a half-edited copy of it.

    The edited text has the last half of the characters replaced by as many from the start
    of the next document (descending id). Returns doc_id, n_chars, edited_text, fingerprint,
    edited_fingerprint, near_edited and near_next (likeness to the edited text and to the
    next document). A null text counts as empty.
    """
    docs = documents.select("doc_id", text_or_empty().alias("text")).withColumn("tree", sentences(F.col("text")))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = with_next_document(docs, ["text", "tree"]).withColumn(
        "edited_text", F.concat(F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 2) as int))"), F.substring("next_text", F.lit(1), half)))
    edited = edited.withColumn("edited_tree", sentences(F.col("edited_text")))
    return edited.select("doc_id", n.cast("long").alias("n_chars"), "edited_text", fingerprint(F.col("text"), F.col("tree")).alias("fingerprint"),
                         fingerprint(F.col("edited_text"), F.col("edited_tree")).alias("edited_fingerprint"), likeness(F.col("tree"), F.col("edited_tree")).alias("near_edited"),
                         likeness(F.col("tree"), F.col("next_tree")).alias("near_next"))

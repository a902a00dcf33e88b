"""Group spelling variants: words that differ by one inserted, deleted or replaced letter.

The vocabulary becomes a trie in a table of edges, from prefix to longer prefix. A frontier of
states (word, letters still to read, trie node, edited or not) is joined with that table level
by level. A state that reaches the end of another word after one edit names a neighbour.

One edit leaves the first or the last half of a word as it is. So each word is read forwards
and backwards, starts at the node of its first half and may change only after it, where few
branches are left. A prefix that nothing branches off from is no node of its own, so the number
of levels follows the branches on a path, not the length of words.

Tables here grow with the vocabulary. Words pack well, so a file of a few megabytes can hold a
million of them, too many to send to every machine: all joins are merge joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridrisk.llm.common import stored, text_or_empty
from gridrisk.llm.decontaminate import LOWER, UPPER

SHORTEST = 5
LEAST_USES = 3


def letter_runs(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Every whole run of at least ``shortest`` Latin letters in the texts, A-Z in lower case:
    doc_id, word. A null text has none; other columns are left out."""
    runs = F.regexp_extract_all(text_or_empty(), F.lit(f"[A-Za-zÀ-ÿ]{{{shortest},}}"), F.lit(0))
    plain = F.octet_length("word") == F.length("word")  # lower() would change letters beyond A-Z too
    return documents.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.when(plain, F.lower("word")).otherwise(F.translate("word", UPPER, LOWER)))


def vocabulary(uses: DataFrame, shortest: int = SHORTEST, least: int = LEAST_USES) -> DataFrame:
    """Distinct values of ``word`` with at least ``shortest`` letters and ``least`` uses: word, n."""
    counted = uses.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= least)


def _read_both_ways(words: DataFrame) -> DataFrame:
    text = F.when(F.col("backward"), F.reverse("word")).otherwise(F.col("word"))
    return words.select("word", F.explode(F.array(F.lit(False), F.lit(True))).alias("backward")).select("backward", text.alias("text"), (F.length("word") / 2).cast("int").alias("half"))


def _node(text: str, depth: Column) -> Column:
    return F.xxhash64("backward", F.substring(text, F.lit(1), depth))


def _ending(letters: Column) -> Column:
    """The bit that stands for the last letters of a word in a node's set of endings; several
    endings may share one."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(letters))


def trie_edges(words: DataFrame) -> DataFrame:
    """Edges of the trie below the middle of words: node, label (letters to read), child, whether
    a word ends at the child, and the set of endings that words have below it.

    Where words begin their search, end or part, there is a node. All rows of a node are
    counted by map-side aggregation, so a common prefix gathers nothing in one task.
    """
    depth = lambda d: F.struct(d.alias("depth"), _node("text", d).alias("node"), F.ascii(F.substring("text", d + 1, F.lit(1))).alias("next"), _ending(F.substring("text", d + 1, F.length("text"))).alias("ending"),
                               (d <= F.ceil(F.length("text") / 2)).alias("entry"))
    paths = _read_both_ways(words).select("backward", "text", F.explode(F.transform(F.sequence("half", F.length("text")), depth)).alias("at")).select("backward", "text", "at.*")
    nodes = paths.groupBy("node").agg(F.min("next").alias("low"), F.max("next").alias("high"), F.max("entry").alias("entry"), F.bit_or("ending").alias("endings"))
    nodes = nodes.where("entry or low = 0 or low <> high").select("node", (F.col("low") == 0).alias("ends"), "endings")
    along = Window.partitionBy("backward", "text").orderBy("depth")
    reached = F.lead(F.struct("depth", "node", "ends", "endings")).over(along)
    steps = paths.select("backward", "text", "depth", "node").join(nodes.hint("merge"), "node").withColumn("to", reached).where("to is not null")
    return steps.select("node", F.substring("text", F.col("depth") + 1, F.col("to.depth") - F.col("depth")).alias("label"),
                        F.col("to.node").alias("child"), "to.ends", "to.endings").distinct()


def one_edit_pairs(words: DataFrame) -> DataFrame:
    """All pairs of words that are one inserted, deleted or replaced letter apart: word, near, in
    both orders. ``words`` holds distinct words of three letters or more in column ``word``."""
    # An edited state can only follow the edge of its next letter; others, under '', may follow any.
    entrance = F.explode(F.array(F.lit(""), F.substring("label", F.lit(1), F.lit(1))))
    edges = stored(trie_edges(words).withColumn("entrance", entrance), "trie-edges")
    states = _read_both_ways(words).select("backward", "text", F.substring("text", F.lit(1), F.col("half")).alias("read"), F.substring("text", F.col("half") + 1, F.length("text")).alias("rest"),
                                           _node("text", F.col("half")).alias("node"), F.lit(False).alias("edited"))
    found = None
    while True:
        level = stored(_next_level(states, edges), "trie-frontier")
        hits = level.where("hit").select("backward", "text", "read")
        found = hits if found is None else found.union(hits)
        states = level.where("open").drop("hit", "open")
        if not states.take(1):
            break
    upright = lambda c: F.when(F.col("backward"), F.reverse(c)).otherwise(F.col(c))
    # Nodes are known by hashes of prefixes; two that clash can only add pairs, which end here.
    pairs = found.select(upright("text").alias("word"), upright("read").alias("near")).where(F.levenshtein("word", "near", 1) == 1).distinct()
    return pairs.union(pairs.select("near", "word"))


def _next_level(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Move every state along the edges that it can take, with at most one edit on the way.

    Of two words of one length only the one with the smaller letter finds the other, and a
    shorter word is found from the longer: pairs are mirrored in the end.
    """
    n, piece, longer = F.length("label"), F.col("piece"), F.col("longer")
    goes_on = lambda letters: F.col("endings").bitwiseAND(_ending(F.substring("rest", letters + 1, F.length("rest")))) != 0
    # Most edges of a node lead nowhere; the join itself drops them by what must follow after an edit.
    fits = F.startswith("rest", "label") | (~F.col("edited") & (goes_on(n) | goes_on(n + 1)))
    entrance = F.when(F.col("edited"), F.substring("rest", F.lit(1), F.lit(1))).otherwise("")
    met = states.withColumn("at", entrance).join(edges.withColumnRenamed("node", "from").hint("merge"), (F.col("node") == F.col("from")) & (F.col("at") == F.col("entrance")) & fits)
    met = met.withColumns({"piece": F.substring("rest", F.lit(1), n), "longer": F.substring("rest", F.lit(1), n + 1)})
    one_off = lambda taken, letters: ~F.col("edited") & goes_on(letters) & (F.length(taken) == letters) & (F.levenshtein(taken, F.col("label"), 1) == 1)
    move = lambda allowed, letters, edited: F.when(allowed, F.struct(letters.alias("letters"), edited.alias("edited")))
    moves = F.array_compact(F.array(
        move(piece == F.col("label"), n, F.col("edited")),
        move((piece < F.col("label")) & one_off(piece, n), n, F.lit(True)),
        move(one_off(longer, n + 1), n + 1, F.lit(True))))
    taken = met.select("backward", "text", "read", "label", "rest", "child", "ends", "endings", F.explode(moves).alias("move"))
    moved = taken.select("backward", "text", F.concat("read", "label").alias("read"), F.substring("rest", F.col("move.letters") + 1, F.length("rest")).alias("rest"),
                         F.col("child").alias("node"), F.col("move.edited").alias("edited"), "ends", "endings")
    left = F.length("rest")
    hit = F.col("ends") & F.when(F.col("edited"), left == 0).otherwise(left == 1)
    return moved.withColumns({"hit": hit, "open": (left > 0) & (~F.col("edited") | goes_on(F.lit(0)))}).where("hit or open").drop("ends", "endings")


def roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word to the last one: word, root. Each pass doubles the steps
    taken; forms must not lead in a circle."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        step = stored(reached.join(further.hint("merge"), "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "roots")
        reached = step.drop("moved")
        if not step.where("moved").take(1):
            return reached


def spelling_variants(words: DataFrame) -> DataFrame:
    """The usual form of every word.

    ``words`` has distinct words and their uses (``word``, ``n``), as :func:`vocabulary` gives
    them; it is read several times, so pass a stored table. Returns word, n, n_near (words one
    edit away), form (the near word with most uses, the first in code-point order among equals,
    if it has at least twice the word's), form_n, and root (where following forms ends; the
    word itself without one). An empty table gives an empty result.
    """
    pairs = one_edit_pairs(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")).hint("merge"), "near")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    used = -F.col("best.less") >= 2 * F.col("n")
    found = stored(words.select("word", "n").join(best.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(used, F.col("best.near")).alias("form"), F.when(used, -F.col("best.less")).alias("form_n")), "forms")
    last = roots(found.where("form is not null"))
    return found.join(last.hint("merge"), "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))

"""Classification trees that many settings share.

Trees are grown side by side, to full depth, over rows that are first counted per distinct
combination of input values. Nodes with many combinations are split from histograms that
Spark adds up, one level at a time; a node that has become small is finished in one task.

Every node carries its own label and the held-out rows that reach it. A lower depth limit or a
larger size to split only cuts the tree at an earlier node, so one grown tree gives the results
of all such settings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.sources.store import ensure_checkpoint_dir

#: Value combinations of a node that one task finishes by itself.
SMALL_NODE = 100_000
#: Distinct values of an input; beyond about this many, values are rounded to quantiles.
MOST_VALUES = 5_000
#: Gains closer than this count as equal; the first input and then the least threshold win.
SAME_GAIN = 1e-12

NODE = ("tree int, node string, rows long, parent_rows long, prediction int, leaf boolean, input int, threshold double, "
        "held_0 long, held_1 long")


@dataclass(frozen=True)
class Rule:
    """How a tree is grown, and the fold that it doesn't see (None: it sees all rows)."""

    criterion: str = "gini"
    min_leaf: int = 1
    balanced: bool = False
    held_fold: int | None = None


def _impurity(weight_0: np.ndarray, weight_1: np.ndarray, criterion: str) -> np.ndarray:
    """Impurity times the weight of rows."""
    total = weight_0 + weight_1
    share = np.clip(weight_1 / np.where(total > 0, total, 1), 1e-300, 1)
    other = np.clip(weight_0 / np.where(total > 0, total, 1), 1e-300, 1)
    each = 1 - share**2 - other**2 if criterion == "gini" else -(share * np.log2(share) + other * np.log2(other))
    return total * each


def best_split(histograms: list[tuple[np.ndarray, np.ndarray, np.ndarray]], rule: Rule, weights: tuple[float, float]) -> tuple[int, float] | None:
    """Input number and threshold of the split with the largest gain; None where the rows are
    pure or no split leaves ``min_leaf`` rows on both sides.

    A histogram holds one input's values with the counts of both classes, in any order.
    """
    best, most = None, -1.0
    for number, (values, n0, n1) in enumerate(histograms):
        order = np.argsort(values, kind="stable")
        order = order[(n0 + n1)[order] > 0]
        values, left_0, left_1 = values[order], np.cumsum(n0[order]), np.cumsum(n1[order])
        if not len(values) or not left_0[-1] or not left_1[-1]:
            return None
        ends = np.flatnonzero(values[1:] != values[:-1])
        left = (left_0 + left_1)[ends]
        ends = ends[(left >= rule.min_leaf) & (left_0[-1] + left_1[-1] - left >= rule.min_leaf)]
        if not len(ends):
            continue
        a, b = left_0 * weights[0], left_1 * weights[1]
        after = _impurity(a[ends], b[ends], rule.criterion) + _impurity(a[-1] - a[ends], b[-1] - b[ends], rule.criterion)
        gain = (_impurity(a[-1:], b[-1:], rule.criterion) - after) / (a[-1] + b[-1])
        at = int(np.argmax(gain >= gain.max() - SAME_GAIN))
        if gain[at] > most + SAME_GAIN:
            low, high = values[ends[at]], values[ends[at] + 1]
            middle = (low + high) / 2
            best, most = (number, float(middle if middle < high else low)), float(gain[at])
    return best


def _subtree(tree: int, top: str, parent_rows: int, x: np.ndarray, counts: np.ndarray, rule: Rule, weights: tuple[float, float]) -> Iterator[tuple]:
    """Nodes below and including ``top``. ``counts`` has both classes' rows seen and held out."""
    todo = [(top, parent_rows, np.arange(len(x)))]
    while todo:
        node, above, at = todo.pop()
        n0, n1, held_0, held_1 = counts[at].sum(0).tolist()
        split = best_split([(x[at, j], counts[at, 0], counts[at, 1]) for j in range(x.shape[1])], rule, weights)
        yield (tree, node, n0 + n1, above, int(n1 * weights[1] > n0 * weights[0]), split is None, *(split or (None, None)), held_0, held_1)
        if split:
            left = x[at, split[0]] <= split[1]
            todo += [(node + "L", n0 + n1, at[left]), (node + "R", n0 + n1, at[~left])]


def _few_values(rows: DataFrame, inputs: list[str]) -> DataFrame:
    """Round inputs with more than MOST_VALUES distinct values down to that many quantiles."""
    distinct = rows.agg(*(F.approx_count_distinct(c).alias(c) for c in inputs), *(F.min(c).alias(f"low_{c}") for c in inputs)).first()
    for c in inputs:
        if distinct[c] > MOST_VALUES:
            buckets = QuantileDiscretizer(numBuckets=MOST_VALUES, inputCol=c, outputCol="_bucket").fit(rows)
            starts = [distinct[f"low_{c}"], *buckets.getSplits()[1:-1]]
            values = rows.sparkSession.createDataFrame([(float(i), v) for i, v in enumerate(starts)], "_bucket double, _start double")
            rows = buckets.transform(rows).join(F.broadcast(values), "_bucket").withColumn(c, F.col("_start")).drop("_bucket", "_start")
    return rows


def grow(rows: DataFrame, inputs: list[str], label: str, rules: list[Rule]) -> DataFrame:
    """Grow one tree for each rule: a row per node.

    ``rows`` has the inputs without nulls, a 0/1 label and, where rules hold out a fold,
    ``fold``. Balanced classes weigh n / (2 n_c). Returns tree (the rule's position), node (the
    way from the root, ``L`` where the input is at most ``threshold``), rows seen, those of its
    parent, prediction, leaf, the split, and the held-out rows of both classes that reach it.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    fold = F.col("fold") if "fold" in rows.columns else F.lit(None).cast("int")
    x = [f"x{i}" for i in range(len(inputs))]
    named = rows.select(fold.alias("fold"), F.col(label).alias("label"), *(F.col(c).cast("double").alias(v) for c, v in zip(inputs, x)))
    counted = _few_values(named, x).groupBy("fold", *x).agg(F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1")).checkpoint()
    totals = {r["fold"]: (r["n0"], r["n1"]) for r in counted.groupBy("fold").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).collect()}
    weights = []
    for rule in rules:
        n = [sum(t[c] for f, t in totals.items() if rule.held_fold is None or f != rule.held_fold) for c in (0, 1)]
        weights.append(tuple(sum(n) / (2.0 * max(c, 1)) for c in n) if rule.balanced else (1.0, 1.0))

    which = F.explode(F.array(*(F.struct(F.lit(i).alias("tree"), F.lit(r.held_fold).cast("int").alias("held")) for i, r in enumerate(rules))))
    spread = counted.select("fold", *x, "n0", "n1", which.alias("of")).select("*", "of.*")
    held = F.coalesce(F.col("fold") == F.col("held"), F.lit(False))
    split_counts = [F.when(held == out, F.col(n)).otherwise(0).alias(f"{kind}_{n}") for out, kind in ((False, "seen"), (True, "held")) for n in ("n0", "n1")]
    counts = ["seen_n0", "seen_n1", "held_n0", "held_n1"]
    open_rows = spread.select("tree", F.lit("").alias("node"), F.lit(None).cast("long").alias("parent_rows"), *x, *split_counts)

    def finish(part: pd.DataFrame) -> pd.DataFrame:
        tree, node, above = int(part["tree"].iloc[0]), part["node"].iloc[0], part["parent_rows"].iloc[0]
        found = _subtree(tree, node, None if pd.isna(above) else int(above), part[x].to_numpy(), part[counts].to_numpy(), rules[tree], weights[tree])
        return pd.DataFrame(found, columns=[c.split()[0] for c in NODE.split(", ")]).astype({"parent_rows": "Int64", "input": "Int32"})

    def split(part: pd.DataFrame) -> pd.DataFrame:
        tree = int(part["tree"].iloc[0])
        by_input = [part[part["input"] == i] for i in range(len(x))]
        best = best_split([(p["value"].to_numpy(), p["n0"].to_numpy(), p["n1"].to_numpy()) for p in by_input], rules[tree], weights[tree])
        return pd.DataFrame([(tree, part["node"].iloc[0], *(best or (None, None)))], columns=["tree", "node", "input", "threshold"]).astype({"input": "Int32"})

    nodes = []
    while True:
        sizes = open_rows.groupBy("tree", "node").agg(F.count("*").alias("size"), *(F.sum(c).alias(f"all_{c}") for c in counts)).checkpoint()
        small = open_rows.join(sizes.where(F.col("size") <= SMALL_NODE).select("tree", "node"), ["tree", "node"], "left_semi")
        nodes.append(small.groupBy("tree", "node").applyInPandas(finish, NODE).checkpoint())
        large = sizes.where(F.col("size") > SMALL_NODE)
        if not large.take(1):
            return reduce(DataFrame.union, nodes)
        big = open_rows.join(large, ["tree", "node"])
        values = F.explode(F.array(*(F.struct(F.lit(i).alias("input"), F.col(c).alias("value")) for i, c in enumerate(x))))
        histograms = big.select("tree", "node", "seen_n0", "seen_n1", values.alias("at")).groupBy("tree", "node", "at.input", "at.value").agg(F.sum("seen_n0").alias("n0"), F.sum("seen_n1").alias("n1"))
        splits = histograms.groupBy("tree", "node").applyInPandas(split, "tree int, node string, input int, threshold double").checkpoint()
        weight = F.element_at(F.array(*(F.array(*map(F.lit, w)) for w in weights)), F.col("tree") + 1)
        above = big.groupBy("tree", "node").agg(F.first("parent_rows").alias("parent_rows"))
        nodes.append(large.join(above, ["tree", "node"]).join(splits, ["tree", "node"]).select(
            "tree", "node", (F.col("all_seen_n0") + F.col("all_seen_n1")).alias("rows"), "parent_rows",
            (F.col("all_seen_n1") * weight[1] > F.col("all_seen_n0") * weight[0]).cast("int").alias("prediction"),
            F.col("input").isNull().alias("leaf"), "input", "threshold", F.col("all_held_n0").alias("held_0"), F.col("all_held_n1").alias("held_1")).checkpoint())
        goes_left = F.get(F.array(*x), F.col("input")) <= F.col("threshold")
        open_rows = big.join(splits.where("input is not null"), ["tree", "node"]).select(
            "tree", F.concat("node", F.when(goes_left, "L").otherwise("R")).alias("node"), (F.col("all_seen_n0") + F.col("all_seen_n1")).alias("parent_rows"), *x, *counts).checkpoint()


def _ends(depth, min_split):
    """Whether a walk under these limits ends at the node; null limits don't bind."""
    at, far = F.length("node"), F.coalesce(depth, F.lit(1 << 30))
    reached = (at <= far) & (F.coalesce("parent_rows", F.lit(1 << 62)) >= min_split)
    return reached & (F.col("leaf") | (at == far) | (F.col("rows") < min_split))


def held_out_macro_f1(nodes: DataFrame, limits: list[tuple[int | None, int]]) -> DataFrame:
    """Macro F1 on the held-out rows for every tree and pair of limits (most splits on a path,
    None for any number, and least rows to split): tree, max_depth, min_split, macro_f1."""
    pairs = F.array(*(F.struct(F.lit(d).cast("int").alias("max_depth"), F.lit(s).alias("min_split")) for d, s in limits))
    ends = nodes.select("*", F.explode(F.filter(pairs, lambda limit: _ends(limit["max_depth"], limit["min_split"]))).alias("limit"))
    hits = lambda label, prediction: F.sum(F.when(F.col("prediction") == prediction, F.col(f"held_{label}")).otherwise(0))
    wrong = hits(0, 1) + hits(1, 0)
    f1 = lambda label: F.coalesce(F.try_divide(2 * hits(label, label), 2 * hits(label, label) + wrong), F.lit(0.0))
    return ends.groupBy("tree", "limit").agg(((f1(0) + f1(1)) / 2).alias("macro_f1")).select("tree", "limit.*", "macro_f1")


def cut_to(nodes: DataFrame, max_depth: int | None, min_split: int) -> DataFrame:
    """The tree that growing under these limits would have given."""
    kept = nodes.where((F.length("node") <= (1 << 30 if max_depth is None else max_depth)) & (F.coalesce("parent_rows", F.lit(1 << 62)) >= min_split))
    leaf = _ends(F.lit(max_depth).cast("int"), F.lit(min_split))
    return kept.withColumns({"leaf": leaf, "input": F.when(~leaf, F.col("input")), "threshold": F.when(~leaf, F.col("threshold"))})


def classify(rows: DataFrame, inputs: list[str], nodes: DataFrame) -> DataFrame:
    """Add the ``prediction`` of one grown tree. Rows walk down together, a level per join."""
    ensure_checkpoint_dir(rows.sparkSession)
    tree = nodes.select("node", "leaf", "input", "threshold", F.col("prediction").alias("_label"))
    value = F.get(F.array(*(F.col(c).cast("double") for c in inputs)), F.col("input"))
    walking, done = rows.withColumn("node", F.lit("")), []
    while True:
        met = walking.join(tree, "node").checkpoint()
        done.append(met.where("leaf").select(*rows.columns, F.col("_label").alias("prediction")))
        walking = met.where("not leaf").select(*rows.columns, F.concat("node", F.when(value <= F.col("threshold"), "L").otherwise("R")).alias("node"))
        if not walking.take(1):
            return reduce(DataFrame.union, done)

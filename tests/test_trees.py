"""Shared trees against a plain tree grown node by node."""

import math
from collections import Counter

import numpy as np
import pytest

from gridrisk.operators import trees
from gridrisk.operators.trees import Rule


def made_up_rows(n=400, seed=4):
    r = np.random.default_rng(seed)
    x = np.round(r.random((n, 2)), 1)
    y = ((x[:, 0] > 0.4) ^ (x[:, 1] > 0.7) ^ (r.random(n) < 0.15)).astype(int)
    return [(i % 3, int(b), *map(float, a)) for i, (a, b) in enumerate(zip(x, y))]


def plain_label(rows, point, rule, weights, depth, split):
    """Grow only the branch that ``point`` follows."""
    n = Counter(r[1] for r in rows)
    label = int(n[1] * weights[1] > n[0] * weights[0])
    if depth == 0 or len(rows) < split or len(n) < 2:
        return label

    def impurity(part):
        a, b = (sum(weights[c] for r in part if r[1] == c) for c in (0, 1))
        t = a + b
        return t * (1 - (a / t) ** 2 - (b / t) ** 2) if rule.criterion == "gini" else -sum(v * math.log2(v / t) for v in (a, b) if v)

    options = []
    for j in (2, 3):
        values = sorted({r[j] for r in rows})
        for low, high in zip(values, values[1:]):
            sides = [r for r in rows if r[j] <= low], [r for r in rows if r[j] > low]
            if min(map(len, sides)) >= rule.min_leaf:
                gain = (impurity(rows) - sum(map(impurity, sides))) / sum(weights[r[1]] for r in rows)
                options.append((-round(gain, 10), j, low, high))
    if not options:
        return label
    _, j, low, high = min(options)
    left = point[j] <= (low + high) / 2
    return plain_label([r for r in rows if (r[j] <= low) == left], point, rule, weights, depth - 1, split)


@pytest.mark.parametrize("small", [trees.SMALL_NODE, 20])
def test_one_tree_serves_all_limits(spark, monkeypatch, small):
    monkeypatch.setattr(trees, "SMALL_NODE", small)
    rows = made_up_rows()
    table = spark.createDataFrame(rows, "fold int, fire int, a double, b double")
    rules = [Rule("gini", 1, False, 0), Rule("entropy", 3, True, 1)]
    limits = [(None, 2), (3, 2), (None, 25), (0, 2)]
    found = {(r["tree"], r["max_depth"], r["min_split"]): r["macro_f1"] for r in trees.held_out_macro_f1(trees.grow(table, ["a", "b"], "fire", rules), limits).collect()}
    for i, rule in enumerate(rules):
        seen, held = [r for r in rows if r[0] != rule.held_fold], [r for r in rows if r[0] == rule.held_fold]
        n = Counter(r[1] for r in seen)
        weights = [len(seen) / (2 * n[c]) for c in (0, 1)] if rule.balanced else [1, 1]
        for depth, split in limits:
            hits = Counter((r[1], plain_label(seen, r, rule, weights, -1 if depth is None else depth, split)) for r in held)
            wrong = hits[0, 1] + hits[1, 0]
            f1 = [2 * hits[c, c] / (2 * hits[c, c] + wrong) if hits[c, c] + wrong else 0 for c in (0, 1)]
            assert found[i, depth, split] == pytest.approx(sum(f1) / 2)


def test_a_saved_tree_labels_rows(spark, tmp_path):
    rows = made_up_rows()
    table = spark.createDataFrame(rows, "fold int, fire int, a double, b double")
    rule = Rule("entropy", 2)
    trees.cut_to(trees.grow(table, ["a", "b"], "fire", [rule]), 4, 12).write.parquet(f"{tmp_path}/tree")
    labelled = trees.classify(table, ["a", "b"], spark.read.parquet(f"{tmp_path}/tree")).collect()
    assert len(labelled) == len(rows)
    for r in labelled[::7]:
        assert r["prediction"] == plain_label(rows, tuple(r), rule, [1, 1], 4, 12)


def test_many_values_are_rounded(spark, monkeypatch):
    monkeypatch.setattr(trees, "MOST_VALUES", 50)
    table = spark.range(3000).selectExpr("int(id > 1800) AS fire", "id / 3000 AS a")
    nodes = trees.grow(table, ["a"], "fire", [Rule(min_leaf=40)]).collect()
    root = next(r for r in nodes if r["node"] == "")
    assert abs(root["threshold"] - 0.6) < 0.03 and sum(r["rows"] for r in nodes if r["leaf"]) == 3000


def test_rows_of_one_class_or_none(spark):
    table = spark.createDataFrame([(1, 0.5), (1, 0.7)], "fire int, a double")
    assert [(r["prediction"], r["leaf"]) for r in trees.grow(table, ["a"], "fire", [Rule()]).collect()] == [(1, True)]
    assert trees.grow(table.limit(0), ["a"], "fire", [Rule()]).count() == 0

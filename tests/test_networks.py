"""Networks on made-up points."""

import numpy as np
import pytest

from gridrisk.operators import networks
from gridrisk.operators.networks import Network


def ring(spark, n=2000, seed=5):
    r = np.random.default_rng(seed)
    x = r.uniform(-2, 2, (n, 2))
    rows = [(a.tolist(), int((a @ a) < 1.5)) for a in x]
    return spark.createDataFrame(rows, "features_array array<double>, fire int").repartition(2).checkpoint()


@pytest.mark.parametrize("kind", sorted(networks.ACTIVATIONS))
def test_gradient_equals_differences(kind):
    r = np.random.default_rng(1)
    network = Network((4, 3), (kind, "tanh"), seed=2)
    x, y, keep = r.normal(size=(9, 5)), r.integers(0, 2, 9), r.integers(0, 2, (9, 3)) * 2.0
    fitted = networks.new(network, 5)
    weights = fitted.state[1:len(fitted.state) // 3 + 1]

    def loss(w):
        (a, b), (c, d), (e, f) = networks._layers(network, 5, w)
        out = np.tanh(networks.ACTIVATIONS[kind][0](x @ a + b) @ c + d) * keep @ e + f
        return np.mean(np.log1p(np.exp(out[:, 0])) - y * out[:, 0])

    steps = np.eye(len(weights)) * 1e-6
    plain = [(loss(weights + s) - loss(weights - s)) / 2e-6 for s in steps]
    assert networks.gradient(network, weights, x, y, keep) == pytest.approx(plain, abs=1e-6)


def test_saved_networks_go_on_as_if_never_stopped(spark, tmp_path):
    rows = ring(spark)
    chosen = [Network((16, 8), ("relu", "relu"), 0.2, 0.01, 1), Network((8, 8), ("tanh", "swish"), 0.0, 0.01, 2)]
    whole = networks.train(rows, 2, chosen, 12)
    networks.save(spark, dict(zip("ab", networks.train(rows, 2, chosen, 5))), f"{tmp_path}/n")
    later = networks.load(spark, f"{tmp_path}/n")
    later = [later["a"], later["b"]]
    for _ in range(7):
        later = networks.one_epoch(rows, later)
    for a, b in zip(whole, later):
        assert a.network == b.network and a.epochs == b.epochs == 12
        assert a.state == pytest.approx(b.state, abs=1e-6)
    assert min(networks.aucs(rows, whole)) > 0.97
    scored = rows.select("fire", networks.probability(whole[0]).alias("p")).toPandas()
    assert ((scored["p"] > 0.5) == scored["fire"]).mean() > 0.9


def test_brackets():
    assert networks.brackets(9, 3) == [[(9, 1), (3, 3), (1, 9)], [(5, 3), (1, 9)], [(3, 9)]]
    assert networks.brackets(1, 3) == [[(1, 1)]]


def test_search_trains_the_best_of_each_bracket_longest(spark):
    rows = ring(spark, 600)
    # One setting can't learn and one grows out of bounds.
    odd = {0: Network((4, 4), ("relu", "relu"), rate=1e-9), 1: Network((4, 4), ("linear", "linear"), rate=1e200)}
    trials = networks.hyperband(rows, rows, 2, lambda i: odd.get(i, Network((8, 8), ("tanh", "tanh"), rate=0.01, seed=i)), 4, 2)
    assert [t.bracket for t in trials] == [0] * 4 + [1] * 3 + [2] * 3
    assert trials[1].failed and not trials[1].aucs
    for b, lengths in enumerate(([1, 2, 4], [2, 2, 4], [4, 4, 4])):
        part = [t for t in trials if t.bracket == b and not t.failed]
        assert sorted(len(t.aucs) for t in part) == lengths
        first = min(lengths)
        assert max(part, key=lambda t: len(t.aucs)).aucs[first - 1] >= min(t.aucs[first - 1] for t in part)


def test_no_rows(spark):
    none = spark.createDataFrame([], "features_array array<double>, fire int")
    fitted = networks.train(none, 2, [Network((3,), ("relu",))], 2)
    assert networks.aucs(none, fitted) == [None] and fitted[0].finite

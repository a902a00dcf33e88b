"""Spelling variants, vector clusters and chat text against brute-force versions."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from gridrisk.llm import centroids, chat, spelling


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}


def made_up_words(seed=3):
    r = random.Random(seed)
    words = Counter({"".join(r.choice("abé") for _ in range(r.randint(5, 9))): r.randint(3, 40) for _ in range(400)})
    long = "".join(r.choice("abc") for _ in range(900))  # far longer than any real word
    return words | Counter({long: 9, long[:500] + long[501:]: 4, long[:-1]: 3, "a" * 300: 8, "a" * 299: 8, "a" * 298: 50, "zzzzz": 3})


def test_variants_equal_brute_force(spark):
    n = made_up_words()
    letters = set("".join(n))
    near = {w: [v for v in edits(w, letters) if v in n and v != w] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w] and max(n[v] for v in near[w]) >= 2 * n[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w

    table = spark.createDataFrame(list(n.items()), "word string, n long")
    found = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in spelling.spelling_variants(table).collect()}
    assert found == {w: (n[w], len(near[w]), form.get(w), n.get(form.get(w, ""), None), root(w)) for w in n}
    assert any(root(w) != form[w] for w in form)
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_vocabulary_counts_letter_runs(spark):
    rows = [(1, "Étage éTAGE, étage-étage", "x"), (2, "étage word5word", "x"), (2, "étage word5word", "x"), (None, None, None), (4, "", "x"), (5, "words " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    found = {r["word"]: r["n"] for r in spelling.vocabulary(spelling.letter_runs(docs)).collect()}
    assert found == {"étage": 5, "words": 50_000}


def test_clusters_equal_brute_force(spark):
    r = np.random.default_rng(5)
    middle = r.integers(-200, 200, (6, 8))
    x = np.concatenate([middle[i % 6] + r.integers(-9, 9, 8) for i in range(900)]).reshape(-1, 8)
    x = np.concatenate([x, np.repeat(x[:1], 700, 0)])
    seeds = [list(map(int, v)) for v in (*x[:5], x[0], x[7])]
    want = np.array(seeds)
    for _ in range(4):
        cluster = ((x[:, None] - want) ** 2).sum(2).argmin(1)
        want = np.array([x[cluster == k].sum(0) // (cluster == k).sum() if (cluster == k).any() else want[k] for k in range(len(want))])
    away = ((x[:, None] - want) ** 2).sum(2)
    table = spark.createDataFrame([(i, list(map(int, v))) for i, v in enumerate(x)], "vec_id long, vector array<bigint>")
    found, final = centroids.cluster(table, seeds, 4)
    assert final == want.tolist()
    assert {(r["vec_id"], r["cluster"], r["distance"]) for r in found.collect()} == {(i, int(a.argmin()), int(a.min())) for i, a in enumerate(away)}
    whole = centroids.inertia(found, final).collect()
    assert {r["inertia"] for r in whole} == {int(away.min(1).sum())} and len(whole) == len(x)
    boxes = centroids.blocks(table).collect()
    kept = [len(centroids.candidates(np.frombuffer(b["low"], np.int64), np.frombuffer(b["high"], np.int64), want)) for b in boxes]
    assert min(kept) < len(want)


def test_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    index = centroids.hilbert_index(cells, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_odd_vectors_are_left_out(spark):
    rows = [(1, [0.5, -0.3], "c"), (2, None, "c"), (3, [0.5], "c"), (4, [float("nan"), 1.0], "c"), (5, [float("inf"), 1.0], "c"), (6, [None, 1.0], "c"), (7, [], "c"), (8, [1e30, 0.0], "c")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster string")
    vectors = centroids.whole_vectors(table, "embedding", 2, 256)
    assert {r["vec_id"]: list(r["vector"]) for r in vectors.collect()} == {1: [128, -77], 8: [centroids.LARGEST, 0]}
    found, final = centroids.cluster(vectors, centroids.hashed_seeds(vectors, 40, 2), 2)
    assert len(final) == 2 and {r["distance"] for r in found.collect()} == {0}
    none = vectors.limit(0)
    found, final = centroids.cluster(none, centroids.hashed_seeds(none, 40, 2), 2)
    assert centroids.inertia(found, final).count() == 0


def made_up_chats(seed=8):
    """Turns made up for the test, many of which hold pieces of the template."""
    r = random.Random(seed)
    pieces = ["### ", "###", "#", "\\", "<", "</turn>", "</turn", "<\\/turn>", "#\\## ", "\n", ":\n", ":\\\n", "assistant", " ", "ok", "é", "\U0001f600", "$1"]
    text = lambda: "".join(r.choice(pieces) for _ in range(r.randint(0, 9)))
    rows = [(c, t, r.choice(["user", "assistant", text()]), text(), "clash") for c in range(60) for t in range(r.randint(1, 6))]
    return [*rows, (60, None, None, None, None), (60, 1, "assistant", "", "x"), (60, 1, "assistant", "", "x"), (61, 0, "assistant", "a ### b\n" * 100_000, "x"), (None, 0, "user", "hi", "x")]


def test_conversations_are_read_back_whole(spark):
    table = spark.createDataFrame(made_up_chats(), "conv_id long, turn long, role string, text string, formatted string")
    formatted = chat.format_conversations(table)
    want = {}
    for c, t, role, text, _ in sorted(made_up_chats(), key=lambda x: (x[0] is None, x[0] or 0, x[1] is not None, x[1] or 0)):
        want.setdefault(c, []).append((role or "", text or ""))
    rows = chat.read_back(formatted).collect()
    assert {r["conv_id"]: [tuple(t) for t in r["said"]] for r in rows} == want
    assert {r["conv_id"]: r["trained"] for r in rows} == {c: "".join(t for role, t in turns if role == "assistant") for c, turns in want.items()}
    for r in formatted.collect():
        assert all(r["formatted"][at["start"]:].startswith("### ") for at in r["layout"])
        assert r["formatted"].count("</turn>") == r["formatted"].count("### ") == len(want[r["conv_id"]])
    assert chat.read_back(chat.format_conversations(table.limit(0))).count() == 0


def test_only_conflicting_content_is_escaped(spark):
    plain = spark.createDataFrame([("user", "a \\ b: </ turn>")], "role string, text string")
    assert tuple(plain.select(chat.safe_turn(F.col("role"), F.col("text"))).first()[0]) == ("user", "a \\ b: </ turn>")


def test_no_join_sends_the_vocabulary_to_every_machine(spark, capsys):
    table = spark.createDataFrame([("label", 9), ("lable", 3), ("labels", 4)], "word string, n long")
    spelling.spelling_variants(table).explain()
    spelling.trie_edges(table).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans

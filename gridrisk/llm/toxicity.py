"""Toxic text by a subsequence-kernel support vector machine.

Two words are alike when they share letter triples in order, gaps allowed: every letter a
triple spans costs a factor DECAY. An insult with inserted characters thus stays close to
the plain one. The machine is trained on words of labelled sentences, in the space spanned by
landmark words (Nyström). As the kernel is a scalar product over triples, the trained
machine folds into one weight per triple, and scoring a word no longer needs the landmarks.
A text is as toxic as its worst word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from gridrisk.llm.common import sent_if_small, ship_package, slices, stored, text_or_empty

DECAY = 0.7
LETTERS = 28  # a word's edge, a to z, and one class for all other letters
LANDMARKS = 400
#: Share of harmless training sentences that may lie beyond the boundary.
FALSE_ALARMS = 0.0005
LONGEST = 16
KEPT_WORDS = 300_000
_NO_LETTER = re.compile(r"[\W\d_]+")
_SPACED = re.compile(r"(?<!\w)\w(?:[^\w\n]\w){2,}(?!\w)")


def words(text: str) -> set[str]:
    """Distinct lower-case words, with letters spelled one by one also joined."""
    text = text.lower()
    return {*text.split(), *(m.group().replace(" ", "") for m in _SPACED.finditer(text))}


def letter_codes(word: str) -> list[int]:
    """Letter classes of a word between its edges; nothing for words under three letters."""
    letters = [ord(c) - 96 if "a" <= c <= "z" else LETTERS - 1 for c in _NO_LETTER.sub("", word)]
    return [0, *letters, 0] if len(letters) > 2 else []


def parts(codes: list[int]) -> list[list[int]]:
    """A word's letters; a long word's in overlapping parts of LONGEST letters."""
    return [codes] if len(codes) <= LONGEST else [codes[i:i + LONGEST] for i in range(0, len(codes) - LONGEST // 2, LONGEST // 2)]


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Gap-weighted kernel over common triples for each pair of rows of two code matrices."""
    n, rows, columns = len(a), a.shape[1], b.shape[1]
    before = np.ones((rows + 1, columns + 1, n))
    for level in range(3):
        now, total = np.zeros((rows + 1, columns + 1, n)), np.zeros(n)
        for i in range(rows):
            run = np.zeros(n)
            for j in range(columns):
                match = (a[:, i] == b[:, j]) * DECAY**2 * before[i, j]
                total += match
                run = DECAY * run + match
                now[i + 1, j + 1] = DECAY * now[i, j + 1] + run
        before = now
    return total


def triples(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Triple numbers of each row, and the weight that each place of the row gives them."""
    at = np.array(list(combinations(range(codes.shape[1]), 3)))
    return (codes[:, at[:, 0]] * LETTERS + codes[:, at[:, 1]]) * LETTERS + codes[:, at[:, 2]], DECAY ** (at[:, 2] - at[:, 0] + 1.0)


class WordMachine:
    """A trained machine: one weight for each letter triple and an offset."""

    def __init__(self, weights: np.ndarray, offset: float):
        self.weights, self.offset = weights, offset
        self.known: dict[str, float] = {}

    def margins(self, new: list[str]) -> np.ndarray:
        """Signed distance of each word from the boundary; words under three letters get the offset."""
        out = np.full(len(new), self.offset)
        by_length: dict[int, tuple[list[int], list[list[int]]]] = {}
        for i, w in enumerate(new):
            for codes in parts(letter_codes(w)):
                if codes:
                    where, rows = by_length.setdefault(len(codes), ([], []))
                    where.append(i)
                    rows.append(codes)
        for where, rows in by_length.values():
            for k in range(0, len(rows), 20_000):
                codes = np.array(rows[k:k + 20_000])
                which, weight = triples(codes)
                value = self.weights[which] @ weight / np.sqrt(kernel(codes, codes)) + self.offset
                np.maximum.at(out, where[k:k + 20_000], value)
        return out

    def worst(self, texts: Iterable[str]) -> np.ndarray:
        """Margin of the worst word of each text."""
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        lists = [words(t) for t in texts]
        new = list(set().union(*lists).difference(self.known))
        self.known.update(zip(new, self.margins(new).tolist()))
        return np.array([max(map(self.known.__getitem__, x), default=self.offset) for x in lists])


def _features(sample: list[str]) -> np.ndarray:
    """Normalised triple features of words of three letters or more."""
    out = np.zeros((len(sample), LETTERS**3), np.float32)
    for i, w in enumerate(sample):
        which, weight = triples(np.array([parts(letter_codes(w))[0]]))
        np.add.at(out[i], which[0], weight)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _embedded(sample: list[str], project: np.ndarray) -> np.ndarray:
    """Coordinates of words in the space of the landmarks, a few words at a time."""
    return np.concatenate([_features(sample[i:i + 500]) @ project.T for i in range(0, len(sample), 500)])


def _disturbed(word: str) -> list[str]:
    """A word with one letter put in at each inner place: what obfuscation does to insults."""
    return [word[:i] + "xqzjvkw"[(i + len(word)) % 7] + word[i:] for i in range(1, len(word))]


def fit(sentences: dict[str, int], penalty: float = 10.0) -> WordMachine:
    """Train on distinct sentences with the label of their texts (1: toxic).

    Toxic texts also hold harmless sentences. So the positive words are those that at least
    three toxic sentences and hardly any other have; all other words are negative. Words
    that the machine takes for insults in harmless sentences are added in further rounds.
    """
    bad, fine = Counter(), Counter()
    for s, toxic in sentences.items():
        (bad if toxic else fine).update({_NO_LETTER.sub("", w) for w in words(s)})
    share = max(1, sum(sentences.values())) / max(1, len(sentences))
    least = max(3, sum(sentences.values()) // 2000)
    positive = sorted(w for w, n in bad.items() if len(w) > 2 and n >= least and n / (n + fine[w]) > 1 - (1 - share) / 5)
    if not positive:
        return WordMachine(np.zeros(LETTERS**3), -1.0)
    others = [w for w, _ in fine.most_common() if len(w) > 2 and w not in set(positive)]
    negative = others[:1500]
    plus_words = [v for w in positive for v in [w, *_disturbed(w)]]
    for _ in range(6):
        landmarks = _features(positive[:LANDMARKS // 2] + negative[-LANDMARKS // 2:])
        values, vectors = np.linalg.eigh(landmarks @ landmarks.T)
        kept = values > 1e-5
        project = (vectors[:, kept] / np.sqrt(values[kept])).T @ landmarks
        plus, minus = _embedded(plus_words, project), _embedded(negative, project)
        x = np.concatenate([plus, minus])
        weights = _squared_hinge(np.concatenate([x, np.ones((len(x), 1))], 1), np.repeat([1.0, -1.0], [len(plus), len(minus)]), penalty)
        machine = WordMachine(weights[:-1] @ project, float(weights[-1]))
        margin = machine.margins(others)
        taken = set(negative)
        hard = [others[i] for i in np.argsort(-margin)[:1000] if margin[i] > -0.3 and others[i] not in taken]
        if not hard:
            break
        negative += hard[::-1]
    machine.known = {}
    harmless = machine.worst([s for s, toxic in sentences.items() if not toxic])
    alarm = max(0.0, float(np.quantile(harmless, 1 - FALSE_ALARMS))) if len(harmless) else 0.0
    return WordMachine(machine.weights, machine.offset - alarm)


def _squared_hinge(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Weights of a linear support vector machine: solved on the rows inside the margin until
    those stay the same."""
    w, ridge = np.zeros(x.shape[1]), np.diag([1.0] * (x.shape[1] - 1) + [1e-6])
    for step in range(40):
        inside = y * (x @ w) < 1
        best = np.linalg.solve(ridge + penalty * x[inside].T @ x[inside], penalty * x[inside].T @ y[inside])
        if np.allclose(best, w, atol=1e-6):
            break
        w = best if step < 10 else (w + best) / 2
    return w


def train(documents: DataFrame, labels: DataFrame, rows_per_label: int = 2500) -> WordMachine:
    """Fit on the texts of at most about ``rows_per_label`` labels of each kind (``doc_id``,
    ``toxic``), drawn by a hash of the id. Labels of no or another value, and those without a
    text, are skipped. Only the drawn texts leave the scan of the documents."""
    labels = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    share = lambda label: int(1_000_000 * min(1.0, rows_per_label / sizes.get(label, 1)))
    chosen = stored(labels.where(draw < F.when(F.col("toxic") == 1, share(1)).otherwise(share(0))), "drawn-labels")
    drawn = documents.where("text is not null").select("doc_id", "text").join(sent_if_small(chosen), "doc_id")
    lines = drawn.select("toxic", F.explode(F.split("text", r"(?<=[.!?])\s+|\n")).alias("sentence")).where("length(sentence) > 2")
    rows = lines.groupBy("sentence").agg(F.min("toxic").alias("toxic")).toPandas().sort_values("sentence")
    return fit(dict(zip(rows["sentence"], rows["toxic"].astype(int))))


def score(documents: DataFrame, machine: WordMachine) -> DataFrame:
    """All columns of ``documents`` plus ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Whole texts are read and no other column. Null and empty texts get the score of a text
    without any insult. Columns of these names in the input are replaced.
    """
    shared = ship_package(documents).sparkSession.sparkContext.broadcast((machine.weights, machine.offset))

    models: list[WordMachine] = []  # one per worker, as it remembers the words it has scored

    @F.arrow_udf(DoubleType())
    def worst(texts: pa.Array) -> pa.Array:
        if not models:
            models.append(WordMachine(*shared.value))
        margins = [models[0].worst(p.column("text").to_pylist()) for p in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", 2_000_000)]
        return pa.array(1 / (1 + np.exp(-4 * np.concatenate(margins)))) if margins else pa.array([], pa.float64())

    return documents.withColumn("score", worst(text_or_empty())).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

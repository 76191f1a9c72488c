"""Text quality by a generalised additive model with pairwise interactions.

The model adds one number per feature and one per chosen pair of features, each read from a table by the bins the
values fall in. Shallow trees learn the tables: each round visits every feature in turn and fits a small tree on that
feature alone to what the others leave unexplained. What a feature does to a score can be read from its table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repaycast.llm.common import fold_of, read_corpus, stored

#: About this many labelled rows at most, chosen by a hash of their id, train the model on the driver.
TRAINING_ROWS = 100_000
ACCEPTED_SCORE = 0.3

FEATURES = ("log_words", "word_length", "longest_word", "distinct_words", "commonest_word", "letterless_words",
            "capitals", "digits", "closing_marks", "other_marks", "repeated_marks", "beyond_ascii", "distinct_lines",
            "line_words", "distinct_triples", "short_words", "sentence_words", "capital_words")

_CLASS = np.zeros(256, np.uint8)
_CLASS[65:91] = 1
_CLASS[48:58] = 2
_CLASS[[ord(c) for c in ".,;:!?'\"()-"]] = 3
_CLASS[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]] = 4
_CLASS[128:] = 5
_CLASS[[9, 10, 11, 12, 13, 32]] = 6


def features_of(text: str | None) -> list[float]:
    """The values of ``FEATURES`` for one text; all are 0 without words."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    codes = np.frombuffer(data, np.uint8)
    classes = _CLASS[codes]
    kinds = np.bincount(classes, minlength=7) / len(codes)
    marks = (classes == 3) | (classes == 4)
    repeated = np.count_nonzero(marks[1:] & (codes[1:] == codes[:-1])) / len(codes)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    numbers = {}
    order = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    pairs = order[:-2] * len(numbers) + order[1:-1]
    if len(numbers) >= 1 << 20:  # numbered afresh, or the next step could overflow
        pairs = np.unique(pairs, return_inverse=True)[1]
    triples = pairs * len(numbers) + order[2:]
    n = len(words)
    return [np.log1p(n), sizes.mean(), np.log1p(sizes.max()), len(numbers) / n, np.bincount(order).max() / n,
            sum(not w.isalnum() and not any(c > 64 for c in w) for w in numbers) / len(numbers),
            kinds[1], kinds[2], kinds[3], kinds[4], repeated, kinds[5], len(set(lines)) / len(lines),
            np.log1p(n / len(lines)), len(np.unique(triples)) / max(1, len(triples)), np.count_nonzero(sizes <= 3) / n,
            np.log1p(n / (1 + sum(data.count(c) for c in (b".", b"!", b"?")))),
            sum(w[:1].isupper() for w in words) / n]


def text_features(text: Column) -> Column:
    """``FEATURES`` of each text as an array."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([features_of(t) for t in texts], dtype=object)

    return measure(text)


@dataclass
class AdditiveModel:
    """Lookup tables of an additive model; see ``fit``."""

    base: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, values[:, i], side="right") for i, c in enumerate(self.cuts)])

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of feature values."""
        bins = self.bins(values)
        total = np.full(len(values), self.base)
        for table, own in zip(self.tables, bins):
            total += table[own]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[bins[a], bins[b]]
        return 1 / (1 + np.exp(-total))


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The gain and place of the best cut of ordered bins, in a Newton step with a penalty of 1."""
    left, size = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    if not len(left):
        return 0.0, 0
    gain = left**2 / (size + 1) + (gradient.sum() - left)**2 / (weight.sum() - size + 1)
    best = int(gain.argmax())
    return float(gain[best] - gradient.sum()**2 / (weight.sum() + 1)), best + 1


def _small_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """The values that a tree of at most ``leaves`` leaves gives to ordered bins."""
    parts = [(0, len(gradient))]
    while len(parts) < leaves:
        options = [(*_best_cut(gradient[a:b], weight[a:b]), a, b) for a, b in parts]
        gain, cut, a, b = max(options)
        if gain <= 1e-9:
            break
        parts.remove((a, b))
        parts += [(a, a + cut), (a + cut, b)]
    values = np.empty(len(gradient))
    for a, b in parts:
        values[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + 1)
    return values


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The gain and values of the best tree that cuts both features of a pair once."""
    g, h = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    quarter = lambda t: np.stack([t[:-1, :-1], t[:-1, -1:] - t[:-1, :-1], t[-1:, :-1] - t[:-1, :-1],
                                  t[-1, -1] - t[:-1, -1:] - t[-1:, :-1] + t[:-1, :-1]])
    values = np.zeros_like(gradient)
    if min(gradient.shape) < 2:
        return 0.0, values
    g, h = quarter(g), quarter(h)
    gain = (g**2 / (h + 1)).sum(0)
    a, b = np.unravel_index(gain.argmax(), gain.shape)
    step = g[:, a, b] / (h[:, a, b] + 1)
    values[:a + 1, :b + 1], values[:a + 1, b + 1:], values[a + 1:, :b + 1], values[a + 1:, b + 1:] = step
    return float(gain[a, b]), values


def fit(values: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 8, rate: float = 0.1,
        bins: int = 32) -> AdditiveModel:
    """Learn the tables from rows of feature values and their labels, 0 or 1.

    First ``rounds`` cycles over single features, then as many over the ``pairs`` pairs that explain most of the rest.
    Without rows the model gives 0.5; with labels of one kind, nearly that label.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    cuts = [np.unique(np.quantile(v, np.linspace(0, 1, bins + 1)[1:-1])) if len(v) else np.zeros(0) for v in values.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), cuts, [np.zeros(len(c) + 1) for c in cuts])
    if not len(labels):
        return model
    own = model.bins(values)
    total = np.full(len(labels), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for table, place in zip(model.tables, own):
            gradient, weight = slopes()
            step = rate * _small_tree(np.bincount(place, gradient, len(table)), np.bincount(place, weight, len(table)))
            table += step
            total += step[place]

    def pair_step(a: int, b: int) -> tuple[float, np.ndarray, np.ndarray]:
        shape = (len(cuts[a]) + 1, len(cuts[b]) + 1)
        cell = own[a] * shape[1] + own[b]
        sums = [np.bincount(cell, s, shape[0] * shape[1]).reshape(shape) for s in slopes()]
        return *_pair_tree(*sums), cell

    ranked = sorted(combinations(range(len(cuts)), 2), key=lambda p: -pair_step(*p)[0])
    model.pairs = ranked[:pairs]
    model.pair_tables = [np.zeros((len(cuts[a]) + 1, len(cuts[b]) + 1)) for a, b in model.pairs]
    for _ in range(rounds):
        for pair, table in zip(model.pairs, model.pair_tables):
            _, step, cell = pair_step(*pair)
            table += rate * step
            total += rate * step.ravel()[cell]
    return model


def learn_quality(features: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit the model on labelled rows: ``features`` has ``doc_id`` and ``features``, ``labels`` has ``quality``.

    Rows without a label or id teach nothing. Of more than ``rows`` labelled rows, about ``rows`` are chosen by a hash
    of their id.
    """
    known = stored(features.select("doc_id", "features")
                   .join(labels.where("quality IS NOT NULL").select("doc_id", "quality"), "doc_id"), "quality-labelled")
    share = min(1.0, rows / max(1, known.count()))
    chosen = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5 <= share
    known = known.where(chosen).orderBy("doc_id").toPandas()
    values = np.array(known["features"].tolist(), float).reshape(len(known), len(FEATURES))
    return fit(values, (known["quality"].to_numpy() > 0).astype(float))


def quality_score(features: Column, model: AdditiveModel) -> Column:
    """The probability that a text with these features is of good quality."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        values = np.array(rows.tolist(), float).reshape(len(rows), len(FEATURES))
        return pd.Series(shared.value.score(values))

    return score(features)


def held_out(doc_id: Column) -> Column:
    """Whether the label of a document is kept for testing: a fifth of all are."""
    return fold_of(doc_id, 5) == 0


def quality_model(features: DataFrame, labels: DataFrame) -> AdditiveModel:
    """The model learned from the labels that are not held out."""
    return learn_quality(features, labels.where(~held_out(F.col("doc_id"))))


def drop_poor_texts(docs: DataFrame, labels: DataFrame, accepted: float = ACCEPTED_SCORE) -> DataFrame:
    """Keep the documents whose score is at least ``accepted``, with all their columns.

    The model learns from ``labels`` of these documents. They are measured twice, which costs less than moving texts.
    """
    features = stored(docs.select("doc_id", text_features(F.col("text")).alias("features")), "quality-features")
    return docs.where(quality_score(text_features(F.col("text")), quality_model(features, labels)) >= accepted)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document of the corpus. Empty texts are scored like others."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", text_features(F.col("text")).alias("features"))
    docs = stored(docs, "quality-features")
    model = quality_model(docs, read_corpus(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(F.col("features"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED_SCORE).cast("int"))

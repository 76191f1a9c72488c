"""A hashed maximum-entropy language model.

A word is predicted in two steps: first its class, then the word within the class. Frequent words are classes of their
own, the others are classed by their endings. The class follows from the words before: the last word, the last two
together, and the second and third last alone (skips), each hashed to a row of weights.

The word within its class follows from the last word and the last two, each hashed to a row together with the class. A
row has a weight for each of the most frequent words of the class, and weights that the other words share by their hash.
Words that share a weight divide its probability by their smoothed frequencies.

Training makes passes over all documents that may teach. Every task starts from the shared weights, follows the
gradient over its own documents, and the weights of all tasks are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from repaycast.llm.common import fold_of, pieces, read_corpus, stored

#: Words with a class of their own, and classes of endings for all others.
OWN_CLASSES, ENDINGS = 24, 24
CLASSES = OWN_CLASSES + ENDINGS
#: Rows of weights per feature, and the features: how far back each of its words stands.
ROWS = 1 << 12
FEATURES = ((1,), (1, 2), (2,), (3,))
#: How many of these features also tell apart the words of one class. A row has as many weights for words as for classes:
#: one for each of the most frequent words, and the others shared.
WORD_FEATURES = 2
OWN_WEIGHTS, SHARED_WEIGHTS = OWN_CLASSES, ENDINGS
#: The most frequent words are sent to every task with their counts; the others are looked up by a join.
SENT_WORDS = 1 << 18
BATCH = 20_000
END = np.uint64(xxh64_intdigest(b""))


@dataclass
class Tokens:
    """The tokens of some texts in a row: each text's words, then one end."""

    hashes: np.ndarray
    endings: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Tokens:
        words: list[bytes] = []
        starts = []
        for text in texts:
            starts.append(len(words))
            words += text.encode("utf-8", "replace").lower().split()
            words.append(b"")
        hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
        data = np.frombuffer(b"   " + b" ".join(words) + b" ", np.uint8)
        behind = np.flatnonzero(data == 32)[3:]
        last, second, third = (data[behind - back].astype(np.int64) for back in (1, 2, 3))
        second = np.where(last == 32, 32, second)
        code = (last << 16) | (second << 8) | np.where(second == 32, 32, third)
        return cls(hashes, (code * 2654435761 >> 12) % ENDINGS, np.array(starts, np.int64))

    def rows(self, start: int, end: int) -> np.ndarray:
        """The row of weights of every feature, for the tokens from ``start`` to ``end``."""
        place = np.arange(start, end)
        inside = place - self.starts[np.searchsorted(self.starts, place, side="right") - 1]
        found = np.empty((len(FEATURES), end - start), np.int64)
        for feature, distances in enumerate(FEATURES):
            mixed = np.full(end - start, feature + 1, np.uint64)
            for back in distances:
                before = np.where(inside >= back, self.hashes[np.maximum(place - back, 0)], END)
                mixed = (mixed ^ before) * np.uint64(0x9E3779B97F4A7C15)
            found[feature] = feature * ROWS + (mixed >> np.uint64(52)).astype(np.int64)
        return found


@dataclass
class Vocabulary:
    """Counts of the training tokens: totals, totals by class and weight within it, and the most frequent words.

    ``own`` has the words with a class or a weight of their own, and ``own_places`` these two numbers.
    """

    tokens: int
    words: int
    place_tokens: np.ndarray
    place_words: np.ndarray
    own: np.ndarray
    own_places: np.ndarray
    sent: np.ndarray
    sent_counts: np.ndarray

    def places(self, tokens: Tokens) -> np.ndarray:
        """The class of every token, and the number of its weight among the words of that class."""
        found = np.stack([OWN_CLASSES + tokens.endings, OWN_WEIGHTS + tokens.hashes.view(np.int64) % SHARED_WEIGHTS])
        if len(self.own):
            slot = np.minimum(np.searchsorted(self.own, tokens.hashes), len(self.own) - 1)
            own = np.flatnonzero(self.own[slot] == tokens.hashes)
            found[:, own] = self.own_places[:, slot[own]]
        return found

    def biases(self) -> tuple[np.ndarray, np.ndarray]:
        """Logarithms of the shares of the classes, and for every class of the weights within it."""
        by_class, by_word = self.place_tokens.sum(axis=1) + 1, self.place_tokens + 1
        return (np.log(by_class / by_class.sum()).astype(np.float32),
                np.log(by_word / by_word.sum(axis=1, keepdims=True)).astype(np.float32))


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for piece in pieces(batch["text"]):
            tokens = Tokens.of(piece)
            words, first, counts = np.unique(tokens.hashes, return_index=True, return_counts=True)
            yield pd.DataFrame({"word": words.view(np.int64), "ending": tokens.endings[first], "n": counts})


def count_words(docs: DataFrame) -> DataFrame:
    """Every word of the texts (as its hash) with its ending class and count ``n``, stored."""
    counted = docs.select("text").mapInPandas(_count, "word long, ending int, n long")
    return stored(counted.groupBy("word", "ending").agg(F.sum("n").alias("n")), "lm-words")


def learn_vocabulary(counts: DataFrame, sent_words: int = SENT_WORDS) -> Vocabulary:
    """Totals of ``count_words``. Only totals by class and at most ``sent_words`` words come to the driver."""
    # Counts in steps of a few percent: the words above some step are the most frequent ones that can be sent.
    step = F.floor(F.log2("n") * 16).cast("int")
    steps = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words")).orderBy(F.desc("step")).collect()
    sizes = np.cumsum([row.words for row in steps])
    fitting = int(np.searchsorted(sizes, sent_words, side="right"))
    lowest = steps[fitting - 1].step if fitting else 1 << 30
    top = counts.where(step >= lowest).toPandas().sort_values(["n", "word"], ascending=[False, True])
    number = np.arange(len(top))
    rank = top[OWN_CLASSES:].groupby("ending").cumcount().to_numpy(int)
    own_class = np.where(number < OWN_CLASSES, number, OWN_CLASSES + top["ending"].to_numpy(int))
    own_weight = np.r_[np.zeros(min(len(top), OWN_CLASSES), int), rank]
    own = top.assign(place=own_class, weight=own_weight)[own_weight < OWN_WEIGHTS]
    shared = (OWN_WEIGHTS + F.pmod("word", F.lit(SHARED_WEIGHTS))).cast("int").alias("weight")
    by_place = counts.groupBy("ending", shared).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    tokens, words = np.zeros((2, CLASSES, OWN_WEIGHTS + SHARED_WEIGHTS), np.int64)
    places = OWN_CLASSES + by_place["ending"].to_numpy(int), by_place["weight"].to_numpy(int)
    tokens[places], words[places] = by_place["n"], by_place["words"]
    total, distinct = int(tokens.sum()), int(words.sum())
    before = OWN_CLASSES + own["ending"].to_numpy(int), OWN_WEIGHTS + own["word"].to_numpy(np.int64) % SHARED_WEIGHTS
    np.subtract.at(tokens, before, own["n"].to_numpy(np.int64))
    np.subtract.at(words, before, 1)
    tokens[own["place"], own["weight"]], words[own["place"], own["weight"]] = own["n"], 1
    by_hash = np.argsort(own["word"].to_numpy(np.int64).view(np.uint64))
    hashes = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return Vocabulary(total, distinct, tokens, words, own["word"].to_numpy(np.int64).view(np.uint64)[by_hash],
                      own[["place", "weight"]].to_numpy(np.int64).T[:, by_hash], hashes[order], top["n"].to_numpy(np.int64)[order])


def odds(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token a row of scores, their exponentials, and the sum of these."""
    scores = weights.take(rows[0], axis=0)
    for row in rows[1:]:
        scores += weights.take(row, axis=0)
    scores += bias
    np.clip(scores, -60, 60, out=scores)
    odds = np.exp(scores)
    # A matrix product would start threads of its own in every task.
    return scores, odds, np.einsum("ij->i", odds)


def steps(tokens: Tokens, places: np.ndarray, biases: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple]:
    """Both steps of the prediction, batch by batch: the numbers of the tokens, their rows, their bias, and what is to be
    predicted. Words that are a class of their own have no second step."""
    by_class, by_word = biases
    for start in range(0, places.shape[1], BATCH):
        classes, words = places[:, start:start + BATCH]
        rows = tokens.rows(start, start + len(classes))
        yield np.arange(start, start + len(classes)), rows, by_class, classes
        inside = np.flatnonzero(classes >= OWN_CLASSES)
        classes = classes[inside]
        # Every class finds the weights of a context in another row.
        hashed = (rows[:WORD_FEATURES, inside] + classes * 0x9E5) % ROWS
        first = (len(FEATURES) + np.arange(WORD_FEATURES)) * ROWS
        yield start + inside, first[:, None] + hashed, by_word.take(classes, axis=0), words[inside]


def sums_of_runs(values: np.ndarray, order: np.ndarray, first: np.ndarray, short: int = 32) -> np.ndarray:
    """Add up the rows of ``values``, taken in ``order``, from each of ``first`` to the next. The second rows of all short
    runs are added at once, then the third ones, and so on; long runs are added up one by one."""
    size = np.diff(np.r_[first, len(order)])
    found = values.take(order[first], axis=0)
    for place in range(1, short):
        longer = np.flatnonzero((size > place) & (size <= short))
        found[longer] += values.take(order[first[longer] + place], axis=0)
    for run in np.flatnonzero(size > short):
        found[run] = values.take(order[first[run]:first[run] + size[run]], axis=0).sum(axis=0)
    return found


def follow_gradient(weights: np.ndarray, seen: np.ndarray, bias: np.ndarray, rows: np.ndarray, right: np.ndarray,
                    rate: float = 4.0) -> None:
    """Improve ``weights`` in place on some tokens, and add to ``seen`` how often each row was used.

    A row moves by its mean gradient; the more it has been used, the less.
    """
    _, gradient, total = odds(weights, bias, rows)
    gradient *= (-1 / total)[:, None]
    gradient[np.arange(len(right)), right] += 1
    # Small numbers are sorted faster.
    for row in rows.astype(np.min_scalar_type(len(weights))):
        order = np.argsort(row, kind="stable")
        ordered = row[order]
        first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:len(row)])
        used = np.diff(np.r_[first, len(ordered)])
        touched = ordered[first]
        seen[touched] += used
        moved = sums_of_runs(gradient, order, first)
        moved *= (rate / (seen[touched] + 10.0)).astype(np.float32)[:, None]
        weights[touched] += moved


def log_chances(weights: np.ndarray, biases: tuple[np.ndarray, np.ndarray], tokens: Tokens, places: np.ndarray) -> np.ndarray:
    """For each token the log10 probability of its class and of its weight within the class, after the words before it."""
    found = np.zeros(places.shape[1])
    for numbers, rows, bias, right in steps(tokens, places, biases):
        scores, _, total = odds(weights, bias, rows)
        found[numbers] += np.log10(np.exp(scores[np.arange(len(right)), right]) / total)
    return found


def train(docs: DataFrame, vocabulary: Vocabulary, rounds: int = 2) -> np.ndarray:
    """Learn the weights from column ``text``. Each round reads its own part of the texts, and together they read all.

    What a task returns, and what reaches the driver, has the fixed size of the weights.
    """
    context = SparkSession.active().sparkContext
    weights = np.zeros(((len(FEATURES) + WORD_FEATURES) * ROWS, CLASSES), np.float32)
    names = [f"w{c}" for c in range(CLASSES)]
    for number in range(rounds):
        shared = context.broadcast((weights, vocabulary))

        def improve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            start, known = shared.value
            biases = known.biases()
            own, seen = start.copy(), np.zeros(len(start))
            for batch in batches:
                for piece in pieces(batch["text"]):
                    tokens = Tokens.of(piece)
                    for _, rows, bias, right in steps(tokens, known.places(tokens), biases):
                        follow_gradient(own, seen, bias, rows, right)
            used = np.flatnonzero(seen)
            moved = (own[used] - start[used]) * seen[used, None]
            frame = pd.DataFrame(moved.astype(np.float32), columns=names)
            yield frame.assign(row=used, seen=seen[used])

        part = F.pmod(F.xxhash64("text"), F.lit(rounds)) == number
        moved = (docs.where(part).select("text").mapInPandas(improve, ", ".join(f"{n} float" for n in names) + ", row int, seen double")
                 .groupBy("row").agg(*[(F.sum(n) / F.sum("seen")).cast("float").alias(n) for n in names]).toPandas())
        weights = weights.copy()
        weights[moved["row"].to_numpy(int)] += moved[names].to_numpy(np.float32)
    return weights


def score_texts(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, weights: np.ndarray) -> DataFrame:
    """Score each text by the model and by word frequencies alone.

    Returns one row per input row, in any order: ``doc_id``, ``n_tokens``, ``n_known`` (tokens that training had),
    ``base_score`` and ``score``, both log10 probabilities of the whole text with its end. A null text counts as empty.
    ``base_score`` uses frequencies with one added. Other columns are ignored.

    Frequent words are scored on the spot. The others leave the task as (row, word) with their number and meet their
    counts in a join; no word is frequent enough there to fill one task.
    """
    shared = SparkSession.active().sparkContext.broadcast((weights, vocabulary))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, known = shared.value
        biases = known.biases()
        within = np.log10(known.place_tokens + known.place_words + 1.0)
        gains = np.log10(known.sent_counts + 1.0)
        for batch in batches:
            done = 0
            for piece in pieces(batch["text"]):
                ids = batch["row"].to_numpy(np.int64)[done:done + len(piece)]
                names = batch["id"].to_numpy(object)[done:done + len(piece)]
                done += len(piece)
                tokens = Tokens.of(piece)
                places = known.places(tokens)
                chance = log_chances(weights, biases, tokens, places) - within[tuple(places)]
                size = np.diff(np.r_[tokens.starts, len(chance)])
                sent = np.zeros(len(chance), bool)
                gain = np.zeros(len(chance))
                if len(known.sent):
                    slot = np.minimum(np.searchsorted(known.sent, tokens.hashes), len(known.sent) - 1)
                    sent = known.sent[slot] == tokens.hashes
                    gain[sent] = gains[slot[sent]]
                # One row per text with what is known here. Its word is arbitrary and counts zero times.
                yield pd.DataFrame({"row": ids, "id": names, "word": ids * 0x9E3779B97F4A7 ^ 0x5bd1e995, "n": 0, "size": size,
                                    "known": np.add.reduceat(sent.astype(np.int64), tokens.starts),
                                    "gain": np.add.reduceat(gain, tokens.starts),
                                    "context": np.add.reduceat(chance, tokens.starts)})
                owner = np.repeat(np.arange(len(piece)), size)[~sent]
                words = tokens.hashes[~sent]
                order = np.lexsort((words, owner))
                owner, words = owner[order], words[order]
                first = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])][:len(words)])
                yield pd.DataFrame({"row": ids[owner[first]], "id": None, "word": words[first].view(np.int64),
                                    "n": np.diff(np.r_[first, len(words)]), "size": 0, "known": 0, "gain": 0.0, "context": 0.0})

    # Ids travel as text, which keeps nulls and large numbers as they are.
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string").alias("id"), "text")
    parts = numbered.mapInPandas(
        score, "row long, id string, word long, n int, size int, known int, gain double, context double")
    rare = F.coalesce(F.col("count"), F.lit(0))
    sums = (parts.join(counts.select("word", F.col("n").alias("count")), "word", "left").groupBy("row").agg(
        F.max("id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), F.sum("size").alias("n_tokens"),
        F.sum(F.col("known") + F.when(rare > 0, F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.col("gain") + F.col("n") * F.log10(rare + 1)).alias("gain"), F.sum("context").alias("context")))
    every = float(np.log10(vocabulary.tokens + vocabulary.words + 1))
    return sums.select("doc_id", "n_tokens", "n_known", (F.col("gain") - F.col("n_tokens") * every).alias("base_score"),
                       (F.col("gain") + F.col("context")).alias("score"))


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every document of the corpus, by a model of six sevenths of them."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold_of(F.col("doc_id"), 7) == 2
    known = docs.where(~held_out)
    counts = count_words(known)
    vocabulary = learn_vocabulary(counts)
    scored = score_texts(docs, counts, vocabulary, train(known, vocabulary))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score")

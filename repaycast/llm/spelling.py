"""Grouping spelling variants of words.

Two words are near if one inserted, deleted or replaced character separates them. Most edits of a word are no words, so
they are tried against Bloom filters of the vocabulary first, one per word length, and only those that pass are
shuffled to an exact join. A near word that is much more common becomes the word's form; following the forms leads from
every variant to its root.

The filters are built in segments of fixed size and broadcast a fixed number at a time, so what an executor holds does
not grow with the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repaycast.llm.common import pieces, stored

#: Words are runs of Latin letters.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: A filter segment has this many 64-bit blocks, for about half as many words.
SEGMENT = 1024
#: Segments that are broadcast at a time: 64 MB.
BROADCAST = 8192
#: A task tries the edits of about this many words.
WORDS = 100_000
#: A task tries at most about this many edits at a time.
STEP = 500_000


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all texts, with A-Z in lower case."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for piece in pieces(batch["text"]):
                counts.update(WORD.findall("\n".join(piece).encode().lower().decode()))
                if len(counts) > 300_000:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        if counts:
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    parts = docs.select("text").mapInPandas(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def _weights(length: int) -> np.ndarray:
    """An odd 64-bit factor for each place in a word."""
    return np.random.default_rng(11).integers(0, 2**63, length, np.uint64) * np.uint64(2) + np.uint64(1)


def _letters(words: list[str]) -> np.ndarray:
    """Words of one length as rows of character codes, which are all below 256."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1).astype(np.uint64)


def _places(sums: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment, block and bits of words in the filter of their length, from the weighted sums of their letters."""
    mixed = (sums ^ (sums >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    one, six = np.uint64(1), np.uint64(63)
    bits = one << (mixed & six)
    for shift in (6, 12, 18):
        bits |= one << ((mixed >> np.uint64(shift)) & six)
    segment = ((mixed >> np.uint64(34)) % np.uint64(segments)).astype(np.int64)
    return segment, ((mixed >> np.uint64(24)) & np.uint64(SEGMENT - 1)).astype(np.int64), bits


def _by_length(batches: Iterator[pd.DataFrame]):
    """Length, words and counts of the rows of each batch, a bounded number of characters at a time."""
    for batch in batches:
        for length, rows in batch.groupby("length"):
            step = max(1, STEP // length)
            for start in range(0, len(rows), step):
                part = rows.iloc[start:start + step]
                yield length, part["word"].tolist(), part["n"].to_numpy()


def _segments(words: DataFrame, shards: dict[int, tuple[int, int]]) -> DataFrame:
    """The segments of all filters. ``shards`` has the first segment and number of segments for each length."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for length, part, _ in _by_length(batches):
            first, count = shards[length]
            segment, block, bits = _places((_letters(part) * _weights(length)).sum(1), count)
            yield pd.DataFrame({"segment": first + segment, "block": block, "bits": bits.view(np.int64)})

    # Blocks are merged by Spark; each segment is one row of at most as many blocks as a segment has.
    placed = words.mapInPandas(place, "segment long, block int, bits long")
    return (placed.groupBy("segment", "block").agg(F.bit_or("bits").alias("bits"))
            .groupBy("segment").agg(F.collect_list("block").alias("blocks"), F.collect_list("bits").alias("bits")))


def _edits(shards: dict[int, tuple[int, int]], alphabets: dict[int, str], start: int, filters):
    """A function that tries all edits of words against the filter segments from ``start`` on."""

    def passed(sums: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
        first, count = shards[length]
        segment, block, bits = _places(sums, count)
        segment += first - start
        table = filters.value
        here = (segment >= 0) & (segment < len(table))
        return np.nonzero(here & (table[np.where(here, segment, 0), block] & bits == bits))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for length, words, counts in _by_length(batches):
            letters, weights = _letters(words), _weights(length)
            weighted = letters * weights
            sums = weighted.sum(1, keepdims=True)
            found = []
            if length - 1 in shards:
                # The letters behind the deleted one move up a place.
                moved = np.zeros_like(weighted)
                moved[:, :-1] = letters[:, 1:] * weights[:-1]
                behind = moved[:, ::-1].cumsum(1)[:, ::-1]
                rows, places = passed(weighted.cumsum(1) - weighted + behind, length - 1)
                # Deleting any of several equal letters in a row gives the same word: the first of them counts.
                first = (places == 0) | (letters[rows, places] != letters[rows, places - 1])
                found += [(r, words[r][:p] + words[r][p + 1:], True) for r, p in zip(rows[first], places[first])]
            for letter in alphabets[length]:
                code = np.uint64(ord(letter))
                rows, places = passed(sums + (code - letters) * weights, length)
                other = letters[rows, places] != code
                found += [(r, words[r][:p] + letter + words[r][p + 1:], False) for r, p in zip(rows[other], places[other])]
            if found:
                rows, edits, deleted = zip(*found)
                yield pd.DataFrame({"word": [words[r] for r in rows], "n": counts[list(rows)], "near": edits, "deleted": deleted})

    return run


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of words that one edit separates: ``word``, ``n``, ``near`` and ``near_n``.

    ``words`` has distinct words in ``word``, their counts ``n`` and their ``length``.
    """
    spark = words.sparkSession
    shards, total = {}, 0
    for row in words.groupBy("length").count().orderBy("length").collect():
        shards[row["length"]] = (total, 2 * row["count"] // SEGMENT + 1)
        total += shards[row["length"]][1]
    letters = words.select("length", F.explode(F.split("word", "")).alias("letter")).distinct()
    alphabets = {row.length: "".join(sorted(row.letters))
                 for row in letters.groupBy("length").agg(F.collect_list("letter").alias("letters")).collect()}
    segments = stored(_segments(words, shards), "spelling-filters")
    # Trying the edits takes far longer than reading the words, so tasks are cut by words and not by bytes.
    dealt = words.repartition(total * SEGMENT // 2 // WORDS + 1)
    tried = [words.select("word", "n", F.col("word").alias("near"), F.lit(False).alias("deleted")).limit(0)]
    for start in range(0, total, BROADCAST):
        table = np.zeros((min(BROADCAST, total - start), SEGMENT), np.uint64)
        for row in segments.where(F.col("segment").between(start, start + BROADCAST - 1)).toLocalIterator():
            table[row.segment - start, row.blocks] = np.array(row.bits, np.int64).view(np.uint64)
        filters = spark.sparkContext.broadcast(table)
        edits = dealt.mapInPandas(_edits(shards, alphabets, start, filters), tried[0].schema)
        tried.append(stored(edits, "spelling-edits"))
        filters.unpersist()
    exact = reduce(DataFrame.union, tried).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    # A deletion leads from the longer word to the shorter one only.
    back = exact.where("deleted").select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"),
                                         F.col("n").alias("near_n"))
    return exact.select("word", "n", "near", "near_n").union(back)


def find_roots(forms: DataFrame) -> DataFrame:
    """Follow each word's ``form`` to the last one: ``word`` and ``root``. Steps double, so few rounds are needed."""
    steps = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = steps.join(further, "root", "left")
        if joined.where("next IS NOT NULL").isEmpty():
            return steps
        steps = stored(joined.select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def group_spellings(docs: DataFrame, min_chars: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Form and root of every word with ``min_chars`` letters and ``min_count`` occurrences or more in the texts.

    A word's form is the most common word near it (ties: the first in code-point order), if that occurs at least
    ``ratio`` (2 or more) times as often. Returns ``word``, ``form`` (null if none), ``root`` (the word itself if it has
    no form), ``n``, ``n_near`` (number of near words) and ``form_n``.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case; text in other scripts has none.
    Null and empty texts have no words, and repeated rows count as often as they come. Other columns are ignored.
    """
    words = word_counts(docs).where((F.char_length("word") >= min_chars) & (F.col("n") >= min_count))
    words = stored(words.withColumn("length", F.char_length("word")), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = stored(near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best), "spelling-near")
    common = -F.col("best.less") >= ratio * F.col("n")
    forms = near.select("word", "n_near", F.when(common, F.col("best.near")).alias("form"),
                        F.when(common, -F.col("best.less")).alias("form_n"))
    roots = find_roots(forms.where("form IS NOT NULL"))
    return (words.join(forms, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                    "form_n"))

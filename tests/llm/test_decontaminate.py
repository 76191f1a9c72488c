"""Benchmark passages: the FM-index against a scan of every window."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from repaycast.llm.decontaminate import FMIndex, mark_contamination, words_of


def by_scan(text, items, window):
    words = words_of(text)
    hit, held = set(), set()
    for item, phrase in items:
        phrase = words_of(phrase)
        size = min(window, len(phrase))
        wanted = {tuple(phrase[i:i + size]) for i in range(len(phrase) - size + 1)} if size else set()
        for start in range(len(words) - size + 1):
            if tuple(words[start:start + size]) in wanted:
                hit.update(range(start, start + size))
                held.add(item)
    return len(words), len(hit), sorted(held), bool(hit) and 20 * len(hit) >= len(words)


def test_index_counts_and_locates():
    rng = np.random.default_rng(1)
    values = np.r_[rng.integers(1, 5, 400), np.tile([1, 2, 3], 60), 0]
    index = FMIndex(values)
    phrases = np.array([[0, 0, 2], [0, 1, 2], [1, 2, 3], [4, 4, 4], [0, 0, 9]])
    lengths = np.array([1, 2, 3, 3, 1])
    low, high = index.ranges(phrases, lengths)
    for phrase, length, a, b in zip(phrases, lengths, low, high):
        want = [i for i in range(len(values) - length) if (values[i:i + length] == phrase[3 - length:]).all()]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == want


@pytest.mark.parametrize("block_chars", [8_000_000, 60])
def test_marks_equal_a_scan(spark, block_chars):
    rng = random.Random(3)
    vocabulary = ["a", "B", "c1", "é", "the"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([2, 5, 9])))) for i in range(12)]
    items += [(3, "the the B"), (20, None), (21, "?!"), (None, "a a a")]
    texts = ["; ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(60)] + [None, "", "?"]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    known = [(i, t) for i, t in items if i is not None]
    for row in mark_contamination(docs, bench, 5, block_chars).collect():
        mark = row.contamination
        assert (mark.n_words, mark.n_hit, mark["items"], mark.contaminated) == by_scan(row.text, known, 5)
        assert sum(len(words_of(row.text[s.start:s.end])) for s in mark.remove) == mark.n_hit


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert mark_contamination(docs, none).select("contamination.n_words", "contamination.n_hit").first() == (2, 0)
    bench = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert mark_contamination(docs.limit(0), bench).count() == 0
    assert mark_contamination(docs.where(F.lit(True)), bench).first().contamination.contaminated

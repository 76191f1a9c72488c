"""The language model against plain counts, and held-out texts against word frequencies."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from repaycast.llm.lm import Tokens, count_words, learn_vocabulary, log_chances, score_texts, sums_of_runs, train


@pytest.mark.parametrize("sent_words", [1 << 18, 10, 0])
def test_scores(spark, sent_words):
    rng = random.Random(6)
    # Two made-up languages: the words before tell which words follow.
    words = [[a + b for a in letters for b in letters] for letters in ("abcd", "wxyz")]
    texts = [" ".join(rng.choices(words[i % 2], k=80)) for i in range(300)]
    odd = [(-1, None), (-1, ""), (None, "AB new\tword"), (-2, "ab " * 60_000)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + odd, "doc_id long, text string")
    known = docs.where("doc_id >= 0 AND doc_id < 250")
    counts = count_words(known)
    vocabulary = learn_vocabulary(counts, sent_words)
    rows = score_texts(docs, counts, vocabulary, train(known, vocabulary)).collect()
    seen = Counter(w for t in texts[:250] for w in [*t.split(), ""])
    total, distinct = sum(seen.values()), len(seen)
    assert (vocabulary.tokens, vocabulary.words) == (total, distinct)

    def plain(text):
        tokens = [*(text or "").lower().split(), ""]
        score = sum(math.log10((seen[t] + 1) / (total + distinct + 1)) for t in tokens)
        return len(tokens), sum(seen[t] > 0 for t in tokens), round(score, 5)

    want = Counter((i, *plain(t)) for i, t in [*enumerate(texts), *odd])
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 5)) for r in rows) == want
    held_out = [r for r in rows if (r.doc_id or 0) >= 250]
    assert len(held_out) == 50 and all(r.score > r.base_score for r in held_out)


def test_a_text_does_not_depend_on_its_neighbours():
    alone, after = Tokens.of(["one two three"]), Tokens.of(["x y z", "one two three"])
    assert (alone.rows(0, 4) == after.rows(4, 8)).all()
    assert (alone.endings == after.endings[4:]).all()


@pytest.mark.parametrize("sent_words", [1 << 18, 0])
def test_context_tells_apart_the_words_of_one_class(spark, sent_words):
    # Made-up texts: 30 frequent words, and two rarer ones with the same ending that each follow a word of their own.
    rng = random.Random(4)
    frequent = [a + b for a in "abcde" for b in "uvwxyz"]
    texts = [" ".join(rng.choices(frequent, k=20)) + (" left caring" if i % 2 else " right daring") for i in range(400)]
    known = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    counts = count_words(known)
    vocabulary = learn_vocabulary(counts, sent_words)
    classes, _ = vocabulary.places(Tokens.of(["caring daring"]))
    assert classes[0] == classes[1]
    weights = train(known, vocabulary)
    # Chances of every word after "left": the usual one is likeliest of its class, and all add up to one with the unseen.
    words = sorted({w for t in texts for w in t.split()})
    tokens = Tokens.of([f"left {w}" for w in words] + ["left"])
    places = vocabulary.places(tokens)
    chances = log_chances(weights, vocabulary.biases(), tokens, places)
    seen = Counter(w for t in texts for w in [*t.split(), ""])
    mass = (vocabulary.place_tokens + vocabulary.place_words + 1)[tuple(places)]
    after = {w: 10**chances[i] * (seen[w] + 1) / mass[i] for w, i in [*zip(words, range(1, 3 * len(words), 3)), ("", -1)]}
    assert after["caring"] > 5 * after["daring"]
    assert 0.8 < sum(after.values()) <= 1


def test_sums_of_short_and_long_runs():
    values = np.arange(600, dtype=np.float32).reshape(200, 3)
    first = np.array([0, 1, 3, 40, 72, 105])
    order = np.arange(200)[::-1]
    assert (sums_of_runs(values, order, first) == np.add.reduceat(values[order], first)).all()
    assert sums_of_runs(values[:0], order[:0], first[:0]).shape == (0, 3)

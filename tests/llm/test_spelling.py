"""Spelling variants against a comparison of every pair of words."""

import random
import re
from collections import Counter

import repaycast.llm.spelling as spelling
from repaycast.llm.spelling import group_spellings

SCHEMA = "doc_id long, text string, word string, n string"


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_forms(texts, min_chars=5, min_count=3):
    """The same grouping, by trying every pair."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", t.translate(lower)))
    words = {w: n for w, n in counts.items() if len(w) >= min_chars and n >= min_count}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for word in words:
        best = min(near[word], key=lambda v: (-words[v], v), default=None)
        form[word] = best if best and words[best] >= 2 * words[word] else None
    def root(word):
        return root(form[word]) if form[word] else word
    return {w: (form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}


def made_up_texts():
    """Words over few letters, so that many are near each other, with long chains of ever more common ones."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abÀÿé", k=rng.randrange(4, 8))) for _ in range(250)]
    chain = ["kkkkkkkk"[:8 - i] + "mmmmmmmm"[:i] for i in range(7)]
    texts = [" ".join(rng.choices(words, k=40)) for _ in range(60)]
    return texts + [" 1".join([w] * (3 * 2**i)) for i, w in enumerate(chain)] + [None, "", "Straße STRASSE strasse x-y", "a" * 5000]


def found(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    rows = group_spellings(docs).collect()
    result = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(result) == len(rows)
    return result


def test_matches_all_pairs(spark):
    texts = made_up_texts()
    want = plain_forms(texts)
    assert len(want) > 100 and want["kkkkkkkk"][1] == "kkmmmmmm"
    assert found(spark, texts) == want


def test_filters_broadcast_in_parts_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BROADCAST", 2)
    texts = made_up_texts()
    assert found(spark, texts) == plain_forms(texts)


def test_no_words(spark):
    assert found(spark, [None, "", "12 34", "four five"]) == {}
    assert group_spellings(spark.createDataFrame([], SCHEMA)).collect() == []

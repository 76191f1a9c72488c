"""Language identification on invented words of two languages."""

import random

from pyspark.sql import functions as F

from repaycast.llm.language import learn_profiles, ngram_counts, predict_language

SYLLABLES = {"a": ["ka", "to", "mi", "ru"], "b": ["sch", "über", "ent", "ngl"]}


def sentence(rng, lang, words=30):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words)) + ", 12!"


def test_ngrams_stay_within_words(monkeypatch):
    keys, counts = ngram_counts("Ab b")
    # Letters a, b, b; the pair ab; and with word edges _ab, ab_, _b_.
    assert counts.sum() == 3 + 1 + 3 and len(keys) == 2 + 1 + 3
    whole = ngram_counts("aB éc " * 50 + "x")
    monkeypatch.setattr("repaycast.llm.language.PIECE_CHARS", 7)
    pieced = ngram_counts("aB éc " * 50 + "x")
    assert (whole[0] == pieced[0]).all() and (whole[1] == pieced[1]).all()


def test_held_out_sentences_are_told_apart(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang), lang) for i in range(60) for lang in "ab"]
    docs = spark.createDataFrame(rows + [(99, None, "a"), (99, "x", None)], "doc_id long, text string, lang string")
    profiles = learn_profiles(docs.where("doc_id < 30 OR doc_id = 99"))
    assert sorted(profiles) == ["a", "b"]
    found = docs.where("doc_id >= 30 AND doc_id < 99").select("lang", predict_language(F.col("text"), profiles).alias("p"))
    assert found.where("p.lang <> lang OR p.score <= 0 OR p.score > 1").count() == 0


def test_texts_without_letters_and_empty_profiles(spark):
    docs = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    rows = docs.select(predict_language(F.col("text"), {}).alias("p")).collect()
    assert {(r.p.lang, r.p.score) for r in rows} == {("und", 0.0)}
    assert learn_profiles(docs.withColumn("lang", F.lit("a")).limit(0)) == {}

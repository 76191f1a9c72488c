"""Language identification by rank-order profiles.

The most frequent letter n-grams of a language, in order, are its profile. A document gets the language whose profile
is nearest to the document's own list: each n-gram adds the distance between its two places, or the full length of the
profile where the language lacks it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from repaycast.llm.common import PIECE_CHARS, fold_of, pieces, read_corpus

PROFILE_SIZE = 400
#: Stands in the unused places of n-grams shorter than three letters; no character has this number.
_UNUSED = (1 << 21) - 1


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 where it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def _merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    merged, place = np.unique(np.concatenate(keys), return_inverse=True)
    return merged, np.bincount(place, np.concatenate(counts), len(merged)).astype(np.int64)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to three letters with their counts, sorted by n-gram.

    An n-gram is packed into one number. Anything that is not a letter ends a word; the first and last letters of a
    word also count together with its edge.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    keys, counts = [], []
    for start in range(0, len(codes), PIECE_CHARS):
        before = codes[start - 1:start] if start else np.zeros(1, np.uint32)
        part = np.r_[before, codes[start:start + PIECE_CHARS + 1], np.zeros(1, np.uint32)]
        part = _letters()[part].astype(np.int64)[:min(PIECE_CHARS, len(codes) - start) + 2]
        left, middle, right = part[:-2], part[1:-1], part[2:]
        inside = middle > 0
        left, middle, right = left[inside], middle[inside], right[inside]
        paired = right > 0
        grams = np.concatenate([
            (left << 42) | (middle << 21) | right,
            (_UNUSED << 42) | (middle[paired] << 21) | right[paired],
            (_UNUSED << 42) | (_UNUSED << 21) | middle])
        found = np.unique(grams, return_counts=True)
        keys.append(found[0])
        counts.append(found[1])
    if len(keys) == 1:
        return keys[0], counts[0]
    return _merge(keys, counts) if keys else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _count_by_language(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            found = defaultdict(list)
            for piece in pieces(texts):
                keys, counts = ngram_counts("\n".join(piece))
                found["keys"].append(keys)
                found["counts"].append(counts)
            keys, counts = _merge(found["keys"], found["counts"])
            yield pd.DataFrame({"lang": lang, "gram": keys, "n": counts})


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams of each language, ties by n-gram, from columns ``text`` and ``lang``.

    Rows without text or language teach nothing. Counts cover all rows; only the profiles come to the driver, so its
    memory follows the number of languages.
    """
    counts = (docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
              .mapInPandas(_count_by_language, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles = defaultdict(list)
    for row in counts.withColumn("place", place).where(F.col("place") <= size).orderBy("lang", "place").collect():
        profiles[row.lang].append(row.gram)
    return {lang: np.array(grams, np.int64) for lang, grams in profiles.items()}


def predict_language(text: Column, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> Column:
    """The nearest language of each text, as a struct ``lang``, ``score``.

    ``score`` is 1 for a document whose n-grams stand exactly where the profile has them and 0 where it shares none.
    A null text, a text without letters, or an empty set of profiles gives ``und`` with score 0. Of equally near
    languages the first by name wins.
    """
    names = sorted(profiles)
    grams = np.unique(np.concatenate([profiles[n] for n in names])) if names else np.zeros(0, np.int64)
    # The place of every known n-gram in every language; the last column is for n-grams that no profile has.
    places = np.full((len(names), len(grams) + 1), -1, np.int64)
    for row, name in enumerate(names):
        places[row, np.searchsorted(grams, profiles[name])] = np.arange(len(profiles[name]))
    shared = SparkSession.active().sparkContext.broadcast((names, grams, places))

    def nearest(text: str | None) -> tuple[str, float]:
        names, grams, places = shared.value
        keys, counts = ngram_counts(text or "")
        if not len(keys) or not names:
            return "und", 0.0
        top = keys[np.argsort(-counts, kind="stable")[:size]]
        slot = np.searchsorted(grams, top)
        slot[grams[np.minimum(slot, len(grams) - 1)] != top] = len(grams)
        theirs = places[:, slot]
        distance = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(top)))).sum(1)
        best = int(distance.argmin())
        return names[best], 1 - float(distance[best]) / (size * len(top))

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(t) for t in texts], columns=["lang", "score"])

    return predict(text)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document of the corpus, learned from two thirds of them."""
    docs = read_corpus(spark, data_dir, "documents").withColumn("held_out", fold_of(F.col("doc_id"), 3) == 1)
    profiles = learn_profiles(docs.where("NOT held_out"))
    found = docs.select("doc_id", "held_out", predict_language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")

"""Benchmark passages in training texts, found with an FM-index.

Every task indexes its documents piece by piece. A piece is a sequence of word numbers; its suffixes are sorted, and the
words before them (the Burrows-Wheeler transform) go into a wavelet tree. Backward search narrows the suffix range of
all benchmark phrases at once, word by word; the surviving ranges are located by walking to sampled suffix positions.
Overlapping finds are merged into spans to remove.

Only stretches of text that can hold a phrase are indexed: words and neighbouring word pairs that no phrase contains
end a stretch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repaycast.llm.common import pieces, read_corpus, stored

WINDOW = 13
#: Benchmark items are searched in blocks of about this many characters, each sent once to every executor.
BLOCK_CHARS = 8_000_000
SAMPLE_EVERY = 8

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_TO_WORDS = bytes(c if c in _KEPT else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(_TO_WORDS).split()


class WaveletTree:
    """Rank queries over a sequence of small numbers, by one bit per level."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (values >> bit) & 1
            before = np.zeros(len(values) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            zeros = len(values) - int(before[-1])
            self.levels.append((bit, before, zeros))
            values = np.concatenate([values[ones == 0], values[ones == 1]])
        # Where the values equal to each number start on the last level.
        self.bits = bits

    def rank(self, value: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs before ``position``, for arrays of both."""
        start, end = np.zeros_like(position), position
        for bit, before, zeros in self.levels:
            one = ((value >> bit) & 1).astype(bool)
            start = np.where(one, zeros + before[start], start - before[start])
            end = np.where(one, zeros + before[end], end - before[end])
        return end - start

    def access(self, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number at each position, and how often it occurs before."""
        value, start = np.zeros_like(position), np.zeros_like(position)
        for bit, before, zeros in self.levels:
            one = before[position + 1] > before[position]
            value |= one.astype(position.dtype) << bit
            start = np.where(one, zeros + before[start], start - before[start])
            position = np.where(one, zeros + before[position], position - before[position])
        return value, position - start


def suffix_order(values: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in sorted order, by repeatedly doubling the compared length."""
    rank = np.unique(values, return_inverse=True)[1].astype(np.int64)
    step, size = 1, len(values)
    while True:
        following = np.zeros(size, np.int64)
        following[:-step] = rank[step:] + 1
        key = rank * (size + 1) + following
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(size, np.int64)
        rank[order] = np.r_[0, np.cumsum(ordered[1:] != ordered[:-1])]
        if rank[order[-1]] == size - 1:
            return order
        step *= 2
        if step >= size:
            return np.argsort(rank, kind="stable")


class FMIndex:
    """Counts and locates phrases in a sequence of numbers. The sequence must end with its only 0."""

    def __init__(self, values: np.ndarray):
        order = suffix_order(values)
        self.first = np.r_[0, np.cumsum(np.bincount(values))]
        self.tree = WaveletTree(values[order - 1], max(1, int(values.max()).bit_length()))
        self.sampled = order % SAMPLE_EVERY == 0
        self.samples = order[self.sampled]
        self.before = np.r_[0, np.cumsum(self.sampled)]
        self.size = len(values)

    def ranges(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix range ``[low, high)`` of each phrase. Phrases stand at the right of their rows."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for back in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            word = phrases[live, -back]
            known = word < len(self.first) - 1
            low[live[~known]] = high[live[~known]] = 0
            live, word = live[known], word[known]
            low[live] = self.first[word] + self.tree.rank(word, low[live])
            high[live] = self.first[word] + self.tree.rank(word, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes at ``rows`` of the sorted order start."""
        found, steps = np.empty(len(rows), np.int64), np.zeros(len(rows), np.int64)
        todo, rows = np.arange(len(rows)), rows.copy()
        while len(todo):
            here = self.sampled[rows]
            found[todo[here]] = self.samples[self.before[rows[here]]] + steps[todo[here]]
            todo, rows = todo[~here], rows[~here]
            value, earlier = self.tree.access(rows)
            rows = self.first[value] + earlier
            steps[todo] += 1
        return found


@dataclass
class Phrases:
    """Distinct word windows of benchmark items, with the items that hold each."""

    vocabulary: dict[bytes, int]
    pairs: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    holders: np.ndarray
    holder_start: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[int, str | None]], window: int) -> Phrases:
        """Number items by their place in ``items``; an item shorter than ``window`` words is one whole phrase."""
        vocabulary: dict[bytes, int] = {}
        held: dict[tuple[int, ...], set[int]] = {}
        for item, (_, text) in enumerate(items):
            numbers = [vocabulary.setdefault(w, len(vocabulary) + 2) for w in words_of(text)]
            for start in range(max(1, len(numbers) - window + 1) if numbers else 0):
                held.setdefault(tuple(numbers[start:start + window]), set()).add(item)
        windows = np.zeros((len(held), window), np.int64)
        for row, phrase in enumerate(held):
            windows[row, window - len(phrase):] = phrase
        sizes = np.array([len(s) for s in held.values()], np.int64)
        beside = windows[:, :-1] * (len(vocabulary) + 2) + windows[:, 1:]
        return cls(vocabulary, np.unique(beside[windows[:, :-1] > 0]), windows,
                   np.array([len(p) for p in held], np.int64),
                   np.array([i for s in held.values() for i in sorted(s)], np.int64), np.r_[0, np.cumsum(sizes)])

    def search(self, texts: list[str]) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word counts of the texts, their first word's place, and all finds: first word, last word + 1, phrase."""
        number = self.vocabulary.get
        counts, parts = [], []
        for text in texts:
            words = words_of(text)
            counts.append(len(words))
            parts.append(np.fromiter((number(w, 0) for w in words), np.int64, len(words)))
            parts.append(np.zeros(1, np.int64))
        numbers = np.concatenate(parts)
        starts = np.cumsum([0] + [n + 1 for n in counts[:-1]])
        none = np.zeros(0, np.int64)
        if not len(self.lengths):
            return counts, starts, none, none, none
        joined = (numbers[:-1] > 0) & (numbers[1:] > 0)
        places = np.flatnonzero(joined)
        pair = numbers[places] * (len(self.vocabulary) + 2) + numbers[places + 1]
        if len(self.pairs):
            slot = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            joined[places] = self.pairs[slot] == pair
        else:
            joined[places] = False
        # Stretches of words whose neighbours all occur in phrases, if long enough for the shortest phrase.
        begin = np.flatnonzero((numbers > 0) & ~np.r_[False, joined])
        end = np.flatnonzero((numbers > 0) & ~np.r_[joined, False]) + 1
        long = end - begin >= self.lengths.min()
        begin, size = begin[long], (end - begin)[long]
        if not len(begin):
            return counts, starts, none, none, none
        offset = np.r_[0, np.cumsum(size + 1)]
        place = np.repeat(begin - offset[:-1], size + 1) + np.arange(offset[-1])
        indexed = numbers[np.minimum(place, len(numbers) - 1)]
        indexed[offset[1:] - 1] = 1
        index = FMIndex(np.r_[indexed, 0])
        low, high = index.ranges(self.windows, self.lengths)
        hits = high - low
        phrase = np.repeat(np.arange(len(low)), hits)
        rows = np.arange(len(phrase)) - np.repeat(np.cumsum(hits) - hits, hits) + np.repeat(low, hits)
        first = place[index.locate(rows)]
        return counts, starts, first, first + self.lengths[phrase], phrase


def merge_spans(first: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """The union of spans, as sorted spans that do not touch."""
    order = np.argsort(first, kind="stable")
    first, end = first[order], np.maximum.accumulate(end[order])
    new = np.r_[True, first[1:] > end[:-1]]
    return list(zip(first[new].tolist(), end[np.r_[new[1:], True]].tolist()))


def character_spans(text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Turn spans of words into spans of characters."""
    words = [m.span() for m in _WORD.finditer(text)]
    return [(words[a][0], words[b - 1][1]) for a, b in spans]


FOUND = "n_words long, items array<long>, words array<struct<first:long,end:long>>"


def find_phrases(text: Column, items: list[tuple[int, str | None]], window: int = WINDOW) -> Column:
    """Occurrences of the windows of ``items`` in each text: word count, items found, and merged spans of words."""
    phrases = Phrases.of(items, window)
    shared = SparkSession.active().sparkContext.broadcast(phrases)
    names = [item for item, _ in items]

    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        rows = []
        for piece in pieces(texts):
            counts, starts, first, end, phrase = known.search(piece)
            owner = np.searchsorted(starts, first, side="right") - 1
            order = np.argsort(owner, kind="stable")
            bounds = np.searchsorted(owner[order], np.arange(len(piece) + 1))
            for doc, count in enumerate(counts):
                mine = order[bounds[doc]:bounds[doc + 1]]
                if not len(mine):
                    rows.append((count, [], []))
                    continue
                held = {names[i] for p in np.unique(phrase[mine])
                        for i in known.holders[known.holder_start[p]:known.holder_start[p + 1]]}
                spans = merge_spans(first[mine] - starts[doc], end[mine] - starts[doc])
                rows.append((count, sorted(held), [{"first": a, "end": b} for a, b in spans]))
        return pd.DataFrame(rows, columns=["n_words", "items", "words"])

    return search(text)


def benchmark_blocks(items: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[int, str | None]]]:
    """Benchmark items in blocks of bounded size, read one partition at a time; at least one block, perhaps empty."""
    block, size = [], 0
    for row in items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").toLocalIterator():
        if block and size + len(row.text) > block_chars:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += len(row.text)
    yield block


def mark_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add ``contamination`` to each document: which benchmark items it repeats, and where.

    Fields: ``n_words``; ``n_hit`` (words inside any occurrence of a phrase); ``items`` (sorted ids); ``remove`` (spans
    of characters to cut); ``contaminated`` (hit words are at least a twentieth of all). A phrase is ``window``
    consecutive words of an item, or a shorter item as a whole. Null texts have no words; items without an id, text or
    words match nothing; several items may share an id. Other columns stay as they are, a column named
    ``contamination`` is replaced. Documents are not shuffled. Of a benchmark above ``block_chars`` characters one block
    after the other goes over all documents, and what it finds is stored, so no process ever holds more than one block.
    """
    first = True
    for block in benchmark_blocks(items, block_chars):
        found = F.array(find_phrases(F.col("text"), block, window))
        if first:
            docs, first = docs.withColumn("contamination", found), False
        else:
            docs = stored(docs, "benchmark-blocks").withColumn("contamination", F.concat("contamination", found))

    @F.pandas_udf("n_words long, n_hit long, items array<long>, remove array<struct<start:long,end:long>>")
    def merge(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, blocks in zip(texts, found):
            held = sorted({int(i) for b in blocks for i in b["items"]})
            spans = np.array([(s["first"], s["end"]) for b in blocks for s in b["words"]], np.int64)
            spans = merge_spans(*spans.T) if len(spans) else []
            cut = [{"start": a, "end": b} for a, b in character_spans(text, spans)] if spans else []
            rows.append((int(blocks[0]["n_words"]), sum(b - a for a, b in spans), held, cut))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "remove"])

    marked = docs.withColumn("contamination", merge(F.col("text"), F.col("contamination")))
    hit, words = F.col("contamination.n_hit"), F.col("contamination.n_words")
    return marked.withColumn("contamination", F.col("contamination").withField(
        "contaminated", (hit > 0) & (20 * hit >= words)))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Keep the documents that are not contaminated, with all their columns."""
    return mark_contamination(docs, items, window).where("NOT contamination.contaminated").select(*docs.columns)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark overlap of every document of the corpus."""
    marked = mark_contamination(read_corpus(spark, data_dir, "documents").select("doc_id", "text"),
                                read_corpus(spark, data_dir, "benchmark"))
    names = F.array_sort(F.transform("contamination.items", lambda i: i.cast("string")))
    return marked.select("doc_id", "contamination.n_words", "contamination.n_hit",
                         F.size("contamination.items").cast("long").alias("n_items"),
                         F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), "contamination.contaminated",
                         F.col("contamination.remove").alias("removal_spans"))

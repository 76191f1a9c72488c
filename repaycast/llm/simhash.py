"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is cut into its eight bytes. Two fingerprints that differ in at most ``d`` bits differ in at most ``d``
bytes, so they share at least ``8 - d`` bytes at the same positions. An inverted index on bytes by position brings
together only fingerprints that can share that many; in each posting list the shared bytes of a pair are tallied,
pairs below the guaranteed minimum are discarded, and the rest are verified by their differing bits.

Documents with equal fingerprints are one entry of the index, and a posting list yields a spanning forest of its
links and never all pairs, so a group of copies costs no more rows than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from repaycast.llm.common import lookup_skewed, read_corpus, stored
from repaycast.llm.components import connected_components

#: Posting lists longer than this are compared in tiles by several tasks.
TILE = 4096


def fingerprint_of(text: str | None, words: int = 4) -> int:
    """The 64-bit SimHash of one text, over all its shingles of ``words`` words, repeats included."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    count = max(1, len(tokens) - words + 1)
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = np.fromiter((xxh64_intdigest(s, 42) for s in shingles), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 100_000):
        part = hashes[start:start + 100_000].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(text: Column, words: int = 4) -> Column:
    """The SimHash of each text as a signed 64-bit number; a null or blank text has zero."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, words) for t in texts], np.uint64).view(np.int64))

    return simhash(text)


def posting_positions(shared: int) -> list[tuple[int, ...]]:
    """Sets of byte positions to index by, such that any ``shared`` positions out of eight contain one of them.

    For four shared bytes, the eight positions stand in three groups, on a circle. Any four positions then hold three
    of one group, or two of a group and one of the next: 20 sets of three bytes. Other minimums take every set.
    """
    if shared != 4:
        return list(combinations(range(8), max(1, shared)))
    groups = ((0, 1, 2), (3, 4, 5), (6, 7))
    sets = [g for g in groups if len(g) == 3]
    for here, following in zip(groups, groups[1:] + groups[:1]):
        sets += [(*pair, one) for pair in combinations(here, 2) for one in following]
    return sets


def links_in_list(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links among the fingerprints of one posting list (or tile)."""
    group = np.arange(len(prints))
    left, right = [], []
    for i in range(len(prints) - 1):
        other = np.nonzero(group[i + 1:] != group[i])[0] + i + 1
        differing = prints[other] ^ prints[i]
        shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(1)
        other, differing = other[shared >= 8 - max_bits], differing[shared >= 8 - max_bits]
        for j in other[np.bitwise_count(differing) <= max_bits]:
            if group[j] != group[i]:
                left.append(prints[i])
                right.append(prints[j])
                group[group == group[j]] = group[i]
    return np.array(left, np.uint64), np.array(right, np.uint64)


def link_lists(max_bits: int):
    """A function over rows sorted by posting list that returns each list's links."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for batch in batches:
            rows = batch if carry is None else pd.concat([carry, batch], ignore_index=True)
            last = (rows[["posting", "tile"]] == rows[["posting", "tile"]].iloc[-1]).all(axis=1).to_numpy()
            carry = rows[last]
            yield links(rows[~last])
        if carry is not None:
            yield links(carry)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        prints = rows["print"].to_numpy(np.int64).view(np.uint64)
        lists = rows[["posting", "tile"]].to_numpy(np.int64)
        edges = np.flatnonzero((lists[1:] != lists[:-1]).any(axis=1)) + 1
        starts, ends = np.r_[0, edges], np.r_[edges, len(rows)]
        found = [links_in_list(prints[a:b], max_bits) for a, b in zip(starts, ends) if b - a > 1]
        src = np.concatenate([f[0] for f in found]) if found else np.array([], np.uint64)
        dst = np.concatenate([f[1] for f in found]) if found else np.array([], np.uint64)
        return pd.DataFrame({"src": src.view(np.int64), "dst": dst.view(np.int64)})

    return run


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (``src``, ``dst``) that connect exactly the distinct fingerprints within ``max_bits`` bits of each other.

    ``prints`` has one row per distinct fingerprint, in column ``print``. Fingerprints joined through others need no
    link of their own: the connected groups are those of all links.
    """
    byte = lambda position: F.shiftrightunsigned("print", 8 * position).bitwiseAND(255)
    keys = []
    for number, positions in enumerate(posting_positions(8 - max_bits)):
        key = F.lit(number).cast("long")
        for position in positions:
            key = key * 256 + byte(position)
        keys.append(key)
    postings = prints.select("print", F.explode(F.array(*keys)).alias("posting"))
    # Most lists hold one fingerprint and link nothing; long ones are dealt out as pairs of parts.
    sizes = (postings.groupBy("posting").agg(F.count("*").alias("size")).where("size > 1")
             .select("posting", F.ceil(F.col("size") / TILE).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    tiles = (postings.join(sizes, "posting").withColumn("part", part).select("*", other.alias("other"))
             .select("print", "posting", (F.least("part", "other") * F.col("parts").cast("long")
                                          + F.greatest("part", "other")).alias("tile")))
    return (tiles.repartition("posting", "tile").sortWithinPartitions("posting", "tile")
            .mapInPandas(link_lists(max_bits), "src long, dst long"))


def near_duplicate_groups(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Give each document the smallest ``doc_id`` that links of at most ``max_bits`` differing bits lead to.

    Returns one row per input row: ``doc_id``, ``text_hash`` (XXH64 of the text, which tells apart rows that share an
    id), ``print`` (signed 64-bit SimHash) and ``component_id``. Null and blank
    texts have fingerprint zero and link like any other. Rows without a ``doc_id`` take part in links, but never give
    a group its id; a group without any id has a null ``component_id``. Other columns are ignored.
    """
    text_hash = F.xxhash64("text").alias("text_hash")
    marked = stored(docs.select("doc_id", text_hash, fingerprints(F.col("text"), words).alias("print")), "simhash-prints")
    prints = stored(marked.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("weight")),
                    "simhash-distinct")
    members = connected_components(near_links(prints.select("print"), max_bits))
    grouped = (prints.join(members.withColumnRenamed("node", "print"), "print", "left")
               .withColumn("component", F.coalesce("component", "print")))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("weight"))
    table = stored(lookup_skewed(grouped.select("print", "component", "weight"), smallest, "component")
                   .select("print", "component_id", "weight"), "simhash-groups")
    return lookup_skewed(marked, table, "print")


def keep_one_per_group(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Drop near duplicates: of each group the document with the smallest id stays, with all its columns.

    Rows that share an id are one document, and one of them stays. Rows without an id all stay.
    """
    groups = stored(near_duplicate_groups(docs, words, max_bits), "simhash-members").where("doc_id IS NOT NULL")
    spare = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    kept = docs.join(spare.distinct(), (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left_anti")
    if groups.groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    return kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id IS NULL"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir, "documents"), words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")

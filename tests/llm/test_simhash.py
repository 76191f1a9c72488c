"""Near duplicates by SimHash, against all pairs of small tables."""

import random
from itertools import combinations

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from repaycast.llm import simhash
from repaycast.llm.components import connected_components
from repaycast.llm.simhash import fingerprint_of, near_duplicate_groups, near_links, posting_positions


def groups_of(links, nodes):
    group = {n: n for n in nodes}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {n: low if g == high else g for n, g in group.items()}
    return group


def test_fingerprint_is_the_majority_of_shingle_bits():
    text = "The cat\tsat on THE mat the cat sat on the mat x"
    words = text.lower().replace("\t", " ").split(" ")
    hashes = [xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint_of(text) == want
    assert fingerprint_of("One two") == xxh64_intdigest("one two", 42)
    assert fingerprint_of(None) == fingerprint_of(" \n") == 0


def test_any_four_shared_bytes_contain_an_indexed_set():
    sets = [set(p) for p in posting_positions(4)]
    assert len(sets) == 20
    assert all(any(s <= set(four) for s in sets) for four in combinations(range(8), 4))


def test_links_connect_what_all_pairs_connect(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for seed in list(prints)[:6]:
        for _ in range(30):
            seed ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 6)))
            prints.add(seed)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = near_links(spark.createDataFrame([(p,) for p in signed], "print long"))
    found = groups_of([(r.src, r.dst) for r in links.collect()], signed)
    near = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) % (1 << 64)).bit_count() <= 4]
    assert found == groups_of(near, signed)
    components = {r.node: r.component for r in connected_components(links).collect()}
    assert components == {n: g for n, g in groups_of(near, signed).items() if n in {x for pair in near for x in pair}}


def test_groups_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(7, long), (3, long + " more"), (7, long), (5, None), (2, ""), (None, "alone here"), (9, "x y z"), (8, "X y Z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("x"))
    found = sorted(((r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()), key=str)
    assert found == sorted([(7, 3), (3, 3), (7, 3), (5, 2), (2, 2), (None, None), (9, 8), (8, 8)], key=str)
    assert near_duplicate_groups(docs.limit(0)).count() == 0

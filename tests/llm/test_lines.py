"""Repeated lines against a plain pass over the documents in the order of their ids."""

import hashlib
import random

import pytest

from repaycast.llm.lines import LineRuns, drop_repeated_lines, line_hashes, line_report, owners_of

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_result(rows, min_chars=10):
    """Lines before, lines dropped and text left, by id."""
    owner = {}
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        for line in (text or "").split("\n"):
            owner.setdefault(key(line), doc_id)
    result = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < min_chars or owner[key(line)] == doc_id]
        result[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return result


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    pool = ["All rights reserved.", "ALL RIGHTS RESERVED.\r", "\x0b  all rights reserved.", "short", "", "élan vital", "Élan vital",
            "ÉLAN VITAL", " nine char", "𝒳" * 10, "𝒳" * 9] + [f"Line number {i} of a made-up text" for i in range(60)]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randrange(1, 12)))) for i in rng.sample(range(1000), 200)]
    return rows + [(2000, None), (2001, ""), (2002, "\n\n"), (2003, "\n".join(pool * 400))]


@pytest.mark.parametrize("batches", [1, 4, 9])
def test_matches_a_plain_pass(spark, texts, batches):
    docs = spark.createDataFrame([(i, t, "old", i) for i, t in texts], "doc_id long, text string, n_lines string, line long")
    result = drop_repeated_lines(docs, batches=batches)
    assert result.columns == ["doc_id", "text", "line", "n_lines", "n_dropped"]
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in result.collect()} == plain_result(texts)
    assert spark.catalog.listTables(pattern="line_run_*") == []


def test_rows_without_id_or_with_a_shared_one(spark):
    line = "a line that is long enough"
    docs = spark.createDataFrame([(None, line), (2, line), (2, line), (2, line + "\nmore of it here"), (3, line)],
                                 "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_dropped, r.text) for r in drop_repeated_lines(docs).collect())
    assert found == [(0, 0, line), (2, 0, line), (2, 0, line), (2, 0, line + "\nmore of it here"), (3, 1, "")]
    assert drop_repeated_lines(docs.limit(0)).collect() == []


def test_runs_return_only_new_hashes(spark):
    runs = LineRuns(spark, merge_at=2)
    seen = set()
    for number, words in enumerate(["abc", "bcd", "xa", "dey", "", "fz"]):
        docs = spark.createDataFrame([(number, f"line {w} of the text") for w in words], "doc_id long, text string")
        assert runs.add(owners_of(line_hashes(docs))).count() == len(set(words) - seen)
        seen |= set(words)
    assert len(runs.levels) == 3
    assert runs.close().count() == len(seen)


def test_report(spark, sf0001):
    source = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    want = {i: (n, d, hashlib.sha256(t.encode()).hexdigest()) for i, (n, d, t) in plain_result(source).items()}
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in line_report(spark, sf0001).collect()} == want

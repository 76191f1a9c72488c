"""Personal data: open identifiers against the plain patterns, disguised ones against their place in the source."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from repaycast.llm.pii import _DISGUISES, disguised_spans, find_personal_data, plain_spans, undisguised, without_overlaps

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
}


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="a1.@-+ 25é", max_size=40))
def test_open_spans_equal_the_patterns(text):
    want = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            if kind == "email" or all(int(part) <= 255 for part in match[0].split(".")):
                want.append((*match.span(), kind))
    assert [s for s in plain_spans(text) if s[2] in PATTERNS] == want


# All identifiers below are made up for the tests.
@pytest.mark.parametrize("text, kind, source", [
    ("mail jane.doe [at] example (dot) com now", "email", "jane.doe [at] example (dot) com"),
    ("write to jane at example dot com please", "email", "jane at example dot com"),
    ("card four" + " one" * 15 + " ok", "card", "four" + " one" * 15),
    ("call plus four four two zero seven nine four six zero nine five eight", "phone",
     "plus four four two zero seven nine four six zero nine five eight"),
    ("é one nine two dot one six eight dot one dot one.", "ip", "one nine two dot one six eight dot one dot one"),
    ("jane at example\ndot com", "email", "jane at example\ndot com"),
    ("no 4 one 1 one 1 one 1 one 1 one 1 one 1 one 1 one ok", "card", "4 one 1 one 1 one 1 one 1 one 1 one 1 one 1 one"),
    ("call plus 4 4 20 7946 0958", "phone", "plus 4 4 20 7946 0958"),
    ("x і@ехample.com y", "email", "і@ехample.com"),
    ("+１ ４１５ ５５５ ２６７１", "phone", "+１ ４１５ ５５５ ２６７１"),
])
def test_disguised_identifiers_map_back_to_the_source(text, kind, source):
    assert [(text[a:b], k) for a, b, k in disguised_spans(text)] == [(source, kind)]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(["one", "ſix", "fİve", "Two", "4", "12", "dot", "at", "plus", "ab", " ", " ", "-", "\n", "\t", "\xa0", "(",
                                 ")", ".", "@", "\u200b"]), max_size=12).map("".join))
def test_every_disguise_is_undone(text):
    assert undisguised(text) is not None or not _DISGUISES.search(text)


def test_prose_is_left_alone():
    assert not disguised_spans("look at the thing. One of two, at home, seven nights; plus more (at last) dot.")


def test_long_runs_are_read_in_linear_time():
    assert plain_spans("a" * 2_000_000 + " " + "1" * 5000 + ".1.1.1") == []
    assert disguised_spans("a dot b" + " " * 1_000_000 + "x") == []


def test_disguised_spans_give_way_to_open_ones():
    # Made-up addresses. Only the last one is disguised.
    text = "jane@b.example, " * 100_000 + "john at b dot example"
    found = without_overlaps(disguised_spans(text), plain_spans(text))
    assert [(text[a:b], kind) for a, b, kind in found] == [("john at b dot example", "email")]


def test_column_handles_nulls_and_other_columns(spark):
    docs = spark.createDataFrame([(1, None, 1), (1, "", 2), (1, "a@b.co a@b.co", 3)], "doc_id int, text string, spans int")
    rows = docs.select("spans", find_personal_data(F.col("text")).alias("found")).orderBy("spans").collect()
    assert [r.found.n_email for r in rows] == [0, 0, 2]
    assert rows[2].found.spans == "email:0:6,email:7:13" == rows[2].found.open_spans
    assert docs.limit(0).select(find_personal_data(F.col("text"))).count() == 0

"""Feature shifts, reasons of a forest and the blend of two models."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from repaycast.operators.shift import feature_shifts


def _shift(a, b, text):
    """The shift between two lists of values, straight from its definition."""
    if not a or not b:
        return None
    if text:
        x, y = Counter(a), Counter(b)
        return sum(abs(x[v] / len(a) - y[v] / len(b)) for v in {*a, *b}) / 2
    values = {v for v in [*a, *b] if v is not None}
    share = lambda rows, v: sum(r is not None and r <= v for r in rows) / len(rows)
    return max((abs(share(a, v) - share(b, v)) for v in values), default=0.0)


def test_feature_shifts(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), rng.choice([None, round(rng.gauss(0, 1), 2)]), 7, rng.choice(["x", "y", None]), None)
            for _ in range(500)]
    rows = [(g, n, c, f"{t}{g}" if n == 0 else t, e) for g, n, c, t, e in rows]
    frame = spark.createDataFrame(rows, "part string, number double, constant int, word string, empty double")
    got = feature_shifts(frame, ["number", "constant", "word", "empty"],
                         {"a": F.col("part") == "a", "b": F.col("part") == "b", "none": F.col("part") == "c"},
                         {"first": ("a", "b"), "void": ("none", "b")}).collect()
    assert len(got) == 8
    for row in got:
        place = ["part", "number", "constant", "word", "empty"].index(row.feature)
        a, b = ([r[place] for r in rows if r[0] == g] for g in ("a" if row.comparison == "first" else "c", "b"))
        want = _shift(a, b, row.feature == "word")
        assert (row.loans, row.base_loans) == (len(a), len(b))
        assert (row["shift"] is None) == (want is None) and (want is None or math.isclose(row["shift"], want, abs_tol=1e-12))

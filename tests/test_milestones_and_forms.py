"""Milestones of running totals and shared word forms, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamtally.functions.forms import folded_form, word_form
from streamtally.operators.milestones import milestones


def test_milestones_match_a_full_count(spark):
    rng = random.Random(3)
    start = dt.datetime(2026, 3, 2)
    rows = [(rng.choice(["a", "a", "b", "", None]), start + dt.timedelta(minutes=rng.randint(0, 900)), rng.choice([1, 1, 2, 40])) for _ in range(500)]
    rows += [("once", start, 1), ("jump", start, 12_345), ("timeless", None, 5)]
    found = milestones(spark.createDataFrame(rows, "word string, at timestamp, n long").repartition(3), "word", "at", "n").collect()
    times = defaultdict(list)
    for word, at, n in rows:
        if at is not None:
            times[word] += [at] * n
    want = {(word, 10**p, sorted(seen)[10**p - 1]) for word, seen in times.items() for p in range(6) if len(seen) >= 10**p}
    assert len(found) == len(want) and {tuple(row) for row in found} == want


@pytest.mark.parametrize("word, form", [
    ("Café,", "café"), ("café", "café"), ("«STRASSE»", "strasse"), ("straße", "strasse"), ("...", ""), ("", ""),
    ("​word\r", "word"), ("don't", "don't"), ("�", "�"), ("$5", "$5"), ("日本。", "日本")])
def test_known_forms(word, form):
    assert folded_form(word) == form


@given(st.text(max_size=12))
def test_punctuation_and_case_do_not_change_a_form(word):
    assert folded_form(f"({word}!") == folded_form(word)
    assert folded_form(folded_form(word)) == folded_form(word) or not word.isascii()


def test_form_of_null_is_null(spark):
    table = spark.createDataFrame([("A.",), (None,)], "word string")
    assert [row[0] for row in table.select(word_form(F.col("word"))).collect()] == ["a", None]

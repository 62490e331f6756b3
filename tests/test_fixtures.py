"""Small worked examples of the word-stream operators, with their results."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from streamtally.operators.changelog import snapshot
from streamtally.operators.requests import count_responses, lookup_request_words, split_responses
from streamtally.operators.rows import branching_suffix, expand_range, fan_out
from streamtally.operators.words import count_words
from streamtally.functions import trace_line


def _counts(df):
    return {r.word: r["count"] for r in df.collect()}


def test_sentence_word_count(spark):
    sentences = spark.createDataFrame(
        [("I learn java",), ("java and python",), ("I learn javascript",)], "sentence string")
    assert _counts(count_words(sentences, "sentence")) == {
        "I": 2, "learn": 2, "java": 2, "and": 1, "python": 1, "javascript": 1}


def _topic_state(spark):
    values = ["red", "blue", "green tea", "green leaf", "red blue", "old map"]
    return count_words(spark.createDataFrame([(v,) for v in values], "str string"), "str")


def test_topic_value_counts(spark):
    assert _counts(_topic_state(spark)) == {
        "red": 2, "blue": 2, "green": 2, "tea": 1, "leaf": 1, "old": 1, "map": 1}


def test_count_responses(spark):
    requests = spark.createDataFrame(
        [(1, "green map old"), (2, "green nope green"), (3, " "), (4, None)],
        "request_id long, args string")
    got = {r.request_id: json.loads(r.response)
           for r in count_responses(requests, _topic_state(spark)).collect()}
    assert got == {1: [["green", 2], ["map", 1], ["old", 1]],
                   2: [["green", 2], ["nope", None], ["green", 2]],
                   3: [], 4: []}
    rows = lookup_request_words(requests, _topic_state(spark)).orderBy("request_id", "pos").collect()
    assert [(r.request_id, r.pos, r.word, r["count"]) for r in rows] == [
        (1, 0, "green", 2), (1, 1, "map", 1), (1, 2, "old", 1),
        (2, 0, "green", 2), (2, 1, "nope", None), (2, 2, "green", 2)]


def test_split_responses(spark):
    requests = spark.createDataFrame([(2, "abc efg"), (3, " "), (4, ""), (5, None)],
                                     "request_id long, args string")
    got = {r.request_id: json.loads(r.response) for r in split_responses(requests).collect()}
    assert got == {2: [["abc"], ["efg"]], 3: [], 4: [[""]], 5: []}


def test_branching_suffix(spark):
    words = spark.createDataFrame([(1, "abc"), (2, None)], "tick_id long, word string")
    got = sorted((r.tick_id, r.word or "") for r in branching_suffix(words, workers=3).collect())
    assert got == [(1, "abc!!!"), (1, "abc!!!!!!"), (2, ""), (2, "")]


def test_fan_out_and_trace(spark):
    triples = spark.createDataFrame([(1, 2, 3), (4, 1, 6), (3, 0, 8)], "a int, b int, c int")
    fanned = fan_out(triples, 10, "d").withColumn("line", trace_line("a", "b", "c", "d"))
    rows = fanned.collect()
    assert len(rows) == 30
    assert {r.d for r in rows if r.b == 0} == set(range(10))
    assert "receive 1,2,3,0" in {r.line for r in rows}


def test_expand_range_drops_rows_without_values(spark):
    triples = spark.createDataFrame([(1, 2, 3), (4, 1, 6), (3, 0, 8), (5, None, 1), (6, -2, 0)],
                                    "a int, b int, c int")
    got = sorted(tuple(r) for r in expand_range(triples, "b", "d").collect())
    assert got == [(1, 2, 3, 0), (1, 2, 3, 1), (4, 1, 6, 0)]


def test_snapshot_replayed_batch_replaces_earlier_attempt(spark):
    # Batch 1 was replayed: its second attempt no longer holds "b".
    rows = [(0, 1, "a", 1), (0, 1, "b", 1), (1, 1, "a", 2), (1, 1, "b", 2), (1, 2, "a", 3),
            (1, 2, "a", 3), (2, 1, None, 5), (2, 1, "", 1)]
    changelog = spark.createDataFrame(rows, "batch_id long, attempt int, word string, count long")
    got = {(r.word, r["count"], r.batch_id) for r in snapshot(changelog).collect()}
    assert got == {("a", 3, 1), ("b", 1, 0), (None, 5, 2), ("", 1, 2)}
    as_of_0 = {(r.word, r["count"]) for r in snapshot(changelog, as_of_batch=0).collect()}
    assert as_of_0 == {("a", 1), ("b", 1)}


def test_posexplode_positions_are_ints(spark):
    requests = spark.createDataFrame([(1, "a b")], "request_id long, args string")
    state = spark.createDataFrame([("a", 1)], "word string, count long")
    schema = lookup_request_words(requests, state).schema
    assert schema["pos"].dataType.simpleString() == "int"
    assert F is not None

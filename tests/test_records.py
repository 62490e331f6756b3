"""Topic-record operators on small hand-built records, checked by brute force."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from streamtally.operators.changelog import compacted, merge_counts, snapshot
from streamtally.operators.lookup import state_lookup
from streamtally.sources.topic import read_topic_folder
from streamtally.operators import records as rec
from streamtally.operators.words import count_words
from streamtally.sources.topic import TOPIC_RECORD_SCHEMA

T0 = dt.datetime(2026, 3, 2, 0, 0, tzinfo=dt.timezone.utc)


def _records(spark, rows):
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def _row(offset, value, partition=0, minutes=0, key=b"k", topic="lines.raw"):
    return (key, value, topic, partition, offset, T0 + dt.timedelta(minutes=minutes), 0)


def _split(text):
    parts = text.split(" ")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return [] if parts == [""] and text != "" else parts


def _brute_counts(rows):
    seen = {}
    for r in rows:
        if r[2] == "lines.raw":
            seen[(r[2], r[3], r[4])] = r[1]
    words = Counter()
    for value in seen.values():
        if value is not None:
            words.update(_split(value.decode("utf-8", errors="replace")))
    return dict(words)


def test_hot_copy_group_counts_once(spark):
    # One record delivered 300 times among 600 rows; made-up payloads.
    rows = [_row(i, f"w{i % 13} common".encode()) for i in range(300)]
    rows += [_row(999, b"hot hot  word", minutes=5)] * 300
    rows += [_row(1000, None), _row(1001, b"a\xff b"), _row(1001, b"a\xff b"), _row(1002, b"")]
    df = _records(spark, rows).repartition(7)
    want = _brute_counts(rows)
    assert {r.word: r["count"] for r in rec.record_word_counts(df, "lines.raw").collect()} == want
    texts = rec.topic_texts(df, "lines.raw")
    assert texts.count() == 304
    assert {r.word: r["count"] for r in count_words(texts, "str").collect()} == want


def test_no_copies_passes_every_row(spark):
    rows = [_row(i, f"x{i}".encode(), partition=i % 3) for i in range(50)]
    df = _records(spark, rows)
    assert rec.distinct_records(df, "value").count() == 50


def test_landing_split_and_late_records(spark):
    rows = [_row(1, b"ok", minutes=10), _row(2, b"late", minutes=3), _row(2, b"late", minutes=3),
            _row(3, None, minutes=12), _row(4, b"\xc0\xaf", minutes=12), _row(5, b"", minutes=11)]
    df = _records(spark, rows)
    landed, quarantined = rec.split_landable(df)
    assert sorted((r.offset, r.str) for r in landed.collect()) == [(1, "ok"), (2, "late"), (5, "")]
    assert sorted((r.offset, r.reason) for r in quarantined.collect()) == [
        (3, "null_value"), (4, "invalid_utf8")]
    late = {r.offset: r.lateness_us for r in rec.late_records(df, bucket_offsets=2).collect()}
    assert late == {2: 7 * 60 * 1_000_000, 5: 60 * 1_000_000}


def test_compacted_changelog_keeps_its_state_after_a_replay(spark):
    rows = [(batch, 1, word, 10 * batch + len(word or "")) for batch in range(1, 8) for word in ("a", "", None, f"w{batch}")]
    log = spark.createDataFrame([*rows, *rows[:3], (3, 2, "a", 99)], "batch_id long, attempt int, word string, count long")
    short = compacted(log, keep_batches=3)
    replay = spark.createDataFrame([(6, 2, "b", 1)], log.schema)
    assert short.where("part = 'tail'").count() == 12
    for one, two in [(log, short.drop("part")), (log.union(replay), short.drop("part").union(replay))]:
        assert sorted(map(str, snapshot(one).collect())) == sorted(map(str, snapshot(two).collect()))
    again = compacted(short.drop("part"), keep_batches=3)
    assert sorted(map(str, again.collect())) == sorted(map(str, short.collect()))
    assert compacted(log.limit(0)).count() == 0


def test_word_counts_scan_the_records_once_without_broadcasts(spark, sf001):
    records = read_topic_folder(spark, f"{sf001}/topic_records.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = rec.record_word_counts(records, "lines.raw")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_snapshot_of_a_composite_key_with_null_parts(spark):
    rows = [(0, 1, "a", None, 1), (1, 1, "a", None, 2), (0, 1, "a", "x", 5), (1, 1, None, "x", 7)]
    changelog = spark.createDataFrame(rows, "batch_id long, attempt int, word string, lang string, count long")
    got = {(r.word, r.lang): r["count"] for r in snapshot(changelog, key=["word", "lang"]).collect()}
    assert got == {("a", None): 2, ("a", "x"): 5, (None, "x"): 7}


def test_lookups_and_merges_take_composite_keys(spark):
    state = spark.createDataFrame([("x", "a", 1), ("x", None, 2), (None, "a", 3), ("y", "a", 4)], "client string, word string, count long")
    rows = spark.createDataFrame([(1, "x", "a"), (2, "x", None), (3, None, "a"), (4, "y", "b"), (5, "x", "a")], "id int, client string, word string")
    for prune in (False, True):
        found = state_lookup(rows, state, ["client", "word"], "count", prune_state=prune)
        assert {row["id"]: row["count"] for row in found.collect()} == {1: 1, 2: 2, 3: 3, 4: None, 5: 1}
    strict = state_lookup(rows, state, ["client", "word"], "count", null_keys_match=False, prune_state=True)
    assert {row["id"]: row["count"] for row in strict.collect()} == {1: 1, 2: None, 3: None, 4: None, 5: 1}
    merged = merge_counts(state, state.where("client is null").unionByName(spark.createDataFrame([("z", "a", 9)], state.schema)), ["client", "word"])
    assert {(row["client"], row["word"]): row["count"] for row in merged.collect()} == {
        ("x", "a"): 1, ("x", None): 2, (None, "a"): 6, ("y", "a"): 4, ("z", "a"): 9}

"""Requests and records taken as they arrive: any cutting, restarts and replays give the same rows.

Requests, changelogs and records are made up for the tests or staged from stored tables.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from streamtally.operators.temporal import lookup_as_of, next_change, validity
from streamtally.operators.udf import flat_map_fields
from streamtally.plans import live_jobs
from streamtally.plans.sentence_jobs import WORD_POSITION_FIELDS, word_positions
from streamtally.sources.tables import read_table
from streamtally.streaming.occurrences import OccurrenceTables, occurrence_state
from streamtally.streaming.runner import run_until_caught_up
from tests.compare import duckdb_views, normalized
from tests.test_streaming import _stage, _withhold_commit

START = dt.datetime(2026, 3, 2)
CHANGELOG = "batch_id long, attempt int, word string, count long, committed_at timestamp"


def _at(minutes: int) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def _changelog(rng: random.Random) -> list[tuple]:
    """Batches in order, some replayed soon, some much later than the batches after them."""
    rows = []
    for batch in range(40):
        written = batch * 10
        for attempt in range(1, rng.choice([1, 1, 2, 3]) + 1):
            words = rng.sample(["a", "b", "c", "", None, "é"], rng.randint(1, 5))
            rows += [(batch, attempt, word, rng.randint(1, 99), _at(written)) for word in words] * rng.choice([1, 2])
            written += rng.choice([1, 3, 170])
    return rows


def _value_at(rows: list[tuple], word: str | None, at: dt.datetime | None) -> int | None:
    if word is None or at is None:
        return None
    known = [row for row in rows if row[4] <= at]
    last = defaultdict(int)
    for batch, attempt, *_ in known:
        last[batch] = max(last[batch], attempt)
    held = {batch: count for batch, attempt, found, count, _ in known if attempt == last[batch] and found == word}
    return held[max(held)] if held else None


@pytest.mark.parametrize("lookups_per_task", [3, 200_000])
def test_lookup_as_of_matches_the_state_rebuilt_at_each_time(spark, lookups_per_task):
    rng = random.Random(11)
    rows = _changelog(rng)
    asked = [(i, rng.choice(["a", "a", "a", "b", "", "é", "never", None]), _at(rng.randint(-5, 700)), "x") for i in range(400)]
    asked += [(1000, "a", None, "x"), (1001, "a", START, "x"), (1001, "a", START, "x")]
    changelog = validity(spark.createDataFrame(rows, CHANGELOG).repartition(3))
    lookups = spark.createDataFrame(asked, "id long, word string, at timestamp, count string")
    found = lookup_as_of(lookups, changelog, "word", "at", lookups_per_task=lookups_per_task)
    got = sorted((row["id"], row["count"]) for row in found.collect())
    assert [i for i, _ in got] == sorted(i for i, *_ in asked)
    want = {i: _value_at(rows, word, at) for i, word, at, _ in asked}
    assert all(count == want[i] for i, count in got)


def test_lookup_as_of_in_empty_tables(spark):
    changelog = validity(spark.createDataFrame([], CHANGELOG))
    lookups = spark.createDataFrame([(1, "a", START)], "id long, word string, at timestamp")
    assert [tuple(row) for row in lookup_as_of(lookups, changelog, "word", "at").select("id", "count").collect()] == [(1, None)]
    assert lookup_as_of(lookups.where("id > 1"), changelog, "word", "at").count() == 0


def _request_files(tables_dir: str, inbox: str) -> None:
    """Stage all requests in several files, the newest requests first."""
    requests = pq.read_table(os.path.join(tables_dir, "word_requests.parquet")).sort_by([("requested_at", "descending")])
    _stage(requests, inbox, chunks=4)


def _request_stream(spark, inbox: str, tables_dir: str):
    schema = read_table(spark, tables_dir, "word_requests").schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(inbox).where("function = 'count-words'")


def test_answers_survive_replay_and_later_commits(spark, odd, scratch):
    inbox = os.path.join(scratch, "inbox")
    _request_files(odd, inbox)
    root = os.path.join(scratch, "run")
    changelog = read_table(spark, odd, "count_updates")

    def run(changes):
        live_jobs.run_request_answers(_request_stream(spark, inbox, odd), lambda: changes, root)
        return normalized([tuple(row) for row in live_jobs.request_answers(spark, root).collect()])

    want = normalized(duckdb_views(odd).sql(live_jobs.LIVE_REQUEST_ANSWERS_SQL).fetchall())
    assert run(changelog) == want
    # Everything is committed once more, a year later; the last batch is answered again.
    later = changelog.withColumns({"attempt": F.col("attempt") + 5, "count": F.lit(0).cast("long"),
                                   "committed_at": F.col("committed_at") + F.expr("interval 1 year")})
    _withhold_commit(os.path.join(root, "checkpoint"))
    assert run(changelog.unionByName(later)) == want


def test_alerts_are_written_once_as_changes_arrive(spark, odd, scratch):
    requests = pq.read_table(os.path.join(odd, "word_requests.parquet"))
    changes = pq.read_table(os.path.join(odd, "count_updates.parquet")).sort_by("committed_at")
    _stage(requests, f"{scratch}/requests", chunks=2)
    want = normalized(duckdb_views(odd).sql(live_jobs.MISSED_LOOKUP_ALERTS_SQL).fetchall())
    assert want

    def run():
        schema = read_table(spark, odd, "count_updates").schema
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{scratch}/changes")
        live_jobs.run_missed_lookup_alerts(_request_stream(spark, f"{scratch}/requests", odd), stream, f"{scratch}/run")
        return normalized([tuple(row) for row in live_jobs.lookup_alerts(spark, f"{scratch}/run").collect()])

    _stage(changes, f"{scratch}/changes", chunks=2)
    assert run() == want
    _withhold_commit(f"{scratch}/run/requests-checkpoint")
    assert run() == want


def test_next_change_is_the_first_one_after(spark):
    changes = spark.createDataFrame([(w, _at(m)) for w, m in [("a", 5), ("a", 9), ("a", 9), ("b", 1), (None, 2)]], "word string, committed_at timestamp")
    asked = [("a", 0, 5), ("a", 5, 9), ("a", 8, 9), ("a", 9, None), ("b", 0, 1), ("c", 0, None), (None, 0, None)]
    table = spark.createDataFrame([(i, w, _at(m)) for i, (w, m, _) in enumerate(asked)], "id int, word string, at timestamp")
    for lookups_per_task in (1, 100):
        found = next_change(table, changes, "word", "at", "next", lookups_per_task=lookups_per_task).collect()
        assert {row["id"]: row["next"] for row in found} == {i: None if m is None else _at(m) for i, (_, _, m) in enumerate(asked)}


def test_lookup_history_counts_late_requests_in_their_place(spark, odd, scratch):
    inbox = os.path.join(scratch, "inbox")
    _request_files(odd, inbox)
    root = os.path.join(scratch, "run")
    want = normalized(duckdb_views(odd).sql(live_jobs.REPEATED_WORD_LOOKUPS_SQL).fetchall())

    def run():
        tables = live_jobs.run_client_lookups(_request_stream(spark, inbox, odd), root)
        found = live_jobs.numbered_occurrences(spark, tables, live_jobs.CLIENT_WORD, "request_id", "requested_at")
        return normalized([tuple(row) for row in found.select("request_id", "word", "client", "earlier", "previous_at").collect()])

    assert run() == want
    _withhold_commit(os.path.join(root, "checkpoint"))
    assert run() == want
    totals = defaultdict(int)
    for _, word, client, *_ in want:
        totals[client, word] += 1
    state = occurrence_state(spark, OccurrenceTables(root), live_jobs.CLIENT_WORD).collect()
    assert {(row["client"], row["word"]): row["occurrences"] for row in state} == totals


def test_user_function_appends_several_fields_on_a_stream(spark, scratch):
    lines = [(1, "a b a"), (2, ""), (3, None), (4, "  "), (5, " a  é ")]
    spark.createDataFrame(lines, "id long, text string").write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema("id long, text string").parquet(f"{scratch}/in")
    found = flat_map_fields(stream, word_positions, ["text"], WORD_POSITION_FIELDS).drop("text")
    run_until_caught_up(found, f"{scratch}/checkpoint", lambda batch, _: batch.write.mode("append").parquet(f"{scratch}/out"), output_mode="append")
    assert {tuple(row) for row in spark.read.parquet(f"{scratch}/out").collect()} == {
        (1, "a", 2, 0, 2 / 3), (1, "b", 1, 1, 1 / 3), (2, "", 1, 0, 1.0), (5, "", 2, 0, 0.5), (5, "a", 1, 1, 0.25), (5, "é", 1, 3, 0.25)}



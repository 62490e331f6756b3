"""Jobs that take lookup requests as they arrive, as a stream.

Each job reads its requests as a stream, runs until it has caught up and
returns what it published. The ``run_*`` functions take the folder that holds
the checkpoint and the published tables: the same folder again resumes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.functions.text import split_words
from streamtally.operators.requests import requests_for
from streamtally.operators.temporal import lookup_as_of, next_change, validity
from streamtally.operators.words import explode_words
from streamtally.plans.request_jobs import COUNT_WORDS
from streamtally.plans.sql_fragments import split_sql
from streamtally.session import new_run_dir
from streamtally.sources.tables import read_table, read_table_stream
from streamtally.streaming.occurrences import (
    OccurrenceTables,
    numbered_occurrences,
    run_occurrences,
)
from streamtally.streaming.publish import (
    BatchFolderSink,
    committed_batches,
    last_committed,
    write_batch,
)
from streamtally.streaming.runner import run_until_caught_up

# Request files per micro-batch: bounds each batch's input.
REQUEST_FILES_PER_BATCH = 64

ANSWER_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
])

CLIENT_WORD = T.StructType([T.StructField("client", T.StringType()), T.StructField("word", T.StringType())])


def request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-words requests of ``tables_dir``, read as a stream."""
    requests = read_table_stream(spark, tables_dir, "word_requests", max_files_per_trigger=REQUEST_FILES_PER_BATCH)
    return requests_for(requests, COUNT_WORDS)


def run_request_answers(requests: DataFrame, changelog: Callable[[], DataFrame], root: str) -> None:
    """Answer a stream of requests from the word counts as they stood at each request's arrival.

    ``changelog`` is called once per micro-batch, so that each batch sees what
    was committed until then. Answers go to ``root``; a replayed batch
    replaces its own, with the same rows.
    """
    def answer(batch: DataFrame, batch_id: int) -> DataFrame:
        words = explode_words(batch, "args", keep=("request_id", "requested_at"))
        return lookup_as_of(words, validity(changelog()), key="word", time="requested_at")

    sink = BatchFolderSink(f"{root}/answers", columns=ANSWER_SCHEMA.names, transform=answer)
    run_until_caught_up(requests, f"{root}/checkpoint", sink, output_mode="append")


def request_answers(spark: SparkSession, root: str) -> DataFrame:
    """(request_id, pos, word, count) that :func:`run_request_answers` published."""
    return committed_batches(spark, f"{root}/answers", ANSWER_SCHEMA).drop("batch_id")


def live_request_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested word with its count in the state at the time of the request."""
    root = new_run_dir(spark, "live_request_answers")
    run_request_answers(request_stream(spark, tables_dir), lambda: read_table(spark, tables_dir, "count_updates"), root)
    return request_answers(spark, root)


ALERT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("word", T.StringType()),
    T.StructField("client", T.StringType()),
    T.StructField("found_at", T.TimestampType()),
    T.StructField("count", T.LongType()),
])


def run_missed_lookup_alerts(requests: DataFrame, changes: DataFrame, root: str) -> None:
    """Write an alert for each missed word of ``requests`` that ``changes`` give a count later.

    Both are streams. Changes are taken first, so that requests meet all that was
    committed before them. Words missed so far stay in a table under ``root``, and
    every run looks for those that have no alert yet. An alert is never taken
    back, also when a later attempt of its batch drops the word.
    """
    spark = requests.sparkSession
    # The table names its own micro-batches batch_id, so the changelog's column gets another name.
    changes = changes.withColumnRenamed("batch_id", "counted_in")
    run_until_caught_up(changes, f"{root}/changes-checkpoint", BatchFolderSink(f"{root}/changes"), output_mode="append")
    # What is read several times is written once, instead of being worked out at every read.
    changelog = _stored(validity(committed_batches(spark, f"{root}/changes", changes.schema), batch_col="counted_in"))

    def missed(batch: DataFrame, batch_id: int) -> DataFrame:
        words = batch.select("request_id", "client", "requested_at", F.explode(F.array_distinct(split_words("args"))).alias("word"))
        # Every change has a count, so null means that the state lacked the word.
        return lookup_as_of(words, changelog, "word", "requested_at", batch_col="counted_in").where("count is null").drop("count")

    run_until_caught_up(requests, f"{root}/requests-checkpoint", BatchFolderSink(f"{root}/missed", transform=missed), output_mode="append")
    schema = T.StructType([*[requests.schema[c] for c in ("request_id", "client", "requested_at")], T.StructField("word", T.StringType())])
    alerts = lookup_alerts(spark, root).select("request_id", "word")
    waiting = committed_batches(spark, f"{root}/missed", schema).drop("batch_id").join(alerts, ["request_id", "word"], "left_anti")
    found = _stored(next_change(_stored(waiting), changelog, "word", "requested_at", "found_at").where("found_at is not null"))
    last = last_committed(spark, f"{root}/alerts")
    write_batch(lookup_as_of(found, changelog, "word", "found_at", batch_col="counted_in").select(*ALERT_SCHEMA.names), f"{root}/alerts", 0 if last is None else last + 1)


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to a folder of its own and read back."""
    folder = new_run_dir(df.sparkSession, "missed_lookups")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def lookup_alerts(spark: SparkSession, root: str) -> DataFrame:
    """(request_id, word, client, found_at, count): all alerts written under ``root``."""
    return committed_batches(spark, f"{root}/alerts", ALERT_SCHEMA).drop("batch_id")


def missed_lookup_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a request missed and that got a count later, with that time and count."""
    root = new_run_dir(spark, "missed_lookup_alerts")
    changes = read_table_stream(spark, tables_dir, "count_updates", max_files_per_trigger=REQUEST_FILES_PER_BATCH)
    run_missed_lookup_alerts(request_stream(spark, tables_dir), changes, root)
    return lookup_alerts(spark, root)


def run_client_lookups(requests: DataFrame, root: str) -> OccurrenceTables:
    """Keep how often and when each client asked for each word, from a stream of requests."""
    asked = requests.select("request_id", "client", "requested_at", F.explode(F.array_distinct(split_words("args"))).alias("word"))
    tables = OccurrenceTables(root)
    run_occurrences(asked, CLIENT_WORD.names, "request_id", "requested_at", tables)
    return tables


def repeated_word_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's distinct words with how often, and when last, its client asked for them before."""
    tables = run_client_lookups(request_stream(spark, tables_dir), new_run_dir(spark, "repeated_word_lookups"))
    found = numbered_occurrences(spark, tables, CLIENT_WORD, "request_id", "requested_at")
    return found.select("request_id", "word", "client", F.col("earlier").alias("earlier_requests"), "previous_at")


# Reference SQL (DuckDB, tables as views) stating what the jobs above return.

LIVE_REQUEST_ANSWERS_SQL = f"""
WITH asked AS (
  SELECT request_id, requested_at, (generate_subscripts(w, 1) - 1)::INTEGER AS pos, unnest(w) AS word
  FROM (SELECT request_id, requested_at, {split_sql('args')} AS w FROM word_requests
        WHERE function = 'count-words')),
attempts AS (SELECT batch_id, attempt, min(committed_at) AS written FROM count_updates GROUP BY ALL),
held AS (
  SELECT DISTINCT u.word, u.count, u.batch_id, u.committed_at,
         (SELECT min(written) FROM attempts a WHERE a.batch_id = u.batch_id AND a.attempt > u.attempt) AS replaced_at
  FROM count_updates u),
found AS (
  SELECT a.request_id, a.pos, arg_max(h.count, h.batch_id) AS count
  FROM asked a JOIN held h ON a.word = h.word AND h.committed_at <= a.requested_at
       AND (h.replaced_at IS NULL OR h.replaced_at > a.requested_at)
  GROUP BY ALL)
SELECT a.request_id, a.pos, a.word, f.count FROM asked a LEFT JOIN found f USING (request_id, pos)"""

MISSED_LOOKUP_ALERTS_SQL = f"""
WITH asked AS (
  SELECT DISTINCT request_id, client, requested_at, unnest({split_sql('args')}) AS word
  FROM word_requests WHERE function = 'count-words'),
attempts AS (SELECT batch_id, attempt, min(committed_at) AS written FROM count_updates GROUP BY ALL),
held AS (
  SELECT DISTINCT u.word, u.count, u.batch_id, u.committed_at,
         (SELECT min(written) FROM attempts a WHERE a.batch_id = u.batch_id AND a.attempt > u.attempt) AS replaced_at
  FROM count_updates u),
missed AS (
  SELECT * FROM asked a WHERE NOT EXISTS (
    SELECT 1 FROM held h WHERE h.word = a.word AND h.committed_at <= a.requested_at
    AND (h.replaced_at IS NULL OR h.replaced_at > a.requested_at)))
SELECT m.request_id, m.word, m.client, min(h.committed_at) AS found_at,
       arg_min(h.count, (h.committed_at, -h.batch_id)) AS count
FROM missed m JOIN held h ON h.word = m.word AND h.committed_at > m.requested_at
GROUP BY m.request_id, m.word, m.client"""

REPEATED_WORD_LOOKUPS_SQL = f"""
WITH asked AS (
  SELECT DISTINCT request_id, client, requested_at, unnest({split_sql('args')}) AS word
  FROM word_requests WHERE function = 'count-words')
SELECT request_id, word, client, row_number() OVER earlier - 1 AS earlier_requests,
       lag(requested_at) OVER earlier AS previous_at
FROM asked WINDOW earlier AS (PARTITION BY client, word ORDER BY requested_at, request_id)"""

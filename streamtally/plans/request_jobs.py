"""Jobs that answer tables of lookup requests.

A request names a function: ``split-words`` returns the words of its
arguments, ``count-words`` returns each word's count in a word-count state.
Function names match exactly (case-sensitive); other functions are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import split_words as split_words_expr
from streamtally.operators import records as rec
from streamtally.operators import requests as req
from streamtally.operators.changelog import snapshot
from streamtally.operators.rows import project as project_columns
from streamtally.operators.sketches import count_min_sketch, sketch_lookup
from streamtally.operators.suggestions import one_edit_suggestions
from streamtally.plans.sql_fragments import (
    COUNT_REQUEST_WORDS_CTE,
    SNAPSHOT_CTES,
    TOPIC_COUNTS_CTES,
    split_sql,
)
from streamtally.plans.topic_jobs import TEXT_TOPIC, topic_records, topic_word_counts
from streamtally.sources.tables import read_table

SPLIT_WORDS = "split-words"
COUNT_WORDS = "count-words"


def word_requests(spark: SparkSession, tables_dir: str, function: str) -> DataFrame:
    """Requests of ``tables_dir`` sent to ``function``."""
    return req.requests_for(read_table(spark, tables_dir, "word_requests"), function)


def project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with its columns reordered to (args, request_id, function)."""
    return project_columns(read_table(spark, tables_dir, "word_requests"),
                           ["args", "request_id", "function"])


def split_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(request_id, pos, word) for every word of every split-words request."""
    return req.request_words(word_requests(spark, tables_dir, SPLIT_WORDS))


def collect_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON response ``[["w1"],["w2"]]`` per split-words request."""
    return req.split_responses(word_requests(spark, tables_dir, SPLIT_WORDS))


def published_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word-count state published by earlier runs, rebuilt from its changelog."""
    return snapshot(read_table(spark, tables_dir, "count_updates"))


def word_count_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-words requests answered from the published word-count state."""
    return req.lookup_request_words(word_requests(spark, tables_dir, COUNT_WORDS),
                                    published_counts(spark, tables_dir))


def topic_word_count_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON response per count-words request against the topic's word counts."""
    return req.count_responses(word_requests(spark, tables_dir, COUNT_WORDS),
                               topic_word_counts(spark, tables_dir))


def request_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: count-words requests, words asked, words found in the state.

    Shows how often lookups against the published word-count state find a
    row; a null client is its own group and requests without words count as
    requests with no words. ``hit_rate`` is null for clients that asked no words.
    """
    requests = word_requests(spark, tables_dir, COUNT_WORDS)
    words = requests.select("request_id", "client",
                            F.posexplode_outer(split_words_expr("args")).alias("pos", "word"))
    state = published_counts(spark, tables_dir).select(F.col("word").alias("_w"),
                                                       F.lit(True).alias("_hit"))
    joined = words.join(state, words["word"] == state["_w"], "left")
    per_client = joined.groupBy("client").agg(
        F.countDistinct("request_id").alias("requests"),
        F.count("pos").alias("words"),
        F.count(F.when(F.col("_hit") & F.col("pos").isNotNull(), 1)).alias("hits"))
    rate = F.when(F.col("words") > 0, F.col("hits") / F.col("words"))
    return per_client.select("client", "requests", "words", "hits", rate.alias("hit_rate"))


def sketch_word_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-words requests answered from a count-min sketch of the topic's words.

    Estimates never fall below the true count; the sketch is a fixed-size
    table however many distinct words the topic holds.
    """
    words = rec.topic_words(topic_records(spark, tables_dir), TEXT_TOPIC)
    sketch = count_min_sketch(words)
    asked = req.request_words(word_requests(spark, tables_dir, COUNT_WORDS))
    answered = sketch_lookup(asked, sketch, keys=["request_id", "pos"])
    return answered.select("request_id", "pos", "word", "estimate")


def lookup_miss_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested word without a count, with the best counted word that is one edit away."""
    state = published_counts(spark, tables_dir).select("word", "count")
    asked = word_requests(spark, tables_dir, COUNT_WORDS).select(F.explode(F.array_distinct(split_words_expr("args"))).alias("word"))
    missed = asked.groupBy("word").agg(F.count(F.lit(1)).alias("requests")).join(state, "word", "left_anti")
    return one_edit_suggestions(missed, state)


# Reference SQL (DuckDB, tables as views) stating what the jobs above return.

PROJECT_SQL = "SELECT args, request_id, function FROM word_requests"

SPLIT_REQUESTS_SQL = f"""
SELECT request_id, (generate_subscripts(w, 1) - 1)::INTEGER AS pos, unnest(w) AS word
FROM (SELECT request_id, {split_sql('args')} AS w FROM word_requests
      WHERE function = 'split-words')"""

COLLECT_RESPONSES_SQL = f"""
SELECT request_id,
       coalesce(to_json(list_transform({split_sql('args')}, lambda w: [w]))::VARCHAR, '[]') AS response
FROM word_requests WHERE function = 'split-words'"""

WORD_COUNT_LOOKUP_SQL = f"""
WITH {SNAPSHOT_CTES},
{COUNT_REQUEST_WORDS_CTE}
SELECT r.request_id, r.pos, r.word, s.count
FROM request_words r LEFT JOIN snapshot s ON r.word = s.word"""

TOPIC_WORD_COUNT_RESPONSES_SQL = f"""
WITH {TOPIC_COUNTS_CTES},
{COUNT_REQUEST_WORDS_CTE},
answers AS (
  SELECT r.request_id, to_json(list(json_array(r.word, c.count) ORDER BY r.pos))::VARCHAR AS response
  FROM request_words r LEFT JOIN topic_counts c ON r.word = c.word
  GROUP BY r.request_id)
SELECT q.request_id, coalesce(a.response, '[]') AS response
FROM word_requests q LEFT JOIN answers a USING (request_id)
WHERE q.function = 'count-words'"""

TOPIC_WORD_COUNT_LOOKUP_SQL = f"""
WITH {TOPIC_COUNTS_CTES},
{COUNT_REQUEST_WORDS_CTE}
SELECT r.request_id, r.pos, r.word, c.count
FROM request_words r LEFT JOIN topic_counts c ON r.word = c.word"""

REQUEST_HIT_RATE_SQL = f"""
WITH {SNAPSHOT_CTES},
asked AS (
  SELECT request_id, client, unnest({split_sql('args')}) AS word
  FROM word_requests WHERE function = 'count-words'),
found AS (
  SELECT a.client, count(*) AS words, count(s.word) AS hits
  FROM asked a LEFT JOIN snapshot s ON a.word = s.word GROUP BY a.client),
requests AS (
  SELECT client, count(DISTINCT request_id) AS requests
  FROM word_requests WHERE function = 'count-words' GROUP BY client)
SELECT r.client, r.requests, coalesce(f.words, 0) AS words, coalesce(f.hits, 0) AS hits,
       CASE WHEN coalesce(f.words, 0) > 0 THEN f.hits / f.words END AS hit_rate
FROM requests r LEFT JOIN found f ON r.client IS NOT DISTINCT FROM f.client"""

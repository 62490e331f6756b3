"""Jobs that publish the phrase list to the phrase topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.hashing import string_hash_key
from streamtally.functions.text import decode_utf8
from streamtally.operators.phrases import top_phrases
from streamtally.operators.records import topic_texts
from streamtally.operators.sampling import sample_with_replacement as draw_rows
from streamtally.plans.sql_fragments import TOPIC_TEXTS_CTE, java_hash_sql, split_sql
from streamtally.plans.topic_jobs import TEXT_TOPIC, topic_records
from streamtally.session import new_run_dir
from streamtally.sources.tables import read_table
from streamtally.sources.topic import read_written_topic, write_topic_folder

PHRASE_TOPIC = "phrases.out"
CONSTANT_KEY = "1"


def phrase_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(phrase_id, phrase) of ``tables_dir``."""
    return read_table(spark, tables_dir, "phrase_pool").select("phrase_id", "phrase")


def sample_with_replacement(spark: SparkSession, tables_dir: str, n: int = 5000,
                            seed: int = 42) -> DataFrame:
    """(draw, phrase_id, phrase): ``n`` seeded uniform draws with replacement."""
    return draw_rows(spark, phrase_pool(spark, tables_dir), n, seed, order_col="phrase_id")


def phrase_records(spark: SparkSession, tables_dir: str, n: int = 10000,
                   seed: int = 42) -> DataFrame:
    """(draw, key, value, topic): ``n`` drawn phrases under the constant key."""
    drawn = draw_rows(spark, phrase_pool(spark, tables_dir), n, seed, order_col="phrase_id")
    return drawn.select("draw", F.lit(CONSTANT_KEY).alias("key"),
                        F.col("phrase").alias("value"), F.lit(PHRASE_TOPIC).alias("topic"))


def hashed_phrase_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(phrase_id, key, value, topic): every phrase keyed by its string hash."""
    return phrase_pool(spark, tables_dir).select(
        "phrase_id", string_hash_key("phrase").alias("key"),
        F.col("phrase").alias("value"), F.lit(PHRASE_TOPIC).alias("topic"))


def publish_phrases(spark: SparkSession, tables_dir: str, n: int = 10000,
                    seed: int = 42) -> DataFrame:
    """Publish ``n`` drawn phrases under key "1"; returns the rows handed over."""
    records = phrase_records(spark, tables_dir, n, seed)
    write_topic_folder(records.select("key", "value", "topic"),
                       new_run_dir(spark, "publish_phrases"))
    return records


def publish_hashed_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every phrase keyed by its hash; returns the rows handed over."""
    records = hashed_phrase_records(spark, tables_dir)
    write_topic_folder(records.select("key", "value", "topic"),
                       new_run_dir(spark, "publish_hashed_phrases"))
    return records


def topic_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every phrase to the topic (key = phrase_id) and read it back as (key, str)."""
    folder = new_run_dir(spark, "topic_round_trip")
    rows = phrase_pool(spark, tables_dir).select(
        F.col("phrase_id").cast("string").alias("key"),
        F.col("phrase").alias("value"), F.lit(PHRASE_TOPIC).alias("topic"))
    write_topic_folder(rows, folder)
    back = read_written_topic(spark, folder, PHRASE_TOPIC)
    return back.select(decode_utf8("key").alias("key"), decode_utf8("value").alias("str"))


def phrase_candidates(spark: SparkSession, tables_dir: str, k: int = 600) -> DataFrame:
    """(rank, phrase, records): the ``k`` phrases that most records of ``lines.raw`` hold and the list lacks."""
    texts = topic_texts(topic_records(spark, tables_dir), TEXT_TOPIC)
    listed = phrase_pool(spark, tables_dir).select(F.rtrim("phrase").alias("phrase"))
    found = top_phrases(texts, ["partition", "offset"], "str", k, excluded=listed)
    # At most k rows.
    rank = F.row_number().over(Window.orderBy(F.desc("texts"), "phrase"))
    return found.select(rank.alias("rank"), "phrase", F.col("texts").alias("records"))


# Reference SQL (DuckDB, tables as views) stating what the jobs above return.

def _draws_sql(n: int, seed: int) -> str:
    """Draw i picks the phrase of rank (first 60 bits of md5('seed:i')) mod size."""
    return f"""
WITH ranked AS (
  SELECT phrase_id, phrase, row_number() OVER (ORDER BY phrase_id) - 1 AS idx FROM phrase_pool),
draws AS (
  SELECT range AS draw,
         ('0x' || substr(md5(concat('{seed}', ':', range)), 1, 15))::BIGINT
           % (SELECT count(*) FROM phrase_pool) AS idx
  FROM range({n}))"""


SAMPLE_WITH_REPLACEMENT_SQL = _draws_sql(5000, 42) + """
SELECT d.draw, r.phrase_id, r.phrase FROM draws d JOIN ranked r USING (idx)"""

PUBLISH_PHRASES_SQL = _draws_sql(10000, 42) + """
SELECT d.draw, '1' AS key, r.phrase AS value, 'phrases.out' AS topic
FROM draws d JOIN ranked r USING (idx)"""

PUBLISH_HASHED_PHRASES_SQL = f"""
SELECT phrase_id, ({java_hash_sql('phrase')})::VARCHAR AS key, phrase AS value,
       'phrases.out' AS topic
FROM phrase_pool"""

TOPIC_ROUND_TRIP_SQL = "SELECT phrase_id::VARCHAR AS key, phrase AS str FROM phrase_pool"

PHRASE_CANDIDATES_SQL = f"""
WITH {TOPIC_TEXTS_CTE},
words AS (
  SELECT "partition", "offset", generate_subscripts(w, 1) AS pos, unnest(w) AS word
  FROM (SELECT "partition", "offset", {split_sql('str')} AS w FROM texts)),
runs AS (
  SELECT "partition", "offset", nullif(word, '') AS w1, nullif(lead(word) OVER line, '') AS w2,
         nullif(lead(word, 2) OVER line, '') AS w3, nullif(lead(word, 3) OVER line, '') AS w4
  FROM words WINDOW line AS (PARTITION BY "partition", "offset" ORDER BY pos)),
phrases AS (
  SELECT "partition", "offset", w1 || ' ' || w2 AS phrase FROM runs
  UNION SELECT "partition", "offset", w1 || ' ' || w2 || ' ' || w3 FROM runs
  UNION SELECT "partition", "offset", w1 || ' ' || w2 || ' ' || w3 || ' ' || w4 FROM runs),
counts AS (
  SELECT phrase, count(*) AS records FROM phrases
  WHERE phrase IS NOT NULL AND phrase NOT IN (SELECT rtrim(phrase, ' ') FROM phrase_pool) GROUP BY phrase)
SELECT row_number() OVER (ORDER BY records DESC, phrase)::INTEGER AS rank, phrase, records
FROM counts ORDER BY rank LIMIT 600"""

"""Jobs that audit topic records: landing lag, phrase delivery, trending words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import audits
from streamtally.plans.sql_fragments import TOPIC_TEXTS_CTE, split_sql, utf8_text_sql
from streamtally.plans.topic_jobs import TEXT_TOPIC, topic_records
from streamtally.sources.tables import read_table

PHRASE_TOPIC = "phrases.out"


def topic_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: landed and last seen offset, records still to land and the oldest of them."""
    return audits.landing_lag(topic_records(spark, tables_dir), read_table(spark, tables_dir, "landing_commits"))


def phrase_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed phrases and texts of the phrase topic, with how often each was listed and delivered."""
    records = topic_records(spark, tables_dir).where(F.col("topic") == PHRASE_TOPIC)
    return audits.phrase_deliveries(read_table(spark, tables_dir, "phrase_pool"), records)


def trending_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` words of each day that gained most records of ``lines.raw`` over the day before."""
    return audits.gaining_words(topic_records(spark, tables_dir).where(F.col("topic") == TEXT_TOPIC), k)


# Reference SQL (DuckDB, tables as views) stating what the jobs above return.

TOPIC_LAG_REPORT_SQL = """
WITH landed AS (
  SELECT topic, "partition", last_offset AS landed_offset FROM landing_commits
  QUALIFY row_number() OVER (PARTITION BY topic, "partition"
                             ORDER BY committed_at DESC, commit_id DESC) = 1),
recs AS (
  SELECT topic, "partition", "offset", min("timestamp") AS ts
  FROM topic_records GROUP BY topic, "partition", "offset"),
placed AS (
  SELECT r.*, l.landed_offset IS NULL OR r."offset" > l.landed_offset AS waits
  FROM recs r LEFT JOIN landed l ON r.topic = l.topic AND r."partition" = l."partition"),
seen AS (
  SELECT topic, "partition", max("offset") AS last_seen_offset,
         count(*) FILTER (WHERE waits) AS records_behind,
         min(ts) FILTER (WHERE waits) AS oldest_waiting_at
  FROM placed GROUP BY topic, "partition")
SELECT topic, "partition", landed_offset, last_seen_offset,
       last_seen_offset - landed_offset AS offset_gap,
       coalesce(records_behind, 0) AS records_behind, oldest_waiting_at
FROM landed FULL OUTER JOIN seen USING (topic, "partition")"""

PHRASE_DELIVERY_AUDIT_SQL = f"""
WITH recs AS (
  SELECT any_value({utf8_text_sql('value')}) AS text, any_value("timestamp") AS ts
  FROM topic_records WHERE topic = 'phrases.out' GROUP BY "partition", "offset"),
delivered AS (
  SELECT text, count(*) AS n, min(ts) AS first_at, max(ts) AS last_at FROM recs GROUP BY text),
listed AS (SELECT phrase AS text, count(*) AS n FROM phrase_pool GROUP BY phrase)
SELECT coalesce(l.text, d.text) AS text, coalesce(l.n, 0) AS listed,
       coalesce(d.n, 0) AS delivered, first_at, last_at
FROM listed l FULL OUTER JOIN delivered d ON l.text = d.text"""

TRENDING_WORDS_SQL = f"""
WITH {TOPIC_TEXTS_CTE},
words AS (
  SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, unnest(list_distinct({split_sql('str')})) AS word
  FROM texts),
daily AS (SELECT day, word, count(*) AS records FROM words GROUP BY ALL),
gains AS (
  SELECT d.day, d.word, d.records, d.records - coalesce(p.records, 0) AS gain
  FROM daily d LEFT JOIN daily p ON p.word = d.word AND p.day = d.day - 1)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY gain DESC, encode(word)))::INTEGER AS rank,
       word, records, gain
FROM gains WHERE gain > 0 QUALIFY rank <= 20"""

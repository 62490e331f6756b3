"""Batch jobs over landed topic records.

Every job reads the ``topic_records`` table of a tables folder and counts each
record (topic, partition, offset) once, however often it was redelivered.
Free text lives on topic ``lines.raw``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.forms import word_form
from streamtally.operators import records as rec
from streamtally.operators.sketches import approx_distinct_words as approx_distinct
from streamtally.operators.sketches import heavy_hitters
from streamtally.functions.text import decode_utf8, split_words
from streamtally.operators.timeline import hour_of
from streamtally.plans.sql_fragments import TOPIC_COUNTS_CTES, utf8_text_sql
from streamtally.sources.tables import table_path
from streamtally.sources.topic import read_topic_folder

TEXT_TOPIC = "lines.raw"


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed topic records of ``tables_dir``."""
    return read_topic_folder(spark, table_path(tables_dir, "topic_records"))


def topic_word_counts(spark: SparkSession, tables_dir: str,
                      topic: str = TEXT_TOPIC) -> DataFrame:
    """(word, count) over the distinct records of ``topic`` (batch form)."""
    return rec.record_word_counts(topic_records(spark, tables_dir), topic)


def record_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records per topic and decoded key, with their share of the topic."""
    return rec.key_counts(topic_records(spark, tables_dir))


def partition_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset range, records, gaps, redeliveries, time range."""
    return rec.offset_ranges(topic_records(spark, tables_dir))


def late_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records stamped earlier than a record appended before them."""
    return rec.late_records(topic_records(spark, tables_dir))


def hourly_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of ``lines.raw`` records per UTC hour of each record's timestamp.

    Every record counts in its own hour, however late it arrived.
    """
    return rec.record_word_counts(topic_records(spark, tables_dir), TEXT_TOPIC,
                                  by={"window_start": hour_of("timestamp")})


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words of ``lines.raw``: (rank, word, count).

    Ties go to the smaller word in UTF-8 byte order. ``orderBy(...).limit(k)``
    plans as a per-partition top-k followed by one merge of k rows per
    partition; no full sort of the word counts happens.
    """
    counts = topic_word_counts(spark, tables_dir)
    # Spark orders strings by their UTF-8 bytes.
    ordered = [F.col("count").desc(), F.col("word").asc()]
    top = counts.orderBy(*ordered).limit(k)
    # At most k rows remain, so numbering them in one partition is cheap.
    rank = F.row_number().over(Window.orderBy(*ordered)).cast("int")
    return top.select(rank.alias("rank"), "word", "count")


def heavy_hitter_words(spark: SparkSession, tables_dir: str, phi: float = 0.001,
                       eps: float = 0.0002) -> DataFrame:
    """Words of ``lines.raw`` making up at least ``phi`` of all its words.

    Every word at or above the share is returned, none below ``phi - eps``,
    and each count is within ``eps`` of all words below the true count.
    """
    words = rec.topic_words(topic_records(spark, tables_dir), TEXT_TOPIC)
    return heavy_hitters(words, phi, eps)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct words per topic (HyperLogLog sketches).

    Redelivered copies add no new words, so the records need no dedup here.
    """
    records = topic_records(spark, tables_dir)
    texts = records.select("topic", decode_utf8("value").alias("str"))
    # A topic whose texts hold no word keeps its rows, with a null word.
    words = texts.select("topic", F.explode_outer(split_words(F.col("str"))).alias("word"))
    return approx_distinct(words, "topic", "word")


def word_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(form, spelling, spellings, count): topic words merged over case, outer punctuation and Unicode form."""
    spelled = topic_word_counts(spark, tables_dir).select(word_form(F.col("word")).alias("form"), "word", "count")
    commonest = F.min_by("word", F.struct(-F.col("count"), "word"))
    return spelled.groupBy("form").agg(commonest.alias("spelling"), F.count(F.lit(1)).alias("spellings"), F.sum("count").alias("count"))


# Reference SQL (DuckDB, tables as views) stating what the jobs above return.

TOPIC_WORD_COUNTS_SQL = f"""
WITH {TOPIC_COUNTS_CTES}
SELECT word, count FROM topic_counts"""

RECORD_KEY_COUNTS_SQL = f"""
WITH recs AS (
  SELECT topic, "partition", "offset", any_value(key) AS key
  FROM topic_records GROUP BY topic, "partition", "offset"),
per_key AS (
  SELECT topic, {utf8_text_sql('key')} AS key, count(*) AS records FROM recs GROUP BY ALL)
SELECT topic, key, records,
       records / sum(records) OVER (PARTITION BY topic) AS share
FROM per_key"""

PARTITION_OFFSET_RANGES_SQL = """
SELECT topic, "partition", count(DISTINCT "offset") AS records,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS redelivered,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM topic_records GROUP BY topic, "partition\""""

LATE_TOPIC_RECORDS_SQL = """
WITH recs AS (
  SELECT topic, "partition", "offset", any_value("timestamp") AS ts
  FROM topic_records GROUP BY topic, "partition", "offset"),
scanned AS (
  SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM recs)
SELECT topic, "partition", "offset", ts AS "timestamp",
       epoch_us(prior) - epoch_us(ts) AS lateness_us
FROM scanned WHERE ts < prior"""

HOURLY_WORD_COUNTS_SQL = f"""
WITH {TOPIC_COUNTS_CTES}
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       word, count(*) AS count
FROM topic_words GROUP BY ALL"""

TOP_WORDS_SQL = f"""
WITH {TOPIC_COUNTS_CTES}
SELECT (row_number() OVER (ORDER BY count DESC, encode(word)))::INTEGER AS rank, word, count
FROM topic_counts ORDER BY count DESC, encode(word) LIMIT 100"""

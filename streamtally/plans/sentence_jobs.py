"""Batch jobs over landed sentence lines (one row per line of a sentence file)."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.functions.hashing import string_hash_key
from streamtally.operators.rows import drop_null
from streamtally.operators.timeline import running_count_changelog as changelog_of
from streamtally.operators.udf import flat_map_fields
from streamtally.operators.words import count_words, explode_words
from streamtally.plans.sql_fragments import java_hash_sql, split_sql
from streamtally.sources.tables import read_table
from streamtally.session import new_run_dir
from streamtally.sources.topic import to_topic_rows, write_topic_folder

LINES_TOPIC = "lines.raw"


def sentence_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``sentence_lines`` table of ``tables_dir``."""
    return read_table(spark, tables_dir, "sentence_lines")


def split_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, pos, word): every word of every sentence with its position."""
    return explode_words(sentence_lines(spark, tables_dir), "sentence",
                         keep=("line_id",), pos_col="pos")


def sentence_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, count) over all landed sentence lines, repeats included."""
    return count_words(sentence_lines(spark, tables_dir), "sentence")


def drop_null_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentence lines with a non-null sentence: (line_id, sentence)."""
    return drop_null(sentence_lines(spark, tables_dir).select("line_id", "sentence"), "sentence")


def content_hash_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, key): each sentence keyed by its 32-bit base-31 string hash."""
    lines = sentence_lines(spark, tables_dir)
    return lines.select("line_id", string_hash_key("sentence").alias("key"))


def word_positions(sentence: str | None) -> Iterator[tuple[str, int, int, float]]:
    """(word, times, first_pos, share) of each distinct word of a sentence, split like :func:`split_words`."""
    words = [""] if sentence == "" else (sentence or "").rstrip(" ").split(" ") if (sentence or "").strip(" ") else []
    first: dict[str, int] = {}
    for pos, word in enumerate(words):
        first.setdefault(word, pos)
    times = Counter(words)
    for word, pos in first.items():
        yield word, times[word], pos, times[word] / len(words)


WORD_POSITION_FIELDS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("times", T.IntegerType()),
    T.StructField("first_pos", T.IntegerType()),
    T.StructField("share", T.DoubleType()),
])


def sentence_word_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per line and distinct word: how often it occurs, where first, and its share of the line."""
    lines = sentence_lines(spark, tables_dir).select("line_id", "source_file", "line_no", "sentence")
    return flat_map_fields(lines, word_positions, ["sentence"], WORD_POSITION_FIELDS).drop("sentence")


def landed_lines(lines: DataFrame) -> DataFrame:
    """One row per (source_file, line_no): the copy that landed first.

    The earliest ``landed_at`` wins, ties go to the smallest ``line_id``; a
    file that landed twice keeps its first arrival. It is an aggregation
    (with a map-side partial step), so it is independent of row order.
    """
    first = F.min_by(F.struct("line_id", "sentence", "landed_at"),
                     F.struct("landed_at", "line_id")).alias("_first")
    return (lines.groupBy("source_file", "line_no").agg(first)
            .select(F.col("_first.line_id").alias("line_id"), "source_file", "line_no",
                    F.col("_first.sentence").alias("sentence"),
                    F.col("_first.landed_at").alias("landed_at")))


def sentence_lines_land(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentence lines landed once per (source_file, line_no) (batch form)."""
    return landed_lines(sentence_lines(spark, tables_dir))


def running_count_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changelog of a running word count fed with hourly batches of sentence lines.

    The rows are written once, tagged with their hour (the batch), as a table
    partitioned by hours since 1970, which no time zone repeats; the job returns
    that table.
    """
    changes = changelog_of(sentence_lines(spark, tables_dir), "sentence", "landed_at",
                           period="1 hour", period_col="hour")
    folder = new_run_dir(spark, "running_count_changelog")
    batches = changes.withColumn("epoch_hour", F.floor(F.unix_seconds("hour") / 3600).cast("bigint"))
    batches.write.partitionBy("epoch_hour").parquet(folder)
    return spark.read.schema(batches.schema).parquet(folder).select("hour", "word", "count")


def kafka_write_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentence lines as records for topic ``lines.raw``: key = file, value = sentence.

    The records are written to a record folder (Kafka's row layout, UTF-8
    bytes); the job returns the rows handed over.
    """
    rows = to_topic_rows(sentence_lines(spark, tables_dir), "source_file", "sentence",
                         LINES_TOPIC)
    write_topic_folder(rows, new_run_dir(spark, "kafka_write_records"))
    return rows


# Reference SQL (DuckDB, tables as views) stating what the jobs above return.

SENTENCE_WORDS_CTE = f"""line_words AS (
  SELECT line_id, landed_at, (generate_subscripts(w, 1) - 1)::INTEGER AS pos, unnest(w) AS word
  FROM (SELECT line_id, landed_at, {split_sql('sentence')} AS w FROM sentence_lines))"""

SPLIT_WORDS_SQL = f"""
WITH {SENTENCE_WORDS_CTE}
SELECT line_id, pos, word FROM line_words"""

SENTENCE_WORD_INDEX_SQL = f"""
WITH {SENTENCE_WORDS_CTE},
found AS (SELECT line_id, word, count(*)::INTEGER AS times, min(pos)::INTEGER AS first_pos FROM line_words GROUP BY ALL)
SELECT line_id, source_file, line_no, word, times, first_pos, times / sum(times) OVER (PARTITION BY line_id) AS share
FROM found JOIN sentence_lines USING (line_id)"""

SENTENCE_WORD_COUNT_SQL = f"""
WITH {SENTENCE_WORDS_CTE}
SELECT word, count(*) AS count FROM line_words GROUP BY word"""

DROP_NULL_INPUT_SQL = """
SELECT line_id, sentence FROM sentence_lines WHERE sentence IS NOT NULL"""

CONTENT_HASH_KEY_SQL = f"""
SELECT line_id, ({java_hash_sql('sentence')})::VARCHAR AS key FROM sentence_lines"""

SENTENCE_LINES_LAND_SQL = """
SELECT line_id, source_file, line_no, sentence, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, line_no
                               ORDER BY landed_at, line_id) AS rn
  FROM sentence_lines) WHERE rn = 1"""

RUNNING_COUNT_CHANGELOG_SQL = f"""
WITH {SENTENCE_WORDS_CTE},
per_hour AS (
  SELECT date_trunc('hour', landed_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
         word, count(*) AS n
  FROM line_words GROUP BY ALL)
SELECT hour, word, sum(n) OVER (PARTITION BY word ORDER BY hour)::BIGINT AS count
FROM per_hour"""

KAFKA_WRITE_RECORDS_SQL = """
SELECT source_file AS key, sentence AS value, 'lines.raw' AS topic FROM sentence_lines"""

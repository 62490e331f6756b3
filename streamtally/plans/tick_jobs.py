"""Batch jobs over word ticks (single words emitted by several sources)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.operators.lookup import state_lookup as lookup
from streamtally.operators.rows import branching_suffix as suffix_branches
from streamtally.operators.rows import rebalance as spread
from streamtally.operators.rows import suffix_words, union_all as union_frames
from streamtally.operators.udf import flat_map_replace as replace_rows
from streamtally.operators.words import count_keys, explode_words
from streamtally.plans.request_jobs import published_counts
from streamtally.plans.sql_fragments import SNAPSHOT_CTES, split_sql
from streamtally.sources.tables import read_table

# Parallel suffix workers of the branching dataflow.
SUFFIX_WORKERS = 8


def word_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``word_ticks`` table of ``tables_dir``."""
    return read_table(spark, tables_dir, "word_ticks")


def group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(spout, word, count): ticks per source and word, redeliveries included."""
    return count_keys(word_ticks(spark, tables_dir), ["spout", "word"])


def spout_task_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (spout, task): distinct ticks, deliveries, and the task's share of its spout.

    Shows whether the emitting tasks of each source share the load and where
    redeliveries come from (``deliveries`` above ``ticks``).
    """
    ticks = word_ticks(spark, tables_dir)
    per_tick = ticks.groupBy("spout", "task", "tick_id").agg(F.count(F.lit(1)).alias("_n"))
    per_task = per_tick.groupBy("spout", "task").agg(
        F.count(F.lit(1)).alias("ticks"), F.sum("_n").alias("deliveries"))
    totals = per_task.groupBy("spout").agg(F.sum("ticks").alias("_spout_ticks"))
    return (per_task.join(totals, "spout")
            .select("spout", "task", "ticks", "deliveries",
                    (F.col("ticks") / F.col("_spout_ticks")).alias("share")))


def append_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tick_id, word + "!!!") for every tick."""
    return suffix_words(word_ticks(spark, tables_dir).select("tick_id", "word"))


def branching_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tick as word + "!!!" and word + "!!!!!!" (suffix, merge, suffix again)."""
    ticks = word_ticks(spark, tables_dir).select("tick_id", "word")
    return suffix_branches(ticks, workers=SUFFIX_WORKERS)


def rebalance(spark: SparkSession, tables_dir: str, workers: int = 8) -> DataFrame:
    """Every tick unchanged, spread evenly over ``workers`` partitions."""
    return spread(word_ticks(spark, tables_dir), workers)


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source, word): tick words and sentence words fed to one consumer."""
    ticks = word_ticks(spark, tables_dir).select(F.lit("ticks").alias("source"), "word")
    lines = read_table(spark, tables_dir, "sentence_lines")
    line_words = explode_words(lines.withColumn("source", F.lit("lines")), "sentence",
                               keep=("source",), pos_col=None)
    return union_frames(ticks, line_words)


def state_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tick_id, word, count): each tick with its word's published count."""
    ticks = word_ticks(spark, tables_dir).select("tick_id", "word")
    state = published_counts(spark, tables_dir).select("word", "count")
    return lookup(ticks, state, key="word", value="count", null_keys_match=True)


# Reference SQL (DuckDB, tables as views) stating what the jobs above return.

GROUP_COUNT_SQL = "SELECT spout, word, count(*) AS count FROM word_ticks GROUP BY spout, word"

APPEND_SUFFIX_SQL = "SELECT tick_id, word || '!!!' AS word FROM word_ticks"

BRANCHING_SUFFIX_SQL = """
SELECT tick_id, word || '!!!' AS word FROM word_ticks
UNION ALL
SELECT tick_id, word || '!!!!!!' FROM word_ticks"""

REBALANCE_SQL = "SELECT tick_id, word, spout, task, emitted_at FROM word_ticks"

UNION_ALL_SQL = f"""
SELECT 'ticks' AS source, word FROM word_ticks
UNION ALL
SELECT 'lines', unnest({split_sql('sentence')}) FROM sentence_lines"""

STATE_LOOKUP_SQL = f"""
WITH {SNAPSHOT_CTES}
SELECT t.tick_id, t.word, s.count
FROM word_ticks t LEFT JOIN snapshot s ON t.word IS NOT DISTINCT FROM s.word"""


# ------------------------------------------------------- user-function jobs

def _load_suffix() -> str:
    """Setup step of the suffix function: runs once per worker."""
    return "!!!"


def _suffix_row(row: dict, suffix: str):
    word = row["word"]
    yield (row["tick_id"], row["spout"], None if word is None else word + suffix)


FLAT_MAP_REPLACE_SCHEMA = T.StructType([
    T.StructField("tick_id", T.LongType()),
    T.StructField("spout", T.StringType()),
    T.StructField("word", T.StringType()),
])


def flat_map_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tick_id, spout, word + suffix) emitted by a user function with a setup step."""
    ticks = word_ticks(spark, tables_dir).select("tick_id", "spout", "word")
    return replace_rows(ticks, _suffix_row, FLAT_MAP_REPLACE_SCHEMA, setup=_load_suffix)


FLAT_MAP_REPLACE_SQL = "SELECT tick_id, spout, word || '!!!' AS word FROM word_ticks"

SPOUT_TASK_BALANCE_SQL = """
WITH per_task AS (
  SELECT spout, task, count(DISTINCT tick_id) AS ticks, count(*) AS deliveries
  FROM word_ticks GROUP BY spout, task)
SELECT spout, task, ticks, deliveries, ticks / sum(ticks) OVER (PARTITION BY spout) AS share
FROM per_task"""

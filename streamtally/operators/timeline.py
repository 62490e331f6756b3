"""Counts over time: per-hour word counts and running-count changelogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.operators.words import explode_words


def hour_of(ts_col: str):
    """Start of the UTC hour holding ``ts_col``."""
    return F.window(F.col(ts_col), "1 hour").start


def hourly_word_counts(texts: DataFrame, text_col: str = "str",
                       ts_col: str = "timestamp") -> DataFrame:
    """(window_start, word, count): words per hour of each row's own timestamp.

    Every row counts in its own hour however late it arrived; nothing is
    dropped. The aggregation key is (hour, word), with a map-side partial
    count, so a hot word is split by hour and by input partition.
    """
    words = explode_words(texts.withColumn("window_start", hour_of(ts_col)),
                          text_col, keep=("window_start",), pos_col=None)
    return words.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count"))


def running_count_changelog(texts: DataFrame, text_col: str, ts_col: str,
                            period: str = "1 hour", period_col: str = "hour") -> DataFrame:
    """The changelog of a running word count processed in batches of ``period``.

    One row per (period, word) for words occurring in that period, with the
    word's cumulative count over all rows up to the end of the period. The
    cumulative sum runs per word over at most one row per period (after the
    aggregation), so even the most frequent word is a short ordered series.
    """
    start = F.window(F.col(ts_col), period).start
    words = explode_words(texts.withColumn(period_col, start), text_col,
                          keep=(period_col,), pos_col=None)
    per_period = words.groupBy(period_col, "word").agg(F.count(F.lit(1)).alias("_n"))
    running = (Window.partitionBy("word").orderBy(period_col)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_period.select(period_col, "word", F.sum("_n").over(running).alias("count"))

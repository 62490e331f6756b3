"""Operators over topic records: deduplication, decoding, audits.

Redelivered copies of a record share (topic, partition, offset) and are
identical in every column, so every operator that must count a record once
starts from a distinct over the record id and the columns it uses. That plans
as a hash aggregate: one scan, copies collapse within each input task, and the
rest meets in one shuffle, however many records were delivered again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8, is_valid_utf8
from streamtally.operators.words import explode_words
from streamtally.sources.topic import RECORD_ID

# Offsets per bucket when late records are searched in offset order: each
# bucket is ordered inside one task, so this bounds that task's rows however
# large one topic partition is.
LATE_SCAN_BUCKET_OFFSETS = 1 << 20


def distinct_records(records: DataFrame, *columns: str) -> DataFrame:
    """One row per (topic, partition, offset), with ``columns`` kept.

    Redelivered copies are identical in every column, so a distinct over the
    kept columns leaves one row per record id. Unlike a first-value
    aggregate, a distinct plans as a hash aggregate even with text and byte
    columns, with a map-side partial step that collapses copies early.
    """
    keep = list(dict.fromkeys([*RECORD_ID, *columns]))
    return records.select(*keep).distinct()


def topic_texts(records: DataFrame, topic: str | None = None,
                text_col: str = "str") -> DataFrame:
    """Distinct records of ``topic`` with their value decoded to text.

    Invalid UTF-8 is repaired with U+FFFD; a null value gives null text. The
    topic filter is applied before the deduplication, so it reaches the scan.
    """
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    return (distinct_records(records, "value", "timestamp")
            .withColumn(text_col, decode_utf8("value"))
            .drop("value"))


def topic_words(records: DataFrame, topic: str | None = None,
                keep: tuple[str, ...] = (), pos_col: str | None = None) -> DataFrame:
    """Word rows of the distinct records of ``topic``."""
    texts = topic_texts(records, topic)
    return explode_words(texts, "str", keep=keep, pos_col=pos_col)


def record_word_counts(records: DataFrame, topic: str | None = None,
                       by: dict[str, Column] | None = None) -> DataFrame:
    """(…by, word, count): occurrences of each word over the distinct records.

    ``by`` maps extra grouping columns (for example the hour of the record
    time) to expressions over the record.
    """
    by = by or {}
    texts = topic_texts(records, topic).select(*[expr.alias(name) for name, expr in by.items()], "str")
    words = explode_words(texts, "str", keep=tuple(by), pos_col=None)
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def decoded_key(col: str = "key"):
    """The record key decoded as UTF-8 (invalid bytes to U+FFFD)."""
    return decode_utf8(col)


def landable(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records (one row per id) into (landed, quarantined).

    Landed: value present and valid UTF-8 (empty is valid), with the key and
    value decoded exactly. Quarantined: null or invalid value, with a reason
    (``null_value`` or ``invalid_utf8``) and the raw bytes. Works on a table
    or on one micro-batch.
    """
    valid = is_valid_utf8("value")
    landed = (rows.where(F.col("value").isNotNull() & valid)
              .select(*RECORD_ID, "timestamp",
                      decoded_key("key").alias("key"),
                      F.col("value").cast("string").alias("str")))
    quarantined = (rows.where(F.col("value").isNull() | ~valid)
                   .select(*RECORD_ID,
                           F.when(F.col("value").isNull(), F.lit("null_value"))
                           .otherwise(F.lit("invalid_utf8")).alias("reason"),
                           F.col("value")))
    return landed, quarantined


def split_landable(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`landable` over the distinct records of a table."""
    return landable(distinct_records(records, "key", "value", "timestamp"))


def key_counts(records: DataFrame) -> DataFrame:
    """Distinct records per (topic, decoded key) and their share of the topic.

    Null keys form their own group. The per-topic totals are a tiny table
    joined back; adaptive execution broadcasts it once its size is known.
    """
    distinct = distinct_records(records, "key")
    per_key = (distinct.groupBy("topic", decoded_key("key").alias("key"))
               .agg(F.count(F.lit(1)).alias("records")))
    totals = per_key.groupBy("topic").agg(F.sum("records").alias("topic_records"))
    return (per_key.join(totals, "topic")
            .select("topic", "key", "records",
                    (F.col("records") / F.col("topic_records")).cast("double").alias("share")))


def offset_ranges(records: DataFrame) -> DataFrame:
    """Per (topic, partition): offsets seen, gaps, redeliveries, time range.

    ``records`` counts distinct offsets, ``missing`` the offsets absent from
    the range, ``redelivered`` the extra copies. Two aggregation levels, each
    with a map-side partial step, so a hot partition is never held by one task.
    """
    per_offset = (records.groupBy(*RECORD_ID)
                  .agg(F.count(F.lit(1)).alias("copies"),
                       F.min("timestamp").alias("ts")))
    return (per_offset.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"),
                 F.sum("copies").alias("rows"),
                 F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"))
            .select("topic", "partition", "records", "first_offset", "last_offset",
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records"))
                    .alias("missing"),
                    (F.col("rows") - F.col("records")).alias("redelivered"),
                    "first_ts", "last_ts"))


def late_records(records: DataFrame,
                 bucket_offsets: int = LATE_SCAN_BUCKET_OFFSETS) -> DataFrame:
    """Records whose timestamp is earlier than one appended before them.

    A record is late when its timestamp is strictly below the largest
    timestamp of records with a smaller offset in the same topic partition;
    ``lateness_us`` is that difference in microseconds.

    The running maximum is a distributed prefix scan: offsets are cut into
    fixed-width buckets, each bucket is ordered inside one task, and the
    maxima of all earlier buckets come from a small per-bucket table. No task
    holds more than ``bucket_offsets`` records, however large a partition is.
    """
    distinct = (distinct_records(records, "timestamp")
                .withColumn("bucket", F.floor(F.col("offset") / bucket_offsets)))
    in_bucket = (Window.partitionBy("topic", "partition", "bucket")
                 .orderBy("offset").rowsBetween(Window.unboundedPreceding, -1))
    scanned = distinct.withColumn("bucket_prior_max", F.max("timestamp").over(in_bucket))
    earlier_buckets = (Window.partitionBy("topic", "partition").orderBy("bucket")
                       .rowsBetween(Window.unboundedPreceding, -1))
    bucket_max = (distinct.groupBy("topic", "partition", "bucket")
                  .agg(F.max("timestamp").alias("bucket_max"))
                  .withColumn("before_max", F.max("bucket_max").over(earlier_buckets))
                  .drop("bucket_max"))
    prior = F.greatest(F.col("bucket_prior_max"), F.col("before_max"))
    micros = F.unix_micros(prior) - F.unix_micros(F.col("timestamp"))
    return (scanned.join(bucket_max, ["topic", "partition", "bucket"], "left")
            .where(F.col("timestamp") < prior)
            .select("topic", "partition", "offset", "timestamp",
                    micros.alias("lateness_us")))

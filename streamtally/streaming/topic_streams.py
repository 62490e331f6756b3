"""Streaming jobs over topic records: decode, land, quarantine, count words.

Records are deduplicated in the stream on (topic, partition, offset) with
state kept in the checkpoint, so a record copied into a later batch, or
re-read after a restart, is counted once. That state holds one small entry
per record id and never expires; with the RocksDB state store it lives on
local disk and in the checkpoint, not in executor memory.

A live Kafka source never hands the same (partition, offset) to a query
twice (each batch reads a new offset range, and a replayed batch re-reads the
same range in place of the failed one), so jobs fed directly from Kafka pass
``dedupe=False`` and keep no per-record state. The state is needed for
landed record folders, which can hold copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.functions.text import decode_utf8
from streamtally.operators.records import landable
from streamtally.sources.topic import RECORD_ID
from streamtally.streaming.publish import BatchFolderSink, committed_batches, write_batch
from streamtally.streaming.running import RunningTable, running_word_count
from streamtally.streaming.runner import run_until_caught_up


def distinct_record_stream(records: DataFrame, topic: str | None = None,
                           dedupe: bool = True) -> DataFrame:
    """The record stream with each (topic, partition, offset) once."""
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    return records.dropDuplicates(RECORD_ID) if dedupe else records


def decoded_stream(records: DataFrame, topic: str | None = None,
                   dedupe: bool = True) -> DataFrame:
    """(partition, offset, str): distinct records with the value decoded.

    Invalid UTF-8 is repaired with U+FFFD; a null value gives null text.
    """
    return (distinct_record_stream(records, topic, dedupe)
            .select("topic", "partition", "offset", "timestamp",
                    decode_utf8("value").alias("str")))


def run_decoded_topic(records: DataFrame, topic: str, folder: str, checkpoint: str) -> None:
    """Write (partition, offset, str) of ``topic`` to ``folder`` until caught up."""
    stream = decoded_stream(records, topic).select("partition", "offset", "str")
    run_until_caught_up(stream, checkpoint, BatchFolderSink(folder), output_mode="append")


DECODED_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("str", T.StringType()),
])

LANDED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("str", T.StringType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("value", T.BinaryType()),
])


def _land_batch(landed_folder: str, quarantine_folder: str):
    def land(batch: DataFrame, batch_id: int) -> None:
        landed, quarantined = landable(batch)
        write_batch(landed, landed_folder, batch_id)
        write_batch(quarantined, quarantine_folder, batch_id)

    return land


class LandingTables:
    """Folders of a landing job: checkpoint, landed records, quarantine."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/checkpoint"
        self.landed = f"{self.root}/landed"
        self.quarantine = f"{self.root}/quarantine"


def run_topic_landing(records: DataFrame, tables: LandingTables) -> None:
    """Land distinct records as text; null and invalid values go to quarantine.

    A restart resumes after the last landed batch; a replayed batch replaces
    its own output in both tables, so offsets are landed exactly once.
    """
    stream = distinct_record_stream(records).select(*RECORD_ID, "key", "value", "timestamp")
    run_until_caught_up(stream, tables.checkpoint,
                        _land_batch(tables.landed, tables.quarantine), output_mode="append")


def landed_records(spark: SparkSession, tables: LandingTables) -> DataFrame:
    """(topic, partition, offset, timestamp, key, str) of committed batches."""
    return committed_batches(spark, tables.landed, LANDED_SCHEMA).drop("batch_id")


def quarantined_records(spark: SparkSession, tables: LandingTables) -> DataFrame:
    """(topic, partition, offset, reason, value) of committed batches."""
    return committed_batches(spark, tables.quarantine, QUARANTINE_SCHEMA).drop("batch_id")


def run_topic_word_count(records: DataFrame, topic: str, table: RunningTable,
                         dedupe: bool = True) -> None:
    """Running word count of ``topic``'s distinct records, published per batch."""
    running_word_count(decoded_stream(records, topic, dedupe), "str", table)

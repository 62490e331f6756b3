"""Relaying a topic into another one whose partitions follow from new keys.

Every micro-batch gives its records the next free offsets of their new
partitions. Which offsets are free is read from what the batches before it
left in the table ``heads``, never from the batch's own earlier attempt. So a
batch that runs again writes the same records to the same offsets, and its
folder replaces the one of the attempt before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.operators.changelog import latest_per_key
from streamtally.operators.numbering import numbered
from streamtally.sources.topic import RECORD_ID, TOPIC_RECORD_SCHEMA
from streamtally.streaming.publish import committed_batches, write_batch
from streamtally.streaming.runner import run_until_caught_up
from streamtally.streaming.topic_streams import distinct_record_stream

_HEADS = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("next", T.LongType())])
# Where a relayed record came from, as Kafka's record headers would say it.
_SOURCE = [T.StructField("source_partition", T.IntegerType()), T.StructField("source_offset", T.LongType())]
RELAYED_SCHEMA = T.StructType([*TOPIC_RECORD_SCHEMA.fields, *_SOURCE])


class RelayTables:
    """Folders of a relay: checkpoint, the new topic's records, next free offsets."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/checkpoint"
        self.records = f"{self.root}/records"
        self.heads = f"{self.root}/heads"


def run_relay(records: DataFrame, topic: str, new_topic: str, key: Column, partitions: int,
              tables: RelayTables, dedupe: bool = True) -> None:
    """Write each record of ``topic`` once to ``new_topic`` under ``key``, until caught up.

    ``key`` is a string computed from the record. Equal keys share a partition
    (0 to ``partitions`` - 1); records without one are spread by their place in
    the old topic. Values are passed on byte for byte. Within a batch the
    records of a partition keep the order of their old partition and offset.
    """
    stream = distinct_record_stream(records, topic, dedupe).select(*RECORD_ID, "value", "timestamp", "timestampType", key.alias("key"))
    spread = F.when(F.col("key").isNull(), F.xxhash64("source_partition", "source_offset")).otherwise(F.xxhash64("key"))

    def relay(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        moved = (batch.withColumnsRenamed({"partition": "source_partition", "offset": "source_offset"})
                 .withColumn("partition", F.pmod(spread, F.lit(partitions)).cast("int")))
        placed = numbered(moved, ["source_partition", "source_offset"], ["partition"], "_rank", "_first")
        heads = latest_per_key(committed_batches(spark, tables.heads, _HEADS).where(F.col("batch_id") < batch_id), ["partition"], ["next"])
        # One row per partition of the new topic.
        free = F.broadcast(heads.select("partition", "next"))
        offset = F.coalesce("next", F.lit(0)) + F.col("_rank") - F.col("_first")
        relayed = placed.join(free, "partition", "left").select(
            F.encode("key", "UTF-8").alias("key"), "value", F.lit(new_topic).alias("topic"), "partition",
            offset.alias("offset"), "timestamp", "timestampType", "source_partition", "source_offset")
        write_batch(relayed, tables.records, batch_id)
        written = committed_batches(spark, tables.records, RELAYED_SCHEMA).where(F.col("batch_id") == batch_id)
        write_batch(written.groupBy("partition").agg((F.max("offset") + 1).alias("next")), tables.heads, batch_id)

    run_until_caught_up(stream, tables.checkpoint, relay, output_mode="append")


def relayed_records(spark: SparkSession, tables: RelayTables) -> DataFrame:
    """The new topic's records in Kafka's row layout, with where each came from."""
    return committed_batches(spark, tables.records, RELAYED_SCHEMA).drop("batch_id")

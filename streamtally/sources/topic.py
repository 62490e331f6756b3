"""Topic records: Kafka's row schema, readers and writers.

A topic record has Kafka's row layout (key and value as bytes, plus topic,
partition, offset, timestamp and timestamp type). Records come either from a
live broker (the ``kafka`` source, which needs the Spark Kafka connector on
the classpath) or from a landing folder of Parquet files in the same layout.
Both give the same DataFrame, so every operator downstream is shared.

Writers turn two named columns into string key and value. A record folder
(:func:`write_topic_folder`) stores published records in the same row layout
so that a later job, or a round-trip check, can read them back when no broker
is reachable.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.functions.text import encode_utf8

TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# The columns that identify one record; redelivered copies share them.
RECORD_ID = ["topic", "partition", "offset"]

# Kafka's producer setting for acknowledgement by the partition leader only.
LEADER_ACKS = "1"


def read_topic_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read landed topic records (Parquet in Kafka's row layout) as a table."""
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(path)


def read_topic_folder_stream(spark: SparkSession, folder: str,
                             file_glob: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of landed topic records as a stream with the record schema.

    ``file_glob`` restricts the files taken from ``folder``;
    ``max_files_per_trigger`` bounds the files per micro-batch. Source
    progress is kept in the checkpoint of the query that consumes it.
    """
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "latest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to one Kafka topic as a stream of topic records.

    A new query starts at the latest offset by default; a restarted query
    resumes from the offsets in its checkpoint. Needs the Kafka connector.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*TOPIC_RECORD_SCHEMA.fieldNames())


def to_topic_rows(df: DataFrame, key_col: str, value_col: str, topic: str) -> DataFrame:
    """Map two named columns to string ``key`` and ``value`` for ``topic``.

    Null values stay null (a tombstone record); no rows are dropped or merged.
    Works on tables and streams alike.
    """
    return df.select(
        F.col(key_col).cast("string").alias("key"),
        F.col(value_col).cast("string").alias("value"),
        F.lit(topic).alias("topic"),
    )


def write_kafka(rows: DataFrame, bootstrap_servers: str,
                acks: str = LEADER_ACKS) -> None:
    """Write ``key``, ``value``, ``topic`` rows of a table to Kafka as UTF-8."""
    (rows.write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("kafka.acks", acks)
     .save())


def write_kafka_stream(rows: DataFrame, bootstrap_servers: str, checkpoint: str,
                       acks: str = LEADER_ACKS, trigger_once: bool = True):
    """Start a streaming write of ``key``, ``value``, ``topic`` rows to Kafka."""
    writer = (rows.writeStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("kafka.acks", acks)
              .option("checkpointLocation", checkpoint))
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def as_topic_records(rows: DataFrame, partitions: int, first_offset: int = 0) -> DataFrame:
    """Give ``key``, ``value``, ``topic`` rows Kafka's record layout.

    Records with equal keys go to the same partition (a hash of the key);
    keyless records spread over all partitions. Offsets are unique within each
    partition, start at ``first_offset`` and increase in write order within a task. The timestamp is the
    append time. No shuffle is needed.
    """
    spread = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(partitions))
    by_key = F.pmod(F.xxhash64(F.col("key")), F.lit(partitions))
    return rows.select(
        encode_utf8("key").alias("key"),
        encode_utf8("value").alias("value"),
        F.col("topic"),
        F.when(F.col("key").isNull(), spread).otherwise(by_key).cast("int").alias("partition"),
        (F.monotonically_increasing_id() + F.lit(first_offset)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(1).alias("timestampType"),
    )


def write_topic_folder(rows: DataFrame, path: str, partitions: int = 8) -> None:
    """Append ``key``, ``value``, ``topic`` rows to a record folder.

    The folder is partitioned by topic and holds records in Kafka's row
    layout, readable with :func:`read_topic_folder`. Offsets go on after the
    largest one stored. One writer at a time may append.
    """
    try:
        stored = rows.sparkSession.read.schema(TOPIC_RECORD_SCHEMA).parquet(path).agg(F.max("offset")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = None
    (as_topic_records(rows, partitions, 0 if stored is None else stored + 1)
     .write.mode("append").partitionBy("topic").parquet(path))


def read_written_topic(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """Read back the records of ``topic`` from a record folder."""
    return (spark.read.parquet(path)
            .where(F.col("topic") == topic)
            .select(*TOPIC_RECORD_SCHEMA.fieldNames()))

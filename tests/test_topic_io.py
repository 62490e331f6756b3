"""Topic writers: string key/value mapping and a round trip through a record folder."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from streamtally.functions import decode_utf8
from streamtally.sources.topic import (
    TOPIC_RECORD_SCHEMA,
    as_topic_records,
    read_topic_folder,
    read_written_topic,
    to_topic_rows,
    write_topic_folder,
)


def test_to_topic_rows_keeps_every_row(spark):
    lines = spark.createDataFrame([("f1", "a b"), ("f1", "a b"), ("f2", None), (None, "x")],
                                  "source_file string, sentence string")
    rows = to_topic_rows(lines, "source_file", "sentence", "lines.raw").collect()
    assert sorted(rows, key=str) == sorted([("f1", "a b", "lines.raw"), ("f1", "a b", "lines.raw"),
                                            ("f2", None, "lines.raw"), (None, "x", "lines.raw")],
                                           key=str)


def test_record_layout_and_round_trip(spark, scratch):
    phrases = spark.createDataFrame(
        [(i, p) for i, p in enumerate(["abc", "abc ", "貳 x", "😀", "", "é"] * 20)],
        "phrase_id long, phrase string")
    rows = phrases.select(F.col("phrase_id").cast("string").alias("key"),
                          F.col("phrase").alias("value"), F.lit("phrases.out").alias("topic"))
    laid_out = as_topic_records(rows, partitions=4)
    assert [(f.name, f.dataType) for f in laid_out.schema.fields] == \
        [(f.name, f.dataType) for f in TOPIC_RECORD_SCHEMA.fields]
    ids = laid_out.select("partition", "offset").collect()
    assert len(set(ids)) == len(ids) and {p for p, _ in ids} <= set(range(4))
    folder = os.path.join(scratch, "topic")
    write_topic_folder(rows, folder, partitions=4)
    back = read_written_topic(spark, folder, "phrases.out").select(
        decode_utf8("key").alias("key"), decode_utf8("value").alias("str"))
    assert sorted(back.collect()) == sorted(rows.select("key", F.col("value").alias("str")).collect())
    assert read_topic_folder(spark, f"{folder}/topic=phrases.out").count() == 120


def test_equal_keys_share_a_partition(spark):
    rows = spark.createDataFrame([("1", f"v{i}", "t") for i in range(50)] +
                                 [(None, f"n{i}", "t") for i in range(50)],
                                 "key string, value string, topic string").repartition(5)
    laid_out = as_topic_records(rows, partitions=6)
    keyed = {r.partition for r in laid_out.where(F.col("key").isNotNull()).collect()}
    assert len(keyed) == 1
    keyless = {r.partition for r in laid_out.where(F.col("key").isNull()).collect()}
    assert len(keyless) > 1

"""Sinks that see partitions, and the live state of a running count."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from streamtally.operators.changelog import latest_per_key
from streamtally.plans.changelog_jobs import upsert_attempts
from streamtally.sources.partition_sink import (
    ManifestFolder,
    read_manifest_folder,
    stream_partitions,
    write_partitions,
)
from streamtally.sources.tables import read_table
from streamtally.streaming.publish import committed_batches, last_committed
from streamtally.streaming.running import (
    RunningTable,
    checkpoint_state,
    run_running_aggregate,
    running_word_count,
    word_count_state,
)
from tests.test_streaming import _withhold_commit


class _FailsOn(ManifestFolder):
    """Fails in the task that meets ``value``, after it wrote all of its rows."""

    def __init__(self, folder, value):
        super().__init__(folder)
        self.value = value

    def write(self, batches):
        kept = list(batches)
        receipt = super().write(iter(kept))
        if any(self.value in batch.column("id").to_pylist() for batch in kept):
            raise ValueError("made to fail")
        return receipt


def test_a_failed_task_leaves_no_visible_rows(spark, scratch):
    rows = spark.range(100).withColumn("text", F.concat(F.lit("é"), F.col("id"))).repartition(5)
    write_partitions(rows.where("id < 50"), ManifestFolder(scratch), batch_id=0)
    with pytest.raises(PySparkException, match="made to fail"):
        write_partitions(rows.where("id >= 50"), _FailsOn(scratch, 77), batch_id=1)
    assert {row["id"] for row in read_manifest_folder(spark, scratch, rows.schema).collect()} == set(range(50))
    write_partitions(rows.where("id >= 50"), ManifestFolder(scratch), batch_id=1)
    write_partitions(rows.where("id >= 50"), ManifestFolder(scratch), batch_id=1)
    found = read_manifest_folder(spark, scratch, rows.schema)
    assert sorted(map(tuple, found.collect())) == [(i, f"é{i}") for i in range(100)]


def test_stream_partitions_replay_replaces_a_batch(spark, scratch):
    rows = spark.range(40).repartition(4)
    rows.write.parquet(f"{scratch}/in")

    def run():
        stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", "2").parquet(f"{scratch}/in")
        query = (stream_partitions(stream, ManifestFolder(f"{scratch}/out")).option("checkpointLocation", f"{scratch}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return sorted(row["id"] for row in read_manifest_folder(spark, f"{scratch}/out", rows.schema).collect())

    assert run() == list(range(40))
    _withhold_commit(f"{scratch}/checkpoint")
    assert run() == list(range(40))


def test_an_unwritten_folder_is_empty(spark, scratch):
    assert read_manifest_folder(spark, f"{scratch}/none", spark.range(1).schema).count() == 0


def test_checkpoint_state_equals_the_published_counts(spark, scratch):
    table = RunningTable(f"{scratch}/run")
    for texts in (["a b a", ""], ["b c", None, "é"]):
        spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        running_word_count(spark.readStream.schema("text string").parquet(f"{scratch}/in"), "text", table)
        held = {row["word"]: row["count"] for row in checkpoint_state(spark, table).collect()}
        assert held == {row["word"]: row["count"] for row in word_count_state(spark, table).collect()}
    assert held == {"a": 2, "b": 2, "": 1, "c": 1, "é": 1}
    first = {row["word"]: row["count"] for row in checkpoint_state(spark, table, batch_id=0).collect()}
    assert first == {"a": 2, "b": 1, "": 1}


def test_compacted_running_table_keeps_its_state(spark, scratch):
    table = RunningTable(f"{scratch}/run")
    words = [("a", i) for i in range(6)] + [("b", 2), (None, 4)]
    for i in range(6):
        spark.createDataFrame([w for w in words if w[1] == i], "word string, i int").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    stream = spark.readStream.schema("word string, i int").option("maxFilesPerTrigger", "1").parquet(f"{scratch}/in")

    def run():
        run_running_aggregate(stream.groupBy("word").agg(F.count("*").alias("count")), table, keys=["word"], compact_every=2)
        return {row["word"]: row["count"] for row in word_count_state(spark, table).collect()}

    assert run() == {"a": 6, "b": 1, None: 1}
    start = last_committed(spark, table.compacted)
    assert start is not None and start >= 3
    _withhold_commit(table.checkpoint)
    assert run() == {"a": 6, "b": 1, None: 1}


def test_a_replayed_batch_lets_lost_words_fall_back(spark, scratch):
    rows = [(1, 1, "a", 5), (1, 1, "b", 7), (2, 1, "a", 6), (2, 1, "c", 1), (2, 1, None, 3), (2, 2, None, 4), (3, 1, "d", 1), (3, 1, "d", 1)]
    upsert_attempts(spark.createDataFrame(rows, "batch_id long, attempt int, word string, count long"), scratch)
    written = committed_batches(spark, scratch)
    assert {tuple(row) for row in latest_per_key(written, ["word"], ["count"]).collect()} == {("a", 5, 1), ("b", 7, 1), (None, 4, 2), ("d", 1, 3)}
    # A batch whose rows were written but not committed is not seen.
    spark.createDataFrame([("x", 1)], "word string, count long").write.parquet(f"{scratch}/batches/batch_id=9")
    assert committed_batches(spark, scratch).where("word = 'x'").count() == 0

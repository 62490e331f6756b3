"""Stored tables as a single file or a folder."""

from __future__ import annotations

import os

from streamtally.operators.sampling import dense_index, sample_with_replacement
from streamtally.plans.topic_jobs import approx_distinct_words
from streamtally.sources.tables import read_table, read_table_stream
from streamtally.sources.topic import read_topic_folder, write_topic_folder
from streamtally.streaming.publish import BatchFolderSink, committed_batches, write_batch
from streamtally.streaming.runner import run_until_caught_up


def test_stream_a_table_stored_as_folder(spark, scratch):
    tables = os.path.join(scratch, "tables")
    rows = spark.range(30).selectExpr("id AS tick_id", "concat('w', id % 4) AS word")
    rows.repartition(3).write.parquet(os.path.join(tables, "word_ticks.parquet"))
    assert read_table(spark, tables, "word_ticks").count() == 30
    stream = read_table_stream(spark, tables, "word_ticks", max_files_per_trigger=1)
    out = os.path.join(scratch, "out")
    run_until_caught_up(stream, os.path.join(scratch, "ck"), BatchFolderSink(out),
                        output_mode="append")
    got = committed_batches(spark, out)
    assert sorted(r.tick_id for r in got.collect()) == list(range(30))
    assert got.select("batch_id").distinct().count() >= 3


def test_a_replay_without_rows_clears_its_batch(spark, scratch):
    rows = spark.range(5).selectExpr("id AS tick_id")
    for batch, batch_id in ((rows, 0), (rows, 1), (rows.limit(0), 1)):
        write_batch(batch, scratch, batch_id)
    assert {r.batch_id for r in committed_batches(spark, scratch).collect()} == {0}


def test_appended_records_get_new_offsets(spark, scratch):
    rows = spark.range(10).selectExpr("CAST(id AS STRING) AS key", "'v' AS value", "'t' AS topic")
    write_topic_folder(rows, scratch)
    write_topic_folder(rows, scratch)
    stored = read_topic_folder(spark, scratch)
    assert stored.select("partition", "offset").distinct().count() == stored.count() == 20


def test_index_of_a_large_table_is_dense(spark):
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        keys = spark.range(2_000_000).selectExpr("id * 3 AS k", "repeat('x', 20) AS extra")
        got = dense_index(keys, "k").selectExpr("count(*)", "count(distinct _idx)", "min(_idx)", "max(_idx)", "max(abs(k - 3 * _idx))").first()
        assert tuple(got) == (2_000_000, 2_000_000, 0, 1_999_999, 0)
        assert sample_with_replacement(spark, keys, 20_000, 1, "k").count() == 20_000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_distinct_words_count_the_empty_word_and_keep_empty_topics(spark, scratch):
    rows = spark.createDataFrame([("a", ""), ("b", None), ("c", "   "), ("d", "x y x")], "topic string, value string")
    write_topic_folder(rows.selectExpr("CAST(NULL AS STRING) AS key", "value", "topic"), f"{scratch}/topic_records.parquet")
    got = {r.topic: round(r.distinct_words) for r in approx_distinct_words(spark, scratch).collect()}
    assert got == {"a": 1, "b": 0, "c": 0, "d": 2}

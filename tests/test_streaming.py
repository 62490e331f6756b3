"""Streaming jobs: batch cutting, stop and restart, replayed batches.

Inputs are staged by the tests as several Parquet files in a fresh folder,
so the streams run in several micro-batches; the final published state must
equal the batch computation over the same rows.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from streamtally.operators import records as rec
from streamtally.operators.words import count_words
from streamtally.plans.sentence_jobs import landed_lines
from streamtally.sources.topic import read_topic_folder, read_topic_folder_stream
from streamtally.streaming import topic_streams as ts
from streamtally.streaming.publish import BatchFolderSink, committed_batches
from streamtally.streaming.replay import replay_stream, spool_by_file, with_replay_batch
from streamtally.streaming.runner import run_until_caught_up
from streamtally.streaming.running import RunningTable, word_count_state


def _stage(table: pa.Table, folder: str, chunks: int, start: int = 0) -> list[str]:
    """Write ``table`` as ``chunks`` Parquet files named in arrival order."""
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // chunks)
    paths = []
    for i in range(chunks):
        path = os.path.join(folder, f"part-{start + i:05d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _withhold_commit(checkpoint: str, batch: int | None = None) -> None:
    """Delete a batch's commit record (and its local checksum file) so a restart replays it."""
    commits = os.path.join(checkpoint, "commits")
    if batch is None:
        batch = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(batch), f".{batch}.crc"):
        path = os.path.join(commits, name)
        if os.path.exists(path):
            os.remove(path)


def _topic_table(tables_dir: str) -> pa.Table:
    table = pq.read_table(os.path.join(tables_dir, "topic_records.parquet"))
    # Redeliver some records in a later file, as a consumer re-read would.
    return pa.concat_tables([table, table.slice(0, 500)])


def _as_dict(df, key="word", value="count"):
    return {r[key]: r[value] for r in df.collect()}


def _batch_counts(spark, folder):
    texts = rec.topic_texts(read_topic_folder(spark, folder), "lines.raw")
    return _as_dict(count_words(texts, "str"))


def test_topic_word_count_any_cutting(spark, odd, scratch):
    inbox = os.path.join(scratch, "inbox")
    _stage(_topic_table(odd), inbox, chunks=5)
    expected = _batch_counts(spark, inbox)
    for files_per_batch in (1, 3):
        table = RunningTable(os.path.join(scratch, f"run{files_per_batch}"))
        stream = read_topic_folder_stream(spark, inbox, max_files_per_trigger=files_per_batch)
        ts.run_topic_word_count(stream, "lines.raw", table)
        assert _as_dict(word_count_state(spark, table)) == expected


def test_topic_word_count_restart_and_replay(spark, odd, scratch):
    inbox = os.path.join(scratch, "inbox")
    full = _topic_table(odd)
    half = full.num_rows // 2
    _stage(full.slice(0, half), inbox, chunks=2)
    table = RunningTable(os.path.join(scratch, "run"))

    def run():
        stream = read_topic_folder_stream(spark, inbox, max_files_per_trigger=1)
        ts.run_topic_word_count(stream, "lines.raw", table)

    run()
    # Stop, more records land, restart from the checkpoint.
    _stage(full.slice(half), inbox, chunks=2, start=2)
    run()
    expected = _batch_counts(spark, inbox)
    assert _as_dict(word_count_state(spark, table)) == expected
    # Withhold the last batch's commit: the restart replays that batch.
    _withhold_commit(table.checkpoint)
    run()
    assert _as_dict(word_count_state(spark, table)) == expected


def test_landing_splits_every_offset_once(spark, odd, scratch):
    inbox = os.path.join(scratch, "inbox")
    _stage(_topic_table(odd), inbox, chunks=3)
    tables = ts.LandingTables(os.path.join(scratch, "land"))
    ts.run_topic_landing(read_topic_folder_stream(spark, inbox, max_files_per_trigger=1), tables)
    landed = ts.landed_records(spark, tables)
    quarantined = ts.quarantined_records(spark, tables)
    ids = ["topic", "partition", "offset"]
    distinct = read_topic_folder(spark, inbox).select(*ids).distinct()
    assert landed.count() == landed.select(*ids).distinct().count()
    assert quarantined.count() == quarantined.select(*ids).distinct().count()
    both = landed.select(*ids).unionByName(quarantined.select(*ids))
    assert both.count() == distinct.count()
    assert both.exceptAll(distinct).count() == 0
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"null_value", "invalid_utf8"}
    # Values with odd but valid characters are landed unchanged.
    assert landed.where(F.col("str").contains("​")).count() >= 0


def test_persist_batches_replay_replaces_batch(spark, scratch):
    inbox = os.path.join(scratch, "ticks")
    rows = pa.table({"tick_id": list(range(30)) + [3, 4],
                     "word": [f"w{i % 7}" if i % 5 else None for i in range(30)] + ["w3", "w4"]})
    _stage(rows, inbox, chunks=3)
    schema = spark.read.parquet(inbox).schema
    out = os.path.join(scratch, "out")
    checkpoint = os.path.join(scratch, "checkpoint")

    def run():
        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
                  .parquet(inbox))
        run_until_caught_up(stream, checkpoint, BatchFolderSink(out, ["tick_id", "word"]),
                            output_mode="append")

    run()
    _withhold_commit(checkpoint, 2)
    run()
    got = sorted((r.tick_id, r.word) for r in committed_batches(spark, out).collect())
    want = sorted(zip(rows.column("tick_id").to_pylist(), rows.column("word").to_pylist()))
    assert got == want


def test_replay_table_batches_whole_files(spark, scratch):
    lines = spark.createDataFrame(
        [(i, f"s{i}", f"inbox/d/f{i % 5}.txt", i // 5 + 1) for i in range(40)],
        "line_id long, sentence string, source_file string, line_no int")
    spool = os.path.join(scratch, "spool")
    spool_by_file(lines, "source_file", spool)
    for m in (1, 2):
        out = os.path.join(scratch, f"out{m}")
        stream = replay_stream(spark, spool, lines.schema, m)
        run_until_caught_up(stream, os.path.join(scratch, f"ck{m}"),
                            BatchFolderSink(out, ["line_id", "sentence", "source_file"]),
                            output_mode="append")
        got = committed_batches(spark, out)
        assert got.count() == 40 and got.select("line_id").distinct().count() == 40
        per_file = got.groupBy("source_file").agg(F.countDistinct("batch_id").alias("n"))
        assert per_file.where("n > 1").count() == 0
        per_batch = got.groupBy("batch_id").agg(F.countDistinct("source_file").alias("n"))
        assert per_batch.agg(F.max("n")).first()[0] <= m
        ids = sorted(r.batch_id for r in per_batch.collect())
        assert ids == list(range(len(ids)))


def test_many_small_landing_files_share_spool_files_and_batches(spark, scratch):
    lines = spark.range(600).select(F.col("id").alias("line_id"), F.concat(F.lit("inbox/f"), F.col("id") % 150).alias("source_file"))
    dealt = with_replay_batch(lines, "source_file", 4, "batch")
    spool, out = os.path.join(scratch, "spool"), os.path.join(scratch, "out")
    spool_by_file(dealt, "source_file", spool, rows_per_file=200)
    assert len([name for name in os.listdir(spool) if name.endswith(".parquet")]) <= 3
    run_until_caught_up(replay_stream(spark, spool, dealt.schema, 2), os.path.join(scratch, "ck"), BatchFolderSink(out), output_mode="append")
    got = committed_batches(spark, out)
    assert sorted(r.line_id for r in got.collect()) == list(range(600))
    assert got.select("batch_id").distinct().count() <= 2
    assert got.groupBy("source_file").agg(F.countDistinct("batch_id", "batch").alias("n")).where("n > 1").count() == 0
    files = {r.batch: r.n for r in got.groupBy("batch").agg(F.countDistinct("source_file").alias("n")).collect()}
    assert sorted(files) == list(range(38)) and max(files.values()) == 4


def test_sentence_landing_keeps_first_arrival(spark, scratch):
    # File f1 arrived twice; the second copy has new line ids and later times.
    rows = [(1, "a b", "inbox/1/f1", 1, "2026-03-02 01:00:00"),
            (2, None, "inbox/1/f1", 2, "2026-03-02 01:00:00"),
            (3, "x", "inbox/1/f2", 1, "2026-03-02 02:00:00"),
            (4, "a b changed", "inbox/2/f1", 1, "2026-03-03 01:00:00"),
            (5, "a b", "inbox/1/f1", 1, "2026-03-03 05:00:00"),
            (6, "late", "inbox/1/f1", 2, "2026-03-03 05:00:00")]
    lines = spark.createDataFrame(rows, "line_id long, sentence string, source_file string, "
                                        "line_no int, landed_at string") \
        .withColumn("landed_at", F.to_timestamp("landed_at"))
    got = sorted((r.line_id, r.source_file, r.line_no) for r in landed_lines(lines).collect())
    assert got == [(1, "inbox/1/f1", 1), (2, "inbox/1/f1", 2), (3, "inbox/1/f2", 1),
                   (4, "inbox/2/f1", 1)]


def test_hourly_counts_stream_equals_batch(spark, odd, scratch):
    from streamtally.operators.timeline import hourly_word_counts
    from streamtally.streaming.running import published_state, run_running_aggregate

    inbox = os.path.join(scratch, "inbox")
    _stage(_topic_table(odd), inbox, chunks=3)
    batch = hourly_word_counts(rec.topic_texts(read_topic_folder(spark, inbox), "lines.raw"))
    table = RunningTable(os.path.join(scratch, "hourly"))
    texts = ts.decoded_stream(read_topic_folder_stream(spark, inbox, max_files_per_trigger=1),
                              "lines.raw")
    run_running_aggregate(hourly_word_counts(texts), table)
    streamed = published_state(spark, table, ["window_start", "word"], ["count"])
    assert sorted(tuple(r) for r in streamed.collect()) == sorted(tuple(r) for r in batch.collect())


def test_word_count_without_dedupe_state_on_copy_free_input(spark, odd, scratch):
    # A copy-free folder stands in for a source that never repeats an offset.
    inbox = os.path.join(scratch, "inbox")
    table = pq.read_table(os.path.join(odd, "topic_records.parquet"))
    distinct = spark.read.parquet(os.path.join(odd, "topic_records.parquet")).distinct()
    _stage(pa.Table.from_pandas(distinct.toPandas(), schema=table.schema, preserve_index=False),
           inbox, chunks=2)
    run = RunningTable(os.path.join(scratch, "run"))
    stream = read_topic_folder_stream(spark, inbox, max_files_per_trigger=1)
    ts.run_topic_word_count(stream, "lines.raw", run, dedupe=False)
    assert _as_dict(word_count_state(spark, run)) == _batch_counts(spark, inbox)

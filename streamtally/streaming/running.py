"""Running aggregates over streams, published as keyed tables after each batch.

A running aggregate keeps its state in Spark's state store, inside the same
checkpoint as the source progress, so a stop and restart neither loses nor
double counts input, and a replayed batch recomputes the same state. State
never expires (no watermark): keys are kept however old they are. After each
micro-batch the keys it changed are published (update output mode) as a
changelog; the current state is, per key, the row of the latest committed
batch (:func:`published_state`).

The changelog grows with every batch. So every ``COMPACT_EVERY`` batches the
state is written as one table, and readers take that table and the batches
after it instead of the whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.operators.changelog import latest_per_key
from streamtally.operators.words import explode_words
from streamtally.streaming.publish import committed_batches, last_committed, write_batch
from streamtally.streaming.runner import run_until_caught_up


COMPACT_EVERY = 100


class RunningTable:
    """Folders of one running aggregate: checkpoint, published changelog, and its compacted past."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/checkpoint"
        self.changelog = f"{self.root}/changelog"
        self.compacted = f"{self.root}/compacted"


def run_running_aggregate(aggregated: DataFrame, table: RunningTable,
                          query_name: str | None = None, keys: Sequence[str] | None = None,
                          compact_every: int = COMPACT_EVERY) -> None:
    """Run a streaming aggregate until caught up, publishing changed keys.

    With ``keys``, the changelog is compacted every ``compact_every`` batches.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table.changelog, batch_id)
        if keys and batch_id and batch_id % compact_every == 0:
            # Only the newest batch can run again, so it stays out.
            compact(batch.sparkSession, table, keys, [c for c in batch.columns if c not in keys], batch_id - 1)

    run_until_caught_up(aggregated, table.checkpoint, publish, output_mode="update", query_name=query_name)


def compact(spark: SparkSession, table: RunningTable, keys: Sequence[str], values: Sequence[str], batch_id: int) -> None:
    """Write the state after ``batch_id`` as one table, which readers then start from."""
    changes = _changes(spark, table, None).where(F.col("batch_id") <= batch_id)
    write_batch(latest_per_key(changes, keys, values).drop("batch_id"), table.compacted, batch_id)


def _changes(spark: SparkSession, table: RunningTable, schema: T.StructType | None) -> DataFrame:
    """The newest compacted state, if there is one, and all changes after it."""
    changes = committed_batches(spark, table.changelog, schema)
    start = last_committed(spark, table.compacted)
    if start is None:
        return changes
    past = committed_batches(spark, table.compacted, changes.drop("batch_id").schema).where(F.col("batch_id") == start)
    return changes.where(F.col("batch_id") > start).unionByName(past)


def published_state(spark: SparkSession, table: RunningTable, keys: Sequence[str],
                    values: Sequence[str], schema: T.StructType | None = None) -> DataFrame:
    """The current state of a running aggregate: latest committed row per key."""
    return latest_per_key(_changes(spark, table, schema), keys, values).select(*keys, *values)


def checkpoint_state(spark: SparkSession, table: RunningTable, batch_id: int | None = None) -> DataFrame:
    """The keys and values that a running aggregate holds in its checkpoint.

    Reads the state store itself, also while the query runs, as it was after
    its last completed batch (or after ``batch_id``). Columns are the grouping
    keys and the aggregate's own buffer, which for a count is the count.
    """
    reader = spark.read.format("statestore")
    if batch_id is not None:
        reader = reader.option("batchId", batch_id)
    return reader.load(table.checkpoint).select("key.*", "value.*")


def running_word_count(texts: DataFrame, text_col: str, table: RunningTable,
                       query_name: str | None = None) -> None:
    """Keep an all-time count per word of ``text_col`` and publish changes.

    The streaming aggregation plans as partial count, shuffle on word, state
    restore and save; only words changed by a batch are written.
    """
    words = explode_words(texts, text_col, pos_col=None)
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    run_running_aggregate(counts, table, query_name, keys=["word"])


WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()),
                                  T.StructField("count", T.LongType())])


def word_count_state(spark: SparkSession, table: RunningTable) -> DataFrame:
    """(word, count) published by :func:`running_word_count`."""
    return published_state(spark, table, ["word"], ["count"], WORD_COUNT_SCHEMA)


def running_combiner(stream: DataFrame, keys: Sequence[str], combiner, result: T.StructType,
                     table: RunningTable, query_name: str | None = None) -> None:
    """Keep a running user-combiner aggregate per key and publish changes.

    Each micro-batch is folded to one partial per key and partition
    (map side), the partials are shuffled by key, and a stateful step merges
    them into the value kept in the checkpoint. Keys changed by a batch are
    published with their new result columns.
    """
    import pickle

    import pandas as pd

    from streamtally.operators.udf import partial_combine

    partials = partial_combine(stream, keys, combiner)
    out_schema = T.StructType([*[stream.schema[k] for k in keys], *result.fields])
    state_schema = T.StructType([T.StructField("value", T.BinaryType())])
    names = [f.name for f in out_schema.fields]

    def merge(key, batches, state):
        total = pickle.loads(state.get[0]) if state.exists else combiner.zero()
        for pdf in batches:
            for blob in pdf["_partial"]:
                total = combiner.combine(total, pickle.loads(blob))
        state.update((pickle.dumps(total),))
        yield pd.DataFrame([[*key, *combiner.finish(total)]], columns=names)

    merged = partials.groupBy(*keys).applyInPandasWithState(
        merge, out_schema, state_schema, "Update", "NoTimeout")
    run_running_aggregate(merged, table, query_name, keys=keys)

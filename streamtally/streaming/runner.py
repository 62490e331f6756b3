"""Running streaming queries to the end of their available input."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from streamtally.session import RECOMMENDED_CONF


def run_until_caught_up(stream: DataFrame, checkpoint: str,
                        sink: Callable[[DataFrame, int], None],
                        output_mode: str = "update",
                        query_name: str | None = None) -> StreamingQuery:
    """Process all input available now in micro-batches, then stop.

    Source progress and operator state are kept in ``checkpoint``; a later
    run with the same checkpoint resumes after the last committed batch and
    replays an uncommitted one. Each batch goes to ``sink(batch, batch_id)``.
    Raises the query's error if a batch fails.
    """
    writer = (stream.writeStream
              .outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(sink)
              .trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, whatever the session uses otherwise."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, RECOMMENDED_CONF[name])
    try:
        yield
    finally:
        spark.conf.set(name, before)

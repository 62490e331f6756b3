"""Numbering the occurrences of a key on a stream, in the order of their own time.

The stateful step keeps, per key, when the key occurred. An occurrence that
arrives in order continues the count. One that arrives late takes its place
among the earlier ones, and those after it are numbered and published again,
so the published numbers never depend on how the input was cut into batches.
Times are kept by hour, and one hour is read at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from streamtally.operators.changelog import latest_per_key
from streamtally.streaming.publish import committed_batches, write_batch
from streamtally.streaming.runner import rocksdb_state, run_until_caught_up

_HOUR = 3_600_000_000  # microseconds


class _Numbering(StatefulProcessor):
    """Emits new occurrences of a key, and those that a late one moved."""

    def __init__(self, keys: Sequence[str], id_col: str, time_col: str):
        self.names = [*keys, id_col, time_col, "earlier", "previous_at"]

    def init(self, handle) -> None:
        self.last = handle.getValueState("last", "n long, at long, id long")
        self.hours = handle.getMapState("hours", "hour long", "at array<long>, id array<long>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        id_col, time_col = self.names[-4:-2]
        new = sorted({(row[time_col], row[id_col]) for row in rows})
        hours = {at // _HOUR for at, _ in new}
        n, at, number = self.last.get() if self.last.exists() else (0, None, None)
        late = n > 0 and new[0] <= (at, number)
        if late:
            known = sorted(hour for hour, in self.hours.keys())
            first = min(hours)
            n, at = 0, None
            for hour in known:
                if hour < first:
                    seen = self._seen(hour)
                    n, at = n + len(seen), seen[-1][0]
            hours.update(hour for hour in known if hour >= first)
        for hour in sorted(hours):
            seen = self._seen(hour)
            held = sorted({*seen, *(entry for entry in new if entry[0] // _HOUR == hour)})
            self.hours.updateValue((hour,), ([t for t, _ in held], [i for _, i in held]))
            for entry in held if late else held[len(seen):]:
                yield Row(**dict(zip(self.names, (*key, entry[1], entry[0], n, at))))
                n, (at, number) = n + 1, entry
        self.last.update((n, at, number))

    def _seen(self, hour: int) -> list[tuple[int, int]]:
        return list(zip(*self.hours.getValue((hour,)))) if self.hours.containsKey((hour,)) else []

    def close(self) -> None:
        pass


class OccurrenceTables:
    """Folders of a numbering job: checkpoint, numbered rows, and the last state of each key."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/checkpoint"
        self.numbered = f"{self.root}/numbered"
        self.state = f"{self.root}/state"


def run_occurrences(stream: DataFrame, keys: Sequence[str], id_col: str, time_col: str, tables: OccurrenceTables) -> None:
    """Number each key's rows of ``stream`` by (``time_col``, ``id_col``) until caught up.

    ``keys`` may be several columns; their nulls compare equal. ``id_col`` is a
    BIGINT that no two rows of a key share; a row that arrives twice counts once.
    """
    rows = stream.select(*keys, F.col(id_col).cast("bigint").alias(id_col), F.unix_micros(time_col).alias(time_col))
    long = T.LongType()
    schema = T.StructType([*[rows.schema[k] for k in keys], *[T.StructField(c, long) for c in (id_col, time_col, "earlier", "previous_at")]])
    found = rows.groupBy(*keys).transformWithState(_Numbering(keys, id_col, time_col), schema, "Update", "None")

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumns({c: F.timestamp_micros(c) for c in (time_col, "previous_at")}), tables.numbered, batch_id)
        # Read back what was just written: the stateful step runs once a batch.
        written = committed_batches(batch.sparkSession, tables.numbered, _numbered_schema(schema, time_col)).where(F.col("batch_id") == batch_id)
        state = written.groupBy(*keys).agg((F.max("earlier") + 1).alias("occurrences"), F.max(time_col).alias("last_at"))
        write_batch(state, tables.state, batch_id)

    with rocksdb_state(stream.sparkSession):
        run_until_caught_up(found, tables.checkpoint, publish)


def _numbered_schema(schema: T.StructType, time_col: str) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.TimestampType()) if f.name in (time_col, "previous_at") else f for f in schema.fields])


def numbered_occurrences(spark: SparkSession, tables: OccurrenceTables, keys: T.StructType, id_col: str, time_col: str) -> DataFrame:
    """Every occurrence with ``earlier`` (how many came before it) and ``previous_at``."""
    fields = [T.StructField(id_col, T.LongType()), T.StructField(time_col, T.TimestampType()),
              T.StructField("earlier", T.LongType()), T.StructField("previous_at", T.TimestampType())]
    rows = committed_batches(spark, tables.numbered, T.StructType([*keys.fields, *fields]))
    return latest_per_key(rows, [id_col, *keys.names], [time_col, "earlier", "previous_at"]).drop("batch_id")


def occurrence_state(spark: SparkSession, tables: OccurrenceTables, keys: T.StructType) -> DataFrame:
    """(keys, occurrences, last_at): the current state under the whole key."""
    fields = [T.StructField("occurrences", T.LongType()), T.StructField("last_at", T.TimestampType())]
    rows = committed_batches(spark, tables.state, T.StructType([*keys.fields, *fields]))
    return latest_per_key(rows, keys.names, ["occurrences", "last_at"]).drop("batch_id")

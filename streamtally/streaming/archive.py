"""Archiving topic records in daily segments, each proved complete by a manifest.

A segment holds the records of one topic, partition and UTC day in offset
order. It is written by one task, which passes its records on as they come and
hashes their values on the way, so no segment is held in memory. The segments
become visible together, when all of them are written.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.operators.records import distinct_records
from streamtally.sources.partition_sink import ManifestFolder, read_manifest_folder, write_partitions
from streamtally.sources.topic import TOPIC_RECORD_SCHEMA

SEGMENT = ["topic", "partition", "day"]
ARCHIVE_SCHEMA = T.StructType([*TOPIC_RECORD_SCHEMA.fields, T.StructField("day", T.DateType())])
MANIFEST_SCHEMA = "topic string, partition int, day date, records long, first_offset long, last_offset long, value_bytes long, checksum string"
_MANIFEST = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("day", pa.date32()), ("records", pa.int64()),
                       ("first_offset", pa.int64()), ("last_offset", pa.int64()), ("value_bytes", pa.int64()), ("checksum", pa.string())])


class _Segments:
    """Sums up segments from records that come segment by segment, in offset order."""

    def __init__(self):
        self.done: list[tuple] = []
        self.at: tuple | None = None

    def add(self, batch: pa.RecordBatch) -> None:
        keys = [batch.column(name) for name in SEGMENT]
        changed = [pc.fill_null(pc.not_equal(key[1:], key[:-1]), True).to_numpy(zero_copy_only=False) for key in keys]
        starts = np.flatnonzero(np.r_[True, np.logical_or.reduce(changed)][:batch.num_rows])
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            segment = tuple(key[start].as_py() for key in keys)
            if segment != self.at:
                self.close()
                self.at, self.records, self.first, self.bytes, self.hash = segment, 0, batch.column("offset")[start].as_py(), 0, hashlib.sha256()
            part = batch.slice(start, end - start)
            for value in part.column("value"):
                if value.is_valid:
                    self.hash.update(value.as_buffer())
                    self.bytes += len(value.as_buffer())
            self.records += part.num_rows
            self.last = part.column("offset")[-1].as_py()

    def close(self) -> list[tuple]:
        """The segments so far; the one at hand is finished."""
        if self.at is not None:
            self.done.append((*self.at, self.records, self.first, self.last, self.bytes, self.hash.hexdigest()))
            self.at = None
        return self.done


def _manifest(segments: Sequence[tuple]) -> list[pa.Array]:
    columns = list(zip(*segments)) or [()] * len(_MANIFEST)
    return [pa.array(column, field.type) for column, field in zip(columns, _MANIFEST)]


class SegmentArchive(ManifestFolder):
    """A folder of record files, with a row per segment written when they are committed."""

    def write(self, batches: Iterator[pa.RecordBatch]) -> Any:
        segments = _Segments()

        def passing() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                segments.add(batch)
                yield batch

        return super().write(passing()), segments.close()

    def commit(self, receipts: Sequence[Any], batch_id: int) -> None:
        files, path = self._open("segments")
        rows = [segment for _, segments in receipts for segment in segments]
        pq.write_table(pa.Table.from_arrays(_manifest(rows), schema=_MANIFEST), f"{path}/batch-{batch_id}.parquet", filesystem=files)
        super().commit([file for file, _ in receipts], batch_id)


def by_segment(records: DataFrame) -> DataFrame:
    """Deal records to tasks by segment, in offset order."""
    return records.repartition(*SEGMENT).sortWithinPartitions(*SEGMENT, "offset")


def archive_records(records: DataFrame, folder: str) -> None:
    """Archive each distinct record of ``records`` once; a second run replaces the first."""
    day = F.to_date(F.date_trunc("day", F.col("timestamp"))).alias("day")
    distinct = distinct_records(records, *TOPIC_RECORD_SCHEMA.names).select(*TOPIC_RECORD_SCHEMA.names, day)
    write_partitions(by_segment(distinct), SegmentArchive(folder))


def archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per archived segment, as it was written."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/segments")


def check_archive(spark: SparkSession, folder: str) -> None:
    """Read the whole archive back and raise ``ValueError`` where it differs from its manifest."""
    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = _Segments()
        for batch in batches:
            segments.add(batch)
        yield pa.RecordBatch.from_arrays(_manifest(segments.close()), schema=_MANIFEST)

    found = by_segment(read_manifest_folder(spark, folder, ARCHIVE_SCHEMA)).mapInArrow(sum_up, MANIFEST_SCHEMA)
    sides = found.withColumn("_side", F.lit(1)).unionByName(archive_manifest(spark, folder).withColumn("_side", F.lit(-1)))
    wrong = sides.groupBy(*_MANIFEST.names).agg(F.sum("_side").alias("n")).where("n != 0").select(*SEGMENT).first()
    if wrong is not None:
        raise ValueError(f"archived segment {tuple(wrong)} differs from its manifest")

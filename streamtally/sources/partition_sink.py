"""Handing each partition of a table or stream to user code, with a commit in two steps.

User code writes the rows of one partition and returns a receipt. Only when
every partition of the write (or micro-batch) has returned its receipt are all
of them committed together, in the process that runs the job. When a task fails
for good, the receipts there are go to ``abort`` instead. So a sink that
makes rows visible in ``commit`` never shows half a batch.

:class:`ManifestFolder` is such a sink for Parquet files: a file counts once a
manifest names it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any, Protocol

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceStreamArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.streaming import DataStreamWriter


class PartitionSink(Protocol):
    """What user code provides. Objects travel to the tasks, so they must pickle."""

    def write(self, batches: Iterator[pa.RecordBatch]) -> Any:
        """Write one partition's rows and return a receipt; runs in a task and may run again."""

    def commit(self, receipts: Sequence[Any], batch_id: int) -> None:
        """Make what the receipts stand for visible; a replayed batch comes with its id again."""

    def abort(self, receipts: Sequence[Any], batch_id: int) -> None:
        """Undo what the receipts stand for."""


@dataclass
class _Receipt(WriterCommitMessage):
    value: Any


def write_partitions(df: DataFrame, sink: PartitionSink, batch_id: int = 0) -> None:
    """Write a table through ``sink`` as one batch."""
    _writer(df.sparkSession, df.write, sink, batch_id).mode("append").save()


def stream_partitions(stream: DataFrame, sink: PartitionSink) -> DataStreamWriter:
    """A stream writer that hands every micro-batch to ``sink``; add a checkpoint and start it."""
    return _writer(stream.sparkSession, stream.writeStream, sink, 0)


def _writer(spark: SparkSession, writer: DataFrameWriter | DataStreamWriter, sink: PartitionSink, table_batch: int):
    format_name = f"partitions_{uuid.uuid4().hex}"

    class Table(DataSourceArrowWriter):
        def write(self, iterator):
            return _Receipt(sink.write(iterator))

        def commit(self, messages):
            sink.commit([m.value for m in messages if m], table_batch)

        def abort(self, messages):
            sink.abort([m.value for m in messages if m], table_batch)

    class Stream(DataSourceStreamArrowWriter):
        def write(self, iterator):
            return _Receipt(sink.write(iterator))

        def commit(self, messages, batchId):
            sink.commit([m.value for m in messages if m], batchId)

        def abort(self, messages, batchId):
            sink.abort([m.value for m in messages if m], batchId)

    class Source(DataSource):
        @classmethod
        def name(cls):
            return format_name

        def writer(self, schema, overwrite):
            return Table()

        def streamWriter(self, schema, overwrite):
            return Stream()

    spark.dataSource.register(Source)
    return writer.format(format_name)


class ManifestFolder:
    """Parquet files in a folder of any file system that Arrow opens, listed by one manifest per batch.

    A replayed batch replaces its manifest, and with it its earlier files.
    Files that no manifest names are never read.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def write(self, batches: Iterator[pa.RecordBatch]) -> tuple[str, int] | None:
        name, rows, writer = f"part-{uuid.uuid4().hex}.parquet", 0, None
        files, path = self._open("files")
        for batch in batches:
            if writer is None:
                writer = pq.ParquetWriter(f"{path}/{name}", batch.schema, filesystem=files)
            writer.write_batch(batch)
            rows += batch.num_rows
        if writer is None:
            return None
        writer.close()
        return name, rows

    def commit(self, receipts: Sequence[Any], batch_id: int) -> None:
        listed = [receipt for receipt in receipts if receipt]
        files, path = self._open("manifests")
        table = pa.table({"file": pa.array([name for name, _ in listed], pa.string()), "rows": pa.array([n for _, n in listed], pa.int64())})
        pq.write_table(table, f"{path}/batch-{batch_id}.parquet", filesystem=files)

    def abort(self, receipts: Sequence[Any], batch_id: int) -> None:
        """Nothing to undo: the files stay unlisted."""

    def _open(self, part: str) -> tuple[pyarrow.fs.FileSystem, str]:
        files, path = pyarrow.fs.FileSystem.from_uri(self.folder if ":/" in self.folder else f"file://{self.folder}")
        files.create_dir(f"{path}/{part}", recursive=True)
        return files, f"{path}/{part}"


def read_manifest_folder(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows of all committed files of a :class:`ManifestFolder`."""
    try:
        listed = spark.read.schema("file string, rows long").parquet(f"{folder}/manifests")
        rows = spark.read.schema(schema).parquet(f"{folder}/files")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    named = rows.withColumn("_file", F.col("_metadata.file_name"))
    return named.join(listed.select(F.col("file").alias("_file")), "_file", "left_semi").drop("_file")

"""Replay-safe publication of micro-batch output.

A sink of this module receives each micro-batch with its batch id, writes
the batch into its own folder ``batch_id=<id>``, and then
records the id in a commit table. A replayed batch (same id after a restart)
replaces its own earlier output instead of adding to it, and readers only see
batches whose commit was recorded, so a half-written batch is never read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMITS = "_commits"
_DATA = "batches"


class BatchFolderSink:
    """``foreachBatch`` target that writes chosen columns of each batch to a folder.

    ``transform`` (optional) runs on each batch before the write, for work
    that must see a whole micro-batch (for example splitting it into landed
    and quarantined rows). Rows are written as Parquet.
    """

    def __init__(self, folder: str, columns: Sequence[str] | None = None,
                 transform: Callable[[DataFrame, int], DataFrame] | None = None):
        self.folder = folder.rstrip("/")
        self.columns = list(columns) if columns else None
        self.transform = transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.transform(batch, batch_id) if self.transform else batch
        if self.columns:
            rows = rows.select(*self.columns)
        write_batch(rows, self.folder, batch_id)


def write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Write one batch's rows under ``folder`` and record its commit.

    The write replaces the batch's own folder, so a replay overwrites its
    earlier rows, also when it has none itself.
    """
    rows.write.mode("overwrite").parquet(f"{folder}/{_DATA}/batch_id={batch_id}")
    # One row, built on the JVM side (no Python data to ship).
    (rows.sparkSession.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"))
     .write.mode("append").parquet(f"{folder}/{_COMMITS}"))


def write_batches(rows: DataFrame, folder: str) -> None:
    """Write many batches at once, told apart by ``batch_id``, each as :func:`write_batch` would.

    A batch that ``rows`` holds replaces its own folder, also rows of its
    earlier write that are gone now; other batches stay as they are. The
    batches are recorded as committed after all of them are written.
    """
    (rows.hint("rebalance", "batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(f"{folder}/{_DATA}"))
    rows.select(F.col("batch_id").cast("bigint").alias("batch_id")).distinct().write.mode("append").parquet(f"{folder}/{_COMMITS}")


def last_committed(spark: SparkSession, folder: str) -> int | None:
    """The largest committed batch id in ``folder``, or None."""
    try:
        return spark.read.schema("batch_id long").parquet(f"{folder}/{_COMMITS}").agg(F.max("batch_id")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def committed_batches(spark: SparkSession, folder: str, schema: T.StructType | None = None
                      ) -> DataFrame:
    """Rows of all committed batches in ``folder``, with their ``batch_id``.

    Batches without a recorded commit are left out. When nothing (or only
    empty batches) was published yet the result is empty, with the columns
    of ``schema``.
    """
    folder = folder.rstrip("/")
    try:
        commits = spark.read.parquet(f"{folder}/{_COMMITS}").distinct()
        data = spark.read.parquet(f"{folder}/{_DATA}")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        # No commit table or no data folder yet: nothing with rows was published.
        if schema is None:
            raise FileNotFoundError(f"no published rows in {folder}") from None
        fields = [*schema.fields, T.StructField("batch_id", T.LongType())]
        return spark.createDataFrame([], T.StructType(fields))
    columns = [c for c in data.columns if c != "batch_id"]
    # Partition values are read back by type inference; batch ids are BIGINT.
    return (data.join(commits, "batch_id", "left_semi")
            .select(*columns, F.col("batch_id").cast("bigint").alias("batch_id")))

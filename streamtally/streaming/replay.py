"""Replaying a stored table as a stream of whole landing files.

A stored table whose rows came from landing files (one ``source_file`` per
row) is spooled back into a folder, and the folder is read as a file stream
with a bounded number of spool files per micro-batch. Small landing files can
share a spool file, so that the number of files and micro-batches follows the
table's size and not the number of files that landed. Every row arrives exactly
once, all rows of a landing file in the same micro-batch, and the assignment is
kept in the checkpoint, so a replayed micro-batch carries the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.operators.numbering import numbered

_LANDING = "_landing"


def spool_by_file(df: DataFrame, file_col: str, folder: str, mode: str = "errorifexists",
                  rows_per_file: int | None = None) -> None:
    """Write ``df`` to ``folder`` as one file per distinct ``file_col`` value.

    Rows are shuffled by landing file so each file is written by one task.
    With ``rows_per_file``, whole landing files share spool files of about that many rows.
    ``mode="append"`` adds newly landed files to an existing spool.
    """
    if rows_per_file:
        df.repartition(-(-df.count() // rows_per_file) or 1, file_col).write.mode(mode).parquet(folder)
        return
    (df.withColumn(_LANDING, F.col(file_col))
     .repartition(_LANDING)
     .write.mode(mode)
     .partitionBy(_LANDING)
     .parquet(folder))


def with_replay_batch(df: DataFrame, file_col: str, files_per_batch: int, batch_col: str) -> DataFrame:
    """Add ``batch_col``: consecutive numbers from 0, each for all rows of at most ``files_per_batch`` landing files."""
    files = numbered(df.select(F.col(file_col).alias(_LANDING)).distinct(), [_LANDING], rank=batch_col)
    batches = files.withColumn(batch_col, F.floor(F.col(batch_col) / files_per_batch).cast("bigint"))
    return df.join(batches, df[file_col].eqNullSafe(batches[_LANDING])).drop(_LANDING)


def replay_stream(spark: SparkSession, folder: str, schema: T.StructType,
                  max_files_per_batch: int = 1) -> DataFrame:
    """Stream a spool folder with at most ``max_files_per_batch`` files per batch."""
    stream = (spark.readStream.schema(schema).format("parquet")
              .option("maxFilesPerTrigger", str(max_files_per_batch))
              .load(folder))
    return stream.drop(_LANDING) if _LANDING in stream.columns else stream

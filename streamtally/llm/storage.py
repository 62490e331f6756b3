"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from streamtally.session import new_run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage, so that a lost executor costs a reread and not the work
    of earlier stages. Every call writes a folder of its own.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Saved tables of one run that are removed when their last reader is done, and the shuffle files of each write with it."""

    _CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[tuple[DataFrame, str]] = []

    def saved(self, df: DataFrame, name: str) -> DataFrame:
        """As :func:`saved`."""
        path = new_run_dir(self._spark, name)
        before = self._spark.conf.get(self._CLEANUP, None)
        self._spark.conf.set(self._CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            if before is None:
                self._spark.conf.unset(self._CLEANUP)
            else:
                self._spark.conf.set(self._CLEANUP, before)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._folders.append((table, path))
        return table

    def remove(self, *tables: DataFrame) -> None:
        """Remove the folders of ``tables``, which this object saved."""
        for table, path in self._folders:
            if any(table is gone for gone in tables):
                folder = self._spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)
        self._folders = [(table, path) for table, path in self._folders if not any(table is gone for gone in tables)]


_SLICES = 16


def summed_array(df: DataFrame, length: int, partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
                 kind: type = np.float64) -> np.ndarray:
    """Sum over all tasks of an array of fixed ``length`` that ``partial`` computes from a task's rows.

    Tasks send their part as numbers of ``kind`` and add the slices up; the caller's process gets one array of that length.
    """
    bounds = np.linspace(0, length, _SLICES + 1).astype(int)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.asarray(partial(batches), kind)
        parts = [total[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(range(_SLICES), pa.int32()), pa.array(parts, pa.binary())], names=["slice", "part"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | float = 0.0
        for batch in batches:
            for part in batch.column("part"):
                total = total + np.frombuffer(part.as_py(), kind).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], names=["slice", "part"])

    schema = "slice int, part binary"
    found = {row["slice"]: np.frombuffer(row["part"]) for row in df.mapInArrow(emit, schema).groupBy("slice").applyInArrow(add, schema).collect()}
    return np.concatenate([found[i] for i in range(_SLICES)]) if found else np.zeros(length)

"""Vectors inside tasks: which rows are usable, and rows of one length as a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for a non-empty vector without null, NaN or infinite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.coalesce(bad, F.lit(True))


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector) of the usable rows that have an id, as doubles."""
    vector = F.col(vector_col).cast("array<double>")
    return table.where(F.col(id_col).isNotNull() & usable(vector)).select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))


def matrices(batch: pa.RecordBatch):
    """(rows, matrix) for each vector length in a batch of (vec_id, vector)."""
    vectors = batch.column(1)
    sizes = np.diff(vectors.offsets.to_numpy())
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, vectors.take(pa.array(rows)).flatten().to_numpy().reshape(-1, size)

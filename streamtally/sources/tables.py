"""Stored tables: one Parquet dataset per table name inside a folder.

A table is either a single Parquet file ``<name>.parquet`` or a folder of
that name holding part files; both read the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      schema: T.StructType | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream, with ``schema`` or the stored table's schema.

    A table stored as a folder is streamed as that folder. A table stored as
    one file is streamed from ``tables_dir`` with a file filter, because a
    file stream source reads folders, so only this table's file is taken.
    """
    path = table_path(tables_dir, name)
    stored = spark.read.parquet(path)
    files = stored.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(schema or stored.schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").load(tables_dir)
    return reader.load(path)

"""Batch jobs over integer triples (a, b, c)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import types as T

from streamtally.functions.formatting import trace_line
from streamtally.operators.udf import Combiner, combine_by_key
from streamtally.operators.udf import flat_map_append as flat_map
from streamtally.operators.rows import fan_out as fan
from streamtally.session import new_run_dir
from streamtally.sources.tables import read_table

COPIES = 10


def number_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(triple_id, a, b, c) of ``tables_dir``."""
    return read_table(spark, tables_dir, "number_triples").select("triple_id", "a", "b", "c")


def fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten copies of each triple with d = 0..9."""
    return fan(number_triples(spark, tables_dir), COPIES, "d")


def write_trace(rows: DataFrame, folder: str) -> None:
    """Write the ``line`` column of ``rows`` to a text sink."""
    rows.select("line").write.text(folder)


def format_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each triple with its trace line ``receive a,b,c``; the lines also go to a text sink."""
    traced = number_triples(spark, tables_dir).withColumn("line", trace_line("a", "b", "c"))
    write_trace(traced, new_run_dir(spark, "format_rows"))
    return traced


def fan_out_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten copies of each triple, each rendered as ``receive a,b,c,d`` and written as text."""
    fanned = fan(number_triples(spark, tables_dir), COPIES, "d")
    traced = fanned.withColumn("line", trace_line("a", "b", "c", "d"))
    write_trace(traced, new_run_dir(spark, "fan_out_trace"))
    return traced


# Reference SQL (DuckDB, tables as views) stating what the jobs above return.

def _trace_sql(*cols: str) -> str:
    parts = " || ',' || ".join(f"coalesce({c}::VARCHAR, 'null')" for c in cols)
    return f"'receive ' || {parts}"


FAN_OUT_SQL = """
SELECT triple_id, a, b, c, d::INTEGER AS d FROM number_triples, range(10) t(d)"""

FORMAT_ROWS_SQL = f"""
SELECT triple_id, a, b, c, {_trace_sql('a', 'b', 'c')} AS line FROM number_triples"""

FAN_OUT_TRACE_SQL = f"""
SELECT triple_id, a, b, c, d, {_trace_sql('a', 'b', 'c', 'd')} AS line
FROM (SELECT triple_id, a, b, c, d::INTEGER AS d FROM number_triples, range(10) t(d))"""


# ------------------------------------------------------- user-function jobs

def _count_up_to(b):
    """Emit 0, 1, ..., b-1 (nothing for b <= 0 or null)."""
    return range(b) if b is not None and b > 0 else ()


def flat_map_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each triple with d appended, for every d a user function emits from b."""
    return flat_map(number_triples(spark, tables_dir), _count_up_to, ["b"],
                    T.StructField("d", T.IntegerType()))


# Sum of c as a 64-bit integer, with null c counted as 0.
C_TOTAL = Combiner(
    init=lambda row: int(row["c"]) if row["c"] is not None else 0,
    combine=lambda x, y: x + y,
    zero=lambda: 0,
)


def combiner_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(a, total): the sum of c per a, computed by a user combiner."""
    result = T.StructType([T.StructField("total", T.LongType())])
    return combine_by_key(number_triples(spark, tables_dir).select("a", "c"), ["a"],
                          C_TOTAL, result)


FLAT_MAP_APPEND_SQL = """
SELECT triple_id, a, b, c, d::INTEGER AS d
FROM number_triples, range(greatest(coalesce(b, 0), 0)) t(d)"""

COMBINER_AGGREGATE_SQL = """
SELECT a, sum(coalesce(c, 0))::BIGINT AS total FROM number_triples GROUP BY a"""

"""Row-level operators: projection, filtering, expansion, rebalancing, union.

Each is a narrow transformation (no shuffle) except :func:`rebalance`, whose
purpose is the shuffle. They work unchanged on tables and streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.text import append_suffix


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order (repeats allowed)."""
    return df.select(*[F.col(c) for c in columns])


def drop_null(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` is null; empty and blank values stay."""
    return df.where(F.col(column).isNotNull())


def fan_out(df: DataFrame, copies: int = 10, index_col: str = "d") -> DataFrame:
    """Emit ``copies`` copies of each row numbered 0 .. copies-1 in ``index_col``.

    The count is fixed; no column of the row changes it.
    """
    if copies <= 0:
        return df.select("*", F.lit(None).cast("int").alias(index_col)).limit(0)
    return df.select("*", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(index_col))


def expand_range(df: DataFrame, count_col: str, index_col: str = "d") -> DataFrame:
    """Append 0 .. n-1 to each row, where n is the row's ``count_col``.

    Rows with n <= 0 or null emit nothing and are dropped.
    """
    n = F.col(count_col)
    seq = F.when(n > 0, F.sequence(F.lit(0), n - 1))
    return df.select("*", F.explode(seq).alias(index_col))


def rebalance(df: DataFrame, workers: int) -> DataFrame:
    """Spread rows evenly over ``workers`` partitions; rows are unchanged.

    Round-robin repartitioning gives partitions whose sizes differ by at most
    one row per input partition, whatever the keys.
    """
    return df.repartition(workers)


def suffix_words(df: DataFrame, word_col: str = "word", suffix: str = "!!!") -> DataFrame:
    """Replace ``word_col`` by the word followed by ``suffix`` (null stays null)."""
    return df.withColumn(word_col, append_suffix(word_col, suffix))


def union_all(*frames: DataFrame) -> DataFrame:
    """Every row of every input, duplicates included, matched by column name."""
    result = frames[0]
    for other in frames[1:]:
        result = result.unionByName(other)
    return result


def branching_suffix(df: DataFrame, word_col: str = "word", suffix: str = "!!!",
                     workers: int | None = None) -> DataFrame:
    """``f(rows ∪ f(rows))`` with ``f`` appending ``suffix``.

    Each row gives two rows: word + suffix and word + suffix twice. With
    ``workers`` the rows are spread evenly before each suffix step, as a
    dataflow with parallel suffix workers does.
    """
    def spread(frame: DataFrame) -> DataFrame:
        return rebalance(frame, workers) if workers else frame

    once = suffix_words(spread(df), word_col, suffix)
    merged = union_all(df, once)
    return suffix_words(spread(merged), word_col, suffix)

"""Keyed state rebuilt from a changelog of batch writes.

A running aggregate publishes, after each batch, the keys it changed with
their new values, tagged with the batch id (and, when a batch was replayed,
the attempt number). The current state is, per key, the row of the latest
batch, where a replayed batch counts only with its last attempt: the last
attempt replaces the earlier ones entirely, also for keys it no longer holds.

All steps are aggregations with map-side partial steps or a join against the
per-batch table (one row per batch), so a batch or key holding a large share
of the rows does not land in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_attempts(changelog: DataFrame, batch_col: str = "batch_id",
                  attempt_col: str = "attempt") -> DataFrame:
    """Rows written by the highest attempt of their batch."""
    final = (changelog.groupBy(batch_col)
             .agg(F.max(attempt_col).alias("_final_attempt")))
    return (changelog.join(final, batch_col)
            .where(F.col(attempt_col) == F.col("_final_attempt"))
            .drop("_final_attempt"))


def latest_per_key(rows: DataFrame, keys: Sequence[str], values: Sequence[str],
                   batch_col: str = "batch_id") -> DataFrame:
    """Per key (null keys included), the values of the row with the largest batch id.

    Within one batch a key has one value (identical copies aside), so the
    winner is unique and every value column can take its own ``max_by``.
    With fixed-width values this plans as a hash aggregate with a map-side
    partial step.
    """
    picks = [F.max_by(F.col(v), F.col(batch_col)).alias(v) for v in values]
    return (rows.groupBy(*keys).agg(*picks, F.max(batch_col).alias(batch_col))
            .select(*keys, *values, batch_col))


def snapshot(changelog: DataFrame, key: str | Sequence[str] = "word", value: str = "count",
             batch_col: str = "batch_id", attempt_col: str | None = "attempt",
             as_of_batch: int | None = None) -> DataFrame:
    """The keyed state after the last batch (or after ``as_of_batch``).

    Returns (key, value, batch_id); ``key`` is one column or several, whose
    null parts compare equal. With ``attempt_col`` the changelog may
    hold replayed batches; only each batch's last attempt counts.
    """
    rows = changelog
    if as_of_batch is not None:
        rows = rows.where(F.col(batch_col) <= F.lit(as_of_batch))
    if attempt_col is not None:
        rows = last_attempts(rows, batch_col, attempt_col)
    return latest_per_key(rows, [key] if isinstance(key, str) else key, [value], batch_col)


def compacted(changelog: DataFrame, keep_batches: int = 10, key: str = "word",
              value: str = "count", batch_col: str = "batch_id",
              attempt_col: str = "attempt") -> DataFrame:
    """The changelog with all but its newest batches folded into a snapshot.

    The ``keep_batches`` newest batches (``part`` = tail) keep the rows of
    their last attempt, so they can still be replayed. Of the older ones each
    key keeps its latest row (``part`` = snapshot), with the batch and attempt
    that wrote it. Read as a changelog, the result has the same state.
    """
    newest = (changelog.select(batch_col).distinct().orderBy(F.desc(batch_col))
              .limit(keep_batches).agg(F.min(batch_col)).first()[0])
    rows = last_attempts(changelog, batch_col, attempt_col)
    columns = [batch_col, attempt_col, key, value]
    tail = rows.where(F.col(batch_col) >= F.lit(newest)).select(*columns).distinct()
    old = latest_per_key(rows.where(F.col(batch_col) < F.lit(newest)), [key],
                         [attempt_col, value], batch_col).select(*columns)
    return (old.select(F.lit("snapshot").alias("part"), "*")
            .unionByName(tail.select(F.lit("tail").alias("part"), "*")))


def replayed_batches(changelog: DataFrame, key: str = "word", value: str = "count",
                     batch_col: str = "batch_id",
                     attempt_col: str = "attempt") -> DataFrame:
    """Batches written more than once and whether the replay changed them.

    One row per batch with two or more distinct attempts: the attempt count,
    the distinct (key, value) pairs of the first and last attempt, and
    ``changed``, true when those two sets differ (null keys compare equal).
    Identical duplicate rows count once.

    The set comparison is an aggregation, not a join: every distinct pair of
    the two attempts is tagged with the attempts that wrote it, and the sets
    are equal exactly when no pair is missing from either side.
    """
    pairs = changelog.select(batch_col, attempt_col, key, value).dropDuplicates()
    bounds = (pairs.groupBy(batch_col)
              .agg(F.countDistinct(attempt_col).alias("attempts"),
                   F.min(attempt_col).alias("_first"),
                   F.max(attempt_col).alias("_last"))
              .where(F.col("attempts") > 1))
    ends = (pairs.join(bounds, batch_col)
            .where((F.col(attempt_col) == F.col("_first")) | (F.col(attempt_col) == F.col("_last"))))
    in_first = (F.col(attempt_col) == F.col("_first")).cast("int")
    in_last = (F.col(attempt_col) == F.col("_last")).cast("int")
    per_pair = (ends.groupBy(batch_col, key, value)
                .agg(F.max(in_first).alias("_in_first"), F.max(in_last).alias("_in_last"),
                     F.first("attempts").alias("attempts")))
    return (per_pair.groupBy(batch_col)
            .agg(F.first("attempts").cast("int").alias("attempts"),
                 F.sum("_in_first").cast("bigint").alias("first_rows"),
                 F.sum("_in_last").cast("bigint").alias("last_rows"),
                 F.max(F.col("_in_first") != F.col("_in_last")).alias("changed")))


def merge_counts(state: DataFrame, new_counts: DataFrame, key: str | Sequence[str] = "word",
                 count_col: str = "count") -> DataFrame:
    """Add new counts to a keyed count state: one row per key of either side.

    A key is one column or several; nulls in it compare equal. Where a side
    lacks a key it counts as 0.
    """
    keys = [key] if isinstance(key, str) else list(key)
    both = state.select(*keys, count_col).unionByName(new_counts.select(*keys, count_col))
    total = F.coalesce(F.sum(count_col), F.lit(0)).cast("bigint")
    return both.groupBy(*keys).agg(total.alias(count_col))

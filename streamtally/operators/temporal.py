"""Lookups in a keyed state as it stood at some time.

The changelog of a running aggregate says when each batch attempt was
written. A row counts from its own commit until a later attempt of the same
batch replaces the attempt that wrote it; most rows are never replaced. What
a key's value was at a given time is then the row of the largest batch among
those that counted at that time, so a lookup that names its time gets the same
answer whenever it is made.

Rows that still count are met in time order: one pass over a key's rows and
lookups carries the largest batch so far. Replaced rows count for a limited
time. Each is filed under the one or two time slots it touches, in slots as
long as it counted or up to twice that, and a lookup visits its slot of every
length in use. Neither way compares all rows of a key with all its lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

# Lookups of one key that are answered in one task; a key with more is split.
LOOKUPS_PER_TASK = 200_000


def validity(changelog: DataFrame, batch_col: str = "batch_id", attempt_col: str = "attempt",
             time_col: str = "committed_at") -> DataFrame:
    """Add ``valid_to``: when a later attempt of the row's batch was written, or null.

    A later attempt replaces all rows of the earlier ones, also those of keys
    that it does not hold.
    """
    attempts = changelog.groupBy(batch_col, attempt_col).agg(F.min(time_col).alias("_written"))
    later = Window.partitionBy(batch_col).orderBy(attempt_col).rowsBetween(1, Window.unboundedFollowing)
    ends = attempts.select(batch_col, attempt_col, F.min("_written").over(later).alias("valid_to"))
    return changelog.join(ends, [batch_col, attempt_col])


def lookup_as_of(rows: DataFrame, changelog: DataFrame, key: str, time: str, value: str = "count",
                 batch_col: str = "batch_id", time_col: str = "committed_at",
                 lookups_per_task: int = LOOKUPS_PER_TASK) -> DataFrame:
    """Append to each row ``value`` of its ``key`` in the state at its ``time``.

    ``changelog`` has the columns of :func:`validity`. A key without a value
    at that time, a null key and a null time give null; no row is dropped or
    doubled. A change written exactly at ``time`` counts.
    """
    asked = (rows.select(F.col(key).alias("_key"), F.unix_micros(time).alias("_at"))
             .where("_key is not null and _at is not null").distinct())
    history = changelog.select(
        F.col(key).alias("_key"), F.unix_micros(time_col).alias("_from"), F.unix_micros("valid_to").alias("_to"),
        F.struct(F.col(batch_col).alias("batch"), F.col(value).alias("value")).alias("_held"))
    # Only keys that are asked for; copies of a row change nothing.
    history = history.join(asked.select("_key").distinct(), "_key", "left_semi").distinct()
    found = (_still_held(asked, history.where("_to is null").drop("_to"), lookups_per_task)
             .unionByName(_replaced(asked, history.where("_to > _from")))
             .groupBy("_key", "_at").agg(F.max("_held").alias("_held")))
    match = (rows[key] == found["_key"]) & (F.unix_micros(rows[time]) == found["_at"])
    return rows.join(found, match, "left").select(*[rows[c] for c in rows.columns if c != value], F.col("_held.value").alias(value))


def next_change(rows: DataFrame, changelog: DataFrame, key: str, time: str, found: str,
                time_col: str = "committed_at", lookups_per_task: int = LOOKUPS_PER_TASK) -> DataFrame:
    """Append ``found``: the first time after ``time`` at which a change of the row's ``key`` was written, or null."""
    asked = (rows.select(F.col(key).alias("_key"), F.unix_micros(time).alias("_at"))
             .where("_key is not null and _at is not null").distinct())
    changes = (changelog.select(F.col(key).alias("_key"), F.unix_micros(time_col).alias("_at")).distinct()
               .join(asked.select("_key").distinct(), "_key", "left_semi").withColumn("_change", F.col("_at")))
    later = _parts("_at").rangeBetween(1, Window.unboundedFollowing)
    times = (_dealt(asked, changes, lookups_per_task).withColumn("_next", F.min("_change").over(later))
             .where("_asks and _next is not null").select("_key", "_at", "_next"))
    match = (rows[key] == times["_key"]) & (F.unix_micros(rows[time]) == times["_at"])
    return rows.join(times, match, "left").select(*[rows[c] for c in rows.columns if c != found], F.timestamp_micros("_next").alias(found))


def _parts(order: str) -> WindowSpec:
    return Window.partitionBy("_key", "_part").orderBy(order)


def _dealt(asked: DataFrame, changes: DataFrame, lookups_per_task: int) -> DataFrame:
    """Lookups (``_asks``) and changes of the same keys in one table, to be met in time order.

    The lookups of a key with very many are dealt to several parts, and each part gets the key's changes.
    """
    # A key is listed here once for every ``lookups_per_task`` lookups or less, so the list is short.
    split = (asked.groupBy("_key").agg(F.ceil(F.count("*") / lookups_per_task).cast("int").alias("_parts"))
             .where("_parts > 1"))
    parts = F.coalesce("_parts", F.lit(1))
    lookups = (asked.join(F.broadcast(split), "_key", "left")
               .select("_key", "_at", F.pmod(F.xxhash64("_at"), parts).cast("int").alias("_part"), F.lit(True).alias("_asks")))
    copies = (changes.join(F.broadcast(split), "_key", "left")
              .withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts"))
    return lookups.unionByName(copies, allowMissingColumns=True)


def _still_held(asked: DataFrame, history: DataFrame, lookups_per_task: int) -> DataFrame:
    """The largest batch written up to each lookup, among rows that were never replaced."""
    so_far = _parts("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (_dealt(asked, history.withColumnRenamed("_from", "_at"), lookups_per_task)
            .withColumn("_held", F.max("_held").over(so_far))
            .where("_asks and _held is not null").select("_key", "_at", "_held"))


def _replaced(asked: DataFrame, history: DataFrame) -> DataFrame:
    """Every replaced row that counted at the time of a lookup."""
    # Slot lengths are powers of two, so there are at most 64 of them.
    length = F.ceil(F.log2(F.col("_to") - F.col("_from"))).cast("int")
    filed = history.withColumn("_length", length)
    in_use = [row[0] for row in filed.select("_length").distinct().collect()]

    def slot(at: Column, length: Column) -> Column:
        return F.floor(at / F.pow(F.lit(2.0), length)).cast("bigint")

    filed = filed.withColumn("_slot", F.explode(F.array_distinct(F.array(
        slot(F.col("_from"), F.col("_length")), slot(F.col("_to"), F.col("_length"))))))
    visits = (asked.withColumn("_length", F.explode(F.array(*map(F.lit, in_use)).cast("array<int>")))
              .withColumn("_slot", slot(F.col("_at"), F.col("_length"))))
    return (visits.join(filed, ["_key", "_length", "_slot"]).where("_from <= _at and _at < _to")
            .select("_key", "_at", "_held"))

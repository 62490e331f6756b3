"""When a key's running total reached 1, 10, 100 and so on.

Totals are first summed by hour. Only the hours in which a key reaches a
milestone are looked at row by row, so a very frequent key is never put in
time order as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POWERS = [10**n for n in range(19)]


def milestones(counts: DataFrame, key: str, time: str, count: str) -> DataFrame:
    """(key, milestone, reached_at) for each power of ten that a key's total reaches.

    ``counts`` holds how often a key occurred at a time, in one row or several
    and in any order. A total is reached at the earliest time up to which the
    key occurred that often. Rows without a time never count; a null key is a key.
    """
    rows = counts.where(F.col(time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(time).alias("_at"), F.date_trunc("hour", time).alias("_hour"), F.col(count).alias("_n"))
    hours = rows.groupBy("_key", "_hour").agg(F.sum("_n").alias("_in_hour"))
    so_far = Window.partitionBy("_key").orderBy("_hour")
    hours = hours.withColumn("_after", F.sum("_in_hour").over(so_far)).withColumn("_before", F.col("_after") - F.col("_in_hour"))
    passed = hours.withColumn("_passed", _between(F.col("_before"), F.col("_after"))).where("size(_passed) > 0").select(
        F.col("_key").alias("_same"), F.col("_hour").alias("_in"), "_before")
    fine = rows.join(passed, rows["_key"].eqNullSafe(passed["_same"]) & (rows["_hour"] == passed["_in"]))
    fine = fine.groupBy("_key", "_hour", "_before", "_at").agg(F.sum("_n").alias("_n"))
    within = Window.partitionBy("_key", "_hour").orderBy("_at")
    fine = fine.withColumn("_after", F.col("_before") + F.sum("_n").over(within))
    return fine.select(F.col("_key").alias(key), F.explode(_between(F.col("_after") - F.col("_n"), F.col("_after"))).alias("milestone"),
                       F.col("_at").alias("reached_at"))


def _between(before: Column, after: Column) -> Column:
    """The powers of ten above ``before`` and up to ``after``."""
    return F.filter(F.array(*[F.lit(n).cast("bigint") for n in _POWERS]), lambda n: (n > before) & (n <= after))

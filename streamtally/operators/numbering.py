"""Dense row numbers in sort order, without sorting a table in one task.

Rows are dealt to ranges whose borders Spark takes from a sample of the keys,
so every range holds a similar number of rows however the key values are
spread. Rows are numbered inside their range, and each range starts after the
rows of the ranges before it. The dealt rows are written once to the shared
folder: the borders come from a sample, and a recomputed range must not move
them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.session import new_run_dir

# monotonically_increasing_id() holds the partition above this many bits.
_PLACE_BITS = 33


def numbered(df: DataFrame, order: Sequence[str], group: Sequence[str] = (), rank: str = "rank",
             group_start: str | None = None, group_size: str | None = None) -> DataFrame:
    """Add ``rank``: the 0-based place of each row in the order of ``group`` and ``order``.

    Nulls come first; rows with equal keys are numbered in any order. On
    request also adds the rank of the first row with the same ``group`` values
    (null equals null) and the number of such rows.
    """
    keys = [F.col(c).asc_nulls_first() for c in (*group, *order)]
    # Rows with equal keys are spread over ranges by where they were read.
    dealt = df.withColumn("_read", F.monotonically_increasing_id())
    placed = (dealt.repartitionByRange(*keys, "_read").sortWithinPartitions(*keys, "_read").drop("_read")
              .withColumn("_place", F.monotonically_increasing_id()))
    folder = new_run_dir(df.sparkSession, "numbered")
    placed.write.parquet(folder)
    placed = (df.sparkSession.read.schema(placed.schema).parquet(folder)
              .withColumn("_range", F.shiftright("_place", _PLACE_BITS)))

    # One row per range and group: as many as there are ranges and groups together.
    parts = placed.groupBy("_range", *group).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    sizes = parts.groupBy("_range").agg(F.min("_first").alias("_low"), F.sum("_n").alias("_rows"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("_range", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_low")).alias("_shift"))
    same = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    found = parts.join(shifts, "_range").select(
        F.col("_range").alias("_in"), *[F.col(c).alias(f"_group{i}") for i, c in enumerate(group)], "_shift",
        F.min(F.col("_first") + F.col("_shift")).over(same).alias("_start"), F.sum("_n").over(same).alias("_size"))
    match: Column = F.col("_range") == F.col("_in")
    for i, name in enumerate(group):
        match &= F.col(name).eqNullSafe(F.col(f"_group{i}"))
    added = {rank: F.col("_place") + F.col("_shift"), group_start: F.col("_start"), group_size: F.col("_size")}
    return placed.join(found, match).select(*df.columns, *[value.alias(name) for name, value in added.items() if name])

"""Seeded sampling with replacement.

Draw ``i`` picks the row whose dense index equals a hash of (seed, i) modulo
the table size. The dense index comes from the table's sort order on a unique
key, so the draws depend only on the seed and the data, never on how the
table or the draws are partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.numbering import numbered

# Bits of the MD5 digest taken for each draw: 60 bits keep the modulo bias
# below size / 2**60.
DRAW_HASH_HEX_DIGITS = 15


def dense_index(df: DataFrame, order_col: str, index_col: str = "_idx") -> DataFrame:
    """Add ``index_col`` = 0-based rank of ``order_col`` (a unique key without nulls)."""
    return numbered(df, [order_col], rank=index_col)


def draw_index(draw: str, seed: int, size: int):
    """Index in 0 .. size-1 picked by draw number ``draw`` for ``seed``."""
    digest = F.md5(F.concat(F.lit(str(seed)), F.lit(":"), F.col(draw).cast("string")))
    return F.conv(F.substring(digest, 1, DRAW_HASH_HEX_DIGITS), 16, 10).cast("bigint") % F.lit(size)


def sample_with_replacement(spark: SparkSession, df: DataFrame, n: int, seed: int,
                            order_col: str, draw_col: str = "draw") -> DataFrame:
    """``n`` rows drawn uniformly and independently with replacement.

    Returns ``draw`` (0 .. n-1) with the columns of the drawn row. The same
    seed gives the same rows under any partitioning or cluster size.
    """
    size = df.count()
    indexed = dense_index(df, order_col)
    if size == 0 or n <= 0:
        return spark.range(0).select(F.col("id").alias(draw_col), *[
            F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields])
    draws = spark.range(n).select(F.col("id").alias(draw_col))
    draws = draws.withColumn("_idx", draw_index(draw_col, seed, size))
    return draws.join(indexed, "_idx").select(draw_col, *df.columns)

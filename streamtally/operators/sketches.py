"""Compact summaries of word streams: distinct counts, heavy hitters, count-min.

Each summary is built with a map-side step whose memory is bounded by the
summary size, not by the data, so the shuffle carries at most one summary per
input partition:

* distinct words: HyperLogLog sketches (built-in, mergeable);
* heavy hitters: Spark's frequent-items sketch (a mergeable Misra-Gries-type
  summary) sized from the error bound;
* count-min: a ``depth x width`` table of counters; point queries take the
  minimum over the rows and never under-estimate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog precision: 2^14 registers, relative standard error about 0.8%.
HLL_LG_K = 14

# Count-min shape: 2^15 counters per row bound the over-count per row by
# N / 2^15 on average; five independent rows make a larger error rare.
CMS_WIDTH = 1 << 15
CMS_DEPTH = 5


def approx_distinct_words(words: DataFrame, group_col: str, word_col: str = "word",
                          lg_k: int = HLL_LG_K) -> DataFrame:
    """(group, distinct_words): HyperLogLog estimate of distinct words per group.

    The empty word counts as a word; null rows keep their group and add none.
    """
    return (words.groupBy(group_col)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("_"), word_col), lg_k))
                 .cast("double").alias("distinct_words")))


# ---------------------------------------------------------------- heavy hitters

# Largest number of items the frequent-items sketch may track.
MAX_TRACKED_ITEMS = 1_000_000


def heavy_hitters(words: DataFrame, phi: float, eps: float,
                  word_col: str = "word") -> DataFrame:
    """(word, count): words making up at least ``phi`` of all words.

    Guarantees, with N the number of words: every word with count >= phi*N is
    returned; none with count < (phi - eps)*N is; each count is within eps*N
    of the true count.

    Uses Spark's frequent-items sketch (``approx_top_k``), a mergeable
    Misra-Gries-type summary built with a map-side partial step, so each task
    sends one bounded sketch. It tracks enough items (a power of two, at
    least 3.5 / (eps / 2)) to keep each estimate within eps/2 * N, and words
    are kept from (phi - eps/2) * N up, so the bounds hold whether an
    estimate errs high or low. At most 1 / (phi - eps) words can pass that
    threshold, so that many are asked for.
    """
    tracked = 1 << math.ceil(math.log2(3.5 / (eps / 2)))
    top = math.ceil(1.0 / (phi - eps)) + 1
    if tracked > MAX_TRACKED_ITEMS:
        raise ValueError(f"eps={eps} needs {tracked} tracked items, over {MAX_TRACKED_ITEMS}")
    tracked = max(tracked, top)
    summary = words.agg(
        F.expr(f"approx_top_k(`{word_col}`, {top}, {tracked})").alias("_top"),
        F.count(F.lit(1)).alias("_n"))
    items = summary.select(F.explode("_top").alias("_t"), "_n")
    return (items.where(F.col("_t.count") >= F.lit(phi - eps / 2) * F.col("_n"))
            .select(F.col("_t.item").alias("word"), F.col("_t.count").cast("bigint").alias("count")))


# ------------------------------------------------------------------ count-min

def _cms_cells(word: str, depth: int, width: int):
    """The ``depth`` (row, bucket) cells of a word, as an array of buckets."""
    return F.array(*[F.pmod(F.xxhash64(F.lit(row), F.col(word)), F.lit(width))
                     for row in range(depth)])


def count_min_sketch(words: DataFrame, word_col: str = "word",
                     depth: int = CMS_DEPTH, width: int = CMS_WIDTH) -> DataFrame:
    """A count-min sketch of the words as a table (row, bucket, count).

    At most ``depth * width`` rows whatever the data size; the map-side
    partial aggregation holds at most that many counters per task.
    """
    cells = words.select(F.posexplode(_cms_cells(word_col, depth, width)).alias("row", "bucket"))
    return cells.groupBy("row", "bucket").agg(F.count(F.lit(1)).alias("count"))


def sketch_lookup(rows: DataFrame, sketch: DataFrame, keys: list[str],
                  word_col: str = "word", depth: int = CMS_DEPTH,
                  width: int = CMS_WIDTH, estimate_col: str = "estimate") -> DataFrame:
    """Append the count-min estimate of each row's word (0 when unseen).

    ``keys`` identify a row. The sketch has at most ``depth * width`` rows, a
    bound fixed by its shape, so it is broadcast. Each row fans out to
    ``depth`` cells and the minimum over them is the estimate.
    """
    cells = rows.select(*keys, word_col,
                        F.posexplode(_cms_cells(word_col, depth, width)).alias("row", "bucket"))
    return (cells.join(F.broadcast(sketch), ["row", "bucket"], "left")
            .groupBy(*keys, word_col)
            .agg(F.min(F.coalesce(F.col("count"), F.lit(0))).cast("bigint").alias(estimate_col)))

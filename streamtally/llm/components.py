"""Connected components of a link table, as repeated Spark joins.

Alternates large-star and small-star steps: every node's neighbours are
hooked to the smallest node it sees, until each component is a star around
its smallest id. The number of links never grows and the number of rounds is
logarithmic. Links stay in tables; only a count and a checksum reach the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.storage import saved


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(id, component_id)`` for each id that a link to another id names.

    ``component_id`` is the smallest id reachable. Null ids, self links and
    repeated links are ignored; an empty table gives an empty result.
    """
    pairs = saved(links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("to"))
                  .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") != F.col("to")))
                  .distinct(), "component-links")
    before = _state(pairs)
    while before[0]:
        pairs = saved(_small_star(_large_star(pairs)), "component-links")
        now = _state(pairs)
        if now == before:
            break
        before = now
    stars = pairs.select(F.col("node").alias("id"), F.col("to").alias("component_id"))
    return stars.unionByName(stars.select(F.col("component_id").alias("id"), "component_id").distinct())


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, to))")).first())


def _large_star(pairs: DataFrame) -> DataFrame:
    """Hook each node's larger neighbours to the smallest id among it and its neighbours."""
    both = pairs.unionByName(pairs.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
    return (both.where("to > node").join(least, "node")
            .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    """Hook each node and its smaller neighbours to the smallest of them."""
    least = pairs.groupBy("node").agg(F.min("to").alias("least"))
    moved = pairs.join(least, "node").where("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
    return moved.unionByName(least.select("node", F.col("least").alias("to"))).distinct()

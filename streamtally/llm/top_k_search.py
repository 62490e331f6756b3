"""Exact top-k search by inner product over integer vectors.

Vectors are packed by descending length, after a rotation fitted on all of
them (the right singular vectors), which gathers most of each product in the
first coordinates. The longest vectors give every query a first k-th best
score. Every other pack is scanned in steps: after some rotated coordinates,
the rest of a product is at most the product of the two residual lengths
(Cauchy-Schwarz), and candidates that cannot reach the k-th best score are
dropped. Survivors get their exact integer score.

Queries and candidates meet in blocks: each row of the join holds one block
of either, so work grows with their product, as an exact search must.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.storage import saved, summed_array
from streamtally.llm.vectors import usable_vectors

PACK_VECTORS = 4_096
PACK_QUERIES = 512
_PACK = "ids binary, vectors binary, size int, longest double"


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)


def _packed(vectors: DataFrame, count: int) -> DataFrame:
    """Rows of up to ``count`` successive vectors each."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= count:
                rows = pa.Table.from_batches(held).combine_chunks()
                yield pack(rows.slice(0, count))
                held = rows.slice(count).to_batches()
        if sum(b.num_rows for b in held):
            yield pack(pa.Table.from_batches(held))

    def pack(rows: pa.Table) -> pa.RecordBatch:
        matrix = _matrix(rows.combine_chunks().to_batches()[0])
        longest = float(np.sqrt((matrix ** 2).sum(axis=1)).max())
        return pa.RecordBatch.from_arrays([pa.array([rows["vec_id"].to_numpy().tobytes()]), pa.array([matrix.astype(np.int64).tobytes()]),
                                           pa.array([matrix.shape[1]], pa.int32()), pa.array([longest])], names=["ids", "vectors", "size", "longest"])

    return vectors.select("vec_id", "vector").mapInArrow(emit, _PACK)


def best_of_pack(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray,
                 bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, id, score) of each query's ``k`` best in a pack that reach its bound."""
    left, right = queries @ rotation, vectors @ rotation
    size = left.shape[1]
    steps = sorted({size // 4, size // 2} - {0})
    slack = 1 + 1e-9 * np.abs(bounds)
    rest_left = np.sqrt(np.maximum((left ** 2)[:, ::-1].cumsum(axis=1)[:, ::-1], 0))
    rest_right = np.sqrt(np.maximum((right ** 2)[:, ::-1].cumsum(axis=1)[:, ::-1], 0))
    alive = np.outer(rest_left[:, 0], rest_right[:, 0]) >= (bounds - slack)[:, None]
    partial, done = np.zeros(alive.shape), 0
    for step in steps:
        partial += left[:, done:step] @ right[:, done:step].T
        alive &= partial + np.outer(rest_left[:, step], rest_right[:, step]) >= (bounds - slack)[:, None]
        done = step
    alive &= query_ids[:, None] != ids[None, :]
    row, at = np.nonzero(alive)
    score = np.concatenate([np.einsum("ij,ij->i", queries[row[a:a + 100_000]], vectors[at[a:a + 100_000]])
                            for a in range(0, max(len(row), 1), 100_000)])
    order = np.lexsort((ids[at], -score, row))
    row, at, score = row[order], at[order], score[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    keep = (place < k) & (score >= bounds[row])
    return row[keep], ids[at[keep]], score[keep].astype(np.int64)


def top_k(table: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest inner products, ties to the smaller id.

    Components become ``floor(scale * x)``. Queries are the rows for which
    ``is_query`` holds; every other row is a candidate for them, a query's own
    id is not. With fewer than ``k`` candidates all are returned. Vectors that
    are null, empty or hold null or non-finite components take no part, nor do
    those of another length than most. An empty table gives no rows.
    """
    spark = table.sparkSession
    flagged = table.withColumn("_query", F.coalesce(is_query, F.lit(False)))
    whole = saved(usable_vectors(flagged, id_col, vector_col).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
                  .withColumn("size", F.size("vector")).join(flagged.select(F.col(id_col).cast("long").alias("vec_id"), "_query").distinct(), "vec_id"), "search-vectors")
    usual = whole.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    size = usual["size"]
    vectors = whole.where(F.col("size") == size)

    def gram(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((size, size))
        for batch in batches:
            matrix = _matrix(batch)
            total += matrix.T @ matrix
        return total.ravel()

    values = summed_array(vectors.select("vec_id", "vector"), size * size, gram).reshape(size, size)
    rotation = np.linalg.eigh(values)[1][:, ::-1].copy()
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    packs = saved(_packed(vectors.withColumn("length", length).repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length")), PACK_VECTORS), "search-packs")
    queries = saved(_packed(vectors.where("_query"), PACK_QUERIES).select(
        F.struct("ids", "vectors").alias("query"), F.xxhash64("ids").alias("block")), "search-queries")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, vectors_, bounds, query = (batch.column(i)[row].as_py() for i in range(4))
                query_ids = np.frombuffer(query["ids"], np.int64)
                limits = np.frombuffer(bounds, np.float64) if bounds else np.full(len(query_ids), -np.inf)
                limits = np.where(np.isfinite(limits), limits, -1e300)
                found, best, score = best_of_pack(
                    query_ids, np.frombuffer(query["vectors"], np.int64).reshape(-1, size).astype(float), np.frombuffer(ids, np.int64),
                    np.frombuffer(vectors_, np.int64).reshape(-1, size).astype(float), rotation, limits, k)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[found]), pa.array(best), pa.array(score)], names=["query_id", "vec_id", "score"])

    def first_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k-th best score of each query among the longest vectors."""
        for batch in batches:
            for row in range(batch.num_rows):
                ids, vectors_, query, block = (batch.column(i)[row].as_py() for i in range(4))
                query_ids = np.frombuffer(query["ids"], np.int64)
                scores = np.frombuffer(query["vectors"], np.int64).reshape(-1, size).astype(float) @ np.frombuffer(vectors_, np.int64).reshape(-1, size).astype(float).T
                scores[query_ids[:, None] == np.frombuffer(ids, np.int64)[None, :]] = -np.inf
                bounds = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(query_ids), -np.inf)
                yield pa.RecordBatch.from_arrays([pa.array([bounds.tobytes()]), pa.array([block])], names=["bounds", "block"])

    longest = packs.orderBy(F.desc("longest"), "ids").limit(1).select("ids", "vectors")
    start = queries.join(F.broadcast(longest)).select("ids", "vectors", "query", "block").mapInArrow(first_bounds, "bounds binary, block long")
    ready = saved(queries.join(start, "block"), "search-queries")
    # Each pack goes to each block of queries: a stated query set against all rows.
    blocks = ready.select("block")
    dealt = packs.select("ids", "vectors").join(F.broadcast(blocks.agg(F.collect_list("block").alias("blocks")))).select("ids", "vectors", F.explode("blocks").alias("block"))
    found = dealt.join(ready, "block").select("ids", "vectors", "bounds", "query").mapInArrow(compare, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")

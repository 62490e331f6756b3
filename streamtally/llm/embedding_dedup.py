"""Embedding near-dedup by Euclidean p-stable hashing.

Each normalised vector is projected on random directions; runs of quantised
projections name its bucket in each of several tables. Vectors at a small
distance share a bucket in some table with high probability, others hardly
ever. Vectors that meet are then compared by exact cosine.

Equal vectors count as one with a weight. A crowded bucket is compared in
tiles of bounded size. A pair that meets in several tables counts in the first
one. Tiles return, per vector, a number of links and its group, never pairs.

With the defaults, two vectors at a cosine of exactly 0.95 meet with
probability 0.94, and at 0.97 with 0.998.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.components import connected_components
from streamtally.llm.storage import saved
from streamtally.llm.vectors import matrices, usable_vectors

TILE_VECTORS = 1_000


def _hashed(vectors: DataFrame, tables: int, projections: int, width: float, seed: int) -> DataFrame:
    """(vec_id, digest, unit, buckets): the normalised vector and its bucket per table; zero vectors go."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in matrices(batch):
                scale = np.abs(matrix).max(axis=1)
                rows, matrix = rows[scale > 0], matrix[scale > 0] / scale[scale > 0][:, None]
                size = matrix.shape[1]
                unit = matrix / np.linalg.norm(matrix, axis=1)[:, None]
                draw = np.random.default_rng([seed, size])
                lines = draw.standard_normal((size, tables * projections))
                shifts = draw.uniform(0, width, tables * projections)
                steps = np.floor((unit @ lines + shifts) / width).astype(np.int16).reshape(-1, tables, projections)
                tags = [xxhash.xxh3_64_intdigest(steps[i, t].tobytes(), seed=t * 65_536 + size) for i in range(len(rows)) for t in range(tables)]
                buckets = np.array(tags, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array([xxhash.xxh3_128_digest(v.tobytes()) for v in unit], pa.binary()),
                     pa.array([v.tobytes() for v in unit], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * tables, pa.int32()), pa.array(buckets))],
                    names=["vec_id", "digest", "unit", "buckets"])

    return vectors.mapInArrow(emit, "vec_id long, digest binary, unit binary, buckets array<long>")


def _groups(links: np.ndarray) -> np.ndarray:
    """Smallest row reachable from each row of a symmetric link matrix."""
    label = np.arange(len(links))
    while True:
        least = np.minimum(label, np.where(links, label[None, :], len(label)).min(axis=1))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _tile_rows(rows: dict[str, np.ndarray], table: int, cosine: float) -> list[np.ndarray]:
    """Per linked vector of one tile: its id, weight of new links and the id of its group."""
    unit = np.stack([np.frombuffer(u, np.float64) for u in rows["unit"]])
    buckets = np.stack(rows["buckets"])
    links = unit @ unit.T >= cosine
    if rows["low"][0] != rows["high"][0]:
        links &= rows["tile"][:, None] != rows["tile"][None, :]
    np.fill_diagonal(links, False)
    found, other = np.nonzero(links)
    if not len(found):
        return []
    new = np.ones(len(found), bool)
    for start in range(0, len(found), 100_000):
        part = slice(start, start + 100_000)
        new[part] = ~(buckets[found[part], :table] == buckets[other[part], :table]).any(axis=1)
    counts = np.bincount(found, rows["copies"][other] * new, len(unit)).astype(np.int64)
    linked = np.unique(found)
    return [rows["vec_id"][linked], counts[linked], rows["vec_id"][_groups(links)[linked]]]


def _tile_links(meets: DataFrame, cosine: float) -> DataFrame:
    """(vec_id, n, other) from rows that come sorted by tile."""
    columns = ["bucket", "low", "high", "table", "tile", "vec_id", "copies"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def flush(table: pa.Table) -> Iterator[pa.RecordBatch]:
            data = {name: table[name].to_numpy() for name in columns}
            data["unit"] = np.array(table["unit"].to_pylist(), object)
            data["buckets"] = np.array([None] * len(table), object)
            for i, x in enumerate(table["buckets"].to_pylist()):
                data["buckets"][i] = np.array(x)
            change = np.flatnonzero(np.any([np.diff(data[k]) != 0 for k in columns[:3]], axis=0)) + 1
            out = []
            for a, b in zip(np.r_[0, change], np.r_[change, len(table)]):
                if b - a > 1:
                    rows = {name: column[a:b] for name, column in data.items()}
                    out.append(_tile_rows(rows, int(rows["table"][0]), cosine))
            out = [x for x in out if x]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["vec_id", "n", "other"])

        for batch in (b for b in batches if b.num_rows):
            rows = pa.Table.from_batches([*held, batch])
            # The last tile of a batch may go on in the next one.
            earlier = np.flatnonzero(np.any([rows[k].to_numpy() != rows[k][-1].as_py() for k in columns[:3]], axis=0))
            cut = int(earlier[-1]) + 1 if len(earlier) else 0
            if cut:
                yield from flush(rows.slice(0, cut))
            held = rows.slice(cut).to_batches()
        if held:
            yield from flush(pa.Table.from_batches(held))

    return meets.mapInArrow(compare, "vec_id long, n long, other long")


def near_duplicate_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95,
                           tables: int = 40, projections: int = 20, width: float = 2.0, seed: int = 7) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``table`` that has an id.

    n_links: other vectors found at ``cosine`` or above. component_id: the
    smallest id reachable by links. kept: whether the vector is that one.
    Null, empty and zero vectors and those with null or non-finite components
    link with nothing, as do vectors of different lengths. Rows that repeat an
    id are vectors of their own.
    """
    hashed = saved(_hashed(usable_vectors(table, id_col, vector_col), tables, projections, width, seed), "vector-buckets")
    heads = hashed.groupBy("digest").agg(F.min("vec_id").alias("head"), F.count("*").alias("copies"))
    single = hashed.join(heads, "digest").where("vec_id = head").dropDuplicates(["digest"]).select("vec_id", "copies", "unit", "buckets")
    keys = single.select("vec_id", F.posexplode("buckets").alias("table", "bucket"))
    crowded = keys.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select(
        "bucket", F.ceil(F.col("n") / TILE_VECTORS).cast("int").alias("tiles"))
    members = keys.join(crowded, "bucket").withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.col("tiles")).cast("int"))
    meets = (members.select("*", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("with"))
             .select("vec_id", "table", "bucket", "tile", F.least("tile", "with").alias("low"), F.greatest("tile", "with").alias("high"))
             .join(single, "vec_id").repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high"))
    links = saved(_tile_links(meets, cosine), "vector-links")
    counts = links.groupBy(F.col("vec_id").alias("head")).agg(F.sum("n").alias("n"))
    classes = connected_components(links, "vec_id", "other").select(F.col("id").alias("head"), "component_id")
    found = (hashed.select("vec_id", "digest").join(heads, "digest").join(counts, "head", "left").join(classes, "head", "left")
             .groupBy(F.col("vec_id").alias("_vector")).agg(
                 F.max(F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.min(F.coalesce("component_id", "head")).alias("component_id")))
    ids = table.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("vec_id"))
    component = F.coalesce("component_id", "vec_id")
    return ids.join(found, F.col("vec_id") == F.col("_vector"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))

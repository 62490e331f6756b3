"""Reversible line dedup: exact reference counts behind sharded cuckoo filters.

A line's key is the line without surrounding ASCII white space, A-Z lowered.
The index keeps one posting per (key, document) and, from those, the number
of documents and the last document of each key. A cuckoo filter per shard of
keys holds the keys that ``min_docs`` or more documents share. Looking up
lines asks the filters first; only keys that may be shared reach the exact
table, which decides. Documents can be inserted and deleted at any time: the
counts of their keys change, and keys enter or leave the filters.

Keys travel as 128-bit hashes. No step gathers all postings of one key: counts
combine before the shuffle, and filters see each key once.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.llm.storage import saved
from streamtally.llm.texts import text_chunks

KEY = ["key_hi", "key_lo"]
SHARD_KEYS = 500_000
_SLOTS = 4
_KICKS = 500


class CuckooFilter:
    """Set of 64-bit hashes as 16-bit fingerprints, two possible buckets each.

    Answers "maybe" or "no"; an inserted hash is never missed. Equal hashes
    may be inserted once each and removed once each.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def sized(cls, n: int) -> "CuckooFilter":
        buckets = 1 << max(4, (int(n / (0.8 * _SLOTS)) + 1).bit_length())
        return cls(np.zeros((buckets, _SLOTS), np.uint16))

    @classmethod
    def holding(cls, hashes: np.ndarray) -> "CuckooFilter":
        made = cls.sized(len(hashes))
        while not all(made.insert(int(h)) for h in hashes):
            made = cls(np.zeros((2 * len(made.table), _SLOTS), np.uint16))
        return made

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        return cls(np.frombuffer(data, np.uint16).reshape(-1, _SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, hashes: np.ndarray):
        """Fingerprints (never 0) and both buckets; each bucket leads to the other."""
        mask = np.uint64(len(self.table) - 1)
        marks = (hashes >> np.uint64(48)) | np.uint64(1)
        first = hashes & mask
        return marks.astype(np.uint16), first, first ^ (marks * np.uint64(0x5BD1E995) & mask)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(hashes.astype(np.uint64))
        return ((self.table[first] == marks[:, None]) | (self.table[second] == marks[:, None])).any(axis=1)

    def insert(self, value: int) -> bool:
        """False when no room was found; the filter must then be rebuilt larger."""
        marks, first, second = self._places(np.array([value], np.uint64))
        mark, places = int(marks[0]), (int(first[0]), int(second[0]))
        for place in places:
            free = np.flatnonzero(self.table[place] == 0)
            if len(free):
                self.table[place, free[0]] = mark
                return True
        place, mask = places[value & 1], len(self.table) - 1
        for kick in range(_KICKS):
            slot = (mark + kick) % _SLOTS
            mark, self.table[place, slot] = int(self.table[place, slot]), mark
            place ^= mark * 0x5BD1E995 & mask
            free = np.flatnonzero(self.table[place] == 0)
            if len(free):
                self.table[place, free[0]] = mark
                return True
        return False

    def remove(self, value: int) -> bool:
        marks, first, second = self._places(np.array([value], np.uint64))
        for place in (int(first[0]), int(second[0])):
            held = np.flatnonzero(self.table[place] == marks[0])
            if len(held):
                self.table[place, held[0]] = 0
                return True
        return False


@dataclass(frozen=True)
class LineIndex:
    """Postings, exact counts and filters of the lines of a set of documents.

    postings: key_hi, key_lo, doc_id. counts: key_hi, key_lo, n_docs, last_doc.
    filters: shard, filter (keys in ``min_docs`` or more documents).
    """

    postings: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int
    min_chars: int


def _line_hash(line: bytes, min_chars: int) -> bytes | None:
    key = line.strip().lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def _as_longs(digests: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def line_postings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_chars: int = 20) -> DataFrame:
    """One row (key_hi, key_lo, doc_id) per document and distinct key of at least ``min_chars``."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_chunks(batches):
            owners, digests = [], []
            for doc, text in zip(ids, texts):
                found = {_line_hash(line, min_chars) for line in text.split(b"\n")} - {None}
                owners += [doc] * len(found)
                digests += found
            high, low = _as_longs(digests)
            yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(low), pa.array(owners, pa.int64())],
                                             names=[*KEY, "doc_id"])

    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(emit, "key_hi long, key_lo long, doc_id long")


def _counts(postings: DataFrame) -> DataFrame:
    return postings.groupBy(*KEY).agg(F.countDistinct("doc_id").alias("n_docs"), F.max("doc_id").alias("last_doc"))


def _shard(shards: int):
    return F.pmod("key_hi", F.lit(shards)).cast("int")


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                min_docs: int = 3, min_chars: int = 20) -> LineIndex:
    """Index the lines of ``docs``; documents without an id are left out."""
    postings = saved(line_postings(docs, id_col, text_col, min_chars), "line-postings")
    counts = saved(_counts(postings), "line-counts")
    return _with_filters(LineIndex(postings, counts, None, 1, min_docs, min_chars))


def _shards_for(counts: DataFrame) -> int:
    """Number of shards that gives each about ``SHARD_KEYS`` of all keys, shared or not."""
    return 1 + counts.count() // SHARD_KEYS


def _with_filters(index: LineIndex) -> LineIndex:
    """Build every shard's filter from the exact counts."""
    shared = index.counts.where(F.col("n_docs") >= index.min_docs)
    shards = _shards_for(index.counts)

    def build(table: pa.Table) -> pa.Table:
        held = CuckooFilter.holding(table["key_lo"].to_numpy().view(np.uint64))
        return pa.table({"shard": table["shard"][:1], "filter": pa.array([held.to_bytes()], pa.binary())})

    filters = shared.withColumn("shard", _shard(shards)).groupBy("shard").applyInArrow(build, "shard int, filter binary")
    return replace(index, filters=saved(filters, "line-filters"), shards=shards)


def insert_documents(index: LineIndex, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
    """The index with ``docs`` added; a posting that is already there counts once."""
    added = line_postings(docs, id_col, text_col, index.min_chars).join(
        index.postings, [*KEY, "doc_id"], "left_anti").distinct()
    added = saved(added, "line-postings")
    return _updated(index, index.postings.unionByName(added), added)


def delete_documents(index: LineIndex, ids: DataFrame) -> LineIndex:
    """The index without the documents whose ids are the first column of ``ids``."""
    gone = ids.select(F.col(ids.columns[0]).alias("doc_id")).distinct()
    removed = saved(index.postings.join(gone, "doc_id", "left_semi"), "line-postings")
    return _updated(index, index.postings.join(gone, "doc_id", "left_anti"), removed)


def _updated(index: LineIndex, postings: DataFrame, changed: DataFrame) -> LineIndex:
    """Recount the keys of ``changed`` postings and move them into or out of the filters."""
    postings = saved(postings, "line-postings")
    keys = changed.select(*KEY).distinct()
    recounted = saved(_counts(postings.join(keys, KEY, "left_semi")), "line-counts")
    counts = saved(index.counts.join(keys, KEY, "left_anti").unionByName(recounted), "line-counts")
    if _shards_for(counts) > index.shards:
        return _with_filters(replace(index, postings=postings, counts=counts))
    old = index.counts.select(*KEY, (F.col("n_docs") >= index.min_docs).alias("was"))
    new = recounted.select(*KEY, (F.col("n_docs") >= index.min_docs).alias("is"))
    moves = (keys.join(old, KEY, "left").join(new, KEY, "left").na.fill(False, ["was", "is"])
             .where("was != is").withColumn("shard", _shard(index.shards)))

    def move(key: tuple, table: pa.Table, stored: pa.Table) -> pa.Table:
        hashes = table["key_lo"].to_numpy().view(np.uint64)
        enters = np.array(table["is"].to_pylist(), bool)
        held = CuckooFilter.from_bytes(stored["filter"][0].as_py()) if len(stored) else CuckooFilter.sized(len(hashes))
        for value in hashes[~enters]:
            held.remove(int(value))
        if not all(held.insert(int(value)) for value in hashes[enters]):
            held = CuckooFilter(np.zeros((0, _SLOTS), np.uint16))  # full: replaced below from the exact counts
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "filter": pa.array([held.to_bytes()], pa.binary())})

    filters = saved(moves.groupBy("shard").cogroup(index.filters.groupBy("shard"))
                    .applyInArrow(move, "shard int, filter binary"), "line-filters")
    now = replace(index, postings=postings, counts=counts, filters=filters)
    return _with_filters(now) if filters.where(F.length("filter") == 0).limit(1).count() else now


def repeated_lines(index: LineIndex, postings: DataFrame) -> DataFrame:
    """Keys of ``postings`` in ``min_docs`` or more indexed documents, with the last of those.

    The filters reject most keys; the exact counts decide on the others.
    """

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by shard, its filter first; only that filter and one batch of keys are held."""
        held, holder = None, None
        for batch in batches:
            shard, stored = batch.column("shard").to_numpy(), batch.column("filter")
            heads = np.flatnonzero(np.r_[True, np.diff(shard) != 0][:len(shard)])
            for start, end in zip(heads, np.r_[heads[1:], len(shard)]):
                if stored[start].is_valid:
                    held, holder = CuckooFilter.from_bytes(stored[start].as_py()), shard[start]
                    start += 1
                if start < end and holder == shard[start]:
                    keys = batch.slice(start, end - start).select(KEY)
                    yield keys.filter(pa.array(held.may_hold(keys.column("key_lo").to_numpy().view(np.uint64))))

    keys = postings.select(*KEY).distinct().withColumn("shard", _shard(index.shards))
    rows = keys.unionByName(index.filters, allowMissingColumns=True)
    by_shard = rows.repartition("shard").sortWithinPartitions("shard", F.col("filter").isNull())
    maybe = by_shard.mapInArrow(probe, "key_hi long, key_lo long")
    return maybe.join(index.counts.where(F.col("n_docs") >= index.min_docs), KEY).select(*KEY, "last_doc")


def _cut_lines(texts: pa.Array, dropped: pa.Array, min_chars: int) -> pa.Array:
    kept, counts = [], []
    for text, keys in zip(texts.cast(pa.binary()).to_pylist(), dropped.to_pylist()):
        if keys is None:
            kept.append(None)
            counts.append(None)
            continue
        lines, gone = (text or b"").split(b"\n"), set(keys)
        digests = [_line_hash(line, min_chars) for line in lines]
        stay = [line for line, d in zip(lines, digests) if d is None or int.from_bytes(d[8:], "little", signed=True) not in gone]
        kept.append(b"\n".join(stay))
        counts.append(len(lines) - len(stay))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())],
                                      names=["text", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, index: LineIndex | None = None, id_col: str = "doc_id",
                        text_col: str = "text", min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Drop the lines that many documents share, except in the last document holding them.

    Returns every row and column of ``docs`` with ``text_col`` rewritten and
    the column ``line_dedup`` (n_lines, n_dropped) added (a column of that
    name is replaced). A null text counts as one empty line and becomes
    empty. Keys shorter than ``min_chars`` code points always stay. Rows
    without an id stay as they are. ``index`` defaults to one built from
    ``docs``.
    """
    index = index or build_index(docs, id_col, text_col, min_docs, min_chars)
    chars = index.min_chars

    def cut(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        return _cut_lines(texts, dropped, chars)

    cut_udf = F.arrow_udf(cut, T.StructType([T.StructField("text", T.StringType()), T.StructField("n_dropped", T.LongType())]))
    postings = index.postings
    drops = (postings.join(repeated_lines(index, postings), KEY).where("doc_id < last_doc")
             .groupBy(F.col("doc_id").alias("_line_doc")).agg(F.collect_set("key_lo").alias("_line_keys")))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    whole = docs.join(drops, F.col(id_col) == F.col("_line_doc"), "left")
    cut_rows = whole.withColumn("_line_cut", cut_udf(F.when(F.col("_line_keys").isNotNull(), text), F.col("_line_keys")))
    n_lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    return (cut_rows.withColumn("line_dedup", F.struct(n_lines.cast("long").alias("n_lines"),
                                                       F.coalesce("_line_cut.n_dropped", F.lit(0)).cast("long").alias("n_dropped")))
            .withColumn(text_col, F.coalesce("_line_cut.text", text)).drop("_line_doc", "_line_keys", "_line_cut"))

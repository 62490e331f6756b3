"""Substring dedup: remove passages that an earlier document already holds.

Runs of ``window`` successive words are the edges of a de Bruijn graph over
the corpus. A word is removed from a document when some edge covering it also
starts in a document with a smaller id.

1. Compaction. Each edge has an anchor, its least ``gram``-word hash. Successive
   edges with the same anchor form a nonbranching path, which becomes one row:
   anchor, document, start and the edges' hashes. Equal edges have equal
   anchors, so all copies of an edge are in rows of one anchor.
2. Copies of a whole path in one chunk of documents are settled there; only
   the first of them goes on. A passage in a third of all documents therefore
   costs a row per chunk, not per document.
3. Rows meet by anchor, earliest document first. The first document in which
   an edge appears is its source; later ones lose it. Only the distinct edges
   of one anchor are held at a time.
4. The lost runs go back to their documents' coordinates and are cut.

An edge is identified by the 64-bit hash of its anchor with 48 bits of its own.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.llm.texts import WordHashes, ngram_hashes, sliding, text_chunks

_EDGE_BYTES = 6
_PATH = "anchor long, doc long, start int, run int, edges binary"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _path_rows(ids: list, flat: np.ndarray, lengths: np.ndarray, window: int, gram: int) -> pa.RecordBatch:
    """The paths of some documents; a copy of a path in an earlier one of them has no edges left to check."""
    edges = ngram_hashes(flat, window)
    least = sliding(ngram_hashes(flat, gram), window - gram + 1, np.minimum)
    owner = np.repeat(np.arange(len(lengths)), lengths)[:len(edges)]
    inside = np.flatnonzero(np.cumsum(lengths)[owner] - np.arange(len(edges)) >= window)
    edges, least, owner = edges[inside], least[inside], owner[inside]
    heads = np.flatnonzero(np.r_[True, (np.diff(inside) != 1) | (least[1:] != least[:-1])][:len(inside)])
    runs = np.diff(np.r_[heads, len(inside)])
    doc = np.array(ids, np.int64)[owner[heads]]
    start = inside[heads] - (np.cumsum(lengths) - lengths)[owner[heads]]
    # A path's key mixes its edges with their places in it.
    places = (np.arange(len(inside)) - np.repeat(heads, runs)).astype(np.uint64)
    keys = np.add.reduceat(edges * (np.uint64(2) * places + _STEP), heads) if len(heads) else edges
    order = np.lexsort((doc, keys))
    first = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0][:len(order)])
    source = np.empty(len(order), np.int64)
    source[order] = np.repeat(doc[order][first], np.diff(np.r_[first, len(order)]))
    settled = source < doc
    cut = edges.view(np.uint8).reshape(-1, 8)[:, :_EDGE_BYTES]
    sizes = np.where(settled, 0, runs)
    data = pa.py_buffer(cut[np.repeat(~settled, runs)].tobytes())
    offsets = pa.py_buffer(np.r_[0, np.cumsum(sizes * _EDGE_BYTES)].astype(np.int32).tobytes())
    anchors = np.where(settled, doc.view(np.uint64) * _STEP, least[heads])  # settled rows only need to spread
    return pa.RecordBatch.from_arrays(
        [pa.array(anchors.view(np.int64)), pa.array(doc), pa.array(start.astype(np.int32)), pa.array(runs.astype(np.int32)),
         pa.Array.from_buffers(pa.binary(), len(heads), [None, offsets, data])], names=["anchor", "doc", "start", "run", "edges"])


def _lost_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of edges that an earlier document holds, from rows sorted by anchor and document."""
    seen_keys, seen_docs, seen_anchor = np.empty(0, np.uint64), np.empty(0, np.int64), None
    for batch in batches:
        anchor, doc, start, run = (batch.column(i).to_numpy() for i in range(4))
        raw = b"".join(batch.column(4).to_pylist())
        sizes = np.array(pc.binary_length(batch.column(4))) // _EDGE_BYTES
        edges = np.zeros((len(raw) // _EDGE_BYTES, 8), np.uint8)
        edges[:, :_EDGE_BYTES] = np.frombuffer(raw, np.uint8).reshape(-1, _EDGE_BYTES)
        row = np.repeat(np.arange(len(doc)), sizes)
        keys = edges.view(np.uint64).ravel() ^ (anchor.view(np.uint64)[row] * _STEP)
        if seen_anchor is None or not len(anchor) or anchor[0] != seen_anchor:
            seen_keys, seen_docs = seen_keys[:0], seen_docs[:0]
        known = len(seen_keys)
        every, at, back = np.unique(np.r_[seen_keys, keys], return_index=True, return_inverse=True)
        docs = np.r_[seen_docs, doc[row]]
        lost = (docs[at][back] < docs)[known:]
        if len(anchor):
            last = np.r_[np.full(known, anchor[0]), anchor[row]][at] == anchor[-1]
            seen_keys, seen_docs, seen_anchor = every[last], docs[at][last], anchor[-1]
        place = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        row, place = row[lost], place[lost]
        heads = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(place) != 1)][:len(row)])
        whole = np.flatnonzero(sizes == 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[doc[row[heads]], doc[whole]]), pa.array(np.r_[place[heads], start[whole]].astype(np.int32)),
             pa.array(np.r_[np.diff(np.r_[heads, len(row)]), run[whole]].astype(np.int32))], names=["_cut_doc", "start", "run"])


def repeated_runs(texts: DataFrame, window: int = 13, gram: int = 4) -> DataFrame:
    """(_cut_doc, starts, runs): where runs of successive edges begin that an earlier document holds.

    ``texts`` has the columns doc (long) and text (string).
    """

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for ids, chunk in text_chunks(batches):
            words = [text.split() for text in chunk]
            lengths = np.array([len(w) for w in words])
            if lengths.max() >= window:
                yield _path_rows(ids, hashes.of(words), lengths, window, gram)

    rows = texts.where("doc is not null").mapInArrow(paths, _PATH).repartition("anchor").sortWithinPartitions("anchor", "doc")
    lost = rows.mapInArrow(_lost_runs, "_cut_doc long, start int, run int")
    return lost.groupBy("_cut_doc").agg(F.collect_list(F.struct("start", "run")).alias("runs"))


def _cut(texts: pa.Array, runs: pa.Array, window: int) -> pa.Array:
    kept, removed = [], []
    for i, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        if text is None:
            kept.append(None)
            removed.append(None)
            continue
        words = text.split()
        start, run = (column.to_numpy(zero_copy_only=False) for column in runs[i].values.flatten())
        covered = np.zeros(len(words) + 1, np.int64)
        np.add.at(covered, np.minimum(start, len(words)), 1)
        np.add.at(covered, np.minimum(start + run + window - 1, len(words)), -1)
        gone = np.cumsum(covered)[:-1] > 0
        kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g]))
        removed.append(int(gone.sum()))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(removed, pa.int64())],
                                      names=["text", "n_removed"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 13, gram: int = 4) -> DataFrame:
    """Cut every word covered by a ``window``-word run that an earlier document holds.

    Returns every row and column of ``docs``; where words were cut,
    ``text_col`` holds the remaining words joined by one space, elsewhere it
    is unchanged. The column ``n_removed`` is added (a column of that name is
    replaced). Windows are judged on the input. Null and short texts lose
    nothing, nor do rows without an id. ``id_col`` must tell rows apart: rows that
    repeat an id all lose the places found in any of them.
    """
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return _cut(texts, runs, window)

    cut_udf = F.arrow_udf(cut, T.StructType([T.StructField("text", T.StringType()), T.StructField("n_removed", T.LongType())]))
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    joined = docs.join(repeated_runs(texts, window, gram).withColumnRenamed("runs", "_runs"), F.col(id_col) == F.col("_cut_doc"), "left")
    rewritten = joined.withColumn("_cut", cut_udf(F.when(F.col("_runs").isNotNull(), F.col(text_col)), F.col("_runs")))
    return (rewritten.withColumn(text_col, F.coalesce("_cut.text", text_col))
            .withColumn("n_removed", F.coalesce("_cut.n_removed", F.lit(0)).cast("long")).drop("_cut", "_cut_doc", "_runs"))

"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents go in by descending length, each into the open sequence that it
fills best. Where none has room, a new one is opened. For every permitted
length it is worked out how full the documents still to be placed would make
it, and the length that costs least for each word placed is taken. Later
documents may fill it differently, so at the end each sequence shrinks to the
smallest permitted length that holds its contents. Documents longer than every
length are cut.

Looking ahead does not always pay. So the documents are also packed with the
smallest length that holds each opening document, and the cheaper result stays.

Shards of a bounded number of documents are packed side by side; each wastes
at most a few sequences that are not full.
"""

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.storage import saved

SHARD_PIECES = 100_000
LENGTHS = (512, 1024, 2048, 4096, 8192)
_WORD = r"[^\x20\x09-\x0D]+"


def sequence_cost(length: int) -> float:
    """Relative cost of a training sequence: linear layers plus attention."""
    return length + length * length / 32_768


def best_fit(sizes: np.ndarray, lengths: Sequence[int] = LENGTHS) -> tuple[np.ndarray, np.ndarray]:
    """(sequence of each piece, permitted length of each sequence); no piece exceeds the largest length."""
    lengths = sorted(lengths)
    found = [_packed(sizes, lengths, ahead) for ahead in (True, False)]
    return min(found, key=lambda packed: sum(map(sequence_cost, packed[1].tolist())))


def _packed(sizes: np.ndarray, lengths: list[int], look_ahead: bool) -> tuple[np.ndarray, np.ndarray]:
    placed = np.zeros(len(sizes), np.int64)
    room_of: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]
    rooms, filled = 0, []  # bit r of rooms: some open sequence has room for r more
    waiting = np.bincount(sizes, minlength=lengths[-1] + 1).tolist()
    present = sum(1 << size for size, n in enumerate(waiting) if n)  # bit s: some piece of size s waits
    for at in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[at])
        waiting[size] -= 1
        if not waiting[size]:
            present ^= 1 << size
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = room_of[room].pop()
            if not room_of[room]:
                rooms ^= 1 << room
        else:
            allowed = lengths[bisect_left(lengths, size):]
            room = min(allowed, key=lambda n: sequence_cost(n) / (n - _room_left(n - size, waiting, present))) if look_ahead else allowed[0]
            chosen = len(filled)
            filled.append(0)
        placed[at] = chosen
        filled[chosen] += size
        if room > size:
            room_of[room - size].append(chosen)
            rooms |= 1 << room - size
    return placed, np.array([lengths[bisect_left(lengths, n)] for n in filled], np.int64)


def _room_left(room: int, waiting: list[int], present: int) -> int:
    """What stays empty of ``room`` when the largest waiting pieces that fit go in, one size after the other."""
    below = room
    while room and (fits := present & ((1 << min(room, below) + 1) - 1)):
        size = fits.bit_length() - 1
        room -= size * min(waiting[size], room // size)
        below = size - 1
    return room


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """One row per piece: sequence_id, capacity, position, doc_id, first_word, n_words.

    ``position`` is the piece's first place in its sequence. A piece takes its
    words and one separator. Null and empty texts take the separator only.
    Rows without an id, or that repeat one, are packed like others.
    """
    longest = max(lengths) - 1
    words = F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(_WORD)), F.lit(0)).cast("long")
    pieces = saved(docs.select(F.col(id_col).cast("long").alias("doc_id"), words.alias("words")).select(
        "doc_id", "words", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("words") - 1, F.lit(0)), F.lit(longest).cast("long"))).alias("first_word"))
        .select("doc_id", "first_word", F.least(F.col("words") - F.col("first_word"), F.lit(longest)).alias("n_words")), "packing-pieces")
    shards = 1 + pieces.count() // SHARD_PIECES

    def pack(table: pa.Table) -> pa.Table:
        sizes = table["n_words"].to_numpy() + 1
        placed, capacity = best_fit(sizes, lengths)
        order = np.argsort(placed, kind="stable")
        start = np.cumsum(sizes[order]) - sizes[order]
        position = np.empty(len(sizes), np.int64)
        position[order] = start - start[np.searchsorted(placed[order], placed[order])]
        return pa.table({"sequence_id": (table["shard"][0].as_py() << 32) + placed, "capacity": capacity[placed], "position": position,
                         "doc_id": table["doc_id"], "first_word": table["first_word"], "n_words": table["n_words"]})

    shard = F.pmod(F.xxhash64("doc_id", "first_word", "n_words"), F.lit(shards))
    return pieces.withColumn("shard", shard).groupBy("shard").applyInArrow(
        pack, "sequence_id long, capacity long, position long, doc_id long, first_word long, n_words long")


def with_texts(packed: DataFrame, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               name_col: str | None = None, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Add to each packed piece its ``text``: the whole text, or the piece's words of a cut one.

    ``id_col`` must tell the rows of ``docs`` apart, and ``packed`` must be
    made with it and with the same ``lengths``. With ``name_col``, the result's ``doc_id`` is that column of ``docs``.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("_doc"), F.col(name_col or id_col).alias("_name"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    words = F.regexp_extract_all("_text", F.lit(_WORD), F.lit(0))
    longest = max(lengths) - 1
    # A piece of the greatest length may be a whole text, which stays as it is.
    cut = (F.col("first_word") > 0) | ((F.col("n_words") == longest) & (F.regexp_count("_text", F.lit(_WORD)) > longest))
    piece = F.when(cut, F.array_join(F.slice(words, (F.col("first_word") + 1).cast("int"), F.col("n_words").cast("int")), " ")).otherwise(F.col("_text"))
    return packed.join(texts, F.col("doc_id") == F.col("_doc")).withColumns({"text": piece, "doc_id": F.col("_name")}).drop("_doc", "_name", "_text")

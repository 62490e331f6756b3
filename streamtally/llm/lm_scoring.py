"""Log-probabilities of whole texts under a smoothed n-gram backoff automaton.

Training counts every word of the training texts, and every n-gram that occurs
at least ``LEAST`` times, exactly; both grow with the corpus and stay in Spark
tables. Reading a token costs the weights of backing off from the longest
context to the one that knows it, and then the token's log-probability there.
Written as a sum, each n-gram of a text adds a weight of its own, whatever
surrounds it: what it gains over its shorter form (``own``), and what backing
off from it costs the token after it (``back``).

The n-grams that make up at least ``min_share`` of all tokens form the
automaton that every task holds; there are at most 1 / ``min_share`` of them
per order. The weights of all others come by a join on the n-gram. A bit table
of fixed size spares the join most n-grams that training did not keep; the
more it holds, the more it lets through, and the result is the same.

Known words have the discounted share of their count; what the discount frees
is the probability of an unknown word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.storage import Scratch
from streamtally.llm.texts import WordHashes, ngram_hashes, text_chunks

END = np.uint64(0)
DISCOUNT = 0.5
LEAST = 2
_HELD_COUNTS = 3_000_000
_SLICE_TOKENS = 4_000_000
_SLICE_BITS, _SIEVE_BITS = 6, 28


def _counted(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Rows (item, n) of combined counts; large tables are passed on in between."""
    held = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    waiting = 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        items, at = np.unique(np.concatenate(held[0]), return_inverse=True)
        return items, np.bincount(at, np.concatenate(held[1]), len(items)).astype(np.int64)

    def batch(items: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(items.view(np.int64)), pa.array(counts)], names=["item", "n"])

    for part in parts:
        items, counts = np.unique(part, return_counts=True)
        held[0].append(items)
        held[1].append(counts)
        waiting += len(items)
        if waiting > _HELD_COUNTS:
            items, counts = merged()
            if len(items) > _HELD_COUNTS // 2:
                yield batch(items, counts)
                items, counts = items[:0], counts[:0]
            held, waiting = ([items], [counts]), len(items)
    yield batch(*merged())


def _token_hashes(hashes: WordHashes, chunk: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all texts, each text closed by ``END``, and the number of tokens per text."""
    words = [text.lower().split() for text in chunk]
    lengths = np.array([len(w) for w in words])
    return np.insert(hashes.of(words), np.cumsum(lengths), END), lengths + 1


def _grams(tokens: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per size from 1 to ``order``: the hash at every position, and the positions whose n-gram is in one text.

    The hash of an n-gram is made of those of its first and its last n - 1 words.
    """
    items, inside = tokens, np.ones(len(tokens), bool)
    for size in range(1, order + 1):
        yield items, np.flatnonzero(inside)
        items, inside = ngram_hashes(items, 2), inside[:-1] & (tokens[size - 1:-1] != END)


@dataclass(frozen=True)
class BackoffAutomaton:
    """words: sorted hashes of the frequent words, with their counts.

    items: sorted hashes of the frequent n-grams of all sizes, with the log10
    weights ``own`` and ``back``.
    """

    words: np.ndarray
    counts: np.ndarray
    items: np.ndarray
    own: np.ndarray
    back: np.ndarray
    order: int

    def log10(self, codes: list[int]) -> float:
        """Log-probability of words by their number in ``words`` from 1; a rare word (0) adds the weights of backing off only."""
        tokens = np.r_[np.uint64(1), self.words][np.array(codes, np.int64)]
        total = 0.0
        for size, (grams, inside) in enumerate(_grams(tokens, self.order), 1):
            at = _places(self.items, grams[inside])
            followed = inside + size < len(tokens)
            total += self.own[at[at >= 0]].sum() + self.back[at[(at >= 0) & followed]].sum()
        return float(total)


def _places(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Index of each value in a sorted table, -1 where it is missing."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


def _slices(tokens: int) -> int:
    return tokens // _SLICE_TOKENS + 1


def _packed(columns: list[np.ndarray]) -> bytes:
    """Numbers of 64 bits by column and byte, compressed; the first column ascends and is written as differences."""
    first = np.diff(columns[0], prepend=np.uint64(0))
    return pa.Codec("zstd", 1).compress(np.stack([first, *columns[1:]]).view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1).tobytes(), asbytes=True)


def _dealt(items: np.ndarray, slices: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Slices of ``items``, and the positions of the items in each, ascending."""
    part = (items.view(np.int64) % slices).astype(np.min_scalar_type(slices))
    by_slice = np.argsort(part, kind="stable")
    found, starts = np.unique(part[by_slice], return_index=True)
    return found.astype(np.int32), np.split(by_slice, starts[1:])


def _unpacked(data: bytes, width: int, rows: int) -> np.ndarray:
    planes = np.frombuffer(pa.Codec("zstd").decompress(data, width * rows * 8, asbytes=True), np.uint8).reshape(width, 8, rows)
    columns = planes.transpose(0, 2, 1).copy().view(np.uint64)[..., 0]
    columns[0] = np.cumsum(columns[0])
    return columns


def _gram_counts(texts: DataFrame, order: int, frequent: np.ndarray, total: int) -> DataFrame:
    """(size, first, last, n, item) of every n-gram of 2 to ``order`` words with at least ``LEAST`` occurrences.

    Tasks send the distinct n-grams of each chunk of texts as packed lists of
    words, one list for each slice of the n-grams. A word of ``frequent``
    (``END``, then the most frequent first) is written as its place there, any
    other as its hash.
    The number of slices grows with ``total``, the number of tokens.
    """
    slices = _slices(total)
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, places = WordHashes(), np.argsort(shared.value)
        ordered = shared.value[places]
        for _, chunk in text_chunks(batches):
            tokens = _token_hashes(hashes, chunk)[0]
            words, numbers = np.unique(tokens, return_inverse=True)
            at = _places(ordered, words)
            codes = np.where(at >= 0, places[at].astype(np.uint64), words)
            by_code = np.argsort(codes)
            rank = np.empty(len(words), np.uint64)
            rank[by_code] = np.arange(len(words), dtype=np.uint64)
            codes, numbers = codes[by_code], rank[numbers]
            # Numbers of the n-grams of one size ascend with their words, so that those of the next size do too.
            grams, shorter, parts = numbers, [np.arange(len(words))], np.arange(len(tokens))
            for size, (items, inside) in enumerate(_grams(tokens, order), 1):
                if size == 1:
                    continue
                keys = grams[np.searchsorted(parts, inside)] << np.uint64(32) | numbers[inside + size - 1]
                keys, first, grams, n = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
                grams, parts = grams.astype(np.uint64), inside
                before = (keys >> np.uint64(32)).astype(np.int64)
                shorter = [*(column[before] for column in shorter), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)]
                found, lists = _dealt(items[inside[first]], slices)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(np.full(len(found), size, np.int32)), pa.array([len(rows) for rows in lists], pa.int32()),
                     pa.array([_packed([*(codes[column[rows]] for column in shorter), n[rows].astype(np.uint64)]) for rows in lists], pa.binary())],
                    names=["slice", "size", "rows", "grams"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, frequent = key[1].as_py(), shared.value
        parts: list[list[np.ndarray]] = []
        for batch in batches:
            for rows, data in zip(batch.column("rows").to_pylist(), batch.column("grams").to_pylist()):
                *words, n = _unpacked(data, size + 1, rows)
                for column in words:
                    known = column < len(frequent)
                    column[known] = frequent[column[known].astype(np.int64)]
                while len(words) > 2:
                    words = [_joined(a, b) for a, b in zip(words, words[1:])]
                parts.append([*words, n])
        first, last, n = map(np.concatenate, zip(*parts))
        items = _joined(first, last)
        by_item = np.argsort(items)
        starts = np.flatnonzero(np.diff(items[by_item], prepend=~items[by_item[:1]]))
        sums = np.add.reduceat(n[by_item], starts).astype(np.int64)
        kept = by_item[starts[sums >= LEAST]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(kept), size, np.int32)), *(pa.array(column[kept].view(np.int64)) for column in (first, last)),
             pa.array(sums[sums >= LEAST]), pa.array(items[kept].view(np.int64))], names=["size", "first", "last", "n", "item"])

    packed = texts.mapInArrow(emit, "slice int, size int, rows int, grams binary").repartition(2 * slices * max(order - 1, 1), "slice", "size")
    return packed.groupBy("slice", "size").applyInArrow(add, "size int, first long, last long, n long, item long")


def _joined(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of n-grams from those of their first and their last n - 1 words."""
    return ngram_hashes(np.stack([first, last], axis=1).ravel(), 2)[::2]


def _sieve(items: DataFrame) -> np.ndarray:
    """Bits set at the leading ``_SIEVE_BITS`` bits of each item; each slice of them is filled by one task."""
    width = 1 << (_SIEVE_BITS - _SLICE_BITS)

    def fill(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(width, bool)
        for batch in batches:
            bits[batch.column("place").to_numpy() % width] = True
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(bits).tobytes()], pa.binary())], names=["slice", "bits"])

    places = items.select(F.shiftrightunsigned("item", 64 - _SIEVE_BITS).cast("int").alias("place"))
    slices = places.withColumn("slice", F.shiftright("place", _SIEVE_BITS - _SLICE_BITS)).groupBy("slice").applyInArrow(fill, "slice int, bits binary")
    table = np.zeros((1 << _SLICE_BITS, width // 8), np.uint8)
    for row in slices.collect():
        table[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def _passes(sieve: np.ndarray, items: np.ndarray) -> np.ndarray:
    place = (items >> np.uint64(64 - _SIEVE_BITS)).astype(np.int64)
    return (sieve[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)


@dataclass(frozen=True)
class LanguageModel:
    """weights: (size, item, n, own, back) of every training word and every n-gram that is kept.

    tokens and distinct: totals of the words. sieve: bits of the n-grams
    outside the automaton.
    """

    weights: DataFrame
    tokens: int
    distinct: int
    discount: float
    automaton: BackoffAutomaton
    sieve: np.ndarray


def train(texts: DataFrame, text_col: str = "text", order: int = 3, min_share: float = 1e-6) -> LanguageModel:
    """Learn from every text of ``texts`` (null: empty); ``order`` is the longest n-gram's number of words.

    Words and n-grams of at least ``min_share`` of all tokens go into the
    automaton; this decides where a weight is looked up, not what it is. An
    empty table gives a model that knows no word.
    """
    rows = texts.select(F.lit(0).alias("row"), F.col(text_col).cast("string").alias("text"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        return _counted(_token_hashes(hashes, chunk)[0] for _, chunk in text_chunks(batches))

    scratch = Scratch(texts.sparkSession)
    counts = scratch.saved(rows.mapInArrow(words, "item long, n long").groupBy("item").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct, once, twice = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    discount = max(once, 1) / (max(once, 1) + 2 * max(twice, 1))
    frequent = F.col("n") >= max(1.0, min_share * total)
    common = counts.where(frequent).toPandas().sort_values("n", ascending=False)["item"].to_numpy(np.int64).view(np.uint64)
    grams = scratch.saved(_gram_counts(rows, order, np.r_[END, common[common != END]], total), "gram-counts")
    weights = _weights(scratch, counts, grams, order, total, discount)
    table = weights.where(frequent).toPandas()
    table["item"] = table["item"].to_numpy(np.int64).view(np.uint64)
    table = table.sort_values("item")
    single = table[table["size"] == 1]
    automaton = BackoffAutomaton(single["item"].to_numpy(), single["n"].to_numpy(), *(table[name].to_numpy() for name in ("item", "own", "back")), order)
    return LanguageModel(weights, total, distinct, discount, automaton, _sieve(weights.where(~frequent & (F.col("size") > 1))))


def _weights(scratch: Scratch, counts: DataFrame, grams: DataFrame, order: int, total: int, discount: float) -> DataFrame:
    """(size, item, n, own, back) of words and n-grams, from the words up; removes ``counts`` and ``grams``."""
    table = counts
    shorter = counts.select("item", "n", ((F.col("n") - discount) / max(total, 1)).alias("p")).withColumn("own", F.log10("p"))
    done = []
    for size in range(2, order + 1):
        before = shorter.select(F.col("item").alias("first"), F.col("n").alias("n_first"))
        lower = shorter.select(F.col("item").alias("last"), F.col("p").alias("p_last"))
        longer = scratch.saved(grams.where(F.col("size") == size).join(before, "first").join(lower, "last")
                               .select("item", "first", "n", ((F.col("n") - DISCOUNT) / F.col("n_first")).alias("p"), "p_last"), "gram-shares")
        if size == order:
            scratch.remove(grams)
        left = [F.greatest(1 - F.sum(p), F.lit(1e-9)) for p in ("p", "p_last")]
        backs = scratch.saved(longer.groupBy("first").agg(F.log10(left[0] / left[1]).alias("back")), "gram-contexts")
        done.append(scratch.saved(shorter.join(backs.withColumnRenamed("first", "item"), "item", "left")
                                  .select(F.lit(size - 1).alias("size"), "item", "n", "own", F.coalesce("back", F.lit(0.0)).alias("back")), "gram-weights"))
        scratch.remove(table)
        table = shorter = scratch.saved(longer.join(backs, "first").select("item", "n", "p", (F.log10(F.col("p") / F.col("p_last")) - F.col("back")).alias("own")), "gram-weights")
        scratch.remove(longer, backs)
    done.append(shorter.select(F.lit(order).alias("size"), "item", "n", "own", F.lit(0.0).alias("back")))
    return reduce(DataFrame.unionByName, done)


def score(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score each text of ``docs`` (null: empty, which is one end token).

    Returns one row per row of ``docs``, repeated ids included: doc_id,
    n_tokens, n_known (tokens seen in training), base_score (every word with
    0.5 added to its count, no context) and score (the automaton's log10
    probability).
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.automaton, model.sieve))
    total, distinct, discount = model.tokens, model.distinct, model.discount
    norm = total + 0.5 * (distinct + 1)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (automaton, sieve), hashes = shared.value, WordHashes()
        base = np.r_[np.log10((automaton.counts + 0.5) / norm), 0.0]
        weight = np.r_[automaton.own + automaton.back, 0.0]  # each text ends with END, which nothing follows
        for rows, chunk in text_chunks(batches):
            tokens, lengths = _token_hashes(hashes, chunk)
            number = np.array([row["number"] for row in rows], np.int64)
            owner = np.repeat(np.arange(len(chunk)), lengths)
            known = _places(automaton.words, tokens)
            scores = np.zeros(len(chunk))
            for size, (grams, inside) in enumerate(_grams(tokens, automaton.order), 1):
                items = grams[inside]
                at = _places(automaton.items, items)
                scores += np.bincount(owner[inside], weight[at], len(chunk))
                rare = np.flatnonzero(at < 0)
                rare = rare if size == 1 else rare[_passes(sieve, items[rare])]
                if len(rare):
                    asked, numbers = items[rare], number[owner[inside[rare]]].view(np.uint64)
                    found, lists = _dealt(asked, slices)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found), pa.array(np.full(len(found), size == 1)), pa.array([len(part) for part in lists], pa.int32()),
                         pa.array([_packed([numbers[part], asked[part]]) for part in lists], pa.binary()), pa.nulls(len(found), pa.list_(sums))], names=names)
            texts = pa.StructArray.from_arrays(
                [pa.array(number), pa.array([row["doc_id"] for row in rows], pa.int64()), pa.array(lengths), pa.array(np.bincount(owner, known >= 0, len(chunk)).astype(np.int64)),
                 pa.array(np.bincount(owner, base[known], len(chunk))), pa.array(scores)], fields=list(sums))
            yield pa.RecordBatch.from_arrays([pa.array([int(number[0] % slices)], pa.int32()), pa.array([False]), pa.array([0], pa.int32()), pa.nulls(1, pa.binary()),
                                              pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts)], names=names)

    def weigh(key: tuple, walked: pa.Table, known: pa.Table) -> pa.Table:
        """Sums of each text over the n-grams of one slice, and the texts' own rows that came with it."""
        tables = {}
        for is_word, missing in ((True, unseen), (False, 0.0)):
            part = known.filter(pc.equal(known["is_word"], is_word))
            items = part["item"].to_numpy().view(np.uint64)
            by_item = np.argsort(items)
            base = np.log10((part["n"].to_numpy()[by_item] + 0.5) / norm) if is_word else np.zeros(len(items))
            tables[is_word] = items[by_item], np.r_[base, np.log10(0.5 / norm) if is_word else 0.0], np.r_[part["weight"].to_numpy()[by_item], missing]
        parts = [pa.Table.from_batches([pa.RecordBatch.from_struct_array(texts.values)]) for texts in walked["texts"] if texts.is_valid]
        for is_word, rows, data in zip(*(walked[name].to_pylist() for name in ("is_word", "rows", "asked"))):
            if data is not None:
                numbers, asked = _unpacked(data, 2, rows)
                items, base, weight = tables[is_word]
                at = _places(items, asked)
                starts = np.flatnonzero(np.diff(numbers, prepend=~numbers[:1]))
                n_known = np.add.reduceat((at >= 0).astype(np.int64), starts) if is_word else np.zeros(len(starts), np.int64)
                parts.append(pa.Table.from_arrays(
                    [pa.array(numbers[starts].view(np.int64)), pa.nulls(len(starts), pa.int64()), pa.nulls(len(starts), pa.int64()), pa.array(n_known),
                     pa.array(np.add.reduceat(base[at], starts)), pa.array(np.add.reduceat(weight[at], starts))], schema=pa.schema(list(sums))))
        return pa.concat_tables(parts) if parts else pa.schema(list(sums)).empty_table()

    names = ["slice", "is_word", "rows", "asked", "texts"]
    slices = _slices(total)
    unseen = float(np.log10(max(discount * distinct, 0.5) / max(total, 1)))
    sums = pa.struct([("number", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("score", pa.float64())])
    columns = "number long, doc_id long, n_tokens long, n_known long, base double, score double"
    # The number tells rows apart that repeat an id; texts are read once, so it need not be stable.
    numbered = docs.select(F.struct(F.monotonically_increasing_id().alias("number"), F.col(id_col).cast("long").alias("doc_id")),
                           F.col(text_col).cast("string"))
    walked = numbered.mapInArrow(walk, f"slice int, is_word boolean, rows int, asked binary, texts array<struct<{columns.replace(' ', ': ').replace(',: ', ', ')}>>")
    known = model.weights.select(F.pmod("item", F.lit(slices)).cast("int").alias("slice"), "item", (F.col("size") == 1).alias("is_word"), "n",
                                 (F.col("own") + F.col("back")).alias("weight"))
    groups = [side.repartition(2 * slices, "slice").groupBy("slice") for side in (walked, known)]
    parts = groups[0].cogroup(groups[1]).applyInArrow(weigh, columns)
    return parts.groupBy("number").agg(F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
                                       F.sum("base").alias("base_score"), F.sum("score").alias("score")).drop("number")

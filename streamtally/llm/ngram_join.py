"""N-gram Jaccard join: documents whose word-shingle sets are nearly equal.

1. A fixed-size table counts words by hash slot over all documents. A
   shingle ranks by its rarest word. Any order gives the same links; this one
   fills the prefixes with shingles that hardly ever meet by chance.
2. Documents with equal sets collapse into one. Of each set, the rarest
   shingles form the prefix: two sets above the threshold share a prefix
   shingle, and their sizes differ by at most the threshold. A long text holds
   many phrases that others use too, so the shingles of large sets are dealt
   into blocks by hash, and whole blocks take the place of shingles: a
   differing shingle spoils one block, so near-copies still share some, while
   texts that only share phrases hardly ever share a block.
3. Sets with the same prefix and size form a group. Groups that share a prefix
   shingle with few others pair up, and a pair stays only if it shares as many
   prefix shingles as its sizes demand, so chance meetings go. Groups that
   share one with many others are chained in order of size while the next one
   is near enough in size: one row per member, not per pair. A pair that meets
   in any long list is in one chain, so the count over short lists is exact
   for all others.
4. Paired and chained groups are expanded into families. A family is compared in tiles
   of bounded size, with exact intersections, and each tile returns only a
   spanning forest of its links.
5. Links give the components.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from streamtally.llm.components import connected_components
from streamtally.llm.storage import saved, summed_array
from streamtally.llm.texts import WordHashes, ngram_hashes, sliding, text_chunks

ORDER_SLOTS = 1 << 20
TILE_SHINGLES = 400_000
SHORT_LIST = 16
BLOCKS_FROM = 1024
_MIN_BLOCK_PERCENT = 75


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` words; a shorter text is one shingle, no words none."""
    if 0 < len(words) < n:
        return ngram_hashes(np.r_[words, np.uint64(len(words))], len(words) + 1)
    return ngram_hashes(words, n)


def _word_counts(texts: DataFrame) -> np.ndarray:
    """Number of words per hash slot over all documents: a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total, hashes = np.zeros(ORDER_SLOTS, np.int64), WordHashes()
        for _, chunk in text_chunks(batches):
            words = hashes.of([text.lower().split() for text in chunk])
            total += np.bincount((words % np.uint64(ORDER_SLOTS)).astype(np.int64), minlength=ORDER_SLOTS)
        return total

    return summed_array(texts, ORDER_SLOTS, count, np.uint32)


def _most_differing(size: int, percent: int) -> int:
    """Shingles that a set of ``size`` and any other above the threshold can differ in."""
    return (100 - percent) * size // percent


def _size_class(size: int, percent: int) -> int:
    """Power of two that ``size`` reaches, which sets the number of blocks; 0: shingles stand alone."""
    return size.bit_length() if size >= BLOCKS_FROM and percent >= _MIN_BLOCK_PERCENT else 0


def _prefix(found: np.ndarray, rarest: np.ndarray, percent: int) -> np.ndarray:
    """Rarest shingles or blocks of a set, of which any other set above the threshold has one too.

    A pair is dealt into the blocks of its larger set, so a set that a larger
    class can reach has a prefix for that class as well.
    """
    size, parts = len(found), []
    for kind in sorted({_size_class(size, percent), _size_class(100 * size // percent, percent)}):
        if not kind:
            keep = size - -(-percent * size // 100) + 1 if size else 0
            parts.append(found[np.lexsort((found, rarest))[:keep]])
            continue
        n_blocks = 3 * _most_differing(1 << kind, percent) // 2 + 1
        block = found % np.uint64(n_blocks)
        order = np.argsort(block, kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(block[order]) != 0])
        items = ngram_hashes(np.c_[np.add.reduceat(found[order], starts), np.full(len(starts), kind, np.uint64)].ravel(), 2)[::2]
        alone = np.diff(np.r_[starts, size]) == 1
        parts.append(items[np.lexsort((items, np.minimum.reduceat(rarest[order], starts), alone))[:_most_differing(size, percent) + 1]])
    return np.concatenate(parts)


def _prefixes(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: set size, digests of the set and of its prefix, and the prefix (rarest shingles)."""
    slots = texts.sparkSession.sparkContext.broadcast(_word_counts(texts))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = WordHashes(), slots.value
        for ids, chunk in text_chunks(batches):
            sizes, digests, groups, prefixes, seen = [], [], [], [], set()
            for text in chunk:
                words = hashes.of([text.lower().split()])
                found, at = np.unique(shingles(words, n), return_index=True)
                rarest = sliding(counts[(words % np.uint64(ORDER_SLOTS)).astype(np.int64)], min(n, len(words)) or 1, np.minimum)
                prefix = _prefix(found, rarest[at], percent)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                groups.append(xxhash.xxh3_128_digest(prefix.tobytes(), seed=len(found)))
                # Of the texts here with the same prefix and size, the first one speaks for the group.
                prefixes.append((found[:0] if groups[-1] in seen else prefix).view(np.int64))
                seen.add(groups[-1])
            lengths = np.r_[0, np.cumsum([len(p) for p in prefixes])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(groups, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(np.concatenate(prefixes)))],
                names=["doc", "n_shingles", "digest", "prefix_group", "prefix"])

    return texts.mapInArrow(emit, "doc long, n_shingles long, digest binary, prefix_group binary, prefix array<long>")


def _by_size() -> WindowSpec:
    return Window.partitionBy("shingle").orderBy("n_shingles", "prefix_set")


def _short_list_pairs(met: DataFrame, percent: int) -> DataFrame:
    """(prefix_set, before): pairs with enough common prefix shingles for the threshold.

    Of the set whose prefix ends first, all but the prefix may be common:
    size - prefix + shared >= needed overlap. The larger set asks for least.
    Of blocks, all but one for each differing shingle are common; there the
    smaller set asks for least.
    """
    smaller = F.array(*[F.lag(F.struct("prefix_set", "n_shingles"), k).over(_by_size()) for k in range(1, SHORT_LIST)])
    pairs = met.select("prefix_set", "n_shingles", smaller.alias("smaller")).select(
        "prefix_set", "n_shingles", F.explode("smaller").alias("other")).where(f"100 * other.n_shingles >= {percent} * n_shingles")
    shared = pairs.groupBy("prefix_set", "n_shingles", F.col("other.prefix_set").alias("before"), F.col("other.n_shingles").alias("size")).count()
    overlap = F.ceil(F.lit(percent) * (F.col("n_shingles") + F.col("size")) / (100 + percent) - 1e-9)
    alone = overlap - F.ceil(F.lit(percent) * F.col("n_shingles") / 100 - 1e-9)
    blocks = F.floor(F.lit(100 - percent) * F.col("size") / percent + 1e-9) - (F.col("n_shingles") + F.col("size") - 2 * overlap)
    in_blocks = F.lit(percent >= _MIN_BLOCK_PERCENT) & (F.col("n_shingles") >= BLOCKS_FROM)
    return shared.where(F.col("count") > F.when(in_blocks, blocks).otherwise(alone)).select("prefix_set", "before")


def _long_list_chains(met: DataFrame, percent: int) -> DataFrame:
    """(prefix_set, before): each group with the first one of its chain of like-sized sets."""
    smaller = F.coalesce(F.lag("n_shingles").over(_by_size()), F.lit(0))
    # A chain links to its first member, so that a long one is a star at once.
    heads_chain = F.lit(100) * smaller < F.lit(percent) * F.col("n_shingles")
    chained = met.withColumn("head", F.when(heads_chain, F.col("prefix_set")))
    return chained.select("prefix_set", F.last("head", ignorenulls=True).over(
        _by_size().rowsBetween(Window.unboundedPreceding, 0)).alias("before")).where("prefix_set != before")


def _families(filled: DataFrame, percent: int) -> DataFrame:
    """(doc, family, tiles): the first document of each set, by groups that may reach the threshold."""
    grouped = filled.withColumn("prefix_set", F.xxhash64("prefix_group"))
    # However many copies a document has, its group stands once in each list; the lists are dealt by shingle already.
    listed = grouped.select("prefix_set", "n_shingles", F.explode("prefix").alias("shingle")).repartition("shingle").distinct()
    met = listed.withColumn("listed", F.count("*").over(Window.partitionBy("shingle"))).where("listed > 1")
    near = _short_list_pairs(met.where(F.col("listed") <= SHORT_LIST), percent).unionByName(
        _long_list_chains(met.where(F.col("listed") > SHORT_LIST), percent))
    chains = connected_components(near, "prefix_set", "before").select(F.col("id").alias("prefix_set"), F.col("component_id").alias("chain"))
    sets = grouped.groupBy("digest").agg(F.min("doc").alias("doc"), F.first("n_shingles").alias("n_shingles"), F.first("prefix_set").alias("prefix_set"))
    families = saved(sets.join(chains, "prefix_set", "left").select("doc", F.coalesce("chain", "prefix_set").alias("family"), "n_shingles"), "ngram-families")
    tiles = families.groupBy("family").agg(F.ceil(F.sum("n_shingles") / TILE_SHINGLES).cast("int").alias("tiles"), F.count("*").alias("n")).where("n > 1")
    return families.join(tiles, "family").select("doc", "family", "tiles")


def _forest(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> Iterator[tuple[int, int]]:
    """Links of a spanning forest among sets (or between two lists of sets) at the threshold."""
    sets = left + (right or [])
    sizes = np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    first = np.flatnonzero(np.r_[True, flat[1:] != flat[:-1]])
    at = np.empty(len(flat), np.int64)
    at[order] = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(flat)]))
    bounds, starts = np.r_[first, len(flat)], np.r_[0, np.cumsum(sizes)]
    root = np.arange(len(sets))
    for i in range(len(left)):
        rows = at[starts[i]:starts[i + 1]]
        low, length = bounds[rows], bounds[rows + 1] - bounds[rows]
        if length.sum() == len(rows):
            continue
        steps = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        common = np.bincount(owner[np.repeat(low, length) + steps], minlength=len(sets))
        linked = 100 * common >= percent * (sizes + sizes[i] - common)
        linked[:i + 1 if right is None else len(left)] = False
        for j in np.flatnonzero(linked & (root != root[i])):
            if root[j] != root[i]:
                yield i, int(j)
                root[root == root[j]] = root[i]


def _family_links(texts: DataFrame, families: DataFrame, n: int, percent: int) -> DataFrame:
    """(doc, other): links that connect the members of each family, found tile by tile."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [np.unique(shingles(hashes.of([(t or "").encode().lower().split()]), n)).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), batch.column(3), pa.array(sets, pa.binary())],
                                             names=["doc", "family", "tiles", "shingles"])

    # The same join at every size: families grow with the corpus.
    members = (texts.join(families.hint("shuffle_merge"), "doc").select("doc", "text", "family", "tiles")
               .mapInArrow(read, "doc long, family long, tiles int, shingles binary"))
    dealt = members.withColumn("tile", F.pmod(F.xxhash64("doc"), F.col("tiles")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    meets = dealt.select("doc", "family", "shingles", "tile", other).select(
        "doc", "family", "shingles", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        docs, tile = table["doc"].to_numpy(), table["tile"].to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"].combine_chunks()]
        one = np.flatnonzero(tile == key[1].as_py())
        two = np.flatnonzero(tile != key[1].as_py())
        order = np.r_[one, two]
        found = []
        if key[1].as_py() == key[2].as_py() or len(two):
            found = list(_forest([sets[i] for i in one], [sets[i] for i in two] if len(two) else None, percent))
        return pa.table({"doc": pa.array([docs[order[a]] for a, _ in found], pa.int64()),
                         "other": pa.array([docs[order[b]] for _, b in found], pa.int64())})

    return meets.groupBy("family", "low", "high").applyInArrow(compare, "doc long, other long")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each document of ``docs``.

    Two documents link when their sets of ``n``-word shingles (A-Z lowered)
    have a Jaccard similarity of at least ``percent`` / 100. ``component_id``
    is the smallest id reachable by links. A text of fewer than ``n`` words is
    one shingle; null and empty texts have none and link with nothing. Rows
    without an id are left out; rows that repeat an id each get a row.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    found = saved(_prefixes(texts, n, percent), "ngram-prefixes")
    filled = found.where("n_shingles > 0")
    links = _family_links(texts, _families(filled, percent), n, percent)
    classes = connected_components(links, "doc", "other").select(F.col("id").alias("head"), "component_id")
    heads = filled.groupBy("digest").agg(F.min("doc").alias("head")).join(classes, "head", "left").select(
        F.col("digest").alias("set"), F.coalesce("component_id", "head").alias("component_id"))
    return (found.drop("prefix", "prefix_group").join(heads, (F.col("digest") == F.col("set")) & (F.col("n_shingles") > 0), "left")
            .select(F.col("doc").alias("doc_id"), "n_shingles", F.coalesce("component_id", "doc").alias("component_id")))

"""Known words that are one edit away from a given word.

Comparing every pair of words is avoided by keys that two words share when a
single character was inserted, deleted or replaced. A word is cut into up to
``PARTS`` parts; each of its keys leaves one part out. An edit touches one
part only, so the key without it is shared by both words. Known words get the keys
for their own length and for one character less and more. What shares a key is
then compared exactly. The number of keys does not grow with the word's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 8


def _keys(word: Column, length: Column) -> Column:
    """Keys of ``word`` taken as a word that had ``length`` characters before an edit."""
    parts = F.greatest(F.least(length, F.lit(PARTS)), F.lit(1))

    def without(part: Column) -> Column:
        start = F.floor(part * length / parts).cast("int")
        end = F.floor((part + 1) * length / parts).cast("int")
        return F.xxhash64(length, part, F.left(word, start), F.right(word, length - end))

    return F.transform(F.sequence(F.lit(0), parts - 1), without)


def one_edit_suggestions(words: DataFrame, known: DataFrame, word: str = "word", count: str = "count") -> DataFrame:
    """Append ``suggestion`` and its ``count``: the most counted known word one edit away.

    One edit inserts, deletes or replaces one code point; case and Unicode
    form matter. Of equal counts the smallest word in UTF-8 byte order wins. A
    word without such a neighbour gets nulls, as does a null word. ``known``
    holds one row per word; null words in it are ignored.
    """
    asked = words.where(F.col(word).isNotNull()).select(F.col(word).alias("_asked")).distinct()
    asked = asked.withColumn("_key", F.explode(_keys(F.col("_asked"), F.length("_asked"))))
    lengths = F.filter(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda change: F.length("_known") + change), lambda n: n >= 0)
    listed = (known.where(F.col(word).isNotNull()).select(F.col(word).alias("_known"), F.col(count).alias("_count"))
              .withColumn("_key", F.explode(F.array_distinct(F.flatten(F.transform(lengths, lambda n: _keys(F.col("_known"), n)))))))
    best = (asked.join(listed, "_key").where(F.levenshtein("_asked", "_known", 1) == 1)
            .groupBy("_asked").agg(F.min(F.struct((-F.col("_count")).alias("less"), "_known", "_count")).alias("_best")))
    return words.join(best, words[word] == best["_asked"], "left").select(
        *[words[c] for c in words.columns], F.col("_best._known").alias("suggestion"), F.col("_best._count").alias(count))

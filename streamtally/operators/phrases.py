"""The phrases that occur in most texts, found length by length.

No text holds a phrase without holding its parts, so a phrase can only reach
the top k when the phrase without its last word and the one without its first
word were both held by as many texts as the k-th best so far. Longer phrases
are counted only where that is so. Phrases of two words are counted in full;
of the others few are left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.text import split_words
from streamtally.session import new_run_dir


def top_phrases(texts: DataFrame, ids: Sequence[str], text_col: str, k: int, longest: int = 4,
                excluded: DataFrame | None = None) -> DataFrame:
    """(phrase, texts): the ``k`` phrases of two to ``longest`` words that most texts hold.

    Words are split on single spaces, and no word of a phrase is empty. A
    text counts once for a phrase however often it holds it; ``ids`` tell texts
    apart. Phrases in ``excluded`` (one column) are left out. Equal
    counts are ordered by phrase in UTF-8 byte order.
    """
    spark = texts.sparkSession
    folder = new_run_dir(spark, "top_phrases")

    def stored(df: DataFrame, name: str) -> DataFrame:
        # A stored table has a known size, by which Spark picks how to join it.
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    words = split_words(text_col)
    # Each word beside the next one; the last has none, which leaves its pair null.
    pairs = F.transform(F.arrays_zip(words.alias("a"), F.slice(words, F.lit(2), F.size(words)).alias("b")),
                        lambda two: F.when((two["a"] != "") & (two["b"] != ""), F.concat(two["a"], F.lit(" "), two["b"])))
    held = texts.select(*ids, pairs.alias("_phrases"))
    # Each text's repeats are dropped inside the text, before any shuffle. The
    # outer forms keep Spark from building the pairs a second time to test for empty lists.
    counted = held.select(F.explode_outer(F.array_distinct("_phrases")).alias("phrase"))
    places = held.select(*ids, F.posexplode_outer("_phrases").alias("_pos", "phrase"))
    best = None
    for length in range(2, longest + 1):
        counts = stored(counted.where("phrase is not null").groupBy("phrase").agg(F.count(F.lit(1)).alias("texts")), f"counts-{length}")
        fresh = counts if excluded is None else counts.join(excluded.toDF("phrase"), "phrase", "left_anti")
        best = stored((fresh if best is None else best.unionByName(fresh)).orderBy(F.desc("texts"), "phrase").limit(k), f"best-{length}")
        found = best.agg(F.count(F.lit(1)).alias("n"), F.min("texts").alias("least")).first()
        if length < longest:
            enough = found["least"] if found["n"] == k else 1
            frequent = stored(counts.where(F.col("texts") >= enough).select("phrase"), f"frequent-{length}")
            places = stored(_longer(places.join(frequent, "phrase", "left_semi"), ids), f"places-{length + 1}")
            counted = places.select(*ids, "phrase").distinct()
    return best


def _longer(places: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Join each phrase with the one that starts a word later in the same text."""
    following = Window.partitionBy(*ids).orderBy("_pos")
    ahead = F.lead(F.struct("_pos", "phrase")).over(following)
    return (places.withColumn("_next", ahead).where("_next._pos = _pos + 1")
            .select(*ids, "_pos", F.concat_ws(" ", "phrase", F.substring_index("_next.phrase", " ", -1)).alias("phrase")))

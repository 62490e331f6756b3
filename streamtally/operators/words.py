"""Word rows: split text columns into one row per word and count them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.text import split_words


def explode_words(df: DataFrame, text_col: str, keep: Sequence[str] = (),
                  pos_col: str | None = "pos", word_col: str = "word") -> DataFrame:
    """One row per word of ``text_col``, with the kept columns.

    ``pos`` is the 0-based position of the word in its text (omitted when
    ``pos_col`` is None). Null and all-space text give no rows; the empty text
    gives one empty word. Splitting and exploding run in the scan's stage, so
    the word rows never cross a shuffle on their own.
    """
    words = split_words(F.col(text_col))
    if pos_col is None:
        return df.select(*keep, F.explode(words).alias(word_col))
    return df.select(*keep, F.posexplode(words).alias(pos_col, word_col))


def count_words(df: DataFrame, text_col: str, word_col: str = "word",
                count_col: str = "count") -> DataFrame:
    """Occurrences of every word of ``text_col``: (word, count).

    The aggregation is split into a map-side partial count and a final count
    after the shuffle on ``word``, so a very frequent word costs one row per
    input partition in the shuffle.
    """
    return (explode_words(df, text_col, pos_col=None, word_col=word_col)
            .groupBy(word_col).agg(F.count(F.lit(1)).alias(count_col)))


def count_keys(df: DataFrame, keys: Sequence[str], count_col: str = "count") -> DataFrame:
    """Rows per distinct key (null keys form their own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))

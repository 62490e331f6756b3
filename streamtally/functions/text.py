"""Column expressions for text: word splitting, UTF-8 decoding and suffixes.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors and work the same on tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamtally.functions.columns import as_column

# The only word separator: U+0020. Tabs, newlines, no-break and zero-width
# spaces are part of words.
WORD_SEPARATOR = " "


def split_words(text: Column | str) -> Column:
    """Split text into words on single spaces, as ``String.split(" ")`` does.

    Rules: cut at every U+0020 and drop trailing empty pieces, so
    ``""`` gives ``[""]``, all-space text gives ``[]``, ``" a"`` gives
    ``["", "a"]`` and ``"a  b"`` gives ``["a", "", "b"]``. Null text gives
    null, which explodes to no rows. Case and Unicode form are kept.
    """
    text = as_column(text)
    trimmed = F.rtrim(text, F.lit(WORD_SEPARATOR))
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, WORD_SEPARATOR))
    )


def decode_utf8(raw: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence by U+FFFD.

    Invalid input is repaired the way a standard decoder does (maximal
    invalid subparts become one replacement character each); null stays null.
    """
    return F.make_valid_utf8(as_column(raw).cast("string"))


def is_valid_utf8(raw: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8; null for null."""
    return F.is_valid_utf8(as_column(raw).cast("string"))


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes; null stays null."""
    return F.encode(as_column(text), "UTF-8")


def append_suffix(word: Column | str, suffix: str = "!!!") -> Column:
    """``word`` followed by ``suffix``; a null word stays null."""
    return F.concat(as_column(word), F.lit(suffix))

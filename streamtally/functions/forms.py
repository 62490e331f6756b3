"""The form that spellings of a word share, whatever their case, outer punctuation and Unicode form.

Spark has no Unicode normalisation, so this runs in Python on Arrow batches.
Apply it to distinct words, not to every occurrence.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def folded_form(word: str) -> str:
    """Cut outer punctuation, separators and control or format characters, fold case, and compose.

    ``"Café,"`` and ``"café"`` share a form; a word of punctuation only has the form ``""``.
    """
    def outer(char: str) -> bool:
        category = unicodedata.category(char)
        return category[0] in "PZ" or category in ("Cc", "Cf")

    start, end = 0, len(word)
    while start < end and outer(word[start]):
        start += 1
    while start < end and outer(word[end - 1]):
        end -= 1
    return unicodedata.normalize("NFC", unicodedata.normalize("NFD", word[start:end]).casefold())


def word_form(word: Column) -> Column:
    """:func:`folded_form` of each word; null stays null."""
    def forms(words: pa.Array) -> pa.Array:
        return pa.array([None if w is None else folded_form(w) for w in words.to_pylist()], pa.string())

    forms.__annotations__ = {"words": pa.Array, "return": pa.Array}
    return F.arrow_udf(forms, "string")(word)

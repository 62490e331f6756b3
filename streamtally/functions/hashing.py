"""The 32-bit base-31 string hash used to key records by their content.

For a text of UTF-16 code units u_0 .. u_{n-1} the key is
h = sum(u_i * 31^(n-1-i)) wrapped to a signed 32-bit integer. Characters
outside the Basic Multilingual Plane count as two code units (a surrogate
pair). It is evaluated with Horner's rule over the characters, modulo 2^32,
entirely with built-in expressions, in one pass over the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamtally.functions.columns import as_column

_TWO_32 = 1 << 32
_TWO_31 = 1 << 31


def string_hash_code(text: Column | str) -> Column:
    """Signed 32-bit base-31 hash of the UTF-16 code units of ``text`` (INT).

    Examples: ``"abc"`` gives 96354, ``""`` gives 0, ``"Aa"`` and ``"BB"``
    both give 2112. Null text gives null.
    """
    text = as_column(text)
    # One element per character (code point); ``ascii`` of a one-character
    # string is its code point, also beyond ASCII.
    chars = F.split(text, "")

    def step(h, c):
        cp = F.ascii(c).cast("bigint")
        # A code point above U+FFFF is two UTF-16 units: high then low surrogate.
        high = F.floor((cp - 0x10000) / 1024).cast("bigint") + 0xD800
        low = F.pmod(cp - 0x10000, F.lit(1024)) + 0xDC00
        pair = F.pmod(h * (31 * 31) + high * 31 + low, F.lit(_TWO_32))
        single = F.pmod(h * 31 + cp, F.lit(_TWO_32))
        return F.when(cp > 0xFFFF, pair).otherwise(single)

    # Horner's rule modulo 2^32, then shifted into the signed range.
    folded = F.aggregate(chars, F.lit(0).cast("bigint"), step,
                         lambda h: F.pmod(h + _TWO_31, F.lit(_TWO_32)) - _TWO_31)
    return F.when(text == "", F.lit(0)).otherwise(folded).cast("int")


def string_hash_key(text: Column | str) -> Column:
    """:func:`string_hash_code` as a decimal string, the form used as a record key."""
    return string_hash_code(text).cast("string")

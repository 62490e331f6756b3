"""Trace lines that render a row for logs or a text sink."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamtally.functions.columns import as_column


def trace_line(*values: Column | str, prefix: str = "receive ") -> Column:
    """``prefix`` followed by the values as decimals joined by commas.

    A null value is printed as ``null``: ``(1, 2, 3)`` gives
    ``"receive 1,2,3"`` and ``(null, 0, -7)`` gives ``"receive null,0,-7"``.
    """
    parts = [F.coalesce(as_column(v).cast("string"), F.lit("null")) for v in values]
    return F.concat(F.lit(prefix), F.concat_ws(",", *parts))

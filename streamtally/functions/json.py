"""JSON rendering of per-request responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamtally.functions.columns import as_column


def json_tuple_array(*values: Column | str) -> Column:
    """A JSON array of mixed values, e.g. ``["hello",2]`` or ``["nope",null]``.

    Values are cast to VARIANT so that strings, numbers and nulls keep their
    JSON types inside one array.
    """
    return F.to_json(F.array(*[as_column(v).cast("variant") for v in values]))


def json_array_of(rows: Column) -> Column:
    """Join JSON texts (an array of strings) into one JSON array text."""
    return F.concat(F.lit("["), F.array_join(rows, ","), F.lit("]"))

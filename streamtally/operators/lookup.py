"""Lookups of row keys in a keyed state table.

Each row gets the state value of the key it names, null on a miss; rows are
never dropped or merged, so repeated keys stay repeated. The state is
distributed and joined, never collected. When the rows are few and the state
large, the state is first cut down to the keys the rows name (a semi join
against the distinct row keys), so only matching state rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def state_lookup(rows: DataFrame, state: DataFrame, key: str | Sequence[str], value: str,
                 state_key: str | Sequence[str] | None = None, null_keys_match: bool = True,
                 prune_state: bool = False) -> DataFrame:
    """Append ``value`` of the state row whose key equals ``rows[key]``.

    A key is one column or several. ``null_keys_match`` makes a null in a row's
    key find a null in the state's (keys are compared null-safely); otherwise
    a key with a null is always a miss. ``prune_state`` semi-joins the state
    with the distinct row keys first. The state must hold one row per key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    state_keys = keys if state_key is None else [state_key] if isinstance(state_key, str) else list(state_key)
    names = [f"_skey{i}" for i in range(len(keys))]
    s = state.select(*[F.col(k).alias(n) for k, n in zip(state_keys, names)], F.col(value).alias("_sval"))

    def same(left: DataFrame, left_keys: list[str], right: DataFrame) -> Column:
        pairs = [(left[k], right[n]) for k, n in zip(left_keys, names)]
        return reduce(and_, [a.eqNullSafe(b) if null_keys_match else a == b for a, b in pairs])

    if prune_state:
        wanted = rows.select(*[F.col(k).alias(n) for k, n in zip(keys, names)]).distinct()
        s = s.join(wanted, same(s, names, wanted), "left_semi")
    return (rows.join(s, same(rows, keys, s), "left")
            .drop(*names)
            .withColumnRenamed("_sval", value))

"""Requests: split request arguments into words and answer them.

A request table has one row per call (``request_id``, ``function``,
``args``). One job answers all requests of a table: the arguments are split
into (request_id, pos, word) rows, looked up against a keyed state and, where
one row per request is wanted, gathered back into a JSON response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.json import json_array_of, json_tuple_array
from streamtally.functions.text import split_words
from streamtally.operators.lookup import state_lookup
from streamtally.operators.words import explode_words


def requests_for(requests: DataFrame, function: str) -> DataFrame:
    """Requests sent to ``function`` (exact, case-sensitive name)."""
    return requests.where(F.col("function") == F.lit(function))


def request_words(requests: DataFrame) -> DataFrame:
    """(request_id, pos, word): one row per word position of each request."""
    return explode_words(requests, "args", keep=("request_id",), pos_col="pos")


def lookup_request_words(requests: DataFrame, state: DataFrame,
                         key: str = "word", value: str = "count") -> DataFrame:
    """(request_id, pos, word, count): each requested word's state value.

    A word without a state row gets null, not 0. Words are never null here, so
    the join is a plain equi-join; the empty word matches the empty key. The
    state is first cut to the requested words, so a large state is scanned
    but never shuffled whole.
    """
    words = request_words(requests)
    return (state_lookup(words, state, key=key, value=value, null_keys_match=False,
                         prune_state=True)
            .select("request_id", "pos", "word", F.col(value).alias("count")))


def split_responses(requests: DataFrame) -> DataFrame:
    """(request_id, response): the words of each request as ``[["w1"],["w2"]]``.

    Computed per row from the split array, with no shuffle. Null or
    all-space arguments give ``[]``.
    """
    words = F.coalesce(split_words("args"), F.array().cast("array<string>"))
    items = F.transform(words, lambda w: F.to_json(F.array(w)))
    return requests.select("request_id", json_array_of(items).alias("response"))


def count_responses(requests: DataFrame, state: DataFrame,
                    key: str = "word", value: str = "count") -> DataFrame:
    """(request_id, response): ``[["w", count], ...]`` per request, in word order.

    Words are looked up like :func:`lookup_request_words`; a miss renders as
    ``null``. Requests without words keep their row, with ``[]``: they pass
    through the lookup as one placeholder row with a null position.
    """
    words = requests.select(
        "request_id",
        F.posexplode_outer(split_words("args")).alias("pos", "word"))
    looked = state_lookup(words, state, key="word", value=value, state_key=key,
                          null_keys_match=False, prune_state=True)
    item = F.when(F.col("pos").isNotNull(),
                  F.struct(F.col("pos"), json_tuple_array("word", value).alias("json")))
    gathered = (looked.groupBy("request_id")
                .agg(F.array_sort(F.collect_list(item)).alias("_items")))
    return gathered.select(
        "request_id",
        json_array_of(F.transform("_items", lambda s: s["json"])).alias("response"))

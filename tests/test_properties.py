"""Property tests: splitting and hashing against brute-force Python versions,
and word counts that do not depend on how the rows are partitioned."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from streamtally.functions import split_words, string_hash_code
from streamtally.operators.words import count_words

# Text drawn from characters that exercise the rules: spaces, tabs, newlines,
# no-break and zero-width spaces, accents, CJK and characters outside the BMP.
ALPHABET = st.sampled_from(list("ab  \t\n") + [" ", "​", "é", "é", "貳", "😀"])
TEXTS = st.lists(st.lists(ALPHABET, max_size=12).map("".join), min_size=1, max_size=40)

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def split_rule(text: str) -> list[str]:
    parts = text.split(" ")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return [] if parts == [""] and text != "" else parts


def hash_rule(text: str) -> int:
    data = text.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


@SETTINGS
@given(texts=TEXTS)
def test_split_and_hash_match_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", split_words("s").alias("w"), string_hash_code("s").alias("h")).collect()
    for row in rows:
        assert row.w == split_rule(row.s)
        assert row.h == hash_rule(row.s)


@SETTINGS
@given(texts=TEXTS, parts=st.integers(min_value=1, max_value=9))
def test_word_count_independent_of_partitioning(spark, texts, parts):
    df = spark.createDataFrame([(t,) for t in texts], "s string").repartition(parts)
    got = {r.word: r["count"] for r in count_words(df, "s").collect()}
    want = Counter(w for t in texts for w in split_rule(t))
    assert got == dict(want)

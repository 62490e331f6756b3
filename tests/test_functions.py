"""Column expressions on hand-built rows, including edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streamtally.functions import (
    append_suffix,
    decode_utf8,
    is_valid_utf8,
    split_words,
    string_hash_code,
    string_hash_key,
    trace_line,
)

SPLIT_CASES = [
    ("", [""]),
    (" ", []),
    (" a", ["", "a"]),
    ("a  b", ["a", "", "b"]),
    ("a b  ", ["a", "b"]),
    ("a\tb\nc", ["a\tb\nc"]),
    ("Java java,", ["Java", "java,"]),
    ("a \t", ["a", "\t"]),
    ("a b c", ["a b", "c"]),
    ("x​y", ["x​y"]),
    ("I learn java", ["I", "learn", "java"]),
    ("  ", []),
    ("a.b|c*", ["a.b|c*"]),
]


def _java_split(text: str) -> list[str]:
    """The splitting rule written out in Python, as a brute-force check."""
    parts = text.split(" ")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if parts == [""] and text != "":
        return []
    return parts


@pytest.mark.parametrize("text,words", SPLIT_CASES)
def test_split_rule_cases(text, words):
    assert _java_split(text) == words


def test_split_words_matches_rule(spark):
    rows = [(t,) for t, _ in SPLIT_CASES] + [(None,)]
    got = spark.createDataFrame(rows, "s string").select("s", split_words("s").alias("w")).collect()
    for row in got:
        if row.s is None:
            assert row.w is None
        else:
            assert row.w == _java_split(row.s), row.s


def test_split_words_property(spark):
    # Every string of up to four characters over "a", space and tab.
    import itertools

    alphabet = ["a", " ", "\t"]
    texts = ["".join(p) for n in range(5) for p in itertools.product(alphabet, repeat=n)]
    got = spark.createDataFrame([(t,) for t in texts], "s string") \
        .select("s", split_words("s").alias("w")).collect()
    assert len(got) == len(texts)
    for row in got:
        assert row.w == _java_split(row.s), repr(row.s)


HASH_CASES = [
    ("abc", 96354), ("xyz", 119193), ("hello world", 1794106052),
    ("hello stream", -327192946), ("abc xyz", -1208298277), ("big data", 676758218),
    ("", 0), ("é", 233), ("😀", 1772899), ("Aa", 2112), ("BB", 2112),
    ("polygenelubricants", -2147483648),
]


def _java_hash(text: str) -> int:
    data = text.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def test_string_hash_known_values(spark):
    rows = spark.createDataFrame([(t,) for t, _ in HASH_CASES] + [(None,)], "s string") \
        .select("s", string_hash_code("s").alias("h"), string_hash_key("s").alias("k")).collect()
    expected = dict(HASH_CASES)
    for row in rows:
        if row.s is None:
            assert row.h is None and row.k is None
        else:
            assert row.h == expected[row.s] == _java_hash(row.s)
            assert row.k == str(expected[row.s])


def test_string_hash_long_and_mixed_text(spark):
    texts = ["x" * 5000, "é é 😀😀 中文 " * 300, "  trailing  "]
    rows = spark.createDataFrame([(t,) for t in texts], "s string") \
        .select("s", string_hash_code("s").alias("h")).collect()
    for row in rows:
        assert row.h == _java_hash(row.s)


def test_decode_repairs_invalid_utf8(spark):
    # Made-up byte strings, some deliberately malformed.
    blobs = [b"a\xff", b"\xe2\x82A", b"\xf0\x9f\x98", b"\xed\xa0\x80x", b"ok", b"", None]
    rows = spark.createDataFrame([(None if b is None else bytearray(b),) for b in blobs],
                                 "v binary") \
        .select("v", decode_utf8("v").alias("s"), is_valid_utf8("v").alias("ok")).collect()
    for row in rows:
        if row.v is None:
            assert row.s is None and row.ok is None
        else:
            raw = bytes(row.v)
            assert row.s == raw.decode("utf-8", errors="replace")
            assert row.ok == (raw.decode("utf-8", errors="replace").encode("utf-8") == raw)
    assert rows[0].s == "a�"


def test_append_suffix_and_trace_line(spark):
    df = spark.createDataFrame([("abc", 1, 2, 3), ("", None, 0, -7), (None, 4, 1, 6)],
                               "w string, a int, b int, c int")
    rows = df.select(append_suffix("w").alias("s"),
                     trace_line("a", "b", "c").alias("line")).collect()
    assert [r.s for r in rows] == ["abc!!!", "!!!", None]
    assert [r.line for r in rows] == ["receive 1,2,3", "receive null,0,-7", "receive 4,1,6"]


def test_expressions_stay_native(spark):
    """Splitting and hashing plan without any Python evaluation."""
    df = spark.createDataFrame([("a b",)], "s string")
    plan = df.select(F.explode(split_words("s")), string_hash_code("s"))._jdf \
        .queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan

"""Shared pieces of the reference SQL that states what the jobs return.

The reference SQL runs in DuckDB over the same tables, registered as views
under their table names, and is used by the tests to check the Spark jobs.
Each piece below is an SQL expression or common table expression.
"""

from __future__ import annotations

# Split rule: cut at each U+0020 and drop trailing empty pieces; "" gives one
# empty word, all-space or null text none.
def split_sql(text: str) -> str:
    """DuckDB list of the words of ``text``."""
    return (f"CASE WHEN {text} = '' THEN [''] "
            f"WHEN rtrim({text}, ' ') = '' THEN [] "
            f"ELSE string_split(rtrim({text}, ' '), ' ') END")


# Well-formed UTF-8 sequences, written over upper-case hex pairs.
_CONT = "[89AB][0-9A-F]"
_VALID_UTF8_HEX = "|".join([
    "[0-7][0-9A-F]",
    f"C[2-9A-F]{_CONT}", f"D[0-9A-F]{_CONT}",
    f"E0[AB][0-9A-F]{_CONT}", f"E[1-9A-CEF]{_CONT}{_CONT}",
    f"ED[89][0-9A-F]{_CONT}",
    f"F0[9AB][0-9A-F]{_CONT}{_CONT}", f"F[1-3]{_CONT}{_CONT}{_CONT}", f"F48[0-9A-F]{_CONT}{_CONT}",
])
# Truncated starts of well-formed sequences; each becomes one U+FFFD.
_TRUNCATED_UTF8_HEX = "|".join([
    f"E0[AB][0-9A-F]", f"E[1-9A-CEF]{_CONT}", "ED[89][0-9A-F]",
    f"F0[9AB][0-9A-F]{_CONT}", "F0[9AB][0-9A-F]",
    f"F[1-3]{_CONT}{_CONT}", f"F[1-3]{_CONT}",
    f"F48[0-9A-F]{_CONT}", "F48[0-9A-F]",
])


def utf8_text_sql(raw: str) -> str:
    """DuckDB text of blob ``raw`` with each invalid sequence replaced by U+FFFD.

    Valid blobs decode directly. Others are cut into hex tokens (a
    well-formed sequence, a truncated start, or a single byte) and every token
    that is not well-formed becomes EF BF BD, the encoded U+FFFD.
    """
    tokens = f"regexp_extract_all(hex({raw}), '{_VALID_UTF8_HEX}|{_TRUNCATED_UTF8_HEX}|..')"
    fixed = (f"decode(unhex(array_to_string(list_transform({tokens}, "
             f"lambda t: CASE WHEN regexp_full_match(t, '{_VALID_UTF8_HEX}') "
             f"THEN t ELSE 'EFBFBD' END), '')))")
    return f"CASE WHEN {raw} IS NULL THEN NULL ELSE coalesce(try(decode({raw})), {fixed}) END"


def java_hash_sql(text: str) -> str:
    """DuckDB signed 32-bit base-31 hash over the UTF-16 code units of ``text``.

    Code points above U+FFFF count as their two surrogate units.
    """
    points = f"list_transform(range(1, length({text}) + 1), lambda i: unicode(substring({text}, i, 1))::BIGINT)"
    units = (f"flatten(list_transform({points}, lambda c: CASE WHEN c > 65535 "
             f"THEN [55296 + ((c - 65536) // 1024), 56320 + ((c - 65536) % 1024)] ELSE [c] END))")
    horner = f"list_reduce(list_prepend(0::BIGINT, {units}), lambda h, u: (h * 31 + u) % 4294967296)"
    return f"CASE WHEN {text} IS NULL THEN NULL ELSE ((({horner}) + 2147483648) % 4294967296 - 2147483648)::INTEGER END"


# Distinct records of topic lines.raw with their text.
TOPIC_TEXTS_CTE = f"""texts AS (
  SELECT topic, "partition", "offset", any_value("timestamp") AS ts,
         any_value({utf8_text_sql('value')}) AS str
  FROM topic_records WHERE topic = 'lines.raw'
  GROUP BY topic, "partition", "offset")"""

# Word occurrences of those texts and their counts.
TOPIC_COUNTS_CTES = f"""{TOPIC_TEXTS_CTE},
topic_words AS (SELECT unnest({split_sql('str')}) AS word, ts FROM texts),
topic_counts AS (SELECT word, count(*) AS count FROM topic_words GROUP BY word)"""

# Published word-count state: last attempt of each batch, latest batch per word.
SNAPSHOT_CTES = """last_attempt AS (
  SELECT batch_id, max(attempt) AS attempt FROM count_updates GROUP BY batch_id),
final_rows AS (
  SELECT DISTINCT u.word, u.count, u.batch_id
  FROM count_updates u JOIN last_attempt l USING (batch_id, attempt)),
snapshot AS (
  SELECT word, arg_max(count, batch_id) AS count, max(batch_id) AS batch_id
  FROM final_rows GROUP BY word)"""

# (request_id, pos, word) of count-words requests.
COUNT_REQUEST_WORDS_CTE = f"""request_words AS (
  SELECT request_id, (generate_subscripts(w, 1) - 1)::INTEGER AS pos, unnest(w) AS word
  FROM (SELECT request_id, {split_sql('args')} AS w FROM word_requests
        WHERE function = 'count-words'))"""

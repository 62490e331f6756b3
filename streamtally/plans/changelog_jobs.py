"""Jobs over the word-count changelog written by earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.changelog import (
    compacted,
    latest_per_key,
    merge_counts,
    replayed_batches,
    snapshot,
)
from streamtally.plans.sql_fragments import SNAPSHOT_CTES, TOPIC_COUNTS_CTES
from streamtally.plans.topic_jobs import topic_word_counts
from streamtally.session import new_run_dir
from streamtally.sources.tables import read_table
from streamtally.streaming.publish import committed_batches, write_batches
from streamtally.streaming.running import WORD_COUNT_SCHEMA


def count_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``count_updates`` changelog of ``tables_dir``."""
    return read_table(spark, tables_dir, "count_updates")


def upsert_attempts(changelog: DataFrame, folder: str) -> None:
    """Write a changelog's batches to a keyed table in ``folder``, first attempts first.

    Every batch has a folder of its own, and a later attempt replaces what the
    earlier one wrote there. All batches that share an attempt number are
    written together, so the number of writes is that of the most replayed batch.
    """
    attempts = sorted(row[0] for row in changelog.select("attempt").distinct().collect())
    for attempt in attempts:
        write_batches(changelog.where(F.col("attempt") == attempt).select("word", "count", "batch_id"), folder)


def idempotent_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, count, batch_id): the keyed table where the last batch wins, as its completed batches hold it."""
    folder = new_run_dir(spark, "idempotent_upsert")
    upsert_attempts(count_updates(spark, tables_dir), folder)
    return latest_per_key(committed_batches(spark, folder, WORD_COUNT_SCHEMA), ["word"], ["count"])


def snapshot_as_of_batch(spark: SparkSession, tables_dir: str, batch: int = 1000) -> DataFrame:
    """(word, count, batch_id): the state as it stood after ``batch``."""
    return snapshot(count_updates(spark, tables_dir), as_of_batch=batch)


def replayed_batches_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches written more than once and whether the replay changed them."""
    return replayed_batches(count_updates(spark, tables_dir))


def word_count_changelog_compaction(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The changelog with all batches but the ``n`` newest folded into a snapshot, written as a table.

    ``snapshot`` of the written table gives the state of the whole changelog,
    from one row per word of the old batches.
    """
    folder = new_run_dir(spark, "word_count_changelog_compaction")
    compacted(count_updates(spark, tables_dir), n).write.parquet(folder)
    return spark.read.parquet(folder)


def merge_counts_into_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published snapshot plus the topic's word counts, written as a new snapshot.

    Counting resumes from the state rebuilt from the changelog: each word's
    count is its snapshot count plus its count in the topic's records. The
    merged state is written to a fresh folder and read back; the same inputs
    always give the same snapshot.
    """
    state = snapshot(count_updates(spark, tables_dir)).select("word", "count")
    merged = merge_counts(state, topic_word_counts(spark, tables_dir))
    folder = new_run_dir(spark, "merge_counts_into_snapshot")
    merged.write.parquet(folder)
    return spark.read.parquet(folder)


# Reference SQL (DuckDB, tables as views) stating what the jobs above return.

IDEMPOTENT_UPSERT_SQL = f"""
WITH {SNAPSHOT_CTES}
SELECT word, count, batch_id FROM snapshot"""

SNAPSHOT_AS_OF_BATCH_SQL = f"""
WITH {SNAPSHOT_CTES.replace('FROM count_updates', 'FROM (SELECT * FROM count_updates WHERE batch_id <= 1000)')}
SELECT word, count, batch_id FROM snapshot"""

REPLAYED_BATCHES_REPORT_SQL = """
WITH pairs AS (SELECT DISTINCT batch_id, attempt, word, count FROM count_updates),
bounds AS (
  SELECT batch_id, count(DISTINCT attempt) AS attempts, min(attempt) AS lo, max(attempt) AS hi
  FROM pairs GROUP BY batch_id HAVING count(DISTINCT attempt) > 1),
firsts AS (SELECT p.batch_id, p.word, p.count FROM pairs p JOIN bounds b
           ON p.batch_id = b.batch_id AND p.attempt = b.lo),
lasts AS (SELECT p.batch_id, p.word, p.count FROM pairs p JOIN bounds b
          ON p.batch_id = b.batch_id AND p.attempt = b.hi)
SELECT b.batch_id, b.attempts::INTEGER AS attempts,
       (SELECT count(*) FROM firsts f WHERE f.batch_id = b.batch_id) AS first_rows,
       (SELECT count(*) FROM lasts l WHERE l.batch_id = b.batch_id) AS last_rows,
       EXISTS (SELECT word, count FROM firsts f WHERE f.batch_id = b.batch_id
               EXCEPT SELECT word, count FROM lasts l WHERE l.batch_id = b.batch_id)
       OR EXISTS (SELECT word, count FROM lasts l WHERE l.batch_id = b.batch_id
               EXCEPT SELECT word, count FROM firsts f WHERE f.batch_id = b.batch_id) AS changed
FROM bounds b"""

WORD_COUNT_CHANGELOG_COMPACTION_SQL = """
WITH last_attempt AS (
  SELECT batch_id, max(attempt) AS attempt FROM count_updates GROUP BY batch_id),
final_rows AS (
  SELECT DISTINCT batch_id, attempt, word, count
  FROM count_updates JOIN last_attempt USING (batch_id, attempt)),
newest AS (SELECT batch_id FROM last_attempt ORDER BY batch_id DESC LIMIT 10),
old AS (
  SELECT * FROM final_rows WHERE batch_id NOT IN (SELECT batch_id FROM newest)
  QUALIFY row_number() OVER (PARTITION BY word ORDER BY batch_id DESC) = 1)
SELECT 'snapshot' AS part, * FROM old
UNION ALL
SELECT 'tail', * FROM final_rows WHERE batch_id IN (SELECT batch_id FROM newest)"""

MERGE_COUNTS_INTO_SNAPSHOT_SQL = f"""
WITH {SNAPSHOT_CTES},
{TOPIC_COUNTS_CTES}
SELECT coalesce(s.word, c.word) AS word,
       (coalesce(s.count, 0) + coalesce(c.count, 0))::BIGINT AS count
FROM snapshot s FULL OUTER JOIN topic_counts c ON s.word IS NOT DISTINCT FROM c.word"""

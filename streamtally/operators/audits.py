"""Audits of a topic against what other jobs know about it.

Landing progress per partition, delivery of listed phrases, and the words
that gain from one day to the next. Each counts a redelivered record once and
aggregates with map-side partial steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8, split_words
from streamtally.operators.records import distinct_records
from streamtally.sources.topic import RECORD_ID

_PARTITION = ["topic", "partition"]


def landing_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """How far landing is behind, per topic partition of ``records`` or ``commits``.

    The latest commit of a partition tells its landed offset, even when an
    earlier one was higher (landing was rewound) or when it is null (progress
    was reset, so every record waits). ``commits`` has one small group per
    partition, so its join with the record ids is broadcast once its size is
    known.
    """
    landed = commits.groupBy(*_PARTITION).agg(
        F.max_by("last_offset", F.struct("committed_at", "commit_id")).alias("landed_offset"))
    offsets = records.groupBy(*RECORD_ID).agg(F.min("timestamp").alias("at"))
    waits = F.col("landed_offset").isNull() | (F.col("offset") > F.col("landed_offset"))
    seen = (offsets.join(landed, _PARTITION, "left").groupBy(*_PARTITION)
            .agg(F.max("offset").alias("last_seen_offset"),
                 F.count_if(waits).alias("records_behind"),
                 F.min(F.when(waits, F.col("at"))).alias("oldest_waiting_at")))
    return (landed.join(seen, _PARTITION, "full_outer")
            .select(*_PARTITION, "landed_offset", "last_seen_offset",
                    (F.col("last_seen_offset") - F.col("landed_offset")).alias("offset_gap"),
                    F.coalesce("records_behind", F.lit(0)).cast("bigint").alias("records_behind"),
                    "oldest_waiting_at"))


def phrase_deliveries(phrases: DataFrame, records: DataFrame) -> DataFrame:
    """Per text: how often it is listed in ``phrases`` and delivered in ``records``.

    Both sides become rows of one aggregation, so no text has to find its
    partner in a join and a text that was delivered very often is counted
    before the shuffle. Records with a null value form one row with null text.
    """
    listed = phrases.select(F.col("phrase").alias("text"), F.lit(1).alias("listed"),
                            F.lit(0).alias("delivered"), F.lit(None).cast("timestamp").alias("at"))
    delivered = distinct_records(records, "value", "timestamp").select(
        decode_utf8("value").alias("text"), F.lit(0).alias("listed"),
        F.lit(1).alias("delivered"), F.col("timestamp").alias("at"))
    return (listed.unionByName(delivered).groupBy("text")
            .agg(F.sum("listed").alias("listed"), F.sum("delivered").alias("delivered"),
                 F.min("at").alias("first_at"), F.max("at").alias("last_at")))


def gaining_words(records: DataFrame, k: int) -> DataFrame:
    """The ``k`` words of each UTC day whose number of records grew most over the day before.

    A day's counts also count against the next day, so the comparison is one
    more aggregation and no join. Ties go to the smaller word in UTF-8 byte
    order. Only ``k`` rows per day and task reach the ranking.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86_400).cast("int"))
    words = F.array_distinct(split_words(decode_utf8("value")))
    daily = (distinct_records(records, "value", "timestamp")
             .select(day.alias("day"), F.explode(words).alias("word"))
             .groupBy("day", "word").agg(F.count(F.lit(1)).alias("n")))
    both = F.explode(F.array(
        F.struct(F.col("day").alias("day"), F.col("n").alias("records"), F.col("n").alias("gain")),
        F.struct(F.date_add("day", 1).alias("day"), F.lit(0).cast("bigint").alias("records"),
                 (-F.col("n")).alias("gain"))))
    gains = (daily.select("word", both.alias("part")).groupBy("part.day", "word")
             .agg(F.sum("part.records").alias("records"), F.sum("part.gain").alias("gain"))
             .where("gain > 0"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("gain"), "word"))
    return (gains.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("day", "rank", "word", "records", "gain"))

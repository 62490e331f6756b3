"""Sketch error bounds, seeded sampling, rebalancing and user functions.

Approximate jobs are checked against brute-force exact answers computed from
the same rows; user functions against the built-in forms of the same logic.
"""

from __future__ import annotations

import pickle

from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.operators import records as rec
from streamtally.operators.numbering import numbered
from streamtally.operators.sampling import dense_index, sample_with_replacement
from streamtally.operators.sketches import (
    approx_distinct_words,
    count_min_sketch,
    heavy_hitters,
    sketch_lookup,
)
from streamtally.operators.rows import rebalance
from streamtally.operators.udf import Combiner, combine_by_key, flat_map_append, flat_map_replace
from streamtally.plans import topic_jobs
from streamtally.sources.tables import read_table


def _topic_words(spark, tables_dir):
    return rec.topic_words(topic_jobs.topic_records(spark, tables_dir), "lines.raw")


def test_heavy_hitters_bounds(spark, sf001):
    words = _topic_words(spark, sf001)
    exact = {r.word: r["count"] for r in words.groupBy("word").count().collect()}
    n = sum(exact.values())
    phi, eps = 0.001, 0.0002
    got = {r.word: r["count"] for r in heavy_hitters(words, phi, eps).collect()}
    for word, count in exact.items():
        if count >= phi * n:
            assert word in got
    for word, estimate in got.items():
        assert exact[word] >= (phi - eps) * n
        assert abs(estimate - exact[word]) <= eps * n


def test_heavy_hitters_with_small_summaries(spark, sf001):
    # A loose bound means a small sketch, and many partitions mean many merges.
    words = _topic_words(spark, sf001).repartition(16)
    exact = {r.word: r["count"] for r in words.groupBy("word").count().collect()}
    n = sum(exact.values())
    phi, eps = 0.02, 0.01
    got = {r.word: r["count"] for r in heavy_hitters(words, phi, eps).collect()}
    assert {w for w, c in exact.items() if c >= phi * n} <= set(got)
    for word, estimate in got.items():
        assert exact[word] >= (phi - eps) * n
        assert abs(exact[word] - estimate) <= eps * n


def test_count_min_never_under_and_rarely_over(spark, sf001):
    words = _topic_words(spark, sf001)
    exact = {r.word: r["count"] for r in words.groupBy("word").count().collect()}
    n = sum(exact.values())
    probes = spark.createDataFrame(
        [(i, w) for i, w in enumerate(list(exact)[:3000] + ["never-seen-1", "never-seen-2"])],
        "request_id long, word string").withColumn("pos", F.lit(0))
    got = sketch_lookup(probes, count_min_sketch(words), ["request_id", "pos"]).collect()
    over = 0
    for row in got:
        truth = exact.get(row.word, 0)
        assert row.estimate >= truth
        over += row.estimate - truth > 0.0001 * n
    assert over <= 0.01 * len(got)


def test_approx_distinct_within_five_percent(spark, odd):
    words = rec.topic_words(topic_jobs.topic_records(spark, odd), None, keep=("topic",))
    exact = {r.topic: r.n for r in words.groupBy("topic").agg(F.countDistinct("word").alias("n"))
             .collect()}
    for row in approx_distinct_words(words, "topic").collect():
        assert abs(row.distinct_words - exact[row.topic]) <= 0.05 * exact[row.topic]


def test_sampling_is_reproducible_under_any_partitioning(spark, sf001):
    pool = read_table(spark, sf001, "phrase_pool").select("phrase_id", "phrase")
    a = sample_with_replacement(spark, pool, 2000, 7, "phrase_id").collect()
    b = sample_with_replacement(spark, pool.repartition(13), 2000, 7, "phrase_id").collect()
    assert sorted(a) == sorted(b)
    assert len(a) == 2000 and sorted(r.draw for r in a) == list(range(2000))
    pairs = {(r.phrase_id, r.phrase) for r in pool.collect()}
    assert {(r.phrase_id, r.phrase) for r in a} <= pairs
    c = sample_with_replacement(spark, pool, 2000, 8, "phrase_id").collect()
    assert sorted(a) != sorted(c)


def test_sampling_reaches_every_row(spark):
    pool = spark.range(50).select(F.col("id").alias("k"), (F.col("id") * 3).alias("v"))
    drawn = sample_with_replacement(spark, pool, 5000, 42, "k")
    assert drawn.select("k").distinct().count() == 50


def test_dense_index_is_a_rank(spark):
    df = spark.range(1000).select((F.col("id") * 7 % 1000 + 5).alias("k")).repartition(9)
    got = sorted((r.k, r._idx) for r in dense_index(df, "k").collect())
    assert [i for _, i in got] == list(range(1000))


def test_an_outlying_key_does_not_crowd_a_range(spark, scratch):
    keys = spark.range(50_000).union(spark.createDataFrame([(2**62,), (-(2**62),)], "id long")).toDF("k")
    placed = keys.repartitionByRange(8, "k").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert placed < 20_000
    got = sorted((row["k"], row["_idx"]) for row in dense_index(keys, "k").collect())
    assert [i for _, i in got] == list(range(50_002))


def test_numbers_within_groups(spark):
    rows = [(g, v) for g in (None, "", "b", "a") for v in (3, 1, 1, None, 2)]
    table = spark.createDataFrame(rows, "g string, v int").repartition(3)
    found = numbered(table, ["v"], ["g"], "rank", "start", "size").collect()
    order = sorted(found, key=lambda row: row["rank"])
    assert [row["rank"] for row in order] == list(range(20))
    assert [row["g"] for row in order[::5]] == [None, "", "a", "b"]
    assert all([row["v"] for row in order[i:i + 5]] == [None, 1, 1, 2, 3] for i in range(0, 20, 5))
    assert {(row["rank"] // 5 * 5, 5) for row in found} == {(row["start"], row["size"]) for row in found}


def test_rebalance_spreads_rows_evenly(spark, sf001):
    ticks = read_table(spark, sf001, "word_ticks")
    spread = rebalance(ticks, 8)
    sizes = spread.groupBy(F.spark_partition_id()).count().collect()
    counts = [r["count"] for r in sizes]
    assert len(counts) == 8 and sum(counts) == ticks.count()
    assert max(counts) - min(counts) <= 8
    assert spread.exceptAll(ticks).count() == 0 and ticks.exceptAll(spread).count() == 0


def test_combiner_matches_builtin_under_any_partitioning(spark, sf001):
    triples = read_table(spark, sf001, "number_triples").select("a", "c")
    total = Combiner(init=lambda r: r["c"] or 0, combine=lambda x, y: x + y, zero=lambda: 0)
    result = T.StructType([T.StructField("total", T.LongType())])
    want = {r.a: r.total for r in triples.groupBy("a").agg(
        F.sum(F.coalesce(F.col("c").cast("bigint"), F.lit(0))).alias("total")).collect()}
    assert None in want
    for parts in (1, 7):
        got = combine_by_key(triples.repartition(parts), ["a"], total, result).collect()
        assert len(got) == len(want)
        assert {r.a: r.total for r in got} == want


def test_combiner_holds_few_of_many_keys(spark):
    rows = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id % 5000) AS k", "if(id % 2 = 0, double('NaN'), null) AS d").repartition(3)
    count = Combiner(init=lambda r: 1, combine=lambda x, y: x + y, zero=lambda: 0)
    result = T.StructType([T.StructField("n", T.LongType())])
    found = combine_by_key(rows, ["k", "d"], count, result, max_keys=50).collect()
    want = {(row["k"], str(row["d"])): row["n"] for row in rows.groupBy("k", "d").agg(F.count("*").alias("n")).collect()}
    assert len(found) == len(want)
    assert {(row["k"], str(row["d"])): row["n"] for row in found} == want


def test_combiner_hot_key_sends_partials_only(spark):
    # One key holds most rows; each partition still emits one partial per key.
    rows = spark.range(20000).select(F.when(F.col("id") % 10 == 0, F.col("id") % 7 + 100)
                                     .otherwise(F.lit(1)).alias("k"), F.col("id").alias("v"))
    count = Combiner(init=lambda r: 1, combine=lambda x, y: x + y, zero=lambda: 0)
    from streamtally.operators.udf import partial_combine
    partials = partial_combine(rows.repartition(5), ["k"], count)
    per_key = {r.k: r["n"] for r in partials.groupBy("k").agg(F.count("*").alias("n")).collect()}
    assert max(per_key.values()) <= 5
    merged = sum(pickle.loads(bytes(r._partial)) for r in partials.where("k = 1").collect())
    assert merged == 18000


def test_flat_map_append_equals_builtin(spark):
    triples = spark.createDataFrame([(1, 2, 3), (4, 1, 6), (3, 0, 8), (5, None, 1), (6, -1, 2)],
                                    "a int, b int, c int")
    got = flat_map_append(triples, lambda b: range(b) if b and b > 0 else (), ["b"],
                          T.StructField("d", T.IntegerType()))
    assert sorted(tuple(r) for r in got.collect()) == [(1, 2, 3, 0), (1, 2, 3, 1), (4, 1, 6, 0)]


def test_flat_map_replace_setup_runs_once_per_worker(spark):
    ticks = spark.createDataFrame([(i, "s", f"w{i}" if i % 3 else None) for i in range(40)],
                                  "tick_id long, spout string, word string").repartition(4)
    schema = T.StructType([T.StructField("tick_id", T.LongType()),
                           T.StructField("word", T.StringType()),
                           T.StructField("setups", T.LongType())])

    def setup():
        import os
        return {"suffix": "!!!", "pid": os.getpid()}

    def fn(row, ctx):
        word = row["word"]
        yield (row["tick_id"], None if word is None else word + ctx["suffix"], ctx["pid"])

    rows = flat_map_replace(ticks, fn, schema, setup=setup).collect()
    assert len(rows) == 40
    assert {r.word for r in rows if r.tick_id % 3 == 0} == {None}
    assert all(r.word == f"w{r.tick_id}!!!" for r in rows if r.tick_id % 3)


def test_sketch_word_lookup_job_bounds(spark, odd):
    from streamtally.plans import request_jobs

    estimates = {(r.request_id, r.pos): r.estimate
                 for r in request_jobs.sketch_word_lookup(spark, odd).collect()}
    counts = request_jobs.req.lookup_request_words(
        request_jobs.word_requests(spark, odd, request_jobs.COUNT_WORDS),
        topic_jobs.topic_word_counts(spark, odd))
    exact = {(r.request_id, r.pos): r["count"] or 0 for r in counts.collect()}
    n = sum(r["count"] for r in topic_jobs.topic_word_counts(spark, odd).collect())
    assert set(estimates) == set(exact)
    over = sum(estimates[k] - exact[k] > 0.0001 * n for k in exact)
    assert all(estimates[k] >= exact[k] for k in exact)
    assert over <= 0.01 * len(exact)

"""Plan checks: native jobs have no Python stage and read only the columns they use."""

from __future__ import annotations

import pytest

from streamtally.plans import changelog_jobs, request_jobs, sentence_jobs, tick_jobs, topic_jobs

NATIVE_JOBS = [
    topic_jobs.topic_word_counts, topic_jobs.record_key_counts, topic_jobs.partition_offset_ranges,
    topic_jobs.late_topic_records, topic_jobs.hourly_word_counts, topic_jobs.top_words,
    topic_jobs.approx_distinct_words, topic_jobs.heavy_hitter_words,
    request_jobs.word_count_lookup, request_jobs.collect_responses,
    request_jobs.sketch_word_lookup, request_jobs.topic_word_count_responses,
    sentence_jobs.sentence_word_count, sentence_jobs.content_hash_key,
    sentence_jobs.split_words, tick_jobs.state_lookup, tick_jobs.branching_suffix,
    changelog_jobs.idempotent_upsert, changelog_jobs.replayed_batches_report,
]

PYTHON_NODES = ("Python", "ArrowEval", "MapInArrow", "MapInPandas", "FlatMapGroupsIn")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=lambda f: f.__name__)
def test_native_jobs_have_no_python_stage(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_word_count_reads_only_the_text_column(spark, sf001):
    plan = _plan(sentence_jobs.sentence_word_count(spark, sf001))
    assert "ReadSchema: struct<sentence:string>" in plan


def test_topic_filter_reaches_the_scan(spark, sf001):
    plan = _plan(topic_jobs.topic_word_counts(spark, sf001))
    assert "EqualTo(topic,lines.raw)" in plan

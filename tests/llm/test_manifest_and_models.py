"""Manifest proofs, vector clusters and language codes against brute-force versions.

All rows are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamtally.llm import centroids, language_id, merkle

# Extra columns carry names that the operators use themselves.
DOCS = "doc_id long, text string, lang string, root string, _place int"
FIELDS = ["doc_id", "lang", "text"]


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(doc: dict) -> str:
    return _hash(*["-" if doc[c] is None else f"{len(str(doc[c]).encode())}:{doc[c]}" for c in FIELDS])


def _tree(leaves: list[str]) -> str:
    while len(leaves) > 1:
        leaves = [_hash(*leaves[i:i + 8]) for i in range(0, len(leaves), 8)]
    return leaves[0]


def _proofs(spark, rows):
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    return merkle.with_proofs(docs, merkle.record_digest(FIELDS), F.col("lang"), F.col("doc_id"))


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9}, {None: 1, "de": 70, "en": 1, "é": 8}, {f"l{i:02}": i % 4 + 1 for i in range(20)}])
def test_proofs_lead_to_the_root(spark, sizes):
    rows = [(i * 100 + k, f"text {k} é" if k % 5 else None, lang, "x", 1) for i, (lang, n) in enumerate(sizes.items()) for k in range(n)]
    by_lang = defaultdict(list)
    for row in rows:
        by_lang[row[2]].append(_leaf(dict(zip(["doc_id", "text", "lang"], row))))
    subroots = {lang: _tree(leaves) for lang, leaves in by_lang.items()}
    root = _tree([subroots[lang] for lang in sorted(subroots, key=lambda x: (x is not None, (x or "").encode()))])

    found = _proofs(spark, rows).withColumns({
        "folded": merkle.folded(F.col("leaf"), F.col("steps")), "forged": merkle.folded(F.sha2("leaf", 256), F.col("steps"))}).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row["subroot"] == subroots[row["lang"]]
        assert row["root"] == row["folded"] == root != row["forged"]
        assert row["_place"] == 1


def test_manifest_of_odd_tables(spark):
    assert _proofs(spark, []).count() == 0
    repeated = _proofs(spark, [(None, None, None, None, None)] * 11 + [(1, "a", None, None, None)] * 2)
    found = repeated.select("root", merkle.folded(F.col("leaf"), F.col("steps")).alias("folded"), "_place").collect()
    assert len(found) == 13 and {row["folded"] for row in found} == {found[0]["root"]}


def test_record_digest_keeps_fields_apart(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "-"), ("-", None)], "x string, y string")
    assert rows.select(merkle.record_digest(["x", "y"])).distinct().count() == 4


def _clusters(vectors: dict[int, list[int]], k: int, rounds: int):
    ids, matrix = list(vectors), np.array(list(vectors.values()))
    first = sorted(range(len(ids)), key=lambda i: _hash(f"2:{ids[i]}"))[:k]
    points = matrix[first]

    def nearest():
        distances = ((matrix[:, None] - points[None]) ** 2).sum(axis=2)
        return distances.argmin(axis=1), distances.min(axis=1)

    for _ in range(rounds):
        cluster, _ = nearest()
        points = np.array([matrix[cluster == c].sum(axis=0) // (cluster == c).sum() if (cluster == c).any() else points[c] for c in range(len(points))])
    cluster, distance = nearest()
    return {i: (int(c), int(d)) for i, c, d in zip(ids, cluster, distance)}


@pytest.mark.parametrize("n, k", [(300, 12), (5, 12), (1, 1)])
def test_clusters_match_a_full_search(spark, n, k):
    rng = random.Random(n)
    whole = {i: [rng.randint(-9, 9) for _ in range(4)] for i in range(n)}
    whole |= {i + n: whole[i] for i in range(n // 3)}  # copies, so ties are common
    rows = [(i, [x / 2 + 0.1 for x in v], "x") for i, v in whole.items()]
    bad = [(9001, None, ""), (9002, [], ""), (9003, [1.0] * 3, ""), (9004, [1.0, None, 1.0, 1.0], ""),
           (9005, [1.0, float("nan"), 1.0, 1.0], ""), (9006, [float("inf")] * 4, ""), (9007, [1e300] * 4, "")]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, cluster string").repartition(3)
    found = centroids.cluster_vectors(table, length=4, clusters=k, rounds=3, scale=2).collect()
    want = _clusters(whole, k, 3)
    assert {row["vec_id"]: (row["cluster"], row["distance"]) for row in found} == want
    assert {row["inertia"] for row in found} == {sum(d for _, d in want.values())}
    for row in found:
        assert row["cluster_inertia"] == sum(d for c, d in want.values() if c == row["cluster"])


def test_clusters_of_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert centroids.cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    same = spark.createDataFrame([(None, [0.5, 0.5]), (1, [0.5, 0.5]), (1, [0.5, 0.5])], schema)
    assert [row["distance"] for row in centroids.cluster_vectors(same, length=2).collect()] == [0, 0, 0]


@pytest.mark.parametrize("scale", [3, 1000])
def test_nearest_centroid_skips_nothing_that_is_nearer(scale):
    rng = np.random.default_rng(scale)
    points, vectors = rng.integers(-scale, scale, (30, 7)), rng.integers(-scale, scale, (500, 7))
    number, distance = centroids.NearestCentroid(points)(vectors)
    full = ((vectors[:, None] - points[None]) ** 2).sum(axis=2)
    assert np.array_equal(number, full.argmin(axis=1)) and np.array_equal(distance, full.min(axis=1))


@pytest.mark.parametrize("n", [2, 3, 4, 5, 6, 9, 40])
def test_codewords_stay_apart(n):
    codes = language_id.codewords(n).astype(int)
    differing = [(codes[i] != codes[j]).sum() for i in range(n) for j in range(i)]
    assert min(differing) >= (codes.shape[1] + 1) // 2
    assert n == 2 or len({tuple(column) for column in codes.T}) == codes.shape[1]


SYLLABLES = {"aa": "ba lo ti ra", "bb": "sche ung der ich", "cc": "é ç eau ou", "dd": "qwy zx vk jj", "ee": "да не то по", "ff": "ho he hu ha"}


def _speech(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3))) for _ in range(n))


@pytest.mark.parametrize("n_languages", [1, 2, 4, 6])
def test_held_out_texts_get_their_language(spark, n_languages):
    rng = random.Random(5)
    languages = list(SYLLABLES)[:n_languages]
    rows = [(_speech(rng, lang, rng.randint(3, 60)), lang, 0.0) for lang in languages for _ in range(60)]
    odd = [(None, "aa", 0.0), ("", "aa", 0.0), ("12 !?", None, 0.0), (rows[0][0], None, 0.0)]
    schema = "text string, lang string, score double"
    model = language_id.learn(spark.createDataFrame(rows + odd, schema))
    fresh = [(_speech(rng, lang, 20), lang, 0.0) for lang in languages for _ in range(20)]
    fresh += [(_speech(rng, languages[-1], 300_000).upper(), languages[-1], 0.0), (None, "und", 0.0), ("", "und", 0.0), ("12 !?\n", "und", 0.0)]
    table = spark.createDataFrame(fresh, schema)
    found = table.select("lang", language_id.language(table, model, F.col("text")).alias("found")).collect()
    assert [row["found"]["lang_pred"] for row in found] == [row["lang"] for row in found]
    assert all(0 <= row["found"]["score"] <= 1 for row in found)


def test_a_text_in_two_languages_is_ambiguous(spark):
    rng = random.Random(6)
    rows = [(_speech(rng, lang, 40), lang) for lang in ("aa", "bb", "cc", "dd") for _ in range(40)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language_id.learn(docs)
    mixed = " ".join(_speech(rng, lang, 1) for _ in range(400) for lang in ("aa", "dd"))
    table = spark.createDataFrame([(mixed,), (rows[0][0],)], "text string")
    found = [row[0] for row in table.select(language_id.language(table, model, F.col("text"))).collect()]
    assert found[0]["score"] < found[1]["score"] and not found[1]["ambiguous"]


def test_no_known_language(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    table = spark.createDataFrame([("some text",)], "text string")
    assert table.select(language_id.language(table, language_id.learn(docs), F.col("text"))).first()[0]["lang_pred"] == "und"

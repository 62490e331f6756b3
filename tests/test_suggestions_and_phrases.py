"""One-edit suggestions and top phrases against brute-force versions, on made-up words and texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from streamtally.operators.phrases import top_phrases
from streamtally.operators.suggestions import one_edit_suggestions


def _edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def test_suggestions_match_all_possible_edits(spark):
    rng = random.Random(4)
    letters = "abé😀"
    known = {"".join(rng.choices(letters, k=rng.choice([0, 1, 2, 3, 4, 7, 8, 9, 17, 40]))): rng.randint(1, 5) for _ in range(400)}
    long = "x" * 30_000
    known |= {long + "y": 2, "z" + long: 2, "Word": 9}
    asked = {rng.choice(sorted(_edits(word, letters))) for word in rng.sample(sorted(known), 150)} | {"", "word", "Worrd", "nothing", long}
    asked -= set(known)
    state = spark.createDataFrame([*known.items(), (None, 99)], "word string, count long").repartition(3)
    words = spark.createDataFrame([(word, 7) for word in [*asked, None]], "word string, requests long")
    found = {row["word"]: (row["suggestion"], row["count"]) for row in one_edit_suggestions(words, state).collect()}
    want = {None: (None, None)}
    for word in asked:
        near = _edits(word, letters + "xyzwWord") & set(known) if len(word) < 99 else {long + "y", "z" + long}
        best = min(near, key=lambda w: (-known[w], w.encode()), default=None)
        want[word] = (best, known.get(best))
    assert found == want


def _top(texts: list[str | None], k: int, longest: int, listed: set[str]) -> list[tuple[str, int]]:
    counts: Counter[str] = Counter()
    for text in texts:
        words = (text or "").rstrip(" ").split(" ")
        runs = [words[i:i + n] for n in range(2, longest + 1) for i in range(len(words) - n + 1)]
        counts.update({" ".join(run) for run in runs if all(run)} - listed)
    return sorted(counts.items(), key=lambda found: (-found[1], found[0].encode()))[:k]


@pytest.mark.parametrize("k, longest", [(1, 4), (25, 4), (25, 2), (100_000, 5)])
def test_top_phrases_match_a_full_count(spark, k, longest):
    rng = random.Random(k)
    texts = [" ".join(rng.choices(["a", "b", "c", "é", "", "\t", "dd"], weights=[9, 5, 4, 3, 2, 1, 1], k=rng.randint(0, 12))) for _ in range(300)]
    texts += [None, "", "   ", "a", "a b a b a b a b"] + ["one two three four"] * 70
    listed = {"a b", "a b c", "never seen"}
    table = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "id long, text string").repartition(4)
    found = top_phrases(table, ["id"], "text", k, longest, spark.createDataFrame([(p,) for p in listed], "listed string"))
    assert sorted(((row["phrase"], row["texts"]) for row in found.collect()), key=lambda f: (-f[1], f[0].encode())) == _top(texts, k, longest, listed)


def test_top_phrases_of_nothing(spark):
    assert top_phrases(spark.createDataFrame([], "id long, text string"), ["id"], "text", 5).count() == 0

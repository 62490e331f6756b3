"""Each operator against a brute-force version, on small rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from streamtally.llm import (
    embedding_dedup,
    licence_scan,
    line_dedup,
    lm_scoring,
    ngram_join,
    packing,
    pieces,
    substring_dedup,
    top_k_search,
    toxicity,
)
from streamtally.llm.components import connected_components
from streamtally.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _texts(seed: int = 3) -> list[tuple[int | None, str | None]]:
    """Made-up texts with copies, near-copies, shared passages and lines, and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=30))
    base = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(40)]
    texts = list(base)
    texts += base[:5] + [base[7]] * 12
    for text in base[:15]:
        parts = text.split()
        parts[rng.randrange(len(parts))] = "changed"
        texts.append(" \t".join(parts))
    texts += [f"{text}\n  A Line that many documents SHARE \n{passage}\nend" for text in base[20:30]]
    texts += [None, "", " \n ", "one", "one two", "é " * 30, "x " * 5_000]
    return list(enumerate(texts)) + [(None, base[0]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in _texts()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _with_ids():
    return [(i, t) for i, t in _texts() if i is not None]


def _lower(text: str) -> str:
    return text.encode().lower().decode()


def test_lines(docs, nothing):
    holders = defaultdict(set)
    for i, text in _with_ids():
        for line in (text or "").split("\n"):
            holders[_lower(line.strip(" \t\n\r\x0b\x0c"))].add(i)

    def stays(i, line):
        found = holders[_lower(line.strip(" \t\n\r\x0b\x0c"))]
        return len(_lower(line.strip(" \t\n\r\x0b\x0c"))) < 20 or len(found) < 3 or max(found) == i

    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs.withColumn("last_doc", docs.doc_id)).where("doc_id is not null").collect()}
    assert len(got) == len(_with_ids())
    for i, text in _with_ids():
        lines = (text or "").split("\n")
        kept = [line for line in lines if stays(i, line)]
        assert (got[i].text, got[i].line_dedup.n_lines, got[i].line_dedup.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def test_line_index_is_reversible(docs):
    def state(index):
        shared = line_dedup.repeated_lines(index, index.postings)
        return sorted(map(tuple, index.counts.collect())), sorted(map(tuple, shared.collect()))

    old, new = docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1")
    part, whole = line_dedup.build_index(old), line_dedup.build_index(docs)
    grown = line_dedup.insert_documents(part, new)
    assert state(grown) == state(whole)
    assert state(line_dedup.delete_documents(grown, new.select("doc_id"))) == state(part)


def test_shards_follow_all_keys(spark, docs, monkeypatch):
    whole = sorted(map(tuple, line_dedup.drop_repeated_lines(docs).select("text", "line_dedup.n_dropped").na.fill("").collect()))
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 10)
    index = line_dedup.build_index(docs)
    assert index.shards == 1 + index.counts.count() // 10
    assert sorted(map(tuple, line_dedup.drop_repeated_lines(docs, index).select("text", "line_dedup.n_dropped").na.fill("").collect())) == whole
    grown = line_dedup.insert_documents(line_dedup.build_index(docs.where("doc_id < 5")), docs.where("doc_id >= 5"))
    assert grown.shards == index.shards


def test_cuckoo_filter_forgets_only_what_is_removed():
    values = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    held = line_dedup.CuckooFilter.holding(values)
    assert held.may_hold(values).all()
    for value in values[:10_000]:
        assert held.remove(int(value))
    assert held.may_hold(values[10_000:]).all() and held.may_hold(values[:10_000]).mean() < 0.01


def test_passages(docs, nothing):
    seen: dict[tuple, int] = {}
    want = {}
    for i, text in sorted(_with_ids()):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - 12):
            if seen.setdefault(tuple(words[at:at + 13]), i) < i:
                gone[at:at + 13] = [True] * 13
        want[i] = (b" ".join(w for w, g in zip(words, gone) if not g).decode() if any(gone) else text, sum(gone))
    got = substring_dedup.remove_repeated_passages(docs.withColumn("start", docs.n_chars))
    assert {r.doc_id: (r.text, r.n_removed) for r in got.where("doc_id is not null").collect()} == want
    assert got.where("doc_id is null").agg({"n_removed": "max"}).first()[0] == 0
    assert substring_dedup.remove_repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_near_duplicates(docs, nothing, n, percent):
    sets = {}
    for i, text in _with_ids():
        words = _lower(text or "").encode().split()
        sets[i] = {tuple(words[a:a + n]) for a in range(len(words) - n + 1)} or ({tuple(words)} if words else set())
    label = {i: i for i in sets}
    for _ in range(10):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = ngram_join.near_duplicate_classes(docs, n=n, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), label[i]) for i in sets}
    assert ngram_join.near_duplicate_classes(nothing).count() == 0


def test_tiles_find_every_link(spark, docs, monkeypatch):
    whole = sorted(map(tuple, ngram_join.near_duplicate_classes(docs).collect()))
    monkeypatch.setattr(ngram_join, "TILE_SHINGLES", 200)
    assert sorted(map(tuple, ngram_join.near_duplicate_classes(docs).collect())) == whole


@pytest.mark.parametrize("longest", [2, 5])
def test_pairs_and_chains_find_the_same_classes(docs, monkeypatch, longest):
    whole = sorted(map(tuple, ngram_join.near_duplicate_classes(docs).collect()))
    monkeypatch.setattr(ngram_join, "SHORT_LIST", longest)
    assert sorted(map(tuple, ngram_join.near_duplicate_classes(docs).collect())) == whole


def test_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 90), (90, 80), (100, 100), (None, 3), (80, 90)]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {i: 0 for i in range(31)} | {80: 80, 90: 80, 100: 80}


def test_pieces_equal_the_library(spark, docs):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, codec = sentencepiece.SentencePieceProcessor(model_file=model), pieces.PieceCodec(spark, model)
    odd = ["  two  spaces ", "\ttab\nline\r\n", "日本語のテキスト" * 50, "a▁b", "🎉🎉", "<s> </s>", "\u0000", " " * 40, "word" * 500, None, ""]
    texts = odd + [t for _, t in _texts()]
    ids = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, text string").select("i", codec.encode("text").alias("ids"))
    for row in ids.select("i", "ids", codec.decode("ids").alias("back")).collect():
        want = library.encode(texts[row.i] or "")
        assert (row.ids, row.back) == (want, library.decode(want))


def test_language_model(docs, nothing):
    model = lm_scoring.train(docs.where("doc_id is not null"))
    counts = Counter(w for _, t in _with_ids() for w in [*_lower(t or "").encode().split(), None])
    total, norm = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    got = {r.doc_id: r for r in lm_scoring.score(docs.where("doc_id is not null"), model).collect()}
    assert model.tokens == total
    for i, text in _with_ids():
        words = [*_lower(text or "").encode().split(), None]
        assert (got[i].n_tokens, got[i].n_known) == (len(words), len(words))
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / norm) for w in words))
    automaton = model.automaton
    for context in ([], [1], [5], [5, 9], [20, 3]):
        start = automaton.log10(context)
        mass = sum(10 ** (automaton.log10([*context, word + 1]) - start) for word in range(len(automaton.words)))
        unknown = 10 ** (automaton.log10([*context, 0]) - start) * model.discount * model.distinct / model.tokens
        assert mass + unknown == pytest.approx(1)
    empty = lm_scoring.train(nothing)
    assert lm_scoring.score(docs, empty).where("score < 0").count() == docs.count()


def _backoff_score(texts: list[str], order: int = 3):
    """A plain backoff model over tuples of words, as a function from a text to its log10 probability."""
    split = [[*_lower(t).encode().split(), None] for t in texts]
    counts = [Counter(tuple(words[i:i + n]) for words in split for i in range(len(words) - n + 1)) for n in range(1, order + 1)]
    total, once, twice = sum(counts[0].values()), *(sum(n == k for n in counts[0].values()) for k in (1, 2))
    discount = max(once, 1) / (max(once, 1) + 2 * max(twice, 1))
    share = {gram: (n - discount) / total for gram, n in counts[0].items()}
    for longer, shorter in zip(counts[1:], counts):
        share |= {gram: (n - lm_scoring.DISCOUNT) / shorter[gram[:-1]] for gram, n in longer.items() if n >= lm_scoring.LEAST}
    used, lower = defaultdict(float), defaultdict(float)
    for gram in share:
        if len(gram) > 1:
            used[gram[:-1]] += share[gram]
            lower[gram[:-1]] += share[gram[1:]]
    back = {context: max(1 - used[context], 1e-9) / max(1 - lower[context], 1e-9) for context in used}

    def chance(context: tuple, word: bytes | None) -> float:
        if (*context, word) in share:
            return share[*context, word]
        return back.get(context, 1.0) * chance(context[1:], word) if context else max(discount * len(counts[0]), 0.5) / total

    def score(text: str) -> float:
        words = [*_lower(text).encode().split(), None]
        return sum(math.log10(chance(tuple(words[max(0, i - order + 1):i]), word)) for i, word in enumerate(words))

    return score


@pytest.mark.parametrize("min_share", [1e-6, 0.01])
def test_scores_equal_a_plain_backoff_model(spark, min_share):
    rng = random.Random(9)
    texts = [" ".join(rng.choices("a b c d e f g h".split(), weights=[9, 7, 5, 4, 3, 2, 1, 1], k=rng.randint(0, 25))) for _ in range(60)]
    asked = texts[:10] + ["", "never seen", "a b never c a b", "A B a b A"]
    schema = "doc_id long, text string"
    model = lm_scoring.train(spark.createDataFrame(list(enumerate(texts)), schema).repartition(3), min_share=min_share)
    plain = _backoff_score(texts)
    found = lm_scoring.score(spark.createDataFrame(list(enumerate(asked)), schema), model).collect()
    assert {r.doc_id: r.score for r in found} == pytest.approx({i: plain(text) for i, text in enumerate(asked)})


def test_rare_ngrams_count_outside_the_automaton(docs):
    texts = docs.where("doc_id is not null")
    scores = []
    for share in (1e-6, 0.02, 2.0):
        model = lm_scoring.train(texts, min_share=share)
        scores.append({r.doc_id: r.score for r in lm_scoring.score(texts, model).collect()})
    assert not len(model.automaton.items)
    assert scores[1] == pytest.approx(scores[0]) and scores[2] == pytest.approx(scores[0])


def test_training_leaves_only_the_weights_on_disk(spark, docs):
    root = Path(checkpoint_root(spark).removeprefix("file:"), "streamtally")
    before = set(root.glob("*/*"))
    model = lm_scoring.train(docs.where("doc_id is not null"))
    assert {path.parent.name for path in set(root.glob("*/*")) - before} == {"gram-weights"}
    assert model.weights.where("size = 3").count() > 0


def test_toxicity_of_held_out_texts(spark, nothing):
    rng = random.Random(5)
    words = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in "nrst"]
    # Insults made up for the test.
    insults = ["grumpwort", "snotling", "blockhead"]
    rows = []
    for i in range(900):
        text, toxic = rng.choices(words, k=60), int(i % 4 == 0)
        for _ in range(4 * toxic):
            text[rng.randrange(60)] = rng.choice(insults)
        rows.append((i, " ".join(text), toxic))
    rows += [(None, "blockhead", 1), (1000, None, 0), (1001, "", 0), (1002, "fine", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(table, table.where("doc_id is null or doc_id < 600 or doc_id >= 1000"))
    scores = {r.doc_id: r.score for r in table.select("doc_id", toxicity.toxicity_score(model, table.text).alias("score")).collect()}
    assert all((scores[i] >= 0.7) == (toxic == 1) for i, _, toxic in rows if i is not None and 600 <= i < 1000)
    assert scores[1000] == scores[1001] < 0.7
    assert toxicity.learn(nothing, nothing.selectExpr("doc_id", "1 AS toxic")).terms == ()


def test_a_quoted_insult_scores_lower_than_a_direct_one(spark):
    rng = random.Random(12)
    words = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in "nrst"]

    def text(*inside):
        return " ".join([*rng.choices(words, k=20), *inside, *rng.choices(words, k=20)])

    # An insult made up for the test: used in toxic texts, and now and then reported in clean ones.
    rows = [(i, text("grumpwort"), 1) for i in range(400)] + [(i, text(), 0) for i in range(400, 800)]
    rows += [(i, text("he", "said", '"grumpwort"'), 0) for i in range(800, 810)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(table, table)
    asked = spark.createDataFrame([(text("grumpwort"),), (text("she", "called", "him", '"grumpwort"'),), (text(),)], "text string")
    direct, quoted, clean = (row[0] for row in asked.select(toxicity.toxicity_score(model, asked.text)).collect())
    assert direct > 0.7 and direct - quoted > 0.1 and quoted > clean


def test_lexicon_matches_terms_one_edit_away():
    lexicon = toxicity.Lexicon(["snotling", "oaf", "grump*"])
    assert [lexicon(w) for w in ("snotling", "snotlng", "snootling", "snotlinx", "snotl", "oaf", "oat", "grumpy!", "grampy", "grin")] == [2, 1, 1, 1, 0, 2, 0, 2, 1, 0]


def test_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(np.vstack([base, base[:20] + 0.03 * rng.normal(size=(20, 16)), base[:5], 3 * base[5:8]]))]
    clean = dict(rows)
    rows += [(200, None), (201, []), (202, [0.0] * 16), (203, [1.0, None] * 8), (204, [float("nan")] * 16), (205, [1.0, 2.0]), (206, [float("inf")] * 16)]
    table = spark.createDataFrame([(i, v, i) for i, v in rows], "vec_id long, embedding array<double>, n long").repartition(3)
    matrix = np.array(list(clean.values()))
    unit = matrix / np.linalg.norm(matrix, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    assert {i: got[i].n_links for i in got} == dict(enumerate(links.tolist())) | {i: 0 for i in range(200, 207)}
    assert all(got[i].component_id == min(np.flatnonzero(unit @ unit[i] >= 0.95)) for i in range(20))
    assert embedding_dedup.near_duplicate_vectors(table.limit(0)).count() == 0

    whole = np.floor(1024 * matrix)
    want = set()
    for q in range(0, len(whole), 10):
        score = whole @ whole[q]
        best = [j for j in np.lexsort((np.arange(len(whole)), -score)) if j != q][:10]
        want |= {(q, rank + 1, int(j), int(score[j])) for rank, j in enumerate(best)}
    assert set(map(tuple, top_k_search.top_k(table, table.vec_id % 10 == 0).collect())) == want
    assert top_k_search.top_k(table.limit(0), table.vec_id % 10 == 0).count() == 0


def test_licences(spark, nothing):
    name, text = licence_scan.LICENCES[0]
    spelled = "Copyright (c) 1999 Somebody\n" + text.replace(",", " ,").upper()
    rows = [(1, spelled), (2, "words\nreleased under the MIT Licence\nwords"), (3, "Released under the MIT License, mostly."), (4, None), (5, "")]
    got = licence_scan.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in got} == {(1, name, True, 0), (2, "MIT", False, 1)}
    assert licence_scan.scan_licences(nothing).count() == 0
    notice = spark.createDataFrame([(1, "Copyright (c) 2020 Someone made up\r\n" + text.upper())], "doc_id long, text string")
    assert [(r.licence, r.whole_text) for r in licence_scan.scan_licences(notice).collect()] == [(name, True)]


def test_full_licence_texts(spark):
    stored = os.path.join(os.path.dirname(licence_scan.__file__), "licences")
    rows, want = [], set()

    def add(name, text):
        rows.append((len(rows), text))
        want.add((len(rows) - 1, name))

    for file in sorted(os.listdir(stored)):
        with open(os.path.join(stored, file), encoding="utf-8") as lines:
            text = lines.read()
        add(file.removesuffix(".txt"), text)
        if file.startswith(("Apache", "GPL", "LGPL", "MPL")):
            add(file.removesuffix(".txt"), text.strip().partition("\n\n")[2])
        if file.startswith("Apache"):  # the holder is made up
            add("Apache-2.0", text.replace("Copyright [yyyy] [name of copyright owner]", "Copyright 2020 Someone"))
            add("Apache-2.0", text.partition("   APPENDIX")[0])
    short = dict(reversed([pair for pair in licence_scan.LICENCES if pair[1].startswith(("Permission is hereby", "Redistribution"))]))
    for name, title in [("MIT", ""), ("MIT", "The MIT License (MIT)"), ("BSD-3-Clause", "BSD 3-Clause License"), ("BSD-2-Clause", "")]:
        add(name, f"{title}\n\nCopyright (c) 2020, Someone\n\n{short[name]}")
    found = licence_scan.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).where("whole_text").collect()
    assert {(r.doc_id, r.licence) for r in found} == want
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "Unlicense"} <= {r.licence for r in found}


def test_packing(docs, nothing):
    rows = packing.pack_documents(docs, lengths=(64, 128, 1024)).collect()
    words, sequences = Counter(), defaultdict(list)
    for r in rows:
        words[r.doc_id] += r.n_words
        sequences[r.sequence_id].append(r)
    assert sum(words.values()) == sum(len((t or "").encode().split()) for _, t in _texts())
    for parts in sequences.values():
        parts.sort(key=lambda r: r.position)
        ends = np.cumsum([r.n_words + 1 for r in parts])
        assert [r.position for r in parts] == [0, *ends[:-1]]
        assert parts[0].capacity == min(c for c in (64, 128, 1024) if c >= ends[-1])
    assert packing.pack_documents(nothing).count() == 0


def _least_cost(sizes, lengths):
    """The cheapest packing of a few pieces, by trying every grouping."""
    if not sizes:
        return 0.0
    first, *rest = sizes
    best = math.inf
    for chosen in range(1 << len(rest)):
        total = first + sum(s for i, s in enumerate(rest) if chosen >> i & 1)
        if total <= lengths[-1]:
            cost = packing.sequence_cost(min(n for n in lengths if n >= total))
            best = min(best, cost + _least_cost([s for i, s in enumerate(rest) if not chosen >> i & 1], lengths))
    return best


def test_packing_costs_little_more_than_the_best():
    def cost(sizes, lengths=packing.LENGTHS):
        placed, capacity = packing.best_fit(np.array(sizes), lengths)
        filled = np.bincount(placed, sizes, len(capacity))
        assert (filled <= capacity).all()
        return sum(map(packing.sequence_cost, capacity.tolist()))

    assert cost([300, 300, 300]) == packing.sequence_cost(1024)
    rng = random.Random(8)
    ours = best = 0.0
    for _ in range(60):
        sizes = [rng.choice([rng.randint(1, 600), rng.randint(1, 4000)]) for _ in range(rng.randint(1, 7))]
        least, single = _least_cost(sizes, packing.LENGTHS), sum(packing.sequence_cost(min(n for n in packing.LENGTHS if n >= s)) for s in sizes)
        assert least <= cost(sizes) <= single
        ours, best = ours + cost(sizes), best + least
    assert ours < 1.06 * best


def test_a_whole_text_of_the_greatest_length_is_not_rewritten(spark):
    texts = ["a\n  b " * 4 + "c", "a\n  b " * 8]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = packing.with_texts(packing.pack_documents(table, lengths=(4, 10)), table, lengths=(4, 10)).collect()
    assert sorted((row["doc_id"], row["first_word"], row["text"]) for row in found) == [(0, 0, texts[0]), (1, 0, "a b a b a b a b a"), (1, 9, "b a b a b a b")]


def test_copies_do_not_lengthen_shingle_lists(spark):
    # Many copies of one text, read in different tasks, and a text that shares one shingle with it.
    rows = [(i, 30, b"a", b"a", [1, 2, 3]) for i in range(20)] + [(20, 30, b"b", b"b", [1, 8, 9])]
    filled = spark.createDataFrame(rows, "doc long, n_shingles long, digest binary, prefix_group binary, prefix array<long>")
    assert ngram_join._families(filled, 80).count() == 0
    alike = spark.createDataFrame([(21, 30, b"c", b"a", []), (22, 30, b"d", b"d", [1, 2, 3, 4])], filled.schema)
    found = {r.doc for r in ngram_join._families(filled.unionByName(alike), 80).collect()}
    assert found == {0, 21}


def test_long_texts_that_share_phrases_are_not_compared(spark):
    # Made-up texts; each holds three phrases of rare words that many others hold too.
    rng = random.Random(4)
    phrases = [" ".join(f"rare{k}x{i}" for i in range(8)) for k in range(6)]
    texts = []
    for i in range(40):
        parts = rng.choices([f"w{i}" for i in range(400)], k=1500)
        for phrase in rng.sample(phrases, 3):
            parts.insert(rng.randrange(len(parts)), phrase)
        texts.append((i, " ".join(parts)))
    found = ngram_join._prefixes(spark.createDataFrame(texts, "doc long, text string"), 5, 80)
    assert ngram_join._families(found, 80).count() == 0


@pytest.mark.parametrize("percent", [75, 80, 90])
def test_long_near_copies_are_compared(spark, percent):
    rng = np.random.default_rng(percent)
    rows = []
    for size in (780, 900, 1000, 1023, 1024, 1300, 2047, 2048, 2500, 5000):
        least = -(-percent * size // 100)
        middle = (size - least) // 2
        # As far apart as the threshold allows: a part of the whole, and two parts that differ both ways.
        for one, other in ((slice(None), slice(least)), (slice(middle, None), slice(least + middle))):
            whole = rng.integers(0, 1 << 63, size, np.uint64)
            for items in (np.unique(whole[one]), np.unique(whole[other])):
                prefix = ngram_join._prefix(items, items % np.uint64(1000), percent)
                name = str(len(rows)).encode()
                rows.append((len(rows), len(items), name, name, prefix.view(np.int64).tolist()))
    filled = spark.createDataFrame(rows, "doc long, n_shingles long, digest binary, prefix_group binary, prefix array<long>")
    family = {r.doc: r.family for r in ngram_join._families(filled, percent).collect()}
    assert all(family[i] == family[i + 1] for i in range(0, len(rows), 2))

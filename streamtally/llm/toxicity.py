"""Toxicity scores from a learned lexicon that tolerates misspelling and quotation.

The lexicon comes from labelled documents: words, and word beginnings shared
by many inflected forms, that occur in toxic texts in many different contexts
and practically never in clean ones. It is stored as a trie. Each word of a
text runs a Levenshtein automaton over that trie, which finds terms at most
one edit away. A hit whose surrounding words hold quotation marks or a verb
of reporting counts as quoted. A logistic model, fitted on the same labelled
documents, weighs plain, quoted, exact and misspelled hits against each other.
"""

import sys
import types
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.llm.texts import text_chunks

MEMO_WORDS = 250_000
CONTEXT_WORDS = 6
STEM_CHARS = range(4, 9)
EDGE = "\"'`.,;:!?()[]{}<>*_-~/\\|“”„‘’«»…¡¿"
QUOTE_MARKS = ("\"", "“", "”", "„", "«", "»")
REPORTING = {"said", "says", "called", "quoted", "quote", "wrote", "word", "term", "insult", "dijo", "dit", "sagte", "nannte"}


class Lexicon:
    """Trie of terms; a term ending in ``*`` matches any word that begins with it."""

    def __init__(self, terms: list[str]):
        self.root: dict = {}
        self.memo: dict[str, int] = {}
        for term in terms:
            node = self.root
            for char in term.rstrip("*"):
                node = node.setdefault(char, {})
            node["begins" if term.endswith("*") else "equals"] = len(term.rstrip("*"))

    def match(self, word: str) -> int:
        """2: a term, 1: one edit from a term of five or more letters, 0: neither."""
        size = len(word)
        at: dict[str, int] = {}
        for i, char in enumerate(word):
            at[char] = at.get(char, 0) | 2 << i
        best, whole, full = 0, 1 << size, (2 << size) - 1
        # Bit i of exact (near): the path equals (is one edit from) the first i letters.
        stack = [(self.root, 1, 3)]
        while stack:
            node, exact, near = stack.pop()
            for char, child in node.items():
                if char == "equals":
                    if exact & whole:
                        return 2
                    if near & whole and child >= 5:
                        best = 1
                elif char == "begins":
                    if exact:
                        return 2
                    if near and child >= 5:
                        best = 1
                else:
                    same = at.get(char, 0)
                    now = exact << 1 & same
                    close = (near << 1 & same | exact << 1 | exact | now << 1 | now) & full
                    if close:
                        stack.append((child, now, close))
        return best

    def __call__(self, token: str) -> int:
        found = self.memo.get(token)
        if found is None:
            found = self.match(token.strip(EDGE))
            if len(self.memo) < MEMO_WORDS:
                self.memo[token] = found
        return found

    def features(self, text: str) -> list[float]:
        """Hits of a text: exact plain, exact quoted, misspelled plain, misspelled quoted."""
        words = text.lower().split()
        counts = [0, 0, 0, 0]
        for i in [i for i, kind in enumerate(map(self, words)) if kind]:
            around = words[max(0, i - CONTEXT_WORDS):i + CONTEXT_WORDS + 1]
            quoted = any(w.strip(EDGE) in REPORTING or any(m in w for m in QUOTE_MARKS) for w in around)
            counts[2 * (self(words[i]) == 1) + quoted] += 1
        return counts


def _inputs(hits: np.ndarray) -> np.ndarray:
    hits = np.asarray(hits, float).reshape(-1, 4)
    return np.hstack([np.ones((len(hits), 1)), hits > 0, np.log1p(hits)])


@dataclass(frozen=True)
class ToxicityModel:
    terms: tuple[str, ...]
    weights: tuple[float, ...]

    def score(self, hits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_inputs(hits) @ np.array(self.weights), -30, 30)))


def _worker_lexicon(terms: tuple[str, ...]) -> Lexicon:
    """The lexicon of this Python worker with its memory of words, kept between tasks."""
    kept = sys.modules.setdefault("streamtally_lexicons", types.ModuleType("streamtally_lexicons")).__dict__
    key = "\n".join(terms)
    if key not in kept:
        kept.clear()
        kept[key] = Lexicon(list(terms))
    return kept[key]


def _stems(word: str) -> list[str]:
    return [word] + [word[:n] + "*" for n in STEM_CHARS if n <= len(word)]


def _term_counts(texts: DataFrame, only: set[str] | None = None) -> DataFrame:
    """(term, toxic, clean): documents holding each term, or with ``only`` its distinct contexts."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, chunk in text_chunks(batches):
            found: Counter = Counter()
            for toxic, text in zip(labels, chunk):
                words = [w.strip(EDGE) for w in text.decode().lower().split()]
                if only is None:
                    found.update((s, "", toxic) for s in {s for w in set(words) if w for s in _stems(w)})
                else:
                    found.update({(s, before, toxic) for before, w in zip(["", *words], words) if w for s in _stems(w) if s in only})
            terms, contexts, toxic = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(contexts, pa.string()), pa.array(toxic, pa.int64()),
                                              pa.array(found.values(), pa.int64())], names=["term", "context", "toxic", "n"])

    rows = texts.select("toxic", "text").mapInArrow(emit, "term string, context string, toxic long, n long")
    if only is not None:
        rows = rows.select("term", "context", "toxic").distinct().withColumn("n", F.lit(1))
    return rows.groupBy("term").agg(F.sum(F.col("n") * F.col("toxic")).alias("toxic"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("clean"))


def _pure(counts: DataFrame, support: int, purity: float, limit: int) -> list[str]:
    rows = (counts.where((F.col("toxic") >= support) & (F.col("toxic") >= purity * (F.col("toxic") + F.col("clean"))))
            .orderBy(F.desc("toxic"), "term").limit(limit).collect())
    return [row["term"] for row in rows]


def learn(docs: DataFrame, labels: DataFrame, max_per_class: int = 6_000, evidence: float = 14.0, purity: float = 0.97,
          max_terms: int = 20_000) -> ToxicityModel:
    """Fit the lexicon and the weights on docs (doc_id, text) and labels (doc_id, toxic).

    At most ``max_per_class`` labels of either class (0 and 1) are used, those
    with the smallest hashed ids, so their list is small enough to broadcast
    whatever the size of ``docs``. Null texts are left out. The lexicon holds at
most ``max_terms`` terms, those in most toxic texts of that sample. A term
    needs so many distinct contexts in toxic texts that finding them all there
    by chance has a log-probability below minus ``evidence``. Without usable
    documents of both classes the model scores every text near 0.
    """
    usable = labels.where("toxic in (0, 1) and doc_id is not null")
    picked = None
    for label in (0, 1):
        ids = usable.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_class)
        picked = ids if picked is None else picked.unionByName(ids)
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(F.col("toxic").cast("long").alias("toxic"), "text").persist()
    try:
        share = texts.agg(F.avg("toxic")).first()[0] or 1.0
        support = int(np.ceil(evidence / -np.log(min(share, 0.9))))
        candidates = set(_pure(_term_counts(texts), min(support, 3), purity, max_terms))
        pure = set(_pure(_term_counts(texts, candidates), support, purity, max_terms)) if candidates else set()
        # A beginning covers all longer ones and the words under it.
        terms = tuple(sorted(t for t in pure if not any(t.rstrip("*")[:n] + "*" in pure for n in STEM_CHARS
                                                        if n < len(t.rstrip("*")) or n == len(t) and t[-1] != "*")))
        hits = texts.select("toxic", _hits(terms, F.col("text")).alias("hits")).collect()
    finally:
        texts.unpersist()
    if not {0, 1} <= {row["toxic"] for row in hits}:
        return ToxicityModel((), (-30.0,) + (0.0,) * 8)
    inputs, labels = _inputs(np.array([row["hits"] for row in hits])), np.array([row["toxic"] for row in hits], float)
    weights = np.zeros(inputs.shape[1])
    for _ in range(50):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        ridge = 0.5 * np.r_[0.01, np.ones(len(weights) - 1)]
        step = np.linalg.solve(inputs.T @ (inputs * (p * (1 - p))[:, None]) + np.diag(ridge), inputs.T @ (labels - p) - ridge * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return ToxicityModel(terms, tuple(float(w) for w in weights))


def _hits(terms: tuple[str, ...], text: Column) -> Column:
    def hits(texts: pa.Array) -> pa.Array:
        lexicon = _worker_lexicon(terms)
        return pa.array([lexicon.features(t or "") for t in texts.to_pylist()], pa.list_(pa.int64()))

    return F.arrow_udf(hits, T.ArrayType(T.LongType()))(text)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score of each whole text between 0 and 1; null and empty texts score like texts without hits."""

    def score(texts: pa.Array) -> pa.Array:
        lexicon = _worker_lexicon(model.terms)
        return pa.array(model.score(np.array([lexicon.features(t or "") for t in texts.to_pylist()])))

    return F.arrow_udf(score, T.DoubleType())(text)

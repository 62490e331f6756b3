"""Language of each text, by error-correcting output codes over character n-grams.

Every language has a codeword of bits, and codewords differ in many places.
One binary classifier per bit tells from a text's n-grams which value its
language has there. A text gets the language whose codeword its bits fit best,
so a few wrong bits do not change the answer. Each bit counts as much as its
classifier told the two sides apart on texts that it did not learn from.

N-grams are those of the bytes of the lower-cased text, where every run of
ASCII characters other than letters is one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.storage import saved, summed_array

# Texts per language, chosen by hash, that a model learns from.
TEXTS_PER_LANGUAGE = 4_000
UNKNOWN = "und"
# A text is ambiguous when the second language is at least this likely compared with the first.
AMBIGUOUS = 0.5

_ORDERS = (2, 3, 4)
_BUCKETS = 1 << 15
_FEATURES = _BUCKETS * len(_ORDERS)
_SLICE = 1 << 20
_TASKS = 32
_SHARPNESS = 4.0
_SPACES = bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords (+1 or -1 per bit), and what each bit's classifier learned."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    middle: np.ndarray
    reach: np.ndarray
    trust: np.ndarray


def codewords(n: int) -> np.ndarray:
    """``n`` rows of +1 and -1, any two of which differ in about half of the columns or more.

    Up to five languages get every way to split them in two; more get rows
    of a Hadamard matrix without its constant column.
    """
    if n < 6:
        return np.array([[1 if i == 0 or split >> (i - 1) & 1 else -1 for split in range(2 ** (n - 1) - 1)] for i in range(n)], np.int8).reshape(n, -1)
    size = 1 << (n - 1).bit_length()
    return np.array([[-1 if (i & j).bit_count() % 2 else 1 for j in range(1, size)] for i in range(n)], np.int8)


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from the texts of ``docs`` whose language is known.

    Of each language about ``per_language`` texts are used, chosen by their
    hash; three quarters teach the n-grams and one quarter sets how far each
    bit is trusted. Rows without a language or without a letter are left out.
    """
    known = docs.where(F.col(lang_col).isNotNull() & has_letter(F.col(text_col))).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    counts = {row["lang"]: row["n"] for row in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    codes = codewords(len(languages)) if languages else np.zeros((0, 0), np.int8)
    n_bits = codes.shape[1]
    if not n_bits:
        return LanguageModel(languages, codes, np.zeros((_FEATURES, 0), np.float32), *[np.zeros(0)] * 3)

    shares = F.create_map(*[F.lit(v) for name in languages for v in (name, min(1.0, per_language / counts[name]))])
    number = F.create_map(*[F.lit(v) for i, name in enumerate(languages) for v in (name, i)])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    sample = saved(known.where(drawn < shares[F.col("lang")] * 1_000_000)
                   .select("text", number[F.col("lang")].alias("lang"), (F.pmod(F.xxhash64("text", F.lit(1)), F.lit(4)) == 0).alias("check"))
                   .repartition(_TASKS), "language-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((len(languages), _FEATURES))
        for text, lang in _labelled(batches):
            for found in _ngrams(text):
                total[lang] += np.bincount(found, minlength=_FEATURES)
        return total.ravel()

    seen = summed_array(sample.where("not check"), len(languages) * _FEATURES, count).reshape(len(languages), _FEATURES)
    share = np.log((seen + 0.5) / (seen + 0.5).sum(axis=1, keepdims=True))
    sides = [(codes == side).astype(float) for side in (1, -1)]
    # A side's n-gram has the mean log share of its languages.
    weights = sum(sign * (side / side.sum(axis=0)).T @ share for sign, side in zip((1, -1), sides)).T.astype(np.float32)

    def measure(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((3, 2, n_bits))
        for text, lang in _labelled(batches):
            margin = _margins(text, weights)
            for side in (0, 1):
                on = codes[lang] == (1, -1)[side]
                total[:, side, on] += np.stack([np.ones(n_bits), margin, margin**2])[:, on]
        return total.ravel()

    n, total, squares = summed_array(sample.where("check"), 6 * n_bits, measure).reshape(3, 2, n_bits)
    means = total / np.maximum(n, 1)
    spread = np.sqrt(np.maximum(squares / np.maximum(n, 1) - means**2, 0)).sum(axis=0)
    reach = np.maximum((means[0] - means[1]) / 2, 1e-3)
    trust = reach / (reach + spread)
    return LanguageModel(languages, codes, weights, means.mean(axis=0), reach, trust / trust.sum())


def has_letter(text: Column) -> Column:
    """True for a text with a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def language(docs: DataFrame, model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for the whole ``text``.

    Texts that are null or have no letter get ``und`` and the score 0, as do
    all texts where the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def decide(texts):
        known = shared.value
        out = []
        for value in texts.cast(pa.binary()):
            fit = _fits(_margins(value.as_py() or b"", known.weights), known)
            order = np.argsort(-fit, kind="stable")[:2]
            out.append({"lang_pred": known.languages[order[0]], "score": float(fit[order[0]]),
                        "ambiguous": len(order) > 1 and bool(fit[order[1]] >= AMBIGUOUS * fit[order[0]])})
        return pa.array(out, pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())]))

    decide.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    kind = "lang_pred string, score double, ambiguous boolean"
    none = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous"))
    if not model.languages:
        return none
    return F.when(has_letter(text), F.arrow_udf(decide, kind)(text)).otherwise(none)


def _fits(margin: np.ndarray, model: LanguageModel) -> np.ndarray:
    """How well the text's bits fit each language, as shares that add up to 1."""
    bits = np.clip((margin - model.middle) / model.reach, -2, 2)
    loss = np.exp(-model.codes * bits) @ model.trust if len(bits) else np.zeros(len(model.languages))
    fit = np.exp(-_SHARPNESS * (loss - loss.min()))
    return fit / fit.sum()


def _margins(text: bytes, weights: np.ndarray) -> np.ndarray:
    """Mean weight of the text's n-grams for each bit."""
    total, n = np.zeros(weights.shape[1]), 0
    for found in _ngrams(text):
        total += weights[found].sum(axis=0, dtype=float)
        n += len(found)
    return total / max(n, 1)


def _ngrams(text: bytes) -> Iterator[np.ndarray]:
    """Buckets of the n-grams of a text, in bounded slices."""
    plain = b" %b " % text.decode("utf-8", "replace").lower().encode().translate(_SPACES)
    data = np.frombuffer(plain, np.uint8)
    data = data[np.append(True, (data[1:] != 0x20) | (data[:-1] != 0x20))].astype(np.uint32)
    for start in range(0, len(data), _SLICE):
        part = data[start:start + _SLICE + max(_ORDERS) - 1]
        found = []
        for place, n in enumerate(_ORDERS):
            m = min(_SLICE, len(part) - n + 1)
            if m <= 0:
                continue
            code = part[:m].copy()
            for k in range(1, n):
                code = code << np.uint32(8) | part[k:k + m]
            found.append((code * np.uint32(0x9E3779B1) >> np.uint32(17)).astype(np.int64) + place * _BUCKETS)
        if found:
            yield np.concatenate(found)


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, int]]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for text, lang in zip(texts, batch.column("lang")):
            yield text.as_py(), lang.as_py()

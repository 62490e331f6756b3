"""Licence scan by canonical digest lookup.

A text and its lines are brought to a canonical form: lower case, copyright
lines out, punctuation to single spaces, equivalent spellings made one. The
digest of the whole form is joined with those of the known licences, so a
match means that the entire text (or line) is that licence.

Each line is brought to its form once, inside the generator that lists the
digests, so that no later filter or join computes a form again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.licence_texts import LICENCES

#: Spellings that count as the same word, after lowering and punctuation.
SPELLINGS = [("licence", "license"), ("licencing", "licensing"), ("organisation", "organization"), ("authoris", "authoriz"),
             ("recognis", "recogniz"), ("favour", "favor"), ("fulfil ", "fulfill "), ("judgement", "judgment"), ("whilst", "while"),
             ("copyright owner", "copyright holder"), ("sub license", "sublicense"), ("non commercial", "noncommercial"),
             ("https ", "http ")]
_COPYRIGHT_LINE = r"^[^\p{L}\p{N}]*(copyright\s*(\(c\)|©|\d{4}|[<\[{]y(ear|yyy))|\(c\)\s|©|all rights reserved)"
_COPYRIGHT_SIGNS = ("copyright", "(c)", "©", "all rights reserved")


def _line_form(line: Column) -> Column:
    """Words of a lower-cased line with single spaces; none for a copyright line."""
    signed = reduce(Column.__or__, [F.contains(line, F.lit(sign)) for sign in _COPYRIGHT_SIGNS])
    return F.when(signed & line.rlike(_COPYRIGHT_LINE), "").otherwise(F.trim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " ")))


def _line_forms(text: Column) -> Column:
    return F.transform(F.split(F.lower(text), r"\r?\n|\r"), _line_form)


def _spelled(form: Column) -> Column:
    return reduce(lambda done, pair: F.replace(done, F.lit(pair[0]), F.lit(pair[1])), SPELLINGS, form)


def _joined(forms: Column) -> Column:
    return F.array_join(F.filter(forms, lambda form: form != ""), " ")


def canonical(text: Column) -> Column:
    """The canonical form of a text; null stays null."""
    return _spelled(_joined(_line_forms(text)))


def known_licences(spark, texts: list[tuple[str, str]] = LICENCES) -> DataFrame:
    """(licence, digest) of known (identifier, text) pairs."""
    forms = spark.createDataFrame(texts, "licence string, text string").select("licence", canonical(F.col("text")).alias("form"))
    return forms.where("form != ''").select("licence", F.sha2("form", 256).alias("digest")).distinct()


def scan_licences(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, licence, whole_text, n_lines): licences that a document is, or states on a line.

    One row per document and licence. ``whole_text`` tells whether the entire
    text is the licence, ``n_lines`` how many of its lines are. Texts without
    a known licence, null and empty texts and rows without an id give no row;
    rows that repeat an id count together.
    """
    if known is None:
        known = F.broadcast(known_licences(docs.sparkSession))  # as long as the list in the code
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    forms = texts.select("doc_id", F.explode_outer(F.array(_line_forms(F.col("text")))).alias("forms"))

    def digest(form: Column, is_line: bool) -> Column:
        return F.struct(F.sha2(_spelled(form), 256).alias("digest"), F.lit(is_line).alias("is_line"))

    units = F.concat(F.array(digest(_joined(F.col("forms")), False)),
                     F.transform(F.filter("forms", lambda form: form != ""), lambda form: digest(form, True)))
    found = forms.select("doc_id", F.explode_outer(units).alias("unit")).select("doc_id", "unit.*")
    return (found.join(known, "digest").groupBy("doc_id", "licence")
            .agg(F.bool_or(~F.col("is_line")).alias("whole_text"), F.count_if("is_line").alias("n_lines")))

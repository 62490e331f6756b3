"""Jobs over a folder of stored tables, one per operator of this subpackage.

Each takes (spark, tables_dir), reads whole tables and returns one row per
document or vector (or per query and rank). Long results are returned as
SHA-256 digests of the operator's output.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm import (
    centroids,
    embedding_dedup,
    language_id,
    licence_scan,
    line_dedup,
    lm_scoring,
    merkle,
    ngram_join,
    packing,
    pieces,
    substring_dedup,
    top_k_search,
    toxicity,
)
from streamtally.sources.tables import read_table


def line_dedup_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many repeat elsewhere and were dropped, digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.select("doc_id", "line_dedup.n_lines", "line_dedup.n_dropped",
                       F.sha2("text", 256).alias("kept_sha256"))


def substring_dedup_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many an earlier document repeats, digest of the kept words."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = substring_dedup.remove_repeated_passages(docs)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    n_kept = F.when(words == "", 0).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) + 1)
    return kept.select("doc_id", (n_kept + F.col("n_removed")).cast("long").alias("n_words"), "n_removed",
                       F.sha2(words, 256).alias("kept_sha256"))


def ngram_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its 3-word shingles and the class of documents 90% alike or more."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return ngram_join.near_duplicate_classes(docs, n=3, percent=90)


def piece_round_trip(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Per document: number and digest of its SentencePiece ids, digest of the text they decode to.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    codec = pieces.PieceCodec(spark, model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents, by hashed id, is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.learn(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document; a fifth of the documents, by hashed id, is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model = lm_scoring.train(docs.where(~held_out))
    return lm_scoring.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: others at a cosine of 0.95 or more, its class, and whether dedup keeps it."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def top_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 highest integer inner products of every hundredth vector with all others."""
    return top_k_search.top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def licence_scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that are, or state on a line of their own, a known licence."""
    return licence_scan.scan_licences(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document, whole or in pieces, in sequences of 512 to 8192 words."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its hash, its language's and the table's root, and whether a copy of it still proves.

    The copy of a third of the documents, by hashed id, has its letters A-Z
    lower-cased, which the proof must catch wherever it changes the text.
    """
    docs = read_table(spark, tables_dir, "documents")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, merkle.record_digest(["doc_id", "source", "lang", "n_chars", lowered]))
    hashed = docs.select("doc_id", "lang", merkle.record_digest(["doc_id", "source", "lang", "n_chars", "text"]).alias("digest"), altered.alias("altered"))
    proofs = merkle.with_proofs(hashed, F.col("digest"), F.col("lang"), F.col("doc_id"))
    found = proofs.withColumn("folded_root", merkle.folded(F.coalesce("altered", "leaf"), F.col("steps")))
    return found.select("doc_id", "leaf", "subroot", "root", merkle.siblings_digest(F.col("steps")).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: its cluster among 40 and its distance, after five rounds."""
    return centroids.cluster_vectors(read_table(spark, tables_dir, "embeddings"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a third of the documents, by hashed id, is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.learn(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language(docs, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")

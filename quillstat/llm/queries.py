"""Corpus jobs over the tables documents, labels and pages: each returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.llm import (fingerprints, fuzzy_lines, language_id, main_text, near_duplicates, packing, quality_rules, repeated_passages, surrogates,
                           token_stream)
from quillstat.session import read_table


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.json"), with_ids=False)


def transcoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    out = token_stream.transcode_texts(read_table(spark, data_dir, "documents"), _vocabulary("word_bpe_49k.json"))
    return out.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left of every document once passages of 50 words known from an earlier one are removed."""
    out = repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and the verdict of a decision list learned from the labels."""
    docs = read_table(spark, data_dir, "documents")
    out = quality_rules.judge_quality(docs, quality_rules.fit_rules(docs, read_table(spark, data_dir, "labels")))
    return out.select("doc_id", *[f"counts.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                      "base_failed", "kept", "rule")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their five-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), percent=85)


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced; set SURROGATE_KEY to a secret of your own."""
    return surrogates.replace_private_data(read_table(spark, data_dir, "documents"), os.environ.get("SURROGATE_KEY", "sample key"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without lines that repeat, exactly or with small edits."""
    return fuzzy_lines.remove_repeated_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text", "n_removed")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how it compares with an edited copy and with the next document."""
    out = fingerprints.edit_sensitivity(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                      "near_edited", "near_next")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    out = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return out.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside a held-out third."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = language_id.identify_languages(docs, language_id.fit_dictionaries(docs.where(~F.coalesce(held_out, F.lit(False)))))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")

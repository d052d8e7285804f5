"""Corpus jobs over stored tables: ``job(spark, sf_dir) -> DataFrame``.

``sf_dir`` holds the table ``documents`` (doc_id, text, lang, source, n_chars)
and, where a job needs them, ``benchmark`` (item_id, text) and ``labels``
(doc_id, toxic).  Each job runs one operator over the whole table and returns a
digest of its result; the operators themselves return texts, spans or files.
Tokenizer files are read from the folder in TOKENIZER_DIR unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import session
from pricelake.llm import (
    contamination,
    languages,
    packing,
    quality,
    resampling,
    sentences,
    simhash,
    suffixes,
    token_files,
    toxicity,
)
from pricelake.sources.tables import read_table


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document's token ids to addressable files and read back where each lies, with a checksum."""
    path = session.new_run_dir(spark, "token-files")
    token_files.write_token_files(
        read_table(spark, sf_dir, "documents"), path, _tokenizer("byte_bpe_50k.json", tokenizers), end=2)
    return token_files.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _fold(folds: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which language is each document in?  Learnt from four fifths of the documents; the last fifth is held out."""
    docs = read_table(spark, sf_dir, "documents")
    found = languages.identify_languages(docs, languages.learn_languages(docs, _fold(5) != 0))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely is each document toxic?  Learnt from three quarters of the labels; the last quarter is held out."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    found = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels, _fold(4) != 2))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are near copies of one another, by fingerprints of 3-word shingles?"""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), shingle=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where does each piece of each document lie in training sequences of 2048 tokens?"""
    pieces = packing.pack_documents(
        read_table(spark, sf_dir, "documents"), _tokenizer("word_bpe_49k.json", tokenizers), end=1, size=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words lie in them?"""
    found = contamination.contaminated_documents(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), window=13)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        F.expr("n_hit > 0 and 20 * n_hit >= n_words").alias("contaminated"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents pass the quality rules of their language and source?"""
    return quality.judge_quality(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def repeated_sentence_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document once passages that stand elsewhere are removed by sentence?"""
    return sentences.remove_repeated_spans(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is left without the 50-byte strings that earlier documents hold?"""
    found = suffixes.remove_repeats(read_table(spark, sf_dir, "documents"), length=50)
    return found.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def target_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which quarter of the documents together resembles the benchmark texts most, drawn by importance?"""
    return resampling.resample_to_target(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), percent=25, min_words=20, seed=7)

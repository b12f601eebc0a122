"""The operators over a folder of Parquet tables, as functions of ``(spark, folder)``.

Tokenizer files are read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflux.llm import (
    alignment,
    byte_bpe,
    exact_dedup,
    html_text,
    line_dedup,
    ngram_join,
    packing,
    phrases,
    quality,
    sharding,
    token_store,
    toxicity,
    wordpiece,
)
from tradeflux.session import scratch_folder

SHARDS = 40
TOXIC_FROM = 0.7


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition counts of every document, and whether the quality rules keep it."""
    return quality.judge(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_words"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word-piece tokens of every document."""
    return wordpiece.count_tokens(documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    file = tokenizer_file("byte_bpe_50k.json")
    encoded = byte_bpe.encode_documents(documents(spark, folder).select("doc_id", "text"), file).drop("text")
    return byte_bpe.decode_documents(encoded, file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays, and a digest of the text."""
    docs = documents(spark, folder)
    docs = docs.select("doc_id", "text", exact_dedup.text_digest(F.col("text")).alias("text_sha256"))
    return exact_dedup.mark_duplicates(docs, ["text_sha256"]).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _fold(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from labels outside one of three folds."""
    docs = documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    known = docs.where(_fold("doc_id") != 1).join(labels.where(_fold("doc_id") != 1), "doc_id")
    return toxicity.fit_toxicity(known).score(docs).select(
        "doc_id",
        F.coalesce(_fold("doc_id") == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every document's token ids to a new store in the shared folder, and reads them back."""
    path = scratch_folder(spark, "tokens")
    token_store.write_store(documents(spark, folder), tokenizer_file("word_bpe_49k.json"), path)
    return token_store.read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return describe_sequences(packing.pack(documents(spark, folder), tokenizer_file("word_bpe_49k.json")))


def describe_sequences(sequences: DataFrame) -> DataFrame:
    """A digest instead of the ids."""
    return sequences.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word runs have a Jaccard similarity of 0.85 or more."""
    return ngram_join.near_duplicates(documents(spark, folder), n=4, percent=85)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, and its shard if there were one more."""
    placed = sharding.shard_documents(documents(spark, folder), SHARDS)
    return sharding.with_one_more_shard(placed, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that nearly repeats an earlier one of the corpus, with the line that stays."""
    return line_dedup.later_copies(documents(spark, folder)).drop("text_hash")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual the matches are."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return alignment.align_documents(documents(spark, folder), *files)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, and its length."""
    texts = html_text.extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words occur together far more often than apart."""
    return phrases.collocations(documents(spark, folder))

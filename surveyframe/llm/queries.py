"""The corpus jobs over stored tables: each takes a session and the folder that holds ``<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.llm import (alignment, chat, conversation_trie, decontamination, language_model, near_duplicates, packing, quality, repeated_bytes,
                              repeated_passages, similar_vectors, tokens, toxicity)
from surveyframe.session import checkpoint_root, scratch_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold ten-word passages of the benchmark, how many of their words, and of which items."""
    found = decontamination.find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        "contaminated")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4096."""
    return tokens.count_tokens(_table(spark, root, "documents"), _tokenizer("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repetition and symbol counts of every document, and whether it reads like its language."""
    return quality.judge_quality(_table(spark, root, "documents"), F.col("doc_id")).select("doc_id", "quality.*")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens dealt to sequences of 4096, with a checksum of each piece."""
    packed = packing.pack_documents(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document less the fifty-word passages that an earlier one holds, with a digest of the words kept."""
    found = repeated_passages.remove_repeats(_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model of words, their contexts and spellings learnt from six sevenths of them."""
    return language_model.score_texts(_table(spark, root, "documents"))


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Every document less the 200-byte strings that occur twice in the corpus, with a digest of the bytes kept."""
    found = repeated_bytes.remove_repeated_bytes(_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of nearly equal documents that each one belongs to, and whether it is the one to keep."""
    return near_duplicates.group_near_duplicates(_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is, by a network learnt from three quarters of the labels."""
    return toxicity.score_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))


def similar_vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of nearly equal vectors of its label that each vector belongs to, and whether it is the one to keep."""
    return similar_vectors.group_similar_vectors(_table(spark, root, "embeddings"))


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its pairs are in the corpus."""
    aligned = alignment.align_tokens(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    # Stored once, as both the counts of all pairs and the documents' own are taken from it.
    path = scratch_path(spark, "aligned")
    aligned.select("doc_id", "n_a", "n_b", digest, "links").write.parquet(path)
    stored = spark.read.parquet(path)
    return alignment.rate_links(stored, alignment.count_links(stored)).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation and of the text a chat model learns from it, read back from the formatted result."""
    found = chat.read_back(chat.format_conversations(conversations, _tokenizer("byte_bpe_50k.json")))
    turns = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return found.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))


def conversation_nodes(conversations: DataFrame) -> DataFrame:
    """Every node of the trie of ``conversations`` (conv_id, turns), named by its smallest conversation, with a digest of those that end there."""
    checkpoint_root(conversations.sparkSession)
    paths = conversation_trie.turn_paths(conversations).checkpoint()
    ends = conversation_trie.digest_ends(paths).withColumnRenamed("node_id", "_ends_at")
    nodes = conversation_trie.build_trie(paths)
    return nodes.join(ends, F.col("node_id") == F.col("_ends_at"), "left").select(
        F.col("first_conv_id").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        "n_leaves", F.col("saved_words").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))

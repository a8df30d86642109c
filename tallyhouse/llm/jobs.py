"""Jobs over the corpus tables: each takes (spark, source_dir) and returns a DataFrame.

They read ``documents`` (doc_id, text, lang, source) and ``embeddings`` (vec_id,
embedding, label) whole, apply an operator, and return its result for each row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (alignment, bpe, exact_dedup, language_id, license_scan, line_dedup, mixing, near_vectors, ngram_join,
                            passage_dedup, sharding, source_divergence)
from tallyhouse.llm.common import stored
from tallyhouse.sources.tables import read_table


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digests of each document's token ids and of the text they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return bpe.decode(bpe.encode(docs, tokenizer), tokenizer).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.copy_groups(read_table(spark, source_dir, "documents"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's place in eight shards, and its shard once there are nine."""
    shards = 8
    docs = read_table(spark, source_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.assign_shards(sized, "doc_id", shards) \
        .withColumn("grown_shard", sharding.jump_shard(F.col("doc_id"), shards + 1))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes of each document, beside its source's target."""
    docs = read_table(spark, source_dir, "documents")
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.repetitions(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def learned_rows() -> Column:
    """Is the row one to learn languages from?  A quarter, by its id's checksum, is held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 2


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's language, learned from the labelled ones that are not held out."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(docs.where(learned_rows()))
    return language_id.predict(docs.select("doc_id", "text", (~learned_rows()).alias("held_out")), model)


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's group of near copies: three quarters of all five-word shingles in common."""
    return ngram_join.near_groups(read_table(spark, source_dir, "documents"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence notices in each document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = license_scan.scan(docs)
    starts = F.transform("phrase_matches", lambda m: m["start"])
    base = F.transform("phrase_matches", lambda m: m["label"])
    both = F.concat(base, F.transform("notice_matches", lambda m: m["label"]))
    shares = F.concat(F.transform("phrase_matches", lambda m: m["share"]), F.transform("notice_matches", lambda m: m["share"]))
    named = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select("doc_id", "n_words", F.size("phrase_matches").cast("bigint").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        named(base).alias("base_labels"), named(both).alias("labels"),
                        F.coalesce(F.array_max(shares), F.lit(0.0)).alias("score"), "notice_matches")


def near_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each embedding's near duplicates of the same label: their number and its group."""
    return near_vectors.near_vectors(read_table(spark, source_dir, "embeddings"))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's lines that repeat an earlier line of any document, and what remains of its text."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_later_lines(docs).select("doc_id", "n_lines", "removed", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))


def aligned_rows(docs: DataFrame, byte_level: str, pieces_model: str) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): its tokens, groups and links, and how common the links are."""
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    aligned = stored(alignment.align(docs, byte_level, pieces_model).select(
        "doc_id", "n_a", "n_b", F.size("links").cast("bigint").alias("n_groups"), digest.alias("groups_sha256"), "links"))
    return alignment.link_support(aligned, pieces_model).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's tokens in two vocabularies, aligned: how well a token of one stands for a token of the other."""
    folder = os.environ["TOKENIZER_DIR"]
    return aligned_rows(read_table(spark, source_dir, "documents").select("doc_id", "text"),
                        os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def source_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each source of a language is from the others in its words, and which words it overuses."""
    return source_divergence.source_divergence(read_table(spark, source_dir, "documents").select("lang", "source", "text"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that stand earlier in the corpus."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return passage_dedup.drop_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

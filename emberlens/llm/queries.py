"""The text operators applied to whole tables, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.llm import block_naming, kneser_ney, line_blocks, line_dedup, merge_replay, mixing, repeated_text, secret_grammar, set_join, shard_tree, suffix_tree
from emberlens.sources.tables import read_parquet


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_parquet(spark, f"{sf_dir}/documents.parquet")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, which one of its exact copies stays."""
    return block_naming.exact_duplicates(documents(spark, sf_dir).select("doc_id", "text")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256",
    )


def sharding(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """Place the documents in eight shards, and show where a ninth would take rows from."""
    tree = shard_tree.uniform_tree(shards)
    return shard_tree.sharded(documents(spark, sf_dir), tree, shard_tree.grown(tree, shards)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard",
    )


def common_lines_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop the lines that stand in ten or more documents; the digest is of what is left."""
    return line_dedup.without_common_lines(documents(spark, sf_dir), min_docs=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"),
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = line_blocks.extracted(read_parquet(spark, f"{sf_dir}/pages.parquet"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def token_ids(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary and decode it again; digests of both."""
    ranks = merge_replay.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = merge_replay.encoded(documents(spark, sf_dir).select("doc_id", "text"), ranks)
    return docs.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), merge_replay.ids_digest(F.col("token_ids")).alias("ids_sha256"),
        F.sha2(merge_replay.decoder(docs, ranks)("token_ids"), 256).alias("decoded_sha256"),
    )


#: Words of each source in the mix, by turns in the order of the sources' names.
MIX_WEIGHTS = (5, 2, 1)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes of each document."""
    rows = mixing.with_copies(documents(spark, sf_dir).select("doc_id", "text", "source"), MIX_WEIGHTS)
    return rows.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets in every document: counts by kind, and where they stand."""
    rows = secret_grammar.with_secrets(documents(spark, sf_dir).select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("secrets", lambda s: s["kind"] != "format")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return rows.select(
        "doc.doc_id", *(count(kind).alias(f"n_{kind}") for kind in secret_grammar.KINDS),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality measures of every document, and whether it is kept."""
    rows = kneser_ney.judged(documents(spark, sf_dir).select("doc_id", "text", "lang"))
    return rows.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_p")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents by models learned from four fifths of them, the rest being held out."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1
    return suffix_tree.scored(docs.withColumn("held_out", held_out), "held_out").select(
        F.col("id").alias("doc_id"), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, the first of the near duplicates that it belongs to."""
    rows = set_join.near_duplicates(documents(spark, sf_dir).select("doc_id", "text"))
    return rows.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all passages of 400 bytes or more that the documents hold more than once; the digest is of what is left."""
    rows = repeated_text.without_repeats(documents(spark, sf_dir).select("doc_id", "text"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

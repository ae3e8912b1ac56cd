"""Jobs over the text tables in a data folder; each is a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from carelens.llm import (chat, decontamination, language_id, language_model, lexical_search, near_duplicates, packing,
                          quality, source_divergence, suffix_dedup, token_counts, warc, window_dedup)
from carelens.llm.text import written
from carelens.session import scratch_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a digest of its ids."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), packing.tokenizer_file())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC bundles and report every record as read back from them."""
    index = warc.write_archives(_table(spark, data_dir, "pages"), scratch_dir(spark, "warc"))
    return warc.read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations, write the segments, and sum up each conversation as read back from them."""
    return chat.read_conversations(written(chat.format_conversations(turns), "chat-segments"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from profiles learned on three quarters of the documents."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    profiles = language_id.learn_profiles(docs.filter(~held_out).select("text", "lang"))
    return language_id.identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles)


def scored_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on four fifths of the documents."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1
    return language_model.score_texts(_table(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out")))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality measures and whether the rules keep it."""
    judged = quality.judge(_table(spark, data_dir, "documents").select("doc_id", "text", "lang"), _table(spark, data_dir, "labels"))
    return judged.select("document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, replaced words allowed."""
    return decontamination.find_overlaps(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document repeat elsewhere in strings of 200 bytes, and a digest of what is left."""
    cut = suffix_dedup.remove_repeated_bytes(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat elsewhere in runs of 35 words, and a digest of what is left."""
    cut = window_dedup.remove_repeated_windows(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's near-duplicate class and how many others its shingles link it to."""
    return near_duplicates.near_duplicate_classes(_table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links")


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    index = lexical_search.build_index(_table(spark, data_dir, "documents"))
    return lexical_search.search(index, _table(spark, data_dir, "benchmark"))


def token_counts_of_documents(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """How many tokens each document has, and whether it is too long for a context of `limit` tokens."""
    counts = token_counts.count_tokens(_table(spark, data_dir, "documents"), packing.tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def audited_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ from one another, and the terms that set each apart."""
    return source_divergence.audit_sources(_table(spark, data_dir, "documents"))

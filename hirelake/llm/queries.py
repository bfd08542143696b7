"""Each job of this package over a folder of tables, as functions of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import (
    byte_bpe,
    decontamination,
    exact_dedup,
    filter_audit,
    importance_resampling,
    near_dedup,
    packed_tokens,
    repeated_passages,
    source_mix,
    toxicity,
    warc,
)
from hirelake.llm.storage import new_folder
from hirelake.sources.extracts import read_extract


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents by byte-level BPE and decode them again: counts and digests of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(read_extract(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to packed files and list what the files hold."""
    docs = read_extract(spark, folder, "documents")
    files = packed_tokens.write_tokens(docs, tokenizer_file("word_bpe_49k.json"), new_folder(spark, "tokens"), end_id=1)
    return packed_tokens.read_tokens(spark, files).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the benchmark items found in them, and whether these contaminate them."""
    found = decontamination.find_benchmark_text(read_extract(spark, folder, "documents"), read_extract(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def web_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read these back and join the records of each capture."""
    files = warc.write_captures(read_extract(spark, folder, "pages"), new_folder(spark, "captures"))
    captures = warc.assemble(warc.read_records(spark, files, with_payload=False))
    return captures.select(
        F.col("capture").cast("long").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.type").alias("record_type"),
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that occur more than once."""
    left = repeated_passages.remove_repeats(read_extract(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def train_on_labels(spark: SparkSession, folder: str) -> toxicity.SpanTagger:
    """A tagger fitted to the labelled documents that are not held out."""
    labels = read_extract(spark, folder, "labels").select("doc_id", "toxic").where(~toxicity.held_out(F.col("doc_id")))
    return toxicity.train(read_extract(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a tagger that never saw the held-out ones."""
    scored = toxicity.score(read_extract(spark, folder, "documents"), train_on_labels(spark, folder))
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "spans")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The copy that stays of each text, for all documents."""
    return exact_dedup.find_copies(read_extract(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of each document."""
    return near_dedup.find_near_copies(read_extract(spark, folder, "documents"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents, preferring those that read like the benchmark items."""
    return importance_resampling.draw_like(read_extract(spark, folder, "documents"), read_extract(spark, folder, "benchmark"))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes per language, in all orders of the filters."""
    failures = filter_audit.count_failures(read_extract(spark, folder, "documents"), read_extract(spark, folder, "labels"))
    return filter_audit.audit_orders(failures)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources by weight takes from each document."""
    return source_mix.mix_sources(read_extract(spark, folder, "documents"))

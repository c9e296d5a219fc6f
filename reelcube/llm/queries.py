"""The corpus jobs over a folder of tables, each a function of (spark, tables_dir).

They apply this package's operators to whole tables and return a digest: a row per
document, page or query, with counts, scores and hashes in place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcube.llm import (
    decontamination,
    embedding_dedup,
    html_text,
    line_dedup,
    mixing,
    simhash,
    suffix_dedup,
    token_alignment,
    token_count,
    top_k,
    toxicity,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the lines it loses to earlier documents and a hash of what stays."""
    kept = line_dedup.dedup_lines(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its tokens in a byte-level vocabulary and whether they exceed 1024."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_count.count_tokens(_table(spark, tables_dir, "documents"), tokenizer)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint in hex and the first document of its group."""
    groups = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, a toxicity score by a model that never saw the held-out labels."""
    documents = _table(spark, tables_dir, "documents")
    model = toxicity.train_toxicity_model(documents, _table(spark, tables_dir, "labels"))
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", toxicity.held_out("doc_id").alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web page, its main text."""
    return html_text.extract_main_text(_table(spark, tables_dir, "pages"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words a mix of all sources takes."""
    return mixing.mixture(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth vector, by inner product."""
    return top_k.top_k(_table(spark, tables_dir, "embeddings"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the bytes that repeated passages cover and a hash of the others."""
    kept = suffix_dedup.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and its distance."""
    documents, benchmark = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    return decontamination.benchmark_matches(documents, benchmark)


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector, its near duplicates by number and the first vector of their group."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how the tokens of a byte-level and a sentencepiece vocabulary match."""
    byte_level, pieces = (
        os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    aligned = token_alignment.align_tokens(_table(spark, tables_dir, "documents"), byte_level, pieces)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return token_alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))

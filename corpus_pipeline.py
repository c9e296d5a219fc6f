"""Prepare a training corpus: from raw documents to a mix of their sources.

Each stage takes ``(spark, documents, tables_dir)`` and returns the documents that go on.
:func:`run` writes the result of every stage to shared storage and reads it again, so a
lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcube.llm import decontamination, line_dedup, mixing, simhash, toxicity
from reelcube.sources.storage import run_dir, write_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier, trained on the labelled ones, doesn't find toxic."""
    model = toxicity.train_toxicity_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity.without_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one holds."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The corpus in the wanted proportions of its sources, documents repeated as needed."""
    return mixing.mixed_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_parquet(stage(spark, docs, tables_dir), f"{folder}/{number}")
    return docs

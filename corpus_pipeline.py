"""Prepare a text corpus for language-model training, stage by stage.

Each stage takes the documents that the one before it kept: toxic documents go,
one document of each group of near-duplicates stays, documents with benchmark
passages go, the sources are interleaved to their target weights, and the token
ids are written to flat binary files in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewake.llm.decontamination import drop_contaminated
from pricewake.llm.encoder import default_tokenizer
from pricewake.llm.mixing import in_mixed_order, mix_sources
from pricewake.llm.near_duplicates import keep_one_per_group
from pricewake.llm.tables import materialize, read_table
from pricewake.llm.token_files import token_files
from pricewake.llm.toxicity import drop_toxic, train_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity tagger, trained on the labels table, finds clean."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def interleave_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, written in the order of the mix."""
    return in_mixed_order(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files in the order of the mix, read back as one row per document.

    A table does not promise its row order, so the slots are worked out again.
    """
    return token_files(mix_sources(docs), default_tokenizer(), order=("slot", "doc_id"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", interleave_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written as Parquet and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs

"""From raw documents to token files, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and
the data directory that holds labels and benchmark items.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from logbrook.llm import decontamination, mixing, near_duplicates, quality, token_records
from logbrook.llm.queries import quality_model
from logbrook.sinks.tables import new_workspace
from logbrook.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    return quality.good_documents(docs, quality_model(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.one_of_each_class(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold passages of benchmark items."""
    return decontamination.without_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some more than once, until each source has its share."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return every record read back: doc_id, start, n_tokens and tokens."""
    folder = new_workspace(spark, "tokens")
    token_records.write_records(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_records.read_records(spark, folder)


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages from ``documents`` on; each result is written as Parquet before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_workspace(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

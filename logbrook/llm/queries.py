"""The corpus operators applied to the tables of a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logbrook.llm import (
    credentials, decontamination, hash_forest, host_rules, language, licenses, mixing, near_duplicates, periodic_runs,
    personal_data, quality, token_records, whitening,
)
from logbrook.sinks.tables import new_workspace
from logbrook.sources.tables import read_table


def held_out(key: str = "doc_id") -> Column:
    """A quarter of all documents, by a checksum of the id, that no model learns from."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(4)) == 2


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_text(docs, read_table(spark, data_dir, "benchmark"))
    hit = decontamination.hit_words()
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(
            F.array_join("item_ids", ",").cast("binary"), 256
        ).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the weighted mix takes from each document."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards"
    )


def _digest(spans: str) -> Column:
    return F.sha2(credentials.joined(spans).cast("binary"), 256)


def _counts(spans: str, kinds: tuple[str, ...]) -> list[Column]:
    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return [count(kind) for kind in kinds]


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document, and terms that disclose it."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *_counts("base", personal_data.KINDS),
        _digest("base").alias("base_sha256"),
        credentials.joined("spans").alias("spans")
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of each document and whether it and its host pass."""
    judged = host_rules.judge(read_table(spark, data_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of each document and its number of links."""
    return near_duplicates.join_near_duplicates(read_table(spark, data_dir, "documents"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place and checksum in the token files, read back from them."""
    folder = new_workspace(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_records.write_records(read_table(spark, data_dir, "documents"), folder, tokenizer)
    return token_records.read_records(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document; a quarter of them is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.where(~held_out()))
    return language.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted"
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.CompressionModel:
    """The quality model learnt from the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out()).select("doc_id", "quality")
    return quality.fit(read_table(spark, data_dir, "documents"), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of each document; a quarter of them is held out of training."""
    scored = quality.with_scores(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.KEEP_FROM).cast("int").alias("predicted")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states in a line, or whose full text it holds."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"), licenses.known_licenses(spark))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document; ``n_live`` of them belong to few owners."""
    found = credentials.find_secrets(read_table(spark, data_dir, "documents"))
    live = F.size(F.filter("secrets", lambda s: s["live"])).cast("bigint")
    return found.select(
        "doc_id", *_counts(
            "base", tuple(k.name for k in credentials.KINDS)
        ), _digest("base").alias("base_sha256"), credentials.joined("secrets").alias("spans"), live.alias("n_live")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return hash_forest.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def run_report(docs: DataFrame) -> DataFrame:
    """The periodic runs of each document, with digests of all runs and of the text that keeps one period of each."""
    found = periodic_runs.with_runs(docs)
    return found.withColumn("collapsed_sha256", F.sha2(F.col("collapsed").cast("binary"), 256)).drop("collapsed")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's components of unit variance."""
    rows = whitening.whiten(read_table(spark, data_dir, "embeddings"))
    return rows.withColumn("deviation", whitening.deviation_as_long())

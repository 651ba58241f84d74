"""Word statistics over the text line stream, as batch queries over the received lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbrook.functions.text import split_words, tokens
from logbrook.operators import aggregates
from logbrook.sources.tables import read_table, spread


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "text_lines"), ("line_id",))


def word_counts(text_lines: DataFrame) -> DataFrame:
    """Occurrences of every token over all lines: value, count."""
    return aggregates.count_by(split_words(text_lines), "value")


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens: rank, value, count (ties by token in byte order)."""
    counts = word_counts(lines(spark, data_dir))
    top = aggregates.top_k(counts, [F.desc("count"), F.asc("value")], k)
    return top.select(F.col("rank").cast("int"), "value", "count")


def batch_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival batch: lines, tokens, empty tokens and the most tokens in one line."""
    t = tokens(F.col("value"))
    per_line = lines(spark, data_dir).select(
        "batch_id",
        F.size(t).alias("_tokens"),
        F.size(F.filter(t, lambda x: x == "")).alias("_empty"),
    )
    return per_line.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("_tokens").cast("long").alias("tokens"),
        F.sum("_empty").cast("long").alias("empty_tokens"),
        F.max("_tokens").cast("int").alias("max_tokens"),
    )


def approx_distinct_words(spark: SparkSession, data_dir: str, lg_k: int = 18) -> DataFrame:
    """Vocabulary size per arrival batch and overall (batch_id null): batch_id, lines, distinct_tokens.

    A batch holds a second of lines, so its vocabulary is counted exactly from the
    distinct (batch, token) pairs; a sketch per batch would cost more memory than the
    pairs.  The overall vocabulary is a HyperLogLog sketch estimate (DataSketches, 2^lg_k
    registers: relative standard error about 1.04 / 2^(lg_k/2), 0.2% at the default),
    one fixed-size sketch per task merged at the end.
    """
    text = lines(spark, data_dir)
    words = split_words(text, keep=["batch_id"])
    per_batch_lines = aggregates.count_by(text, "batch_id", name="lines")
    per_batch_vocab = aggregates.count_by(words.distinct(), "batch_id", name="distinct_tokens")
    per_batch = per_batch_lines.join(per_batch_vocab, "batch_id", "left").select(
        "batch_id", "lines", F.coalesce("distinct_tokens", F.lit(0)).alias("distinct_tokens")
    )
    # Lines without tokens still count: explode_outer keeps them as one row with null position.
    exploded = text.select(F.posexplode_outer(tokens(F.col("value"))).alias("pos", "value"))
    overall = exploded.agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("value", lg_k)).alias("distinct_tokens"),
    ).select(F.lit(None).cast("long").alias("batch_id"), "lines", "distinct_tokens")
    return per_batch.unionByName(overall)


# Reference SQL (DuckDB) stating what the word queries return.

_TOKENS = """
tokens AS (
  SELECT batch_id,
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines
)"""

WORD_COUNTS_SQL = f"""
WITH {_TOKENS}
SELECT tok AS value, count(*) AS count FROM tokens, unnest(toks) AS u(tok) GROUP BY tok
"""

WORD_COUNTS_PER_BATCH_SQL = f"""
WITH {_TOKENS}
SELECT batch_id, tok AS value, count(*) AS count FROM tokens, unnest(toks) AS u(tok) GROUP BY batch_id, tok
"""

TOP_WORDS_SQL = f"""
WITH {_TOKENS},
counts AS (SELECT tok AS value, count(*) AS count FROM tokens, unnest(toks) AS u(tok) GROUP BY tok),
ranked AS (SELECT row_number() OVER (ORDER BY count DESC, value ASC) AS rank, value, count FROM counts)
SELECT rank, value, count FROM ranked WHERE rank <= 100
"""

BATCH_LINE_STATS_SQL = f"""
WITH {_TOKENS}
SELECT batch_id, count(*) AS lines, sum(len(toks)) AS tokens,
       sum(len(list_filter(toks, lambda x: x = ''))) AS empty_tokens, max(len(toks)) AS max_tokens
FROM tokens GROUP BY batch_id
"""

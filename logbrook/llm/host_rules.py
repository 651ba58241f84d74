"""Quality rules judged per host.

Every document is tested against a few rules.  A host's failure rate for each
rule is shrunk towards the rate of all hosts with an empirical beta prior, so
that a host with few documents is not condemned by chance.  Hosts whose shrunk
rate passes a rule's bound lose all their documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbrook.llm.texts import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Rules a document can fail, as SQL over its counts.
RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "n_symbols > 0.1 * word_chars",
    "copied_lines": "2 * n_dup_lines > n_lines",
}
#: Rules that reject a document by itself.
BASE_RULES = ("short", "repetitive")
#: Shrunk failure rate from which a host is rejected.
MOST_FAILURES = 0.6


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words that the text holds twice or more.

    Window hashes are sorted together with their places, so equal windows become neighbours.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("hash"), i.alias("place")),
    )

    def places(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ordered, i)["hash"] == x["hash"], F.lit(False))
        return F.sort_array(F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))["place"])

    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("bigint").alias("n"))
    add = lambda s, x: F.struct(x.alias("last"), (s["n"] + F.least(F.lit(3), x - s["last"])).alias("n"))
    # A one-element array names what would otherwise be computed for every element.
    counted = F.transform(
        F.array(F.sort_array(windows)), lambda w: F.aggregate(places(w), start, add, lambda s: s["n"])
    )[0]
    return F.when(F.size(words) > 3, counted).otherwise(F.lit(0).cast("bigint"))


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules read; a null text has no words."""
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n", -1), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    words = F.filter(F.split(value, r"[\x20\x09-\x0D]+", -1), lambda w: w != "")
    return docs.select(
        "*",
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.regexp_replace(value, r"[\x20\x09-\x0D]+", "")).cast("bigint").alias("word_chars"),
        F.regexp_count(value, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        F.size(lines).cast("bigint").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
        F.transform(F.array(words), repeated_words)[0].alias("n_repeat_words"),
    )


def host_verdicts(judged: DataFrame, host: str, most_failures: float = MOST_FAILURES) -> DataFrame:
    """For each host its shrunk failure rate for every rule, and ``host_ok``.

    The beta prior of a rule has the mean and variance that the hosts' own rates have (method of moments).
    """
    rates = judged.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n"), *(F.sum(F.col(r).cast("int")).alias(r) for r in RULES)
    )
    moments = rates.agg(
        *(
            f(F.col(r) / F.col("n")).alias(f"{r}_{name}") for r in RULES for name,
            f in (("mean", F.avg), ("var", F.var_samp))
        )
    )
    prior = rates.join(moments, F.lit(True))  # one row of moments

    def shrunk(rule: str) -> Column:
        mean, var = F.col(f"{rule}_mean"), F.greatest(F.col(f"{rule}_var"), F.lit(1e-6))
        strength = F.greatest(F.coalesce(mean * (1 - mean) / var - 1, F.lit(1.0)), F.lit(1.0))
        return (F.col(rule) + strength * mean) / (F.col("n") + strength)

    verdicts = prior.select("host", *(shrunk(r).alias(f"{r}_rate") for r in RULES))
    return verdicts.withColumn("host_ok", F.greatest(*(F.col(f"{r}_rate") for r in RULES)) < most_failures)


def judge(
    docs: DataFrame, text: str = "text", host: str = "source", key: str = "doc_id", most_failures: float = MOST_FAILURES
) -> DataFrame:
    """One row per row of ``docs``: key, host, counts, a column for each rule (true: failed), ``base_failed`` and ``kept``.

    A document is kept if it passes BASE_RULES and its host is not rejected.  Documents without a host are judged
    together, as one host.
    """
    counted = with_counts(
        docs.select(F.col(key), F.col(host).alias("host"), F.col(text).alias("text")), "text"
    ).drop("text")
    judged = checkpointed(counted.select("*", *(F.expr(rule).alias(name) for name, rule in RULES.items())))
    verdicts = host_verdicts(judged, "host", most_failures)
    base_failed = F.greatest(*(F.col(r) for r in BASE_RULES))
    return (
        judged.withColumn("base_failed", base_failed).alias("j")
        .join(verdicts.alias("v"), F.expr("j.host <=> v.host"), "left")
        .select("j.*", (~F.col("base_failed") & F.coalesce("host_ok", F.lit(True))).alias("kept"))
    )

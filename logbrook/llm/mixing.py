"""Mixing sources to target weights.

A source's documents are dealt into equal blocks by a hash of their key.  The
words that the mix takes from a source decide how many block draws it gets: its
quota.  A splitting tree hands the quotas to the output shards: at every node a
random half of the draws goes left and the rest right, so each shard's counts
follow the multivariate hypergeometric distribution and every quota is used up
exactly.  A source's blocks are drawn in a permuted order without overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logbrook.llm.texts import checkpointed, renamed

#: Runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in their name order, repeating.
WEIGHTS = (5, 2, 1)
#: How often a document is taken at most.
MOST_COPIES = 3
BLOCKS = 256
ADDED = ("size", "source_size", "target", "shards")


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add the ``target`` words of every row (``source``, ``source_size``), one row for each source.

    The sources share the words of all in proportion to their weights.  None gets more than ``most_copies`` times
    what it has; what it cannot use goes to the others by weight.  The level that all shares follow is found by
    filling the sources in the order in which they run full.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    return (
        sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), place))
        .withColumn("most", F.col("source_size").cast("double") * most_copies)
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn(
            "level",
            (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
        )
        .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def split_among_shards(draws: DataFrame, levels: int, seed: int) -> DataFrame:
    """Add ``shard`` (0 to 2**levels - 1) to every draw by halving the draws of each node of a binary tree.

    The draws are ``BLOCKS`` times ``MOST_COPIES`` for each source at most, however large the sources are.
    """
    draws = draws.withColumn("shard", F.lit(0))
    for level in range(levels):
        order = F.xxhash64(F.lit(seed), F.lit(level), "source", "block", "copy")
        node = Window.partitionBy("shard")
        rank = F.row_number().over(node.orderBy(order, "source", "block", "copy"))
        right = (rank * 2 > F.count("*").over(node)).cast("int")
        draws = draws.withColumn("right", right).withColumn("shard", F.col("shard") * 2 + F.col("right")).drop("right")
    return draws


def mix(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
    weights: tuple[float, ...] = WEIGHTS,
    most_copies: int = MOST_COPIES,
    levels: int = 8,
    seed: int = 20,
) -> DataFrame:
    """Add to every document its ``size`` in words, its source's size and target, and the ``shards`` that take it.

    ``shards`` has an entry for each copy in the mix and is empty for a document that is left out.  Each source's
    taken words differ from its target by less than half a document.  A null source is a source of its own, the last
    one; null and empty texts have size 0.  Rows with equal or null keys are taken together.  Reruns give the same
    mix.  Columns of ``docs`` named like a result are replaced.
    """
    docs = docs.drop(*ADDED)
    draw = F.xxhash64(F.lit(seed), key)
    dealt = checkpointed(
        docs.select(
            F.col(source).alias("source"), word_count(text).alias("size"), draw.alias("draw")
        ).withColumn("block", F.pmod("draw", F.lit(BLOCKS)))
    )
    plan = checkpointed(_block_plan(dealt, weights, most_copies, levels, seed))
    plan = plan.join(_corrections(dealt, plan, most_copies), F.expr("mix_source <=> fix_source"), "left")
    return (
        _placed(
            docs.withColumns(
                {"size": word_count(text), "mix_draw": draw}
            ), checkpointed(plan), source, F.pmod(draw, F.lit(BLOCKS))
        )
        .withColumn(
            "shards",
            F.when(~F.equal_null("mix_draw", "fix_draw"), F.col("shards"))
            .when(F.col("gap") < 0, F.slice("shards", F.lit(1), F.size("shards") - 1))
            .otherwise(F.concat("shards", F.array(F.pmod("mix_draw", F.lit(1 << levels)).cast("int")))),
        )
        .select(*docs.columns, *ADDED)
    )


def _block_plan(dealt: DataFrame, weights: tuple[float, ...], most_copies: int, levels: int, seed: int) -> DataFrame:
    """For every block of a source the shards of its draws, the first ``passes`` of which take all its documents.

    In the block in which a source reaches its target (``partly``), the last draw takes the documents up to ``cut``.
    """
    blocks = checkpointed(dealt.groupBy("source", "block").agg(F.sum("size").alias("words")))
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_copies)
    permuted = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "source", "block"), "block")
    quotas = (
        blocks.alias("b").join(targets.alias("t"), F.expr("b.source <=> t.source"))
        .select("b.*", "source_size", "target")
        .withColumn("passes", F.coalesce(F.floor(F.col("target") / F.col("source_size")), F.lit(0)).cast("int"))
        .withColumn("left", F.col("target") - F.col("passes") * F.col("source_size"))
        .withColumn("left", F.col("left") - (F.sum("words").over(permuted) - F.col("words")))
        .withColumn("draws", F.col("passes") + (F.col("left") > 0).cast("int"))
    )
    draws = quotas.select("source", "block", F.explode(F.sequence(F.lit(0), "draws")).alias("copy")).where("copy > 0")
    shards = (
        split_among_shards(draws, levels, seed).groupBy("source", "block")
        .agg(F.sort_array(F.collect_list(F.struct("copy", "shard")))["shard"].alias("shards"))
    )
    partial = quotas.where("left > 0 AND left < words").select("source", "block", "left")
    cuts = (
        dealt.alias("d").join(partial.alias("p"), F.expr("d.source <=> p.source AND d.block = p.block"))
        .select("d.source", "d.block", "draw", "size", "left")
        .withColumn("reached", F.sum("size").over(Window.partitionBy("source").orderBy("draw")))
        .groupBy("source", "block")
        .agg(
            F.max(F.when(F.col("reached") - F.col("size") / 2 <= F.col("left"), F.col("draw"))).alias("cut"),
            F.lit(True).alias("partly")
        )
    )
    return (
        quotas.alias("q")
        .join(shards.alias("s"), F.expr("q.source <=> s.source AND q.block = s.block"), "left")
        .join(cuts.alias("c"), F.expr("q.source <=> c.source AND q.block = c.block"), "left")
        .selectExpr(
            "q.source AS mix_source", "q.block AS mix_block", "source_size", "target", "passes", "shards AS block_shards", "partly", "cut"
        )
    )


def _placed(rows: DataFrame, plan: DataFrame, source: str, block: Column) -> DataFrame:
    """``rows`` (with ``mix_draw``) with the plan of their block and the ``shards`` that take each."""
    left_out = F.coalesce("partly", F.lit(False)) & (F.col("mix_draw") > F.coalesce("cut", F.lit(-(1 << 63))))
    shards = F.coalesce("block_shards", F.array().cast("array<int>"))
    return rows.join(plan, rows[source].eqNullSafe(plan["mix_source"]) & (block == plan["mix_block"])).withColumn(
        "shards", F.when(left_out, F.slice(shards, F.lit(1), F.col("passes"))).otherwise(shards)
    )


def _corrections(dealt: DataFrame, plan: DataFrame, most_copies: int) -> DataFrame:
    """For each source the words still missing from its target (``gap``) and the document whose size comes nearest.

    Taking that document once more, or once less if the gap is negative, closes the gap but for the difference.
    """
    rows = dealt.withColumnRenamed("draw", "mix_draw")
    taken = _placed(rows, plan, "source", rows["block"]).groupBy("source").agg(
        (F.first("target") - F.sum(F.col("size") * F.size("shards"))).alias("gap")
    )
    open_plan = plan.join(taken.withColumnRenamed("source", "gap_source"), F.expr("mix_source <=> gap_source"))
    usable = F.when(F.col("gap") > 0, F.size("shards") < most_copies).otherwise(F.size("shards") > 0)
    rest = F.abs(F.abs("gap") - F.col("size"))
    return (
        _placed(rows, open_plan, "source", rows["block"]).where(usable & (rest < F.abs("gap")))
        .groupBy(F.col("source").alias("fix_source"))
        .agg(F.min_by("mix_draw", F.struct(rest, "mix_draw")).alias("fix_draw"), F.first("gap").alias("gap"))
    )


def mixed_documents(
    docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", seed: int = 20, **options
) -> DataFrame:
    """The mix itself: a row for each copy, dealt to the shards and shuffled within them, with the columns of ``docs``.

    Null and empty texts have size 0 and come along with the documents around them.  Repeated rows are taken together.
    """
    rows, names = renamed(docs, text=text, source=source, key=key)
    copies = mix(rows, seed=seed, **names, **options).select(
        *rows.columns, F.posexplode("shards").alias("mix_copy", "mix_shard")
    )
    order = F.xxhash64(F.lit(seed), F.lit("order"), names["key"], "mix_copy")
    dealt = copies.repartition("mix_shard").sortWithinPartitions("mix_shard", order)
    return dealt.select(*rows.columns).toDF(*docs.columns)

"""Finding secrets, and telling live ones from widely copied examples.

Candidates are found with patterns.  How many repositories and owners hold the
same value separates examples, which many owners copy, from credentials that
belong to one owner.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbrook.llm.texts import checkpointed


@dataclass(frozen=True)
class Kind:
    """A pattern, the group that holds the value, and the least length of that group."""

    name: str
    pattern: str
    group: int
    least: int


KINDS = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Kind("access", r"(AKIA[A-Z0-9]+)", 1, 18),
    Kind("hex", r"((?<![0-9a-f])[0-9a-f]{16,}+)", 1, 16),
)
#: Key-like words: long, with upper-case and lower-case letters and digits.  Only live ones count.
KEY_LIKE = Kind(
    "key", r"((?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[a-z0-9_-]*+[A-Z])(?=[A-Z0-9_-]*+[a-z])[A-Za-z0-9_-]{24,}+)", 1, 24
)
#: Owners, and repositories of however few owners, from which on a value counts as a copied example.
EXAMPLE_OWNERS, EXAMPLE_REPOSITORIES = 3, 10
SPAN = "array<struct<start: bigint, end: bigint, place: int, kind: string, value: string>>"


def spans(text: str | Column, kind: Kind, place: int) -> Column:
    """All non-overlapping matches of a kind in code points, without those whose value is too short.

    The text between matches, from ``split``, and the matches themselves give the positions.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    whole = F.regexp_extract_all(text, F.lit(f"({kind.pattern})"), F.lit(1))
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group))
    between = F.split(text, kind.pattern, -1)
    parts = F.arrays_zip(whole.alias("whole"), values.alias("value"), between.alias("before"))
    nothing = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPAN).alias("found"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["whole"]), F.lit(0))
        span = F.struct(
            start.cast("bigint").alias("start"),
            end.cast("bigint").alias("end"),
            F.lit(place).alias("place"),
            F.lit(kind.name).alias("kind"),
            part["value"].alias("value")
        )
        longer = F.when(
            F.length(part["value"]) >= kind.least, F.concat(state["found"], F.array(span))
        ).otherwise(state["found"])
        return F.struct(end.cast("bigint").alias("at"), longer.cast(SPAN).alias("found"))

    found = F.aggregate(parts, nothing, add, lambda state: state["found"])
    return F.when(F.regexp_like(text, F.lit(kind.pattern)), found).otherwise(F.array().cast(SPAN))


def find_secrets(
    docs: DataFrame, text: str = "text", key: str = "doc_id", repository: str = "doc_id", owner: str = "source",
    example_owners: int = EXAMPLE_OWNERS, example_repositories: int = EXAMPLE_REPOSITORIES
) -> DataFrame:
    """One row per row of ``docs``: its key, the ``base`` spans of KINDS, and ``secrets``, all spans with a verdict.

    A span has start, end (in code points, end exclusive), place in the order of kinds, kind and a digest of its
    value; in ``secrets`` also the number of ``repositories`` and ``owners`` that hold the value, and ``live``: fewer
    than ``example_owners`` owners and fewer than ``example_repositories`` repositories do.  Key-like words are spans
    only if they are live.  Null texts have no spans; null owners together count as one.
    """
    live = (F.col("owners") < example_owners) & (F.col("repositories") < example_repositories)
    kinds = (*KINDS, KEY_LIKE)
    found = F.concat(*(spans(text, kind, i) for i, kind in enumerate(kinds)))
    hashed = F.transform(found, lambda s: s.withField("value", F.sha2(s["value"], 256)))
    rows = checkpointed(
        docs.select(
            F.col(key).alias("id"),
            F.col(repository).cast("string").alias("repository"),
            F.col(owner).cast("string").alias("owner"),
            F.array_sort(hashed).alias("spans")
        )
        .withColumn("row", F.monotonically_increasing_id())
    )
    each = rows.select("row", "repository", "owner", F.explode("spans").alias("span"))
    owners = each.select(
        "span.value", "owner", "repository"
    ).distinct().groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    spread = owners.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    judged = (
        each.withColumn("value", F.col("span.value")).join(spread, "value")
        .where((F.col("span.kind") != KEY_LIKE.name) | live)
        .groupBy("row")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        "span.start",
                        "span.end",
                        "span.place",
                        "span.kind",
                        "span.value",
                        "repositories",
                        "owners",
                        live.alias("live")
                    )
                )
            ).alias("secrets")
        )
    )
    return rows.join(judged, "row", "left").select(
        F.col("id").alias(key),
        F.filter("spans", lambda s: s["kind"] != KEY_LIKE.name).alias("base"),
        F.coalesce("secrets", F.array()).alias("secrets"),
    )


def joined(found: str | Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ","
    )

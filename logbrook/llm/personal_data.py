"""Removing personal data, and the terms that give it away.

Identifiers are found with patterns.  A term that stands near one identifier and
hardly anywhere else discloses it as well: the corpus tells how much of the
identifier's information the term reveals.  Such terms are
replaced by what kind of term they are, or removed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from logbrook.llm.texts import pieces, written

KINDS = ("email", "ip", "card", "phone")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W_]+(?:[-'][^\W_]+)*")
#: The same terms for Spark's functions.
TERM = r"[\p{L}\p{N}]+(?:[-'][\p{L}\p{N}]+)*"
#: Terms on either side of a place that count as near it.
NEAR_TERMS = 8
#: Uses, spread like all surroundings in the corpus, that are added to a term's own: few uses alone prove less.
PRIOR_USES = 1.0
#: Bytes of terms that every task may hold to pick out their uses before these move.
MOST_BROADCAST = 64 << 20
#: Share of an identifier's information that a term may reveal before it is generalised, and before it is removed.
GENERALISE_FROM, REMOVE_FROM = 0.8, 0.95


def luhn(digits: str) -> bool:
    """Whether the digits end in their check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def identifiers(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all identifiers, in the order of their starts, then of KINDS."""
    found = [(start, end, 0) for start, end in _emails(text)]
    found += [
        (*m.span(), 1) for m in _IP.finditer(text) if all(
            int(p[-4:]) <= 255 and len(p.lstrip("0")) < 4 for p in m[0].split(".")
        )
    ]
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), 2))
    found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return [(start, end, KINDS[kind]) for start, end, kind in sorted(found, key=lambda f: (f[0], f[2]))]


def _near(text: str, start: int, end: int) -> list[re.Match]:
    """The nearest terms on either side, however far."""
    size = 200
    while True:
        low = max(0, start - size)
        # The first term after the edge may be the rest of one that the edge cuts.
        before = [*_TERM.finditer(text, low, start)][1 if low else 0 :][-NEAR_TERMS:]
        if not low or len(before) == NEAR_TERMS:
            return [*before, *islice(_TERM.finditer(text, end), NEAR_TERMS)]
        size *= 4


def _place(terms: list[re.Match]) -> int:
    """A hash that stands for a place with these terms near it."""
    return xxh3_64_intdigest(" ".join(m[0].lower() for m in terms).encode("utf-8", "replace")) - (1 << 63)


def _surroundings(text: str, found: list[tuple[int, int, str]]) -> list[dict]:
    """Each identifier with its place and the terms near it, which have places of their own."""
    covered: list[list[int]] = []  # the identifiers as intervals that do not overlap
    for start, end, _ in found:
        if covered and start <= covered[-1][1]:
            covered[-1][1] = max(end, covered[-1][1])
        else:
            covered.append([start, end])

    def free(term: re.Match) -> bool:
        i = bisect_left(covered, [term.end()]) - 1
        return i < 0 or covered[i][1] <= term.start()

    out = []
    for start, end, _ in found:
        near = [m for m in _near(text, start, end) if free(m)]
        terms = [
            {"term": m[0].lower(), "start": m.start(), "end": m.end(), "around": _place(_near(text, *m.span()))} for m in near
        ]
        out.append({"entity": text[start:end].lower(), "context": _place(near), "terms": terms})
    return out


FOUND = (
    "spans array<struct<start: bigint, end: bigint, kind: string>>, near array<struct<entity: string, "
    "context: bigint, terms: array<struct<term: string, start: bigint, end: bigint, around: bigint>>>>"
)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = [("start", pa.int64()), ("end", pa.int64())]
    spans_type = pa.list_(pa.struct([*place, ("kind", pa.string())]))
    terms_type = pa.list_(pa.struct([("term", pa.string()), *place, ("around", pa.int64())]))
    near_type = pa.list_(pa.struct([("entity", pa.string()), ("context", pa.int64()), ("terms", terms_type)]))
    for batch in pieces(batches, "text"):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        found = [identifiers(t) for t in texts]
        spans = [[dict(zip(("start", "end", "kind"), f)) for f in row] for row in found]
        near = [_surroundings(t, f) for t, f in zip(texts, found)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(spans, spans_type), pa.array(near, near_type)], names=["id", "spans", "near"]
        )


def _uses(texts: DataFrame, text: str, near: int = NEAR_TERMS) -> DataFrame:
    """Every use of a term in the corpus: ``term``, and ``around``, a hash of the ``near`` terms on either side."""
    terms = texts.select(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)).alias("terms"))
    steps = [i for i in range(-near, near + 1) if i]
    around = lambda at: F.xxhash64(*(F.get("terms", at + i) for i in steps))
    return terms.select(
        F.inline(F.transform("terms", lambda term, at: F.struct(term.alias("term"), around(at).alias("around"))))
    )


def disclosing_terms(near: DataFrame, texts: DataFrame, text: str = "text") -> DataFrame:
    """Where terms stand that reveal too much of an identifier near them: row, start, end and the ``revealed`` share.

    An identifier seen in k of n surroundings carries log(n/k) of information; what is left once the term is
    known follows from how many of the term's uses in the whole corpus stand near that identifier.  Surroundings
    that are copies of each other count once, those of identifiers and those of terms.
    """
    seen = near.select("entity", "context").distinct().groupBy("entity").agg(F.count("*").alias("seen"))
    everything = seen.agg(F.greatest(F.sum("seen"), F.lit(2)).alias("n"))
    places = near.select("row", "entity", F.inline("terms"))
    together = places.select("entity", "term", "around").distinct().groupBy("entity", "term").agg(F.count("*").alias("together"))
    pairs = written(together.join(seen, "entity").join(everything, F.lit(True)), "terms")  # one row of totals

    def revealed(uses: str) -> Column:
        expected = F.lit(PRIOR_USES) * F.col("seen") / (F.col("n") + 1)
        share = F.least((F.col("together") + expected) / (F.col(uses) + PRIOR_USES), F.lit(1.0))
        return 1 + F.log(share) / F.log((F.col("n") + 1) / F.col("seen"))

    # Terms with many different surroundings are ruled out before any shuffle, so that only the uses of rare ones move.
    # A term has at least as many as bits that hashes of its neighbours set.  Beyond some dozens the lowest bits that
    # are set tell more: the first one that no hash ends in, from 1, 2, 4 up, is above 64 times their number once in
    # millions of terms.
    number = F.expr("shiftrightunsigned(around, 1)")
    bits = _uses(texts, text, 1).groupBy("term").agg(
        F.bit_or(F.expr("shiftleft(1L, cast(around & 63 AS int))")).alias("few"),
        F.bit_or(number.bitwiseAND(-number)).alias("many"),
    )
    unset = F.bitwise_not(F.col("many")).bitwiseAND(F.col("many") + 1)
    bits = bits.select("term", F.greatest(F.bit_count("few"), unset / 64).alias("least"))
    rare = written(pairs.join(bits, "term").where(revealed("least") >= GENERALISE_FROM).drop("least"), "rare-terms")
    wanted = written(rare.select("term").distinct(), "wanted-terms")
    size = wanted.agg(F.count("*"), F.sum(F.octet_length("term"))).first()
    if size[0] * 40 + (size[1] or 0) <= MOST_BROADCAST:  # else Spark moves the uses to the terms
        wanted = F.broadcast(wanted)
    exact = _uses(texts, text).join(wanted, "term", "left_semi").distinct().groupBy("term").agg(F.count("*").alias("uses"))
    revealing = rare.join(exact, "term").select("entity", "term", revealed("uses").alias("revealed"))
    return places.join(revealing.where(F.col("revealed") >= GENERALISE_FROM), ["entity", "term"]).select(
        "row", "start", "end", "revealed"
    )


def find_personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: key, ``base`` (identifiers) and ``spans`` (those and disclosing terms), by start.

    A span has start and end in code points, end exclusive, and its kind: one of KINDS, ``generalise`` or
    ``remove``.  Null texts have no spans.
    """
    plain = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = plain.schema["id"].dataType.simpleString()
    rows = written(
        plain.mapInArrow(_find, f"id {kind}, {FOUND}").withColumn("row", F.monotonically_increasing_id()), "personal-data"
    )
    terms = disclosing_terms(rows.select("row", F.inline("near")), plain)
    action = F.when(F.col("revealed") >= REMOVE_FROM, "remove").otherwise("generalise")
    more = terms.groupBy("row", "start", "end").agg(F.max(action).alias("kind"))
    more = more.groupBy("row").agg(F.collect_list(F.struct("start", "end", "kind")).alias("terms"))
    together = F.concat(
        "spans", F.coalesce("terms", F.array().cast("array<struct<start: bigint, end: bigint, kind: string>>"))
    )
    by_start = lambda a, b: F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(0)
    return rows.join(more, "row", "left").select(
        F.col("id").alias(key), F.col("spans").alias("base"), F.array_sort(together, by_start).alias("spans")
    )


def sanitise(text: str | None, spans: list) -> str | None:
    """The text with identifiers and generalised terms replaced by their kind in brackets, and removed terms gone."""
    if text is None:
        return None
    out, at = [], 0
    for start, end, kind in sorted(spans):
        if start < at:
            continue
        word = text[start:end]
        general = "number" if word.isdigit() else "name" if word[:1].isupper() else "term"
        out += [text[at:start], "" if kind == "remove" else f"[{general if kind == 'generalise' else kind}]"]
        at = end
    return "".join([*out, text[at:]])

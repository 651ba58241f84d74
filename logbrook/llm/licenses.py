"""Recognising licence texts by a digest of their canonical form.

Texts that differ only in case, punctuation, spacing, copyright lines or
spelling variants have the same canonical form.  Its digest is looked up among
the digests of known licences.  Licence texts of several lines are also found
inside longer documents, however their lines are wrapped.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logbrook.llm.texts import written

#: Notices by which a work states its licence, with the licence's SPDX identifier.
NOTICES = {
    "Released under the MIT License.": "MIT",
    "This project is licensed under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0-only",
    "Licensed under the Mozilla Public License, Version 2.0.": "MPL-2.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Dedicated to the public domain under CC0 1.0.": "CC0-1.0",
}
#: Full licence texts, each named after its SPDX identifier: the terms, without title, preamble and copyright lines.
TEXTS = Path(__file__).with_name("license_texts")
#: Spellings that mean the same, each with the one that stands for both.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "organisation": "organization",
    "authorised": "authorized",
    "favour": "favor",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "copyright holder": "copyright owner",
}
#: Names and numbers that each owner fills in, as patterns over words, with what stands for them.
FILLED_IN = {
    " [0-9a-z] (redistributions (?:of source|in binary) |neither the names? of )": " $1",
    " (neither the name|software is provided|in no event shall|as is and) .{1,1000}? "
    "(may be used|as is|be liable|disclaims? all) ": " $1 $2 ",
    " modify and or distribute ": " modify and distribute ",
}
COPYRIGHT_LINE = r"(?im)^[^\n]{0,9}(copyright\b|\(c\)|©)[^\n]*$"


def plain(text: Column) -> Column:
    """The text in lower case without copyright lines, a space for whatever else is no letter, digit or line end."""
    return F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " ")), r"[^\p{L}\p{N}\n]+", " ")


def digest(plain_text: Column) -> Column:
    """SHA-256 of the words of a ``plain`` text in one spelling; null where there are none."""
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(plain_text, r" *\n[ \n]*", " ")), F.lit(" "))
    return F.sha2(F.nullif(F.trim(in_one_spelling(words)), F.lit("")), 256)


def in_one_spelling(words: Column) -> Column:
    for other, one in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {other} "), F.lit(f" {one} "))
    return words


def running_words(text: Column) -> Column:
    """All words of the text in one spelling, a space around each, without what owners fill in.

    Copyright lines stay: where lines are wrapped differently, a sentence of the licence may look like one.
    """
    words = F.regexp_replace(F.concat(F.lit(" "), F.lower(text), F.lit(" ")), r"[^\p{L}\p{N}]+", " ")
    for pattern, one in FILLED_IN.items():
        words = F.regexp_replace(words, pattern, one)
    return in_one_spelling(words)


def known_licenses(spark: SparkSession) -> DataFrame:
    """The notices and the full texts of known licences: ``license`` and ``text``."""
    texts = [(path.stem, path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    notices = [(licence, text) for text, licence in NOTICES.items()]
    return spark.createDataFrame(notices + texts, "license string, text string")


def find_licenses(docs: DataFrame, known: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: key, the ``text_digest`` of its whole text, and the ``licenses`` found, sorted.

    ``known`` has ``license`` and ``text``.  A document matches if its whole text, or a whole line of it, is a known
    text in canonical form, or if it holds all words of a known text of several lines in a row.  Null texts, and texts
    without letters or digits, have a null digest and match nothing.
    """
    long = known.where(F.contains(F.trim("text"), F.lit("\n"))).select("license", running_words(F.col("text")).alias("words"))
    long = written(  # one row
        long.where("words <> ' '").agg(F.collect_set(F.struct("license", "words")).alias("long")), "licence-texts"
    )
    known = known.select(digest(plain(F.col("text"))).alias("digest"), "license").where("digest IS NOT NULL").distinct()
    known = written(known, "licences")  # of known size, so a short list is broadcast and no line moves
    rows = docs.select(
        F.col(key).alias("id"), plain(F.col(text)).alias("plain"), running_words(F.col(text)).alias("words"),
        F.monotonically_increasing_id().alias("row")
    )
    held = F.filter("long", lambda t: F.contains(F.col("words"), t["words"]))["license"]
    rows = rows.join(long, F.lit(True)).select("id", "row", "plain", held.alias("held"))
    # The whole text comes first, at position 0, then each different line.
    units = F.concat(F.array("plain"), F.coalesce(F.array_distinct(F.split("plain", r"\n", -1)), F.array()))
    units = rows.select("id", "row", "held", F.posexplode(units).alias("at", "unit"))
    found = units.select("id", "row", "held", "at", digest(F.col("unit")).alias("digest")).join(known, "digest", "left")
    # Lines that match nothing end here, so about one row a document moves.
    return found.where("at = 0 OR license IS NOT NULL").groupBy("row").agg(
        F.first("id").alias(key),
        F.max(F.when(F.col("at") == 0, F.col("digest"))).alias("text_digest"),
        F.sort_array(F.array_union(F.collect_set("license"), F.first("held"))).alias("licenses")
    ).drop("row")

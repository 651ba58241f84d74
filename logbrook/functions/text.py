"""Splitting text lines into words.

A line splits at every single space, after trailing spaces are removed.  Empty
tokens between spaces are kept, tabs and carriage returns stay inside tokens,
and nothing is case-folded or normalised.  An empty line is one empty token; a
line of spaces only has no tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(line: Column) -> Column:
    """The tokens of a line, as an array of strings."""
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def split_words(lines, column: str = "value", keep: list[str] | None = None):
    """One row per token of each line, in a column named ``value``."""
    return lines.select(*(keep or []), F.explode(tokens(F.col(column))).alias("value"))


def json_fields(text: Column, fields: dict[str, str]) -> dict[str, Column]:
    """The named fields of a text that is one JSON object and nothing else, by their types (``string`` or ``bigint``).

    A field that is absent or of another type is null, as are all fields of any other text.
    """
    # What follows a first value shows only where a list is expected to end.
    whole = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    parsed = F.when(whole, F.try_parse_json(text))

    def field(name: str, kind: str) -> Column:
        found = F.schema_of_variant(F.try_variant_get(parsed, f"$.{name}", "variant"))
        return F.when(found == kind.upper(), F.try_variant_get(parsed, f"$.{name}", kind))

    return {name: field(name, kind) for name, kind in fields.items()}

"""Small column helpers usable in ``select`` and ``df.transform``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbrook import schemas


def is_even(col: Column | str) -> Column:
    """True when the remainder on division by 2 is zero (negative values too); null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return c % 2 == 0


def with_constant(df: DataFrame, name: str = "happy", value: str = "data is fun") -> DataFrame:
    """``df`` with a non-nullable constant column appended (a literal is never null)."""
    return df.withColumn(name, F.lit(value))


def envelope_as_text(df: DataFrame, value: bool = True) -> DataFrame:
    """Cast the binary key, and optionally the value, to text; bytes are kept as they are."""
    out = df.withColumn("key", F.col("key").cast("string"))
    return out.withColumn("value", F.col("value").cast("string")) if value else out


def as_envelope(df: DataFrame, text: bool = False) -> DataFrame:
    """The seven message-envelope columns, checked by name and type; stored types are not changed.

    ``text`` expects the landed form (key and value as strings) instead of binary.
    """
    expected = schemas.LANDED_ENVELOPE if text else schemas.ENVELOPE
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = [
        f"{f.name}: {actual.get(f.name, 'missing')} instead of {f.dataType.simpleString()}"
        for f in expected.fields
        if actual.get(f.name) != f.dataType
    ]
    if problems:
        raise ValueError("not a message envelope: " + "; ".join(problems))
    return df.select(*schemas.ENVELOPE_COLUMNS)

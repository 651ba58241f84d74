"""Words and record batches shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from logbrook.sinks.tables import checkpoint_root, new_workspace

#: Lower-cases A-Z, keeps 0-9, a-z and all bytes of non-ASCII characters, and blanks the rest.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def plain_words(text: str | None) -> bytes:
    """The text's words in UTF-8, lower-cased, one space before, between and after them."""
    return b" %b " % b" ".join((text or "").encode("utf-8", "replace").translate(WORD_BYTES).split())


def pieces(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices of about ``most_bytes`` of text, so that memory stays bounded."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def renamed(docs: DataFrame, **used: str) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with columns named after their places, which clash with none that an operator adds.

    ``used`` names columns by the options they are passed as; their new names come back in the same way.
    """
    names = {name.lower(): f"own_{i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), {option: names[name.lower()] for option, name in used.items()}


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows computed once and kept in the session's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, label: str) -> DataFrame:
    """The rows computed once and kept as a table in the checkpoint folder: compressed, and of a size the planner knows."""
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

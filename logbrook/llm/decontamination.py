"""Finding benchmark passages in documents with a Wu-Manber multi-pattern search.

A benchmark item is cut into windows of ten consecutive words.  The search reads
a document's normalised words as one string and jumps: a table gives, for the
hash of the block under the cursor, how far the next possible match is away.
Where the jump is zero, the windows in that block's bucket are compared directly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from logbrook.llm.texts import checkpointed, pieces, plain_words, renamed

#: Columns that the search adds.
FOUND = {"n_words": "bigint", "hits": "array<struct<first: bigint, last: bigint>>", "item_ids": "array<string>"}
_TABLE_BITS = 18
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LANE = 2048


class WindowSearch:
    """Wu-Manber tables for patterns of similar length."""

    def __init__(self, patterns: list[bytes]):
        self.patterns = patterns
        self.reach = min(map(len, patterns))
        self.block = min(8, self.reach)
        self.mask = np.uint64((1 << 8 * self.block) - 1)
        text = np.frombuffer(b"".join(p[: self.reach] for p in patterns) + bytes(8), np.uint8)
        starts = np.arange(len(patterns)) * self.reach
        self.shift = np.full(1 << _TABLE_BITS, self.reach - self.block + 1, np.int64)
        for jump in range(self.reach - self.block, -1, -1):
            hashes = self._hash(text, starts + self.reach - self.block - jump)
            self.shift[hashes] = jump
        self.order = np.argsort(hashes, kind="stable")
        self.buckets = hashes[self.order]

    def _hash(self, text: np.ndarray, at: np.ndarray) -> np.ndarray:
        blocks = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))[at] & self.mask
        return ((blocks * _MIX) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def find(self, text: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Pattern numbers with the places where they start; ``text`` ends in eight spare bytes."""
        last = len(text) - 8 - self.reach + 1
        at = np.arange(0, max(last, 0), _LANE)
        end = np.minimum(at + _LANE, last)
        places, blocks = [], []
        while len(at):  # every lane moves by its own jump
            hashes = self._hash(text, at + self.reach - self.block)
            jump = self.shift[hashes]
            stop = jump == 0
            places.append(at[stop])
            blocks.append(hashes[stop])
            at = at + np.maximum(jump, 1)
            live = at < end
            at, end = at[live], end[live]
        if not places:
            return
        at, hashes = np.concatenate(places), np.concatenate(blocks)
        first = np.searchsorted(self.buckets, hashes, "left")
        count = np.searchsorted(self.buckets, hashes, "right") - first
        for k in range(int(count.max(initial=0))):
            more = count > k
            which, where = self.order[first[more] + k], at[more]
            order = np.argsort(which, kind="stable")
            which, where = which[order], where[order]
            for part in np.split(np.arange(len(which)), np.flatnonzero(np.diff(which)) + 1):
                number = int(which[part[0]])
                pattern = np.frombuffer(self.patterns[number], np.uint8)
                starts = where[part]
                starts = starts[starts + len(pattern) <= len(text) - 8]
                for i, byte in enumerate(pattern):
                    if not len(starts):
                        break
                    starts = starts[text[starts + i] == byte]
                if len(starts):
                    yield number, starts


def item_windows(text: str | None, window: int) -> set[bytes]:
    """An item's windows of consecutive words; a shorter item is one window, one without words none."""
    words = plain_words(text).split()
    return {
        b" %b " % b" ".join(words[i : i + window]) for i in range(max(1, len(words) - window + 1))
    } if words else set()


def _searches(items: list[tuple[str | None, str | None]], window: int) -> list[tuple[WindowSearch, list[list[str]]]]:
    owners = defaultdict(set)
    for item_id, text in items:
        for pattern in item_windows(text, window):
            owners[pattern].add(item_id)
    groups = defaultdict(list)
    for pattern in sorted(owners):  # similar lengths together, so that short windows do not shorten all jumps
        groups[len(pattern).bit_length()].append(pattern)
    return [(WindowSearch(g), [sorted(i for i in owners[p] if i is not None) for p in g]) for g in groups.values()]


def _scan(searches, text: str, schema: pa.Schema):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            rows = [plain_words(t) for t in batch.column(text).to_pylist()]
            joined = np.frombuffer(b"\n".join(rows) + b"\n" + bytes(8), np.uint8)
            row_starts = np.cumsum([0, *(len(r) + 1 for r in rows)])
            spaces = np.flatnonzero(joined == 32)
            hits = [[(h["first"], h["last"]) for h in old or ()] for old in batch.column("hits").to_pylist()]
            ids = [set(old or ()) for old in batch.column("item_ids").to_pylist()]
            for search, owners in searches:
                for number, starts in search.find(joined):
                    length = search.patterns[number].count(b" ") - 1
                    row = np.searchsorted(row_starts, starts, "right") - 1
                    word = np.searchsorted(spaces, starts) - np.searchsorted(spaces, row_starts[row])
                    for r, w in zip(row.tolist(), word.tolist()):
                        hits[r].append((w, w + length - 1))
                        ids[r].update(owners[number])
            found = {
                "n_words": [max(0, r.count(b" ") - 1) if r != b"  " else 0 for r in rows],
                "hits": [[{"first": a, "last": b} for a, b in _merged(h)] for h in hits],
                "item_ids": [sorted(i) for i in ids],
            }
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(
                        found[f.name], f.type
                    ) if f.name in found else batch.column(f.name).cast(f.type) for f in schema
                ],
                schema=schema,
            )

    return scan


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _blocks(items: DataFrame, most_bytes: int) -> Iterator[list[tuple[str | None, str | None]]]:
    block, held = [], 0
    for item_id, text in items.toLocalIterator():
        block.append((item_id, text))
        held += len(text or "")
        if held >= most_bytes:
            yield block
            block, held = [], 0
    yield block


def find_benchmark_text(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Add to every document its word count, the word ranges that benchmark items cover, and those items' ids.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.  The items are searched in
    blocks of ``block_bytes`` of text, one pass over the documents for each, so what a task holds stays bounded.
    Null or empty documents have no words; null or empty items match nothing; an item without id marks
    words but is not listed.  Repeated rows stay.  Columns of ``docs`` named like a result are replaced.
    """
    result = docs.drop(*FOUND).select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in FOUND.items()))
    block_rows = items.select(F.col(item_id).cast("string"), F.col(item_text).cast("string"))
    for number, block in enumerate(_blocks(block_rows, block_bytes)):
        if number:
            result = checkpointed(result)  # one block's tables at a time in a worker
        schema = result.schema
        result = result.mapInArrow(_scan(_searches(block, window), text, to_arrow_schema(schema)), schema)
    return result


def hit_words(hits: str = "hits"):
    """How many words lie in the ranges of a document."""
    return F.aggregate(hits, F.lit(0).cast("bigint"), lambda n, h: n + h["last"] - h["first"] + 1)


def without_benchmark_text(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents in which no benchmark window occurs, with their own columns.

    Null and empty texts stay, and so does every repeat of a row that stays.
    """
    rows, names = renamed(docs, text=text)
    clean = find_benchmark_text(rows, items, **names, **options).where(F.size("hits") == 0)
    return clean.select(*rows.columns).toDF(*docs.columns)

"""Periodic runs: stretches of a text that repeat the same few words at least three times over.

How far two places of a text agree (their longest common extension) is answered from a sample.  A difference cover picks
a few places of every ``COVER_SPAN``, such that from any two places the same short way leads to sampled ones.  Only the
suffixes at sampled places are sorted; after comparing the few words up to them, the least common prefix between their
ranks, kept in a sparse table, gives the rest.

A run of period p matches itself p words later over at least twice its period, so it is met on a grid of such steps;
grids for all periods up to a third of a text have about n log n points.  From each point where the words agree, the
extension to both sides gives the whole run.

Words are separated by white space of ASCII.  A null text counts as empty, and an empty or blank one has no words and no
run.  Equal rows each get their own result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logbrook.llm.texts import pieces

#: Fewest words and fewest repetitions of a run.
LEAST_WORDS, LEAST_TIMES = 24, 3
#: A perfect difference cover: every distance below the span is the difference of two of these places, modulo the span.
COVER_SPAN, COVER = 21, np.array([0, 1, 4, 14, 16])
#: Grid points compared at a time.
_POINTS = 1 << 20

#: For each pair of remainders, the way from both to sampled places.
_SAMPLED = np.isin(np.arange(COVER_SPAN), COVER)
_AHEAD = np.arange(COVER_SPAN)
_WAY = np.array(
    [[int(np.argmax(_SAMPLED[(i + _AHEAD) % COVER_SPAN] & _SAMPLED[(j + _AHEAD) % COVER_SPAN])) for j in _AHEAD] for i in _AHEAD]
)


class Extensions:
    """Longest common extensions, to the right, of places in a sequence of numbers."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        # Past the end stand numbers that occur nowhere else, so that no two suffixes are equal.
        self.words = np.concatenate([words.astype(np.int64) + 2 * COVER_SPAN, np.arange(2 * COVER_SPAN)])
        places = np.flatnonzero(_SAMPLED[np.arange(self.size + COVER_SPAN) % COVER_SPAN])
        order, common = self._sorted(places)
        self.rank = np.empty(len(self.words), np.int64)
        self.rank[places[order]] = np.arange(len(order))
        self.table = [common]
        while (step := 1 << len(self.table) - 1) * 2 <= len(common):
            last = self.table[-1]
            self.table.append(np.minimum(last[:-step], last[step:]))

    def _sorted(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The order of the suffixes at ``places``, and the common length of each with the one after it in that order."""
        windows = np.lib.stride_tricks.sliding_window_view(self.words, COVER_SPAN)[places]
        whole = np.ascontiguousarray(windows.astype(">u4")).view(f"V{4 * COVER_SPAN}").ravel()
        first = np.unique(whole, return_inverse=True)[1].ravel()
        at = np.full(self.size + 3 * COVER_SPAN, -1)
        at[places] = np.arange(len(places))
        # The place one span on is sampled too; ranks of ever longer stretches double until all differ.
        ranks, after = first, at[places + COVER_SPAN]
        levels = []
        while True:
            levels.append((ranks, after))
            if ranks.max() + 1 == len(places):
                break
            both = (ranks + 1) * (len(places) + 1) + np.where(after < 0, 0, ranks[after] + 1)
            ranks = np.unique(both, return_inverse=True)[1].ravel()
            after = np.where(after < 0, -1, after[after])
        order = np.argsort(ranks)
        left, right = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(left), np.int64)
        going = np.ones(len(left), bool)
        for level in range(len(levels) - 1, -1, -1):
            ranks, after = levels[level]
            same = going & (ranks[left] == ranks[right])
            common[same] += COVER_SPAN << level
            left[same], right[same] = after[left[same]], after[right[same]]
            going &= (left >= 0) & (right >= 0)
        one, two = places[order[:-1]] + common, places[order[1:]] + common
        return order, common + self._agree(one, two, np.full(len(one), COVER_SPAN))

    def _agree(self, one: np.ndarray, two: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words from both places on are equal, up to ``most``."""
        out = np.zeros(len(one), np.int64)
        going = np.flatnonzero(most > 0)
        for k in range(COVER_SPAN):
            last = len(self.words) - 1
            same = self.words[np.minimum(one[going] + k, last)] == self.words[np.minimum(two[going] + k, last)]
            going = going[same]
            out[going] += 1
            going = going[most[going] > k + 1]
            if not len(going):
                break
        return out

    def __call__(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """The common length from each place in ``one`` and its other place in ``two`` on, up to the sequence's end."""
        way = _WAY[one % COVER_SPAN, two % COVER_SPAN]
        out = self._agree(one, two, way)
        far = np.flatnonzero(out == way)
        a, b = self.rank[one[far] + way[far]], self.rank[two[far] + way[far]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.log2(np.maximum(high - low, 1)).astype(np.int64)
        level -= (1 << level) > high - low
        for k in np.unique(level):
            some = level == k
            table = self.table[k]
            out[far[some]] += np.minimum(table[low[some]], table[high[some] - (1 << k)])
        return np.minimum(out, self.size - np.maximum(one, two))


def _grid(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, period, place in the text) of all grid points of all periods, some at a time."""
    texts = np.repeat(np.arange(len(sizes)), sizes // LEAST_TIMES)
    if not len(texts):
        return
    before = np.cumsum(sizes // LEAST_TIMES) - sizes // LEAST_TIMES
    periods = np.arange(len(texts)) - before[texts] + 1
    keep = sizes[texts] >= LEAST_WORDS
    texts, periods = texts[keep], periods[keep]
    steps = np.maximum(LEAST_WORDS - periods, (LEAST_TIMES - 1) * periods)
    counts = -(-(sizes[texts] - periods) // steps)
    part = np.cumsum(counts) // _POINTS
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        some = np.repeat(np.arange(start, end), counts[start:end])
        nth = np.arange(len(some)) - np.repeat(np.cumsum(counts[start:end]) - counts[start:end], counts[start:end])
        yield texts[some], periods[some], nth * steps[some]


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of several texts, whose words stand one text after the other: rows of text, start, length and period.

    Rows are ordered by text, start and period.
    """
    starts = np.cumsum(sizes) - sizes
    met = []
    for text, period, place in _grid(starts, sizes):
        at = starts[text] + place
        same = words[at] == words[at + period]
        met.append(np.column_stack([text, period, place])[same])
    met = np.concatenate(met) if met else np.empty((0, 3), np.int64)
    if not len(met):
        return np.empty((0, 4), np.int64)
    # Texts without such a point need no extensions.
    used = np.unique(met[:, 0])
    kept = np.zeros(len(sizes), bool)
    kept[used] = True
    words, starts = words[np.repeat(kept, sizes)], np.cumsum(np.where(kept, sizes, 0)) - np.where(kept, sizes, 0)
    right, left = Extensions(words), Extensions(words[::-1])
    found = []
    for first in range(0, len(met), _POINTS):
        text, period, place = met[first : first + _POINTS].T
        at, size = starts[text] + place, sizes[text]
        ahead = np.minimum(right(at, at + period), size - place - period)
        behind = np.minimum(left(len(words) - at, len(words) - at - period), place)
        start, length = place - behind, behind + period + ahead
        run = length >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
        found.append(np.column_stack([text, start, length, period])[run])
    runs = np.unique(np.concatenate(found), axis=0)
    # A stretch that repeats every q words also repeats every 2 q; its least period comes first.
    least = np.ones(len(runs), bool)
    least[1:] = (runs[1:, :3] != runs[:-1, :3]).any(axis=1)
    runs = runs[least]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _described(words: list[bytes], runs: np.ndarray) -> dict:
    """A text's result: its runs and its words without the repetitions."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    best = max(runs.tolist(), key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
    text = b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept)])
    listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs.tolist())
    start, length, period = best or (None,) * 3
    return {
        "n_runs": len(runs), "start": start, "length": length, "period": period,
        "exponent_milli": 1000 * length // period if best else None,
        "runs_sha256": hashlib.sha256(listed.encode()).hexdigest(), "collapsed": text,
    }


def with_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's key and its periodic runs.

    Columns: ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` of the run with most repetitions, null
    without a run; ``runs_sha256``, a digest of all runs; ``collapsed``, the words joined by single spaces, with only the
    first period of each run left.
    """
    kind = docs.schema[key].dataType.simpleString()
    names = ["n_runs", "start", "length", "period", "exponent_milli"]
    schema = f"`{key}` {kind}, {', '.join(f'{n} bigint' for n in names)}, runs_sha256 string, collapsed string"
    arrow = pa.schema([*((n, pa.int64()) for n in names), ("runs_sha256", pa.string()), ("collapsed", pa.string())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            texts = [(value or "").encode().split() for value in batch.column(text).to_pylist()]
            sizes = np.array([len(words) for words in texts])
            encoded = pa.array([w for words in texts for w in words], pa.binary()).dictionary_encode()
            runs = find_runs(encoded.indices.to_numpy().astype(np.int64), sizes)
            ends = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
            found = [_described(words, runs[a:b, 1:]) for words, a, b in zip(texts, ends, ends[1:])]
            out = pa.RecordBatch.from_pylist([{**f, "collapsed": f["collapsed"].decode()} for f in found], arrow)
            yield pa.RecordBatch.from_arrays([batch.column(key), *out.columns], names=[key, *arrow.names])

    return docs.select(key, text).mapInArrow(find, schema)

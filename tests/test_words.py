"""Word statistics against a plain-Python count of the same lines."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from logbrook.plans import words


def _tokens(line: str) -> list[str]:
    if line == "":
        return [""]
    trimmed = line.rstrip(" ")
    return [] if trimmed == "" else trimmed.split(" ")


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_distinct_words(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = pq.read_table(os.path.join(data_dir, "text_lines.parquet")).to_pylist()
    vocab, lines = {}, {}
    for r in rows:
        vocab.setdefault(r["batch_id"], set()).update(_tokens(r["value"]))
        lines[r["batch_id"]] = lines.get(r["batch_id"], 0) + 1
    everything = set().union(*vocab.values())
    got = {r.batch_id: (r.lines, r.distinct_tokens) for r in words.approx_distinct_words(spark, data_dir).collect()}
    assert set(got) == set(lines) | {None}
    for batch, (n, estimate) in got.items():
        exact = len(everything) if batch is None else len(vocab[batch])
        assert n == (len(rows) if batch is None else lines[batch])
        assert abs(estimate - exact) <= max(1, 0.02 * exact)

"""Scoring text quality with compression dictionaries.

One zstandard dictionary is built from good labelled text and one from bad.  A
text that compresses better with the good dictionary reads like good text; the
normalised difference of the sizes is calibrated to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbrook.llm.texts import pieces

#: Labelled documents of each class that a fit reads at most, on average.
SAMPLE_PER_CLASS = 1500
#: Bytes of text compressed at a time, so that the dictionaries matter throughout a long text.
CHUNK = 1024
DICTIONARY_BYTES = 64 << 10
#: Score from which a text counts as good.
KEEP_FROM = 0.7


def sampled(rows: DataFrame, by: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of every value of ``by``, picked by a hash of the key; all rows of smaller classes."""
    counts = {r[0]: r[1] for r in rows.groupBy(by).count().collect()}
    share = F.coalesce(*(F.when(F.col(by) == v, F.lit(per_class / n)) for v, n in counts.items()), F.lit(0.0))
    draw = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) / 1_000_000
    return rows.where(draw < share)


@dataclass
class CompressionModel:
    """Two dictionaries and the logistic curve that turns size differences into a probability."""

    good: bytes
    bad: bytes
    weights: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        return [
            zstandard.ZstdCompressor(
                level=3, dict_data=zstandard.ZstdCompressionDict(
                    d
                ) if d else None, write_content_size=False, write_dict_id=False
            )
            for d in (self.good, self.bad)
        ]

    def score(self, texts: list[str | None]) -> np.ndarray:
        compressors = self.compressors()
        x = np.array([features(t, compressors) for t in texts]).reshape(-1, len(self.weights))
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def _chunks(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "replace")
    return [data[i : i + CHUNK] for i in range(0, len(data), CHUNK)]


def features(text: str | None, compressors: list[zstandard.ZstdCompressor]) -> tuple[float, ...]:
    """The normalised size difference of the whole text, and what it depends on: length and compressed share."""
    chunks = _chunks(text)
    size = sum(map(len, chunks))
    good, bad = (sum(len(c.compress(x)) for x in chunks) for c in compressors)
    difference = (bad - good) / max(good + bad, 1)
    return 1.0, difference, difference * math.log1p(size) / 8, (good + bad) / (2 * size + 64)


def _dictionary(texts: list[str | None]) -> bytes:
    samples = [c for t in texts for c in _chunks(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: it serves as it is
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a little shrinkage."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w)), x.T @ (y - p) - 1e-2 * w)
    return w


def fit(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    label: str = "quality",
    key: str = "doc_id",
    per_class: int = SAMPLE_PER_CLASS,
) -> CompressionModel:
    """Build both dictionaries from one half of a sample and calibrate on the other.

    ``labels`` has 1 for a good document and 0 for a bad one; other labels are ignored.  The sample holds about
    ``per_class`` whole texts of each.  With no good or no bad text, every score is near the share of good texts.
    """
    rows = labels.where(F.col(label).isin(0, 1)).select(key, label)
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    few = F.broadcast(sampled(rows, counts, label, key, per_class))  # about per_class rows of each class
    sample = sorted(docs.select(key, text).join(few, key).select(key, text, label).collect(), key=str)
    by_class = {c: [r[1] for r in sample if r[2] == c] for c in (1, 0)}
    good, bad = (_dictionary(texts[::2]) for texts in by_class.values())
    rest = [(t, c) for c, texts in by_class.items() for t in (texts[1::2] or texts)]
    model = CompressionModel(good, bad, np.zeros(4))
    prior = math.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1))
    if all(by_class.values()):
        compressors = model.compressors()
        y = np.array([c for _, c in rest], float)
        model.weights = _logistic(np.array([features(t, compressors) for t, _ in rest]), y)
        prior -= math.log(y.sum() / (len(y) - y.sum()))  # the sample is balanced, the labelled rows are not
    model.weights[0] += prior
    return model


def sampled(rows: DataFrame, counts: dict, by: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of every value of ``by``, picked by a hash of the key; all rows of smaller classes."""
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(by) == value, F.lit(per_class / n)).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) / 1_000_000 < share)


def with_scores(docs: DataFrame, model: CompressionModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is good; null and empty texts are scored as texts without content.

    Every row stays, repeated ones too.  A column ``score`` of ``docs`` is replaced.
    """
    schema = docs.drop("score").withColumn("score", F.lit(0.0)).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two dictionaries of DICTIONARY_BYTES

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            kept = [batch.column(n) for n in schema.names[:-1]]
            scores = shared.value.score(batch.column(text).to_pylist())
            yield pa.RecordBatch.from_arrays([*kept, pa.array(scores, pa.float64())], names=schema.names)

    return docs.mapInArrow(score, schema)


def good_documents(
    docs: DataFrame, model: CompressionModel, text: str = "text", keep_from: float = KEEP_FROM
) -> DataFrame:
    """The documents that the model does not reject, with their own columns; repeats and texts without content are judged alike."""
    names = docs.columns
    inner = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return with_scores(inner, model).where(F.col("score") >= keep_from).select(
        *(F.col("row")[n].alias(n) for n in names)
    )

"""Telling a text's language from averaged subword embeddings.

Every word is cut into character n-grams, which share hashed embeddings.  A
linear softmax reads their average.  Both are trained together by stochastic
gradient descent; the confidence is calibrated on texts kept out of training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbrook.llm.quality import sampled
from logbrook.llm.texts import pieces, plain_words

#: Documents of each language that a fit reads at most, on average.
SAMPLE_PER_LANGUAGE = 600
BUCKETS = 1 << 15
DIMENSIONS = 16
#: Share of right predictions kept out of training that the rejection may cost.
REJECTED_SHARE = 0.01
UNKNOWN = "und"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def subwords(words: bytes) -> np.ndarray:
    """Buckets of all runs of 2, 3 and 4 bytes, word borders included."""
    text = np.frombuffer(words, np.uint8).astype(np.uint64)
    out = []
    for n in (2, 3, 4):
        code = np.full(max(len(text) - n + 1, 0), n, np.uint64)
        for i in range(n):
            code = code << np.uint64(8) | text[i : i + len(code)]
        out.append((code * _MIX) >> np.uint64(64 - 15))
    return np.concatenate(out).astype(np.int32)


@dataclass
class LanguageModel:
    """Embeddings times softmax weights, so that a text's logits are the mean of its subwords' rows."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    accept_from: float = 0.0

    def logits(self, text: str | None) -> np.ndarray:
        found = np.bincount(subwords(plain_words(text)), minlength=BUCKETS).astype(np.float32)
        return found @ self.table / max(found.sum(), 1) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        p = _softmax(self.logits(text) * self.sharpness)
        return self.languages[int(p.argmax())], float(p.max())


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(
    labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", per_language: int = SAMPLE_PER_LANGUAGE, epochs: int = 5
) -> LanguageModel:
    """Train on about ``per_language`` whole texts of every language; rows without a language are left out.

    A fifth of the sample sets the sharpness of the probabilities and the confidence from which a prediction is
    accepted.  Without labelled rows every prediction is ``und``.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(key, text, lang)
    counts = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    sample = sorted(sampled(rows, counts, lang, key, per_language).collect(), key=str)
    languages = sorted(counts)
    model = LanguageModel(
        languages, np.zeros((BUCKETS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    )
    if not sample:
        return model
    rng = np.random.default_rng(7)
    features = [np.unique(subwords(plain_words(r[1])), return_counts=True) for r in sample]
    answers = np.array([languages.index(r[2]) for r in sample])
    held = np.arange(len(sample)) % 5 == 4 if len(sample) >= 50 else np.zeros(len(sample), bool)
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    out = np.zeros((DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    steps, step = epochs * int((~held).sum()), 0
    for _ in range(epochs):
        for i in rng.permutation(np.flatnonzero(~held)):
            which, times = features[i]
            weight = (times / times.sum()).astype(np.float32)
            hidden = weight @ embed[which]
            error = _softmax(hidden @ out + bias)
            error[answers[i]] -= 1
            rate = np.float32(1 - step / steps)
            back = out @ error
            out -= rate * np.outer(hidden, error)
            bias -= rate * 0.1 * error
            embed[which] -= 20 * rate * np.outer(weight, back)
            step += 1
    model.table, model.bias = embed @ out, bias
    check = np.flatnonzero(held if held.any() else ~held)
    logits = np.array([model.logits(sample[i][1]) for i in check])
    losses = {
        s: -np.log(_softmax(logits * s)[np.arange(len(check)), answers[check]] + 1e-9).mean() for s in (0.5, 1, 2, 4, 8)
    }
    model.sharpness = min(losses, key=losses.get)
    p = _softmax(logits * model.sharpness)
    right = p.max(1)[p.argmax(1) == answers[check]]
    model.accept_from = float(np.quantile(right, REJECTED_SHARE)) if len(right) else 0.0
    return model


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and whether the calibrated confidence ``accepted`` it.

    A null text or one without letters gives ``und``, 0 and false.  Every row stays; columns of ``docs`` named like
    a result are replaced.
    """
    added = {"lang_pred": F.lit(""), "score": F.lit(0.0), "accepted": F.lit(True)}
    schema = docs.drop(*added).select("*", *(c.alias(n) for n, c in added.items())).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS rows, a column for each language

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            found = [shared.value.predict(t) for t in batch.column(text).to_pylist()]
            accepted = [lang != UNKNOWN and p >= shared.value.accept_from for lang, p in found]
            kept = [batch.column(n) for n in schema.names[:-3]]
            new = [
                pa.array([f[0] for f in found], pa.string()),
                pa.array([f[1] for f in found], pa.float64()),
                pa.array(accepted, pa.bool_())
            ]
            yield pa.RecordBatch.from_arrays([*kept, *new], names=schema.names)

    return docs.mapInArrow(predict, schema)

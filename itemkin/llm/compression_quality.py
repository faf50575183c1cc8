"""Text quality by compression with a dictionary of good and one of bad text.

Two zstandard dictionaries are built from labelled text. A text is compressed
in short pieces, once with each dictionary: the pieces are short so that the
dictionary matters more than what the text repeats of itself. The difference of
the two sizes, divided by their sum, says which kind of text it resembles. A
logistic regression turns it into a probability. It also takes in how
far the text could be compressed at all, since text that repeats itself is
short with either dictionary, and the text's length, since a few words say little.

The model is fitted on a sample of the labelled documents, ``MAX_LABELLED`` at
most, chosen by a hash of their id: one half for the dictionaries, the other
for the regression, so that no text is judged by a dictionary made from it.
Everything else reads whole texts.

Null texts are scored like empty ones. Documents labelled more than once count
as good only if all their labels say so. Without labels of both kinds every
score is the share of good labels, or 0.5 if there are none at all.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

MAX_LABELLED = 12_000
#: Pieces of text per dictionary, and their size in bytes.
MAX_PIECES = 6_000
PIECE = 1_000
DICTIONARY = 1 << 16
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries and the regression's coefficients; without dictionaries, a constant score."""

    bad: bytes
    good: bytes
    centre: tuple[float, ...]
    spread: tuple[float, ...]
    coefficients: tuple[float, ...]
    constant: float = 0.5


def _dictionary(pieces: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY, pieces).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: it serves as it is
        return b"".join(pieces)[:DICTIONARY]


class _Sizes:
    """Compression figures of texts for one pair of dictionaries."""

    def __init__(self, bad: bytes, good: bytes) -> None:
        self.compressors = []
        for data in (bad, good):
            own = zstandard.ZstdCompressionDict(data)
            own.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(
                dict_data=own, level=LEVEL, write_content_size=False, write_dict_id=False))

    def of(self, text: str | None) -> tuple[float, float, float]:
        """Size difference by sum, mean size by length, and a figure that falls with the length."""
        data = (text or "").encode()
        bad, good = (sum(len(c.compress(data[i:i + PIECE])) for i in range(0, max(len(data), 1), PIECE))
                     for c in self.compressors)
        length = max(len(data), 1)
        return (bad - good) / (bad + good), (bad + good) / 2 / length, length ** -0.5


def _terms(figures: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """The figures in standard units, cut at four, with their squares and products."""
    x = np.clip((figures - centre) / spread, -4, 4)
    a, b = np.triu_indices(x.shape[1])
    return np.hstack([np.ones((len(x), 1)), x, x[:, a] * x[:, b]])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _regression(terms: np.ndarray, labels: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Coefficients of a ridge logistic regression by damped Newton steps."""
    w = np.zeros(terms.shape[1])

    def loss(v: np.ndarray) -> float:
        p = np.clip(_logistic(terms @ v), 1e-12, 1 - 1e-12)
        return float(-np.sum(np.where(labels == 1, np.log(p), np.log(1 - p))) + ridge * v @ v / 2)

    for _ in range(50):
        p = _logistic(terms @ w)
        slope = terms.T @ (p - labels) + ridge * w
        step = np.linalg.solve((terms * (p * (1 - p))[:, None]).T @ terms + ridge * np.eye(len(w)), slope)
        size = 1.0
        while size > 1e-4 and loss(w - size * step) > loss(w):
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-6:
            break
    return w


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Model from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1)."""
    sample = (
        labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
        .withColumn("fits", F.xxhash64(F.lit("part"), "doc_id") % 2 == 0)
    )
    # The sample's size is bounded by MAX_LABELLED, whatever the input.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where("text is not null")
    piece = F.explode(F.transform(
        F.sequence(F.lit(0), F.floor(F.length("text") / PIECE).cast("int")),
        lambda i: F.substring(F.col("text"), i * PIECE + 1, F.lit(PIECE)))).alias("piece")
    pieces = texts.where("not fits").select("label", piece).where("piece <> ''")
    chosen = [
        [r.piece.encode() for r in pieces.where(F.col("label") == label).select("piece")
         .orderBy(F.xxhash64("piece"), "piece").limit(MAX_PIECES).collect()]
        for label in (0, 1)
    ]
    if not all(chosen):
        share = sample.agg(F.avg("label")).first()[0]
        return QualityModel(b"", b"", (), (), (), 0.5 if share is None else float(share))
    bad, good = map(_dictionary, chosen)
    rows = texts.where("fits").select("label", _figures(bad, good, "text").alias("f")).orderBy("doc_id").collect()
    figures = np.array([r.f for r in rows], float).reshape(-1, 3)
    outcome = np.array([r.label for r in rows], float)
    centre, spread = (figures.mean(0), figures.std(0) + 1e-9) if len(rows) else (np.zeros(3), np.ones(3))
    w = _regression(_terms(figures, centre, spread), outcome)
    return QualityModel(bad, good, tuple(centre), tuple(spread), tuple(w))


def _figures(bad: bytes, good: bytes, text: str) -> Column:
    @F.arrow_udf("array<double>")
    def figures(texts: pa.Array) -> pa.Array:
        sizes = _Sizes(bad, good)
        return pa.array([sizes.of(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return figures(F.col(text))


def quality_score(model: QualityModel, text: str) -> Column:
    """Probability that the text in column ``text`` is good."""
    if not model.coefficients:
        return F.lit(model.constant)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        sizes = _Sizes(model.bad, model.good)
        figures = np.array([sizes.of(t.as_py()) for t in texts], float).reshape(-1, 3)
        terms = _terms(figures, np.array(model.centre), np.array(model.spread))
        return pa.array(_logistic(terms @ np.array(model.coefficients)))

    return score(F.col(text))

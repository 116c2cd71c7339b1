"""Text quality as a regularised quadratic discriminant over document statistics.

Each class is a normal distribution of transformed statistics of a text. Its
covariance is shrunk towards the pooled one and towards a multiple of the
identity, so a class with few or nearly constant statistics stays usable. The
score compares the two log densities, from Mahalanobis distances by the cached
Cholesky factors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stilecount.llm.text import LOWER, ByteHashes, slices, words

STATISTICS = (
    "log_words", "word_bytes", "capitals", "marks", "stops", "digits", "wide_letters",
    "line_breaks", "marked_words", "echoes", "distinct",
)


def _table(values: bytes) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(values)] = 1
    return table


_CLASSES = np.stack([
    _table(bytes(range(65, 91))), _table(b"#*$%&|<>^~=_{}[]\\@+"), _table(b"!?"), _table(b"0123456789"),
    _table(bytes(range(0xC3, 0xF5))), _table(b"\n"),
])
_MARK = _CLASSES[1] + _CLASSES[2] > 0


def statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of STATISTICS per text, roots or logarithms so that each is near normal; zeros without words."""
    n = len(bounds) - 1
    out = np.zeros((n, len(STATISTICS)))
    start, end, first = words(data, bounds)
    count = np.diff(first)
    some = count > 0
    if not some.any():
        return out
    at = first[:-1][some]
    per_word = np.maximum(count[some], 1)
    size = np.add.reduceat(end - start, at)
    codes = ByteHashes(LOWER[data]).of(start, end)
    echo = np.zeros(len(codes), bool)
    echo[1:] = codes[1:] == codes[:-1]
    echo[at] = False
    out[some, 0] = np.log1p(per_word)
    out[some, 1] = np.log(size / per_word)
    for k, table in enumerate(_CLASSES):
        # Counted from bound to bound, so that no text takes in the bytes of the next.
        upto = np.append(0, np.cumsum(table[data], dtype=np.int64))
        out[some, 2 + k] = np.sqrt(np.diff(upto[bounds])[some] / size)
    out[some, 8] = np.sqrt(np.add.reduceat(_MARK[data[end - 1]].astype(float), at) / per_word)
    out[some, 9] = np.sqrt(np.add.reduceat(echo.astype(float), at) / per_word)
    distinct = np.array([len(np.unique(codes[a:b])) for a, b in zip(first[:-1][some], first[1:][some], strict=True)])
    # Repetition beyond what a text of this length shows anyway.
    out[some, 10] = np.log(distinct) / np.maximum(np.log(per_word), 1)
    return out


def features(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, features array<double>) for every row; null and empty texts have zeros."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch.column(1)):
                values = statistics(data, bounds)
                ends = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(values)), lists], names=[key, "features"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).cast("string")).mapInArrow(run, f"`{key}` {kind}, features array<double>")


@dataclass
class Discriminant:
    """Per class: log prior, mean, inverse Cholesky factor and log determinant."""

    priors: np.ndarray
    means: np.ndarray
    whiten: np.ndarray
    log_dets: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        density = [
            p - 0.5 * (((rows - m) @ w.T) ** 2).sum(1) - 0.5 * d
            for p, m, w, d in zip(self.priors, self.means, self.whiten, self.log_dets, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(labelled: DataFrame, label: str, pooled: float = 0.1, identity: float = 0.02) -> Discriminant | None:
    """Fit on every row of (features, label); rows of other labels than 0 and 1 are ignored.

    Only the classes' moments leave the executors, so any number of rows can be
    used. ``pooled`` and ``identity`` are the shares of the pooled covariance and
    of its mean variance in each class. None when a class has no rows.
    """
    d = len(STATISTICS)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, d + 1, d + 1))
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy().reshape(-1, d)
            rows, marks = np.hstack([np.ones((len(rows), 1)), rows]), batch.column(1).to_numpy()
            for c in (0, 1):
                total[c] += rows[marks == c].T @ rows[marks == c]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    rows = labelled.where(F.col(label).isin(0, 1)).select("features", F.col(label).cast("int"))
    cells = rows.mapInArrow(moments, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    total = np.zeros(2 * (d + 1) ** 2)
    for cell, value in cells:
        total[cell] = value
    total = total.reshape(2, d + 1, d + 1)
    count = total[:, 0, 0]
    if not count.all():
        return None
    means = total[:, 0, 1:] / count[:, None]
    own = np.stack([t[1:, 1:] / n - np.outer(m, m) for t, n, m in zip(total, count, means, strict=True)])
    shared = np.tensordot(count / count.sum(), own, 1)
    scale = np.diag(np.maximum(np.diag(shared), 1e-6))
    mixed = (1 - pooled - identity) * own + pooled * shared + identity * scale
    factors = np.linalg.cholesky(mixed)
    return Discriminant(
        np.log(count / count.sum()), means, np.linalg.inv(factors),
        2 * np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(1),
    )


def score(rows: DataFrame, model: Discriminant | None) -> DataFrame:
    """Replace ``features`` by ``score``, the probability of class 1; 0.5 for all when there is no model."""
    if model is None:
        return rows.drop("features").withColumn("score", F.lit(0.5))
    kept = [f for f in rows.schema if f.name not in ("features", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("features").flatten().to_numpy().reshape(-1, len(STATISTICS))
            columns = [batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(model.scores(values))], names=[*(f.name for f in kept), "score"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return rows.mapInArrow(run, fields + "score double")


def fold(key: str, folds: int) -> Column:
    """A row's fold by the CRC-32 of its key as text; a null key counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds

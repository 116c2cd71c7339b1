"""Toxicity scores from a convolutional text classifier trained in numpy.

A word is the sum of hashed embeddings of its whole form and of its first 4, 5
and 6 bytes, so inflected forms share what they have in common. Filters of one
to three words run over the text, the largest value of each is kept, and a
logistic layer weighs them. The embeddings come from one half of the training
texts and the filters are trained on the other, so that rare words of the first
half don't mislead the second. A text's language, guessed from its function
words, selects the threshold that a score of 0.5 stands for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stilecount.llm.text import LOWER, ByteHashes, slices, words

BUCKETS = 1 << 16
PREFIXES = (4, 5, 6)
WIDTHS = (1, 2, 3)
FILTERS = 6
# At most this many labelled texts are used for training.
TRAINING_TEXTS = 8000

# Common function words by language; they only tell languages apart.
FUNCTION_WORDS = {
    "en": "the of and to in is that for with was".split(),
    "fr": "les des est une du et dans le qui pour".split(),
    "de": "der die und das von ist den nicht mit ein".split(),
    "es": "el los las que una por con para del y".split(),
}

# Letters and digits of ASCII and every byte of other characters belong to words here.
_BREAK = np.ones(256, bool)
_BREAK[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _hashes(terms: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(terms).encode(), np.uint8)
    start, end, _ = words(data, np.array([0, len(data)]))
    return np.sort(ByteHashes(data).of(start, end))


_LANGUAGES = [_hashes(terms) for terms in FUNCTION_WORDS.values()]


def encoded(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of each word (words x 4), index of each text's first word, and guessed language of each text."""
    start, end, first = words(data, bounds, _BREAK)
    hashes = ByteHashes(LOWER[data])
    codes = hashes.of(start, end)
    buckets = [codes, *(hashes.of(start, np.minimum(start + k, end)) for k in PREFIXES)]
    seen = np.stack([np.append(0, np.cumsum(np.isin(codes, terms)))[first] for terms in _LANGUAGES])
    return np.stack([(b % np.uint64(BUCKETS)).astype(np.uint16) for b in buckets], 1), first, np.diff(seen).argmax(0)


def _windows(vectors: np.ndarray, last: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """The vectors of the words at ``at`` beside those of the next words of their text; zeros beyond its end."""
    parts = [vectors[at]]
    for k in range(1, width):
        inside = at + k < last[at]
        parts.append(vectors[np.where(inside, at + k, 0)] * inside[:, None])
    return np.hstack(parts)


def _convolved(vectors: np.ndarray, last: np.ndarray, filters: np.ndarray, width: int) -> np.ndarray:
    """Value of each filter at each word, without building the windows."""
    size = vectors.shape[1]
    values = vectors @ filters[:size]
    for k in range(1, width):
        inside = np.arange(k, len(vectors)) < last[:-k]
        values[:-k] += (vectors[k:] @ filters[k * size : (k + 1) * size]) * inside[:, None]
    return values


@dataclass
class Network:
    embeddings: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    thresholds: np.ndarray

    def vectors(self, buckets: np.ndarray) -> np.ndarray:
        return np.stack([table[buckets[:, k]] for k, table in enumerate(self.embeddings)], 1)

    def pooled(self, vectors: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Largest value of each filter in each text, at least 0, with a constant last column."""
        out = np.zeros((len(first) - 1, len(WIDTHS) * FILTERS + 1), np.float32)
        out[:, -1] = 1
        some, last = np.diff(first) > 0, np.repeat(first[1:], np.diff(first))
        if some.any():
            for k, width in enumerate(WIDTHS):
                values = _convolved(vectors, last, self.filters[k], width)
                out[some, k * FILTERS : (k + 1) * FILTERS] = np.maximum(np.maximum.reduceat(values, first[:-1][some]), 0)
        return out

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        buckets, first, language = encoded(data, bounds)
        value = self.pooled(self.vectors(buckets), first) @ self.output - self.thresholds[language]
        return 1 / (1 + np.exp(-np.clip(value, -60, 60).astype(float)))


def _log_odds(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Per kind of bucket, how much likelier toxic texts hold it; drawn to 0 where few texts do."""
    tables = np.zeros((1 + len(PREFIXES), BUCKETS), np.float32)
    total = np.bincount(labels, minlength=2)
    for k in range(len(tables)):
        held = np.zeros((2, BUCKETS))
        for text, label in zip(texts, labels, strict=True):
            held[label][np.unique(text[:, k])] += 1
        odds = np.log((held[1] + 0.5) / (total[1] + 1)) - np.log((held[0] + 0.5) / (total[0] + 1))
        tables[k] = np.clip(odds * held.sum(0) / (held.sum(0) + 4), -4, 4)
    return tables


def _train(network: Network, texts: list[np.ndarray], labels: np.ndarray, rounds: int = 60, rate: float = 0.05) -> np.ndarray:
    """Fit filters and output by Adam on the logistic loss; returns the final value of each text."""
    first = np.cumsum([0, *map(len, texts)])
    vectors = network.vectors(np.concatenate(texts))
    last = np.repeat(first[1:], np.diff(first))
    weight = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    parameters = [*network.filters, network.output]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    for step in range(1, rounds + 1):
        pooled, best = np.ones((len(texts), len(network.output)), np.float32), []
        for k, width in enumerate(WIDTHS):
            values = _convolved(vectors, last, network.filters[k], width)
            top = np.maximum.reduceat(values, first[:-1])
            at = np.zeros(top.shape, np.int64)
            where, which = np.nonzero(values == top[owner])
            at[owner[where], which] = where
            best.append(at)
            pooled[:, k * FILTERS : (k + 1) * FILTERS] = np.maximum(top, 0)
        value = pooled @ network.output
        error = ((1 / (1 + np.exp(-np.clip(value, -60, 60))) - labels) * weight).astype(np.float32)
        slopes = []
        for k, width in enumerate(WIDTHS):
            part = slice(k * FILTERS, (k + 1) * FILTERS)
            back = error[:, None] * network.output[part] * (pooled[:, part] > 0)
            slopes.append(np.stack([_windows(vectors, last, best[k][:, f], width).T @ back[:, f] for f in range(FILTERS)], 1))
        slopes.append(pooled.T @ error + 1e-4 * network.output)
        for p, slope, (mean, square) in zip(parameters, slopes, moments, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return network.pooled(vectors, first) @ network.output


def _threshold(values: np.ndarray, labels: np.ndarray) -> float:
    """The value that separates the classes with the fewest errors, in the middle of the best gap."""
    order = np.argsort(values)
    values, labels = values[order], labels[order]
    errors = np.append(0, np.cumsum(labels)) + np.append(np.cumsum((1 - labels)[::-1])[::-1], 0)
    best = np.flatnonzero(errors == errors.min())
    cut = best[len(best) // 2]
    edges = np.concatenate([[values[0] - 1], values, [values[-1] + 1]])
    return float(edges[cut] + edges[cut + 1]) / 2


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text") -> Network | None:
    """Train on up to TRAINING_TEXTS labelled texts, chosen by a hash of their key; None when a class is missing."""
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label")).distinct()
    # The chosen keys are few by the bound above, so every executor can hold them.
    chosen = F.broadcast(known.orderBy(F.xxhash64("_key"), "_key", "_label").limit(TRAINING_TEXTS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch.column(0)):
                buckets, first, language = encoded(data, bounds)
                rows = [buckets[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(row, len(rows)) for k in (1, 2)), pa.array(language), pa.array(rows, pa.binary())],
                    names=["order", "label", "language", "words"],
                )

    rows = docs.select(F.col(key).alias("own_key"), F.col(text).cast("string").alias("text")).join(chosen, F.col("own_key") == F.col("_key")).select("text", F.xxhash64("_key").alias("order"), "_label")
    sample = rows.mapInArrow(run, "order long, label int, language long, words binary").toPandas().sort_values(["order", "label"])
    sample = sample[sample["words"].map(len) > 0]
    if sample["label"].nunique() < 2 or len(sample) < 8:
        return None
    texts = [np.frombuffer(x, np.uint16).reshape(-1, 1 + len(PREFIXES)) for x in sample["words"]]
    marks, languages = sample["label"].to_numpy(), sample["language"].to_numpy()
    half = np.zeros(len(texts), bool)
    for mark in (0, 1):
        half[np.flatnonzero(marks == mark)[::2]] = True
    if not (marks[~half] == 1).any() or not (marks[~half] == 0).any():
        half[:] = True
    random = np.random.default_rng(7)
    size = 1 + len(PREFIXES)
    network = Network(
        _log_odds([t for t, h in zip(texts, half, strict=True) if h], marks[half]),
        [np.abs(random.normal(0, 0.3, (size * width, FILTERS))).astype(np.float32) for width in WIDTHS],
        np.full(len(WIDTHS) * FILTERS + 1, 0.1, np.float32),
        np.zeros(len(FUNCTION_WORDS), np.float32),
    )
    rest = ~half if (~half).any() else half
    values = _train(network, [t for t, h in zip(texts, rest, strict=True) if h], marks[rest])
    overall = _threshold(values, marks[rest])
    for k in range(len(network.thresholds)):
        own = languages[rest] == k
        enough = min((marks[rest][own] == 1).sum(), (marks[rest][own] == 0).sum()) >= 10
        network.thresholds[k] = _threshold(values[own], marks[rest][own]) if enough else overall
    return network


def score(docs: DataFrame, network: Network | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score), the probability that a text is toxic, for every row.

    Null and empty texts are scored like a text without any telling word. Without
    a network every score is 0.
    """
    if network is None:
        return docs.select(key, F.lit(0.0).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch.column(1)):
                values = network.scores(data, bounds)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(values)), pa.array(values)], names=[key, "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).cast("string")).mapInArrow(run, f"`{key}` {kind}, score double")

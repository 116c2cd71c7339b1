"""Ranked lexical search: the texts that best match each item, by integer term scores.

Terms are runs of letters and digits; every character beyond ASCII counts as a
letter, and only A-Z are lower-cased. A text is a vector of impacts, one for each
term that it shares with the items. Every task orders its vectors by length and
cuts them into buckets. For an item with q terms no text of a bucket can score
more than sqrt(q) times the bucket's greatest length (Cauchy-Schwarz), so once
that is below the item's worst kept score, the rest of the texts is skipped.
Inside a bucket the item's heaviest terms are looked up first: what they give
exactly, and the length left for all others, bounds each text's score. Texts that
can still enter the list are scored exactly, in integers.

Items are searched in blocks, so what a task is sent has a bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stilecount.llm.store import written
from stilecount.llm.text import LOWER, ByteHashes, slices, words

# Items that are searched in one pass over the texts.
BLOCK_ITEMS = 1024
BUCKET_ROWS = 2048
# Terms of an item that are looked up before its texts are scored in full.
FOCUS = 6
# Weight of a text's length in its terms' saturation, in percent.
LENGTH_SHARE = 90

_BETWEEN = np.zeros(256, bool)
_BETWEEN[:128] = [not chr(c).isalnum() for c in range(128)]


def terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term of the texts, and the index of each text's first one."""
    start, end, first = words(data, bounds, _BETWEEN)
    return ByteHashes(LOWER[data]).of(start, end), first


def _item_terms(items: DataFrame, item: str, text: str) -> DataFrame:
    """(item, terms): each item's distinct terms; rows that share an item add up to one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch.column(1)):
                codes, first = terms(data, bounds)
                own = [np.unique(codes[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(own)), pa.array(own, pa.list_(pa.int64()))], names=["item", "terms"])

    kind = items.schema[item].dataType.simpleString()
    found = items.select(item, F.col(text).cast("string")).mapInArrow(run, f"item {kind}, terms array<long>")
    return found.select("item", F.explode("terms").alias("term")).groupBy("item").agg(F.collect_set("term").alias("terms"))


def _vectors(docs: DataFrame, key: str, text: str, vocabulary: np.ndarray) -> DataFrame:
    """(key, n, terms, counts) of every text with a term: its length in terms, and how often it holds those of ``vocabulary``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch.column(1)):
                codes, first = terms(data, bounds)
                n = np.diff(first)
                place = np.minimum(np.searchsorted(vocabulary, codes), len(vocabulary) - 1)
                known = vocabulary[place] == codes
                held, counts = np.unique(np.repeat(np.arange(len(n)), n)[known] * len(vocabulary) + place[known], return_counts=True)
                ends = pa.array(np.searchsorted(held, np.arange(len(n) + 1) * len(vocabulary)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (held % len(vocabulary), counts)]
                columns = [batch.column(0).slice(row, len(n)), pa.array(n.astype(np.int64)), *lists]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "n", "terms", "counts"]).filter(pa.array(n > 0))

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).cast("string")).mapInArrow(run, f"key {kind}, n long, terms array<int>, counts array<int>")


class Ranking:
    """The best texts seen so far for each item of a block."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, texts: int, length: int, best: int):
        # Heaviest terms first.
        self.items = [x[np.argsort(-weights[x], kind="stable")] for x in items]
        self.weights, self.texts, self.length, self.best = weights, texts, length, best
        self.scores = [np.zeros(0, np.int64) for _ in items]
        self.keys = [np.zeros(0, np.int64) for _ in items]

    def least(self, item: int) -> int:
        """The score that a text needs to enter the item's list."""
        return int(self.scores[item][-1]) if len(self.scores[item]) == self.best else 1

    def add(self, keys: np.ndarray, n: np.ndarray, row: np.ndarray, term: np.ndarray, count: np.ndarray) -> None:
        """Rank texts, given as their keys, lengths in terms, and (row, term, count) triples."""
        size = 100 - LENGTH_SHARE + LENGTH_SHARE * n * self.texts // self.length
        impact = self.weights[term] * (1_000_000_000 * count // (1000 * count + 8 * size[row]))
        length = np.sqrt(np.bincount(row, impact.astype(float) ** 2, minlength=len(keys)))
        order = np.argsort(-length, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        place = np.lexsort([term, rank[row] // BUCKET_ROWS])
        row, term, impact = rank[row][place], term[place], impact[place]
        keys, length = keys[order], length[order]
        ends = np.searchsorted(row // BUCKET_ROWS, np.arange(-(-len(keys) // BUCKET_ROWS) + 1))
        for bucket, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
            at = slice(bucket * BUCKET_ROWS, (bucket + 1) * BUCKET_ROWS)
            reach = length[at][0] * (1 + 1e-9)
            reached = [i for i, x in enumerate(self.items) if math.sqrt(len(x)) * reach >= self.least(i)]
            if not reached:
                break
            for i in reached:
                self._search(i, keys[at], length[at], row[a:b] - at.start, term[a:b], impact[a:b])

    def _search(self, item: int, keys: np.ndarray, length: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        def lookup(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            low, high = np.searchsorted(term, wanted), np.searchsorted(term, wanted, "right")
            many = high - low
            found = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
            return row[found], impact[found]

        wanted, least = self.items[item], self.least(item)
        scores = np.zeros(len(keys), np.int64)
        square = np.zeros(len(keys))
        rows, values = lookup(wanted[:FOCUS])
        np.add.at(scores, rows, values)
        np.add.at(square, rows, values.astype(float) ** 2)
        others = max(0, len(wanted) - FOCUS)
        rest = np.sqrt(others * np.maximum(length**2 * (1 + 1e-9) - square, 0))
        open_ = (scores + rest) * (1 + 1e-9) >= least
        if others and open_.any():
            rows, values = lookup(wanted[FOCUS:])
            np.add.at(scores, rows[open_[rows]], values[open_[rows]])
        entering = np.flatnonzero(open_ & (scores >= least))
        if len(entering):
            scores, keys = np.append(self.scores[item], scores[entering]), np.append(self.keys[item], keys[entering])
            first = np.lexsort([keys, -scores])[: self.best]
            self.scores[item], self.keys[item] = scores[first], keys[first]


def _search_block(docs: DataFrame, found: list, key: str, text: str, best: int) -> DataFrame | None:
    """(place in ``found``, key, score) of each item's best texts by task; None when no text has a term."""
    vocabulary = np.unique(np.concatenate([np.array(x, np.int64) for _, x in found]).view(np.uint64))
    items = [np.searchsorted(vocabulary, np.array(x, np.int64).view(np.uint64)) for _, x in found]
    vectors = written(_vectors(docs, key, text, vocabulary), "search-vectors")
    texts, length = vectors.agg(F.count(F.lit(1)), F.sum("n")).first()
    if not texts:
        return None
    holders = np.zeros(len(vocabulary), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * x + 1))) for x in holders.tolist()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(items, weights, texts, length, best)
        for batch in batches:
            if batch.num_rows:
                keys, n, held, counts = batch.columns
                row = np.repeat(np.arange(len(n)), held.value_lengths().to_numpy())
                ranking.add(keys.to_numpy(), n.to_numpy(), row, held.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64))
        places = np.repeat(np.arange(len(items)), [len(x) for x in ranking.keys])
        columns = [places.astype(np.int32), np.concatenate(ranking.keys), np.concatenate(ranking.scores)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["place", "key", "score"])

    return vectors.where("key is not null").select(F.col("key").cast("long"), "n", "terms", "counts").mapInArrow(run, "place int, key long, score long")


def search(docs: DataFrame, items: DataFrame, best: int = 10, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item, rank, key, score): the ``best`` texts of each item with a score above 0, equal scores by key.

    Null texts have no terms. Texts without terms count nowhere. A text with a null
    key counts in the statistics, but can't be named in a list. Rows that repeat a key
    are ranked each by itself. Rows that share an item id are one item.
    """
    wanted = written(_item_terms(items, item, item_text), "search-items")
    blocks = -(-wanted.count() // BLOCK_ITEMS)
    kind = wanted.schema["item"].dataType.simpleString()
    schema = f"item {kind}, key long, score long"
    parts = []
    for block in range(blocks):
        found = wanted.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        rows = _search_block(docs, found, key, text, best) if found else None
        if rows is not None:
            names = docs.sparkSession.createDataFrame([(i, x["item"]) for i, x in enumerate(found)], f"place int, item {kind}")
            parts.append(rows.join(names, "place").select("item", "key", "score"))
    every = reduce(DataFrame.unionByName, parts) if parts else docs.sparkSession.createDataFrame([], schema)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "key")
    ranked = every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select(F.col("item").alias(item), "rank", F.col("key").alias(key), "score")

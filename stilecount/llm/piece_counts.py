"""Number of word pieces in a text, by a longest-match automaton that never builds the pieces.

The vocabulary is a trie. Each node knows how many pieces greedy longest match
has certainly found when the node can't be continued, and the node (its failure
link) where the unread rest stands. Reading a word thus takes time linear in its
length, with no step back. Vocabulary entries that start with a space begin a
word; the others continue one.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Counted words remembered by each Python worker.
CACHE_WORDS = 1 << 19


class PieceCounter(dict):
    """Pieces of each word, counted on first use."""

    def __init__(self, vocabulary: list[bytes]):
        self.step: dict[int, int] = {}
        parent, byte, entry = [0], [0], [False]
        # Every byte is an entry of its own, so any word can be matched.
        for piece in sorted({*vocabulary, *(bytes([b]) for b in range(256))} - {b""}, key=len):
            node = 0
            for b in piece:
                follow = self.step.get(node << 8 | b)
                if follow is None:
                    follow = self.step[node << 8 | b] = len(parent)
                    parent.append(node), byte.append(b), entry.append(False)
                node = follow
            entry[node] = True
        self.fail, self.found = [0] * len(parent), [0] * len(parent)
        depth = [0] * len(parent)
        for node in range(1, len(parent)):
            depth[node] = depth[parent[node]] + 1
        for node in sorted(range(1, len(parent)), key=depth.__getitem__):
            if entry[node]:
                self.found[node] = 1
            else:
                above = parent[node]
                self.fail[node], self.found[node] = self._follow(self.fail[above], self.found[above], byte[node])

    def _follow(self, node: int, found: int, b: int) -> tuple[int, int]:
        while (follow := self.step.get(node << 8 | b)) is None:
            found += self.found[node]
            node = self.fail[node]
        return follow, found

    def count(self, data: bytes) -> int:
        node = found = 0
        for b in data:
            node, found = self._follow(node, found, b)
        while node:
            found += self.found[node]
            node = self.fail[node]
        return found

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        found = self.count(b" " + word)
        if len(word) <= 64:
            self[word] = found
        return found


@lru_cache(2)
def _load(name: str) -> PieceCounter:
    with open(SparkFiles.get(name), "rb") as lines:
        return PieceCounter([base64.b64decode(line.split()[0]) for line in lines if line.strip()])


def count_pieces(docs: DataFrame, vocabulary_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, n_pieces) for every row; null and blank texts have none.

    ``vocabulary_path`` names a file whose lines start with a base64 entry.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary_path)
    name = os.path.basename(vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _load(name)
        for batch in batches:
            n_words, n_pieces = [], []
            for value in batch.column(1).cast(pa.binary()):
                own = (value.as_py() or b"").split()
                n_words.append(len(own))
                n_pieces.append(sum(map(pieces.__getitem__, own)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_pieces, pa.int64())], names=[key, "n_words", "n_pieces"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).cast("string")).mapInArrow(run, f"`{key}` {kind}, n_words long, n_pieces long")

"""Byte-level BPE: text to token ids and back, by joining independently encoded halves.

A byte sequence has one BPE encoding, and a token sequence is that encoding
exactly when every two neighbouring tokens are the encoding of their joined
bytes. So encodings form a monoid: two halves are encoded on their own, and the
join re-encodes a window around the boundary, growing it until the tokens on
both of its edges fit their outer neighbours. Everything outside is then final.
Decoding is the plain concatenation of the tokens' bytes.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Splits a text into the pieces that are encoded separately.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# The same pattern in the leaf encoder's dialect, whose \\s is Unicode white space.
LEAF_SPLIT = SPLIT.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S")
# Words of at most this many characters are leaves, encoded at once by tiktoken; longer ones are halved.
LEAF_CHARS = 40
# Encoded words remembered by each Python worker.
CACHE_WORDS = 1 << 19
# Rows of tokens are returned once they hold about this many ids.
BATCH_IDS = 4 << 20


class BytePairs:
    """Encoder and decoder for one table of merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: b for b, i in ranks.items()}
        self.fits = lru_cache(1 << 16)(lambda a, b: self._merge(a + b) == [a, b])
        self.leaf = tiktoken.Encoding("leaf", pat_str=LEAF_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def _merge(self, data: bytes) -> list[bytes]:
        """Join the neighbouring parts of lowest rank, leftmost first, until no join is in the table."""
        if data in self.ranks:
            return [data]
        if len(data) > 64:
            return self._merge_long(data)
        get, none = self.ranks.get, 1 << 62
        parts = [data[i : i + 1] for i in range(len(data))]
        rank = [get(data[i : i + 2], none) for i in range(len(data) - 1)]
        while rank and (least := min(rank)) < none:
            i = rank.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del rank[i]
            if i:
                rank[i - 1] = get(parts[i - 1] + parts[i], none)
            if i < len(rank):
                rank[i] = get(parts[i] + parts[i + 1], none)
        return parts

    def _merge_long(self, data: bytes) -> list[bytes]:
        """The same merges in n log n steps, with a heap of candidate joins over a linked list of parts."""
        n = len(data)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := self.ranks.get(data[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if middle <= i or middle >= n or end[middle] != stop:
                continue  # one of its parts has been joined since
            end[i], end[middle] = stop, -1
            if stop < n:
                before[stop] = i
                if (r := self.ranks.get(data[i : end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if i and (r := self.ranks.get(data[before[i] : stop])) is not None:
                heapq.heappush(heap, (r, before[i], stop))
        parts, i = [], 0
        while i < n:
            parts.append(data[i : end[i]])
            i = end[i]
        return parts

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The encoding of two joined byte sequences, from the encoding of each."""
        i = j = 1
        while left and right:
            window = self._merge(b"".join(left[-i:]) + b"".join(right[:j]))
            left_fits = i >= len(left) or self.fits(left[-i - 1], window[0])
            right_fits = j >= len(right) or self.fits(window[-1], right[j])
            if left_fits and right_fits:
                return left[: max(0, len(left) - i)] + window + right[j:]
            i, j = i if left_fits else 2 * i, j if right_fits else 2 * j
        return left or right

    def split(self, word: bytes) -> list[bytes]:
        """The encoding of one word as the tokens' bytes, from the encodings of its halves."""
        if word in self.ranks or len(word) <= LEAF_CHARS:
            return self._merge(word)
        half = len(word) // 2
        return self.join(self.split(word[:half]), self.split(word[half:]))

    def encode_words(self, text: str) -> list[int]:
        if len(text) <= LEAF_CHARS:
            return self.leaf(text)
        return [self.ranks[t] for w in _split(text) for t in self.split(w.encode())]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_split = regex.compile(SPLIT).findall
_wide_gap = re.compile(r"\s\s").search


class _Words(dict):
    """Ids of words that follow a single space, computed on first use."""

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs

    def __missing__(self, word: str) -> list[int]:
        if len(self) >= CACHE_WORDS:
            self.clear()
        ids = self.pairs.encode_words(" " + word)
        if len(word) <= LEAF_CHARS:
            self[word] = ids
        return ids


def encode_text(text: str, words: _Words) -> np.ndarray:
    """Token ids of a whole text.

    A single space between two visible characters always starts a new piece, so
    the stretches between such spaces are encoded on their own. Texts with wider
    gaps are split by the full pattern.
    """
    if not text:
        return np.zeros(0, np.int32)
    if _wide_gap(text) or text[0].isspace():
        return np.array(words.pairs.encode_words(text), np.int32)
    head, *rest = text.split(" ")
    return np.fromiter(chain(words.pairs.encode_words(head), chain.from_iterable(map(words.__getitem__, rest))), np.int32)


@lru_cache(2)
def _load(name: str) -> _Words:
    with open(SparkFiles.get(name), "rb") as lines:
        return _Words(BytePairs({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}))


def _share(df: DataFrame, ranks_path: str) -> str:
    """Send the rank file to every executor; returns its name there."""
    df.sparkSession.sparkContext.addFile(ranks_path)
    return os.path.basename(ranks_path)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))


def encode(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every text: (key, ids array<int>), one row per input row.

    ``ranks_path`` names a file of base64 tokens and ranks. Null and empty texts
    give an empty list; repeated rows stay. Only the key and the text are read.
    """
    name = _share(docs, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _load(name)
        for batch in batches:
            first, held, rows = 0, 0, []
            for at, value in enumerate(batch.column(1)):
                rows.append(encode_text(value.as_py() or "", words))
                held += len(rows[-1])
                if held >= BATCH_IDS or at == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays([batch.column(0)[first : at + 1], _lists(rows)], names=[key, "ids"])
                    first, held, rows = at + 1, 0, []

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(run, f"`{key}` {kind}, ids array<int>")


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded`` (binary), the bytes that the row's ``ids`` stand for; null ids give no bytes."""
    name = _share(tokens, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _load(name).pairs
        for batch in batches:
            ids = batch.column("ids")
            decoded = [pairs.decode(x.values.to_numpy().tolist()) if x.is_valid else b"" for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names=[*batch.schema.names, "decoded"])

    kept = tokens.drop("decoded")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{fields}, decoded binary")


def digests(tokens: DataFrame, ranks_path: str, key: str = "doc_id") -> DataFrame:
    """Per row of ``encode``: token count and SHA-256 of the ids as text and of the bytes they decode to."""
    hashed = tokens.select(key, "ids", F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"))
    return decode(hashed, ranks_path).select(
        key, F.size("ids").cast("long").alias("n_tokens"), "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )

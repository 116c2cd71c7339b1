"""Removal of long byte strings that occur more than once in a corpus.

Every string of 200 bytes has an anchor: its 32-byte substring of smallest hash.
Neighbouring strings with the same anchor form a run, about one for every 70
bytes, and equal strings always lie in runs of equal anchors. So a run whose
anchor occurs once holds no repeat, and a run that occurs twice as a whole holds
nothing else. Only the runs in between, mostly at the edges of repeated
passages, are compared byte by byte: they are dealt to shards by anchor, and
each shard's suffix array and common prefixes tell which of their strings recur.
Runs of an anchor with very many different surroundings are dealt to several
shards, whose sorted lists of distinct strings are then merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stilecount.llm.store import written
from stilecount.llm.suffixes import repeated
from stilecount.llm.text import ByteHashes, mix, slices

WIDTH = 200
ANCHOR = 32
# Runs whose texts share a suffix array.
SHARD_RUNS = 2000
# An anchor with more different runs than this (about 2 MB of text) has them dealt to several shards.
ANCHOR_RUNS = 8000

_PLACE = np.uint64((1 << 30) - 1)


def runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of 200-byte strings with a common anchor: (text, start, strings, anchor hash, run hash)."""
    n = len(data) - WIDTH + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = ByteHashes(data)
    found = hashes.windows(ANCHOR)
    # The leftmost smallest hash of each stretch, from running minima to both sides of block borders.
    span = WIDTH - ANCHOR + 1
    ranked = np.full(-(-len(found) // span) * span, np.uint64(2**64 - 1))
    ranked[: len(found)] = (found & ~_PLACE) | np.arange(len(found), dtype=np.uint64)
    blocks = ranked.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:n], ahead[span - 1 : span - 1 + n]) & _PLACE).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = text[:n] == text[WIDTH - 1 :]
    change = np.ones(n + 1, bool)
    change[1:n] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
    start = np.flatnonzero(change[:-1] & inside)
    stop = np.flatnonzero(change[1:] & inside) + 1
    at = anchor[start]
    whole = mix(hashes.of(start, stop + WIDTH - 1) + (at - start).astype(np.uint64))
    return text[start], start - bounds[text[start]], stop - start, hashes.of(at, at + ANCHOR).view(np.int64), whole.view(np.int64)


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(values))


def _all_runs(docs: DataFrame) -> DataFrame:
    """Per row of (key, text, hash), the arrays at, n, anchor and run of its runs."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch.column(1)):
                text, *columns = runs(data, bounds)
                ends = np.searchsorted(text, np.arange(len(bounds)))
                keys = [batch.column(k).slice(row, len(bounds) - 1) for k in (0, 2)]
                at, n, anchor, run = columns
                lists = [_lists(at.astype(np.int32), ends), _lists(n.astype(np.int32), ends), _lists(anchor, ends), _lists(run, ends)]
                yield pa.RecordBatch.from_arrays([*keys, *lists], names=["key", "hash", "at", "n", "anchor", "run"])

    kind = docs.schema["key"].dataType.simpleString()
    schema = f"key {kind}, hash long, at array<int>, n array<int>, anchor array<long>, run array<long>"
    return docs.select("key", "text", "hash").mapInArrow(read, schema)


def _texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the runs in ``wanted`` (key, hash, anchor, run, at, n, shards), cut from their texts."""
    grouped = wanted.groupBy(F.col("key").alias("_key"), F.col("hash").alias("_hash")).agg(
        F.collect_list(F.struct("anchor", "run", "at", "n", "shards")).alias("runs"))
    joined = docs.join(grouped, F.col("key").eqNullSafe(F.col("_key")) & (F.col("hash") == F.col("_hash")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("runs")
            flat = own.flatten()
            row = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
            texts = [x.as_buffer().to_pybytes() for x in batch.column("text").cast(pa.binary())]
            at, n = flat.field("at").to_numpy(), flat.field("n").to_numpy()
            pieces = [texts[r][a : a + k + WIDTH - 1] for r, a, k in zip(row, at, n, strict=True)]
            keys = [batch.column(c).take(pa.array(row)) for c in ("key", "hash")]
            fields = [flat.field(c) for c in ("anchor", "run", "at", "n", "shards")]
            yield pa.RecordBatch.from_arrays([*keys, *fields, pa.array(pieces, pa.binary())], names=["key", "hash", "anchor", "run", "at", "n", "shards", "bytes"])

    kind = docs.schema["key"].dataType.simpleString()
    return joined.select("key", "hash", "text", "runs").mapInArrow(
        cut, f"key {kind}, hash long, anchor long, run long, at int, n int, shards int, bytes binary")


def _compare(pieces: DataFrame) -> DataFrame:
    """Strings that recur within a shard, as spans (key, hash, at, n); with ``other``, the hash of one to look for elsewhere."""

    def search(table: pa.Table) -> pa.Table:
        # The same run may come from rows that repeat each other.
        _, once = np.unique(table["run"].to_numpy(), return_index=True)
        table = table.take(pa.array(once))
        data = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8)
        n = table["n"].to_numpy().astype(np.int64)
        sizes = n + WIDTH - 1
        starts = np.cumsum(sizes) - sizes
        again, first = repeated(data, starts, sizes, WIDTH)
        at = np.flatnonzero(again)
        begin = at[np.append(True, at[1:] != at[:-1] + 1)] if len(at) else at
        length = np.diff(np.append(np.flatnonzero(np.append(True, at[1:] != at[:-1] + 1)), len(at))) if len(at) else at
        # Of anchors in several shards, each distinct string is looked for in the others.
        owner = np.repeat(np.arange(len(n)), sizes)
        lone = np.flatnonzero(first & (table["shards"].to_numpy()[owner] > 1))
        other = ByteHashes(data).of(lone, lone + WIDTH).view(np.int64)
        place = np.concatenate([begin, lone])
        row = owner[place]
        offset = table["at"].to_numpy()[row] + place - starts[row]
        return pa.table({
            "key": table["key"].take(pa.array(row)), "hash": table["hash"].take(pa.array(row)), "at": pa.array(offset, pa.int32()),
            "n": pa.array(np.concatenate([length, np.ones(len(lone), np.int64)]), pa.int32()),
            "other": pa.array(np.concatenate([np.zeros(len(begin), np.int64), other]), mask=np.arange(len(place)) < len(begin)),
        })

    kind = pieces.schema["key"].dataType.simpleString()
    return pieces.groupBy("shard").applyInArrow(search, f"key {kind}, hash long, at int, n int, other long")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(key, hash, spans): the starts and counts of repeated 200-byte strings in each text of (key, text, hash)."""
    every = written(_all_runs(docs), "repeat-runs")
    often = every.select(F.explode("anchor").alias("anchor")).groupBy("anchor").count().where("count > 1").select("anchor")
    flat = every.select("key", "hash", F.explode(F.arrays_zip("anchor", "run", "at", "n")).alias("x")).select("key", "hash", "x.*")
    suspect = written(flat.join(often, "anchor"), "repeat-suspects")
    kinds = written(
        suspect.groupBy("anchor", "run").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct(F.hash("key"), "hash", "at")).alias("one")),
        "repeat-kinds",
    )
    wide = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    # A run that occurs once, and one occurrence of each other run of its anchor.
    open_ = kinds.join(wide, "anchor").withColumn("shards", F.ceil(F.col("kinds") / ANCHOR_RUNS).cast("int"))
    total = open_.count()
    wanted = suspect.join(open_.select("anchor", "run", "one", "shards"), ["anchor", "run"]).where(
        F.struct(F.hash("key"), "hash", "at") == F.col("one"))
    shard = F.pmod(F.xxhash64("anchor", F.pmod("run", "shards")), F.lit(max(1, -(-total // SHARD_RUNS))))
    pieces = _texts_of(docs, wanted).withColumn("shard", shard)
    compared = written(_compare(pieces), "repeat-compared")
    inner = compared.where("other is null").select("key", "hash", "at", "n")
    lone = compared.where("other is not null")
    elsewhere = lone.groupBy("other").count().where("count > 1").select("other")
    across = lone.join(elsewhere, "other").select("key", "hash", "at", "n")
    whole = suspect.join(kinds.where("times > 1").select("anchor", "run"), ["anchor", "run"]).select("key", "hash", "at", "n")
    return whole.unionByName(inner).unionByName(across).groupBy("key", "hash").agg(F.collect_list(F.struct("at", "n")).alias("spans"))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(row, n_bytes, n_removed, n_spans, kept) for every row: its other columns as a struct, and the bytes left of its text.

    Every byte is removed that a string of 200 bytes covers which also starts
    anywhere else, in the same text too. Null texts are empty; shorter texts stay
    whole. ``kept`` is binary, as a cut can split a character.
    """
    others = F.struct(*(F.col(c) for c in docs.columns if c != text))
    rows = docs.select(others.alias("row"), F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    spans = repeated_spans(rows.drop("row")).withColumnsRenamed({"key": "_key", "hash": "_hash"})
    joined = rows.join(spans, F.col("key").eqNullSafe(F.col("_key")) & (F.col("hash") == F.col("_hash")), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, pieces, kept = [], [], [], []
            for value, own in zip(batch.column("text").cast(pa.binary()), batch.column("spans"), strict=True):
                data = value.as_py()
                sizes.append(len(data))
                if not own.is_valid:
                    removed.append(0), pieces.append(0), kept.append(data)
                    continue
                cover = np.zeros(len(data) + 1, np.int64)
                at, n = (own.values.field(c).to_numpy() for c in ("at", "n"))
                np.add.at(cover, at, 1)
                np.add.at(cover, at + n + WIDTH - 1, -1)
                gone = np.cumsum(cover[:-1]) > 0
                removed.append(int(gone.sum()))
                pieces.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
            counts = [pa.array(x, pa.int64()) for x in (sizes, removed, pieces)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *counts, pa.array(kept, pa.binary())], names=["row", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = rows.schema["row"].dataType.simpleString()
    return joined.select("row", "text", "spans").mapInArrow(
        run, f"row {kind}, n_bytes long, n_removed long, n_spans long, kept binary")

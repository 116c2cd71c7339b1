"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are integer inner products. To find the best ones without scoring all rows,
each vector is rotated at random and stored as one-bit codes: the signs of its
coordinates, then the signs of what these leave, and so on, each with its alignment
(the length of the vector along the code). Counting the common bits of codes and
anchor estimates the score; the length that the codes leave over bounds the error
(Cauchy-Schwarz). Rows whose interval can't reach the result are dropped for
certain, and all others are scored exactly.

Vectors are packed into chunks, and requests into blocks. A block is sent to every
group of chunks, where it meets one chunk after the other; what leaves a group is
the best few rows of each request.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stilecount.llm.store import written

# Each component is scaled by this before it is rounded down.
SCALE = 256
# One-bit codes for each vector; each leaves about three fifths of the length that it found.
CODES = 4
# Bits that an anchor's rotated coordinates are rounded to.
ANCHOR_BITS = 8
# Groups of chunks, the tasks of a search.
GROUPS = 64
CHUNK_ROWS = 4096
REQUEST_ROWS = 512


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same for every call."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _words(bits: np.ndarray) -> np.ndarray:
    """Bits of the last axis as 64-bit words."""
    packed = np.packbits(bits, axis=-1)
    packed = np.pad(packed, [(0, 0)] * (bits.ndim - 1) + [(0, -packed.shape[-1] % 8)])
    return np.ascontiguousarray(packed).view(np.uint64)


def encode(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """The codes of each vector, its alignment with them, and the length that they leave."""
    rest = vectors @ rotation(vectors.shape[1])
    codes, alignment = [], []
    for _ in range(CODES):
        signs = rest > 0
        along = np.abs(rest).sum(1) / np.sqrt(rest.shape[1])
        codes.append(_words(signs))
        alignment.append(along)
        rest = rest - np.where(signs, 1.0, -1.0) * (along / np.sqrt(rest.shape[1]))[:, None]
    return {"codes": np.stack(codes, 1), "alignment": np.stack(alignment, 1), "left": np.linalg.norm(rest, axis=1)}


def intervals(anchors: np.ndarray, rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible score of every anchor (first axis) with every row."""
    size = anchors.shape[1]
    turned = anchors @ rotation(size)
    low = turned.min(1, keepdims=True)
    step = np.maximum((turned.max(1, keepdims=True) - low) / (2**ANCHOR_BITS - 1), 1e-9)
    steps = np.rint((turned - low) / step).astype(np.int64)
    planes = _words((steps[:, None, :] >> np.arange(ANCHOR_BITS)[:, None]) & 1 > 0)
    rounded = low + step * steps
    total = rounded.sum(1, keepdims=True)
    off, length = np.linalg.norm(turned - rounded, axis=1), np.linalg.norm(turned, axis=1)
    middle = np.zeros((len(anchors), len(rows["left"])))
    for k in range(CODES):
        code = rows["codes"][:, k]
        counted = sum(np.bitwise_count(planes[:, None, j] & code).sum(-1, dtype=np.int64) << j for j in range(ANCHOR_BITS))
        common = low * np.bitwise_count(code).sum(-1, dtype=np.int64) + step * counted
        middle += (2 * common - total) / np.sqrt(size) * rows["alignment"][:, k]
    error = off[:, None] * np.abs(rows["alignment"]).sum(1) + length[:, None] * rows["left"]
    error += 1e-6 * (1 + np.abs(middle) + error)
    return middle - error, middle + error


def _pack(vectors: np.ndarray, **arrays: np.ndarray) -> bytes:
    """The arrays as bytes; vectors take the smallest type that holds their whole numbers."""
    most = np.abs(vectors).max(initial=0)
    file = io.BytesIO()
    np.savez(file, vectors=vectors.astype(np.int16 if most < 2**15 else np.int32 if most < 2**31 else float), **arrays)
    return file.getvalue()


def _unpack(data: pa.Buffer) -> dict[str, np.ndarray]:
    arrays = dict(np.load(io.BytesIO(data)))
    arrays["vectors"] = arrays["vectors"].astype(float)
    return arrays


def _by_length(batch: pa.RecordBatch, rows: int) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Up to ``rows`` rows at a time whose vectors have the same length, with that length."""
    lengths = batch.column("vector").value_lengths().to_numpy()
    for size in np.unique(lengths):
        some = batch.filter(pa.array(lengths == size))
        for at in range(0, some.num_rows, rows):
            yield int(size), some.slice(at, rows)


def _packed(rows: DataFrame) -> DataFrame:
    """(part, size, data): chunks of rows (id, label, vector) whose vectors have the same length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, some in _by_length(batch, CHUNK_ROWS):
                ids, labels = (some.column(c).to_numpy() for c in ("id", "label"))
                vectors = some.column("vector").flatten().to_numpy().reshape(-1, size)
                data = _pack(vectors, ids=ids, labels=labels, **encode(vectors))
                yield pa.RecordBatch.from_arrays([pa.array([int(ids[0])]), pa.array([size]), pa.array([data], pa.binary())], names=["first", "size", "data"])

    chunks = rows.select("id", "label", "vector").mapInArrow(run, "first long, size long, data binary")
    return chunks.select(F.pmod(F.xxhash64("first"), F.lit(GROUPS)).alias("part"), "size", "data")


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    return np.lexsort([ids, -scores])[:count]


def _scan(request: dict, chunk: dict[str, np.ndarray], same: bool, count: int, found: list[tuple[np.ndarray, np.ndarray]]) -> None:
    """Put the best rows of ``chunk`` for each request into ``found``, its lists of (scores, ids)."""
    low, high = intervals(request["vectors"], chunk)
    for i, (least, most) in enumerate(zip(request["least"], request["most"], strict=True)):
        fits = (chunk["labels"] == request["label"][i]) == same
        fits &= chunk["ids"] != request["anchor"][i]
        # Rows that lie in the limits for certain show what the others must reach.
        sure = low[i][fits & (low[i] >= least) & (high[i] <= most)]
        floor = max(least, np.partition(sure, -count)[-count]) if len(sure) >= count else least
        scores, ids = found[i]
        if len(scores) == count:
            floor = max(floor, scores[-1])
        open_ = np.flatnonzero(fits & (high[i] >= floor) & (low[i] <= most))
        exact = np.clip(chunk["vectors"][open_] @ request["vectors"][i], -(2.0**62), 2.0**62).astype(np.int64)
        inside = (exact >= least) & (exact <= most)
        scores, ids = np.append(scores, exact[inside]), np.append(ids, chunk["ids"][open_[inside]])
        first = _best(scores, ids, count)
        found[i] = scores[first], ids[first]


def nearest(requests: DataFrame, chunks: DataFrame, same: bool, count: int) -> DataFrame:
    """(anchor, positive, id, score, rank): for each request its ``count`` highest rows between ``least`` and ``most``.

    ``requests`` has (anchor, positive, label, vector, least, most). Rows have the
    request's label, or any other when ``same`` is false. Ties go to the smaller id.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, some in _by_length(batch, REQUEST_ROWS):
                plain = {c: some.column(c).to_numpy() for c in ("anchor", "positive", "label", "least", "most")}
                data = _pack(some.column("vector").flatten().to_numpy().reshape(-1, size), **plain)
                yield pa.RecordBatch.from_arrays([pa.array([size]), pa.array([data], pa.binary())], names=["size", "request"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            many = [len(s) for s, _ in found]
            columns = [np.repeat(request["anchor"], many), np.repeat(request["positive"], many)]
            columns += [np.concatenate([x[k] for x in found]) for k in (1, 0)]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["anchor", "positive", "id", "score"])

        nothing = np.zeros(0, np.int64)
        block, request, found = b"", {"anchor": np.zeros(1, np.int64), "positive": np.zeros(1, np.int64)}, [(nothing, nothing)]
        for batch in batches:
            for data, chunk in zip(batch.column(0), batch.column(1), strict=True):
                if data.as_buffer() != block:
                    yield rows()
                    block = data.as_buffer()
                    request = _unpack(block)
                    found = [(nothing, nothing)] * len(request["anchor"])
                _scan(request, _unpack(chunk.as_buffer()), same, count, found)
        yield rows()

    columns = [F.col(c) for c in ("anchor", "positive", "label", "vector", "least", "most")]
    blocks = requests.select(*columns).mapInArrow(pack, "size long, request binary")
    blocks = blocks.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(GROUPS - 1).cast("long"))))
    # A merge join sends each block with all its chunks in a row.
    met = blocks.repartition(GROUPS, "part", "size").hint("merge").join(chunks.repartition(GROUPS, "part", "size"), ["part", "size"])
    found = met.select("request", "data").mapInArrow(run, "anchor long, positive long, id long, score long")
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(
    rows: DataFrame, anchors: str, positives: int = 5, negatives: int = 5, share: int = 80,
    key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``anchors`` selects.

    An anchor's positives are the rows of its label with the highest scores. Each one's
    negatives are the highest rows of other labels between ``share`` percent of its score
    and the score itself. Rows with a null key, label, vector or component, an empty
    vector, or a component that isn't finite take no part. Of rows that repeat a key one
    counts, the smallest by label and vector. Vectors of different lengths never meet.
    Scores are exact up to 2**53.
    """
    whole = F.size(vector) > 0
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    usable = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & whole & finite)
    named = usable.select(F.col(key).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"), values.alias("vector")).alias("row"), F.expr(anchors).alias("anchor"))
    single = written(named.groupBy("id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor")).select("id", "row.*", "anchor"), "negatives-rows")
    chunks = written(_packed(single), "negatives-chunks")

    chosen = single.where("anchor").select(F.col("id").alias("anchor"), "label", "vector")
    limit = F.lit(2**62)
    first = nearest(chosen.select("*", F.lit(0).cast("long").alias("positive"), (-limit).alias("least"), limit.alias("most")), chunks, True, positives)
    first = written(first.select("anchor", F.col("id").alias("positive"), F.col("score").alias("most")), "negatives-positives")
    # The least score is rounded up. Below a positive score of 0, no score is between its share and itself.
    limits = first.where("most >= 0").withColumn("least", F.expr(f"({share} * most + 99) div 100"))
    found = nearest(limits.join(chosen, "anchor"), chunks, False, negatives)
    scores = first.withColumnRenamed("most", "positive_score")
    return found.join(scores, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )

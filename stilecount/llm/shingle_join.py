"""Exact similarity join of texts on their sets of five-word shingles.

Two texts are linked when their sets share at least 80 % of their union. Equal
sets are joined first and go on as one. Then sets meet that share one of their
rarest shingles: with n shingles, some shared one must be among the rarest
n - 0.8 n + 1. Sets that meet form tiles. In a tile, sizes and the bit counts of
hashed 1024-bit signatures bound each overlap from above. Pairs that could still
reach the threshold are held against longer signatures, four bits for each shingle,
and only what these leave is settled on the sorted sets themselves, so few sets are
moved.

The first pass proposes a spanning forest of each tile, so that a large group of
near copies gives as many pairs as it has members. Once these are settled, a
second pass names the members of each tile that could still link two components.
Their sets are brought to the tile and compared there, and only links that join
components leave it, so no table holds a row for each pair of a large group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stilecount.llm.components import components
from stilecount.llm.store import whole_rows, written
from stilecount.llm.text import mix, shingle_sets, shingles, slices

# Least similarity in percent.
SIMILARITY = 80
SIGNATURE_BITS = 1024
# Shingles are ranked by counts in this many hashed cells, a fixed size for any corpus.
CELL_BITS = 18
_PARTS = 256
# A shingle expected in more sets than this has them dealt to tiles of this many.
TILE_ROWS = 8192
# Sets compared in one place hold about this many shingles at most, 64 MB of hashes.
PLACE_SHINGLES = 1 << 23


def commonness(texts: DataFrame) -> np.ndarray:
    """How often the shingles of each hashed cell occur in ``texts`` (one text column), from every text."""
    size = 1 << CELL_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for _, data, bounds in slices(batch.column(0)):
                codes, own = shingles(data, bounds)
                keep = np.zeros(len(codes), bool)
                for part in own:
                    keep[part] = True
                total += np.bincount((codes[keep] >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=size)
        if total.any():
            rows = [x.tobytes() for x in total.reshape(_PARTS, -1)]
            yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()), pa.array(rows, pa.binary())], names=["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.int64) for x in table["counts"])
        return pa.table({"part": table["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "part int, counts binary"
    cells = np.zeros((_PARTS, size // _PARTS), np.int64)
    for part, counts in texts.mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect():
        cells[part] = np.frombuffer(counts, np.int64)
    return cells.ravel()


def profiles(docs: DataFrame) -> DataFrame:
    """Per row of (key, text, hash): set id, size, signature, and the keys under which the set meets others."""
    cells = commonness(docs.select("text"))
    usual = max(float(cells.mean()), 1.0)
    # What a cell holds above the usual count and its chance variation belongs to common shingles.
    blocks = np.maximum(np.ceil((cells - usual - 8 * usual**0.5) / TILE_ROWS), 1).astype(np.int64)

    def meeting_keys(codes: np.ndarray, own: np.uint64) -> np.ndarray:
        keep = len(codes) - -(-SIMILARITY * len(codes) // 100) + 1
        cell = (codes >> np.uint64(64 - CELL_BITS)).astype(np.int64)
        # By exact counts, the shingles of a passage that some hundred texts share come last, and its texts don't meet by them.
        picked = np.argsort(cells[cell], kind="stable")[:keep]
        codes, many = codes[picked], blocks[cell[picked]]
        # A rare shingle is its own key in every set. Blocks of a common shingle's sets meet pairwise, each pair in a tile of its own.
        tiles = [codes[many == 1]]
        for code, n in zip(codes[many > 1], many[many > 1], strict=True):
            mine, other = int(own) % int(n), np.arange(n)
            pair = (np.minimum(mine, other) * n + np.maximum(mine, other)).astype(np.uint64)
            tiles.append(mix(code + pair))
        return np.concatenate(tiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch.column(1)):
                ids, sizes, bits, keys = [], [], [], []
                for codes in shingle_sets(data, bounds):
                    sizes.append(len(codes))
                    if not len(codes):
                        ids.append(None), bits.append(b""), keys.append(codes.view(np.int64))
                        continue
                    own = mix(np.array([mix(codes).sum() + np.uint64(len(codes))], np.uint64))
                    marks = np.zeros(SIGNATURE_BITS, np.uint8)
                    marks[(codes % np.uint64(SIGNATURE_BITS)).astype(np.int64)] = 1
                    ids.append(int(own.view(np.int64)[0]))
                    bits.append(np.packbits(marks).tobytes())
                    keys.append(meeting_keys(codes, own[0]).view(np.int64))
                ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(keys)))
                n = len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), batch.column(2).slice(row, n), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array(bits, pa.binary()), lists],
                    names=["key", "hash", "id", "n", "bits", "keys"],
                )

    kind = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "text", "hash").mapInArrow(run, f"key {kind}, hash long, id long, n long, bits binary, keys array<long>")


def _possible(n, bits: np.ndarray, others: np.ndarray, other_bits: np.ndarray) -> np.ndarray:
    """Whether a set could reach the threshold with each other one, by sizes and bit counts."""
    here = np.bitwise_count(bits & ~other_bits).sum(1)
    there = np.bitwise_count(other_bits & ~bits).sum(1)
    most = np.minimum(n - here, others - there)
    return 100 * most >= SIMILARITY * (n + others - most)


def _forest(n: np.ndarray, bits: np.ndarray) -> list[tuple[int, int]]:
    """A spanning forest of the tile's possible links."""
    left, edges = np.arange(len(n)), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            found = _possible(n[at], bits[at], n[left], bits[left])
            edges += [(at, x) for x in left[found]]
            queue += list(left[found])
            left = left[~found]
    return edges


def _propose(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of set ids to settle, from (tile, id, n, bits)."""

    def pairs(table: pa.Table) -> pa.Table:
        ids, n = (table[c].to_numpy() for c in ("id", "n"))
        bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(len(n), -1)
        order = np.lexsort([ids, n])
        ids, n, bits = ids[order], n[order], bits[order]
        edges = np.array(_forest(n, bits), np.int64).reshape(-1, 2)
        a, b = ids[edges[:, 0]], ids[edges[:, 1]]
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return members.groupBy("tile").applyInArrow(pairs, "a long, b long").distinct()


def _undecided(members: DataFrame, signature: str) -> DataFrame:
    """(tile, id, component) of the members that by their signatures could link two components of a tile.

    Tiles left with the same members are one from here on.
    """

    def run(table: pa.Table) -> pa.Table:
        component, n = (table[c].to_numpy() for c in ("component", "n"))
        marks = [np.frombuffer(x.as_buffer(), np.uint64) for x in table[signature]]
        width, found = np.array([len(x) for x in marks]), np.zeros(len(n), bool)
        # Longer signatures fold onto shorter ones.
        for size in np.unique(width):
            here = np.flatnonzero(width >= size)
            here = here[np.argsort(width[here], kind="stable")]
            folded = np.array([np.bitwise_or.reduce(marks[i].reshape(-1, size)) for i in here])
            for at in range((width[here] == size).sum()):
                rest = np.flatnonzero(component[here[at + 1 :]] != component[here[at]]) + at + 1
                rest = rest[_possible(n[here[at]], folded[at], n[here[rest]], folded[rest])]
                found[here[rest]] = True
                found[here[at]] |= len(rest) > 0
        return table.select(["tile", "id", "component"]).filter(pa.array(found))

    left = written(members.groupBy("tile").applyInArrow(run, "tile long, id long, component long"), "shingle-undecided")
    named = left.groupBy("tile").agg(F.bit_xor(F.xxhash64("id")).alias("members"))
    return left.join(named, "tile").select(F.col("members").alias("tile"), "id", "component").distinct()


def _joining(component: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between the sets, as many as it takes to join all components that have one."""
    component, edges = component.copy(), []
    n = np.array([len(x) for x in sets])
    start = np.cumsum([0, *n])
    names, codes = np.unique(np.concatenate(sets), return_inverse=True)
    for at in range(len(sets) - 1):
        if (component[at + 1 :] == component[at]).all():
            continue
        mine = np.zeros(len(names), np.int32)
        mine[codes[start[at] : start[at + 1]]] = 1
        common = np.add.reduceat(mine[codes[start[at + 1] :]], start[at + 1 : -1] - start[at + 1])
        for other in np.flatnonzero(100 * common >= SIMILARITY * (n[at] + n[at + 1 :] - common)) + at + 1:
            if component[other] != component[at]:
                edges.append((at, other))
                component[component == component[other]] = component[at]
    return edges


def _links_across(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that join the components of each tile, from (tile, id, n, bits, component)."""

    def run(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        codes = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["codes"]]
        edges = np.array(_joining(table["component"].to_numpy(), codes), np.int64).reshape(-1, 2)
        a, b = ids[edges[:, 0]], ids[edges[:, 1]]
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    rows = _undecided(_undecided(members, "bits").join(sets.select("id", "n", "marks"), "id"), "marks")
    rows = written(rows.join(sets.select("id", "n"), "id"), "shingle-undecided")
    # The sets of a tile with too many shingles are dealt to blocks, and each two blocks meet in a place of their own.
    blocks = F.ceil(2 * F.sum("n") / PLACE_SHINGLES)
    blocks = rows.groupBy("tile").agg(F.when(blocks > 2, blocks).otherwise(1).alias("blocks"))
    own, other = F.pmod(F.xxhash64("id"), "blocks").alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    rows = rows.join(blocks, "tile").select("tile", "id", "component", own, other)
    rows = rows.select("tile", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "component")
    return rows.join(sets.select("id", "codes"), "id").groupBy("tile", "low", "high").applyInArrow(run, "a long, b long").distinct()


def _possible_twos(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of the tiles with two members that could reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = ((x.field("id").to_numpy(), x.field("n").to_numpy(), x.field("bits").to_pylist()) for x in batch.columns)
                x, y = (np.frombuffer(b"".join(side[2]), np.uint64).reshape(batch.num_rows, -1) for side in (a, b))
                keep = _possible(a[1], x, b[1], y)
                yield pa.RecordBatch.from_arrays([pa.array(a[0][keep]), pa.array(b[0][keep])], names=["a", "b"])

    member = F.struct("id", "n", "bits")
    return members.groupBy("tile").agg(F.min(member).alias("x"), F.max(member).alias("y")).select("x", "y").mapInArrow(run, "a long, b long")


def _marks(codes: np.ndarray) -> bytes:
    """A signature of at least four bits for each shingle, as bytes; sizes are powers of two, so a longer one folds onto a shorter."""
    marks = np.zeros(1 << max(6, (4 * len(codes) - 1).bit_length()), np.uint8)
    marks[(codes & np.uint64(len(marks) - 1)).astype(np.int64)] = 1
    return np.packbits(marks).tobytes()


def _may_link(x: np.ndarray, n: int, y: np.ndarray, m: int) -> bool:
    """Whether sets of ``n`` and ``m`` shingles with these signatures could reach the threshold."""
    size = min(len(x), len(y))
    x, y = (np.bitwise_or.reduce(v.reshape(-1, size)) for v in (x, y))
    return bool(_possible(n, x, np.array([m]), y[None])[0])


def _links(x: np.ndarray, n: int, y: np.ndarray, m: int) -> bool:
    """Whether two sorted sets reach the threshold."""
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= SIMILARITY * (n + m - common)


def _judged(pairs: DataFrame, sets: DataFrame, column: str, judge: Callable[[np.ndarray, int, np.ndarray, int], bool]) -> DataFrame:
    """The pairs (a, b) that ``judge`` accepts by a column of both sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, n, y, m in zip(*batch.columns[2:], strict=True):
                keep.append(judge(np.frombuffer(x.as_buffer(), np.uint64), n.as_py(), np.frombuffer(y.as_buffer(), np.uint64), m.as_py()))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("id").alias("a"), F.col(column).alias("x"), F.col("n").alias("n"))
    right = sets.select(F.col("id").alias("b"), F.col(column).alias("y"), F.col("n").alias("m"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "n", "y", "m").mapInArrow(run, "a long, b long")


def _settle(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets reach the threshold: by their long signatures first, then by intersecting the sorted sets."""
    return _judged(written(_judged(pairs, sets, "marks", _may_link), "shingle-pairs"), sets, "codes", _links)


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(id, n, marks, codes): the sorted shingle hashes of the texts named by ``wanted`` (id, key, hash), their number and signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch.column(1)):
                codes = shingle_sets(data, bounds)
                columns = [pa.array([len(x) for x in codes], pa.int64()), *(pa.array([f(x) for x in codes], pa.binary()) for f in (_marks, np.ndarray.tobytes))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(codes)), *columns], names=["id", "n", "marks", "codes"])

    # One number stands for key and text, so that rows repeating both can be dropped where the join has put them.
    place = F.xxhash64("key", "hash")
    named = wanted.select("id", place.alias("place"))
    texts = docs.select("text", place.alias("place")).join(named, "place").dropDuplicates(["place"])
    return texts.select("id", "text").mapInArrow(run, "id long, n long, marks binary, codes binary")


def linked(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, hash, n_shingles, component_id, first_hash) for every row.

    ``component_id`` is the smallest key that can be reached by links, and
    ``first_hash`` the hash of that key's text. A text without words is linked with
    nothing. Rows that repeat a text are linked with each other.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    found = written(profiles(rows), "shingle-profiles")
    classes = written(
        found.where("n > 0").groupBy("id").agg(
            F.min_by(F.struct("key", "hash"), F.struct(F.col("key").isNull(), "key", "hash")).alias("first"),
            F.first("n").alias("n"), F.first("bits").alias("bits"), F.first("keys").alias("keys"),
        ), "shingle-classes",
    )
    meeting = Window.partitionBy("meet")
    # Tiles with the same members are settled once: they are named by their members.
    tiles = (
        classes.select("id", F.explode("keys").alias("meet"))
        .select("id", F.count(F.lit(1)).over(meeting).alias("size"), F.bit_xor(F.xxhash64("id")).over(meeting).alias("tile"))
        .where("size > 1").distinct()
    )
    members = written(tiles.join(classes.select("id", "n", "bits"), "id"), "shingle-tiles")
    large = members.where("size > 2")
    pairs = written(_possible_twos(members.where("size = 2")).unionByName(_propose(large)).distinct(), "shingle-pairs")
    # A set without any pair here has no possible link at all.
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(classes.select("id", "first.*"), "id")
    sets = written(_sets(rows, wanted), "shingle-sets")
    links = written(_settle(pairs, sets), "shingle-links")
    groups = written(components(links), "shingle-components")

    placed = large.join(groups, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id"))
    placed = written(placed.select("tile", "id", "n", "bits", "component"), "shingle-placed")
    open_tiles = placed.groupBy("tile").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("tile")
    more = written(_links_across(placed.join(open_tiles, "tile"), sets), "shingle-links")
    if not more.isEmpty():
        groups = written(components(links.unionByName(more)), "shingle-components")

    placed = classes.select("id", "first").join(groups, F.col("id") == F.col("node"), "left").select(
        "id", "first", F.coalesce("component", "id").alias("component"))
    least = placed.groupBy("component").agg(F.min_by("first", F.struct(F.col("first.key").isNull(), "first")).alias("least"))
    named = placed.join(least, "component").select(F.col("id").alias("_id"), "least")
    return found.join(named, F.col("id") == F.col("_id"), "left").select(
        F.col("key").alias(key), "hash", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("least.key")).otherwise(F.col("key")).alias("component_id"),
        F.when(F.col("n") > 0, F.col("least.hash")).otherwise(F.col("hash")).alias("first_hash"),
    )


def without_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each component, that of its smallest key, with all columns; rows without words all stay."""
    kept = linked(docs, key, text).where(F.col(key).eqNullSafe(F.col("component_id")) & (F.col("hash") == F.col("first_hash")))
    kept = kept.groupBy(F.col(key).alias("key"), "hash").agg(F.max("n_shingles").alias("n"))
    rows = whole_rows(docs, own_key=F.col(key), own_hash=F.xxhash64(F.coalesce(F.col(text).cast("string"), F.lit(""))))
    rows = rows.join(kept, F.col("own_key").eqNullSafe(F.col("key")) & (F.col("own_hash") == F.col("hash")))
    # Rows that repeat both key and text are told apart by their place alone; one stays.
    again = Window.partitionBy("key", "hash").orderBy(F.lit(0))
    return rows.withColumn("place", F.row_number().over(again)).where("n = 0 or place = 1").select("row.*")

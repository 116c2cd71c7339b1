"""Mixing sources to target weights by the cube method.

Every document is taken a whole number of times. A source whose target is r
times its size takes each document floor(r) times, and once more with
probability r - floor(r). The cube method turns these probabilities into
decisions without losing the totals: it moves three undecided documents at a
time along the direction that changes neither their expected number nor their
expected words, until one of them is decided. Which way is drawn with the odds
that keep every probability, from a hash of the documents' keys. Blocks of
documents do this independently; what they leave undecided is gathered into new
blocks, until a few documents of each source remain to be landed.
"""

from __future__ import annotations

from functools import reduce
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stilecount.llm.store import whole_rows, written
from stilecount.llm.text import mix as mix_bits

# Undecided documents that one task handles together.
BLOCK_ROWS = 500
# Documents of each source that are decided last, so that its words come near the target.
LANDED = 10


def word_count(text: str = "text") -> Column:
    """Number of words, maximal runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target words of each source, from (source, source_size).

    Sources in code point order, null last, have the repeating ``weights`` and
    share ``share`` times all words. A target stops at ``most`` times its source's
    size; the excess is shared again by weight until none is above.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("place") % len(weights) + 1)
    ranked = sizes.withColumn("place", (F.row_number().over(order) - 1).cast("int")).withColumn("weight", weight)
    # Sources reach their cap in order of cap over weight. With the first k capped, the others share what
    # is left by weight; the level is right where the next source stays below its cap.
    cap = F.lit(most) * F.col("source_size")
    by_level = Window.orderBy(cap / F.col("weight"), "place")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.lit(share) * F.sum("source_size").over(whole) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    leveled = ranked.withColumn("level", level).withColumn("capped", F.col("level") * F.col("weight") >= cap)
    final = F.min(F.when(~F.col("capped"), F.struct(cap / F.col("weight"), F.col("place"), F.col("level")))).over(whole)
    return leveled.withColumn("final", final["level"]).select(
        "source", "source_size", F.least(cap, F.coalesce(F.col("final") * F.col("weight"), cap)).alias("target")
    )


def fly(chance: np.ndarray, size: np.ndarray, seed: int, left: int = 2) -> np.ndarray:
    """Move ``chance`` until at most ``left`` entries lie strictly between 0 and 1, keeping sum(chance) and sum(chance * size).

    Over all seeds, the mean of every entry is its chance.
    """
    draw = Random(seed).random
    todo = [i for i in range(len(chance)) if 0 < chance[i] < 1]
    p, s = chance.tolist(), size.tolist()
    active: list[int] = []
    while len(active) + len(todo) > max(left, 2):
        while len(active) < 3:
            active.append(todo.pop())
        a, b, c = active
        step = (s[c] - s[b], s[a] - s[c], s[b] - s[a])
        if not any(step):
            step = (1.0, -1.0, 0.0)
        up = min((1 - p[i]) / u if u > 0 else p[i] / -u for i, u in zip(active, step, strict=True) if u)
        down = min(p[i] / u if u > 0 else (1 - p[i]) / -u for i, u in zip(active, step, strict=True) if u)
        move = up if draw() * (up + down) < down else -down
        for i, u in zip(active, step, strict=True):
            p[i] = p[i] + move * u
            if p[i] < 1e-9 or p[i] > 1 - 1e-9:
                p[i] = float(round(p[i]))
        active = [i for i in active if 0 < p[i] < 1]
    return np.array(p)


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Decide the last few entries so that the words taken come nearest to those expected.

    What still differs is then made up by changing the one decision that fits best.
    """
    left = np.flatnonzero((chance > 0) & (chance < 1))
    if not len(left):
        return chance
    expected, chance = chance @ size, chance.copy()
    picks = (np.arange(1 << len(left))[:, None] >> np.arange(len(left))) & 1
    chance[left] = picks[np.argmin(np.abs(picks @ size[left] - chance[left] @ size[left]))]
    over = chance @ size - expected
    change = np.where(chance == 1, -size, size)
    best = np.argmin(np.abs(over + change))
    if abs(over + change[best]) < abs(over):
        chance[best] = 1 - chance[best]
    return chance


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **rule) -> DataFrame:
    """How often to take each document: (key, source, size, source_size, target, copies), one row per input row.

    ``rule`` is passed to ``targets``. Rows that agree in key, source and size are
    taken equally often. Null texts have size 0, null sources form one source, and
    an empty table gives an empty result. Draws depend on the keys alone: reruns agree.
    """
    units = written(
        docs.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"), word_count(text).alias("size"))
        .groupBy("key", "source", "size").agg(F.count(F.lit(1)).alias("rows")), "mix-units",
    )
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    goals = written(targets(sizes, **rule), "mix-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    joined = units.join(goals.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    state = joined.withColumn("base", F.floor(rate + 1e-12)).withColumn("chance", F.greatest(rate - F.col("base"), F.lit(0.0)))
    undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    decided, turn, last = [], 0, False
    while not last:
        counts = state.groupBy("source").count().withColumnRenamed("source", "_source")
        last = (counts.agg(F.max("count")).first()[0] or 0) <= BLOCK_ROWS
        sized = state.join(counts, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        state = written(_decide(sized, turn), f"mix-turn-{turn}")
        decided.append(state.where(~undecided))
        state, turn = state.where(undecided), turn + 1
    result = reduce(DataFrame.unionByName, decided)
    one = result.withColumn("copies", (F.col("base") + F.round("chance")).cast("int")).withColumn("n", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
    return one.select(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", "copies")


def _decide(sized: DataFrame, turn: int) -> DataFrame:
    """One flight over blocks of each source's documents; a source that fits one block also lands."""
    blocks = F.ceil(F.col("count") / BLOCK_ROWS)
    placed = sized.withColumn("whole", blocks == 1).withColumn("draw", F.xxhash64("key", "size", F.lit(turn)))
    placed = placed.withColumn("block", F.pmod("draw", blocks)).drop("count")
    schema = placed.drop("block", "whole", "draw").schema

    def run(table: pa.Table) -> pa.Table:
        lands = table["whole"][0].as_py()
        # In the order of their hashes, the documents left for landing are of all sizes.
        table = table.take(np.argsort(table["draw"].to_numpy(), kind="stable"))
        seed = int(np.bitwise_xor.reduce(mix_bits(table["draw"].to_numpy().view(np.uint64))))
        table = table.drop(["block", "whole", "draw"])
        size = table["size"].to_numpy() * table["rows"].to_numpy().astype(float)
        chance = fly(table["chance"].to_numpy(), size, seed, LANDED)
        if lands:
            chance = land(chance, size)
        return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(chance))

    return placed.groupBy("source", "block").applyInArrow(run, schema)


def mixed(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **rule) -> DataFrame:
    """The mix itself: each row of ``docs`` repeated as often as ``mix`` takes it, with its own columns."""
    taken = mix(docs, key, text, source, **rule).select(
        F.col(key).alias("key"), F.col(source).alias("source"), "size", "copies").where("copies > 0").distinct()
    rows = whole_rows(docs, own_key=F.col(key), own_source=F.col(source).cast("string"), words=word_count(text))
    rows = rows.join(taken, F.col("own_key").eqNullSafe(F.col("key")) & F.col("own_source").eqNullSafe(F.col("source")) & (F.col("words") == F.col("size")))
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")

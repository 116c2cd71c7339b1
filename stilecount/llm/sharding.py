"""Shuffle a corpus that is larger than memory and deal it to shards of equal row counts.

A first pass scatters the rows uniformly, by a seeded hash, over buckets of a size
that fits in memory. A second one shuffles each bucket by itself (``shuffle`` is a
Fisher-Yates shuffle) and writes it. The buckets one after the other are the new
order of all rows, and each shard is a run of it: how many rows lie before a bucket
is known from a count, so a row's shard and slot are fixed before it is written.
Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stilecount.workspace import run_dir

# Bytes of text that a bucket holds on average.
BUCKET_BYTES = 16 << 20


def text_bytes(text: str = "text") -> Column:
    """Size of a row: the bytes of its text (null: none) and one more."""
    return F.coalesce(F.octet_length(F.col(text).cast("string")), F.lit(0)).cast("long") + 1


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write ``docs`` in a new random order as shards of equal row counts, and return the written table.

    The result has the columns ``shard`` (0 to ``shards`` - 1, counts at most one
    apart), ``slot`` (place in the shard, from 0 without gaps) and ``row`` with all
    columns of ``docs``. The folder has a sub-folder for each shard, and every file's
    rows are in the order of their slots. The same rows, seed and number of shuffle
    partitions give the same order. Null keys and texts are rows like any other. Rows
    equal in key and text share a bucket.
    """
    spark = docs.sparkSession
    draw = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    rows, size = docs.agg(F.count(F.lit(1)), F.sum(text_bytes(text))).first()
    buckets = max(1, -(-(size or 0) // BUCKET_BYTES))
    bucket = F.pmod(draw, F.lit(buckets)).cast("long")

    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = docs.select(bucket.alias("bucket")).groupBy("bucket").count()
    starts = counts.select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))

    scattered = docs.select(bucket.alias("bucket"), draw.alias("draw"), F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    scattered = scattered.repartition(buckets, "bucket").sortWithinPartitions("bucket", "draw")
    mixed = scattered.groupBy("bucket").agg(F.collect_list("row").alias("rows")).select("bucket", F.shuffle("rows", seed).alias("rows"))
    place = (F.col("start") + F.col("at")).alias("place")
    placed = mixed.join(starts, "bucket").select("start", F.posexplode("rows").alias("at", "row")).select(place, "row")
    # Shard s holds the places from s * rows div shards up to the next shard's first.
    shard = F.expr(f"(({shards}L * (place + 1) - 1) div {max(rows, 1)}L)")
    slot = F.expr(f"place - (shard * {rows}L) div {shards}L")
    dealt = placed.withColumn("shard", shard).withColumn("slot", slot).select(F.col("shard").cast("int"), "slot", "row")
    path = run_dir(spark, "shards")
    dealt.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return spark.read.schema(dealt.schema).parquet(path).select("shard", "slot", "row")

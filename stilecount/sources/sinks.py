"""Writers for the tables and text files the jobs produce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# White space is data, and a quote inside a quoted field is doubled, as most readers expect.
PLAIN_CSV = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}


def write_table(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write ``df`` as Parquet at ``path``.

    ``order_by`` gives a total order across the output files (a range
    partitioned sort, the one case where order is part of the result);
    ``partition_by`` writes one folder per value for pruned reads.
    """
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    elif partition_by:
        # Group rows by output folder first; adaptive execution splits a large folder over several
        # tasks and merges small ones, so each folder gets a few right-sized files.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, order_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` and return the written table, which also cuts the plan's lineage."""
    write_table(df, path, order_by)
    return spark.read.schema(df.schema).parquet(path)


def write_positions(spark: SparkSession, df: DataFrame, order: Sequence[Column], path: str) -> DataFrame:
    """Write ``df`` in a total order and return it with each row's ``position``, from 1.

    The rows are sorted over many tasks and written with their place in their task. A
    row's position is that place after all rows of earlier tasks, so only one count for
    each task is ever added up in one place. Ties take positions in any order.
    """
    place = F.monotonically_increasing_id()  # the task in the upper bits, the place in it in the lower 33
    df.orderBy(*order).withColumn("_place", place).write.mode("overwrite").parquet(path)
    rows = spark.read.schema(T.StructType([*df.schema.fields, T.StructField("_place", T.LongType())])).parquet(path)
    rows = rows.withColumn("_task", F.shiftright("_place", 33))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_task").count().select("_task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    position = F.col("_start") + F.col("_place").bitwiseAND(F.lit(2**33 - 1)) + 1
    return rows.join(starts, "_task").select(position.alias("position"), *df.columns)


def write_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a one-column text DataFrame as a folder of text files, one line per row."""
    lines.write.mode(mode).text(path)


def write_csv(df: DataFrame, path: str, header: bool = True, order_by: Sequence[str] = ()) -> None:
    """Write comma-separated text with an optional header; NULL is written empty."""
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    df.write.mode("overwrite").options(header=str(header).lower(), **PLAIN_CSV).csv(path)


def write_report(df: DataFrame, path: str, order_by: Sequence[str | Column] = ()) -> None:
    """Write a small, bounded audit result as a single ordered CSV file with a header.

    Only for results whose size is bounded by construction (top-k lists,
    per-version or per-zone counts): they are gathered into one task.
    """
    out = df.coalesce(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    out.write.mode("overwrite").option("header", "true").csv(path)

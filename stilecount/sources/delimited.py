"""Comma-separated text in and out: header files, positional files, conversion, formatted lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read comma-separated files with a header line.

    With ``schema`` the header only names nothing and is skipped; without it
    the types are inferred (an extra pass over the data, and text such as a
    leading-zero code or a time of day may be read as a number or timestamp,
    so a declared schema is the safe choice). Column names may contain dots.
    """
    reader = spark.read.option("header", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_positional_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header-less comma-separated files whose fields are known only by position."""
    return spark.read.schema(schema).option("header", "false").csv(path)


def convert_delimited(
    spark: SparkSession, source: str, target: str, schema: T.StructType, fmt: str = "parquet", header: bool = False
) -> DataFrame:
    """Rewrite comma-separated text as a table in ``fmt``, keeping every row; return the written table."""
    rows = spark.read.schema(schema).option("header", str(header).lower()).csv(source)
    rows.write.mode("overwrite").format(fmt).save(target)
    return spark.read.schema(schema).format(fmt).load(target)


def formatted_lines(df: DataFrame, fmt: str, cols: Sequence[str | Column]) -> DataFrame:
    """One printf-style line per row (``%s``, ``%d``, ``%.2f``).

    Formatting follows Java's formatter: a NULL prints as ``null``, cut to the
    precision of a ``%.Nf`` field (``%.2f`` gives ``nu``). Use
    ``functions.comma_line`` where every NULL must read ``null``.
    """
    return df.select(F.format_string(fmt, *[F.col(c) if isinstance(c, str) else c for c in cols]).alias("line"))


def write_formatted(df: DataFrame, fmt: str, cols: Sequence[str | Column], path: str) -> None:
    """Write printf-style lines without a header as a folder of text files."""
    formatted_lines(df, fmt, cols).write.mode("overwrite").text(path)

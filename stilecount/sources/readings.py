"""Weekly turnstile reading files: declared text schema, loading and stripping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stilecount.functions.columns import strip
from stilecount.sources.sinks import PLAIN_CSV

# The eleven fields of a weekly reading line, in file order.
READING_FIELDS = [
    "ca",
    "unit",
    "scp",
    "station",
    "linename",
    "division",
    "read_date",
    "read_time",
    "audit_desc",
    "entries",
    "exits",
]

# Every field is read as text: header lines and padded counters stay intact.
WEEKLY_FILE_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in READING_FIELDS])

LOADED_SCHEMA = T.StructType([T.StructField("source_file", T.StringType(), False)] + WEEKLY_FILE_SCHEMA.fields)


def read_weekly_files(spark: SparkSession, path: str) -> DataFrame:
    """Read weekly reading files (a folder or glob of comma-separated text).

    Each line becomes a row, the header line of every file included, with the
    name of the file it came from. Nothing is inferred or cast.
    """
    raw = (
        spark.read.schema(WEEKLY_FILE_SCHEMA)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return raw.select(F.col("_metadata.file_name").alias("source_file"), *READING_FIELDS)


def read_weekly_text(spark: SparkSession, path: str) -> DataFrame:
    """Weekly files as ``read_weekly_files``, with quoted fields that may hold commas, quotes and line breaks.

    Each file is read by one task, since only a whole file shows where a quoted field ends.
    """
    raw = spark.read.schema(WEEKLY_FILE_SCHEMA).options(header="false", multiLine="true", **PLAIN_CSV).csv(path)
    return raw.select(F.col("_metadata.file_path").alias("source_file"), *READING_FIELDS)


def lost_lines(spark: SparkSession, path: str, rows: DataFrame) -> int:
    """Text lines of the weekly files that ``rows`` lacks: all lines, less the rows and the line breaks inside their fields."""
    breaks = sum((F.coalesce(F.length(F.regexp_replace(c, r"[^\n]", "")), F.lit(0)) for c in READING_FIELDS), F.lit(1))
    lines = spark.read.text(path, lineSep="\n").count()
    return lines - (rows.agg(F.sum(breaks)).first()[0] or 0)


def load_readings(readings: DataFrame) -> DataFrame:
    """Strip surrounding white space from every reading field, keeping every line.

    Header lines and repeated lines stay, so the row count is the input's.
    ``source_file`` passes through unchanged and nothing is cast.
    """
    return readings.select("source_file", *[strip(c).alias(c) for c in READING_FIELDS])


def header_lines(loaded: DataFrame) -> DataFrame:
    """The repeated file header lines (their unit field reads ``UNIT``)."""
    return loaded.where(F.col("unit") == "UNIT")


def without_headers(loaded: DataFrame) -> DataFrame:
    """Loaded readings minus header lines; a NULL unit is kept."""
    return loaded.where(~F.coalesce(F.col("unit") == "UNIT", F.lit(False)))

"""Data-quality reports over raw readings and raw test snapshots.

Reports that rank (extremes) use a per-group row-number limit, which Spark
evaluates as a partial top-k in every task before the exchange, so only a
handful of rows per group and task are shuffled. Reports that count use
partial aggregation. Each report scans its input once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stilecount.functions.columns import is_decimal_text, local_date, parse_us_date, to_decimal_number, to_long
from stilecount.operators.cleaning import DEVICE_KEY

DOMAIN_FIELDS = ("read_date", "read_time", "audit_desc", "division", "station")


def counter_extremes(readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` smallest and largest entries and exits values, repeats kept.

    Ascending ranks put NULLs first, descending ranks put them last. Each list is a
    sort with a limit over one column, so every task passes on ``k`` values only.
    """
    lists = []
    for counter in ("entries", "exits"):
        for side, order in (("min", F.col("value").asc_nulls_first()), ("max", F.col("value").desc_nulls_last())):
            ends = readings.select(to_long(counter).alias("value")).orderBy(order).limit(k)
            rank = F.row_number().over(Window.orderBy(order)).cast("int").alias("rank")
            lists.append(ends.select(F.lit(counter).alias("counter"), F.lit(side).alias("side"), rank, "value"))
    return reduce(DataFrame.unionByName, lists)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Row count per distinct value of ``column`` (NULL is a value)."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def domain_values(readings: DataFrame, fields=DOMAIN_FIELDS) -> DataFrame:
    """Distinct values and their row counts for several fields, from one scan."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])
    return readings.select(F.inline(pairs)).groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))


def late_readings(readings: DataFrame) -> DataFrame:
    """Per weekly file: readings, readings from before the file's week, and the largest lag.

    A file ``turnstile_YYMMDD.txt`` covers the seven days before its date F.
    """
    file_date = F.try_to_date(F.regexp_extract("source_file", r"(\d{6})", 1), "yyMMdd")
    week_start = F.date_sub(file_date, 7)
    rows = readings.select("source_file", parse_us_date("read_date").alias("_date"), week_start.alias("_start"))
    rows = rows.where(F.col("_date").isNotNull())
    lag = F.datediff(F.col("_start"), F.col("_date"))
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_date") < F.col("_start"), 1)).alias("late"),
        F.coalesce(F.max(F.when(F.col("_date") < F.col("_start"), lag)), F.lit(0)).cast("int").alias("max_lag_days"),
    )


def stale_reversed(reversed_devices: DataFrame, clean: DataFrame) -> DataFrame:
    """Listed reversed devices that match no device key of the readings exactly."""
    devices = clean.select(*DEVICE_KEY).distinct()
    return reversed_devices.select(*DEVICE_KEY).join(devices, DEVICE_KEY, "left_anti")


def row_reconcile(source: DataFrame, written: DataFrame) -> DataFrame:
    """One row comparing the input line count with the written row count.

    Both tables are counted in one aggregation over their union, each row
    marked by the side it came from.
    """
    marks = source.select(F.lit(1).alias("_in"), F.lit(0).alias("_out")).unionByName(
        written.select(F.lit(0).alias("_in"), F.lit(1).alias("_out"))
    )
    counts = marks.agg(F.sum("_in").cast("bigint").alias("rows_in"), F.sum("_out").cast("bigint").alias("rows_out"))
    counts = counts.select(
        F.coalesce("rows_in", F.lit(0).cast("bigint")).alias("rows_in"),
        F.coalesce("rows_out", F.lit(0).cast("bigint")).alias("rows_out"),
    )
    return counts.select("rows_in", "rows_out", (F.col("rows_in") == F.col("rows_out")).alias("equal"))


def positive_extremes(snapshots: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` test rows with the smallest and with the largest positive counts.

    Ties break by zone, then version, ascending.
    """
    cols = ["snapshot_ts", "modzcta", "positive", "total", "perc_pos"]
    sides = F.array(
        F.struct(F.lit("min").alias("side"), F.col("positive").alias("_key"), *[F.col(c) for c in cols]),
        F.struct(F.lit("max").alias("side"), (-F.col("positive")).alias("_key"), *[F.col(c) for c in cols]),
    )
    long = snapshots.select(F.inline(sides))
    w = Window.partitionBy("side").orderBy(
        F.col("_key").asc_nulls_last(), F.col("modzcta").asc_nulls_first(), F.col("snapshot_ts").asc_nulls_first()
    )
    return (
        long.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("side", F.col("rank").cast("int").alias("rank"), *cols)
    )


def rate_over_limit(snapshots: DataFrame, limit: float = 100.0) -> DataFrame:
    """Test rows whose published percent, read as a number, is above ``limit``."""
    rows = snapshots.select("snapshot_ts", "modzcta", "positive", "total", to_decimal_number("perc_pos").alias("rate"))
    return rows.where(F.col("rate") > limit)


def positive_over_total(snapshots: DataFrame) -> DataFrame:
    """Test rows with more positive tests than tests."""
    return snapshots.select("snapshot_ts", "modzcta", "positive", "total").where(F.col("positive") > F.col("total"))


def rate_text_audit(snapshots: DataFrame) -> DataFrame:
    """Every distinct published rate text, whether it is a number, and its row count."""
    return (
        snapshots.groupBy("perc_pos")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("perc_pos", is_decimal_text("perc_pos").alias("numeric"), "n")
    )


def snapshot_row_counts(snapshots: DataFrame) -> DataFrame:
    """Zone rows per published version, with the version's local date."""
    return (
        snapshots.groupBy("snapshot_ts")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("snapshot_ts", local_date("snapshot_ts").alias("date"), "n")
    )


def sorted_column(df: DataFrame, column: str) -> DataFrame:
    """A whole text column in descending order, with whether each value reads as a number.

    Non-numeric text and NULLs gather at the ends of the listing, which is how
    bad published values are spotted by eye. A distributed, range-partitioned
    sort: the listing grows with the data and is never gathered into one task.
    """
    return df.select(F.col(column).alias("value"), is_decimal_text(column).alias("numeric")).orderBy(
        F.col("value").desc_nulls_last()
    )

"""Turnstile reading cleaning: header removal, key collisions and typing.

A reading's collision key is (unit, station, scp, read_date, read_time). A
recovered audit (``RECOVR AUD``) re-reads a key that usually already has a
regular reading; those re-reads are removed when they collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stilecount.functions.columns import parse_us_date, to_long

COLLISION_KEY = ["unit", "station", "scp", "read_date", "read_time"]
DEVICE_KEY = ["unit", "scp", "station", "linename"]
# One turnstile position and reading day: every collision key lies inside one such group, and so
# does every device-day, so cleaning and the repair's per-day pass share one exchange.
POSITION_DAY = ["unit", "scp", "station", "read_date"]
RECOVERED_AUDIT = "RECOVR AUD"

# The nine reading fields kept by cleaning, as text.
READING_COLUMNS = ["unit", "scp", "station", "linename", "read_date", "read_time", "audit_desc", "entries", "exits"]


def drop_header_rows(loaded: DataFrame) -> DataFrame:
    """Drop header lines (unit ``UNIT``) and rows without a unit."""
    return loaded.where(F.col("unit").isNotNull() & (F.col("unit") != "UNIT"))


def key_collisions(readings: DataFrame) -> DataFrame:
    """Collision keys with two or more rows, exact repeats counted, with ``collision_count``.

    One aggregation: the map-side partial count collapses a key's rows in
    every task before the shuffle, so even a key repeated millions of times
    moves as one row per task.
    """
    return (
        readings.groupBy(*COLLISION_KEY)
        .agg(F.count(F.lit(1)).alias("collision_count"))
        .where(F.col("collision_count") > 1)
    )


def collision_rows(readings: DataFrame) -> DataFrame:
    """Every row (repeats kept) whose collision key has two or more rows, as text.

    A semi join with the colliding keys: the key count is a partial
    aggregation, and adaptive execution splits the rows of a hot key across
    tasks. Equality never matches a NULL key field, so such rows never collide.
    """
    rows = readings.select(*READING_COLUMNS)
    return rows.join(key_collisions(rows).select(*COLLISION_KEY), COLLISION_KEY, "left_semi").select(*READING_COLUMNS)


def hashed(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows hashed by ``keys`` into the session's number of shuffle partitions.

    Readings in file order compress so well that partitions merged by their shuffled
    size would hold too many rows for the memory of one task.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def mark_collisions(readings: DataFrame) -> DataFrame:
    """The distinct readings, with their number of ``copies`` and whether their key ``collides``.

    The rows are hashed once, by turnstile position and reading date. Exact repeats
    collapse there, the collision window sums their numbers per key, and the counter
    repair's per-day pass can follow in the same partitioning. Nearly all readings
    differ, so collapsing them before the exchange would hold a whole input split in
    memory and save nothing.
    """
    counted = hashed(readings.select(*READING_COLUMNS), *POSITION_DAY).groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    key_filled = F.lit(True)
    for c in COLLISION_KEY:
        key_filled = key_filled & F.col(c).isNotNull()
    return counted.withColumn("collides", key_filled & (F.sum("copies").over(Window.partitionBy(*COLLISION_KEY)) > 1))


def marked_collision_rows(marked: DataFrame) -> DataFrame:
    """The rows of ``collision_rows``, from readings marked by ``mark_collisions``: each as often as it has copies."""
    # In two steps, so that no array grows with the copies of one reading alone.
    thousands = F.explode(F.sequence(F.lit(0), F.floor((F.col("copies") - 1) / 1000)))
    rows = marked.where("collides").select(*READING_COLUMNS, "copies", thousands.alias("_thousand"))
    left = F.least(F.lit(1000), F.col("copies") - F.col("_thousand") * 1000)
    return rows.select(*READING_COLUMNS, F.explode(F.sequence(F.lit(1), left)).alias("_copy")).select(*READING_COLUMNS)


def without_collisions(marked: DataFrame) -> DataFrame:
    """Marked readings less the recovered audits that collide."""
    recovered = F.coalesce(F.col("audit_desc") == RECOVERED_AUDIT, F.lit(False))
    return marked.where(~(F.col("collides") & recovered)).select(*READING_COLUMNS)


def resolve_collisions(readings: DataFrame) -> DataFrame:
    """Remove colliding recovered audits, then collapse exact repeats.

    Collisions are counted before repeats go, and differing regular reads of
    one key all stay.
    """
    return without_collisions(mark_collisions(readings))


def type_readings(readings: DataFrame, keep_text_date: bool = False) -> DataFrame:
    """Typed clean readings: US date parsed, counters as bigint, NULL where text does not parse.

    ``keep_text_date`` also keeps the ``read_date`` text, which the counter
    repair uses to stay in the partitioning the cleaning step produced.
    """
    extra = ["read_date"] if keep_text_date else []
    return readings.select(
        "unit",
        "scp",
        "station",
        "linename",
        parse_us_date("read_date").alias("date"),
        F.col("read_time").alias("time"),
        F.col("audit_desc").alias("desc"),
        to_long("entries").alias("entries"),
        to_long("exits").alias("exits"),
        *extra,
    )


def clean_readings(loaded: DataFrame, keep_text_date: bool = False) -> DataFrame:
    """Loaded readings to typed clean readings: headers out, collisions resolved, columns typed."""
    return type_readings(resolve_collisions(drop_header_rows(loaded)), keep_text_date)


def sort_readings(clean: DataFrame) -> DataFrame:
    """Clean readings without the audit description, in total device, date and time order.

    Rows equal after dropping the description all stay. The order only
    matters for the written file, where it is a range-partitioned sort.
    """
    cols = ["unit", "scp", "station", "linename", "date", "time", "entries", "exits"]
    return clean.select(*cols).orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def device_keys(clean: DataFrame) -> DataFrame:
    """Distinct device keys (unit, scp, station, linename) of clean readings."""
    return clean.select(*DEVICE_KEY).distinct()

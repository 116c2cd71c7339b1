"""Published per-zone test counts: cleaning, daily positivity and its change.

Each published version of the cumulative per-zone table is a snapshot stamped
with its version time. Cleaning drops placeholder zones, takes each version's
local calendar date, undoes the one published day whose positive and total
columns were swapped, and recomputes the percent positive exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stilecount.functions.columns import local_date, round_ratio, scaled_to_double

# Zone values that stand for "unknown" in the published tables.
PLACEHOLDER_ZONES = ("NA", "99999")
# The published day whose positive and total columns are exchanged.
SWAPPED_DAY = "2020-04-26"


def drop_placeholders(snapshots: DataFrame, values: Sequence[str] = PLACEHOLDER_ZONES) -> DataFrame:
    """Drop rows whose zone is a placeholder (exact text); NULL and empty zones stay."""
    return snapshots.where(~F.coalesce(F.col("modzcta").isin(list(values)), F.lit(False)))


def undo_swap(rows: DataFrame, day: str = SWAPPED_DAY) -> DataFrame:
    """Exchange positive and total on rows dated ``day``; both read the old values."""
    swapped = F.coalesce(F.col("date") == F.lit(day).cast("date"), F.lit(False))
    return rows.withColumns(
        {
            "positive": F.when(swapped, F.col("total")).otherwise(F.col("positive")),
            "total": F.when(swapped, F.col("positive")).otherwise(F.col("total")),
        }
    )


def clean_tests(snapshots: DataFrame, swapped_day: str = SWAPPED_DAY, keep: Sequence[str] = ()) -> DataFrame:
    """Clean test rows: (date, zone, positive, total, rate), one per kept input row.

    Two versions published on one day both stay. The published percent is
    ignored and recomputed as 100 * positive / total, half up to 2 places.
    Columns named in ``keep`` pass through after these.
    """
    rows = drop_placeholders(snapshots).select(
        local_date("snapshot_ts").alias("date"),
        F.col("modzcta").alias("zone"),
        F.col("positive").cast("bigint").alias("positive"),
        F.col("total").cast("bigint").alias("total"),
        *keep,
    )
    return undo_swap(rows, swapped_day).withColumn(
        "rate", scaled_to_double(round_ratio(F.col("positive") * 100, F.col("total"), 2))
    )


def daily_rate(clean_rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per ``keys`` and date: summed positive and total, and their percent (a ratio of sums)."""
    keys = list(keys)
    sums = clean_rows.groupBy(*keys, "date").agg(
        F.sum("positive").cast("bigint").alias("positive"), F.sum("total").cast("bigint").alias("total")
    )
    return sums.withColumn("rate_cents", round_ratio(F.col("positive") * 100, F.col("total"), 2)).withColumn(
        "rate", scaled_to_double("rate_cents")
    )


def rate_change(rates: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rate minus the previous reported date's rate (per ``keys``), on the rounded values.

    The first date gets 0 (NULL if its own rate is NULL); a NULL on either
    side gives NULL. Differences are taken on exact cents. With no keys the
    window holds one row per calendar day, a domain bounded by the calendar.
    """
    keys = list(keys)
    window = Window.partitionBy(*keys).orderBy("date") if keys else Window.orderBy("date")
    first = F.lag("date").over(window).isNull()
    previous = F.lag("rate_cents").over(window)
    change = F.when(first, F.when(F.col("rate_cents").isNotNull(), F.lit(0))).otherwise(F.col("rate_cents") - previous)
    return rates.withColumn("change", scaled_to_double(change))


def zone_case_total(clean_rows: DataFrame) -> DataFrame:
    """Per zone, positive summed over every version and date."""
    return clean_rows.groupBy("zone").agg(F.sum("positive").cast("bigint").alias("positive"))


def latest_positive(snapshots: DataFrame, swapped_day: str = SWAPPED_DAY) -> DataFrame:
    """Per zone, positive (after the swap rule) of the zone's latest version.

    Versions compare as instants, offsets applied; placeholder zones dropped.
    """
    stamped = drop_placeholders(snapshots).select(
        local_date("snapshot_ts").alias("date"),
        F.col("modzcta").alias("zone"),
        F.col("positive").cast("bigint").alias("positive"),
        F.col("total").cast("bigint").alias("total"),
        F.try_to_timestamp(F.col("snapshot_ts"), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")).alias("_at"),
    )
    fixed = undo_swap(stamped, swapped_day)
    return fixed.groupBy("zone").agg(F.max_by("positive", "_at").alias("positive"))


def zone_flow_vs_cases(zone_daily_rows: DataFrame, clean_rows: DataFrame) -> DataFrame:
    """Per zone and test day: the day's traffic next to that day's summed positives and tests."""
    tests = clean_rows.groupBy("zone", "date").agg(
        F.sum("positive").cast("bigint").alias("positive"), F.sum("total").cast("bigint").alias("total")
    )
    flow = zone_daily_rows.select("zone", "date", (F.col("entries") + F.col("exits")).alias("flow"))
    return flow.join(tests, ["zone", "date"], "inner").select("zone", "date", "flow", "positive", "total")


def new_cases(snapshots: DataFrame) -> DataFrame:
    """Per zone and day, the new positives and tests behind the published running totals.

    Of several versions published on one day the latest instant counts. Differences are
    taken to the zone's previous published day, ``days`` earlier; a negative one shows a
    revision. The rate is NULL without new tests.
    """
    at = F.try_to_timestamp(F.col("snapshot_ts"), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    rows = clean_tests(snapshots, keep=["snapshot_ts"]).where("date is not null")
    latest = rows.groupBy("zone", "date").agg(F.max_by(F.struct("positive", "total"), F.struct(at.alias("at"), "snapshot_ts")).alias("last"))
    order = Window.partitionBy("zone").orderBy("date")
    since = latest.select("zone", "date", "last.*").withColumns({
        "new_positive": F.col("positive") - F.lag("positive").over(order), "new_total": F.col("total") - F.lag("total").over(order),
        "days": F.datediff("date", F.lag("date").over(order)),
    })
    rate = F.when(F.col("new_total") > 0, scaled_to_double(round_ratio(F.col("new_positive") * 100, F.col("new_total"), 2)))
    return since.withColumn("rate", rate)

"""Traffic trends: city totals, day-over-day change, monthly means and decrease rates.

Monthly means and period totals are kept as exact cents (scaled bigints) and
rounded half up at the same points a published table is rounded, so that a
sum of rounded months is exact and later ratios round on exact values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stilecount.functions.columns import round_ratio, scaled_to_double, year_month

# March and April of the year before and the year of the fall.
SPRING_MONTHS = ("2019-03", "2019-04", "2020-03", "2020-04")
BASE_YEAR = "2019"
CURRENT_YEAR = "2020"
CHANGE_SINCE = "2020-01-31"


def city_daily(zone_daily_rows: DataFrame) -> DataFrame:
    """City-wide entries, exits and flow per day."""
    return (
        zone_daily_rows.groupBy("date")
        .agg(F.sum("entries").cast("bigint").alias("entries"), F.sum("exits").cast("bigint").alias("exits"))
        .withColumn("flow", F.col("entries") + F.col("exits"))
    )


def day_over_day(
    daily_rows: DataFrame, value: str, keys: Sequence[str] = (), since: str | None = None
) -> DataFrame:
    """``value`` on a day minus ``value`` on the previous calendar day, per ``keys``.

    A day whose previous calendar day is absent (or before ``since``) gives no
    row. The input holds one row per ``keys`` and date, so the previous row in
    date order is the previous calendar day exactly when the dates are one day
    apart. One window pass reads the input once; a self-join would plan the
    whole upstream pipeline twice. Without keys the window holds one row per
    calendar day, a size fixed by the calendar rather than by the data.
    """
    keys = list(keys)
    rows = daily_rows.select(*keys, "date", value)
    if since is not None:
        rows = rows.where(F.col("date") >= F.lit(since).cast("date"))
    w = (Window.partitionBy(*keys) if keys else Window).orderBy("date")
    previous_day = F.datediff(F.col("date"), F.lag("date").over(w)) == 1
    change = F.when(previous_day, F.col(value) - F.lag(value).over(w))
    out = rows.select(*keys, "date", previous_day.alias("_follows"), change.cast("bigint").alias("change"))
    return out.where(F.col("_follows")).drop("_follows")


def total_flow(daily_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """entries + exits summed per ``keys`` and date, as ``flow``."""
    return daily_rows.groupBy(*keys, "date").agg(
        F.sum(F.col("entries") + F.col("exits")).cast("bigint").alias("flow")
    )


def monthly_mean_cents(daily_rows: DataFrame, key: str = "zone") -> DataFrame:
    """Per ``key`` and ``yyyy-MM``: mean entries + mean exits over the days present, in cents.

    The two means share their day count, so their sum is one exact ratio,
    rounded half up to cents.
    """
    return (
        daily_rows.groupBy(key, year_month("date").alias("year_month"))
        .agg(F.sum(F.col("entries") + F.col("exits")).alias("_sum"), F.count(F.lit(1)).alias("_days"))
        .select(key, "year_month", round_ratio("_sum", "_days", 2).alias("total_cents"))
    )


def monthly_mean(daily_rows: DataFrame, key: str = "zone") -> DataFrame:
    """Mean daily traffic per ``key`` and month, rounded half up to 2 places."""
    return monthly_mean_cents(daily_rows, key).select(
        key, "year_month", scaled_to_double("total_cents").alias("total")
    )


def period_total_cents(monthly_cents: DataFrame, key: str = "zone", months: Sequence[str] = SPRING_MONTHS) -> DataFrame:
    """Per ``key`` and year: the sum of the rounded monthly means of ``months``, in cents."""
    return (
        monthly_cents.where(F.col("year_month").isin(list(months)))
        .groupBy(key, F.substring("year_month", 1, 4).alias("year"))
        .agg(F.sum("total_cents").cast("bigint").alias("total_cents"))
    )


def period_total(monthly_cents: DataFrame, key: str = "zone", months: Sequence[str] = SPRING_MONTHS) -> DataFrame:
    return period_total_cents(monthly_cents, key, months).select(
        key, "year", scaled_to_double("total_cents").alias("total")
    )


def decrease_rate(
    period_cents: DataFrame, key: str = "zone", base: str = BASE_YEAR, current: str = CURRENT_YEAR
) -> DataFrame:
    """(base - current) / base per ``key`` with both years, rounded half up to 2 places.

    Positive means a fall; a zero base gives NULL. Conditional sums in one
    aggregation put the two years side by side without a join.
    """
    paired = period_cents.groupBy(key).agg(
        F.sum(F.when(F.col("year") == base, F.col("total_cents"))).alias("_base"),
        F.sum(F.when(F.col("year") == current, F.col("total_cents"))).alias("_current"),
    )
    return paired.where(F.col("_base").isNotNull() & F.col("_current").isNotNull()).select(
        key, scaled_to_double(round_ratio(F.col("_base") - F.col("_current"), F.col("_base"), 2)).alias("rate")
    )


def month_over_year(monthly: DataFrame, key: str = "zone", base: str = BASE_YEAR, current: str = CURRENT_YEAR) -> DataFrame:
    """Per ``key`` and calendar month: base and current year totals and their relative change.

    The change is unrounded; a zero base gives NULL.
    """
    year = F.substring("year_month", 1, 4)
    paired = monthly.groupBy(key, F.substring("year_month", 6, 2).alias("month")).agg(
        F.max(F.when(year == base, F.col("total"))).alias("total2019"),
        F.max(F.when(year == current, F.col("total"))).alias("total2020"),
        F.count(F.when(year == base, 1)).alias("_nb"),
        F.count(F.when(year == current, 1)).alias("_nc"),
    )
    change = F.when(F.col("total2019") != 0, (F.col("total2020") - F.col("total2019")) / F.col("total2019"))
    return paired.where((F.col("_nb") > 0) & (F.col("_nc") > 0)).select(
        key, "month", "total2019", "total2020", change.alias("change")
    )

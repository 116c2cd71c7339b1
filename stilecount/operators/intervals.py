"""What devices count between two readings, and the days on which they are silent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stilecount.functions.columns import year_month
from stilecount.operators.cleaning import DEVICE_KEY
from stilecount.operators.counters import DEFAULT_LIMIT, daily_flow_detail, mark_reversed
from stilecount.operators.gate import CLOCK

DAY = 24 * 3600
BAND_HOURS = 4


def _seconds(date: str, time: str) -> Column:
    """Seconds of the written clock since 1970, without daylight saving."""
    hours, minutes, seconds = (F.substring(time, at, 2).cast("bigint") for at in (1, 4, 7))
    return F.unix_date(date).cast("bigint") * DAY + hours * 3600 + minutes * 60 + seconds


def hour_band_flow(clean: DataFrame, reversed_devices: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Per station, month and four-hour band: intervals between consecutive readings, and what was counted in them.

    An interval of more than four hours is left out. It belongs to the month and hour
    of its midpoint. A step that is NULL, negative or above ``limit`` counts as 0.

    Readings are compared within one day of a device, so no device's history comes
    together in one place. Those of a day's last four hours are also given to the next
    day, where they can only be the earlier end of an interval.
    """
    longest = BAND_HOURS * 3600
    timed = clean.where(F.col("date").isNotNull() & F.col("time").rlike(CLOCK))
    placed = mark_reversed(timed, reversed_devices).withColumn("at", _seconds("date", "time")).withColumn("own_day", F.floor(F.col("at") / DAY))
    late = F.col("at") % DAY >= DAY - longest
    days = placed.withColumn("day", F.explode(F.when(late, F.array(F.col("own_day"), F.col("own_day") + 1)).otherwise(F.array("own_day"))))
    order = Window.partitionBy(*DEVICE_KEY, "day").orderBy("at", F.col("entries").asc_nulls_first(), F.col("exits").asc_nulls_first())

    def step(counter: str) -> Column:
        moved = F.col(counter) - F.lag(counter).over(order)
        moved = F.when(F.col("reversed"), F.abs(moved)).otherwise(moved)
        return F.when(moved.between(0, limit), moved).otherwise(0)

    stepped = days.withColumns({"from": F.lag("at").over(order), "in": step("entries"), "out": step("exits")})
    joined = stepped.where((F.col("day") == F.col("own_day")) & (F.col("at") - F.col("from") <= longest))
    middle = F.floor((F.col("at") + F.col("from")) / 2)
    return joined.groupBy(
        "station", year_month(F.date_from_unix_date(F.floor(middle / DAY).cast("int"))).alias("year_month"),
        F.floor(middle % DAY / longest).cast("int").alias("band"),
    ).agg(F.count(F.lit(1)).alias("intervals"), F.sum("in").alias("entries"), F.sum("out").alias("exits"))


def silences(first_readings: DataFrame, reversed_devices: DataFrame) -> DataFrame:
    """Per device, every span of days without readings, with what the repair carried over it and what the registers moved.

    ``first_readings`` holds the first two readings of each device and day. Before the
    first flow of a device nothing is carried, and the last four columns are NULL.
    """
    order = Window.partitionBy(*DEVICE_KEY).orderBy("date")
    dates = first_readings.where("date is not null").select(*DEVICE_KEY, "date").distinct()
    spans = dates.withColumn("next_date", F.lead("date").over(order)).where("datediff(next_date, date) >= 2")
    flows = daily_flow_detail(first_readings, reversed_devices).where("gap >= 2").select(
        *(F.col(c).alias(f"flow_{c}") for c in (*DEVICE_KEY, "date")),
        F.col("entries").alias("carried_entries"), F.col("exits").alias("carried_exits"), "moved_entries", "moved_exits",
    )
    same = F.lit(True)
    for c in (*DEVICE_KEY, "date"):
        same &= F.col(c).eqNullSafe(F.col(f"flow_{c}"))
    return spans.join(flows, same, "left").select(
        *DEVICE_KEY, F.col("date").alias("last_date"), "next_date", (F.datediff("next_date", "date") - 1).alias("silent_days"),
        F.col("flow_date").isNotNull().alias("carried"), "carried_entries", "carried_exits", "moved_entries", "moved_exits",
    )


def commute_balance(bands: DataFrame, decrease: DataFrame, months: Sequence[str] = ("2019-03", "2019-04")) -> DataFrame:
    """Per station, entries and exits of the morning (04:00 to 12:00) and evening (16:00 to 24:00), and its fall in traffic.

    ``home_share`` is the part of these trips that leave in the morning or return in the
    evening: near 1 for a place of homes, near 0 for one of work. ``bands`` comes from
    ``hour_band_flow``; ``decrease`` has each station's ``rate``.
    """
    parts = {"morning": (1, 2), "evening": (4, 5)}
    busy = bands.where(F.col("year_month").isin(*months) & F.col("band").isin(*parts["morning"], *parts["evening"]))
    sums = {f"{part}_{c}": F.sum(F.when(F.col("band").isin(*hours), F.col(c)).otherwise(0)) for part, hours in parts.items() for c in ("entries", "exits")}
    stations = busy.groupBy("station").agg(*(total.alias(name) for name, total in sums.items()))
    share = F.try_divide(F.col("morning_entries") + F.col("evening_exits"), sum(F.col(c) for c in sums))
    rates = decrease.select(F.col("station").alias("fallen"), "rate")
    return stations.join(rates, F.col("station").eqNullSafe(F.col("fallen")), "left").select("station", *sums, share.alias("home_share"), "rate")

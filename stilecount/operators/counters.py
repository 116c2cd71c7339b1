"""Cumulative turnstile registers to repaired daily flows.

Each device reports two ever-growing registers (entries, exits) a few times a
day. The daily flow of a day is the register difference between that day's
first reading and the next day's first reading. Registers reset, jump by
millions, count backwards or fall silent; the repair rules below keep one flow
per anchored day and carry the last good value over faults.

The rules only ever look at the first two readings of a device-day (the
first is the day's anchor; the second replaces it on the one day whose first
reading is the device's very first). So the repair runs in two passes:

1. per device and reading day, keep the first two readings: a window in the
   (position, day) partitioning that cleaning already produced, so a device
   with a huge history is spread over as many tasks as it has days;
2. per device, a chain of windows over those few rows per day: row number,
   lag, lead and the carried ``last(ignorenulls)``. This series is bounded by
   the calendar (at most two rows per day), not by the number of readings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stilecount.operators.cleaning import DEVICE_KEY

DEFAULT_EPOCH = "2018-12-29"
DEFAULT_LIMIT = 40000

DAILY_COLUMNS = [*DEVICE_KEY, "date", "entries", "exits"]


def _reading_order() -> list:
    return [
        F.col("date").asc_nulls_first(),
        F.col("time").asc_nulls_first(),
        F.col("entries").asc_nulls_first(),
        F.col("exits").asc_nulls_first(),
    ]


def first_two_per_day(clean: DataFrame) -> DataFrame:
    """The first two readings of every device and reading day, in reading order.

    Uses the ``read_date`` text when present, because cleaning leaves the rows
    hashed by it; two texts of one calendar date simply give up to two rows
    each, and the device pass orders them by the parsed date.
    """
    day = "read_date" if "read_date" in clean.columns else "date"
    order = [F.col(c).asc_nulls_first() for c in ("time", "entries", "exits")]
    w = Window.partitionBy(*DEVICE_KEY, day).orderBy(*order)
    rows = clean.select(*DEVICE_KEY, day, *(["date"] if day != "date" else []), "time", "entries", "exits")
    return rows.withColumn("_in_day", F.row_number().over(w)).where(F.col("_in_day") <= 2).select(
        *DEVICE_KEY, "date", "time", "entries", "exits"
    )


def mark_reversed(clean: DataFrame, reversed_devices: DataFrame) -> DataFrame:
    """Add ``reversed``: whether the reading's device is listed as counting backwards.

    The list can grow with the data, so it is joined on the device key rather
    than broadcast blindly; the planner broadcasts it only when its measured
    size is under the session's broadcast threshold, and otherwise the join's
    exchange on the device key is the one the repair windows reuse. Listed
    fields are never NULL, so a NULL device field matches no entry.
    """
    # The list holds each device once, so the left join never multiplies a reading.
    listed = reversed_devices.select(*DEVICE_KEY).withColumn("reversed", F.lit(True))
    return clean.join(listed, DEVICE_KEY, "left").withColumn("reversed", F.coalesce(F.col("reversed"), F.lit(False)))


def daily_flow_detail(
    clean: DataFrame,
    reversed_devices: DataFrame,
    epoch: str = DEFAULT_EPOCH,
    limit: int = DEFAULT_LIMIT,
    starts: DataFrame | None = None,
) -> DataFrame:
    """Repaired daily flows with the facts behind each row.

    Rules, per device (unit, scp, station, linename; NULLs group together),
    readings ordered by date, time, entries, exits (NULLs first):

    1. The device's first reading only starts its history and is dropped, as
       are readings dated on or before ``epoch`` (and undated ones).
    2. Each remaining date's first reading is that day's anchor.
    3. For an anchor a and the next anchor b, one row dated a.date is emitted;
       the last anchor emits nothing.
    4. If b is the next calendar day, each counter's delta is b - a, made
       absolute for reversed devices; a delta that is negative, above
       ``limit`` or NULL is replaced by the device's previous emitted value of
       that counter (0 if none). 0 and ``limit`` are valid.
    5. If b is two or more days later, the previous emitted pair is repeated.

    Because a replaced value always equals the last valid one, rules 4 and 5
    are ``last(valid, ignorenulls)`` over the device's rows so far.

    Extra columns: ``gap`` (days to the next anchor), ``entries_ok`` and
    ``exits_ok`` (the delta was used as is), ``reversed``, ``moved_entries`` and
    ``moved_exits`` (next anchor minus this one, as the registers say).

    ``starts`` resumes devices part-way through their history, for
    incremental maintenance: (unit, scp, station, linename, start_date,
    carry_entries, carry_exits). A device with a start date keeps only its
    readings from that date on, skips the first-row rule (its first reading
    lies before the start) and carries the given values instead of 0. Devices
    without a start row, or with a NULL start date, are computed in full.
    """
    w = Window.partitionBy(*DEVICE_KEY).orderBy(*_reading_order())
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    readings = mark_reversed(first_two_per_day(clean), reversed_devices)
    if starts is None:
        readings = readings.withColumns(
            {"_start": F.lit(None).cast("date"), "_carry_entries": F.lit(0).cast("bigint"),
             "_carry_exits": F.lit(0).cast("bigint")}
        )
    else:
        resume = starts.select(
            *[F.col(c).alias(f"_s_{c}") for c in DEVICE_KEY],
            F.col("start_date").alias("_start"),
            F.col("carry_entries").cast("bigint").alias("_carry_entries"),
            F.col("carry_exits").cast("bigint").alias("_carry_exits"),
        )
        same_device = F.lit(True)
        for c in DEVICE_KEY:
            same_device = same_device & F.col(c).eqNullSafe(F.col(f"_s_{c}"))
        readings = (
            readings.join(resume, same_device, "left")
            .drop(*[f"_s_{c}" for c in DEVICE_KEY])
            .where(F.col("_start").isNull() | (F.col("date") >= F.col("_start")))
            .withColumns(
                {"_carry_entries": F.coalesce("_carry_entries", F.lit(0).cast("bigint")),
                 "_carry_exits": F.coalesce("_carry_exits", F.lit(0).cast("bigint"))}
            )
        )
    first_row_rule = F.col("_start").isNotNull() | (F.col("_row") > 1)
    anchors = (
        readings.withColumn("_row", F.row_number().over(w))
        .where(first_row_rule & (F.col("date") > F.lit(epoch).cast("date")))
        .withColumn("_prev_date", F.lag("date").over(w))
        .where(F.col("_prev_date").isNull() | (F.col("_prev_date") != F.col("date")))
    )
    paired = anchors.withColumns(
        {
            "_next_date": F.lead("date").over(w),
            "_next_entries": F.lead("entries").over(w),
            "_next_exits": F.lead("exits").over(w),
        }
    ).where(F.col("_next_date").isNotNull())

    gap = F.datediff(F.col("_next_date"), F.col("date"))

    def valid(next_col: str, own_col: str):
        delta = F.col(next_col) - F.col(own_col)
        delta = F.when(F.col("reversed"), F.abs(delta)).otherwise(delta)
        return F.when((F.col("gap") == 1) & (delta >= 0) & (delta <= limit), delta)

    scored = paired.withColumn("gap", gap).withColumns(
        {"_valid_entries": valid("_next_entries", "entries"), "_valid_exits": valid("_next_exits", "exits")}
    )
    return scored.select(
        *DEVICE_KEY,
        "date",
        F.coalesce(F.last("_valid_entries", ignorenulls=True).over(so_far), F.col("_carry_entries")).cast("bigint").alias("entries"),
        F.coalesce(F.last("_valid_exits", ignorenulls=True).over(so_far), F.col("_carry_exits")).cast("bigint").alias("exits"),
        "gap",
        F.col("_valid_entries").isNotNull().alias("entries_ok"),
        F.col("_valid_exits").isNotNull().alias("exits_ok"),
        "reversed",
        (F.col("_next_entries") - F.col("entries")).alias("moved_entries"),
        (F.col("_next_exits") - F.col("exits")).alias("moved_exits"),
    )


def daily_flow(
    clean: DataFrame,
    reversed_devices: DataFrame,
    epoch: str = DEFAULT_EPOCH,
    limit: int = DEFAULT_LIMIT,
    starts: DataFrame | None = None,
) -> DataFrame:
    """Repaired daily entries and exits per device and day (see ``daily_flow_detail``)."""
    return daily_flow_detail(clean, reversed_devices, epoch, limit, starts).select(*DAILY_COLUMNS)


def repair_summary(detail: DataFrame) -> DataFrame:
    """Per device: emitted days, gap days, carried entries and exits, and the reversed flag.

    Grouping by the device key reuses the repair windows' partitioning, so it
    adds no exchange.
    """
    next_day = F.col("gap") == 1
    return detail.groupBy(*DEVICE_KEY).agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("gap") >= 2, 1)).alias("gap_days"),
        F.count(F.when(next_day & ~F.col("entries_ok"), 1)).alias("carried_entries"),
        F.count(F.when(next_day & ~F.col("exits_ok"), 1)).alias("carried_exits"),
        F.max("reversed").alias("reversed"),
    )


def counting_direction(clean: DataFrame, reversed_devices: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Devices that are listed as reversed or that count backwards, with their steps up and down.

    A step is the change of a register from one dated reading to the next; 0, NULL and
    changes above ``limit`` either way are no steps. ``backwards`` is whether more steps
    go down than up, NULL for as many.

    Steps inside a day are counted per device and day. Only each day's first and last
    reading go on to the device's own window, which the calendar bounds.
    """
    counters = ("entries", "exits")

    def steps(change: Callable[[str], Column], low: int, high: int) -> Column:
        return sum(F.when(change(c).between(low, high), 1).otherwise(0) for c in counters)

    reading = F.struct("time", *counters)
    in_day = Window.partitionBy(*DEVICE_KEY, "date").orderBy(*_reading_order()[1:])
    inside = clean.where("date is not null").select(
        *DEVICE_KEY, "date", reading.alias("reading"), *((F.col(c) - F.lag(c).over(in_day)).alias(c) for c in counters))
    days = inside.groupBy(*DEVICE_KEY, "date").agg(
        F.sum(steps(F.col, 1, limit)).alias("ups"), F.sum(steps(F.col, -limit, -1)).alias("downs"),
        F.min("reading").alias("first"), F.max("reading").alias("last"),
    )
    before = F.lag("last").over(Window.partitionBy(*DEVICE_KEY).orderBy("date"))
    overnight = days.withColumn("before", before).select(
        *DEVICE_KEY, "ups", "downs", *((F.col(f"first.{c}") - F.col(f"before.{c}")).alias(c) for c in counters))
    devices = overnight.groupBy(*DEVICE_KEY).agg(
        F.sum(F.col("ups") + steps(F.col, 1, limit)).alias("ups"), F.sum(F.col("downs") + steps(F.col, -limit, -1)).alias("downs"))

    listed = reversed_devices.select(*DEVICE_KEY, F.lit(True).alias("listed"))
    ups, downs = (F.coalesce(c, F.lit(0)) for c in ("ups", "downs"))
    judged = devices.join(listed, DEVICE_KEY, "full_outer").select(
        *DEVICE_KEY, F.coalesce("listed", F.lit(False)).alias("listed"), F.when(ups != downs, downs > ups).alias("backwards"),
        ups.alias("ups"), downs.alias("downs"),
    )
    return judged.where("listed or backwards")


def carry_backtest(detail: DataFrame) -> DataFrame:
    """Per counter and weekday (1 is Monday), how far yesterday's and last week's value miss a day's measured flow.

    ``detail`` holds the repaired flows with their facts. Only values that the repair used
    as measured take part, where those of the day and of the week before were measured too.
    """
    device = Window.partitionBy(*DEVICE_KEY).orderBy(F.unix_date("date"))
    columns, sums = {}, []
    for c in ("entries", "exits"):
        value = F.when(F.col(f"{c}_ok"), F.col(c))
        columns |= {f"{c}_{days}": F.sum(value).over(device.rangeBetween(-days, -days)) for days in (0, 1, 7)}
        now, day, week = (F.col(f"{c}_{days}") for days in (0, 1, 7))
        tested = now.isNotNull() & day.isNotNull() & week.isNotNull()
        measures = {"actual": now, "day_before": day, "week_before": week, "day_miss": F.abs(now - day), "week_miss": F.abs(now - week)}
        sums.append(F.struct(
            F.lit(c).alias("counter"), F.count(F.when(tested, 1)).alias("n"),
            *(F.sum(F.when(tested, value)).alias(name) for name, value in measures.items()),
        ))
    weekdays = detail.withColumns(columns).groupBy((F.weekday("date") + 1).alias("weekday")).agg(F.array(*sums).alias("counters"))
    rows = weekdays.select("weekday", F.inline("counters")).where("n > 0")
    return rows.select("counter", "weekday", "n", "actual", "day_before", "week_before", "day_miss", "week_miss")

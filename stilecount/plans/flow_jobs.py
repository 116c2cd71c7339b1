"""Jobs from raw weekly readings to repaired traffic tables and trends.

Each job takes the folder of raw tables and returns its result as a lazy
DataFrame. Tables that others read are always written (ordered where the published
table is) and returned as written; other results are written given ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stilecount.functions.columns import comma_line, year_month
from stilecount.operators import cleaning, counters, quality, trends, zones
from stilecount.plans import inputs
from stilecount.plans.output import kept, published
from stilecount.sources.sinks import write_and_read, write_lines, write_table
from stilecount.workspace import run_dir


def load_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Concatenated weekly readings with every field stripped; every line kept.

    The line counts before and after are written beside the table.
    """
    out_dir = out_dir or run_dir(spark, "load_readings")
    written = published(spark, inputs.loaded(spark, data_dir), out_dir, "loaded_readings")
    write_table(quality.row_reconcile(inputs.raw_readings(spark, data_dir), written), f"{out_dir}/reconcile")
    return written


def readings_row_reconcile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the loaded readings, then compare input lines with written rows."""
    out_dir = out_dir or run_dir(spark, "readings_row_reconcile")
    written = published(spark, inputs.loaded(spark, data_dir), out_dir, "loaded_readings")
    return quality.row_reconcile(inputs.raw_readings(spark, data_dir), written)


def _clean_and_collisions(spark: SparkSession, loaded: DataFrame, out_dir: str) -> DataFrame:
    """Write the colliding rows and the clean readings, both from readings that are marked once; return the clean ones."""
    marked = published(spark, cleaning.mark_collisions(cleaning.drop_header_rows(loaded)), out_dir, "marked_readings")
    write_table(cleaning.marked_collision_rows(marked), f"{out_dir}/collisions")
    return published(spark, cleaning.type_readings(cleaning.without_collisions(marked)), out_dir, "clean_readings")


def clean_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed clean readings; the colliding rows are written beside them."""
    return _clean_and_collisions(spark, inputs.loaded(spark, data_dir), out_dir or run_dir(spark, "clean_readings"))


def sort_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean readings without the description in total device/date/time order."""
    ordered = cleaning.sort_readings(inputs.clean(spark, data_dir))
    return published(spark, ordered, out_dir, "sorted_readings")


def export_formatted_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean readings as unquoted comma-joined lines; NULL prints as ``null``."""
    clean = inputs.clean(spark, data_dir)
    lines = clean.select(
        comma_line(
            "unit", "scp", "station", "linename", F.date_format("date", "yyyy-MM-dd"),
            "time", "desc", "entries", "exits",
        ).alias("line")
    )
    out_dir = out_dir or run_dir(spark, "export_formatted_readings")
    write_lines(lines, f"{out_dir}/formatted_readings")
    return spark.read.text(f"{out_dir}/formatted_readings").select(F.col("value").alias("line"))


def readings_partitioned_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean readings partitioned by month; return the row count of each written partition.

    Later reads that filter on ``year_month`` read only the matching folders.
    """
    out_dir = out_dir or run_dir(spark, "readings_partitioned_export")
    clean = inputs.clean(spark, data_dir)
    table = clean.withColumn("year_month", year_month("date"))
    path = f"{out_dir}/clean_readings_by_month"
    write_table(table, path, partition_by=["year_month"])
    schema = T.StructType(clean.schema.fields + [T.StructField("year_month", T.StringType())])
    written = spark.read.schema(schema).parquet(path)
    return written.groupBy("year_month").agg(F.count(F.lit(1)).alias("rows"))


def device_daily_flow(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repaired daily entries and exits per device and day."""
    return published(spark, inputs.device_daily(spark, data_dir), out_dir, "device_daily")


@kept
def device_repair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: emitted days, gap days, carried entries and exits, reversed flag."""
    summary = counters.repair_summary(inputs.device_daily_detail(spark, data_dir))
    return summary


def station_daily_flow(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repaired flows summed per station name and day."""
    return published(spark, inputs.station_daily(spark, data_dir), out_dir, "station_daily", ["station", "date"])


def zone_daily_flow(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Station flows rolled up to the city's zones and days."""
    return published(spark, inputs.zone_daily(spark, data_dir), out_dir, "zone_daily", ["zone", "date"])


def readings_to_zone_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw readings to zone daily traffic, writing every intermediate table.

    Each written stage is read back by the next one, so a lost executor only
    recomputes from the last written table. Loaded line counts are
    reconciled against the input and stored beside the tables.
    """
    out_dir = out_dir or run_dir(spark, "readings_to_zone_daily")
    loaded = load_readings(spark, data_dir, out_dir)
    clean = _clean_and_collisions(spark, loaded, out_dir)
    # The written table is read back without the hashing of the cleaning step, so the repair
    # pass groups it by (device, date) itself.
    device = write_and_read(
        spark, counters.daily_flow(clean, inputs.reversed_devices(spark, data_dir)), f"{out_dir}/device_daily"
    )
    station = write_and_read(spark, zones.station_daily(device), f"{out_dir}/station_daily", ["station", "date"])
    zone = zones.zone_daily(station, inputs.station_zones(spark, data_dir), inputs.city_zones(spark, data_dir))
    return write_and_read(spark, zone, f"{out_dir}/zone_daily", ["zone", "date"])


@kept
def borough_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone flows summed per borough and day."""
    borough = zones.borough_daily(inputs.zone_daily(spark, data_dir), inputs.city_zones(spark, data_dir))
    return borough


@kept
def city_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-wide entries, exits and flow per day."""
    return trends.city_daily(inputs.zone_daily(spark, data_dir))


@kept
def audit_zone_daily(spark: SparkSession, data_dir: str, limit: int = 1_000_000_000) -> DataFrame:
    """Zone days whose daily entries exceed ``limit`` (exits are not tested)."""
    return inputs.zone_daily(spark, data_dir).where(F.col("entries") > limit)


def flow_daily_change(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """City-wide change of total traffic from the previous calendar day, since 2020-01-31."""
    totals = trends.total_flow(inputs.zone_daily(spark, data_dir), [])
    change = trends.day_over_day(totals, "flow", since=trends.CHANGE_SINCE)
    return published(spark, change, out_dir, "daily_change", ["date"])


@kept
def zone_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, change of total traffic from the previous calendar day, since 2020-01-31."""
    totals = trends.total_flow(inputs.zone_daily(spark, data_dir), ["zone"])
    return trends.day_over_day(totals, "flow", keys=["zone"], since=trends.CHANGE_SINCE)


def zone_monthly_mean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean daily traffic per zone and month over the days present, half up to cents."""
    monthly = trends.monthly_mean(inputs.zone_daily(spark, data_dir), "zone")
    return published(spark, monthly, out_dir, "monthly_mean", ["zone", "year_month"])


@kept
def zone_period_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and year, the sum of the rounded March and April means."""
    cents = inputs.zone_period_cents(spark, data_dir)
    total = cents.select("zone", "year", (F.col("total_cents") / 100.0).alias("total"))
    return total


def zone_decrease_rate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per zone, the fraction by which March-April traffic fell from 2019 to 2020."""
    out_dir = out_dir or run_dir(spark, "zone_decrease_rate")
    totals = published(spark, zone_period_total(spark, data_dir), out_dir, "period_total", ["zone", "year"])
    # The totals are whole cents, so they are read back without loss.
    cents = totals.select("zone", "year", F.round(F.col("total") * 100).cast("bigint").alias("total_cents"))
    return published(spark, trends.decrease_rate(cents, "zone"), out_dir, "decrease_rate", ["zone"])


@kept
def station_decrease_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone decrease-rate rules applied per station name."""
    return inputs.station_decrease(spark, data_dir)


@kept
def top_station_falls(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` stations with the largest decrease rate, ties by name."""
    rates = inputs.station_decrease(spark, data_dir).where(F.col("rate").isNotNull())
    top = rates.orderBy(F.col("rate").desc(), F.col("station").asc()).limit(k)
    w = Window.orderBy(F.col("rate").desc(), F.col("station").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "station", "rate")


@kept
def zone_month_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and calendar month, the relative change of mean daily traffic from 2019 to 2020."""
    monthly = trends.monthly_mean(inputs.zone_daily(spark, data_dir), "zone")
    return trends.month_over_year(monthly, "zone")


@kept
def unmapped_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with readings that the zone lookup cannot place, with their traffic."""
    return zones.unmapped_stations(
        inputs.station_daily(spark, data_dir), inputs.station_zones(spark, data_dir), inputs.city_zones(spark, data_dir)
    )

"""Jobs that check incoming readings, and studies of who stopped travelling, when and where.

As every job, each takes the folder of raw tables and, where it has tables to write,
``out_dir`` for them; without one they go to a new folder of the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stilecount.functions.columns import strip
from stilecount.operators import cleaning, counters, gate, intervals, positivity, quality, recovery, zones
from stilecount.operators.cleaning import DEVICE_KEY
from stilecount.plans import inputs
from stilecount.plans.output import kept, published
from stilecount.sources import tables
from stilecount.sources.readings import READING_FIELDS, lost_lines, read_weekly_text
from stilecount.sources.sinks import PLAIN_CSV, write_and_read, write_csv, write_positions, write_table
from stilecount.workspace import run_dir


def _csv(spark: SparkSession, df: DataFrame, path: str, order_by=()) -> DataFrame:
    """Write comma-separated text without a header and read it back, line breaks inside names included."""
    write_csv(df, path, header=False, order_by=order_by)
    return spark.read.schema(df.schema).options(header="false", multiLine="true", **PLAIN_CSV).csv(path)


def weekly_text_to_zone_csv(spark: SparkSession, weekly_files: str, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly text files to zone daily traffic; device, station and zone tables are written as comma-separated text.

    Each table is computed from the one written before it. Blank fields count as missing.
    Stops with an error if a line of the files is not among the rows read.
    """
    out_dir = out_dir or run_dir(spark, "weekly_text_to_zone_csv")
    read = read_weekly_text(spark, weekly_files)
    if lost := lost_lines(spark, weekly_files, read):
        raise ValueError(f"{lost} lines of {weekly_files} were not loaded")
    loaded = read.select("source_file", *(F.nullif(strip(c), F.lit("")).alias(c) for c in READING_FIELDS))
    clean = cleaning.clean_readings(loaded, keep_text_date=True)
    device = _csv(spark, counters.daily_flow(clean, inputs.reversed_devices(spark, data_dir)), f"{out_dir}/device_daily")
    station = _csv(spark, zones.station_daily(device), f"{out_dir}/station_daily")
    zone = zones.zone_daily(station, inputs.station_zones(spark, data_dir), inputs.city_zones(spark, data_dir))
    return _csv(spark, zone, f"{out_dir}/zone_daily", ["zone", "date"])


def published_rate_list(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All published rates in descending text order with their positions; missing and odd ones show at the ends."""
    out_dir = out_dir or run_dir(spark, "published_rate_list")
    rates = quality.sorted_column(inputs.snapshots(spark, data_dir), "perc_pos").select(F.col("value").alias("perc_pos"))
    return write_positions(spark, rates, [F.col("perc_pos").desc_nulls_last()], f"{out_dir}/published_rates")


def readings_quality_gate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Judge every raw reading, write accepted and rejected rows (with the rules they break), and report per weekly file.

    The readings are judged once. ``verdict=accepted`` and ``verdict=rejected`` are the written tables.
    """
    path = f"{out_dir or run_dir(spark, 'readings_quality_gate')}/judged_readings"
    rows = gate.judged(inputs.loaded(spark, data_dir))
    write_table(rows, path, partition_by=["verdict"])
    return gate.report(spark.read.schema(rows.schema).parquet(path))


def zone_new_cases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per zone and day, the new positives and tests behind the published running totals."""
    cases = positivity.new_cases(inputs.snapshots(spark, data_dir))
    return cases if out_dir is None else write_and_read(spark, cases, f"{out_dir}/zone_new_cases", ["zone", "date"])


def station_hour_band_flow(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Traffic per station, month and four-hour band of the day, to show which hours lost riders."""
    bands = intervals.hour_band_flow(inputs.clean(spark, data_dir), inputs.reversed_devices(spark, data_dir))
    return bands if out_dir is None else write_and_read(spark, bands, f"{out_dir}/station_hour_band_flow", ["station", "year_month", "band"])


def device_silence_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Spans of days without readings per device, with what the repair carried across them and what the registers moved."""
    out_dir = out_dir or run_dir(spark, "device_silence_report")
    # Two small readings a device-day are kept, so that cleaning runs once for both sides of the report.
    first = write_and_read(spark, counters.first_two_per_day(inputs.clean_for_repair(spark, data_dir)), f"{out_dir}/first_readings")
    return write_and_read(spark, intervals.silences(first, inputs.reversed_devices(spark, data_dir)), f"{out_dir}/device_silences")


def zone_weekday_recovery(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per zone and weekday, traffic as a share of the same weekday a year before, week by week after the fall."""
    shares = recovery.weekday_recovery(inputs.zone_daily(spark, data_dir))
    return shares if out_dir is None else write_and_read(spark, shares, f"{out_dir}/zone_weekday_recovery", ["zone", "week", "weekday"])


def traffic_case_lag(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Correlation of zone traffic with the positive share of new tests up to three weeks later, per lag in days."""
    lags = recovery.case_lag(inputs.zone_daily(spark, data_dir), positivity.new_cases(inputs.snapshots(spark, data_dir)))
    return lags if out_dir is None else write_and_read(spark, lags, f"{out_dir}/traffic_case_lag", ["lag"])


def income_band_weekly_traffic(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly traffic of five income bands of zones as a share of the year before; written by band and week."""
    out_dir = out_dir or run_dir(spark, "income_band_weekly_traffic")
    weeks = write_and_read(
        spark, recovery.income_weeks(inputs.zone_daily(spark, data_dir), inputs.city_income(spark, data_dir)), f"{out_dir}/zone_weeks")
    return write_and_read(spark, recovery.income_bands(weeks), f"{out_dir}/income_band_weekly_traffic", ["band", "week"])


def find_reversed_devices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Devices that count backwards by their own readings, next to the hand-kept list; writes a new ``reversed_devices``."""
    out_dir = out_dir or run_dir(spark, "find_reversed_devices")
    found = counters.counting_direction(inputs.clean(spark, data_dir), inputs.reversed_devices(spark, data_dir))
    found = published(spark, found, out_dir, "counting_direction")
    write_table(found.where("backwards").select(*DEVICE_KEY), f"{out_dir}/reversed_devices")
    return found


@kept
def carry_over_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the values that the repair carries miss, replayed on days whose flow was measured."""
    return counters.carry_backtest(inputs.device_daily_detail(spark, data_dir))


def station_lookup_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A zone for every station of the readings; writes a new ``station_zones`` and the stations left to place by hand."""
    out_dir = out_dir or run_dir(spark, "station_lookup_refresh")
    responses = tables.read_table(spark, data_dir, tables.GEOCODE_RESPONSES)
    found = zones.refreshed_lookup(
        inputs.clean(spark, data_dir), inputs.station_zones(spark, data_dir), responses, inputs.city_zones(spark, data_dir))
    found = published(spark, found, out_dir, "station_sources")
    write_table(found.where("zone is not null").select("station", F.col("zone").alias("zipcode")), f"{out_dir}/station_zones")
    write_table(found.where("zone is null").select("station", "readings"), f"{out_dir}/stations_without_zone")
    return found


@kept
def station_commute_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a station's rush hours of spring 2019 mark a place of homes or of work, next to its fall in traffic."""
    # An interval reaches into the day before or after its month; other days are dropped at the scan.
    spring = inputs.clean(spark, data_dir).where("date between date'2019-02-28' and date'2019-05-01'")
    bands = intervals.hour_band_flow(spring, inputs.reversed_devices(spark, data_dir))
    return intervals.commute_balance(bands, inputs.station_decrease(spark, data_dir))


@kept
def zone_fall_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each zone's traffic broke down, with its share of the year before on either side."""
    return recovery.fall_date(inputs.zone_daily(spark, data_dir))


@kept
def zone_fall_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's fall in traffic, split into fewer riders and devices that no longer reported."""
    return recovery.fall_by_cause(
        inputs.device_daily(spark, data_dir), inputs.station_zones(spark, data_dir), inputs.city_zones(spark, data_dir))

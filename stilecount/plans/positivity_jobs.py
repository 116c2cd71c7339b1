"""Jobs over the published per-zone test counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stilecount.operators import positivity, zones
from stilecount.plans import inputs
from stilecount.plans.output import kept, published
from stilecount.sources.sinks import write_report
from stilecount.workspace import run_dir


def clean_tests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean test rows: placeholder zones dropped, local date, swapped day undone, exact rate."""
    clean = inputs.clean_tests(spark, data_dir)
    return published(spark, clean, out_dir, "clean_tests")


def city_daily_rate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """City-wide positive count, test count and percent positive per day."""
    rates = positivity.daily_rate(inputs.clean_tests(spark, data_dir)).select("date", "positive", "total", "rate")
    return published(spark, rates, out_dir, "city_daily_rate", ["date"])


def city_rate_change(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Change of the city's percent positive from the previous reported day."""
    rates = positivity.daily_rate(inputs.clean_tests(spark, data_dir))
    change = positivity.rate_change(rates).select("date", "positive", "total", "rate", "change")
    return published(spark, change, out_dir, "city_rate_change", ["date"])


@kept
def zone_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, change of percent positive from the zone's previous reported day."""
    rates = positivity.daily_rate(inputs.clean_tests(spark, data_dir), ["zone"])
    return positivity.rate_change(rates, ["zone"]).select("zone", "date", "positive", "total", "rate", "change")


@kept
def zone_case_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, positive counts summed over every version and date."""
    return positivity.zone_case_total(inputs.clean_tests(spark, data_dir))


def test_zone_coverage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Station lookup entries whose zone has test data."""
    covered = zones.lookup_coverage(inputs.station_zones(spark, data_dir), inputs.clean_tests(spark, data_dir), True)
    write_report(covered, f"{out_dir or run_dir(spark, 'test_zone_coverage')}/test_zone_coverage", ["zone", "station"])
    return covered


@kept
def stations_without_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station lookup entries whose zone has no test data."""
    return zones.lookup_coverage(inputs.station_zones(spark, data_dir), inputs.clean_tests(spark, data_dir), False)


@kept
def zone_flow_vs_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and test day, the day's traffic next to the day's cumulative positives."""
    return positivity.zone_flow_vs_cases(inputs.zone_daily(spark, data_dir), inputs.clean_tests(spark, data_dir))

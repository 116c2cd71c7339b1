"""Jobs relating traffic decrease, positives and income per zone, and the zone lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stilecount.operators import positivity, relation, trends, zones
from stilecount.plans import inputs
from stilecount.plans.flow_jobs import readings_to_zone_daily
from stilecount.plans.output import kept, published
from stilecount.sources import tables
from stilecount.sources.sinks import write_and_read, write_table
from stilecount.workspace import run_dir


def clean_income(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Income rows of the city's zones, ZIPs as padded text."""
    income = inputs.city_income(spark, data_dir)
    return published(spark, income, out_dir, "city_income")


def zone_relation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per zone: summed positives, average income and traffic decrease rate."""
    rel = inputs.zone_relation(spark, data_dir)
    return published(spark, rel, out_dir, "relation")


@kept
def zone_relation_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone relation with positives from each zone's latest version."""
    latest = positivity.latest_positive(inputs.snapshots(spark, data_dir))
    return relation.zone_relation(latest, inputs.city_income(spark, data_dir), inputs.zone_decrease(spark, data_dir))


@kept
def zone_relation_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation across zones of decrease rate with income and with positives."""
    return relation.relation_correlation(inputs.zone_relation(spark, data_dir))


@kept
def relation_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of zone decrease rate on average income and positive total."""
    return relation.relation_linear_fit(inputs.zone_relation(spark, data_dir))


def station_zones_from_geocodes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Station-to-zone lookup built from stored geocoder responses."""
    lookup = zones.zones_from_geocodes(tables.read_table(spark, data_dir, tables.GEOCODE_RESPONSES))
    return published(spark, lookup, out_dir, "geocoded_station_zones")


@kept
def geocode_lookup_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations where the curated lookup and the geocoder-derived lookup disagree."""
    geocoded = zones.zones_from_geocodes(tables.read_table(spark, data_dir, tables.GEOCODE_RESPONSES))
    return zones.lookup_diff(inputs.station_zones(spark, data_dir), geocoded)


def relation_end_to_end(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All raw inputs to the zone relation, writing every intermediate table.

    Traffic: zone daily, monthly mean, period total and decrease rate. Tests:
    clean tests, city daily rate and its change. Income: the city's income
    table. Each stage reads the table the previous stage wrote, so the plan
    of a later stage never replays the whole lineage.
    """
    out = out_dir or run_dir(spark, "relation_end_to_end")
    zone_daily = readings_to_zone_daily(spark, data_dir, out)
    monthly = write_and_read(spark, trends.monthly_mean_cents(zone_daily, "zone"), f"{out}/monthly_mean_cents")
    write_table(trends.monthly_mean(zone_daily, "zone"), f"{out}/monthly_mean", ["zone", "year_month"])
    period = write_and_read(spark, trends.period_total_cents(monthly, "zone"), f"{out}/period_total_cents")
    write_table(
        period.select("zone", "year", (period["total_cents"] / 100.0).alias("total")), f"{out}/period_total", ["zone", "year"]
    )
    decrease = write_and_read(spark, trends.decrease_rate(period, "zone"), f"{out}/decrease_rate", ["zone"])

    tests = write_and_read(spark, positivity.clean_tests(inputs.snapshots(spark, data_dir)), f"{out}/clean_tests")
    rates = positivity.daily_rate(tests)
    write_table(rates.select("date", "positive", "total", "rate"), f"{out}/city_daily_rate", ["date"])
    write_table(
        positivity.rate_change(rates).select("date", "positive", "total", "rate", "change"),
        f"{out}/city_rate_change",
        ["date"],
    )
    income = write_and_read(spark, inputs.city_income(spark, data_dir), f"{out}/city_income")
    rel = relation.zone_relation(positivity.zone_case_total(tests), income, decrease)
    return write_and_read(spark, rel, f"{out}/relation")


"""Shared stages of the jobs, each a lazy DataFrame over the raw tables in ``data_dir``.

Stages compose: ``zone_daily_rows`` is ``load → clean → repair → station →
zone`` as one plan, and Catalyst prunes the columns each stage does not need
right down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stilecount.operators import cleaning, counters, positivity, relation, trends, zones
from stilecount.sources import tables
from stilecount.sources.readings import load_readings


def raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.READINGS)


def loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_readings(raw_readings(spark, data_dir))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_readings(loaded(spark, data_dir))


def reversed_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.REVERSED_DEVICES)


def station_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.STATION_ZONES)


def city_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.CITY_ZONES)


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.TEST_SNAPSHOTS)


def clean_for_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    # Clean readings that keep the reading-date text the cleaning exchange hashed on.
    return cleaning.clean_readings(loaded(spark, data_dir), keep_text_date=True)


def device_daily_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return counters.daily_flow_detail(clean_for_repair(spark, data_dir), reversed_devices(spark, data_dir))


def device_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return counters.daily_flow(clean_for_repair(spark, data_dir), reversed_devices(spark, data_dir))


def station_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.station_daily(device_daily(spark, data_dir))


def zone_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    # Device flows roll up straight to zones: the same sums as through stations, one shuffle fewer.
    return zones.zone_daily(device_daily(spark, data_dir), station_zones(spark, data_dir), city_zones(spark, data_dir))


def zone_monthly_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_mean_cents(zone_daily(spark, data_dir), "zone")


def zone_period_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.period_total_cents(zone_monthly_cents(spark, data_dir), "zone")


def zone_decrease(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.decrease_rate(zone_period_cents(spark, data_dir), "zone")


def station_decrease(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = trends.monthly_mean_cents(station_daily(spark, data_dir), "station")
    return trends.decrease_rate(trends.period_total_cents(monthly, "station"), "station")


def clean_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return positivity.clean_tests(snapshots(spark, data_dir))


def city_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return relation.clean_income(tables.read_table(spark, data_dir, tables.ZIP_INCOME), city_zones(spark, data_dir))


def zone_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    return relation.zone_relation(
        positivity.zone_case_total(clean_tests(spark, data_dir)),
        city_income(spark, data_dir),
        zone_decrease(spark, data_dir),
    )

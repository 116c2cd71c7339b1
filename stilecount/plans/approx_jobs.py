"""Sketch-style summaries: device counts, busiest stations and flow quantiles.

Where an exact answer costs no more than a sketch that meets the stated
error, the exact answer is computed:

* distinct devices per station-day are counted with two partial
  aggregations (device-day, then station-day). A HyperLogLog sketch precise
  enough to be exact below ten devices would need thousands of registers per
  station-day, far more state than the device-days themselves.
* station totals are one partial aggregation, a few hundred rows, and the
  top ten is a partial top-k.
* zone quantiles use ``percentile_approx``, whose per-group sketch merges
  map-side and bounds the rank error by ``1 / accuracy`` of the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stilecount.plans import inputs
from stilecount.plans.output import kept

# Relative rank error of the quantile sketch is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def station_daily_devices(clean: DataFrame) -> DataFrame:
    """Distinct reporting devices (unit, scp, linename) per station and reading date."""
    device_days = clean.select("station", "date", "unit", "scp", "linename").distinct()
    return device_days.groupBy("station", "date").agg(F.count(F.lit(1)).alias("devices"))


def top_stations(station_daily_rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations with the most entries + exits over all dates, ranked 1..k."""
    totals = station_daily_rows.groupBy("station").agg(
        F.sum(F.col("entries") + F.col("exits")).cast("bigint").alias("flow")
    )
    order = [F.col("flow").desc(), F.col("station").asc_nulls_first()]
    top = totals.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "station", "flow")


def zone_flow_quantiles(zone_daily_rows: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per zone: number of days, and approximate median and 90th percentile of daily flow."""
    flow = (F.col("entries") + F.col("exits")).cast("bigint")
    q = F.percentile_approx(flow, [0.5, 0.9], accuracy)
    stats = zone_daily_rows.groupBy("zone").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return stats.select(
        "zone", "n", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90")
    )


@kept
def approx_station_daily_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct reporting devices per station and day."""
    return station_daily_devices(inputs.clean(spark, data_dir))


@kept
def approx_top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest stations by total traffic over the whole span."""
    return top_stations(inputs.station_daily(spark, data_dir))


@kept
def approx_zone_flow_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of each zone's daily traffic."""
    return zone_flow_quantiles(inputs.zone_daily(spark, data_dir))

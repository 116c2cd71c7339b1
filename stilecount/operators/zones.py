"""Station and zone roll-ups, and the station-to-zone lookups.

Zones are 5-character postal codes kept as text, so leading zeros survive.
The lookups (stations of one city, its zone allow-list) are dimension tables
of a few hundred rows; the planner broadcasts them by their measured size,
so the large daily tables are never shuffled to meet them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Suffix the geocoder requests append to a station name.
ADDRESS_SUFFIX = " Station, Harbor City, HC"

# Shape of a stored geocoder answer: a JSON array of results.
GEOCODE_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField(
                "address_components",
                T.ArrayType(
                    T.StructType(
                        [
                            T.StructField("long_name", T.StringType()),
                            T.StructField("short_name", T.StringType()),
                            T.StructField("types", T.ArrayType(T.StringType())),
                        ]
                    )
                ),
            ),
            T.StructField("formatted_address", T.StringType()),
            T.StructField("place_id", T.StringType()),
        ]
    )
)


def station_daily(device_daily: DataFrame) -> DataFrame:
    """Sum device flows per exact station name and day; same-named complexes merge.

    Partial aggregation before the exchange keeps a station that holds a large
    share of all devices from concentrating raw rows in one task.
    """
    return device_daily.groupBy("station", "date").agg(
        F.sum("entries").cast("bigint").alias("entries"), F.sum("exits").cast("bigint").alias("exits")
    )


def city_lookup(station_zones: DataFrame, city_zones: DataFrame) -> DataFrame:
    """Station to zone, restricted to the city's zone allow-list (exact text)."""
    allowed = city_zones.select(F.col("zone").alias("zipcode"))
    return station_zones.select("station", "zipcode").join(allowed, "zipcode", "left_semi").select(
        "station", F.col("zipcode").alias("zone")
    )


def zone_daily(station_daily_rows: DataFrame, station_zones: DataFrame, city_zones: DataFrame) -> DataFrame:
    """Sum station flows per allowed zone and day; unmapped stations drop out.

    Sums are associative, so device flows can be passed in place of station
    flows: the result is the same and the plan has one aggregation less.
    """
    lookup = city_lookup(station_zones, city_zones)
    return (
        station_daily_rows.join(lookup, "station", "inner")
        .groupBy("zone", "date")
        .agg(F.sum("entries").cast("bigint").alias("entries"), F.sum("exits").cast("bigint").alias("exits"))
    )


def borough_daily(zone_daily_rows: DataFrame, city_zones: DataFrame) -> DataFrame:
    """Sum zone flows per borough and day."""
    boroughs = city_zones.select("zone", "borough")
    return (
        zone_daily_rows.join(boroughs, "zone", "inner")
        .groupBy("borough", "date")
        .agg(F.sum("entries").cast("bigint").alias("entries"), F.sum("exits").cast("bigint").alias("exits"))
    )


def geocode_requests(clean: DataFrame, suffix: str = ADDRESS_SUFFIX) -> DataFrame:
    """One geocoder address per distinct non-NULL station name, name kept as it is."""
    stations = clean.select("station").where(F.col("station").isNotNull()).distinct()
    return stations.select("station", F.concat(F.col("station"), F.lit(suffix)).alias("address"))


def _last_postal(parsed: Column) -> Column:
    """The last component of an answer's first result, if its types are exactly ``["postal_code"]``; else NULL."""
    components = F.get(parsed, 0).getField("address_components")
    last = F.get(components, F.size(components) - 1)
    return F.when(last.getField("types") == F.array(F.lit("postal_code")), last.getField("long_name"))


def _any_postal(parsed: Column) -> Column:
    """The first named component of an answer, over all its results, that has ``postal_code`` among its types."""
    named = F.transform(parsed, lambda result: F.filter(
        result.getField("address_components"),
        lambda c: F.array_contains(c.getField("types"), "postal_code") & c.getField("long_name").isNotNull(),
    ))
    first = F.filter(named, lambda found: F.size(found) > 0)
    return F.get(F.get(first, 0), 0).getField("long_name")


def refreshed_lookup(clean: DataFrame, station_zones: DataFrame, responses: DataFrame, city_zones: DataFrame) -> DataFrame:
    """A zone for every station of the readings, with its ``source`` and the station's number of readings.

    The curated lookup comes first (``lookup``), then the strict reading of the stored
    geocoder answer (``geocoder``), then any postal code in that answer (``component``).
    A station that none of them places has a NULL zone and the source ``none``.
    """
    stations = clean.where("station is not null").groupBy("station").agg(F.count(F.lit(1)).alias("readings"))
    curated = station_zones.groupBy("station").agg(F.min_by("zipcode", "idx").alias("lookup"))
    parsed = responses.select("address", F.from_json("response", GEOCODE_SCHEMA).alias("answer"))
    answers = parsed.select("address", _last_postal(F.col("answer")).alias("geocoder"), _any_postal(F.col("answer")).alias("component"))
    asked = stations.withColumn("address", F.concat("station", F.lit(ADDRESS_SUFFIX)))
    found = asked.join(curated, "station", "left").join(answers, "address", "left")
    sources = ("lookup", "geocoder", "component")
    source = F.coalesce(*(F.when(F.col(c).isNotNull(), F.lit(c)) for c in sources), F.lit("none"))
    placed = found.select("station", F.coalesce(*sources).alias("zone"), source.alias("source"), "readings")
    listed = city_zones.select("zone", F.lit(True).alias("listed")).distinct()
    return placed.join(listed, "zone", "left").select("station", "zone", "source", F.coalesce("listed", F.lit(False)).alias("in_city"), "readings")


def zones_from_geocodes(responses: DataFrame) -> DataFrame:
    """Station to zone from stored geocoder answers.

    The zone is the last address component of the first result, taken only
    when that component's types are exactly ``["postal_code"]``. Failed,
    unparsable or empty answers, and any other last type, give no row.
    """
    parsed = F.from_json(F.col("response"), GEOCODE_SCHEMA)
    components = F.get(parsed, 0).getField("address_components")
    last = F.get(components, F.size(components) - 1)
    station = F.regexp_replace(F.substring_index(F.col("address"), ",", 1), " Station$", "")
    rows = responses.select(
        station.alias("station"),
        last.getField("long_name").alias("zipcode"),
        last.getField("types").alias("_types"),
    )
    postal_only = F.coalesce(F.col("_types") == F.array(F.lit("postal_code")), F.lit(False))
    return rows.where(postal_only).select("station", "zipcode")


def lookup_diff(station_zones: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Stations whose curated zone and geocoded zone differ (a missing side is NULL)."""
    curated = station_zones.select("station", F.col("zipcode").alias("lookup_zone"))
    derived = geocoded.select("station", F.col("zipcode").alias("geocode_zone"))
    both = curated.join(derived, "station", "full_outer")
    return both.where(~F.col("lookup_zone").eqNullSafe(F.col("geocode_zone"))).select(
        "station", "lookup_zone", "geocode_zone"
    )


def unmapped_stations(station_daily_rows: DataFrame, station_zones: DataFrame, city_zones: DataFrame) -> DataFrame:
    """Stations the zone lookup cannot place, with their total traffic and day count.

    ``reason`` is ``no_zone`` when the name has no lookup row and ``outside``
    when its zone is not on the city's allow-list.
    """
    totals = station_daily_rows.groupBy("station").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("entries").cast("bigint").alias("entries"),
        F.sum("exits").cast("bigint").alias("exits"),
    )
    lookup = station_zones.select("station", "zipcode", F.lit(True).alias("_listed"))
    allowed = city_zones.select(F.col("zone").alias("zipcode"), F.lit(True).alias("_allowed"))
    placed = totals.join(lookup, "station", "left").join(allowed, "zipcode", "left")
    reason = F.when(F.col("_listed").isNull(), F.lit("no_zone")).when(F.col("_allowed").isNull(), F.lit("outside"))
    return (
        placed.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("station", "reason", "days", "entries", "exits")
    )


def lookup_coverage(station_zones: DataFrame, clean_tests_rows: DataFrame, matched: bool = True) -> DataFrame:
    """Distinct (zone, station) lookup entries whose zone has (or, unmatched, lacks) test data."""
    entries = station_zones.select(F.col("zipcode").alias("zone"), "station").distinct()
    tested = clean_tests_rows.select("zone").where(F.col("zone").isNotNull()).distinct()
    return entries.join(tested, "zone", "left_semi" if matched else "left_anti")

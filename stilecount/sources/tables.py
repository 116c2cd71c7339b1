"""Named input tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The raw inputs the jobs read, by table name.
READINGS = "turnstile_readings"
REVERSED_DEVICES = "reversed_devices"
STATION_ZONES = "station_zones"
GEOCODE_RESPONSES = "geocode_responses"
CITY_ZONES = "city_zones"
TEST_SNAPSHOTS = "test_snapshots"
ZIP_INCOME = "zip_income"


_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType()}


def _schema(fields: str) -> T.StructType:
    """A schema from ``"name type, name type"`` text, built without a running session."""
    pairs = [f.strip().split(" ") for f in fields.split(",")]
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in pairs])


# Declared schemas of the raw tables: reading them needs no schema inference pass over file footers.
SCHEMAS = {
    READINGS: _schema(
        "source_file string, ca string, unit string, scp string, station string, linename string, "
        "division string, read_date string, read_time string, audit_desc string, entries string, exits string"
    ),
    REVERSED_DEVICES: _schema("unit string, scp string, station string, linename string"),
    STATION_ZONES: _schema("idx bigint, station string, zipcode string"),
    GEOCODE_RESPONSES: _schema("address string, response string"),
    CITY_ZONES: _schema("zone string, borough string"),
    TEST_SNAPSHOTS: _schema("snapshot_ts string, modzcta string, positive bigint, total bigint, perc_pos string"),
    ZIP_INCOME: _schema(
        "state string, zipcode bigint, num_returns bigint, agi_total double, income_total double, "
        "taxable_total double, avg_taxable double, avg_income double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``) with its declared schema."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")

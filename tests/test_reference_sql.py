"""Every job with reference SQL returns what the SQL states, on the small and the odd tables."""

import pytest

from stilecount.plans.catalog import JOBS
from stilecount.plans.reference_sql import reference_sql
from tests.compare import diff, duckdb_rows, spark_rows

SQL = reference_sql()
# The odd tables (NULLs, repeated rows and keys) run through the jobs that decide row identity.
ODD = [
    "clean_readings", "reading_key_collisions", "reading_collision_rows", "device_daily_flow",
    "device_repair_summary", "zone_daily_flow", "zone_decrease_rate", "clean_tests", "clean_income",
    "zone_relation", "counter_extremes", "late_reading_report", "geocode_lookup_diff",
]


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, small_dir, name):
    result = spark_rows(JOBS[name](spark, small_dir))
    assert diff(result, duckdb_rows(small_dir, SQL[name])) is None


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    result = spark_rows(JOBS[name](spark, odd_dir))
    assert diff(result, duckdb_rows(odd_dir, SQL[name])) is None

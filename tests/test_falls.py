"""Who counts backwards, which zones fell and when, and station clusters, on small rows made up for the tests."""

import datetime as dt
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from stilecount.operators import counters, recovery, zones
from stilecount.plans import model_jobs
from stilecount.plans.study_sql import SHIFTS_BY_STATION
from tests.compare import diff, duckdb_rows, spark_rows

DEVICES = "unit string, scp string, station string, linename string"
READINGS = f"{DEVICES}, date date, time string, entries long, exits long"
FLOWS = "zone string, date date, entries long, exits long"
DAY = dt.timedelta(1)


def test_direction_counts_steps_inside_and_between_days(spark):
    first = dt.date(2019, 1, 1)
    rows = [("R", None, "S", "1", first + i // 2 * DAY, f"{i % 2 * 12:02d}:00:00", 1000 - i, None) for i in range(6)]
    rows += [("R", "0", "S", "1", first + i * DAY, "00:00:00", 100 * i, 50_000 * i) for i in range(3)]
    rows += [("R", "1", "S", "1", None, "00:00:00", 5, 5), ("R", "1", "S", "1", first, "00:00:00", 4, 6), ("R", "1", "S", "1", first + DAY, None, 3, 7)]
    listed = spark.createDataFrame([("R", "1", "S", "1"), ("gone", "0", "S", "1")], DEVICES)
    found = counters.counting_direction(spark.createDataFrame(rows, READINGS), listed).collect()
    assert {(r["unit"], r["scp"]): tuple(r)[4:] for r in found} == {
        ("R", None): (False, True, 0, 5), ("R", "1"): (True, None, 1, 1), ("gone", "0"): (True, None, 0, 0)}


def _shares(spark, shares):
    """Zone days whose flow is the given share, in hundredths, of that of the year before."""
    first = dt.date(2019, 3, 1)
    rows = [(zone, first + i * DAY, 100, 0) for zone, some in shares.items() for i in range(len(some))]
    rows += [(zone, first + (364 + i) * DAY, 0, x) for zone, some in shares.items() for i, x in enumerate(some)]
    return spark.createDataFrame(rows, FLOWS)


def test_fall_dates(spark):
    pick = random.Random(5)
    shares = {"flat": [37] * 20, "short": [90] * 7 + [10] * 6, "rise": [10] * 9 + [90] * 9, "step": [90] * 9 + [10] * 9,
              "tie": [80] * 7 + [45] + [10] * 7, "noise": [pick.randrange(100) for _ in range(40)]}
    found = {r["zone"]: r for r in recovery.fall_date(_shares(spark, shares)).collect()}
    assert set(found) == set(shares) - {"short"}
    for zone, row in found.items():
        best = None
        for i in range(7, len(shares[zone]) - 6):
            parts = shares[zone][:i], shares[zone][i:]
            means = [sum(p) / len(p) for p in parts]
            cost = round(sum((x - m) ** 2 for p, m in zip(parts, means) for x in p), 6)
            if means[1] < means[0] and (best is None or cost < best[0]):
                best = cost, dt.date(2020, 2, 28) + i * DAY, means[0] / 100, means[1] / 100
        assert row["fall_date"] == (best and best[1])
        assert best is None or (row["share_before"], row["share_after"]) == pytest.approx(best[2:])


def test_a_device_that_stops_is_lost_and_not_a_fall_of_riders(spark):
    now, then = dt.date(2020, 4, 1), dt.date(2020, 4, 1) - 364 * DAY
    rows = [("R", None, "S", "1", then, 60, 40), ("R", None, "S", "1", now, 30, 20), ("R", "2", "S", "1", then, 100, 0), ("R", "3", "T", "1", now, 7, 0)]
    places = spark.createDataFrame([(0, "S", "10001"), (1, "T", "10002")], "idx long, station string, zipcode string")
    city = spark.createDataFrame([("10001", "b"), ("10002", "b")], "zone string, borough string")
    found = recovery.fall_by_cause(spark.createDataFrame(rows, f"{DEVICES}, date date, entries long, exits long"), places, city).orderBy("zone")
    assert [tuple(r) for r in found.collect()] == [("10001", 100, 50, 100, 0, 0.75, 0.5), ("10002", 0, 0, 0, 7, None, None)]


def test_each_source_of_a_zone(spark):
    part = '{"long_name": %s, "types": ["%s"]}'
    answers = {"B": [[part % ('"1"', "route"), part % ('"10002"', "postal_code")]],
               "C": [[part % ("null", "postal_code")], [part % ('"10003"', "postal_code"), part % ('"9"', "route")]], "D": []}
    rows = [(f"{name} Station, Harbor City, HC", "[%s]" % ", ".join('{"address_components": [%s]}' % ", ".join(r) for r in some)) for name, some in answers.items()]
    rows += [("E Station, Harbor City, HC", None), ("F Station, Harbor City, HC", "[{")]
    found = zones.refreshed_lookup(
        spark.createDataFrame([(s,) for s in "AABCDEF"] + [(None,)], "station string"),
        spark.createDataFrame([(3, "A", "10009"), (1, "A", "10001")], "idx long, station string, zipcode string"),
        spark.createDataFrame(rows, "address string, response string"), spark.createDataFrame([("10001",), ("10003",)], "zone string"))
    assert sorted(map(tuple, found.collect())) == [
        ("A", "10001", "lookup", True, 2), ("B", "10002", "geocoder", False, 1), ("C", "10003", "component", True, 1),
        *((s, None, "none", False, 1) for s in "DEF")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_station_shifts_match_reference_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    found = model_jobs.station_flow_clusters(spark, data_dir)
    assert diff(spark_rows(found.drop("cluster")), duckdb_rows(data_dir, SHIFTS_BY_STATION)) is None


def _cost(groups):
    return sum((x - sum(column) / len(column)) ** 2 for group in groups if group for column in zip(*group) for x in column)


def test_clusters_cost_little_more_than_the_best(spark):
    pick = random.Random(3)
    points = [[pick.random(), pick.random()] for _ in range(8)]
    rows = spark.createDataFrame([(p,) for p in [*points, [None, 1.0], None]], "v array<double>")
    found = model_jobs.least_cost_clusters(rows, "v", k=3).collect()
    assert sum(r["cluster"] is None for r in found) == 2 and len(found) == 10
    own = _cost([[r["v"] for r in found if r["cluster"] == c] for c in range(3)])
    best = min(_cost([[p for p, c in zip(points, labels) if c == g] for g in range(3)]) for labels in itertools.product(range(3), repeat=8))
    assert own <= 1.5 * best
    same = model_jobs.least_cost_clusters(rows.where("v[0] is not null").select(F.array(F.lit(1.0)).alias("v")), "v").collect()
    assert {r["cluster"] for r in same} == {0}

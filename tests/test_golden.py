"""Hand-traced cases: small invented rows whose right answers were worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stilecount.operators import cleaning, counters, positivity, relation, trends, zones
from stilecount.sources.readings import load_readings, read_weekly_files

D = dt.date


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*(order or df.columns)).collect()]


def test_weekly_files_keep_headers_and_strip(spark, scratch_dir):
    # Made-up weekly files: headers repeat, one line has no unit, lines carry trailing spaces.
    header = "C/A,UNIT,SCP,STATION,LINENAME,DIVISION,DATE,TIME,DESC,ENTRIES,EXITS   "
    first = [header, "X001,U001,00-00-00,ALPHA,6,IRT,12/29/2018,03:00:00,REGULAR,0000001000,0000000000   "]
    second = [
        header,
        "X002,U002,00-00-0B,BETA,NQ,BMT,01/05/2019,07:00:00,RECOVR AUD,3000000000,0000000012   ",
        "X003,,00-00-01,GAMMA,A,IND,01/05/2019,07:00:00,REGULAR,0000000001,0000000001\t ",
    ]
    for name, lines in (("turnstile_190105.txt", first), ("turnstile_190112.txt", second)):
        with open(f"{scratch_dir}/{name}", "w") as f:
            f.write("\n".join(lines) + "\n")
    loaded = load_readings(read_weekly_files(spark, scratch_dir))
    assert loaded.count() == 5
    assert loaded.where(F.col("unit") == "UNIT").count() == 2
    readings = loaded.where(F.col("unit").isNull() | (F.col("unit") != "UNIT"))
    assert sorted(r.exits for r in readings.collect()) == [
        "0000000000", "0000000001", "0000000012"]
    clean = cleaning.clean_readings(loaded)
    assert rows(clean.select("station", "entries", "exits"), "station") == [
        ("ALPHA", 1000, 0), ("BETA", 3000000000, 12)]


def test_collisions(spark):
    # key: (unit, station, scp, read_date, read_time); k1..k6 per the collision rules, plus a NULL key.
    data = []
    cases = {
        "k1": [("REGULAR", "1"), ("RECOVR AUD", "2")],
        "k2": [("RECOVR AUD", "3")],
        "k3": [("RECOVR AUD", "4"), ("RECOVR AUD", "5")],
        "k4": [("REGULAR", "6"), ("REGULAR", "6")],
        "k5": [("REGULAR", "7"), ("REGULAR", "8")],
        "k6": [("RECOVR AUD", "9"), ("RECOVR AUD", "9")],
    }
    for key, entries in cases.items():
        for desc, e in entries:
            data.append(("U", "S", key, "L", "01/01/2019", "00:00:00", desc, e, "0"))
    data.append(("U", "S", "k7", "L", None, "00:00:00", "REGULAR", "10", "0"))
    data.append(("U", "S", "k7", "L", None, "00:00:00", "RECOVR AUD", "11", "0"))
    df = spark.createDataFrame(data, "unit string, station string, scp string, linename string, read_date string, "
                                     "read_time string, audit_desc string, entries string, exits string")
    resolved = cleaning.resolve_collisions(df)
    got = sorted((r.scp, int(r.entries)) for r in resolved.collect())
    assert got == [("k1", 1), ("k2", 3), ("k4", 6), ("k5", 7), ("k5", 8), ("k7", 10), ("k7", 11)]
    counts = {r.scp: r.collision_count for r in cleaning.key_collisions(df).collect()}
    assert counts == {"k1": 2, "k3": 2, "k4": 2, "k5": 2, "k6": 2, "k7": 2}
    assert cleaning.collision_rows(df).where(F.col("scp") == "k7").count() == 0
    assert cleaning.collision_rows(df).count() == 10


def test_marked_collisions_keep_every_copy(spark):
    # Made-up readings: one line 2500 times, an audit of its key, a lone reading and two without a time.
    def rows(time, desc, entries, times):
        one = spark.range(times).select(*(F.lit(v).cast("string").alias(c) for c, v in zip(
            cleaning.READING_COLUMNS, ("R1", "00", "ALPHA", "1", "01/02/2019", time, desc, entries, "5"), strict=True)))
        return one

    df = rows("00:00:00", "REGULAR", "1", 2500).union(rows("00:00:00", "RECOVR AUD", "2", 1))
    df = df.union(rows("04:00:00", "REGULAR", "3", 1)).union(rows(None, "REGULAR", "4", 2))
    marked = cleaning.mark_collisions(df)
    assert sorted(r.copies for r in marked.collect()) == [1, 1, 2, 2500]
    found = cleaning.marked_collision_rows(marked).groupBy(*cleaning.READING_COLUMNS).count()
    expected = cleaning.collision_rows(df).groupBy(*cleaning.READING_COLUMNS).count()
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    assert found.agg(F.sum("count")).first()[0] == 2501


FLOW_ROWS = """A,2018-12-29,03:00:00,1000,500
A,2018-12-29,07:00:00,1010,505
A,2018-12-30,03:00:00,1100,550
A,2018-12-30,07:00:00,1150,570
A,2018-12-31,03:00:00,1300,650
A,2019-01-01,03:00:00,20,770
A,2019-01-02,03:00:00,40020,40771
A,2019-01-05,03:00:00,40500,41000
A,2019-01-06,03:00:00,40530,41000
B,2019-02-01,03:00:00,10,10
B,2019-02-01,07:00:00,50,40
B,2019-02-02,03:00:00,5,100
B,2019-02-03,03:00:00,75,130
C,2018-12-29,03:00:00,900000,800000
C,2018-12-30,03:00:00,899900,799950
C,2018-12-31,03:00:00,899600,799800
C,2019-01-01,03:00:00,800000,799810
D,2019-03-01,03:00:00,7,7"""


def flow_input(spark):
    data = []
    for line in FLOW_ROWS.splitlines():
        dev, date, time, e, x = line.split(",")
        data.append(("U", "00-00-00", dev, "1", D.fromisoformat(date), time, "REGULAR", int(e), int(x)))
    return spark.createDataFrame(
        data, "unit string, scp string, station string, linename string, date date, time string, desc string, "
              "entries bigint, exits bigint")


def test_daily_flow_repairs(spark):
    clean = flow_input(spark)
    reversed_devices = spark.createDataFrame([("U", "00-00-00", "C", "1")], "unit string, scp string, station string, linename string")
    out = counters.daily_flow(clean, reversed_devices)
    got = rows(out.select("station", "date", "entries", "exits"), "station", "date")
    assert got == [
        ("A", D(2018, 12, 30), 200, 100),
        ("A", D(2018, 12, 31), 200, 120),
        ("A", D(2019, 1, 1), 40000, 120),
        ("A", D(2019, 1, 2), 40000, 120),
        ("A", D(2019, 1, 5), 30, 0),
        ("B", D(2019, 2, 1), 0, 60),
        ("B", D(2019, 2, 2), 70, 30),
        ("C", D(2018, 12, 30), 300, 150),
        ("C", D(2018, 12, 31), 300, 10),
    ]
    summary = {r.station: r for r in counters.repair_summary(counters.daily_flow_detail(clean, reversed_devices)).collect()}
    assert (summary["A"].days, summary["A"].gap_days, summary["A"].carried_entries, summary["A"].carried_exits) == (5, 1, 1, 1)
    assert summary["C"].reversed and not summary["A"].reversed
    assert "D" not in summary


def test_daily_flow_resumes_from_a_stored_day(spark):
    clean = flow_input(spark).where(F.col("station") == "A")
    none = spark.createDataFrame([], "unit string, scp string, station string, linename string")
    full = counters.daily_flow(clean, none)
    starts = spark.createDataFrame(
        [("U", "00-00-00", "A", "1", D(2019, 1, 1), 200, 120)],
        "unit string, scp string, station string, linename string, start_date date, carry_entries bigint, carry_exits bigint")
    resumed = counters.daily_flow(clean, none, starts=starts)
    assert rows(resumed, "date") == [r for r in rows(full, "date") if r[4] >= D(2019, 1, 1)]


def station_daily_rows(spark):
    data = """ALPHA,2019-03-01,100,80
BETA,2019-03-01,20,0
ALPHA,2019-03-02,60,40
ALPHA,2019-04-01,150,100
ALPHA,2020-01-30,9,9
ALPHA,2020-01-31,70,50
ALPHA,2020-02-01,50,40
ALPHA,2020-03-01,50,30
GAMMA,2020-03-02,10,5
ALPHA,2020-04-01,15,5
DELTA,2020-04-01,7,7
OMEGA,2020-04-01,8,8"""
    parsed = [(s, D.fromisoformat(d), int(e), int(x)) for s, d, e, x in (l.split(",") for l in data.splitlines())]
    return spark.createDataFrame(parsed, "station string, date date, entries bigint, exits bigint")


def lookups(spark):
    station_zones = spark.createDataFrame(
        [(0, "ALPHA", "10001"), (1, "BETA", "10001"), (2, "GAMMA", "11201"), (3, "DELTA", "07114")],
        "idx bigint, station string, zipcode string")
    city = spark.createDataFrame([("10001", "NORTH"), ("11201", "SOUTH")], "zone string, borough string")
    return station_zones, city


def test_zone_trends(spark):
    station_zones, city = lookups(spark)
    zd = zones.zone_daily(station_daily_rows(spark), station_zones, city)
    assert zd.count() == 9
    assert rows(zd.where(F.col("date") == D(2019, 3, 1))) == [("10001", D(2019, 3, 1), 120, 80)]
    totals = trends.total_flow(zd, [])
    change = trends.day_over_day(totals, "flow", since=trends.CHANGE_SINCE)
    assert rows(change, "date") == [(D(2020, 2, 1), -30), (D(2020, 3, 2), -65)]
    monthly = trends.monthly_mean_cents(zd)
    means = {(r.zone, r.year_month): r.total_cents for r in monthly.collect()}
    assert means == {("10001", "2019-03"): 15000, ("10001", "2019-04"): 25000, ("10001", "2020-01"): 6900,
                     ("10001", "2020-02"): 9000, ("10001", "2020-03"): 8000, ("10001", "2020-04"): 2000,
                     ("11201", "2020-03"): 1500}
    period = trends.period_total_cents(monthly)
    assert {(r.zone, r.year): r.total_cents for r in period.collect()} == {
        ("10001", "2019"): 40000, ("10001", "2020"): 10000, ("11201", "2020"): 1500}
    assert rows(trends.decrease_rate(period)) == [("10001", 0.75)]


SNAPSHOTS = [
    ("2020-04-01T21:00:00-04:00", "10001", 10, 40, None),
    ("2020-04-01T21:00:00-04:00", "11201", 30, 60, None),
    ("2020-04-01T21:00:00-04:00", "NA", 5, 6, None),
    ("2020-04-25T17:00:00-04:00", "10001", 20, 60, "33.33"),
    ("2020-04-25T17:00:00-04:00", "11201", 40, 140, "28.57"),
    ("2020-04-25T17:00:00-04:00", "99999", 1, 2, "50"),
    ("2020-04-26T17:00:00-04:00", "10001", 100, 25, "400"),
    ("2020-04-26T17:00:00-04:00", "11201", 150, 55, "272.73"),
]
SNAPSHOT_SCHEMA = "snapshot_ts string, modzcta string, positive bigint, total bigint, perc_pos string"


@pytest.mark.parametrize("zone_name", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_test_counts(spark, zone_name):
    spark.conf.set("spark.sql.session.timeZone", zone_name)
    try:
        snaps = spark.createDataFrame(SNAPSHOTS, SNAPSHOT_SCHEMA)
        clean = positivity.clean_tests(snaps)
        got = rows(clean, "date", "zone")
        assert got[0] == (D(2020, 4, 1), "10001", 10, 40, 25.0)
        assert (D(2020, 4, 26), "11201", 55, 150, 36.67) in got
        city = positivity.rate_change(positivity.daily_rate(clean))
        assert rows(city.select("date", "positive", "total", "rate", "change"), "date") == [
            (D(2020, 4, 1), 40, 100, 40.0, 0.0),
            (D(2020, 4, 25), 60, 200, 30.0, -10.0),
            (D(2020, 4, 26), 80, 250, 32.0, 2.0),
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_relation(spark):
    station_zones, city = lookups(spark)
    zd = zones.zone_daily(station_daily_rows(spark), station_zones, city)
    decrease = trends.decrease_rate(trends.period_total_cents(trends.monthly_mean_cents(zd)))
    snaps = spark.createDataFrame(SNAPSHOTS, SNAPSHOT_SCHEMA)
    income_raw = spark.createDataFrame(
        [("NY", 10001, 1, 1.0, 1.0, 1.0, None, 150.5), ("NY", 11201, 1, 1.0, 1.0, 1.0, None, 90.25),
         ("NJ", 7114, 1, 1.0, 1.0, 1.0, None, 30.0)],
        "state string, zipcode bigint, num_returns bigint, agi_total double, income_total double, "
        "taxable_total double, avg_taxable double, avg_income double")
    income = relation.clean_income(income_raw, city)
    assert sorted(r.zipcode for r in income.collect()) == ["10001", "11201"]
    rel = relation.zone_relation(positivity.zone_case_total(positivity.clean_tests(snaps)), income, decrease)
    assert rows(rel) == [("10001", 55, 150.5, 0.75)]
    latest = relation.zone_relation(positivity.latest_positive(snaps), income, decrease)
    assert rows(latest) == [("10001", 25, 150.5, 0.75)]
    covered = zones.lookup_coverage(station_zones, positivity.clean_tests(snaps), True)
    assert sorted(r.station for r in covered.collect()) == ["ALPHA", "BETA", "GAMMA"]
    assert [r.station for r in zones.lookup_coverage(station_zones, positivity.clean_tests(snaps), False).collect()] == ["DELTA"]


def test_geocoded_zones(spark):
    alpha = ('[{"address_components":[{"long_name":"NY","types":["locality"]},'
             '{"long_name":"10001","types":["postal_code"]}]}]')
    beta = ('[{"address_components":[{"long_name":"10001","types":["postal_code"]},'
            '{"long_name":"1234","types":["postal_code_suffix"]}]}]')
    data = [
        ("ALPHA Station, Harbor City, HC", alpha),
        ("BETA Station, Harbor City, HC", beta),
        ("OMEGA Station, Harbor City, HC", "[]"),
        ("NULL Station, Harbor City, HC", None),
        ("BAD Station, Harbor City, HC", "not json"),
    ]
    df = spark.createDataFrame(data, "address string, response string")
    assert rows(zones.zones_from_geocodes(df)) == [("ALPHA", "10001")]

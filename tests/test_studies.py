"""The gate, text route and studies against reference SQL, and on small made-up rows."""

import datetime as dt
import os

import pytest

from stilecount.operators import intervals, positivity, recovery
from stilecount.plans import model_jobs, study_jobs
from stilecount.plans.reference_sql import ZONE_DAILY_FLOW_SQL
from stilecount.plans.study_sql import study_sql
from stilecount.sources.sinks import PLAIN_CSV, write_positions
from tests.compare import diff, duckdb_rows, spark_rows

SQL = study_sql()
DEVICES = "unit string, scp string, station string, linename string"
READINGS = f"{DEVICES}, date date, time string, entries long, exits long"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    assert diff(spark_rows(getattr(study_jobs, name)(spark, data_dir)), duckdb_rows(data_dir, SQL[name])) is None


def test_text_files_give_the_same_zones_and_read_back(spark, small_dir, scratch_dir):
    rows = spark.read.parquet(f"{small_dir}/turnstile_readings.parquet")
    rows.repartition("source_file").write.partitionBy("source_file").options(emptyValue="", **PLAIN_CSV).csv(f"{scratch_dir}/in")
    found = study_jobs.weekly_text_to_zone_csv(spark, f"{scratch_dir}/in/*", small_dir, f"{scratch_dir}/out")
    assert diff(spark_rows(found), duckdb_rows(small_dir, ZONE_DAILY_FLOW_SQL)) is None
    lines = [r[0] for r in spark.read.text(f"{scratch_dir}/out/zone_daily").collect()]
    assert lines == sorted(lines) and len(lines) == found.count() and len(lines[0].split(",")) == 4


def test_text_that_is_not_loaded_stops_the_job(spark, small_dir, scratch_dir, monkeypatch):
    """The station's name is made up: it holds a comma, quotes and a line break."""
    line = 'A1,R1,00-00-00,"AL""PHA,\nX",1,IRT,01/0%d/2019,00:00:00,REGULAR,000000010%d,00000001  \n'
    with open(f"{scratch_dir}/week.txt", "w") as file:
        file.write("C/A,UNIT,SCP,STATION,LINENAME,DIVISION,DATE,TIME,DESC,ENTRIES,EXITS\n" + "".join(line % (d, d) for d in range(1, 6)))
    path = f"{scratch_dir}/week.txt"
    study_jobs.weekly_text_to_zone_csv(spark, path, small_dir, f"{scratch_dir}/out")
    stations = spark.read.schema("station string, date date, entries long, exits long").options(multiLine="true", **PLAIN_CSV).csv(f"{scratch_dir}/out/station_daily")
    assert {r["station"] for r in stations.collect()} == {'AL"PHA,\nX'}
    whole = study_jobs.read_weekly_text
    monkeypatch.setattr(study_jobs, "read_weekly_text", lambda *a: whole(*a).where("read_date <> '01/03/2019'"))
    with pytest.raises(ValueError, match="2 lines"):
        study_jobs.weekly_text_to_zone_csv(spark, path, small_dir, f"{scratch_dir}/out")


def test_positions_are_exact_over_many_tasks_with_ties(spark, scratch_dir):
    from pyspark.sql import functions as F

    rows = spark.range(3000).select((F.col("id") % 40).cast("string").alias("v")).repartition(9)
    found = write_positions(spark, rows, [F.col("v").desc()], f"{scratch_dir}/p").orderBy("position").collect()
    assert [r["position"] for r in found] == list(range(1, 3001))
    assert [r["v"] for r in found] == sorted((str(i % 40) for i in range(3000)), reverse=True)


def test_gate_counts_add_up_and_rejected_rows_name_their_rules(spark, odd_dir, scratch_dir):
    report = study_jobs.readings_quality_gate(spark, odd_dir, scratch_dir).collect()
    rows = spark.read.parquet(f"{odd_dir}/turnstile_readings.parquet").groupBy("source_file").count().collect()
    assert {r["source_file"]: r["headers"] + r["accepted"] + r["rejected"] for r in report} == {r[0]: r[1] for r in rows}
    rejected = spark.read.parquet(f"{scratch_dir}/judged_readings/verdict=rejected")
    assert rejected.where("size(broken) = 0").count() == 0 and rejected.count() == sum(r["rejected"] for r in report)


def test_two_versions_of_a_day_and_a_revision(spark):
    rows = [("2020-04-01T09:00:00-04:00", 5, 10), ("2020-04-01T21:00:00-04:00", 8, 20), ("2020-04-03T21:00:00-04:00", 6, 28), ("2020-04-04T21:00:00-04:00", 7, 28)]
    found = positivity.new_cases(spark.createDataFrame([(t, "10001", p, n, None) for t, p, n in rows],
                                                       "snapshot_ts string, modzcta string, positive long, total long, perc_pos string"))
    assert [tuple(r)[2:] for r in found.orderBy("date").collect()] == [(8, 20, None, None, None, None), (6, 28, -2, 8, 2, -25.0), (7, 28, 1, 0, 1, None)]


def test_an_interval_over_midnight_belongs_to_its_middle(spark):
    day = dt.date(2019, 1, 31)
    rows = [("R", "0", "S", "1", day, "21:00:00", 10, 5), ("R", "0", "S", "1", day + dt.timedelta(1), "00:59:59", 17, 4),
            ("R", "0", "S", "1", day + dt.timedelta(1), "05:00:00", 99, 99), ("R", "0", "S", "1", day + dt.timedelta(1), "09:00:00", 100, None)]
    found = intervals.hour_band_flow(spark.createDataFrame(rows, READINGS), spark.createDataFrame([], DEVICES))
    assert sorted(map(tuple, found.collect())) == [("S", "2019-01", 5, 1, 7, 0), ("S", "2019-02", 1, 1, 1, 0)]


def test_a_silence_before_the_first_flow_carries_nothing(spark):
    rows = [("R", None, "S", "1", dt.date(2019, 1, d), "00:00:00", 10 * d, d) for d in (1, 5, 6, 9, 10)]
    found = intervals.silences(spark.createDataFrame(rows, READINGS), spark.createDataFrame([], DEVICES)).orderBy("last_date").collect()
    assert [tuple(r)[6:] for r in found] == [(3, False, None, None, None, None), (2, True, 10, 1, 30, 3)]


def test_days_a_year_apart_and_bands_of_unequal_size(spark):
    first = dt.date(2019, 3, 20)
    flows = [(f"z{z}", first + dt.timedelta(d), 10 * (z + 1), 0) for z in range(7) for d in (0, 1, 364, 366)]
    zone_daily = spark.createDataFrame(flows, "zone string, date date, entries long, exits long")
    assert recovery.weekday_recovery(zone_daily).count() == 7
    income = spark.createDataFrame([(f"z{z}", float(z)) for z in range(7)] + [("z9", 1.0), ("z0", None)], "zipcode string, avg_income double")
    bands = recovery.income_bands(recovery.income_weeks(zone_daily, income)).orderBy("band").collect()
    assert [(r["band"], r["zones"], r["flow"]) for r in bands] == [(1, 2, 30), (2, 2, 70), (3, 1, 50), (4, 1, 60), (5, 1, 70)]
    lags = recovery.case_lag(zone_daily, spark.createDataFrame([], "zone string, date date, rate double")).collect()
    assert len(lags) == 22 and all(r["n"] == 0 and r["corr"] is None for r in lags)


def test_zone_clusters_read_written_profiles(spark, small_dir, scratch_dir):
    """k-means reads its input many times, which must not repeat the repair of all readings."""
    clusters = model_jobs.zone_flow_clusters(spark, small_dir, scratch_dir)
    assert spark.read.parquet(f"{scratch_dir}/zone_profiles").count() == clusters.count() > 0

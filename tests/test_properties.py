"""Properties and brute-force checks for rules that SQL does not state exactly."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stilecount.functions.columns import round_ratio
from stilecount.operators import counters, relation
from stilecount.plans import approx_jobs, inputs, model_jobs


def half_up(n: int, d: int) -> int:
    return int((Decimal(n) * 100 / Decimal(d)).quantize(Decimal(1), rounding=ROUND_HALF_UP))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**9, 10**9)), min_size=50, max_size=200))
def test_round_ratio_is_exact_half_up(spark, pairs):
    pairs = pairs + [(285, 1000), (-285, 1000), (125, 1000), (2675, 100000), (1, 3), (2, 3), (5, 0)]
    df = spark.createDataFrame(pairs, "n bigint, d bigint").select("n", "d", round_ratio("n", "d", 2).alias("k"))
    for r in df.collect():
        assert r.k == (None if r.d == 0 else half_up(r.n, r.d))


def test_flows_within_limits_and_partition_independent(spark, small_dir):
    flows = inputs.device_daily(spark, small_dir)
    bad = flows.where((F.col("entries") < 0) | (F.col("entries") > 40000) | (F.col("exits") < 0) | (F.col("exits") > 40000))
    assert bad.count() == 0
    base = sorted(tuple(r) for r in flows.collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(tuple(r) for r in inputs.device_daily(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again


def test_gapless_counters_sum_to_span(spark):
    # Made-up clean counters rising by 10 a day, read twice a day.
    data = []
    for day in range(1, 11):
        d = dt.date(2019, 1, day)
        data.append(("U", "S", "ST", "L", d, "01:00:00", "REGULAR", 100 + 10 * day, 50 + 5 * day))
        data.append(("U", "S", "ST", "L", d, "13:00:00", "REGULAR", 104 + 10 * day, 52 + 5 * day))
    clean = spark.createDataFrame(data, "unit string, scp string, station string, linename string, date date, "
                                        "time string, desc string, entries bigint, exits bigint")
    none = spark.createDataFrame([], "unit string, scp string, station string, linename string")
    out = counters.daily_flow(clean, none).agg(F.sum("entries"), F.sum("exits"), F.count(F.lit(1))).collect()[0]
    # The first reading only starts the history, so day 1's anchor is its 13:00 reading (114, 57);
    # the last anchor is day 10's first reading (200, 100), which emits nothing.
    assert tuple(out) == (200 - 114, 100 - 57, 9)


def test_linear_fit_matches_least_squares(spark):
    rng = np.random.default_rng(3)
    income = rng.uniform(20, 120, 40)
    positive = rng.integers(100, 5000, 40)
    rate = 0.2 + 0.004 * income - 0.00003 * positive + rng.normal(0, 0.02, 40)
    rows = [(f"{i:05d}", int(p), float(a), float(r)) for i, (a, p, r) in enumerate(zip(income, positive, rate))]
    rows.append(("99999", None, 10.0, 0.5))
    df = spark.createDataFrame(rows, "zone string, positive bigint, income double, rate double")
    fit = relation.relation_linear_fit(df).collect()[0]
    x = np.column_stack([np.ones(40), income, positive])
    coef, *_ = np.linalg.lstsq(x, rate, rcond=None)
    resid = rate - x @ coef
    r2 = 1 - (resid @ resid) / ((rate - rate.mean()) @ (rate - rate.mean()))
    assert fit.n == 40
    assert np.allclose([fit.intercept, fit.coef_income, fit.coef_positive, fit.r2], [*coef, r2], rtol=1e-6)
    tiny = relation.relation_linear_fit(df.limit(2)).collect()[0]
    assert tiny.intercept is None and tiny.r2 is None


def test_correlation_guards(spark):
    df = spark.createDataFrame([("a", 1, 5.0, 0.1), ("b", 2, 5.0, 0.2)], "zone string, positive bigint, income double, rate double")
    out = relation.relation_correlation(df).collect()[0]
    assert out.n == 2 and out.corr_income is None and abs(out.corr_positive - 1.0) < 1e-12


def test_quantiles_within_rank_bound(spark, small_dir):
    zone_daily = inputs.zone_daily(spark, small_dir)
    got = {r.zone: r for r in approx_jobs.zone_flow_quantiles(zone_daily).collect()}
    values = {}
    for r in zone_daily.select("zone", (F.col("entries") + F.col("exits")).alias("f")).collect():
        values.setdefault(r.zone, []).append(r.f)
    for zone, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[zone].n == n
        for q, v in ((0.5, got[zone].p50), (0.9, got[zone].p90)):
            target = int(np.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_zones_without_traffic_in_a_period_have_no_cluster(spark):
    days = {"both": ("2019-06-03", "2020-06-01"), "too": ("2019-06-04", "2020-06-02"), "old": ("2019-06-03",), "new": ("2020-06-01",)}
    rows = [(zone, day, 5, 5) for zone, own in days.items() for day in own]
    daily = spark.createDataFrame(rows, "zone string, date string, entries long, exits long").withColumn("date", F.to_date("date"))
    found = {r.zone: r.cluster for r in model_jobs.cluster_profiles(model_jobs.weekly_profiles(daily)).collect()}
    assert found.keys() == days.keys() and found["old"] is found["new"] is None
    assert {found["both"], found["too"]} == {0, 1}


def test_clusters_and_anomalies_cover_their_inputs(spark, small_dir):
    clusters = model_jobs.zone_flow_clusters(spark, small_dir)
    assert clusters.count() == clusters.select("zone").distinct().count()
    zones = {r.zone for r in inputs.zone_daily(spark, small_dir).select("zone").distinct().collect()}
    assert {r.zone for r in clusters.collect()} == zones
    assert clusters.where(F.col("cluster").isNull() != F.exists("profile", lambda x: x.isNull())).count() == 0
    anomalies = model_jobs.device_flow_anomalies(spark, small_dir)
    assert anomalies.count() == inputs.device_daily(spark, small_dir).count()

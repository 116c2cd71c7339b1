"""Models over the repaired flows: weekly-profile clusters of zones and stations, and device-day anomaly scores."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stilecount.functions.columns import year_month
from stilecount.operators import zones
from stilecount.operators.cleaning import DEVICE_KEY
from stilecount.operators.trends import BASE_YEAR, CURRENT_YEAR, SPRING_MONTHS
from stilecount.plans import inputs
from stilecount.plans.output import kept, published
from stilecount.workspace import run_dir

# Traffic before the fall: the year up to the end of February 2020.
BEFORE = ("2019-03-01", "2020-02-29")
# Traffic after the fall: from mid-March 2020 on.
AFTER_FROM = "2020-03-16"


def weekly_profiles(zone_daily_rows: DataFrame) -> DataFrame:
    """Per zone: mean flow per weekday before and after the fall, each as shares of its week.

    Shares describe the shape of a week independent of the zone's size; the
    level change says how far traffic fell. A period without traffic has null
    shares and no level change. One aggregation of 14 cells.
    """
    flow = (F.col("entries") + F.col("exits")).cast("double")
    before = F.col("date").between(F.lit(BEFORE[0]).cast("date"), F.lit(BEFORE[1]).cast("date"))
    after = F.col("date") >= F.lit(AFTER_FROM).cast("date")
    dow = F.dayofweek("date")
    cells = []
    for name, period in (("b", before), ("a", after)):
        for d in range(1, 8):
            cells.append(F.avg(F.when(period & (dow == d), flow)).alias(f"{name}{d}"))
    means = zone_daily_rows.groupBy("zone").agg(*cells)
    b_week = sum(F.coalesce(F.col(f"b{d}"), F.lit(0.0)) for d in range(1, 8))
    a_week = sum(F.coalesce(F.col(f"a{d}"), F.lit(0.0)) for d in range(1, 8))
    shares = [F.try_divide(F.coalesce(F.col(f"b{d}"), F.lit(0.0)), b_week) for d in range(1, 8)]
    shares += [F.try_divide(F.coalesce(F.col(f"a{d}"), F.lit(0.0)), a_week) for d in range(1, 8)]
    change = F.when((b_week > 0) & (a_week > 0), F.try_divide(a_week, b_week) - 1.0)
    return means.select("zone", F.array(*shares).alias("profile"), change.alias("level_change"))


def cluster_profiles(profiles: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Assign each zone's weekly profile (and level change) to one of ``k`` k-means clusters.

    A zone without a level change lacks traffic in one period; its cluster is null.
    """
    values = F.transform(F.concat("profile", F.array("level_change")), lambda x: F.coalesce(x, F.lit(0.0)))
    features = profiles.withColumn("features", array_to_vector(values))
    complete = F.col("level_change").isNotNull()
    n = features.where(complete).count()
    if n < 2:
        return profiles.select("zone", F.when(complete, F.lit(0)).alias("cluster"), "level_change", "profile")
    model = KMeans(k=min(k, n), seed=seed, featuresCol="features", predictionCol="cluster").fit(features.where(complete))
    return model.transform(features).select(
        "zone", F.when(complete, F.col("cluster").cast("int")).alias("cluster"), "level_change", "profile"
    )


def zone_flow_clusters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Group zones by the shape of their weekly traffic before and after the fall.

    The profiles are written first: k-means reads its input many times.
    """
    out_dir = out_dir or run_dir(spark, "zone_flow_clusters")
    profiles = published(spark, weekly_profiles(inputs.zone_daily(spark, data_dir)), out_dir, "zone_profiles")
    return published(spark, cluster_profiles(profiles), out_dir, "zone_flow_clusters")


def spring_profiles(daily_rows: DataFrame, key: str) -> DataFrame:
    """Per ``key``: the weekday shares of March and April 2019 (``before``) and 2020 (``after``), and the fall in mean daily flow.

    A weekday's share is its mean flow over the days present, out of the sum of the seven
    means. All shares of a year are NULL if a weekday has no day in it.
    """
    flow = (F.col("entries") + F.col("exits")).cast("double")
    cells = []
    for name, year in (("before", BASE_YEAR), ("after", CURRENT_YEAR)):
        spring = year_month("date").isin(*(m for m in SPRING_MONTHS if m.startswith(year)))
        cells += [F.avg(F.when(spring & (F.weekday("date") == d), flow)).alias(f"{name}{d}") for d in range(7)]
        cells.append(F.avg(F.when(spring, flow)).alias(f"{name}_mean"))
    shares = {
        name: F.array(*(F.try_divide(F.col(f"{name}{d}"), sum(F.col(f"{name}{i}") for i in range(7))) for d in range(7)))
        for name in ("before", "after")
    }
    fall = F.try_divide(F.col("before_mean") - F.col("after_mean"), "before_mean")
    return daily_rows.groupBy(key).agg(*cells).select(key, *(value.alias(name) for name, value in shares.items()), fall.alias("fall"))


def least_cost_clusters(rows: DataFrame, values: str, k: int = 4, tries: int = 8) -> DataFrame:
    """Add ``cluster``: the group of each row's array ``values``, NULL where one of them is.

    k-means only finds a local optimum, so it starts ``tries`` times from other centres and
    the grouping with the least squared distance stays. There are fewer than ``k`` groups only if fewer arrays differ.
    """
    complete = F.coalesce(~F.exists(values, lambda x: x.isNull()), F.lit(False))
    ready = rows.withColumn("_features", F.when(complete, array_to_vector(F.transform(values, lambda x: F.coalesce(x, F.lit(0.0))))))
    known = ready.where(complete).select("_features")
    k = min(k, known.distinct().limit(k).count())
    if k < 2:
        return rows.withColumn("cluster", F.when(complete, F.lit(0)))
    known = known.persist()
    fits = [KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="_cluster").fit(known) for seed in range(tries)]
    known.unpersist()
    best = min(fits, key=lambda model: model.summary.trainingCost)
    grouped = best.transform(ready.where(complete)).withColumn("cluster", F.col("_cluster").cast("int"))
    return grouped.select(*rows.columns, "cluster").unionByName(rows.where(~complete).withColumn("cluster", F.lit(None).cast("int")))


def station_flow_clusters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Group stations by their weekly traffic before and after the fall, and measure where their week changed unlike their zone's.

    ``shift`` sums, over the weekdays, how far the change of the station's share lies from that of its zone.
    """
    out_dir = out_dir or run_dir(spark, "station_flow_clusters")
    lookup, city = inputs.station_zones(spark, data_dir), inputs.city_zones(spark, data_dir)
    station_daily = published(spark, inputs.station_daily(spark, data_dir), out_dir, "station_daily")
    zone = spring_profiles(zones.zone_daily(station_daily, lookup, city), "zone").select(
        "zone", F.col("before").alias("zone_before"), F.col("after").alias("zone_after"))
    placed = spring_profiles(station_daily, "station").join(zones.city_lookup(lookup, city), "station", "left").join(zone, "zone", "left")

    def change(day: int, side: str = "") -> Column:
        return F.get(f"{side}after", day) - F.get(f"{side}before", day)

    shift = sum(F.abs(change(d) - change(d, "zone_")) for d in range(7))
    profiles = placed.select("station", "zone", F.round("fall", 6).alias("fall"), F.round(shift, 6).alias("shift"),
                             F.concat("before", "after", F.array("fall")).alias("profile"))
    profiles = published(spark, profiles, out_dir, "station_profiles")
    clusters = least_cost_clusters(profiles, "profile").select("station", "zone", "fall", "shift", "cluster")
    return published(spark, clusters, out_dir, "station_flow_clusters")


def flow_anomalies(device_daily_rows: DataFrame, history: int = 8, min_history: int = 4, threshold: float = 4.0) -> DataFrame:
    """Score each device-day's flow against the same device's previous same-weekday flows.

    The baseline is the mean and spread of up to ``history`` earlier flows on
    the same weekday; the score is the flow's distance from that mean in
    spreads (the spread is at least the square root of the mean and at least
    one, as for counts). A day with fewer than ``min_history`` earlier flows
    gets no score. The window is partitioned by device and weekday, which the
    device-partitioned flows already satisfy, so it adds a sort but no exchange.
    """
    rows = device_daily_rows.select(
        *DEVICE_KEY,
        "date",
        (F.col("entries") + F.col("exits")).cast("bigint").alias("flow"),
        F.dayofweek("date").alias("weekday"),
    )
    w = Window.partitionBy(*DEVICE_KEY, "weekday").orderBy("date").rowsBetween(-history, -1)
    scored = rows.withColumns(
        {
            "_n": F.count("flow").over(w),
            "baseline": F.avg("flow").over(w),
            "_sd": F.stddev_samp("flow").over(w),
        }
    )
    spread = F.greatest(F.coalesce(F.col("_sd"), F.lit(0.0)), F.sqrt(F.greatest(F.col("baseline"), F.lit(0.0))), F.lit(1.0))
    score = F.when(F.col("_n") >= min_history, (F.col("flow") - F.col("baseline")) / spread)
    return scored.select(
        *DEVICE_KEY,
        "date",
        "weekday",
        "flow",
        "baseline",
        spread.alias("spread"),
        score.alias("score"),
        F.coalesce(F.abs(score) >= threshold, F.lit(False)).alias("anomaly"),
    )


@kept
def device_flow_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device-days whose repaired flow departs from the device's usual weekday traffic."""
    return flow_anomalies(inputs.device_daily(spark, data_dir))

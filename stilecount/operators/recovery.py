"""Zone traffic as a share of the year before, by weekday, by income and against later test results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stilecount.operators.cleaning import DEVICE_KEY
from stilecount.operators.zones import city_lookup

# Days back to the same weekday of the year before.
YEAR = 364
# The first Monday after traffic fell.
AFTER_FALL = "2020-03-16"


def with_year_before(zone_daily: DataFrame) -> DataFrame:
    """(zone, date, flow, base_flow) for every zone day whose zone also has a row 364 days earlier.

    The earlier day is looked up in a window over the zone's days, so the traffic is computed once.
    """
    earlier = Window.partitionBy("zone").orderBy(F.unix_date("date")).rangeBetween(-YEAR, -YEAR)
    flow = zone_daily.select("zone", "date", (F.col("entries") + F.col("exits")).alias("flow"))
    return flow.withColumn("base_flow", F.sum("flow").over(earlier)).where("base_flow is not null")


def week_of(date: str) -> Column:
    """The Monday on or before a date."""
    return F.trunc(date, "week")


def _share() -> Column:
    return F.when(F.col("base_flow") != 0, F.col("flow") / F.col("base_flow"))


def weekday_recovery(zone_daily: DataFrame, since: str = AFTER_FALL) -> DataFrame:
    """Per zone, week and weekday (1 is Monday) from ``since`` on, traffic as a share of the same weekday a year before."""
    rows = with_year_before(zone_daily).where(F.col("date") >= F.lit(since).cast("date"))
    return rows.select("zone", week_of("date").alias("week"), (F.weekday("date") + 1).alias("weekday"), "flow", "base_flow", _share().alias("share"))


def income_weeks(zone_daily: DataFrame, income: DataFrame) -> DataFrame:
    """(zone, income, week, flow, base_flow) of zones with an income; both flows are NULL in a week without paired days."""
    means = income.where("avg_income is not null").groupBy(F.col("zipcode").alias("zone")).agg(F.avg("avg_income").alias("income"))
    earlier = Window.partitionBy("zone").orderBy(F.unix_date("date")).rangeBetween(-YEAR, -YEAR)
    flow = zone_daily.select("zone", "date", (F.col("entries") + F.col("exits")).alias("flow")).withColumn("base_flow", F.sum("flow").over(earlier))
    sums = (F.sum(F.when(F.col("base_flow").isNotNull(), F.col(c))).alias(c) for c in ("flow", "base_flow"))
    return flow.groupBy("zone", week_of("date").alias("week")).agg(*sums).join(means, "zone").select("zone", "income", "week", "flow", "base_flow")


def income_bands(weeks: DataFrame, bands: int = 5) -> DataFrame:
    """Per income band (1 is the poorest) and week, traffic as a share of the year before, from ``income_weeks``.

    The zones are split into bands of equal size, larger ones first. Only the city's
    list of zones is ranked in one place.
    """
    ranked = weeks.select("zone", "income").distinct().select("zone", F.ntile(bands).over(Window.orderBy("income", "zone")).alias("band"))
    paired = weeks.where("base_flow is not null").join(ranked, "zone")
    summed = paired.groupBy("band", "week").agg(F.count(F.lit(1)).alias("zones"), F.sum("flow").alias("flow"), F.sum("base_flow").alias("base_flow"))
    return summed.withColumn("share", _share())


def case_lag(zone_daily: DataFrame, new_cases: DataFrame, lags: int = 22) -> DataFrame:
    """Per lag in days, the correlation of a zone's traffic share with the rate of its new tests that many days later.

    The few test rows are repeated for each lag; the traffic is computed and read once.
    """
    shares = with_year_before(zone_daily).where("base_flow > 0").select("zone", "date", _share().alias("share"))
    every = F.sequence(F.lit(0), F.lit(lags - 1))
    rates = new_cases.where("rate is not null").select("zone", "rate", F.col("date").alias("day"), F.explode(every).alias("lag"))
    pairs = rates.withColumn("date", F.date_sub("day", F.col("lag"))).join(shares, ["zone", "date"])
    varied = (F.min("share") < F.max("share")) & (F.min("rate") < F.max("rate"))
    found = pairs.groupBy("lag").agg(F.count(F.lit(1)).alias("found"), F.when(varied, F.corr("share", "rate")).alias("corr"))
    all_lags = zone_daily.sparkSession.range(lags).select(F.col("id").cast("int").alias("lag"))
    return all_lags.join(found, "lag", "left").select("lag", F.coalesce("found", F.lit(0)).cast("bigint").alias("n"), "corr")


def fall_date(zone_daily: DataFrame, least: int = 7) -> DataFrame:
    """Per zone, the day that best splits its traffic shares into a higher earlier and a lower later part.

    Each part has at least ``least`` days; a zone with too few days for two parts has no row.
    The best split leaves the least squared distance to the parts' means, which is the one
    with the greatest distance between them, weighted by their sizes. Differences within
    the rounding of doubles count as none, so that equal shares give no fall and the earliest of equal splits wins.
    """
    near = 1e-12
    zone = Window.partitionBy("zone")
    earlier = zone.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    shares = with_year_before(zone_daily).where("base_flow > 0").select("zone", "date", _share().alias("share"))
    sums = shares.withColumns({
        "days": F.count("share").over(zone), "total": F.sum("share").over(zone),
        "n": F.count("share").over(earlier), "part": F.sum("share").over(earlier),
    }).where(F.col("days") >= 2 * least)
    rest = F.col("days") - F.col("n")
    means = sums.withColumns({"before": F.try_divide("part", "n"), "after": (F.col("total") - F.col("part")) / rest})
    counts = (F.col("n") >= least) & (rest >= least) & (F.col("before") - F.col("after") > near * F.col("before"))
    gain = F.when(counts, F.col("n") * rest * F.pow(F.col("before") - F.col("after"), 2))
    judged = means.withColumn("gain", gain).withColumn("most", F.max("gain").over(zone))
    best = F.min(F.when(F.col("gain") >= F.col("most") * (1 - near), F.struct("date", "before", "after")))
    return judged.groupBy("zone", "days").agg(best.alias("best")).select(
        "zone", "days", F.col("best.date").alias("fall_date"), F.col("best.before").alias("share_before"), F.col("best.after").alias("share_after"))


def fall_by_cause(device_daily: DataFrame, station_zones: DataFrame, city_zones: DataFrame,
                  first: str = "2020-03-01", last: str = "2020-04-30") -> DataFrame:
    """Per zone, the fall in traffic from the year before, split by whether a device reported on both days.

    A device's day from ``first`` to ``last`` is paired with its day 364 days earlier. Both
    get the later date, so that one aggregation on the device puts them side by side.
    """
    later = F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    moved = F.date_add("date", YEAR)
    earlier = moved.between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    flow = F.col("entries") + F.col("exits")
    days = device_daily.where(later | earlier).groupBy(*DEVICE_KEY, F.when(later, F.col("date")).otherwise(moved).alias("day")).agg(
        F.sum(F.when(~later, flow)).alias("before"), F.sum(F.when(later, flow)).alias("after"))
    both = F.col("before").isNotNull() & F.col("after").isNotNull()
    sums = {"paired_before": F.when(both, F.col("before")), "paired_after": F.when(both, F.col("after")),
            "lost": F.when(~both, F.col("before")), "gained": F.when(~both, F.col("after"))}
    zones = days.join(city_lookup(station_zones, city_zones), "station").groupBy("zone").agg(
        *(F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in sums.items()))
    whole = 1 - F.try_divide(F.col("paired_after") + F.col("gained"), F.col("paired_before") + F.col("lost"))
    return zones.select("zone", *sums, whole.alias("fall"), (1 - F.try_divide("paired_after", "paired_before")).alias("rider_fall"))

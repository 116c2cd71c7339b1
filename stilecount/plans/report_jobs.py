"""Profile and audit jobs over the raw readings and the raw test versions.

These reports let a person see what is wrong with the inputs before they are
cleaned: counter extremes, value domains, key collisions, late readings,
stale reference lists, bad published rates and per-version row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stilecount.operators import cleaning, quality, zones
from stilecount.plans import inputs
from stilecount.plans.output import kept
from stilecount.sources.readings import without_headers
from stilecount.sources.sinks import write_report, write_table


@kept
def reading_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading keys (unit, station, scp, date, time) with two or more rows, and their row counts."""
    plain = cleaning.drop_header_rows(inputs.loaded(spark, data_dir))
    return cleaning.key_collisions(plain)


@kept
def reading_collision_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading whose key collides, repeats kept, for review before audits are removed."""
    return cleaning.collision_rows(cleaning.drop_header_rows(inputs.loaded(spark, data_dir)))


@kept
def station_reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading rows per exact station name (NULL is a name)."""
    return quality.value_counts(without_headers(inputs.loaded(spark, data_dir)), "station")


@kept
def reading_domain_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values and row counts of the date, time, description, division and station fields."""
    return quality.domain_values(without_headers(inputs.loaded(spark, data_dir)))


@kept
def counter_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten smallest and largest register values of entries and of exits."""
    return quality.counter_extremes(without_headers(inputs.loaded(spark, data_dir)))


@kept
def late_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekly file, how many readings belong to an earlier week and the largest lag."""
    return quality.late_readings(without_headers(inputs.loaded(spark, data_dir)))


@kept
def stale_reversed_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reversed-device list entries that match no device of the readings."""
    return quality.stale_reversed(inputs.reversed_devices(spark, data_dir), inputs.clean(spark, data_dir))


@kept
def geocode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One geocoder address per distinct station name of the clean readings."""
    return zones.geocode_requests(inputs.clean(spark, data_dir))


def _profile_rows(report: str, df: DataFrame, item_cols: list[str], count_col: str | None) -> DataFrame:
    item = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in item_cols])
    count = F.col(count_col).cast("bigint") if count_col else F.lit(None).cast("bigint")
    return df.select(F.lit(report).alias("report"), item.alias("item"), count.alias("n"))


def _write_parts(parts: list[tuple[str, DataFrame, bool]], path: str) -> None:
    """Write each report to its own folder: bounded ones as one ordered file, the rest distributed."""
    for name, df, bounded in parts:
        if bounded:
            write_report(df, f"{path}/{name}", ["item"])
        else:
            write_table(df, f"{path}/{name}")


def _union(parts: list[tuple[str, DataFrame, bool]]) -> DataFrame:
    report = parts[0][1]
    for _, df, _ in parts[1:]:
        report = report.unionByName(df)
    return report


def _part(name: str, df: DataFrame, item_cols: list[str], count_col: str | None, bounded: bool):
    return name, _profile_rows(name, df, item_cols, count_col), bounded


def profile_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten reading profile reports as one long table (report, item, n).

    Reports: entries min/max, exits min/max, station counts, the date, time,
    description and division domains, and key collisions. With ``out_dir``
    each report is written to its own folder: the top-k lists and the date
    and time domains (bounded by k, the calendar and the clock) as one ordered
    file, the reports that grow with the data as distributed tables.
    """
    loaded = without_headers(inputs.loaded(spark, data_dir))
    extremes = quality.counter_extremes(loaded)
    parts = []
    for counter in ("entries", "exits"):
        for side in ("min", "max"):
            rows = extremes.where((F.col("counter") == counter) & (F.col("side") == side))
            parts.append(_part(f"{counter}_{side}", rows, ["rank", "value"], None, True))
    domains = quality.domain_values(loaded)
    parts.append(_part("station_counts", domains.where(F.col("field") == "station"), ["value"], "n", False))
    for field, name, bounded in (("read_date", "dates", True), ("read_time", "times", True),
                                 ("audit_desc", "descriptions", False), ("division", "divisions", False)):
        parts.append(_part(name, domains.where(F.col("field") == field), ["value"], "n", bounded))
    collisions = cleaning.key_collisions(cleaning.drop_header_rows(loaded))
    parts.append(_part("key_collisions", collisions, cleaning.COLLISION_KEY, "collision_count", False))
    if out_dir is not None:
        _write_parts(parts, f"{out_dir}/reading_profile")
    return _union(parts)


@kept
def test_positive_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten raw test rows with the smallest and the ten with the largest positive counts."""
    return quality.positive_extremes(inputs.snapshots(spark, data_dir))


@kept
def rate_over_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw test rows whose published percent positive exceeds 100."""
    return quality.rate_over_limit(inputs.snapshots(spark, data_dir))


@kept
def positive_over_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw test rows with more positive tests than tests."""
    return quality.positive_over_total(inputs.snapshots(spark, data_dir))


@kept
def rate_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct published rate text, whether it is numeric, and how often it occurs."""
    return quality.rate_text_audit(inputs.snapshots(spark, data_dir))


@kept
def snapshot_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone rows in each published version."""
    return quality.snapshot_row_counts(inputs.snapshots(spark, data_dir))


@kept
def zone_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions each zone value appears in (placeholders included)."""
    return quality.value_counts(inputs.snapshots(spark, data_dir), "modzcta")


def profile_tests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The seven test profile reports as one long table (report, item, n).

    Reports: positive min/max, rates over 100, the rate text listing,
    positive above total, rows per version and rows per zone. With
    ``out_dir`` each is written to its own folder; the row listings that grow
    with the data are written distributed.
    """
    snaps = inputs.snapshots(spark, data_dir)
    extremes = quality.positive_extremes(snaps)
    row_cols = ["snapshot_ts", "modzcta", "positive", "total", "perc_pos"]
    parts = [
        _part("positive_min", extremes.where(F.col("side") == "min"), ["rank", *row_cols], None, True),
        _part("positive_max", extremes.where(F.col("side") == "max"), ["rank", *row_cols], None, True),
        _part("rate_over_100", quality.rate_over_limit(snaps), ["snapshot_ts", "modzcta", "positive", "total", "rate"], None, False),
        _part("rate_texts", quality.rate_text_audit(snaps), ["perc_pos", "numeric"], "n", False),
        _part("positive_over_total", quality.positive_over_total(snaps), ["snapshot_ts", "modzcta", "positive", "total"], None, False),
        _part("rows_per_version", quality.snapshot_row_counts(snaps), ["snapshot_ts", "date"], "n", False),
        _part("rows_per_zone", quality.value_counts(snaps, "modzcta"), ["modzcta"], "n", False),
    ]
    if out_dir is not None:
        _write_parts(parts, f"{out_dir}/test_profile")
    return _union(parts)

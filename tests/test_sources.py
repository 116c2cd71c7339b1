"""Round trips through the text sources and sinks, each in a fresh temporary folder."""

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from stilecount.sources import delimited, sinks
from stilecount.sources.snapshots import read_version_files, stack_snapshots

ROWS = [("10001", "ALPHA", 3, 1.5), ("07114", "BETA", None, 2.25), (None, "GAMMA", 7, None)]
SCHEMA = T.StructType(
    [
        T.StructField("zone", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("rate", T.DoubleType()),
    ]
)


def test_header_csv_round_trip(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    sinks.write_csv(df, f"{scratch_dir}/out", header=True)
    back = delimited.read_csv(spark, f"{scratch_dir}/out", SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ROWS, key=str)
    # Leading zeros survive only with a declared schema; inference reads the code as a number.
    inferred = delimited.read_csv(spark, f"{scratch_dir}/out")
    assert dict(inferred.dtypes)["zone"] != "string"


def test_positional_csv_and_conversion(spark, scratch_dir):
    src = os.path.join(scratch_dir, "positional")
    os.makedirs(src)
    with open(os.path.join(src, "part.csv"), "w") as f:
        f.write("10001,ALPHA,3,1.5\n07114,BETA,,2.25\n,GAMMA,7,\n")
    back = delimited.read_positional_csv(spark, src, SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ROWS, key=str)
    table = delimited.convert_delimited(spark, src, f"{scratch_dir}/table", SCHEMA)
    assert table.count() == 3
    assert sorted(map(tuple, table.collect()), key=str) == sorted(ROWS, key=str)


def test_formatted_lines(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    delimited.write_formatted(df, "%s,%s,%d,%.2f", ["zone", "station", "n", "rate"], f"{scratch_dir}/lines")
    lines = sorted(r.value for r in spark.read.text(f"{scratch_dir}/lines").collect())
    # Java's formatter cuts "null" to the precision of a %.2f field.
    assert lines == sorted(["10001,ALPHA,3,1.50", "07114,BETA,null,2.25", "null,GAMMA,7,nu"])


def test_report_is_one_ordered_file(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    sinks.write_report(df, f"{scratch_dir}/report", ["station"])
    parts = [p for p in os.listdir(f"{scratch_dir}/report") if p.startswith("part-")]
    assert len(parts) == 1
    back = spark.read.option("header", "true").csv(f"{scratch_dir}/report")
    assert [r.station for r in back.collect()] == ["ALPHA", "BETA", "GAMMA"]


def test_partitioned_table_prunes(spark, scratch_dir):
    df = spark.createDataFrame(
        [(dt.date(2020, 3, 1), "a"), (dt.date(2020, 4, 2), "b"), (None, "c")], "date date, v string"
    ).withColumn("year_month", F.date_format("date", "yyyy-MM"))
    sinks.write_table(df, f"{scratch_dir}/t", partition_by=["year_month"])
    back = spark.read.parquet(f"{scratch_dir}/t").where(F.col("year_month") == "2020-04")
    assert [r.v for r in back.collect()] == ["b"]
    assert spark.read.parquet(f"{scratch_dir}/t").where(F.col("year_month").isNull()).count() == 1


def test_version_files_stack(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "versions")
    os.makedirs(folder)
    with open(os.path.join(folder, "v1.csv"), "w") as f:
        f.write("MODZCTA,Positive,Total\n10001,10,40\nNA,5,6\n")
    with open(os.path.join(folder, "v2.csv"), "w") as f:
        f.write("MODZCTA,Positive,Total,zcta_cum.perc_pos\n10001,20,60,33.33\n")
    manifest = spark.createDataFrame(
        [("v1.csv", "2020-04-01T21:00:00-04:00"), ("v2.csv", "2020-04-25T17:00:00-04:00")],
        "file_name string, snapshot_ts string")
    stacked = stack_snapshots(read_version_files(spark, folder), manifest)
    got = sorted(map(tuple, stacked.collect()))
    assert got == [
        ("2020-04-01T21:00:00-04:00", "10001", 10, 40, None),
        ("2020-04-01T21:00:00-04:00", "NA", 5, 6, None),
        ("2020-04-25T17:00:00-04:00", "10001", 20, 60, "33.33"),
    ]


def test_profile_reports_are_written_per_report(spark, small_dir, scratch_dir):
    from stilecount.plans import report_jobs

    report = report_jobs.profile_readings(spark, small_dir, scratch_dir)
    names = {r.report for r in report.select("report").distinct().collect()}
    written = set(os.listdir(f"{scratch_dir}/reading_profile"))
    assert written == names
    single = [p for p in os.listdir(f"{scratch_dir}/reading_profile/dates") if p.startswith("part-")]
    assert len(single) == 1


def test_jobs_write_below_the_checkpoint_folder(spark):
    from stilecount.workspace import run_dir, shared_dir

    base = shared_dir(spark)
    assert base.startswith(spark.conf.get("spark.checkpoint.dir").rstrip("/"))
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first.startswith(base) and first != second


def test_sorted_column_lists_every_value(spark):
    from stilecount.operators.quality import sorted_column

    df = spark.createDataFrame([("33.33",), ("NA",), (None,), ("100.5",), ("7",)], "perc_pos string")
    rows = [tuple(r) for r in sorted_column(df, "perc_pos").collect()]
    assert rows == [("NA", False), ("7", True), ("33.33", True), ("100.5", True), (None, None)]

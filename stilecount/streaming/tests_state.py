"""Idempotent loading of published test-count versions into the clean tests table.

Clean rows are stored partitioned by version time, and loading rows of a version
rewrites exactly that version's partition: a version delivered twice is counted
once, one delivered in several files is complete, and two distinct versions of
one day both stay. A small table records which versions are loaded.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stilecount.operators.positivity import clean_tests

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_ts", T.StringType()),
        T.StructField("modzcta", T.StringType()),
        T.StructField("positive", T.LongType()),
        T.StructField("total", T.LongType()),
        T.StructField("perc_pos", T.StringType()),
    ]
)
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("zone", T.StringType()),
        T.StructField("positive", T.LongType()),
        T.StructField("total", T.LongType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("version", T.StringType()),
    ]
)


class TestsState:
    """The clean tests table and its loaded-version list under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        try:
            df = self.spark.read.schema(schema).parquet(os.path.join(self.path, name))
            df.limit(0).collect()
            return df
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
                raise
            return self.spark.createDataFrame([], schema)

    def loaded_versions(self) -> DataFrame:
        return self._read("versions", T.StructType([T.StructField("snapshot_ts", T.StringType())]))

    def clean_tests(self) -> DataFrame:
        return self._read("clean_tests", CLEAN_SCHEMA).drop("version")

    def load(self, snapshots: DataFrame) -> None:
        """Add the versions in ``snapshots`` (raw rows, optionally with the ``file_name`` they came in).

        A row that several deliveries of a version hold counts once for each time that
        one delivery repeats it, so a version may come twice, or in several files.
        """
        rows = snapshots.select(
            *SNAPSHOT_SCHEMA.fieldNames(), F.col("snapshot_ts").alias("version"),
            (F.col("file_name") if "file_name" in snapshots.columns else F.lit("")).alias("file_name"),
        )
        fields = CLEAN_SCHEMA.fieldNames()
        arrived = clean_tests(rows, keep=["version", "file_name"]).groupBy(*fields, "file_name").count()
        versions = rows.select("version").distinct()
        stored = self._read("clean_tests", CLEAN_SCHEMA).join(versions, "version", "left_semi").groupBy(*fields).count()
        times = arrived.drop("file_name").unionByName(stored).groupBy(*fields).agg(F.max("count").alias("_times"))
        whole = times.withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("_times").cast("int")))).select(*fields)
        # The new content is computed from the partitions it replaces, so it is written aside first.
        aside = os.path.join(self.path, f"staging/{uuid.uuid4().hex[:12]}")
        whole.write.parquet(aside)
        (
            self.spark.read.schema(whole.schema).parquet(aside).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("version")
            .parquet(os.path.join(self.path, "clean_tests"))
        )
        fresh = versions.withColumnRenamed("version", "snapshot_ts").join(self.loaded_versions(), "snapshot_ts", "left_anti")
        fresh.write.mode("append").parquet(os.path.join(self.path, "versions"))


def start_tests_stream(
    spark: SparkSession, incoming: str, state: TestsState, checkpoint: str, max_files_per_trigger: int = 1
) -> StreamingQuery:
    """Load every arriving version file (Parquet rows) into ``state``, then stop; the checkpoint keeps the progress."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        state.load(batch)

    source = (
        spark.readStream.schema(SNAPSHOT_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(incoming)
        .withColumn("file_name", F.col("_metadata.file_name"))
    )
    return (
        source.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )

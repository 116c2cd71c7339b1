"""Published test-count versions stored as one CSV file per version.

Every version file has the header ``MODZCTA,Positive,Total,zcta_cum.perc_pos`` (the
first versions lack the last field) and neither a date nor a time stamp; the version
time comes from a manifest that maps files to version times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column layout of one version file; a short row reads NULL in its missing last field.
VERSION_FILE_SCHEMA = T.StructType(
    [
        T.StructField("MODZCTA", T.StringType()),
        T.StructField("Positive", T.LongType()),
        T.StructField("Total", T.LongType()),
        T.StructField("zcta_cum.perc_pos", T.StringType()),
    ]
)


def read_version_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every version file under ``path`` with the declared schema, headers removed.

    A file lacking the rate field pads it with NULL. Each row keeps the name and the
    whole path of its file for stamping.
    """
    raw = spark.read.schema(VERSION_FILE_SCHEMA).option("header", "true").option("mode", "PERMISSIVE").csv(path)
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("MODZCTA").alias("modzcta"),
        F.col("Positive").alias("positive"),
        F.col("Total").alias("total"),
        F.col("`zcta_cum.perc_pos`").alias("perc_pos"),
    )


def stack_snapshots(versions: DataFrame, manifest: DataFrame, file: str = "file_name") -> DataFrame:
    """Stamp each version file's rows with the version time from ``manifest``.

    ``manifest`` has (``file``, snapshot_ts), one row per version file, where ``file`` is
    file_name or file_path: it grows with the number of versions, not with their rows.
    """
    return versions.join(manifest, file, "inner").select(
        "snapshot_ts", "modzcta", "positive", "total", "perc_pos"
    )

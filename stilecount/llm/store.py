"""Intermediate tables: written once to the shared folder and read back, so later steps never repeat the work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stilecount.workspace import run_dir


def whole_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """``docs`` as one column ``row`` beside ``columns``, so that names chosen here can't clash with those of ``docs``."""
    return docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), *(value.alias(name) for name, value in columns.items()))


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` in a fresh folder and return the stored table."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

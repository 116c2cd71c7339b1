"""From raw documents to the token ids of a clean, de-duplicated and mixed corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stilecount.llm import jobs
from stilecount.llm.store import written

# Each stage takes (spark, documents, folder of raw tables); all but the last return documents.
STAGES = [
    ("quality", jobs.keep_good),
    ("near_copies", jobs.keep_one_of_each),
    ("repeats", jobs.cut_repeats),
    ("mix", jobs.keep_mix),
    ("tokens", jobs.to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table; each stage's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs

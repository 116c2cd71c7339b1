"""Where jobs write their results."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from stilecount.sources.sinks import write_and_read
from stilecount.workspace import run_dir


def kept(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A job that writes its result below ``out_dir``, under its own name, when it is given one."""

    @wraps(job)
    def run(spark: SparkSession, data_dir: str, out_dir: str | None = None, **options) -> DataFrame:
        result = job(spark, data_dir, **options)
        return result if out_dir is None else write_and_read(spark, result, f"{out_dir}/{job.__name__}")

    return run


def published(spark: SparkSession, df: DataFrame, out_dir: str | None, name: str, order_by: Sequence[str] = ()) -> DataFrame:
    """Write a table that other work reads, in a new folder of the run without ``out_dir``, and return it as written."""
    return write_and_read(spark, df, f"{out_dir or run_dir(spark, name)}/{name}", order_by)

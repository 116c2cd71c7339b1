"""Run one job from the command line.

    python -m stilecount JOB DATA_DIR [OUT_DIR]

DATA_DIR holds the raw tables as ``<name>.parquet``; with OUT_DIR the job
writes its tables there, otherwise it prints a sample of its result.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from stilecount.plans.catalog import JOBS


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] not in JOBS:
        print(__doc__)
        print("jobs:", ", ".join(sorted(JOBS)))
        return 2
    spark = SparkSession.builder.appName(f"stilecount-{argv[0]}").getOrCreate()
    result = JOBS[argv[0]](spark, argv[1], argv[2] if len(argv) > 2 else None)
    result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))

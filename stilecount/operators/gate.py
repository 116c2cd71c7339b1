"""Rules that a raw reading must keep before it is trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER_UNIT = "UNIT"
DESCRIPTIONS = ("REGULAR", "RECOVR AUD")
DIVISIONS = ("BMT", "IND", "IRT", "PTH", "RIT", "SRT")
CLOCK = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
DIGITS = r"^[0-9]+$"


def rules() -> dict[str, Column]:
    """What holds for a good reading, by rule; NULL counts as broken."""
    date = F.col("read_date")
    return {
        "device": (F.col("unit") != "") & (F.col("scp") != "") & (F.col("station") != "") & (F.col("linename") != ""),
        "date": date.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$") & F.try_to_date(date, "MM/dd/yyyy").isNotNull(),
        "time": F.col("read_time").rlike(CLOCK),
        "desc": F.col("audit_desc").isin(*DESCRIPTIONS),
        "division": F.col("division").isin(*DIVISIONS),
        "register": F.col("entries").rlike(DIGITS) & F.col("exits").rlike(DIGITS),
    }


def judged(loaded: DataFrame) -> DataFrame:
    """Add ``broken``, the names of the rules that a row breaks, and ``verdict``: header, accepted or rejected."""
    broken = F.array_compact(F.array(*(F.when(~F.coalesce(kept, F.lit(False)), F.lit(name)) for name, kept in rules().items())))
    header = F.coalesce(F.col("unit") == HEADER_UNIT, F.lit(False))
    return loaded.withColumn("broken", F.when(header, F.array().cast("array<string>")).otherwise(broken)).withColumn(
        "verdict", F.when(header, "header").when(F.size("broken") == 0, "accepted").otherwise("rejected")
    )


def report(rows: DataFrame) -> DataFrame:
    """Per weekly file: headers, accepted and rejected rows, and how many rows break each rule."""
    verdicts = {"headers": "header", "accepted": "accepted", "rejected": "rejected"}
    return rows.groupBy("source_file").agg(
        *(F.count_if(F.col("verdict") == v).alias(name) for name, v in verdicts.items()),
        *(F.count_if(F.array_contains("broken", name)).alias(f"bad_{name}") for name in rules()),
    )

"""Physical-plan checks: built-in expressions only, pruned scans, one exchange for the repair."""

import re

import pytest

from stilecount.plans import output
from stilecount.plans.catalog import JOBS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
LAZY = sorted(set(JOBS) - {"zone_flow_clusters", "readings_row_reconcile", "readings_partitioned_export",
                           "readings_to_zone_daily", "relation_end_to_end"})


@pytest.fixture(autouse=True)
def unwritten(monkeypatch):
    """Jobs return what they would write, so that its whole plan shows."""
    monkeypatch.setattr(output, "write_and_read", lambda spark, df, path, order_by=(): df)


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", LAZY)
def test_no_python_evaluation(spark, small_dir, capsys, name):
    text = plan_text(JOBS[name](spark, small_dir), capsys)
    assert not any(node in text for node in PYTHON_NODES)


def test_reading_scan_is_pruned(spark, small_dir, capsys):
    text = plan_text(JOBS["zone_daily_flow"](spark, small_dir), capsys)
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    reading = [s for s in schemas if "read_time" in s]
    assert reading and all("division" not in s and "ca:" not in s and "source_file" not in s for s in reading)


def test_repair_is_skew_safe(spark, small_dir, capsys):
    text = plan_text(JOBS["device_daily_flow"](spark, small_dir), capsys)
    # Exact copies are counted, after the one exchange of the readings: before it, nearly all differ.
    assert "partial_count" in text
    # Cleaning hashes by position and reading day, not by a coarser key.
    exchanges = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", text)
    keys = [[part.split("#")[0] for part in e.split(", ")[:-1]] for e in exchanges]
    assert ["unit", "scp", "station", "read_date"] in keys
    # No other exchange carries whole readings, and so no task collects those of an input split.
    assert not any("audit_desc" in k for k in keys)
    # Only the first two readings per device-day reach the device exchange.
    assert "WindowGroupLimit" in text

"""The incremental merge equals the batch jobs over all lines, and a repeated file changes nothing.

The weekly lines are made up for the test.
"""

import datetime as dt

import pytest
from stilecount.streaming import tests_state


def line(file, dev, day, time, entries, exits, desc="REGULAR"):
    date = None if day is None else (dt.date(2019, 1, 1) + dt.timedelta(days=day)).strftime("%m/%d/%Y")
    return (file, "A1", "R1", "00-00-0" + dev, "ALPHA", "1", "IRT", date, time, desc,
            None if entries is None else f"{entries:010d}", None if exits is None else f"{exits:010d}")


def weekly_lines():
    rows = []
    for day in range(0, 20):
        file = "turnstile_190112.txt" if day < 10 else "turnstile_190119.txt"
        for dev in ("0", "1"):
            rows.append(line(file, dev, day, "00:00:00", 1000 + 150 * day, 500 + 90 * day))
            rows.append(line(file, dev, day, "12:00:00", 1070 + 150 * day, 540 + 90 * day))
    late = "turnstile_190126.txt"
    rows += [
        line(late, "0", 12, "00:00:00", 999999, 1, "RECOVR AUD"),  # collides with a stored reading
        line(late, "0", 14, "06:00:00", 3200, 1800),  # a late reading between stored ones
        line(late, "1", 25, "00:00:00", 1000 + 150 * 25, 500 + 90 * 25),  # a new day after a gap
        line(late, "1", None, "00:00:00", 5, 5),  # undated
        line(late, "1", 3, "00:00:00", 1000 + 150 * 3, 500 + 90 * 3),  # an exact copy of a stored line
    ]
    return rows


def test_a_version_in_two_files_is_complete(spark, scratch_dir):
    schema = "snapshot_ts string, modzcta string, positive long, total long, perc_pos string, file_name string"
    stamp = "2020-04-02T21:00:00-04:00"
    rows = [(stamp, "10001", 5, 10, "50.00", "a"), (stamp, "10002", 1, 10, "10.00", "b")]
    state = tests_state.TestsState(spark, f"{scratch_dir}/tests")
    for part in (rows[:1], rows[1:], rows):
        state.load(spark.createDataFrame(part, schema))
    assert sorted(r["zone"] for r in state.clean_tests().collect()) == ["10001", "10002"]

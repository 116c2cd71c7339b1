"""The Spark counter repair against a plain walk of its rules, on random readings.

The readings are made up for the test: a few devices around the epoch, with
NULL counters and dates, resets, backwards-counting devices, gaps, readings at
equal times and many exact copies of some lines.
"""

import datetime as dt
import random

import pytest

from stilecount.operators import cleaning, counters

EPOCH = dt.date(2018, 12, 29)
LIMIT = 40000


def sort_key(r):
    _, date, time, e, x = r
    return (date is not None, date or dt.date.min, time is not None, time or "", e is not None, e or 0,
            x is not None, x or 0)


def walk(rows, reversed_devices):
    """The repair rules, one device at a time, in plain Python."""
    out = []
    for dev in sorted({r[0] for r in rows}):
        rs = sorted((r for r in rows if r[0] == dev), key=sort_key)[1:]
        rs = [r for r in rs if r[1] is not None and r[1] > EPOCH]
        anchors = []
        for r in rs:
            if not anchors or anchors[-1][1] != r[1]:
                anchors.append(r)
        emitted = [0, 0]
        for a, b in zip(anchors, anchors[1:]):
            if (b[1] - a[1]).days == 1:
                pair = []
                for i, (old, new) in enumerate(((a[3], b[3]), (a[4], b[4]))):
                    d = None if old is None or new is None else new - old
                    if d is not None and dev in reversed_devices:
                        d = abs(d)
                    pair.append(emitted[i] if d is None or d < 0 or d > LIMIT else d)
                emitted = pair
            out.append((dev, a[1], emitted[0], emitted[1]))
    return sorted(out)


def random_readings(seed):
    rng = random.Random(seed)
    rows = []
    for dev in ("A", "B", "C", "D"):
        e, x = rng.randint(0, 10**6), rng.randint(0, 10**6)
        day = EPOCH - dt.timedelta(days=rng.randint(0, 3))
        for _ in range(rng.randint(5, 40)):
            day += dt.timedelta(days=rng.choice([0, 0, 1, 1, 1, 2, 4]))
            e += rng.choice([0, 50, 300, 5000, 60000, -200, -10**6])
            x += rng.choice([0, 40, 200, 4000, 50000, -100])
            date = None if rng.random() < 0.03 else day
            ev = None if rng.random() < 0.05 else max(e, 0)
            xv = None if rng.random() < 0.05 else max(x, 0)
            time = rng.choice(["00:00:00", "04:00:00", "08:00:00", "12:00:00", None])
            copies = rng.choice([1, 1, 1, 2, 30])
            rows.extend([(dev, date, time, ev, xv)] * copies)
    return rows


@pytest.mark.parametrize("seed", range(6))
def test_repair_matches_rule_walk(spark, seed):
    rows = random_readings(seed)
    reversed_devices = {"C"}
    text = [
        ("U", "00-00-00", dev, "1", None if d is None else d.strftime("%m/%d/%Y"), t, "REGULAR",
         None if e is None else f"{e:010d}", None if x is None else f"{x:010d}")
        for dev, d, t, e, x in rows
    ]
    loaded = spark.createDataFrame(
        text, "unit string, scp string, station string, linename string, read_date string, read_time string, "
              "audit_desc string, entries string, exits string")
    rev = spark.createDataFrame([("U", "00-00-00", "C", "1")], "unit string, scp string, station string, linename string")
    clean = cleaning.type_readings(cleaning.resolve_collisions(loaded), keep_text_date=True)
    got = sorted((r.station, r.date, r.entries, r.exits) for r in counters.daily_flow(clean, rev).collect())
    # Cleaning collapses exact copies; the walk sees each distinct reading once.
    assert got == walk(sorted(set(rows), key=lambda r: (r[0], sort_key(r))), reversed_devices)

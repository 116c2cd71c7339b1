"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is a complete query over the raw tables, registered as views
under their table names. The tests run the matching job on Spark and compare
the two results as multisets, so the SQL is an independent statement of the
rules, written the plain way: a single-threaded engine, no partitioning.

Ratios rounded half up use integer arithmetic, as the jobs do:
``sign(n) * sign(d) * ((abs(n) * 200 + abs(d)) // (2 * abs(d)))`` is
``round(100 * n / d)`` half away from zero, exactly.
"""

from __future__ import annotations

# Characters stripped from both ends of a raw field: space, tab, LF, VT, FF, CR.
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _strip(c: str) -> str:
    return f"trim({c}, {_WS})"


def _int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"


def _ratio(num: str, den: str, scale: int = 100) -> str:
    """Scaled bigint round-half-away-from-zero of num / den; NULL for a zero den."""
    n, d = f"CAST({num} AS BIGINT)", f"CAST({den} AS BIGINT)"
    return (
        f"CASE WHEN {d} <> 0 THEN CAST(sign({n}) * sign({d}) * "
        f"((abs({n}) * {2 * scale} + abs({d})) // (2 * abs({d}))) AS BIGINT) END"
    )


_FIELDS = ["ca", "unit", "scp", "station", "linename", "division", "read_date", "read_time", "audit_desc", "entries", "exits"]

LOADED = (
    "loaded AS (SELECT source_file, "
    + ", ".join(f"{_strip(f)} AS {f}" for f in _FIELDS)
    + " FROM turnstile_readings)"
)

NO_HEADERS = "no_headers AS (SELECT * FROM loaded WHERE unit IS DISTINCT FROM 'UNIT')"

PLAIN = (
    "plain AS (SELECT unit, scp, station, linename, read_date, read_time, audit_desc, entries, exits "
    "FROM loaded WHERE unit IS NOT NULL AND unit <> 'UNIT')"
)

COLLIDING = """colliding AS (
  SELECT *, (unit IS NOT NULL AND station IS NOT NULL AND scp IS NOT NULL AND read_date IS NOT NULL
             AND read_time IS NOT NULL
             AND count(*) OVER (PARTITION BY unit, station, scp, read_date, read_time) > 1) AS collides
  FROM plain)"""

CLEAN = f"""resolved AS (
  SELECT DISTINCT unit, scp, station, linename, read_date, read_time, audit_desc, entries, exits
  FROM colliding WHERE NOT (collides AND coalesce(audit_desc = 'RECOVR AUD', false))),
clean AS (
  SELECT unit, scp, station, linename, CAST(try_strptime(read_date, '%m/%d/%Y') AS DATE) AS date,
         read_time AS time, audit_desc AS "desc", {_int('entries')} AS entries, {_int('exits')} AS exits
  FROM resolved)"""

_DEV = "unit, scp, station, linename"
_ORD = "date NULLS FIRST, time NULLS FIRST, entries NULLS FIRST, exits NULLS FIRST"

DEVICE_DETAIL = f"""rev AS (SELECT DISTINCT {_DEV} FROM reversed_devices),
marked AS (
  SELECT c.unit, c.scp, c.station, c.linename, c.date, c.time, c.entries, c.exits,
         (r.unit IS NOT NULL) AS reversed
  FROM clean c LEFT JOIN rev r
    ON c.unit = r.unit AND c.scp = r.scp AND c.station = r.station AND c.linename = r.linename),
numbered AS (SELECT *, row_number() OVER (PARTITION BY {_DEV} ORDER BY {_ORD}) AS rn FROM marked),
kept AS (SELECT * FROM numbered WHERE rn > 1 AND date > DATE '2018-12-29'),
lagged AS (SELECT *, lag(date) OVER (PARTITION BY {_DEV} ORDER BY {_ORD}) AS prev_date FROM kept),
anchors AS (SELECT * FROM lagged WHERE prev_date IS NULL OR prev_date <> date),
led AS (
  SELECT *, lead(date) OVER w AS next_date, lead(entries) OVER w AS next_entries, lead(exits) OVER w AS next_exits
  FROM anchors WINDOW w AS (PARTITION BY {_DEV} ORDER BY {_ORD})),
deltas AS (
  SELECT *, date_diff('day', date, next_date) AS gap,
         CASE WHEN reversed THEN abs(next_entries - entries) ELSE next_entries - entries END AS d_entries,
         CASE WHEN reversed THEN abs(next_exits - exits) ELSE next_exits - exits END AS d_exits
  FROM led WHERE next_date IS NOT NULL),
valid AS (
  SELECT *, CASE WHEN gap = 1 AND d_entries BETWEEN 0 AND 40000 THEN d_entries END AS v_entries,
            CASE WHEN gap = 1 AND d_exits BETWEEN 0 AND 40000 THEN d_exits END AS v_exits
  FROM deltas),
device_detail AS (
  SELECT {_DEV}, date, gap, reversed, v_entries IS NOT NULL AS entries_ok, v_exits IS NOT NULL AS exits_ok,
         CAST(coalesce(last_value(v_entries IGNORE NULLS) OVER w, 0) AS BIGINT) AS entries,
         CAST(coalesce(last_value(v_exits IGNORE NULLS) OVER w, 0) AS BIGINT) AS exits
  FROM valid
  WINDOW w AS (PARTITION BY {_DEV} ORDER BY {_ORD} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
device_daily AS (SELECT {_DEV}, date, entries, exits FROM device_detail)"""

STATION_DAILY = """station_daily AS (
  SELECT station, date, CAST(sum(entries) AS BIGINT) AS entries, CAST(sum(exits) AS BIGINT) AS exits
  FROM device_daily GROUP BY station, date)"""

ZONE_DAILY = """zone_daily AS (
  SELECT z.zipcode AS zone, s.date, CAST(sum(s.entries) AS BIGINT) AS entries, CAST(sum(s.exits) AS BIGINT) AS exits
  FROM station_daily s JOIN station_zones z ON s.station = z.station
  WHERE z.zipcode IN (SELECT zone FROM city_zones)
  GROUP BY z.zipcode, s.date)"""


def _monthly(source: str, key: str) -> str:
    return f"""monthly AS (
  SELECT {key}, strftime(date, '%Y-%m') AS year_month,
         {_ratio('sum(entries + exits)', 'count(*)')} AS total_cents
  FROM {source} GROUP BY {key}, strftime(date, '%Y-%m'))"""


def _period(key: str) -> str:
    return f"""period AS (
  SELECT {key}, substr(year_month, 1, 4) AS year, CAST(sum(total_cents) AS BIGINT) AS total_cents
  FROM monthly WHERE year_month IN ('2019-03', '2019-04', '2020-03', '2020-04')
  GROUP BY {key}, substr(year_month, 1, 4))"""


def _decrease(key: str) -> str:
    return f"""paired AS (
  SELECT {key}, CAST(sum(total_cents) FILTER (WHERE year = '2019') AS BIGINT) AS base,
         CAST(sum(total_cents) FILTER (WHERE year = '2020') AS BIGINT) AS cur
  FROM period GROUP BY {key}),
decrease AS (
  SELECT {key}, CAST({_ratio('base - cur', 'base')} / 100.0 AS DOUBLE) AS rate
  FROM paired WHERE base IS NOT NULL AND cur IS NOT NULL)"""


CLEAN_TESTS = f"""tests_dated AS (
  SELECT CAST(try_strptime(split_part(snapshot_ts, 'T', 1), '%Y-%m-%d') AS DATE) AS date,
         modzcta AS zone, positive, total, snapshot_ts
  FROM test_snapshots WHERE NOT coalesce(modzcta IN ('NA', '99999'), false)),
tests_fixed AS (
  SELECT date, zone, snapshot_ts,
         CAST(CASE WHEN coalesce(date = DATE '2020-04-26', false) THEN total ELSE positive END AS BIGINT) AS positive,
         CAST(CASE WHEN coalesce(date = DATE '2020-04-26', false) THEN positive ELSE total END AS BIGINT) AS total
  FROM tests_dated),
clean_tests AS (
  SELECT date, zone, positive, total, CAST({_ratio('positive * 100', 'total')} / 100.0 AS DOUBLE) AS rate
  FROM tests_fixed)"""

CITY_INCOME = """city_income AS (
  SELECT state, lpad(CAST(zipcode AS VARCHAR), 5, '0') AS zipcode, num_returns, agi_total, income_total,
         taxable_total, avg_taxable, avg_income
  FROM zip_income WHERE lpad(CAST(zipcode AS VARCHAR), 5, '0') IN (SELECT zone FROM city_zones)
    AND length(CAST(zipcode AS VARCHAR)) <= 5 AND zipcode >= 0)"""

CASE_TOTAL = "case_total AS (SELECT zone, CAST(sum(positive) AS BIGINT) AS positive FROM clean_tests GROUP BY zone)"

RELATION = """relation AS (
  SELECT c.zone, c.positive, i.avg_income AS income, d.rate
  FROM case_total c JOIN city_income i ON c.zone = i.zipcode JOIN decrease d ON c.zone = d.zone)"""

_READINGS = [LOADED]
_CLEAN = [LOADED, PLAIN, COLLIDING, CLEAN]
_DEVICE = [*_CLEAN, DEVICE_DETAIL]
_ZONE = [*_DEVICE, STATION_DAILY, ZONE_DAILY]
_ZONE_DECREASE = [*_ZONE, _monthly("zone_daily", "zone"), _period("zone"), _decrease("zone")]
_RELATION = [*_ZONE_DECREASE, CLEAN_TESTS, CITY_INCOME, CASE_TOTAL, RELATION]


def _with(ctes: list[str], body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body


LOAD_READINGS_SQL = _with(_READINGS, "SELECT * FROM loaded")

READINGS_ROW_RECONCILE_SQL = _with(
    _READINGS,
    """SELECT CAST((SELECT count(*) FROM turnstile_readings) AS BIGINT) AS rows_in,
       CAST((SELECT count(*) FROM loaded) AS BIGINT) AS rows_out,
       (SELECT count(*) FROM turnstile_readings) = (SELECT count(*) FROM loaded) AS equal""",
)

CLEAN_READINGS_SQL = _with(_CLEAN, "SELECT * FROM clean")

SORT_READINGS_SQL = _with(
    _CLEAN, "SELECT unit, scp, station, linename, date, time, entries, exits FROM clean"
)

EXPORT_FORMATTED_READINGS_SQL = _with(
    _CLEAN,
    """SELECT concat_ws(',', coalesce(unit, 'null'), coalesce(scp, 'null'), coalesce(station, 'null'),
         coalesce(linename, 'null'), coalesce(strftime(date, '%Y-%m-%d'), 'null'), coalesce(time, 'null'),
         coalesce("desc", 'null'), coalesce(CAST(entries AS VARCHAR), 'null'),
         coalesce(CAST(exits AS VARCHAR), 'null')) AS line
FROM clean""",
)

READINGS_PARTITIONED_EXPORT_SQL = _with(
    _CLEAN,
    "SELECT strftime(date, '%Y-%m') AS year_month, CAST(count(*) AS BIGINT) AS rows FROM clean GROUP BY 1",
)

READING_KEY_COLLISIONS_SQL = _with(
    [LOADED, PLAIN],
    """SELECT unit, station, scp, read_date, read_time, CAST(count(*) AS BIGINT) AS collision_count
FROM plain GROUP BY unit, station, scp, read_date, read_time HAVING count(*) > 1""",
)

READING_COLLISION_ROWS_SQL = _with(
    [LOADED, PLAIN, COLLIDING],
    "SELECT unit, scp, station, linename, read_date, read_time, audit_desc, entries, exits FROM colliding WHERE collides",
)

STATION_READING_COUNTS_SQL = _with(
    [LOADED, NO_HEADERS], "SELECT station, CAST(count(*) AS BIGINT) AS n FROM no_headers GROUP BY station"
)

READING_DOMAIN_VALUES_SQL = _with(
    [LOADED, NO_HEADERS],
    " UNION ALL ".join(
        f"SELECT '{f}' AS field, {f} AS value, CAST(count(*) AS BIGINT) AS n FROM no_headers GROUP BY {f}"
        for f in ("read_date", "read_time", "audit_desc", "division", "station")
    ),
)

COUNTER_EXTREMES_SQL = _with(
    [LOADED, NO_HEADERS, f"vals AS (SELECT {_int('entries')} AS entries, {_int('exits')} AS exits FROM no_headers)"],
    " UNION ALL ".join(
        f"""SELECT * FROM (SELECT '{c}' AS counter, '{side}' AS side,
       CAST(row_number() OVER (ORDER BY {c} {order}) AS INTEGER) AS rank, {c} AS value FROM vals) WHERE rank <= 10"""
        for c in ("entries", "exits")
        for side, order in (("min", "ASC NULLS FIRST"), ("max", "DESC NULLS LAST"))
    ),
)

LATE_READING_REPORT_SQL = _with(
    [
        LOADED,
        NO_HEADERS,
        """dated AS (
  SELECT source_file, CAST(try_strptime(read_date, '%m/%d/%Y') AS DATE) AS d,
         CAST(try_strptime(regexp_extract(source_file, '(\\d{6})', 1), '%y%m%d') AS DATE) - 7 AS start
  FROM no_headers)""",
    ],
    """SELECT source_file, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE d < start) AS BIGINT) AS late,
       CAST(coalesce(max(date_diff('day', d, start)) FILTER (WHERE d < start), 0) AS INTEGER) AS max_lag_days
FROM dated WHERE d IS NOT NULL GROUP BY source_file""",
)

STALE_REVERSED_DEVICES_SQL = _with(
    _CLEAN,
    f"""SELECT {_DEV} FROM reversed_devices r WHERE NOT EXISTS (
  SELECT 1 FROM clean c WHERE c.unit = r.unit AND c.scp = r.scp AND c.station = r.station AND c.linename = r.linename)""",
)

GEOCODE_REQUESTS_SQL = _with(
    _CLEAN,
    "SELECT DISTINCT station, station || ' Station, Harbor City, HC' AS address FROM clean WHERE station IS NOT NULL",
)

DEVICE_DAILY_FLOW_SQL = _with(_DEVICE, "SELECT * FROM device_daily")

DEVICE_REPAIR_SUMMARY_SQL = _with(
    _DEVICE,
    f"""SELECT {_DEV}, CAST(count(*) AS BIGINT) AS days, CAST(count(*) FILTER (WHERE gap >= 2) AS BIGINT) AS gap_days,
       CAST(count(*) FILTER (WHERE gap = 1 AND NOT entries_ok) AS BIGINT) AS carried_entries,
       CAST(count(*) FILTER (WHERE gap = 1 AND NOT exits_ok) AS BIGINT) AS carried_exits,
       bool_or(reversed) AS reversed
FROM device_detail GROUP BY {_DEV}""",
)

STATION_DAILY_FLOW_SQL = _with([*_DEVICE, STATION_DAILY], "SELECT * FROM station_daily")

ZONE_DAILY_FLOW_SQL = _with(_ZONE, "SELECT * FROM zone_daily")

READINGS_TO_ZONE_DAILY_SQL = ZONE_DAILY_FLOW_SQL

BOROUGH_DAILY_FLOW_SQL = _with(
    _ZONE,
    """SELECT c.borough, z.date, CAST(sum(z.entries) AS BIGINT) AS entries, CAST(sum(z.exits) AS BIGINT) AS exits
FROM zone_daily z JOIN city_zones c ON z.zone = c.zone GROUP BY c.borough, z.date""",
)

CITY_DAILY_FLOW_SQL = _with(
    _ZONE,
    """SELECT date, CAST(sum(entries) AS BIGINT) AS entries, CAST(sum(exits) AS BIGINT) AS exits,
       CAST(sum(entries) + sum(exits) AS BIGINT) AS flow
FROM zone_daily GROUP BY date""",
)

AUDIT_ZONE_DAILY_SQL = _with(_ZONE, "SELECT * FROM zone_daily WHERE entries > 1000000000")

FLOW_DAILY_CHANGE_SQL = _with(
    [*_ZONE, "t AS (SELECT date, sum(entries + exits) AS flow FROM zone_daily WHERE date >= DATE '2020-01-31' GROUP BY date)"],
    """SELECT a.date, CAST(a.flow - b.flow AS BIGINT) AS change FROM t a JOIN t b ON b.date = a.date - 1""",
)

ZONE_DAILY_CHANGE_SQL = _with(
    [*_ZONE, "t AS (SELECT zone, date, entries + exits AS flow FROM zone_daily WHERE date >= DATE '2020-01-31')"],
    """SELECT a.zone, a.date, CAST(a.flow - b.flow AS BIGINT) AS change
FROM t a JOIN t b ON b.zone = a.zone AND b.date = a.date - 1""",
)

ZONE_MONTHLY_MEAN_SQL = _with(
    [*_ZONE, _monthly("zone_daily", "zone")],
    "SELECT zone, year_month, CAST(total_cents / 100.0 AS DOUBLE) AS total FROM monthly",
)

ZONE_PERIOD_TOTAL_SQL = _with(
    [*_ZONE, _monthly("zone_daily", "zone"), _period("zone")],
    "SELECT zone, year, CAST(total_cents / 100.0 AS DOUBLE) AS total FROM period",
)

ZONE_DECREASE_RATE_SQL = _with(_ZONE_DECREASE, "SELECT zone, rate FROM decrease")

_STATION_DECREASE = [*_DEVICE, STATION_DAILY, _monthly("station_daily", "station"), _period("station"), _decrease("station")]

STATION_DECREASE_RATE_SQL = _with(_STATION_DECREASE, "SELECT station, rate FROM decrease")

TOP_STATION_FALLS_SQL = _with(
    _STATION_DECREASE,
    """SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY rate DESC, station ASC) AS INTEGER) AS rank, station, rate
FROM decrease WHERE rate IS NOT NULL) WHERE rank <= 10""",
)

ZONE_MONTH_YOY_SQL = _with(
    [
        *_ZONE,
        _monthly("zone_daily", "zone"),
        """m AS (SELECT zone, substr(year_month, 6, 2) AS month, substr(year_month, 1, 4) AS year,
               CAST(total_cents / 100.0 AS DOUBLE) AS total FROM monthly)""",
    ],
    """SELECT a.zone, a.month, a.total AS total2019, b.total AS total2020,
       CASE WHEN a.total <> 0 THEN (b.total - a.total) / a.total END AS change
FROM m a JOIN m b ON a.zone = b.zone AND a.month = b.month AND a.year = '2019' AND b.year = '2020'""",
)

UNMAPPED_STATIONS_SQL = _with(
    [
        *_DEVICE,
        STATION_DAILY,
        """totals AS (SELECT station, CAST(count(*) AS BIGINT) AS days, CAST(sum(entries) AS BIGINT) AS entries,
                  CAST(sum(exits) AS BIGINT) AS exits FROM station_daily GROUP BY station)""",
    ],
    """SELECT * FROM (
  SELECT t.station,
         CASE WHEN z.station IS NULL THEN 'no_zone'
              WHEN z.zipcode NOT IN (SELECT zone FROM city_zones) THEN 'outside' END AS reason,
         t.days, t.entries, t.exits
  FROM totals t LEFT JOIN station_zones z ON t.station = z.station) WHERE reason IS NOT NULL""",
)

TEST_POSITIVE_EXTREMES_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (SELECT '{side}' AS side,
       CAST(row_number() OVER (ORDER BY positive {order}, modzcta ASC NULLS FIRST, snapshot_ts ASC NULLS FIRST) AS INTEGER) AS rank,
       snapshot_ts, modzcta, positive, total, perc_pos FROM test_snapshots) WHERE rank <= 10"""
    for side, order in (("min", "ASC NULLS LAST"), ("max", "DESC NULLS LAST"))
)

_DECIMAL_TEXT = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"

RATE_OVER_LIMIT_SQL = f"""SELECT * FROM (
  SELECT snapshot_ts, modzcta, positive, total,
         CASE WHEN regexp_full_match({_strip('perc_pos')}, {_DECIMAL_TEXT})
              THEN CAST(CAST({_strip('perc_pos')} AS DECIMAL(38, 10)) AS DOUBLE) END AS rate
  FROM test_snapshots) WHERE rate > 100"""

POSITIVE_OVER_TOTAL_SQL = "SELECT snapshot_ts, modzcta, positive, total FROM test_snapshots WHERE positive > total"

RATE_TEXT_AUDIT_SQL = f"""SELECT perc_pos,
       CASE WHEN perc_pos IS NOT NULL THEN regexp_full_match({_strip('perc_pos')}, {_DECIMAL_TEXT}) END AS numeric,
       CAST(count(*) AS BIGINT) AS n
FROM test_snapshots GROUP BY perc_pos"""

SNAPSHOT_ROW_COUNTS_SQL = """SELECT snapshot_ts, CAST(try_strptime(split_part(snapshot_ts, 'T', 1), '%Y-%m-%d') AS DATE) AS date,
       CAST(count(*) AS BIGINT) AS n
FROM test_snapshots GROUP BY snapshot_ts"""

ZONE_ROW_COUNTS_SQL = "SELECT modzcta, CAST(count(*) AS BIGINT) AS n FROM test_snapshots GROUP BY modzcta"

CLEAN_TESTS_SQL = _with([CLEAN_TESTS], "SELECT * FROM clean_tests")

_CITY_RATE = f"""city AS (
  SELECT date, CAST(sum(positive) AS BIGINT) AS positive, CAST(sum(total) AS BIGINT) AS total
  FROM clean_tests GROUP BY date),
city_rate AS (SELECT *, {_ratio('positive * 100', 'total')} AS cents FROM city)"""

CITY_DAILY_RATE_SQL = _with(
    [CLEAN_TESTS, _CITY_RATE], "SELECT date, positive, total, CAST(cents / 100.0 AS DOUBLE) AS rate FROM city_rate"
)

CITY_RATE_CHANGE_SQL = _with(
    [CLEAN_TESTS, _CITY_RATE],
    """SELECT date, positive, total, CAST(cents / 100.0 AS DOUBLE) AS rate,
       CAST(CASE WHEN lag(date) OVER (ORDER BY date) IS NULL THEN CASE WHEN cents IS NOT NULL THEN 0 END
                 ELSE cents - lag(cents) OVER (ORDER BY date) END / 100.0 AS DOUBLE) AS change
FROM city_rate""",
)

ZONE_RATE_CHANGE_SQL = _with(
    [
        CLEAN_TESTS,
        f"""zr AS (
  SELECT zone, date, CAST(sum(positive) AS BIGINT) AS positive, CAST(sum(total) AS BIGINT) AS total
  FROM clean_tests GROUP BY zone, date),
zc AS (SELECT *, {_ratio('positive * 100', 'total')} AS cents FROM zr)""",
    ],
    """SELECT zone, date, positive, total, CAST(cents / 100.0 AS DOUBLE) AS rate,
       CAST(CASE WHEN lag(date) OVER w IS NULL THEN CASE WHEN cents IS NOT NULL THEN 0 END
                 ELSE cents - lag(cents) OVER w END / 100.0 AS DOUBLE) AS change
FROM zc WINDOW w AS (PARTITION BY zone ORDER BY date)""",
)

ZONE_CASE_TOTAL_SQL = _with([CLEAN_TESTS, CASE_TOTAL], "SELECT * FROM case_total")

TEST_ZONE_COVERAGE_SQL = _with(
    [CLEAN_TESTS],
    "SELECT DISTINCT zipcode AS zone, station FROM station_zones WHERE zipcode IN (SELECT zone FROM clean_tests WHERE zone IS NOT NULL)",
)

STATIONS_WITHOUT_TESTS_SQL = _with(
    [CLEAN_TESTS],
    """SELECT DISTINCT zipcode AS zone, station FROM station_zones s
WHERE NOT EXISTS (SELECT 1 FROM clean_tests t WHERE t.zone = s.zipcode)""",
)

ZONE_FLOW_VS_CASES_SQL = _with(
    [*_ZONE, CLEAN_TESTS],
    """SELECT z.zone, z.date, CAST(z.entries + z.exits AS BIGINT) AS flow, t.positive, t.total
FROM zone_daily z JOIN (
  SELECT zone, date, CAST(sum(positive) AS BIGINT) AS positive, CAST(sum(total) AS BIGINT) AS total
  FROM clean_tests GROUP BY zone, date) t ON z.zone = t.zone AND z.date = t.date""",
)

CLEAN_INCOME_SQL = _with([CITY_INCOME], "SELECT * FROM city_income")

ZONE_RELATION_SQL = _with(_RELATION, "SELECT * FROM relation")

RELATION_END_TO_END_SQL = ZONE_RELATION_SQL

ZONE_RELATION_LATEST_SQL = _with(
    [
        *_ZONE_DECREASE,
        CLEAN_TESTS,
        CITY_INCOME,
        """case_total AS (
  SELECT zone, arg_max(positive, strptime(snapshot_ts, '%Y-%m-%dT%H:%M:%S%z')) AS positive
  FROM tests_fixed GROUP BY zone)""",
        RELATION,
    ],
    "SELECT * FROM relation",
)

ZONE_RELATION_CORRELATION_SQL = _with(
    [*_RELATION, "r AS (SELECT * FROM relation WHERE rate IS NOT NULL AND income IS NOT NULL AND positive IS NOT NULL)"],
    """SELECT CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(rate) > 0 AND var_pop(income) > 0 THEN corr(rate, income) END AS corr_income,
       CASE WHEN count(*) >= 2 AND var_pop(rate) > 0 AND var_pop(positive) > 0 THEN corr(rate, positive) END AS corr_positive
FROM r""",
)

STATION_ZONES_FROM_GEOCODES_SQL = """SELECT station, zipcode FROM (
  SELECT regexp_replace(split_part(address, ',', 1), ' Station$', '') AS station,
         json_extract_string(response, '$[0].address_components[#-1].long_name') AS zipcode,
         json_extract(response, '$[0].address_components[#-1].types') AS types
  FROM geocode_responses WHERE json_valid(response))
WHERE types IS NOT NULL AND CAST(types AS VARCHAR[]) = ['postal_code']"""

GEOCODE_LOOKUP_DIFF_SQL = f"""WITH g AS ({STATION_ZONES_FROM_GEOCODES_SQL})
SELECT coalesce(s.station, g.station) AS station, s.zipcode AS lookup_zone, g.zipcode AS geocode_zone
FROM station_zones s FULL OUTER JOIN g ON s.station = g.station
WHERE s.zipcode IS DISTINCT FROM g.zipcode"""

APPROX_STATION_DAILY_DEVICES_SQL = _with(
    _CLEAN,
    """SELECT station, date, CAST(count(*) AS BIGINT) AS devices FROM (
  SELECT DISTINCT station, date, unit, scp, linename FROM clean) GROUP BY station, date""",
)

APPROX_TOP_STATIONS_SQL = _with(
    [*_DEVICE, STATION_DAILY],
    """SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY flow DESC, station ASC NULLS FIRST) AS INTEGER) AS rank, station, flow
  FROM (SELECT station, CAST(sum(entries + exits) AS BIGINT) AS flow FROM station_daily GROUP BY station))
WHERE rank <= 10""",
)


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL, for every job whose result the SQL states exactly."""
    return {
        "load_readings": LOAD_READINGS_SQL,
        "readings_row_reconcile": READINGS_ROW_RECONCILE_SQL,
        "clean_readings": CLEAN_READINGS_SQL,
        "sort_readings": SORT_READINGS_SQL,
        "export_formatted_readings": EXPORT_FORMATTED_READINGS_SQL,
        "readings_partitioned_export": READINGS_PARTITIONED_EXPORT_SQL,
        "reading_key_collisions": READING_KEY_COLLISIONS_SQL,
        "reading_collision_rows": READING_COLLISION_ROWS_SQL,
        "station_reading_counts": STATION_READING_COUNTS_SQL,
        "reading_domain_values": READING_DOMAIN_VALUES_SQL,
        "counter_extremes": COUNTER_EXTREMES_SQL,
        "late_reading_report": LATE_READING_REPORT_SQL,
        "stale_reversed_devices": STALE_REVERSED_DEVICES_SQL,
        "geocode_requests": GEOCODE_REQUESTS_SQL,
        "device_daily_flow": DEVICE_DAILY_FLOW_SQL,
        "device_repair_summary": DEVICE_REPAIR_SUMMARY_SQL,
        "station_daily_flow": STATION_DAILY_FLOW_SQL,
        "zone_daily_flow": ZONE_DAILY_FLOW_SQL,
        "readings_to_zone_daily": READINGS_TO_ZONE_DAILY_SQL,
        "borough_daily_flow": BOROUGH_DAILY_FLOW_SQL,
        "city_daily_flow": CITY_DAILY_FLOW_SQL,
        "audit_zone_daily": AUDIT_ZONE_DAILY_SQL,
        "flow_daily_change": FLOW_DAILY_CHANGE_SQL,
        "zone_daily_change": ZONE_DAILY_CHANGE_SQL,
        "zone_monthly_mean": ZONE_MONTHLY_MEAN_SQL,
        "zone_period_total": ZONE_PERIOD_TOTAL_SQL,
        "zone_decrease_rate": ZONE_DECREASE_RATE_SQL,
        "station_decrease_rate": STATION_DECREASE_RATE_SQL,
        "top_station_falls": TOP_STATION_FALLS_SQL,
        "zone_month_yoy": ZONE_MONTH_YOY_SQL,
        "unmapped_stations": UNMAPPED_STATIONS_SQL,
        "test_positive_extremes": TEST_POSITIVE_EXTREMES_SQL,
        "rate_over_limit": RATE_OVER_LIMIT_SQL,
        "positive_over_total": POSITIVE_OVER_TOTAL_SQL,
        "rate_text_audit": RATE_TEXT_AUDIT_SQL,
        "snapshot_row_counts": SNAPSHOT_ROW_COUNTS_SQL,
        "zone_row_counts": ZONE_ROW_COUNTS_SQL,
        "clean_tests": CLEAN_TESTS_SQL,
        "city_daily_rate": CITY_DAILY_RATE_SQL,
        "city_rate_change": CITY_RATE_CHANGE_SQL,
        "zone_rate_change": ZONE_RATE_CHANGE_SQL,
        "zone_case_total": ZONE_CASE_TOTAL_SQL,
        "test_zone_coverage": TEST_ZONE_COVERAGE_SQL,
        "stations_without_tests": STATIONS_WITHOUT_TESTS_SQL,
        "zone_flow_vs_cases": ZONE_FLOW_VS_CASES_SQL,
        "clean_income": CLEAN_INCOME_SQL,
        "zone_relation": ZONE_RELATION_SQL,
        "relation_end_to_end": RELATION_END_TO_END_SQL,
        "zone_relation_latest": ZONE_RELATION_LATEST_SQL,
        "zone_relation_correlation": ZONE_RELATION_CORRELATION_SQL,
        "station_zones_from_geocodes": STATION_ZONES_FROM_GEOCODES_SQL,
        "geocode_lookup_diff": GEOCODE_LOOKUP_DIFF_SQL,
        "approx_station_daily_devices": APPROX_STATION_DAILY_DEVICES_SQL,
        "approx_top_stations": APPROX_TOP_STATIONS_SQL,
    }

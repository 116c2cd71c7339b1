"""Reference SQL (DuckDB dialect) of the jobs in ``study_jobs``, over the raw tables."""

from __future__ import annotations

from stilecount.plans.reference_sql import (
    CITY_INCOME, CLEAN, CLEAN_TESTS, COLLIDING, DEVICE_DETAIL, LOADED, PLAIN, STATION_DAILY, STATION_DECREASE_RATE_SQL,
    STATION_ZONES_FROM_GEOCODES_SQL, ZONE_DAILY,
)

_DEVICE = "unit, scp, station, linename"
_CLEAN = ", ".join([LOADED, PLAIN, COLLIDING, CLEAN])
_ZONES = ", ".join([_CLEAN, DEVICE_DETAIL, STATION_DAILY, ZONE_DAILY])

PUBLISHED_RATES_IN_ORDER = """
SELECT row_number() OVER (ORDER BY perc_pos DESC NULLS LAST) AS position, perc_pos FROM test_snapshots"""

READINGS_BY_RULE = f"""WITH {LOADED}, tested AS (
  SELECT source_file, coalesce(unit = 'UNIT', false) AS header,
    NOT coalesce(unit <> '' AND scp <> '' AND station <> '' AND linename <> '', false) AS device,
    NOT coalesce(regexp_full_match(read_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND try_strptime(read_date, '%m/%d/%Y') IS NOT NULL, false) AS date,
    NOT coalesce(regexp_full_match(read_time, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') AND substr(read_time, 1, 2) < '24'
      AND substr(read_time, 4, 2) < '60' AND substr(read_time, 7, 2) < '60', false) AS time,
    NOT coalesce(audit_desc IN ('REGULAR', 'RECOVR AUD'), false) AS descr,
    NOT coalesce(division IN ('BMT', 'IND', 'IRT', 'PTH', 'RIT', 'SRT'), false) AS division,
    NOT coalesce(regexp_full_match(entries, '[0-9]+') AND regexp_full_match(exits, '[0-9]+'), false) AS register
  FROM loaded)
SELECT source_file, count(*) FILTER (header) AS headers,
  count(*) FILTER (NOT header AND NOT (device OR date OR time OR descr OR division OR register)) AS accepted,
  count(*) FILTER (NOT header AND (device OR date OR time OR descr OR division OR register)) AS rejected,
  count(*) FILTER (NOT header AND device) AS bad_device, count(*) FILTER (NOT header AND date) AS bad_date,
  count(*) FILTER (NOT header AND time) AS bad_time, count(*) FILTER (NOT header AND descr) AS bad_desc,
  count(*) FILTER (NOT header AND division) AS bad_division, count(*) FILTER (NOT header AND register) AS bad_register
FROM tested GROUP BY source_file"""

_NEW_CASES = f"""{CLEAN_TESTS}, latest AS (
  SELECT zone, date, positive, total FROM tests_fixed
  QUALIFY row_number() OVER (PARTITION BY zone, date ORDER BY CAST(snapshot_ts AS TIMESTAMPTZ) DESC, snapshot_ts DESC) = 1),
since AS (
  SELECT *, positive - lag(positive) OVER w AS new_positive, total - lag(total) OVER w AS new_total,
    CAST(date_diff('day', lag(date) OVER w, date) AS INTEGER) AS days
  FROM latest WINDOW w AS (PARTITION BY zone ORDER BY date)),
new_cases AS (
  SELECT *, CASE WHEN new_total > 0 THEN
    CAST(sign(new_positive) * ((abs(new_positive) * 20000 + new_total) // (2 * new_total)) AS BIGINT) / 100.0 END AS rate
  FROM since)"""

NEW_CASES_BY_ZONE = f"WITH {_NEW_CASES} SELECT zone, date, positive, total, new_positive, new_total, days, rate FROM new_cases"

FLOW_BY_HOUR_BAND = f"""WITH {_CLEAN}, timed AS (
  SELECT c.*, date + CAST(time AS TIME) AS stamp,
    EXISTS (FROM reversed_devices r WHERE r.unit = c.unit AND r.scp = c.scp AND r.station = c.station AND r.linename = c.linename) AS reversed
  FROM clean c WHERE date IS NOT NULL AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')),
steps AS (
  SELECT station, stamp, lag(stamp) OVER w AS since, reversed, entries - lag(entries) OVER w AS d_in, exits - lag(exits) OVER w AS d_out
  FROM timed WINDOW w AS (PARTITION BY {_DEVICE} ORDER BY stamp, entries NULLS FIRST, exits NULLS FIRST)),
judged AS (
  SELECT station, since + (stamp - since) / 2 AS middle, CASE WHEN reversed THEN abs(d_in) ELSE d_in END AS d_in,
    CASE WHEN reversed THEN abs(d_out) ELSE d_out END AS d_out
  FROM steps WHERE stamp - since <= INTERVAL 4 HOUR)
SELECT station, strftime(middle, '%Y-%m') AS year_month, CAST(hour(middle) // 4 AS INTEGER) AS band, count(*) AS intervals,
  CAST(sum(CASE WHEN d_in BETWEEN 0 AND 40000 THEN d_in ELSE 0 END) AS BIGINT) AS entries,
  CAST(sum(CASE WHEN d_out BETWEEN 0 AND 40000 THEN d_out ELSE 0 END) AS BIGINT) AS exits
FROM judged GROUP BY ALL"""

DEVICE_SILENCES = f"""WITH {_CLEAN}, {DEVICE_DETAIL}, days AS (SELECT DISTINCT {_DEVICE}, date FROM clean WHERE date IS NOT NULL),
spans AS (SELECT *, lead(date) OVER (PARTITION BY {_DEVICE} ORDER BY date) AS next_date FROM days),
moved AS (SELECT {_DEVICE}, date, next_entries - entries AS moved_entries, next_exits - exits AS moved_exits FROM led)
SELECT s.unit, s.scp, s.station, s.linename, s.date AS last_date, s.next_date, CAST(date_diff('day', s.date, s.next_date) - 1 AS INTEGER) AS silent_days,
  f.date IS NOT NULL AS carried, f.entries AS carried_entries, f.exits AS carried_exits, m.moved_entries, m.moved_exits
FROM spans s
LEFT JOIN device_daily f ON s.date = f.date AND (s.unit, s.scp, s.station, s.linename) IS NOT DISTINCT FROM (f.unit, f.scp, f.station, f.linename)
LEFT JOIN moved m ON f.date = m.date AND (f.unit, f.scp, f.station, f.linename) IS NOT DISTINCT FROM (m.unit, m.scp, m.station, m.linename)
  AND m.date IN (SELECT date FROM led l WHERE l.next_date IS NOT NULL)
WHERE date_diff('day', s.date, s.next_date) >= 2"""

_YEAR_BEFORE = f"""{_ZONES}, flows AS (SELECT zone, date, entries + exits AS flow FROM zone_daily),
pairs AS (SELECT a.zone, a.date, a.flow, b.flow AS base_flow FROM flows a JOIN flows b ON a.zone = b.zone AND b.date = a.date - 364)"""

RECOVERY_BY_WEEKDAY = f"""WITH {_YEAR_BEFORE}
SELECT zone, CAST(date_trunc('week', date) AS DATE) AS week, CAST(isodow(date) AS INTEGER) AS weekday, flow, base_flow,
  flow / nullif(base_flow, 0) AS share
FROM pairs WHERE date >= DATE '2020-03-16'"""

CORRELATION_BY_LAG = f"""WITH {_YEAR_BEFORE}, {_NEW_CASES}, lags AS (SELECT CAST(range AS INTEGER) AS lag FROM range(22)),
met AS (
  SELECT l.lag, p.flow / p.base_flow AS share, c.rate
  FROM lags l, new_cases c JOIN pairs p ON p.zone = c.zone AND p.date = c.date - l.lag WHERE c.rate IS NOT NULL AND p.base_flow > 0)
SELECT l.lag, count(m.rate) AS n,
  CASE WHEN min(share) < max(share) AND min(rate) < max(rate) THEN corr(share, rate) END AS corr
FROM lags l LEFT JOIN met m ON l.lag = m.lag GROUP BY l.lag"""

FLOW_BY_INCOME_BAND = f"""WITH {_YEAR_BEFORE}, {CITY_INCOME},
means AS (SELECT zipcode AS zone, avg(avg_income) AS income FROM city_income WHERE avg_income IS NOT NULL GROUP BY zipcode),
bands AS (SELECT zone, ntile(5) OVER (ORDER BY income, zone) AS band FROM means WHERE zone IN (SELECT zone FROM flows))
SELECT CAST(band AS INTEGER) AS band, CAST(date_trunc('week', date) AS DATE) AS week, count(DISTINCT zone) AS zones,
  CAST(sum(flow) AS BIGINT) AS flow, CAST(sum(base_flow) AS BIGINT) AS base_flow, sum(flow) / nullif(sum(base_flow), 0) AS share
FROM pairs JOIN bands USING (zone) GROUP BY ALL"""

DEVICES_BY_DIRECTION = f"""WITH {_CLEAN}, changes AS (
  SELECT {_DEVICE}, unnest([entries - lag(entries) OVER w, exits - lag(exits) OVER w]) AS change
  FROM clean WHERE date IS NOT NULL
  WINDOW w AS (PARTITION BY {_DEVICE} ORDER BY date, time NULLS FIRST, entries NULLS FIRST, exits NULLS FIRST)),
counted AS (
  SELECT {_DEVICE}, count(*) FILTER (change BETWEEN 1 AND 40000) AS ups, count(*) FILTER (change BETWEEN -40000 AND -1) AS downs
  FROM changes GROUP BY {_DEVICE}),
judged AS (
  SELECT {_DEVICE}, coalesce(listed, false) AS listed, coalesce(ups, 0) AS ups, coalesce(downs, 0) AS downs
  FROM counted FULL JOIN (SELECT *, true AS listed FROM reversed_devices) USING ({_DEVICE}))
SELECT {_DEVICE}, listed, CASE WHEN ups <> downs THEN downs > ups END AS backwards, ups, downs FROM judged WHERE listed OR downs > ups"""

MISSES_OF_CARRIED_VALUES = f"""WITH {_CLEAN}, {DEVICE_DETAIL}, measured AS (
  SELECT 'entries' AS counter, {_DEVICE}, date, entries AS flow FROM device_detail WHERE entries_ok
  UNION ALL SELECT 'exits', {_DEVICE}, date, exits FROM device_detail WHERE exits_ok)
SELECT a.counter, CAST(isodow(a.date) AS INTEGER) AS weekday, count(*) AS n, CAST(sum(a.flow) AS BIGINT) AS actual,
  CAST(sum(d.flow) AS BIGINT) AS day_before, CAST(sum(w.flow) AS BIGINT) AS week_before,
  CAST(sum(abs(a.flow - d.flow)) AS BIGINT) AS day_miss, CAST(sum(abs(a.flow - w.flow)) AS BIGINT) AS week_miss
FROM measured a
JOIN measured d ON d.counter = a.counter AND d.date = a.date - 1 AND a.unit IS NOT DISTINCT FROM d.unit AND a.scp IS NOT DISTINCT FROM d.scp
  AND a.station IS NOT DISTINCT FROM d.station AND a.linename IS NOT DISTINCT FROM d.linename
JOIN measured w ON w.counter = a.counter AND w.date = a.date - 7 AND a.unit IS NOT DISTINCT FROM w.unit AND a.scp IS NOT DISTINCT FROM w.scp
  AND a.station IS NOT DISTINCT FROM w.station AND a.linename IS NOT DISTINCT FROM w.linename
GROUP BY ALL"""

ZONES_OF_ALL_STATIONS = f"""WITH {_CLEAN}, stations AS (SELECT station, count(*) AS readings FROM clean WHERE station IS NOT NULL GROUP BY station),
curated AS (SELECT station, arg_min(zipcode, idx) AS zone FROM station_zones GROUP BY station),
strict AS ({STATION_ZONES_FROM_GEOCODES_SQL}),
results AS (
  SELECT address, i, unnest(CAST(json_extract(response, '$[*].address_components') AS JSON[])[i:i]) AS components
  FROM geocode_responses, range(1, 20) r(i) WHERE json_valid(response)),
named AS (
  SELECT address, i, j, json_extract_string(components, '$[' || j || '].long_name') AS name
  FROM results, range(20) r(j) WHERE json_contains(json_extract(components, '$[' || j || '].types'), '"postal_code"')),
loose AS (SELECT address, arg_min(name, i * 100 + j) AS zone FROM named WHERE name IS NOT NULL GROUP BY address)
SELECT s.station, coalesce(c.zone, g.zipcode, l.zone) AS zone,
  CASE WHEN c.zone IS NOT NULL THEN 'lookup' WHEN g.zipcode IS NOT NULL THEN 'geocoder' WHEN l.zone IS NOT NULL THEN 'component' ELSE 'none' END AS source,
  coalesce(coalesce(c.zone, g.zipcode, l.zone) IN (SELECT zone FROM city_zones), false) AS in_city, readings
FROM stations s LEFT JOIN curated c ON s.station = c.station LEFT JOIN strict g ON s.station = g.station
LEFT JOIN loose l ON l.address = s.station || ' Station, Harbor City, HC'"""

RUSH_HOURS_BY_STATION = f"""WITH bands AS ({FLOW_BY_HOUR_BAND}), rates AS ({STATION_DECREASE_RATE_SQL}), halves AS (
  SELECT station, CAST(coalesce(sum(entries) FILTER (band <= 2), 0) AS BIGINT) AS morning_entries,
    CAST(coalesce(sum(exits) FILTER (band <= 2), 0) AS BIGINT) AS morning_exits,
    CAST(coalesce(sum(entries) FILTER (band >= 4), 0) AS BIGINT) AS evening_entries,
    CAST(coalesce(sum(exits) FILTER (band >= 4), 0) AS BIGINT) AS evening_exits
  FROM bands WHERE year_month IN ('2019-03', '2019-04') AND band IN (1, 2, 4, 5) GROUP BY station)
SELECT h.*, (morning_entries + evening_exits) / nullif(morning_entries + morning_exits + evening_entries + evening_exits, 0) AS home_share, rate
FROM halves h LEFT JOIN rates r ON h.station IS NOT DISTINCT FROM r.station"""

BEST_SPLIT_BY_ZONE = f"""WITH {_YEAR_BEFORE}, shares AS (
  SELECT zone, date, flow / base_flow AS share, row_number() OVER (PARTITION BY zone ORDER BY date) AS i, count(*) OVER (PARTITION BY zone) AS days
  FROM pairs WHERE base_flow > 0),
splits AS (
  SELECT s.zone, s.date, avg(o.share) FILTER (o.i < s.i) AS before, avg(o.share) FILTER (o.i >= s.i) AS after,
    var_pop(o.share) FILTER (o.i < s.i) * (s.i - 1) + var_pop(o.share) FILTER (o.i >= s.i) * (s.days - s.i + 1) AS cost
  FROM shares s JOIN shares o ON s.zone = o.zone WHERE s.i > 7 AND s.days - s.i >= 6 GROUP BY s.zone, s.date, s.i, s.days),
best AS (SELECT * FROM splits WHERE after < before - 1e-12 QUALIFY row_number() OVER (PARTITION BY zone ORDER BY round(cost, 12), date) = 1)
SELECT z.zone, z.days, b.date AS fall_date, before AS share_before, after AS share_after
FROM (SELECT DISTINCT zone, days FROM shares WHERE days >= 14) z LEFT JOIN best b ON z.zone = b.zone"""

FALLS_BY_CAUSE = f"""WITH {_CLEAN}, {DEVICE_DETAIL}, placed AS (
  SELECT z.zipcode AS zone, d.*, d.entries + d.exits AS flow FROM device_daily d JOIN station_zones z ON d.station = z.station
  WHERE z.zipcode IN (SELECT zone FROM city_zones)),
met AS (
  SELECT coalesce(a.zone, b.zone) AS zone, a.flow AS before, b.flow AS after
  FROM (SELECT *, date + 364 AS day FROM placed WHERE date BETWEEN DATE '2019-03-03' AND DATE '2019-05-02') a
  FULL JOIN (SELECT *, date AS day FROM placed WHERE date BETWEEN DATE '2020-03-01' AND DATE '2020-04-30') b
  ON a.day = b.day AND a.zone = b.zone AND a.station = b.station AND a.unit IS NOT DISTINCT FROM b.unit
    AND a.scp IS NOT DISTINCT FROM b.scp AND a.linename IS NOT DISTINCT FROM b.linename),
sums AS (
  SELECT zone, CAST(coalesce(sum(before) FILTER (after IS NOT NULL), 0) AS BIGINT) AS paired_before,
    CAST(coalesce(sum(after) FILTER (before IS NOT NULL), 0) AS BIGINT) AS paired_after,
    CAST(coalesce(sum(before) FILTER (after IS NULL), 0) AS BIGINT) AS lost, CAST(coalesce(sum(after) FILTER (before IS NULL), 0) AS BIGINT) AS gained
  FROM met GROUP BY zone)
SELECT *, 1 - (paired_after + gained) / nullif(paired_before + lost, 0) AS fall, 1 - paired_after / nullif(paired_before, 0) AS rider_fall FROM sums"""

def _spring(source: str, key: str) -> str:
    return f"""(
  WITH flows AS (SELECT {key}, date, CAST(entries + exits AS DOUBLE) AS flow, year(date) AS y FROM {source} WHERE month(date) IN (3, 4)),
  days AS (SELECT {key}, y, isodow(date) AS d, avg(flow) AS mean FROM flows GROUP BY ALL),
  weeks AS (
    SELECT {key}, y, d, mean / nullif(sum(mean) OVER (PARTITION BY {key}, y), 0) AS share, count(*) OVER (PARTITION BY {key}, y) AS found FROM days),
  moved AS (
    SELECT a.{key}, a.d, b.share - a.share AS change FROM weeks a JOIN weeks b
    ON a.{key} IS NOT DISTINCT FROM b.{key} AND a.d = b.d AND a.y = 2019 AND b.y = 2020 AND a.found = 7 AND b.found = 7),
  falls AS (SELECT {key}, avg(flow) FILTER (y = 2019) AS before, avg(flow) FILTER (y = 2020) AS after FROM flows GROUP BY {key})
  SELECT f.{key}, (before - after) / nullif(before, 0) AS fall, d, change FROM falls f LEFT JOIN moved m ON f.{key} IS NOT DISTINCT FROM m.{key})"""


# Without the clusters, whose labels are arbitrary.
SHIFTS_BY_STATION = f"""WITH {_ZONES}, own AS {_spring("station_daily", "station")}, zonal AS {_spring("zone_daily", "zone")},
placed AS (SELECT station, zipcode AS zone FROM station_zones WHERE zipcode IN (SELECT zone FROM city_zones)),
shifts AS (
  SELECT station, any_value(fall) AS fall, CASE WHEN count(z.change) = 7 THEN sum(abs(o.change - z.change)) END AS shift
  FROM own o LEFT JOIN placed p USING (station) LEFT JOIN (SELECT zone, d, change FROM zonal) z ON z.zone = p.zone AND z.d = o.d GROUP BY station)
SELECT s.station, p.zone, round(fall, 6) AS fall, round(shift, 6) AS shift
FROM (SELECT DISTINCT station FROM station_daily) s LEFT JOIN placed p ON s.station = p.station LEFT JOIN shifts h ON s.station IS NOT DISTINCT FROM h.station"""


def study_sql() -> dict[str, str]:
    """The reference SQL of each job by its name."""
    return {
        "published_rate_list": PUBLISHED_RATES_IN_ORDER,
        "readings_quality_gate": READINGS_BY_RULE,
        "zone_new_cases": NEW_CASES_BY_ZONE,
        "station_hour_band_flow": FLOW_BY_HOUR_BAND,
        "device_silence_report": DEVICE_SILENCES,
        "zone_weekday_recovery": RECOVERY_BY_WEEKDAY,
        "traffic_case_lag": CORRELATION_BY_LAG,
        "income_band_weekly_traffic": FLOW_BY_INCOME_BAND,
        "find_reversed_devices": DEVICES_BY_DIRECTION,
        "carry_over_backtest": MISSES_OF_CARRIED_VALUES,
        "station_lookup_refresh": ZONES_OF_ALL_STATIONS,
        "station_commute_balance": RUSH_HOURS_BY_STATION,
        "zone_fall_date": BEST_SPLIT_BY_ZONE,
        "zone_fall_by_cause": FALLS_BY_CAUSE,
    }

"""DuckDB SQL stating the results of the trip queries, over views named
``trips`` and ``stations``; used by the tests."""

from __future__ import annotations

_OVERNIGHT = """(start_date IS NOT NULL AND end_date IS NOT NULL
 AND split_part(start_date, ' ', 1) <> split_part(end_date, ' ', 1))"""

_START = """CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
 THEN try_strptime(start_date, '%m/%d/%Y %H:%M') END"""

STATION = "Harbor Ferry Terminal (Pier 2)"

LONGEST_TRIP_SQL = "SELECT max(duration) AS longest_duration FROM trips"
COUNT_FROM_STATION_SQL = (
    f"SELECT CAST(count(*) FILTER (WHERE start_station = '{STATION}') AS BIGINT) AS trips FROM trips")
TRIPS_FROM_STATION_SQL = f"SELECT * FROM trips WHERE start_station = '{STATION}'"
TRIP_IDS_SQL = "SELECT trip_id FROM trips"
SUBSCRIBER_TYPES_SQL = "SELECT subscriber_type FROM trips"
OVERNIGHT_COUNT_SQL = (
    f"SELECT CAST(count(*) FILTER (WHERE {_OVERNIGHT}) AS BIGINT) AS overnight_trips FROM trips")
TRIP_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS trip_count FROM trips"
OVERNIGHT_FRACTION_SQL = (
    f"SELECT CAST(count(*) FILTER (WHERE {_OVERNIGHT}) AS DOUBLE) / nullif(count(*), 0) "
    "AS overnight_fraction FROM trips")
SCALED_DURATION_SUM_SQL = "SELECT CAST(sum(duration * 2) AS DOUBLE) AS scaled_duration_sum FROM trips"
TOTAL_DURATION_SQL = "SELECT CAST(sum(duration) AS BIGINT) AS total_duration FROM trips"
SCALE_DURATION_SQL = """SELECT end_terminal, start_date, subscriber_type, start_terminal, end_station,
 trip_id, duration * 2 AS duration, bike_number, end_date, start_station, zip_code FROM trips"""

_ZIP_COUNTS = "SELECT zip_code, CAST(count(*) AS BIGINT) AS trips FROM trips GROUP BY zip_code"
BUSIEST_ZIP_SQL = f"SELECT * FROM ({_ZIP_COUNTS}) ORDER BY trips DESC, zip_code ASC NULLS LAST LIMIT 1"
BUSIEST_ZIP_BY_STATION_SQL = """
SELECT start_terminal, zip_code, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY start_terminal
                               ORDER BY trips DESC, zip_code ASC NULLS LAST) AS k
  FROM (SELECT start_terminal, zip_code, CAST(count(*) AS BIGINT) AS trips FROM trips
        WHERE start_terminal IS NOT NULL GROUP BY ALL)) WHERE k = 1
"""
TRIP_START_COORDS_SQL = """
SELECT lat, lon FROM (
  SELECT s.lat, s.lon FROM trips t JOIN stations s ON s.station_id = t.start_terminal
  WHERE lower(t.trip_id) = lower('100123') ORDER BY s.lat, s.lon LIMIT 1)
"""
DURATION_BY_STATION_SQL = """
SELECT t.start_station, CAST(sum(t.duration) AS BIGINT) AS total_duration
FROM trips t JOIN stations s ON s.name = t.start_station GROUP BY t.start_station
"""
DAILY_TRIP_COUNTS_SQL = f"""
SELECT CAST({_START} AS DATE) AS ride_date, CAST(count(*) AS BIGINT) AS trips,
  CAST(count(*) FILTER (WHERE {_OVERNIGHT}) AS BIGINT) AS overnight_trips,
  CAST(sum(duration) AS BIGINT) AS total_duration
FROM trips GROUP BY 1
"""
HOURLY_PROFILE_SQL = f"""
SELECT CAST(hour({_START}) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS trips,
  avg(CAST(duration AS DOUBLE)) AS avg_duration
FROM trips WHERE {_START} IS NOT NULL GROUP BY 1
"""
STATION_USAGE_SQL = """
SELECT s.station_id, s.name,
  CAST((SELECT count(*) FROM trips t WHERE t.start_terminal = s.station_id) AS BIGINT) AS starts,
  CAST((SELECT count(*) FROM trips t WHERE t.end_terminal = s.station_id) AS BIGINT) AS ends,
  CAST((SELECT count(*) FROM trips t WHERE t.end_terminal = s.station_id)
     - (SELECT count(*) FROM trips t WHERE t.start_terminal = s.station_id) AS BIGINT) AS net
FROM stations s
"""
STATION_PAIR_FLOWS_SQL = """
SELECT start_terminal, end_terminal, CAST(count(*) AS BIGINT) AS trips,
  CAST(sum(duration) AS BIGINT) AS total_duration, avg(CAST(duration AS DOUBLE)) AS avg_duration
FROM trips WHERE start_terminal IS NOT NULL AND end_terminal IS NOT NULL GROUP BY 1, 2
"""
OVERNIGHT_BY_STATION_SQL = f"""
SELECT start_station, CAST(count(*) AS BIGINT) AS trips,
  CAST(count(*) FILTER (WHERE {_OVERNIGHT}) AS BIGINT) AS overnight_trips,
  CAST(count(*) FILTER (WHERE {_OVERNIGHT}) AS DOUBLE) / count(*) AS overnight_fraction
FROM trips GROUP BY 1
"""
BIKE_USAGE_SQL = f"""
SELECT bike_number, CAST(count(*) AS BIGINT) AS trips, CAST(sum(duration) AS BIGINT) AS total_duration,
  CAST(count(*) FILTER (WHERE {_OVERNIGHT}) AS BIGINT) AS overnight_trips
FROM trips GROUP BY 1
"""
STATION_NAME_AUDIT_SQL = """
SELECT t.start_terminal, t.start_station, s.name AS station_name, CAST(count(*) AS BIGINT) AS trips
FROM trips t LEFT JOIN stations s ON s.station_id = t.start_terminal
WHERE t.start_terminal IS NULL OR s.station_id IS NULL OR s.name IS DISTINCT FROM t.start_station
GROUP BY 1, 2, 3
"""
TRIP_QUESTION_JOB_SQL = f"""
SELECT max(duration) AS longest_duration,
  CAST(count(*) FILTER (WHERE start_station = '{STATION}') AS BIGINT) AS station_trips,
  CAST(count(*) FILTER (WHERE {_OVERNIGHT}) AS BIGINT) AS overnight_trips,
  CAST(count(*) AS BIGINT) AS trip_count,
  CAST(count(*) FILTER (WHERE {_OVERNIGHT}) AS DOUBLE) / nullif(count(*), 0) AS overnight_fraction,
  CAST(sum(duration * 2) AS DOUBLE) AS scaled_duration_sum,
  CAST(sum(duration) AS BIGINT) AS total_duration,
  (SELECT zip_code FROM ({BUSIEST_ZIP_SQL})) AS busiest_zip
FROM trips
"""
TRIP_VALIDATION_SQL = """
WITH known AS (SELECT station_id, name FROM stations),
t AS (SELECT trips.*, k1.station_id AS s_id, k1.name AS s_name, k2.station_id AS e_id
      FROM trips LEFT JOIN known k1 ON k1.station_id = trips.start_terminal
      LEFT JOIN known k2 ON k2.station_id = trips.end_terminal)
SELECT * FROM (VALUES
  ('repeated_row', (SELECT CAST(count(*) AS BIGINT) FROM trips)
                   - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM trips))),
  ('null_start_date', (SELECT CAST(count(*) AS BIGINT) FROM trips WHERE start_date IS NULL)),
  ('null_end_date', (SELECT CAST(count(*) AS BIGINT) FROM trips WHERE end_date IS NULL)),
  ('unknown_start_terminal', (SELECT CAST(count(*) AS BIGINT) FROM t WHERE s_id IS NULL)),
  ('unknown_end_terminal', (SELECT CAST(count(*) AS BIGINT) FROM t WHERE e_id IS NULL)),
  ('negative_duration', (SELECT CAST(count(*) AS BIGINT) FROM trips WHERE duration < 0)),
  ('name_mismatch', (SELECT CAST(count(*) AS BIGINT) FROM t
                     WHERE s_id IS NOT NULL AND s_name IS DISTINCT FROM start_station)),
  ('bad_subscriber_type', (SELECT CAST(count(*) AS BIGINT) FROM trips
                           WHERE subscriber_type IS NULL
                              OR subscriber_type NOT IN ('Subscriber', 'Customer')))
) AS v("check", violations)
"""

_END = _START.replace("start_date", "end_date")

DOCK_NEED_BY_DAY_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM trips),
e AS (SELECT start_terminal AS s, {_START} AS m, 1 AS d, 0 AS a FROM t
      UNION ALL SELECT end_terminal, {_END}, 0, 1 FROM t),
g AS (SELECT s, m, sum(d) AS d, sum(a) AS a FROM e WHERE s IS NOT NULL AND m IS NOT NULL GROUP BY s, m),
b AS (SELECT *, CAST(m AS DATE) AS day, sum(a - d) OVER (PARTITION BY s, CAST(m AS DATE) ORDER BY m) AS bal FROM g),
r AS (SELECT s, day, sum(d) AS d, sum(a) AS a, least(min(bal), 0) AS lo, greatest(max(bal), 0) AS hi
      FROM b GROUP BY s, day)
SELECT station_id, day, CAST(d AS BIGINT) AS departures, CAST(a AS BIGINT) AS arrivals, CAST(lo AS BIGINT) AS lowest,
       CAST(hi AS BIGINT) AS highest, CAST(hi - lo AS BIGINT) AS docks_needed, hi - lo > dockcount AS over_capacity
FROM r JOIN stations ON s = station_id"""

BIKE_RELOCATIONS_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM trips),
o AS (SELECT bike_number, start_terminal AS to_terminal,
             lag(end_terminal) OVER (PARTITION BY bike_number ORDER BY {_START}, trip_id) AS from_terminal
      FROM t WHERE bike_number IS NOT NULL AND {_START} IS NOT NULL)
SELECT from_terminal, to_terminal, count(*) AS moves, count(DISTINCT bike_number) AS bikes
FROM o WHERE from_terminal <> to_terminal GROUP BY ALL"""

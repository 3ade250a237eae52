"""DuckDB SQL stating what the catalog's queries return, used to test them.

Each constant is a complete query over the input tables registered as views
under their own names (``track_lines``, ``day_track_lines``, ``label_rows``,
``trip_segments``).
Shared definitions (points, steps, intervals, matches) are common table
expressions, composed below. Queries whose result SQL cannot state exactly
(model fits, sketches, streaming runs) have no entry.
"""

# Points: lines after the six header lines, trimmed, split on commas and checked.
POINTS_CTE = r"""
lines_ AS (
  SELECT file_path, line_no, value, file_modified,
         regexp_replace(value, '^\s+|\s+$', '', 'g') AS t,
         regexp_extract(file_path, '/([^/]+)/Trajectory/[^/]*$', 1) AS user_id,
         regexp_extract(file_path, '/Trajectory/([^/]+)\.plt$', 1) AS traj_id
  FROM track_lines),
cand_ AS (
  SELECT *, string_split(t, ',') AS f FROM lines_ WHERE line_no > 6 AND t <> ''),
timed_ AS (
  SELECT *, CASE WHEN regexp_full_match(f[6] || ' ' || f[7],
                      '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN timezone('UTC', try_strptime(f[6] || ' ' || f[7], '%Y-%m-%d %H:%M:%S')) END AS ts
  FROM cand_),
checked_ AS (
  SELECT *, CASE
      WHEN len(f) < 7 THEN 'fewer than 7 fields'
      WHEN NOT (coalesce(regexp_full_match(f[1], '-?[0-9]+(\.[0-9]+)?'), false)
            AND coalesce(regexp_full_match(f[2], '-?[0-9]+(\.[0-9]+)?'), false)
            AND coalesce(regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?'), false)
            AND coalesce(regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?'), false))
        THEN 'field 0, 1, 3 or 4 is not a plain decimal'
      WHEN ts IS NULL THEN 'date and time are not a real time'
      WHEN user_id = '' OR traj_id = '' THEN 'empty user or trajectory id'
    END AS reason
  FROM timed_),
points AS (
  SELECT user_id, traj_id, CAST(line_no - 7 AS INTEGER) AS seq,
         CAST(f[1] AS DOUBLE) AS lat, CAST(f[2] AS DOUBLE) AS lon,
         CASE WHEN CAST(f[4] AS DOUBLE) = -777 THEN NULL ELSE CAST(f[4] AS DOUBLE) END AS altitude_ft,
         CAST(f[5] AS DOUBLE) AS day_serial, ts AS timestamp
  FROM checked_ WHERE reason IS NULL)"""


def _hav(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    h = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
         f" * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
    hc = f"(CASE WHEN {h} > 1 THEN 1.0 ELSE {h} END)"
    return f"(6371000.0 * (2 * atan2(sqrt({hc}), sqrt(1 - {hc}))))"


def _esec(x: str) -> str:
    return f"(epoch_us({x}) // 1000000)"


# Steps: per-point motion from the previous point in (timestamp, seq) order.
STEPS_CTE = POINTS_CTE + f""",
s0_ AS (
  SELECT *, lag(lat) OVER w AS p1_lat, lag(lon) OVER w AS p1_lon, lag(timestamp) OVER w AS p1_ts,
            lag(lat, 2) OVER w AS p2_lat, lag(lon, 2) OVER w AS p2_lon, lag(timestamp, 2) OVER w AS p2_ts
  FROM points WINDOW w AS (PARTITION BY user_id, traj_id ORDER BY timestamp, seq)),
s1_ AS (
  SELECT *,
    CASE WHEN {_esec('timestamp')} - {_esec('p1_ts')} > 0 THEN CAST({_esec('timestamp')} - {_esec('p1_ts')} AS BIGINT) END AS dt,
    {_hav('p1_lat', 'p1_lon', 'lat', 'lon')} AS distance,
    CASE WHEN {_esec('p1_ts')} - {_esec('p2_ts')} > 0 THEN {_esec('p1_ts')} - {_esec('p2_ts')} END AS prev_dt,
    {_hav('p2_lat', 'p2_lon', 'p1_lat', 'p1_lon')} AS prev_distance
  FROM s0_),
s2_ AS (
  SELECT *, distance / NULLIF(dt, 0) AS speed, prev_distance / NULLIF(prev_dt, 0) AS prev_speed FROM s1_),
steps AS (
  SELECT user_id, traj_id, seq, timestamp, lat, lon, altitude_ft, p1_ts AS prev_timestamp, prev_speed,
         dt, distance, speed,
         (speed - coalesce(prev_speed, 0)) / NULLIF(dt, 0) AS accel,
         CASE WHEN speed < 0.5 THEN CAST(dt AS DOUBLE) ELSE 0.0 END AS stop_time
  FROM s2_)"""

LABELS_CTE = r"""
lab_ AS (
  SELECT file_path, start_time, end_time, transport_mode,
         regexp_extract(file_path, '/Data/([^/]+)/', 1) AS user_id,
         CASE WHEN regexp_full_match(start_time, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN timezone('UTC', try_strptime(start_time, '%Y/%m/%d %H:%M:%S')) END AS start_ts,
         CASE WHEN regexp_full_match(end_time, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN timezone('UTC', try_strptime(end_time, '%Y/%m/%d %H:%M:%S')) END AS end_ts
  FROM label_rows),
intervals AS (
  SELECT user_id, start_ts, end_ts, CASE WHEN transport_mode = 'taxi' THEN 'car' ELSE transport_mode END AS mode
  FROM lab_ WHERE coalesce(user_id, '') <> '' AND start_ts IS NOT NULL AND end_ts IS NOT NULL)"""

ATTACHED_CTE = STEPS_CTE + "," + LABELS_CTE + """,
attached AS (
  SELECT s.*, i.mode FROM steps s LEFT JOIN intervals i
    ON s.user_id = i.user_id AND i.start_ts <= s.timestamp AND s.timestamp < i.end_ts),
latest AS (
  SELECT * EXCLUDE (pick) FROM (
    SELECT s.*, i.mode, row_number() OVER (PARTITION BY s.user_id, s.traj_id, s.seq
        ORDER BY i.start_ts DESC NULLS LAST, i.end_ts DESC NULLS LAST, i.mode ASC NULLS LAST) AS pick
    FROM steps s LEFT JOIN (SELECT * FROM intervals WHERE mode IS NOT NULL) i
      ON s.user_id = i.user_id AND i.start_ts <= s.timestamp AND s.timestamp < i.end_ts)
  WHERE pick = 1)"""


def _measures(src: str, keys: str) -> str:
    dur = f"CAST({_esec('max(timestamp)')} - {_esec('min(timestamp)')} AS BIGINT)"
    return f"""
SELECT {keys},
       sum(distance) AS total_distance_m, max(speed) AS max_speed, median(speed) AS median_speed,
       var_samp(speed) AS var_speed, avg(accel) AS mean_accel, max(accel) AS max_accel,
       sum(stop_time) AS stop_duration_seconds, min(timestamp) AS start_time, max(timestamp) AS end_time,
       {dur} AS duration_seconds, sum(distance) / NULLIF({dur}, 0) AS mean_speed_calculated
FROM {src} GROUP BY {keys} HAVING {dur} > 0"""


PARSE_TRACK_POINTS = f"WITH {POINTS_CTE}\nSELECT * FROM points"

TRACK_LINE_REJECTS = f"WITH {POINTS_CTE}\nSELECT file_path, line_no, value, reason FROM checked_ WHERE reason IS NOT NULL"

TRACK_FILE_SUMMARY = f"""WITH {POINTS_CTE},
per_line_ AS (
  SELECT l.file_path, l.line_no, l.value, l.file_modified, l.user_id, l.traj_id, c.reason, c.ts,
         CASE WHEN l.line_no > 6 AND l.t = '' THEN 1 ELSE 0 END AS blank
  FROM lines_ l LEFT JOIN checked_ c ON l.file_path = c.file_path AND l.line_no = c.line_no)
SELECT file_path, any_value(user_id) AS user_id, any_value(traj_id) AS traj_id,
       count(*) AS n_lines,
       count(*) FILTER (WHERE ts IS NOT NULL AND reason IS NULL) AS n_points,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected,
       CAST(sum(blank) AS BIGINT) AS n_blank,
       min(ts) FILTER (WHERE reason IS NULL) AS first_fix, max(ts) FILTER (WHERE reason IS NULL) AS last_fix,
       max(file_modified) AS file_modified, bool_or(suffix(value, chr(13))) AS crlf
FROM per_line_ GROUP BY file_path"""

POINTS_PREVIEW = f"WITH {POINTS_CTE}\nSELECT * FROM points ORDER BY user_id, traj_id, seq LIMIT 10"

LATE_TRACK_FILES = f"""WITH {TRACK_FILE_SUMMARY.replace('WITH ', '', 1).replace('SELECT file_path, any_value', ', summary_ AS (SELECT file_path, any_value', 1)})
SELECT file_path, user_id, traj_id, last_fix, file_modified,
       (epoch_us(file_modified) - epoch_us(last_fix)) / 1e6 / 86400.0 AS delay_days
FROM summary_ WHERE n_points > 0 AND epoch_us(file_modified) - epoch_us(last_fix) > CAST(2592000 AS BIGINT) * 1000000"""

COPIED_TRACK_FILES = f"""WITH {POINTS_CTE},
content_ AS (
  SELECT user_id, traj_id, count(*) AS n_points,
         list(struct_pack(seq := seq, lat := lat, lon := lon, alt := altitude_ft, day := day_serial, ts := timestamp)
              ORDER BY seq) AS c
  FROM points GROUP BY user_id, traj_id)
SELECT a.user_id, a.traj_id AS traj_a, b.traj_id AS traj_b, a.n_points
FROM content_ a JOIN content_ b ON a.user_id = b.user_id AND a.traj_id < b.traj_id AND a.c = b.c"""

PARSE_LABEL_INTERVALS = f"WITH {LABELS_CTE}\nSELECT * FROM intervals"

LABEL_ROW_REJECTS = f"""WITH {LABELS_CTE}
SELECT file_path, start_time, end_time, transport_mode,
       CASE WHEN coalesce(user_id, '') = '' THEN 'no user folder after /Data/'
            WHEN start_time IS NULL THEN 'start time missing'
            WHEN end_time IS NULL THEN 'end time missing'
            WHEN start_ts IS NULL THEN 'start time is not a real time'
            ELSE 'end time is not a real time' END AS reason
FROM lab_ WHERE coalesce(user_id, '') = '' OR start_ts IS NULL OR end_ts IS NULL"""

MODE_VOCABULARY = f"WITH {LABELS_CTE}\nSELECT mode, count(*) AS n_intervals FROM intervals GROUP BY mode"

OVERLAPPING_INTERVALS = f"""WITH {LABELS_CTE},
d_ AS (SELECT DISTINCT * FROM intervals WHERE start_ts < end_ts)
SELECT a.user_id, a.start_ts AS a_start, a.end_ts AS a_end, a.mode AS a_mode,
       b.start_ts AS b_start, b.end_ts AS b_end, b.mode AS b_mode,
       CAST((epoch_us(least(a.end_ts, b.end_ts)) - epoch_us(greatest(a.start_ts, b.start_ts))) // 1000000 AS BIGINT)
         AS overlap_seconds
FROM d_ a JOIN d_ b ON a.user_id = b.user_id AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts
 AND (a.start_ts < b.start_ts OR (a.start_ts = b.start_ts AND (a.end_ts < b.end_ts
      OR (a.end_ts = b.end_ts AND ((a.mode IS NULL AND b.mode IS NOT NULL) OR a.mode < b.mode)))))"""

STEP_KINEMATICS = f"""WITH {STEPS_CTE}
SELECT user_id, traj_id, seq, timestamp, lat, lon, dt, distance, speed, accel, stop_time FROM steps"""

TRAJECTORY_SUMMARY = f"""WITH {STEPS_CTE}
SELECT user_id, traj_id, count(*) AS n_points, min(timestamp) AS start_time, max(timestamp) AS end_time,
       CAST({_esec('max(timestamp)')} - {_esec('min(timestamp)')} AS BIGINT) AS duration_seconds,
       sum(distance) AS total_distance_m, min(lat) AS min_lat, max(lat) AS max_lat,
       min(lon) AS min_lon, max(lon) AS max_lon
FROM steps GROUP BY user_id, traj_id"""

STOP_EPISODES = f"""WITH {STEPS_CTE},
r_ AS (
  SELECT *, sum(CASE WHEN stop_time > 0 AND NOT coalesce(prev_speed < 0.5, false) THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id, traj_id ORDER BY timestamp, seq ROWS UNBOUNDED PRECEDING) AS run
  FROM steps)
SELECT user_id, traj_id, arg_min(seq, (timestamp, seq)) AS first_seq,
       arg_min(prev_timestamp, (timestamp, seq)) AS start_time, max(timestamp) AS end_time,
       CAST(sum(stop_time) AS BIGINT) AS duration_seconds, count(*) AS n_steps,
       arg_min(lat, (timestamp, seq)) AS lat, arg_min(lon, (timestamp, seq)) AS lon
FROM r_ WHERE stop_time > 0 GROUP BY user_id, traj_id, run HAVING sum(stop_time) >= 120"""

# Places are found by following touching cells from every cell as far as they lead.
PLACE_TRANSITIONS = f"""WITH RECURSIVE stops_ AS (
  SELECT *, CAST(floor(lat * 1000) AS BIGINT) AS y, CAST(floor(lon * 1000) AS BIGINT) AS x
  FROM ({STOP_EPISODES.replace("FROM track_lines", "FROM day_track_lines")})),
cells_ AS (SELECT DISTINCT y, x FROM stops_),
reach_ AS (
  SELECT y, x, y AS to_y, x AS to_x FROM cells_
  UNION SELECT r.y, r.x, c.y, c.x FROM reach_ r JOIN cells_ c ON abs(c.y - r.to_y) <= 1 AND abs(c.x - r.to_x) <= 1),
place_of_ AS (SELECT y, x, min((to_y, to_x)) AS place FROM reach_ GROUP BY y, x),
at_ AS (SELECT s.*, place FROM stops_ s JOIN place_of_ p ON s.y = p.y AND s.x = p.x),
places_ AS (
  SELECT place, avg(lat) AS place_lat, avg(lon) AS place_lon FROM at_ GROUP BY place
  HAVING count(DISTINCT CAST(timezone('UTC', start_time) AS DATE)) > 1),
next_ AS (
  SELECT user_id, place AS a, end_time, lead(place) OVER w AS b, lead(start_time) OVER w AS next_start
  FROM at_ JOIN places_ USING (place) WINDOW w AS (PARTITION BY user_id, traj_id ORDER BY start_time))
SELECT a[1] AS from_y, a[2] AS from_x, b[1] AS to_y, b[2] AS to_x, count(*) AS n_transitions,
       count(DISTINCT user_id) AS n_users, median({_esec('next_start')} - {_esec('end_time')}) AS median_travel_seconds,
       any_value(p.place_lat) AS from_lat, any_value(p.place_lon) AS from_lon,
       any_value(q.place_lat) AS to_lat, any_value(q.place_lon) AS to_lon
FROM next_ JOIN places_ p ON a = p.place JOIN places_ q ON b = q.place WHERE a <> b GROUP BY a, b"""

SIGNAL_GAPS = f"""WITH {STEPS_CTE}
SELECT user_id, traj_id, seq, prev_timestamp AS gap_start, timestamp AS gap_end, dt AS gap_seconds,
       distance AS gap_distance_m FROM steps WHERE dt >= 600"""

SPEED_OUTLIERS = f"""WITH {STEPS_CTE},
near_ AS (
  SELECT *, median(speed) OVER (PARTITION BY user_id, traj_id ORDER BY timestamp, seq
                                ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS local_median
  FROM steps WHERE speed IS NOT NULL AND NOT isnan(speed))
SELECT user_id, traj_id, seq, timestamp, speed, local_median FROM near_ WHERE speed - local_median > 50"""

REPEATED_TIMESTAMP_POINTS = f"""WITH {STEPS_CTE}
SELECT user_id, traj_id, seq, timestamp, distance FROM steps WHERE timestamp = prev_timestamp"""

ATTACH_MODES = f"""WITH {ATTACHED_CTE}
SELECT user_id, traj_id, seq, timestamp, distance, speed, accel, stop_time, mode FROM attached"""

ATTACH_MODES_LATEST = f"""WITH {ATTACHED_CTE}
SELECT user_id, traj_id, seq, timestamp, distance, speed, accel, stop_time, mode FROM latest"""

LABELLED_SEGMENTS = f"WITH {ATTACHED_CTE}\n" + _measures("(SELECT * FROM attached WHERE mode IS NOT NULL)",
                                                          "user_id, traj_id, mode")

UNLABELLED_SEGMENTS = f"WITH {ATTACHED_CTE}\n" + _measures("(SELECT * FROM attached WHERE mode IS NULL)",
                                                            "user_id, traj_id")

SEGMENT_TABLES_FROM_RAW = (
    f"WITH {ATTACHED_CTE},\nlab_seg_ AS ({_measures('(SELECT * FROM attached WHERE mode IS NOT NULL)', 'user_id, traj_id, mode')}),\n"
    f"unl_seg_ AS ({_measures('(SELECT * FROM attached WHERE mode IS NULL)', 'user_id, traj_id')})\n"
    "SELECT * FROM lab_seg_ UNION ALL "
    "SELECT user_id, traj_id, NULL::VARCHAR AS mode, * EXCLUDE (user_id, traj_id) FROM unl_seg_")

ALTITUDE_VARIATION_SEGMENTS = f"""WITH {ATTACHED_CTE}
SELECT user_id, traj_id, mode, min(altitude_ft) AS alt_min, max(altitude_ft) AS alt_max,
       max(altitude_ft) - min(altitude_ft) AS alt_range, stddev_samp(altitude_ft) AS alt_stddev
FROM attached WHERE mode IS NOT NULL GROUP BY user_id, traj_id, mode
HAVING {_esec('max(timestamp)')} - {_esec('min(timestamp)')} > 0"""

TOP_USERS_BY_DISTANCE = LABELLED_SEGMENTS.replace("\nSELECT user_id, traj_id, mode,", ",\nseg_ AS (SELECT user_id, traj_id, mode,", 1) + """)
SELECT CAST(row_number() OVER (ORDER BY sum(total_distance_m) DESC NULLS LAST, user_id) AS INTEGER) AS rank,
       user_id, sum(total_distance_m) AS total_distance_m, count(*) AS n_segments
FROM seg_ GROUP BY user_id ORDER BY rank LIMIT 10"""

LABEL_COVERAGE = f"""WITH {POINTS_CTE},{LABELS_CTE}
SELECT p.user_id, count(*) AS n_points,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM intervals i WHERE i.user_id = p.user_id AND i.mode IS NOT NULL
                                      AND i.start_ts <= p.timestamp AND p.timestamp < i.end_ts)) AS n_labelled,
       n_labelled / count(*) AS share
FROM points p GROUP BY p.user_id"""

UNMATCHED_INTERVALS = f"""WITH {POINTS_CTE},{LABELS_CTE}
SELECT i.user_id, i.start_ts, i.end_ts, i.mode, count(*) AS n_rows
FROM intervals i
WHERE NOT EXISTS (SELECT 1 FROM points p WHERE p.user_id = i.user_id AND i.start_ts <= p.timestamp
                  AND p.timestamp < i.end_ts)
GROUP BY i.user_id, i.start_ts, i.end_ts, i.mode"""

_LEGS_CTE = ATTACHED_CTE + """,
lg0_ AS (
  SELECT *, CASE WHEN lag(seq) OVER w IS NULL OR lag(mode) OVER w IS DISTINCT FROM mode THEN 1 ELSE 0 END AS nl
  FROM latest WINDOW w AS (PARTITION BY user_id, traj_id ORDER BY timestamp, seq)),
legs_ AS (
  SELECT *, CAST(sum(nl) OVER (PARTITION BY user_id, traj_id ORDER BY timestamp, seq ROWS UNBOUNDED PRECEDING)
                 AS INTEGER) AS leg_no
  FROM lg0_)"""

CONTIGUOUS_MODE_LEGS = f"""WITH {_LEGS_CTE}
SELECT user_id, traj_id, leg_no, any_value(mode) AS mode, arg_min(seq, (timestamp, seq)) AS first_seq,
       min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS n_points,
       sum(distance) AS distance_m,
       CAST({_esec('max(timestamp)')} - {_esec('min(timestamp)')} AS BIGINT) AS duration_seconds
FROM legs_ GROUP BY user_id, traj_id, leg_no"""

LEG_SEGMENTS = f"WITH {_LEGS_CTE}\n" + _measures("(SELECT * FROM legs_ WHERE mode IS NOT NULL)",
                                                  "user_id, traj_id, leg_no, mode")

MODE_TRANSITION_COUNTS = f"""WITH {_LEGS_CTE},
lm_ AS (SELECT user_id, traj_id, leg_no, any_value(mode) AS mode FROM legs_ GROUP BY ALL)
SELECT a.mode AS from_mode, b.mode AS to_mode, count(*) AS n
FROM lm_ a JOIN lm_ b ON a.user_id = b.user_id AND a.traj_id = b.traj_id AND b.leg_no = a.leg_no + 1
WHERE a.mode IS NOT NULL AND b.mode IS NOT NULL GROUP BY ALL"""

# The diary without its predicted modes, which depend on a trained model.
MOBILITY_DIARY = f"""WITH {ATTACHED_CTE},
st0_ AS (
  SELECT *, stop_time > 0 AS stopped, lag(seq) OVER w IS NULL OR (lag(stop_time) OVER w > 0) <> (stop_time > 0) AS turns
  FROM latest WINDOW w AS (PARTITION BY user_id, traj_id ORDER BY timestamp, seq)),
st1_ AS (
  SELECT *, sum(CAST(turns AS INT)) OVER (PARTITION BY user_id, traj_id ORDER BY timestamp, seq) AS run FROM st0_),
st2_ AS (
  SELECT *, stopped AND sum(stop_time) OVER (PARTITION BY user_id, traj_id, run) >= 120 AS stay FROM st1_),
st3_ AS (
  SELECT * EXCLUDE (mode), CASE WHEN NOT stay THEN mode END AS noted FROM st2_),
st4_ AS (
  SELECT *, lag(seq) OVER w IS NULL OR lag(stay) OVER w <> stay OR lag(noted) OVER w IS DISTINCT FROM noted AS opens
  FROM st3_ WINDOW w AS (PARTITION BY user_id, traj_id ORDER BY timestamp, seq)),
st5_ AS (
  SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY user_id, traj_id ORDER BY timestamp, seq) AS entry FROM st4_)
SELECT user_id, traj_id, arg_min(seq, (timestamp, seq)) AS first_seq,
       CASE WHEN bool_or(stay) THEN 'stay' ELSE 'move' END AS kind,
       min(coalesce(prev_timestamp, timestamp)) AS start_time, max(timestamp) AS end_time,
       coalesce(sum(distance), 0.0) AS distance_m, any_value(noted) AS noted_mode
FROM st5_ GROUP BY user_id, traj_id, entry
HAVING {_esec('max(timestamp)')} > {_esec('min(coalesce(prev_timestamp, timestamp))')}"""

ORIGIN_DESTINATION_FLOWS = f"""WITH {_LEGS_CTE},
od_ AS (
  SELECT user_id, any_value(mode) AS mode, arg_min(lat, (timestamp, seq)) AS lat0, arg_min(lon, (timestamp, seq)) AS lon0,
         arg_max(lat, (timestamp, seq)) AS lat1, arg_max(lon, (timestamp, seq)) AS lon1,
         {_esec('max(timestamp)')} - {_esec('min(timestamp)')} AS seconds
  FROM legs_ WHERE mode IS NOT NULL GROUP BY user_id, traj_id, leg_no)
SELECT mode, CAST(floor(lat0 * 100) AS BIGINT) AS from_y, CAST(floor(lon0 * 100) AS BIGINT) AS from_x,
       CAST(floor(lat1 * 100) AS BIGINT) AS to_y, CAST(floor(lon1 * 100) AS BIGINT) AS to_x,
       count(*) AS n_legs, count(DISTINCT user_id) AS n_users, median(seconds) AS median_duration_seconds
FROM od_ GROUP BY ALL"""

MODE_GRID_COUNTS = f"""WITH {ATTACHED_CTE}
SELECT CAST(floor(lat * 100) AS BIGINT) AS cell_y, CAST(floor(lon * 100) AS BIGINT) AS cell_x, mode,
       count(*) AS n_points, count(DISTINCT user_id) AS n_users
FROM latest WHERE mode IS NOT NULL GROUP BY ALL"""

USER_MODE_SHARE = f"""WITH {ATTACHED_CTE},
g_ AS (SELECT user_id, mode, CAST(sum(dt) AS BIGINT) AS seconds FROM latest
       WHERE mode IS NOT NULL AND dt IS NOT NULL GROUP BY ALL)
SELECT user_id, mode, seconds, seconds / sum(seconds) OVER (PARTITION BY user_id) AS share FROM g_"""

USER_DAILY_DISTANCE = f"""WITH {ATTACHED_CTE}
SELECT user_id, CAST(timezone('UTC', timestamp) AS DATE) AS day, mode, count(*) AS n_points,
       coalesce(sum(distance), 0.0) AS distance_m
FROM latest GROUP BY ALL"""

# --- stored segments ---------------------------------------------------------

_F9 = ["total_distance_m", "max_speed", "median_speed", "var_speed", "mean_accel", "max_accel",
       "stop_duration_seconds", "duration_seconds", "mean_speed_calculated"]

CLEAN_CTE = "clean AS (SELECT * FROM trip_segments WHERE mode IN ('walk', 'bus', 'bike', 'car', 'subway', 'train') AND " + \
    " AND ".join(f"{f} IS NOT NULL AND lower(CAST({f} AS VARCHAR)) NOT LIKE '%nan'" for f in _F9) + \
    " AND duration_seconds > 10 AND total_distance_m > 10)"

CLEAN_SEGMENTS = f"WITH {CLEAN_CTE}\nSELECT * FROM clean"

MODE_INDEX = f"""WITH {CLEAN_CTE}
SELECT mode, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, mode) - 1 AS DOUBLE) AS label
FROM clean GROUP BY mode"""

_Z = ",\n       ".join(
    f"CASE WHEN stddev_samp({f}) OVER () = 0 THEN 0.0 ELSE ({f} - avg({f}) OVER ()) / stddev_samp({f}) OVER () END AS z_{f}"
    for f in _F9)

STANDARDIZED_FEATURES = f"""WITH {CLEAN_CTE},
idx_ AS (SELECT mode, CAST(row_number() OVER (ORDER BY count(*) DESC, mode) - 1 AS DOUBLE) AS label
         FROM clean GROUP BY mode),
z_ AS (SELECT user_id, traj_id, mode,
       {_Z}
       FROM clean)
SELECT DISTINCT z_.user_id, z_.traj_id, z_.mode, idx_.label, z_.* EXCLUDE (user_id, traj_id, mode)
FROM z_ JOIN idx_ USING (mode)"""

_BUCKET = "CAST(('0x' || substr(md5('42|' || user_id || '|' || traj_id || '|' || mode), 1, 8))::BIGINT % 100 AS INTEGER)"

HASH_SPLIT = f"""WITH {CLEAN_CTE}
SELECT DISTINCT user_id, traj_id, mode, {_BUCKET} AS bucket,
       CASE WHEN {_BUCKET} < 20 THEN 'test' ELSE 'train' END AS split
FROM clean"""

SPLIT_COUNTS = f"""WITH {CLEAN_CTE},
s_ AS (SELECT CASE WHEN {_BUCKET} < 20 THEN 'test' ELSE 'train' END AS split FROM clean)
SELECT 'cleaned' AS split, count(*) AS n FROM s_
UNION ALL SELECT split, count(*) FROM s_ GROUP BY split"""

_ZT = ",\n       ".join(
    f"CASE WHEN st.s_{f} = 0 THEN 0.0 ELSE (c.{f} - st.m_{f}) / st.s_{f} END AS z_{f}" for f in _F9)
_STATS = ", ".join(f"avg({f}) AS m_{f}, stddev_samp({f}) AS s_{f}" for f in _F9)

PREPARE_EXAMPLES = f"""WITH {CLEAN_CTE},
sp_ AS (SELECT *, CASE WHEN {_BUCKET} < 20 THEN 'test' ELSE 'train' END AS split FROM clean),
idx_ AS (SELECT mode, CAST(row_number() OVER (ORDER BY count(*) DESC, mode) - 1 AS DOUBLE) AS label
         FROM sp_ WHERE split = 'train' GROUP BY mode),
st AS (SELECT {_STATS} FROM sp_ WHERE split = 'train')
SELECT DISTINCT c.user_id, c.traj_id, c.mode, c.split, idx_.label,
       {_ZT}
FROM sp_ c CROSS JOIN st LEFT JOIN idx_ ON idx_.mode = c.mode"""

MODE_FEATURE_MEANS = f"""WITH {CLEAN_CTE}
SELECT mode, count(*) AS n, {", ".join(f"avg({f}) AS mean_{f}" for f in _F9)}
FROM clean GROUP BY mode"""

_VALUES = " UNION ALL ".join(
    f"SELECT mode, '{f}' AS feature, CAST({f} AS DOUBLE) AS v, fresh FROM sides_" for f in _F9)

FEATURE_DRIFT = f"""WITH {ATTACHED_CTE}, {CLEAN_CTE},
new_ AS ({_measures("(SELECT * FROM attached WHERE mode IS NOT NULL)", "user_id, traj_id, mode")}),
{CLEAN_CTE.replace("clean AS", "clean_new_ AS").replace("trip_segments", "new_")},
sides_ AS (SELECT mode, {", ".join(_F9)}, 0 AS fresh FROM clean UNION ALL SELECT mode, {", ".join(_F9)}, 1 FROM clean_new_),
values_ AS ({_VALUES}),
shares_ AS (
  SELECT mode, feature, count(*) FILTER (WHERE fresh = 0) OVER g AS n0, count(*) FILTER (WHERE fresh = 1) OVER g AS n1,
         count(*) FILTER (WHERE fresh = 0) OVER b AS b0, count(*) FILTER (WHERE fresh = 1) OVER b AS b1
  FROM values_ WINDOW g AS (PARTITION BY mode, feature),
                      b AS (PARTITION BY mode, feature ORDER BY v RANGE UNBOUNDED PRECEDING))
SELECT m.mode, f.feature, coalesce(max(n0), 0) AS n_stored, coalesce(max(n1), 0) AS n_fresh,
       max(abs(b0 / NULLIF(n0, 0) - b1 / NULLIF(n1, 0))) AS drift
FROM (SELECT unnest(['walk', 'bus', 'bike', 'car', 'subway', 'train']) AS mode) m
CROSS JOIN (SELECT unnest({_F9}) AS feature) f LEFT JOIN shares_ s ON s.mode = m.mode AND s.feature = f.feature
GROUP BY m.mode, f.feature"""

DUPLICATE_SEGMENT_ROWS = """
SELECT user_id, traj_id, mode, count(*) AS copies, count(DISTINCT t) = 1 AS identical
FROM (SELECT user_id, traj_id, mode, trip_segments AS t FROM trip_segments)
GROUP BY user_id, traj_id, mode HAVING count(*) > 1"""

SEGMENTS_PREVIEW = """
SELECT * FROM trip_segments ORDER BY user_id, traj_id, mode NULLS FIRST, start_time LIMIT 20"""

SEGMENT_INVARIANT_VIOLATIONS = f"""
SELECT user_id, traj_id, mode, rule FROM (
  SELECT *, CASE
    WHEN duration_seconds <= 0 THEN 'duration'
    WHEN duration_seconds <> {_esec('end_time')} - {_esec('start_time')} THEN 'span'
    WHEN stop_duration_seconds < 0 OR stop_duration_seconds > duration_seconds THEN 'stop'
    WHEN median_speed > max_speed THEN 'median'
    WHEN var_speed < 0 THEN 'variance'
    WHEN total_distance_m < 0 OR lower(CAST(total_distance_m AS VARCHAR)) LIKE '%nan' THEN 'distance'
    WHEN abs(mean_speed_calculated - total_distance_m / NULLIF(duration_seconds, 0))
         > 1e-9 * abs(total_distance_m / NULLIF(duration_seconds, 0)) THEN 'mean_speed'
  END AS rule FROM trip_segments)
WHERE rule IS NOT NULL"""

ORACLE = {
    "track_line_rejects": TRACK_LINE_REJECTS,
    "track_file_summary": TRACK_FILE_SUMMARY,
    "points_preview": POINTS_PREVIEW,
    "late_track_files": LATE_TRACK_FILES,
    "copied_track_files": COPIED_TRACK_FILES,
    "label_row_rejects": LABEL_ROW_REJECTS,
    "mode_vocabulary": MODE_VOCABULARY,
    "overlapping_intervals": OVERLAPPING_INTERVALS,
    "step_kinematics": STEP_KINEMATICS,
    "stop_episodes": STOP_EPISODES,
    "place_transitions": PLACE_TRANSITIONS,
    "signal_gaps": SIGNAL_GAPS,
    "speed_outliers": SPEED_OUTLIERS,
    "repeated_timestamp_points": REPEATED_TIMESTAMP_POINTS,
    "attach_modes": ATTACH_MODES,
    "attach_modes_latest": ATTACH_MODES_LATEST,
    "segment_tables_from_raw": SEGMENT_TABLES_FROM_RAW,
    "altitude_variation_segments": ALTITUDE_VARIATION_SEGMENTS,
    "label_coverage": LABEL_COVERAGE,
    "unmatched_intervals": UNMATCHED_INTERVALS,
    "contiguous_mode_legs": CONTIGUOUS_MODE_LEGS,
    "origin_destination_flows": ORIGIN_DESTINATION_FLOWS,
    "leg_segments": LEG_SEGMENTS,
    "mode_transition_counts": MODE_TRANSITION_COUNTS,
    "mode_index": MODE_INDEX,
    "standardized_features": STANDARDIZED_FEATURES,
    "hash_split": HASH_SPLIT,
    "split_counts": SPLIT_COUNTS,
    "prepare_examples": PREPARE_EXAMPLES,
    "mode_feature_means": MODE_FEATURE_MEANS,
    "feature_drift": FEATURE_DRIFT,
    "duplicate_segment_rows": DUPLICATE_SEGMENT_ROWS,
    "segments_preview": SEGMENTS_PREVIEW,
    "segment_invariant_violations": SEGMENT_INVARIANT_VIOLATIONS,
}

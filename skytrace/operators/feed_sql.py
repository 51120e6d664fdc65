"""Reference SQL (DuckDB dialect) for the feed-health reports, used to test them."""

from skytrace.plans.features_sql import (
    FILE_STATUS_CTE,
    MISSING_LIST,
    NUMBER_RE,
    TS_EXPR,
    _chain,
    _dedup_cte,
    _missing,
    _norm,
    _num,
)

NUMERIC_COERCION_SQL = (
    "SELECT src_file, line_no, "
    + ", ".join(f"{_num(c)} AS {c}" for c in ("Altitude", "Speed", "Heading", "Lat", "Lon"))
    + " FROM position_reports"
)

REPORT_TIMESTAMPS_SQL = f"SELECT src_file, line_no, {TS_EXPR} AS ts FROM position_reports"

ECEF_POSITIONS_SQL = (
    "SELECT src_file, line_no,"
    " (n + 9144.0) * cos(radians(lat)) * cos(radians(lon)) AS X,"
    " (n + 9144.0) * cos(radians(lat)) * sin(radians(lon)) AS Y,"
    " ((1 - 0.00669437999014) * n + 9144.0) * sin(radians(lat)) AS Z"
    " FROM (SELECT *, 6378137.0 / sqrt(1 - 0.00669437999014 * pow(sin(radians(lat)), 2)) AS n FROM ("
    f"  SELECT src_file, line_no, {_num('Lat')} AS lat, {_num('Lon')} AS lon FROM position_reports)"
    "  WHERE lat IS NOT NULL AND lon IS NOT NULL)"
)

LOAD_REGISTRY_SQL = (
    f"SELECT {_norm('registration')} AS registration, icao24, icaoaircrafttype, manufacturername, model,"
    " operator, owner, built FROM aircraft_registry"
)

NORMALIZED_TAILS_SQL = (
    f"SELECT Tail, {_norm('Tail')} AS tail_key, CAST(count(*) AS BIGINT) AS reports,"
    " CAST(count(DISTINCT ID) AS BIGINT) AS aircraft FROM position_reports WHERE Tail IS NOT NULL GROUP BY Tail"
)

REGISTRY_DUPLICATES_SQL = (
    "SELECT registration, CAST(count(*) AS BIGINT) AS records,"
    " CAST(count(DISTINCT icao24) AS BIGINT) AS distinct_icao24,"
    " CAST(count(DISTINCT icaoaircrafttype) AS BIGINT) AS distinct_types,"
    " CAST(count(*) - count(DISTINCT (r_registration, icao24, icaoaircrafttype, manufacturername, model,"
    " operator, owner, built)) AS BIGINT) AS exact_copies"
    f" FROM (SELECT {_norm('registration')} AS registration, registration AS r_registration, icao24,"
    " icaoaircrafttype, manufacturername, model, operator, owner, built FROM aircraft_registry)"
    " WHERE registration IS NOT NULL GROUP BY registration HAVING count(*) >= 2"
)

FEED_QUALITY_SQL = _chain(FILE_STATUS_CTE) + (
    " SELECT f.receiver, f.files, f.empty_files, f.no_id_files, f.malformed_files,"
    " CAST(coalesce(l.lines, 0) AS BIGINT) AS lines, CAST(coalesce(l.speed_missing, 0) AS BIGINT) AS speed_missing,"
    " CAST(coalesce(l.speed_bad, 0) AS BIGINT) AS speed_bad, CAST(coalesce(l.ts_null, 0) AS BIGINT) AS ts_null FROM ("
    "  SELECT receiver, CAST(count(*) AS BIGINT) AS files,"
    "   CAST(count(*) FILTER (WHERE status = 'empty') AS BIGINT) AS empty_files,"
    "   CAST(count(*) FILTER (WHERE status = 'no_id') AS BIGINT) AS no_id_files,"
    "   CAST(count(*) FILTER (WHERE status = 'malformed') AS BIGINT) AS malformed_files"
    "  FROM file_status GROUP BY receiver) f"
    " LEFT JOIN (SELECT ff.receiver, count(*) AS lines,"
    f"   count(*) FILTER (WHERE {_missing('r.Speed')}) AS speed_missing,"
    f"   count(*) FILTER (WHERE NOT {_missing('r.Speed')} AND ({_num('r.Speed')}) IS NULL) AS speed_bad,"
    f"   count(*) FILTER (WHERE ({TS_EXPR.replace('Date', 'r.Date').replace('Time', 'r.Time')}) IS NULL) AS ts_null"
    "  FROM position_reports r JOIN feed_files ff USING (src_file) GROUP BY ff.receiver) l USING (receiver)"
)

_FILE_HOUR = (
    "try_strptime(regexp_extract(src_file, '([0-9]{8})_([0-9]{4})\\.csv$', 1) || "
    "regexp_extract(src_file, '([0-9]{8})_([0-9]{4})\\.csv$', 2), '%Y%m%d%H%M')"
)

LATE_FILES_SQL = (
    "SELECT t.src_file, f.landed_at, min(t.ts) AS oldest_report, max(t.ts) AS newest_report,"
    " date_diff('microsecond', max(t.ts), f.landed_at) / 1e6 AS lag_seconds,"
    f" CAST(count(*) FILTER (WHERE t.ts < {_FILE_HOUR.replace('src_file', 't.src_file')}) AS BIGINT) AS late_rows"
    f" FROM (SELECT src_file, {TS_EXPR} AS ts FROM position_reports) t JOIN feed_files f USING (src_file)"
    " WHERE t.ts IS NOT NULL GROUP BY t.src_file, f.landed_at"
)

DUPLICATE_FILES_SQL = (
    "WITH content AS ("
    "  SELECT f.src_file, f.header, f.landed_at, c.body FROM feed_files f JOIN ("
    "   SELECT src_file, string_agg(CAST(line_no AS VARCHAR) || chr(1) ||"
    "     concat_ws(chr(1), coalesce(ID, chr(0)), coalesce(Date, chr(0)), coalesce(Time, chr(0)),"
    "     coalesce(Altitude, chr(0)), coalesce(Speed, chr(0)), coalesce(Heading, chr(0)), coalesce(Lat, chr(0)),"
    "     coalesce(Lon, chr(0)), coalesce(Tail, chr(0)), coalesce(Metar, chr(0)), coalesce(overflow, chr(0))),"
    "     chr(2) ORDER BY line_no) AS body FROM position_reports GROUP BY src_file) c USING (src_file)),"
    " ranked AS (SELECT *, first_value(src_file) OVER w AS original, first_value(landed_at) OVER w AS original_landed_at"
    "  FROM content WINDOW w AS (PARTITION BY header, body ORDER BY landed_at, src_file))"
    " SELECT src_file, original, landed_at, original_landed_at FROM ranked WHERE src_file <> original"
)

_TIMED = _chain(FILE_STATUS_CTE) + (
    ", timed AS (SELECT u.*, f.receiver, " + TS_EXPR.replace("Date", "u.Date").replace("Time", "u.Time")
    + " AS ts FROM usable u JOIN feed_files f USING (src_file))"
)

RECEIVER_OVERLAP_SQL = _TIMED + (
    " SELECT ID, ts, CAST(count(DISTINCT receiver) AS BIGINT) AS receivers, CAST(count(*) AS BIGINT) AS reports,"
    f" max({_num('Speed')}) - min({_num('Speed')}) AS speed_spread"
    " FROM timed WHERE ts IS NOT NULL GROUP BY ID, ts HAVING count(DISTINCT receiver) >= 2"
)

DAILY_TRAFFIC_SQL = _TIMED + (
    " SELECT CAST(ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS reports, CAST(count(DISTINCT ID) AS BIGINT) AS aircraft,"
    " CAST(count(DISTINCT receiver) AS BIGINT) AS receivers FROM timed WHERE ts IS NOT NULL GROUP BY 1"
)

TAIL_CHANGES_SQL = _chain(FILE_STATUS_CTE, _dedup_cte(False)) + (
    ", tails AS (SELECT ID, src_file, line_no, " + _norm("Tail") + " AS tail FROM dedup"
    f"  WHERE NOT {_missing('Tail')} AND length({_norm('Tail')}) > 0),"
    " firsts AS (SELECT ID, arg_min(tail, (src_file, line_no)) AS first_tail FROM tails GROUP BY ID)"
    " SELECT ID, CAST(count(DISTINCT tail) AS BIGINT) AS tails, any_value(first_tail) AS first_tail,"
    " CAST(count(*) FILTER (WHERE tail <> first_tail) AS BIGINT) AS other_rows"
    " FROM tails JOIN firsts USING (ID) GROUP BY ID HAVING count(DISTINCT tail) >= 2"
)

__all__ = [n for n in dir() if n.endswith("_SQL")] + ["MISSING_LIST", "NUMBER_RE"]

QUARANTINED_REPORTS_SQL = _chain(FILE_STATUS_CTE) + (
    " SELECT r.src_file, r.line_no, s.status, r.ID, r.Date, r.Time, r.Altitude, r.Speed, r.Heading, r.Lat, r.Lon,"
    " r.Tail, r.Metar, r.overflow FROM position_reports r LEFT JOIN file_status s USING (src_file)"
    " WHERE s.status IS DISTINCT FROM 'ok'"
)

_FLIGHTS = _chain(FILE_STATUS_CTE) + (
    f", xyz AS ({ECEF_POSITIONS_SQL}),"
    f" timed AS (SELECT ID, {TS_EXPR} AS ts, src_file, line_no, {_num('Lat')} AS lat, {_num('Lon')} AS lon, {_num('Altitude')} AS alt, X, Y, Z"
    "  FROM usable LEFT JOIN xyz USING (src_file, line_no)),"
    " instants AS (SELECT ID, ts, arg_min(alt, (src_file, line_no)) FILTER (WHERE alt IS NOT NULL) AS alt,"
    "  arg_min({'lat': lat, 'lon': lon, 'x': X, 'y': Y, 'z': Z}, (src_file, line_no)) FILTER (WHERE X IS NOT NULL) AS p"
    "  FROM timed WHERE ts IS NOT NULL GROUP BY ID, ts),"
    " flights AS (SELECT *, CAST(sum(fresh) OVER (PARTITION BY ID ORDER BY ts) AS BIGINT) AS flight_no FROM ("
    "  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY ID ORDER BY ts) <= INTERVAL 600 SECOND THEN 0 ELSE 1 END AS fresh"
    "  FROM instants))"
)

FLIGHT_LEGS_SQL = _FLIGHTS + (
    ","
    " places AS (SELECT *, lag(p) OVER (PARTITION BY ID, flight_no ORDER BY ts) AS q FROM flights WHERE p IS NOT NULL),"
    " paths AS (SELECT ID, flight_no, arg_min(p, ts) AS a, arg_max(p, ts) AS b,"
    "  coalesce(sum(sqrt(pow(p.x - q.x, 2) + pow(p.y - q.y, 2) + pow(p.z - q.z, 2))), 0) AS distance"
    "  FROM places GROUP BY ID, flight_no)"
    " SELECT f.ID, f.flight_no, f.start_ts, f.end_ts, f.instants, a.lat AS start_lat, a.lon AS start_lon,"
    " b.lat AS end_lat, b.lon AS end_lon, distance"
    " FROM (SELECT ID, flight_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS instants FROM flights GROUP BY ID, flight_no) f"
    " LEFT JOIN paths USING (ID, flight_no)"
)

CLOSE_ENCOUNTERS_SQL = _chain(FILE_STATUS_CTE) + (
    f", xyz AS ({ECEF_POSITIONS_SQL}),"
    f" placed AS (SELECT DISTINCT ID, {TS_EXPR} AS ts, {_num('Altitude')} AS alt, X, Y, Z FROM usable JOIN xyz USING (src_file, line_no)),"
    " close AS (SELECT a.ID AS id_a, b.ID AS id_b, least(a.ts, b.ts) AS first, greatest(a.ts, b.ts) AS last,"
    "  sqrt(pow(a.X - b.X, 2) + pow(a.Y - b.Y, 2) + pow(a.Z - b.Z, 2)) AS distance"
    "  FROM placed a JOIN placed b ON b.ts >= a.ts - INTERVAL 5 SECOND AND b.ts <= a.ts + INTERVAL 5 SECOND"
    "  WHERE a.ID < b.ID AND abs(a.alt - b.alt) < 1000)"
    " SELECT id_a, id_b, CAST(first AS DATE) AS date, min(first) AS first_ts, max(last) AS last_ts, min(distance) AS min_distance"
    " FROM close WHERE distance < 9260 GROUP BY ALL"
)

FLIGHT_PHASES_SQL = _FLIGHTS + (
    ", high AS (SELECT ID, flight_no, epoch_us(ts) / 1e6 AS t, alt, max(alt) OVER (PARTITION BY ID, flight_no) AS top FROM flights WHERE alt IS NOT NULL),"
    " marks AS (SELECT ID, flight_no, any_value(top) AS top_altitude, min(t) AS t0, max(t) AS t3, arg_min(alt, t) AS a0, arg_max(alt, t) AS a3,"
    "  min(t) FILTER (WHERE alt >= top - 1000) AS t1, max(t) FILTER (WHERE alt >= top - 1000) AS t2,"
    "  arg_min(alt, t) FILTER (WHERE alt >= top - 1000) AS a1, arg_max(alt, t) FILTER (WHERE alt >= top - 1000) AS a2 FROM high GROUP BY ID, flight_no)"
    " SELECT ID, flight_no, top_altitude, t1 - t0 AS climb_seconds, t2 - t1 AS cruise_seconds, t3 - t2 AS descent_seconds,"
    " CASE WHEN t1 > t0 THEN (a1 - a0) / ((t1 - t0) / 60) END AS climb_rate, CASE WHEN t3 > t2 THEN (a2 - a3) / ((t3 - t2) / 60) END AS descent_rate FROM marks"
)

RESAMPLED_FLIGHTS_SQL = _FLIGHTS + (
    ", placed AS (SELECT ID, flight_no, ts, p, lag(ts) OVER w AS ts0, lag(p) OVER w AS p0 FROM flights WHERE p IS NOT NULL WINDOW w AS (PARTITION BY ID, flight_no ORDER BY ts)),"
    " high AS (SELECT ID, flight_no, ts, alt, lag(ts) OVER w AS ts0, lag(alt) OVER w AS alt0 FROM flights WHERE alt IS NOT NULL WINDOW w AS (PARTITION BY ID, flight_no ORDER BY ts)),"
    " spans AS (SELECT ID, flight_no, min(ts) AS a, max(ts) AS b FROM placed GROUP BY ID, flight_no),"
    " grid AS (SELECT ID, flight_no, a, b, make_timestamp(unnest(generate_series(CAST(ceil(epoch_us(a) / 1e7) AS BIGINT), CAST(floor(epoch_us(b) / 1e7) AS BIGINT))) * 10000000) AS ts FROM spans),"
    " found AS (SELECT g.ID, g.flight_no, g.ts, p, p0, epoch_us(g.ts - ts0) / epoch_us(q.ts - ts0) AS f FROM grid g JOIN placed q"
    "  ON q.ID = g.ID AND q.flight_no = g.flight_no AND q.ts >= g.ts AND coalesce(ts0 < g.ts, q.ts = g.ts)),"
    " up AS (SELECT g.ID, g.flight_no, g.ts, coalesce(alt0 + (alt - alt0) * epoch_us(g.ts - ts0) / epoch_us(h.ts - ts0), alt) AS alt FROM grid g JOIN high h"
    "  ON h.ID = g.ID AND h.flight_no = g.flight_no AND h.ts >= g.ts AND coalesce(ts0 < g.ts, h.ts = g.ts)),"
    " turned AS (SELECT *, CASE WHEN p0 IS NULL THEN p.lon WHEN p.lon - p0.lon > 180 THEN p0.lon + (p.lon - p0.lon - 360) * f"
    "  WHEN p.lon - p0.lon < -180 THEN p0.lon + (p.lon - p0.lon + 360) * f ELSE p0.lon + (p.lon - p0.lon) * f END AS lon FROM found)"
    " SELECT t.ID, t.flight_no, t.ts, coalesce(p0.lat + (p.lat - p0.lat) * f, p.lat) AS Lat,"
    " CASE WHEN lon > 180 THEN lon - 360 WHEN lon < -180 THEN lon + 360 ELSE lon END AS Lon, u.alt AS Altitude"
    " FROM turned t LEFT JOIN up u ON u.ID = t.ID AND u.flight_no = t.flight_no AND u.ts = t.ts"
)

AIRSPACE_LOAD_SQL = _chain(FILE_STATUS_CTE) + (
    f", seen AS (SELECT ID, date_trunc('minute', {TS_EXPR}) AS minute, {_num('Lat')} AS lat, {_num('Lon')} AS lon FROM usable),"
    " cells AS (SELECT DISTINCT ID, minute, CASE WHEN lat = 90 THEN 89 ELSE CAST(floor(lat) AS BIGINT) END AS cell_lat,"
    "  CASE WHEN lon = 180 THEN -180 ELSE CAST(floor(lon) AS BIGINT) END AS cell_lon FROM seen"
    "  WHERE minute IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),"
    " minutes AS (SELECT cell_lat, cell_lon, minute, count(*) AS n FROM cells GROUP BY ALL),"
    " days AS (SELECT cell_lat, cell_lon, CAST(minute AS DATE) AS day, count(DISTINCT ID) AS aircraft FROM cells GROUP BY ALL)"
    " SELECT cell_lat, cell_lon, day, any_value(aircraft) AS aircraft, max(n) AS peak, arg_min(minute, (-n, minute)) AS peak_minute"
    " FROM days JOIN minutes USING (cell_lat, cell_lon) WHERE CAST(minute AS DATE) = day GROUP BY cell_lat, cell_lon, day"
)

RECEIVER_OUTAGES_SQL = _TIMED + (
    ", heard AS (SELECT DISTINCT receiver, date_trunc('hour', ts) AS hour FROM timed WHERE ts IS NOT NULL),"
    " hours AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM heard),"
    " silent AS (SELECT r.receiver, h.hour, row_number() OVER (PARTITION BY r.receiver ORDER BY h.hour) AS k"
    "  FROM (SELECT DISTINCT receiver FROM feed_files) r CROSS JOIN hours h ANTI JOIN heard USING (receiver, hour))"
    " SELECT receiver, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS hours FROM silent GROUP BY receiver, hour - k * INTERVAL 1 HOUR"
)

RECEIVER_COVERAGE_SQL = _TIMED + (
    ", sites AS (SELECT receiver AS src_file, 0 AS line_no, Lat, Lon FROM receivers),"
    f" site AS ({ECEF_POSITIONS_SQL.replace('position_reports', 'sites')}), xyz AS ({ECEF_POSITIONS_SQL}),"
    f" heard AS (SELECT DISTINCT receiver, ID, ts, {_num('Lat')} AS lat, {_num('Lon')} AS lon, X, Y, Z FROM timed JOIN xyz USING (src_file, line_no) WHERE ts IS NOT NULL)"
    " SELECT receiver, day, max(d) AS max_distance, median(d) AS median_distance FROM (SELECT h.receiver, CAST(ts AS DATE) AS day,"
    "  sqrt(pow(h.X - s.X, 2) + pow(h.Y - s.Y, 2) + pow(h.Z - s.Z, 2)) AS d FROM heard h JOIN site s ON s.src_file = h.receiver) GROUP BY receiver, day"
)

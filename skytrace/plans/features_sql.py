"""Reference SQL (DuckDB dialect) for the feature chain, used to test the Spark plans.

The statements run over tables named ``position_reports``, ``feed_files`` and
``aircraft_registry``. They state each step the obvious way, with whole-track
windows, which is fine on test-sized data and independent of the chunked
Spark implementation. Parameters are those of the standard job: min_rows 1000,
sample_size 100, outlier factor 1.5.
"""

# Texts that stand for a missing value.
MISSING_LIST = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A', '<NA>')"

# Leading or trailing white space of any kind, in RE2 syntax.
OUTER_SPACE_RE = r"^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$"

NUMBER_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _num(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '{NUMBER_RE}') AND NOT isinf(try_cast({c} AS DOUBLE)) "
        f"THEN try_cast({c} AS DOUBLE) END"
    )


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN {MISSING_LIST})"


def _norm(c: str) -> str:
    return f"upper(regexp_replace({c}, '{OUTER_SPACE_RE}', '', 'g'))"


TS_EXPR = (
    "CASE WHEN regexp_full_match(Time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]{1,6})?') THEN "
    "try_cast((CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN Date "
    "WHEN regexp_full_match(Date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
    "THEN substr(Date, 7, 4) || '-' || substr(Date, 1, 2) || '-' || substr(Date, 4, 2) END) "
    "|| ' ' || Time AS TIMESTAMP) END"
)

FILE_STATUS_CTE = f"""
file_status AS (
  SELECT f.src_file, f.receiver, f.landed_at,
    CASE WHEN f.size_bytes = 0 OR f.header IS NULL THEN 'empty'
         WHEN NOT coalesce(list_contains(string_split(f.header, ','), 'ID'), false) THEN 'no_id'
         WHEN coalesce(l.long_line, false) THEN 'malformed'
         ELSE 'ok' END AS status,
    CAST(coalesce(l.data_lines, 0) AS BIGINT) AS data_lines,
    coalesce(list_contains(string_split(f.header, ','), 'Date'), false) AS has_date,
    coalesce(list_contains(string_split(f.header, ','), 'Time'), false) AS has_time
  FROM feed_files f
  LEFT JOIN (SELECT src_file, count(*) AS data_lines, bool_or(overflow IS NOT NULL) AS long_line
             FROM position_reports GROUP BY src_file) l USING (src_file)
),
usable AS (
  SELECT r.*, s.has_date AS f_has_date, s.has_time AS f_has_time
  FROM position_reports r JOIN file_status s USING (src_file)
  WHERE s.status = 'ok' AND NOT {_missing('r.ID')}
)"""


def _dedup_cte(dated: bool) -> str:
    keys = f"ID, CASE WHEN {_missing('Time')} THEN NULL ELSE Time END"
    if dated:
        keys += f", CASE WHEN {_missing('Date')} THEN NULL ELSE Date END"
    return f"""
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY src_file, line_no) AS rn FROM usable)
  WHERE rn = 1
)"""


def _tracks_cte(min_rows: int) -> str:
    return f"""
track_facts AS (
  SELECT u.ID, CAST(count(*) AS BIGINT) AS raw_rows, k.kept_rows,
         bool_or(f_has_date) AS has_date, bool_or(f_has_time) AS has_time,
         bool_or(f_has_date) AND bool_or(f_has_time) AND k.kept_rows >= {min_rows} AS eligible
  FROM usable u JOIN (SELECT ID, CAST(count(*) AS BIGINT) AS kept_rows FROM dedup GROUP BY ID) k USING (ID)
  GROUP BY u.ID, k.kept_rows
),
eligible AS (
  SELECT d.* FROM dedup d JOIN track_facts t USING (ID) WHERE t.eligible
)"""


_NUMERIC = ("Altitude", "Speed", "Heading", "Lat", "Lon")


def _fill_cte(fill: str) -> str:
    nums = ",\n    ".join(f"{_num(c)} AS n_{c}" for c in _NUMERIC)
    neigh = []
    for c in _NUMERIC:
        neigh.append(f"last_value(CASE WHEN n_{c} IS NOT NULL THEN i END IGNORE NULLS) OVER wp AS pi_{c}")
        neigh.append(f"last_value(n_{c} IGNORE NULLS) OVER wp AS pv_{c}")
        neigh.append(f"first_value(CASE WHEN n_{c} IS NOT NULL THEN i END IGNORE NULLS) OVER wn AS ni_{c}")
        neigh.append(f"first_value(n_{c} IGNORE NULLS) OVER wn AS nv_{c}")
    neigh_sql = ",\n    ".join(neigh)
    if fill == "linear":
        filled = ",\n    ".join(
            f"coalesce(n_{c}, pv_{c} + (nv_{c} - pv_{c}) * (i - pi_{c}) / (ni_{c} - pi_{c}), pv_{c}, nv_{c}) AS {c}"
            for c in _NUMERIC
        )
    else:
        filled = ",\n    ".join(f"coalesce(n_{c}, pv_{c}, nv_{c}) AS {c}" for c in _NUMERIC)
    return f"""
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY ID ORDER BY src_file, line_no) - 1 AS i,
    {nums}
  FROM eligible
),
neighbours AS (
  SELECT *,
    {neigh_sql}
  FROM numbered
  WINDOW wp AS (PARTITION BY ID ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         wn AS (PARTITION BY ID ORDER BY i ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
),
first_texts AS (
  SELECT ID,
    first(Tail ORDER BY src_file, line_no) FILTER (WHERE NOT {_missing('Tail')}) AS first_tail,
    first(Metar ORDER BY src_file, line_no) FILTER (WHERE NOT {_missing('Metar')}) AS first_metar
  FROM eligible GROUP BY ID
),
filled AS (
  SELECT src_file, line_no, ID, Date, Time,
    {filled},
    CASE WHEN {_missing('Tail')} THEN coalesce(first_tail, 'UNKNOWN') ELSE Tail END AS Tail,
    CASE WHEN {_missing('Metar')} THEN coalesce(first_metar, 'UNKNOWN') ELSE Metar END AS Metar
  FROM neighbours JOIN first_texts USING (ID)
)"""


CLEAN_TAIL_CTE = f"""
with_ts AS (
  SELECT *, {TS_EXPR} AS ts,
    radians(Lat) AS phi, radians(Lon) AS lam,
    6378137.0 / sqrt(1 - 0.00669437999014 * pow(sin(radians(Lat)), 2)) AS nrad
  FROM filled
),
clean_tracks AS (
  SELECT src_file, line_no, ID, Date, Time, Altitude, Speed, Heading, Lat, Lon, Tail, Metar, ts,
    row_number() OVER (PARTITION BY ID ORDER BY ts ASC NULLS LAST, src_file, line_no) - 1 AS pos,
    (nrad + 9144.0) * cos(phi) * cos(lam) AS X,
    (nrad + 9144.0) * cos(phi) * sin(lam) AS Y,
    ((1 - 0.00669437999014) * nrad + 9144.0) * sin(phi) AS Z
  FROM with_ts
)"""


def _blocks_cte(sample_size: int, distance: str, undated: str) -> str:
    dist = (
        "CASE WHEN count(*) FILTER (WHERE X IS NOT NULL AND Y IS NOT NULL) = count(*) THEN sum(step) END"
        if distance == "strict"
        else "coalesce(sum(bstep), 0.0)"
    )
    dur = (
        "coalesce(date_diff('microsecond', entry_time, exit_time) / 1e6, 0.0)"
        if undated == "zero"
        else "date_diff('microsecond', entry_time, exit_time) / 1e6"
    )
    return f"""
stepped AS (
  SELECT *, pos // {sample_size} AS sample_index,
    CASE WHEN lag(pos) OVER wb IS NOT NULL THEN
      ((((Heading - lag(Heading) OVER wb + 180) % 360) + 360) % 360) - 180 END AS delta,
    sqrt(pow(X - lag(X) OVER wb, 2) + pow(Y - lag(Y) OVER wb, 2)) AS step,
    sqrt(pow(X - lag(X) OVER wv, 2) + pow(Y - lag(Y) OVER wv, 2)) AS bstep
  FROM clean_tracks
  WINDOW wb AS (PARTITION BY ID, pos // {sample_size} ORDER BY pos),
         wv AS (PARTITION BY ID, pos // {sample_size}, (X IS NOT NULL AND Y IS NOT NULL) ORDER BY pos)
),
block_stats AS (
  SELECT ID, sample_index, CAST(count(*) AS BIGINT) AS block_rows,
    arg_min_null(Tail, pos) AS Tail,
    arg_min_null(ts, pos) AS entry_time,
    arg_max_null(ts, pos) AS exit_time,
    coalesce(avg(Speed), 0.0) AS mean_speed,
    coalesce(avg(abs(delta)), 0.0) AS mean_changeofheading,
    {dist} AS distance
  FROM stepped GROUP BY ID, sample_index HAVING count(*) >= 2
),
block_features AS (
  SELECT ID, Tail, CAST(sample_index AS BIGINT) AS sample_index, entry_time, exit_time,
    {dur} AS duration,
    mean_speed, mean_changeofheading, distance
  FROM block_stats
)"""


ENRICH_CTE = f"""
registry AS (
  SELECT {_norm('registration')} AS registration, icao24, icaoaircrafttype, manufacturername, model,
         operator, owner, built
  FROM aircraft_registry
),
joined AS (
  SELECT b.ID, {_norm('b.Tail')} AS Tail, b.sample_index, b.entry_time, b.exit_time, b.duration,
    b.mean_speed, b.mean_changeofheading, b.distance,
    coalesce(r.icao24, 'UNKNOWN') AS icao24, coalesce(r.icaoaircrafttype, 'UNKNOWN') AS icaoaircrafttype,
    r.manufacturername, r.model, r.operator, r.owner, r.built
  FROM block_features b LEFT JOIN registry r
    ON r.registration IS NOT NULL AND {_norm('b.Tail')} = r.registration
),
type_firsts AS (
  SELECT icaoaircrafttype, ID AS first_id, sample_index AS first_index, blocks FROM (
    SELECT icaoaircrafttype, ID, sample_index, count(*) OVER (PARTITION BY icaoaircrafttype) AS blocks,
      row_number() OVER (PARTITION BY icaoaircrafttype ORDER BY ID, sample_index) AS rn
    FROM joined)
  WHERE rn = 1
),
type_codes AS (
  SELECT icaoaircrafttype,
    CAST(row_number() OVER (ORDER BY first_id, first_index, icaoaircrafttype) AS BIGINT) AS type_code,
    CAST(blocks AS BIGINT) AS blocks
  FROM type_firsts
),
enriched AS (
  SELECT j.*, c.type_code FROM joined j JOIN type_codes c USING (icaoaircrafttype)
)"""

FILTER_CTE = """
with_median AS (
  SELECT *, median(duration) OVER (PARTITION BY ID) AS median_duration FROM enriched
),
flight_features AS (
  SELECT * EXCLUDE (median_duration) FROM with_median WHERE duration <= 1.5 * median_duration
)"""


def _chain(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_FLIGHT_COLUMNS = (
    "ID, Tail, sample_index, entry_time, exit_time, duration, mean_speed, mean_changeofheading, distance, "
    "icao24, icaoaircrafttype, manufacturername, model, operator, owner, built, type_code"
)

_BASE = (FILE_STATUS_CTE, _dedup_cte(False), _tracks_cte(1000), _fill_cte("linear"), CLEAN_TAIL_CTE)
_BASE_DATED = (FILE_STATUS_CTE, _dedup_cte(True), _tracks_cte(1000), _fill_cte("linear"), CLEAN_TAIL_CTE)
_BASE_FFILL = (FILE_STATUS_CTE, _dedup_cte(False), _tracks_cte(1000), _fill_cte("ffill"), CLEAN_TAIL_CTE)

FILE_VALIDATION_SQL = _chain(FILE_STATUS_CTE) + (
    " SELECT src_file, status, data_lines, has_date, has_time, landed_at FROM file_status"
)

DEDUP_REPORTS_SQL = _chain(FILE_STATUS_CTE, _dedup_cte(False)) + " SELECT src_file, line_no, ID, Time FROM dedup"

DEDUP_REPORTS_DATED_SQL = _chain(FILE_STATUS_CTE, _dedup_cte(True)) + (
    " SELECT src_file, line_no, ID, Date, Time FROM dedup"
)

TRACK_ELIGIBILITY_SQL = _chain(FILE_STATUS_CTE, _dedup_cte(False), _tracks_cte(1000)) + (
    " SELECT ID, raw_rows, kept_rows, has_date, has_time, eligible FROM track_facts"
)

GAP_FILL_LINEAR_SQL = _chain(*_BASE) + (
    " SELECT src_file, line_no, ID, Altitude, Speed, Heading, Lat, Lon FROM filled"
)

GAP_FILL_FFILL_SQL = _chain(*_BASE_FFILL) + (
    " SELECT src_file, line_no, ID, Altitude, Speed, Heading, Lat, Lon FROM filled"
)

TEXT_FILL_FIRST_SQL = _chain(*_BASE) + " SELECT src_file, line_no, ID, Tail, Metar FROM filled"

TIME_ORDER_SQL = _chain(*_BASE) + " SELECT src_file, line_no, ID, ts, CAST(pos AS BIGINT) AS pos FROM clean_tracks"

CLEAN_TRACKS_SQL = _chain(*_BASE) + (
    " SELECT src_file, line_no, ID, Date, Time, Altitude, Speed, Heading, Lat, Lon, Tail, Metar, ts,"
    " CAST(pos AS BIGINT) AS pos, X, Y, Z FROM clean_tracks"
)

BLOCK_FEATURES_SQL = _chain(*_BASE, _blocks_cte(100, "strict", "zero")) + (
    " SELECT ID, sample_index, Tail, entry_time, exit_time, duration, mean_speed, mean_changeofheading, distance"
    " FROM block_features"
)

ENRICH_REGISTRY_SQL = _chain(*_BASE, _blocks_cte(100, "strict", "zero"), ENRICH_CTE) + (
    f" SELECT {_FLIGHT_COLUMNS} FROM enriched"
)

FLIGHT_FEATURES_SQL = _chain(*_BASE, _blocks_cte(100, "strict", "zero"), ENRICH_CTE, FILTER_CTE) + (
    f" SELECT {_FLIGHT_COLUMNS} FROM flight_features"
)

FLIGHT_FEATURES_DATED_DEDUP_SQL = _chain(*_BASE_DATED, _blocks_cte(100, "strict", "zero"), ENRICH_CTE, FILTER_CTE) + (
    f" SELECT {_FLIGHT_COLUMNS} FROM flight_features"
)

FLIGHT_FEATURES_LENIENT_SQL = _chain(*_BASE_FFILL, _blocks_cte(100, "bridge", "null"), ENRICH_CTE, FILTER_CTE) + (
    f" SELECT {_FLIGHT_COLUMNS} FROM flight_features"
)

_BLOCKS = _blocks_cte(100, "strict", "zero")

BLOCK_ASSIGNMENT_SQL = _chain(*_BASE) + (
    " SELECT ID, CAST(pos AS BIGINT) AS pos, CAST(pos // 100 AS BIGINT) AS sample_index,"
    " CAST(count(*) OVER (PARTITION BY ID, pos // 100) AS BIGINT) AS block_rows FROM clean_tracks"
)

HEADING_DELTAS_SQL = _chain(*_BASE, _BLOCKS) + (
    " SELECT ID, CAST(pos AS BIGINT) AS pos, CAST(sample_index AS BIGINT) AS sample_index, delta"
    " FROM stepped WHERE pos % 100 <> 0"
)

STEP_DISTANCES_SQL = _chain(*_BASE, _BLOCKS) + (
    " SELECT ID, CAST(pos AS BIGINT) AS pos, CAST(sample_index AS BIGINT) AS sample_index, step"
    " FROM stepped WHERE pos % 100 <> 0"
)

BLOCK_ENDPOINTS_SQL = _chain(*_BASE, _BLOCKS) + (
    " SELECT ID, CAST(sample_index AS BIGINT) AS sample_index, Tail, entry_time, exit_time, block_rows"
    " FROM block_stats"
)

BLOCK_DURATION_SQL = _chain(*_BASE, _BLOCKS) + " SELECT ID, sample_index, duration FROM block_features"

BLOCK_MEAN_SPEED_SQL = _chain(*_BASE, _BLOCKS) + " SELECT ID, sample_index, mean_speed FROM block_features"

BLOCK_HEADING_CHANGE_SQL = _chain(*_BASE, _BLOCKS) + (
    " SELECT ID, sample_index, mean_changeofheading FROM block_features"
)

BLOCK_DISTANCE_SQL = _chain(*_BASE, _BLOCKS) + " SELECT ID, sample_index, distance FROM block_features"

BLOCK_DISTANCE_SKIP_MISSING_SQL = _chain(*_BASE, _blocks_cte(100, "bridge", "zero")) + (
    " SELECT ID, sample_index, distance FROM block_features"
)

MEDIAN_DURATION_SQL = _chain(*_BASE, _BLOCKS) + (
    " SELECT ID, CAST(count(*) AS BIGINT) AS blocks, median(duration) AS median_duration"
    " FROM block_features GROUP BY ID"
)

DURATION_OUTLIER_FILTER_SQL = _chain(*_BASE, _BLOCKS) + (
    " SELECT ID, Tail, sample_index, entry_time, exit_time, duration, mean_speed, mean_changeofheading, distance"
    " FROM (SELECT *, median(duration) OVER (PARTITION BY ID) AS m FROM block_features) WHERE duration <= 1.5 * m"
)

ENRICH_WITHOUT_REGISTRY_SQL = _chain(*_BASE, _BLOCKS) + (
    " SELECT ID, Tail, sample_index, entry_time, exit_time, duration, mean_speed, mean_changeofheading, distance,"
    " 'UNKNOWN' AS icao24, 'UNKNOWN' AS icaoaircrafttype, CAST(1 AS BIGINT) AS type_code FROM block_features"
)

FLIGHT_FEATURES_NO_REGISTRY_SQL = _chain(*_BASE, _BLOCKS) + (
    " SELECT ID, Tail, sample_index, entry_time, exit_time, duration, mean_speed, mean_changeofheading, distance,"
    " 'UNKNOWN' AS icao24, 'UNKNOWN' AS icaoaircrafttype, CAST(1 AS BIGINT) AS type_code"
    " FROM (SELECT *, median(duration) OVER (PARTITION BY ID) AS m FROM block_features) WHERE duration <= 1.5 * m"
)

TYPE_CODES_SQL = _chain(*_BASE, _BLOCKS, ENRICH_CTE) + " SELECT icaoaircrafttype, type_code, blocks FROM type_codes"

ATTACH_GROUP_MEDIAN_SQL = _chain(*_BASE, _BLOCKS, ENRICH_CTE) + (
    f" SELECT {_FLIGHT_COLUMNS}, median(duration) OVER (PARTITION BY ID) AS median_duration FROM enriched"
)

UNMATCHED_TAILS_SQL = _chain(*_BASE, _BLOCKS, ENRICH_CTE) + (
    f" SELECT {_norm('Tail')} AS tail, CAST(count(*) AS BIGINT) AS blocks, CAST(count(DISTINCT ID) AS BIGINT) AS aircraft"
    f" FROM block_features WHERE {_norm('Tail')} NOT IN"
    " (SELECT registration FROM registry WHERE registration IS NOT NULL) GROUP BY 1"
)

AMBIGUOUS_TYPE_BLOCKS_SQL = _chain(*_BASE, _BLOCKS, ENRICH_CTE) + (
    " SELECT ID, sample_index, any_value(Tail) AS Tail, CAST(count(*) AS BIGINT) AS matches,"
    " CAST(count(DISTINCT icaoaircrafttype) AS BIGINT) AS types FROM enriched GROUP BY ID, sample_index"
    " HAVING count(DISTINCT icaoaircrafttype) >= 2"
)

TYPE_FEATURE_STATS_SQL = _chain(*_BASE, _BLOCKS, ENRICH_CTE, FILTER_CTE) + (
    " SELECT icaoaircrafttype, CAST(count(*) AS BIGINT) AS blocks, CAST(count(DISTINCT ID) AS BIGINT) AS aircraft,"
    " avg(duration) AS avg_duration, avg(mean_speed) AS avg_mean_speed,"
    " avg(mean_changeofheading) AS avg_heading_change, avg(distance) AS avg_distance"
    " FROM flight_features GROUP BY icaoaircrafttype"
)

RUN_SUMMARY_SQL = _chain(*_BASE, _BLOCKS, ENRICH_CTE, FILTER_CTE) + (
    " SELECT (SELECT CAST(count(*) AS BIGINT) FROM feed_files) AS files_processed,"
    " (SELECT CAST(count(DISTINCT ID) AS BIGINT) FROM usable) AS distinct_ids,"
    " (SELECT CAST(count(*) AS BIGINT) FROM track_facts WHERE eligible) AS processed_aircraft,"
    " (SELECT CAST(count(*) AS BIGINT) FROM flight_features) AS extracted_features"
)

POSITION_JUMPS_SQL = _chain(*_BASE) + (
    " SELECT ID, pos, ts, meters, seconds FROM ("
    "  SELECT ID, CAST(pos AS BIGINT) AS pos, ts,"
    "   sqrt(pow(X - lag(X) OVER w, 2) + pow(Y - lag(Y) OVER w, 2) + pow(Z - lag(Z) OVER w, 2)) AS meters,"
    "   date_diff('microsecond', lag(ts) OVER w, ts) / 1e6 AS seconds"
    "  FROM clean_tracks WINDOW w AS (PARTITION BY ID ORDER BY pos))"
    " WHERE meters IS NOT NULL AND seconds IS NOT NULL AND meters > 400 * seconds"
)

TRACK_GAPS_SQL = _chain(*_BASE) + (
    " SELECT ID, max(gap) AS max_gap_seconds, CAST(count(*) FILTER (WHERE gap > 600) AS BIGINT) AS long_gaps FROM ("
    "  SELECT ID, date_diff('microsecond', lag(ts) OVER (PARTITION BY ID ORDER BY pos), ts) / 1e6 AS gap"
    "  FROM clean_tracks WHERE ts IS NOT NULL)"
    " WHERE gap IS NOT NULL GROUP BY ID"
)

TRACK_SUMMARY_SQL = _chain(*_BASE, _BLOCKS) + (
    " SELECT c.ID, c.reports, c.null_ts, c.first_ts, c.last_ts, c.days,"
    " CAST(coalesce(b.blocks, 0) AS BIGINT) AS blocks, b.total_distance, c.avg_speed FROM ("
    "  SELECT ID, CAST(count(*) AS BIGINT) AS reports, CAST(count(*) FILTER (WHERE ts IS NULL) AS BIGINT) AS null_ts,"
    "   min(ts) AS first_ts, max(ts) AS last_ts, CAST(count(DISTINCT CAST(ts AS DATE)) AS BIGINT) AS days,"
    "   avg(Speed) AS avg_speed FROM clean_tracks GROUP BY ID) c"
    " LEFT JOIN (SELECT ID, count(*) AS blocks, sum(distance) AS total_distance FROM block_features GROUP BY ID) b"
    " USING (ID)"
)

TRACKS_WITHOUT_POSITION_SQL = _chain(*_BASE, _BLOCKS) + (
    " SELECT c.ID, CASE WHEN c.lat = 0 AND c.lon = 0 THEN 'both' WHEN c.lat = 0 THEN 'Lat' ELSE 'Lon' END AS missing,"
    " c.reports, CAST(coalesce(b.blocks, 0) AS BIGINT) AS blocks FROM ("
    "  SELECT ID, CAST(count(*) AS BIGINT) AS reports, count(Lat) AS lat, count(Lon) AS lon"
    "  FROM clean_tracks GROUP BY ID) c"
    " LEFT JOIN (SELECT ID, count(*) AS blocks FROM block_features GROUP BY ID) b USING (ID)"
    " WHERE c.lat = 0 OR c.lon = 0"
)

MULTI_SIZE_BLOCK_FEATURES_SQL = _chain(*_BASE) + " " + " UNION ALL ".join(
    "(" + _chain(_blocks_cte(n, "strict", "zero")[1:]).replace("WITH ", "WITH ", 1)
    + f" SELECT CAST({n} AS BIGINT) AS sample_size, ID, Tail, sample_index, entry_time, exit_time, duration,"
    " mean_speed, mean_changeofheading, distance FROM block_features)"
    for n in (25, 50, 100, 200)
)


def _first_group(pattern: str) -> str:
    return f"list_filter(g, lambda x: regexp_full_match(x, '{pattern}', 'i'))[1]"


def _celsius(k: int) -> str:
    return f"CAST(replace(upper(string_split(temps, '/')[{k}]), 'M', '-') AS BIGINT)"


BLOCK_WEATHER_SQL = _chain(*_BASE, _blocks_cte(100, "strict", "zero")) + (
    ", words AS (SELECT b.ID, b.sample_index, list_filter(string_split_regex(c.Metar, '[ \\t\\n\\r\\f\\v]+'), lambda x: x <> '') AS all_groups"
    "  FROM block_features b JOIN clean_tracks c ON c.ID = b.ID AND c.pos = 100 * b.sample_index),"
    " reported AS (SELECT ID, sample_index, list_slice(all_groups, 1,"
    "  coalesce(list_position(list_transform(all_groups, lambda x: upper(x)), 'RMK') - 1, len(all_groups))) AS g FROM words),"
    " picked AS (SELECT ID, sample_index, g,"
    f"  {_first_group('([0-9]{3}|VRB)[0-9]{2,3}(G[0-9]{2,3})?KT')} AS wind, {_first_group('([0-9]{1,2}|[0-9]/[0-9])SM')} AS sight,"
    f"  {_first_group('M?[0-9]{2}/M?[0-9]{2}')} AS temps, {_first_group('A[0-9]{4}')} AS altimeter,"
    "  list_min(list_transform(list_filter(g, lambda x: regexp_full_match(x, '(BKN|OVC)[0-9]{3}(CB|TCU)?', 'i')),"
    "   lambda x: CAST(substr(x, 4, 3) AS BIGINT))) AS layer FROM reported),"
    " seen AS (SELECT *, g[list_position(g, sight) - 1] AS ahead FROM picked)"
    " SELECT ID, CAST(sample_index AS BIGINT) AS sample_index, try_cast(substr(wind, 1, 3) AS BIGINT) AS wind_direction,"
    " CAST(regexp_extract(substr(wind, 4), '^[0-9]+') AS BIGINT) AS wind_speed,"
    " CASE WHEN sight LIKE '%/%' THEN CAST(sight[1] AS DOUBLE) / nullif(CAST(sight[3] AS DOUBLE), 0)"
    "  + CASE WHEN list_position(g, sight) > 1 AND regexp_full_match(ahead, '[0-9]') THEN CAST(ahead AS DOUBLE) ELSE 0 END"
    "  ELSE CAST(regexp_extract(sight, '^[0-9]+') AS DOUBLE) END AS visibility,"
    f" 100 * layer AS ceiling, {_celsius(1)} AS temperature, {_celsius(2)} AS dewpoint,"
    " CAST(substr(altimeter, 2) AS DOUBLE) / 100 AS pressure FROM seen"
)

COMPARE_FEATURE_MODES_SQL = (
    f"WITH one AS (SELECT DISTINCT ID, sample_index, duration, mean_speed, mean_changeofheading, distance FROM ({FLIGHT_FEATURES_SQL})),"
    f" other AS (SELECT DISTINCT ID, sample_index, duration, mean_speed, mean_changeofheading, distance FROM ({FLIGHT_FEATURES_LENIENT_SQL})),"
    " shared AS (SELECT one AS a, other AS b, one.ID AS one_id, other.ID AS other_id"
    "  FROM one FULL JOIN other ON one.ID = other.ID AND one.sample_index = other.sample_index)"
) + " UNION ALL ".join(
    f" SELECT '{f}' AS feature, count(*) FILTER (WHERE one_id = other_id) AS in_both, count(*) FILTER (WHERE other_id IS NULL) AS only_batch,"
    " count(*) FILTER (WHERE one_id IS NULL) AS only_variant,"
    f" count(*) FILTER (WHERE one_id = other_id AND a.{f} IS NULL AND b.{f} IS NOT NULL) AS filled, count(*) FILTER (WHERE abs(a.{f} - b.{f}) > 1e-6) AS changed,"
    f" avg(CASE WHEN abs(a.{f} - b.{f}) <= 1e-6 THEN 0 ELSE abs(a.{f} - b.{f}) END) AS mean_difference,"
    f" max(CASE WHEN abs(a.{f} - b.{f}) <= 1e-6 THEN 0 ELSE abs(a.{f} - b.{f}) END) AS max_difference FROM shared"
    for f in ("duration", "mean_speed", "mean_changeofheading", "distance")
)

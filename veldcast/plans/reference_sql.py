"""Reference SQL (DuckDB dialect) for the reports, written independently of the Spark plans.

Each constant computes one report straight from the landed tables,
registered as views under their own names (``places``,
``forecast_envelopes``, ``archive_responses``, ``fetch_attempts``,
``check_specs``).  The tests run them in DuckDB and compare with the Spark
results; they state the same rules in plain SQL with window functions and
row-by-row list checks, which is easy to read but would not scale.

Rounding to a column type goes through the value's shortest decimal text,
the way a database rounds a literal on insert; exact means use integer
hundredths.
"""

from __future__ import annotations

# Silver column types: (array, column, precision, scale); scale None = int.
_HOURLY = [
    ("temperature_2m", "temperature_c", 5, 2),
    ("precipitation", "precipitation_mm", 6, 2),
    ("windspeed_10m", "windspeed_kmh", 6, 2),
    ("relativehumidity_2m", "humidity_pct", None, None),
    ("cloudcover", "cloudcover_pct", None, None),
    ("visibility", "visibility_m", 10, 2),
    ("uv_index", "uv_index", 4, 2),
    ("surface_pressure", "surface_pressure_hpa", 7, 2),
]
_DAILY = [
    ("temperature_2m_max", "temperature_max_c", 5, 2),
    ("temperature_2m_min", "temperature_min_c", 5, 2),
    ("precipitation_sum", "precipitation_sum_mm", 7, 2),
    ("windspeed_10m_max", "windspeed_max_kmh", 6, 2),
    ("daylight_duration", "daylight_duration_s", 10, 2),
    ("weathercode", "weathercode", None, None),
]
# Descriptions of the weather codes the service reports, in code order.
_WEATHER_CODES = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    48: "Icy fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Heavy drizzle",
    61: "Slight rain",
    63: "Moderate rain",
    65: "Heavy rain",
    71: "Slight snow",
    73: "Moderate snow",
    75: "Heavy snow",
    80: "Slight showers",
    81: "Moderate showers",
    82: "Heavy showers",
    95: "Thunderstorm",
    96: "Thunderstorm with hail",
    99: "Thunderstorm with heavy hail",
}
_DESCRIPTION = (
    "CASE weathercode "
    + " ".join(f"WHEN {k} THEN '{v}'" for k, v in _WEATHER_CODES.items())
    + " ELSE 'Unknown' END"
)
_MINUTE = "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}'"
_DAY = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"


def _typed(x: str, p, s) -> str:
    if s is None:
        return f"TRY_CAST(ROUND({x}) AS INTEGER)"
    return f"TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL({p},{s}))"


def _round_div(num: str, den: str) -> str:
    """Integer division rounded half away from zero."""
    return f"(SIGN({num}) * ((2 * ABS({num}) + ({den})) // (2 * ({den}))))"


def _any(n: str, cond: str) -> str:
    return f"(LEN(LIST_FILTER(RANGE(1, {n} + 1), lambda i: {cond})) > 0)"


_H = "data.hourly"
_D = "data.daily"


def _rejection() -> str:
    missing_arrays = " OR ".join(
        [f"{_H}.time IS NULL"]
        + [f"{_H}.{a} IS NULL" for a, *_ in _HOURLY]
        + [f"{_D}.{a} IS NULL" for a in ["time", "sunrise", "sunset"] + [c[0] for c in _DAILY]]
    )
    short = " OR ".join(
        [f"LEN({_H}.{a}) < nh" for a, *_ in _HOURLY]
        + [f"LEN({_D}.{a}) < nd" for a in ["sunrise", "sunset"] + [c[0] for c in _DAILY]]
    )
    bad_time = " OR ".join(
        [
            _any("nh", f"{_H}.time[i] IS NULL OR NOT REGEXP_FULL_MATCH({_H}.time[i], {_MINUTE}) "
                 f"OR TRY_CAST({_H}.time[i] AS TIMESTAMP) IS NULL"),
            _any("nd", f"{_D}.time[i] IS NULL OR NOT REGEXP_FULL_MATCH({_D}.time[i], {_DAY}) "
                 f"OR TRY_CAST({_D}.time[i] AS DATE) IS NULL"),
        ]
        + [
            _any("nd", f"{_D}.{a}[i] IS NOT NULL AND (NOT REGEXP_FULL_MATCH({_D}.{a}[i], {_MINUTE}) "
                 f"OR TRY_CAST({_D}.{a}[i] AS TIMESTAMP) IS NULL)")
            for a in ["sunrise", "sunset"]
        ]
    )
    tmax = _typed(f"{_D}.temperature_2m_max[i]", 5, 2)
    tmin = _typed(f"{_D}.temperature_2m_min[i]", 5, 2)
    secs = _typed(f"{_D}.daylight_duration[i]", 10, 2)
    overflow = " OR ".join(
        [_any("nh", f"{_H}.{a}[i] IS NOT NULL AND {_typed(f'{_H}.{a}[i]', p, s)} IS NULL") for a, _, p, s in _HOURLY]
        + [_any("nd", f"{_D}.{a}[i] IS NOT NULL AND {_typed(f'{_D}.{a}[i]', p, s)} IS NULL") for a, _, p, s in _DAILY]
        + [
            _any("nd", f"{tmax} IS NOT NULL AND {tmin} IS NOT NULL AND TRY_CAST({tmax} - {tmin} AS DECIMAL(5,2)) IS NULL"),
            _any("nd", f"{secs} IS NOT NULL AND ABS({_round_div(f'CAST({secs} * 100 AS BIGINT)', '3600')}) > 99999"),
            f"{_typed('lat', 9, 6)} IS NULL",
            f"{_typed('lon', 9, 6)} IS NULL",
            f"(data.elevation IS NOT NULL AND {_typed('data.elevation', 8, 2)} IS NULL)",
        ]
    )
    return f"""
    CASE
      WHEN pre_reject IS NOT NULL THEN pre_reject
      WHEN municipality IS NULL OR province IS NULL OR fetched_at IS NULL OR lat IS NULL OR lon IS NULL
        THEN 'missing field'
      WHEN municipality_id IS NULL THEN 'unknown location'
      WHEN data IS NULL OR {_H} IS NULL OR {_D} IS NULL THEN 'missing block'
      WHEN {missing_arrays} THEN 'missing array'
      WHEN nh = 0 OR nd = 0 THEN 'empty time'
      WHEN {short} THEN 'short array'
      WHEN {bad_time} THEN 'bad time text'
      WHEN {overflow} THEN 'overflow'
    END"""


_DIM_CTE = """
dim AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY first.list_position) AS INTEGER) AS municipality_id,
         municipality, province, first.type AS municipality_type,
         TRY_CAST(CAST(first.lat AS VARCHAR) AS DECIMAL(9,6)) AS lat,
         TRY_CAST(CAST(first.lon AS VARCHAR) AS DECIMAL(9,6)) AS lon
  FROM (SELECT name AS municipality, province,
               MIN({'list_position': list_position, 'type': type, 'lat': lat, 'lon': lon}) AS first
        FROM places GROUP BY name, province)
)"""

def _ctes(source: str) -> str:
    """The dimension, validation and silver CTEs over envelope-shaped rows from ``source``."""
    return (
    "WITH"
    + _DIM_CTE
    + f""",
env AS (
  SELECT e.*, d.municipality_id, LEN(e.data.hourly.time) AS nh, LEN(e.data.daily.time) AS nd
  FROM ({source}) e
  LEFT JOIN dim d ON e.municipality = d.municipality AND e.province = d.province
),
checked AS (SELECT *, {_rejection()} AS reject_reason FROM env),
accepted AS (SELECT * FROM checked WHERE reject_reason IS NULL),
hourly_candidates AS (
  SELECT a.municipality_id, a.municipality, a.province, a.type AS municipality_type,
         a.fetched_at, a.landed_at, a.source_file, a.record_index, a.request_id, u.pos, a.origin,
         CAST(a.{_H}.time[u.pos] AS TIMESTAMP) AS recorded_at,
         {", ".join(f"{_typed(f'a.{_H}.{arr}[u.pos]', p, s)} AS {col}" for arr, col, p, s in _HOURLY)},
         LIST_POSITION(LIST_TRANSFORM(a.{_D}.time[1:a.nd], lambda t: CAST(t AS DATE)),
                       CAST(CAST(a.{_H}.time[u.pos] AS TIMESTAMP) AS DATE)) AS day_idx,
         a.{_D}.sunrise AS sunrises, a.{_D}.sunset AS sunsets
  FROM accepted a, UNNEST(RANGE(1, a.nh + 1)) AS u(pos)
),
silver_hourly AS (
  SELECT municipality_id, municipality, province, municipality_type, recorded_at,
         CAST(recorded_at AS DATE) AS weather_date,
         {", ".join(col for _, col, *_ in _HOURLY)},
         precipitation_mm > 0 AS is_rainy,
         CASE WHEN TRY_CAST(sunrises[day_idx] AS TIMESTAMP) IS NOT NULL
                   AND TRY_CAST(sunsets[day_idx] AS TIMESTAMP) IS NOT NULL
              THEN recorded_at BETWEEN CAST(sunrises[day_idx] AS TIMESTAMP) AND CAST(sunsets[day_idx] AS TIMESTAMP)
         END AS is_daytime
  FROM hourly_candidates
  QUALIFY ROW_NUMBER() OVER (PARTITION BY municipality_id, recorded_at
                             ORDER BY fetched_at, source_file, record_index, request_id, pos) = 1
),
daily_candidates AS (
  SELECT a.municipality_id, a.municipality, a.province, a.type AS municipality_type,
         a.fetched_at, a.landed_at, a.source_file, a.record_index, a.request_id, u.pos,
         CAST(a.{_D}.time[u.pos] AS DATE) AS weather_date,
         {_typed('a.data.elevation', 8, 2)} AS elevation_m,
         {", ".join(f"{_typed(f'a.{_D}.{arr}[u.pos]', p, s)} AS {col}" for arr, col, p, s in _DAILY)},
         TRY_CAST(a.{_D}.sunrise[u.pos] AS TIMESTAMP) AS sunrise_at,
         TRY_CAST(a.{_D}.sunset[u.pos] AS TIMESTAMP) AS sunset_at
  FROM accepted a, UNNEST(RANGE(1, a.nd + 1)) AS u(pos)
),
silver_daily AS (
  SELECT municipality_id, municipality, province, municipality_type, weather_date, elevation_m,
         temperature_max_c, temperature_min_c, precipitation_sum_mm, windspeed_max_kmh,
         sunrise_at, sunset_at, daylight_duration_s, weathercode,
         CAST(temperature_max_c - temperature_min_c AS DECIMAL(5,2)) AS temperature_range_c,
         CAST({_round_div('CAST(daylight_duration_s * 100 AS BIGINT)', '3600')} * 0.01 AS DECIMAL(5,2))
           AS daylight_duration_h,
         {_DESCRIPTION} AS weather_description
  FROM daily_candidates
  QUALIFY ROW_NUMBER() OVER (PARTITION BY municipality_id, weather_date
                             ORDER BY fetched_at, source_file, record_index, request_id, pos) = 1
)
"""
    )


_ENVELOPE_HEAD = "request_id, source_file, record_index, landed_at, municipality, province, type, lat, lon, fetched_at"

_DAILY_FIELDS = ["time", "temperature_2m_max", "temperature_2m_min", "precipitation_sum", "windspeed_10m_max",
                 "sunrise", "sunset", "daylight_duration", "weathercode"]

FORECAST_SOURCE = f"""
SELECT DISTINCT {_ENVELOPE_HEAD},
       CASE WHEN data IS NOT NULL THEN {{
         'elevation': data.elevation,
         'hourly': data.hourly,
         'daily': CASE WHEN data.daily IS NOT NULL THEN {{
           {", ".join(f"'{f}': " + (f"CAST(data.daily.{f} AS DOUBLE[])" if f == "weathercode" else f"data.daily.{f}")
                      for f in _DAILY_FIELDS)}
         }} END
       }} END AS data,
       CAST(NULL AS VARCHAR) AS pre_reject, 'forecast' AS origin
FROM forecast_envelopes
"""


def _json_texts(path: str) -> str:
    return f"CASE WHEN JSON_EXTRACT(body, '{path}') IS NOT NULL THEN JSON_EXTRACT_STRING(body, '{path}[*]') END"


def _json_numbers(path: str) -> str:
    return f"LIST_TRANSFORM({_json_texts(path)}, lambda x: TRY_CAST(x AS DOUBLE))"


def _json_has_text(path: str) -> str:
    return (
        f"COALESCE(LIST_CONTAINS(LIST_TRANSFORM(JSON_EXTRACT(body, '{path}[*]'), lambda e: JSON_TYPE(e)), "
        f"'VARCHAR'), FALSE)"
    )


_ARCHIVE_NUMERIC = [f"$.hourly.{a}" for a, *_ in _HOURLY] + [
    f"$.daily.{f}" for f in _DAILY_FIELDS if f not in ("time", "sunrise", "sunset")
]

# Bodies that are not a JSON object are blanked before any JSON function reads them.
ARCHIVE_PARSED = f"""
SELECT * REPLACE (CASE WHEN parsed THEN body END AS body)
FROM (SELECT DISTINCT *,
             COALESCE(CASE WHEN JSON_VALID(body) THEN JSON_TYPE(body) = 'OBJECT' END, FALSE) AS parsed
      FROM archive_responses)
"""

ARCHIVE_SOURCE = f"""
SELECT {_ENVELOPE_HEAD},
       CASE WHEN parsed THEN {{
         'elevation': TRY_CAST(JSON_EXTRACT_STRING(body, '$.elevation') AS DOUBLE),
         'hourly': CASE WHEN JSON_EXTRACT(body, '$.hourly') IS NOT NULL THEN {{
           'time': {_json_texts('$.hourly.time')},
           {", ".join(f"'{a}': {_json_numbers(f'$.hourly.{a}')}" for a, *_ in _HOURLY)}
         }} END,
         'daily': CASE WHEN JSON_EXTRACT(body, '$.daily') IS NOT NULL THEN {{
           {", ".join(f"'{f}': " + (_json_texts(f'$.daily.{f}') if f in ('time', 'sunrise', 'sunset')
                                    else _json_numbers(f'$.daily.{f}')) for f in _DAILY_FIELDS)}
         }} END
       }} END AS data,
       CASE WHEN NOT parsed THEN 'unparseable body'
            WHEN {" OR ".join(_json_has_text(p) for p in _ARCHIVE_NUMERIC)} THEN 'text in numbers' END AS pre_reject,
       'archive' AS origin
FROM ({ARCHIVE_PARSED})
"""

_FORECAST_CTES = _ctes(FORECAST_SOURCE)
_ARCHIVE_CTES = _ctes(ARCHIVE_SOURCE)
_HISTORY_CTES = _ctes(f"{FORECAST_SOURCE} UNION ALL {ARCHIVE_SOURCE}")


def _avg2(col: str) -> str:
    s = f"SUM(CAST({col} * 100 AS BIGINT))"
    n = f"COUNT({col})"
    return f"CAST(CASE WHEN {n} > 0 THEN {_round_div(s, n)} * 0.01 END AS DECIMAL(8,2))"


DIM_SEED_REFERENCE_SQL = "WITH" + _DIM_CTE + " SELECT * FROM dim"

REJECT_RECORDS_REFERENCE_SQL = (
    _FORECAST_CTES
    + """
SELECT request_id, source_file, record_index, municipality, province
FROM checked WHERE reject_reason IS NOT NULL
"""
)

SILVER_HOURLY_REFERENCE_SQL = _FORECAST_CTES + "SELECT * FROM silver_hourly"

SILVER_DAILY_REFERENCE_SQL = _FORECAST_CTES + "SELECT * FROM silver_daily"

_DAILY_SUMMARY_BODY = f"""
SELECT municipality, province, municipality_type, weather_date,
       {_avg2('temperature_c')} AS avg_temp_c,
       MAX(temperature_c) AS max_temp_c, MIN(temperature_c) AS min_temp_c,
       SUM(precipitation_mm) AS total_precipitation_mm,
       COUNT(*) FILTER (WHERE is_rainy) AS rainy_hours,
       {_avg2('humidity_pct')} AS avg_humidity_pct,
       {_avg2('windspeed_kmh')} AS avg_windspeed_kmh,
       MAX(windspeed_kmh) AS max_windspeed_kmh,
       {_avg2('cloudcover_pct')} AS avg_cloudcover_pct,
       MAX(uv_index) AS max_uv_index,
       COUNT(*) AS total_readings
FROM silver_hourly
GROUP BY municipality, province, municipality_type, weather_date
"""

DAILY_SUMMARY_REFERENCE_SQL = _FORECAST_CTES + _DAILY_SUMMARY_BODY

PROVINCE_SUMMARY_REFERENCE_SQL = (
    _FORECAST_CTES
    + f"""
SELECT province, weather_date,
       COUNT(DISTINCT municipality) AS total_municipalities,
       {_avg2('temperature_c')} AS avg_temp_c,
       MAX(temperature_c) AS max_temp_c, MIN(temperature_c) AS min_temp_c,
       SUM(precipitation_mm) AS total_precipitation_mm,
       {_avg2('humidity_pct')} AS avg_humidity_pct,
       {_avg2('windspeed_kmh')} AS avg_windspeed_kmh,
       MAX(windspeed_kmh) AS max_windspeed_kmh,
       {_avg2('cloudcover_pct')} AS avg_cloudcover_pct,
       MAX(uv_index) AS max_uv_index,
       COUNT(*) FILTER (WHERE is_rainy) AS total_rainy_readings,
       COUNT(*) AS total_readings
FROM silver_hourly
GROUP BY province, weather_date
"""
)

HOTTEST_MUNICIPALITIES_REFERENCE_SQL = (
    _FORECAST_CTES
    + """
SELECT weather_date, municipality, province, municipality_type, temperature_max_c, temperature_min_c,
       temperature_range_c, weathercode, weather_description,
       RANK() OVER (PARTITION BY weather_date ORDER BY temperature_max_c DESC NULLS FIRST) AS temp_rank
FROM silver_daily
"""
)

RAINIEST_MUNICIPALITIES_REFERENCE_SQL = (
    _FORECAST_CTES
    + """
SELECT weather_date, municipality, province, municipality_type, precipitation_sum_mm,
       temperature_max_c, temperature_min_c, windspeed_max_kmh, weathercode, weather_description,
       RANK() OVER (PARTITION BY weather_date ORDER BY precipitation_sum_mm DESC NULLS FIRST) AS rain_rank
FROM silver_daily WHERE precipitation_sum_mm > 0
"""
)


def _window_avg2(col: str) -> str:
    s = f"SUM(CAST({col} * 100 AS BIGINT)) OVER w"
    n = f"COUNT({col}) OVER w"
    return f"CAST(CASE WHEN {n} > 0 THEN {_round_div(s, n)} * 0.01 END AS DECIMAL(8,2))"


WEEKLY_TRENDS_REFERENCE_SQL = (
    _FORECAST_CTES
    + f"""
SELECT municipality, province, municipality_type, weather_date,
       temperature_max_c, temperature_min_c, precipitation_sum_mm,
       {_window_avg2('temperature_max_c')} AS rolling_7d_avg_max_temp_c,
       {_window_avg2('temperature_min_c')} AS rolling_7d_avg_min_temp_c,
       SUM(precipitation_sum_mm) OVER w AS rolling_7d_total_rain_mm,
       SUM(CASE WHEN precipitation_sum_mm > 0 THEN 1 ELSE 0 END) OVER w AS rolling_7d_rainy_days,
       COUNT(*) OVER w AS days_in_window
FROM silver_daily
WINDOW w AS (PARTITION BY municipality, province ORDER BY weather_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""
)

CITY_COMPARISON_REFERENCE_SQL = (
    _FORECAST_CTES
    + f""",
joined AS (
  SELECT h.municipality, h.province, h.municipality_type, h.weather_date,
         d.temperature_max_c, d.temperature_min_c, d.temperature_range_c,
         {_avg2('h.temperature_c')} AS avg_temp_c,
         {_avg2('h.humidity_pct')} AS avg_humidity_pct,
         {_avg2('h.windspeed_kmh')} AS avg_windspeed_kmh,
         {_avg2('h.cloudcover_pct')} AS avg_cloudcover_pct,
         d.precipitation_sum_mm AS total_rain_mm,
         COUNT(*) FILTER (WHERE h.is_rainy) AS rainy_hours,
         MAX(h.uv_index) AS max_uv_index,
         d.sunrise_at, d.sunset_at, d.daylight_duration_h, d.weathercode, d.weather_description
  FROM silver_hourly h
  JOIN silver_daily d ON h.municipality_id = d.municipality_id AND h.weather_date = d.weather_date
  GROUP BY ALL
)
SELECT *,
       RANK() OVER (PARTITION BY province, weather_date ORDER BY temperature_max_c DESC NULLS FIRST)
         AS temp_rank_in_province,
       RANK() OVER (PARTITION BY weather_date ORDER BY temperature_max_c DESC NULLS FIRST) AS temp_rank_national
FROM joined
"""
)

LATEST_DATE_REFERENCE_SQL = _FORECAST_CTES + "SELECT MAX(weather_date) AS latest_weather_date FROM silver_daily"

UNKNOWN_LOCATIONS_REFERENCE_SQL = (
    "WITH"
    + _DIM_CTE
    + """
SELECT e.municipality, e.province, COUNT(DISTINCT e.request_id) AS envelopes
FROM forecast_envelopes e
WHERE e.municipality IS NOT NULL AND e.province IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim d WHERE d.municipality = e.municipality AND d.province = e.province)
GROUP BY e.municipality, e.province
"""
)

LOAD_SUMMARY_REFERENCE_SQL = (
    _FORECAST_CTES
    + """
SELECT source_file,
       COUNT(*) FILTER (WHERE reject_reason IS NULL) AS loaded,
       COUNT(*) FILTER (WHERE reject_reason IS NOT NULL) AS failed,
       COALESCE(LIST_SORT(LIST_DISTINCT(LIST(municipality) FILTER (WHERE reject_reason IS NOT NULL))), [])
         AS failed_names
FROM checked
GROUP BY source_file
"""
)

FETCH_OUTCOMES_REFERENCE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM fetch_attempts)
SELECT request_id, MIN(run_id) AS run_id, MIN(run_kind) AS run_kind, MIN(municipality) AS municipality,
       MIN(province) AS province, MIN(type) AS type,
       COUNT(DISTINCT attempt) AS attempts,
       COALESCE(BOOL_OR(status_code = 200), FALSE) AS succeeded,
       ARG_MAX({'s': status_code, 'e': error_kind}, attempt).s AS final_status_code,
       ARG_MAX({'s': status_code, 'e': error_kind}, attempt).e AS final_error_kind,
       SUM(wait_before_ms) AS total_wait_ms,
       MIN(started_at) AS first_started_at,
       (NOT COALESCE(BOOL_OR(status_code = 200), FALSE)) AND COUNT(DISTINCT attempt) = 3 AS exhausted
FROM lines GROUP BY request_id
"""

EXTRACTION_SUMMARY_REFERENCE_SQL = (
    "WITH outcomes AS ("
    + FETCH_OUTCOMES_REFERENCE_SQL
    + f""")
SELECT run_id,
       CASE WHEN GROUPING(type) = 0 THEN 'type' WHEN GROUPING(province) = 0 THEN 'province' ELSE 'all' END
         AS group_kind,
       CASE WHEN GROUPING(type) = 0 THEN type WHEN GROUPING(province) = 0 THEN province END AS group_value,
       COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE succeeded) AS succeeded,
       COUNT(*) FILTER (WHERE NOT succeeded) AS failed,
       {_round_div('1000 * COUNT(*) FILTER (WHERE succeeded)', 'COUNT(*)')} / 10.0 AS success_rate_pct
FROM outcomes
GROUP BY GROUPING SETS ((run_id), (run_id, type), (run_id, province))
"""
)

LATE_FILES_REFERENCE_SQL = f"""
WITH rows AS (
  SELECT DISTINCT source_file, 'forecast' AS kind, request_id, fetched_at, landed_at FROM forecast_envelopes
  UNION ALL
  SELECT DISTINCT source_file, 'archive' AS kind, request_id, fetched_at, landed_at FROM archive_responses
),
files AS (
  SELECT source_file, kind, COUNT(DISTINCT request_id) AS envelopes,
         MAX(fetched_at) AS latest_fetched_at, MIN(landed_at) AS first_landed_at
  FROM rows GROUP BY source_file, kind
)
SELECT source_file, kind, envelopes, latest_fetched_at, first_landed_at,
       {_round_div('EPOCH_US(first_landed_at) - EPOCH_US(latest_fetched_at)', '36000000')} / 100.0 AS lag_hours
FROM files
WHERE latest_fetched_at IS NOT NULL
  AND EPOCH_US(first_landed_at) - EPOCH_US(latest_fetched_at) > 24 * 3600 * 1000000::BIGINT
"""

LOCATION_DAY_GAPS_REFERENCE_SQL = (
    _FORECAST_CTES
    + """,
spans AS (SELECT municipality_id, MIN(weather_date) AS lo, MAX(weather_date) AS hi
          FROM silver_daily GROUP BY municipality_id),
calendar AS (
  SELECT municipality_id, CAST(UNNEST(GENERATE_SERIES(lo + 1, hi - 1, INTERVAL 1 DAY)) AS DATE) AS missing_date
  FROM spans WHERE hi - lo > 1
)
SELECT c.municipality_id, d.municipality, d.province, c.missing_date
FROM calendar c JOIN dim d USING (municipality_id)
WHERE NOT EXISTS (SELECT 1 FROM silver_daily s
                  WHERE s.municipality_id = c.municipality_id AND s.weather_date = c.missing_date)
"""
)

_PROVINCE_COLUMNS = "province, total_municipalities, avg_temp_c, max_temp_c, min_temp_c, total_precipitation_mm"

PROVINCE_FOR_DATE_REFERENCE_SQL = (
    "WITH p AS ("
    + PROVINCE_SUMMARY_REFERENCE_SQL
    + f") SELECT {_PROVINCE_COLUMNS} FROM p WHERE weather_date = DATE '2026-06-29'"
)

LATEST_PROVINCE_SUMMARY_REFERENCE_SQL = (
    "WITH p AS ("
    + PROVINCE_SUMMARY_REFERENCE_SQL
    + f") SELECT {_PROVINCE_COLUMNS} FROM p WHERE weather_date = (SELECT MAX(weather_date) FROM p)"
)

TOP10_HOTTEST_LATEST_REFERENCE_SQL = (
    "WITH h AS ("
    + HOTTEST_MUNICIPALITIES_REFERENCE_SQL
    + ") SELECT * FROM h WHERE weather_date = (SELECT MAX(weather_date) FROM h) AND temp_rank <= 10"
)

TOP_HOTTEST_PER_PROVINCE_REFERENCE_SQL = (
    "WITH c AS ("
    + CITY_COMPARISON_REFERENCE_SQL
    + """) SELECT weather_date, province, municipality, temperature_max_c, temp_rank_in_province
    FROM c WHERE temp_rank_in_province <= 3"""
)

WEEKLY_TRENDS_LATEST_REFERENCE_SQL = (
    "WITH w AS ("
    + WEEKLY_TRENDS_REFERENCE_SQL
    + """) SELECT * FROM w
    QUALIFY weather_date = MAX(weather_date) OVER (PARTITION BY municipality, province)"""
)

CHECK_COVERAGE_REFERENCE_SQL = (
    "WITH"
    + _DIM_CTE
    + """
SELECT check_name, value, CASE WHEN check_name = 'province_count' THEN value = 9 ELSE value = 0 END AS passed
FROM (
SELECT 'province_count' AS check_name, COUNT(DISTINCT province) AS value FROM dim
UNION ALL
SELECT 'province_not_allowed', COUNT(*) FILTER (WHERE province NOT IN ('Umzanto', 'Tholeni', 'Kwamasi Coast',
  'Boraleng', 'Ntabazwe', 'Rietvlakte', 'Mokgadi', 'Sefateng', 'Ilangeni')) FROM dim
UNION ALL
SELECT 'type_not_allowed', COUNT(*) FILTER (WHERE municipality_type NOT IN ('Metropolitan', 'District', 'Local'))
FROM dim
UNION ALL
SELECT 'lat_out_of_box', COUNT(*) FILTER (WHERE lat < -35 OR lat > -22) FROM dim
UNION ALL
SELECT 'lon_out_of_box', COUNT(*) FILTER (WHERE lon < 16 OR lon > 33) FROM dim
)
"""
)

SAMPLE_LOCATIONS_REFERENCE_SQL = "SELECT * FROM places ORDER BY list_position LIMIT 10"

BACKFILL_REQUESTS_REFERENCE_SQL = """
SELECT list_position, name AS municipality, province, type, lat, lon,
       CAST(DATE '2026-04-01' - INTERVAL 90 DAY AS DATE) AS start_date, DATE '2026-04-01' AS end_date
FROM places
"""

SILENT_LOCATIONS_REFERENCE_SQL = (
    _FORECAST_CTES
    + """
SELECT d.municipality_id, d.municipality, d.province,
       (SELECT MAX(a.fetched_at) FROM accepted a
        WHERE a.municipality_id = d.municipality_id AND CAST(a.fetched_at AS DATE) <= DATE '2026-06-29')
         AS last_fetched_at
FROM dim d
WHERE NOT EXISTS (SELECT 1 FROM accepted a WHERE a.municipality_id = d.municipality_id
                  AND CAST(a.fetched_at AS DATE) BETWEEN DATE '2026-06-27' AND DATE '2026-06-29')
"""
)


HISTORY_LOAD_REFERENCE_SQL = _HISTORY_CTES + "SELECT * FROM silver_daily"

HISTORY_DAILY_SUMMARY_REFERENCE_SQL = _HISTORY_CTES + _DAILY_SUMMARY_BODY

BACKFILL_RUN_REFERENCE_SQL = _ARCHIVE_CTES + "SELECT * FROM silver_daily"

ARCHIVE_REJECTS_REFERENCE_SQL = (
    _ARCHIVE_CTES + "SELECT request_id, source_file, municipality, province FROM checked WHERE reject_reason IS NOT NULL"
)

BACKFILL_GUARD_REFERENCE_SQL = (
    _ARCHIVE_CTES
    + """
SELECT COUNT(*) AS bronze_daily_rows, CAST(257 AS BIGINT) AS threshold, COUNT(*) > 257 AS already_run
FROM (SELECT DISTINCT municipality, province, fetched_at, CAST(data.daily.time[1] AS DATE) FROM accepted)
"""
)

LANDING_SCAN_REFERENCE_SQL = f"""
SELECT request_id, parsed,
       CASE WHEN parsed THEN CAST(LEN({_json_texts('$.hourly.time')}) AS INTEGER) END AS hourly_size,
       CASE WHEN parsed THEN CAST(LEN({_json_texts('$.daily.time')}) AS INTEGER) END AS daily_size,
       CASE WHEN parsed THEN {" OR ".join(_json_has_text(p) for p in _ARCHIVE_NUMERIC)} END AS text_in_numbers
FROM ({ARCHIVE_PARSED})
"""

IGNORED_UPDATES_REFERENCE_SQL = (
    _HISTORY_CTES
    + """,
ranked AS (
  SELECT municipality_id, recorded_at, origin, temperature_c,
         ROW_NUMBER() OVER (PARTITION BY municipality_id, recorded_at
                            ORDER BY fetched_at, source_file, record_index, request_id, pos) AS rn,
         COUNT(*) OVER (PARTITION BY municipality_id, recorded_at) AS n
  FROM hourly_candidates
)
SELECT l.municipality_id, l.recorded_at, l.n AS candidates, w.origin AS winner_source,
       COUNT(*) FILTER (WHERE l.temperature_c IS DISTINCT FROM w.temperature_c) AS differing,
       CAST(MAX(ABS(l.temperature_c - w.temperature_c)) AS DECIMAL(6,2)) AS max_abs_diff_c
FROM ranked l
JOIN ranked w ON w.municipality_id = l.municipality_id AND w.recorded_at = l.recorded_at AND w.rn = 1
WHERE l.n >= 2 AND l.rn > 1
GROUP BY l.municipality_id, l.recorded_at, l.n, w.origin
"""
)


def _scaled(v: str) -> str:
    """A double as an exact integer count of 1e-10 units (its shortest decimal text)."""
    return f"CAST(REPLACE(CAST(CAST(CAST({v} AS VARCHAR) AS DECIMAL(38,10)) AS VARCHAR), '.', '') AS HUGEINT)"


def _exact_mean(total: str, n: str, places: int) -> str:
    """Mean of values summed in 1e-10 units, rounded half away from zero, as double."""
    return f"CASE WHEN {n} > 0 THEN CAST({_round_div(total, f'({n}) * {10 ** (10 - places)}')} AS DOUBLE) / {10 ** places} END"


def _list_mean(arr: str, places: int) -> str:
    vals = f"LIST_FILTER({arr}, lambda v: v IS NOT NULL)"
    return _exact_mean(f"LIST_SUM(LIST_TRANSFORM({vals}, lambda v: {_scaled('v')}))", f"LEN({vals})", places)


def _first_time(arr: str, pattern: str, kind: str) -> str:
    return f"CASE WHEN REGEXP_FULL_MATCH({arr}[1], {pattern}) THEN TRY_CAST({arr}[1] AS {kind}) END"


DASHBOARD_LATEST_REFERENCE_SQL = f"""
WITH latest AS (
  SELECT *, data.daily.weathercode[1] AS weathercode
  FROM forecast_envelopes
  WHERE CAST(fetched_at AS DATE) = DATE '2026-06-29'
    AND municipality IS NOT NULL AND province IS NOT NULL AND data IS NOT NULL
    AND data.hourly IS NOT NULL AND data.daily IS NOT NULL AND COALESCE(LEN(data.daily.time), 0) > 0
  QUALIFY ROW_NUMBER() OVER (PARTITION BY municipality, province ORDER BY fetched_at DESC, request_id DESC) = 1
)
SELECT municipality, province, type, lat, lon,
       {_first_time('data.daily.time', _DAY, 'DATE')} AS date,
       data.daily.temperature_2m_max[1] AS temp_max,
       data.daily.temperature_2m_min[1] AS temp_min,
       data.daily.precipitation_sum[1] AS precipitation,
       data.daily.windspeed_10m_max[1] AS windspeed_max,
       CAST(weathercode AS INTEGER) AS weathercode,
       {_DESCRIPTION} AS weather_desc,
       {_first_time('data.daily.sunrise', _MINUTE, 'TIMESTAMP')} AS sunrise,
       {_first_time('data.daily.sunset', _MINUTE, 'TIMESTAMP')} AS sunset,
       {_list_mean('data.hourly.temperature_2m', 2)} AS avg_temp,
       {_list_mean('data.hourly.relativehumidity_2m', 1)} AS avg_humidity,
       LIST_MAX(data.hourly.uv_index) AS max_uv,
       data.daily.precipitation_sum[1] > 0 AS is_rainy
FROM latest
"""

DASHBOARD_PROVINCES_REFERENCE_SQL = f"""
SELECT province, MIN(date) AS date, COUNT(*) AS municipality_count,
       {_exact_mean(f"SUM({_scaled('avg_temp')})", 'COUNT(avg_temp)', 2)} AS avg_temp_c,
       MAX(temp_max) AS max_temp_c, MIN(temp_min) AS min_temp_c,
       {_exact_mean(f"SUM({_scaled('precipitation')})", 'CASE WHEN COUNT(precipitation) > 0 THEN 1 END', 2)}
         AS total_precipitation,
       {_exact_mean(f"SUM({_scaled('windspeed_max')})", 'COUNT(windspeed_max)', 1)} AS avg_windspeed,
       COUNT(*) FILTER (WHERE is_rainy) AS rainy_municipalities
FROM ({DASHBOARD_LATEST_REFERENCE_SQL})
GROUP BY province
"""


def _count_of(layer: str, name: str, sql: str) -> str:
    return f"SELECT '{layer}' AS layer, '{name}' AS table_name, COUNT(*) AS row_count FROM ({sql})"


def _bronze_keys(block: str) -> str:
    return (
        _FORECAST_CTES
        + f"SELECT DISTINCT municipality, province, fetched_at, CAST(data.{block}.time[1] AS DATE) FROM accepted"
    )


LAYER_COUNTS_REFERENCE_SQL = "\nUNION ALL\n".join(
    _count_of(layer, name, sql)
    for layer, name, sql in [
        ("bronze", "raw_weather_hourly", _bronze_keys("hourly")),
        ("bronze", "raw_weather_daily", _bronze_keys("daily")),
        ("silver", "dim_municipalities", DIM_SEED_REFERENCE_SQL),
        ("silver", "weather_hourly", SILVER_HOURLY_REFERENCE_SQL),
        ("silver", "weather_daily", SILVER_DAILY_REFERENCE_SQL),
        ("gold", "daily_summary", DAILY_SUMMARY_REFERENCE_SQL),
        ("gold", "province_summary", PROVINCE_SUMMARY_REFERENCE_SQL),
        ("gold", "hottest_municipalities", HOTTEST_MUNICIPALITIES_REFERENCE_SQL),
        ("gold", "rainiest_municipalities", RAINIEST_MUNICIPALITIES_REFERENCE_SQL),
        ("gold", "weekly_trends", WEEKLY_TRENDS_REFERENCE_SQL),
        ("gold", "city_comparison", CITY_COMPARISON_REFERENCE_SQL),
    ]
)


def _bronze(block: str) -> str:
    """Raw layer rows without the JSON text, whose formatting is free."""
    day = f"CAST(data.{block}.time[1] AS DATE)"
    return (
        _FORECAST_CTES
        + f"""
SELECT municipality, province, type AS municipality_type,
       {_typed('lat', 9, 6)} AS lat, {_typed('lon', 9, 6)} AS lon, {_typed('data.elevation', 8, 2)} AS elevation_m,
       fetched_at, {day} AS weather_date
FROM accepted
QUALIFY ROW_NUMBER() OVER (PARTITION BY municipality, province, fetched_at, {day}
                           ORDER BY source_file, record_index, request_id) = 1
"""
    )


BRONZE_HOURLY_REFERENCE_SQL = _bronze("hourly")

BRONZE_DAILY_REFERENCE_SQL = _bronze("daily")

PROVINCE_DAY_COMPLETENESS_REFERENCE_SQL = (
    _FORECAST_CTES
    + f"""
SELECT province, weather_date, COUNT(DISTINCT municipality_id) AS reporting_locations, COUNT(*) AS readings,
       24 * COUNT(DISTINCT municipality_id) AS expected_readings,
       24 * COUNT(DISTINCT municipality_id) - COUNT(*) AS missing_readings,
       CAST({_round_div('COUNT(*) * 10000', '24 * COUNT(DISTINCT municipality_id)')} * 0.01 AS DECIMAL(5,2))
         AS completeness_pct
FROM silver_hourly
GROUP BY province, weather_date
"""
)

DRY_SPELLS_REFERENCE_SQL = (
    _HISTORY_CTES
    + """,
dry AS (SELECT * FROM silver_daily WHERE precipitation_sum_mm <= 0),
starts AS (
  SELECT d.* FROM dry d WHERE NOT EXISTS (
    SELECT 1 FROM dry b WHERE b.municipality_id = d.municipality_id AND b.weather_date = d.weather_date - 1)
),
ends AS (
  SELECT d.* FROM dry d WHERE NOT EXISTS (
    SELECT 1 FROM dry b WHERE b.municipality_id = d.municipality_id AND b.weather_date = d.weather_date + 1)
),
spells AS (
  SELECT s.municipality_id, s.municipality, s.province, s.weather_date AS first_date, MIN(e.weather_date) AS last_date
  FROM starts s JOIN ends e ON e.municipality_id = s.municipality_id AND e.weather_date >= s.weather_date
  GROUP BY ALL
)
SELECT *, last_date - first_date + 1 AS days,
       last_date = (SELECT MAX(weather_date) FROM silver_daily a WHERE a.municipality_id = spells.municipality_id) AS ongoing
FROM spells
"""
)

LATE_FILE_LOSSES_REFERENCE_SQL = (
    _HISTORY_CTES
    + f""",
late AS ({LATE_FILES_REFERENCE_SQL}),
landed AS (SELECT c.*, a.landed_at FROM hourly_candidates c JOIN accepted a USING (request_id)),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY municipality_id, recorded_at ORDER BY {{0}}) AS nth,
         ROW_NUMBER() OVER (PARTITION BY municipality_id, recorded_at, source_file ORDER BY {{0}}) AS nth_of_file
  FROM landed
)
SELECT l.source_file, l.municipality_id, l.recorded_at, k.source_file AS kept_source_file,
       l.temperature_c AS late_temperature_c, k.temperature_c AS kept_temperature_c,
       l.temperature_c - k.temperature_c AS difference_c, l.fetched_at < k.fetched_at AS late_fetched_first
FROM ranked l
JOIN ranked k ON k.municipality_id = l.municipality_id AND k.recorded_at = l.recorded_at AND k.nth = 1
WHERE l.nth_of_file = 1 AND l.source_file IN (SELECT source_file FROM late)
  AND k.source_file != l.source_file AND k.landed_at < l.landed_at
""".replace("{0}", "landed_at, fetched_at, source_file, record_index, request_id, pos")
)

# Silver rows as they are stored when files load in the order in which they land.
_STORED_CTES = _FORECAST_CTES + """,
stored_hourly AS (
  SELECT *, CAST(recorded_at AS DATE) AS weather_date FROM hourly_candidates
  QUALIFY ROW_NUMBER() OVER (PARTITION BY municipality_id, recorded_at
                             ORDER BY landed_at, fetched_at, source_file, record_index, request_id, pos) = 1
),
stored_daily AS (
  SELECT * FROM daily_candidates
  QUALIFY ROW_NUMBER() OVER (PARTITION BY municipality_id, weather_date
                             ORDER BY landed_at, fetched_at, source_file, record_index, request_id, pos) = 1
)
"""

DAILY_GOLD_REFRESH_REFERENCE_SQL = (
    _STORED_CTES
    + """,
added AS (
  SELECT CAST(landed_at AS DATE) AS landed_date, weather_date, COUNT(*) AS hourly_rows_added,
         COUNT(DISTINCT municipality_id) AS municipalities_touched
  FROM stored_hourly GROUP BY ALL
)
SELECT a.*, (SELECT COUNT(DISTINCT (s.municipality, s.province, s.municipality_type)) FROM stored_hourly s
             WHERE s.weather_date = a.weather_date AND CAST(s.landed_at AS DATE) <= a.landed_date) AS gold_rows
FROM added a
"""
)

READING_ANOMALIES_REFERENCE_SQL = (
    _HISTORY_CTES
    + """,
known AS (SELECT * FROM silver_hourly WHERE temperature_c IS NOT NULL),
peers AS (
  SELECT a.municipality_id, a.recorded_at, a.temperature_c, LIST(b.temperature_c ORDER BY b.temperature_c) AS t, COUNT(*) AS peers
  FROM known a JOIN known b ON b.municipality_id = a.municipality_id AND CAST(b.recorded_at AS TIME) = CAST(a.recorded_at AS TIME)
   AND b.weather_date BETWEEN a.weather_date - 14 AND a.weather_date + 14
  GROUP BY ALL
),
usual AS (SELECT *, CAST((t[(peers + 1) // 2] + t[peers // 2 + 1]) * 0.5 AS DECIMAL(8,3)) AS usual_c FROM peers WHERE peers >= 7),
apart AS (SELECT *, LIST_SORT(LIST_TRANSFORM(t, lambda x: ABS(x - usual_c))) AS d FROM usual),
judged AS (SELECT *, CAST((d[(peers + 1) // 2] + d[peers // 2 + 1]) * 0.5 AS DECIMAL(9,4)) AS spread_c FROM apart)
SELECT municipality_id, recorded_at, temperature_c, usual_c, spread_c, peers
FROM judged WHERE ABS(temperature_c - usual_c) > 10 * spread_c
"""
)

STORM_TRACKS_REFERENCE_SQL = (
    _HISTORY_CTES.replace("WITH", "WITH RECURSIVE", 1)
    + """,
rain AS (
  SELECT DATE_TRUNC('hour', recorded_at) AS hour, CAST(FLOOR(CAST(lat AS DOUBLE) / 0.25) AS INT) AS cell_row,
         CAST(FLOOR(CAST(lon AS DOUBLE) / 0.25) AS INT) AS cell_column, municipality_id, precipitation_mm AS mm
  FROM silver_hourly JOIN dim USING (municipality_id) WHERE precipitation_mm IS NOT NULL
),
wet AS MATERIALIZED (
  SELECT hour, cell_row, cell_column, ROW_NUMBER() OVER (ORDER BY hour, cell_row, cell_column) AS n
  FROM rain GROUP BY hour, cell_row, cell_column HAVING SUM(mm) >= 0.5 * COUNT(*)
),
touches AS MATERIALIZED (
  SELECT a.n AS a, b.n AS b FROM wet a JOIN wet b
    ON b.hour BETWEEN a.hour - INTERVAL 1 HOUR AND a.hour + INTERVAL 1 HOUR
   AND ABS(b.cell_row - a.cell_row) <= 1 AND ABS(b.cell_column - a.cell_column) <= 1
),
reached(n, storm) AS (
  SELECT n, n FROM wet UNION SELECT t.b, r.storm FROM reached r JOIN touches t ON t.a = r.n AND t.b > r.storm
),
grouped AS (SELECT n, MIN(storm) AS storm FROM reached GROUP BY n)
SELECT s.hour AS started_at, s.cell_row, s.cell_column, MAX(w.hour) AS ended_at, COUNT(DISTINCT w.n) AS cell_hours,
       COUNT(DISTINCT r.municipality_id) FILTER (r.mm > 0) AS municipalities, MAX(r.mm) AS peak_mm
FROM grouped g JOIN wet w ON w.n = g.n JOIN wet s ON s.n = g.storm
JOIN rain r ON r.hour = w.hour AND r.cell_row = w.cell_row AND r.cell_column = w.cell_column
GROUP BY s.n, s.hour, s.cell_row, s.cell_column
"""
)

STREAMING_HEAT_ALERTS_REFERENCE_SQL = (
    _STORED_CTES
    + """,
hot AS (
  SELECT *, weather_date - CAST(ROW_NUMBER() OVER (PARTITION BY municipality_id ORDER BY weather_date) AS INT) AS run
  FROM stored_daily WHERE temperature_max_c >= 30
),
due AS (
  SELECT a.municipality_id, a.run, MIN(GREATEST(a.landed_at, b.landed_at, c.landed_at)) AS alerted_at
  FROM hot a JOIN hot b ON b.municipality_id = a.municipality_id AND b.weather_date = a.weather_date + 1
             JOIN hot c ON c.municipality_id = a.municipality_id AND c.weather_date = a.weather_date + 2
  GROUP BY ALL
)
SELECT h.municipality_id, d.municipality, d.province, MIN(h.weather_date) AS first_date, MAX(h.weather_date) AS last_date,
       COUNT(*) AS days, MAX(h.temperature_max_c) AS peak_c, due.alerted_at
FROM hot h JOIN due USING (municipality_id, run) JOIN dim d USING (municipality_id)
GROUP BY h.municipality_id, h.run, d.municipality, d.province, due.alerted_at
"""
)

STREAMING_MISSING_LANDINGS_REFERENCE_SQL = """
WITH requests AS (
  SELECT run_id, request_id, BOOL_OR(COALESCE(status_code = 200, FALSE)) AS ok FROM fetch_attempts GROUP BY ALL
),
landed AS (SELECT request_id FROM forecast_envelopes UNION SELECT request_id FROM archive_responses)
SELECT run_id, COUNT(*) FILTER (ok) AS succeeded, COUNT(*) FILTER (ok AND l.request_id IS NOT NULL) AS landed,
       COALESCE(LIST(r.request_id ORDER BY r.request_id) FILTER (ok AND l.request_id IS NULL), []) AS missing_requests
FROM requests r LEFT JOIN landed l USING (request_id) GROUP BY run_id
"""

FETCH_RUN_HEALTH_REFERENCE_SQL = """
WITH runs AS (SELECT DISTINCT run_kind, run_date FROM service_replies),
replies AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY run_kind, run_date, list_position ORDER BY reply_id) AS attempt
  FROM (SELECT DISTINCT * FROM service_replies)
),
tried AS (
  SELECT r.run_kind, r.run_date, p.list_position, p.name, a.attempt,
         CASE WHEN s.answer_after_ms IS NULL OR s.status_code IS NULL THEN 'no_answer'
              WHEN s.answer_after_ms > CASE r.run_kind WHEN 'archive' THEN 60000 ELSE 30000 END THEN 'late'
              WHEN s.status_code >= 400 THEN 'error_status'
              WHEN json_valid(s.body) AND json_type(CASE WHEN json_valid(s.body) THEN s.body END) = 'OBJECT' THEN 'good'
              ELSE 'unusable_body' END AS outcome
  FROM runs r CROSS JOIN places p CROSS JOIN (VALUES (1), (2), (3)) a(attempt)
  LEFT JOIN replies s ON s.run_kind = r.run_kind AND s.run_date = r.run_date AND s.list_position = p.list_position AND s.attempt = a.attempt
),
made AS (
  SELECT *, COALESCE(MIN(CASE WHEN outcome = 'good' THEN attempt END) OVER (PARTITION BY run_kind, run_date, list_position), 9) AS good_at
  FROM tried
)
SELECT run_kind, run_date, attempt, COUNT(*) FILTER (attempt <= good_at) AS requests,
       COUNT(*) FILTER (attempt <= good_at AND outcome = 'good') AS good,
       COUNT(*) FILTER (attempt <= good_at AND outcome = 'late') AS late,
       COUNT(*) FILTER (attempt <= good_at AND outcome = 'error_status') AS error_status,
       COUNT(*) FILTER (attempt <= good_at AND outcome = 'unusable_body') AS unusable_body,
       COUNT(*) FILTER (attempt <= good_at AND outcome = 'no_answer') AS no_answer,
       COALESCE(LIST(list_position ORDER BY list_position) FILTER (attempt = 3 AND good_at = 9), []) AS skipped_positions,
       COALESCE(LIST(name ORDER BY list_position) FILTER (attempt = 3 AND good_at = 9), []) AS skipped_names
FROM made GROUP BY ALL
"""

WAREHOUSE_AS_OF_REFERENCE_SQL = (
    _STORED_CTES
    + f""",
versions AS (SELECT province, weather_date, landed_at AS valid_from, COUNT(*) AS readings_added FROM stored_hourly GROUP BY ALL)
SELECT v.province, v.weather_date, v.valid_from,
       LEAD(v.valid_from) OVER (PARTITION BY v.province, v.weather_date ORDER BY v.valid_from) AS valid_to, v.readings_added,
       COUNT(DISTINCT s.municipality) AS total_municipalities, {_avg2('s.temperature_c')} AS avg_temp_c,
       MAX(s.temperature_c) AS max_temp_c, MIN(s.temperature_c) AS min_temp_c,
       SUM(s.precipitation_mm) AS total_precipitation_mm, COUNT(*) AS total_readings
FROM versions v JOIN stored_hourly s
  ON s.province = v.province AND s.weather_date = v.weather_date AND s.landed_at <= v.valid_from
GROUP BY v.province, v.weather_date, v.valid_from, v.readings_added
"""
)

LOCATION_HISTORY_REFERENCE_SQL = (
    "WITH"
    + _DIM_CTE
    + f""",
landed AS (
  SELECT DISTINCT municipality_id, e.type AS municipality_type, {_typed('e.lat', 9, 6)} AS lat, {_typed('e.lon', 9, 6)} AS lon,
         fetched_at, source_file, record_index, request_id
  FROM (SELECT {_ENVELOPE_HEAD} FROM forecast_envelopes UNION ALL SELECT {_ENVELOPE_HEAD} FROM archive_responses) e
  JOIN dim USING (municipality, province)
  WHERE fetched_at IS NOT NULL AND e.lat IS NOT NULL AND e.lon IS NOT NULL
),
marked AS (
  SELECT *, (municipality_type, lat, lon) IS DISTINCT FROM LAG((municipality_type, lat, lon)) OVER o AS changed
  FROM landed WINDOW o AS (PARTITION BY municipality_id ORDER BY fetched_at, source_file, record_index, request_id)
),
numbered AS (
  SELECT *, CAST(SUM(CAST(changed AS INT)) OVER (PARTITION BY municipality_id ORDER BY fetched_at, source_file, record_index, request_id) AS INT) AS version
  FROM marked
)
SELECT municipality_id, version, municipality_type, lat, lon, MIN(fetched_at) AS valid_from,
       LEAD(MIN(fetched_at)) OVER (PARTITION BY municipality_id ORDER BY version) AS valid_to, COUNT(*) AS envelopes
FROM numbered GROUP BY municipality_id, version, municipality_type, lat, lon
"""
)

NEAREST_LOCATION_REFERENCE_SQL = (
    "WITH"
    + _DIM_CTE
    + """,
points AS (
  SELECT DISTINCT request_id, CASE WHEN lat IS NULL OR lon IS NULL THEN data.latitude ELSE lat END AS lat,
         CASE WHEN lat IS NULL OR lon IS NULL THEN data.longitude ELSE lon END AS lon
  FROM forecast_envelopes e
  WHERE NOT EXISTS (SELECT 1 FROM dim WHERE dim.municipality = e.municipality AND dim.province = e.province)
),
distances AS (
  SELECT request_id, d.municipality_id, d.municipality, d.province,
         12742 * ASIN(SQRT(POW(SIN(RADIANS(CAST(d.lat AS DOUBLE) - p.lat) / 2), 2)
           + COS(RADIANS(p.lat)) * COS(RADIANS(CAST(d.lat AS DOUBLE))) * POW(SIN(RADIANS(CAST(d.lon AS DOUBLE) - p.lon) / 2), 2))) AS distance_km
  FROM points p CROSS JOIN dim d WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL
)
SELECT * FROM distances
QUALIFY ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY ROUND(distance_km, 6), municipality_id) = 1
"""
)

_PAIR_ERROR = "f.temperature_max_c - o.temperature_max_c"

FORECAST_ACCURACY_REFERENCE_SQL = (
    _ctes(f"{FORECAST_SOURCE} UNION ALL {ARCHIVE_SOURCE}")
    + f""",
days AS (SELECT c.*, a.origin FROM daily_candidates c JOIN accepted a USING (request_id)),
observed AS (
  SELECT * FROM days WHERE origin = 'archive' AND CAST(fetched_at AS DATE) > weather_date
  QUALIFY ROW_NUMBER() OVER (PARTITION BY municipality_id, weather_date
                             ORDER BY fetched_at DESC, source_file DESC, record_index DESC, request_id DESC, pos) = 1
)
SELECT f.province, CAST(f.weather_date - CAST(f.fetched_at AS DATE) AS INTEGER) AS lead_days, COUNT(*) AS pairs,
       {_avg2(f'({_PAIR_ERROR})')} AS bias_c, {_avg2(f'ABS({_PAIR_ERROR})')} AS abs_error_c,
       COUNT(*) FILTER (WHERE f.precipitation_sum_mm > 0 AND o.precipitation_sum_mm > 0) AS rain_hits,
       COUNT(*) FILTER (WHERE f.precipitation_sum_mm <= 0 AND o.precipitation_sum_mm > 0) AS rain_missed,
       COUNT(*) FILTER (WHERE f.precipitation_sum_mm > 0 AND o.precipitation_sum_mm <= 0) AS rain_false
FROM days f JOIN observed o USING (municipality_id, weather_date)
WHERE f.origin = 'forecast'
GROUP BY 1, 2
"""
)


def _loaded_from(responses: str) -> str:
    """The archive CTEs over other responses than those of the archive table."""
    return f"WITH archive_responses AS ({responses})," + _ARCHIVE_CTES.removeprefix("WITH")


# An equal source_file and record_index leave (fetched_at, reply_id) to decide between answers.
EXTRACT_AND_LOAD_REFERENCE_SQL = (
    _loaded_from(
        """
  SELECT reply_id AS request_id, '' AS source_file, 0 AS record_index, answered_at AS landed_at,
         p.name AS municipality, p.province, p.type, p.lat, p.lon, answered_at AS fetched_at, body
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_kind, run_date, list_position ORDER BY reply_id) AS attempt
        FROM (SELECT DISTINCT * FROM service_replies)) r
  JOIN places p USING (list_position)
  WHERE attempt <= 3 AND status_code < 400
    AND answer_after_ms <= CASE WHEN run_kind = 'archive' THEN 60000 ELSE 30000 END
    AND CASE WHEN JSON_VALID(body) THEN JSON_TYPE(body) = 'OBJECT' END
  QUALIFY ROW_NUMBER() OVER (PARTITION BY run_kind, run_date, list_position ORDER BY attempt) = 1
"""
    )
    + "SELECT * FROM silver_daily"
)

LANDING_ARRAY_LOAD_REFERENCE_SQL = (
    _loaded_from(
        """
  SELECT document_id AS request_id, source_file, CAST(i - 1 AS INTEGER) AS record_index, landed_at,
         record ->> '$.municipality' AS municipality, record ->> '$.province' AS province, record ->> '$.type' AS type,
         TRY_CAST(record ->> '$.lat' AS DOUBLE) AS lat, TRY_CAST(record ->> '$.lon' AS DOUBLE) AS lon,
         TRY_CAST(record ->> '$.fetched_at' AS TIMESTAMP) AS fetched_at, CAST(record -> '$.data' AS VARCHAR) AS body
  FROM (SELECT document_id, source_file, landed_at, UNNEST(records) AS record, GENERATE_SUBSCRIPTS(records, 1) AS i
        FROM (SELECT *, CAST(content AS JSON[]) AS records FROM landing_documents
              WHERE CASE WHEN JSON_VALID(content) THEN JSON_TYPE(content) = 'ARRAY' END))
"""
    )
    + """,
winners AS (
  SELECT * FROM hourly_candidates
  QUALIFY ROW_NUMBER() OVER (PARTITION BY municipality_id, recorded_at
                             ORDER BY fetched_at, source_file, record_index, request_id, pos) = 1
)
SELECT document_id, source_file,
       COALESCE(CASE WHEN JSON_VALID(content) THEN JSON_TYPE(content) = 'ARRAY' END, FALSE) AS readable,
       (SELECT COUNT(*) FROM checked c WHERE c.request_id = document_id) AS records,
       (SELECT COUNT(*) FROM accepted c WHERE c.request_id = document_id) AS loaded,
       (SELECT COUNT(*) FROM checked c WHERE c.request_id = document_id AND reject_reason IS NOT NULL) AS failed,
       (SELECT COUNT(*) FROM winners w WHERE w.request_id = document_id) AS hourly_rows
FROM landing_documents
"""
)

STORED_DAILY_REPORT_REFERENCE_SQL = (
    _FORECAST_CTES
    + f""",
newest AS (SELECT MAX(weather_date) AS day FROM silver_daily),
leaders AS (
  SELECT province,
         LIST(municipality ORDER BY municipality) FILTER (WHERE hot = 1 AND temperature_max_c IS NOT NULL) AS hottest,
         LIST(municipality ORDER BY municipality) FILTER (WHERE wet = 1 AND precipitation_sum_mm > 0) AS wettest
  FROM (SELECT *, RANK() OVER (PARTITION BY province ORDER BY temperature_max_c DESC NULLS LAST) AS hot,
               RANK() OVER (PARTITION BY province ORDER BY precipitation_sum_mm DESC NULLS LAST) AS wet
        FROM silver_daily WHERE weather_date = (SELECT day FROM newest))
  GROUP BY province
)
SELECT province, weather_date, COUNT(DISTINCT municipality) AS total_municipalities,
       {_avg2('temperature_c')} AS avg_temp_c, MAX(temperature_c) AS max_temp_c, MIN(temperature_c) AS min_temp_c,
       SUM(precipitation_mm) AS total_precipitation_mm,
       COALESCE(ANY_VALUE(hottest), []) AS hottest, COALESCE(ANY_VALUE(wettest), []) AS wettest
FROM silver_hourly LEFT JOIN leaders USING (province)
WHERE weather_date = (SELECT day FROM newest)
GROUP BY province, weather_date
"""
)

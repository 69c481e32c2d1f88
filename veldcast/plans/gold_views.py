"""SQL definitions of the six gold views, as registered in the catalog.

They compute exactly what ``operators.gold`` computes, over the stored
silver tables, so SQL users can query ``gold.<view>`` by name.  Ranks use
per-value counts (see ``functions.ranking``) so no view sorts a whole date
in one task.
"""

from __future__ import annotations


def _avg2(col: str) -> str:
    return (
        f"CAST(ROUND(TRY_DIVIDE(SUM(CAST({col} AS DECIMAL(18,2))), "
        f"CAST(COUNT({col}) AS DECIMAL(20,0))), 2) AS DECIMAL(8,2))"
    )


def _avg2_parts(total: str, n: str) -> str:
    return f"CAST(ROUND(TRY_DIVIDE(CAST({total} AS DECIMAL(28,2)), CAST({n} AS DECIMAL(20,0))), 2) AS DECIMAL(8,2))"


DAILY_SUMMARY_SQL = f"""
SELECT municipality, province, municipality_type, weather_date,
       {_avg2('temperature_c')} AS avg_temp_c,
       MAX(temperature_c) AS max_temp_c,
       MIN(temperature_c) AS min_temp_c,
       SUM(precipitation_mm) AS total_precipitation_mm,
       COUNT_IF(is_rainy) AS rainy_hours,
       {_avg2('humidity_pct')} AS avg_humidity_pct,
       {_avg2('windspeed_kmh')} AS avg_windspeed_kmh,
       MAX(windspeed_kmh) AS max_windspeed_kmh,
       {_avg2('cloudcover_pct')} AS avg_cloudcover_pct,
       MAX(uv_index) AS max_uv_index,
       COUNT(*) AS total_readings
FROM silver.weather_hourly
GROUP BY municipality, province, municipality_type, weather_date
"""

PROVINCE_SUMMARY_SQL = f"""
WITH per_name AS (
  SELECT province, weather_date, municipality,
         SUM(CAST(temperature_c AS DECIMAL(18,2))) AS s_temp, COUNT(temperature_c) AS n_temp,
         SUM(CAST(humidity_pct AS DECIMAL(18,2))) AS s_hum, COUNT(humidity_pct) AS n_hum,
         SUM(CAST(windspeed_kmh AS DECIMAL(18,2))) AS s_wind, COUNT(windspeed_kmh) AS n_wind,
         SUM(CAST(cloudcover_pct AS DECIMAL(18,2))) AS s_cloud, COUNT(cloudcover_pct) AS n_cloud,
         MAX(temperature_c) AS max_temp_c, MIN(temperature_c) AS min_temp_c,
         SUM(precipitation_mm) AS rain, MAX(windspeed_kmh) AS max_wind, MAX(uv_index) AS max_uv,
         COUNT_IF(is_rainy) AS rainy, COUNT(*) AS readings
  FROM silver.weather_hourly
  GROUP BY province, weather_date, municipality
)
SELECT province, weather_date,
       COUNT(*) AS total_municipalities,
       {_avg2_parts('SUM(s_temp)', 'SUM(n_temp)')} AS avg_temp_c,
       MAX(max_temp_c) AS max_temp_c,
       MIN(min_temp_c) AS min_temp_c,
       CAST(SUM(rain) AS DECIMAL(16,2)) AS total_precipitation_mm,
       {_avg2_parts('SUM(s_hum)', 'SUM(n_hum)')} AS avg_humidity_pct,
       {_avg2_parts('SUM(s_wind)', 'SUM(n_wind)')} AS avg_windspeed_kmh,
       MAX(max_wind) AS max_windspeed_kmh,
       {_avg2_parts('SUM(s_cloud)', 'SUM(n_cloud)')} AS avg_cloudcover_pct,
       MAX(max_uv) AS max_uv_index,
       SUM(rainy) AS total_rainy_readings,
       SUM(readings) AS total_readings
FROM per_name
GROUP BY province, weather_date
"""


def _ranked(source: str, group: list[str], value: str, rank: str, columns: str) -> str:
    g = ", ".join(group)
    on = " AND ".join(f"s.{c} = r.{c}" for c in group)
    return f"""
WITH s AS ({source}),
counts AS (SELECT {g}, {value}, COUNT(*) AS n FROM s GROUP BY {g}, {value}),
r AS (
  SELECT {g}, {value},
         CAST(1 + COALESCE(SUM(n) OVER (PARTITION BY {g} ORDER BY {value} DESC NULLS FIRST
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS {rank}
  FROM counts
)
SELECT {columns}, r.{rank}
FROM s JOIN r ON {on} AND s.{value} <=> r.{value}
"""


HOTTEST_MUNICIPALITIES_SQL = _ranked(
    "SELECT * FROM silver.weather_daily",
    ["weather_date"],
    "temperature_max_c",
    "temp_rank",
    "s.weather_date, s.municipality, s.province, s.municipality_type, s.temperature_max_c, "
    "s.temperature_min_c, s.temperature_range_c, s.weathercode, s.weather_description",
)

RAINIEST_MUNICIPALITIES_SQL = _ranked(
    "SELECT * FROM silver.weather_daily WHERE precipitation_sum_mm > 0",
    ["weather_date"],
    "precipitation_sum_mm",
    "rain_rank",
    "s.weather_date, s.municipality, s.province, s.municipality_type, s.precipitation_sum_mm, "
    "s.temperature_max_c, s.temperature_min_c, s.windspeed_max_kmh, s.weathercode, s.weather_description",
)

WEEKLY_TRENDS_SQL = f"""
SELECT municipality, province, municipality_type, weather_date,
       temperature_max_c, temperature_min_c, precipitation_sum_mm,
       {_avg2_parts('SUM(temperature_max_c) OVER w', 'COUNT(temperature_max_c) OVER w')} AS rolling_7d_avg_max_temp_c,
       {_avg2_parts('SUM(temperature_min_c) OVER w', 'COUNT(temperature_min_c) OVER w')} AS rolling_7d_avg_min_temp_c,
       CAST(SUM(precipitation_sum_mm) OVER w AS DECIMAL(17,2)) AS rolling_7d_total_rain_mm,
       CAST(SUM(CASE WHEN precipitation_sum_mm > 0 THEN 1 ELSE 0 END) OVER w AS BIGINT) AS rolling_7d_rainy_days,
       CAST(COUNT(*) OVER w AS BIGINT) AS days_in_window
FROM silver.weather_daily
WINDOW w AS (PARTITION BY municipality, province ORDER BY weather_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

_COMPARISON_BASE = f"""
SELECT h.municipality, h.province, h.municipality_type, h.weather_date,
       d.temperature_max_c, d.temperature_min_c, d.temperature_range_c,
       h.avg_temp_c, h.avg_humidity_pct, h.avg_windspeed_kmh, h.avg_cloudcover_pct,
       d.precipitation_sum_mm AS total_rain_mm, h.rainy_hours, h.max_uv_index,
       d.sunrise_at, d.sunset_at, d.daylight_duration_h, d.weathercode, d.weather_description
FROM (
  SELECT municipality_id, weather_date,
         MIN(municipality) AS municipality, MIN(province) AS province, MIN(municipality_type) AS municipality_type,
         {_avg2('temperature_c')} AS avg_temp_c,
         {_avg2('humidity_pct')} AS avg_humidity_pct,
         {_avg2('windspeed_kmh')} AS avg_windspeed_kmh,
         {_avg2('cloudcover_pct')} AS avg_cloudcover_pct,
         COUNT_IF(is_rainy) AS rainy_hours,
         MAX(uv_index) AS max_uv_index
  FROM silver.weather_hourly
  GROUP BY municipality_id, weather_date
) h
JOIN silver.weather_daily d ON h.municipality_id = d.municipality_id AND h.weather_date = d.weather_date
"""

_COMPARISON_COLUMNS = (
    "s.municipality, s.province, s.municipality_type, s.weather_date, s.temperature_max_c, s.temperature_min_c, "
    "s.temperature_range_c, s.avg_temp_c, s.avg_humidity_pct, s.avg_windspeed_kmh, s.avg_cloudcover_pct, "
    "s.total_rain_mm, s.rainy_hours, s.max_uv_index, s.sunrise_at, s.sunset_at, s.daylight_duration_h, "
    "s.weathercode, s.weather_description"
)

CITY_COMPARISON_SQL = _ranked(
    _ranked(
        _COMPARISON_BASE, ["province", "weather_date"], "temperature_max_c", "temp_rank_in_province", _COMPARISON_COLUMNS
    ),
    ["weather_date"],
    "temperature_max_c",
    "temp_rank_national",
    _COMPARISON_COLUMNS + ", s.temp_rank_in_province",
)

GOLD_VIEWS = {
    "daily_summary": DAILY_SUMMARY_SQL,
    "province_summary": PROVINCE_SUMMARY_SQL,
    "hottest_municipalities": HOTTEST_MUNICIPALITIES_SQL,
    "rainiest_municipalities": RAINIEST_MUNICIPALITIES_SQL,
    "weekly_trends": WEEKLY_TRENDS_SQL,
    "city_comparison": CITY_COMPARISON_SQL,
}

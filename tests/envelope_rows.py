"""Builders for small, hand-made landing rows used by the tests."""

from __future__ import annotations

import copy
import datetime as dt

from veldcast.schemas import ARCHIVE_RESPONSES, FORECAST_ENVELOPES, PLACES

HOURS = list(range(24))


def one_day_hourly(day: str = "2026-06-23") -> dict:
    """24 invented readings with known means and extremes: a day that warms and cools evenly, with two showers."""
    rain = {3: 0.7, 4: 1.2, 5: 0.3, 17: 0.6}
    return {
        "time": [f"{day}T{h:02d}:00" for h in HOURS],
        "temperature_2m": [9 + 1.5 * min(h, 23 - h) for h in HOURS],
        "precipitation": [rain.get(h, 0.0) for h in HOURS],
        "windspeed_10m": [8 + 0.5 * (h % 6) for h in HOURS],
        "relativehumidity_2m": [float(45 + 2 * h) for h in HOURS],
        "cloudcover": [35.0 for _ in HOURS],
        "visibility": [24140.0 for _ in HOURS],
        "uv_index": [7.0 if h == 12 else 0.0 for h in HOURS],
        "surface_pressure": [1020 - 0.25 * h for h in HOURS],
    }


def one_day_daily(day: str = "2026-06-23") -> dict:
    return {
        "time": [day],
        "temperature_2m_max": [27.0],
        "temperature_2m_min": [8.5],
        "precipitation_sum": [3.1],
        "windspeed_10m_max": [11.0],
        "sunrise": [f"{day}T06:20"],
        "sunset": [f"{day}T17:35"],
        "daylight_duration": [40500.0],
        "weathercode": [3],
    }


def envelope(
    request_id: int,
    municipality: str = "Tshwane",
    province: str = "Gauteng",
    fetched_at: dt.datetime = dt.datetime(2026, 6, 23, 12, 0),
    source_file: str = "landing/forecast/2026-06-23/a.json",
    record_index: int = 0,
    landed_at: dt.datetime | None = None,
    hourly: dict | None = None,
    daily: dict | None = None,
    elevation: float | None = 1339.0,
    lat: float | None = -25.7479,
    lon: float | None = 28.2293,
    type_: str = "Metropolitan",
    data: bool = True,
) -> dict:
    body = None
    if data:
        body = {
            "latitude": lat,
            "longitude": lon,
            "generationtime_ms": 0.1,
            "utc_offset_seconds": 7200,
            "timezone": "Africa/Johannesburg",
            "timezone_abbreviation": "SAST",
            "elevation": elevation,
            "hourly": copy.deepcopy(hourly) if hourly is not None else one_day_hourly(),
            "daily": copy.deepcopy(daily) if daily is not None else one_day_daily(),
        }
    return {
        "request_id": request_id,
        "source_file": source_file,
        "record_index": record_index,
        "landed_at": landed_at or fetched_at + dt.timedelta(minutes=30),
        "municipality": municipality,
        "province": province,
        "type": type_,
        "lat": lat,
        "lon": lon,
        "fetched_at": fetched_at,
        "start_date": None,
        "end_date": None,
        "data": body,
    }


def place(position: int, name: str = "Tshwane", province: str = "Gauteng", type_: str = "Metropolitan",
          lat: float = -25.7479, lon: float = 28.2293) -> dict:
    return {"list_position": position, "name": name, "province": province, "type": type_, "lat": lat, "lon": lon}


def envelopes_df(spark, rows):
    return spark.createDataFrame(rows, FORECAST_ENVELOPES)


def places_df(spark, rows):
    return spark.createDataFrame(rows, PLACES)


def archive_df(spark, rows):
    return spark.createDataFrame(rows, ARCHIVE_RESPONSES)

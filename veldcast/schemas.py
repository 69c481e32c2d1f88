"""Explicit schemas of the landed inputs and of the warehouse tables.

Nothing is inferred: every read passes one of these schemas.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _arr(t):
    return ArrayType(t, containsNull=True)


HOURLY_MEASURES = [
    "temperature_2m",
    "precipitation",
    "windspeed_10m",
    "relativehumidity_2m",
    "cloudcover",
    "visibility",
    "uv_index",
    "surface_pressure",
]

DAILY_NUMERIC = [
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "windspeed_10m_max",
    "daylight_duration",
    "weathercode",
]
DAILY_TIMES = ["sunrise", "sunset"]
DAILY_FIELDS = [
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "windspeed_10m_max",
    "sunrise",
    "sunset",
    "daylight_duration",
    "weathercode",
]

HOURLY_BLOCK = StructType(
    [StructField("time", _arr(StringType()))]
    + [StructField(m, _arr(DoubleType())) for m in HOURLY_MEASURES]
)

DAILY_BLOCK = StructType(
    [
        StructField("time", _arr(StringType())),
        StructField("temperature_2m_max", _arr(DoubleType())),
        StructField("temperature_2m_min", _arr(DoubleType())),
        StructField("precipitation_sum", _arr(DoubleType())),
        StructField("windspeed_10m_max", _arr(DoubleType())),
        StructField("sunrise", _arr(StringType())),
        StructField("sunset", _arr(StringType())),
        StructField("daylight_duration", _arr(DoubleType())),
        StructField("weathercode", _arr(IntegerType())),
    ]
)

API_BODY = StructType(
    [
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("generationtime_ms", DoubleType()),
        StructField("utc_offset_seconds", IntegerType()),
        StructField("timezone", StringType()),
        StructField("timezone_abbreviation", StringType()),
        StructField("elevation", DoubleType()),
        StructField("hourly", HOURLY_BLOCK),
        StructField("daily", DAILY_BLOCK),
    ]
)

_LANDING_HEAD = [
    StructField("request_id", LongType()),
    StructField("source_file", StringType()),
    StructField("record_index", IntegerType()),
    StructField("landed_at", TimestampNTZType()),
    StructField("municipality", StringType()),
    StructField("province", StringType()),
    StructField("type", StringType()),
    StructField("lat", DoubleType()),
    StructField("lon", DoubleType()),
    StructField("fetched_at", TimestampNTZType()),
    StructField("start_date", StringType()),
    StructField("end_date", StringType()),
]

FORECAST_ENVELOPES = StructType(_LANDING_HEAD + [StructField("data", API_BODY)])

ARCHIVE_RESPONSES = StructType(_LANDING_HEAD + [StructField("body", StringType())])

# Archive bodies are parsed with text leaves so that one non-numeric element
# ("n/a") is visible per element instead of voiding the whole record.
ARCHIVE_TEXT_BODY = StructType(
    [
        StructField("elevation", StringType()),
        StructField(
            "hourly",
            StructType([StructField(f, _arr(StringType())) for f in ["time"] + HOURLY_MEASURES]),
        ),
        StructField(
            "daily",
            StructType([StructField(f, _arr(StringType())) for f in ["time"] + DAILY_FIELDS]),
        ),
        StructField("_corrupt", StringType()),
    ]
)

PLACES = StructType(
    [
        StructField("list_position", LongType()),
        StructField("name", StringType()),
        StructField("province", StringType()),
        StructField("type", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
    ]
)

FETCH_ATTEMPTS = StructType(
    [
        StructField("attempt_id", LongType()),
        StructField("request_id", LongType()),
        StructField("run_id", StringType()),
        StructField("run_kind", StringType()),
        StructField("municipality", StringType()),
        StructField("province", StringType()),
        StructField("type", StringType()),
        StructField("attempt", IntegerType()),
        StructField("started_at", TimestampNTZType()),
        StructField("elapsed_ms", IntegerType()),
        StructField("wait_before_ms", IntegerType()),
        StructField("status_code", IntegerType()),
        StructField("error_kind", StringType()),
    ]
)

CHECK_SPECS = StructType(
    [
        StructField("check_id", IntegerType()),
        StructField("layer", StringType()),
        StructField("table_name", StringType()),
        StructField("check_name", StringType()),
        StructField("metric", StringType()),
        StructField("column_name", StringType()),
        StructField("operator", StringType()),
        StructField("threshold", DoubleType()),
        StructField("fail_condition", StringType()),
        StructField("key_columns", _arr(StringType())),
    ]
)

SERVICE_REPLIES = StructType(
    [
        StructField("reply_id", LongType()),
        StructField("run_kind", StringType()),
        StructField("run_date", StringType()),
        StructField("list_position", LongType()),
        StructField("answered_at", TimestampNTZType()),
        StructField("answer_after_ms", IntegerType()),
        StructField("status_code", IntegerType()),
        StructField("body", StringType()),
    ]
)

LANDING_DOCUMENTS = StructType(
    [
        StructField("document_id", LongType()),
        StructField("source_file", StringType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("content", StringType()),
    ]
)

INPUT_SCHEMAS = {
    "service_replies": SERVICE_REPLIES,
    "landing_documents": LANDING_DOCUMENTS,
    "places": PLACES,
    "forecast_envelopes": FORECAST_ENVELOPES,
    "archive_responses": ARCHIVE_RESPONSES,
    "fetch_attempts": FETCH_ATTEMPTS,
    "check_specs": CHECK_SPECS,
}

# ---------------------------------------------------------------- warehouse

PLACE_COLUMNS = [
    StructField("municipality", StringType()),
    StructField("province", StringType()),
    StructField("municipality_type", StringType()),
]

DIM_MUNICIPALITIES = StructType(
    [StructField("municipality_id", IntegerType())]
    + PLACE_COLUMNS
    + [
        StructField("lat", DecimalType(9, 6)),
        StructField("lon", DecimalType(9, 6)),
        StructField("created_at", TimestampNTZType()),
    ]
)

BRONZE = StructType(
    PLACE_COLUMNS
    + [
        StructField("lat", DecimalType(9, 6)),
        StructField("lon", DecimalType(9, 6)),
        StructField("elevation_m", DecimalType(8, 2)),
        StructField("fetched_at", TimestampNTZType()),
        StructField("weather_date", DateType()),
        StructField("raw_json", StringType()),
    ]
)

# (array name in the hourly block, silver column, precision, scale); scale
# None marks an integer column.
HOURLY_COLUMNS = [
    ("temperature_2m", "temperature_c", 5, 2),
    ("precipitation", "precipitation_mm", 6, 2),
    ("windspeed_10m", "windspeed_kmh", 6, 2),
    ("relativehumidity_2m", "humidity_pct", None, None),
    ("cloudcover", "cloudcover_pct", None, None),
    ("visibility", "visibility_m", 10, 2),
    ("uv_index", "uv_index", 4, 2),
    ("surface_pressure", "surface_pressure_hpa", 7, 2),
]

DAILY_COLUMNS = [
    ("temperature_2m_max", "temperature_max_c", 5, 2),
    ("temperature_2m_min", "temperature_min_c", 5, 2),
    ("precipitation_sum", "precipitation_sum_mm", 7, 2),
    ("windspeed_10m_max", "windspeed_max_kmh", 6, 2),
    ("daylight_duration", "daylight_duration_s", 10, 2),
    ("weathercode", "weathercode", None, None),
]

SILVER_HOURLY = StructType(
    [StructField("municipality_id", IntegerType())]
    + PLACE_COLUMNS
    + [
        StructField("recorded_at", TimestampNTZType()),
        StructField("weather_date", DateType()),
        StructField("temperature_c", DecimalType(5, 2)),
        StructField("precipitation_mm", DecimalType(6, 2)),
        StructField("windspeed_kmh", DecimalType(6, 2)),
        StructField("humidity_pct", IntegerType()),
        StructField("cloudcover_pct", IntegerType()),
        StructField("visibility_m", DecimalType(10, 2)),
        StructField("uv_index", DecimalType(4, 2)),
        StructField("surface_pressure_hpa", DecimalType(7, 2)),
        StructField("is_rainy", BooleanType()),
        StructField("is_daytime", BooleanType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

SILVER_DAILY = StructType(
    [StructField("municipality_id", IntegerType())]
    + PLACE_COLUMNS
    + [
        StructField("weather_date", DateType()),
        StructField("elevation_m", DecimalType(8, 2)),
        StructField("temperature_max_c", DecimalType(5, 2)),
        StructField("temperature_min_c", DecimalType(5, 2)),
        StructField("precipitation_sum_mm", DecimalType(7, 2)),
        StructField("windspeed_max_kmh", DecimalType(6, 2)),
        StructField("sunrise_at", TimestampNTZType()),
        StructField("sunset_at", TimestampNTZType()),
        StructField("daylight_duration_s", DecimalType(10, 2)),
        StructField("weathercode", IntegerType()),
        StructField("temperature_range_c", DecimalType(5, 2)),
        StructField("daylight_duration_h", DecimalType(5, 2)),
        StructField("weather_description", StringType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

QUARANTINE = StructType(
    [
        StructField("request_id", LongType()),
        StructField("source_file", StringType()),
        StructField("record_index", IntegerType()),
        StructField("municipality", StringType()),
        StructField("province", StringType()),
        StructField("reject_reason", StringType()),
    ]
)

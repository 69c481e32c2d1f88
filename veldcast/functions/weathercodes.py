"""WMO weather interpretation codes and their descriptions."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Descriptions of the weather codes the service reports, in code order.
WEATHER_CODES: dict[int, str] = {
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

UNKNOWN = "Unknown"


def weather_code_map() -> Column:
    """The code table as a literal ``map<int,string>`` (folded into the plan)."""
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in WEATHER_CODES.items()))


def describe_weathercode(code: Column) -> Column:
    """Description of a weather code; unlisted and NULL codes give ``Unknown``."""
    return F.coalesce(F.try_element_at(weather_code_map(), code), F.lit(UNKNOWN))

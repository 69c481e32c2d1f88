"""Raw layer: one row per fetch, keeping the API block as JSON text.

With ``shares`` each date's rows lie in that many tasks, ready to be stored by
date, so the long texts are shuffled only once.  ``by`` names columns that are
kept; of several copies the one with their lowest values wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veldcast.schemas import BRONZE

BRONZE_OUT = [f.name for f in BRONZE.fields]
BRONZE_KEY = ["municipality", "province", "fetched_at", "weather_date"]


def _bronze(accepted: DataFrame, first_date: Column, raw_json: Column, shares: int | None, by: Sequence[str]) -> DataFrame:
    rows = accepted.select(
        "municipality",
        "province",
        "municipality_type",
        F.col("lat_d").alias("lat"),
        F.col("lon_d").alias("lon"),
        "elevation_m",
        "fetched_at",
        first_date.alias("weather_date"),
        raw_json.alias("raw_json"),
        "source_file",
        "record_index",
        "request_id",
        *by,
    )
    payload = ["municipality_type", "lat", "lon", "elevation_m", "raw_json"]
    packed = F.struct(*by, "source_file", "record_index", "request_id", *payload)
    key = BRONZE_KEY
    if shares is not None:
        rows = rows.withColumn("share", F.pmod(F.hash("municipality"), F.lit(shares))).repartition("weather_date", "share")
        key = [*BRONZE_KEY, "share"]
    won = rows.groupBy(*key).agg(F.min(packed).alias("_w"))
    return won.select(*BRONZE_KEY, *[F.col(f"_w.{c}").alias(c) for c in [*payload, *by]]).select(*BRONZE_OUT, *by)


def bronze_hourly(accepted: DataFrame, shares: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """One row per (municipality, province, fetched_at, first hourly date); first landed copy wins."""
    return _bronze(accepted, F.to_date(F.get(F.col("h_time"), 0)), F.col("hourly_json"), shares, by)


def bronze_daily(accepted: DataFrame, shares: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """One row per (municipality, province, fetched_at, first daily date); first landed copy wins."""
    return _bronze(accepted, F.get(F.col("d_date"), 0), F.col("daily_json"), shares, by)

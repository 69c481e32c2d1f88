"""Dashboard extracts straight from landed envelopes (no warehouse needed)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veldcast.functions.rounding import round_half_away
from veldcast.functions.timeparse import parse_day, parse_minute
from veldcast.functions.weathercodes import describe_weathercode

_EXACT = "decimal(30,10)"


def _array_mean(arr: Column, places: int) -> Column:
    """Exact decimal mean of the non-NULL elements, rounded half away from zero, as double."""
    vals = F.filter(arr, lambda x: x.isNotNull())
    total = F.aggregate(vals, F.lit(0).cast(_EXACT), lambda acc, x: (acc + x.cast(_EXACT)).cast(_EXACT))
    n = F.size(vals)
    return F.when(n > 0, round_half_away(total / n, places)).cast("double")


def dashboard_latest(envelopes: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per location, the latest envelope fetched on ``as_of``, summarised for the dashboard."""
    day = F.lit(as_of).cast("date")
    h, d = F.col("data.hourly"), F.col("data.daily")
    candidates = envelopes.where(
        (F.to_date("fetched_at") == day)
        & F.col("municipality").isNotNull()
        & F.col("province").isNotNull()
        & F.col("data").isNotNull()
        & h.isNotNull()
        & d.isNotNull()
        & (F.coalesce(F.size(d.getField("time")), F.lit(0)) > 0)
    )

    def first(name: str) -> Column:
        return F.get(d.getField(name), 0)

    summary = candidates.select(
        "municipality",
        "province",
        "fetched_at",
        "request_id",
        F.struct(
            F.col("type").alias("type"),
            F.col("lat").alias("lat"),
            F.col("lon").alias("lon"),
            parse_day(first("time")).alias("date"),
            first("temperature_2m_max").alias("temp_max"),
            first("temperature_2m_min").alias("temp_min"),
            first("precipitation_sum").alias("precipitation"),
            first("windspeed_10m_max").alias("windspeed_max"),
            first("weathercode").cast("int").alias("weathercode"),
            parse_minute(first("sunrise")).alias("sunrise"),
            parse_minute(first("sunset")).alias("sunset"),
            _array_mean(h.getField("temperature_2m"), 2).alias("avg_temp"),
            _array_mean(h.getField("relativehumidity_2m"), 1).alias("avg_humidity"),
            F.array_max(h.getField("uv_index")).alias("max_uv"),
        ).alias("s"),
    )
    latest = summary.groupBy("municipality", "province").agg(
        F.max(F.struct("fetched_at", "request_id", "s")).alias("_w")
    )
    return latest.select(
        "municipality",
        "province",
        F.col("_w.s.type").alias("type"),
        F.col("_w.s.lat").alias("lat"),
        F.col("_w.s.lon").alias("lon"),
        F.col("_w.s.date").alias("date"),
        F.col("_w.s.temp_max").alias("temp_max"),
        F.col("_w.s.temp_min").alias("temp_min"),
        F.col("_w.s.precipitation").alias("precipitation"),
        F.col("_w.s.windspeed_max").alias("windspeed_max"),
        F.col("_w.s.weathercode").alias("weathercode"),
        describe_weathercode(F.col("_w.s.weathercode")).alias("weather_desc"),
        F.col("_w.s.sunrise").alias("sunrise"),
        F.col("_w.s.sunset").alias("sunset"),
        F.col("_w.s.avg_temp").alias("avg_temp"),
        F.col("_w.s.avg_humidity").alias("avg_humidity"),
        F.col("_w.s.max_uv").alias("max_uv"),
        (F.col("_w.s.precipitation") > 0).alias("is_rainy"),
    )


def _mean(col: str, places: int) -> Column:
    total = F.sum(F.col(col).cast(_EXACT))
    return round_half_away(F.try_divide(total, F.count(col).cast("decimal(20,0)")), places).cast("double")


def dashboard_provinces(latest: DataFrame) -> DataFrame:
    """Per province over the latest-weather rows: counts, means and extremes, warmest first."""
    return (
        latest.groupBy("province")
        .agg(
            F.min("date").alias("date"),
            F.count(F.lit(1)).alias("municipality_count"),
            _mean("avg_temp", 2).alias("avg_temp_c"),
            F.max("temp_max").alias("max_temp_c"),
            F.min("temp_min").alias("min_temp_c"),
            round_half_away(F.sum(F.col("precipitation").cast(_EXACT)), 2).cast("double").alias("total_precipitation"),
            _mean("windspeed_max", 1).alias("avg_windspeed"),
            F.count_if(F.col("is_rainy")).alias("rainy_municipalities"),
        )
        .orderBy(F.col("avg_temp_c").desc_nulls_first(), "province")
    )


def run_statistics(
    as_of: dt.date | str,
    latest: DataFrame,
    dim: DataFrame,
    daily: DataFrame,
    hourly: DataFrame,
    bronze_hourly: DataFrame,
    bronze_daily: DataFrame,
    generated_at=None,
) -> DataFrame:
    """One row of run statistics, every figure computed from the data.

    Each figure is a one-row aggregate tagged with its name; the union is
    pivoted into a single row (no cross join).
    """

    def one(name: str, df: DataFrame, value: Column) -> DataFrame:
        return df.agg(value.cast("bigint").alias("v")).select(F.lit(name).alias("k"), "v")

    def count(df):
        return F.count(F.lit(1))

    parts = [
        one("municipalities_today", latest, count(latest)),
        one("total_municipalities", dim, count(dim)),
        one("total_provinces", dim.select("province").distinct(), F.count(F.lit(1))),
        one("days_of_history", daily.select("weather_date").distinct(), F.count(F.lit(1))),
        one("silver_hourly_rows", hourly, count(hourly)),
        one("silver_daily_rows", daily, count(daily)),
        one("bronze_hourly_rows", bronze_hourly, count(bronze_hourly)),
        one("bronze_daily_rows", bronze_daily, count(bronze_daily)),
    ]
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    names = [
        "municipalities_today",
        "total_municipalities",
        "total_provinces",
        "days_of_history",
        "silver_hourly_rows",
        "silver_daily_rows",
        "bronze_hourly_rows",
        "bronze_daily_rows",
    ]
    row = tagged.groupBy().pivot("k", names).agg(F.first("v"))
    stamp = F.lit(generated_at).cast("timestamp_ntz") if generated_at is not None else F.localtimestamp()
    return row.select(
        stamp.alias("generated_at"),
        F.lit(as_of).cast("date").alias("date"),
        "municipalities_today",
        "total_municipalities",
        "total_provinces",
        "days_of_history",
        "silver_hourly_rows",
        "silver_daily_rows",
        (F.col("bronze_hourly_rows") + F.col("bronze_daily_rows")).alias("bronze_rows"),
    )

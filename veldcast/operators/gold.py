"""Gold reports over the silver tables.

All means are exact decimal means rounded half away from zero to two places
(``avg2``); sums, minima and maxima skip NULLs and are NULL on an empty
input.  Ranks order by the measure descending with NULLs first, share a
rank on ties and leave gaps.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veldcast.functions.ranking import rank_desc_nulls_first
from veldcast.functions.rounding import avg2, avg2_from_parts

PLACE_DAY = ["municipality", "province", "municipality_type", "weather_date"]


def daily_summary(hourly: DataFrame) -> DataFrame:
    """Per location and day: means, extremes, rain total, rainy hours and reading count."""
    return hourly.groupBy(*PLACE_DAY).agg(
        avg2(F.col("temperature_c")).alias("avg_temp_c"),
        F.max("temperature_c").alias("max_temp_c"),
        F.min("temperature_c").alias("min_temp_c"),
        F.sum("precipitation_mm").alias("total_precipitation_mm"),
        F.count_if(F.col("is_rainy")).alias("rainy_hours"),
        avg2(F.col("humidity_pct")).alias("avg_humidity_pct"),
        avg2(F.col("windspeed_kmh")).alias("avg_windspeed_kmh"),
        F.max("windspeed_kmh").alias("max_windspeed_kmh"),
        avg2(F.col("cloudcover_pct")).alias("avg_cloudcover_pct"),
        F.max("uv_index").alias("max_uv_index"),
        F.count(F.lit(1)).alias("total_readings"),
    )


_MEANS = {
    "temp": "temperature_c",
    "humidity": "humidity_pct",
    "wind": "windspeed_kmh",
    "cloud": "cloudcover_pct",
}


def province_summary(hourly: DataFrame) -> DataFrame:
    """Per province and day over all readings, with the exact number of distinct names.

    Two-level aggregation: first per (province, day, name) - which both
    de-duplicates names and pre-aggregates sums and counts - then per
    (province, day).  Every reading weighs equally; no mean of means.  This
    avoids the row expansion of a distinct aggregate next to plain ones.
    """
    parts = []
    for short, col in _MEANS.items():
        parts += [
            F.sum(F.col(col).cast("decimal(18,2)")).alias(f"s_{short}"),
            F.count(col).alias(f"n_{short}"),
        ]
    per_name = hourly.groupBy("province", "weather_date", "municipality").agg(
        *parts,
        F.max("temperature_c").alias("max_temp_c"),
        F.min("temperature_c").alias("min_temp_c"),
        F.sum("precipitation_mm").alias("total_precipitation_mm"),
        F.max("windspeed_kmh").alias("max_windspeed_kmh"),
        F.max("uv_index").alias("max_uv_index"),
        F.count_if(F.col("is_rainy")).alias("rainy"),
        F.count(F.lit(1)).alias("readings"),
    )
    return per_name.groupBy("province", "weather_date").agg(
        F.count(F.lit(1)).alias("total_municipalities"),
        avg2_from_parts(F.sum("s_temp"), F.sum("n_temp")).alias("avg_temp_c"),
        F.max("max_temp_c").alias("max_temp_c"),
        F.min("min_temp_c").alias("min_temp_c"),
        F.sum("total_precipitation_mm").cast("decimal(16,2)").alias("total_precipitation_mm"),
        avg2_from_parts(F.sum("s_humidity"), F.sum("n_humidity")).alias("avg_humidity_pct"),
        avg2_from_parts(F.sum("s_wind"), F.sum("n_wind")).alias("avg_windspeed_kmh"),
        F.max("max_windspeed_kmh").alias("max_windspeed_kmh"),
        avg2_from_parts(F.sum("s_cloud"), F.sum("n_cloud")).alias("avg_cloudcover_pct"),
        F.max("max_uv_index").alias("max_uv_index"),
        F.sum("rainy").alias("total_rainy_readings"),
        F.sum("readings").alias("total_readings"),
    )


#: Size of the quantile sketches: their rank error stays below half a percent.
SKETCH_SIZE = 1000


def temperature_sketches(hourly: DataFrame) -> DataFrame:
    """Per province and day a small mergeable summary of all temperatures, with their number."""
    known = hourly.where("temperature_c IS NOT NULL").groupBy("province", "weather_date")
    sketch = F.kll_sketch_agg_double(F.col("temperature_c").cast("double"), SKETCH_SIZE)
    return known.agg(F.count(F.lit(1)).alias("readings"), sketch.alias("sketch"))


def monthly_percentiles(sketches: DataFrame) -> DataFrame:
    """Temperature percentiles per province and month, from the daily summaries alone."""
    month = F.trunc("weather_date", "month").alias("month")
    merged = sketches.groupBy("province", month).agg(F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"p{p}_c") for p in (10, 50, 90)]
    return merged.select("province", "month", "readings", *quantiles)


def city_comparison(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Daily figures beside hourly-derived means, ranked within province and nationally.

    The hourly side is aggregated to one row per (location, day) before the
    join, so the join sees 24 times fewer rows than joining raw readings.
    """
    hourly_day = hourly.groupBy("municipality_id", "weather_date").agg(
        F.min("municipality").alias("municipality"),
        F.min("province").alias("province"),
        F.min("municipality_type").alias("municipality_type"),
        avg2(F.col("temperature_c")).alias("avg_temp_c"),
        avg2(F.col("humidity_pct")).alias("avg_humidity_pct"),
        avg2(F.col("windspeed_kmh")).alias("avg_windspeed_kmh"),
        avg2(F.col("cloudcover_pct")).alias("avg_cloudcover_pct"),
        F.count_if(F.col("is_rainy")).alias("rainy_hours"),
        F.max("uv_index").alias("max_uv_index"),
    )
    day = daily.select(
        "municipality_id",
        "weather_date",
        "temperature_max_c",
        "temperature_min_c",
        "temperature_range_c",
        F.col("precipitation_sum_mm").alias("total_rain_mm"),
        "sunrise_at",
        "sunset_at",
        "daylight_duration_h",
        "weathercode",
        "weather_description",
    )
    joined = hourly_day.join(day, ["municipality_id", "weather_date"], "inner")
    ranked = rank_desc_nulls_first(joined, ["province", "weather_date"], "temperature_max_c", "temp_rank_in_province")
    ranked = rank_desc_nulls_first(ranked, ["weather_date"], "temperature_max_c", "temp_rank_national")
    return ranked.select(
        "municipality",
        "province",
        "municipality_type",
        "weather_date",
        "temperature_max_c",
        "temperature_min_c",
        "temperature_range_c",
        "avg_temp_c",
        "avg_humidity_pct",
        "avg_windspeed_kmh",
        "avg_cloudcover_pct",
        "total_rain_mm",
        "rainy_hours",
        "max_uv_index",
        "sunrise_at",
        "sunset_at",
        "daylight_duration_h",
        "weathercode",
        "weather_description",
        "temp_rank_in_province",
        "temp_rank_national",
    )


def hottest_municipalities(daily: DataFrame) -> DataFrame:
    """Every silver daily row ranked by maximum temperature within its date."""
    rows = daily.select(
        "weather_date",
        "municipality",
        "province",
        "municipality_type",
        "temperature_max_c",
        "temperature_min_c",
        "temperature_range_c",
        "weathercode",
        "weather_description",
    )
    return rank_desc_nulls_first(rows, ["weather_date"], "temperature_max_c", "temp_rank")


def rainiest_municipalities(daily: DataFrame) -> DataFrame:
    """Rows with rain, ranked by daily rain total within their date."""
    rows = daily.where(F.col("precipitation_sum_mm") > 0).select(
        "weather_date",
        "municipality",
        "province",
        "municipality_type",
        "precipitation_sum_mm",
        "temperature_max_c",
        "temperature_min_c",
        "windspeed_max_kmh",
        "weathercode",
        "weather_description",
    )
    return rank_desc_nulls_first(rows, ["weather_date"], "precipitation_sum_mm", "rain_rank")


def weekly_trends(daily: DataFrame, key: Sequence[str] = ("municipality", "province")) -> DataFrame:
    """Seven-row rolling trends per location series (the row and up to six before it).

    A series holds one row per date, so a window partition is bounded by the
    calendar span, not by data volume.  Date filters belong after this
    operator: filtering first would change the frames.
    """
    order = list(key)
    if "province" not in order:
        order_by = ["weather_date", "province"]
    else:
        order_by = ["weather_date"]
    w = Window.partitionBy(*order).orderBy(*order_by).rowsBetween(-6, 0)
    rain = F.col("precipitation_sum_mm")
    return daily.select(
        "municipality",
        "province",
        "municipality_type",
        "weather_date",
        "temperature_max_c",
        "temperature_min_c",
        "precipitation_sum_mm",
        avg2_from_parts(F.sum("temperature_max_c").over(w), F.count("temperature_max_c").over(w)).alias(
            "rolling_7d_avg_max_temp_c"
        ),
        avg2_from_parts(F.sum("temperature_min_c").over(w), F.count("temperature_min_c").over(w)).alias(
            "rolling_7d_avg_min_temp_c"
        ),
        F.sum(rain).over(w).cast("decimal(17,2)").alias("rolling_7d_total_rain_mm"),
        F.sum(F.when(rain > 0, 1).otherwise(0)).over(w).cast("bigint").alias("rolling_7d_rainy_days"),
        F.count(F.lit(1)).over(w).cast("bigint").alias("days_in_window"),
    )


def latest_rows_per_series(trends: DataFrame, key: Sequence[str] = ("municipality", "province")) -> DataFrame:
    """Each series' newest row (frames are already computed over the full series)."""
    newest = F.max("weather_date").over(Window.partitionBy(*key))
    return trends.withColumn("_newest", newest).where(F.col("weather_date") == F.col("_newest")).drop("_newest")


def latest_date(daily: DataFrame) -> DataFrame:
    """One row: the largest ``weather_date`` (NULL when the table is empty)."""
    return daily.agg(F.max("weather_date").alias("latest_weather_date"))


def province_for_date(provinces: DataFrame, date: dt.date | str) -> DataFrame:
    """The province table for one date, warmest first (NULL means first)."""
    day = F.lit(date).cast("date")
    return (
        provinces.where(F.col("weather_date") == day)
        .select(
            "province",
            "total_municipalities",
            "avg_temp_c",
            "max_temp_c",
            "min_temp_c",
            "total_precipitation_mm",
        )
        .orderBy(F.col("avg_temp_c").desc_nulls_first(), F.col("province"))
    )


def top_hottest_per_province(comparison: DataFrame, k: int = 3) -> DataFrame:
    """Rows ranked within the top ``k`` of their province and date, ties at the cutoff kept."""
    return comparison.where(F.col("temp_rank_in_province") <= k).select(
        "weather_date", "province", "municipality", "temperature_max_c", "temp_rank_in_province"
    )


def approx_province_locations(hourly: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct locations per province and day (HyperLogLog++), with exact readings."""
    return hourly.groupBy("province", "weather_date").agg(
        F.approx_count_distinct("municipality", rsd).cast("double").alias("approx_municipalities"),
        F.count(F.lit(1)).alias("readings"),
    )


def province_report(hourly: DataFrame, daily: DataFrame, date) -> DataFrame:
    """Each province on one date, with the names of its hottest and wettest locations (ties included)."""
    day = F.lit(date).cast("date")

    def leaders(value: str, name: str) -> DataFrame:
        of_value = (
            daily.where((F.col("weather_date") == day) & F.col(value).isNotNull())
            .groupBy("province", value)
            .agg(F.array_sort(F.collect_set("municipality")).alias("names"))
        )
        return of_value.groupBy("province").agg(F.max_by("names", value).alias(name), F.max(value).alias(f"most_{name}"))

    none = F.array().cast("array<string>")
    summary = province_summary(hourly.where(F.col("weather_date") == day))
    return (
        summary.join(leaders("temperature_max_c", "hottest"), "province", "left")
        .join(leaders("precipitation_sum_mm", "wettest"), "province", "left")
        .select(
            "province",
            "weather_date",
            "total_municipalities",
            "avg_temp_c",
            "max_temp_c",
            "min_temp_c",
            "total_precipitation_mm",
            F.coalesce("hottest", none).alias("hottest"),
            F.when(F.col("most_wettest") > 0, F.col("wettest")).otherwise(none).alias("wettest"),
        )
        .orderBy(F.col("avg_temp_c").desc_nulls_first())
    )


def dry_spells(daily: DataFrame) -> DataFrame:
    """Runs of days without rain on consecutive dates, per location.

    Consecutive dry dates less their running number give the same date.  The
    windows hold one location's days, which the calendar bounds.
    """
    of_place = Window.partitionBy("municipality_id")
    dry = (
        daily.withColumn("newest", F.max("weather_date").over(of_place))
        .where(F.col("precipitation_sum_mm") <= 0)
        .withColumn("run", F.date_sub("weather_date", F.row_number().over(of_place.orderBy("weather_date"))))
    )
    return dry.groupBy("municipality_id", "municipality", "province", "run").agg(
        F.min("weather_date").alias("first_date"),
        F.max("weather_date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        (F.max("weather_date") == F.max("newest")).alias("ongoing"),
    ).drop("run")

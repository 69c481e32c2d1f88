"""Bring back quarantined envelopes whose only fault is the name of their location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veldcast.functions.rounding import to_decimal
from veldcast.operators import bronze, dimension, envelopes, silver
from veldcast.plans.warehouse import Warehouse
from veldcast.session import new_run_dir
from veldcast.sources import landing


def renamed_by_coordinates(forecast: DataFrame, dim: DataFrame) -> DataFrame:
    """Envelopes at the coordinates of exactly one location, under that location's names."""
    at = ["_lat", "_lon"]
    single = (
        dim.groupBy(F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
        .agg(F.count(F.lit(1)).alias("_n"), F.first("municipality").alias("_name"), F.first("province").alias("_province"))
        .where(F.col("_n") == 1)
    )
    placed = forecast.withColumns({"_lat": to_decimal(F.col("lat"), 9, 6), "_lon": to_decimal(F.col("lon"), 9, 6)})
    renamed = placed.join(single, at).withColumns({"municipality": F.col("_name"), "province": F.col("_province")})
    return renamed.select(*forecast.columns)


def recover_quarantined(warehouse: Warehouse, forecast: DataFrame) -> DataFrame:
    """Load what quarantined envelopes add once their location is known by its coordinates.

    Stored rows stay.  Returns one row per recovered envelope with the silver
    rows it added.  Recovered envelopes leave the quarantine last, so a rerun
    after a stop finds them again and repeats no row.
    """
    spark = warehouse.spark
    quarantine, dim = warehouse.read("quarantine.rejected_envelopes"), warehouse.read("silver.dim_municipalities")
    rejected = landing.distinct_envelopes(forecast.join(quarantine.select("request_id"), "request_id", "left_semi"))
    typed = envelopes.type_envelopes(renamed_by_coordinates(rejected, dim), dimension.lookup_side(dim))
    scratch = new_run_dir(spark, "recovery")

    def written(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    recovered = written("envelopes", envelopes.accepted(typed))
    names = written("names", quarantine.select("request_id", F.col("municipality").alias("landed_municipality"), F.col("province").alias("landed_province")))
    warehouse.insert_if_absent("bronze.raw_weather_hourly", bronze.bronze_hourly(recovered))
    warehouse.insert_if_absent("bronze.raw_weather_daily", bronze.bronze_daily(recovered))

    def add(table: str, candidates: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
        """Insert the winners among absent keys; count them per envelope."""
        absent = candidates.join(warehouse.read(table).select(*key), key, "left_anti")
        payload = [c for c in columns if c not in key and c != "loaded_at"] + ["request_id"]
        won = written(table, silver.first_write_wins(absent, key, payload))
        warehouse.insert_if_absent(table, won.withColumn("loaded_at", F.localtimestamp()))
        return won.groupBy("request_id").agg(F.count(F.lit(1)).alias("added"))

    hourly = add("silver.weather_hourly", silver.hourly_candidates(recovered), ["municipality_id", "recorded_at"], [*silver.HOURLY_OUT, "landed_at"])
    daily = add("silver.weather_daily", silver.daily_candidates(recovered), ["municipality_id", "weather_date"], [*silver.DAILY_OUT, "landed_at"])
    warehouse.replace({"quarantine.rejected_envelopes": quarantine.join(recovered.select("request_id"), "request_id", "left_anti")})
    return (
        recovered.select("request_id", "municipality_id", "municipality")
        .join(names, "request_id")
        .join(hourly.withColumnRenamed("added", "hourly_rows_added"), "request_id", "left")
        .join(daily.withColumnRenamed("added", "daily_rows_added"), "request_id", "left")
        .fillna(0, ["hourly_rows_added", "daily_rows_added"])
        .select(
            "request_id", "landed_municipality", "landed_province", "municipality_id", "municipality", "hourly_rows_added", "daily_rows_added"
        )
    )

"""What was known when: versions of the locations, and of the province report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veldcast.functions.rounding import avg2_from_parts, to_decimal
from veldcast.operators import dimension

_ORDER = ["fetched_at", "source_file", "record_index", "request_id"]


def location_versions(envelopes: DataFrame, dim: DataFrame) -> DataFrame:
    """Each location's type and coordinates over time, with the period in which each version was in use.

    Neighbouring envelopes with equal values are one version.  They are first
    joined within each day, so that a location fetched very often is spread
    over many tasks; what remains per location is bounded by the days and the
    changes.
    """
    values = F.struct(F.col("type").alias("municipality_type"), to_decimal(F.col("lat"), 9, 6).alias("lat"), to_decimal(F.col("lon"), 9, 6).alias("lon"))
    known = (
        envelopes.where("fetched_at IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL")
        .join(dimension.lookup_side(dim), ["municipality", "province"])
        .select("municipality_id", values.alias("values"), F.struct(*_ORDER).alias("first"), F.to_date("fetched_at").alias("day"))
        .distinct()
        .withColumn("envelopes", F.lit(1).cast("bigint"))
    )

    def joined(rows: DataFrame, *within: str) -> DataFrame:
        """Neighbours with equal values as one row, with the number of their run in ``version``."""
        order = Window.partitionBy("municipality_id", *within).orderBy("first")
        changed = F.coalesce((~F.lag("values").over(order).eqNullSafe(F.col("values"))).cast("int"), F.lit(1))
        marked = rows.withColumn("changed", F.when(F.row_number().over(order) == 1, 1).otherwise(changed))
        return (
            marked.withColumn("version", F.sum("changed").over(order).cast("int"))
            .groupBy("municipality_id", *within, "version")
            .agg(F.first("values").alias("values"), F.min("first").alias("first"), F.sum("envelopes").alias("envelopes"))
        )

    versions = joined(joined(known, "day").drop("version", "day"))
    following = F.lead("first.fetched_at").over(Window.partitionBy("municipality_id").orderBy("version"))
    return versions.select(
        "municipality_id", "version", "values.*", F.col("first.fetched_at").alias("valid_from"), following.alias("valid_to"), "envelopes"
    )


def province_versions(hourly_log: DataFrame) -> DataFrame:
    """Every version of the province report, from stored hourly rows with their ``landed_at``.

    Each landing adds its part to the totals of its province and date, so the
    log is read once and summed up before anything is put in order.
    """
    landing = ["province", "weather_date", "landed_at"]
    parts = hourly_log.groupBy(*landing).agg(
        F.count(F.lit(1)).alias("readings_added"),
        F.sum(F.col("temperature_c").cast("decimal(18,2)")).alias("temp_sum"),
        F.count("temperature_c").alias("temp_count"),
        F.max("temperature_c").alias("temp_max"),
        F.min("temperature_c").alias("temp_min"),
        F.sum("precipitation_mm").alias("rain"),
    )
    # a location counts from the landing that first brought it
    newcomers = (
        hourly_log.groupBy("province", "weather_date", "municipality").agg(F.min("landed_at").alias("landed_at")).groupBy(*landing).agg(F.count(F.lit(1)).alias("new"))
    )
    so_far = Window.partitionBy("province", "weather_date").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, 0)
    following = F.lead("landed_at").over(Window.partitionBy("province", "weather_date").orderBy("landed_at"))
    return parts.join(newcomers, landing, "left").select(
        "province",
        "weather_date",
        F.col("landed_at").alias("valid_from"),
        following.alias("valid_to"),
        "readings_added",
        F.sum("new").over(so_far).alias("total_municipalities"),
        avg2_from_parts(F.sum("temp_sum").over(so_far), F.sum("temp_count").over(so_far)).alias("avg_temp_c"),
        F.max("temp_max").over(so_far).alias("max_temp_c"),
        F.min("temp_min").over(so_far).alias("min_temp_c"),
        F.sum("rain").over(so_far).cast("decimal(16,2)").alias("total_precipitation_mm"),
        F.sum("readings_added").over(so_far).alias("total_readings"),
    )

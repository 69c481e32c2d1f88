"""Runs of hot days, and when each of them was due for a warning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

THRESHOLD_C = 30
MIN_DAYS = 3


def heat_runs(hot_days: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Runs of at least ``min_days`` hot days in a row per ``municipality_id``.

    ``hot_days`` has ``weather_date``, ``temperature_max_c`` and ``landed_at``.
    ``alerted_at`` is when the first ``min_days`` days in a row of the run had
    landed.  A location's days are bounded by the calendar.
    """
    number = F.row_number().over(Window.partitionBy("municipality_id").orderBy("weather_date"))
    run = ["municipality_id", "first_day"]
    days = hot_days.withColumn("first_day", F.date_sub("weather_date", number))
    in_order = Window.partitionBy(*run).orderBy("weather_date")
    complete = F.max("landed_at").over(in_order.rowsBetween(1 - min_days, 0))
    due = days.withColumn("due", F.when(F.row_number().over(in_order) >= min_days, complete))
    runs = due.groupBy(*run).agg(
        F.min("weather_date").alias("first_date"),
        F.max("weather_date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.max("temperature_max_c").alias("peak_c"),
        F.min("due").alias("alerted_at"),
    )
    return runs.where(F.col("days") >= min_days).drop("first_day")

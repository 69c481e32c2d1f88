"""Storms: rainy hours that are close in time and place."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veldcast.session import new_run_dir

CELL_DEGREES = 0.25
MIN_MM = 0.5
SQUARE = ["hour", "cell_row", "cell_column"]

# One number for hour, row and column, in that order: rows and columns of any
# coordinates lie within 8192 of zero.
HOUR_STEP, ROW_STEP, MIDDLE = 2**28, 2**14, 2**13


def _stored(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """``rows`` written and read back, so that later steps start from a plain table."""
    rows.write.parquet(f"{folder}/{name}")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")


def _grouped(wet: DataFrame, folder: str) -> DataFrame:
    """``storm`` for each wet ``cell``: the first cell of all that it is connected with by touches.

    Each step gives a cell the least label among its neighbours and then that
    label's own label, so the steps grow with the logarithm of the longest
    storm.  Labels are stored after each step and joined by sorting: they can
    outgrow what one machine holds.
    """
    # a cell touches itself, which keeps lone cells in
    steps = [F.lit(h * HOUR_STEP + r * ROW_STEP + c).cast("bigint") for h, r, c in product((-1, 0, 1), repeat=3)]
    around = wet.select("cell", F.explode(F.array(*steps)).alias("by")).select("cell", (F.col("cell") + F.col("by")).alias("near"))
    touches = _stored(around.join(wet.select(F.col("cell").alias("near")).hint("merge"), "near"), folder, "touches")
    labels, n = wet.select("cell", F.col("cell").alias("storm")), 0
    while True:
        near = labels.select(F.col("cell").alias("near"), "storm").hint("merge")
        offered = touches.join(near, "near").groupBy("cell").agg(F.min("storm").alias("offered"))
        onward = labels.select(F.col("cell").alias("offered"), F.col("storm").alias("onward")).hint("merge")
        moved = (F.col("onward") != F.col("storm")).alias("moved")
        step = labels.hint("merge").join(offered.join(onward, "offered"), "cell").select("cell", F.col("onward").alias("storm"), moved)
        n += 1
        step = _stored(step, folder, f"labels-{n}")
        labels = step.drop("moved")
        if step.where("moved").isEmpty():
            return labels


def storm_tracks(hourly: DataFrame, dim: DataFrame, min_mm: float = MIN_MM) -> DataFrame:
    """One row per storm: its time, where it began, its extent and heaviest rain.

    Locations lie in squares of a quarter degree.  A square is wet in a clock hour
    when its locations had ``min_mm`` of rain on average; wet squares touch when row,
    column and hour differ by one at most.
    """
    folder = new_run_dir(hourly.sparkSession, "storms")
    square = [F.floor(F.col(c).cast("double") / CELL_DEGREES).cast("int").alias(n) for c, n in (("lat", "cell_row"), ("lon", "cell_column"))]
    rain = hourly.where("precipitation_mm IS NOT NULL").select("municipality_id", F.date_trunc("hour", "recorded_at").cast("timestamp_ntz").alias("hour"), "precipitation_mm")
    # two steps, so that a location with several readings in an hour counts once
    per_place = rain.join(dim.select("municipality_id", *square), "municipality_id").groupBy(*SQUARE, "municipality_id").agg(
        F.sum("precipitation_mm").alias("mm"), F.count(F.lit(1)).alias("readings"), F.max("precipitation_mm").alias("peak_mm")
    )
    hours = F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("hour"))
    cell = hours * HOUR_STEP + (F.col("cell_row") + MIDDLE) * ROW_STEP + F.col("cell_column") + MIDDLE
    per_place = _stored(per_place.withColumn("cell", cell), folder, "places")
    cells = per_place.groupBy("cell", *SQUARE).agg(F.sum("mm").alias("mm"), F.sum("readings").alias("readings"), F.max("peak_mm").alias("peak_mm"))
    limit = F.lit(str(min_mm)).cast("decimal(10,4)")
    wet = _stored(cells.where(F.col("mm") >= limit * F.col("readings")), folder, "wet")
    storms = _grouped(wet, folder)
    extent = storms.join(wet.hint("merge"), "cell").groupBy("storm").agg(
        F.min("hour").alias("started_at"),
        F.min_by("cell_row", "cell").alias("cell_row"),
        F.min_by("cell_column", "cell").alias("cell_column"),
        F.max("hour").alias("ended_at"),
        F.count(F.lit(1)).alias("cell_hours"),
        F.max("peak_mm").alias("peak_mm"),
    )
    rained_on = storms.hint("merge").join(per_place.where("peak_mm > 0"), "cell").select("storm", "municipality_id").distinct()
    touched = rained_on.groupBy("storm").agg(F.count(F.lit(1)).alias("municipalities"))
    return (
        extent.join(touched.hint("merge"), "storm", "left")
        .fillna(0, ["municipalities"])
        .select("started_at", "cell_row", "cell_column", "ended_at", "cell_hours", "municipalities", "peak_mm")
    )

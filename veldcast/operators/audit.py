"""Verification and audit reports over the warehouse layers."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veldcast.functions.rounding import avg2_from_parts, round_half_away
from veldcast.functions.sizing import bounded_broadcast
from veldcast.operators import silver

log = logging.getLogger(__name__)


def layer_counts(objects: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """``layer, table_name, row_count`` for every object, one aggregate each, unioned."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        for layer, named in objects.items()
        for name, df in named.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_totals(counts: DataFrame) -> DataFrame:
    """Per layer: number of objects, total rows, byte-sorted names of empty objects."""
    return counts.groupBy("layer").agg(
        F.count(F.lit(1)).alias("tables"),
        F.sum("row_count").cast("bigint").alias("total_rows"),
        F.sort_array(F.collect_list(F.when(F.col("row_count") == 0, F.col("table_name")))).alias("empty_tables"),
    )


def warn_empty(totals: DataFrame) -> list:
    """Log a warning per empty object; returns the (small) per-layer rows."""
    rows = totals.collect()
    for r in rows:
        for name in r["empty_tables"]:
            log.warning("layer %s: table %s is empty", r["layer"], name)
    return rows


def load_summary(typed: DataFrame) -> DataFrame:
    """Per landing file: distinct envelopes loaded and failed, and the failed location names."""
    per_envelope = typed.groupBy("source_file", "request_id").agg(
        F.max(F.col("reject_reason").isNull()).alias("ok"),
        F.first("municipality", ignorenulls=True).alias("municipality"),
    )
    return per_envelope.groupBy("source_file").agg(
        F.count_if(F.col("ok")).alias("loaded"),
        F.count_if(~F.col("ok")).alias("failed"),
        F.sort_array(F.collect_set(F.when(~F.col("ok"), F.col("municipality")))).alias("failed_names"),
    )


def late_files(forecast: DataFrame, archive: DataFrame, max_lag_hours: int = 24) -> DataFrame:
    """Landing files whose first arrival is more than ``max_lag_hours`` after their last fetch."""
    cols = ["source_file", "request_id", "fetched_at", "landed_at"]
    rows = forecast.select(*cols, F.lit("forecast").alias("kind")).unionByName(
        archive.select(*cols, F.lit("archive").alias("kind"))
    )
    per_envelope = rows.groupBy("source_file", "kind", "request_id").agg(
        F.max("fetched_at").alias("fetched_at"), F.min("landed_at").alias("landed_at")
    )
    files = per_envelope.groupBy("source_file", "kind").agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.max("fetched_at").alias("latest_fetched_at"),
        F.min("landed_at").alias("first_landed_at"),
    )
    lag_us = F.timestamp_diff("MICROSECOND", F.col("latest_fetched_at"), F.col("first_landed_at"))
    lag_hours = round_half_away(lag_us.cast("decimal(20,0)") / F.lit(3_600_000_000), 2).cast("double")
    return files.where(
        F.col("latest_fetched_at").isNotNull() & (lag_us > F.lit(max_lag_hours) * 3_600_000_000)
    ).select("source_file", "kind", "envelopes", "latest_fetched_at", "first_landed_at", lag_hours.alias("lag_hours"))


def ignored_updates(candidates: DataFrame) -> DataFrame:
    """Per (location, hour) with two or more candidates: what first-write-wins ignored.

    Candidates carry the winner order columns, ``landed_at``, ``source`` and
    ``temperature_c``.  Copies of one landed envelope (same request, file,
    record, landing and fetch time) count once: they are dropped first, in
    a shuffle keyed on that whole identity, so a hot key is still spread.
    Then three aggregations, all combining map-side, so a hot key never
    gathers its candidates in one task:

    1. per key and temperature value: count and first order;
    2. per key: total candidates and the winning (order, temperature);
    3. per key again over (1) joined with (2): losers that differ and the
       largest absolute difference.
    """
    order = F.struct("fetched_at", "source_file", "record_index", "request_id", "pos")
    key = ["municipality_id", "recorded_at"]
    identity = ["fetched_at", "source_file", "record_index", "request_id", "landed_at", "pos", "source"]
    distinct = candidates.select(*key, "temperature_c", *identity).dropDuplicates()
    by_value = distinct.groupBy(*key, "temperature_c").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(order.alias("o"), F.col("source").alias("source"))).alias("first")
    )
    per_key = by_value.groupBy(*key).agg(
        F.sum("n").alias("candidates"),
        F.min(F.struct(F.col("first.o").alias("o"), F.col("first.source").alias("source"), F.col("temperature_c").alias("t"))).alias("w"),
    ).where(F.col("candidates") >= 2)
    joined = by_value.join(per_key, key, "inner")
    is_winner_value = F.col("temperature_c").eqNullSafe(F.col("w.t"))
    losers_here = F.when(is_winner_value, F.col("n") - 1).otherwise(F.col("n"))
    diff = F.abs(F.col("temperature_c") - F.col("w.t"))
    result = joined.groupBy(*key).agg(
        F.first("candidates").alias("candidates"),
        F.first("w.source").alias("winner_source"),
        F.sum(F.when(~is_winner_value, F.col("n")).otherwise(0)).alias("differing"),
        F.max(F.when(losers_here > 0, diff)).alias("max_abs_diff_c"),
    )
    return result.select(
        *key,
        F.col("candidates").cast("bigint"),
        "winner_source",
        F.col("differing").cast("bigint"),
        F.col("max_abs_diff_c").cast("decimal(6,2)"),
    )


def location_day_gaps(daily: DataFrame, dim: DataFrame) -> DataFrame:
    """Dates strictly between a location's first and last daily row that have no row.

    Each location's calendar is generated from its own span, which the
    fixed calendar window bounds, then anti-joined with the dates it has.
    """
    span = daily.groupBy("municipality_id").agg(F.min("weather_date").alias("lo"), F.max("weather_date").alias("hi"))
    inner = span.where(F.datediff("hi", "lo") > 1).select(
        "municipality_id",
        F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1))).alias("missing_date"),
    )
    present = daily.select("municipality_id", F.col("weather_date").alias("missing_date"))
    gaps = inner.join(present, ["municipality_id", "missing_date"], "left_anti")
    names = bounded_broadcast(dim.select("municipality_id", "municipality", "province"))
    return gaps.join(names, "municipality_id", "left").select("municipality_id", "municipality", "province", "missing_date")


def silent_locations(typed: DataFrame, dim: DataFrame, as_of: dt.date | str, days: int = 3) -> DataFrame:
    """Dimension locations with no accepted envelope fetched in the last ``days`` days up to ``as_of``."""
    day = F.lit(as_of).cast("date")
    fetched_day = F.to_date("fetched_at")
    ok = typed.where(F.col("reject_reason").isNull() & (fetched_day <= day))
    per_place = ok.groupBy("municipality_id").agg(
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(fetched_day >= F.date_sub(day, days - 1)).alias("recent"),
    )
    joined = dim.select("municipality_id", "municipality", "province").join(per_place, "municipality_id", "left")
    return joined.where(~F.coalesce(F.col("recent"), F.lit(False))).select(
        "municipality_id", "municipality", "province", "last_fetched_at"
    )


def backfill_guard(bronze_daily: DataFrame, threshold: int = 257) -> DataFrame:
    """One row: bronze daily rows, the threshold and whether the count exceeds it."""
    return bronze_daily.agg(F.count(F.lit(1)).alias("bronze_daily_rows")).select(
        "bronze_daily_rows",
        F.lit(threshold).cast("bigint").alias("threshold"),
        (F.col("bronze_daily_rows") > threshold).alias("already_run"),
    )


def province_day_completeness(hourly: DataFrame, hours_per_day: int = 24) -> DataFrame:
    """Per province and day: readings stored against a full day for every reporting location.

    A location reports on a day when it has at least one hourly reading
    then; a complete day holds ``hours_per_day`` readings per reporting
    location.  The first aggregation is keyed on (province, day, location),
    so a hot province-day is spread over its locations and combined
    map-side; the second sees one row per location and day.
    """
    per_location = hourly.groupBy("province", "weather_date", "municipality_id").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_location.groupBy("province", "weather_date").agg(
        F.count(F.lit(1)).alias("reporting_locations"), F.sum("n").alias("readings")
    )
    expected = F.col("reporting_locations") * hours_per_day
    pct = F.col("readings").cast("decimal(20,0)") * 100 / expected.cast("decimal(20,0)")
    return per_day.select(
        "province",
        "weather_date",
        "reporting_locations",
        "readings",
        expected.cast("bigint").alias("expected_readings"),
        (expected - F.col("readings")).cast("bigint").alias("missing_readings"),
        round_half_away(pct, 2).cast("decimal(5,2)").alias("completeness_pct"),
    )


def late_file_losses(candidates: DataFrame, late: DataFrame) -> DataFrame:
    """Per late file and hour that an earlier landed row of another file keeps: both temperatures.

    Rows count in landing order.  Each file is reduced to its first row per
    key before files are compared, so many fetches of one hour combine early.
    """
    key = ["municipality_id", "recorded_at"]
    order = ["landed_at", "fetched_at", "source_file", "record_index", "request_id", "pos", "temperature_c"]
    own = candidates.groupBy(*key, "source_file").agg(F.min(F.struct(*order)).alias("late"))
    kept = own.groupBy(*key).agg(F.min("late").alias("kept"))
    lost = own.join(late.select("source_file").distinct(), "source_file").join(kept, key)
    return lost.where(
        (F.col("kept.source_file") != F.col("source_file")) & (F.col("kept.landed_at") < F.col("late.landed_at"))
    ).select(
        "source_file",
        *key,
        F.col("kept.source_file").alias("kept_source_file"),
        F.col("late.temperature_c").alias("late_temperature_c"),
        F.col("kept.temperature_c").alias("kept_temperature_c"),
        (F.col("late.temperature_c") - F.col("kept.temperature_c")).cast("decimal(6,2)").alias("difference_c"),
        (F.col("late.fetched_at") < F.col("kept.fetched_at")).alias("late_fetched_first"),
    )


def replay_audit(typed: DataFrame, stored: Callable[[str], DataFrame]) -> DataFrame:
    """Per landing file, the keys it offers and how many of them each stored table lacks.

    ``stored`` gives a warehouse table by name.  Over a sound warehouse
    every count of missing keys is 0.
    """
    file = [F.col("source").alias("kind"), "source_file"]
    ok = typed.where(F.col("reject_reason").isNull())
    place_fetch = ["municipality", "province", "fetched_at"]
    offered = {
        "silver_hourly": ("silver.weather_hourly", silver.hourly_candidates(typed).select(*file, "municipality_id", "recorded_at")),
        "silver_daily": ("silver.weather_daily", silver.daily_candidates(typed).select(*file, "municipality_id", "weather_date")),
        "bronze_hourly": ("bronze.raw_weather_hourly", ok.select(*file, *place_fetch, F.to_date(F.get("h_time", 0)).alias("weather_date"))),
        "bronze_daily": ("bronze.raw_weather_daily", ok.select(*file, *place_fetch, F.get("d_date", 0).alias("weather_date"))),
        "quarantine": ("quarantine.rejected_envelopes", typed.where(F.col("reject_reason").isNotNull()).select(*file, "request_id")),
    }
    counts = []
    for name, (table, keys) in offered.items():
        key = keys.columns[2:]
        present = stored(table).select(*key).distinct().withColumn("present", F.lit(True))
        compared = keys.distinct().join(present, key, "left")
        counts.append(
            compared.groupBy("kind", "source_file").agg(
                F.count(F.lit(1)).alias(f"{name}_keys"), F.count_if(F.col("present").isNull()).alias(f"{name}_added")
            )
        )
    together = counts[0]
    for more in counts[1:]:
        together = together.unionByName(more, allowMissingColumns=True)

    def total(column: str, name: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(name)

    return together.groupBy("kind", "source_file").agg(
        total("silver_hourly_keys", "hourly_keys"),
        total("silver_daily_keys", "daily_keys"),
        *[total(f"{n}_added", f"{n}_added") for n in ("bronze_hourly", "bronze_daily", "silver_hourly", "silver_daily", "quarantine")],
    )


def forecast_accuracy(forecasts: DataFrame, archived: DataFrame) -> DataFrame:
    """Per province and days ahead: how far daily forecasts were from the archived weather.

    Both sides are daily candidate rows.  A day's observation is its last
    archived value fetched after that day.  Equal forecasts of one day are
    counted before the join, so a location fetched again and again stays small.
    """
    key = ["municipality_id", "weather_date"]
    newest = F.struct("fetched_at", "source_file", "record_index", "request_id", (-F.col("pos")).alias("back"))
    observed = (
        archived.where(F.to_date("fetched_at") > F.col("weather_date"))
        .groupBy(*key)
        .agg(F.max_by(F.struct("temperature_max_c", "precipitation_sum_mm"), newest).alias("seen"))
    )
    lead = F.datediff("weather_date", F.to_date("fetched_at")).alias("lead_days")
    forecast = (
        forecasts.select("request_id", "pos", *key, "province", lead, "temperature_max_c", (F.col("precipitation_sum_mm") > 0).alias("rain"))
        .dropDuplicates(["request_id", "pos"])
        .groupBy(*key, "province", "lead_days", "temperature_max_c", "rain")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = forecast.join(observed, key)
    off = (F.col("temperature_max_c") - F.col("seen.temperature_max_c")).cast("decimal(18,2)")
    rained = F.col("seen.precipitation_sum_mm") > 0
    compared = F.sum(F.when(off.isNotNull(), F.col("n")))

    def days(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).cast("bigint").alias(name)

    return pairs.groupBy("province", "lead_days").agg(
        F.sum("n").alias("pairs"),
        avg2_from_parts(F.sum(off * F.col("n")), compared).alias("bias_c"),
        avg2_from_parts(F.sum(F.abs(off) * F.col("n")), compared).alias("abs_error_c"),
        days(F.col("rain") & rained, "rain_hits"),
        days(~F.col("rain") & rained, "rain_missed"),
        days(F.col("rain") & ~rained, "rain_false"),
    )

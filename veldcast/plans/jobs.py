"""Batch jobs that write the warehouse: load, backfill, history and the daily run.

A load validates every envelope once and stages the typed result (a
written table in the run's scratch folder, which also cuts the lineage),
then writes quarantine, bronze and silver from the staged rows with
insert-if-absent.  Only small summaries reach the driver.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veldcast.operators import audit, bronze, dimension, envelopes, gold, quality, rebuild, silver
from veldcast.plans.warehouse import COMPRESSION, Warehouse
from veldcast.session import new_run_dir
from veldcast.sources import archive

log = logging.getLogger(__name__)

#: Envelopes of one date that a task writes, about a million hours.
ENVELOPES_PER_TASK = 40_000

LAYER_ORDER = ["bronze", "silver", "gold"]


@dataclass
class LoadReport:
    """What a load did: envelopes accepted and rejected, per-file summary, typed envelopes, warehouse, and the fetch runs behind it if it fetched."""

    warehouse: Warehouse
    loaded: int
    failed: int
    files: DataFrame
    skipped: bool = False
    dates: list = field(default_factory=list)
    staged: DataFrame | None = None
    fetches: DataFrame | None = None


def seed(warehouse: Warehouse, places: DataFrame, created_at=None) -> DataFrame:
    """Append unseen (name, province) pairs to the dimension; return the stored dimension."""
    stored = warehouse.read("silver.dim_municipalities")
    warehouse.append("silver.dim_municipalities", dimension.new_dimension_rows(places, stored, created_at))
    return warehouse.read("silver.dim_municipalities")


def stage(spark: SparkSession, typed: DataFrame, by: str | None = None) -> DataFrame:
    """Store typed envelopes, or rows made from them, for the run, in one folder for each value of ``by``."""
    path = new_run_dir(spark, "staged-envelopes")
    if by:
        typed.hint("rebalance", by).write.option("compression", COMPRESSION).partitionBy(by).parquet(path)
    else:
        typed.write.option("compression", COMPRESSION).parquet(path)
    return spark.read.schema(typed.schema).parquet(path)


def batch_dates(staged: DataFrame) -> list:
    """Distinct reading dates of the accepted envelopes (bounded by the calendar)."""
    ok = envelopes.accepted(staged)
    hourly_days = ok.select(F.explode(F.array_distinct(F.transform("h_time", lambda t: F.to_date(t)))).alias("d"))
    daily_days = ok.select(F.explode(F.array_distinct("d_date")).alias("d"))
    return [r["d"] for r in hourly_days.unionByName(daily_days).distinct().collect()]


def _shares(rows: DataFrame, dates: int) -> int:
    """Tasks for the rows of one date, so that none has to write too many."""
    return 1 + rows.count() // (max(dates, 1) * ENVELOPES_PER_TASK)


def at_once(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions side by side, so that small ones don't wait for each other; return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(a)) for a in actions]]


def write_typed(
    warehouse: Warehouse,
    typed: DataFrame,
    loaded_at=None,
    order_prefix: Sequence[str] = (),
) -> LoadReport:
    """Stage typed envelopes and write quarantine, bronze and silver from them."""
    return write_staged(warehouse, stage(warehouse.spark, typed), loaded_at, order_prefix)


def write_staged(warehouse: Warehouse, staged: DataFrame, loaded_at=None, order_prefix: Sequence[str] = ()) -> LoadReport:
    """Write quarantine, bronze and silver from stored typed envelopes."""
    stamp = loaded_at or dt.datetime.now()
    ok = envelopes.accepted(staged)
    dates = batch_dates(staged)
    shares = _shares(staged, len(dates))
    add, landed = warehouse.insert_if_absent, ["landed_at"]
    files = audit.load_summary(staged)
    *_, totals = at_once(
        warehouse.spark,
        lambda: add("silver.weather_hourly", silver.silver_hourly(staged, stamp, order_prefix, landed, shares), dates, placed=True),
        lambda: add("silver.weather_daily", silver.silver_daily(staged, stamp, order_prefix, landed), dates),
        lambda: add("bronze.raw_weather_hourly", bronze.bronze_hourly(ok, shares), dates, placed=True),
        lambda: add("bronze.raw_weather_daily", bronze.bronze_daily(ok, shares), dates, placed=True),
        lambda: add("quarantine.rejected_envelopes", envelopes.quarantine_rows(staged)),
        lambda: files.agg(F.sum("loaded").alias("loaded"), F.sum("failed").alias("failed")).first(),
    )
    report = LoadReport(warehouse, int(totals["loaded"] or 0), int(totals["failed"] or 0), files, dates=dates, staged=staged)
    log.info("load: %d envelopes loaded, %d failed", report.loaded, report.failed)
    return report


def load_envelopes(
    warehouse: Warehouse,
    forecast_envelopes: DataFrame,
    places: DataFrame,
    loaded_at=None,
    order_prefix: Sequence[str] = (),
) -> LoadReport:
    """Load landed forecast envelopes: seed, validate, quarantine, bronze, silver."""
    stamp = loaded_at or dt.datetime.now()
    dim = seed(warehouse, places, stamp)
    typed = envelopes.type_envelopes(forecast_envelopes, dimension.lookup_side(dim), "forecast")
    return write_typed(warehouse, typed, stamp, order_prefix)


def archive_typed(responses: DataFrame, lookup: DataFrame) -> DataFrame:
    """Archive responses parsed body by body and validated with the forecast rules."""
    shaped = archive.as_envelopes(archive.parse_bodies(responses))
    return envelopes.type_envelopes(
        shaped,
        lookup,
        "archive",
        pre_reject=F.col("_pre_reject"),
        hourly_json=F.col("_hourly_json"),
        daily_json=F.col("_daily_json"),
    )


def backfill_already_run(warehouse: Warehouse, threshold: int) -> bool:
    """True when bronze daily already holds more than ``threshold`` rows."""
    return warehouse.read("bronze.raw_weather_daily").limit(threshold + 1).count() > threshold


def backfill_run(
    warehouse: Warehouse,
    archive_responses: DataFrame,
    places: DataFrame,
    guard_threshold: int | None = None,
    loaded_at=None,
) -> LoadReport:
    """Load archive responses behind an optional guard, then verify layer totals (no checks)."""
    spark = warehouse.spark
    if guard_threshold is not None and backfill_already_run(warehouse, guard_threshold):
        log.warning("backfill skipped: bronze daily already holds more than %d rows", guard_threshold)
        empty = spark.createDataFrame([], "source_file string, loaded bigint, failed bigint, failed_names array<string>")
        return LoadReport(warehouse, 0, 0, empty, skipped=True)
    stamp = loaded_at or dt.datetime.now()
    dim = seed(warehouse, places, stamp)
    report = write_typed(warehouse, archive_typed(archive_responses, dimension.lookup_side(dim)), stamp)
    audit.warn_empty(audit.layer_totals(audit.layer_counts(warehouse_objects(warehouse))))
    return report


def history_load(
    warehouse: Warehouse,
    forecast_envelopes: DataFrame,
    archive_responses: DataFrame,
    places: DataFrame,
    loaded_at=None,
) -> LoadReport:
    """Load forecasts and archive responses as one batch: the earliest fetch wins each key."""
    stamp = loaded_at or dt.datetime.now()
    dim = seed(warehouse, places, stamp)
    lookup = dimension.lookup_side(dim)
    typed = envelopes.type_envelopes(forecast_envelopes, lookup, "forecast").unionByName(
        archive_typed(archive_responses, lookup)
    )
    return write_typed(warehouse, typed, stamp)


def rebuild_silver(warehouse: Warehouse, loaded_at=None) -> None:
    """Make both silver tables anew from the stored bronze tables and the dimension, whatever they hold now."""
    stamp = loaded_at or dt.datetime.now()
    lookup = dimension.lookup_side(warehouse.read("silver.dim_municipalities"))
    hourly, daily = warehouse.read("bronze.raw_weather_hourly"), warehouse.read("bronze.raw_weather_daily")
    shares = _shares(hourly, hourly.select("weather_date").distinct().count())
    warehouse.replace(
        {
            "silver.weather_hourly": rebuild.hourly_from_bronze(hourly, daily, lookup, stamp, shares),
            "silver.weather_daily": rebuild.daily_from_bronze(daily, lookup, stamp),
        },
        placed=["silver.weather_hourly"],
    )


def warehouse_objects(warehouse: Warehouse) -> dict[str, dict[str, DataFrame]]:
    """Stored tables and gold views over them, by layer."""
    hourly = warehouse.read("silver.weather_hourly")
    daily = warehouse.read("silver.weather_daily")
    return {
        "bronze": {
            "raw_weather_hourly": warehouse.read("bronze.raw_weather_hourly"),
            "raw_weather_daily": warehouse.read("bronze.raw_weather_daily"),
        },
        "silver": {
            "dim_municipalities": warehouse.read("silver.dim_municipalities"),
            "weather_hourly": hourly,
            "weather_daily": daily,
        },
        "gold": {
            "daily_summary": gold.daily_summary(hourly),
            "province_summary": gold.province_summary(hourly),
            "hottest_municipalities": gold.hottest_municipalities(daily),
            "rainiest_municipalities": gold.rainiest_municipalities(daily),
            "weekly_trends": gold.weekly_trends(daily),
            "city_comparison": gold.city_comparison(hourly, daily),
        },
    }


def qualified(objects: dict[str, dict[str, DataFrame]]) -> dict[str, DataFrame]:
    return {f"{layer}.{name}": df for layer, named in objects.items() for name, df in named.items()}


@dataclass
class DailyRunResult:
    """Checks evaluated in layer order; ``ok`` is false when any of them failed."""

    checks: DataFrame
    ok: bool
    failed_layer: str | None
    totals: list = field(default_factory=list)


def daily_run(
    warehouse: Warehouse,
    forecast_envelopes: DataFrame,
    places: DataFrame,
    check_specs: DataFrame,
    loaded_at=None,
    raise_on_failure: bool = False,
) -> DailyRunResult:
    """Load, then gate on bronze, silver and gold checks in order; verify totals.

    Evaluation stops after the first layer with a failed check.  Checks run
    after the writes and undo nothing.  With ``raise_on_failure`` a failed
    run raises ``quality.ChecksFailed``; otherwise ``ok`` tells the caller.
    """
    load_envelopes(warehouse, forecast_envelopes, places, loaded_at)
    objects = warehouse_objects(warehouse)
    tables = qualified(objects)
    evaluated: list[DataFrame] = []
    failed_layer = None
    failures: list = []
    for layer in LAYER_ORDER:
        specs = check_specs.where(F.col("layer") == layer)
        results = quality.evaluate(specs, tables).persist()
        evaluated.append(results)
        bad = results.where(~F.col("passed")).select("check_id", "check_name").collect()
        if bad:
            failed_layer = layer
            failures = [r.asDict() for r in bad]
            log.warning("daily run: layer %s failed %d check(s); later layers not evaluated", layer, len(bad))
            break
    totals = audit.warn_empty(audit.layer_totals(audit.layer_counts(objects)))
    checks = evaluated[0]
    for r in evaluated[1:]:
        checks = checks.unionByName(r)
    checks = checks.select("check_id", "layer", "table_name", "check_name", "value", "passed")
    if failures and raise_on_failure:
        raise quality.ChecksFailed(failures)
    return DailyRunResult(checks, failed_layer is None, failed_layer, totals)


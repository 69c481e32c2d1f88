"""Job runs over one data folder: each writes a fresh warehouse and returns a table of it.

Every function takes ``(spark, data_dir)``.  The warehouse goes to a new
folder under the session's checkpoint directory (``spark.checkpoint.dir``
on a cluster), so runs never collide and nothing machine-local is used.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veldcast.operators import audit, bronze, dashboard, dimension, envelopes, gold, history, silver
from veldcast.plans import catalog, extracts, jobs, recovery
from veldcast.plans.goldtables import DailyRefresh, GoldTables
from veldcast.plans.reports import DEFAULT_REPORT_DATE
from veldcast.plans.warehouse import Warehouse
from veldcast.session import new_run_dir, send_with_tasks
from veldcast.sources import fetch, landing, recorded
from veldcast.sources.tables import Inputs

send_with_tasks(__name__)
log = logging.getLogger(__name__)

DEFAULT_BACKFILL_DATE = dt.date(2026, 4, 1)


def fresh_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, "warehouse"))


def load_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    report = jobs.load_envelopes(fresh_warehouse(spark), i.forecast_envelopes, i.places)
    return report.warehouse.read("silver.weather_hourly")


def backfill_run(spark: SparkSession, data_dir: str, guard_threshold: int | None = None) -> DataFrame:
    i = Inputs(spark, data_dir)
    report = jobs.backfill_run(fresh_warehouse(spark), i.archive_responses, i.places, guard_threshold)
    return report.warehouse.read("silver.weather_daily").drop("loaded_at")


def history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    report = jobs.history_load(fresh_warehouse(spark), i.forecast_envelopes, i.archive_responses, i.places)
    return report.warehouse.read("silver.weather_daily").drop("loaded_at")


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole history, then rebuild the silver tables from bronze alone."""
    i = Inputs(spark, data_dir)
    warehouse = jobs.history_load(fresh_warehouse(spark), i.forecast_envelopes, i.archive_responses, i.places).warehouse
    jobs.rebuild_silver(warehouse)
    return warehouse.read("silver.weather_daily").drop("loaded_at")


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    result = jobs.daily_run(fresh_warehouse(spark), i.forecast_envelopes, i.places, i.check_specs)
    if not result.ok:
        log.warning("daily run failed at layer %s", result.failed_layer)
    return result.checks


def layer_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    wh = fresh_warehouse(spark)
    jobs.load_envelopes(wh, i.forecast_envelopes, i.places)
    catalog.register(spark, wh)
    catalog.register(spark, wh)
    return catalog.listing(spark)


def dashboard_export(spark: SparkSession, data_dir: str, as_of=DEFAULT_REPORT_DATE) -> DataFrame:
    i = Inputs(spark, data_dir)
    wh = fresh_warehouse(spark)
    jobs.load_envelopes(wh, i.forecast_envelopes, i.places)
    out = new_run_dir(spark, "dashboard")
    return dashboard_documents(wh, i.forecast_envelopes, as_of, out)


def dashboard_documents(wh: Warehouse, forecast: DataFrame, as_of, out_dir: str) -> DataFrame:
    """Write latest weather, province summary and run statistics; return the latest rows as written."""
    spark = wh.spark
    latest_path = f"{out_dir}/latest_weather"
    latest = dashboard.dashboard_latest(forecast, as_of)
    latest.write.mode("overwrite").options(**landing.JSON_OPTIONS).json(latest_path)
    written = spark.read.schema(latest.schema).options(**landing.JSON_OPTIONS).json(latest_path)
    provinces = dashboard.dashboard_provinces(written)
    provinces.coalesce(1).write.mode("overwrite").options(**landing.JSON_OPTIONS).json(f"{out_dir}/province_summary")
    objects = jobs.warehouse_objects(wh)
    stats = dashboard.run_statistics(
        as_of,
        written,
        objects["silver"]["dim_municipalities"],
        objects["silver"]["weather_daily"],
        objects["silver"]["weather_hourly"],
        objects["bronze"]["raw_weather_hourly"],
        objects["bronze"]["raw_weather_daily"],
    )
    stats.coalesce(1).write.mode("overwrite").options(**landing.JSON_OPTIONS).json(f"{out_dir}/pipeline_stats")
    return written


def landing_write(spark: SparkSession, data_dir: str) -> DataFrame:
    forecast = Inputs(spark, data_dir).forecast_envelopes
    out = landing.write_landing(forecast, new_run_dir(spark, "landing"))
    return landing.verify_landing(forecast, landing.read_landing(spark, out))


def landing_select(spark: SparkSession, data_dir: str, as_of=DEFAULT_REPORT_DATE) -> DataFrame:
    i = Inputs(spark, data_dir)
    return landing.select_files(i.forecast_envelopes, i.archive_responses, as_of)


def backfill_requests(spark: SparkSession, data_dir: str, as_of=DEFAULT_BACKFILL_DATE, days: int = 90) -> DataFrame:
    return fetch.backfill_requests(Inputs(spark, data_dir).places, as_of, days)


def sample_locations(spark: SparkSession, data_dir: str, n: int | None = 10) -> DataFrame:
    return fetch.sample_locations(Inputs(spark, data_dir).places, n)


def layer_totals_logged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layer totals of a fresh load, with a warning logged per empty table."""
    i = Inputs(spark, data_dir)
    wh = fresh_warehouse(spark)
    jobs.load_envelopes(wh, i.forecast_envelopes, i.places)
    totals = audit.layer_totals(audit.layer_counts(jobs.warehouse_objects(wh))).persist()
    audit.warn_empty(totals)
    return totals.select("layer", "tables", "total_rows", F.col("empty_tables"))


# ------------------------------------------------------------------ single tables


def dim_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the stored location dimension."""
    return jobs.seed(fresh_warehouse(spark), Inputs(spark, data_dir).places)


def _stored(spark: SparkSession, data_dir: str, table: str, rows: Callable[[DataFrame], DataFrame], archive: bool = False) -> DataFrame:
    """Write one table from the typed forecast (or archive) envelopes and return it as stored."""
    i, wh = Inputs(spark, data_dir), fresh_warehouse(spark)
    lookup = dimension.lookup_side(jobs.seed(wh, i.places))
    typed = jobs.archive_typed(i.archive_responses, lookup) if archive else envelopes.type_envelopes(i.forecast_envelopes, lookup)
    wh.insert_if_absent(table, rows(jobs.stage(spark, typed)))  # validated once, as in a full load
    return wh.read(table)


def bronze_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to the raw hourly table."""
    return _stored(spark, data_dir, "bronze.raw_weather_hourly", lambda t: bronze.bronze_hourly(envelopes.accepted(t)))


def bronze_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to the raw daily table."""
    return _stored(spark, data_dir, "bronze.raw_weather_daily", lambda t: bronze.bronze_daily(envelopes.accepted(t)))


def silver_daily_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert absent days into the typed daily table."""
    return _stored(spark, data_dir, "silver.weather_daily", lambda t: silver.silver_daily(t, keep=["landed_at"])).drop("loaded_at")


def reject_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected forecast envelopes to the quarantine table."""
    return _stored(spark, data_dir, "quarantine.rejected_envelopes", envelopes.quarantine_rows)


def archive_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected archive responses to the quarantine table."""
    return _stored(spark, data_dir, "quarantine.rejected_envelopes", envelopes.quarantine_rows, archive=True).drop("record_index")


# ------------------------------------------------------------------ stored warehouse


def stored_daily_report(spark: SparkSession, data_dir: str, report_date: dt.date | None = None) -> DataFrame:
    """Load once, then report on one date (by default the newest) from the stored silver tables."""
    i = Inputs(spark, data_dir)
    return daily_report(jobs.load_envelopes(fresh_warehouse(spark), i.forecast_envelopes, i.places).warehouse, report_date)


def daily_report(warehouse: Warehouse, report_date: dt.date | None = None) -> DataFrame:
    """The provinces on one date; reads only that date of the stored silver tables."""
    hourly, daily = warehouse.read("silver.weather_hourly"), warehouse.read("silver.weather_daily")
    return gold.province_report(hourly, daily, report_date or gold.latest_date(daily).collect()[0][0])


def warehouse_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole history, then count what each landing file would add if it were loaded again."""
    i = Inputs(spark, data_dir)
    report = jobs.history_load(fresh_warehouse(spark), i.forecast_envelopes, i.archive_responses, i.places)
    return audit.replay_audit(report.staged, report.warehouse.read)


def daily_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the forecasts landing day by landing day, with the gold tables brought up to date after each."""
    i, wh = Inputs(spark, data_dir), fresh_warehouse(spark)
    refresh = DailyRefresh(wh)
    refresh.load(envelopes.type_envelopes(i.forecast_envelopes, dimension.lookup_side(jobs.seed(wh, i.places))))
    return refresh.report()


def warehouse_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the forecasts in landing order, then list every version of the province report from the stored log."""
    i = Inputs(spark, data_dir)
    loaded = jobs.load_envelopes(fresh_warehouse(spark), i.forecast_envelopes, i.places, order_prefix=["landed_at"])
    return history.province_versions(loaded.warehouse.read_log("silver.weather_hourly"))


def province_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole history, store a temperature summary per province and day, and answer each month from those."""
    i = Inputs(spark, data_dir)
    loaded = jobs.history_load(fresh_warehouse(spark), i.forecast_envelopes, i.archive_responses, i.places)
    tables = GoldTables(loaded.warehouse, ["temperature_sketches"])
    tables.refresh(loaded.dates)
    return gold.monthly_percentiles(tables.read("temperature_sketches"))


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the forecasts, then recover quarantined ones by their coordinates."""
    i = Inputs(spark, data_dir)
    report = jobs.load_envelopes(fresh_warehouse(spark), i.forecast_envelopes, i.places)
    return recovery.recover_quarantined(report.warehouse, i.forecast_envelopes)


# ------------------------------------------------------------------ extracts

# A recorded service needs no pauses.
NO_PAUSES = fetch.FetchPolicy(pacing_s=0.0)


def _no_sleep(seconds: float) -> None:
    pass


def extract_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every recorded run, land the answers, load them and return silver daily."""
    i = Inputs(spark, data_dir)
    requests = recorded.recorded_requests(i.places, i.service_replies)
    report = extracts.extract_and_load(
        fresh_warehouse(spark), i.places, requests, recorded.recorded_transport, NO_PAUSES, sleep=_no_sleep
    )
    return report.warehouse.read("silver.weather_daily").drop("loaded_at")


def _landed_run(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    requests = recorded.recorded_requests(i.places, i.service_replies.where(F.col("run_kind") == kind))
    _, landed = extracts.fetch_and_land(requests, recorded.recorded_transport, NO_PAUSES, sleep=_no_sleep)
    return fetch.read_landed(spark, landed)


def fetch_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and land the recorded daily forecast runs."""
    return _landed_run(spark, data_dir, "forecast")


def fetch_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and land the recorded archive runs."""
    return _landed_run(spark, data_dir, "archive")


def landing_array_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landing files that hold one JSON array each; report per file."""
    i = Inputs(spark, data_dir)
    return extracts.load_documents(fresh_warehouse(spark), i.landing_documents, i.places).files

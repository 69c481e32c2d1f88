"""Reports over one data folder of landed tables.

Each function takes ``(spark, data_dir)`` - ``data_dir`` holds the landed
tables as ``<name>.parquet`` - builds the layers it needs lazily through
``WeatherModel`` and returns a DataFrame.  At most scratch copies are written;
the batch jobs in ``plans.jobs`` persist the same layers.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veldcast.operators import audit, dashboard, dimension, fetchlog, gold, history, matching, quality, silver, storms
from veldcast.operators.envelopes import accepted
from veldcast.plans.model import WeatherModel
from veldcast.session import checkpoint_root
from veldcast.sources import archive, recorded
from veldcast.sources.tables import Inputs

log = logging.getLogger(__name__)

DEFAULT_REPORT_DATE = dt.date(2026, 6, 29)

# Coverage expectations for the location list: its provinces and place types.
EXPECTED_PROVINCES = 9
ALLOWED_PROVINCES = [
    "Umzanto",
    "Tholeni",
    "Kwamasi Coast",
    "Boraleng",
    "Ntabazwe",
    "Rietvlakte",
    "Mokgadi",
    "Sefateng",
    "Ilangeni",
]
ALLOWED_TYPES = ["Metropolitan", "District", "Local"]


# ------------------------------------------------------------------ dimension


def dim_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    return WeatherModel(spark, data_dir).dim


def unknown_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    m = WeatherModel(spark, data_dir)
    return dimension.unknown_locations(m.inputs.forecast_envelopes, m.dim)


def location_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    m = WeatherModel(spark, data_dir)
    return matching.location_suggestions(m.inputs.forecast_envelopes, m.dim)


def nearest_location(spark: SparkSession, data_dir: str) -> DataFrame:
    m = WeatherModel(spark, data_dir)
    return matching.nearest_location(m.inputs.forecast_envelopes, m.dim)


def location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    m = WeatherModel(spark, data_dir)
    columns = ["municipality", "province", "type", "lat", "lon", "fetched_at", "source_file", "record_index", "request_id"]
    landed = m.inputs.forecast_envelopes.select(*columns).unionByName(m.inputs.archive_responses.select(*columns))
    return history.location_versions(landed, m.dim)


def check_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    m = WeatherModel(spark, data_dir)
    return dimension.check_coverage(m.dim, EXPECTED_PROVINCES, ALLOWED_PROVINCES, ALLOWED_TYPES)


# ------------------------------------------------------------------ envelopes


def reject_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return WeatherModel(spark, data_dir).quarantine


def archive_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    m = WeatherModel(spark, data_dir)
    q = m.archive_typed.where(F.col("reject_reason").isNotNull())
    return q.groupBy("request_id").agg(
        *[F.min(c).alias(c) for c in ["source_file", "municipality", "province", "reject_reason"]]
    )


def landing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.landing_scan(Inputs(spark, data_dir).archive_responses)


def bronze_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return WeatherModel(spark, data_dir).bronze_hourly


def bronze_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return WeatherModel(spark, data_dir).bronze_daily


def silver_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return WeatherModel(spark, data_dir).hourly


def silver_daily_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    return WeatherModel(spark, data_dir).daily.drop("loaded_at")


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.load_summary(WeatherModel(spark, data_dir).forecast_typed)


# ------------------------------------------------------------------ gold


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return WeatherModel(spark, data_dir).daily_summary


def province_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return WeatherModel(spark, data_dir).province_summary


def city_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return WeatherModel(spark, data_dir).city_comparison


def hottest_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return WeatherModel(spark, data_dir).hottest_municipalities


def rainiest_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return WeatherModel(spark, data_dir).rainiest_municipalities


def weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return WeatherModel(spark, data_dir).weekly_trends


def weekly_trends_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.latest_rows_per_series(WeatherModel(spark, data_dir).weekly_trends)


def province_for_date(spark: SparkSession, data_dir: str, date=DEFAULT_REPORT_DATE) -> DataFrame:
    return gold.province_for_date(WeatherModel(spark, data_dir).province_summary, date)


def latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.latest_date(WeatherModel(spark, data_dir).daily)


def _newest_date(m: WeatherModel):
    return gold.latest_date(m.daily).collect()[0][0]


def latest_province_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    m = WeatherModel(spark, data_dir)
    newest = _newest_date(m)
    if newest is None:
        return gold.province_for_date(m.province_summary, dt.date(1, 1, 1)).limit(0)
    return gold.province_for_date(m.province_summary, newest)


def top10_hottest_latest(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    m = WeatherModel(spark, data_dir)
    newest = _newest_date(m)
    day = m.daily.where(F.col("weather_date") == F.lit(newest).cast("date"))
    return gold.hottest_municipalities(day).where(F.col("temp_rank") <= k)


def top_hottest_per_province(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return gold.top_hottest_per_province(WeatherModel(spark, data_dir).city_comparison, k)


def approx_province_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.approx_province_locations(WeatherModel(spark, data_dir).hourly)


# ------------------------------------------------------------------ history


def history_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.daily_summary(WeatherModel(spark, data_dir).history_hourly)


def ignored_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    m = WeatherModel(spark, data_dir)
    return audit.ignored_updates(silver.hourly_candidates(m.history_typed))


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return audit.late_files(i.forecast_envelopes, i.archive_responses)


def late_file_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours that late landing files lost to rows landed earlier, with both temperatures."""
    m = WeatherModel(spark, data_dir)
    late = audit.late_files(m.inputs.forecast_envelopes, m.inputs.archive_responses)
    return audit.late_file_losses(silver.hourly_candidates(m.history_typed), late)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily forecasts against the archived weather, per province and days ahead."""
    m = WeatherModel(spark, data_dir)
    return audit.forecast_accuracy(silver.daily_candidates(m.forecast_typed), silver.daily_candidates(m.archive_typed))


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every location's runs of days without rain, over archive and forecasts together."""
    return gold.dry_spells(WeatherModel(spark, data_dir).history_daily)


def location_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    m = WeatherModel(spark, data_dir)
    return audit.location_day_gaps(m.daily, m.dim)


def province_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and day, hourly readings present against 24 per reporting location."""
    return audit.province_day_completeness(WeatherModel(spark, data_dir).hourly)


def silent_locations(spark: SparkSession, data_dir: str, as_of=DEFAULT_REPORT_DATE, days: int = 3) -> DataFrame:
    m = WeatherModel(spark, data_dir)
    return audit.silent_locations(m.forecast_typed, m.dim, as_of, days)


def backfill_guard(spark: SparkSession, data_dir: str, threshold: int = 257) -> DataFrame:
    m = WeatherModel(spark, data_dir)
    from veldcast.operators import bronze

    return audit.backfill_guard(bronze.bronze_daily(accepted(m.archive_typed)), threshold)


# ------------------------------------------------------------------ checks


def check_suite(spark: SparkSession, data_dir: str, raise_on_failure: bool = False) -> DataFrame:
    """Evaluate all checks, then pass the results through the gate: a failure is raised, or else logged."""
    m = WeatherModel(spark, data_dir).stored()
    checkpoint_root(spark)
    results = quality.evaluate(m.inputs.check_specs, m.tables()).checkpoint()
    try:
        quality.gate(results)
    except quality.ChecksFailed as failed:
        if raise_on_failure:
            raise
        log.warning("check suite: %s", failed)
    return results


def _checks_of(spark, data_dir, metrics, columns):
    m = WeatherModel(spark, data_dir).stored()
    specs = m.inputs.check_specs.where(F.col("metric").isin(metrics))
    results = quality.evaluate(specs, m.tables())
    return results.join(specs.select("check_id", "column_name", "fail_condition", "key_columns"), "check_id").select(
        *columns
    )


def reading_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reading_anomalies(WeatherModel(spark, data_dir).history_hourly)


def storm_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    m = WeatherModel(spark, data_dir)
    return storms.storm_tracks(m.history_hourly, m.dim)


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checks_of(spark, data_dir, ["row_count"], ["check_id", "table_name", "check_name", "value", "passed"])


def check_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checks_of(spark, data_dir, ["missing_count"], ["check_id", "table_name", "column_name", "value", "passed"])


def check_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checks_of(
        spark, data_dir, ["min", "max"], ["check_id", "table_name", "column_name", "metric", "value", "passed"]
    )


def check_failed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checks_of(
        spark, data_dir, ["failed_rows"], ["check_id", "table_name", "fail_condition", "value", "passed"]
    )


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checks_of(
        spark, data_dir, ["duplicate_count"], ["check_id", "table_name", "key_columns", "value", "passed"]
    )


def failed_rows_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    m = WeatherModel(spark, data_dir).stored()
    cols = ["municipality_id", "weather_date", "temperature_max_c", "temperature_min_c"]
    out = quality.failed_rows_detail(m.inputs.check_specs, m.tables(), cols)
    if out is None:
        return m.daily.select(F.lit(None).cast("int").alias("check_id"), *cols).limit(0)
    return out


# ------------------------------------------------------------------ verification


def _layer_objects(m: WeatherModel) -> dict:
    return {
        "bronze": {"raw_weather_hourly": m.bronze_hourly, "raw_weather_daily": m.bronze_daily},
        "silver": {"dim_municipalities": m.dim, "weather_hourly": m.hourly, "weather_daily": m.daily},
        "gold": {
            "daily_summary": m.daily_summary,
            "province_summary": m.province_summary,
            "hottest_municipalities": m.hottest_municipalities,
            "rainiest_municipalities": m.rainiest_municipalities,
            "weekly_trends": m.weekly_trends,
            "city_comparison": m.city_comparison,
        },
    }


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.layer_counts(_layer_objects(WeatherModel(spark, data_dir).stored()))


def layer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.layer_totals(layer_counts(spark, data_dir))


# ------------------------------------------------------------------ fetch log


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetchlog.fetch_outcomes(Inputs(spark, data_dir).fetch_attempts)


def fetch_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return fetchlog.run_health(recorded.recorded_requests(i.places, i.service_replies, fetchlog.ATTEMPTS))


def extraction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetchlog.extraction_summary(fetch_outcomes(spark, data_dir))


# ------------------------------------------------------------------ dashboard


def dashboard_latest(spark: SparkSession, data_dir: str, as_of=DEFAULT_REPORT_DATE) -> DataFrame:
    return dashboard.dashboard_latest(Inputs(spark, data_dir).forecast_envelopes, as_of)


def dashboard_provinces(spark: SparkSession, data_dir: str, as_of=DEFAULT_REPORT_DATE) -> DataFrame:
    return dashboard.dashboard_provinces(dashboard_latest(spark, data_dir, as_of))


def run_statistics(spark: SparkSession, data_dir: str, as_of=DEFAULT_REPORT_DATE) -> DataFrame:
    m = WeatherModel(spark, data_dir)
    latest = dashboard.dashboard_latest(m.inputs.forecast_envelopes, as_of)
    return dashboard.run_statistics(as_of, latest, m.dim, m.daily, m.hourly, m.bronze_hourly, m.bronze_daily)

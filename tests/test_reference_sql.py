"""Spark reports against the DuckDB reference SQL, on the landed test tables."""

import decimal

import duckdb
import pytest

from veldcast.plans import reference_sql as ref
from veldcast.plans import reports, runs, streams

TABLES = ["places", "forecast_envelopes", "archive_responses", "fetch_attempts", "check_specs", "service_replies", "landing_documents"]

CASES = [
    ("dim_seed", ref.DIM_SEED_REFERENCE_SQL),
    ("reject_records", ref.REJECT_RECORDS_REFERENCE_SQL),
    ("silver_hourly", ref.SILVER_HOURLY_REFERENCE_SQL),
    ("silver_daily_insert", ref.SILVER_DAILY_REFERENCE_SQL),
    ("daily_summary", ref.DAILY_SUMMARY_REFERENCE_SQL),
    ("province_summary", ref.PROVINCE_SUMMARY_REFERENCE_SQL),
    ("hottest_municipalities", ref.HOTTEST_MUNICIPALITIES_REFERENCE_SQL),
    ("rainiest_municipalities", ref.RAINIEST_MUNICIPALITIES_REFERENCE_SQL),
    ("weekly_trends", ref.WEEKLY_TRENDS_REFERENCE_SQL),
    ("city_comparison", ref.CITY_COMPARISON_REFERENCE_SQL),
    ("latest_date", ref.LATEST_DATE_REFERENCE_SQL),
    ("unknown_locations", ref.UNKNOWN_LOCATIONS_REFERENCE_SQL),
    ("load_summary", ref.LOAD_SUMMARY_REFERENCE_SQL),
    ("fetch_outcomes", ref.FETCH_OUTCOMES_REFERENCE_SQL),
    ("extraction_summary", ref.EXTRACTION_SUMMARY_REFERENCE_SQL),
    ("late_files", ref.LATE_FILES_REFERENCE_SQL),
    ("location_day_gaps", ref.LOCATION_DAY_GAPS_REFERENCE_SQL),
    ("province_for_date", ref.PROVINCE_FOR_DATE_REFERENCE_SQL),
    ("latest_province_summary", ref.LATEST_PROVINCE_SUMMARY_REFERENCE_SQL),
    ("top10_hottest_latest", ref.TOP10_HOTTEST_LATEST_REFERENCE_SQL),
    ("top_hottest_per_province", ref.TOP_HOTTEST_PER_PROVINCE_REFERENCE_SQL),
    ("weekly_trends_latest", ref.WEEKLY_TRENDS_LATEST_REFERENCE_SQL),
    ("check_coverage", ref.CHECK_COVERAGE_REFERENCE_SQL),
    ("silent_locations", ref.SILENT_LOCATIONS_REFERENCE_SQL),
    ("landing_scan", ref.LANDING_SCAN_REFERENCE_SQL),
    ("archive_rejects", ref.ARCHIVE_REJECTS_REFERENCE_SQL),
    ("backfill_guard", ref.BACKFILL_GUARD_REFERENCE_SQL),
    ("history_daily_summary", ref.HISTORY_DAILY_SUMMARY_REFERENCE_SQL),
    ("ignored_updates", ref.IGNORED_UPDATES_REFERENCE_SQL),
    ("dashboard_latest", ref.DASHBOARD_LATEST_REFERENCE_SQL),
    ("dashboard_provinces", ref.DASHBOARD_PROVINCES_REFERENCE_SQL),
    ("layer_counts", ref.LAYER_COUNTS_REFERENCE_SQL),
    ("bronze_hourly", ref.BRONZE_HOURLY_REFERENCE_SQL),
    ("bronze_daily", ref.BRONZE_DAILY_REFERENCE_SQL),
    ("province_day_completeness", ref.PROVINCE_DAY_COMPLETENESS_REFERENCE_SQL),
    ("dry_spells", ref.DRY_SPELLS_REFERENCE_SQL),
    ("late_file_losses", ref.LATE_FILE_LOSSES_REFERENCE_SQL),
    ("fetch_run_health", ref.FETCH_RUN_HEALTH_REFERENCE_SQL),
    ("reading_anomalies", ref.READING_ANOMALIES_REFERENCE_SQL),
    ("storm_tracks", ref.STORM_TRACKS_REFERENCE_SQL),
    ("location_history", ref.LOCATION_HISTORY_REFERENCE_SQL),
    ("nearest_location", ref.NEAREST_LOCATION_REFERENCE_SQL),
    ("forecast_accuracy", ref.FORECAST_ACCURACY_REFERENCE_SQL),
]

# Jobs that write the warehouse; compared on the silver table they leave behind.
RUN_CASES = [
    ("backfill_run", ref.BACKFILL_RUN_REFERENCE_SQL),
    ("history_load", ref.HISTORY_LOAD_REFERENCE_SQL),
    ("extract_and_load", ref.EXTRACT_AND_LOAD_REFERENCE_SQL),
    ("landing_array_load", ref.LANDING_ARRAY_LOAD_REFERENCE_SQL),
    ("warehouse_as_of", ref.WAREHOUSE_AS_OF_REFERENCE_SQL),
    ("stored_daily_report", ref.STORED_DAILY_REPORT_REFERENCE_SQL),
    ("silver_daily_insert", ref.SILVER_DAILY_REFERENCE_SQL),
    ("reject_records", ref.REJECT_RECORDS_REFERENCE_SQL),
    ("archive_rejects", ref.ARCHIVE_REJECTS_REFERENCE_SQL),
    ("bronze_hourly", ref.BRONZE_HOURLY_REFERENCE_SQL),
]

# Streams, compared on their final result.
STREAM_CASES = [
    ("streaming_heat_alerts", ref.STREAMING_HEAT_ALERTS_REFERENCE_SQL),
    ("streaming_missing_landings", ref.STREAMING_MISSING_LANDINGS_REFERENCE_SQL),
]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, test_data_dir):
    return f"{test_data_dir}/{request.param}"


def _compare(df, rel):
    expected = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=repr)
    got = sorted((tuple(_norm(v) for v in r) for r in df.select(*rel.columns).collect()), key=repr)
    assert len(got) == len(expected)
    assert got == expected


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference(spark, folder, name, sql):
    _compare(getattr(reports, name)(spark, folder), _duck(folder).sql(sql))


@pytest.mark.parametrize("name,sql", RUN_CASES, ids=[c[0] for c in RUN_CASES])
def test_job_matches_reference(spark, folder, name, sql):
    _compare(getattr(runs, name)(spark, folder), _duck(folder).sql(sql))


@pytest.mark.parametrize("name,sql", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_stream_matches_reference(spark, folder, name, sql):
    _compare(getattr(streams, name)(spark, folder), _duck(folder).sql(sql))


def test_daily_refresh_matches_reference(spark, test_data_dir, tmp_path):
    """On the files of ten landing days, for each day is a load of its own."""
    for table in TABLES:
        rows = spark.read.parquet(f"{test_data_dir}/sf0.01/{table}.parquet")
        if table == "forecast_envelopes":
            rows = rows.where("landed_at >= '2026-06-10' AND landed_at < '2026-06-20'")
        rows.coalesce(1).write.parquet(f"{tmp_path}/{table}.parquet")
    con = duckdb.connect()
    for table in TABLES:
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tmp_path}/{table}.parquet/*.parquet')")
    _compare(runs.daily_gold_refresh(spark, str(tmp_path)), con.sql(ref.DAILY_GOLD_REFRESH_REFERENCE_SQL))

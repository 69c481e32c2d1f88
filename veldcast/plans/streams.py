"""Streaming runs over one data folder, each with a fresh warehouse and checkpoint.

The landed table itself is the stream's source, be it one file or a folder
of part files; the jobs accept any landing folder of JSON Lines or Parquet
files just the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veldcast.operators import heat
from veldcast.plans.goldtables import GoldTables
from veldcast.plans.runs import fresh_warehouse
from veldcast.session import new_run_dir
from veldcast.sources.tables import Inputs
from veldcast.streaming import fetchlog as fetchlog_stream
from veldcast.streaming import ingest as ingest_stream
from veldcast.streaming import keyed


def _source(data_dir: str, table: str) -> ingest_stream.StreamSource:
    # a stream can't start from the path of a single file, but from a pattern that only it or its folder meets
    return ingest_stream.StreamSource(f"{data_dir}/{table}.parque[t]", "parquet")


def _ingest(spark: SparkSession, data_dir: str, with_summary: bool):
    wh = fresh_warehouse(spark)
    tables = GoldTables(wh, ["daily_summary"]) if with_summary else None
    ingest_stream.ingest(
        spark,
        _source(data_dir, "forecast_envelopes"),
        wh,
        new_run_dir(spark, "ingest-checkpoint"),
        Inputs(spark, data_dir).places,
        gold_tables=tables,
    )
    return wh, tables


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, _ = _ingest(spark, data_dir, with_summary=False)
    return wh.read("silver.weather_hourly")


def streaming_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, _ = _ingest(spark, data_dir, with_summary=False)
    return wh.read("quarantine.rejected_envelopes")


def streaming_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, tables = _ingest(spark, data_dir, with_summary=True)
    return tables.read("daily_summary")


def streaming_extraction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    view = fetchlog_stream.ExtractionSummaryView(spark, new_run_dir(spark, "fetch-summary"))
    fetchlog_stream.summarise_stream(
        spark, _source(data_dir, "fetch_attempts"), view, new_run_dir(spark, "fetch-checkpoint")
    )
    return view.read()


def streaming_missing_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "missing-landings")
    landings = [_source(data_dir, table) for table in ("forecast_envelopes", "archive_responses")]
    keyed.match_landings(spark, root, _source(data_dir, "fetch_attempts"), landings)
    return keyed.missing_landings(spark, root)


def streaming_heat_alerts(spark: SparkSession, data_dir: str, threshold_c: float = heat.THRESHOLD_C, min_days: int = heat.MIN_DAYS) -> DataFrame:
    wh, _ = _ingest(spark, data_dir, with_summary=False)
    root = new_run_dir(spark, "heat-alerts")
    keyed.follow_hot_days(spark, root, wh, threshold_c)
    return keyed.heat_alerts(spark, root, wh.read("silver.dim_municipalities"), min_days)

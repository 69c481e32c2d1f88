"""Physical plans: pruned scans, a broadcast lookup, no Python evaluation, pruned partitions."""

import datetime as dt
import itertools

import pytest
from envelope_rows import envelope, envelopes_df, place, places_df
from pyspark.sql import functions as F

from veldcast.operators import envelopes, gold, silver
from veldcast.plans import jobs, reports
from veldcast.plans.warehouse import Warehouse
from veldcast.schemas import CHECK_SPECS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_summary_plan(spark, sf001):
    plan = _plan(reports.daily_summary(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "generationtime_ms" not in plan
    assert "timezone_abbreviation" not in plan


def test_reports_stay_on_the_jvm(spark, sf001):
    for name in ["province_summary", "city_comparison", "weekly_trends", "check_suite", "dashboard_latest"]:
        plan = _plan(getattr(reports, name)(spark, sf001))
        assert "EvalPython" not in plan, name


def test_date_filter_prunes_warehouse_partitions(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    jobs.load_envelopes(wh, envelopes_df(spark, [envelope(1)]), places_df(spark, [place(0)]))
    day = dt.date(2026, 6, 23)
    summary = gold.province_summary(wh.read("silver.weather_hourly")).where(F.col("weather_date") == F.lit(day))
    plan = _plan(summary)
    assert "PartitionFilters: [isnotnull(weather_date" in plan
    assert summary.count() == 1


def test_validation_runs_once(spark, sf001):
    plan = _plan(reports.daily_summary(spark, sf001))
    assert plan.count("try_cast(slice(data") <= 20


def test_hours_are_shuffled_once_and_as_arrays(spark):
    dim = spark.createDataFrame([("Tshwane", "Gauteng", 1)], "municipality string, province string, municipality_id int")
    typed = envelopes.type_envelopes(envelopes_df(spark, [envelope(1)]), F.broadcast(dim))
    plan = _plan(silver.silver_hourly(typed, shares=1))
    assert plan.count("Exchange hashpartitioning") == 1
    below = plan[plan.index("Exchange hashpartitioning") :]
    assert "posexplode" not in below  # one row per hour only after the shuffle


@pytest.mark.parametrize("report", ["layer_counts", "check_row_count", "check_missing"])
def test_reports_over_many_layers_validate_envelopes_once(spark, scratch, report):
    envelopes_df(spark, [envelope(1)]).write.parquet(f"{scratch}/forecast_envelopes.parquet")
    places_df(spark, [place(0)]).write.parquet(f"{scratch}/places.parquet")
    specs = [
        (n, "silver", f"silver.{table}", metric, metric, "municipality_id", "=", 0.0, None, None)
        for n, (table, metric) in enumerate(itertools.product(["weather_hourly", "weather_daily"], ["row_count", "missing_count"]))
    ]
    spark.createDataFrame(specs, CHECK_SPECS).write.parquet(f"{scratch}/check_specs.parquet")
    found = getattr(reports, report)(spark, scratch)
    assert "forecast_envelopes.parquet" not in _plan(found)
    assert found.count() == (11 if report == "layer_counts" else 2)

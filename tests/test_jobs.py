"""Warehouse jobs: idempotent loads, quarantine accounting, guard, catalog, landing files."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from envelope_rows import archive_df, envelope, envelopes_df, one_day_hourly, place, places_df
from pyspark.sql import functions as F

from veldcast.plans import catalog, jobs
from veldcast.plans.warehouse import Warehouse
from veldcast.sources import landing
from veldcast.sources.tables import Inputs

TABLES = [
    "bronze.raw_weather_hourly",
    "bronze.raw_weather_daily",
    "silver.dim_municipalities",
    "silver.weather_hourly",
    "silver.weather_daily",
    "quarantine.rejected_envelopes",
]


def _counts(wh):
    return {t: wh.read(t).count() for t in TABLES}


def test_replay_adds_nothing(spark, sf001, scratch):
    i = Inputs(spark, sf001)
    wh = Warehouse(spark, f"{scratch}/wh")
    first = jobs.load_envelopes(wh, i.forecast_envelopes, i.places)
    before = _counts(wh)
    assert before["silver.weather_hourly"] > 0
    jobs.load_envelopes(wh, i.forecast_envelopes, i.places)
    assert _counts(wh) == before
    distinct = i.forecast_envelopes.select("request_id").distinct().count()
    assert first.loaded + first.failed == distinct
    assert before["quarantine.rejected_envelopes"] == first.failed


def test_rerun_after_partial_load_converges(spark, sf001, scratch):
    i = Inputs(spark, sf001)
    full = Warehouse(spark, f"{scratch}/full")
    jobs.load_envelopes(full, i.forecast_envelopes, i.places, loaded_at=dt.datetime(2026, 7, 1))
    partial = Warehouse(spark, f"{scratch}/partial")
    half = i.forecast_envelopes.where(F.col("source_file") < "landing/forecast/2026-05-15")
    jobs.load_envelopes(partial, half, i.places, loaded_at=dt.datetime(2026, 7, 1))
    jobs.load_envelopes(partial, i.forecast_envelopes, i.places, loaded_at=dt.datetime(2026, 7, 1))
    for t in ["silver.weather_daily", "bronze.raw_weather_daily"]:
        a, b = full.read(t).drop("loaded_at"), partial.read(t).drop("loaded_at")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_silver_is_rebuilt_from_bronze_whatever_it_held(spark, odd, scratch):
    i = Inputs(spark, odd)
    wh = Warehouse(spark, f"{scratch}/wh")
    jobs.history_load(wh, i.forecast_envelopes, i.archive_responses, i.places)
    tables = ["silver.weather_hourly", "silver.weather_daily"]
    loaded = {t: sorted(map(str, wh.read(t).drop("loaded_at").collect())) for t in tables}
    assert all(loaded.values())
    # damage made up for the test: one table loses most rows, the other gets a day that no fetch has
    hours, days = (wh.read_log(t) for t in tables)
    wh.replace({tables[0]: hours.limit(3), tables[1]: days.withColumn("weather_date", F.lit("1999-01-01").cast("date"))})
    for _ in range(2):
        jobs.rebuild_silver(wh)
        reopened = Warehouse(spark, f"{scratch}/wh")
        assert {t: sorted(map(str, reopened.read(t).drop("loaded_at").collect())) for t in tables} == loaded


def test_stored_rows_win_over_later_loads(spark, scratch):
    places = places_df(spark, [place(0)])
    wh = Warehouse(spark, f"{scratch}/wh")
    jobs.load_envelopes(wh, envelopes_df(spark, [envelope(1)]), places)
    newer = one_day_hourly()
    newer["temperature_2m"] = [50.0] * 24
    later = envelope(2, fetched_at=dt.datetime(2026, 6, 23, 13), hourly=newer, source_file="b")
    jobs.load_envelopes(wh, envelopes_df(spark, [later]), places)
    temps = {r["temperature_c"] for r in wh.read("silver.weather_hourly").collect()}
    assert max(temps) < 50
    assert wh.read("bronze.raw_weather_hourly").count() == 2


def test_dimension_ids_stable_when_list_grows(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    jobs.seed(wh, places_df(spark, [place(5, name="B"), place(9, name="A"), place(12, name="B")]))
    jobs.seed(wh, places_df(spark, [place(5, name="B"), place(9, name="A"), place(1, name="C"), place(20, name="D")]))
    ids = {r["municipality"]: r["municipality_id"] for r in wh.read("silver.dim_municipalities").collect()}
    assert ids["B"] == 1 and ids["A"] == 2
    assert sorted([ids["C"], ids["D"]]) == [3, 4] and ids["C"] == 3


def test_backfill_guard_and_bad_bodies(spark, scratch):
    places = places_df(spark, [place(0)])
    good = envelope(10)
    import json

    body = json.dumps(good["data"])
    rows = [
        {**{k: v for k, v in good.items() if k != "data"}, "request_id": 10, "start_date": "2026-06-16",
         "end_date": "2026-06-23", "body": body},
        {**{k: v for k, v in good.items() if k != "data"}, "request_id": 11, "source_file": "x", "body": body[:500]},
        {**{k: v for k, v in good.items() if k != "data"}, "request_id": 12, "source_file": "y",
         "body": body.replace("[9.0,", '["n/a",', 1)},
    ]
    wh = Warehouse(spark, f"{scratch}/wh")
    report = jobs.backfill_run(wh, archive_df(spark, rows), places)
    assert report.loaded == 1 and report.failed == 2
    assert wh.read("silver.weather_daily").count() == 1
    again = jobs.backfill_run(wh, archive_df(spark, rows), places, guard_threshold=0)
    assert again.skipped


def test_daily_run_stops_at_first_failing_layer(spark, sf001, scratch):
    i = Inputs(spark, sf001)
    result = jobs.daily_run(Warehouse(spark, f"{scratch}/wh"), i.forecast_envelopes, i.places, i.check_specs)
    layers = {r["layer"] for r in result.checks.collect()}
    assert not result.ok
    assert result.failed_layer in layers
    assert "gold" not in layers or result.failed_layer == "gold"


def test_catalog_registration_is_repeatable(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    jobs.load_envelopes(wh, envelopes_df(spark, [envelope(1)]), places_df(spark, [place(0)]))
    catalog.register(spark, wh)
    catalog.register(spark, wh)
    rows = {(r["namespace"], r["name"]): (r["kind"], r["row_count"]) for r in catalog.listing(spark).collect()}
    assert len(rows) == 11
    assert rows[("silver", "weather_hourly")] == ("table", 24)
    assert rows[("gold", "daily_summary")] == ("view", 1)
    assert spark.sql("SELECT avg_temp_c FROM gold.daily_summary").collect()[0][0] == Decimal("17.25")


def test_landing_round_trip(spark, sf001, scratch):
    fe = Inputs(spark, sf001).forecast_envelopes
    out = landing.write_landing(fe, f"{scratch}/landing")
    result = landing.verify_landing(fe, landing.read_landing(spark, out)).collect()
    assert all(r["read_back_equal"] for r in result)
    assert sum(r["records"] for r in result) == fe.select("request_id").distinct().count()
    assert len(os.listdir(out)) >= len(result)


def test_landing_shuffles_long_rows_once(spark):
    placed = landing.placed_by_file(envelopes_df(spark, [envelope(1)]))
    assert placed._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_landing_check_sees_every_change(spark, scratch):
    landed = envelopes_df(spark, [envelope(1), envelope(1), envelope(2)])
    out = landing.write_landing(landed, f"{scratch}/landing")
    back = landing.read_landing(spark, out)
    (row,) = landing.verify_landing(landed, back).collect()
    assert row["records"] == 2 and row["read_back_equal"]
    times = F.col("data.hourly.time")
    changes = {
        "landed_at": F.col("landed_at") + F.expr("INTERVAL 0.000001 SECOND"),
        "lat": F.lit(None).cast("double"),
        "data": F.col("data").withField("hourly.time", F.reverse(times)),
    }
    for column, change in changes.items():
        (row,) = landing.verify_landing(landed, back.withColumn(column, change)).collect()
        assert not row["read_back_equal"], column
    (row,) = landing.verify_landing(landed, back.where("request_id = 1")).collect()
    assert row["records"] == 2 and not row["read_back_equal"]

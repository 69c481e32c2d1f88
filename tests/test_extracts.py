"""From service answers and landing files to stored tables, on invented rows."""

import datetime as dt
import json

import pytest
from envelope_rows import envelope, envelopes_df, one_day_daily, one_day_hourly, place, places_df
from veldcast.operators import audit, envelopes
from veldcast.plans import jobs, recovery, runs
from veldcast.plans.warehouse import Warehouse
from veldcast.schemas import INPUT_SCHEMAS
from veldcast.sources import fetch

DAY = "2026-06-23"


def _body(**changes):
    return {"elevation": 1339.0, "hourly": one_day_hourly(DAY), "daily": one_day_daily(DAY)} | changes


def test_archive_requests_wait_longer():
    seen = []

    def transport(params, timeout, row):
        seen.append(timeout)
        return "{}"

    row = {"lat": 1.0, "lon": 2.0}
    fetch.fetch_one(dict(row), transport, fetch.FetchPolicy(), lambda s: None)
    fetch.fetch_one(row | {"start_date": DAY, "end_date": DAY}, transport, fetch.FetchPolicy(), lambda s: None)
    assert seen == [30.0, 60.0]


def test_misnamed_envelopes_are_recovered_and_replays_add_nothing(spark, scratch):
    places = places_df(spark, [place(0), place(1, name="Mbombela", lat=-25.47, lon=30.97), place(2, name="Twin", lat=-25.47, lon=30.97)])
    early, late = dt.datetime(2026, 6, 23, 5), dt.datetime(2026, 6, 23, 7)
    forecast = envelopes_df(
        spark,
        [
            envelope(1, fetched_at=late),
            envelope(2, municipality="TSHWANE", fetched_at=early),  # all its hours are stored
            envelope(3, municipality=None, hourly=one_day_hourly("2026-06-24"), daily=one_day_daily("2026-06-24")),
            envelope(4, municipality="Unknown", lat=-25.47, lon=30.97),  # two locations lie there
            envelope(5, municipality="Tshwane ", data=False),  # has another fault
        ],
    )
    wh = Warehouse(spark, f"{scratch}/wh")
    report = jobs.load_envelopes(wh, forecast, places)
    found = {r["request_id"]: r for r in recovery.recover_quarantined(wh, forecast).collect()}
    assert set(found) == {2, 3}
    assert (found[2]["hourly_rows_added"], found[2]["daily_rows_added"]) == (0, 0)
    assert (found[3]["hourly_rows_added"], found[3]["daily_rows_added"]) == (24, 1)
    assert found[3]["landed_municipality"] is None and found[3]["municipality"] == "Tshwane"
    assert {r["request_id"] for r in wh.read("quarantine.rejected_envelopes").collect()} == {4, 5}
    assert wh.read("silver.weather_hourly").count() == 48

    loaded = envelopes.accepted(report.staged)
    assert all(r["silver_hourly_added"] == r["bronze_daily_added"] == 0 for r in audit.replay_audit(loaded, wh.read).collect())
    empty = Warehouse(spark, f"{scratch}/empty")
    missing = audit.replay_audit(loaded, empty.read).collect()[0]
    assert (missing["hourly_keys"], missing["silver_hourly_added"], missing["silver_daily_added"]) == (24, 24, 1)
    assert runs.daily_report(wh, dt.date(2026, 6, 23)).collect()[0]["hottest"] == ["Tshwane"]


def _recorded(spark, folder, kind, first):
    """Made-up places and recorded answers whose list positions and ids start at ``first``; the last place gets none."""
    places = spark.createDataFrame([(first + n, f"Place {n}", "P", "Local", -25.0 - n, 28.0) for n in range(3)], INPUT_SCHEMAS["places"])
    at = dt.datetime(2026, 6, 29, 6)
    replies = [(first + n, kind, "2026-06-29", first + n, at, 100, 200, json.dumps(_body())) for n in range(2)]
    places.write.parquet(f"{folder}/places.parquet")
    spark.createDataFrame(replies, INPUT_SCHEMAS["service_replies"]).write.parquet(f"{folder}/service_replies.parquet")


def test_answers_load_for_list_positions_above_an_int(spark, scratch):
    _recorded(spark, scratch, "forecast", 10**10)
    assert {r["municipality"] for r in runs.extract_and_load(spark, scratch).collect()} == {"Place 0", "Place 1"}


def test_archive_answers_keep_every_digit_of_their_ids(spark, scratch):
    first = 2**60 + 1  # beyond what a double holds
    _recorded(spark, scratch, "archive", first)
    assert {r["request_id"] for r in runs.fetch_archive(spark, scratch).collect()} == {first, first + 1}


def test_forecast_answers_land_for_list_positions_above_an_int(spark, scratch):
    first = 10**10
    _recorded(spark, scratch, "forecast", first)
    landed = runs.fetch_forecast(spark, scratch).collect()
    assert {(r["request_id"], r["municipality"], r["record_index"]) for r in landed} == {(first, "Place 0", 0), (first + 1, "Place 1", 0)}

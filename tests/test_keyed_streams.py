"""Streams with records per key: any order of files, restarts between them, and empty input.  All readings are made up."""

import datetime as dt
import itertools
from decimal import Decimal

import pytest
from envelope_rows import envelope, envelopes_df, one_day_daily, one_day_hourly, place, places_df

from veldcast.plans import jobs
from veldcast.plans.warehouse import Warehouse
from veldcast.schemas import FETCH_ATTEMPTS
from veldcast.streaming import keyed
from veldcast.streaming.ingest import StreamSource


def attempt(attempt_id, request_id, run_id, status):
    return {"attempt_id": attempt_id, "request_id": request_id, "run_id": run_id, "attempt": 1, "status_code": status}


LOG = [
    [attempt(1, 10, "a", 500), attempt(2, 11, "a", 200), attempt(3, 12, "b", None)],
    [attempt(4, 10, "a", 200), attempt(2, 11, "a", 200), attempt(5, 13, "a", 200)],
]
LANDED = [[10, 99], [13, 13]]
EXPECTED = {("a", 3, 2, (11,)), ("b", 0, 0, ())}


@pytest.mark.parametrize("order", list(itertools.permutations("lLeE"))[::7])
def test_missing_landings_in_any_order_and_with_restarts(spark, scratch, order):
    log, envelopes, root = f"{scratch}/log", f"{scratch}/envelopes", f"{scratch}/state"
    spark.createDataFrame([], FETCH_ATTEMPTS).write.parquet(log)
    spark.createDataFrame([], "request_id long").write.parquet(envelopes)
    for step in order:
        if step in "lL":
            spark.createDataFrame(LOG[step == "L"], FETCH_ATTEMPTS).coalesce(1).write.mode("append").parquet(log)
        else:
            spark.createDataFrame([(r,) for r in LANDED[step == "E"]], "request_id long").coalesce(1).write.mode("append").parquet(envelopes)
        keyed.match_landings(spark, root, StreamSource(log, "parquet"), [StreamSource(envelopes, "parquet")])
    found = {(r["run_id"], r["succeeded"], r["landed"], tuple(r["missing_requests"])) for r in keyed.missing_landings(spark, root).collect()}
    assert found == EXPECTED


def hot_day(request_id, day, landed, peak=31.5):
    date = f"2026-06-{day:02d}"
    daily = one_day_daily(date) | {"temperature_2m_max": [peak]}
    return envelope(request_id, fetched_at=dt.datetime(2026, 6, 1), landed_at=dt.datetime(2026, 7, landed), hourly=one_day_hourly(date), daily=daily)


def test_heat_alerts_join_when_a_late_day_lands(spark, scratch):
    wh, root, places = Warehouse(spark, f"{scratch}/wh"), f"{scratch}/heat", places_df(spark, [place(0)])

    def alerts(rows):
        jobs.load_envelopes(wh, envelopes_df(spark, rows), places)
        for _ in range(2):  # a second run finds nothing new
            keyed.follow_hot_days(spark, root, wh)
        found = keyed.heat_alerts(spark, root, wh.read("silver.dim_municipalities")).collect()
        return sorted((r["first_date"].day, r["last_date"].day, r["days"], r["peak_c"], r["alerted_at"].day) for r in found)

    assert alerts([]) == []
    assert alerts([hot_day(1, 1, 1), hot_day(2, 2, 2), hot_day(3, 4, 2), hot_day(4, 5, 3), hot_day(5, 7, 3, 29.99)]) == []
    assert alerts([hot_day(6, 6, 4, 33.0)]) == [(4, 6, 3, Decimal("33.00"), 4)]
    assert alerts([hot_day(7, 3, 9, 30.0), hot_day(8, 2, 9, 45.0)]) == [(1, 6, 6, Decimal("33.00"), 4)]

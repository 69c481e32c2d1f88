"""The executor-side fetcher with an injected transport and clock (no network)."""

import datetime as dt
import json
import subprocess
import sys

from pyspark import cloudpickle

from veldcast.operators import quality
from veldcast.plans import runs
from veldcast.sources import fetch, recorded


def _requests(spark, n=4):
    rows = [(i, f"m{i}", "P", "Local", -25.0 - i, 28.0 + i) for i in range(n)]
    return spark.createDataFrame(rows, "list_position bigint, municipality string, province string, type string, lat double, lon double")


def test_retries_waits_and_exhaustion(spark):
    def transport(params, timeout, row):
        pos = row["list_position"]
        calls = row.setdefault("_calls", 0) + 1
        row["_calls"] = calls
        if pos == 1 and calls == 1:
            raise fetch.TransportError("timeout")
        if pos == 2:
            raise fetch.TransportError("http", 500)
        if pos == 3 and calls < 3:
            raise fetch.TransportError("connection")
        return json.dumps({"hourly": {"time": []}, "params": params})

    def clock():
        return dt.datetime(2026, 6, 23, 6)

    out = {
        r["list_position"]: r
        for r in fetch.fetch(_requests(spark), transport, sleep=lambda s: None, clock=clock).collect()
    }
    assert out[0]["status_code"] == 200 and out[0]["attempts"] == 1 and out[0]["total_wait_ms"] == 0
    assert out[1]["attempts"] == 2 and out[1]["total_wait_ms"] == 2000
    assert out[2]["status_code"] == 500 and out[2]["error_kind"] == "http" and out[2]["attempts"] == 3
    assert out[2]["body"] is None and out[2]["total_wait_ms"] == 4000
    assert out[3]["status_code"] == 200 and out[3]["attempts"] == 3
    params = json.loads(out[0]["body"])["params"]
    assert params["forecast_days"] == 1 and "temperature_2m" in params["hourly"]


def test_archive_requests_carry_window(spark):
    places = spark.createDataFrame(
        [(0, "A", "P", "Local", -25.0, 28.0), (1, "A", "P", "Local", -25.0, 28.0)],
        "list_position bigint, name string, province string, type string, lat double, lon double",
    )
    req = fetch.backfill_requests(places, "2026-04-01", 90).collect()
    assert len(req) == 2
    assert str(req[0]["start_date"]) == "2026-01-01" and str(req[0]["end_date"]) == "2026-04-01"

    def transport(params, timeout, row):
        return json.dumps(params)

    out = fetch.fetch(fetch.backfill_requests(places, "2026-04-01", 90), transport, sleep=lambda s: None).collect()
    assert json.loads(out[0]["body"])["start_date"] == "2026-01-01"


def test_sample_locations(spark):
    places = spark.createDataFrame(
        [(i, f"m{i}", "P", "Local", 0.0, 0.0) for i in (5, 1, 9, 3)],
        "list_position bigint, name string, province string, type string, lat double, lon double",
    )
    assert [r["list_position"] for r in fetch.sample_locations(places, 2).collect()] == [1, 3]
    assert fetch.sample_locations(places, 0).count() == 4
    assert fetch.sample_locations(places, None).count() == 4
    assert fetch.sample_locations(places, 10).count() == 4


def test_executors_need_no_copy_of_the_library():
    task = fetch._fetch_batches(recorded.recorded_transport, fetch.FetchPolicy(), runs._no_sleep, dt.datetime.now)
    sent = cloudpickle.dumps([task, quality._unusual])
    read = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'veldcast' not in sys.modules"
    subprocess.run([sys.executable, "-I", "-c", read], input=sent, check=True)

"""Streaming ingest and fetch-log summary over landing files written by the test."""

import datetime as dt
import json
import os

from envelope_rows import envelope, envelopes_df, one_day_hourly, place, places_df
from pyspark.sql import functions as F

from veldcast.operators import fetchlog
from veldcast.plans import jobs
from veldcast.plans.warehouse import Warehouse
from veldcast.streaming import fetchlog as fetchlog_stream
from veldcast.streaming import ingest


def _write_json_lines(path, rows, mtime):
    def enc(v):
        if isinstance(v, dt.datetime):
            return v.strftime("%Y-%m-%dT%H:%M:%S.%f")
        raise TypeError(v)

    with open(path, "w") as fh:
        for r in rows:
            fh.write(json.dumps(r, default=enc) + "\n")
    os.utime(path, (mtime, mtime))


def test_batch_load_prefers_earlier_fetch(spark, scratch):
    hot = one_day_hourly()
    hot["temperature_2m"] = [40.0] * 24
    early = envelope(1, fetched_at=dt.datetime(2026, 6, 23, 6), hourly=hot, source_file="late.json",
                     landed_at=dt.datetime(2026, 6, 25))
    normal = envelope(2, fetched_at=dt.datetime(2026, 6, 23, 9), source_file="normal.json")
    wh = Warehouse(spark, f"{scratch}/wh")
    jobs.load_envelopes(wh, envelopes_df(spark, [normal, early]), places_df(spark, [place(0)]))
    assert {r["temperature_c"] for r in wh.read("silver.weather_hourly").collect()} == {40}


def test_fetch_log_stream_matches_batch(spark, sf001, scratch):
    from veldcast.sources.tables import Inputs

    attempts = Inputs(spark, sf001).fetch_attempts
    logs = f"{scratch}/logs"
    # Split the log into three files by attempt number, so one request's
    # attempts arrive in different micro-batches, and repeat one file's lines.
    for n in (1, 2, 3):
        attempts.where(F.col("attempt") == n).coalesce(1).write.parquet(f"{logs}/attempt{n}")
    attempts.where(F.col("attempt") == 1).limit(50).coalesce(1).write.parquet(f"{logs}/repeat")
    view = fetchlog_stream.ExtractionSummaryView(spark, f"{scratch}/summary")
    source = ingest.StreamSource(f"{logs}/*", "parquet", max_files_per_trigger=1)
    fetchlog_stream.summarise_stream(spark, source, view, f"{scratch}/ckpt")
    expected = fetchlog.extraction_summary(fetchlog.fetch_outcomes(attempts))
    got = view.read()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_a_run_gains_one_log_file_a_batch(spark, sf001, scratch):
    attempts = spark.read.parquet(f"{sf001}/fetch_attempts.parquet")
    view = fetchlog_stream.ExtractionSummaryView(spark, f"{scratch}/summary")
    runs = attempts.select("run_id").distinct().count()
    view.add(attempts.repartition(6))
    files = view.stored_log().inputFiles()
    assert len(files) == runs


def test_a_folder_of_part_files_streams_like_a_single_file(spark, sf001, tmp_path):
    from veldcast.plans import streams

    attempts = spark.read.parquet(f"{sf001}/fetch_attempts.parquet")
    attempts.repartition(3).write.parquet(f"{tmp_path}/fetch_attempts.parquet")
    one, parts = (streams.streaming_extraction_summary(spark, str(d)).collect() for d in (sf001, tmp_path))
    assert one and sorted(map(str, one)) == sorted(map(str, parts))

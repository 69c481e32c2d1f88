"""Percentiles, anomalies, storms and versions on made-up readings with known answers."""

import datetime as dt
import random
import statistics
from decimal import Decimal

from envelope_rows import envelope, envelopes_df, place, places_df

from veldcast.operators import dimension, fetchlog, gold, history, quality, storms

START = dt.datetime(2026, 1, 1)


def hourly_df(spark, rows):
    """Rows of (municipality_id, recorded_at, temperature, rain)."""
    full = [(m, f"P{m}", "Umzanto", at, at.date(), None if t is None else Decimal(str(t)), None if mm is None else Decimal(str(mm))) for m, at, t, mm in rows]
    return spark.createDataFrame(
        full,
        "municipality_id int, municipality string, province string, recorded_at timestamp_ntz, weather_date date, temperature_c decimal(5,2), precipitation_mm decimal(6,2)",
    )


def test_percentiles_stay_within_their_error(spark):
    chance = random.Random(3)
    rows = [(1, START + dt.timedelta(minutes=10 * n), round(chance.gauss(20, 6), 2), None) for n in range(6000)]
    found = gold.monthly_percentiles(gold.temperature_sketches(hourly_df(spark, [*rows, (1, START, None, None)]))).collect()
    assert sum(r["readings"] for r in found) == 6000 and {r["month"].month for r in found} == {1, 2}
    for r in found:
        values = [t for _, at, t, _ in rows if at.month == r["month"].month]
        for column, share in (("p10_c", 0.1), ("p50_c", 0.5), ("p90_c", 0.9)):
            assert sum(v < r[column] for v in values) / len(values) <= share + 0.01
            assert sum(v <= r[column] for v in values) / len(values) >= share - 0.01


def test_planted_outliers_are_found_and_a_steady_season_is_not(spark):
    season = [(1, START + dt.timedelta(days=n), 10 + n * 0.1 + (n % 3) * 0.2, None) for n in range(120)]
    rows = [(m, at, t + (25 if at == START + dt.timedelta(days=60) else 0), rain) for m, at, t, rain in season]
    few = [(2, START + dt.timedelta(days=n), 50 if n == 3 else 10, None) for n in range(6)]
    found = quality.reading_anomalies(hourly_df(spark, rows + few)).collect()
    assert [(r["municipality_id"], r["recorded_at"], r["peers"]) for r in found] == [(1, START + dt.timedelta(days=60), 29)]


def test_anomalies_have_exact_medians_without_a_window_for_each_reading(spark, monkeypatch):
    monkeypatch.setattr(quality, "READINGS_AT_ONCE", 7)
    rng = random.Random(5)
    days = sorted(rng.sample(range(60), 40))
    rows = [(1, START + dt.timedelta(days=n, hours=h), round(rng.gauss(10, 1) ** 3 / 100, 2), None) for n in days for h in (0, 6)]
    found = quality.reading_anomalies(hourly_df(spark, rows), days=5, least_peers=4, reach=2)
    expected = set()
    for _, at, t, _ in rows:
        peers = [Decimal(str(u)) for _, other, u, _ in rows if other.hour == at.hour and abs((other - at).days) <= 5]
        usual = statistics.median(peers)
        spread = statistics.median(abs(p - usual) for p in peers)
        if len(peers) >= 4 and abs(Decimal(str(t)) - usual) > 2 * spread:
            expected.add((1, at, Decimal(str(t)), usual, spread, len(peers)))
    assert expected and {tuple(r) for r in found.collect()} == expected
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()


def test_storms_follow_touching_squares(spark):
    places = [place(i, f"P{i}", lat=-30 + 0.25 * i, lon=20 + 0.25 * i) for i in range(8)]
    dim = dimension.seed_dimension(places_df(spark, places))

    def hour(n):
        return START + dt.timedelta(hours=n)

    moving = [(i + 1, hour(i), None, 2 + i) for i in range(5)]  # one square further each hour
    apart = [(8, hour(4), None, 0.5), (1, hour(9), None, 0.49), (1, hour(2), None, 0)]
    found = storms.storm_tracks(hourly_df(spark, moving + apart), dim).orderBy("started_at").collect()
    assert [(r["started_at"], r["ended_at"], r["cell_hours"], r["municipalities"], r["peak_mm"]) for r in found] == [
        (hour(0), hour(4), 5, 5, Decimal("6.00")),
        (hour(4), hour(4), 1, 1, Decimal("0.50")),
    ]
    assert storms.storm_tracks(hourly_df(spark, []), dim).count() == 0


def test_long_storms_are_joined_without_broadcasts(spark):
    dim = dimension.seed_dimension(places_df(spark, [place(0, "P0")]))
    rows = [(1, START + dt.timedelta(hours=n), None, 1) for n in range(100)]
    found = storms.storm_tracks(hourly_df(spark, rows), dim)
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert [(r["started_at"], r["cell_hours"]) for r in found.collect()] == [(START, 100)]


def test_a_value_that_comes_back_is_a_new_version(spark):
    def fetched(request_id, day, hour, type_, lat=-25.7):
        at = dt.datetime(2026, 6, day, hour)
        return envelope(request_id, fetched_at=at, type_=type_, lat=lat, data=False)

    rows = [fetched(1, 1, 1, "Local"), fetched(2, 1, 5, "Local", -25.70000001), fetched(3, 1, 9, "District"), fetched(4, 2, 1, "District"), fetched(5, 3, 1, "Local")]
    dim = dimension.seed_dimension(places_df(spark, [place(0)]))
    found = history.location_versions(envelopes_df(spark, [*rows, rows[0]]), dim).orderBy("version").collect()
    assert [(r["version"], r["municipality_type"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["envelopes"]) for r in found] == [
        (1, "Local", 1, 1, 2),
        (2, "District", 1, 3, 2),
        (3, "Local", 3, None, 1),
    ]


def test_run_health_follows_the_attempts(spark):
    good, page = (10, 200, '{"hourly": {}}'), (10, 200, "<html>")
    answers = {0: [good], 1: [(31_000, 200, "{}"), (5, 503, "{}"), page], 2: [(None, None, None), good, good], 3: None, 4: [page, (5, 200, "[1]")]}
    rows = [("forecast", "2026-06-29", position, f"P{position}", given) for position, given in answers.items()]
    requests = spark.createDataFrame(
        rows,
        "run_kind string, run_date string, list_position long, municipality string, answers array<struct<answer_after_ms:int,status_code:int,body:string>>",
    )
    found = [tuple(r)[2:] for r in fetchlog.run_health(requests).orderBy("attempt").collect()]
    assert found == [
        (1, 5, 1, 1, 0, 1, 2, [], []),
        (2, 4, 1, 0, 1, 1, 1, [], []),
        (3, 3, 0, 0, 0, 1, 2, [1, 3, 4], ["P1", "P3", "P4"]),
    ]

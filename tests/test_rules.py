"""One regression test per semantic rule of the loader and the reports."""

import datetime as dt
from decimal import Decimal

from envelope_rows import envelope, envelopes_df, one_day_daily, one_day_hourly, place, places_df
from layers import Layers
from pyspark.sql import functions as F

from veldcast.functions import rounding
from veldcast.functions.weathercodes import describe_weathercode
from veldcast.operators import gold


def _two_day_payload():
    h1, h2 = one_day_hourly("2026-06-23"), one_day_hourly("2026-06-24")
    hourly = {k: h1[k] + h2[k] for k in h1}
    d1, d2 = one_day_daily("2026-06-23"), one_day_daily("2026-06-24")
    daily = {k: d1[k] + d2[k] for k in d1}
    return hourly, daily


def test_daytime_uses_each_hours_own_day(spark):
    hourly, daily = _two_day_payload()
    daily["sunrise"][1] = None
    layers = Layers(envelopes_df(spark, [envelope(1, hourly=hourly, daily=daily)]), places_df(spark, [place(0)]))
    rows = {r["recorded_at"]: r["is_daytime"] for r in layers.hourly.collect()}
    assert rows[dt.datetime(2026, 6, 23, 12)] is True
    assert rows[dt.datetime(2026, 6, 23, 6)] is False
    assert rows[dt.datetime(2026, 6, 24, 12)] is None


def test_daytime_bounds_inclusive(spark):
    hourly = one_day_hourly()
    daily = one_day_daily()
    daily["sunrise"] = ["2026-06-23T07:00"]
    daily["sunset"] = ["2026-06-23T17:00"]
    layers = Layers(envelopes_df(spark, [envelope(1, hourly=hourly, daily=daily)]), places_df(spark, [place(0)]))
    rows = {r["recorded_at"].hour: r["is_daytime"] for r in layers.hourly.collect()}
    assert rows[7] is True and rows[17] is True and rows[18] is False


def test_first_write_wins_and_copies_count_once(spark):
    early = envelope(1, fetched_at=dt.datetime(2026, 6, 23, 6))
    late_hourly = one_day_hourly()
    late_hourly["temperature_2m"] = [99.0] * 24
    late = envelope(2, fetched_at=dt.datetime(2026, 6, 23, 9), hourly=late_hourly, source_file="b.json")
    env = envelopes_df(spark, [late, early, early])
    layers = Layers(env, places_df(spark, [place(0)]))
    temps = {r["temperature_c"] for r in layers.hourly.collect()}
    assert Decimal("99.00") not in temps
    assert layers.hourly.count() == 24
    assert layers.bronze_hourly.count() == 2


def test_ranks_share_and_leave_gaps_nulls_first(spark):
    rows = [
        (dt.date(2026, 6, 23), f"m{i}", "P", "Local", v)
        for i, v in enumerate([None, Decimal("30.00"), Decimal("30.00"), Decimal("25.00")])
    ]
    daily = spark.createDataFrame(
        rows, "weather_date date, municipality string, province string, municipality_type string, temperature_max_c decimal(5,2)"
    )
    for col in ["temperature_min_c", "temperature_range_c"]:
        daily = daily.withColumn(col, F.lit(None).cast("decimal(5,2)"))
    daily = daily.withColumn("weathercode", F.lit(1)).withColumn("weather_description", F.lit("x"))
    ranks = {r["municipality"]: r["temp_rank"] for r in gold.hottest_municipalities(daily).collect()}
    assert ranks == {"m0": 1, "m1": 2, "m2": 2, "m3": 4}


def test_weekly_trends_per_province_and_row_frame(spark):
    dates = [dt.date(2026, 6, d) for d in (1, 2, 3, 5, 6, 7, 8, 10)]
    rows = [("Same", "A", "Local", d, Decimal("10.00"), Decimal("1.00"), Decimal("1.00")) for d in dates]
    rows += [("Same", "B", "Local", dates[0], Decimal("30.00"), Decimal("3.00"), None)]
    daily = spark.createDataFrame(
        rows,
        "municipality string, province string, municipality_type string, weather_date date, "
        "temperature_max_c decimal(5,2), temperature_min_c decimal(5,2), precipitation_sum_mm decimal(7,2)",
    )
    out = {(r["province"], r["weather_date"]): r for r in gold.weekly_trends(daily).collect()}
    last = out[("A", dt.date(2026, 6, 10))]
    assert last["days_in_window"] == 7 and last["rolling_7d_rainy_days"] == 7
    assert last["rolling_7d_avg_max_temp_c"] == Decimal("10.00")
    b = out[("B", dates[0])]
    assert b["days_in_window"] == 1 and b["rolling_7d_total_rain_mm"] is None and b["rolling_7d_rainy_days"] == 0


def test_array_shape_rules(spark):
    short = one_day_hourly()
    short["uv_index"] = short["uv_index"][:10]
    missing = one_day_hourly()
    missing["cloudcover"] = None
    empty = one_day_hourly()
    empty = {k: [] for k in empty}
    long_and_null = one_day_hourly()
    long_and_null["temperature_2m"] = long_and_null["temperature_2m"] + [1.0, 2.0]
    long_and_null["precipitation"][3] = None
    rows = [
        envelope(1, hourly=short),
        envelope(2, hourly=missing, source_file="b"),
        envelope(3, hourly=empty, source_file="c"),
        envelope(4, hourly=long_and_null, source_file="d", municipality="Other", fetched_at=dt.datetime(2026, 6, 23, 8)),
    ]
    places = places_df(spark, [place(0), place(1, name="Other")])
    layers = Layers(envelopes_df(spark, rows), places)
    rejected = {r["request_id"] for r in layers.quarantine.collect()}
    assert rejected == {1, 2, 3}
    hourly = layers.hourly.collect()
    assert len(hourly) == 24
    assert sum(r["precipitation_mm"] is None for r in hourly) == 1


def test_value_rounding_and_overflow(spark):
    rainy = one_day_hourly()
    rainy["precipitation"] = [0.004] * 24
    rainy["relativehumidity_2m"][0] = 60.5
    too_bright = one_day_hourly()
    too_bright["uv_index"][12] = 100.0
    rows = [envelope(1, hourly=rainy), envelope(2, hourly=too_bright, municipality="Other", source_file="b")]
    layers = Layers(envelopes_df(spark, rows), places_df(spark, [place(0), place(1, name="Other")]))
    assert {r["request_id"] for r in layers.quarantine.collect()} == {2}
    hourly = layers.hourly.collect()
    assert not any(r["is_rainy"] for r in hourly)
    assert 61 in {r["humidity_pct"] for r in hourly}


def test_malformed_time_text_rejects(spark):
    bad = one_day_hourly()
    bad["time"][5] = "2026-06-23 25:00"
    no_rise = one_day_daily()
    no_rise["sunrise"] = [None]
    rows = [envelope(1, hourly=bad), envelope(2, daily=no_rise, municipality="Other", source_file="b")]
    layers = Layers(envelopes_df(spark, rows), places_df(spark, [place(0), place(1, name="Other")]))
    assert {r["request_id"] for r in layers.quarantine.collect()} == {1}


def test_means_round_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [("a", Decimal("0.12")), ("a", Decimal("0.13")), ("b", Decimal("-0.12")), ("b", Decimal("-0.13")), ("c", None)],
        "k string, x decimal(5,2)",
    )
    out = {r["k"]: r["m"] for r in df.groupBy("k").agg(rounding.avg2(F.col("x")).alias("m")).collect()}
    assert out == {"a": Decimal("0.13"), "b": Decimal("-0.13"), "c": None}


def test_mean_is_exact_not_pre_rounded(spark):
    rows = [(Decimal("0.01"),)] * 5000 + [(Decimal("0.00"),)] * 5001
    df = spark.createDataFrame(rows, "x decimal(5,2)")
    assert df.agg(rounding.avg2(F.col("x"))).collect()[0][0] == Decimal("0.00")


def test_unknown_location_is_exact_match(spark):
    rows = [
        envelope(1, municipality="Tshwane "),
        envelope(2, municipality="TSHWANE", source_file="b"),
        envelope(3, province="Limpopo", source_file="c"),
        envelope(4, source_file="d"),
    ]
    layers = Layers(envelopes_df(spark, rows), places_df(spark, [place(0)]))
    assert {r["request_id"] for r in layers.quarantine.collect()} == {1, 2, 3}
    assert layers.bronze_hourly.count() == 1


def test_weather_codes(spark):
    df = spark.createDataFrame([(0,), (2,), (99,), (999,), (4,), (None,)], "c int")
    out = [r[0] for r in df.select(describe_weathercode(F.col("c"))).collect()]
    assert out == ["Clear sky", "Partly cloudy", "Thunderstorm with heavy hail", "Unknown", "Unknown", "Unknown"]


def test_daily_without_hourly_is_in_hottest_not_in_comparison(spark):
    a = envelope(1)
    b_hourly = one_day_hourly("2026-06-22")
    b = envelope(2, hourly=b_hourly, source_file="b", municipality="Other")
    layers = Layers(envelopes_df(spark, [a, b]), places_df(spark, [place(0), place(1, name="Other")]))
    hottest = {(r["municipality"], str(r["weather_date"])) for r in gold.hottest_municipalities(layers.daily).collect()}
    comparison = {
        (r["municipality"], str(r["weather_date"])) for r in gold.city_comparison(layers.hourly, layers.daily).collect()
    }
    assert ("Other", "2026-06-23") in hottest
    assert ("Other", "2026-06-23") not in comparison


def test_negative_range_overflow_rejects_only_its_envelope(spark):
    daily = one_day_daily()
    daily["temperature_2m_max"], daily["temperature_2m_min"] = [-600.0], [600.0]
    rows = Layers(envelopes_df(spark, [envelope(1), envelope(2, daily=daily)]), places_df(spark, [place(0)]))
    assert [r["temperature_range_c"] for r in rows.daily.collect()] == [Decimal("18.50")]


def test_time_text_that_ends_in_a_newline_is_malformed(spark):
    from veldcast.functions.timeparse import parse_day, parse_minute

    times = spark.createDataFrame([("2026-06-23T10:00\n", "2026-06-23\n")], "minute string, day string")
    assert tuple(times.select(parse_minute(times.minute), parse_day(times.day)).first()) == (None, None)

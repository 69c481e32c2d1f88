"""The one-day fixture: hand-derived results for every layer."""

from decimal import Decimal

import pytest
from envelope_rows import envelope, envelopes_df, place, places_df
from layers import Layers

from veldcast.operators import dashboard, gold


@pytest.fixture(scope="module")
def one_day(spark):
    return Layers(envelopes_df(spark, [envelope(1)]), places_df(spark, [place(0)]))


def test_bronze_one_row_each(one_day):
    for table in (one_day.bronze_hourly, one_day.bronze_daily):
        rows = table.collect()
        assert len(rows) == 1
        assert str(rows[0]["weather_date"]) == "2026-06-23"
        assert rows[0]["elevation_m"] == Decimal("1339.00")


def test_silver_hourly(one_day):
    rows = one_day.hourly.collect()
    assert len(rows) == 24
    assert sum(r["is_rainy"] for r in rows) == 4
    daytime = sorted(r["recorded_at"].hour for r in rows if r["is_daytime"])
    assert daytime == list(range(7, 18))
    assert {r["humidity_pct"] for r in rows} == set(range(45, 93, 2))


def test_silver_daily(one_day):
    (row,) = one_day.daily.collect()
    assert row["temperature_range_c"] == Decimal("18.50")
    assert row["daylight_duration_h"] == Decimal("11.25")
    assert row["weather_description"] == "Overcast"


def test_daily_summary(one_day):
    (row,) = one_day.summary().collect()
    assert row["avg_temp_c"] == Decimal("17.25")
    assert row["max_temp_c"] == Decimal("25.50")
    assert row["min_temp_c"] == Decimal("9.00")
    assert row["total_precipitation_mm"] == Decimal("2.80")
    assert row["rainy_hours"] == 4
    assert row["avg_humidity_pct"] == Decimal("68.00")
    assert row["avg_windspeed_kmh"] == Decimal("9.25")
    assert row["max_windspeed_kmh"] == Decimal("10.50")
    assert row["avg_cloudcover_pct"] == Decimal("35.00")
    assert row["max_uv_index"] == Decimal("7.00")
    assert row["total_readings"] == 24


def test_province_summary_same_measures(one_day):
    (row,) = gold.province_summary(one_day.hourly).collect()
    assert row["total_municipalities"] == 1
    assert row["avg_temp_c"] == Decimal("17.25")
    assert row["total_rainy_readings"] == 4


def test_city_comparison_reads_daily_extremes(one_day):
    (row,) = gold.city_comparison(one_day.hourly, one_day.daily).collect()
    assert row["temperature_max_c"] == Decimal("27.00")
    assert row["temperature_min_c"] == Decimal("8.50")
    assert row["avg_temp_c"] == Decimal("17.25")
    assert row["total_rain_mm"] == Decimal("3.10")
    assert row["temp_rank_in_province"] == 1 and row["temp_rank_national"] == 1


def test_ranks_and_trends(one_day):
    assert [r["temp_rank"] for r in gold.hottest_municipalities(one_day.daily).collect()] == [1]
    assert [r["rain_rank"] for r in gold.rainiest_municipalities(one_day.daily).collect()] == [1]
    (w,) = gold.weekly_trends(one_day.daily).collect()
    assert w["rolling_7d_avg_max_temp_c"] == Decimal("27.00")
    assert w["rolling_7d_avg_min_temp_c"] == Decimal("8.50")
    assert w["rolling_7d_total_rain_mm"] == Decimal("3.10")
    assert w["rolling_7d_rainy_days"] == 1 and w["days_in_window"] == 1


def test_dashboard_latest(spark):
    env = envelopes_df(spark, [envelope(1)])
    (row,) = dashboard.dashboard_latest(env, "2026-06-23").collect()
    assert row["avg_temp"] == 17.25
    assert row["avg_humidity"] == 68.0
    assert row["max_uv"] == 7.0
    assert row["is_rainy"] is True
    assert row["weather_desc"] == "Overcast"


def test_province_day_completeness(spark):
    import datetime as dt

    from veldcast.operators import audit

    d1, d2 = dt.date(2026, 6, 1), dt.date(2026, 6, 2)
    rows = [("A", d1, 1)] * 24 + [("A", d1, 2)] * 12 + [("A", d2, 1)] * 24 + [("B", d1, 3)] * 1 + [(None, d1, 4)] * 24
    hourly = spark.createDataFrame(rows, "province string, weather_date date, municipality_id int")
    got = {(r.province, r.weather_date): r for r in audit.province_day_completeness(hourly).collect()}
    assert len(got) == 4
    a1 = got[("A", d1)]
    assert (a1.reporting_locations, a1.readings, a1.expected_readings, a1.missing_readings) == (2, 36, 48, 12)
    assert a1.completeness_pct == Decimal("75.00")
    assert got[("A", d2)].completeness_pct == Decimal("100.00")
    assert got[("B", d1)].completeness_pct == Decimal("4.17")
    assert got[(None, d1)].readings == 24

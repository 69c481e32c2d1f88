"""Typed hourly and daily rows, with first-write-wins per key.

Each accepted envelope explodes into one row per array position below the
length of its ``time`` array.  When several envelopes carry the same key the
row from the envelope first in ``(fetched_at, source_file, record_index,
request_id)`` wins, then the lower array position.

The winner is taken with ``min(struct(order..., payload...))`` grouped by
the key.  Daily candidates combine map-side before the shuffle.  Hourly ones
are far more numerous: envelopes are cut by date and shuffled as arrays, and
only then become a row per hour, so that names and files move once a day and
not once an hour.  A place fetched again and again is spread over its dates.

Accepted envelopes are selected inside the explode (an outer explode of
the arrays of accepted rows only, then a filter on the generated position).
A plain ``reject_reason IS NULL`` filter would be pushed below the
projection that types the arrays and evaluate the whole validation twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veldcast.functions.weathercodes import describe_weathercode
from veldcast.schemas import DAILY_COLUMNS, HOURLY_COLUMNS, SILVER_DAILY, SILVER_HOURLY

# Order in which candidate rows win a key (after an optional prefix such as
# ``landed_at`` for incremental loads).
WINNER_ORDER = ["fetched_at", "source_file", "record_index", "request_id", "pos"]

HOURLY_OUT = [f.name for f in SILVER_HOURLY.fields]
DAILY_OUT = [f.name for f in SILVER_DAILY.fields]

_ENVELOPE_CARRY = [
    "municipality_id",
    "municipality",
    "province",
    "municipality_type",
    "fetched_at",
    "landed_at",
    "source_file",
    "record_index",
    "request_id",
    "source",
]


def _explode_accepted(typed: DataFrame, carry: Sequence[str], arrays: Sequence[str]) -> DataFrame:
    """``carry`` columns plus ``pos`` and struct ``v`` per position, for accepted envelopes only."""
    zipped = F.arrays_zip(*[F.col(a) for a in arrays])
    only_accepted = F.when(F.col("reject_reason").isNull(), zipped)
    exploded = typed.select(*carry, F.posexplode_outer(only_accepted).alias("pos", "v"))
    return exploded.where(F.col("pos").isNotNull())


def _daytime(t: Column) -> Column:
    """sunrise <= t <= sunset using the envelope's daily entry for t's own date; NULL if none."""
    idx = (F.array_position(F.col("d_date"), F.to_date(t)) - 1).cast("int")
    rise = F.get(F.col("d_sunrise_at"), idx)
    sset = F.get(F.col("d_sunset_at"), idx)
    return F.when(rise.isNotNull() & sset.isNotNull(), (t >= rise) & (t <= sset))


_HOURLY_ARRAYS = ["h_time", *[f"h_{col}" for _, col, *_ in HOURLY_COLUMNS]]
_SUN = ["d_date", "d_sunrise_at", "d_sunset_at"]


def _by_date(typed: DataFrame) -> DataFrame:
    """Accepted envelopes cut where the date of their hours changes; ``first`` is the position at which a part begins."""
    n = F.size("h_time")

    def changes(i: Column) -> Column:
        return F.to_date(F.get("h_time", i)) != F.to_date(F.get("h_time", i - 1))

    begins = F.filter(F.sequence(F.lit(0), n - 1), lambda i: (i == 0) | changes(i))
    ends = F.filter(F.sequence(F.lit(1), n), lambda i: (i == n) | changes(i))
    parts = F.when(F.col("reject_reason").isNull(), F.arrays_zip(begins.alias("begin"), ends.alias("end")))
    cut = typed.select(*_ENVELOPE_CARRY, "reject_reason", *_SUN, *_HOURLY_ARRAYS, F.explode_outer(parts).alias("part"))
    begin, length = F.col("part.begin"), F.col("part.end") - F.col("part.begin")
    date = F.to_date(F.get("h_time", begin))
    day = F.array_position("d_date", date).cast("int")
    return cut.where(F.col("part").isNotNull()).select(
        *_ENVELOPE_CARRY,
        "reject_reason",
        begin.alias("first"),
        date.alias("weather_date"),
        *[F.when(day > 0, F.slice(a, day, 1)).alias(a) for a in _SUN],
        *[F.slice(a, begin + 1, length).alias(a) for a in _HOURLY_ARRAYS],
    )


def hourly_candidates(typed: DataFrame) -> DataFrame:
    """One candidate row per (accepted envelope, hourly position)."""
    return _hours(typed, [], F.to_date("v.h_time"), F.col("pos"))


def _hours(typed: DataFrame, carry: Sequence[str], weather_date: Column, pos: Column) -> DataFrame:
    exploded = _explode_accepted(typed, [*_ENVELOPE_CARRY, *_SUN, *carry], _HOURLY_ARRAYS)
    ts = F.col("v.h_time")
    return exploded.select(
        *_ENVELOPE_CARRY,
        *[c for c in carry if c not in ("first", "weather_date")],
        pos.alias("pos"),
        ts.alias("recorded_at"),
        weather_date.alias("weather_date"),
        *[F.col(f"v.h_{col}").alias(col) for _, col, *_ in HOURLY_COLUMNS],
        (F.col("v.h_precipitation_mm") > 0).alias("is_rainy"),
        _daytime(ts).alias("is_daytime"),
    )


def daily_candidates(typed: DataFrame) -> DataFrame:
    """One candidate row per (accepted envelope, daily position)."""
    fields = ["d_date", "d_sunrise_at", "d_sunset_at"] + [f"d_{col}" for _, col, *_ in DAILY_COLUMNS]
    exploded = _explode_accepted(typed, _ENVELOPE_CARRY + ["elevation_m"], fields)
    tmax, tmin = F.col("v.d_temperature_max_c"), F.col("v.d_temperature_min_c")
    return exploded.select(
        *_ENVELOPE_CARRY,
        "pos",
        F.col("v.d_date").alias("weather_date"),
        "elevation_m",
        *[F.col(f"v.d_{col}").alias(col) for _, col, *_ in DAILY_COLUMNS if col != "daylight_duration_s"],
        F.col("v.d_sunrise_at").alias("sunrise_at"),
        F.col("v.d_sunset_at").alias("sunset_at"),
        F.col("v.d_daylight_duration_s").alias("daylight_duration_s"),
        (tmax - tmin).try_cast("decimal(5,2)").alias("temperature_range_c"),
        F.round(F.col("v.d_daylight_duration_s") / F.lit(3600), 2).cast("decimal(5,2)").alias("daylight_duration_h"),
        describe_weathercode(F.col("v.d_weathercode")).alias("weather_description"),
    )


def first_write_wins(
    candidates: DataFrame, key: Sequence[str], payload: Sequence[str], order_prefix: Sequence[str] = ()
) -> DataFrame:
    """Keep, per ``key``, the payload of the candidate first in ``order_prefix + WINNER_ORDER``."""
    order = list(order_prefix) + WINNER_ORDER
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in payload])
    won = candidates.groupBy(*key).agg(F.min(packed).alias("_w"))
    return won.select(*key, *[F.col(f"_w.{c}").alias(c) for c in payload])


def _stamp(loaded_at) -> Column:
    return F.lit(loaded_at).cast("timestamp_ntz") if loaded_at is not None else F.localtimestamp()


def silver_hourly(
    typed: DataFrame, loaded_at=None, order_prefix: Sequence[str] = (), keep: Sequence[str] = (), shares: int | None = None
) -> DataFrame:
    """Silver hourly rows, one per ``(municipality_id, recorded_at)``, from typed envelopes.

    ``keep`` names further columns of the winning envelope to add.  With
    ``shares`` each date's rows lie in that many tasks, ready to be stored by date.
    """
    share = F.col("municipality_id") if shares is None else F.pmod("municipality_id", F.lit(shares))
    placed = _by_date(typed).withColumn("share", share).repartition("weather_date", "share")
    candidates = _hours(placed, ["first", "weather_date", "share"], F.col("weather_date"), F.col("first") + F.col("pos"))
    key = ["weather_date", "share", "municipality_id", "recorded_at"]
    payload = [c for c in HOURLY_OUT if c not in key and c != "loaded_at"]
    won = first_write_wins(candidates, key, [*payload, *keep], order_prefix)
    return won.withColumn("loaded_at", _stamp(loaded_at)).select(*HOURLY_OUT, *keep)


def silver_daily(typed: DataFrame, loaded_at=None, order_prefix: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Silver daily rows, one per ``(municipality_id, weather_date)``, from typed envelopes; ``keep`` as for hourly rows."""
    key = ["municipality_id", "weather_date"]
    payload = [c for c in DAILY_OUT if c not in key and c != "loaded_at"]
    won = first_write_wins(daily_candidates(typed), key, [*payload, *keep], order_prefix)
    return won.withColumn("loaded_at", _stamp(loaded_at)).select(*DAILY_OUT, *keep)

"""Validation and typing of landed envelopes.

An envelope is one fetch: location columns plus the API body in ``data``
(``hourly`` and ``daily`` blocks of position-aligned arrays).  This module
turns each envelope into typed, length-checked arrays and a
``reject_reason`` in a single row-wise pass - no shuffle, no explode - so
acceptance is decided once per envelope and every downstream table (bronze,
silver, quarantine) reads the same decision.

Rules, in the order the first failing one is reported:

* location columns, ``fetched_at`` or coordinates missing;
* ``(municipality, province)`` has no exact dimension match;
* ``data``, ``hourly`` or ``daily`` missing, or any of the 18 arrays missing;
* an empty ``time`` array, or a value array shorter than its block's ``time``;
* a time, date, sunrise or sunset text that is not a valid
  ``YYYY-MM-DDTHH:MM`` / ``YYYY-MM-DD`` (NULL sunrise/sunset allowed);
* a value that, rounded half away from zero to its column type, overflows
  it (including the derived range and daylight-hours columns).

Elements past the length of ``time`` are ignored everywhere.

Speed: arrays are typed with whole-array ``try_cast`` (compiled, element by
element), failures are found by comparing non-NULL counts
(``array_compact``), and text shapes are checked with one regular
expression over the joined array.  Per-element lambdas, which Spark
interprets, only run behind a cheap pre-check that is rarely true.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veldcast.functions.rounding import to_decimal
from veldcast.schemas import DAILY_COLUMNS, HOURLY_COLUMNS

LANDING_KEYS = ["request_id", "source_file", "record_index", "landed_at"]

_MINUTE = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}"
_DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def typed_array(raw: Column, precision, scale) -> Column:
    """Cast a whole array; an element that overflows becomes NULL."""
    if scale is None:
        return raw.try_cast("array<decimal(38,0)>").try_cast("array<int>")
    return raw.try_cast(f"array<decimal({precision},{scale})>")


def _present(arr: Column) -> Column:
    return F.size(F.array_compact(arr))


def _lost_value(raw: Column, typed: Column) -> Column:
    """True when some non-NULL element became NULL (overflow or unparseable)."""
    return _present(raw) != _present(typed)


def _all_shaped(arr: Column, element_pattern: str) -> Column:
    """Every non-NULL element matches ``element_pattern`` (one regex over the joined array)."""
    joined = F.array_join(arr, "|")
    return (joined == "") | joined.rlike(f"^{element_pattern}(\\|{element_pattern})*\\z")


def _valid_times(raw: Column, parsed: Column, pattern: str, nulls_allowed: bool) -> Column:
    ok = _all_shaped(raw, pattern) & ~_lost_value(raw, parsed)
    if not nulls_allowed:
        ok = ok & (_present(raw) == F.size(raw))
    return ok


def _size(arr: Column) -> Column:
    return F.when(arr.isNotNull(), F.size(arr))


def type_envelopes(
    envelopes: DataFrame,
    lookup: DataFrame,
    source: str = "forecast",
    pre_reject: Column | None = None,
    hourly_json: Column | None = None,
    daily_json: Column | None = None,
) -> DataFrame:
    """Typed envelopes with ``municipality_id`` and ``reject_reason`` (NULL when accepted).

    ``envelopes`` has the landing columns and a ``data`` struct with
    ``elevation``, ``hourly`` and ``daily``; numeric arrays may hold doubles
    or ints.  ``lookup`` maps ``(municipality, province)`` to
    ``municipality_id``.  ``pre_reject`` is an optional reason found
    earlier (for example an unparseable archive body); it wins over the
    rules here.  ``hourly_json`` and ``daily_json`` give the blocks' JSON
    text for the raw layer (by default the blocks re-serialised).
    """
    hourly_json = F.to_json(F.col("data.hourly")) if hourly_json is None else hourly_json
    daily_json = F.to_json(F.col("data.daily")) if daily_json is None else daily_json
    h = F.col("data.hourly")
    d = F.col("data.daily")

    base = envelopes.join(lookup, ["municipality", "province"], "left")
    base = base.withColumn("_nh", _size(h.getField("time"))).withColumn("_nd", _size(d.getField("time")))
    nh, nd = F.col("_nh"), F.col("_nd")

    def hslice(name):
        return F.slice(h.getField(name), 1, nh)

    def dslice(name):
        return F.slice(d.getField(name), 1, nd)

    typed = base.select(
        *LANDING_KEYS,
        "municipality",
        "province",
        F.col("type").alias("municipality_type"),
        "municipality_id",
        "fetched_at",
        F.lit(source).alias("source"),
        "lat",
        "lon",
        "data",
        "_nh",
        "_nd",
        (pre_reject if pre_reject is not None else F.lit(None).cast("string")).alias("_pre_reject"),
        hourly_json.alias("hourly_json"),
        daily_json.alias("daily_json"),
        to_decimal(F.col("lat"), 9, 6).alias("lat_d"),
        to_decimal(F.col("lon"), 9, 6).alias("lon_d"),
        to_decimal(F.col("data.elevation"), 8, 2).alias("elevation_m"),
        hslice("time").try_cast("array<timestamp_ntz>").alias("h_time"),
        *[typed_array(hslice(name), p, s).alias(f"h_{col}") for name, col, p, s in HOURLY_COLUMNS],
        dslice("time").try_cast("array<date>").alias("d_date"),
        dslice("sunrise").try_cast("array<timestamp_ntz>").alias("d_sunrise_at"),
        dslice("sunset").try_cast("array<timestamp_ntz>").alias("d_sunset_at"),
        *[typed_array(dslice(name), p, s).alias(f"d_{col}") for name, col, p, s in DAILY_COLUMNS],
    )

    # Derived daily columns.  The range can only overflow, in either direction,
    # when the extremes furthest apart do; only then is it checked per day.
    tmax, tmin = F.col("d_temperature_max_c"), F.col("d_temperature_min_c")
    range_may_overflow = ((F.array_max(tmax) - F.array_min(tmin)) > F.lit(999.99)) | (
        (F.array_min(tmax) - F.array_max(tmin)) < F.lit(-999.99)
    )
    range_overflows = range_may_overflow & F.exists(
        F.zip_with(tmax, tmin, lambda a, b: (a - b).try_cast("decimal(5,2)").isNull() & a.isNotNull() & b.isNotNull()),
        lambda x: x,
    )
    # Daylight hours grow with the seconds, so the extremes decide overflow.
    daylight = F.col("d_daylight_duration_s")
    hours_limit = F.lit(999.995 * 3600).cast("decimal(12,2)")
    daylight_overflows = (F.array_max(daylight) >= hours_limit) | (F.array_min(daylight) <= -hours_limit)

    arrays_missing = [h.isNull(), d.isNull()]
    arrays_missing += [h.getField(n).isNull() for n in ["time"] + [c[0] for c in HOURLY_COLUMNS]]
    arrays_missing += [d.getField(n).isNull() for n in ["time", "sunrise", "sunset"] + [c[0] for c in DAILY_COLUMNS]]
    short = [F.size(h.getField(n)) < nh for n, *_ in HOURLY_COLUMNS]
    short += [F.size(d.getField(n)) < nd for n in ["sunrise", "sunset"] + [c[0] for c in DAILY_COLUMNS]]

    times_ok = (
        _valid_times(hslice("time"), F.col("h_time"), _MINUTE, nulls_allowed=False)
        & _valid_times(dslice("time"), F.col("d_date"), _DAY, nulls_allowed=False)
        & _valid_times(dslice("sunrise"), F.col("d_sunrise_at"), _MINUTE, nulls_allowed=True)
        & _valid_times(dslice("sunset"), F.col("d_sunset_at"), _MINUTE, nulls_allowed=True)
    )

    overflow = [_lost_value(hslice(name), F.col(f"h_{col}")) for name, col, *_ in HOURLY_COLUMNS]
    overflow += [_lost_value(dslice(name), F.col(f"d_{col}")) for name, col, *_ in DAILY_COLUMNS]
    overflow += [
        F.col("lat_d").isNull(),
        F.col("lon_d").isNull(),
        F.col("data.elevation").isNotNull() & F.col("elevation_m").isNull(),
        range_overflows,
        daylight_overflows,
    ]

    def any_of(conds):
        out = conds[0]
        for c in conds[1:]:
            out = out | c
        return F.coalesce(out, F.lit(False))

    reason = (
        F.when(F.col("_pre_reject").isNotNull(), F.col("_pre_reject"))
        .when(F.col("municipality").isNull(), "municipality is missing")
        .when(F.col("province").isNull(), "province is missing")
        .when(F.col("fetched_at").isNull(), "fetched_at is missing")
        .when(F.col("lat").isNull() | F.col("lon").isNull(), "coordinates are missing")
        .when(F.col("municipality_id").isNull(), "location not in dimension")
        .when(F.col("data").isNull(), "data is missing")
        .when(any_of(arrays_missing), "hourly or daily block or array is missing")
        .when((nh == 0) | (nd == 0), "time array is empty")
        .when(any_of(short), "value array shorter than time")
        .when(~F.coalesce(times_ok, F.lit(False)), "malformed time text")
        .when(any_of(overflow), "value overflows its column type")
    )
    return typed.withColumn("reject_reason", reason).drop("_pre_reject", "data")


def accepted(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reject_reason").isNull())


def rejected(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reject_reason").isNotNull())


def quarantine_rows(typed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per distinct rejected envelope (copies share ``request_id`` and ``record_index``).

    ``by`` names columns that are kept; of several copies the one with their lowest values counts.
    """
    key, cols = ["request_id", "record_index"], ["source_file", "municipality", "province", "reject_reason"]
    first = rejected(typed).groupBy(*key).agg(F.min(F.struct(*by, *cols)).alias("r"))
    return first.select("request_id", "r.source_file", "record_index", "r.municipality", "r.province", "r.reject_reason", *[f"r.{c}" for c in by])

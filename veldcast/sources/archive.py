"""Archive (backfill) responses: raw JSON bodies parsed one row at a time.

Bodies are long JSON texts.  Each is parsed on its own with ``from_json`` in
permissive mode, so a truncated body marks only its own row.  Array leaves
are read as text: a numeric array holding ``"n/a"`` then shows up element by
element instead of voiding the record, and numbers are converted with
``try_cast`` afterwards.  The result has the same ``data`` shape as a
forecast envelope, so archive rows go through the same validation.

Text leaves don't tell a number from a number in quotes, so string elements
are looked for in the body parsed as a variant, which keeps JSON types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veldcast.schemas import ARCHIVE_TEXT_BODY, DAILY_FIELDS, DAILY_NUMERIC, HOURLY_MEASURES

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}


def _numbers(arr: Column) -> Column:
    return F.transform(arr, lambda x: x.try_cast("double"))


def _has_other(arr: Column) -> Column:
    return F.exists(arr, lambda x: x.isNotNull() & x.try_cast("double").isNull())


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Add ``_p`` (the text-typed body), ``parsed``, ``text_in_numbers`` and ``other_in_numbers``."""
    p = F.from_json(F.col("body"), ARCHIVE_TEXT_BODY, _PARSE_OPTIONS)
    both = responses.withColumn("_p", p).withColumn("_v", F.try_parse_json("body"))
    # from_json alone overlooks what follows a complete object
    parsed = F.col("_v").isNotNull() & F.ltrim(F.col("body"), F.lit(" \t\r\n")).startswith("{")
    numeric = [f"hourly.{m}" for m in HOURLY_MEASURES] + [f"daily.{m}" for m in DAILY_NUMERIC]
    as_json = F.concat_ws("", *[F.try_variant_get("_v", f"$.{path}", "string") for path in numeric])
    other = F.lit(False)
    for path in numeric:
        other = other | F.coalesce(_has_other(F.col(f"_p.{path}")), F.lit(False))
    return (
        both.withColumn("parsed", parsed)
        .withColumn("text_in_numbers", F.when(F.col("parsed"), as_json.contains('"')))
        .withColumn("other_in_numbers", F.when(F.col("parsed"), other))
        .drop("_v")
    )


def as_envelopes(parsed_bodies: DataFrame) -> DataFrame:
    """Archive rows shaped like forecast envelopes, with ``_pre_reject``, ``hourly_json``, ``daily_json``."""
    hp, dp = F.col("_p.hourly"), F.col("_p.daily")
    hourly = F.when(
        hp.isNotNull(),
        F.struct(hp.getField("time").alias("time"), *[_numbers(hp.getField(m)).alias(m) for m in HOURLY_MEASURES]),
    )
    daily_fields = []
    for f in DAILY_FIELDS:
        arr = dp.getField(f)
        daily_fields.append((arr if f in ("sunrise", "sunset") else _numbers(arr)).alias(f))
    daily = F.when(dp.isNotNull(), F.struct(dp.getField("time").alias("time"), *daily_fields))
    data = F.when(
        F.col("parsed"),
        F.struct(F.col("_p.elevation").try_cast("double").alias("elevation"), hourly.alias("hourly"), daily.alias("daily")),
    )
    pre_reject = F.when(~F.col("parsed"), F.lit("body is not one complete JSON object")).when(
        F.col("text_in_numbers") | F.col("other_in_numbers"), F.lit("text in a numeric array")
    )
    return parsed_bodies.select(
        "request_id",
        "source_file",
        "record_index",
        "landed_at",
        "municipality",
        "province",
        "type",
        "lat",
        "lon",
        "fetched_at",
        data.alias("data"),
        pre_reject.alias("_pre_reject"),
        F.get_json_object("body", "$.hourly").alias("_hourly_json"),
        F.get_json_object("body", "$.daily").alias("_daily_json"),
    )


def landing_scan(responses: DataFrame) -> DataFrame:
    """Per distinct archive row: ``parsed``, block sizes and whether numbers hold text."""
    scanned = parse_bodies(responses).select(
        "request_id",
        "parsed",
        F.when(F.col("parsed") & F.col("_p.hourly.time").isNotNull(), F.size(F.col("_p.hourly.time"))).alias("hourly_size"),
        F.when(F.col("parsed") & F.col("_p.daily.time").isNotNull(), F.size(F.col("_p.daily.time"))).alias("daily_size"),
        "text_in_numbers",
    )
    return scanned.groupBy("request_id").agg(
        *[F.first(c).alias(c) for c in ["parsed", "hourly_size", "daily_size", "text_in_numbers"]]
    )

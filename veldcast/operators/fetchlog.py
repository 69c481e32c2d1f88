"""Fetch outcomes and extraction summaries from the HTTP attempt log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veldcast.functions.rounding import round_half_away


def fetch_outcomes(attempts: DataFrame) -> DataFrame:
    """One row per request: attempts made, success, final status and error, waiting time.

    Repeated log lines share ``attempt_id``; the first aggregation collapses
    them (map-side), the second summarises each request.
    """
    lines = attempts.groupBy("attempt_id").agg(
        *[
            F.first(c).alias(c)
            for c in [
                "request_id",
                "run_id",
                "run_kind",
                "municipality",
                "province",
                "type",
                "attempt",
                "started_at",
                "wait_before_ms",
                "status_code",
                "error_kind",
            ]
        ]
    )
    per_request = lines.groupBy("request_id").agg(
        F.min("run_id").alias("run_id"),
        F.min("run_kind").alias("run_kind"),
        F.min("municipality").alias("municipality"),
        F.min("province").alias("province"),
        F.min("type").alias("type"),
        F.size(F.collect_set("attempt")).cast("bigint").alias("attempts"),
        F.coalesce(F.max(F.col("status_code") == 200), F.lit(False)).alias("succeeded"),
        F.max_by(F.struct("status_code", "error_kind"), F.struct("attempt", "started_at", "attempt_id")).alias("_final"),
        F.sum("wait_before_ms").cast("bigint").alias("total_wait_ms"),
        F.min("started_at").alias("first_started_at"),
    )
    return per_request.select(
        "request_id",
        "run_id",
        "run_kind",
        "municipality",
        "province",
        "type",
        "attempts",
        "succeeded",
        F.col("_final.status_code").alias("final_status_code"),
        F.col("_final.error_kind").alias("final_error_kind"),
        "total_wait_ms",
        "first_started_at",
        (~F.col("succeeded") & (F.col("attempts") == 3)).alias("exhausted"),
    )


def extraction_summary(outcomes: DataFrame) -> DataFrame:
    """Per run: overall, per location type and per province request counts and success rate.

    One grouping-sets aggregate (a single pass) instead of three scans.
    """
    grouped = outcomes.groupingSets(
        [["run_id"], ["run_id", "type"], ["run_id", "province"]], "run_id", "type", "province"
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("succeeded")).alias("succeeded"),
        F.grouping_id().alias("_gid"),
    )
    kind = F.when(F.col("_gid") == 3, "all").when(F.col("_gid") == 1, "type").otherwise("province")
    value = F.when(F.col("_gid") == 1, F.col("type")).when(F.col("_gid") == 2, F.col("province"))
    rate = round_half_away(
        F.try_divide(F.col("succeeded").cast("decimal(20,0)") * 100, F.col("requests").cast("decimal(20,0)")), 1
    ).cast("double")
    return grouped.select(
        "run_id",
        kind.alias("group_kind"),
        value.alias("group_value"),
        "requests",
        "succeeded",
        (F.col("requests") - F.col("succeeded")).alias("failed"),
        rate.alias("success_rate_pct"),
    )


#: Attempts per request, and the longest wait for an answer in ms.
ATTEMPTS = 3
LATE_MS = {"archive": 60_000, "forecast": 30_000}
OUTCOMES = ["good", "late", "error_status", "unusable_body", "no_answer"]


def run_health(requests: DataFrame) -> DataFrame:
    """Per run and attempt the outcomes of its requests, and the locations skipped after the last one.

    ``requests`` has ``answers`` in the order of the attempts, as
    ``recorded_requests`` gives them.  A request is tried until its first good
    answer.
    """

    def outcome(answer: Column) -> Column:
        limit = F.when(F.col("run_kind") == "archive", LATE_MS["archive"]).otherwise(LATE_MS["forecast"])
        usable = F.schema_of_variant(F.try_parse_json(answer["body"])).startswith("OBJECT")
        return (
            F.when(answer["answer_after_ms"].isNull() | answer["status_code"].isNull(), "no_answer")
            .when(answer["answer_after_ms"] > limit, "late")
            .when(answer["status_code"] >= 400, "error_status")
            .when(F.coalesce(usable, F.lit(False)), "good")
            .otherwise("unusable_body")
        )

    tried = F.transform(F.sequence(F.lit(1), F.lit(ATTEMPTS)), lambda n: outcome(F.get("answers", n - 1)))
    good_at = F.array_position("outcomes", "good")
    made = F.when(good_at > 0, good_at).otherwise(ATTEMPTS)
    attempts = (
        requests.select("run_kind", "run_date", "list_position", "municipality", tried.alias("outcomes"))
        .select("*", made.alias("made"), (good_at == 0).alias("skipped"), F.posexplode("outcomes").alias("before", "outcome"))
        .withColumn("attempt", (F.col("before") + 1).cast("int"))
    )
    counted = F.col("attempt") <= F.col("made")
    skipped = F.when(F.col("skipped") & (F.col("attempt") == ATTEMPTS), F.struct("list_position", "municipality"))
    runs = attempts.groupBy("run_kind", "run_date", "attempt").agg(
        F.count_if(counted).alias("requests"),
        *[F.count_if(counted & (F.col("outcome") == name)).alias(name) for name in OUTCOMES],
        F.sort_array(F.collect_list(skipped)).alias("skipped"),
    )
    return runs.select(
        "run_kind", "run_date", "attempt", "requests", *OUTCOMES,
        F.col("skipped.list_position").alias("skipped_positions"), F.col("skipped.municipality").alias("skipped_names"),
    )

"""A recorded weather service: requests are answered from stored replies.

``service_replies`` holds, per request, what each further attempt is
answered.  The replies travel with their request, so the fetcher runs
unchanged, on executors and without a network.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veldcast.session import send_with_tasks
from veldcast.sources.fetch import Answer, FetchPolicy, TransportError

send_with_tasks(__name__)

ARCHIVE_DAYS = 7
REQUEST_KEY = ["run_kind", "run_date", "list_position"]
_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def recorded_requests(places: DataFrame, replies: DataFrame, attempts: int = FetchPolicy.retries) -> DataFrame:
    """One request per location and recorded run, with the ``answers`` to its attempts in order.

    The runs are few (two kinds a day), so each location lists them itself.
    """
    runs = [
        F.struct(F.lit(r["run_kind"]).alias("run_kind"), F.lit(r["run_date"]).alias("run_date"))
        for r in replies.select("run_kind", "run_date").distinct().collect()
    ]
    every_run = F.array(*runs).cast("array<struct<run_kind:string,run_date:string>>")
    archive_end = F.when(F.col("run_kind") == "archive", F.col("run_date").try_cast("date"))
    requests = places.select(
        "list_position", F.col("name").alias("municipality"), "province", "type", "lat", "lon", F.inline(every_run)
    ).withColumns({"start_date": F.date_sub(archive_end, ARCHIVE_DAYS), "end_date": archive_end})
    in_order = Window.partitionBy(*REQUEST_KEY).orderBy("reply_id")
    answer = F.struct(
        "reply_id", F.date_format("answered_at", _TIME).alias("answered_at"), "answer_after_ms", "status_code", "body"
    )
    answers = (
        replies.dropDuplicates(["reply_id"])
        .withColumn("nth", F.row_number().over(in_order))
        .where(F.col("nth") <= attempts)
        .groupBy(*REQUEST_KEY)
        .agg(F.array_sort(F.collect_list(answer)).alias("answers"))
    )
    return requests.join(answers, REQUEST_KEY, "left")


def recorded_transport(params: dict, timeout_s: float, row: dict) -> Answer:
    """The recorded answer to this attempt of a request."""
    answers = row["answers"] if row["answers"] is not None else []
    if row["attempt"] > len(answers):
        raise TransportError("connection")
    answer = answers[row["attempt"] - 1]
    if answer["answer_after_ms"] is None or answer["answer_after_ms"] > timeout_s * 1000:
        raise TransportError("timeout")
    if answer["status_code"] is None or answer["status_code"] >= 400:
        raise TransportError("http", answer["status_code"])
    at = answer["answered_at"]
    return Answer(answer["body"], dt.datetime.fromisoformat(at) if at else None, answer["reply_id"])

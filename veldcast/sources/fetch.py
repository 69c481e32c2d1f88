"""Fetching forecasts and archives from the weather service on executors.

The request table (one row per location, plus a date window for archive
fetches) is spread over tasks; each task calls the service for its rows
with retries and pacing, and emits one row per request: the envelope body
as JSON text, the final status and the attempt log.  The transport (the
function that performs one HTTP call) and the sleep function are injected,
so the job runs against any endpoint - or none, in tests.

Cost notes: the total request rate is ``partitions x 1 / pacing``; task
retries repeat requests, so the output is written once before any second
action.  ``land`` turns successful results into landing files that the
archive loader reads.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veldcast.schemas import ARCHIVE_RESPONSES
from veldcast.session import send_with_tasks
from veldcast.sources.landing import JSON_OPTIONS

send_with_tasks(__name__)

# Variables requested from the service, per block.
HOURLY_VARIABLES = [
    "temperature_2m",
    "precipitation",
    "windspeed_10m",
    "relativehumidity_2m",
    "cloudcover",
    "visibility",
    "uv_index",
    "surface_pressure",
]
DAILY_VARIABLES = [
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "windspeed_10m_max",
    "sunrise",
    "sunset",
    "daylight_duration",
    "weathercode",
]
DEFAULT_TIMEZONE = "Africa/Johannesburg"

FETCH_RESULT_SCHEMA = (
    "list_position bigint, municipality string, province string, type string, lat double, lon double, "
    "start_date string, end_date string, fetched_at timestamp_ntz, status_code int, error_kind string, "
    "attempts int, total_wait_ms bigint, body string, run_kind string, run_date string, answer_id bigint"
)


class TransportError(Exception):
    """A failed call: ``kind`` is timeout, connection or http."""

    def __init__(self, kind: str, status_code: int | None = None, message: str = ""):
        super().__init__(message or kind)
        self.kind = kind
        self.status_code = status_code


@dataclass(frozen=True)
class Answer:
    """A body with the time and id that the service gave it."""

    body: str
    answered_at: dt.datetime | None
    answer_id: int | None


# A transport performs one call: (query parameters, timeout in seconds, the
# request row with its ``attempt`` number) -> response body text, or an Answer;
# it raises TransportError on failure.
Transport = Callable[[dict, float, dict], str | Answer]


@dataclass(frozen=True)
class FetchPolicy:
    """Retry and pacing rules: up to ``retries`` attempts; ``2**attempt`` s after a
    timeout, ``error_wait_s`` after other errors; ``pacing_s`` between locations.
    Archive windows are answered more slowly and have their own timeout."""

    retries: int = 3
    timeout_s: float = 30.0
    archive_timeout_s: float = 60.0
    error_wait_s: float = 2.0
    pacing_s: float = 0.5
    forecast_days: int = 1
    timezone: str = DEFAULT_TIMEZONE


def request_params(row: dict, policy: FetchPolicy) -> dict:
    """Query parameters for one location (an archive request when it carries dates)."""
    params = {
        "latitude": row["lat"],
        "longitude": row["lon"],
        "hourly": ",".join(HOURLY_VARIABLES),
        "daily": ",".join(DAILY_VARIABLES),
        "timezone": policy.timezone,
    }
    if row.get("start_date") and row.get("end_date"):
        params["start_date"] = str(row["start_date"])
        params["end_date"] = str(row["end_date"])
    else:
        params["forecast_days"] = policy.forecast_days
    return params


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def is_json_object(body: str | None) -> bool:
    """Whether a body is one complete JSON object."""
    try:
        return isinstance(json.loads(body, parse_constant=_refuse), dict)
    except (TypeError, ValueError, RecursionError):
        return False


def fetch_one(
    row: dict,
    transport: Transport,
    policy: FetchPolicy,
    sleep: Callable[[float], None],
    clock: Callable[[], dt.datetime] = dt.datetime.now,
) -> dict:
    """Call the service for one request; any error and any body that is no JSON object is tried again."""
    waited_ms = 0
    last_kind, last_status = None, None
    archive = row.get("run_kind") == "archive" or bool(row.get("start_date"))
    timeout = policy.archive_timeout_s if archive else policy.timeout_s
    for attempt in range(1, policy.retries + 1):
        row["attempt"] = attempt
        try:
            answer = transport(request_params(row, policy), timeout, row)
            if not isinstance(answer, Answer):
                answer = Answer(answer, clock(), None)
            if is_json_object(answer.body):
                done = dict(status_code=200, error_kind=None, attempts=attempt, total_wait_ms=waited_ms, body=answer.body)
                return done | dict(fetched_at=answer.answered_at, answer_id=answer.answer_id)
            last_kind, last_status = "body", 200
        except TransportError as err:
            last_kind, last_status = err.kind, err.status_code
        except TimeoutError:
            last_kind, last_status = "timeout", None
        except Exception:  # such as a connection that breaks while the body is read
            last_kind, last_status = "connection", None
        if attempt < policy.retries:
            wait = 2**attempt if last_kind == "timeout" else policy.error_wait_s
            waited_ms += int(wait * 1000)
            sleep(wait)
    failed = dict(status_code=last_status, error_kind=last_kind, attempts=policy.retries, total_wait_ms=waited_ms, body=None)
    return failed | dict(fetched_at=clock(), answer_id=None)


def _fetch_batches(transport: Transport, policy: FetchPolicy, sleep, clock) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = True
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                if not first:
                    sleep(policy.pacing_s)
                first = False
                result = fetch_one(row, transport, policy, sleep, clock)
                out.append(
                    {
                        "list_position": row.get("list_position"),
                        "municipality": row["municipality"],
                        "province": row["province"],
                        "type": row["type"],
                        "lat": row["lat"],
                        "lon": row["lon"],
                        "start_date": str(row["start_date"]) if row.get("start_date") is not None else None,
                        "end_date": str(row["end_date"]) if row.get("end_date") is not None else None,
                        "run_kind": row.get("run_kind"),
                        "run_date": row.get("run_date"),
                        **result,
                    }
                )
            # as objects, for a column of ids with a null would become floats and lose digits
            found = pd.DataFrame(out, columns=[c.split()[0] for c in FETCH_RESULT_SCHEMA.split(", ")], dtype=object)
            yield found.astype({"fetched_at": "datetime64[us]", "status_code": "Int32", "answer_id": "Int64"})

    return run


def fetch(
    requests: DataFrame,
    transport: Transport,
    policy: FetchPolicy = FetchPolicy(),
    partitions: int | None = None,
    sleep: Callable[[float], None] = time.sleep,
    clock: Callable[[], dt.datetime] = dt.datetime.now,
) -> DataFrame:
    """One result row per request row, fetched on executors.

    ``requests`` has ``municipality, province, type, lat, lon`` and
    optionally ``list_position``, ``start_date``, ``end_date``; other
    columns are handed to the transport with the row, and ``run_kind`` and
    ``run_date`` are kept.  ``partitions`` sets how many tasks call the
    service at once, by default one per core: a small request table would
    otherwise be read by a single task.
    """
    cols = requests.columns
    standard = {"list_position", "municipality", "province", "type", "lat", "lon", "start_date", "end_date"}
    prepared = requests.select(
        F.col("list_position") if "list_position" in cols else F.lit(None).cast("bigint").alias("list_position"),
        "municipality",
        "province",
        "type",
        "lat",
        "lon",
        (F.col("start_date").cast("string") if "start_date" in cols else F.lit(None).cast("string")).alias("start_date"),
        (F.col("end_date").cast("string") if "end_date" in cols else F.lit(None).cast("string")).alias("end_date"),
        *[c for c in cols if c not in standard],
    )
    tasks = partitions or requests.sparkSession.sparkContext.defaultParallelism
    return prepared.repartition(tasks).mapInPandas(_fetch_batches(transport, policy, sleep, clock), FETCH_RESULT_SCHEMA)


def responses_of(results: DataFrame) -> DataFrame:
    """Successful results with the landing columns and the body as text; failed requests are skipped.

    ``source_file`` names the run.  ``request_id`` is the id that the service
    gave its answer, or else a hash of the run, the place and the fetch time.
    ``record_index`` is the list position, or 0 where that is absent or exceeds an
    int; ``request_id`` tells the records apart without it.
    """
    run = F.concat_ws("/", F.lit("landing"), F.coalesce("run_kind", F.lit("fetch")), F.coalesce("run_date", F.to_date("fetched_at").cast("string")))
    own_id = F.xxhash64(run, "list_position", "municipality", "province", "fetched_at")
    return results.where(F.col("body").isNotNull()).select(
        F.coalesce("answer_id", own_id).alias("request_id"),
        run.alias("source_file"),
        F.coalesce(F.col("list_position").try_cast("int"), F.lit(0)).alias("record_index"),
        F.localtimestamp().alias("landed_at"),
        *[c for c in ARCHIVE_RESPONSES.fieldNames() if c in results.columns],
    )


def land(results: DataFrame, landing_dir: str) -> str:
    """Write successful results as JSON Lines into the new folder ``landing_dir``."""
    responses_of(results).write.options(**JSON_OPTIONS).json(landing_dir)
    return landing_dir


def read_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed responses, as the archive loader takes them."""
    return spark.read.schema(ARCHIVE_RESPONSES).options(**JSON_OPTIONS).json(landing_dir)


def http_transport(base_url: str) -> Transport:
    """A transport over plain HTTP GET (standard library only)."""
    import urllib.error
    import urllib.parse
    import urllib.request

    def call(params: dict, timeout: float, row: dict) -> str:
        url = f"{base_url}?{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            raise TransportError("http", err.code, str(err)) from err
        except TimeoutError as err:
            raise TransportError("timeout", None, str(err)) from err
        except urllib.error.URLError as err:
            kind = "timeout" if isinstance(err.reason, TimeoutError) else "connection"
            raise TransportError(kind, None, str(err)) from err

    return call


def backfill_requests(places: DataFrame, as_of: dt.date | str, days: int = 90) -> DataFrame:
    """Archive requests: every list entry with the window [as_of - days, as_of] (inclusive)."""
    end = F.lit(as_of).cast("date")
    return places.select(
        "list_position",
        F.col("name").alias("municipality"),
        "province",
        "type",
        "lat",
        "lon",
        F.date_sub(end, days).alias("start_date"),
        end.alias("end_date"),
    )


def sample_locations(places: DataFrame, n: int | None = 10) -> DataFrame:
    """The ``n`` first list entries; all of them when ``n`` is 0 or None."""
    if not n:
        return places
    return places.orderBy("list_position").limit(n)


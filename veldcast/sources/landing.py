"""Landing files: choose what a run loads, and write envelopes as JSON Lines.

Landing output is JSON Lines (one envelope per line), which Spark splits
across tasks; a single JSON array per file would be read by one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veldcast.schemas import FORECAST_ENVELOPES

# Microsecond timestamps survive the JSON round trip only with an explicit format.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "dateFormat": "yyyy-MM-dd"}


class MissingLandingFile(FileNotFoundError):
    """A run found no landing file it needs."""


def select_files(forecast: DataFrame, archive: DataFrame, as_of: dt.date | str) -> DataFrame:
    """``kind, source_file``: the forecast files of ``as_of`` and the last archive file by name.

    Raises ``MissingLandingFile`` when either is missing.
    """
    folder = f"landing/forecast/{as_of}/"
    pattern = "(^|/)" + folder.replace(".", "[.]") + "[^/]+$"
    forecasts = (
        forecast.select("source_file")
        .where(F.col("source_file").rlike(pattern))
        .distinct()
        .select(F.lit("forecast").alias("kind"), "source_file")
    )
    newest = archive.agg(F.max("source_file").alias("source_file")).where(F.col("source_file").isNotNull())
    backfill = newest.select(F.lit("backfill").alias("kind"), "source_file")
    if forecasts.isEmpty():
        raise MissingLandingFile(f"no forecast landing file under {folder}")
    if backfill.isEmpty():
        raise MissingLandingFile("no backfill landing file")
    return forecasts.unionByName(backfill)


def distinct_envelopes(forecast: DataFrame) -> DataFrame:
    """One row per envelope; copies (same ``request_id``) collapse map-side."""
    cols = [f.name for f in FORECAST_ENVELOPES.fields]
    return forecast.groupBy("request_id").agg(F.first(F.struct(*cols)).alias("r")).select("r.*")


def placed_by_file(forecast: DataFrame) -> DataFrame:
    """Each source file's distinct envelopes, ready to be written by file.

    Range partitioning keeps each task on a few neighbouring files while a
    very large file is still split over several tasks.  Copies meet there
    too, so the long rows are shuffled only once.
    """
    n = int(forecast.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    key = ["source_file", "request_id"]
    return forecast.select(*[f.name for f in FORECAST_ENVELOPES.fields]).repartitionByRange(n, *key).dropDuplicates(key)


def write_landing(forecast: DataFrame, out_dir: str) -> str:
    """Write each source file's distinct envelopes as JSON Lines under a folder named after it.

    Dynamic partition overwrite replaces only the folders of the files in
    this batch; other files' earlier output stays.
    """
    (
        placed_by_file(forecast)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**JSON_OPTIONS)
        .partitionBy("source_file")
        .json(out_dir)
    )
    return out_dir


def read_landing(spark, out_dir: str) -> DataFrame:
    """Read JSON Lines landing output back with the envelope schema."""
    cols = [f.name for f in FORECAST_ENVELOPES.fields]
    return spark.read.schema(FORECAST_ENVELOPES).options(**JSON_OPTIONS).json(out_dir).select(*cols)


def _digests(envelopes: DataFrame, name: str) -> DataFrame:
    """``source_file``, ``request_id`` and a digest of the whole row, nulls and array order included."""
    row = F.to_json(F.struct(*[f.name for f in FORECAST_ENVELOPES.fields]), {**JSON_OPTIONS, "ignoreNullFields": "false"})
    return envelopes.select("source_file", "request_id", F.unhex(F.sha2(row, 256)).alias(name))


def verify_landing(forecast: DataFrame, written: DataFrame) -> DataFrame:
    """Per source file: distinct rows written and whether the read-back equals them exactly.

    Rows are compared by digest, so that only digests are shuffled.
    """
    key = ["source_file", "request_id"]
    joined = _digests(forecast, "a").dropDuplicates(key).join(_digests(written, "b"), key, "full_outer")
    return joined.groupBy("source_file").agg(
        F.count("a").alias("records"),
        F.coalesce(F.min(F.col("a").eqNullSafe(F.col("b"))), F.lit(True)).alias("read_back_equal"),
    )

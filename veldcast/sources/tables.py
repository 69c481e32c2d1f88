"""Explicit-schema readers for the landed tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from veldcast.schemas import INPUT_SCHEMAS

# Tables whose rows are heavy to process (nested arrays, long JSON bodies)
# and the column that keeps a row's copies together when they are spread.
SPREAD_KEYS = {
    "forecast_envelopes": "request_id",
    "archive_responses": "request_id",
    "fetch_attempts": "request_id",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, key: str) -> DataFrame:
    """Give a scan at least one partition per core.

    A small file in one row group is a single task, and the per-row work on
    these tables is CPU-heavy.  When the scan has fewer partitions than the
    cluster has cores, rows are hash-partitioned on ``key`` (copies stay
    together, and aggregations on the key reuse the partitioning).  A large
    scan already has many splits and is left alone: no shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


@dataclass(frozen=True)
class Inputs:
    """The landed tables of one data folder, read lazily."""

    spark: SparkSession
    folder: str

    def _read(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.folder, name)
        key = SPREAD_KEYS.get(name)
        return spread(df, key) if key else df

    @property
    def places(self) -> DataFrame:
        return self._read("places")

    @property
    def forecast_envelopes(self) -> DataFrame:
        return self._read("forecast_envelopes")

    @property
    def archive_responses(self) -> DataFrame:
        return self._read("archive_responses")

    @property
    def fetch_attempts(self) -> DataFrame:
        return self._read("fetch_attempts")

    @property
    def service_replies(self) -> DataFrame:
        return self._read("service_replies")

    @property
    def landing_documents(self) -> DataFrame:
        return self._read("landing_documents")

    @property
    def check_specs(self) -> DataFrame:
        return self._read("check_specs")

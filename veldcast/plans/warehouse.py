"""Parquet warehouse with bronze, silver and quarantine tables under one root.

Tables are plain Parquet folders; the large ones are partitioned by
``weather_date`` so that reports and the insert-if-absent probe prune by
date.  Every write is *insert-if-absent* on the table's key: rows whose key
is already stored are dropped with an anti-join before the append.  That
makes every load idempotent - a replay, or a rerun after a crash between
two table writes, adds nothing that is already there - under one writer at
a time.

The silver tables are only ever appended to, and each of their rows keeps the
landing time of its envelope.  So they are their own log: ``read_log`` shows
when rows were added, and a filter on ``landed_at`` gives a table as it was at
any earlier time.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from veldcast.operators.bronze import BRONZE_KEY
from veldcast.schemas import BRONZE, DIM_MUNICIPALITIES, QUARANTINE, SILVER_DAILY, SILVER_HOURLY


@dataclass(frozen=True)
class TableSpec:
    schema: StructType
    key: tuple[str, ...]
    partition: str | None = None
    logged: bool = False

    @property
    def stored(self) -> StructType:
        """The schema with the landing time that rows of a logged table keep."""
        return StructType([*self.schema.fields, LANDED_AT]) if self.logged else self.schema


#: Which version of a replaced table is in use; the newest counts.
VERSION_LOG, VERSIONS = "versions", "name string, version long"

#: Raw JSON text and repeated names shrink far more with it than with the default.
COMPRESSION = "zstd"

LANDED_AT = StructField("landed_at", TimestampNTZType())

TABLES: dict[str, TableSpec] = {
    "bronze.raw_weather_hourly": TableSpec(BRONZE, tuple(BRONZE_KEY), "weather_date"),
    "bronze.raw_weather_daily": TableSpec(BRONZE, tuple(BRONZE_KEY), "weather_date"),
    "silver.dim_municipalities": TableSpec(DIM_MUNICIPALITIES, ("municipality", "province")),
    "silver.weather_hourly": TableSpec(SILVER_HOURLY, ("municipality_id", "recorded_at"), "weather_date", logged=True),
    "silver.weather_daily": TableSpec(SILVER_DAILY, ("municipality_id", "weather_date"), "weather_date", logged=True),
    "quarantine.rejected_envelopes": TableSpec(QUARANTINE, ("request_id", "record_index")),
}


def read_dates(spark: SparkSession, path: str, schema: StructType, dates: Collection[dt.date]) -> DataFrame:
    """The rows of some dates of a table stored by ``weather_date``; the folders of other dates are not even listed."""
    reader = spark.read.schema(schema).option("basePath", path)
    try:
        return reader.parquet(f"{path}/weather_date={{{','.join(map(str, dates))}}}").select(*schema.names)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class Warehouse:
    """The warehouse tables under ``root`` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.versions = self._current_versions()
        for name in TABLES:
            self._create_if_absent(name)

    def path(self, name: str) -> str:
        namespace, table = name.split(".")
        version = self.versions.get(name)
        return f"{self.root}/{namespace}/{table}" + (f"-{version}" if version else "")

    def _current_versions(self) -> dict[str, int]:
        """The version of each table that was ever replaced."""
        try:
            log = self.spark.read.schema(VERSIONS).parquet(f"{self.root}/{VERSION_LOG}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r["name"]: r["version"] for r in log.groupBy("name").agg(F.max("version").alias("version")).collect()}

    def _create_if_absent(self, name: str) -> None:
        spec = TABLES[name]
        empty = self.spark.createDataFrame([], spec.stored)
        writer = empty.write.mode("ignore")
        if spec.partition:
            writer = writer.partitionBy(spec.partition)
        writer.parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.read_log(name).select(*TABLES[name].schema.names)

    def read_log(self, name: str) -> DataFrame:
        """The table with ``landed_at``, from which on each row was stored (logged tables only)."""
        stored = TABLES[name].stored
        return self.spark.read.schema(stored).parquet(self.path(name)).select(*stored.names)

    def insert_if_absent(self, name: str, rows: DataFrame, dates: list | None = None, placed: bool = False) -> None:
        """Append the rows of ``rows`` whose key is not stored yet.

        ``dates`` (the batch's distinct ``weather_date`` values, bounded by
        the calendar) limits the stored side of the probe to those
        partitions, so the cost follows the batch and not the history.
        ``placed`` is for ``append``.
        """
        self.append(name, self.absent(name, rows, dates), placed)

    def absent(self, name: str, rows: DataFrame, dates: list | None = None) -> DataFrame:
        """The rows whose key is not stored yet; ``dates`` as for ``insert_if_absent``."""
        spec = TABLES[name]
        stored = self.read(name)
        if spec.partition and dates is not None:
            stored = stored.where(F.col(spec.partition).isin(dates))
        return rows.join(stored.select(*spec.key), list(spec.key), "left_anti")

    def append(self, name: str, rows: DataFrame, placed: bool = False) -> None:
        """Append ``rows`` as they are.

        Rows of partitioned tables are rebalanced by date: a small date goes
        to one task and gains one file, a large one is split over as many
        tasks as its size asks for.  Rows that are ``placed`` lie so already.
        """
        self._write(name, rows, self.path(name), placed)

    def _write(self, name: str, rows: DataFrame, path: str, placed: bool = False) -> None:
        spec = TABLES[name]
        rows = rows.select(*spec.stored.names)
        if spec.partition and not placed:
            rows = rows.hint("rebalance", spec.partition)
        writer = rows.write.mode("append").option("compression", COMPRESSION)
        if spec.partition:
            writer = writer.partitionBy(spec.partition)
        writer.parquet(path)

    def replace(self, tables: dict[str, DataFrame], placed: Collection[str] = ()) -> None:
        """Make each table's rows, which may derive from the tables themselves, its whole content.

        They go to new folders, and one small file then switches all tables
        at once: a stop before that leaves the former content in use.  The
        former folders stay for whoever still reads them.  ``placed`` names the
        tables whose rows already lie as ``append`` would place them.
        """
        version = time.time_ns()  # above all earlier ones
        for name, rows in tables.items():
            self._write(name, rows, f"{self.root}/{name.replace('.', '/')}-{version}", name in placed)
        switched = self.spark.createDataFrame([(name, version) for name in tables], VERSIONS)
        switched.coalesce(1).write.mode("append").parquet(f"{self.root}/{VERSION_LOG}")
        self.versions |= dict.fromkeys(tables, version)

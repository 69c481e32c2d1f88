"""Streams that keep one small record per key, whatever the order in which its parts arrive.

The record is a streaming aggregate without a watermark: its state lies on
disk and never expires, so a part may come weeks after the others.  After each
batch the records that changed are stored in a folder named by the batch.  A
batch that is repeated after a stop overwrites its own folder, and a record can
be merged with its earlier versions, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from veldcast.operators import heat
from veldcast.plans.warehouse import TABLES, Warehouse
from veldcast.schemas import FETCH_ATTEMPTS
from veldcast.streaming.ingest import StreamSource

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_records(spark: SparkSession, root: str, records: Callable[[SparkSession], DataFrame]) -> None:
    """Run the streaming aggregate that ``records`` builds until its sources are read, storing each batch under ``root``."""
    session = spark.newSession()  # the state settings stay out of the caller's session
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))

    def store(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{root}/records/batch={batch}")

    query = (
        records(session)
        .writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stored_records(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All versions of all records, with the ``batch`` that stored them."""
    spark.createDataFrame([], f"{schema}, batch bigint").write.mode("ignore").partitionBy("batch").parquet(f"{root}/records")
    return spark.read.schema(f"{schema}, batch bigint").parquet(f"{root}/records")


# ------------------------------------------------------------------ fetches that never landed

REQUEST = "request_id bigint, run_id string, succeeded boolean, landed boolean"


def match_landings(spark: SparkSession, root: str, attempts: StreamSource, landings: Sequence[StreamSource]) -> None:
    """Follow the fetch log and the landed envelopes; keep per request whether it succeeded and whether it landed."""

    def requests(session: SparkSession) -> DataFrame:
        log = attempts.read(session, FETCH_ATTEMPTS)
        seen = log.select("request_id", "run_id", F.coalesce(F.col("status_code") == 200, F.lit(False)).alias("succeeded"), F.lit(False).alias("landed"))
        for source in landings:
            envelopes = source.read(session, StructType([StructField("request_id", LongType())]))
            seen = seen.unionByName(envelopes.withColumns({"run_id": F.lit(None).cast("string"), "succeeded": F.lit(False), "landed": F.lit(True)}))
        return seen.groupBy("request_id").agg(*[F.max(c).alias(c) for c in ("run_id", "succeeded", "landed")])

    keep_records(spark, root, requests)


def missing_landings(spark: SparkSession, root: str) -> DataFrame:
    """Per run the requests that succeeded, those of them that landed, and the ids of the rest."""
    latest = stored_records(spark, root, REQUEST).groupBy("request_id").agg(*[F.max(c).alias(c) for c in ("run_id", "succeeded", "landed")])
    missing = F.when(F.col("succeeded") & ~F.col("landed"), F.col("request_id"))
    return (
        latest.where("run_id IS NOT NULL")
        .groupBy("run_id")
        .agg(
            F.count_if("succeeded").alias("succeeded"),
            F.count_if(F.col("succeeded") & F.col("landed")).alias("landed"),
            F.sort_array(F.collect_list(missing)).alias("missing_requests"),
        )
    )


# ------------------------------------------------------------------ heat

HOT_DAYS = "municipality_id int, hot_days array<struct<weather_date:date,temperature_max_c:decimal(5,2),landed_at:timestamp_ntz>>"


def follow_hot_days(spark: SparkSession, root: str, warehouse: Warehouse, threshold_c: float = heat.THRESHOLD_C) -> None:
    """Follow the stored daily rows; keep each location's hot days, which the calendar bounds."""
    table = "silver.weather_daily"

    def hot_days(session: SparkSession) -> DataFrame:
        days = session.readStream.schema(TABLES[table].stored).parquet(warehouse.path(table))
        hot = days.where(F.col("temperature_max_c") >= F.lit(threshold_c).cast(DecimalType(5, 2)))
        return hot.groupBy("municipality_id").agg(F.collect_set(F.struct("weather_date", "temperature_max_c", "landed_at")).alias("hot_days"))

    keep_records(spark, root, hot_days)


def heat_alerts(spark: SparkSession, root: str, dim: DataFrame, min_days: int = heat.MIN_DAYS) -> DataFrame:
    """Each location's runs of hot days, from the newest record of every location."""
    latest = stored_records(spark, root, HOT_DAYS).groupBy("municipality_id").agg(F.max_by("hot_days", "batch").alias("hot_days"))
    runs = heat.heat_runs(latest.select("municipality_id", F.inline("hot_days")), min_days)
    columns = ["municipality_id", "municipality", "province", "first_date", "last_date", "days", "peak_c", "alerted_at"]
    return runs.join(dim.select("municipality_id", "municipality", "province"), "municipality_id").select(*columns)

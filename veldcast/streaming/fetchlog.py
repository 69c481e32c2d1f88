"""Extraction summary maintained while fetch-log lines stream in.

Each micro-batch appends its new log lines to a stored log (insert-if-absent
on ``attempt_id``, so a line repeated across batches counts once), then
recomputes the outcomes and summary of the runs it touched from the stored
log and replaces those runs' partitions.  A request whose attempts arrive
in different batches is summarised from all of them; a replayed batch
changes nothing, so restarts are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veldcast.operators import fetchlog
from veldcast.schemas import FETCH_ATTEMPTS
from veldcast.streaming.ingest import StreamSource


class ExtractionSummaryView:
    """Stored attempt log and per-run summary under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log_path = f"{root}/fetch_log"
        self.summary_path = f"{root}/extraction_summary"
        empty = spark.createDataFrame([], FETCH_ATTEMPTS)
        empty.write.mode("ignore").partitionBy("run_id").parquet(self.log_path)
        no_runs = fetchlog.extraction_summary(fetchlog.fetch_outcomes(empty)).limit(0)
        no_runs.write.mode("ignore").partitionBy("run_id").parquet(self.summary_path)
        self.schema = no_runs.schema

    def stored_log(self) -> DataFrame:
        cols = [f.name for f in FETCH_ATTEMPTS.fields]
        return self.spark.read.schema(FETCH_ATTEMPTS).parquet(self.log_path).select(*cols)

    def add(self, batch: DataFrame) -> None:
        lines = batch.dropDuplicates(["attempt_id"])
        runs = [r["run_id"] for r in lines.select("run_id").distinct().collect()]
        if not runs:
            return
        stored = self.stored_log().where(F.col("run_id").isin(runs))
        fresh = lines.join(stored.select("attempt_id"), "attempt_id", "left_anti")
        # rebalanced, so that a run gains one file and not one from every task
        rows = fresh.select(*[f.name for f in FETCH_ATTEMPTS.fields]).hint("rebalance", "run_id")
        rows.write.mode("append").partitionBy("run_id").parquet(self.log_path)
        touched = self.stored_log().where(F.col("run_id").isin(runs))
        summary = fetchlog.extraction_summary(fetchlog.fetch_outcomes(touched))
        # its files are tiny but many, so all cores write them
        (
            summary.repartition(self.spark.sparkContext.defaultParallelism, "run_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id")
            .parquet(self.summary_path)
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.summary_path).select(
            "run_id", "group_kind", "group_value", "requests", "succeeded", "failed", "success_rate_pct"
        )


def summarise_stream(spark: SparkSession, source: StreamSource, view: ExtractionSummaryView, checkpoint: str) -> None:
    """Run the fetch-log stream until all landed log files are processed, then stop."""

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        view.add(batch)

    query = (
        source.read(spark, FETCH_ATTEMPTS)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

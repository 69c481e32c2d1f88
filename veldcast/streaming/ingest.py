"""Incremental ingest of landed forecast files with Structured Streaming.

The file source keeps a checkpoint of the files already read; each
micro-batch is loaded with the batch loader (validation, quarantine, bronze,
silver with insert-if-absent).  ``foreachBatch`` is at-least-once, and the
loader is idempotent, so a batch replayed after a failure adds nothing:
together that gives exactly-once tables.  A run with nothing new reads
nothing.

Within a batch the earliest *landed* envelope wins a key (then the usual
fetch order); across batches stored rows win, so files must arrive in
landing order - which the file source gives by modification time.

No watermark is used: late files still load when their keys are new, and
the dedup is against the stored table, not against streaming state.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from veldcast.operators import dimension, envelopes
from veldcast.plans import jobs
from veldcast.plans.goldtables import GoldTables
from veldcast.plans.warehouse import Warehouse
from veldcast.schemas import FORECAST_ENVELOPES

LANDED_FIRST = ["landed_at"]


@dataclass(frozen=True)
class StreamSource:
    """Where landed files appear: a folder, its format and an optional file-name filter."""

    path: str
    fmt: str = "json"
    glob: str | None = None
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession, schema) -> DataFrame:
        reader = spark.readStream.schema(schema).format(self.fmt)
        if self.glob:
            reader = reader.option("pathGlobFilter", self.glob)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        if self.fmt == "json":
            reader = reader.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        return reader.load(self.path)


def ingest(
    spark: SparkSession,
    source: StreamSource,
    warehouse: Warehouse,
    checkpoint: str,
    places: DataFrame,
    gold_tables: GoldTables | None = None,
    loaded_at=None,
) -> None:
    """Run the ingest stream until every landed file is loaded (``availableNow``), then stop.

    The dimension is seeded from ``places`` before the stream starts.  Each
    batch brings ``gold_tables`` up to date for its dates.
    """
    stamp = loaded_at or dt.datetime.now()
    dim = jobs.seed(warehouse, places, stamp)
    lookup = dimension.lookup_side(dim)

    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        typed = envelopes.type_envelopes(batch, lookup, "forecast")
        report = jobs.write_typed(warehouse, typed, stamp, order_prefix=LANDED_FIRST)
        if gold_tables is not None:
            gold_tables.refresh(report.dates)

    query = (
        source.read(spark, FORECAST_ENVELOPES)
        .writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

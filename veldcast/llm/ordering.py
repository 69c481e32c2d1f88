"""Order inside groups of any size: places, running sums and digests without holding a group in one task's memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veldcast.session import checkpoint_root

#: Characters of a text by which rows are dealt over tasks; the order inside a task compares whole texts.
TEXT_PREFIX = 32
#: Consecutive positions that one window adds up; longer groups are added up window by window.
RUN = 1024


def in_order(rows: DataFrame, group: str, order: Sequence[str], texts: Sequence[str] = ()) -> DataFrame:
    """The rows with ``place``, a number that grows with ``group``, ``order`` and ``texts`` (nulls first).

    Rows are sorted by ranges, so a long group is spread over several tasks;
    ``place`` shifted right by 33 bits tells the task.  The result is
    checkpointed, for places must not change when a task is repeated.
    """
    checkpoint_root(rows.sparkSession)
    ranges = [F.substring(name, 1, TEXT_PREFIX) for name in texts]
    dealt = rows.repartitionByRange(group, *order, *ranges).sortWithinPartitions(group, *order, *texts)
    return dealt.withColumn("place", F.monotonically_increasing_id()).checkpoint()


def numbered(placed: DataFrame, group: str) -> DataFrame:
    """Rows of ``in_order`` with ``position`` (1, 2, 3... in each group) and ``group_rows``."""
    task = F.shiftright("place", 33)
    pieces = placed.groupBy(group, task.alias("_task")).agg(F.min("place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(group)
    before = F.sum("_rows").over(whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    offsets = pieces.select(
        group, "_task", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift"), F.sum("_rows").over(whole).alias("group_rows")
    )
    joined = placed.withColumn("_task", task).join(offsets, [group, "_task"])
    return joined.withColumn("position", F.col("place") + F.col("_shift")).drop("_task", "_shift")


def running_sums(rows: DataFrame, group: Sequence[str], position: str, columns: Sequence[str]) -> DataFrame:
    """The rows with ``sum_<column>``: the total of a column up to and with each ``position`` (dense whole numbers) of its group."""
    run = F.floor(F.col(position) / RUN)
    runs = rows.groupBy(*group, run.alias("_run")).agg(*[F.sum(c).alias(f"_{c}") for c in columns])
    earlier = Window.partitionBy(*group).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(*group, "_run", *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in columns])
    inside = Window.partitionBy(*group, "_run").orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    local = rows.withColumn("_run", run).withColumns({f"sum_{c}": F.sum(c).over(inside) for c in columns})
    joined = local.join(offsets, [*group, "_run"])
    return joined.withColumns({f"sum_{c}": F.col(f"sum_{c}") + F.col(f"_{c}") for c in columns}).drop("_run", *[f"_{c}" for c in columns])


def joined_sha256(rows: DataFrame, group: Sequence[str], order: str, value: str, separator: str) -> DataFrame:
    """Per group ``sha256``: the lowercase hex digest of its values in order, joined by ``separator``.

    Each task reads its groups as a sorted stream and keeps one digest at a time.
    """
    group, schema = list(group), rows.select(*group).schema.add("sha256", "string")

    def digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, digest = None, None
        for frame in frames:
            done = []
            for *found, text in frame[[*group, value]].itertuples(index=False, name=None):
                if digest is None or found != key:
                    if digest is not None:
                        done.append([*key, digest.hexdigest()])
                    key, digest = found, hashlib.sha256()
                else:
                    digest.update(separator.encode())
                digest.update(text.encode())
            yield pd.DataFrame(done, columns=schema.names)
        if digest is not None:
            yield pd.DataFrame([[*key, digest.hexdigest()]], columns=schema.names)

    dealt = rows.select(*group, order, value).repartition(*group).sortWithinPartitions(*group, order)
    return dealt.mapInPandas(digests, schema)

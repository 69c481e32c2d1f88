"""Ranking without funnelling a whole partition key into one task.

``rank() OVER (PARTITION BY d ORDER BY v DESC NULLS FIRST)`` sends every row
of a date to one task; with a growing location list that group is
unbounded.  The rank of a row only depends on how many rows of its group
sort strictly before it, so it is computed from per-value counts instead:

1. ``groupBy(group + [v]).count()``: partial aggregation map-side, one row
   per distinct value (bounded by the value domain, not by the data).
2. A running sum of those counts per group gives each value's rank.
3. The ranks join back on ``group + [v]`` (null-safe, so NULL values rank
   first as their own tie group).

Ties share a rank and leave gaps (1, 2, 2, 4), like SQL ``RANK``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_desc_nulls_first(
    df: DataFrame, group: Sequence[str], value: str, rank_name: str
) -> DataFrame:
    """Add ``rank_name`` (bigint): rank of ``value`` descending, NULLs first, within ``group``."""
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    ahead = Window.partitionBy(*group).orderBy(F.col(value).desc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = counts.select(
        *[F.col(c).alias(f"_k_{c}") for c in group],
        F.col(value).alias("_k_value"),
        (F.coalesce(F.sum("_n").over(ahead), F.lit(0)) + 1).cast("bigint").alias(rank_name),
    )
    cond = [df[c] == ranks[f"_k_{c}"] for c in group] + [df[value].eqNullSafe(ranks["_k_value"])]
    joined = df.join(ranks, cond, "inner")
    return joined.drop(*[f"_k_{c}" for c in group], "_k_value")

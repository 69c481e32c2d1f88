"""Declarative data-quality checks compiled to aggregate columns.

A check is a row of a specification table: ``check_id, layer, table_name,
check_name, metric, column_name, operator, threshold, fail_condition,
key_columns``.  The specification is configuration (a few dozen rows), so
it is read on the driver and compiled into Spark expressions; the data never
leaves the executors.  All checks on one table are evaluated in a single
aggregate pass; ``duplicate_count`` checks need their own group-by.

``passed`` is ``value <operator> threshold`` and false when value is NULL.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veldcast.session import send_with_tasks

send_with_tasks(__name__)

RESULT_COLUMNS = [
    "check_id",
    "layer",
    "table_name",
    "check_name",
    "metric",
    "value",
    "operator",
    "threshold",
    "passed",
]


class ChecksFailed(RuntimeError):
    """Raised by a gate when at least one check failed; carries the failing rows."""

    def __init__(self, failures: list):
        names = ", ".join(f"{r['check_id']}:{r['check_name']}" for r in failures)
        super().__init__(f"{len(failures)} data-quality check(s) failed: {names}")
        self.failures = failures


def _metric(spec) -> Column:
    metric, col = spec["metric"], spec["column_name"]
    if metric == "row_count":
        return F.count(F.lit(1)).cast("double")
    if metric == "missing_count":
        return F.count_if(F.col(col).isNull()).cast("double")
    if metric == "min":
        return F.min(F.col(col)).cast("double")
    if metric == "max":
        return F.max(F.col(col)).cast("double")
    if metric == "failed_rows":
        return F.count_if(F.coalesce(F.expr(spec["fail_condition"]), F.lit(False))).cast("double")
    raise ValueError(f"unknown metric {metric!r} in check {spec['check_id']}")


def _duplicates(table: DataFrame, keys: list[str], check_id: int) -> DataFrame:
    counted = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counted.agg(F.count_if(F.col("_n") > 1).cast("double").alias("value")).select(
        F.lit(check_id).cast("int").alias("check_id"), "value"
    )


def passes(value: Column, operator: Column, threshold: Column) -> Column:
    """``value operator threshold`` for the operators > >= = <= < !=; false on NULL."""
    result = (
        F.when(operator == ">", value > threshold)
        .when(operator == ">=", value >= threshold)
        .when(operator == "=", value == threshold)
        .when(operator == "<=", value <= threshold)
        .when(operator == "<", value < threshold)
        .when(operator == "!=", value != threshold)
    )
    return F.coalesce(result, F.lit(False))


def evaluate(specs: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One result row per specification row (see ``RESULT_COLUMNS``)."""
    rows = specs.collect()
    values = []
    by_table: dict[str, list] = {}
    for spec in rows:
        if spec["table_name"] not in tables:
            raise KeyError(f"check {spec['check_id']} names unknown table {spec['table_name']!r}")
        if spec["metric"] == "duplicate_count":
            values.append(_duplicates(tables[spec["table_name"]], list(spec["key_columns"]), spec["check_id"]))
        else:
            by_table.setdefault(spec["table_name"], []).append(spec)
    for name, group in by_table.items():
        agg = tables[name].agg(*[_metric(s).alias(f"c{s['check_id']}") for s in group])
        values.append(
            agg.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(s["check_id"]).cast("int").alias("check_id"),
                                F.col(f"c{s['check_id']}").alias("value"),
                            )
                            for s in group
                        ]
                    )
                )
            )
        )
    if not values:
        return specs.limit(0).select(*[F.lit(None).alias(c) for c in RESULT_COLUMNS])
    measured = values[0]
    for v in values[1:]:
        measured = measured.unionByName(v)
    joined = specs.join(measured, "check_id", "left")
    return joined.select(
        "check_id",
        "layer",
        "table_name",
        "check_name",
        "metric",
        "value",
        "operator",
        "threshold",
        passes(F.col("value"), F.col("operator"), F.col("threshold")).alias("passed"),
    )


def failed_rows_detail(specs: DataFrame, tables: Mapping[str, DataFrame], columns: list[str]) -> DataFrame | None:
    """For every ``failed_rows`` check, the table rows meeting its condition (with ``check_id``)."""
    out = None
    for spec in specs.where(F.col("metric") == "failed_rows").collect():
        rows = tables[spec["table_name"]].where(F.coalesce(F.expr(spec["fail_condition"]), F.lit(False)))
        rows = rows.select(F.lit(spec["check_id"]).cast("int").alias("check_id"), *columns)
        out = rows if out is None else out.unionByName(rows)
    return out


def gate(results: DataFrame) -> None:
    """Raise ``ChecksFailed`` when any result row failed (only failures reach the driver)."""
    failures = results.where(~F.col("passed")).select("check_id", "check_name").collect()
    if failures:
        raise ChecksFailed([r.asDict() for r in failures])


#: Readings whose peers are laid side by side at once.
READINGS_AT_ONCE = 65_536
#: Fills the rows of places with fewer peers; above every temperature.
_NO_READING = 2**29


def _middle(ordered: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Twice the median of the ``count`` first values of each ordered row."""
    row = np.arange(len(ordered))
    return ordered[row, (count - 1) // 2] + ordered[row, count // 2]


def _unusual(readings: pd.DataFrame, days: int, least_peers: int, reach: int) -> pd.DataFrame:
    """The anomalies among one location's readings, in whole numbers so that medians are exact."""
    day = readings["day"].to_numpy(np.int64) - readings["day"].min()
    moment = readings["second"].to_numpy(np.int64) * (day.max() + days + 1) + day  # times of day lie too far apart to be peers
    order = np.argsort(moment, kind="stable")
    moment, value = moment[order], readings["hundredths"].to_numpy(np.int32)[order]
    begin, end = np.searchsorted(moment, moment - days), np.searchsorted(moment, moment + days, side="right")
    found = []
    for at in range(0, len(value), READINGS_AT_ONCE):
        part = slice(at, at + READINGS_AT_ONCE)
        peers = end[part] - begin[part]
        place = begin[part, None] + np.arange(peers.max())
        values = np.where(place < end[part, None], value[np.minimum(place, len(value) - 1)], np.int32(_NO_READING))
        values.sort(axis=1)
        usual = _middle(values, peers)
        apart = np.abs(2 * values - usual[:, None])
        apart.sort(axis=1)
        spread = _middle(apart, peers)
        far = np.flatnonzero((peers >= least_peers) & (2 * np.abs(2 * value[part] - usual) > reach * spread))
        rows = readings.iloc[order[part][far]][["municipality_id", "recorded_at", "hundredths"]]
        found.append(rows.assign(usual=usual[far], spread=spread[far], peers=peers[far]))
    return pd.concat(found)


def reading_anomalies(hourly: DataFrame, days: int = 14, least_peers: int = 7, reach: int = 10) -> DataFrame:
    """Temperatures far from what is usual for the location, time of day and season.

    A reading's peers are the location's readings at the same time of day up to
    ``days`` before or after.  It is returned when it has ``least_peers`` and lies
    more than ``reach`` times their median deviation from their median.  A group
    holds one location's readings, which the calendar bounds.
    """
    at = F.col("recorded_at")
    readings = hourly.where("temperature_c IS NOT NULL").select(
        "municipality_id",
        "recorded_at",
        F.datediff("weather_date", F.lit("1970-01-01").cast("date")).alias("day"),
        (F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)).alias("second"),
        (F.col("temperature_c") * 100).cast("int").alias("hundredths"),
    )
    found = readings.groupBy("municipality_id").applyInPandas(
        lambda group: _unusual(group, days, least_peers, reach),
        "municipality_id int, recorded_at timestamp_ntz, hundredths int, usual int, spread int, peers bigint",
    )

    def degrees(column: str, unit: str, kind: str) -> Column:
        return (F.col(column).cast("decimal(10,0)") * F.lit(Decimal(unit))).cast(kind)

    return found.select(
        "municipality_id",
        "recorded_at",
        degrees("hundredths", "0.01", "decimal(5,2)").alias("temperature_c"),
        degrees("usual", "0.005", "decimal(8,3)").alias("usual_c"),
        degrees("spread", "0.0025", "decimal(9,4)").alias("spread_c"),
        "peers",
    )

"""Check compiler: each metric seen to pass and fail; the gate raises on failure."""

import pytest
from pyspark.sql import functions as F

from veldcast.operators import quality
from veldcast.schemas import CHECK_SPECS


def _specs(spark, rows):
    full = [
        (i, "silver", "t", f"c{i}", metric, col, op, thr, cond, keys)
        for i, (metric, col, op, thr, cond, keys) in enumerate(rows, 1)
    ]
    return spark.createDataFrame(full, CHECK_SPECS)


def test_metrics_pass_and_fail(spark):
    table = spark.createDataFrame([(1, 5.0, 5.0), (1, 7.0, 3.0), (2, None, 1.0)], "k int, hi double, lo double")
    specs = _specs(
        spark,
        [
            ("row_count", None, ">", 0.0, None, None),
            ("row_count", None, "=", 2.0, None, None),
            ("missing_count", "hi", "=", 0.0, None, None),
            ("min", "hi", ">=", 5.0, None, None),
            ("max", "hi", "<=", 6.0, None, None),
            ("failed_rows", None, "=", 0.0, "hi < lo", None),
            ("duplicate_count", None, "=", 0.0, None, ["k"]),
            ("failed_rows", None, "=", 0.0, "hi > 100", None),
        ],
    )
    out = {r["check_id"]: (r["value"], r["passed"]) for r in quality.evaluate(specs, {"t": table}).collect()}
    assert out == {
        1: (3.0, True),
        2: (3.0, False),
        3: (1.0, False),
        4: (5.0, True),
        5: (7.0, False),
        6: (0.0, True),
        7: (1.0, False),
        8: (0.0, True),
    }
    with pytest.raises(quality.ChecksFailed):
        quality.gate(quality.evaluate(specs, {"t": table}))


def test_empty_table_fails_bounds_and_counts(spark):
    table = spark.createDataFrame([], "hi double")
    specs = _specs(spark, [("row_count", None, ">", 0.0, None, None), ("min", "hi", ">=", 0.0, None, None)])
    assert [r["passed"] for r in quality.evaluate(specs, {"t": table}).orderBy("check_id").collect()] == [False, False]


def test_suite_on_landed_data(spark, sf001):
    from veldcast.plans import reports

    results = reports.check_suite(spark, sf001)
    rows = {r["check_id"]: r for r in results.collect()}
    assert len(rows) == 48
    assert rows[37]["passed"] is False
    assert rows[38]["passed"] is True
    with pytest.raises(quality.ChecksFailed, match="37:"):
        reports.check_suite(spark, sf001, raise_on_failure=True)
    detail = reports.failed_rows_detail(spark, sf001)
    assert detail.count() == rows[31]["value"]
    assert detail.where(F.col("temperature_max_c") >= F.col("temperature_min_c")).count() == 0

"""Make the warehouse queryable by name: ``bronze``, ``silver`` and ``gold`` namespaces.

Tables are registered as external Parquet tables over the warehouse
folders (dropping a registration never deletes data); gold objects are SQL
views over the silver tables.  Registering again is a no-op, and a
registration that points at another warehouse root is moved to this one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veldcast.plans.gold_views import GOLD_VIEWS
from veldcast.plans.warehouse import TABLES, Warehouse

NAMESPACES = ["bronze", "silver", "gold"]
CATALOG_TABLES = [
    "bronze.raw_weather_hourly",
    "bronze.raw_weather_daily",
    "silver.dim_municipalities",
    "silver.weather_hourly",
    "silver.weather_daily",
]


def _ddl(name: str) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TABLES[name].schema.fields)


def _location(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else None


def _same_place(a: str | None, b: str) -> bool:
    if a is None:
        return False
    return _plain(a) == _plain(b)


def _plain(path: str) -> str:
    return path.replace("file://", "").replace("file:", "").rstrip("/")


def register(spark: SparkSession, warehouse: Warehouse) -> None:
    """Create the namespaces if absent, then register tables and gold views."""
    for ns in NAMESPACES:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns} LOCATION '{warehouse.root}/_catalog/{ns}.db'")
    for name in CATALOG_TABLES:
        path = warehouse.path(name)
        spec = TABLES[name]
        if spark.catalog.tableExists(name) and not _same_place(_location(spark, name), path):
            spark.sql(f"DROP TABLE {name}")
        if not spark.catalog.tableExists(name):
            part = f" PARTITIONED BY ({spec.partition})" if spec.partition else ""
            spark.sql(f"CREATE TABLE {name} ({_ddl(name)}) USING parquet{part} LOCATION '{path}'")
        if spec.partition:
            spark.sql(f"REPAIR TABLE {name}")
    for view, sql in GOLD_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW gold.{view} AS {sql}")


def listing(spark: SparkSession) -> DataFrame:
    """``namespace, name, kind, row_count`` for every registered warehouse object."""
    parts = []
    for qualified in CATALOG_TABLES + [f"gold.{v}" for v in GOLD_VIEWS]:
        ns, name = qualified.split(".")
        kind = "view" if ns == "gold" else "table"
        parts.append(
            spark.table(qualified)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(ns).alias("namespace"), F.lit(name).alias("name"), F.lit(kind).alias("kind"), "row_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

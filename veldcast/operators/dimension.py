"""The location dimension and lookups against it.

The dimension holds one row per distinct exact ``(name, province)`` of the
location list.  Ids follow the order in which pairs first appear in the list
and never change: seeding again only appends unseen pairs after the largest
existing id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veldcast.functions.rounding import to_decimal
from veldcast.functions.sizing import bounded_broadcast
from veldcast.schemas import DIM_MUNICIPALITIES
from veldcast.session import checkpoint_root

DIM_COLUMNS = [f.name for f in DIM_MUNICIPALITIES.fields]


def _number_in_order(df: DataFrame, order_col: str, start: int, id_col: str) -> DataFrame:
    """Number rows 1, 2, 3... by ``order_col`` (unique) plus ``start``, without a global sort task.

    Rows are range-partitioned on the order column, each range is counted,
    and the per-range offsets (one number per partition) are folded into a
    literal map.  Every task numbers its own range.  The ranged frame is
    checkpointed so the counts and the numbering see the same partitions.
    """
    checkpoint_root(df.sparkSession)
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = (
        df.repartitionByRange(n_parts, order_col)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = sorted(
        (r["_part"], r["n"]) for r in ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, running = [], start
    for part, n in sizes:
        offsets.extend([F.lit(part), F.lit(running)])
        running += n
    offset_of = F.create_map(*offsets) if offsets else F.create_map().cast("map<int,bigint>")
    local = F.row_number().over(Window.partitionBy("_part").orderBy(order_col))
    return ranged.withColumn(id_col, (F.element_at(offset_of, F.col("_part")) + local).cast("int")).drop("_part")


def seed_dimension(places: DataFrame, existing: DataFrame | None = None, created_at=None) -> DataFrame:
    """Rows to add to the dimension for the pairs of ``places`` not yet in ``existing``.

    Returns the full dimension (existing rows plus new ones) when ``existing``
    is given, else the freshly seeded dimension.  Type and coordinates come
    from the pair's first list entry; coordinates are rounded half away from
    zero to ``decimal(9,6)``.
    """
    stamp = F.lit(created_at).cast("timestamp_ntz") if created_at is not None else F.localtimestamp()
    firsts = places.groupBy(F.col("name").alias("municipality"), "province").agg(
        F.min(F.struct("list_position", "type", "lat", "lon")).alias("first")
    )
    start = 0
    if existing is not None:
        firsts = firsts.join(existing.select("municipality", "province"), ["municipality", "province"], "left_anti")
        start = existing.agg(F.max("municipality_id")).collect()[0][0] or 0
    numbered = _number_in_order(
        firsts.select("municipality", "province", "first", F.col("first.list_position").alias("_pos")),
        "_pos",
        start,
        "municipality_id",
    )
    fresh = numbered.select(
        "municipality_id",
        "municipality",
        "province",
        F.col("first.type").alias("municipality_type"),
        to_decimal(F.col("first.lat"), 9, 6).alias("lat"),
        to_decimal(F.col("first.lon"), 9, 6).alias("lon"),
        stamp.alias("created_at"),
    )
    if existing is None:
        return fresh
    return existing.select(*DIM_COLUMNS).unionByName(fresh)


def new_dimension_rows(places: DataFrame, existing: DataFrame, created_at=None) -> DataFrame:
    """Only the rows ``seed_dimension`` would append to ``existing``."""
    full = seed_dimension(places, existing, created_at)
    return full.join(existing.select("municipality_id"), "municipality_id", "left_anti")


def lookup_side(dim: DataFrame, max_rows: int | None = None) -> DataFrame:
    """The ``(municipality, province) -> municipality_id`` lookup, broadcast when measured small."""
    side = dim.select("municipality", "province", "municipality_id")
    return bounded_broadcast(side) if max_rows is None else bounded_broadcast(side, max_rows)


def unknown_locations(envelopes: DataFrame, dim: DataFrame) -> DataFrame:
    """Envelope locations with no exact dimension match, with the number of distinct envelopes."""
    named = envelopes.where(F.col("municipality").isNotNull() & F.col("province").isNotNull())
    misses = named.join(lookup_side(dim), ["municipality", "province"], "left_anti")
    per_envelope = misses.select("municipality", "province", "request_id").distinct()
    return per_envelope.groupBy("municipality", "province").agg(F.count(F.lit(1)).alias("envelopes"))


def check_coverage(
    dim: DataFrame,
    expected_provinces: int,
    allowed_provinces: Sequence[str],
    allowed_types: Sequence[str],
    lat_box: tuple[float, float] = (-35.0, -22.0),
    lon_box: tuple[float, float] = (16.0, 33.0),
) -> DataFrame:
    """Five coverage checks of the dimension: ``check_name, value, passed``."""
    provinces = (
        dim.select("province")
        .distinct()
        .agg(F.count(F.lit(1)).alias("value"))
        .select(
            F.lit("province_count").alias("check_name"),
            F.col("value").cast("bigint").alias("value"),
            (F.col("value") == expected_provinces).alias("passed"),
        )
    )

    def outside(c, lo, hi):
        return F.count_if(~F.col(c).between(F.lit(lo), F.lit(hi)))

    counts = dim.agg(
        F.count_if(~F.col("province").isin(list(allowed_provinces))).alias("province_not_allowed"),
        F.count_if(~F.col("municipality_type").isin(list(allowed_types))).alias("type_not_allowed"),
        outside("lat", *lat_box).alias("lat_out_of_box"),
        outside("lon", *lon_box).alias("lon_out_of_box"),
    )
    names = ["province_not_allowed", "type_not_allowed", "lat_out_of_box", "lon_out_of_box"]
    stacked = counts.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("value")) for n in names]))
    ).withColumn("passed", F.col("value") == 0)
    return provinces.unionByName(stacked)

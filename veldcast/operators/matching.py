"""Matches for landed locations that the dimension lacks: the closest names, and the nearest place.

Neither search compares all pairs.  Names meet through shared pieces, points
through a grid of cubes that is descended only where the nearest place can be.
Both give exactly what a comparison with every location would.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veldcast.operators import dimension

MAX_DISTANCE = 3
EARTH_RADIUS_KM = 6371.0
#: Cubes per unit of length, from the coarsest grid to the finest (about 50 km wide).
GRIDS = [2, 16, 128]
#: Distances on the unit sphere are compared with this much room for rounding.
ROOM = 1e-9


def _plain(name: str) -> Column:
    return F.lower(F.trim(F.col(name)))


def _piece_start(length: Column, number: Column, pieces: int) -> Column:
    """Where piece ``number`` (0 to ``pieces``) of a name of ``length`` characters starts."""
    return F.floor(number * length / pieces).cast("int")


def location_suggestions(envelopes: DataFrame, dim: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The dimension's closest names in the same province for each unknown location: ``distance`` and ``suggestions``.

    A name is cut into one piece more than the edits allowed, so at least one
    piece survives in any name that is close enough, moved by no more places
    than there are edits.  Only names that share such a piece are compared.
    """
    pieces = max_distance + 1
    unknown = dimension.unknown_locations(envelopes, dim).select("municipality", "province").checkpoint()
    meet = ["_province", "_length", "_number", "_piece"]

    def part(name: str, start: Column, length: Column, number: Column) -> Column:
        return F.substring(F.col(name), start + 1, _piece_start(length, number + 1, pieces) - _piece_start(length, number, pieces))

    number, length = F.col("_number"), F.col("_length")
    known = (
        dim.select(F.col("municipality").alias("name"), _plain("municipality").alias("_name"), _plain("province").alias("_province"))
        .distinct()
        .withColumns({"_length": F.length("_name"), "_number": F.explode(F.sequence(F.lit(0), F.lit(max_distance)))})
        .withColumn("_piece", part("_name", _piece_start(length, number, pieces), length, number))
    )
    edits = F.sequence(F.lit(-max_distance), F.lit(max_distance))
    asked = (
        unknown.select("municipality", "province", _plain("municipality").alias("_asked"), _plain("province").alias("_province"))
        .withColumn("_length", F.explode(F.transform(edits, lambda e: F.length("_asked") + e)))
        .where("_length >= 0")
        .withColumn("_number", F.explode(F.sequence(F.lit(0), F.lit(max_distance))))
        .withColumn("_start", F.explode(F.transform(edits, lambda e: _piece_start(length, number, pieces) + e)))
        .where("_start >= 0")
        .withColumn("_piece", part("_asked", F.col("_start"), length, number))
        .select("municipality", "province", "_asked", *meet)
        .distinct()
    )
    pairs = asked.join(known, meet).select("municipality", "province", "name", F.levenshtein("_asked", "_name", max_distance).alias("distance"))
    near = pairs.where("distance >= 0").groupBy("municipality", "province", "distance").agg(F.sort_array(F.collect_set("name")).alias("suggestions"))
    best = near.groupBy("municipality", "province").agg(F.min(F.struct("distance", "suggestions")).alias("best"))
    return unknown.join(best, ["municipality", "province"], "left").select(
        "municipality", "province", "best.distance", F.coalesce("best.suggestions", F.array().cast("array<string>")).alias("suggestions")
    )


def _on_sphere(points: DataFrame) -> DataFrame:
    """Adds ``x``, ``y``, ``z`` of ``lat`` and ``lon`` on the unit sphere."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return points.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cube(grid: int) -> Column:
    return F.struct(*[F.floor(F.col(axis) * grid).cast("int").alias(axis) for axis in "xyz"])


def _gap(cube: Column, grid: int) -> Column:
    """The distance from the asked point to the nearest point of a cube."""
    sides = [F.greatest(cube[a] / F.lit(float(grid)) - F.col(f"_{a}"), F.col(f"_{a}") - (cube[a] + 1) / F.lit(float(grid)), F.lit(0.0)) for a in "xyz"]
    return F.sqrt(reduce(Column.__add__, [side * side for side in sides]))


def _to_member(member: Column) -> Column:
    return F.sqrt(reduce(Column.__add__, [(member[a] - F.col(f"_{a}")) * (member[a] - F.col(f"_{a}")) for a in "xyz"]))


def distance_km(lat: Column, lon: Column, to_lat: Column, to_lon: Column) -> Column:
    """Great-circle distance in km; exactly 0 for equal points."""
    half = [F.sin(F.radians(b - a) / 2) for a, b in ((lat, to_lat), (lon, to_lon))]
    chord = half[0] * half[0] + F.cos(F.radians(lat)) * F.cos(F.radians(to_lat)) * half[1] * half[1]
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def nearest_places(points: DataFrame, dim: DataFrame) -> DataFrame:
    """The nearest location of the dimension for each distinct ``lat``, ``lon``; of equally near ones the lowest id.

    Cubes that hold a location are followed from the coarsest grid down.  At
    each grid a point keeps only the cubes that reach nearer than some
    location already found; a few remain, whether the point is near or far.
    """
    columns = ["municipality_id", "municipality", "province"]
    places = _on_sphere(dim.where("lat IS NOT NULL AND lon IS NOT NULL").select(*columns, *[F.col(c).cast("double").alias(c) for c in ("lat", "lon")]))
    places = places.withColumns({f"cube{grid}": _cube(grid) for grid in GRIDS}).checkpoint()
    asked = _on_sphere(points.select("lat", "lon").distinct()).withColumnsRenamed({axis: f"_{axis}" for axis in "xyz"})

    member = F.min(F.struct("x", "y", "z")).alias("member")
    # the coarsest cubes that touch the sphere are fewer than 64
    top = [r.asDict(recursive=True) for r in places.groupBy(F.col(f"cube{GRIDS[0]}").alias("cube")).agg(member).collect()]
    if not top:
        return points.sparkSession.createDataFrame([], points.select("lat", "lon").schema.add("distance_km", "double")).join(places.select(*columns).limit(0))
    cubes = F.array(*[F.struct(F.struct(*[F.lit(t["cube"][a]).alias(a) for a in "xyz"]).alias("cube"), F.struct(*[F.lit(t["member"][a]).alias(a) for a in "xyz"]).alias("member")) for t in top])
    kept = asked.withColumn("at", F.explode(cubes)).select(*asked.columns, "at.*")
    mine = Window.partitionBy("lat", "lon")
    for level, grid in enumerate(GRIDS):
        found = kept.withColumn("_found", F.min(_to_member(F.col("member"))).over(mine))
        kept = found.where(_gap(F.col("cube"), grid) <= F.col("_found") + ROOM).drop("_found", "member")
        if level + 1 < len(GRIDS):
            inner = places.groupBy(F.col(f"cube{grid}").alias("cube"), F.col(f"cube{GRIDS[level + 1]}").alias("inner")).agg(member)
            kept = kept.join(inner, "cube").drop("cube").withColumnRenamed("inner", "cube")
    candidates = kept.join(places.select(*columns, F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), F.col(f"cube{GRIDS[-1]}").alias("cube")), "cube")
    distance = distance_km(*[F.col(c) for c in ("lat", "lon", "to_lat", "to_lon")])
    best = candidates.groupBy("lat", "lon").agg(F.min(F.struct(distance.alias("distance_km"), *columns)).alias("best"))
    return best.select("lat", "lon", "best.*")


def nearest_location(envelopes: DataFrame, dim: DataFrame) -> DataFrame:
    """The nearest location and its distance for each envelope whose name has no match in the dimension.

    An envelope without a complete point takes the one that the service
    answered for; without either it gives no row.
    """
    unmatched = envelopes.join(dimension.lookup_side(dim).select("municipality", "province"), ["municipality", "province"], "left_anti")
    asked = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    point = [F.when(asked, F.col(c)).otherwise(F.col(f"data.{answered}")).alias(c) for c, answered in (("lat", "latitude"), ("lon", "longitude"))]
    located = unmatched.select("request_id", *point).distinct().where("lat IS NOT NULL AND lon IS NOT NULL").checkpoint()
    return located.join(nearest_places(located, dim), ["lat", "lon"]).select("request_id", "municipality_id", "municipality", "province", "distance_km")

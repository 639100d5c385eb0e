"""The nearest place on the globe for each of many places, exactly.

Places become points of the unit sphere and are dealt into cubes, so neither
the poles nor the 180th meridian are special.  The cubes are small enough that
a place meets few others.  A first pass looks at the cubes around each place;
what it finds within half a cube's side is the nearest there is.  Places in
empty country go through ever smaller cubes from the whole globe down, and keep
only those that could still hold their nearest place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
CELL = ("i", "j", "k")
FINEST = 20  # halvings of the globe's diameter: cubes of 12 metres
STEP = 3  # halvings from one size of cube to the next
CROWD = 16  # places that a place may find in its own cube, on average


def _on_sphere(latitude: Column, longitude: Column) -> list[Column]:
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")]


def _cell(axis: Column, halvings: int) -> Column:
    """The number of the cube along one axis, from 0."""
    return F.floor((axis + 1) * 2.0 ** (halvings - 1)).cast("int")


def _larger(places: DataFrame, halvings: int) -> list[Column]:
    """Cubes that hold the finest cubes of ``places``."""
    return [F.shiftright(F.col(c), FINEST - halvings).alias(c) for c in CELL]


def _half_chord_squared(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Haversine of the angle between two places; a quarter of their squared distance inside the unit sphere."""
    half = lambda a, b: F.pow(F.sin(F.radians(F.col(a) - F.col(b)) / 2), 2)
    found = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return F.least(F.lit(1.0), found)


def _closest(pairs: DataFrame) -> DataFrame:
    """The nearest of the places that each query met.  Distances that agree to
    a micrometre are ties, which go to the smallest id."""
    haversine = _half_chord_squared("latitude", "longitude", "place_latitude", "place_longitude")
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt("haversine"))
    met = pairs.withColumn("haversine", haversine).withColumn("distance_km", distance)
    best = F.min(F.struct(F.round("distance_km", 9), "id", "distance_km", "haversine")).alias("best")
    return met.groupBy("latitude", "longitude").agg(best).select("latitude", "longitude", "best.id", "best.distance_km", "best.haversine")


def _fitting_halvings(places: DataFrame) -> int:
    """The largest cubes in which a place finds no more than ``CROWD`` others on average."""
    crowds = places.groupBy(*CELL).count()
    for halvings in range(FINEST, 0, -STEP):
        if halvings < FINEST:
            crowds = crowds.groupBy(*[F.shiftright(F.col(c), STEP).alias(c) for c in CELL]).agg(F.sum("count").alias("count"))
        n = F.col("count").cast("double")
        if (crowds.agg(F.sum(n * n) / F.sum(n)).first()[0] or 0) > CROWD:
            return min(FINEST, halvings + STEP)
    return halvings


def nearest_places(queries: DataFrame, places: DataFrame, place_id: str) -> DataFrame:
    """For each distinct ``latitude`` and ``longitude`` of ``queries``: the
    ``id`` of the nearest of ``places`` and ``distance_km`` along the globe,
    however far; no rows without places.

    Both tables have usable coordinates in degrees.  Places with equal
    coordinates count as one, with the smallest id.
    """
    here = places.groupBy("latitude", "longitude").agg(F.min(place_id).alias("id"))
    here = here.select("id", "latitude", "longitude", *_on_sphere(F.col("latitude"), F.col("longitude")))
    here = here.select("*", *[_cell(F.col(a), FINEST).alias(c) for a, c in zip(AXES, CELL)]).checkpoint()
    asked = queries.select("latitude", "longitude").distinct()
    asked = asked.select("*", *_on_sphere(F.col("latitude"), F.col("longitude"))).checkpoint()
    halvings = _fitting_halvings(here)
    located = here.select("id", *_larger(here, halvings), *[F.col(c).alias("place_" + c) for c in ("latitude", "longitude")])

    # A cube's side is 2 / 2 ** halvings.  The two cubes an axis that are nearest reach half a side both ways.
    side = 2.0 / 2**halvings
    near = asked
    for axis, cell in zip(AXES, CELL):
        first = _cell(F.col(axis) - side / 2, halvings)
        near = near.withColumn(cell, F.explode(F.array(first, first + 1)))
    found = _closest(near.join(located, list(CELL))).checkpoint()
    sure = found.where(4 * F.col("haversine") < (side / 2 * (1 - 1e-9)) ** 2).drop("haversine")
    rest = asked.join(sure, ["latitude", "longitude"], "left_anti").checkpoint()
    if rest.isEmpty() or here.isEmpty():
        return sure
    return sure.unionByName(_from_afar(rest, here, located, halvings).drop("haversine"))


def _from_afar(queries: DataFrame, here: DataFrame, located: DataFrame, halvings: int) -> DataFrame:
    """The nearest places of queries that have none around them."""
    corners = [f(a).alias(f"{name}_{a}") for a in AXES for f, name in ((F.min, "least"), (F.max, "most"))]
    smallest = here.groupBy(*CELL).agg(*corners).checkpoint()
    again = [f(f"{name}_{a}").alias(f"{name}_{a}") for a in AXES for f, name in ((F.min, "least"), (F.max, "most"))]
    pairs = queries.select("*", *[F.lit(0).alias(c) for c in CELL])
    reached = 0
    while reached < halvings:
        step = min(STEP, halvings - reached)
        reached += step
        boxes = smallest.groupBy(*_larger(smallest, reached)).agg(*again)
        boxes = boxes.select(*[F.col(c).alias("own_" + c) for c in CELL], *[F.shiftright(F.col(c), step).alias(c) for c in CELL], *boxes.columns[3:])
        # How far the box is at least and at most, from where its places lie along each axis.
        nearest = sum(F.pow(F.greatest(F.col(f"least_{a}") - F.col(a), F.col(a) - F.col(f"most_{a}"), F.lit(0.0)), 2) for a in AXES)
        furthest = sum(F.pow(F.greatest(F.col(a) - F.col(f"least_{a}"), F.col(f"most_{a}") - F.col(a)), 2) for a in AXES)
        met = pairs.join(boxes, list(CELL)).withColumn("nearest", nearest)
        bound = F.min(furthest).over(Window.partitionBy("latitude", "longitude"))
        kept = met.withColumn("bound", bound).where(F.col("nearest") <= F.col("bound") * (1 + 1e-9) + 1e-24)
        pairs = kept.select("latitude", "longitude", *AXES, *[F.col("own_" + c).alias(c) for c in CELL])
    return _closest(pairs.join(located, list(CELL)))

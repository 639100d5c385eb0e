"""Where crashes happen: clusters of crashes, and boroughs from nearby crashes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.dedup import latest_per_key
from crashlens.operators.nearest import nearest_places
from crashlens.schema import CRASH_VERSION_COLUMN, KEY

CELLS_PER_DEGREE = 100


def has_usable_place(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """True for coordinates on the globe; the pair (0, 0) stands for a missing place."""
    lat, lon = F.col(latitude), F.col(longitude)
    return lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))


def crash_hotspots(crashes: DataFrame) -> DataFrame:
    """(lat_cell, lon_cell, crash_count, block_count, z_score) of every grid
    cell with a crash.

    The score is the Getis-Ord Gi* statistic of the cell's block (the cell and
    its neighbours that hold a crash): how many standard deviations the block
    lies above what equally spread crashes would give.  It is null where
    nothing can stand out: all cells hold the same number, or the block is all
    there is.
    """
    latest = latest_per_key(crashes.select(KEY, CRASH_VERSION_COLUMN, "latitude", "longitude"), KEY, CRASH_VERSION_COLUMN)
    cell = lambda degrees: F.floor(F.col(degrees) * F.lit(float(CELLS_PER_DEGREE)))
    cells = (
        latest.where(has_usable_place())
        .groupBy(cell("latitude").alias("lat_cell"), cell("longitude").alias("lon_cell"))
        .agg(F.count(F.lit(1)).alias("crash_count"))
        .checkpoint(eager=True)
    )
    count = F.col("crash_count").cast("decimal(19,0)")
    n, total, squares = cells.agg(F.count(F.lit(1)), F.sum("crash_count"), F.sum(count * count)).first()
    total, squares = int(total or 0), int(squares or 0)
    mean = total / max(n, 1)
    # Whole numbers up to the root, so equal counts give exactly zero.
    deviation = math.sqrt(n * squares - total**2) / max(n, 1)

    # Every cell tells its count to the cells around it and to itself.
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    told = cells.withColumn("step", F.explode(steps)).select(
        (F.col("lat_cell") + F.col("step.i")).alias("lat_cell"),
        (F.col("lon_cell") + F.col("step.j")).alias("lon_cell"),
        F.col("crash_count").alias("near"),
        F.when((F.col("step.i") == 0) & (F.col("step.j") == 0), F.col("crash_count")).alias("own"),
    )
    blocks = (
        told.groupBy("lat_cell", "lon_cell")
        .agg(F.max("own").alias("crash_count"), F.sum("near").alias("block_count"), F.count(F.lit(1)).alias("m"))
        .where("crash_count is not null")
    )
    m = F.col("m").cast("double")
    spread = deviation * F.sqrt((n * m - m * m) / max(n - 1, 1))
    score = F.when((m < n) & F.lit(deviation > 0), F.try_divide(F.col("block_count") - mean * m, spread))
    return blocks.select("lat_cell", "lon_cell", "crash_count", "block_count", score.alias("z_score"))


def borough_from_location(crashes: DataFrame) -> DataFrame:
    """(collision_id, borough, nearest_collision_id, distance_km) of every crash
    whose latest version names no borough: the borough of the nearest crash
    that has one, ties to the lowest id.

    All three are null for a crash without usable coordinates, or if no crash
    has a borough and a place.
    """
    columns = [KEY, CRASH_VERSION_COLUMN, "borough", "latitude", "longitude"]
    latest = latest_per_key(crashes.select(*columns), KEY, CRASH_VERSION_COLUMN)
    named = F.upper(F.trim("borough"))
    latest = latest.select(KEY, "latitude", "longitude", F.when(~named.isin("", "UNSPECIFIED"), named).alias("borough")).checkpoint()
    placed = latest.where(has_usable_place())
    known, unknown = placed.where("borough is not null"), latest.where("borough is null")
    found = nearest_places(placed.where("borough is null"), known, KEY)
    boroughs = known.select(F.col(KEY).alias("id"), "borough")
    found = found.join(boroughs, "id")
    return unknown.drop("borough").join(found, ["latitude", "longitude"], "left").select(
        KEY, "borough", F.col("id").alias("nearest_collision_id"), "distance_km"
    )

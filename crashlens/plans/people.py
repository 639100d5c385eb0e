"""People in crashes, each beside the crash and the vehicle they were in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.dedup import latest_per_key, without_repeats
from crashlens.schema import CRASH_VERSION_COLUMN, KEY


def persons_with_vehicle(crashes: DataFrame, vehicles: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per person record: its own columns, then those of the crash's latest
    version and of the person's vehicle whose names the person record lacks.

    A vehicle counts only if it was in the person's crash.  A record without a known
    crash or vehicle stays, with nulls in their columns.  Repeated records count once.
    Both joins look up at most one row, so no crash multiplies its people; a crash with
    very many people is split by Spark's adaptive skew join.
    """
    persons, vehicles = (without_repeats(table, "unique_id") for table in (persons, vehicles))
    crash = latest_per_key(crashes, KEY, CRASH_VERSION_COLUMN)
    crash = crash.select(KEY, *[c for c in crash.columns if c not in persons.columns])
    own = [c for c in vehicles.columns if c not in {*persons.columns, *crash.columns}]
    vehicle = vehicles.select(KEY, F.col("unique_id").alias("vehicle_id"), *own)
    columns = [*persons.columns, *crash.columns[1:], *own]
    return persons.join(crash, KEY, "left").join(vehicle, [KEY, "vehicle_id"], "left").select(*columns)

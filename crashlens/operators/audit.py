"""Audits of the raw feed: exact repeats, broken links and row validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.dates import hour_of_day, parse_crash_date


def repeat_counts(df: DataFrame, name: str, key: str) -> DataFrame:
    """(table_name, row_count, distinct_row_count, distinct_key_count).

    Rows equal in every column (nulls equal, NaN equal) count once.  One
    shuffle: group by the whole row, then count groups and distinct keys.
    """
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return grouped.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("distinct_row_count"),
        F.count_distinct(F.col(key)).cast("long").alias("distinct_key_count"),
    )


def exact_repeat_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = repeat_counts(df, name, df.columns[0])
        out = part if out is None else out.unionByName(part)
    return out


def _rows_without_match(child: DataFrame, child_key: str, parent_keys: DataFrame) -> DataFrame:
    """Child rows (repeats counted) whose key is not a parent key.

    Children are first counted per key, so a key holding a large share of
    the rows reaches the join as one row.
    """
    per_key = child.where(F.col(child_key).isNotNull()).groupBy(child_key).agg(F.count(F.lit(1)).alias("n"))
    missing = per_key.join(parent_keys, per_key[child_key] == parent_keys["__pk"], "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"))


def referential_integrity_audit(crashes: DataFrame, vehicles: DataFrame, persons: DataFrame) -> DataFrame:
    """(check, row_count) for the five kinds of broken link."""
    crash_ids = crashes.select(F.col("collision_id").alias("__pk")).where("__pk is not null").distinct()
    vehicle_crash_ids = vehicles.select(F.col("collision_id").alias("__pk")).where("__pk is not null").distinct()
    person_crash_ids = persons.select(F.col("collision_id").alias("__pk")).where("__pk is not null").distinct()
    vehicle_ids = vehicles.select(F.col("unique_id").alias("__pk")).where("__pk is not null").distinct()

    def crashes_lacking(children):
        return (
            crash_ids.join(children, "__pk", "left_anti")
            .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        )

    checks = [
        ("vehicle_without_crash", _rows_without_match(vehicles, "collision_id", crash_ids)),
        ("person_without_crash", _rows_without_match(persons, "collision_id", crash_ids)),
        ("crash_without_vehicle", crashes_lacking(vehicle_crash_ids)),
        ("crash_without_person", crashes_lacking(person_crash_ids)),
        ("person_vehicle_unmatched", _rows_without_match(persons, "vehicle_id", vehicle_ids)),
    ]
    out = None
    for name, df in checks:
        part = df.select(F.lit(name).alias("check"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def validate_crashes(crashes: DataFrame) -> DataFrame:
    """Every distinct (collision_id, ingested_at) version with ``valid`` and
    the first failing check as ``reason``: 'bad_date', 'bad_time' or
    'bad_coordinates' (out of range, or both exactly 0.0; nulls pass).

    Other columns of the version are kept, so valid rows can be written as
    the accepted table and the rest as the quarantine.
    """
    versions = crashes.dropDuplicates(["collision_id", "ingested_at"])
    lat, lon = F.col("latitude"), F.col("longitude")
    bad_coords = (
        (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180) | ((lat == 0.0) & (lon == 0.0))
    )
    reason = (
        F.when(parse_crash_date("crash_date").isNull(), F.lit("bad_date"))
        .when(hour_of_day("crash_time").isNull(), F.lit("bad_time"))
        .when(F.coalesce(bad_coords, F.lit(False)), F.lit("bad_coordinates"))
    )
    return versions.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())

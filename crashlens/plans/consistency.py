"""Checks between the feeds and between the versions of a crash.

* ``casualty_reconciliation``: reported casualties against person records.
* ``crash_change_log``: what each later version of a crash changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.text import plain_decimal
from crashlens.operators.dedup import latest_per_key
from crashlens.schema import CRASH_VERSION_COLUMN, KEY, RECORD_ID_COLUMN

# Measure -> (person_injury counted, person_type counted or None for all).
CASUALTY_MEASURES = {
    "persons_injured": ("Injured", None),
    "persons_killed": ("Killed", None),
    "pedestrians_injured": ("Injured", "Pedestrian"),
    "pedestrians_killed": ("Killed", "Pedestrian"),
}


def casualty_reconciliation(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """(collision_id, measure, reported_count, recorded_count) where the two differ.

    The reported number is that of the crash's latest version; an unknown one
    can't be compared.  Repeated person records count once.
    """
    reported_columns = [f"number_of_{m}" for m in CASUALTY_MEASURES]
    latest = latest_per_key(crashes.select(KEY, CRASH_VERSION_COLUMN, *reported_columns), KEY, CRASH_VERSION_COLUMN)

    # Repeats are removed by record id, so a crash with very many persons is
    # spread over all tasks and reaches the next step as one count per task.
    hurt = (
        persons.select(RECORD_ID_COLUMN, KEY, "person_injury", "person_type")
        .where(F.col("person_injury").isin("Injured", "Killed"))
        .dropDuplicates([RECORD_ID_COLUMN])
    )
    counts = []
    for measure, (injury, person_type) in CASUALTY_MEASURES.items():
        hit = F.col("person_injury") == injury
        if person_type is not None:
            hit = hit & (F.col("person_type") == person_type)
        counts.append(F.count_if(hit).alias(measure))
    recorded = hurt.groupBy(KEY).agg(*counts)

    pairs = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"number_of_{m}").alias("reported_count"),
                F.coalesce(F.col(m), F.lit(0)).cast("long").alias("recorded_count"),
            )
            for m in CASUALTY_MEASURES
        ]
    )
    return latest.join(recorded, KEY, "left").select(KEY, F.inline(pairs)).where("reported_count != recorded_count")


def _as_text(name: str, dtype: T.DataType, row: str) -> Column:
    value = F.col(f"{row}.{name}")
    return plain_decimal(value) if isinstance(dtype, (T.DoubleType, T.FloatType)) else value.cast("string")


def crash_change_log(crashes: DataFrame) -> DataFrame:
    """One row per version and column whose value differs from the version before.

    Columns: collision_id, ingested_at, previous_ingested_at, column_name,
    old_value, new_value (as text).  A first version gives no row; repeated
    deliveries of a version count once.

    Versions are compared within a day of a crash, and the first of a day with
    the last one of the day before it, so a crash with very many versions is
    spread over its days.
    """
    version, day = CRASH_VERSION_COLUMN, "__day"
    compared = [f for f in crashes.schema.fields if f.name not in (KEY, version)]
    versions = crashes.dropDuplicates([KEY, version]).select(
        KEY, F.to_date(version).alias(day), F.struct(version, *[f.name for f in compared]).alias("new")
    )
    last_of_day = versions.groupBy(KEY, day).agg(F.max_by("new", f"new.{version}").alias("last"))
    day_before = last_of_day.select(KEY, day, F.lag("last").over(Window.partitionBy(KEY).orderBy(day)).alias("before"))
    same_day = F.lag("new").over(Window.partitionBy(KEY, day).orderBy(f"new.{version}"))
    pairs = (
        versions.withColumn("old", same_day)
        .join(day_before, [KEY, day])
        .withColumn("old", F.coalesce("old", "before"))
        .where(F.col("old").isNotNull())
    )
    changes = F.array(
        *[
            F.when(
                ~F.col(f"old.{f.name}").eqNullSafe(F.col(f"new.{f.name}")),
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    _as_text(f.name, f.dataType, "old").alias("old_value"),
                    _as_text(f.name, f.dataType, "new").alias("new_value"),
                ),
            )
            for f in compared
        ]
    )
    return pairs.select(
        KEY,
        F.col(f"new.{version}").alias(version),
        F.col(f"old.{version}").alias(f"previous_{version}"),
        F.inline(F.array_compact(changes)),
    )

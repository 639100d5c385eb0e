"""Schemas and column groups of the three raw collision tables.

A crash has zero or more vehicles and zero or more persons, linked by
``collision_id``.  The schemas are fixed so that readers never infer a postal
code as a number or a time of day as a timestamp.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "collision_id"

_S, _L, _D, _TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _struct(fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CRASHES = _struct(
    [
        ("collision_id", _L),
        ("crash_date", _S),
        ("crash_time", _S),
        ("borough", _S),
        ("zip_code", _S),
        ("latitude", _D),
        ("longitude", _D),
        ("location", _S),
        ("on_street_name", _S),
        ("cross_street_name", _S),
        ("off_street_name", _S),
        ("number_of_persons_injured", _L),
        ("number_of_persons_killed", _L),
        ("number_of_pedestrians_injured", _L),
        ("number_of_pedestrians_killed", _L),
        ("contributing_factor_vehicle_1", _S),
        ("contributing_factor_vehicle_2", _S),
        ("contributing_factor_vehicle_3", _S),
        ("vehicle_type_code_1", _S),
        ("vehicle_type_code_2", _S),
        ("vehicle_type_code_3", _S),
        ("ingested_at", _TS),
    ]
)

VEHICLES = _struct(
    [
        ("unique_id", _L),
        ("collision_id", _L),
        ("crash_date", _S),
        ("crash_time", _S),
        ("vehicle_id", _S),
        ("state_registration", _S),
        ("vehicle_type", _S),
        ("vehicle_make", _S),
        ("vehicle_year", _D),
        ("travel_direction", _S),
        ("vehicle_occupants", _D),
        ("driver_sex", _S),
        ("driver_license_status", _S),
        ("driver_license_jurisdiction", _S),
        ("pre_crash", _S),
        ("point_of_impact", _S),
        ("vehicle_damage", _S),
        ("vehicle_damage_1", _S),
        ("vehicle_damage_2", _S),
        ("vehicle_damage_3", _S),
        ("public_property_damage", _S),
        ("contributing_factor_1", _S),
        ("contributing_factor_2", _S),
    ]
)

PERSONS = _struct(
    [
        ("unique_id", _L),
        ("collision_id", _L),
        ("crash_date", _S),
        ("crash_time", _S),
        ("person_id", _S),
        ("person_type", _S),
        ("person_injury", _S),
        ("vehicle_id", _L),
        ("person_age", _D),
        ("ejection", _S),
        ("emotional_status", _S),
        ("bodily_injury", _S),
        ("position_in_vehicle", _S),
        ("safety_equipment", _S),
        ("ped_location", _S),
        ("ped_action", _S),
        ("complaint", _S),
        ("ped_role", _S),
        ("contributing_factor_1", _S),
        ("contributing_factor_2", _S),
        ("person_sex", _S),
    ]
)

RAW_SCHEMAS = {"crashes": CRASHES, "vehicles": VEHICLES, "persons": PERSONS}
TABLES = ("crashes", "vehicles", "persons")


def _heading(table: str, column: str) -> str:
    upper = column.upper()
    return upper.replace("_", " ") if table == "crashes" and column != KEY else upper


# Column headings of the published exports: upper case, in crashes with spaces.
PUBLISHED_HEADINGS = {
    table: {name: _heading(table, name) for name in schema.fieldNames()} for table, schema in RAW_SCHEMAS.items()
}

# Order of the rows kept per crash when cleaning: latest crash version, then
# the vehicle and the person with the lowest record id.
CRASH_VERSION_COLUMN = "ingested_at"
RECORD_ID_COLUMN = "unique_id"

# Outcome column and its classes.
OUTCOME = "person_injury"
KILLED = "Killed"
NON_FATAL = ("Injured", "Unspecified")

# Columns that never enter a row document of the text model: identifiers,
# places, times, the outcome and its near-copies.
TEXT_NON_FEATURES = (
    "latitude",
    "longitude",
    "vehicle_year",
    "crash_date",
    "crash_time",
    "zip_code",
    "location",
    "person_id",
    "driver_license_jurisdiction",
    "ped_location",
    "ped_action",
    "complaint",
    "ped_role",
    "person_sex",
    "vehicle_damage",
    "vehicle_damage_1",
    "vehicle_damage_2",
    "vehicle_damage_3",
    "travel_direction",
    "public_property_damage",
)
TEXT_EXCLUDED = ("collision_id", "person_injury", "ingested_at", *TEXT_NON_FEATURES)

# The five categorical predictors of the one-hot model, in feature order.
ONEHOT_PREDICTORS = (
    "contributing_factor_vehicle_1",
    "contributing_factor_vehicle_2",
    "vehicle_type_code_1",
    "vehicle_type_code_2",
    "driver_sex",
)

# Key columns of the driver-demographic report.
DEMOGRAPHIC_KEYS = ("driver_sex", "driver_license_status", "driver_license_jurisdiction")

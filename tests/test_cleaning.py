import datetime as dt

from pyspark.sql import functions as F

from crashlens.operators.joins import multiway_join
from crashlens.operators.profile import fill_nulls_by_type, sentinel_flag
from crashlens.plans.cleaning import plan_cleaning
from crashlens.sources.tables import read_raw_tables

T0 = dt.datetime(2022, 1, 1)


def hand_tables(spark):
    crashes = spark.createDataFrame(
        [
            (1, "09/12/2021", "2:39", "BROOKLYN", 40.6, 5, T0),
            (2, "09/13/2021", "14:05", None, None, 0, T0),
            (3, "01/01/2022", "14:50", "BROOKLYN", 0.0, 7, T0),
            (4, "01/02/2022", "0:00", "QUEENS", 40.7, 1, T0),
        ],
        "collision_id long, crash_date string, crash_time string, borough string, latitude double, extra long, ingested_at timestamp",
    )
    vehicles = spark.createDataFrame(
        [(10, 1, "Sedan"), (11, 1, "Taxi"), (12, 1, "Bus"), (13, 2, None), (14, 2, "Sedan"), (15, 3, "SEDAN"), (16, 4, "Bike")],
        "unique_id long, collision_id long, vehicle_type string",
    )
    persons = spark.createDataFrame(
        [(20, 1, "Injured"), (21, 1, "Killed"), (22, 2, "Unspecified"), (23, 2, "Injured"), (24, 3, "Killed")],
        "unique_id long, collision_id long, person_injury string",
    )
    return {"crashes": crashes, "vehicles": vehicles, "persons": persons}


def test_hand_worked_cleaning(spark):
    cleaning = plan_cleaning(hand_tables(spark))
    shares = {c: (s, k) for c, s, k in cleaning.sentinel_shares()}
    assert abs(shares["extra"][0] - 4 / 11) < 1e-12 and not shares["extra"][1]
    assert abs(shares["latitude"][0] - 1 / 11) < 1e-12 and shares["latitude"][1]
    assert shares["borough"] == (0.0, True)
    rows = sorted(tuple(r) for r in cleaning.cleaned().collect())
    assert rows == [
        (1, "09/12/2021", "2:39", "BROOKLYN", 40.6, T0, "Sedan", "Injured"),
        (2, "09/13/2021", "14:05", "Unspecified", 0.0, T0, "Unspecified", "Unspecified"),
        (3, "01/01/2022", "14:50", "BROOKLYN", 0.0, T0, "SEDAN", "Killed"),
    ]
    shape = cleaning.shape_rows()
    assert shape[0] == ("joined", 11, 7 + 3 + 3 - 2)
    assert shape[1] == ("without_shared_names", 11, 9)
    assert shape[2] == ("pruned", 11, 8)
    assert shape[3] == ("deduplicated", 3, 8)


def test_latest_version_wins(spark):
    t = hand_tables(spark)
    later = spark.createDataFrame(
        [(2, "09/13/2021", "14:05", "BRONX", 40.1, 3, T0 + dt.timedelta(days=30))], t["crashes"].schema
    )
    t["crashes"] = t["crashes"].unionByName(later)
    rows = {r["collision_id"]: r for r in plan_cleaning(t).cleaned().collect()}
    assert rows[2]["borough"] == "BRONX"


def test_weighted_shares_match_the_materialised_join(spark, odd_dir):
    """The shares from the per-crash rollup equal those measured on the
    fan-out join, on dirty data with repeats and a hot crash."""
    tables = read_raw_tables(spark, odd_dir)
    cleaning = plan_cleaning(tables)
    joined = multiway_join(list(tables.values()), "collision_id")
    n = joined.count()
    schema = {f.name: f.dataType for f in joined.schema.fields}
    measured = joined.agg(*[F.sum(sentinel_flag(F.col(c), schema[c])).alias(c) for c in joined.columns]).collect()[0]
    for c, share, _ in cleaning.sentinel_shares():
        assert abs(share - measured[c] / n) < 1e-12, c
    assert cleaning.shape_rows()[0][1] == n


def test_cleaned_table_has_no_nulls_and_one_row_per_crash(spark, odd_dir):
    cleaning = plan_cleaning(read_raw_tables(spark, odd_dir))
    out = cleaning.cleaned()
    assert out.count() == out.select("collision_id").distinct().count()
    nulls = out.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in out.columns]).collect()[0]
    assert all(v == 0 for v in nulls)
    assert fill_nulls_by_type(out).exceptAll(out).count() == 0

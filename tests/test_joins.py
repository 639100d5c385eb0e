from pyspark.sql import functions as F

from crashlens.operators.dedup import without_repeats
from crashlens.operators.joins import hot_keys, key_counts, multiway_join, salted_join
from crashlens.sources.tables import read_raw_tables
from helpers import multiset


def test_salted_join_equals_plain_join(spark, odd_dir):
    t = read_raw_tables(spark, odd_dir)
    left = t["crashes"].select("collision_id", "borough")
    right = t["persons"].select("collision_id", "unique_id", "person_injury")
    plain = left.join(right, "collision_id")
    salted = salted_join(left, right, "collision_id", rows_per_salt=50)
    assert multiset(salted.collect()) == multiset(plain.select(*salted.columns).collect())


def test_multiway_join_columns_and_rows(spark, odd_dir):
    t = read_raw_tables(spark, odd_dir)
    out = multiway_join([t["crashes"], t["vehicles"], t["persons"]], "collision_id", rows_per_salt=100)
    assert out.columns[: len(t["crashes"].columns)] == t["crashes"].columns
    assert "unique_id" not in out.columns and "vehicle_id" not in out.columns
    per = [df.groupBy("collision_id").count().withColumnRenamed("count", f"n{i}") for i, df in enumerate(t.values())]
    expected = per[0].join(per[1], "collision_id").join(per[2], "collision_id").agg(F.sum(F.col("n0") * F.col("n1") * F.col("n2"))).collect()[0][0]
    assert out.count() == expected


def test_key_hot_on_both_sides_is_split_and_complete(spark):
    left = spark.range(300).selectExpr("if(id < 250, 1, id) as k", "id as a")
    right = spark.range(200).selectExpr("if(id < 150, 1, id) as k", "id as b")
    hot = hot_keys(key_counts(left, "k"), key_counts(right, "k"), "k", 100).collect()
    assert [tuple(r) for r in hot] == [(1, 3, 2)]
    got = salted_join(left, right, "k", rows_per_salt=100)
    assert multiset(got.collect()) == multiset(left.join(right, "k").select(*got.columns).collect())


def test_only_repeated_rows_are_shuffled_to_drop_repeats(spark):
    rows = spark.range(100).selectExpr("if(id < 90, id, if(id < 95, 7, null)) as k", "if(id < 90, id, -1) as a", "'text' as b")
    for limit in (10, 1):  # keys 7 and null repeat
        found = without_repeats(rows, "k", max_repeated=limit)
        shuffled = found._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")[1:]
        assert len(shuffled) == 1 and ("__repeats" in shuffled[0]) == (limit == 10)
        assert found.columns == rows.columns
        assert sorted(r.k for r in found.collect() if r.k is not None) == list(range(90)) and found.count() == 91

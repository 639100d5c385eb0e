from pyspark.sql import functions as F

from crashlens.operators import sampling


def ids(spark, n, parts=3):
    return spark.range(n).select(F.col("id").alias("collision_id"), (F.col("id") % 5 == 0).cast("int").alias("label")).repartition(parts)


def test_sample_exact_size_and_partition_independence(spark):
    df = ids(spark, 20000)
    a = {r[0] for r in sampling.sample_exact(df, 4000, 42, ["collision_id"]).collect()}
    b = {r[0] for r in sampling.sample_exact(df.repartition(11), 4000, 42, ["collision_id"]).collect()}
    assert len(a) == 4000 and a == b
    assert sampling.sample_exact(ids(spark, 30), 4000, 42, ["collision_id"]).count() == 30
    other = {r[0] for r in sampling.sample_exact(df, 4000, 7, ["collision_id"]).collect()}
    assert other != a


def test_split_random_exact_test_size(spark):
    for n, f, want in [(11, 0.2, 3), (10, 0.3, 3), (1000, 0.3, 300), (7, 0.2, 2)]:
        out = sampling.split_random(ids(spark, n), f, 42, ["collision_id"])
        assert out.where("is_test").count() == want
        assert out.count() == n


def test_stratified_sizes_largest_remainder():
    assert sampling.stratified_test_sizes({0: 4000, 1: 68}, 0.2) == {0: 800, 1: 14}
    sizes = sampling.stratified_test_sizes({0: 7, 1: 4}, 0.2)
    assert sum(sizes.values()) == 3 and sizes == {0: 2, 1: 1}
    assert sampling.stratified_test_sizes({0: 1, 1: 1}, 0.5) == {0: 1, 1: 0}


def test_split_stratified_counts(spark):
    df = ids(spark, 5003)
    out = sampling.split_stratified(df, "label", 0.2, 42, ["collision_id"])
    counts = {(r["label"], r["is_test"]): r["count"] for r in out.groupBy("label", "is_test").count().collect()}
    n1 = df.where("label = 1").count()
    sizes = sampling.stratified_test_sizes({0: 5003 - n1, 1: n1}, 0.2)
    assert counts[(0, True)] == sizes[0] and counts[(1, True)] == sizes[1]


def test_permutation_positions(spark):
    df = ids(spark, 9000)
    out = sampling.seeded_permutation(df, 42, ["collision_id"])
    pos = sorted(r[0] for r in out.select("position").collect())
    assert pos == list(range(1, 9001))
    again = {tuple(r) for r in sampling.seeded_permutation(df.repartition(5), 42, ["collision_id"]).select("collision_id", "position").collect()}
    assert again == {tuple(r) for r in out.select("collision_id", "position").collect()}

"""Token and one-hot features, covariances and scores on small made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from crashlens.operators import decomposition, features, models
from crashlens.plans.consistency import crash_change_log
from crashlens.schema import CRASHES


def test_vocabulary_and_term_counts(spark):
    docs = spark.createDataFrame([(1, "bus Bus sedan"), (2, "sedan"), (3, "")], "id long, text string")
    tokens = features.tokenize_rows(docs, "id")
    vocab = features.vocabulary(tokens)
    assert sorted(map(tuple, vocab.collect())) == [("bus", 0, 1), ("sedan", 1, 2)]
    counts = features.term_counts(tokens, vocab, "id")
    assert sorted(map(tuple, counts.collect())) == [(1, "bus", 0, 2), (1, "sedan", 1, 1), (2, "sedan", 1, 1)]


def test_one_hot_levels_and_matrix(spark):
    df = spark.createDataFrame([(1, "b", "x"), (2, "a", None)], "id long, first string, second string")
    levels = features.one_hot_levels(df, ["first", "second"])
    names = [r["feature_name"] for r in levels.orderBy("feature_index").collect()]
    assert names == ["first_a", "first_b", "second_x"]
    cells = features.one_hot_matrix(df, "id", ["first", "second"], levels)
    assert sorted(map(tuple, cells.collect())) == [(1, 1, 1.0), (1, 2, 1.0), (2, 0, 1.0)]


def test_covariance_of_all_pairs_matches_numpy(spark):
    x = np.random.default_rng(3).poisson(0.7, size=(40, 7))
    cells = spark.createDataFrame(
        [(i, j, int(x[i, j])) for i in range(40) for j in range(7) if x[i, j]], "row long, idx int, val long"
    )
    want = np.cov(x, rowvar=False)
    got = decomposition.covariance_cells(cells, "row", "idx", "val", 7, 40).collect()
    assert len(got) == 21
    assert all(r["i"] > r["j"] and abs(r["covariance"] - want[r["i"], r["j"]]) < 1e-12 for r in got)


def test_scores_from_one_weight_per_feature(spark):
    rows = spark.createDataFrame([(1,), (2,)], "id long")
    cells = spark.createDataFrame([(1, 0, 2.0), (1, 1, 1.0)], "id long, idx int, val double")
    got = {r["id"]: r for r in models.score_cells(rows, cells, "id", "idx", "val", [1.0, -0.5], -0.5).collect()}
    assert abs(got[1]["probability"] - 1 / (1 + np.exp(-1.0))) < 1e-12 and got[1]["prediction"] == 1
    assert abs(got[2]["probability"] - 1 / (1 + np.exp(0.5))) < 1e-12 and got[2]["prediction"] == 0


def test_change_log_compares_neighbouring_versions(spark):
    versions = [
        (1, "2020-01-01 08:00:00", "QUEENS", 40.0),
        (1, "2020-01-01 09:00:00", "QUEENS", float("nan")),
        (1, "2020-01-01 09:00:00", "QUEENS", float("nan")),
        (1, "2020-03-05 07:00:00", None, float("nan")),
        (2, "2020-01-01 08:00:00", "BRONX", 1.0),
    ]
    df = spark.createDataFrame(versions, "collision_id long, at string, borough string, latitude double")
    known = df.withColumn("ingested_at", F.col("at").cast("timestamp")).drop("at")
    crashes = known.select(
        *[(F.col(f.name) if f.name in known.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in CRASHES]
    )
    log = crash_change_log(crashes).orderBy("ingested_at")
    got = log.select(F.date_format("previous_ingested_at", "MM-dd HH"), "column_name", "old_value", "new_value").collect()
    assert [tuple(r) for r in got] == [("01-01 08", "latitude", "40.0", "NaN"), ("01-01 09", "borough", "QUEENS", None)]


def test_numbers_follow_the_order_across_ranges(spark):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("n"), F.lit("x").alias("other")).repartition(5)
    found = features.number_in_order(rows, ["n"], "place").collect()
    assert sorted((r.n, r.place) for r in found) == [(i, i) for i in range(1000)]
    assert features.number_in_order(rows.limit(0), ["n"], "place").count() == 0


def test_cells_are_never_broadcast(spark):
    """The cells of these few documents outnumber their dictionary by far, but look small before they are unfolded."""
    docs = spark.range(3000).select("id", F.concat_ws(" ", F.transform(F.sequence(F.lit(10), F.lit(60)), lambda i: i + F.col("id") % 7)).alias("text"))
    docs = docs.checkpoint()
    tokens = features.tokenize_rows(docs, "id")
    counts = features.term_counts(tokens, features.vocabulary(tokens), "id")
    scores = decomposition.project(counts, "id", "term_index", "term_count", np.ones((57, 2)), rows=docs)
    chances = models.score_cells(docs.select("id"), counts, "id", "term_index", "term_count", np.zeros(57), 0.0)
    for table, n in ((counts, 3000 * 51), (scores, 6000), (chances, 3000)):
        assert table.count() == n
        plan = table._jdf.queryExecution().sparkPlan().toString()
        assert "BuildLeft" not in plan and plan.count("BroadcastHashJoin") == plan.count("BuildRight")
    assert "SortMergeJoin" in plan  # rows and their sums both grow with the table

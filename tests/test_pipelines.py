"""Model pipelines from cleaned rows to predictions, against NumPy on rows that the tests make up."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.functions.text import row_text
from crashlens.plans import jobs, models
from crashlens.plans.cleaning import plan_cleaning
from crashlens.schema import ONEHOT_PREDICTORS
from crashlens.sources.tables import read_raw_tables
from helpers import multiset
from test_decomposition import newton_logistic


def cleaned_rows(n=260):
    """Invented cleaned rows whose first factor makes a death likelier."""
    rng, rows = random.Random(4), []
    for i in range(n):
        values = [f"{c}{rng.randint(0, 3)}" for c in ("factor", "second", "type", "other", "sex")]
        killed = rng.random() < (0.6 if values[0] == "factor0" else 0.1)
        rows.append((i, *values, "Killed" if killed else rng.choice(["Injured", "Unspecified"])))
    return rows


@pytest.fixture(scope="module")
def cleaned(spark):
    names = ", ".join(f"{c} string" for c in (*ONEHOT_PREDICTORS, "person_injury"))
    return spark.createDataFrame(cleaned_rows(), f"collision_id long, {names}").cache()


def expected_probabilities(rows, held_out, components):
    """Indicators of the training rows' values, uncentred components, exact regression."""
    train = [r for r in rows if r[0] not in held_out]
    levels = sorted({v for r in train for v in r[1:6]})
    indicators = lambda some: np.array([[float(v in r[1:6]) for v in levels] for r in some])
    basis = np.linalg.svd(indicators(train), full_matrices=False)[2][:components].T
    weights = newton_logistic(indicators(train) @ basis, np.array([r[6] == "Killed" for r in train]) * 1)
    test = [r for r in rows if r[0] in held_out]
    return dict(zip([r[0] for r in test], 1 / (1 + np.exp(-(indicators(test) @ basis @ weights[:-1] + weights[-1])))))


@pytest.mark.parametrize(
    "fit, share",
    [
        (lambda rows: models.text_model(rows, stratified=True, k=5), 0.2),
        (lambda rows: models.text_model(rows, stratified=False, k=5), 0.2),
        (lambda rows: models.onehot_model(rows, k=5), 0.3),
    ],
)
def test_fatality_models_equal_numpy(cleaned, fit, share):
    result = fit(cleaned)
    found = {r.collision_id: r for r in result.predictions.collect()}
    rows = cleaned_rows()
    assert len(found) == math.ceil(share * len(rows))
    for crash, probability in expected_probabilities(rows, found, 5).items():
        assert found[crash].probability == pytest.approx(probability, abs=1e-6)
        assert found[crash].prediction == (probability > 0.5)
        assert found[crash].label == (rows[crash][6] == "Killed")
    hits = sum(r.label == r.prediction for r in found.values())
    assert result.accuracy.first().accuracy == pytest.approx(hits / len(found))
    assert sum(r[2] for r in result.confusion.collect()) == len(found)


def test_every_fatal_row_and_some_others_are_kept(cleaned):
    labelled = models.text_model_input(cleaned)
    fatal = {r[0] for r in cleaned_rows() if r[6] == "Killed"}
    for n in (30, 10_000):
        kept = [(r.collision_id, r.label) for r in models.downsample_majority(labelled, n).collect()]
        assert len(set(kept)) == len(kept) == len(fatal) + min(n, 260 - len(fatal))
        assert {i for i, label in kept if label == 1} == fatal


def test_documents_leave_out_keys_outcomes_and_nulls(spark):
    assert models.text_columns(["collision_id", "borough", "person_injury", "label", "vehicle_type"]) == ["borough", "vehicle_type"]
    rows = spark.createDataFrame([("Bus", 2.0, None, 7), (None, 1e-7, "a  b", None)], "a string, x double, b string, n long")
    assert [r[0] for r in rows.select(row_text(rows, ["a", "x", "b", "n"])).collect()] == ["Bus 2.0 7", "0.0000001 a  b"]


def test_null_counts_and_preview(spark, odd_dir):
    before = plan_cleaning(read_raw_tables(spark, odd_dir)).deduplicated()
    rows = before.collect()
    want = {("before_fill", c): sum(r[c] is None for r in rows) for c in before.columns}
    want |= {("after_fill", c): 0 for c in before.columns}
    assert {(r.stage, r.column_name): r.null_count for r in jobs.null_counts(spark, odd_dir).collect()} == want
    first = jobs.cleaned(spark, odd_dir).where(F.col("collision_id").isin(sorted(r.collision_id for r in rows)[:5]))
    assert multiset(jobs.preview_collisions(spark, odd_dir).collect()) == multiset(first.collect())


def test_exploration_tables_agree(spark, odd_dir, scratch):
    variance = {r.component: r.variance for r in jobs.pca_exploration(spark, odd_dir, scratch).collect()}
    largest = max(variance.values())
    loadings = spark.read.parquet(f"{scratch}/loadings").groupBy("component").agg(F.sum(F.col("loading") ** 2)).collect()
    assert len(loadings) == len(variance) and all(abs(v - variance[c]) < 1e-6 * largest for c, v in loadings)
    for i, j, covariance in spark.read.parquet(f"{scratch}/score_covariance").collect():
        assert abs(covariance - (variance[i] if i == j else 0)) < 1e-6 * largest

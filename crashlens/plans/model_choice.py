"""Further models on the components of row documents: one for all three injury
outcomes, and the choice of how many components to use."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators import decomposition, features, models, sampling
from crashlens.plans.models import SEED, TEXT_COMPONENTS, fit_text_features, text_cells
from crashlens.schema import KEY, KILLED, NON_FATAL, OUTCOME

COMPONENT_COUNTS = (5, 10, 16, 23, 30)
FOLDS = 5
OUTCOMES = (*NON_FATAL, KILLED)


def with_components(docs: DataFrame, k: int) -> tuple[DataFrame, int]:
    """``docs`` with the vector ``features``, and its length: ``k`` components
    or as many as there are.

    Vocabulary and components come from the rows that aren't ``is_test``; the
    others are projected on them.
    """
    train = docs.where("not is_test")
    fitted = fit_text_features(train)
    cells = text_cells(docs, fitted).checkpoint(eager=True)
    train_cells = cells.join(train.select(KEY).hint("merge"), KEY, "left_semi")
    basis = decomposition.truncated_svd(train_cells, KEY, "term_index", "term_count", fitted.n_terms, k).basis
    scores = decomposition.project(cells, KEY, "term_index", "term_count", basis, rows=docs)
    slots = scores.withColumn("slot", F.col("component") - 1)
    vectors = features.dense_features(slots, KEY, "slot", "score", basis.shape[1], rows=docs)
    return docs.join(vectors.hint("merge"), KEY).checkpoint(eager=True), basis.shape[1]


def predict_held_out(rows: DataFrame, label: str, classes: Sequence, vector: str = "features") -> DataFrame:
    """The ``is_test`` rows with ``predicted``, the most probable of ``classes``
    by a regression on the other rows.  If those hold one class only, it is predicted."""
    train, test = rows.where("not is_test"), rows.where("is_test")
    known = {r[0] for r in train.select(label).distinct().collect()}
    seen = [c for c in classes if c in known]
    if len(seen) < 2:
        return test.withColumn("predicted", F.lit(seen[0] if seen else None).cast(rows.schema[label].dataType))
    named = F.array(*[F.lit(c) for c in seen])
    numbered = train.select(vector, (F.array_position(named, F.col(label)) - 1).alias("class_number"))
    family = "binomial" if len(seen) == 2 else "multinomial"
    model = models.fit_logistic(numbered, features=vector, label="class_number", tol=1e-8, family=family)
    scored = model.setPredictionCol("class_number").transform(test)
    predicted = F.element_at(named, F.col("class_number").cast("int") + 1)
    return scored.select(*test.columns, predicted.alias("predicted"))


@dataclass
class OutcomeEvaluation:
    confusion: DataFrame
    accuracy: DataFrame
    per_outcome: DataFrame


def injury_severity_model(docs: DataFrame, test_fraction: float = 0.2, seed: int = SEED) -> OutcomeEvaluation:
    """Predict a crash's outcome (unspecified, injured, killed) from its row document.

    ``docs`` has the columns collision_id, text and person_injury.  The tables
    describe the held-out rows: (true_outcome, predicted_outcome, row_count) for
    all nine pairs, accuracy, and precision and recall per outcome (null where
    an outcome is never predicted or never occurs).
    """
    split = sampling.split_stratified(docs, OUTCOME, test_fraction, seed, [KEY]).checkpoint(eager=True)
    rows, _ = with_components(split, TEXT_COMPONENTS)
    predicted = predict_held_out(rows, OUTCOME, OUTCOMES)
    counts = predicted.groupBy(F.col(OUTCOME).alias("true_outcome"), F.col("predicted").alias("predicted_outcome")).agg(
        F.count(F.lit(1)).alias("found")
    )
    pairs = docs.sparkSession.createDataFrame([(t, p) for t in OUTCOMES for p in OUTCOMES], "true_outcome string, predicted_outcome string")
    confusion = (
        pairs.join(counts, ["true_outcome", "predicted_outcome"], "left")
        .select("true_outcome", "predicted_outcome", F.coalesce("found", F.lit(0)).cast("long").alias("row_count"))
        .checkpoint(eager=True)
    )
    hit = F.when(F.col("true_outcome") == F.col("predicted_outcome"), F.col("row_count")).otherwise(0)
    accuracy = confusion.agg(F.sum("row_count").alias("row_count"), F.try_divide(F.sum(hit), F.sum("row_count")).alias("accuracy"))
    share = lambda side, name: confusion.groupBy(F.col(side).alias("outcome")).agg(
        F.try_divide(F.sum(hit), F.sum("row_count")).alias(name)
    )
    return OutcomeEvaluation(confusion, accuracy, share("predicted_outcome", "precision").join(share("true_outcome", "recall"), "outcome"))


def text_component_choice(
    docs: DataFrame, component_counts: Sequence[int] = COMPONENT_COUNTS, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """(component_count, row_count, accuracy, chosen): how well the fatal-outcome
    text model predicts held-out rows with each number of components.

    ``docs`` has the columns collision_id, label (0 or 1) and text.  Each label's
    rows are dealt into ``folds`` equal parts; each part is predicted from the
    others.  The best accuracy is chosen, of equals the fewest components.
    """
    dealt = [sampling.seeded_permutation(docs.where(F.col("label") == c), seed, [KEY]) for c in (0, 1)]
    dealt = dealt[0].unionByName(dealt[1]).checkpoint(eager=True)
    n = dealt.count()
    correct = dict.fromkeys(component_counts, 0)
    for fold in range(folds if n else 0):
        split = dealt.withColumn("is_test", F.col("position") % folds == fold)
        rows, size = with_components(split, max(component_counts))
        hits = {}  # by components used: a low rank makes several counts the same model
        for k in component_counts:
            used = min(k, size)
            if used not in hits:
                # Leading components don't depend on how many follow.
                leading = VectorSlicer(inputCol="features", outputCol="leading", indices=list(range(used))).transform(rows)
                hits[used] = predict_held_out(leading, "label", (0, 1), "leading").where("predicted = label").count()
            correct[k] += hits[used]
    best = min(component_counts, key=lambda k: (-correct[k], k))
    table = [(k, n, correct[k] / n if n else None, k == best) for k in component_counts]
    return docs.sparkSession.createDataFrame(table, "component_count int, row_count long, accuracy double, chosen boolean")

"""Fatal-outcome models over the cleaned table.

Text model: each labelled crash becomes a document of its feature values;
token counts are reduced to 23 uncentred SVD components and fed to an L2
logistic regression.  One-hot model: indicators of five categories, reduced
to 10 components.  Vocabulary, levels, SVD basis and coefficients are fitted
on the training rows only, so the held-out rows never shape the features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.labels import binarize_label, recode_label
from crashlens.functions.text import has_visible_text, row_text
from crashlens.operators import decomposition, features, metrics, models, sampling
from crashlens.schema import KEY, ONEHOT_PREDICTORS, OUTCOME, TEXT_EXCLUDED

SEED = 42
NEGATIVE_SAMPLE = 4000
TEXT_COMPONENTS = 23
ONEHOT_COMPONENTS = 10


# ---------------------------------------------------------------- inputs


def text_model_input(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows with a usable label: 'Killed' 1, 'Injured'/'Unspecified' 0."""
    return cleaned.withColumn("label", recode_label(OUTCOME)).where(F.col("label").isNotNull())


def text_columns(cleaned_columns: Sequence[str], excluded: Sequence[str] = TEXT_EXCLUDED) -> list[str]:
    return [c for c in cleaned_columns if c not in set(excluded) and c != "label"]


def row_documents(labelled: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(collision_id, label, ``keep``, text); rows whose text is blank are dropped."""
    cols = text_columns(labelled.columns)
    docs = labelled.select(KEY, "label", *keep, row_text(labelled, cols).alias("text"))
    return docs.where(has_visible_text("text"))


def downsample_majority(labelled: DataFrame, n: int = NEGATIVE_SAMPLE, seed: int = SEED) -> DataFrame:
    """Every label-1 row plus exactly min(n, available) label-0 rows.

    ``labelled`` is read several times.
    """
    negatives = sampling.sample_exact(labelled.where("label = 0"), n, seed, [KEY], salt="negatives")
    return labelled.where("label = 1").unionByName(negatives)


def onehot_model_input(cleaned: DataFrame, predictors: Sequence[str] = ONEHOT_PREDICTORS) -> DataFrame:
    """(collision_id, five predictors, label) of complete rows; label 1 only
    for 'Killed' exactly."""
    cols = [KEY, *predictors, OUTCOME]
    complete = cleaned.select(*cols).na.drop("any", subset=[*predictors, OUTCOME])
    return complete.select(KEY, *predictors, binarize_label(OUTCOME).alias("label"))


# ---------------------------------------------------------------- text features


@dataclass
class TextFeatures:
    vocab: DataFrame
    n_terms: int


def fit_text_features(docs: DataFrame) -> TextFeatures:
    tokens = features.tokenize_rows(docs, KEY)
    vocab = features.vocabulary(tokens).checkpoint(eager=True)
    return TextFeatures(vocab, vocab.count())


def text_cells(docs: DataFrame, fitted: TextFeatures) -> DataFrame:
    return features.term_counts(features.tokenize_rows(docs, KEY), fitted.vocab, KEY)


# ---------------------------------------------------------------- classifier


@dataclass
class FittedClassifier:
    """Everything needed to score new rows: feature dictionary and weights.

    A row's components are sums over its features, and so is the regression
    on them: basis and coefficients multiply to one weight per feature.
    """

    dictionary: DataFrame
    weights: np.ndarray
    intercept: float


def _fit_on_components(
    dictionary: DataFrame, cells: DataFrame, rows: DataFrame, index: str, value: str, size: int, k: int
) -> FittedClassifier:
    """Reduce the rows' cells to ``k`` components and fit the regression on them."""
    basis = decomposition.truncated_svd(cells, KEY, index, value, size, k).basis
    scores = decomposition.project(cells, KEY, index, value, basis).withColumn("slot", F.col("component") - 1)
    fitted = models.fit_cells(rows.withColumn("weight", F.lit(1)), scores, KEY, "slot", "score", basis.shape[1])
    return FittedClassifier(dictionary, basis @ fitted.coefficients, fitted.intercept)


def fit_text_classifier(train_docs: DataFrame, k: int = TEXT_COMPONENTS) -> FittedClassifier:
    fitted = fit_text_features(train_docs)
    cells = text_cells(train_docs, fitted).persist()
    rows = train_docs.select(KEY, "label")
    fc = _fit_on_components(fitted.vocab, cells, rows, "term_index", "term_count", fitted.n_terms, k)
    cells.unpersist()
    return fc


def score_text(fc: FittedClassifier, docs: DataFrame) -> DataFrame:
    """(collision_id, label, probability, prediction) for documents."""
    cells = features.term_counts(features.tokenize_rows(docs, KEY), fc.dictionary, KEY)
    return models.score_cells(docs.select(KEY, "label"), cells, KEY, "term_index", "term_count", fc.weights, fc.intercept)


def fit_onehot_classifier(train: DataFrame, k: int = ONEHOT_COMPONENTS) -> FittedClassifier:
    levels = features.one_hot_levels(train, ONEHOT_PREDICTORS).checkpoint(eager=True)
    n_levels = levels.count()
    cells = features.one_hot_matrix(train, KEY, ONEHOT_PREDICTORS, levels).persist()
    rows = train.select(KEY, "label")
    fc = _fit_on_components(levels, cells, rows, "feature_index", "value", n_levels, k)
    cells.unpersist()
    return fc


def score_onehot(fc: FittedClassifier, rows: DataFrame) -> DataFrame:
    cells = features.one_hot_matrix(rows, KEY, ONEHOT_PREDICTORS, fc.dictionary)
    return models.score_cells(rows.select(KEY, "label"), cells, KEY, "feature_index", "value", fc.weights, fc.intercept)


@dataclass
class Evaluation:
    report: DataFrame
    confusion: DataFrame
    accuracy: DataFrame
    predictions: DataFrame
    classifier: FittedClassifier


def evaluate(fc: FittedClassifier, predictions: DataFrame) -> Evaluation:
    predictions = predictions.checkpoint(eager=True)
    return Evaluation(
        report=metrics.classification_report(predictions),
        confusion=metrics.confusion_matrix(predictions),
        accuracy=metrics.accuracy(predictions),
        predictions=predictions,
        classifier=fc,
    )


def text_model(
    cleaned: DataFrame, stratified: bool = True, test_fraction: float = 0.2, seed: int = SEED, k: int = TEXT_COMPONENTS
) -> Evaluation:
    """Rebalance, build row documents, split, fit on train, evaluate on test."""
    labelled = text_model_input(cleaned)
    docs = row_documents(downsample_majority(labelled, seed=seed)).checkpoint(eager=True)
    if stratified:
        split = sampling.split_stratified(docs, "label", test_fraction, seed, [KEY])
    else:
        split = sampling.split_random(docs, test_fraction, seed, [KEY])
    split = split.checkpoint(eager=True)
    fc = fit_text_classifier(split.where(~F.col("is_test")).drop("is_test"), k=k)
    return evaluate(fc, score_text(fc, split.where(F.col("is_test")).drop("is_test")))


def onehot_model(cleaned: DataFrame, test_fraction: float = 0.3, seed: int = SEED, k: int = ONEHOT_COMPONENTS) -> Evaluation:
    """Five one-hot predictors, SVD(k), random split, no rebalancing."""
    rows = onehot_model_input(cleaned)
    split = sampling.split_random(rows, test_fraction, seed, [KEY]).checkpoint(eager=True)
    fc = fit_onehot_classifier(split.where(~F.col("is_test")).drop("is_test"), k=k)
    return evaluate(fc, score_onehot(fc, split.where(F.col("is_test")).drop("is_test")))

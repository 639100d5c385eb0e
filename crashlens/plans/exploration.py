"""Tables that describe a PCA of the text features.

These helpers lay out a decomposition (``operators.decomposition.pca``) as long
tables; the covariances of the terms are computed by Spark.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.decomposition import PCAResult, basis_table, covariance_cells
from crashlens.operators.features import look_up
from crashlens.schema import KEY

VARIANCE_TARGET = 0.9


def explained_variance_table(spark, result: PCAResult, target: float = VARIANCE_TARGET) -> DataFrame:
    """(component, variance, ratio, cumulative_ratio, reaches_0_9)."""
    v = result.variances
    total = result.total_variance
    rows, running, reached = [], 0.0, False
    for i, var in enumerate(v):
        ratio = float(var) / total if total > 0 else None
        running = running + (ratio or 0.0)
        hit = ratio is not None and not reached and running >= target - 1e-12
        reached = reached or hit
        rows.append((i + 1, float(var), ratio, running if ratio is not None else None, bool(hit)))
    return spark.createDataFrame(
        rows, "component int, variance double, ratio double, cumulative_ratio double, reaches_0_9 boolean"
    )


def feature_covariance_table(cells: DataFrame, vocab: DataFrame, n_terms: int, n_docs: int) -> DataFrame:
    """(row_term, col_term, covariance) for every pair with row index > column index."""
    pairs = covariance_cells(cells, KEY, "term_index", "term_count", n_terms, n_docs)
    rows = vocab.select(F.col("term_index").alias("i"), F.col("term").alias("row_term"))
    cols = vocab.select(F.col("term_index").alias("j"), F.col("term").alias("col_term"))
    return look_up(look_up(pairs, rows, "i", n_terms), cols, "j", n_terms).select("row_term", "col_term", "covariance")


def loadings_table(spark, result: PCAResult, vocab: DataFrame) -> DataFrame:
    """(term, component, loading): eigenvector weight times sqrt(variance)."""
    loads = result.components * np.sqrt(np.clip(result.variances, 0, None))
    table = basis_table(spark, loads, "term_index").withColumnRenamed("weight", "loading")
    return vocab.select("term", "term_index").join(table, "term_index").select("term", "component", "loading")

"""Truncated SVD and PCA of a long-form matrix.

The matrix is a DataFrame of (row, feature index, value) cells.  Leading
components come from a block Lanczos iteration: Spark multiplies the sparse
rows with a block of vectors in one pass, and the driver holds a few hundred
vectors of one number per feature, however many rows there are.  PCA centres
the columns inside that product, so no dense matrix is ever formed.

All components of a PCA, its full covariance included, can't be found
piecewise.  For them every row emits the products of its own cells, Spark sums
them per feature pair, and NumPy decomposes the feature-by-feature matrix on the
driver: 30,000 features need about 20 GB there.

Projections of the rows (``X V``) go back to Spark: the cells are joined to the
basis, one row of weights per feature, and summed per matrix row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.features import look_up, row_lists

# Relative size under which a singular value or eigenvalue counts as zero.
ZERO_TOLERANCE = 1e-9
# Vectors multiplied at once beyond the wanted components, and the error at which those count as found.
SPARE_VECTORS = 10
RESIDUAL = 1e-12


def gram_cells(cells: DataFrame, row: str, index: str, value: str) -> DataFrame:
    """(i, j, g) with i <= j: sums over rows of value_i * value_j."""
    a = cells.select(F.col(row), F.col(index).alias("i"), F.col(value).alias("vi"))
    b = cells.select(F.col(row), F.col(index).alias("j"), F.col(value).alias("vj"))
    pairs = a.join(b.hint("merge"), row).where(F.col("i") <= F.col("j"))  # neither side fits the driver
    return pairs.groupBy("i", "j").agg(F.sum(F.col("vi") * F.col("vj")).alias("g"))


def column_sums(cells: DataFrame, index: str, value: str) -> DataFrame:
    return cells.groupBy(F.col(index).alias("i")).agg(F.sum(value).alias("s"))


def exact_covariance(cells: DataFrame, row: str, index: str, value: str, n_features: int, n_rows: int) -> np.ndarray:
    """Sample covariance (n - 1) of the columns, absent cells being 0.

    ``n * g_ij - s_i * s_j`` is formed before the one division, in extended
    precision: counts stay exact, so no cancellation error enters.
    """
    if n_rows < 2:
        return np.full((n_features, n_features), np.nan)
    g = gram_cells(cells, row, index, value).toPandas()
    sums = column_sums(cells, index, value).toPandas()
    s = np.zeros(n_features, dtype=np.longdouble)
    s[sums["i"].to_numpy()] = sums["s"].to_numpy()
    out = np.zeros((n_features, n_features))
    i, j = g["i"].to_numpy(), g["j"].to_numpy()
    out[i, j] = out[j, i] = g["g"].to_numpy()
    for k in range(n_features):  # row by row, to hold one row in extended precision
        out[k] = (n_rows * out[k].astype(np.longdouble) - s[k] * s) / (np.longdouble(n_rows) * (n_rows - 1))
    return out


def covariance_cells(cells: DataFrame, row: str, index: str, value: str, n_features: int, n_rows: int) -> DataFrame:
    """(i, j, covariance) for every pair of columns i > j, zeros included,
    null for fewer than two rows.

    Spark lists and computes the pairs, so their number isn't bound by the
    driver's memory.
    """
    spark = cells.sparkSession
    later = F.col("id").cast("int")
    pairs = spark.range(1, max(1, n_features)).select(later.alias("i"), F.explode(F.sequence(F.lit(0), later - 1)).alias("j"))
    if n_rows < 2:
        return pairs.withColumn("covariance", F.lit(None).cast("double"))
    # Pairs come as i <= j from the Gram matrix: swap them.
    gram = gram_cells(cells, row, index, value).select(F.col("j").alias("i"), F.col("i").alias("j"), "g")
    sums = column_sums(cells, index, value)
    product = F.coalesce("g", F.lit(0)) * n_rows - F.col("s_i") * F.col("s_j")
    return (
        pairs.join(gram.hint("merge"), ["i", "j"], "left")
        .join(F.broadcast(sums.withColumnRenamed("s", "s_i")), "i")
        .join(F.broadcast(sums.select(F.col("i").alias("j"), F.col("s").alias("s_j"))), "j")
        .select("i", "j", (product / (float(n_rows) * (n_rows - 1))).alias("covariance"))
    )


def _fix_signs(vectors: np.ndarray) -> np.ndarray:
    """Make each column's largest-magnitude weight positive (ties: lowest index)."""
    out = vectors.copy()
    for c in range(out.shape[1]):
        col = out[:, c]
        top = np.max(np.abs(col)) if col.size else 0.0
        if top == 0:
            continue
        first = int(np.flatnonzero(np.abs(col) >= top * (1 - 1e-12))[0])
        if col[first] < 0:
            out[:, c] = -col
    return out


def _descending_eigh(m: np.ndarray):
    vals, vecs = np.linalg.eigh(m)
    order = np.argsort(vals)[::-1]
    return vals[order], vecs[:, order]


@dataclass
class TruncatedSVD:
    """Leading singular values and unit right singular vectors (features x k)."""

    singular_values: np.ndarray
    basis: np.ndarray


def block_product(rows: DataFrame, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``X'XV`` and the squared lengths of the columns of ``XV``, in one pass
    over ``rows`` of ``row_lists``."""
    shared = rows.sparkSession.sparkContext.broadcast(vectors)
    size, width = vectors.shape

    def multiply(batches) -> Iterator[pa.RecordBatch]:
        basis, total, squares = shared.value, np.zeros((width, size)), np.zeros(width)
        for batch in batches:
            index, value = (np.asarray(batch[c].flatten()) for c in ("indices", "cell_values"))
            counts = np.asarray(batch["indices"].value_lengths())
            starts, row = np.cumsum(counts) - counts, np.repeat(np.arange(len(counts)), counts)
            for k in range(width if len(index) else 0):
                score = np.add.reduceat(value * basis[index, k], starts)
                total[k] += np.bincount(index, value * score[row], minlength=size)
                squares[k] += score @ score
        found = np.concatenate([total.ravel(), squares])
        places = np.flatnonzero(found)
        yield pa.record_batch({"place": places, "total": found[places]})

    sums = rows.select("indices", "cell_values").mapInArrow(multiply, "place long, total double")
    sums = sums.groupBy("place").agg(F.sum("total").alias("total")).toArrow()  # size x width numbers at most
    found = np.zeros((size + 1) * width)
    found[np.asarray(sums["place"])] = np.asarray(sums["total"])
    shared.unpersist()
    return found[: size * width].reshape(width, size).T, found[size * width :]


def leading_vectors(product: Callable[[np.ndarray], np.ndarray], size: int, k: int, seed: int = 0) -> np.ndarray:
    """Orthonormal eigenvectors of the ``k`` largest eigenvalues of a symmetric
    matrix without negative ones, known by its product with a block of vectors.

    Every product adds a block to the space that is searched (block Lanczos
    with full orthogonalisation); it ends when the vectors leave an error below
    ``RESIDUAL`` of the largest eigenvalue, or when the space is whole.
    """
    width = min(size, k + SPARE_VECTORS)
    block = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, width)))[0]
    space, images = np.zeros((size, 0)), np.zeros((size, 0))
    while True:
        space, images = np.hstack([space, block]), np.hstack([images, product(block)])
        small = space.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1][:k], turn[:, ::-1][:, :k]
        error = np.linalg.norm(images @ turn - space @ turn * values, axis=0).max(initial=0)
        if space.shape[1] >= size or error <= RESIDUAL * abs(values[0]):
            return space @ turn
        block = images[:, -block.shape[1] :]
        for _ in range(2):  # once more against rounding errors
            block = block - space @ (space.T @ block)
            left, lengths, _ = np.linalg.svd(block, full_matrices=False)
            block = left[:, lengths > 1e-13 * max(lengths[0], abs(values[0]))]
            if not block.shape[1]:
                return space @ turn
        block = block[:, : size - space.shape[1]]


def truncated_svd(cells: DataFrame, row: str, index: str, value: str, n_features: int, k: int) -> TruncatedSVD:
    """The ``k`` largest singular values of the uncentred matrix (fewer when
    the rank is lower: values under ``ZERO_TOLERANCE`` times the largest are
    dropped), with sign-fixed right singular vectors.

    A value is taken as the length of the rows' projections: the square root
    of an eigenvalue would show rounding errors as further components.
    """
    cells = cells.where(F.col(value) != 0)
    if n_features == 0 or cells.isEmpty():
        return TruncatedSVD(np.zeros(0), np.zeros((n_features, 0)))
    rows = row_lists(cells, row, index, value).persist(StorageLevel.MEMORY_AND_DISK)
    basis = leading_vectors(lambda block: block_product(rows, block)[0], n_features, min(k, n_features))
    values = np.sqrt(block_product(rows, basis)[1])
    rows.unpersist()
    order = [i for i in np.argsort(-values, kind="stable") if values[i] >= ZERO_TOLERANCE * values.max()]
    return TruncatedSVD(values[order], _fix_signs(basis[:, order]))


@dataclass
class PCAResult:
    """Variances (descending), their sum over all components, and unit
    eigenvectors of the covariance."""

    variances: np.ndarray
    components: np.ndarray
    total_variance: float


def pca(cells: DataFrame, row: str, index: str, value: str, n_features: int, n_rows: int, k: int | None = None) -> PCAResult:
    """Centred PCA: the ``k`` leading components, or all ``min(n_rows - 1, n_features)``."""
    most = max(0, min(n_rows - 1, n_features))
    if most == 0:
        return PCAResult(np.zeros(0), np.zeros((n_features, 0)), 0.0)
    if k is not None and k < most:
        return _leading_pca(cells, row, index, value, n_features, n_rows, k)
    cov = exact_covariance(cells, row, index, value, n_features, n_rows)
    vals, vecs = _descending_eigh(cov)
    vals = vals[:most].copy()
    vals[np.abs(vals) < ZERO_TOLERANCE * max(abs(vals[0]), 1e-300)] = 0.0
    return PCAResult(vals, _fix_signs(vecs[:, :most]), float(vals.sum()))


def _leading_pca(cells: DataFrame, row: str, index: str, value: str, n_features: int, n_rows: int, k: int) -> PCAResult:
    sums = cells.groupBy(index).agg(F.sum(value).alias("s"), F.sum(F.col(value) * F.col(value)).alias("q")).toPandas()
    mean = np.zeros(n_features)
    mean[sums[index]] = sums["s"] / n_rows
    total = float(sums["q"].sum() - n_rows * (mean @ mean)) / (n_rows - 1)
    rows = row_lists(cells, row, index, value).persist(StorageLevel.MEMORY_AND_DISK)
    centred = lambda block: (block_product(rows, block)[0] - n_rows * np.outer(mean, mean @ block)) / (n_rows - 1)
    basis = leading_vectors(centred, n_features, k)
    values = (basis * centred(basis)).sum(0)
    rows.unpersist()
    order = np.argsort(-values, kind="stable")
    return PCAResult(np.where(values < ZERO_TOLERANCE * values.max(), 0.0, values)[order], _fix_signs(basis[:, order]), total)


def basis_table(spark, basis: np.ndarray, index: str = "feature_index") -> DataFrame:
    """(feature index, component 1..k, weight) of a features x k basis."""
    feature, component = np.indices(basis.shape, np.int32)
    table = pd.DataFrame({index: feature.ravel(), "component": component.ravel() + 1, "weight": basis.ravel()})
    return spark.createDataFrame(pa.Table.from_pandas(table)).select(
        F.col(index).cast("int"), F.col("component").cast("int"), F.col("weight").cast("double")
    )


def project(cells: DataFrame, row: str, index: str, value: str, basis: np.ndarray, rows: DataFrame | None = None) -> DataFrame:
    """(row, component, score) = sum over the row's cells of value * weight.

    Rows listed in ``rows`` without any cell score 0 on every component.
    """
    size, k = basis.shape
    if not basis.size:
        return cells.select(row, F.lit(1).alias("component"), F.lit(0.0).alias("score")).limit(0)
    weights = pa.table({index: pa.array(range(size), pa.int32()), "__weights": pa.array(list(basis), pa.list_(pa.float64()))})
    weights = cells.sparkSession.createDataFrame(weights)
    sums = [F.sum(F.col(value) * F.col("__weights")[i]).alias(f"__{i}") for i in range(k)]
    scores = look_up(cells, weights, index, size).groupBy(row).agg(*sums)
    if rows is not None:
        found = scores.withColumn("__found", F.lit(True))
        scores = rows.select(row).distinct().join(found.hint("merge"), row, "left")
        score = lambda i: F.when(F.col("__found"), F.col(f"__{i}")).otherwise(0.0)
    else:
        score = lambda i: F.col(f"__{i}")
    per_component = F.array(*[F.struct(F.lit(i + 1).alias("component"), score(i).alias("score")) for i in range(k)])
    return scores.select(row, F.inline(per_component))


def score_covariance(cells: DataFrame, row: str, index: str, value: str, basis: np.ndarray, rows: DataFrame) -> DataFrame:
    """(component_i, component_j, covariance) for i >= j: the sample covariance
    of the centred scores of all ``rows``, null for fewer than two.

    Each task multiplies its rows with the basis and sums the products of their
    scores; the matrix is put together by Spark.
    """
    spark, (size, width), n_rows = rows.sparkSession, basis.shape, rows.count()
    sums = cells.groupBy(index).agg(F.sum(value).alias("s")).toPandas()
    mean = np.zeros(size)
    mean[sums[index]] = sums["s"] / max(n_rows, 1)
    shared = spark.sparkContext.broadcast((basis, mean @ basis))

    def multiply(batches) -> Iterator[pa.RecordBatch]:
        weights, centre = shared.value
        total = np.zeros((width, width))
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                x, counts = np.zeros((batch.num_rows, size)), np.asarray(batch["indices"].value_lengths().fill_null(0))
                places = np.repeat(np.arange(len(counts)), counts), np.asarray(batch["indices"].flatten())
                x[places] = np.asarray(batch["cell_values"].flatten())
                scores = x @ weights - centre
                total += scores.T @ scores
        i, j = np.tril_indices(width)
        yield pa.record_batch({"component_i": i + 1, "component_j": j + 1, "total": total[i, j]})

    every = rows.select(row).join(row_lists(cells, row, index, value).hint("merge"), row, "left").select("indices", "cell_values")
    products = every.mapInArrow(multiply, "component_i long, component_j long, total double")
    covariance = F.sum("total") / (n_rows - 1) if n_rows > 1 else F.lit(None).cast("double")
    return products.groupBy(*[F.col(c).cast("int").alias(c) for c in ("component_i", "component_j")]).agg(covariance.alias("covariance"))

"""L2-penalised logistic regression.

The objective is ``sum_i log(1 + exp(-y_i (b + w.x_i))) + |w|^2 / (2 C)``
with an unpenalised intercept.

``fit_newton`` takes two classes.  One pass over the rows sums the slopes and the
curvature in Spark, and each step about squares the error, so a handful of passes
reach the exact minimum.  Beyond ``NEWTON_FEATURES`` features only those pairs are
summed that meet in a row, and the step is found by conjugate gradients: made for
many features of which a row has a few.

``fit_logistic`` uses Spark ML for more classes.  That minimises the
mean loss plus ``regParam / 2 * |w|^2``, so ``regParam = 1 / (C * n)`` for ``n``
training rows, with standardisation off so the penalty applies to the raw weights.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.features import look_up, row_lists

# Most features whose second derivatives are held as a full matrix.
NEWTON_FEATURES = 500


@dataclass
class LogisticFit:
    coefficients: np.ndarray
    intercept: float
    passes: int = 0


def _curvature(rows: DataFrame, point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss, slopes and second derivatives at ``point`` (the intercept last), in one pass."""
    size = len(point)

    def add_up(batches) -> Iterator[pa.RecordBatch]:
        loss, slope, bend = 0.0, np.zeros(size), np.zeros((size, size))
        for whole in batches:
            for at in range(0, whole.num_rows, 2048):
                batch = whole.slice(at, 2048)
                counts = np.asarray(batch["indices"].value_lengths().fill_null(0))
                x = np.zeros((batch.num_rows, size))
                cells = np.repeat(np.arange(len(counts)), counts), np.asarray(batch["indices"].flatten())
                x[cells] = np.asarray(batch["cell_values"].flatten())
                x[:, -1] = 1
                label, weight = np.asarray(batch["label"]), np.asarray(batch["weight"])
                z = x @ point
                chance = np.exp(-np.logaddexp(0, -z))
                loss += weight @ (np.logaddexp(0, z) - label * z)
                slope += x.T @ (weight * (chance - label))
                bend += x.T @ (x * (weight * chance * (1 - chance))[:, None])
        found = np.concatenate([[loss], slope, bend.ravel()])
        places = np.flatnonzero(found)
        yield pa.record_batch({"place": places, "total": found[places]})

    sums = rows.mapInArrow(add_up, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros(1 + size + size * size)
    total[np.asarray(sums["place"])] = np.asarray(sums["total"])
    return total[0], total[1 : size + 1], total[size + 1 :].reshape(size, size)


def _pair_curvature(rows: DataFrame, point: np.ndarray) -> tuple[float, np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Like ``_curvature``; the second derivatives as (i, j, value) with i <= j, those that aren't zero."""
    size = len(point)

    def add_up(batches) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 16384):
                batch = whole.slice(at, 16384)
                counts = np.asarray(batch["indices"].value_lengths().fill_null(0)).astype(int)
                ends = np.cumsum(counts)  # each row gets the intercept as its last cell
                index = np.insert(np.asarray(batch["indices"].flatten()).astype(int), ends, size - 1)
                value = np.insert(np.asarray(batch["cell_values"].flatten()).astype(float), ends, 1.0)
                counts = counts + 1
                row, starts = np.repeat(np.arange(len(counts)), counts), np.cumsum(counts) - counts
                label, weight = np.asarray(batch["label"]), np.asarray(batch["weight"])
                z = np.bincount(row, value * point[index], len(counts))
                chance = np.exp(-np.logaddexp(0, -z))
                # Every cell beside every cell of its row.
                times = counts[row]
                left = np.repeat(np.arange(len(row)), times)
                right = np.arange(len(left)) - np.repeat(np.cumsum(times) - times - starts[row], times)
                once = index[left] <= index[right]
                left, right = left[once], right[once]
                bend = value[left] * value[right] * (weight * chance * (1 - chance))[row[left]]
                places = np.concatenate([[0], 1 + index, 1 + size + index[left] * size + index[right]])
                loss = weight @ (np.logaddexp(0, z) - label * z)
                places, where = np.unique(places, return_inverse=True)
                total = np.bincount(where, np.concatenate([[loss], value * (weight * (chance - label))[row], bend]))
                yield pa.record_batch({"place": places, "total": total})

    sums = rows.mapInArrow(add_up, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    place, total = np.asarray(sums["place"]), np.asarray(sums["total"])
    first, pair = np.zeros(1 + size), place > size
    first[place[~pair]] = total[~pair]
    return first[0], first[1:], (*np.divmod(place[pair] - 1 - size, size), total[pair])


def _solve_pairs(bend: tuple[np.ndarray, np.ndarray, np.ndarray], penalty: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve (bend + diagonal penalty) x = target by conjugate gradients.

    The features with the largest derivatives are solved exactly in each round,
    the others by their own: so a few rounds are enough.
    """
    i, j, value = bend
    size, apart = len(target), i != j
    diagonal = penalty + np.bincount(i[~apart], value[~apart], size)
    top = np.argsort(-diagonal, kind="stable")[:NEWTON_FEATURES]
    place = np.full(size, -1)
    place[top] = np.arange(len(top))
    block, inside = np.diag(penalty[top]), (place[i] >= 0) & (place[j] >= 0)
    a, b = place[i[inside]], place[j[inside]]
    block[a, b] += value[inside]
    block[b[a != b], a[a != b]] += value[inside][a != b]
    block = np.linalg.pinv(block, hermitian=True)
    i, j, value = i[apart], j[apart], value[apart]

    def near(x: np.ndarray) -> np.ndarray:
        out = x / np.maximum(diagonal, 1e-300)
        out[top] = block @ x[top]
        return out

    found, left = np.zeros(size), target.copy()
    way = ahead = near(left)
    for _ in range(10 * size):
        if np.linalg.norm(left) <= 1e-12 * np.linalg.norm(target):
            break
        image = diagonal * way + np.bincount(i, value * way[j], size) + np.bincount(j, value * way[i], size)
        before = left @ ahead
        length = before / (way @ image)
        found, left = found + length * way, left - length * image
        ahead = near(left)
        way = ahead + (left @ ahead) / before * way
    return found


def fit_newton(rows: DataFrame, size: int, C: float = 1.0, max_passes: int = 100) -> LogisticFit:
    """Fit on ``rows`` with ``indices`` and ``cell_values`` (a row's features in
    lists, null or empty for none), ``label`` (0 or 1) and ``weight`` (how many
    equal rows a row stands for).  Persist them first when they are expensive.

    Rows of a single class have no finite minimum: the intercept is infinite
    and the coefficients are zero.
    """
    rows = rows.select("indices", "cell_values", F.col("label").cast("double"), F.col("weight").cast("double"))
    n, ones = rows.agg(F.sum("weight"), F.sum(F.col("weight") * F.col("label"))).first()
    if not n:
        raise ValueError("no training rows")
    if ones in (0, n):
        return LogisticFit(np.zeros(size), float("inf") if ones else float("-inf"), 1)
    penalty = np.append(np.full(size, 1 / C), 0.0)
    point = np.append(np.zeros(size), np.log(ones / (n - ones)))
    step, best, full = np.zeros(size + 1), np.inf, size <= NEWTON_FEATURES
    for passes in range(2, max_passes + 1):
        here = point + step
        loss, slope, bend = (_curvature if full else _pair_curvature)(rows, here)
        loss += (penalty * here**2).sum() / 2
        if loss > best * (1 + 1e-12):  # too far: go half the way
            step = step / 2
            continue
        point, best = here, loss
        slope = slope + penalty * point
        step = -(np.linalg.lstsq(bend + np.diag(penalty), slope, rcond=None)[0] if full else _solve_pairs(bend, penalty, slope))
        if np.abs(step).max() <= 1e-6 * (1 + np.abs(point).max()):  # the next step would be its square
            break
    point = point + step
    return LogisticFit(point[:-1], float(point[-1]), passes)


def fit_logistic(
    df: DataFrame,
    features: str = "features",
    label: str = "label",
    weight: str | None = None,
    C: float = 1.0,
    max_iter: int = 1000,
    tol: float = 1e-12,
    family: str = "binomial",
) -> LogisticRegressionModel:
    """Fit on every row of ``df`` (persist it first when it is expensive).

    ``weight`` names a column that says how many equal rows a row stands for.
    """
    n = df.agg(F.sum(weight) if weight else F.count(F.lit(1))).first()[0]
    if not n:
        raise ValueError("no training rows")
    lr = LogisticRegression(
        featuresCol=features,
        labelCol=label,
        regParam=1.0 / (C * n),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family=family,
        **({"weightCol": weight} if weight else {}),
    )
    return lr.fit(df.withColumn(label, F.col(label).cast("double")))


def score_cells(
    rows: DataFrame, cells: DataFrame, key: str, index: str, value: str, weights: Sequence[float], intercept: float
) -> DataFrame:
    """``rows`` with the probability of class 1 and the prediction (1 exactly
    when the probability exceeds 0.5).

    ``cells`` holds the rows' non-zero features in long form; a row without any
    gets the intercept alone.
    """
    table = rows.sparkSession.createDataFrame([(i, float(w)) for i, w in enumerate(weights)], f"{index} int, __w double")
    sums = look_up(cells, table, index, len(weights)).groupBy(key).agg(F.sum(F.col(value) * F.col("__w")).alias("__z"))
    z = F.coalesce("__z", F.lit(0.0)) + float(intercept)
    return (
        rows.join(sums.hint("merge"), key, "left")
        .withColumn("probability", 1 / (1 + F.exp(-z)))
        .withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
        .drop("__z")
    )


def coefficients(model: LogisticRegressionModel) -> tuple[list[float], float]:
    return list(model.coefficients.toArray()), float(model.intercept)


def fit_cells(rows: DataFrame, cells: DataFrame, key: str, index: str, value: str, size: int, C: float = 1.0) -> LogisticFit:
    """Fit on ``rows`` (key, label, weight) whose features are ``cells`` in long form."""
    lists = row_lists(cells, key, index, value)
    train = rows.select(key, "label", "weight").join(lists.hint("merge"), key, "left").persist()
    fitted = fit_newton(train, size, C)
    train.unpersist()
    return fitted

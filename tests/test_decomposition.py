import numpy as np
from pyspark.ml.linalg import Vectors

from crashlens.operators import decomposition, models

RNG = np.random.default_rng(7)


def random_counts(n_rows=60, n_features=12):
    x = RNG.poisson(0.6, size=(n_rows, n_features)).astype(float)
    x[:, 3] = x[:, 1]  # a repeated column makes the matrix rank deficient
    return x


def long_form(spark, x):
    cells = [(i, j, float(x[i, j])) for i in range(x.shape[0]) for j in range(x.shape[1]) if x[i, j] != 0]
    return spark.createDataFrame(cells, "row long, idx int, val double")


def test_truncated_svd_matches_numpy(spark):
    x = random_counts()
    got = decomposition.truncated_svd(long_form(spark, x), "row", "idx", "val", x.shape[1], 5)
    want = np.linalg.svd(x, compute_uv=False)[:5]
    assert np.allclose(got.singular_values, want, rtol=1e-9)
    basis = got.basis
    assert np.allclose(np.abs(basis.T @ basis), np.eye(5), atol=1e-9)
    for c in range(5):
        col = basis[:, c]
        assert col[np.argmax(np.abs(col))] > 0


def test_projection_matches_numpy(spark):
    x = random_counts()
    cells = long_form(spark, x)
    svd = decomposition.truncated_svd(cells, "row", "idx", "val", x.shape[1], 4)
    rows = spark.range(x.shape[0]).withColumnRenamed("id", "row")
    got = {(r["row"], r["component"]): r["score"] for r in decomposition.project(cells, "row", "idx", "val", svd.basis, rows=rows).collect()}
    want = x @ svd.basis
    for i in range(x.shape[0]):
        for c in range(4):
            assert abs(got[(i, c + 1)] - want[i, c]) < 1e-9


def test_rank_limits_components(spark):
    x = np.array([[1.0, 1.0, 0.0], [2.0, 2.0, 0.0]])
    got = decomposition.truncated_svd(long_form(spark, x), "row", "idx", "val", 3, 23)
    assert got.singular_values.size == 1


def test_pca_matches_numpy(spark):
    x = random_counts()
    res = decomposition.pca(long_form(spark, x), "row", "idx", "val", x.shape[1], x.shape[0])
    cov = np.cov(x, rowvar=False)
    exact = decomposition.exact_covariance(long_form(spark, x), "row", "idx", "val", x.shape[1], x.shape[0])
    assert np.allclose(exact, cov, rtol=1e-12, atol=1e-14)
    want = np.sort(np.linalg.eigvalsh(cov))[::-1]
    assert np.allclose(res.variances, np.where(np.abs(want) < 1e-9 * want[0], 0, want), rtol=1e-9, atol=1e-12)


def newton_logistic(x, y, C=1.0, iters=50):
    """Exact minimiser of the penalised objective by Newton's method."""
    n, p = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    w = np.zeros(p + 1)
    pen = np.eye(p + 1) / C
    pen[-1, -1] = 0.0
    t = 2 * y - 1
    for _ in range(iters):
        z = xa @ w
        s = 1 / (1 + np.exp(t * z))
        grad = -(xa.T @ (t * s)) + pen @ w
        q = s * (1 - s)
        hess = xa.T @ (xa * q[:, None]) + pen
        w = w - np.linalg.solve(hess, grad)
    return w


def test_logistic_fit_matches_newton(spark):
    x = (RNG.random((300, 6)) < 0.3).astype(float)
    logits = 1.5 * x[:, 0] - 2 * x[:, 1] + 0.3
    y = (RNG.random(300) < 1 / (1 + np.exp(-logits))).astype(int)
    df = spark.createDataFrame([(Vectors.dense(x[i]), int(y[i])) for i in range(300)], ["features", "label"])
    model = models.fit_logistic(df)
    coef, intercept = models.coefficients(model)
    want = newton_logistic(x, y)
    got = np.array(coef + [intercept])
    assert np.allclose(got, want, rtol=1e-4, atol=1e-6)


def test_newton_fit_on_weighted_rows_equals_the_exact_minimum(spark):
    x = np.vstack([(RNG.random((200, 6)) < 0.3).astype(float), np.zeros((3, 6))])  # the last rows have no features
    y, weight = (RNG.random(203) < 0.2 + 0.5 * x[:, 0]).astype(int), RNG.integers(1, 5, 203)
    rows = spark.createDataFrame([(i, int(y[i]), int(weight[i])) for i in range(203)], "row long, label int, weight int")
    for C in (1.0, 1e4):
        got = models.fit_cells(rows, long_form(spark, x), "row", "idx", "val", 6, C)
        want = newton_logistic(np.repeat(x, weight, 0), np.repeat(y, weight), C)
        assert np.allclose([*got.coefficients, got.intercept], want, rtol=1e-7, atol=1e-9)
        assert got.passes < 15


def test_many_features_and_single_classes(spark, monkeypatch):
    x = (RNG.random((120, 5)) < 0.4).astype(float)
    x[:, 0] = 1 - x[:, 1]
    y = (RNG.random(120) < 0.3 + 0.4 * x[:, 2]).astype(int)
    rows = spark.createDataFrame([(i, int(y[i]), 1) for i in range(120)], "row long, label int, weight int")
    monkeypatch.setattr(models, "NEWTON_FEATURES", 2)
    got = models.fit_cells(rows, long_form(spark, x), "row", "idx", "val", 5)
    assert np.allclose([*got.coefficients, got.intercept], newton_logistic(x, y), rtol=1e-4, atol=1e-6)
    monkeypatch.undo()
    alone = models.fit_cells(rows.where("label = 1"), long_form(spark, x), "row", "idx", "val", 5)
    assert alone.intercept == float("inf") and not alone.coefficients.any()


def test_leading_components_of_many_features_take_few_passes(spark, monkeypatch):
    x = RNG.poisson(np.linspace(0.02, 1.5, 160), size=(400, 160)).astype(float)
    x[7] = 0  # a row without cells
    cells, passes, product = long_form(spark, x), [], decomposition.block_product
    monkeypatch.setattr(decomposition, "block_product", lambda *a: passes.append(1) or product(*a))
    svd = decomposition.truncated_svd(cells, "row", "idx", "val", 160, 6)
    values, vectors = np.linalg.svd(x)[1:]
    assert np.allclose(svd.singular_values, values[:6], rtol=1e-9)
    assert np.allclose(np.abs((svd.basis * vectors[:6].T).sum(0)), 1, atol=1e-9)
    assert len(passes) < 15
    some, full = (decomposition.pca(cells, "row", "idx", "val", 160, 400, k) for k in (6, None))
    assert np.allclose(some.variances, full.variances[:6], rtol=1e-8)
    assert np.allclose(some.components, full.components[:, :6], atol=1e-6)
    assert np.isclose(some.total_variance, full.total_variance)


def test_score_covariance_matches_numpy(spark):
    x = random_counts()
    x[5] = 0
    cells, rows = long_form(spark, x), spark.range(len(x)).withColumnRenamed("id", "row")
    basis = decomposition.pca(cells, "row", "idx", "val", x.shape[1], len(x)).components
    want = np.cov(x @ basis, rowvar=False)
    got = decomposition.score_covariance(cells, "row", "idx", "val", basis, rows).collect()
    assert len(got) == len(want) * (len(want) + 1) // 2
    for r in got:
        assert abs(r.covariance - want[r.component_i - 1, r.component_j - 1]) < 1e-12


def test_fit_of_many_sparse_features_is_exact(spark, monkeypatch):
    """Most levels are rare, as with free text; the last row has no features."""
    size, n = 90, 400
    x = np.zeros((n, size))
    x[np.arange(n - 1), RNG.integers(0, 4, n - 1)] = 1
    x[np.arange(n - 1), 4 + (RNG.random(n - 1) ** 3 * (size - 4)).astype(int)] = 1
    y, weight = (RNG.random(n) < 0.2 + 0.5 * x[:, 0]).astype(int), RNG.integers(1, 5, n)
    rows = spark.createDataFrame([(i, int(y[i]), int(weight[i])) for i in range(n)], "row long, label int, weight int")
    monkeypatch.setattr(models, "NEWTON_FEATURES", 10)
    got = models.fit_cells(rows, long_form(spark, x), "row", "idx", "val", size)
    want = newton_logistic(np.repeat(x, weight, 0), np.repeat(y, weight))
    assert np.allclose([*got.coefficients, got.intercept], want, rtol=1e-7, atol=1e-9)
    assert got.passes < 15

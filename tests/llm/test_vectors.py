"""Vector operators against brute force, on small rows that the tests make up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm.hard_negatives import bit_planes, mine_hard_negatives, scores, subset_sums
from crashlens.llm.learned_index import build_index, nearest_vectors
from crashlens.llm.metric_trees import grow
from crashlens.llm.vector_codes import compress_vectors

# Some columns have the names that the operators use inside.
SCHEMA = "vec_id long, embedding array<float>, label int, id string, part int, vector string"
NAN, INF = float("nan"), float("inf")


def made_up(n=700, size=16, groups=12, seed=0):
    """Invented vectors in groups, with many copies of one, ties and unusable ones."""
    rng = np.random.default_rng(seed)
    centre = rng.normal(size=(groups, size))
    rows = [(i, (centre[i % groups] + rng.normal(size=size) * 0.4) / 5, int(i % 4)) for i in range(n)]
    rows += [(n + i, rows[3][1], 3) for i in range(n // 3)]
    rows = [(i, [float(np.float32(x)) for x in v], label, "a", None, "b") for i, v, label in rows]
    bad = [None, [NAN] + [0.0] * (size - 1), [INF] * size, [None] + [1.0] * (size - 1)]
    rows += [(5000 + 20 * i, v, 1, None, 1, None) for i, v in enumerate(bad)]
    return rows + [(6000, [0.0] * size, 1, None, 2, None), (6100, rows[8][1], None, None, None, None)]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(3).cache()


def usable_rows(table, labelled=False):
    rows = [r for r in table.collect() if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]
    rows = sorted((r for r in rows if r.label is not None or not labelled), key=lambda r: r.vec_id)
    return np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows]), [r.label for r in rows]


def test_balls_hold_their_points_and_sums():
    points = np.random.default_rng(1).integers(-50, 50, (500, 3))
    points[100:300] = points[0]
    balls = grow(points)
    assert sorted(balls.order) == list(range(500)) and balls.end[-1] == 500
    for start, end, (left, right), centre, radius, total in zip(
        balls.start, balls.end, balls.halves, balls.centre, balls.radius, balls.sums
    ):
        inside = points[balls.order[start:end]]
        assert (inside.sum(0) == total).all() and np.sqrt(((inside - centre) ** 2).sum(1)).max() <= radius + 1e-9
        assert left < 0 or (balls.start[left], balls.end[left], balls.end[right]) == (start, balls.start[right], end)


def test_codes_equal_plain_k_means(table):
    ids, vectors, labels = usable_rows(table)
    parts = np.floor(4096 * vectors).astype(np.int64).reshape(len(ids), 8, -1).swapaxes(0, 1)
    books = parts[:, :16].copy()
    gaps = lambda: ((parts[:, :, None] - books[:, None]) ** 2).sum(3)
    for _ in range(6):
        nearest = gaps().argmin(2)
        for part, entry in np.ndindex(8, 16):
            own = parts[part][nearest[part] == entry]
            books[part, entry] = own.sum(0) // len(own) if len(own) else books[part, entry]
    codes, errors = gaps().argmin(2).T, gaps().min(2).sum(0)
    of_label = {x: sum(int(e) for e, y in zip(errors, labels) if y == x) for x in set(labels)}
    found = compress_vectors(table)
    assert (found.codebooks == books).all()
    expected = [(i, bytes(c.tolist()), e, of_label[x]) for i, c, e, x in zip(ids, codes, errors, labels)]
    assert sorted((r.id, bytes(r.code), r.error, r.label_error) for r in found.rows.collect()) == expected


def test_lookups_give_exact_inner_products():
    rng = np.random.default_rng(2)
    candidates, anchors = rng.integers(-300, 300, (70, 24)), rng.integers(-300, 300, (9, 24))
    assert (scores(bit_planes(candidates, 10), subset_sums(anchors, np.int64)) == candidates @ anchors.T).all()


@pytest.mark.parametrize("limits", [{}, {"most": 0, "slice_rows": 200}])
def test_hard_negatives_equal_brute_force(table, limits):
    ids, vectors, labels = usable_rows(table, labelled=True)
    numbers, labels = np.floor(256 * vectors).astype(np.int64), np.array(labels)
    expected = []
    for anchor in np.flatnonzero(ids % 50 == 0):
        score = numbers @ numbers[anchor]
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != ids[anchor]]
        for positive in [i for i in order if labels[i] == labels[anchor]][:5]:
            top = score[positive]
            negatives = [i for i in order if labels[i] != labels[anchor] and 30 * top <= 100 * score[i] <= 90 * top]
            expected += [(ids[anchor], ids[positive], k, ids[i], top, score[i]) for k, i in enumerate(negatives[:10], 1)]
    found = mine_hard_negatives(table, F.col("vec_id") % 50 == 0, **limits)
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 300


@pytest.mark.parametrize("limits", [{}, {"most": 0, "slice_rows": 200}])
def test_nearest_vectors_reach_their_recall(table, limits):
    ids, vectors, _ = usable_rows(table)
    real = (vectors != 0).any(1)
    ids, vectors = ids[real], vectors[real]
    index = build_index(table, parts=8)
    assert index.router.probes < 8 and index.held.sum() == len(ids)
    found = {}
    for r in nearest_vectors(index, table.where("vec_id % 20 = 0"), **limits).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.id, r.score)
    assert sorted(found) == [i for i in ids if i % 20 == 0]
    hits = 0
    for query, got in found.items():
        score = vectors @ vectors[ids == query][0]
        exact = dict(zip(ids, score))
        order = [i for i in ids[np.lexsort((ids, -np.round(score, 12)))] if i != query][:20]
        assert sorted(got) == list(range(1, 21)) and query not in [i for i, _ in got.values()]
        assert all(abs(exact[i] - s) < 1e-12 for i, s in got.values())
        places = [(-s, i) for _, (i, s) in sorted(got.items())]
        assert places == sorted(places)
        hits += len(set(order) & {i for i, _ in got.values()})
    assert hits / 20 / len(found) >= 0.9


def test_few_rows_are_all_returned(spark, table):
    few = table.where("vec_id < 5")
    assert nearest_vectors(build_index(few), few.where("vec_id = 0")).count() == 4
    assert {len(r.code) for r in compress_vectors(few).rows.collect()} == {8}


def test_empty_tables_and_unequal_vectors(spark, table):
    none = table.where("vec_id < 0")
    assert nearest_vectors(build_index(none), none).count() == 0
    assert compress_vectors(none).rows.count() == 0 and compress_vectors(none).codebooks.size == 0
    assert mine_hard_negatives(none, F.lit(True)).count() == 0
    odd = spark.createDataFrame([(1, [1.0], 1), (2, [1.0, 2.0], 1)], "vec_id long, embedding array<float>, label int")
    for job in (build_index, compress_vectors, lambda rows: mine_hard_negatives(rows, F.lit(True))):
        with pytest.raises(ValueError):
            job(odd)

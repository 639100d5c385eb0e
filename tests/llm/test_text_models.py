"""Trained classifiers on texts that the tests make up: held-out accuracy and odd rows."""

import numpy as np
import pytest

from crashlens.llm import language_id, quality_model

ODD = [(None, None, None), (1, "", "xx"), (2, "12 34 !!", None), (3, "ça va " * 30_000, "fr"), (3, "ça va", "fr")]


def texts(kind, n, seed):
    """Invented sentences: two made-up languages, or clean and shouting texts."""
    random = np.random.default_rng(seed)
    syllables = {"aa": "ka lo mi ru ta", "bb": "sch ung ver keit ein"}[kind].split()
    return [" ".join("".join(random.choice(syllables, 3)) for _ in range(40)) for _ in range(n)]


def test_language_network_learns_and_handles_odd_rows(spark):
    rows = [(i, t, kind) for kind in ("aa", "bb") for i, t in enumerate(texts(kind, 60, 1))]
    network = language_id.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    fresh = [(i, t, kind) for kind in ("aa", "bb") for i, t in enumerate(texts(kind, 30, 2))]
    docs = spark.createDataFrame(fresh + ODD, "doc_id long, text string, truth string")
    found = language_id.identify_language(docs.withColumnRenamed("truth", "lang_pred"), network).collect()
    assert len(found) == len(fresh) + len(ODD)
    right = [r.lang_pred == truth for r, (_, _, truth) in zip(found, fresh)]
    assert np.mean(right) > 0.95
    assert [(r.lang_pred, r.score) for r in found[60:63]] == [("und", 0.0)] * 3
    assert all(0 <= r.score <= 1 for r in found)


def test_pair_tables_give_the_trained_responses():
    random = np.random.default_rng(0)
    network = language_id.fit(random.integers(0, 255, (40, language_id.WINDOW)).astype(np.uint8), np.arange(40) % 2, ["a", "b"])
    data = random.integers(0, 255, (7, language_id.WINDOW)).astype(np.uint8)
    raw = network.pooled(data)[0] @ network.output
    expected = np.exp(raw) / np.exp(raw).sum(axis=1, keepdims=True)
    assert np.allclose(network.probabilities(data), expected, atol=1e-4)


def test_no_labels_give_defined_results(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, n_chars long, quality int")
    assert language_id.train_language_model(empty) is None
    docs = spark.createDataFrame([(1, "abc", 3)], "doc_id long, text string, n_chars long")
    assert language_id.identify_language(docs, None).first().lang_pred == "und"
    model = quality_model.train_quality_model(empty)
    assert quality_model.score_quality(docs, model).first().score == pytest.approx(0.5, abs=0.05)
    assert quality_model.score_quality(empty, model).count() == 0


def test_pairwise_terms_equal_the_sum_over_all_pairs():
    random = np.random.default_rng(3)
    model = quality_model.FactorisationMachine(0.3, random.normal(size=50), random.normal(size=(50, 4)))
    index, value = random.choice(50, 9, replace=False), random.normal(size=9)
    pairs = sum(
        model.factors[index[i]] @ model.factors[index[j]] * value[i] * value[j] for i in range(9) for j in range(i)
    )
    assert model.terms(index, value, np.array([0]))[0][0] == pytest.approx(0.3 + model.weights[index] @ value + pairs)


def test_quality_model_separates_held_out_texts(spark):
    good = texts("aa", 150, 4)
    rows = [(i, t if i % 2 else t.upper().replace(" ", "!! "), len(t), i % 2) for i, t in enumerate(good)]
    data = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, quality int")
    model = quality_model.train_quality_model(data.where("doc_id < 100"))
    odd = spark.createDataFrame([(i, t, None) for i, t, _ in ODD], "doc_id long, text string, n_chars long")
    scored = quality_model.score_quality(data.where("doc_id >= 100").drop("quality").union(odd), model).collect()
    assert len(scored) == 50 + len(ODD) and all(0 <= r.score <= 1 for r in scored)
    assert all((r.score >= 0.3) == bool(r.doc_id % 2) for r in scored[:50])


def test_copies_of_a_text_change_neither_model(spark):
    rows = [(i, t, len(t), kind, i % 2) for kind in ("aa", "bb") for i, t in enumerate(texts(kind, 60, 7))]
    schema = "doc_id long, text string, n_chars long, lang string, quality int"
    once, copied = (spark.createDataFrame(r, schema).repartition(n) for r, n in ((rows, 2), (rows + [rows[5]] * 1000, 5)))
    models = [quality_model.train_quality_model(d, max_rows=50) for d in (once, copied)]
    assert (models[0].weights == models[1].weights).all() and models[0].bias == models[1].bias
    networks = [language_id.train_language_model(d, docs_per_language=20) for d in (once, copied)]
    assert (networks[0].output == networks[1].output).all()

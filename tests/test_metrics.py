from crashlens.operators import metrics


def frame(spark):
    labels = [0, 0, 0, 0, 1, 1, 1]
    preds = [0, 0, 0, 1, 1, 0, 0]
    return spark.createDataFrame(list(zip(labels, preds)), "label int, prediction int")


def test_confusion_and_accuracy(spark):
    df = frame(spark)
    cells = {(r[0], r[1]): r[2] for r in metrics.confusion_matrix(df).collect()}
    assert cells == {(0, 0): 3, (0, 1): 1, (1, 0): 2, (1, 1): 1}
    row = metrics.accuracy(df).collect()[0]
    assert (row["row_count"], row["correct_count"]) == (7, 4)
    assert abs(row["accuracy"] - 4 / 7) < 1e-12


def test_classification_report(spark):
    got = {r["class"]: r for r in metrics.classification_report(frame(spark)).collect()}
    expect = {
        "0": (0.6, 0.75, 0.6667, 4),
        "1": (0.5, 0.3333, 0.4, 3),
        "accuracy": (0.5714, 0.5714, 0.5714, 7),
        "macro avg": (0.55, 0.5417, 0.5333, 7),
        "weighted avg": (0.5571, 0.5714, 0.5524, 7),
    }
    for k, (p, r, f, s) in expect.items():
        row = got[k]
        assert round(row["precision"], 4) == p and round(row["recall"], 4) == r
        assert round(row["f1"], 4) == f and row["support"] == s


def test_never_predicted_class_scores_zero(spark):
    df = spark.createDataFrame([(0, 0), (1, 0)], "label int, prediction int")
    got = {r["class"]: r for r in metrics.classification_report(df).collect()}
    assert got["1"]["precision"] == 0.0 and got["1"]["f1"] == 0.0


def test_empty_accuracy_is_null(spark):
    df = spark.createDataFrame([], "label int, prediction int")
    assert metrics.accuracy(df).collect()[0]["accuracy"] is None


def test_round_columns_half_up(spark):
    df = spark.createDataFrame([("a", 0.12345, 2.5)], "k string, x double, y double")
    row = metrics.round_columns(df, ["x", "y"], 4).collect()[0]
    assert (row["k"], row["x"], row["y"]) == ("a", 0.1235, 2.5)
    assert metrics.round_columns(df, ["y"], 0).collect()[0]["y"] == 3.0

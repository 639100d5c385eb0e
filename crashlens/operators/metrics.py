"""Evaluation of 0/1 predictions: accuracy, confusion matrix, class report.

All three are one aggregate over the labelled rows; the report is then
derived from the four confusion cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cell(t: int, p: int, label: str, prediction: str):
    return F.count(F.when((F.col(label) == t) & (F.col(prediction) == p), 1)).cast("long")


def confusion_cells(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row with tn, fp, fn, tp counts (zero when absent)."""
    return df.agg(
        _cell(0, 0, label, prediction).alias("tn"),
        _cell(0, 1, label, prediction).alias("fp"),
        _cell(1, 0, label, prediction).alias("fn"),
        _cell(1, 1, label, prediction).alias("tp"),
    )


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(true_label, predicted_label, row_count) for all four cells."""
    return confusion_cells(df, label, prediction).selectExpr(
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) as (true_label, predicted_label, row_count)"
    ).select(F.col("true_label").cast("int"), F.col("predicted_label").cast("int"), "row_count")


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(row_count, correct_count, accuracy); accuracy is null without rows."""
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.count(F.when(F.col(label) == F.col(prediction), 1)).cast("long").alias("correct_count"),
    ).withColumn("accuracy", F.try_divide(F.col("correct_count").cast("double"), F.col("row_count")))


def _ratio(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(class, precision, recall, f1, support): classes '0' and '1', then
    'accuracy', 'macro avg' and 'weighted avg'.  An undefined ratio is 0;
    the accuracy row repeats accuracy in its three metric columns; the three
    summary rows carry the total row count as support.  Not rounded."""
    c = confusion_cells(df, label, prediction)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    f0 = _ratio(2 * p0 * r0, p0 + r0)
    f1 = _ratio(2 * p1 * r1, p1 + r1)
    s0, s1 = tn + fp, fn + tp
    acc = _ratio(tn + tp, n)
    wide = c.select(
        p0.alias("p0"), r0.alias("r0"), f0.alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1.alias("f1"), s1.alias("s1"),
        acc.alias("acc"), n.alias("n"),
    )
    rows = wide.selectExpr(
        "stack(5,"
        " '0', p0, r0, f0, s0,"
        " '1', p1, r1, f1, s1,"
        " 'accuracy', acc, acc, acc, n,"
        " 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n,"
        " 'weighted avg', coalesce(try_divide(p0 * s0 + p1 * s1, n), 0D),"
        "   coalesce(try_divide(r0 * s0 + r1 * s1, n), 0D), coalesce(try_divide(f0 * s0 + f1 * s1, n), 0D), n)"
        " as (class, precision, recall, f1, support)"
    )
    return rows.select(
        "class",
        F.col("precision").cast("double"),
        F.col("recall").cast("double"),
        F.col("f1").cast("double"),
        F.col("support").cast("long"),
    )


def round_columns(df: DataFrame, columns, places: int) -> DataFrame:
    """Round the given numeric columns half up to ``places`` decimals, for
    display; the evaluation tables themselves are kept unrounded."""
    wanted = set(columns)
    return df.select(*[F.round(F.col(c), places).alias(c) if c in wanted else F.col(c) for c in df.columns])

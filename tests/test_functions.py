from pyspark.sql import functions as F

from crashlens.functions.dates import hour_of_day, parse_crash_date, weekday_name, weekday_order, year_of
from crashlens.functions.labels import binarize_label, recode_label
from crashlens.functions.text import group_label, has_visible_text, normalize_key, plain_decimal, tokenize


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_hour_of_day(spark):
    got = one_col(spark, ["9:05", "09:05", "0:00", "23:59", "24:00", "9:5", "9:05:30", " 7:05 ", "Unspecified", None], hour_of_day)
    assert got == [9, 9, 0, 23, None, None, None, None, None, None]


def test_crash_date_parts(spark):
    values = ["09/12/2021", "9/12/2021", "9/12/21", "02/30/2021", "2021-09-12", "Unspecified", None, "2/29/2024"]
    days = one_col(spark, values, lambda c: weekday_name(parse_crash_date(c)))
    order = one_col(spark, values, lambda c: weekday_order(parse_crash_date(c)))
    years = one_col(spark, values, lambda c: year_of(parse_crash_date(c)))
    assert days == ["Sunday", "Sunday", "Sunday", None, None, None, None, "Thursday"]
    assert order == [1, 1, 1, None, None, None, None, 5]
    assert years == [2021, 2021, 2021, None, None, None, None, 2024]


def test_normalize_key_trims_spaces_only(spark):
    got = one_col(spark, [" 11208 ", "11208", " unspecified", "\t11208"], normalize_key)
    assert got == ["11208", "11208", "UNSPECIFIED", "\t11208"]


def test_tokenize_example(spark):
    got = one_col(spark, ["Café 4-dr SUV/x 25.0", "a b", "ÉTOILE_2 x"], tokenize)
    assert got == [["café", "dr", "suv", "25"], [], ["étoile_2"]]


def test_labels(spark):
    values = ["Killed", "Injured", "Unspecified", "Unknown", "killed", None]
    assert one_col(spark, values, recode_label) == [1, 0, 0, None, None, None]
    assert one_col(spark, values, binarize_label) == [1, 0, 0, 0, 0, 0]


def test_plain_decimal(spark):
    got = one_col(spark, [38.0, 0.25, 1e7, -3.5, 123456789.0], plain_decimal, "double")
    assert got == ["38.0", "0.25", "10000000.0", "-3.5", "123456789.0"]


def test_visible_text(spark):
    assert one_col(spark, ["  ", "\t\n", " a ", ""], has_visible_text) == [False, False, True, False]


def test_group_label_writes_none(spark):
    df = spark.createDataFrame([("M", None, "NY", 7)], "a string, b string, c string, n long")
    row = df.select(group_label(["a", "b", "c"]), group_label(["a", "b", "c"], "n")).collect()[0]
    assert tuple(row) == ("M, None, NY", "M, None, NY, 7")

"""Hand-worked edge cases of parsing, printing, folders and low-rank matrices."""

import numpy as np
import pytest

from crashlens.functions.dates import hour_of_day, parse_crash_date
from crashlens.functions.text import plain_decimal
from crashlens.operators.decomposition import truncated_svd
from crashlens.plans import jobs
from crashlens.schema import CRASHES


def test_dates_and_times_match_the_whole_text(spark):
    rows = spark.createDataFrame([("9:05", "09/12/2021"), ("9:05\n", "09/12/2021\n")], "t string, d string")
    found = rows.select(hour_of_day("t"), parse_crash_date("d").isNotNull()).collect()
    assert [tuple(r) for r in found] == [(9, True), (None, False)]


@pytest.mark.parametrize(
    "number, text",
    [
        (1e21, "1" + "0" * 21 + ".0"), (-1e-20, "-0." + "0" * 19 + "1"), (38.0, "38.0"), (12345678.25, "12345678.25"),
        (1.5e7, "15000000.0"), (2.5e-5, "0.000025"), (0.25, "0.25"),
    ],
)
def test_doubles_print_without_exponent(spark, number, text):
    assert spark.createDataFrame([(number,)], "x double").select(plain_decimal("x")).first()[0] == text


@pytest.mark.parametrize("features", [60, 5200])
def test_svd_keeps_no_component_beyond_the_rank(spark, features):
    rng = np.random.default_rng(4)
    x = rng.integers(-3, 4, (90, 5)) @ rng.integers(-2, 3, (5, features))
    cells = [(int(i), int(j), float(x[i, j])) for i, j in zip(*np.nonzero(x))]
    table = spark.createDataFrame(cells, "r int, f int, v double")
    found = truncated_svd(table, "r", "f", "v", features, 23)
    assert len(found.singular_values) == 5
    assert np.allclose(found.singular_values, np.linalg.svd(x, compute_uv=False)[:5], rtol=1e-9)


def test_empty_feed_gives_an_empty_latest_table(spark, scratch):
    spark.createDataFrame([], CRASHES).write.parquet(f"{scratch}/crashes.parquet")
    found = jobs.streaming_latest_crash_versions(spark, scratch, f"{scratch}/out")
    assert found.count() == 0 and found.columns == CRASHES.fieldNames()


def test_two_sources_keep_their_own_results(spark, sf001, odd_dir):
    first = jobs.raw_crash_validation(spark, sf001)
    folders = {jobs._job_dir(spark, "clean_collisions", d, None) for d in (sf001, odd_dir)}
    assert len(folders) == 2 and first.count() > 0

"""Tables kept current from deliveries, in pieces, out of order and with a
restart, equal the batch results."""

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crashlens.functions.dates import parse_crash_date
from crashlens.operators.dedup import latest_per_key
from crashlens.plans.cleaning import cleaned_collisions
from crashlens.schema import CRASHES, RAW_SCHEMAS
from crashlens.sources.tables import read_raw_tables, read_table
from crashlens.streaming import feed
from helpers import multiset

# Smaller than any file: one file per batch.
ONE_FILE = {"max_batch_bytes": 1}


def deliver(df, folder, piece, scratch):
    """Drop one delivery's Parquet files into the feed folder."""
    staged = f"{scratch}/staged-{os.path.basename(folder)}-{piece}"
    df.coalesce(1).write.parquet(staged)
    os.makedirs(folder, exist_ok=True)
    for name in os.listdir(staged):
        if name.endswith(".parquet"):
            shutil.copy(f"{staged}/{name}", f"{folder}/p{piece}-{name}")


def pieces(df, *order):
    numbered = df.withColumn("piece", F.ntile(3).over(Window.orderBy(*order)))
    return [numbered.where(F.col("piece") == i).drop("piece") for i in (1, 2, 3)]


@pytest.fixture()
def newest_first(spark, odd_dir):
    return pieces(read_table(spark, odd_dir, "crashes"), F.col("ingested_at").desc(), "collision_id")


def test_crash_feed_in_pieces_with_restart(spark, odd_dir, newest_first, scratch):
    source = f"{scratch}/feed"
    for number, delivered in enumerate([newest_first[:2], newest_first[2:]]):
        for i, piece in enumerate(delivered):
            deliver(piece, source, f"{number}{i}", scratch)
        latest = feed.latest_crash_versions(spark, source, f"{scratch}/latest", **ONE_FILE)
        days = feed.crash_counts_by_day(spark, source, f"{scratch}/days", **ONE_FILE)
    batch = latest_per_key(read_table(spark, odd_dir, "crashes"), "collision_id", "ingested_at")
    assert multiset(latest.select(*CRASHES.fieldNames()).collect()) == multiset(batch.collect())
    want_days = batch.groupBy(parse_crash_date("crash_date").alias("crash_day")).count()
    assert multiset(days.collect()) == multiset(want_days.collect())


def test_batch_run_again_counts_once(spark, newest_first, scratch):
    folder = f"{scratch}/days"
    feed.store_day_versions(newest_first[1], 0, folder)
    feed.store_day_versions(newest_first[0], 1, folder)
    once = multiset(feed.day_counts(spark, folder).collect())
    feed.store_day_versions(newest_first[0], 1, folder)
    feed.store_day_versions(newest_first[0], 2, folder)
    assert multiset(feed.day_counts(spark, folder).collect()) == once


def test_batch_replaces_only_itself(spark, scratch):
    rows, folder = spark.range(10).withColumn("try", F.lit(1)), f"{scratch}/table"
    feed.store_batch(rows, 0, folder)
    first = sorted(os.listdir(f"{folder}/batch_id=0"))
    feed.store_batch(rows, 1, folder)
    feed.store_batch(rows.limit(3).withColumn("try", F.lit(2)), 1, folder)
    assert sorted(os.listdir(f"{folder}/batch_id=0")) == first
    counts = {r[0]: r[1] for r in feed.stored_rows(spark, folder, rows.schema).groupBy("try").count().collect()}
    assert counts == {1: 10, 2: 3}


def test_empty_feed(spark, scratch):
    spark.createDataFrame([], CRASHES).write.parquet(f"{scratch}/feed")
    assert feed.latest_crash_versions(spark, f"{scratch}/feed", f"{scratch}/latest").schema == CRASHES
    assert feed.crash_counts_by_day(spark, f"{scratch}/feed", f"{scratch}/days").count() == 0


def test_incremental_cleaning_equals_batch_cleaning(spark, odd_dir, newest_first, scratch):
    tables = read_raw_tables(spark, odd_dir)
    deliveries = {"crashes": newest_first} | {t: pieces(tables[t], F.col("unique_id").desc()) for t in ("vehicles", "persons")}
    sources = {name: f"{scratch}/{name}" for name in tables}
    # Persons first, so that records arrive before the crash they belong to.
    for call in ({"crashes": 1, "vehicles": 1, "persons": 2}, {"crashes": 2, "vehicles": 2, "persons": 1}):
        for name, count in call.items():
            for i in range(count):
                deliver(deliveries[name].pop(), sources[name], f"{count}{i}", scratch)
        cleaning = feed.current_cleaning(spark, sources, RAW_SCHEMAS, f"{scratch}/state", **ONE_FILE)
    want = cleaned_collisions(tables)
    got = cleaning.cleaned()
    assert got.columns == want.columns
    assert multiset(got.collect()) == multiset(want.collect())

"""Tables kept current from the collision feed.

The feed delivers crash versions, vehicles and persons at any time and in any
order.  Each function here processes what has arrived since its last call and
returns; its streaming checkpoint remembers which files were read.

A batch is reduced to one row per crash and becomes one partition of a Parquet
table.  A batch that is run again after a failure replaces its own partition,
so it counts once.  Results are aggregates over the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.dates import parse_crash_date
from crashlens.operators.dedup import latest_per_key
from crashlens.plans.cleaning import Cleaning, joined_columns, join_rollups, merge_rollups, table_rollup
from crashlens.schema import CRASH_VERSION_COLUMN, CRASHES, KEY

# Most input merged in one go, so that a long backlog doesn't become one huge batch.
MAX_BATCH_BYTES = 256 * 1024**3
BATCH = "batch_id"


def process_new_files(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> None:
    """Hand every new Parquet file of ``source`` (a folder or one file) to ``handle``, in batches."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        # A stream source must be a folder or a pattern: match the one file.
        source = f"{source[:-1]}[{source[-1]}]"
    feed = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_batch_bytes).parquet(source)
    stream = feed.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    stream.start().awaitTermination()


def store_batch(rows: DataFrame, batch_id: int, folder: str) -> None:
    """Write a batch as the partition ``batch_id`` of the table in ``folder``, in place of an earlier try."""
    writer = rows.withColumn(BATCH, F.lit(batch_id).cast("long")).write.partitionBy(BATCH)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(folder)


def stored_rows(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows of all batches; none if nothing has arrived yet."""
    schema = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    spark.createDataFrame([], schema).write.partitionBy(BATCH).mode("ignore").parquet(folder)
    return spark.read.schema(schema).parquet(folder).drop(BATCH)


def _latest(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, KEY, CRASH_VERSION_COLUMN)


def latest_crash_versions(spark: SparkSession, source: str, folder: str, **limits) -> DataFrame:
    """The latest version of every crash delivered so far.

    An older version that arrives after a newer one never replaces it.
    """
    table = f"{folder}/versions"
    process_new_files(
        spark, source, CRASHES, lambda batch, number: store_batch(_latest(batch), number, table), f"{folder}/checkpoint", **limits
    )
    return _latest(stored_rows(spark, table, CRASHES))


DAY_VERSIONS = T.StructType([CRASHES[KEY], CRASHES[CRASH_VERSION_COLUMN], T.StructField("crash_day", T.DateType())])


def store_day_versions(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Keep the day that each crash's latest version in the batch names."""
    days = batch.select(KEY, CRASH_VERSION_COLUMN, parse_crash_date("crash_date").alias("crash_day"))
    store_batch(_latest(days), batch_id, folder)


def day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(crash_day, crash_count): each crash counts once, under the date of its latest version."""
    latest = _latest(stored_rows(spark, folder, DAY_VERSIONS))
    return latest.groupBy("crash_day").agg(F.count(F.lit(1)).alias("crash_count"))


def crash_counts_by_day(spark: SparkSession, source: str, folder: str, **limits) -> DataFrame:
    """Crashes per day over everything delivered so far."""
    table = f"{folder}/versions"
    process_new_files(
        spark, source, CRASHES, lambda batch, number: store_day_versions(batch, number, table), f"{folder}/checkpoint", **limits
    )
    return day_counts(spark, table)


def current_cleaning(
    spark: SparkSession, sources: Mapping[str, str], schemas: Mapping[str, T.StructType], folder: str, **limits
) -> Cleaning:
    """The cleaning of everything the three feeds have delivered so far.

    A delivery is reduced to one row per crash it touches: row count, sentinel
    counts and the row it would keep.  Such rows add up, so no raw record is
    read twice, and tables and deliveries can come in any order.  Which columns
    the cleaning removes depends on all rows, so that is settled on reading.
    """
    tables = {name: spark.createDataFrame([], schema) for name, schema in schemas.items()}
    columns = joined_columns(tables)
    rollups = []
    for name, schema in schemas.items():
        own = [c for t, c in columns if t == name]
        table = f"{folder}/{name}"

        def handle(batch: DataFrame, batch_id: int, name=name, own=own, table=table) -> None:
            store_batch(table_rollup(batch, name, own), batch_id, table)

        process_new_files(spark, sources[name], schema, handle, f"{folder}/checkpoints/{name}", **limits)
        rollups.append(merge_rollups(stored_rows(spark, table, table_rollup(tables[name], name, own).schema), name))
    return Cleaning(tables, columns, join_rollups(rollups))

"""Reading the raw tables and finding a shared folder for outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.schema import RAW_SCHEMAS, TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``; the raw collision tables
    are read with their fixed schemas."""
    reader = spark.read.schema(RAW_SCHEMAS[name]) if name in RAW_SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """crashes, vehicles and persons, in join order."""
    return {name: read_table(spark, data_dir, name) for name in TABLES}


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared ``spark.checkpoint.dir``.

    Jobs that write tables (the cleaned table, quarantines, stream state) put
    them here unless the caller names a folder.  The setting is read from the
    session and never invented: a machine-local folder would not survive the
    loss of an executor on a cluster.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set: name a shared folder for job outputs")
    return "/".join([base.rstrip("/"), "crashlens", *parts])

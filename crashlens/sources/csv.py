"""Comma-separated text in and out, without losing quotes, blanks or spaces.

Spark's CSV defaults differ from the usual exports: a doubled quote is not an
escape, standard missing tokens stay text, and the writer trims edge spaces.
These readers and writers set every option explicitly and pin the schema, so
postal codes and times are never inferred as numbers or timestamps.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field texts read as missing, as common CSV exports write them.
MISSING_TOKENS = ("", "NULL", "null", "NaN", "nan", "N/A", "n/a", "NA", "#N/A", "None", "<NA>")
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# One task reads a gzip file whole, so its rows are limited.
COMPRESSED = {"compression": "gzip", "maxRecordsPerFile": "1000000"}


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write with a header and no index, replacing earlier output.  Fields with
    commas, quotes or line breaks are quoted.  A null is an empty field; an
    empty text is ``""``.  ``compressed`` writes gzip files, which Spark and
    pandas read as they are."""
    options = _COMMON | (COMPRESSED if compressed else {})
    df.write.mode("overwrite").options(**options).option("emptyValue", '""').csv(path)


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether some field may hold a line break: only then does a line of the
    files have an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def _reader(spark: SparkSession, path: str) -> DataFrameReader:
    """Files without line breaks in fields are read in splits, others each by one task."""
    return spark.read.options(**_COMMON).option("mode", "FAILFAST").option("multiLine", has_line_breaks(spark, path))


# Text that never occurs in data: an unquoted empty field maps to it and so
# reads as null, while a quoted empty field stays an empty text.
_NULL_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` back with ``schema``."""
    return _reader(spark, path).option("nullValue", _NULL_MARK).schema(schema).csv(path)


# Says which fields of a row could not be read; null for a clean row.
UNREADABLE = "unreadable"


def _text_fields(spark: SparkSession, path: str, schema: T.StructType, headings: Mapping[str, str] | None) -> DataFrame:
    """The columns of ``schema`` as text; a file with other headings is rejected."""
    reader = _reader(spark, path).option("enforceSchema", "false")
    if headings is None:
        return reader.schema(T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])).csv(path)
    text = reader.csv(path)
    wanted = {headings[f.name]: f.name for f in schema.fields}
    unknown, absent = sorted(set(text.columns) - set(wanted)), sorted(set(wanted) - set(text.columns))
    if unknown or absent:
        raise ValueError(f"{path}: unknown headings {unknown}, missing headings {absent}")
    return text.select(*[F.col(f"`{heading}`").alias(name) for heading, name in wanted.items()])


def read_checked_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    missing: Sequence[str] = MISSING_TOKENS,
    headings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a raw export with fixed column names and types, and say in the
    column ``unreadable`` which numbers and timestamps could not be read.

    A file must have the names of ``schema`` in their order or, when
    ``headings`` maps those names to the file's own, exactly these headings in
    any order.  Text exactly equal to a ``missing`` token becomes null (a single
    space does not).
    """
    columns, problems = [], []
    for f in schema.fields:
        found = F.when(~F.col(f.name).isin(*missing), F.col(f.name))
        value = found
        if not isinstance(f.dataType, T.StringType):
            value = F.try_to_timestamp(found) if isinstance(f.dataType, T.TimestampType) else found.try_cast(f.dataType)
            problem = F.concat(F.lit(f"{f.name} is not a {f.dataType.simpleString()}: "), found)
            problems.append(F.when(found.isNotNull() & value.isNull(), problem))
        columns.append(value.alias(f.name))
    text = _text_fields(spark, path, schema, headings)
    reasons = F.concat_ws("; ", *problems) if problems else F.lit("")
    return text.select(*columns, F.when(reasons != "", reasons).alias(UNREADABLE))


def read_raw_csv(spark: SparkSession, path: str, schema: T.StructType, missing: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Like ``read_checked_csv``; a value that could not be read is null."""
    return read_checked_csv(spark, path, schema, missing).drop(UNREADABLE)


def ingest_raw_csv(
    spark: SparkSession,
    csv_root: str,
    out_dir: str,
    schemas: Mapping[str, T.StructType],
    headings: Mapping[str, Mapping[str, str]] | None = None,
) -> dict[str, DataFrame]:
    """Load ``<csv_root>/<table>`` for each table of ``schemas`` and write it as
    Parquet under ``<out_dir>/<table>``, replacing earlier output.

    Rows with a number or timestamp that can't be read go to
    ``<out_dir>/unreadable/<table>`` with the reason.  ``headings`` gives each
    table's own column headings.  Returns the written tables.
    """
    out = {}
    for name, schema in schemas.items():
        rows = read_checked_csv(spark, f"{csv_root}/{name}", schema, headings=headings and headings[name])
        rows = rows.persist(StorageLevel.DISK_ONLY)
        rows.where(F.col(UNREADABLE).isNull()).drop(UNREADABLE).write.mode("overwrite").parquet(f"{out_dir}/{name}")
        rows.where(F.col(UNREADABLE).isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/unreadable/{name}")
        rows.unpersist()
        out[name] = spark.read.schema(schema).parquet(f"{out_dir}/{name}")
    return out

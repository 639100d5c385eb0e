"""Column profiles: sentinel flags, null counts and null filling by type.

Every profile is one aggregate pass whose result has one row per column
(``stack`` turns the single wide row into a long table).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text values counted as placeholders when deciding whether to keep a column.
TEXT_SENTINELS = (" ", "NULL")
NUMERIC_SENTINEL = 0

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, _NUMERIC)


def sentinel_flag(c: Column, dtype: T.DataType) -> Column:
    """1 when the value is a sentinel for its type, else 0 (null is not).

    Text matches ' ' or 'NULL' exactly; numbers match 0; other types never.
    The match is typed, so no mixed-type comparison is built.
    """
    if isinstance(dtype, T.StringType):
        hit = c.isin(*TEXT_SENTINELS)
    elif is_numeric(dtype):
        hit = c == F.lit(NUMERIC_SENTINEL).cast(dtype)
    else:
        return F.lit(0)
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))


def null_flag(c: Column, dtype: T.DataType) -> Column:
    """1 for null (and NaN for floating types), else 0."""
    missing = c.isNull()
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        missing = missing | F.isnan(c)
    return F.when(missing, F.lit(1)).otherwise(F.lit(0))


def long_table(wide: DataFrame, names: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    """Turn a one-row table with one column per name into (name, value) rows."""
    if not names:
        return wide.sparkSession.createDataFrame([], f"{name_col} string, {value_col} long")
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {pairs}) as ({name_col}, {value_col})")


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, null_count) for every column; NaN counts as null."""
    columns = list(columns or df.columns)
    schema = {f.name: f.dataType for f in df.schema.fields}
    wide = df.agg(*[F.sum(null_flag(F.col(c), schema[c])).cast("long").alias(c) for c in columns])
    wide = wide.select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in columns])
    return long_table(wide, columns, "column_name", "null_count")


def fill_nulls_by_type(df: DataFrame, number=0, text: str = "Unspecified") -> DataFrame:
    """Numbers that are null or NaN become ``number``; null text becomes ``text``.

    Other types (timestamps, booleans) and every non-null value are unchanged:
    empty or space-only text stays as it is.  Filling twice gives the same rows.
    """
    return df.na.fill(number).na.fill(text)

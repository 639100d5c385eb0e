"""Reading an exported document collection (one flat document per row).

On a cluster the collection is read through the store's Spark connector
(``fmt='mongodb'`` with its connection options); an export of the collection
as JSON Lines is read with ``fmt='json'``.  Fields are matched by name, so
their order inside a document does not matter and a missing field reads as
null.  Timestamps are read as text and parsed as ISO 8601, whatever the
number of fractional digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID_FIELD = "_id"


def with_id_field(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(ID_FIELD, T.StringType(), True)])


def read_document_collection(
    spark: SparkSession, path: str | None, schema: T.StructType, fmt: str = "json", **options
) -> DataFrame:
    """Every document of the collection as a row of ``schema``."""
    as_read = T.StructType(
        [
            T.StructField(f.name, T.StringType(), True) if isinstance(f.dataType, T.TimestampType) else f
            for f in schema.fields
        ]
    )
    reader = spark.read.format(fmt).schema(as_read).options(**options)
    df = reader.load(path) if path is not None else reader.load()
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = c.try_cast(T.TimestampType())
        cols.append(c.alias(f.name))
    return df.select(*cols)

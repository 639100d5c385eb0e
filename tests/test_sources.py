import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import types as T

from crashlens.sources import csv
from crashlens.sources.documents import read_document_collection

# Made-up text values chosen to break naive CSV handling.
TRICKY = [
    (1, "a,b", ' "quoted" ', 1.5, dt.datetime(2020, 1, 2, 3, 4, 5, 123456)),
    (2, "", "   ", 1e-7, dt.datetime(2021, 6, 1)),
    (3, "line\nbreak", "Étoile Ünïcode", 12345678901.25, dt.datetime(2019, 12, 31, 23, 59, 59)),
    (4, "x" * 600, "trailing ", -0.0, dt.datetime(2024, 2, 29, 12)),
    (5, '"', "\\N", 0.0, dt.datetime(2024, 2, 29, 12)),
    (6, "", "#", 2.0, dt.datetime(2024, 2, 29, 12)),
    (7, ",", "a\r\nb", 2.0, dt.datetime(2024, 2, 29, 12)),
]
SCHEMA = "id long, a string, b string, x double, ts timestamp"


def test_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(TRICKY, SCHEMA)
    csv.write_csv(df, f"{scratch}/out")
    back = csv.read_csv(spark, f"{scratch}/out", df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    csv.write_csv(df.limit(1), f"{scratch}/out")
    assert csv.read_csv(spark, f"{scratch}/out", df.schema).count() == 1


def test_nulls_survive_the_round_trip(spark, scratch):
    rows = [(1, None, "", None, None), (2, "", None, 1.0, None), (None, "null", " ", None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    csv.write_csv(df, f"{scratch}/out")
    assert sorted(map(tuple, csv.read_csv(spark, f"{scratch}/out", df.schema).collect()), key=str) == sorted(rows, key=str)


def test_compressed_files_hold_the_same_rows_in_less_space(spark, scratch):
    df = spark.createDataFrame(TRICKY * 200, SCHEMA).coalesce(1)
    size = {}
    for compressed in (False, True):
        folder = Path(f"{scratch}/{compressed}")
        csv.write_csv(df, str(folder), compressed=compressed)
        size[compressed] = sum(f.stat().st_size for f in folder.glob("part-*"))
        assert sorted(map(tuple, csv.read_csv(spark, str(folder), df.schema).collect())) == sorted(map(tuple, df.collect()))
    assert size[True] < size[False] / 5


def test_large_file_is_read_in_splits_unless_fields_hold_line_breaks(spark, scratch):
    df = spark.range(200_000).selectExpr("id", "concat('say \"', id, '\", and so on') a").coalesce(1)
    rest = spark.createDataFrame([(-1, "one\ntwo")], df.schema)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        for rows, split in ((df, True), (df.union(rest).coalesce(1), False)):
            csv.write_csv(rows, f"{scratch}/{split}")
            assert csv.has_line_breaks(spark, f"{scratch}/{split}") != split
            back = csv.read_csv(spark, f"{scratch}/{split}", df.schema)
            assert (back.rdd.getNumPartitions() > 3) == split
            assert back.exceptAll(rows).isEmpty() and back.count() == rows.count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_raw_csv_missing_tokens_and_header_check(spark, scratch):
    path = f"{scratch}/raw"
    lines = ["id,a,b", "1,NULL, ", '2,"N/A",<NA>', "3,,keep", '4,"a ""b""",NaN']
    import os

    os.makedirs(path)
    with open(f"{path}/part.csv", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    rows = sorted(tuple(r) for r in csv.read_raw_csv(spark, path, schema).collect())
    assert rows == [(1, None, " "), (2, None, None), (3, None, "keep"), (4, 'a "b"', None)]
    wrong = T.StructType([T.StructField("id", T.LongType()), T.StructField("z", T.StringType()), T.StructField("b", T.StringType())])
    with pytest.raises(Exception):
        csv.read_raw_csv(spark, path, wrong).collect()


def test_document_collection_any_field_order(spark, scratch):
    import os

    os.makedirs(f"{scratch}/docs")
    with open(f"{scratch}/docs/part.json", "w") as fh:
        fh.write('{"b": "x", "id": 1, "_id": "k1", "ts": "2020-01-02T03:04:05.123456Z"}\n')
        fh.write('{"_id": "k2", "id": 2}\n')
    schema = T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("b", T.StringType()), T.StructField("ts", T.TimestampType()), T.StructField("_id", T.StringType())]
    )
    rows = sorted(tuple(r) for r in read_document_collection(spark, f"{scratch}/docs", schema).collect())
    assert rows == [(1, "x", dt.datetime(2020, 1, 2, 3, 4, 5, 123456), "k1"), (2, None, None, "k2")]


# Made-up exports with headings in another order and values that can't be read.
HEADED = T.StructType([T.StructField("id", T.LongType()), T.StructField("crash_date", T.StringType()), T.StructField("ts", T.TimestampType())])
HEADINGS = {"t": {"id": "ID", "crash_date": "CRASH DATE", "ts": "TS"}}


def write_lines(folder, *lines):
    Path(folder).mkdir(parents=True)
    Path(folder, "part.csv").write_text("\n".join(lines) + "\n")


def test_published_headings_and_unreadable_rows(spark, scratch):
    write_lines(f"{scratch}/in/t", "CRASH DATE,TS,ID", "01/02/2020,2020-01-02T03:04:05Z,1", "x,yesterday,one", ",,2")
    loaded = csv.ingest_raw_csv(spark, f"{scratch}/in", f"{scratch}/out", {"t": HEADED}, HEADINGS)["t"]
    assert sorted(map(tuple, loaded.collect())) == [(1, "01/02/2020", dt.datetime(2020, 1, 2, 3, 4, 5)), (2, None, None)]
    (bad,) = spark.read.parquet(f"{scratch}/out/unreadable/t").collect()
    assert bad["unreadable"] == "id is not a bigint: one; ts is not a timestamp: yesterday"


@pytest.mark.parametrize("header", ["CRASH DATE,TS", "CRASH DATE,TS,ID,MORE", "CRASH DATE,TS,id"])
def test_other_headings_are_rejected(spark, scratch, header):
    write_lines(f"{scratch}/t", header)
    with pytest.raises(ValueError, match="headings"):
        csv.read_checked_csv(spark, f"{scratch}/t", HEADED, headings=HEADINGS["t"])

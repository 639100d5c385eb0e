"""Bag-of-words and one-hot features, kept in long form.

A feature matrix is a DataFrame of (row id, feature index, value) holding only
non-zero cells.  The dictionaries (vocabulary, one-hot levels) are small
grouped tables: one row per distinct term or level, whatever the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.text import tokenize

# Largest dictionary (terms or levels) that every task gets a copy of.
MAX_BROADCAST_ROWS = 1_000_000


def look_up(cells: DataFrame, dictionary: DataFrame, keys: str | Sequence[str], n_rows: int | None = None) -> DataFrame:
    """``cells`` joined to the rows of a ``dictionary`` of ``n_rows`` (counted if not given).

    Only the dictionary may be broadcast.  Left to itself, Spark takes cells for
    as small as the rows they were unfolded from, and sends them all to the driver.
    """
    n_rows = dictionary.count() if n_rows is None else n_rows
    return cells.join(F.broadcast(dictionary) if n_rows <= MAX_BROADCAST_ROWS else dictionary.hint("merge"), keys)


def tokenize_rows(docs: DataFrame, id_col: str, text_col: str = "text") -> DataFrame:
    """(id, tokens): lower-cased word tokens of each document, repeats kept."""
    return docs.select(id_col, tokenize(text_col).alias("tokens"))


def number_in_order(rows: DataFrame, order: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... in ascending order of columns that tell all rows apart.

    Rows are sorted in ranges, each by a task of its own; a range's numbers
    begin where the ranges before it end.
    """
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id's upper bits name the range, the lower 33 the place in it.
    placed = ranges.withColumn("__id", F.monotonically_increasing_id()).withColumn("__range", F.shiftright("__id", 33)).checkpoint()
    offsets, seen = [], 0
    for number, count in sorted(placed.groupBy("__range").count().collect()):  # a row per range
        offsets.append((number, seen))
        seen += count
    offsets = rows.sparkSession.createDataFrame(offsets, "__range long, __before long")
    place = F.col("__before") + F.col("__id").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(offsets), "__range").select(*rows.columns, place.cast("int").alias(out))


def vocabulary(tokens: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """(term, term_index, doc_count) of every distinct token; one row per document.

    ``term_index`` runs from 0 in ascending code-point order (Spark orders
    strings by their UTF-8 bytes, which is code-point order).
    """
    per_doc = tokens.select(F.explode(F.array_distinct(tokens_col)).alias("term"))
    counts = per_doc.groupBy("term").agg(F.count(F.lit(1)).alias("doc_count"))
    return number_in_order(counts, ["term"], "term_index").select("term", "term_index", "doc_count")


def term_counts(tokens: DataFrame, vocab: DataFrame, id_col: str, tokens_col: str = "tokens") -> DataFrame:
    """(id, term, term_index, term_count) for every term a document holds.

    Terms outside ``vocab`` are left out, so a vocabulary fitted on training
    rows can be applied to held-out rows.  ``tokens`` has one row per document,
    so repeats are counted inside the row, without a shuffle.
    """
    def counts(words: Column) -> Column:
        count = lambda t: F.size(F.filter(words, lambda other: other == t)).cast("long")
        return F.transform(F.array_distinct(words), lambda t: F.struct(t.alias("term"), count(t).alias("term_count")))

    # Inside a transform the tokens have a value; outside, Spark would split the text again for every term.
    cells = tokens.select(id_col, F.inline(F.flatten(F.transform(F.array(tokens_col), counts))))
    return look_up(cells, vocab.select("term", "term_index"), "term").select(id_col, "term", "term_index", "term_count")


def one_hot_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, level, feature_name, feature_index) of every observed
    non-null value: columns in the given order, levels ascending."""
    parts = None
    for pos, c in enumerate(columns):
        part = df.select(F.lit(c).alias("column_name"), F.lit(pos).alias("__pos"), F.col(c).cast("string").alias("level"))
        parts = part if parts is None else parts.unionByName(part)
    levels = number_in_order(parts.where(F.col("level").isNotNull()).distinct(), ["__pos", "level"], "feature_index")
    return levels.select("column_name", "level", F.concat_ws("_", "column_name", "level").alias("feature_name"), "feature_index")


def one_hot_matrix(df: DataFrame, id_col: str, columns: Sequence[str], levels: DataFrame) -> DataFrame:
    """(id, feature_index, value=1.0) for each observed level of each row.

    Rows are unpivoted to (id, column, level) and matched to the level table,
    which has one row per level.
    """
    pairs = ", ".join(f"'{c}', cast(`{c}` as string)" for c in columns)
    cells = df.selectExpr(id_col, f"stack({len(columns)}, {pairs}) as (column_name, level)").where("level is not null")
    return look_up(cells, levels.select("column_name", "level", "feature_index"), ["column_name", "level"]).select(
        id_col, "feature_index", F.lit(1.0).alias("value")
    )


def row_lists(cells: DataFrame, row: str, index: str, value: str) -> DataFrame:
    """(row, ``indices``, ``cell_values``): the cells of each matrix row that has any, as two lists."""
    cell = F.struct(F.col(index).cast("long").alias("i"), F.col(value).cast("double").alias("v"))
    found = cells.groupBy(row).agg(F.collect_list(cell).alias("cells"))
    return found.select(row, F.col("cells.i").alias("indices"), F.col("cells.v").alias("cell_values"))


def dense_features(
    cells: DataFrame, id_col: str, index_col: str, value_col: str, size: int, rows: DataFrame | None = None
) -> DataFrame:
    """(id, features): long-form cells folded into dense ML vectors of ``size``.

    Rows of ``rows`` without any cell get a zero vector.  Meant for narrow
    matrices (projected components, one-hot blocks of a few hundred levels).
    """
    per_row = cells.groupBy(id_col).agg(F.map_from_entries(F.collect_list(F.struct(index_col, value_col))).alias("m"))
    if rows is not None:
        per_row = rows.select(id_col).distinct().join(per_row.hint("merge"), id_col, "left")
    arr: Column = F.transform(
        F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.coalesce(F.try_element_at(F.col("m"), i), F.lit(0.0)).cast("double")
    )
    if size == 0:
        arr = F.array().cast("array<double>")
    return per_row.select(id_col, array_to_vector(arr).alias("features"))

"""Clean the three raw collision tables into one null-free row per crash.

Definition (what the result equals):

1. Join every crash row with every vehicle row and every person row of the same
   ``collision_id`` (inner; repeats multiply; null keys never match).  Names
   that appear in more than one table are dropped from every table but the
   first, so vehicles and persons lose their copies of the six names they
   share and crashes keeps ``crash_date`` and ``crash_time``.
2. Remove every column whose sentinel share over the joined rows is 0.1 or
   more (text ' ' or 'NULL', numeric 0; null is not a sentinel), except the key.
3. Keep one joined row per crash: the latest crash version, then the vehicle
   and the person with the lowest ``unique_id``.
4. Fill nulls by type: numbers (NaN included) with 0, text with 'Unspecified'.

How it runs: the fan-out of step 1 is never built.  Each table is reduced to
one row per crash holding its row count, its per-column sentinel counts and
the row it contributes to step 3.  A crash row occurs ``v * p`` times in the
join, a vehicle row ``c * p`` times and a person row ``c * v`` times, so the
sentinel shares are weighted sums over that per-crash rollup.  The three
rollups are partitioned alike on the key and joined one to one.  A crash with
a huge number of persons is reduced inside each map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.profile import fill_nulls_by_type, null_counts, sentinel_flag
from crashlens.schema import CRASH_VERSION_COLUMN, KEY, RECORD_ID_COLUMN, TABLES

MAX_SENTINEL_SHARE = 0.1
_TABLE_ORDER_BY = {"crashes": (CRASH_VERSION_COLUMN, True)}
_DEFAULT_ORDER_BY = (RECORD_ID_COLUMN, False)


def joined_columns(tables: Mapping[str, DataFrame], key: str = KEY) -> list[tuple[str, str]]:
    """(table, column) of the join without shared names, in output order.

    The key comes once, from the first table.  A name found in several tables
    survives only in the first table; the later tables' copies are dropped,
    so a name shared only by later tables disappears altogether.
    """
    names = list(tables)
    seen_in = {}
    for t in names:
        for c in tables[t].columns:
            seen_in.setdefault(c, []).append(t)
    out = [(names[0], key)]
    for t in names:
        for c in tables[t].columns:
            if c == key or (len(seen_in[c]) > 1 and t != names[0]):
                continue
            out.append((t, c))
    return out


def all_joined_column_count(tables: Mapping[str, DataFrame], key: str = KEY) -> int:
    """Column count of the raw join, every table's names kept, the key once."""
    return sum(len(df.columns) for df in tables.values()) - (len(tables) - 1)


@dataclass
class Cleaning:
    """The cleaning of one set of raw tables, step by step.

    ``rollup`` has one row per crash present in all tables; ``profile`` is its
    one-row summary (joined rows, deduplicated rows, sentinel counts).
    """

    tables: Mapping[str, DataFrame]
    columns: list[tuple[str, str]]
    rollup: DataFrame
    key: str = KEY
    _profile: dict | None = field(default=None, repr=False)

    # ---- step 2: sentinel shares -------------------------------------------------
    def profile(self) -> dict:
        """Collect the one-row summary (one small aggregate job)."""
        if self._profile is None:
            counts = [f"n__{t}" for t in self.tables]

            def weight(owner):
                w = F.lit(1).cast("long")
                for t in self.tables:
                    if t != owner:
                        w = w * F.col(f"n__{t}")
                return w

            aggs = [
                F.sum(F.col(counts[0]) * weight(list(self.tables)[0])).alias("joined_rows"),
                F.count(F.lit(1)).alias("deduplicated_rows"),
            ]
            for t, c in self.columns:
                aggs.append(F.sum(F.col(f"s__{t}__{c}") * weight(t)).alias(f"s__{t}__{c}"))
            row = self.rollup.agg(*aggs).collect()[0].asDict()
            self._profile = {k: (v if v is not None else 0) for k, v in row.items()}
        return self._profile

    def sentinel_shares(self) -> list[tuple[str, float | None, bool]]:
        """(column, share, kept) per joined column, in output order."""
        p = self.profile()
        total = p["joined_rows"]
        out = []
        for t, c in self.columns:
            share = None if total == 0 else p[f"s__{t}__{c}"] / total
            kept = c == self.key or share is None or share < MAX_SENTINEL_SHARE
            out.append((c, share, kept))
        return out

    def kept(self) -> list[tuple[str, str]]:
        keep = {c for c, _, k in self.sentinel_shares() if k}
        return [(t, c) for t, c in self.columns if c in keep]

    # ---- steps 3 and 4 ------------------------------------------------------------
    def deduplicated(self) -> DataFrame:
        """One row per crash, pruned columns removed, before null filling."""
        cols = [F.col(self.key)]
        for t, c in self.kept():
            if c != self.key:
                cols.append(F.col(f"r__{t}.{c}").alias(c))
        return self.rollup.select(*cols)

    def cleaned(self) -> DataFrame:
        return fill_nulls_by_type(self.deduplicated())

    # ---- reports of the steps -----------------------------------------------------
    def sentinel_share_table(self, spark) -> DataFrame:
        return spark.createDataFrame(
            self.sentinel_shares(), "column_name string, sentinel_share double, kept boolean"
        )

    def shape_rows(self) -> list[tuple[str, int, int]]:
        p = self.profile()
        joined, dedup = int(p["joined_rows"]), int(p["deduplicated_rows"])
        n_all = all_joined_column_count(self.tables, self.key)
        n_unshared = len(self.columns)
        n_kept = len(self.kept())
        return [
            ("joined", joined, n_all),
            ("without_shared_names", joined, n_unshared),
            ("pruned", joined, n_kept),
            ("deduplicated", dedup, n_kept),
            ("filled", dedup, n_kept),
        ]

    def shape_table(self, spark) -> DataFrame:
        return spark.createDataFrame(self.shape_rows(), "stage string, row_count long, column_count int")


def table_rollup(df: DataFrame, table: str, cols: Sequence[str], key: str = KEY) -> DataFrame:
    """One row per key: row count, sentinel counts of ``cols``, the kept row and its rank."""
    order_col, latest = _TABLE_ORDER_BY.get(table, _DEFAULT_ORDER_BY)
    schema = {f.name: f.dataType for f in df.schema.fields}
    row_cols = [c for c in cols if c != key]
    pick = F.max_by if latest else F.min_by
    aggs = [F.count(F.lit(1)).alias(f"n__{table}")]
    for c in cols:
        aggs.append(F.sum(sentinel_flag(F.col(c), schema[c])).cast("long").alias(f"s__{table}__{c}"))
    if row_cols:
        aggs.append(pick(F.struct(*[F.col(c) for c in row_cols]), F.col(order_col)).alias(f"r__{table}"))
    aggs.append((F.max if latest else F.min)(order_col).alias(f"o__{table}"))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def merge_rollups(rollups: DataFrame, table: str, key: str = KEY) -> DataFrame:
    """One row per key from the rollups of several parts of a table: what
    ``table_rollup`` gives for all parts together."""
    rank = f"o__{table}"
    latest = _TABLE_ORDER_BY.get(table, _DEFAULT_ORDER_BY)[1]
    merged = {f"r__{table}": F.max_by if latest else F.min_by, rank: F.max if latest else F.min}
    aggs = []
    for c in rollups.columns:
        if c == f"r__{table}":
            aggs.append(merged[c](c, rank).alias(c))
        elif c != key:
            aggs.append(merged.get(c, F.sum)(c).alias(c))
    return rollups.groupBy(key).agg(*aggs)


def join_rollups(rollups: Sequence[DataFrame], key: str = KEY) -> DataFrame:
    """One row per crash that every table knows."""
    joined = rollups[0]
    for r in rollups[1:]:
        joined = joined.join(r, key, "inner")
    return joined.drop(*[c for c in joined.columns if c.startswith("o__")])


def plan_cleaning(
    tables: Mapping[str, DataFrame],
    key: str = KEY,
    only_columns: Sequence[str] | None = None,
) -> Cleaning:
    """Build the cleaning of ``tables`` (ordered mapping name -> DataFrame).

    ``only_columns`` restricts the work to the columns a consumer needs: the
    sentinel shares and the kept rows are then computed for those columns
    only, which lets Parquet scans read nothing else.  Without it every column
    is profiled.
    """
    columns = joined_columns(tables, key)
    if only_columns is not None:
        wanted = set(only_columns) | {key}
        missing = wanted - {c for _, c in columns}
        if missing:
            raise ValueError(f"not columns of the cleaned table: {sorted(missing)}")
        columns = [(t, c) for t, c in columns if c in wanted]
    per_table = {t: [c for tt, c in columns if tt == t] for t in tables}
    rollups = []
    for t, df in tables.items():
        order_col, _ = _TABLE_ORDER_BY.get(t, _DEFAULT_ORDER_BY)
        needed = set(per_table[t]) | {key, order_col}
        slim = df.select(*[c for c in df.columns if c in needed])
        rollups.append(table_rollup(slim, t, per_table[t], key))
    return Cleaning(tables=tables, columns=columns, rollup=join_rollups(rollups, key), key=key)


def cleaned_collisions(
    tables: Mapping[str, DataFrame], only_columns: Sequence[str] | None = None, if_kept: Sequence[str] = ()
) -> DataFrame:
    """The cleaned table of the raw ``tables`` (name -> DataFrame, in join order).

    Raises if a column in ``only_columns`` is removed by the cleaning; columns
    in ``if_kept`` may be missing from the result.  The raw tables are read
    once: the rows per crash are checkpointed, and both the sentinel shares and
    the result come from there.
    """
    wanted = None if only_columns is None else [*only_columns, *if_kept]
    cleaning = plan_cleaning(tables, only_columns=wanted)
    cleaning.rollup = cleaning.rollup.checkpoint(eager=True)
    if only_columns is not None:
        kept = {c for _, c in cleaning.kept()}
        dropped = [c for c in only_columns if c not in kept]
        if dropped:
            raise ValueError(f"the cleaning removes {dropped}: too many sentinel values")
    return cleaning.cleaned()


def null_count_table(cleaning: Cleaning, before: DataFrame, after: DataFrame) -> DataFrame:
    """(stage, column_name, null_count) before and after filling."""
    b = null_counts(before).select(F.lit("before_fill").alias("stage"), "column_name", "null_count")
    a = null_counts(after).select(F.lit("after_fill").alias("stage"), "column_name", "null_count")
    return b.unionByName(a)


__all__ = [
    "TABLES",
    "Cleaning",
    "plan_cleaning",
    "cleaned_collisions",
    "joined_columns",
    "null_count_table",
]

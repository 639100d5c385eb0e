"""Crash-count reports over the cleaned table (one row per crash).

Each report takes the cleaned DataFrame and returns a small grouped table.
Only the columns a report reads are scanned.  ``count_for_all_reports`` counts
for all seven in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.dates import hour_of_day, parse_crash_date, weekday_name, weekday_order, year_of
from crashlens.functions.text import group_label, is_valid_key, normalize_key
from crashlens.operators.aggregate import COUNT, by_count_desc, count_by, running_total, share_of_total, top_k
from crashlens.schema import DEMOGRAPHIC_KEYS, KILLED

# Columns each report reads from the cleaned table.
REPORT_COLUMNS = {
    "hour": ["crash_time"],
    "weekday": ["crash_date"],
    "year": ["crash_date"],
    "borough": ["borough"],
    "zipcode": ["zip_code"],
    "vehicle_type": ["vehicle_type"],
    "driver_demographic": list(DEMOGRAPHIC_KEYS),
}
# Key columns of each report, in order.
REPORT_KEYS = {
    "hour": ["hour"],
    "weekday": ["day_order"],
    "year": ["year"],
    "borough": ["borough"],
    "zipcode": ["zip_code"],
    "vehicle_type": ["vehicle_type"],
    "driver_demographic": list(DEMOGRAPHIC_KEYS),
}
# Columns whose values a report counts.
GROUPS = REPORT_KEYS | {"weekday": ["day_of_week", "day_order"]}
TOP_VEHICLE_TYPES = 50
TOP_DEMOGRAPHICS = 50
TOP_ZIPCODES = 100


def _group_columns() -> dict[str, Column]:
    """How each counted column comes from the cleaned ones; the others are counted as they are."""
    d = parse_crash_date("crash_date")
    return {
        "hour": hour_of_day("crash_time"), "day_of_week": weekday_name(d), "day_order": weekday_order(d), "year": year_of(d),
        "zip_code": normalize_key("zip_code"),
    }


def _groups(cleaned: DataFrame, names: Sequence[str]) -> DataFrame:
    made = _group_columns()
    return cleaned.select(*[made.get(c, F.col(c)).alias(c) for c in names])


def _count(cleaned: DataFrame, name: str) -> DataFrame:
    return count_by(_groups(cleaned, GROUPS[name]), GROUPS[name])


def count_for_all_reports(cleaned: DataFrame) -> DataFrame:
    """The counted columns of all reports, ``crash_count`` and ``report``: every
    report's groups, from one pass over the cleaned rows."""
    names = [c for group in GROUPS.values() for c in group]
    # A grouping's id has a bit for each column that it leaves out, the first column's highest.
    ids = {sum(1 << i for i, c in enumerate(reversed(names)) if c not in group): name for name, group in GROUPS.items()}
    counted = _groups(cleaned, names).groupingSets([[F.col(c) for c in g] for g in GROUPS.values()], *names)
    counted = counted.agg(F.count(F.lit(1)).alias(COUNT), F.grouping_id().alias("set"))
    report = F.coalesce(*[F.when(F.col("set") == number, F.lit(name)) for number, name in ids.items()])
    return counted.withColumn("report", report).drop("set")


def _finish(counts: DataFrame, name: str) -> DataFrame:
    """A report from the counts of its groups: its rows, their order and further columns."""
    keys = REPORT_KEYS[name]
    if name == "weekday":
        shares = share_of_total(counts).select("day_of_week", "day_order", COUNT, "pct")
        return shares.orderBy(F.col("day_order").asc_nulls_last())
    if name == "zipcode":
        counts = counts.where(is_valid_key("zip_code"))
    if name in ("borough", "zipcode"):
        return counts.orderBy(*by_count_desc(keys))
    tops = {"vehicle_type": TOP_VEHICLE_TYPES, "driver_demographic": TOP_DEMOGRAPHICS}
    return top_k(counts, keys, tops[name]) if name in tops else counts


def crashes_by_hour(cleaned: DataFrame) -> DataFrame:
    """(hour, crash_count): hour of the H:mm crash time; unreadable is null."""
    return _finish(_count(cleaned, "hour"), "hour")


def crashes_by_weekday(cleaned: DataFrame) -> DataFrame:
    """(day_of_week, day_order, crash_count, pct), Sunday first, null last."""
    return _finish(_count(cleaned, "weekday"), "weekday")


def crashes_by_year(cleaned: DataFrame) -> DataFrame:
    """(year, crash_count) of the crash date's year (not the vehicle's)."""
    return _finish(_count(cleaned, "year"), "year")


def crashes_by_borough(cleaned: DataFrame) -> DataFrame:
    """(borough, crash_count) of the exact cleaned borough text."""
    return _finish(_count(cleaned, "borough"), "borough")


def crashes_by_zipcode(cleaned: DataFrame) -> DataFrame:
    """(zip_code, crash_count) per normalised valid code, largest first."""
    return _finish(_count(cleaned, "zipcode"), "zipcode")


def crashes_by_vehicle_type(cleaned: DataFrame) -> DataFrame:
    """(vehicle_type, crash_count, rank) of the most frequent exact types."""
    return _finish(_count(cleaned, "vehicle_type"), "vehicle_type")


def crashes_by_driver_demographic(cleaned: DataFrame) -> DataFrame:
    """The most frequent (driver_sex, driver_license_status, driver_license_jurisdiction)."""
    return _finish(_count(cleaned, "driver_demographic"), "driver_demographic")


def valid_zipcodes(cleaned: DataFrame) -> DataFrame:
    """Normalised postal codes of the cleaned rows, missing and placeholders dropped."""
    z = cleaned.select(normalize_key("zip_code").alias("zip_code"), *[c for c in cleaned.columns if c != "zip_code"])
    return z.where(is_valid_key("zip_code"))


def demographic_labels(top: DataFrame) -> DataFrame:
    """(rank, label, label_with_count) for chart labels of the demographic report."""
    keys = list(DEMOGRAPHIC_KEYS)
    return top.select(
        "rank",
        group_label(keys).alias("label"),
        group_label(keys, COUNT).alias("label_with_count"),
    ).orderBy("rank")


def crashes_by_weekday_hour(cleaned: DataFrame) -> DataFrame:
    """(day_order, hour, crash_count)."""
    d = parse_crash_date("crash_date")
    return count_by(
        cleaned.select(weekday_order(d).alias("day_order"), hour_of_day("crash_time").alias("hour")),
        ["day_order", "hour"],
    )


def crashes_by_borough_year(cleaned: DataFrame) -> DataFrame:
    """(borough, year, crash_count)."""
    return count_by(
        cleaned.select("borough", year_of(parse_crash_date("crash_date")).alias("year")), ["borough", "year"]
    )


def yearly_running_total(by_year: DataFrame) -> DataFrame:
    """(year, crash_count, running_total) over readable years, ascending."""
    known = by_year.where(F.col("year").isNotNull())
    return running_total(known, "year", COUNT, "running_total").orderBy("year")


def zipcode_share_of_total(by_zip: DataFrame, top: int = TOP_ZIPCODES) -> DataFrame:
    """(zip_code, crash_count, rank, pct, in_top_100) over all valid codes."""
    order = by_count_desc(["zip_code"])
    ranked = share_of_total(by_zip).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("zip_code", COUNT, "rank", "pct", (F.col("rank") <= top).alias("in_top_100"))


def fatality_rate_by(cleaned: DataFrame, key: str, out_key: str | None = None) -> DataFrame:
    """(key, crash_count, killed_count, killed_share) per exact key text."""
    out_key = out_key or key
    return (
        cleaned.groupBy(F.col(key).alias(out_key))
        .agg(
            F.count(F.lit(1)).alias(COUNT),
            F.count(F.when(F.col("person_injury") == KILLED, 1)).alias("killed_count"),
        )
        .withColumn("killed_share", F.col("killed_count") / F.col(COUNT))
    )


def approx_distinct_zip_by_borough(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(borough, approx_zip_count): HyperLogLog++ estimate of distinct valid codes."""
    z = valid_zipcodes(cleaned.select("zip_code", "borough"))
    return z.groupBy("borough").agg(F.approx_count_distinct("zip_code", rsd).cast("long").alias("approx_zip_count"))


def approx_top_zipcodes(cleaned: DataFrame, k: int = TOP_ZIPCODES, max_items_tracked: int = 10000) -> DataFrame:
    """(zip_code, approx_count): the k most frequent valid codes from a
    frequent-items sketch merged across tasks, in memory bounded by
    ``max_items_tracked`` whatever the number of rows or codes.
    """
    z = valid_zipcodes(cleaned.select("zip_code"))
    sketch = z.agg(
        F.call_function("approx_top_k", F.col("zip_code"), F.lit(k), F.lit(max_items_tracked)).alias("top")
    )
    return sketch.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("zip_code"), F.col("t.count").cast("long").alias("approx_count")
    )


def all_reports(cleaned: DataFrame) -> dict[str, DataFrame]:
    """The seven menu reports by name; the cleaned rows are read once, now."""
    counted = count_for_all_reports(cleaned).checkpoint()
    return {
        name: _finish(counted.where(F.col("report") == name).select(*group, COUNT), name) for name, group in GROUPS.items()
    }


def report_peaks(cleaned: DataFrame) -> DataFrame:
    """(report, peak_count): the largest group count of each report; null for one without groups."""
    peaks = [
        table.agg(F.max(COUNT).alias("peak_count")).select(F.lit(name).alias("report"), "peak_count")
        for name, table in all_reports(cleaned).items()
    ]
    return reduce(DataFrame.unionByName, peaks)

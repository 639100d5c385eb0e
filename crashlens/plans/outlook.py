"""What crash counts will be: late reports still to come, and the next four weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.dates import parse_crash_date
from crashlens.operators.dedup import latest_per_key
from crashlens.schema import CRASH_VERSION_COLUMN, KEY

HORIZON = 28  # days forecast, and days that the forecast is tested on
HISTORY = 364  # days that a forecast learns from: whole weeks
EVEN = 50  # crashes that pull a weekday's share towards an even week


def _utc(moment: Column) -> Column:
    return F.to_utc_timestamp(moment, F.current_timezone())


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def late_report_projection(crashes: DataFrame) -> DataFrame:
    """(crash_month, reported_count, projected_count) of every month with a crash.

    The chain-ladder method: from months old enough to tell, it takes by how much the
    known crashes grow from one month of delay to the next, and applies to each month
    the growth that still lies ahead of it.  A crash's delay runs from its month to its
    first report.  The two running sums go over one row per calendar month or delay.
    """
    known = crashes.groupBy(KEY).agg(
        F.max_by("crash_date", CRASH_VERSION_COLUMN).alias("crash_date"),
        F.min(CRASH_VERSION_COLUMN).alias("first"),
        F.max(CRASH_VERSION_COLUMN).alias("last"),
    )
    day = parse_crash_date("crash_date")
    counts = known.groupBy(F.trunc(day, "month").alias("crash_month"), _month_number(_utc(F.col("first"))).alias("first"))
    counts = counts.agg(F.count(F.lit(1)).alias("n"), F.max(_month_number(_utc(F.col("last")))).alias("last")).checkpoint()
    latest = F.lit(counts.agg(F.max("last")).first()[0]).cast("int")
    months_to = lambda month: F.greatest(month - _month_number(F.col("crash_month")), F.lit(0))
    counts = counts.where("crash_month is not null")
    counts = counts.select("crash_month", "n", months_to(F.col("first")).alias("delay"), months_to(latest).alias("age"))

    # Between its delay and its month's age, a crash is part of what later reports add to.
    event = lambda at, base, added: F.struct(at.alias("at"), base.alias("base"), added.alias("added"))
    none = F.lit(0).cast("long")
    events = F.array(
        event(F.col("delay"), F.col("n"), none),
        event(F.col("age"), -F.col("n"), none),
        event(F.col("delay") - 1, none, F.col("n")),
    )
    steps = counts.select(F.inline(events)).where("at >= 0").groupBy("at").agg(F.sum("base").alias("base"), F.sum("added").alias("added"))
    steps = steps.withColumn("base", F.sum("base").over(Window.orderBy("at")))
    growth = steps.where("base > 0 and added > 0").select(
        F.lit(None).cast("date").alias("crash_month"),
        F.col("at").alias("age"),
        none.alias("reported_count"),
        F.ln((F.col("base") + F.col("added")) / F.col("base")).alias("growth"),
    )
    months = counts.groupBy("crash_month", "age").agg(F.sum("n").alias("reported_count")).withColumn("growth", F.lit(0.0))
    ahead = F.sum("growth").over(Window.orderBy(F.desc("age")))
    projected = months.unionByName(growth).withColumn("projected_count", F.col("reported_count") * F.exp(ahead))
    return projected.where("crash_month is not null").select("crash_month", "reported_count", "projected_count")


def crash_forecast(crashes: DataFrame) -> DataFrame:
    """(borough, crash_day, crash_count, forecast) for the last four weeks known and
    the next four; ``crash_count`` is null for days to come.

    A forecast is the borough's mean per day over the year before, times the weekday's
    share in all boroughs together.  The weeks already known are forecast from the year
    before them only, so their errors tell how far to trust the others.
    """
    latest = latest_per_key(crashes.select(KEY, CRASH_VERSION_COLUMN, "crash_date", "borough"), KEY, CRASH_VERSION_COLUMN)
    name = F.upper(F.trim("borough"))
    counts = latest.groupBy(
        F.when(name != "", name).otherwise("UNSPECIFIED").alias("borough"), parse_crash_date("crash_date").alias("crash_day")
    )
    counts = counts.agg(F.count(F.lit(1)).alias("n"), F.max(F.to_date(_utc(F.col(CRASH_VERSION_COLUMN)))).alias("told")).checkpoint()
    told = counts.agg(F.max("told")).first()[0]
    counts = counts.where(F.col("crash_day") <= F.lit(told).cast("date")).drop("told")
    first, last = counts.agg(F.min("crash_day"), F.max("crash_day")).first()
    last = last or dt.date(1970, 1, 1)  # without a crash there is no borough either
    starts = [last - dt.timedelta(HORIZON - 1), last + dt.timedelta(1)]

    start = F.explode(F.array(*map(F.lit, starts))).alias("start")
    age = F.datediff("start", "crash_day")
    past = counts.select("*", start).where(age.between(1, HISTORY))
    days = F.greatest(F.least(F.datediff("start", F.lit(first).cast("date")), F.lit(HISTORY)), F.lit(1))
    level = past.groupBy("borough", "start").agg(F.sum("n").alias("total")).withColumn("level", F.col("total") / days)
    weekday = past.groupBy("start", F.weekday("crash_day").alias("weekday")).agg(F.sum("n").alias("total"))
    even = F.sum("total").over(Window.partitionBy("start")) / 7
    weekday = weekday.select("start", "weekday", ((F.col("total") + EVEN) / (even + EVEN)).alias("share"))

    ahead = F.sequence("start", F.date_add("start", HORIZON - 1))
    table = counts.select("borough").distinct().select("borough", start).select("*", F.explode(ahead).alias("crash_day"))
    table = table.withColumn("weekday", F.weekday("crash_day")).join(counts, ["borough", "crash_day"], "left")
    table = table.join(level, ["borough", "start"], "left").join(weekday, ["start", "weekday"], "left")
    return table.select(
        "borough",
        "crash_day",
        F.when(F.col("crash_day") <= F.lit(last), F.coalesce("n", F.lit(0))).cast("long").alias("crash_count"),
        (F.coalesce("level", F.lit(0.0)) * F.coalesce("share", F.lit(1.0))).alias("forecast"),
    )

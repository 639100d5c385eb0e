"""Late reports, forecasts and people beside their vehicles, against plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from crashlens.plans import jobs
from crashlens.plans.outlook import crash_forecast, late_report_projection
from crashlens.sources.tables import read_table


def day_of(text):
    for form in ("%m/%d/%Y", "%m/%d/%y"):
        try:
            return dt.datetime.strptime(text or "", form).date()
        except ValueError:
            pass


def number(day):
    return day.year * 12 + day.month


def projection(crashes):
    """Months, reported and projected counts, straight from the definition."""
    first, last = {}, {}
    for r in crashes:
        first[r.collision_id] = min(first.get(r.collision_id, r.ingested_at), r.ingested_at)
        if r.collision_id not in last or last[r.collision_id].ingested_at < r.ingested_at:
            last[r.collision_id] = r
    now = max(number(r.ingested_at) for r in crashes)
    delays = defaultdict(list)
    for key, r in last.items():
        if day := day_of(r.crash_date):
            delays[day.replace(day=1)].append(max(0, number(first[key]) - number(day)))
    age = {m: max(0, now - number(m)) for m in delays}
    known = lambda d, least: sum(sum(x <= d for x in delays[m]) for m in delays if age[m] >= least)
    growth = [known(d + 1, d + 1) / (known(d, d + 1) or 1) if known(d, d + 1) else 1 for d in range(max(age.values()))]
    found = {}
    for m in delays:
        projected = len(delays[m])
        for g in growth[age[m] :]:
            projected *= g
        found[m] = (len(delays[m]), pytest.approx(projected, rel=1e-9))
    return found


def test_projection_of_late_reports(spark, odd_dir):
    rows = [(k, f"{1 + k % 5:02}/10/2023", dt.datetime(2023, min(8, 1 + k % 5 + k % 3), 20)) for k in range(60)]
    rows += [(1, "2/01/2023", dt.datetime(2023, 8, 30)), (99, "unknown", dt.datetime(2023, 9, 2)), rows[5]]
    made = spark.createDataFrame(rows, "collision_id long, crash_date string, ingested_at timestamp")
    for crashes in (made, read_table(spark, odd_dir, "crashes")):
        found = {r.crash_month: (r.reported_count, r.projected_count) for r in late_report_projection(crashes).collect()}
        assert found == projection(crashes.select("collision_id", "crash_date", "ingested_at").collect())
    assert late_report_projection(made.limit(0)).count() == 0


def test_forecast_beats_or_nears_the_plain_mean(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        told = max(r.ingested_at for r in read_table(spark, folder, "crashes").select("ingested_at").collect()).date()
        counts = Counter()
        for r in jobs.latest_crash_version(spark, folder).select("borough", "crash_date").collect():
            day = day_of(r.crash_date)
            if day and day <= told:
                counts[(r.borough or "").strip(" ").upper() or "UNSPECIFIED", day] += 1
        last, boroughs = max(day for _, day in counts), {b for b, _ in counts}
        found = {(r.borough, r.crash_day): r for r in jobs.crash_forecast(spark, folder).collect()}
        assert set(found) == {(b, last + dt.timedelta(k)) for b in boroughs for k in range(-27, 29)}
        errors, plain = [], []
        for (borough, day), r in found.items():
            assert r.forecast >= 0 and r.crash_count == (counts[borough, day] if day <= last else None)
            if day <= last:
                mean = sum(counts[borough, last - dt.timedelta(27 + k)] for k in range(1, 365)) / 364
                errors.append(abs(r.forecast - r.crash_count))
                plain.append(abs(mean - r.crash_count))
        assert sum(errors) <= len(errors) * 0.1 + 1.1 * sum(plain)
    assert crash_forecast(read_table(spark, odd_dir, "crashes").limit(0)).count() == 0


def test_persons_stand_beside_their_own_vehicle(spark, odd_dir):
    crashes, vehicles, persons = (read_table(spark, odd_dir, t) for t in ("crashes", "vehicles", "persons"))
    found = jobs.persons_with_vehicle(spark, odd_dir)
    seen = persons.columns + [c for c in crashes.columns if c not in persons.columns]
    assert found.columns == seen + [c for c in vehicles.columns if c not in seen]
    crash = {r.collision_id: r for r in jobs.latest_crash_version(spark, odd_dir).collect()}
    vehicle = {(r.collision_id, r.unique_id): r for r in vehicles.collect()}
    people = {r.unique_id: r for r in persons.collect()}
    rows = found.collect()
    assert len(rows) == len(people)
    for r in rows:
        own = people[r.unique_id].asDict()
        at = crash.get(r.collision_id) if r.collision_id is not None else None
        ride = vehicle.get((r.collision_id, r.vehicle_id)) if None not in (r.collision_id, r.vehicle_id) else None
        for column in found.columns:
            source = own if column in own else at if column in crashes.columns else ride
            assert repr(r[column]) == repr(source[column] if source else None)

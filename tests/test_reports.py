"""Consistency of derived reports with the base reports (sf0.01)."""

from pyspark.sql import functions as F

from crashlens.plans import jobs, reports


def test_suite_peaks_and_sums(spark, sf001):
    cleaned = jobs.cleaned(spark, sf001)
    n = cleaned.count()
    suite = jobs.collision_report_suite(spark, sf001).collect()
    peaks = {r["report"]: r["peak_count"] for r in jobs.report_peaks(spark, sf001).collect()}
    by_report = {}
    for r in suite:
        by_report.setdefault(r["report"], []).append(r)
    for name in ("hour", "weekday", "year", "borough"):
        assert sum(r["crash_count"] for r in by_report[name]) == n
    for name, rows in by_report.items():
        assert max(r["crash_count"] for r in rows) == peaks[name]
        assert len({r["group_key"] for r in rows}) == len(rows)
    assert len(by_report["vehicle_type"]) <= 50 and len(by_report["driver_demographic"]) <= 50


def test_two_way_reports_sum_to_one_way(spark, sf001):
    wh = jobs.crashes_by_weekday_hour(spark, sf001).groupBy("day_order").agg(F.sum("crash_count").alias("c"))
    wd = jobs.crashes_by_weekday(spark, sf001).select("day_order", F.col("crash_count").alias("c"))
    assert sorted(map(tuple, wh.collect()), key=repr) == sorted(map(tuple, wd.collect()), key=repr)
    by = jobs.crashes_by_borough_year(spark, sf001).groupBy("year").agg(F.sum("crash_count").alias("c"))
    y = jobs.crashes_by_year(spark, sf001).select("year", F.col("crash_count").alias("c"))
    assert sorted(map(tuple, by.collect()), key=repr) == sorted(map(tuple, y.collect()), key=repr)


def test_approximate_zip_statistics_within_bounds(spark, sf001):
    cleaned = jobs.cleaned(spark, sf001, ["zip_code", "borough"])
    z = reports.valid_zipcodes(cleaned)
    exact = {r["borough"]: r["n"] for r in z.groupBy("borough").agg(F.countDistinct("zip_code").alias("n")).collect()}
    approx = {r["borough"]: r["approx_zip_count"] for r in reports.approx_distinct_zip_by_borough(cleaned).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[b] - exact[b]) <= 0.05 * exact[b] for b in exact)

    counts = {r["zip_code"]: r["crash_count"] for r in reports.crashes_by_zipcode(cleaned).collect()}
    n = sum(counts.values())
    top = {r["zip_code"]: r["approx_count"] for r in reports.approx_top_zipcodes(cleaned).collect()}
    kth = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    assert all(abs(top[z] - counts[z]) <= 0.001 * n for z in top)
    assert all(z in top for z, c in counts.items() if c > kth + 0.002 * n)
    assert all(counts[z] >= kth - 0.002 * n for z in top)


def test_reports_from_one_pass_equal_single_reports(spark, sf001):
    cleaned = jobs.cleaned(spark, sf001, [c for names in reports.REPORT_COLUMNS.values() for c in names])
    single = {
        "hour": reports.crashes_by_hour, "weekday": reports.crashes_by_weekday, "year": reports.crashes_by_year,
        "borough": reports.crashes_by_borough, "zipcode": reports.crashes_by_zipcode,
        "vehicle_type": reports.crashes_by_vehicle_type, "driver_demographic": reports.crashes_by_driver_demographic,
    }
    together = reports.all_reports(cleaned)
    assert together.keys() == single.keys()
    for name, report in single.items():
        want = report(cleaned)
        assert together[name].columns == want.columns
        assert sorted(map(tuple, together[name].collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)

"""Spark jobs against the same statements in DuckDB SQL, at sf0.01 and on
the dirty copy of the tables."""

import pytest

from crashlens.plans import jobs
from crashlens.plans.sql_statements import STATEMENTS
from helpers import duck, multiset

JOBS = {
    "crash_hotspots": jobs.crash_hotspots,
    "casualty_reconciliation": jobs.casualty_reconciliation,
    "fatal_crash_patterns": jobs.fatal_crash_patterns,
    "crashes_by_hour": jobs.crashes_by_hour,
    "crashes_by_weekday": jobs.crashes_by_weekday,
    "crashes_by_year": jobs.crashes_by_year,
    "crashes_by_borough": jobs.crashes_by_borough,
    "crashes_by_zipcode": jobs.crashes_by_zipcode,
    "crashes_by_vehicle_type": jobs.crashes_by_vehicle_type,
    "crashes_by_driver_demographic": jobs.crashes_by_driver_demographic,
    "crashes_by_weekday_hour": jobs.crashes_by_weekday_hour,
    "crashes_by_borough_year": jobs.crashes_by_borough_year,
    "yearly_running_total": jobs.yearly_running_total,
    "zipcode_share_of_total": jobs.zipcode_share_of_total,
    "fatality_rate_by_factor": jobs.fatality_rate_by_factor,
    "fatality_rate_by_vehicle_type": jobs.fatality_rate_by_vehicle_type,
    "demographic_labels": jobs.demographic_labels,
    "injury_class_counts": jobs.injury_class_counts,
    "text_model_input": jobs.text_model_input,
    "onehot_model_input": jobs.onehot_model_input,
    "latest_crash_version": jobs.latest_crash_version,
    "first_vehicle_per_crash": jobs.first_vehicle_per_crash,
    "exact_repeat_audit": jobs.exact_repeat_audit,
    "referential_integrity_audit": jobs.referential_integrity_audit,
    "raw_crash_validation": jobs.raw_crash_validation,
    "fill_nulls_by_type": jobs.fill_nulls_by_type_crashes,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql(spark, name, folder):
    from conftest import DATA_ROOT

    data_dir = f"{DATA_ROOT}/{folder}"
    got = JOBS[name](spark, data_dir).collect()
    want = duck(data_dir, STATEMENTS[name])
    assert multiset(got) == multiset(want)


def test_multiway_join_row_count(spark, sf001):
    from crashlens.plans.sql_statements import MULTIWAY_JOIN_ROW_COUNT

    assert jobs.multiway_join(spark, sf001).count() == duck(sf001, MULTIWAY_JOIN_ROW_COUNT)[0][0]

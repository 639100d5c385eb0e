"""The reports and inputs restated as plain SQL (DuckDB dialect) over the raw
tables ``crashes``, ``vehicles`` and ``persons``.

They state what the Spark jobs return and serve as their independent test:
the cleaned row of a crash is its latest crash version joined to its vehicle
and person with the lowest ``unique_id``, nulls filled.  Only the columns a
query reads appear; the jobs fail if the cleaning removes one of them.
"""

# Cleaned rows, one per crash present in all three tables (only the columns
# the statements below read), with text nulls filled by 'Unspecified'.
CLEANED_CTE = """
WITH c AS (
  SELECT * FROM crashes WHERE collision_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY ingested_at DESC) = 1
), v AS (
  SELECT * FROM vehicles WHERE collision_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY unique_id) = 1
), p AS (
  SELECT * FROM persons WHERE collision_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY unique_id) = 1
), cleaned AS (
  SELECT c.collision_id,
         coalesce(c.crash_date, 'Unspecified') AS crash_date,
         coalesce(c.crash_time, 'Unspecified') AS crash_time,
         coalesce(c.borough, 'Unspecified') AS borough,
         coalesce(c.zip_code, 'Unspecified') AS zip_code,
         coalesce(c.contributing_factor_vehicle_1, 'Unspecified') AS contributing_factor_vehicle_1,
         coalesce(c.contributing_factor_vehicle_2, 'Unspecified') AS contributing_factor_vehicle_2,
         coalesce(c.vehicle_type_code_1, 'Unspecified') AS vehicle_type_code_1,
         coalesce(c.vehicle_type_code_2, 'Unspecified') AS vehicle_type_code_2,
         coalesce(v.vehicle_type, 'Unspecified') AS vehicle_type,
         coalesce(v.driver_sex, 'Unspecified') AS driver_sex,
         coalesce(v.driver_license_status, 'Unspecified') AS driver_license_status,
         coalesce(v.driver_license_jurisdiction, 'Unspecified') AS driver_license_jurisdiction,
         coalesce(p.person_injury, 'Unspecified') AS person_injury
  FROM c JOIN v ON c.collision_id = v.collision_id JOIN p ON c.collision_id = p.collision_id
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(crash_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
         THEN CAST(regexp_extract(crash_time, '^([0-9]+):', 1) AS INTEGER) END AS hour,
    CASE WHEN regexp_full_match(crash_date, '[0-9]{1,2}/[0-9]{1,2}/([0-9]{4}|[0-9]{2})') THEN
      try_cast(
        (CASE WHEN length(regexp_extract(crash_date, '/([0-9]+)$', 1)) = 2
              THEN '20' || regexp_extract(crash_date, '/([0-9]+)$', 1)
              ELSE regexp_extract(crash_date, '/([0-9]+)$', 1) END)
        || '-' || lpad(regexp_extract(crash_date, '^([0-9]+)/', 1), 2, '0')
        || '-' || lpad(regexp_extract(crash_date, '^[0-9]+/([0-9]+)/', 1), 2, '0') AS DATE)
    END AS crash_day
  FROM cleaned
)
"""

CRASHES_BY_HOUR = CLEANED_CTE + """
SELECT hour, count(*) AS crash_count FROM parsed GROUP BY hour
"""

CRASHES_BY_WEEKDAY = CLEANED_CTE + """
SELECT dayname(crash_day) AS day_of_week, CAST(dayofweek(crash_day) + 1 AS INTEGER) AS day_order,
       count(*) AS crash_count,
       100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM parsed GROUP BY 1, 2
"""

CRASHES_BY_YEAR = CLEANED_CTE + """
SELECT CAST(year(crash_day) AS INTEGER) AS year, count(*) AS crash_count FROM parsed GROUP BY 1
"""

CRASHES_BY_BOROUGH = CLEANED_CTE + """
SELECT borough, count(*) AS crash_count FROM parsed GROUP BY borough
"""

CRASHES_BY_ZIPCODE = CLEANED_CTE + """
SELECT z AS zip_code, count(*) AS crash_count
FROM (SELECT upper(trim(zip_code)) AS z FROM parsed)
WHERE z IS NOT NULL AND z NOT IN ('', 'UNSPECIFIED')
GROUP BY z
"""

CRASHES_BY_VEHICLE_TYPE = CLEANED_CTE + """
SELECT vehicle_type, crash_count,
       CAST(row_number() OVER (ORDER BY crash_count DESC, vehicle_type ASC NULLS FIRST) AS INTEGER) AS rank
FROM (SELECT vehicle_type, count(*) AS crash_count FROM parsed GROUP BY vehicle_type)
QUALIFY rank <= 50
"""

CRASHES_BY_DRIVER_DEMOGRAPHIC = CLEANED_CTE + """
SELECT driver_sex, driver_license_status, driver_license_jurisdiction, crash_count,
       CAST(row_number() OVER (ORDER BY crash_count DESC, driver_sex ASC NULLS FIRST,
            driver_license_status ASC NULLS FIRST, driver_license_jurisdiction ASC NULLS FIRST) AS INTEGER) AS rank
FROM (SELECT driver_sex, driver_license_status, driver_license_jurisdiction, count(*) AS crash_count
      FROM parsed GROUP BY 1, 2, 3)
QUALIFY rank <= 50
"""

CRASHES_BY_WEEKDAY_HOUR = CLEANED_CTE + """
SELECT CAST(dayofweek(crash_day) + 1 AS INTEGER) AS day_order, hour, count(*) AS crash_count
FROM parsed GROUP BY 1, 2
"""

CRASHES_BY_BOROUGH_YEAR = CLEANED_CTE + """
SELECT borough, CAST(year(crash_day) AS INTEGER) AS year, count(*) AS crash_count FROM parsed GROUP BY 1, 2
"""

YEARLY_RUNNING_TOTAL = CLEANED_CTE + """
SELECT year, crash_count, CAST(sum(crash_count) OVER (ORDER BY year) AS BIGINT) AS running_total
FROM (SELECT CAST(year(crash_day) AS INTEGER) AS year, count(*) AS crash_count
      FROM parsed WHERE crash_day IS NOT NULL GROUP BY 1)
"""

ZIPCODE_SHARE_OF_TOTAL = CLEANED_CTE + """
SELECT zip_code, crash_count,
       CAST(row_number() OVER (ORDER BY crash_count DESC, zip_code) AS INTEGER) AS rank,
       100.0 * crash_count / sum(crash_count) OVER () AS pct,
       row_number() OVER (ORDER BY crash_count DESC, zip_code) <= 100 AS in_top_100
FROM (SELECT z AS zip_code, count(*) AS crash_count
      FROM (SELECT upper(trim(zip_code)) AS z FROM parsed)
      WHERE z IS NOT NULL AND z NOT IN ('', 'UNSPECIFIED') GROUP BY z)
"""

FATALITY_RATE_BY_FACTOR = CLEANED_CTE + """
SELECT contributing_factor_vehicle_1 AS contributing_factor, count(*) AS crash_count,
       count(*) FILTER (WHERE person_injury = 'Killed') AS killed_count,
       (count(*) FILTER (WHERE person_injury = 'Killed'))::DOUBLE / count(*) AS killed_share
FROM parsed GROUP BY 1
"""

FATALITY_RATE_BY_VEHICLE_TYPE = CLEANED_CTE + """
SELECT vehicle_type, count(*) AS crash_count,
       count(*) FILTER (WHERE person_injury = 'Killed') AS killed_count,
       (count(*) FILTER (WHERE person_injury = 'Killed'))::DOUBLE / count(*) AS killed_share
FROM parsed GROUP BY 1
"""

DEMOGRAPHIC_LABELS = CLEANED_CTE + """
SELECT rank,
       concat_ws(', ', coalesce(driver_sex, 'None'), coalesce(driver_license_status, 'None'),
                 coalesce(driver_license_jurisdiction, 'None')) AS label,
       concat_ws(', ', coalesce(driver_sex, 'None'), coalesce(driver_license_status, 'None'),
                 coalesce(driver_license_jurisdiction, 'None'), CAST(crash_count AS VARCHAR)) AS label_with_count
FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY crash_count DESC, driver_sex ASC NULLS FIRST,
            driver_license_status ASC NULLS FIRST, driver_license_jurisdiction ASC NULLS FIRST) AS INTEGER) AS rank
  FROM (SELECT driver_sex, driver_license_status, driver_license_jurisdiction, count(*) AS crash_count
        FROM parsed GROUP BY 1, 2, 3))
WHERE rank <= 50
"""

INJURY_CLASS_COUNTS = CLEANED_CTE + """
SELECT 'person_injury' AS measure, person_injury AS value, count(*) AS row_count
FROM parsed WHERE person_injury IS NOT NULL GROUP BY person_injury
UNION ALL
SELECT 'label', CASE WHEN person_injury = 'Killed' THEN '1' ELSE '0' END, count(*)
FROM parsed WHERE person_injury IN ('Killed', 'Injured', 'Unspecified') GROUP BY 2
"""

TEXT_MODEL_INPUT = CLEANED_CTE + """
SELECT collision_id, CASE WHEN person_injury = 'Killed' THEN 1 ELSE 0 END AS label
FROM parsed WHERE person_injury IN ('Killed', 'Injured', 'Unspecified')
"""

ONEHOT_MODEL_INPUT = CLEANED_CTE + """
SELECT collision_id, contributing_factor_vehicle_1, contributing_factor_vehicle_2,
       vehicle_type_code_1, vehicle_type_code_2, driver_sex,
       CASE WHEN person_injury = 'Killed' THEN 1 ELSE 0 END AS label
FROM parsed
"""

# Raw-table statements (no cleaning).

LATEST_CRASH_VERSION = """
SELECT * FROM crashes WHERE collision_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY ingested_at DESC) = 1
"""

FIRST_VEHICLE_PER_CRASH = """
SELECT * FROM vehicles WHERE collision_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY unique_id) = 1
"""

EXACT_REPEAT_AUDIT = """
SELECT 'crashes' AS table_name, (SELECT count(*) FROM crashes) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM crashes)) AS distinct_row_count,
       (SELECT count(DISTINCT collision_id) FROM crashes) AS distinct_key_count
UNION ALL
SELECT 'vehicles', (SELECT count(*) FROM vehicles), (SELECT count(*) FROM (SELECT DISTINCT * FROM vehicles)),
       (SELECT count(DISTINCT unique_id) FROM vehicles)
UNION ALL
SELECT 'persons', (SELECT count(*) FROM persons), (SELECT count(*) FROM (SELECT DISTINCT * FROM persons)),
       (SELECT count(DISTINCT unique_id) FROM persons)
"""

REFERENTIAL_INTEGRITY_AUDIT = """
SELECT 'vehicle_without_crash' AS "check",
       (SELECT count(*) FROM vehicles v WHERE v.collision_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM crashes c WHERE c.collision_id = v.collision_id)) AS row_count
UNION ALL
SELECT 'person_without_crash', (SELECT count(*) FROM persons p WHERE p.collision_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM crashes c WHERE c.collision_id = p.collision_id))
UNION ALL
SELECT 'crash_without_vehicle', (SELECT count(DISTINCT c.collision_id) FROM crashes c WHERE c.collision_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.collision_id = c.collision_id))
UNION ALL
SELECT 'crash_without_person', (SELECT count(DISTINCT c.collision_id) FROM crashes c WHERE c.collision_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM persons p WHERE p.collision_id = c.collision_id))
UNION ALL
SELECT 'person_vehicle_unmatched', (SELECT count(*) FROM persons p WHERE p.vehicle_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.unique_id = p.vehicle_id))
"""

RAW_CRASH_VALIDATION = """
WITH versions AS (SELECT DISTINCT ON (collision_id, ingested_at) * FROM crashes),
checked AS (
  SELECT collision_id, ingested_at,
    CASE
      WHEN NOT regexp_full_match(coalesce(crash_date, ''), '[0-9]{1,2}/[0-9]{1,2}/([0-9]{4}|[0-9]{2})')
        OR try_cast(
             (CASE WHEN length(regexp_extract(crash_date, '/([0-9]+)$', 1)) = 2
                   THEN '20' || regexp_extract(crash_date, '/([0-9]+)$', 1)
                   ELSE regexp_extract(crash_date, '/([0-9]+)$', 1) END)
             || '-' || lpad(regexp_extract(crash_date, '^([0-9]+)/', 1), 2, '0')
             || '-' || lpad(regexp_extract(crash_date, '^[0-9]+/([0-9]+)/', 1), 2, '0') AS DATE) IS NULL
        THEN 'bad_date'
      WHEN NOT regexp_full_match(coalesce(crash_time, ''), '([01]?[0-9]|2[0-3]):[0-5][0-9]') THEN 'bad_time'
      WHEN latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180
        OR (latitude = 0.0 AND longitude = 0.0) THEN 'bad_coordinates'
    END AS reason
  FROM versions)
SELECT collision_id, ingested_at, reason IS NULL AS valid, reason FROM checked
"""

FILL_NULLS_BY_TYPE = """
SELECT coalesce(collision_id, 0) AS collision_id,
       coalesce(crash_date, 'Unspecified') AS crash_date, coalesce(crash_time, 'Unspecified') AS crash_time,
       coalesce(borough, 'Unspecified') AS borough, coalesce(zip_code, 'Unspecified') AS zip_code,
       CASE WHEN latitude IS NULL OR isnan(latitude) THEN 0.0 ELSE latitude END AS latitude,
       CASE WHEN longitude IS NULL OR isnan(longitude) THEN 0.0 ELSE longitude END AS longitude,
       coalesce(location, 'Unspecified') AS location,
       coalesce(on_street_name, 'Unspecified') AS on_street_name,
       coalesce(cross_street_name, 'Unspecified') AS cross_street_name,
       coalesce(off_street_name, 'Unspecified') AS off_street_name,
       coalesce(number_of_persons_injured, 0) AS number_of_persons_injured,
       coalesce(number_of_persons_killed, 0) AS number_of_persons_killed,
       coalesce(number_of_pedestrians_injured, 0) AS number_of_pedestrians_injured,
       coalesce(number_of_pedestrians_killed, 0) AS number_of_pedestrians_killed,
       coalesce(contributing_factor_vehicle_1, 'Unspecified') AS contributing_factor_vehicle_1,
       coalesce(contributing_factor_vehicle_2, 'Unspecified') AS contributing_factor_vehicle_2,
       coalesce(contributing_factor_vehicle_3, 'Unspecified') AS contributing_factor_vehicle_3,
       coalesce(vehicle_type_code_1, 'Unspecified') AS vehicle_type_code_1,
       coalesce(vehicle_type_code_2, 'Unspecified') AS vehicle_type_code_2,
       coalesce(vehicle_type_code_3, 'Unspecified') AS vehicle_type_code_3,
       ingested_at
FROM crashes
"""

MULTIWAY_JOIN_ROW_COUNT = """
SELECT count(*) AS row_count FROM crashes c JOIN vehicles v ON c.collision_id = v.collision_id
JOIN persons p ON c.collision_id = p.collision_id
"""

# name -> statement, for the queries stated here.
CASUALTY_RECONCILIATION = """
WITH c AS (
  SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY ingested_at DESC) = 1
), p AS (
  SELECT DISTINCT unique_id, collision_id, person_injury, person_type FROM persons
), reported AS (
  SELECT collision_id, m.measure, m.reported_count, m.injury, m.person_type
  FROM c, LATERAL (VALUES
    ('persons_injured', number_of_persons_injured, 'Injured', NULL),
    ('persons_killed', number_of_persons_killed, 'Killed', NULL),
    ('pedestrians_injured', number_of_pedestrians_injured, 'Injured', 'Pedestrian'),
    ('pedestrians_killed', number_of_pedestrians_killed, 'Killed', 'Pedestrian')
  ) AS m(measure, reported_count, injury, person_type)
)
SELECT r.collision_id, r.measure, r.reported_count, count(p.unique_id) AS recorded_count
FROM reported r LEFT JOIN p ON p.collision_id = r.collision_id AND p.person_injury = r.injury
  AND (r.person_type IS NULL OR p.person_type = r.person_type)
GROUP BY ALL HAVING r.reported_count <> count(p.unique_id)
"""

_PREDICTORS = "contributing_factor_vehicle_1, contributing_factor_vehicle_2, vehicle_type_code_1, vehicle_type_code_2, driver_sex"

FATAL_CRASH_PATTERNS = CLEANED_CTE + f"""
, total AS (SELECT count(*) AS n, count(*) FILTER (WHERE person_injury = 'Killed') AS k FROM parsed)
, pattern AS (
  SELECT {_PREDICTORS}, 5 - bit_count(grouping({_PREDICTORS})::INTEGER) AS predictor_count,
         count(*) AS crash_count, count(*) FILTER (WHERE person_injury = 'Killed') AS killed_count
  FROM parsed GROUP BY CUBE ({_PREDICTORS})
)
SELECT {_PREDICTORS}, predictor_count, crash_count, killed_count, killed_count::DOUBLE / crash_count AS killed_share,
       (killed_count::DOUBLE / crash_count) / (nullif(k, 0)::DOUBLE / n) AS lift
FROM pattern, total WHERE predictor_count > 0 AND 100 * crash_count >= n
"""

CRASH_HOTSPOTS = """
WITH latest AS (
  SELECT latitude, longitude FROM crashes
  QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY ingested_at DESC) = 1
), cell AS (
  SELECT floor(100 * latitude)::BIGINT AS lat_cell, floor(100 * longitude)::BIGINT AS lon_cell, count(*) AS x
  FROM latest
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
  GROUP BY ALL
), total AS (
  SELECT count(*) AS n, avg(x) AS a, stddev_pop(x) AS s FROM cell
), block AS (
  SELECT c.lat_cell, c.lon_cell, any_value(c.x) AS x, sum(o.x)::BIGINT AS b, count(*) AS m
  FROM cell c JOIN cell o ON abs(c.lat_cell - o.lat_cell) <= 1 AND abs(c.lon_cell - o.lon_cell) <= 1
  GROUP BY ALL
)
SELECT lat_cell, lon_cell, x AS crash_count, b AS block_count,
       CASE WHEN m < n AND s > 0 THEN (b - a * m) / (s * sqrt((n * m - m * m)::DOUBLE / (n - 1))) END AS z_score
FROM block, total
"""


STATEMENTS = {
    "crash_hotspots": CRASH_HOTSPOTS,
    "casualty_reconciliation": CASUALTY_RECONCILIATION,
    "fatal_crash_patterns": FATAL_CRASH_PATTERNS,
    "crashes_by_hour": CRASHES_BY_HOUR,
    "crashes_by_weekday": CRASHES_BY_WEEKDAY,
    "crashes_by_year": CRASHES_BY_YEAR,
    "crashes_by_borough": CRASHES_BY_BOROUGH,
    "crashes_by_zipcode": CRASHES_BY_ZIPCODE,
    "crashes_by_vehicle_type": CRASHES_BY_VEHICLE_TYPE,
    "crashes_by_driver_demographic": CRASHES_BY_DRIVER_DEMOGRAPHIC,
    "crashes_by_weekday_hour": CRASHES_BY_WEEKDAY_HOUR,
    "crashes_by_borough_year": CRASHES_BY_BOROUGH_YEAR,
    "yearly_running_total": YEARLY_RUNNING_TOTAL,
    "zipcode_share_of_total": ZIPCODE_SHARE_OF_TOTAL,
    "fatality_rate_by_factor": FATALITY_RATE_BY_FACTOR,
    "fatality_rate_by_vehicle_type": FATALITY_RATE_BY_VEHICLE_TYPE,
    "demographic_labels": DEMOGRAPHIC_LABELS,
    "injury_class_counts": INJURY_CLASS_COUNTS,
    "text_model_input": TEXT_MODEL_INPUT,
    "onehot_model_input": ONEHOT_MODEL_INPUT,
    "latest_crash_version": LATEST_CRASH_VERSION,
    "first_vehicle_per_crash": FIRST_VEHICLE_PER_CRASH,
    "exact_repeat_audit": EXACT_REPEAT_AUDIT,
    "referential_integrity_audit": REFERENTIAL_INTEGRITY_AUDIT,
    "raw_crash_validation": RAW_CRASH_VALIDATION,
    "fill_nulls_by_type": FILL_NULLS_BY_TYPE,
}

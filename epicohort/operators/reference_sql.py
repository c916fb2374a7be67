"""Reference SQL for the deterministic reports, written for DuckDB over the raw tables.

Each constant is an independent, plain-SQL statement of what one report returns, over views named
``patient_records``, ``disease_groups``, ``subgroup_catalog`` and ``disease_catalog``. The tests
run them in DuckDB and compare the rows with the Spark reports. They restate the rules (lenient
casts, the two year readers, tie-breaking, denominators) independently of the Spark code, so a
mistake has to be made twice to go unnoticed.
"""

from __future__ import annotations

# Text without surrounding white space.
_STRIP = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"


def _strip(expr: str) -> str:
    return _STRIP.format(expr)


def _lenient_double(expr: str, special: bool = True) -> str:
    s = _strip(expr)
    ok = f"regexp_matches({s}, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$')"
    if special:
        ok = f"({ok} OR regexp_matches(lower({s}), '^[+-]?(nan|inf|infinity)$'))"
    return f"CASE WHEN {ok} THEN TRY_CAST({s} AS DOUBLE) END"


def _lenient_int(expr: str) -> str:
    s = _strip(expr)
    return (
        f"CASE WHEN regexp_matches({s}, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)$') "
        f"THEN TRY_CAST(trunc(CAST({s} AS DOUBLE)) AS INTEGER) END"
    )


def _age_year(expr: str) -> str:
    h = _strip(f"split_part({expr}, '-', 1)")
    return f"CASE WHEN regexp_matches({h}, '^[+-]?\\d+$') THEN TRY_CAST({h} AS INTEGER) END"


def _series_year(expr: str) -> str:
    return _lenient_double(f"substring({expr}, 1, 4)", special=False)


AGE_YEAR = _age_year("patient_birth_date")
SERIES_YEAR = _series_year("patient_birth_date")

# The typed patient table.
PATIENTS = f"""
SELECT record_id,
       patient_birth_date AS birth_date,
       patient_gender AS gender,
       disease_name AS disease,
       subgroup_id, region, income_level, smoking_status,
       {_lenient_double('bmi')} AS bmi,
       {_lenient_int('comorbidity')} AS comorbidity,
       country, recorded_at, received_at, source_file,
       2025 - {AGE_YEAR} AS age,
       {SERIES_YEAR} AS year
FROM patient_records
"""

PATIENT_COLUMNS = (
    "record_id, birth_date, gender, disease, subgroup_id, region, income_level, smoking_status, "
    "bmi, comorbidity, country, recorded_at, received_at, source_file"
)

# The typed lookup.
GROUPS = f"""
SELECT disease_name AS disease, subgroup_id, {_lenient_double('weight', special=False)} AS weight,
       cause_description, risk_factor
FROM disease_groups
"""

_BAND = """CASE WHEN age < 20 THEN '0-19' WHEN age < 40 THEN '20-39' WHEN age < 60 THEN '40-59'
            WHEN age < 80 THEN '60-79' WHEN age >= 80 THEN '80+' END"""

# Most frequent disease (NULL counts; ties to the smaller name, NULL last) and the cohort.
_WITH = f"""
WITH patients AS ({PATIENTS}),
top AS (
  SELECT disease, count(*) AS n FROM patients GROUP BY disease
  ORDER BY n DESC, disease ASC NULLS LAST LIMIT 1
),
cohort AS (SELECT p.* FROM patients p JOIN top t ON p.disease = t.disease)
"""

LOAD_PATIENTS = f"WITH patients AS ({PATIENTS}) SELECT {PATIENT_COLUMNS} FROM patients"

LOAD_DISEASE_GROUPS = GROUPS

LOAD_SUBGROUP_CATALOG = """
SELECT subgrp_id AS subgroup_id, group_name, cost,
       list_filter(
         list_transform(string_split(coalesce(group_ids, ''), ','),
                        lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')),
         lambda x: x <> '') AS group_codes
FROM subgroup_catalog
"""

TOP_DISEASES = f"""
WITH patients AS ({PATIENTS}),
counts AS (SELECT disease, count(*) AS patient_count FROM patients GROUP BY disease)
SELECT CAST(row_number() OVER (ORDER BY patient_count DESC, disease ASC NULLS LAST) AS INTEGER) AS rank,
       disease, patient_count
FROM counts
ORDER BY patient_count DESC, disease ASC NULLS LAST
LIMIT 10
"""

TOP_DISEASE = _WITH + "SELECT disease FROM top"

DISEASE_COHORT = _WITH + f"SELECT {PATIENT_COLUMNS} FROM cohort"

COHORT_SIZE = _WITH + """
SELECT t.disease, CAST((SELECT count(*) FROM cohort) AS BIGINT) AS total_patients FROM top t
"""

DISEASE_COUNTS = f"""
WITH patients AS ({PATIENTS})
SELECT disease, count(*) AS patient_count,
       count(*) * 100.0 / (SELECT count(*) FROM patients) AS share_pct
FROM patients GROUP BY disease
"""


def _top_within(col: str) -> str:
    return f"""
WITH patients AS ({PATIENTS}),
counts AS (SELECT {col}, disease, count(*) AS patient_count FROM patients GROUP BY {col}, disease),
ranked AS (
  SELECT {col}, CAST(row_number() OVER (PARTITION BY {col}
                ORDER BY patient_count DESC, disease ASC NULLS LAST) AS INTEGER) AS rank,
         disease, patient_count
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
"""


TOP_DISEASES_BY_COUNTRY = _top_within("country")
TOP_DISEASES_BY_REGION = _top_within("region")

PATIENT_AGE = f"""
WITH patients AS ({PATIENTS})
SELECT record_id, birth_date, CAST(age AS INTEGER) AS age FROM patients
"""

PATIENT_AGE_BAND = f"""
WITH patients AS ({PATIENTS})
SELECT record_id, CAST(age AS INTEGER) AS age, {_BAND} AS age_group FROM patients
"""

AGE_GENDER_BY_DISEASE = f"""
WITH patients AS ({PATIENTS})
SELECT disease, gender, CAST(age AS INTEGER) AS age, count(*) AS count
FROM patients GROUP BY disease, gender, age
"""

AGE_BANDS_BY_DISEASE = f"""
WITH patients AS ({PATIENTS}),
banded AS (SELECT disease, {_BAND} AS age_group FROM patients),
counts AS (SELECT disease, age_group, count(*) AS disease_count FROM banded GROUP BY disease, age_group)
SELECT disease, age_group, disease_count,
       disease_count * 100.0 / sum(disease_count) OVER (PARTITION BY disease) AS prevalence_percentage
FROM counts
"""

BIRTH_YEAR_COUNTS = _WITH + """
SELECT year, count(*) AS patient_count FROM cohort WHERE year IS NOT NULL GROUP BY year ORDER BY year
"""

BIRTH_YEAR_COUNTS_BY_DISEASE = f"""
WITH patients AS ({PATIENTS})
SELECT disease, year, count(*) AS patient_count FROM patients WHERE year IS NOT NULL GROUP BY disease, year
"""

CURRENT_COUNT = _WITH + """
SELECT t.disease, CAST((SELECT count(*) FROM cohort WHERE year IS NOT NULL) AS BIGINT) AS current_count FROM top t
"""


def _cohort_dimension(col: str) -> str:
    return _WITH + f"""
SELECT {col}, count(*) AS patient_count,
       count(*) * 100.0 / (SELECT count(*) FROM cohort) AS percentage
FROM cohort GROUP BY {col}
"""


DEMOGRAPHICS_BY_COUNTRY = _cohort_dimension("country")
DEMOGRAPHICS_BY_REGION = _cohort_dimension("region")
DEMOGRAPHICS_BY_INCOME = _cohort_dimension("income_level")
DEMOGRAPHICS_BY_GENDER = _cohort_dimension("gender")

_UNPIVOT = """
SELECT {keys} 'country' AS dimension, country AS value FROM {src}
UNION ALL SELECT {keys} 'region', region FROM {src}
UNION ALL SELECT {keys} 'income_level', income_level FROM {src}
UNION ALL SELECT {keys} 'gender', gender FROM {src}
"""

TOP_DISEASE_DEMOGRAPHICS = _WITH + f"""
, pairs AS ({_UNPIVOT.format(keys='', src='cohort')}),
counts AS (SELECT dimension, value, count(*) AS patient_count FROM pairs GROUP BY dimension, value)
SELECT dimension, value, patient_count,
       patient_count * 100.0 / sum(patient_count) OVER (PARTITION BY dimension) AS percentage
FROM counts
"""

POPULATION_DEMOGRAPHICS = f"""
WITH patients AS ({PATIENTS}),
pairs AS ({_UNPIVOT.format(keys='', src='patients')}),
counts AS (SELECT dimension, value, count(*) AS patient_count FROM pairs GROUP BY dimension, value)
SELECT dimension, value, patient_count,
       patient_count * 100.0 / sum(patient_count) OVER (PARTITION BY dimension) AS percentage
FROM counts
"""

DEMOGRAPHICS_BY_DISEASE = f"""
WITH patients AS ({PATIENTS}),
pairs AS ({_UNPIVOT.format(keys='disease,', src='patients')}),
counts AS (SELECT disease, dimension, value, count(*) AS patient_count
           FROM pairs GROUP BY disease, dimension, value)
SELECT disease, dimension, value, patient_count,
       patient_count * 100.0 / sum(patient_count) OVER (PARTITION BY disease, dimension) AS percentage
FROM counts
"""

CAUSE_ATTRIBUTION_BY_DISEASE = f"""
WITH patients AS ({PATIENTS}), groups AS ({GROUPS}),
n AS (SELECT disease, count(*) AS total FROM patients GROUP BY disease),
counts AS (SELECT disease, subgroup_id, count(*) AS c FROM patients GROUP BY disease, subgroup_id)
SELECT g.disease, g.subgroup_id, g.cause_description,
       g.weight * 100 AS estimated_contribution_pct,
       c.c * 100.0 / n.total AS actual_contribution_pct
FROM groups g
LEFT JOIN counts c ON c.disease = g.disease AND c.subgroup_id = g.subgroup_id
LEFT JOIN n ON n.disease = g.disease
"""

RISK_FACTOR_ATTRIBUTION_BY_DISEASE = f"""
WITH patients AS ({PATIENTS}), groups AS ({GROUPS}),
n AS (SELECT disease, count(*) AS total FROM patients GROUP BY disease),
counts AS (SELECT disease, subgroup_id, smoking_status, count(*) AS c
           FROM patients GROUP BY disease, subgroup_id, smoking_status)
SELECT g.disease, g.subgroup_id, g.risk_factor, c.smoking_status,
       g.weight * 100 AS estimated_contribution_pct,
       c.c * 100.0 / n.total AS actual_contribution_pct
FROM groups g
LEFT JOIN counts c ON c.disease = g.disease AND c.subgroup_id = g.subgroup_id
LEFT JOIN n ON n.disease = g.disease
"""

TOP_DISEASE_CAUSES = _WITH + f"""
, groups AS ({GROUPS}),
counts AS (SELECT subgroup_id, count(*) AS c FROM cohort GROUP BY subgroup_id)
SELECT g.subgroup_id, g.cause_description, g.weight * 100 AS estimated_contribution_pct,
       c.c * 100.0 / (SELECT count(*) FROM cohort) AS actual_contribution_pct
FROM groups g JOIN top t ON g.disease = t.disease
LEFT JOIN counts c ON c.subgroup_id = g.subgroup_id
"""

TOP_DISEASE_RISK_FACTORS = _WITH + f"""
, groups AS ({GROUPS}),
counts AS (SELECT subgroup_id, smoking_status, count(*) AS c FROM cohort GROUP BY subgroup_id, smoking_status)
SELECT g.subgroup_id, g.risk_factor, c.smoking_status, g.weight * 100 AS estimated_contribution_pct,
       c.c * 100.0 / (SELECT count(*) FROM cohort) AS actual_contribution_pct
FROM groups g JOIN top t ON g.disease = t.disease
LEFT JOIN counts c ON c.subgroup_id = g.subgroup_id
"""

UNMATCHED_COHORT_SUBGROUPS = f"""
WITH patients AS ({PATIENTS}), groups AS ({GROUPS}),
counts AS (SELECT disease, subgroup_id, count(*) AS patient_count
           FROM patients WHERE disease IS NOT NULL GROUP BY disease, subgroup_id),
shares AS (SELECT *, patient_count * 100.0 / sum(patient_count) OVER (PARTITION BY disease) AS share_pct
           FROM counts)
SELECT s.* FROM shares s
WHERE NOT EXISTS (SELECT 1 FROM groups g WHERE g.disease = s.disease AND g.subgroup_id = s.subgroup_id)
"""

_HIGH_RISK = "bmi > 30 AND smoking_status = 'Yes' AND comorbidity >= 1"

HIGH_RISK_SEGMENTS_BY_DISEASE = f"""
WITH patients AS ({PATIENTS})
SELECT disease, region, income_level, gender, count(*) AS high_risk_count,
       avg(bmi) AS avg_bmi, avg(comorbidity) AS avg_comorbidity
FROM patients WHERE {_HIGH_RISK}
GROUP BY disease, region, income_level, gender
"""

HIGH_RISK_SHARE_BY_DISEASE = f"""
WITH patients AS ({PATIENTS})
SELECT disease, count(*) AS total_patients,
       count(*) FILTER (WHERE {_HIGH_RISK}) AS high_risk_count,
       count(*) FILTER (WHERE {_HIGH_RISK}) * 100.0 / count(*) AS high_risk_pct
FROM patients GROUP BY disease
"""

TOP_DISEASE_HIGH_RISK = _WITH + f"""
SELECT region, income_level, gender, count(*) AS high_risk_count,
       avg(bmi) AS avg_bmi, avg(comorbidity) AS avg_comorbidity
FROM cohort WHERE {_HIGH_RISK}
GROUP BY region, income_level, gender
"""

_FIT = """
CASE WHEN count(*) <= 1 OR stddev_pop(patient_count) = 0 THEN 0.0
     ELSE covar_pop(year, patient_count) / (var_pop(year) * (1 + 0.01 / stddev_pop(patient_count))) END
"""

FORECAST_COEFFICIENTS_BY_DISEASE = f"""
WITH patients AS ({PATIENTS}),
series AS (SELECT disease, year, count(*) AS patient_count FROM patients
           WHERE year IS NOT NULL GROUP BY disease, year),
fit AS (SELECT disease, count(*) AS training_rows, {_FIT} AS slope,
               avg(patient_count) AS my, avg(year) AS mx
        FROM series WHERE year % 5 <> 0 GROUP BY disease)
SELECT disease, training_rows, slope, my - slope * mx AS intercept FROM fit
"""

FORECAST_BY_DISEASE = f"""
WITH coef AS ({FORECAST_COEFFICIENTS_BY_DISEASE})
SELECT disease, CAST(y AS DOUBLE) AS year, intercept + slope * y AS predicted_value,
       CAST(trunc(intercept + slope * y) AS BIGINT) AS predicted_count
FROM coef, range(2026, 2031) t(y)
"""

FORECAST_COUNTS_KEYED = _WITH + f"""
, series AS (SELECT year, count(*) AS patient_count FROM cohort WHERE year IS NOT NULL GROUP BY year),
fit AS (SELECT {_FIT} AS slope, avg(patient_count) AS my, avg(year) AS mx
        FROM series WHERE year % 5 <> 0)
SELECT CAST(y AS DOUBLE) AS year, my - slope * mx + slope * y AS predicted_value,
       CAST(trunc(my - slope * mx + slope * y) AS BIGINT) AS predicted_count
FROM fit, range(2026, 2031) t(y)
ORDER BY year
"""

_QUARANTINE = f"""
SELECT record_id, source_file,
  list_filter([
    CASE WHEN {AGE_YEAR} IS NULL THEN 'bad_birth_year' END,
    CASE WHEN bmi IS NOT NULL AND ({_lenient_double('bmi')}) IS NULL THEN 'bad_bmi' END,
    CASE WHEN comorbidity IS NOT NULL AND ({_lenient_int('comorbidity')}) IS NULL THEN 'bad_comorbidity' END,
    CASE WHEN disease_name IS NULL THEN 'missing_disease' END
  ], lambda x: x IS NOT NULL) AS reasons
FROM patient_records
"""

PATIENT_QUARANTINE = f"SELECT * FROM ({_QUARANTINE}) WHERE len(reasons) > 0"


def _profile_row(col: str) -> str:
    blank = f"({col} IS NOT NULL AND {_strip(col)} = '')"
    if col == "bmi":
        bad = f"({_lenient_double(col)}) IS NULL"
    elif col == "comorbidity":
        bad = f"({_lenient_int(col)}) IS NULL"
    elif col == "patient_birth_date":
        bad = f"({_age_year(col)}) IS NULL"
    else:
        bad = "false"
    return f"""
SELECT '{col}' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE {col} IS NULL) AS null_rows,
       count(*) FILTER (WHERE {blank}) AS blank_rows,
       count(*) FILTER (WHERE {col} IS NOT NULL AND NOT {blank} AND {bad}) AS invalid_rows,
       count(DISTINCT {col}) AS distinct_values
FROM patient_records"""


PATIENT_QUALITY_PROFILE = " UNION ALL ".join(
    _profile_row(c)
    for c in (
        "patient_birth_date", "patient_gender", "disease_name", "subgroup_id", "region",
        "income_level", "smoking_status", "bmi", "comorbidity", "country",
    )
)

REPEATED_RECORDS = """
SELECT record_id, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(DISTINCT (patient_birth_date, patient_gender, disease_name, subgroup_id, region,
                       income_level, smoking_status, bmi, comorbidity, country, recorded_at)) = 1
         AS identical
FROM patient_records GROUP BY record_id HAVING count(*) > 1
"""

LANDING_FILE_SUMMARY = """
WITH multi AS (
  SELECT record_id FROM patient_records GROUP BY record_id HAVING count(DISTINCT source_file) > 1
)
SELECT source_file, count(*) AS row_count, count(DISTINCT record_id) AS distinct_records,
       min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(DISTINCT record_id) FILTER (WHERE record_id IN (SELECT record_id FROM multi))
         AS repeated_elsewhere
FROM patient_records GROUP BY source_file
"""

YEAR_PARSER_DISAGREEMENT = f"""
SELECT * FROM (
  SELECT record_id, patient_birth_date, {SERIES_YEAR} AS series_year, {AGE_YEAR} AS age_year
  FROM patient_records
)
WHERE (series_year IS NULL) <> (age_year IS NULL) OR series_year <> age_year
"""

DISEASE_NAME_VARIANTS = """
WITH names AS (
  SELECT disease_name, count(*) AS row_count,
         lower(regexp_replace(nfc_normalize(disease_name), '^\\s+|\\s+$', '', 'g')) AS normalised_name
  FROM patient_records WHERE disease_name IS NOT NULL GROUP BY disease_name
)
SELECT normalised_name, disease_name, row_count FROM names
WHERE normalised_name IN (SELECT normalised_name FROM names GROUP BY normalised_name HAVING count(*) >= 2)
"""

LOOKUP_WEIGHT_TOTALS = f"""
WITH groups AS ({GROUPS})
SELECT disease, count(*) AS lookup_rows, count(*) FILTER (WHERE weight IS NULL) AS null_weights,
       sum(weight) AS weight_total, count(DISTINCT subgroup_id) AS subgroups
FROM groups GROUP BY disease
"""

LOOKUP_KEY_DUPLICATES = """
SELECT disease_name, subgroup_id, count(*) AS row_count, count(DISTINCT weight) AS distinct_weights,
       count(DISTINCT (disease_name, subgroup_id, weight, cause_description, risk_factor)) = 1 AS exact_copies
FROM disease_groups GROUP BY disease_name, subgroup_id HAVING count(*) > 1
"""

CATALOG_COVERAGE = """
WITH sub AS (
  SELECT subgroup_id AS value FROM patient_records WHERE subgroup_id IS NOT NULL
  UNION SELECT subgroup_id FROM disease_groups WHERE subgroup_id IS NOT NULL
),
dis AS (
  SELECT disease_name AS value FROM patient_records WHERE disease_name IS NOT NULL
  UNION SELECT disease_name FROM disease_groups WHERE disease_name IS NOT NULL
)
SELECT 'subgroup' AS kind, value,
       (SELECT count(*) FROM patient_records p WHERE p.subgroup_id = sub.value) AS patient_rows,
       (SELECT count(*) FROM disease_groups g WHERE g.subgroup_id = sub.value) AS lookup_rows
FROM sub WHERE value NOT IN (SELECT subgrp_id FROM subgroup_catalog WHERE subgrp_id IS NOT NULL)
UNION ALL
SELECT 'disease', value,
       (SELECT count(*) FROM patient_records p WHERE p.disease_name = dis.value),
       (SELECT count(*) FROM disease_groups g WHERE g.disease_name = dis.value)
FROM dis WHERE value NOT IN (SELECT disease_name FROM disease_catalog WHERE disease_name IS NOT NULL)
"""

FIRST_LANDED_COPIES = f"""
WITH patients AS ({PATIENTS}),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY record_id
    ORDER BY received_at, source_file, birth_date NULLS FIRST, gender NULLS FIRST, disease NULLS FIRST,
             subgroup_id NULLS FIRST, region NULLS FIRST, income_level NULLS FIRST,
             smoking_status NULLS FIRST, bmi NULLS FIRST, comorbidity NULLS FIRST, country NULLS FIRST,
             recorded_at NULLS FIRST) AS n
  FROM patients
)
SELECT {PATIENT_COLUMNS} FROM ranked WHERE n = 1
"""

DEDUPLICATED_TOP_DISEASES = f"""
WITH firsts AS ({FIRST_LANDED_COPIES}),
counts AS (SELECT disease, count(*) AS patient_count FROM firsts GROUP BY disease)
SELECT CAST(row_number() OVER (ORDER BY patient_count DESC, disease ASC NULLS LAST) AS INTEGER) AS rank,
       disease, patient_count
FROM counts
ORDER BY patient_count DESC, disease ASC NULLS LAST
LIMIT 10
"""

NORMALISED_DISEASE_COUNTS = """
WITH names AS (
  SELECT disease_name, count(*) AS n,
         lower(regexp_replace(nfc_normalize(disease_name), '^\\s+|\\s+$', '', 'g')) AS normalised_name
  FROM patient_records GROUP BY disease_name
)
SELECT normalised_name, count(disease_name) AS name_variants, CAST(sum(n) AS BIGINT) AS patient_count
FROM names GROUP BY normalised_name
"""

MONTHLY_RECORDED_COUNTS_BY_DISEASE = """
WITH counts AS (
  SELECT disease_name AS disease,
         CAST(date_trunc('month', recorded_at AT TIME ZONE 'UTC') AS DATE) AS recorded_month,
         count(*) AS patient_count
  FROM patient_records GROUP BY 1, 2
)
SELECT c.disease, c.recorded_month, c.patient_count,
       CAST(coalesce(p.patient_count, 0) AS BIGINT) AS previous_month_count,
       c.patient_count - coalesce(p.patient_count, 0) AS change
FROM counts c
LEFT JOIN counts p
  ON p.disease IS NOT DISTINCT FROM c.disease
 AND p.recorded_month = CAST(c.recorded_month - INTERVAL 1 MONTH AS DATE)
"""

FORECAST_ACCURACY_BY_DISEASE = f"""
WITH coef AS ({FORECAST_COEFFICIENTS_BY_DISEASE}), patients AS ({PATIENTS}),
series AS (SELECT disease, year, count(*) AS n FROM patients WHERE year IS NOT NULL GROUP BY disease, year),
errors AS (SELECT s.disease, s.n, s.n - (c.intercept + c.slope * s.year) AS e
           FROM series s JOIN coef c ON s.disease IS NOT DISTINCT FROM c.disease WHERE s.year % 5 = 0)
SELECT disease, count(*) AS test_years, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       CASE WHEN min(n) <> max(n) THEN 1 - sum(e * e) / (var_pop(n) * count(*)) END AS r2
FROM errors GROUP BY disease
"""

WEEKLY_OUTBREAK_ALERTS = """
WITH cases AS (
  SELECT disease_name AS disease, region, CAST(date_trunc('week', recorded_at) AS DATE) AS week_start,
         count(DISTINCT record_id) AS cases
  FROM patient_records WHERE recorded_at IS NOT NULL GROUP BY ALL
),
baselines AS (
  SELECT c.disease, c.region, c.week_start, c.cases,
         coalesce(sum(b.cases), 0) AS s, coalesce(sum(b.cases * b.cases), 0) AS q
  FROM cases c LEFT JOIN cases b
    ON b.disease IS NOT DISTINCT FROM c.disease AND b.region IS NOT DISTINCT FROM c.region
   AND b.week_start < c.week_start AND b.week_start >= c.week_start - 56
  GROUP BY ALL
)
SELECT disease, region, week_start, cases, CAST(s AS DOUBLE) / 8 AS baseline_mean,
       sqrt(CAST(8 * q - s * s AS DOUBLE)) / 8 AS baseline_sd
FROM baselines
WHERE cases >= 3 AND 8 * cases > s AND (8 * cases - s) * (8 * cases - s) > 4 * (8 * q - s * s)
  AND week_start >= (SELECT min(week_start) FROM cases) + 56
"""

STANDARDISED_DISEASE_RATIOS_BY_COUNTRY = f"""
WITH patients AS (SELECT country, disease, struct_pack(g := gender, b := {_BAND}) AS stratum FROM ({PATIENTS})),
pairs AS (SELECT country, disease, count(*) AS observed_count FROM patients GROUP BY ALL),
strata AS (SELECT stratum, count(*) AS n FROM patients GROUP BY stratum),
shares AS (
  SELECT p.stratum, p.disease, count(*) * 1.0 / any_value(s.n) AS share
  FROM patients p JOIN strata s ON s.stratum = p.stratum GROUP BY p.stratum, p.disease
),
expected AS (
  SELECT p.country, s.disease, sum(s.share) AS expected_count FROM patients p JOIN shares s ON s.stratum = p.stratum GROUP BY ALL
)
SELECT p.country, p.disease, p.observed_count, e.expected_count, p.observed_count / e.expected_count AS ratio
FROM pairs p JOIN expected e
  ON p.country IS NOT DISTINCT FROM e.country AND p.disease IS NOT DISTINCT FROM e.disease
"""

# The mean of a gamma distribution per disease, fitted to all countries, after a country's patients are seen.
SMOOTHED_DISEASE_RATIOS_BY_COUNTRY = f"""
WITH patients AS (SELECT country, disease, struct_pack(g := gender, b := {_BAND}) AS stratum FROM ({PATIENTS})),
strata AS (SELECT stratum, count(*) AS n FROM patients GROUP BY stratum),
shares AS (
  SELECT p.stratum, p.disease, count(*) * 1.0 / any_value(s.n) AS share
  FROM patients p JOIN strata s ON s.stratum = p.stratum GROUP BY p.stratum, p.disease
),
expected AS (
  SELECT p.country, s.disease, sum(s.share) AS e FROM patients p JOIN shares s ON s.stratum = p.stratum GROUP BY ALL
),
pairs AS (
  SELECT x.country, x.disease, x.e, (SELECT count(*) FROM patients p
    WHERE p.country IS NOT DISTINCT FROM x.country AND p.disease IS NOT DISTINCT FROM x.disease) AS o FROM expected x
),
means AS (SELECT disease, sum(o) / sum(e) AS m FROM pairs GROUP BY disease),
priors AS (
  SELECT p.disease, any_value(m) AS m,
         greatest(sum(e * (o / e - m) * (o / e - m)) / sum(e) - any_value(m) * count(*) / sum(e), 0) AS v
  FROM pairs p JOIN means q ON p.disease IS NOT DISTINCT FROM q.disease GROUP BY p.disease
)
SELECT country, p.disease, o AS observed_count, e AS expected_count, o / e AS ratio,
       (m * m + v * o) / (m + v * e) AS smoothed_ratio, v * e / (m + v * e) AS reliability
FROM pairs p JOIN priors q ON p.disease IS NOT DISTINCT FROM q.disease
"""

DISEASE_COST_BURDEN = f"""
WITH firsts AS ({FIRST_LANDED_COPIES}),
totals AS (
  SELECT f.disease, count(*) AS patient_count, count(c.cost) AS costed_patients, CAST(sum(c.cost) AS BIGINT) AS total_cost
  FROM firsts f LEFT JOIN subgroup_catalog c ON c.subgrp_id = f.subgroup_id GROUP BY f.disease
)
SELECT *, total_cost * 100.0 / nullif((SELECT sum(total_cost) FROM totals), 0) AS cost_share_pct FROM totals
"""

MAINTAIN_PATIENT_REGISTRY = f"""
WITH patients AS ({PATIENTS}),
ranked AS (
  SELECT *, min(received_at) OVER copies AS first_received_at, count(*) OVER copies AS copies_landed,
         row_number() OVER (
    PARTITION BY record_id
    ORDER BY received_at DESC, source_file DESC, birth_date DESC NULLS LAST, gender DESC NULLS LAST,
             disease DESC NULLS LAST, subgroup_id DESC NULLS LAST, region DESC NULLS LAST,
             income_level DESC NULLS LAST, smoking_status DESC NULLS LAST, bmi DESC NULLS LAST,
             comorbidity DESC NULLS LAST, country DESC NULLS LAST, recorded_at DESC NULLS LAST) AS n
  FROM patients WINDOW copies AS (PARTITION BY record_id)
)
SELECT {PATIENT_COLUMNS}, first_received_at, copies_landed FROM ranked WHERE n = 1
"""

# Report name -> reference SQL, for every report whose result the SQL states exactly.
BY_REPORT = {
    "load_patients": LOAD_PATIENTS,
    "load_disease_groups": LOAD_DISEASE_GROUPS,
    "load_subgroup_catalog": LOAD_SUBGROUP_CATALOG,
    "top_diseases": TOP_DISEASES,
    "top_disease": TOP_DISEASE,
    "disease_cohort": DISEASE_COHORT,
    "export_top_disease_cohort": DISEASE_COHORT,
    "cohort_size": COHORT_SIZE,
    "disease_counts": DISEASE_COUNTS,
    "top_diseases_by_country": TOP_DISEASES_BY_COUNTRY,
    "top_diseases_by_region": TOP_DISEASES_BY_REGION,
    "patient_age": PATIENT_AGE,
    "patient_age_band": PATIENT_AGE_BAND,
    "age_gender_by_disease": AGE_GENDER_BY_DISEASE,
    "age_bands_by_disease": AGE_BANDS_BY_DISEASE,
    "birth_year_counts": BIRTH_YEAR_COUNTS,
    "birth_year_counts_by_disease": BIRTH_YEAR_COUNTS_BY_DISEASE,
    "current_count": CURRENT_COUNT,
    "demographics_by_country": DEMOGRAPHICS_BY_COUNTRY,
    "demographics_by_region": DEMOGRAPHICS_BY_REGION,
    "demographics_by_income": DEMOGRAPHICS_BY_INCOME,
    "demographics_by_gender": DEMOGRAPHICS_BY_GENDER,
    "top_disease_demographics": TOP_DISEASE_DEMOGRAPHICS,
    "population_demographics": POPULATION_DEMOGRAPHICS,
    "demographics_by_disease": DEMOGRAPHICS_BY_DISEASE,
    "cause_attribution_by_disease": CAUSE_ATTRIBUTION_BY_DISEASE,
    "risk_factor_attribution_by_disease": RISK_FACTOR_ATTRIBUTION_BY_DISEASE,
    "top_disease_causes": TOP_DISEASE_CAUSES,
    "top_disease_risk_factors": TOP_DISEASE_RISK_FACTORS,
    "unmatched_cohort_subgroups": UNMATCHED_COHORT_SUBGROUPS,
    "high_risk_segments_by_disease": HIGH_RISK_SEGMENTS_BY_DISEASE,
    "high_risk_share_by_disease": HIGH_RISK_SHARE_BY_DISEASE,
    "top_disease_high_risk": TOP_DISEASE_HIGH_RISK,
    "forecast_coefficients_by_disease": FORECAST_COEFFICIENTS_BY_DISEASE,
    "forecast_by_disease": FORECAST_BY_DISEASE,
    "forecast_counts_keyed": FORECAST_COUNTS_KEYED,
    "patient_quarantine": PATIENT_QUARANTINE,
    "patient_quality_profile": PATIENT_QUALITY_PROFILE,
    "repeated_records": REPEATED_RECORDS,
    "landing_file_summary": LANDING_FILE_SUMMARY,
    "year_parser_disagreement": YEAR_PARSER_DISAGREEMENT,
    "disease_name_variants": DISEASE_NAME_VARIANTS,
    "lookup_weight_totals": LOOKUP_WEIGHT_TOTALS,
    "lookup_key_duplicates": LOOKUP_KEY_DUPLICATES,
    "catalog_coverage": CATALOG_COVERAGE,
    "first_landed_copies": FIRST_LANDED_COPIES,
    "deduplicated_top_diseases": DEDUPLICATED_TOP_DISEASES,
    "normalised_disease_counts": NORMALISED_DISEASE_COUNTS,
    "monthly_recorded_counts_by_disease": MONTHLY_RECORDED_COUNTS_BY_DISEASE,
    "forecast_accuracy_by_disease": FORECAST_ACCURACY_BY_DISEASE,
    "weekly_outbreak_alerts": WEEKLY_OUTBREAK_ALERTS,
    "standardised_disease_ratios_by_country": STANDARDISED_DISEASE_RATIOS_BY_COUNTRY,
    "smoothed_disease_ratios_by_country": SMOOTHED_DISEASE_RATIOS_BY_COUNTRY,
    "disease_cost_burden": DISEASE_COST_BURDEN,
    "maintain_patient_registry": MAINTAIN_PATIENT_REGISTRY,
}

"""Reports on the hand-written rows, read through the CSV loader, against values worked by hand."""

from __future__ import annotations

import pytest
from fixtures import GROUPS_CSV, PATIENTS_CSV, replace_rows, write_csv

from epicohort import operators as ops
from epicohort.sources import load_disease_groups, load_patients, read_table


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


@pytest.fixture(scope="module")
def patients(spark):
    return load_patients(read_table(spark, write_csv(PATIENTS_CSV, name="patients.csv"))).cache()


@pytest.fixture(scope="module")
def groups(spark):
    return load_disease_groups(read_table(spark, write_csv(GROUPS_CSV, name="groups.csv")))


def test_csv_binds_by_header_and_casts_leniently(patients):
    rows = {(r.birth_date, r.disease): r for r in patients.collect()}
    assert patients.count() == 14
    row = rows[("1946-09-09", "Alpha")]
    assert row.comorbidity == 1 and row.bmi == 32.0 and row.income_level is None
    assert rows[("1945-09-09", "Alpha")].bmi is None
    assert patients.columns[:10] == [
        "birth_date", "gender", "disease", "subgroup_id", "region", "income_level",
        "smoking_status", "bmi", "comorbidity", "country",
    ]


def test_lookup_keeps_quoted_commas(groups):
    first = groups.where("subgroup_id = 'S1' AND disease = 'Alpha'").first()
    assert first.cause_description == "first, with a comma"
    assert first.risk_factor == "r1, r2"
    assert first.weight == 0.5


def test_top_diseases_break_ties_by_name(patients):
    assert _rows(ops.top_diseases(patients), "rank", "disease", "patient_count") == [
        (1, "Alpha", 10), (2, "Beta", 2), (3, "Gamma", 2),
    ]


def test_top_disease_size_and_current_count(patients):
    assert _rows(ops.top_disease(patients), "disease") == [("Alpha",)]
    assert _rows(ops.cohort_size(patients), "disease", "total_patients") == [("Alpha", 10)]
    assert _rows(ops.current_count(patients), "disease", "current_count") == [("Alpha", 10)]


def test_birth_year_series_has_nine_years(patients):
    rows = _rows(ops.birth_year_counts(patients), "year", "patient_count")
    assert len(rows) == 9
    assert dict(rows)[2005.0] == 2
    assert all(c == 1 for y, c in rows if y != 2005.0)


def test_causes_keep_unlisted_subgroups_in_the_denominator(patients, groups):
    rows = _rows(ops.top_disease_causes(patients, groups), "subgroup_id", "estimated_contribution_pct", "actual_contribution_pct")
    assert rows == [("S1", 50.0, 60.0), ("S2", 25.0, 30.0), ("S3", 12.5, None)]


def test_age_gender_counts(patients):
    rows = _rows(ops.top_disease_age_gender(patients), "gender", "age", "count")
    assert rows == [
        ("F", -5, 1), ("F", 19, 1), ("M", 20, 2), ("M", 39, 1), ("F", 40, 1),
        ("F", 59, 1), ("M", 60, 1), ("F", 79, 1), ("M", 80, 1),
    ]


def test_age_bands_cover_every_edge(patients):
    rows = _rows(ops.top_disease_age_bands(patients), "age_group", "disease_count", "prevalence_percentage")
    assert rows == [("0-19", 2, 20.0), ("20-39", 3, 30.0), ("40-59", 2, 20.0), ("60-79", 2, 20.0), ("80+", 1, 10.0)]


@pytest.mark.parametrize(
    "report, column, expected",
    [
        (ops.demographics_by_country, "country", [("AA", 7, 70.0), ("BB", 3, 30.0)]),
        (ops.demographics_by_region, "region", [("North", 6, 60.0), ("South", 4, 40.0)]),
        (ops.demographics_by_income, "income_level", [("Low", 6, 60.0), ("High", 3, 30.0), (None, 1, 10.0)]),
        (ops.demographics_by_gender, "gender", [("F", 5, 50.0), ("M", 5, 50.0)]),
    ],
)
def test_single_breakdowns(patients, report, column, expected):
    assert _rows(report(patients), column, "patient_count", "percentage") == expected


def test_all_breakdowns_in_one_table_keep_null_apart(patients):
    rows = _rows(ops.top_disease_demographics(patients), "dimension", "value", "patient_count")
    assert len(rows) == 9
    assert ("income_level", None, 1) in rows
    for dim in ("country", "region", "income_level", "gender"):
        assert sum(c for d, _, c in rows if d == dim) == 10


def test_risk_factors_split_by_smoking_status(patients, groups):
    rows = _rows(
        ops.top_disease_risk_factors(patients, groups),
        "subgroup_id", "smoking_status", "estimated_contribution_pct", "actual_contribution_pct",
    )
    assert sorted(rows, key=repr) == sorted(
        [("S1", "No", 50.0, 30.0), ("S1", "Yes", 50.0, 30.0), ("S2", "Yes", 25.0, 20.0),
         ("S2", "yes", 25.0, 10.0), ("S3", None, 12.5, None)],
        key=repr,
    )


def test_high_risk_needs_all_three_criteria(patients):
    rows = _rows(
        ops.top_disease_high_risk(patients),
        "region", "income_level", "gender", "high_risk_count", "avg_bmi", "avg_comorbidity",
    )
    assert rows == [("North", "Low", "M", 2, 33.0, 2.0), ("North", None, "F", 1, 32.0, 1.0)]


def test_named_disease_gives_same_reports(patients, groups):
    assert _rows(ops.top_disease_causes(patients, groups, "Alpha"), "subgroup_id", "actual_contribution_pct") == _rows(
        ops.top_disease_causes(patients, groups), "subgroup_id", "actual_contribution_pct"
    )
    assert _rows(ops.cohort_size(patients, "Beta"), "disease", "total_patients") == [("Beta", 2)]


def test_without_alpha_beta_wins_the_tie(spark):
    text = "\n".join(line for line in PATIENTS_CSV.splitlines() if ",Alpha," not in line) + "\n"
    patients = load_patients(read_table(spark, write_csv(text, name="patients.csv")))
    assert _rows(ops.top_disease(patients), "disease") == [("Beta",)]


def test_null_top_disease_gives_an_empty_cohort(spark):
    text = replace_rows(PATIENTS_CSV, ",Alpha,", ",,")
    patients = load_patients(read_table(spark, write_csv(text, name="patients.csv")))
    assert _rows(ops.top_diseases(patients), "disease")[0] == (None,)
    assert ops.cohort(patients).count() == 0
    assert _rows(ops.cohort_size(patients), "disease", "total_patients") == [(None, 0)]
    assert ops.top_disease_demographics(patients).count() == 0


def test_header_only_gives_empty_reports_and_a_failing_forecast(spark, groups):
    header = PATIENTS_CSV.splitlines()[0] + "\n"
    patients = load_patients(read_table(spark, write_csv(header, name="patients.csv")))
    assert ops.top_diseases(patients).count() == 0
    assert ops.cohort_size(patients).count() == 0
    assert ops.top_disease_causes(patients, groups).count() == 0
    with pytest.raises(Exception, match="no training rows"):
        ops.forecast_counts_keyed(patients).collect()
    with pytest.raises(ops.NoTrainingRowsError):
        ops.forecast_counts_random(patients)


def test_bad_date_outside_the_cohort_does_not_fail(spark):
    text = PATIENTS_CSV.replace("1992-01-01,F,Beta", "abc,F,Beta")
    patients = load_patients(read_table(spark, write_csv(text, name="patients.csv")))
    assert ops.top_disease_age_bands(patients).count() == 5


def test_bad_date_inside_the_cohort_fails_age_reports(spark):
    text = PATIENTS_CSV.replace("1945-09-09,M,Alpha", "1945/09/09,M,Alpha")
    patients = load_patients(read_table(spark, write_csv(text, name="patients.csv")))
    with pytest.raises(Exception, match="invalid birth year"):
        ops.top_disease_age_gender(patients).collect()
    with pytest.raises(Exception, match="invalid birth year"):
        ops.top_disease_age_bands(patients).collect()
    # The high-risk report never reads birth dates.
    assert ops.top_disease_high_risk(patients).count() == 2


def test_reordered_and_extra_columns_change_nothing(spark, patients):
    header, *rows = PATIENTS_CSV.strip().split("\n")
    cols = header.split(",")
    order = list(reversed(range(len(cols))))
    text = ",".join([cols[i] for i in order] + ["extra"]) + "\n"
    text += "\n".join(",".join([r.split(",")[i] for i in order] + ["x"]) for r in rows) + "\n"
    other = load_patients(read_table(spark, write_csv(text, name="patients.csv")))
    assert sorted(map(repr, other.collect())) == sorted(map(repr, patients.collect()))
    assert other.columns == patients.columns


def test_missing_required_column_fails(spark):
    text = "\n".join(",".join(line.split(",")[:-1]) for line in PATIENTS_CSV.strip().split("\n")) + "\n"
    with pytest.raises(ValueError, match="country"):
        load_patients(read_table(spark, write_csv(text, name="patients.csv")))


def test_null_age_mode_keeps_unreadable_years(spark):
    text = PATIENTS_CSV.replace("1945-09-09,M,Alpha", "1945/09/09,M,Alpha")
    patients = load_patients(read_table(spark, write_csv(text, name="patients.csv")))
    bands = _rows(ops.top_disease_age_bands(patients, on_invalid="null"), "age_group", "disease_count")
    assert bands == [("0-19", 2), ("20-39", 3), ("40-59", 2), ("60-79", 2), (None, 1)]
    ages = _rows(ops.top_disease_age_gender(patients, on_invalid="null"), "gender", "age", "count")
    assert ("M", None, 1) in ages and sum(c for _, _, c in ages) == 10


def test_breakdown_over_chosen_dimensions(patients):
    rows = _rows(ops.top_disease_demographics(patients, dimensions=("smoking_status",)), "dimension", "value", "patient_count")
    assert sorted(rows, key=repr) == sorted(
        [("smoking_status", "Yes", 6), ("smoking_status", "No", 3), ("smoking_status", "yes", 1)], key=repr
    )

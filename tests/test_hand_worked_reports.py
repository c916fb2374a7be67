"""Reports over a few made-up rows, against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from epicohort.operators import attribution, demographics, quality, ranking
from epicohort.schema import RAW_PATIENT_DDL
from epicohort.sources.loaders import load_disease_groups, load_patients, load_subgroup_catalog


def day(month: int, of_month: int) -> dt.datetime:
    return dt.datetime(2024, month, of_month, 12)


# Record 1 lands twice. Record 2 has a day-first date and a variant of the name Flu; record 3 lacks most values.
RECORDS = [
    (1, "1990-01-01", "F", "Flu", "S1", "North", "Low", "No", "20.5", "0", "AA", day(1, 10), day(1, 11), "f1"),
    (1, "1990-01-01", "F", "Flu", "S1", "North", "Low", "No", "20.5", "0", "AA", day(1, 10), day(2, 1), "f2"),
    (2, "01-02-1990", "M", " flu", "S1", "North", "Low", "No", "n/a", "1", "BB", day(2, 5), day(2, 5), "f2"),
    (3, None, "F", None, None, "South", "Low", "No", "", None, None, day(2, 6), day(2, 7), "f2"),
    (4, "1980-05-05", "F", "Cold", "S2", "South", "High", "No", "30", "2", "BB", day(3, 1), day(3, 1), "f3"),
    (5, "1980/05/05", "M", "Cold", "S2", "South", "High", "No", "30", "2", "BB", day(4, 2), day(4, 3), "f3"),
]
GROUPS = [
    ("Flu", "S1", "0.5", "first", "r"),
    ("Flu", "S1", "0.25", "first", "r"),
    ("Flu", "S2", "n/a", "second", "r"),
    ("Cold", "S9", "1", "third", None),
    ("Cold", "S9", "1", "third", None),
]


@pytest.fixture(scope="module")
def records(spark):
    return spark.createDataFrame(RECORDS, RAW_PATIENT_DDL)


@pytest.fixture(scope="module")
def patients(records):
    return load_patients(records)


@pytest.fixture(scope="module")
def raw_groups(spark):
    return spark.createDataFrame(GROUPS, "disease_name string, subgroup_id string, weight string, cause_description string, risk_factor string")


def rows(df) -> set[tuple]:
    found = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_rankings_within_a_country_and_a_region(patients):
    assert rows(ranking.top_diseases_within(patients, "country")) == {
        ("AA", 1, "Flu", 2), ("BB", 1, "Cold", 2), ("BB", 2, " flu", 1), (None, 1, None, 1)
    }
    assert rows(ranking.top_diseases_within(patients, "region", 1)) == {("North", 1, "Flu", 2), ("South", 1, "Cold", 2)}


def test_rankings_count_a_repeated_record_once(patients):
    found = [tuple(r) for r in ranking.deduplicated_top_diseases(patients).orderBy("rank").collect()]
    assert found == [(1, "Cold", 2), (2, " flu", 1), (3, "Flu", 1), (4, None, 1)]


def test_monthly_counts_change_from_the_month_before(patients):
    assert rows(ranking.monthly_recorded_counts_by_disease(patients)) == {
        ("Flu", dt.date(2024, 1, 1), 2, 0, 2),
        (" flu", dt.date(2024, 2, 1), 1, 0, 1),
        (None, dt.date(2024, 2, 1), 1, 0, 1),
        ("Cold", dt.date(2024, 3, 1), 1, 0, 1),
        ("Cold", dt.date(2024, 4, 1), 1, 1, 0),
    }


def test_demographics_of_everybody(patients):
    found = demographics.population_demographics(patients)
    assert rows(found.where("dimension = 'country'").select("value", "patient_count")) == {("AA", 2), ("BB", 3), (None, 1)}
    shares = {r["value"]: r["percentage"] for r in found.where("dimension = 'gender'").collect()}
    assert shares == pytest.approx({"F": 100 * 4 / 6, "M": 100 * 2 / 6})


def test_repeated_records(records):
    assert rows(quality.repeated_records(records)) == {(1, 2, 2, day(1, 11), day(2, 1), True)}


def test_landed_files(records):
    assert rows(quality.landing_file_summary(records)) == {
        ("f1", 1, 1, day(1, 10), day(1, 10), day(1, 11), day(1, 11), 1),
        ("f2", 3, 3, day(1, 10), day(2, 6), day(2, 1), day(2, 7), 1),
        ("f3", 2, 2, day(3, 1), day(4, 2), day(3, 1), day(4, 3), 0),
    }


def test_quality_profile(records):
    found = {r[0]: tuple(r)[1:] for r in quality.patient_quality_profile(records).collect()}
    assert len(found) == 10
    # Rows, nulls, blanks, unreadable values, distinct values.
    assert found["patient_birth_date"] == (6, 1, 0, 1, 4)
    assert found["bmi"] == (6, 0, 1, 1, 4)
    assert found["comorbidity"] == (6, 1, 0, 0, 3)
    assert found["disease_name"] == (6, 1, 0, 0, 3)


def test_quarantine(records):
    assert rows(quality.patient_quarantine(records)) == {
        (2, "f2", ("bad_bmi",)),
        (3, "f2", ("bad_birth_year", "bad_bmi", "missing_disease")),
        (5, "f3", ("bad_birth_year",)),
    }


def test_years_read_differently(records):
    assert rows(quality.year_parser_disagreement(records)) == {(2, "01-02-1990", None, 1), (5, "1980/05/05", 1980.0, None)}


def test_variants_of_a_name(patients):
    assert rows(quality.disease_name_variants(patients)) == {("flu", "Flu", 2), ("flu", " flu", 1)}
    assert rows(quality.normalised_disease_counts(patients)) == {("flu", 2, 3), ("cold", 1, 2), (None, 0, 1)}


def test_lookup_checks(raw_groups):
    assert rows(quality.lookup_weight_totals(load_disease_groups(raw_groups))) == {("Flu", 3, 1, 0.75, 2), ("Cold", 2, 0, 2.0, 1)}
    assert rows(quality.lookup_key_duplicates(raw_groups)) == {("Flu", "S1", 2, 2, False), ("Cold", "S9", 2, 1, True)}


def test_subgroups_without_a_lookup_row(patients, raw_groups):
    found = attribution.unmatched_cohort_subgroups(patients, load_disease_groups(raw_groups))
    assert rows(found.select("disease", "subgroup_id", "patient_count", "share_pct")) == {(" flu", "S1", 1, 100.0), ("Cold", "S2", 2, 100.0)}


def test_catalogues(spark, patients, raw_groups):
    raw = spark.createDataFrame([("S1", "one", 5, " G1, ,G2"), ("S3", None, None, "")], "subgrp_id string, group_name string, cost int, group_ids string")
    subgroups = load_subgroup_catalog(raw)
    assert rows(subgroups) == {("S1", "one", 5, ("G1", "G2")), ("S3", None, None, ())}
    diseases = spark.createDataFrame([("S1", 7, "Flu")], "subgroup_id string, disease_id bigint, disease_name string")
    assert rows(quality.catalog_coverage(patients, load_disease_groups(raw_groups), subgroups, diseases)) == {
        ("subgroup", "S2", 2, 1), ("subgroup", "S9", 0, 2), ("disease", " flu", 1, 0), ("disease", "Cold", 2, 2)
    }

"""Plan shape of the reports, and the runs that publish tables."""

from __future__ import annotations

import os
import re

import pytest
from table_views import tables_dir
from fixtures import GROUPS_CSV, PATIENTS_CSV, write_csv

from epicohort import operators as ops
from epicohort.operators import quality
from epicohort.operators.reference_sql import BY_REPORT
from epicohort.plans import jobs, reports
from epicohort.sources import load_disease_groups, load_patients, read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _final_plan(df, capsys) -> str:
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


# Unicode normalisation has no built-in function, so two reports run it once per distinct name;
# the export writes its folder when the DataFrame is built, so it is left out too.
WITH_PYTHON = {"disease_name_variants", "normalised_disease_counts", "export_top_disease_cohort"}


@pytest.mark.parametrize("name", sorted(set(BY_REPORT) - WITH_PYTHON))
def test_reports_run_without_python(spark, capsys, name):
    df = getattr(jobs, name)(spark, tables_dir("0.001"))
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize(
    "name",
    [
        "top_disease_causes",
        "top_disease_risk_factors",
        "top_disease_demographics",
        "top_disease_high_risk",
        "demographics_by_country",
        "birth_year_counts",
        "cohort_size",
    ],
)
def test_top_disease_reports_scan_patients_at_most_twice(spark, capsys, name):
    plan = _final_plan(getattr(jobs, name)(spark, tables_dir("0.001")), capsys)
    final = plan.split("== Initial Plan ==")[0]
    scans = re.findall(r"FileScan parquet \[[^\]]*\][^\n]*patient_records", final)
    assert 1 <= len(scans) <= 2, final


def test_named_disease_filter_reaches_the_scan(spark, capsys):
    patients = jobs.load_patients(spark, tables_dir("0.001"))
    capsys.readouterr()
    ops.cohort(patients, "Ostral fever").explain()
    plan = capsys.readouterr().out
    assert "PushedFilters: [IsNotNull(disease_name), EqualTo(disease_name,Ostral fever)]" in plan


def test_ranking_uses_bounded_top_k(spark, capsys):
    capsys.readouterr()
    jobs.top_diseases(spark, tables_dir("0.001")).explain()
    plan = capsys.readouterr().out
    assert "TakeOrderedAndProject" in plan


@pytest.fixture()
def fixture_tables(spark):
    patients = load_patients(read_table(spark, write_csv(PATIENTS_CSV, name="patients.csv")))
    groups = load_disease_groups(read_table(spark, write_csv(GROUPS_CSV, name="groups.csv")))
    return patients, groups


def test_report_run_records_outcomes_and_resumes(spark, fixture_tables, scratch):
    patients, groups = fixture_tables
    out = os.path.join(scratch, "reports")
    first = {r["report"]: (r["status"], r["rows_written"]) for r in reports.run_top_disease_reports(patients, groups, out).collect()}
    assert first == {
        "top_diseases": ("ok", 3),
        "top_disease_forecast": ("ok", 5),
        "top_disease_causes": ("ok", 3),
        "top_disease_age_gender": ("ok", 9),
        "top_disease_age_bands": ("ok", 5),
        "top_disease_demographics": ("ok", 9),
        "top_disease_risk_factors": ("ok", 5),
        "top_disease_high_risk": ("ok", 2),
    }
    before = {name: os.listdir(os.path.join(out, name)) for name in first}
    again = {r["report"]: (r["status"], r["rows_written"]) for r in reports.run_top_disease_reports(patients, groups, out).collect()}
    assert again == first
    assert {name: os.listdir(os.path.join(out, name)) for name in first} == before
    assert not [p for p in os.listdir(out) if ".staging-" in p]


def test_report_run_keeps_going_after_a_failure(spark, scratch):
    text = PATIENTS_CSV.replace("1945-09-09,M,Alpha", "unknown,M,Alpha")
    patients = load_patients(read_table(spark, write_csv(text, name="patients.csv")))
    groups = load_disease_groups(read_table(spark, write_csv(GROUPS_CSV, name="groups.csv")))
    out = os.path.join(scratch, "reports")
    outcome = {r["report"]: (r["status"], r["rows_written"]) for r in reports.run_top_disease_reports(patients, groups, out).collect()}
    assert outcome["top_disease_age_gender"] == ("failed", None)
    assert outcome["top_disease_age_bands"] == ("failed", None)
    assert outcome["top_disease_high_risk"] == ("ok", 2)
    assert not os.path.exists(os.path.join(out, "top_disease_age_gender"))
    assert not [p for p in os.listdir(out) if ".staging-" in p]


def test_export_partitions_by_country_and_replaces(spark, scratch):
    text = PATIENTS_CSV.replace("1985-06-15,F,Alpha,S1,South,High,No,40.0,2,BB", "1985-06-15,F,Alpha,S1,South,High,No,40.0,2,")
    patients = load_patients(read_table(spark, write_csv(text, name="patients.csv")))
    out = os.path.join(scratch, "cohort")
    assert reports.export_cohort(patients, out).count() == 10
    second = reports.export_cohort(patients, out)
    assert second.count() == 10
    folders = sorted(p for p in os.listdir(out) if p.startswith("by_country="))
    assert folders == ["by_country=_AA", "by_country=_BB", "by_country=__HIVE_DEFAULT_PARTITION__"]
    assert second.where("country IS NULL").count() == 1
    assert second.columns == patients.columns


def test_export_keeps_an_empty_country_apart_from_a_missing_one(spark, scratch):
    row = "DATE'2024-01-01' recorded_at, DATE'2024-01-02' received_at, 'f' source_file"
    raw = spark.sql(
        f"""SELECT id record_id, '1980' patient_birth_date, 'F' patient_gender, 'Alpha' disease_name, 'S1' subgroup_id,
        'North' region, 'Low' income_level, 'No' smoking_status, '20' bmi, '0' comorbidity,
        element_at(array('', NULL, 'AA'), 1 + CAST(id % 3 AS INT)) country, {row} FROM range(300)"""
    ).repartition(6)
    out = os.path.join(scratch, "cohort")
    back = reports.export_cohort(load_patients(raw), out)
    assert {r.country: r["count"] for r in back.groupBy("country").count().collect()} == {"": 100, None: 100, "AA": 100}
    assert len([f for _, _, files in os.walk(out) for f in files if f.endswith(".parquet")]) <= 6


def test_quarantine_split_writes_both_tables(spark, scratch):
    records = jobs._records(spark, tables_dir("0.001"))
    typed, quarantined = os.path.join(scratch, "typed"), os.path.join(scratch, "quarantine")
    reports.write_patient_tables(records, typed, quarantined)
    total = records.count()
    assert spark.read.parquet(typed).count() + spark.read.parquet(quarantined).count() == total
    assert spark.read.parquet(quarantined).where("reasons IS NULL OR size(reasons) = 0").count() == 0
    assert spark.read.parquet(typed).where("reasons IS NOT NULL").count() == 0
    clean = load_patients(records.where(~quality.needs_quarantine()))
    assert spark.read.parquet(typed).select(*clean.columns).exceptAll(clean).count() == 0


def test_export_reads_back_exactly_the_cohort(spark, scratch):
    patients = jobs.load_patients(spark, tables_dir("0.001"))
    exported = reports.export_cohort(patients, os.path.join(scratch, "cohort"))
    cohort = ops.cohort(patients)
    assert exported.columns == cohort.columns
    assert exported.exceptAll(cohort).count() == 0
    assert cohort.exceptAll(exported).count() == 0



def test_report_run_with_a_null_top_disease(spark, scratch):
    text = PATIENTS_CSV.replace(",Alpha,", ",,")
    patients = load_patients(read_table(spark, write_csv(text, name="patients.csv")))
    groups = load_disease_groups(read_table(spark, write_csv(GROUPS_CSV, name="groups.csv")))
    out = os.path.join(scratch, "reports")
    outcome = {r["report"]: (r["status"], r["rows_written"]) for r in reports.run_top_disease_reports(patients, groups, out).collect()}
    assert outcome["top_diseases"] == ("ok", 3)
    assert outcome["top_disease_forecast"] == ("failed", None)
    for name in ("top_disease_causes", "top_disease_age_gender", "top_disease_age_bands", "top_disease_demographics",
                 "top_disease_risk_factors", "top_disease_high_risk"):
        assert outcome[name] == ("ok", 0), name


def test_report_run_reads_changed_tables_again(spark, scratch):
    source = tables_dir("0.001")
    for name in ("patient_records", "disease_groups"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")

    def largest():
        rows = {r.report: r.rows_written for r in jobs.all_top_disease_reports(spark, scratch).collect()}
        return rows["top_diseases"]

    assert largest() == 10
    one = spark.read.parquet(f"{source}/patient_records.parquet").where("disease_name = 'Ostral fever'")
    one.write.mode("overwrite").parquet(f"{scratch}/patient_records.parquet")
    assert largest() == 1


def test_storage_errors_of_a_report_are_raised(spark, fixture_tables, scratch, monkeypatch):
    def full(*_):
        raise OSError("no space left")

    monkeypatch.setitem(reports.COHORT_REPORTS, next(iter(reports.COHORT_REPORTS)), full)
    with pytest.raises(OSError, match="no space left"):
        reports.run_top_disease_reports(*fixture_tables, f"{scratch}/out")


def test_forecast_without_training_rows_fails_for_every_column(spark):
    none = jobs.load_patients(spark, tables_dir("0.001")).where("false")
    with pytest.raises(Exception, match="no training rows"):
        ops.forecast_counts_keyed(none).select("year").collect()


def test_quality_profile_of_an_empty_table_has_every_column(spark):
    raw = spark.read.parquet(f"{tables_dir('0.001')}/patient_records.parquet").where("false")
    rows = ops.patient_quality_profile(raw).collect()
    assert len(rows) == 10 and {(r.total_rows, r.null_rows, r.distinct_values) for r in rows} == {(0, 0, 0)}


def test_monthly_counts_read_the_patients_once(spark, capsys):
    ops.monthly_recorded_counts_by_disease(jobs.load_patients(spark, tables_dir("0.001"))).explain()
    assert capsys.readouterr().out.count("FileScan") == 1

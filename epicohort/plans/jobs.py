"""Batch jobs over a folder of tables, one per report.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds ``patient_records``,
``disease_groups``, ``subgroup_catalog`` and ``disease_catalog`` as ``<name>.parquet`` or as headered
``<name>.csv``, and returns the report as a lazy DataFrame. Jobs that publish tables write under the session's shared
checkpoint folder (``spark.checkpoint.dir``), in a folder fixed by the job and its input, so a
rerun after a stop finds what was already written.

What each report computes, and why, is documented on the operator of the same name in
:mod:`epicohort.operators`; these functions only wire it to the tables.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicohort import __version__
from epicohort import operators as ops
from epicohort.functions.casts import utc_date
from epicohort.plans import record_sketches, registry, reports
from epicohort.sources import loaders as src
from epicohort.sources.sinks import file_status, path_exists, publish_table, replace_table, shared_dir, stored


def output_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The stable output folder of ``job`` over ``tables_dir`` for this library version.

    Stable, so a rerun resumes where a stopped run left off; versioned, so a newer build never
    mistakes tables written by an older one for its own.
    """
    key = f"{tables_dir.rstrip('/')}|{__version__}"
    return shared_dir(spark, "epicohort", job, hashlib.sha1(key.encode()).hexdigest()[:12])


def new_dir(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of ``job``."""
    return shared_dir(spark, "epicohort", job, uuid.uuid4().hex[:12])


def unfinished_dir(spark: SparkSession, job: str, tables_dir: str, *tables: DataFrame) -> str:
    """The folder of a report run over ``tables`` that was stopped, or a new one.

    After a finished run, or when the input files have changed, it is a new one.
    """
    base = f"{output_dir(spark, job, tables_dir)}/{input_version(*tables)}"
    run = 0
    while path_exists(spark, f"{base}-{run}/_outcomes"):
        run += 1
    return f"{base}-{run}"


def input_version(*tables: DataFrame) -> str:
    """A short name for the files of ``tables`` as they are now: their paths, sizes and times."""
    files = []
    for path in sorted(f for t in tables for f in t.inputFiles()):
        status = file_status(tables[0].sparkSession, path)
        files.append(f"{path}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(files).encode()).hexdigest()[:12]


def _patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_patients(spark, tables_dir)


def _groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_disease_groups(spark, tables_dir)


def _records(spark: SparkSession, tables_dir: str, name: str = "patient_records") -> DataFrame:
    return src.read_raw(spark, tables_dir, name)


def _disease_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.load_disease_catalog(_records(spark, tables_dir, "disease_catalog"))


# Sources.


def load_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _patients(spark, tables_dir)


def load_disease_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _groups(spark, tables_dir)


def load_subgroup_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.load_subgroup_catalog(src.read_raw(spark, tables_dir, "subgroup_catalog"))


# Ranking and the cohort.


def top_diseases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_diseases(_patients(spark, tables_dir))


def top_disease(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_disease(_patients(spark, tables_dir))


def deduplicated_top_diseases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.deduplicated_top_diseases(_patients(spark, tables_dir))


def first_landed_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.first_landed_copies(_patients(spark, tables_dir))


def normalised_disease_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.normalised_disease_counts(_patients(spark, tables_dir))


def monthly_recorded_counts_by_disease(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.monthly_recorded_counts_by_disease(_patients(spark, tables_dir))


def disease_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.disease_counts(_patients(spark, tables_dir))


def top_diseases_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_diseases_within(_patients(spark, tables_dir), "country")


def top_diseases_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_diseases_within(_patients(spark, tables_dir), "region")


def disease_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cohort(_patients(spark, tables_dir))


def cohort_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cohort_size(_patients(spark, tables_dir))


# Age.


def patient_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.patient_age(_patients(spark, tables_dir))


def patient_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.patient_age_band(_patients(spark, tables_dir))


def age_gender_by_disease(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.age_gender_by_disease(_patients(spark, tables_dir))


def age_bands_by_disease(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.age_bands_by_disease(_patients(spark, tables_dir))


def top_disease_age_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_disease_age_gender(_patients(spark, tables_dir))


def top_disease_age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_disease_age_bands(_patients(spark, tables_dir))


# Demographics.


def population_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.population_demographics(_patients(spark, tables_dir))


def demographics_by_disease(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.demographics_by_disease(_patients(spark, tables_dir))


def top_disease_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_disease_demographics(_patients(spark, tables_dir))


def demographics_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.demographics_by_country(_patients(spark, tables_dir))


def demographics_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.demographics_by_region(_patients(spark, tables_dir))


def demographics_by_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.demographics_by_income(_patients(spark, tables_dir))


def demographics_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.demographics_by_gender(_patients(spark, tables_dir))


# Attribution.


def cause_attribution_by_disease(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cause_attribution_by_disease(_patients(spark, tables_dir), _groups(spark, tables_dir))


def risk_factor_attribution_by_disease(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.risk_factor_attribution_by_disease(_patients(spark, tables_dir), _groups(spark, tables_dir))


def top_disease_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_disease_causes(_patients(spark, tables_dir), _groups(spark, tables_dir))


def top_disease_risk_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_disease_risk_factors(_patients(spark, tables_dir), _groups(spark, tables_dir))


def unmatched_cohort_subgroups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.unmatched_cohort_subgroups(_patients(spark, tables_dir), _groups(spark, tables_dir))


# High risk.


def high_risk_segments_by_disease(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.high_risk_segments_by_disease(_patients(spark, tables_dir))


def high_risk_share_by_disease(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.high_risk_share_by_disease(_patients(spark, tables_dir))


def top_disease_high_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_disease_high_risk(_patients(spark, tables_dir))


# Birth-year series and forecasts.


def birth_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.birth_year_counts(_patients(spark, tables_dir))


def birth_year_counts_by_disease(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.birth_year_counts_by_disease(_patients(spark, tables_dir))


def current_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.current_count(_patients(spark, tables_dir))


def forecast_counts_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.forecast_counts_keyed(_patients(spark, tables_dir))


def forecast_by_disease(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.forecast_by_disease(_patients(spark, tables_dir))


def forecast_coefficients_by_disease(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.forecast_coefficients_by_disease(_patients(spark, tables_dir))


def top_disease_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.forecast_counts_random(_patients(spark, tables_dir))


def forecast_accuracy_by_disease(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.forecast_accuracy_by_disease(_patients(spark, tables_dir))


def top_disease_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_disease_outlook(_patients(spark, tables_dir))


# Surveillance.


def standardised_disease_ratios_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.standardised_disease_ratios_by_country(_patients(spark, tables_dir))


def disease_cost_burden(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.disease_cost_burden(_patients(spark, tables_dir), load_subgroup_catalog(spark, tables_dir))


def nowcast_weekly_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.nowcast_weekly_cases(_patients(spark, tables_dir))


# Comparing patients.


def smoking_odds_by_disease(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.smoking_odds_by_disease(_patients(spark, tables_dir))


def match_cohort_controls(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Match controls to the top disease's patients; the patients' first landed copies are kept as a table."""
    return ops.match_cohort_controls(_patients(spark, tables_dir), folder=out_dir or new_dir(spark, "matched_controls"))


def cause_share_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cause_share_intervals(_patients(spark, tables_dir), _groups(spark, tables_dir))


def smoothed_disease_ratios_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.smoothed_disease_ratios_by_country(_patients(spark, tables_dir))


def weekly_case_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.weekly_case_levels(_patients(spark, tables_dir))


# Referral letters.


def code_referral_diagnoses(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Code the diagnoses of all letters; write those that nothing matches, with their letters, to ``review``."""
    out = out_dir or new_dir(spark, "referral_codes")
    coded = stored(ops.code_referral_diagnoses(_records(spark, tables_dir, "referrals"), _disease_catalog(spark, tables_dir)), f"{out}/coded")
    unclear = coded.where("diagnosis IS NOT NULL AND disease_id IS NULL").groupBy("diagnosis")
    publish_table(unclear.agg(F.count(F.lit(1)).alias("letters"), F.min("referral_id").alias("first_referral_id")), f"{out}/review")
    return coded


def link_referrals_to_patients(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Link all letters to the last landed copies of the patient records, which are kept as a table."""
    letters, out = _records(spark, tables_dir, "referrals"), out_dir or new_dir(spark, "referral_links")
    # They are read several times, and finding them takes a shuffle of all records.
    people = stored(ops.last_landed_copies(_patients(spark, tables_dir)), f"{out}/people")
    return ops.link_referrals_to_patients(letters, people, _disease_catalog(spark, tables_dir), out)


# Estimates.


def approx_top_diseases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_top_diseases(_patients(spark, tables_dir))


def approx_distinct_countries_by_disease(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_distinct_countries_by_disease(_patients(spark, tables_dir))


def approx_age_quantiles_by_disease(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_age_quantiles_by_disease(_patients(spark, tables_dir))


def approx_bmi_median_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_bmi_median_by_segment(_patients(spark, tables_dir))


def approx_distinct_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_distinct_records(_records(spark, tables_dir))


def sampled_disease_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sampled_disease_shares(_patients(spark, tables_dir))


# Data quality.


def patient_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.patient_quality_profile(_records(spark, tables_dir))


def repeated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.repeated_records(_records(spark, tables_dir))


def landing_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.landing_file_summary(_records(spark, tables_dir))


def year_parser_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.year_parser_disagreement(_records(spark, tables_dir))


def disease_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.disease_name_variants(_patients(spark, tables_dir))


def lookup_weight_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.lookup_weight_totals(_groups(spark, tables_dir))


def lookup_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.lookup_key_duplicates(src.read_raw(spark, tables_dir, "disease_groups"))


def catalog_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.catalog_coverage(
        _patients(spark, tables_dir),
        _groups(spark, tables_dir),
        src.load_subgroup_catalog(src.read_raw(spark, tables_dir, "subgroup_catalog")),
        _disease_catalog(spark, tables_dir),
    )


# Jobs that publish tables.


def all_top_disease_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All eight top-disease reports, each published as a table under ``out_dir``.

    Without ``out_dir``, a run that was stopped goes on where it left off; after a finished run, or
    when the input files have changed, a new folder is filled. In a given ``out_dir``, reports
    already published are skipped, so pass a fresh folder to recompute.
    """
    patients, groups = _patients(spark, tables_dir), _groups(spark, tables_dir)
    out_dir = out_dir or unfinished_dir(spark, "top_disease_reports", tables_dir, patients, groups)
    return reports.run_top_disease_reports(patients, groups, out_dir)


def deduplicated_top_disease_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The same reports over each record's first landed copy, with the top disease and its cohort's size."""
    patients, groups = _patients(spark, tables_dir), _groups(spark, tables_dir)
    out_dir = out_dir or unfinished_dir(spark, "deduplicated_reports", tables_dir, patients, groups)
    return reports.run_deduplicated_reports(patients, groups, out_dir)


def export_top_disease_cohort(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The top disease's rows written partitioned by country (replacing earlier contents), read back.

    Without ``out_dir``, every run writes a new folder.
    """
    return reports.export_cohort(_patients(spark, tables_dir), out_dir or new_dir(spark, "top_disease_cohort"))


def patient_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write usable rows to the table ``patients`` and the others to ``quarantine``; list the latter."""
    out = out_dir or new_dir(spark, "patient_tables")
    reports.write_patient_tables(_records(spark, tables_dir), f"{out}/patients", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("record_id", "source_file", "reasons")


def weekly_outbreak_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the table of alerts, replacing an earlier one in ``out_dir``, and return it."""
    out = out_dir or new_dir(spark, "outbreak_alerts")
    replace_table(ops.weekly_outbreak_alerts(_patients(spark, tables_dir)), out)
    return spark.read.parquet(out)


def _as_the_daily_job(patients: DataFrame, merge) -> DataFrame:
    """Fill a new registry, or store of sketches, with all landed days but the last, then with the last day."""
    registry_dir = new_dir(patients.sparkSession, "patient_registry")
    last = patients.agg(F.max(utc_date("received_at"))).first()[0]
    merge(patients.where(utc_date("received_at") < F.lit(last)), registry_dir)
    return merge(patients, registry_dir)


def maintain_patient_registry(spark: SparkSession, tables_dir: str, registry_dir: str | None = None) -> DataFrame:
    """Merge the landed days that the registry lacks into it, and return it.

    Without ``registry_dir``, a new registry is filled: first with all days but the last, then with the
    last day, as the daily job would.
    """
    patients = _patients(spark, tables_dir)
    return registry.merge_landings(patients, registry_dir) if registry_dir else _as_the_daily_job(patients, registry.merge_landings)


def maintain_disease_counts(spark: SparkSession, tables_dir: str, registry_dir: str | None = None) -> DataFrame:
    """Merge the landed days that the registry lacks, and return what each day changed for each disease.

    Without ``registry_dir``, a new registry is filled, as by :func:`maintain_patient_registry`.
    """
    patients = _patients(spark, tables_dir)
    return registry.merge_disease_counts(patients, registry_dir) if registry_dir else _as_the_daily_job(patients, registry.merge_disease_counts)


def recent_distinct_records(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Bring the sketches of daily records up to date, and estimate each disease's distinct records of the latest
    week, 4 weeks, 13 weeks and 52 weeks from them.

    Without ``store_dir``, a new store is filled, as by :func:`maintain_patient_registry`.
    """
    patients = _patients(spark, tables_dir)
    merge = record_sketches.merge_sketches
    sketches = merge(patients, store_dir) if store_dir else _as_the_daily_job(patients, merge)
    return record_sketches.distinct_records(sketches, record_sketches.latest_ranges(sketches))


def release_anonymous_cohort(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the top disease's patients, each by the first landed copy, as the table ``release`` and return it."""
    out = out_dir or new_dir(spark, "anonymous_cohort")
    people = ops.first_landed_copies(_patients(spark, tables_dir))
    return stored(ops.release_anonymous_cohort(stored(ops.cohort(people), f"{out}/cohort"), f"{out}/steps"), f"{out}/release")

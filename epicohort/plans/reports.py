"""Report runs that write tables: the eight top-disease reports, the cohort export, quarantine.

``run_top_disease_reports`` is the batch entry point of the service. It resolves the top disease
once, writes that disease's cohort once as a table beside the reports (so the seven cohort
reports read a tenth of the data instead of rescanning all of it), and writes each report to its
own table. A failing report is recorded and the others go on; a rerun after a stop skips
the reports whose tables were already published, and no report table is ever left half written
(see :mod:`epicohort.sources.sinks`).
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicohort.operators import age, attribution, demographics, forecast, risk
from epicohort.operators.forecast import NoTrainingRowsError
from epicohort.operators.quality import first_landed_copies, flag_quarantine
from epicohort.operators.ranking import TOP_DISEASE, cohort, top_diseases
from epicohort.schema import LANDING_COLUMNS, PATIENT_COLUMN_NAMES, PATIENT_DDL
from epicohort.sources.extracts import empty_extracts, extract_records, read_extract_files, rejected_extracts
from epicohort.sources.loaders import load_disease_groups, load_patients, read_table
from epicohort.sources.sinks import path_exists, publish_table, replace_split, replace_table

log = logging.getLogger(__name__)

REPORT_NAMES = (
    "top_diseases",
    "top_disease_forecast",
    "top_disease_causes",
    "top_disease_age_gender",
    "top_disease_age_bands",
    "top_disease_demographics",
    "top_disease_risk_factors",
    "top_disease_high_risk",
)

# What the reports read of a patient: everything but how the record landed.
CLINICAL_COLUMNS = tuple(c for c in PATIENT_COLUMN_NAMES if c not in LANDING_COLUMNS)

OUTCOME_DDL = "report string, status string, rows_written bigint"

# Each cohort report as a function of (cohort rows, lookup rows, disease name).
CohortReport = Callable[[DataFrame, DataFrame, "str | None"], DataFrame]
COHORT_REPORTS: dict[str, CohortReport] = {
    "top_disease_forecast": lambda c, g, d: forecast.forecast_counts_random(c, d),
    "top_disease_causes": lambda c, g, d: attribution.top_disease_causes(c, g, d),
    "top_disease_age_gender": lambda c, g, d: age.top_disease_age_gender(c, d),
    "top_disease_age_bands": lambda c, g, d: age.top_disease_age_bands(c, d),
    "top_disease_demographics": lambda c, g, d: demographics.top_disease_demographics(c, d),
    "top_disease_risk_factors": lambda c, g, d: attribution.top_disease_risk_factors(c, g, d),
    "top_disease_high_risk": lambda c, g, d: risk.top_disease_high_risk(c, d),
    # Written beside the reports; it sums up the cohort and its forecast and has no outcome of its own.
    "top_disease_outlook": lambda c, g, d: forecast.top_disease_outlook(c, d),
}


def _table(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def _written_rows(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count()


def _fails_by_rule(err: Exception) -> bool:
    """Whether a report failed because its own rule forbids the data."""
    return isinstance(err, NoTrainingRowsError) or "USER_RAISED_EXCEPTION" in str(err)


def run_top_disease_reports(
    patients: DataFrame, groups: DataFrame, out_dir: str, parallelism: int = 4
) -> DataFrame:
    """Run all eight reports for one top disease; write each; return one outcome row per report.

    ``status`` is ``'failed'`` when a report's own rule makes it fail (an unreadable cohort birth
    year, no forecast training rows), else ``'ok'``; ``rows_written`` is the row count of the
    published table, NULL when failed. Up to ``parallelism`` reports run at once.
    """
    spark = patients.sparkSession
    patients = patients.select(*CLINICAL_COLUMNS)
    outcomes: list[tuple[str, str, int | None]] = []

    ranking_path = _table(out_dir, "top_diseases")
    if path_exists(spark, ranking_path):
        outcomes.append(("top_diseases", "ok", _written_rows(spark, ranking_path)))
    else:
        outcomes.append(("top_diseases", "ok", publish_table(top_diseases(patients), ranking_path)))
    # The disease is read back from the published ranking, so a rerun resolves the same one.
    first = spark.read.parquet(ranking_path).where(F.col("rank") == 1).select("disease").take(1)
    disease = first[0]["disease"] if first else None

    # Cut the lineage once: the cohort is published as a Parquet table beside the reports, so
    # every cohort report reads a tenth of the data, only the columns it needs, and a rerun
    # (or a retry after lost executors) starts from it instead of the source.
    cohort_path = _table(out_dir, "_cohort")
    if not path_exists(spark, cohort_path):
        publish_table(cohort(patients, disease), cohort_path)
    cohort_rows = spark.read.schema(patients.schema).parquet(cohort_path)

    def run(name: str) -> tuple[str, str, int | None]:
        path = _table(out_dir, name)
        if path_exists(spark, path):
            return name, "ok", _written_rows(spark, path)
        try:
            return name, "ok", publish_table(COHORT_REPORTS[name](cohort_rows, groups, disease), path)
        except Exception as err:
            if not _fails_by_rule(err):
                return name, "error", err
            log.warning("report %s failed: %s", name, str(err).splitlines()[0] if str(err) else err)
            return name, "failed", None

    # The cohort reports are independent Spark jobs over the same small table; submitting them
    # together keeps the cluster busy instead of waiting on each report's last tasks.
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        outcomes.extend(pool.map(run, COHORT_REPORTS))
    outcomes = [o for o in outcomes if o[0] in REPORT_NAMES or o[1] == "error"]
    for _, status, err in outcomes:
        if status == "error":  # not the report's fault: the other tables stay, and a rerun goes on from them
            raise err

    result = spark.createDataFrame(outcomes, OUTCOME_DDL)
    replace_table(result.coalesce(1), _table(out_dir, "_outcomes"))
    return result


def with_cohort(outcomes: DataFrame, out_dir: str) -> DataFrame:
    """The outcomes of a report run with its top ``disease`` and ``cohort_patients``, how many have it."""
    ranking = outcomes.sparkSession.read.parquet(_table(out_dir, "top_diseases")).where("rank = 1")
    n = F.when(F.col("disease").isNotNull(), F.col("patient_count"))
    top = ranking.select("disease", n.alias("cohort_patients"))
    return outcomes.join(F.broadcast(top), F.lit(True), "left").fillna(0, "cohort_patients")


def run_deduplicated_reports(patients: DataFrame, groups: DataFrame, out_dir: str) -> DataFrame:
    """The report run over each record's first landed copy, so re-sent extracts inflate no report.

    The first copies are written once, beside the reports, and a resumed run goes on from them.
    """
    path = _table(out_dir, "_first_copies")
    if not path_exists(patients.sparkSession, path):
        publish_table(first_landed_copies(patients).select(*CLINICAL_COLUMNS), path)
    firsts = patients.sparkSession.read.schema(patients.select(*CLINICAL_COLUMNS).schema).parquet(path)
    return with_cohort(run_top_disease_reports(firsts, groups, out_dir), out_dir)


def run_csv_reports(spark: SparkSession, extracts_dir: str, groups_csv: str, out_dir: str) -> DataFrame:
    """The report run from CSV files alone: a folder of patient extracts and the disease-group lookup.

    Extracts that lack required columns are left out and listed in the table ``_rejected_files``.
    The patients of the others are written once, beside the reports.
    """
    files = read_extract_files(spark, extracts_dir)
    rejected, loaded = _table(out_dir, "_rejected_files"), _table(out_dir, "_patients")
    if not path_exists(spark, rejected):
        publish_table(rejected_extracts(files, extracts_dir).unionByName(empty_extracts(spark, extracts_dir)), rejected)
    if not path_exists(spark, loaded):
        publish_table(load_patients(extract_records(files, extracts_dir)), loaded)
    patients = spark.read.schema(PATIENT_DDL).parquet(loaded)
    groups = load_disease_groups(read_table(spark, groups_csv, "csv", multi_line=True))
    return with_cohort(run_top_disease_reports(patients, groups, out_dir), out_dir)


def export_cohort(patients: DataFrame, out_path: str, disease=TOP_DISEASE) -> DataFrame:
    """Write the cohort partitioned by country (replacing earlier contents); read it back.

    ``disease`` defaults to the most frequent one. The folders are named ``by_country=_<country>``, and
    ``country`` itself stays in the files, so an empty country and a missing one remain different.
    """
    rows = cohort(patients, disease)
    # Few files per country, and a country with a third of the rows is split over several tasks.
    parted = rows.withColumn("by_country", F.concat(F.lit("_"), "country")).hint("rebalance", "by_country")
    replace_table(parted, out_path, partition_by=["by_country"])
    return patients.sparkSession.read.schema(PATIENT_DDL).parquet(out_path).select(*rows.columns)


def write_patient_tables(records: DataFrame, typed_path: str, quarantine_path: str) -> None:
    """Write usable rows to the typed patient table and the rest, with reasons, to quarantine.

    The records are read once, so both tables have the same columns: the typed ones, the source text of the
    two that are read as numbers, and ``reasons``. The last three are NULL in the patient table.
    """
    replace_split(flag_quarantine(records), "usable", typed_path, quarantine_path)

"""Cause and risk-factor attribution: published subgroup weights against observed shares.

Attribution starts from the lookup: every lookup row gives output, repeats included. The observed
share is computed on the patient side *before* the join, over all of a disease's rows, so
patients in subgroups the lookup does not list stay in the denominator and shares may sum below
100. A lookup subgroup with no patients gets a NULL share, not 0. Weights are not normalised.

Patients are aggregated to (disease, subgroup[, smoking status]) counts before they meet the
lookup, so the join only ever sees aggregated rows; Spark chooses the join strategy from their
measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicohort.functions.shares import share_pct
from epicohort.operators.ranking import TOP_DISEASE, cohort, restrict_to_disease


def _observed_shares(patients: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows per (disease, ``keys``) and their share of the disease's rows."""
    counts = patients.groupBy("disease", *keys).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("disease", *keys, share_pct("n", "disease").alias("actual_contribution_pct"))


def cause_attribution_by_disease(patients: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per lookup row: weight * 100 against the subgroup's share of its disease.

    Columns: ``disease``, ``subgroup_id``, ``cause_description``, ``estimated_contribution_pct``,
    ``actual_contribution_pct`` (NULL when no patient has that disease and subgroup).
    """
    shares = _observed_shares(patients, ("subgroup_id",))
    joined = groups.join(shares, on=["disease", "subgroup_id"], how="left")
    return joined.select(
        "disease",
        "subgroup_id",
        "cause_description",
        (F.col("weight") * F.lit(100.0)).alias("estimated_contribution_pct"),
        "actual_contribution_pct",
    )


def risk_factor_attribution_by_disease(patients: DataFrame, groups: DataFrame) -> DataFrame:
    """Each lookup row repeated per smoking status found among its disease and subgroup.

    ``actual_contribution_pct`` is that (subgroup, smoking status) share of the disease's rows;
    ``estimated_contribution_pct`` (weight * 100) is repeated on every row and must not be
    summed. A lookup row without patients gives one row with NULL status and NULL share.
    """
    shares = _observed_shares(patients, ("subgroup_id", "smoking_status"))
    joined = groups.join(shares, on=["disease", "subgroup_id"], how="left")
    return joined.select(
        "disease",
        "subgroup_id",
        "risk_factor",
        "smoking_status",
        (F.col("weight") * F.lit(100.0)).alias("estimated_contribution_pct"),
        "actual_contribution_pct",
    )


def top_disease_causes(patients: DataFrame, groups: DataFrame, disease=TOP_DISEASE) -> DataFrame:
    """Cause attribution for the cohort's disease, from its lookup rows only."""
    rows = cause_attribution_by_disease(
        cohort(patients, disease), restrict_to_disease(groups, patients, disease)
    )
    return rows.drop("disease").orderBy(
        F.col("actual_contribution_pct").desc_nulls_last(), F.col("subgroup_id").asc_nulls_last()
    )


def top_disease_risk_factors(patients: DataFrame, groups: DataFrame, disease=TOP_DISEASE) -> DataFrame:
    """Risk-factor attribution for the cohort's disease, from its lookup rows only."""
    rows = risk_factor_attribution_by_disease(
        cohort(patients, disease), restrict_to_disease(groups, patients, disease)
    )
    return rows.drop("disease").orderBy(
        F.col("actual_contribution_pct").desc_nulls_last(),
        F.col("subgroup_id").asc_nulls_last(),
        F.col("smoking_status").asc_nulls_last(),
    )


def unmatched_cohort_subgroups(patients: DataFrame, groups: DataFrame) -> DataFrame:
    """Patient (disease, subgroup) pairs with no lookup row, and their share of the disease.

    NULL-disease rows are ignored; a NULL subgroup never matches the lookup and is listed. These
    patients still count in every attribution denominator.
    """
    named = patients.where(F.col("disease").isNotNull())
    counts = named.groupBy("disease", "subgroup_id").agg(F.count(F.lit(1)).alias("patient_count"))
    shares = counts.withColumn("share_pct", share_pct("patient_count", "disease"))
    listed = groups.select("disease", "subgroup_id")
    return shares.join(listed, on=["disease", "subgroup_id"], how="left_anti")

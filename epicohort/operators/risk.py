"""High-risk patients: smokers with a high BMI and at least one comorbidity.

High risk means ``bmi > bmi_above`` (strict; NaN compares above every number), ``smoking_status``
exactly ``smoker`` (case and spaces matter) and ``comorbidity >= min_comorbidity``. A NULL in any
of the three excludes the row. Birth dates play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epicohort.functions.shares import pct_of
from epicohort.operators.ranking import TOP_DISEASE, cohort

SEGMENT_KEYS = ("region", "income_level", "gender")


def high_risk(bmi_above: float = 30.0, smoker: str = "Yes", min_comorbidity: int = 1) -> Column:
    """Predicate for a high-risk row; NULL (hence false in a filter) when a field is NULL."""
    return (
        (F.col("bmi") > F.lit(float(bmi_above)))
        & (F.col("smoking_status") == F.lit(smoker))
        & (F.col("comorbidity") >= F.lit(min_comorbidity))
    )


def _segments(patients: DataFrame, by: tuple[str, ...], **criteria) -> DataFrame:
    return (
        patients.where(high_risk(**criteria))
        .groupBy(*by, *SEGMENT_KEYS)
        .agg(
            F.count(F.lit(1)).alias("high_risk_count"),
            F.avg("bmi").alias("avg_bmi"),
            F.avg("comorbidity").alias("avg_comorbidity"),
        )
    )


def high_risk_segments_by_disease(patients: DataFrame, **criteria) -> DataFrame:
    """High-risk rows per (disease, region, income level, gender), with mean BMI and comorbidity."""
    return _segments(patients, ("disease",), **criteria)


def top_disease_high_risk(patients: DataFrame, disease=TOP_DISEASE, **criteria) -> DataFrame:
    """High-risk cohort rows per (region, income level, gender), with their means."""
    return _segments(cohort(patients, disease), (), **criteria).orderBy(
        F.col("high_risk_count").desc(), *[F.col(k).asc_nulls_last() for k in SEGMENT_KEYS]
    )


def high_risk_share_by_disease(patients: DataFrame, **criteria) -> DataFrame:
    """Per disease: all rows N, high-risk rows, and their percentage of N."""
    counts = patients.groupBy("disease").agg(
        F.count(F.lit(1)).alias("total_patients"),
        F.count_if(F.coalesce(high_risk(**criteria), F.lit(False))).alias("high_risk_count"),
    )
    return counts.withColumn("high_risk_pct", pct_of(F.col("high_risk_count"), F.col("total_patients")))

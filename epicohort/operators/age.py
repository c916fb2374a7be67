"""Age of each patient and the age reports.

Age is ``as_of_year`` minus the year before the first '-' of the birth-date text; month and day
are ignored and no clock is read, so results repeat. A year that is not an integer gives NULL,
or, in the top-disease reports, fails the job, because a cohort with unreadable birth dates
cannot be broken down by age. Bad dates outside the cohort never matter: the check runs after
the cohort filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epicohort.functions.casts import DEFAULT_AGE_EDGES, age_band, age_band_lower_edge, age_from_birth_date
from epicohort.functions.shares import share_pct
from epicohort.operators.ranking import TOP_DISEASE, cohort


def age_column(as_of_year: int = 2025, on_invalid: str = "null") -> Column:
    """Age from ``birth_date``; ``on_invalid='error'`` fails the query on an unreadable year."""
    age = age_from_birth_date("birth_date", as_of_year)
    if on_invalid == "error":
        msg = F.concat(
            F.lit("invalid birth year in cohort: birth_date="),
            F.coalesce(F.col("birth_date"), F.lit("NULL")),
        )
        return F.when(age.isNull(), F.raise_error(msg).cast("int")).otherwise(age)
    if on_invalid != "null":
        raise ValueError("on_invalid must be 'null' or 'error'")
    return age


def with_age(patients: DataFrame, as_of_year: int = 2025, on_invalid: str = "null") -> DataFrame:
    """The input rows with an ``age`` int column added."""
    return patients.withColumn("age", age_column(as_of_year, on_invalid))


def patient_age(patients: DataFrame, as_of_year: int = 2025) -> DataFrame:
    """``record_id``, ``birth_date`` and ``age`` for every patient row; NULL age when unreadable."""
    return patients.select("record_id", "birth_date", age_column(as_of_year).alias("age"))


def patient_age_band(
    patients: DataFrame, as_of_year: int = 2025, edges: tuple[int, ...] = DEFAULT_AGE_EDGES
) -> DataFrame:
    """``record_id``, ``age`` and ``age_group`` (``0-19`` ... ``80+``, NULL for a NULL age)."""
    aged = patients.select("record_id", age_column(as_of_year).alias("age"))
    return aged.withColumn("age_group", age_band("age", edges))


def age_gender_by_disease(patients: DataFrame, as_of_year: int = 2025) -> DataFrame:
    """Rows per (disease, gender, age); every key may be NULL, and bad dates never fail."""
    aged = patients.select("disease", "gender", age_column(as_of_year).alias("age"))
    return aged.groupBy("disease", "gender", "age").agg(F.count(F.lit(1)).alias("count"))


def age_bands_by_disease(
    patients: DataFrame, as_of_year: int = 2025, edges: tuple[int, ...] = DEFAULT_AGE_EDGES
) -> DataFrame:
    """Rows per (disease, age band) and the band's share of that disease's rows.

    The share is of the disease's patients (a NULL band included), not a rate in the population
    of that age. Columns: ``disease``, ``age_group``, ``disease_count``, ``prevalence_percentage``.
    """
    banded = patients.select("disease", age_band(age_column(as_of_year), edges).alias("age_group"))
    counts = banded.groupBy("disease", "age_group").agg(F.count(F.lit(1)).alias("disease_count"))
    return counts.withColumn("prevalence_percentage", share_pct("disease_count", "disease"))


def top_disease_age_gender(
    patients: DataFrame, disease=TOP_DISEASE, as_of_year: int = 2025, on_invalid: str = "error"
) -> DataFrame:
    """Cohort rows per (gender, age); fails if any cohort row has an unreadable birth year.

    ``on_invalid='null'`` keeps such rows under a NULL age instead.
    """
    aged = cohort(patients, disease).select("gender", age_column(as_of_year, on_invalid).alias("age"))
    counts = aged.groupBy("gender", "age").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("age").asc_nulls_last(), F.col("gender").asc_nulls_last())


def top_disease_age_bands(
    patients: DataFrame,
    disease=TOP_DISEASE,
    as_of_year: int = 2025,
    edges: tuple[int, ...] = DEFAULT_AGE_EDGES,
    on_invalid: str = "error",
) -> DataFrame:
    """Cohort rows and their share in each non-empty age band; fails on an unreadable year.

    "Prevalence" here is a band's share of the cohort, not a population rate. With
    ``on_invalid='null'`` rows with an unreadable year form a NULL band instead.
    """
    age = age_column(as_of_year, on_invalid)
    banded = cohort(patients, disease).select("disease", age_band(age, edges).alias("age_group"))
    counts = banded.groupBy("disease", "age_group").agg(F.count(F.lit(1)).alias("disease_count"))
    shares = counts.withColumn("prevalence_percentage", share_pct("disease_count", "disease"))
    return shares.select("age_group", "disease_count", "prevalence_percentage").orderBy(
        age_band_lower_edge("age_group").asc_nulls_last()
    )

"""Demographic breakdowns: counts and shares per country, region, income level and gender.

All four breakdowns come from one scan and one aggregation: each row is unpivoted into one
(dimension, value) pair per dimension, then counted. Partial aggregation runs before the shuffle,
so only (group, dimension, value) counts cross the network, and a value held by a third of all
rows costs no more than any other. Values compare exactly; NULL is a value of its own, which the
unpivot keeps distinct from every text (no ``coalesce``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicohort.functions.shares import share_pct
from epicohort.operators.ranking import TOP_DISEASE, cohort
from epicohort.schema import DEMOGRAPHIC_DIMENSIONS


def breakdown(
    patients: DataFrame,
    dimensions: Sequence[str] = DEMOGRAPHIC_DIMENSIONS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Rows per (``by`` keys, dimension, value) with the share within (``by``, dimension).

    Columns: the ``by`` keys, ``dimension``, ``value``, ``patient_count`` bigint and
    ``percentage`` double. Within each (``by``, dimension) the counts sum to the group's rows.
    """
    pairs = F.inline(
        F.array(
            *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions]
        )
    )
    counts = (
        patients.select(*by, pairs)
        .groupBy(*by, "dimension", "value")
        .agg(F.count(F.lit(1)).alias("patient_count"))
    )
    return counts.withColumn("percentage", share_pct("patient_count", *by, "dimension"))


def population_demographics(patients: DataFrame) -> DataFrame:
    """All patient rows broken down by the four dimensions, shares of all rows."""
    return breakdown(patients)


def demographics_by_disease(patients: DataFrame) -> DataFrame:
    """Every disease's rows broken down by the four dimensions, shares of the disease's rows."""
    return breakdown(patients, by=("disease",))


def top_disease_demographics(
    patients: DataFrame, disease=TOP_DISEASE, dimensions: Sequence[str] = DEMOGRAPHIC_DIMENSIONS
) -> DataFrame:
    """The cohort broken down by each of ``dimensions`` (default: the four) in one table.

    Columns: ``dimension``, ``value``, ``patient_count``, ``percentage`` (share of the cohort).
    """
    rows = breakdown(cohort(patients, disease), dimensions, by=("disease",))
    return rows.select("dimension", "value", "patient_count", "percentage").orderBy(
        "dimension", F.col("patient_count").desc(), F.col("value").asc_nulls_last()
    )


def cohort_dimension(patients: DataFrame, dimension: str, disease=TOP_DISEASE) -> DataFrame:
    """One breakdown of the cohort: ``dimension`` value, ``patient_count``, ``percentage``."""
    counts = (
        cohort(patients, disease)
        .groupBy("disease", dimension)
        .agg(F.count(F.lit(1)).alias("patient_count"))
        .withColumn("percentage", share_pct("patient_count", "disease"))
    )
    return counts.select(dimension, "patient_count", "percentage").orderBy(
        F.col("patient_count").desc(), F.col(dimension).asc_nulls_last()
    )


def demographics_by_country(patients: DataFrame, disease=TOP_DISEASE) -> DataFrame:
    """Cohort rows and share per country."""
    return cohort_dimension(patients, "country", disease)


def demographics_by_region(patients: DataFrame, disease=TOP_DISEASE) -> DataFrame:
    """Cohort rows and share per region."""
    return cohort_dimension(patients, "region", disease)


def demographics_by_income(patients: DataFrame, disease=TOP_DISEASE) -> DataFrame:
    """Cohort rows and share per income level."""
    return cohort_dimension(patients, "income_level", disease)


def demographics_by_gender(patients: DataFrame, disease=TOP_DISEASE) -> DataFrame:
    """Cohort rows and share per gender."""
    return cohort_dimension(patients, "gender", disease)

"""Disease ranking and cohort selection.

The cohort is the set of patient rows with one disease, by default the most frequent one. The top
disease is never pulled to the driver here: it stays a one-row DataFrame (a top-1 of an aggregate,
so its size is bounded by construction) that is broadcast into a semi join. A caller that already
knows the disease passes it by name, which turns the semi join into a literal filter that reaches
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epicohort.functions.shares import with_share_of_all


class _TopDisease:
    """Marker for "the most frequent disease", resolved lazily from the data."""

    def __repr__(self) -> str:
        return "TOP_DISEASE"


TOP_DISEASE = _TopDisease()


def is_top_disease(disease) -> bool:
    """True when ``disease`` asks for the most frequent disease rather than naming one."""
    return isinstance(disease, _TopDisease)


def _rank_order(count_col: str, key: str) -> list[Column]:
    """Count descending, then the key ascending with NULL last: the tie rule of every ranking."""
    return [F.col(count_col).desc(), F.col(key).asc_nulls_last()]


def disease_counts(patients: DataFrame) -> DataFrame:
    """Rows per disease (exact text, NULL its own row) and the share of all rows.

    Columns: ``disease``, ``patient_count`` bigint, ``share_pct`` double.
    """
    counts = patients.groupBy("disease").agg(F.count(F.lit(1)).alias("patient_count"))
    return with_share_of_all(counts, "patient_count", "share_pct")


def top_diseases(patients: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` diseases with the most rows, ranked 1 to ``k``.

    Rows are counted, not patients, and nothing is deduplicated. Ties go to the smaller name,
    NULL last. Planned as a partial/final count and a bounded top-k (``TakeOrderedAndProject``),
    so no task ever sorts all diseases. Columns: ``rank`` int, ``disease``, ``patient_count``.
    """
    counts = patients.groupBy("disease").agg(F.count(F.lit(1)).alias("patient_count"))
    return rank_counts(counts, k)


def rank_counts(counts: DataFrame, k: int = 10, count_col: str = "patient_count") -> DataFrame:
    """Rank already-counted diseases: the ``k`` largest, ties to the smaller name, NULL last."""
    order = _rank_order(count_col, "disease")
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "disease", count_col)


def top_diseases_within(patients: DataFrame, group_col: str, k: int = 10) -> DataFrame:
    """Top ``k`` diseases inside each value of ``group_col`` (NULL a value of its own).

    The count is aggregated first, so the ranking window sees one row per (group, disease).
    Columns: ``group_col``, ``rank`` int, ``disease``, ``patient_count``.
    """
    counts = patients.groupBy(group_col, "disease").agg(F.count(F.lit(1)).alias("patient_count"))
    w = Window.partitionBy(group_col).orderBy(*_rank_order("patient_count", "disease"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(group_col, "rank", "disease", "patient_count")


def top_disease_counted(patients: DataFrame) -> DataFrame:
    """The most frequent disease with its row count; one row, or none without patients."""
    counts = patients.groupBy("disease").agg(F.count(F.lit(1)).alias("patient_count"))
    return counts.orderBy(*_rank_order("patient_count", "disease")).limit(1)


def top_disease(patients: DataFrame) -> DataFrame:
    """The single most frequent disease as a one-row DataFrame (column ``disease``)."""
    return top_disease_counted(patients).select("disease")


def restrict_to_disease(df: DataFrame, patients: DataFrame, disease=TOP_DISEASE) -> DataFrame:
    """Rows of ``df`` whose ``disease`` equals the chosen disease exactly.

    ``TOP_DISEASE`` resolves the most frequent disease of ``patients`` inside the plan (a broadcast
    semi join on a one-row side); a string filters by that name; ``None`` selects nothing, since
    NULL equals no disease.
    """
    if is_top_disease(disease):
        return df.join(F.broadcast(top_disease(patients)), on="disease", how="left_semi").select(*df.columns)
    if disease is None:
        return df.where(F.lit(False))
    return df.where(F.col("disease") == F.lit(disease))


def cohort(patients: DataFrame, disease=TOP_DISEASE) -> DataFrame:
    """Patient rows with the chosen disease (by default the most frequent), repeats included.

    Empty when that disease is NULL or there are no patients. All patient columns pass through.
    """
    return restrict_to_disease(patients, patients, disease)


def cohort_size(patients: DataFrame, disease=TOP_DISEASE) -> DataFrame:
    """One row: ``disease`` and ``total_patients``, the cohort's row count N.

    N is the denominator of every cohort share. For the top disease it is read off the same
    aggregate that picks the disease, so it costs one scan; a NULL top disease has N = 0.
    With no patients there is no row.
    """
    if is_top_disease(disease):
        top = top_disease_counted(patients)
        n = F.when(F.col("disease").isNull(), F.lit(0)).otherwise(F.col("patient_count"))
        return top.select("disease", n.cast("bigint").alias("total_patients"))
    n = cohort(patients, disease).agg(F.count(F.lit(1)).alias("total_patients"))
    return n.select(F.lit(disease).cast("string").alias("disease"), "total_patients")


def deduplicated_top_diseases(patients: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` diseases with the most distinct records, each record counted once.

    A record's disease is read from its first landed copy, so re-sent and repeated extracts do
    not inflate the ranking. Columns: ``rank``, ``disease``, ``patient_count``.
    """
    from epicohort.operators.quality import first_landed_copies

    # These columns decide which copy is the first as far as the disease goes.
    needed = patients.select("record_id", "received_at", "source_file", "birth_date", "gender", "disease")
    counts = first_landed_copies(needed).groupBy("disease").agg(F.count(F.lit(1)).alias("patient_count"))
    return rank_counts(counts, k)


def monthly_recorded_counts_by_disease(patients: DataFrame) -> DataFrame:
    """Rows per disease and UTC recording month, with the change from the calendar month before.

    A month without rows for the disease counts as 0 when it is the month before; months are
    not filled otherwise. Months are compared after counting, so the patients are read once. Columns: ``disease``, ``recorded_month`` (first day), ``patient_count``,
    ``previous_month_count``, ``change``.
    """
    from epicohort.functions.casts import utc_date

    month = F.trunc(utc_date("recorded_at"), "month").alias("recorded_month")
    counts = patients.groupBy("disease", month).agg(F.count(F.lit(1)).alias("patient_count"))
    by_month = Window.partitionBy("disease").orderBy("recorded_month")
    adjacent = F.lag("recorded_month").over(by_month) == F.add_months("recorded_month", -1)
    previous = F.coalesce(F.when(adjacent, F.lag("patient_count").over(by_month)), F.lit(0)).cast("bigint")
    return counts.select(
        "disease",
        "recorded_month",
        "patient_count",
        previous.alias("previous_month_count"),
        (F.col("patient_count") - previous).alias("change"),
    )


"""Data-quality reports over the raw landed records and the lookup tables.

These read the untyped source columns, because what they report is how the text fails to type.
Wide profiles are unpivoted to (column, value) pairs and counted in two aggregation levels rather
than with one ``COUNT(DISTINCT)`` per column, which would replicate every row once per column
before the shuffle.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from epicohort.functions.casts import age_year, lenient_double, lenient_int, series_year, strip_ws
from epicohort.schema import LANDING_COLUMNS, PATIENT_SOURCE_COLUMNS
from epicohort.sources.loaders import load_patients

# The clinical source columns plus recorded_at: what two copies of a record must agree on.
RECORD_CONTENT_COLUMNS = (*PATIENT_SOURCE_COLUMNS, "recorded_at")


def _blank(c: Column) -> Column:
    return c.isNotNull() & (strip_ws(c) == "")


def _invalid(column: str, value: Column) -> Column:
    """Non-blank text that the typed load (or the age year) cannot read."""
    if column == "bmi":
        bad = lenient_double(value).isNull()
    elif column == "comorbidity":
        bad = lenient_int(value).isNull()
    elif column == "patient_birth_date":
        bad = age_year(value).isNull()
    else:
        return F.lit(False)
    return value.isNotNull() & ~_blank(value) & bad


def patient_quality_profile(records: DataFrame, columns: tuple[str, ...] = PATIENT_SOURCE_COLUMNS) -> DataFrame:
    """Per source column: rows, NULLs, blanks, unreadable values and distinct exact texts.

    Level one counts rows per (column, value) with map-side combining, so a hot value is one
    row per task after the partial aggregate; level two folds those into one row per column.
    """
    pairs = F.inline(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    )
    per_value = records.select(pairs).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # Every column has its row, also when the table has none.
    named = F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name")
    none = records.sparkSession.range(1).select(named, F.lit(None).cast("string").alias("value"), F.lit(0).cast("bigint").alias("n"))
    per_value = per_value.unionByName(none)
    value = F.col("value")
    flags = []
    for c in columns:
        flags.append(F.when(F.col("column_name") == c, _invalid(c, value)))
    invalid = F.coalesce(*flags, F.lit(False))
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("total_rows"),
        F.sum(F.when(value.isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_rows"),
        F.sum(F.when(_blank(value), F.col("n")).otherwise(0)).cast("bigint").alias("blank_rows"),
        F.sum(F.when(invalid, F.col("n")).otherwise(0)).cast("bigint").alias("invalid_rows"),
        F.count(value).cast("bigint").alias("distinct_values"),
    )


QUARANTINE_REASONS = ("bad_birth_year", "bad_bmi", "bad_comorbidity", "missing_disease")


def _quarantine_checks() -> list[tuple[str, Column]]:
    return [
        ("bad_birth_year", age_year("patient_birth_date").isNull()),
        ("bad_bmi", F.col("bmi").isNotNull() & lenient_double("bmi").isNull()),
        ("bad_comorbidity", F.col("comorbidity").isNotNull() & lenient_int("comorbidity").isNull()),
        ("missing_disease", F.col("disease_name").isNull()),
    ]


def quarantine_reasons(records: DataFrame) -> Column:
    """Ordered list of reason codes for a raw record; empty when the row is usable."""
    # Joining the matching codes skips the others; splitting gives the list back. Both stay in
    # generated code, unlike a lambda filter over an array.
    joined = F.concat_ws(",", *[F.when(test, F.lit(code)) for code, test in _quarantine_checks()])
    return F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, ","))


def needs_quarantine() -> Column:
    """Whether a raw record has at least one quarantine reason (cheaper than building the list)."""
    flag = F.lit(False)
    for _, test in _quarantine_checks():
        flag = flag | test
    return flag


def patient_quarantine(records: DataFrame) -> DataFrame:
    """Raw rows that cannot be typed or used, with ``record_id``, ``source_file`` and ``reasons``."""
    flagged = records.where(needs_quarantine())
    return flagged.select("record_id", "source_file", quarantine_reasons(flagged).alias("reasons"))


def flag_quarantine(records: DataFrame) -> DataFrame:
    """Every record typed as by :func:`load_patients`, and whether it is ``usable``.

    Records that aren't have their ``reasons`` and what ``bmi`` and ``comorbidity`` were, as ``bmi_text`` and
    ``comorbidity_text``; for usable ones the three are NULL.
    """
    extra = {"bmi_text": F.col("bmi").cast("string"), "comorbidity_text": F.col("comorbidity").cast("string"), "reasons": quarantine_reasons(records)}
    flagged = records.withColumns({name: F.when(needs_quarantine(), value) for name, value in extra.items()})
    kept = [c for c in flagged.columns if c in (*PATIENT_SOURCE_COLUMNS, *LANDING_COLUMNS, *extra)]
    return load_patients(flagged.select(*kept), keep_extra=True).withColumn("usable", F.col("reasons").isNull())


def repeated_records(records: DataFrame) -> DataFrame:
    """Record ids landed more than once: rows, files, arrival span, and whether copies agree.

    Most ids land once, so the repeated ids are found first from the id column alone; only
    their rows are then aggregated with distinct counts. The semi join lets Spark broadcast the
    repeated ids when they are small and otherwise plan a shuffle join (with adaptive skew
    handling), instead of shuffling every full row into a distinct aggregation.
    """
    repeated_ids = (
        records.groupBy("record_id").agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
    )
    rows = records.join(repeated_ids.select("record_id"), on="record_id", how="left_semi")
    content = F.struct(*[F.col(c) for c in RECORD_CONTENT_COLUMNS])
    return rows.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("source_file").alias("file_count"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        (F.count_distinct(content) == 1).alias("identical"),
    )


FIRST_COPY_ORDER = ("received_at", "source_file")


def _one_copy(patients: DataFrame, pick) -> DataFrame:
    """The copy of each record that ``pick`` takes by the order of :func:`first_landed_copies`.

    Rows are shuffled before they are sorted by id, so a task sorts its share of the records, not all rows of the
    files it reads.
    """
    rest = [c for c in patients.columns if c != "record_id" and c not in FIRST_COPY_ORDER]
    row = F.struct(*[F.col(c) for c in (*FIRST_COPY_ORDER, *rest)])
    return patients.repartition("record_id").groupBy("record_id").agg(pick(row).alias("row")).select("record_id", "row.*").select(*patients.columns)


def first_landed_copies(patients: DataFrame, keep_unnumbered: bool = False) -> DataFrame:
    """One typed row per ``record_id``: its first landed copy (least ``received_at``, then
    ``source_file``); exact copies count as one.

    Copies that tie on both but differ elsewhere are ordered by the remaining columns in table
    order (NULL first), so the choice never depends on the input layout. Rows without an id count as
    copies of one record, or all stay with ``keep_unnumbered``.
    """
    if not keep_unnumbered:
        return _one_copy(patients, F.min)
    numbered = F.col("record_id").isNotNull()
    return _one_copy(patients.where(numbered), F.min).unionByName(patients.where(~numbered))


def last_landed_copies(patients: DataFrame) -> DataFrame:
    """One typed row per ``record_id``: its last landed copy, by the order of :func:`first_landed_copies`."""
    return _one_copy(patients, F.max)


def landing_file_summary(records: DataFrame) -> DataFrame:
    """One row per landed file: rows, distinct records, time spans and ids also seen elsewhere.

    Level one aggregates (record, file) pairs, collapsing exact copies map-side; a window over
    each record's files counts where it landed; level two folds the pairs into one row per file.
    """
    pairs = records.groupBy("record_id", "source_file").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("recorded_at").alias("r0"),
        F.max("recorded_at").alias("r1"),
        F.min("received_at").alias("v0"),
        F.max("received_at").alias("v1"),
    )
    pairs = pairs.withColumn("files_for_record", F.count(F.lit(1)).over(Window.partitionBy("record_id")))
    return pairs.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.min("r0").alias("first_recorded_at"),
        F.max("r1").alias("last_recorded_at"),
        F.min("v0").alias("first_received_at"),
        F.max("v1").alias("last_received_at"),
        F.count_if(F.col("files_for_record") > 1).alias("repeated_elsewhere"),
    )


def year_parser_disagreement(records: DataFrame) -> DataFrame:
    """Raw rows where the series year and the age year read different years from the birth date.

    Kept when exactly one of the two is NULL or both are set and differ; rows where both are
    NULL are left out.
    """
    rows = records.select(
        "record_id",
        "patient_birth_date",
        series_year("patient_birth_date").alias("series_year"),
        age_year("patient_birth_date").alias("age_year"),
    )
    s, a = F.col("series_year"), F.col("age_year")
    differ = (s.isNull() & a.isNotNull()) | (s.isNotNull() & a.isNull()) | (s != a.cast("double"))
    return rows.where(differ)


@F.pandas_udf(StringType())
def normalised_name(names: pd.Series) -> pd.Series:
    """Unicode NFC form, stripped of surrounding white space, lower-cased."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def disease_name_variants(patients: DataFrame) -> DataFrame:
    """Exact disease names that collide once case, surrounding space and Unicode form are ignored.

    Names are counted first, so the normalising UDF runs once per distinct name, not per row.
    The job reports only; it changes no name.
    """
    names = (
        patients.where(F.col("disease").isNotNull())
        .groupBy("disease")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("normalised_name", normalised_name("disease"))
    )
    spread = F.count(F.lit(1)).over(Window.partitionBy("normalised_name"))
    return (
        names.withColumn("names_sharing", spread)
        .where(F.col("names_sharing") >= 2)
        .select("normalised_name", F.col("disease").alias("disease_name"), "row_count")
    )


def normalised_disease_counts(patients: DataFrame) -> DataFrame:
    """Rows per normalised disease name (NFC, stripped, lower case), name variants folded together.

    NULL names form their own row. Columns: ``normalised_name``, ``name_variants`` (distinct
    exact names folded into it), ``patient_count``. Counting happens on exact names first, so the
    normalising UDF runs once per distinct name.
    """
    names = patients.groupBy("disease").agg(F.count(F.lit(1)).alias("n"))
    folded = names.withColumn("normalised_name", normalised_name("disease"))
    return folded.groupBy("normalised_name").agg(
        F.count("disease").alias("name_variants"),
        F.sum("n").cast("bigint").alias("patient_count"),
    )


def lookup_weight_totals(groups: DataFrame) -> DataFrame:
    """Per lookup disease: rows, NULL weights, the sum of weights, and distinct subgroups."""
    return groups.groupBy("disease").agg(
        F.count(F.lit(1)).alias("lookup_rows"),
        F.count_if(F.col("weight").isNull()).alias("null_weights"),
        F.sum("weight").alias("weight_total"),
        F.count_distinct("subgroup_id").alias("subgroups"),
    )


def lookup_key_duplicates(raw_groups: DataFrame) -> DataFrame:
    """(disease_name, subgroup_id) pairs with more than one lookup row, on the raw text."""
    everything = F.struct(*[F.col(c) for c in raw_groups.columns])
    return (
        raw_groups.groupBy("disease_name", "subgroup_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("weight").alias("distinct_weights"),
            (F.count_distinct(everything) == 1).alias("exact_copies"),
        )
        .where(F.col("row_count") > 1)
    )


def _value_counts(df: DataFrame, column: str, name: str) -> DataFrame:
    return df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias(name))


def catalog_coverage(
    patients: DataFrame, groups: DataFrame, subgroup_catalog: DataFrame, disease_catalog: DataFrame
) -> DataFrame:
    """Subgroup codes and disease names in use that the catalogues lack, with row counts.

    ``patients`` and ``groups`` are the typed tables (``disease`` column); the catalogues are the
    typed catalogue tables. Exact text comparison throughout.
    """

    def missing(kind: str, column: str, catalog: DataFrame, catalog_column: str) -> DataFrame:
        used = _value_counts(patients, column, "patient_rows").join(
            _value_counts(groups, column, "lookup_rows"), on="value", how="full"
        )
        known = catalog.where(F.col(catalog_column).isNotNull()).select(F.col(catalog_column).alias("value"))
        return used.join(known, on="value", how="left_anti").select(
            F.lit(kind).alias("kind"),
            "value",
            F.coalesce("patient_rows", F.lit(0)).cast("bigint").alias("patient_rows"),
            F.coalesce("lookup_rows", F.lit(0)).cast("bigint").alias("lookup_rows"),
        )

    return missing("subgroup", "subgroup_id", subgroup_catalog, "subgroup_id").unionByName(
        missing("disease", "disease", disease_catalog, "disease_name")
    )

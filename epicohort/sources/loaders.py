"""Readers and typed loaders for the patient extracts, the disease-group lookup and catalogues.

Loaders bind columns by header name, never by position, so reordered or extra source columns do
not change the result, and a missing required column fails the job before any data is read.
Every cast is lenient and explicit (see :mod:`epicohort.functions.casts`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from epicohort.functions.casts import lenient_double, lenient_int, strip_ws
from epicohort.schema import (
    DISEASE_CATALOG_SOURCE_COLUMNS,
    DISEASE_GROUP_SOURCE_COLUMNS,
    LANDING_COLUMNS,
    PATIENT_COLUMNS,
    PATIENT_RENAMES,
    PATIENT_SOURCE_COLUMNS,
    SUBGROUP_CATALOG_SOURCE_COLUMNS,
    MissingColumnsError,
)
from epicohort.sources.sinks import path_exists


def read_table(spark: SparkSession, path: str, fmt: str | None = None, multi_line: bool = False) -> DataFrame:
    """Read one source table, Parquet by default or headered CSV.

    CSV is read with every column as text (no inference) and RFC 4180 quoting, so quoted commas
    and doubled quotes survive; typing is left to the loaders. ``multi_line`` allows quoted line
    breaks at the cost of reading each CSV file in a single task.
    """
    fmt = fmt or ("csv" if path.rstrip("/").lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        return (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", multi_line)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    return spark.read.format(fmt).load(path)


def require_columns(df: DataFrame, required: tuple[str, ...], source: str) -> None:
    """Fail unless every required header is present (exact names)."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(source, missing)


def _typed(df: DataFrame, name: str, dtype: str) -> Column:
    """Column ``name`` as ``dtype``; text columns are cast leniently, typed ones pass through."""
    col = F.col(name)
    if dtype != "string" and isinstance(df.schema[name].dataType, StringType):
        return strip_ws(col).try_cast(dtype)
    return col.cast(dtype)


def load_patients(raw: DataFrame, keep_extra: bool = False) -> DataFrame:
    """Typed patient table from a raw extract.

    The three renamed headers become ``birth_date``, ``gender`` and ``disease``; text keeps its
    exact value. ``bmi`` is read as a decimal or scientific number, ``comorbidity`` as the integer
    part of a decimal count (see :func:`lenient_double`, :func:`lenient_int`); bad text gives NULL.
    One output row per input row; repeated rows stay. Landing columns (``record_id``,
    ``recorded_at``, ``received_at``, ``source_file``) are kept when the extract has them.
    Extra source columns are dropped unless ``keep_extra``.
    """
    require_columns(raw, PATIENT_SOURCE_COLUMNS, "patient records")
    source_of = {PATIENT_RENAMES.get(c, c): c for c in PATIENT_SOURCE_COLUMNS}
    cols = []
    for name, dtype in PATIENT_COLUMNS:
        if name == "bmi":
            cols.append(lenient_double(F.col("bmi")).alias("bmi"))
        elif name == "comorbidity":
            cols.append(lenient_int(F.col("comorbidity")).alias("comorbidity"))
        elif name in source_of:
            cols.append(F.col(source_of[name]).cast("string").alias(name))
        elif name in LANDING_COLUMNS and name in raw.columns:
            cols.append(_typed(raw, name, dtype).alias(name))
    if keep_extra:
        known = set(PATIENT_SOURCE_COLUMNS) | set(LANDING_COLUMNS)
        cols.extend(F.col(c) for c in raw.columns if c not in known)
    return raw.select(*cols)


def load_disease_groups(raw: DataFrame) -> DataFrame:
    """Typed disease-group lookup: ``disease_name`` becomes ``disease``, ``weight`` a double.

    ``weight`` is the stripped text read as a decimal number, else NULL. Repeated rows and
    repeated (disease, subgroup) pairs stay; weights are not normalised; ``risk_factor`` is not
    split. Extra source columns pass through after the typed columns.
    """
    require_columns(raw, DISEASE_GROUP_SOURCE_COLUMNS, "disease groups")
    extra = [F.col(c) for c in raw.columns if c not in DISEASE_GROUP_SOURCE_COLUMNS]
    weight = F.col("weight")
    if isinstance(raw.schema["weight"].dataType, StringType):
        weight = lenient_double(weight, allow_special=False)
    return raw.select(
        F.col("disease_name").alias("disease"),
        F.col("subgroup_id"),
        weight.cast("double").alias("weight"),
        F.col("cause_description"),
        F.col("risk_factor"),
        *extra,
    )


def load_subgroup_catalog(raw: DataFrame) -> DataFrame:
    """Typed subgroup catalogue with ``group_ids`` split into an ordered list of codes.

    Elements are stripped of surrounding white space and empty ones dropped; an empty or NULL
    ``group_ids`` gives an empty list.
    """
    require_columns(raw, SUBGROUP_CATALOG_SOURCE_COLUMNS, "subgroup catalog")
    parts = F.split(F.coalesce(F.col("group_ids"), F.lit("")), ",")
    codes = F.filter(F.transform(parts, lambda x: strip_ws(x)), lambda x: x != "")
    cost = F.col("cost")
    if isinstance(raw.schema["cost"].dataType, StringType):
        cost = lenient_int(cost)
    return raw.select(
        F.col("subgrp_id").alias("subgroup_id"),
        F.col("group_name"),
        cost.cast("int").alias("cost"),
        codes.alias("group_codes"),
    )


def load_disease_catalog(raw: DataFrame) -> DataFrame:
    """Typed disease catalogue: ``subgroup_id``, ``disease_id``, ``disease_name``."""
    require_columns(raw, DISEASE_CATALOG_SOURCE_COLUMNS, "disease catalog")
    return raw.select(
        F.col("subgrp_id").alias("subgroup_id"),
        F.col("disease_id").cast("bigint").alias("disease_id"),
        F.col("disease_name"),
    )


def table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Path of a named table inside a folder of tables: ``<name>.parquet``, or ``<name>.csv`` without one."""
    path = f"{tables_dir.rstrip('/')}/{name}"
    is_csv = path_exists(spark, f"{path}.csv") and not path_exists(spark, f"{path}.parquet")
    return f"{path}.csv" if is_csv else f"{path}.parquet"


def read_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed patients from the ``patient_records`` table of a folder of tables."""
    return load_patients(read_table(spark, table_path(spark, tables_dir, "patient_records")))


def read_disease_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lookup from the ``disease_groups`` table of a folder of tables."""
    return load_disease_groups(read_table(spark, table_path(spark, tables_dir, "disease_groups")))


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A raw table, untyped, from a folder of tables (CSV columns are all text)."""
    return read_table(spark, table_path(spark, tables_dir, name))

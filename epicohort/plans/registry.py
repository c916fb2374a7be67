"""A registry of current patient records, kept by merging in each day's landings.

The registry is a folder of complete versions, ``version-<n>``, each with its ``records`` and the list
of ``days`` merged into it. A merge reads the latest version and the new landings and writes the next;
a version gets its name only when it is complete, so a failed merge leaves the latest as it was. One
merge may run at a time. Older versions are for their owner to remove.

A registry may also keep how many patients each disease has: its versions then have the log of what each
day added and took back (``disease_changes``), and the present counts (``disease_counts``).
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epicohort.functions.casts import utc_date
from epicohort.operators.quality import FIRST_COPY_ORDER
from epicohort.schema import PATIENT_COLUMN_NAMES, PATIENT_DDL
from epicohort.sources.sinks import child_names, path_exists, publish_table, remove_own, rename, stored

#: The columns of a patient row but for its id, in the order that tells which copy is the later one.
COPY_ORDER = (*FIRST_COPY_ORDER, *[c for c in PATIENT_COLUMN_NAMES if c not in ("record_id", *FIRST_COPY_ORDER)])
#: Those that decide which disease the later copy has.
DISEASE_ORDER = COPY_ORDER[: COPY_ORDER.index("disease") + 1]
#: Up to so many landed records are sent to every task, and registry rows of other records stay where they are.
FEW_RECORDS = 1_000_000
SAME_RECORD = "record_id <=> landed_id"
CHANGES_DDL = "day date, disease string, gained bigint, lost bigint, patient_count bigint"
COUNTS_DDL = "disease string, patient_count bigint"
REGISTRY_DDL = f"{PATIENT_DDL}, first_received_at timestamp, copies_landed bigint"


def latest_version(spark: SparkSession, registry_dir: str) -> int:
    """Number of the latest version, 0 if there is none."""
    found = [re.fullmatch(r"version-(\d+)", name) for name in child_names(spark, registry_dir)]
    return max((int(m[1]) for m in found if m), default=0)


def read_registry(spark: SparkSession, registry_dir: str) -> DataFrame:
    """The latest registry: one row per record, its last landed copy.

    Besides the patient columns it has ``first_received_at``, the earliest of all copies, and
    ``copies_landed``, their number. Without any merge it is empty.
    """
    latest = latest_version(spark, registry_dir)
    if not latest:
        return spark.createDataFrame([], REGISTRY_DDL)
    return spark.read.schema(REGISTRY_DDL).parquet(f"{registry_dir}/version-{latest}/records")


def merged_days(spark: SparkSession, registry_dir: str) -> list[dt.date]:
    """The landed days that the latest version holds."""
    latest = latest_version(spark, registry_dir)
    return [r.day for r in spark.read.schema("day date").parquet(f"{registry_dir}/version-{latest}/days").collect()] if latest else []


def days_table(spark: SparkSession, days: list[dt.date]) -> DataFrame:
    return spark.createDataFrame([(d,) for d in days], "day date").coalesce(1)


def publish_version(spark: SparkSession, registry_dir: str, number: int, tables: dict[str, DataFrame]) -> None:
    """Write a version's tables, by name; it gets its number when all are complete."""
    unfinished = f"{registry_dir}/merge-{uuid.uuid4().hex}"
    try:
        for name, table in tables.items():
            publish_table(table, f"{unfinished}/{name}")
        rename(spark, unfinished, f"{registry_dir}/version-{number}")
    except Exception:
        remove_own(spark, unfinished)
        raise


def not_merged(days: list[dt.date]) -> Column:
    """Whether ``received_at`` is on none of these UTC days.

    Stated as ranges of the column itself, so that Parquet skips what lies in between.
    """
    runs: list[list[dt.date]] = []
    for day in sorted(days):
        if runs and day == runs[-1][1]:
            runs[-1][1] += dt.timedelta(days=1)
        else:
            runs.append([day, day + dt.timedelta(days=1)])
    if not runs:
        return F.lit(True)
    at = lambda day: F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))
    received = F.col("received_at")
    new = (received < at(runs[0][0])) | (received >= at(runs[-1][1]))
    for (_, end), (start, _) in zip(runs, runs[1:]):
        new = new | (received >= at(end)) & (received < at(start))
    return new


def merge_landings(patients: DataFrame, registry_dir: str, count_diseases: bool = False) -> DataFrame:
    """Merge landed patient rows into the registry, by whole UTC days of ``received_at``; return it.

    Days that the registry holds already are skipped and not read again, so a repeated merge changes nothing;
    many days may be merged at once. Of a record's copies, the one with the greatest ``received_at`` stays, then
    the greatest ``source_file``, then the greatest of the other columns in order. With ``count_diseases`` the
    registry keeps each disease's patients counted from now on, as one that does so already always will.
    """
    spark = patients.sparkSession
    registry_dir, latest = registry_dir.rstrip("/"), latest_version(spark, registry_dir)
    held = merged_days(spark, registry_dir)
    landed = patients.where(not_merged(held))
    new = [r.day for r in landed.select(utc_date("received_at").alias("day")).distinct().collect()]
    counted = path_exists(spark, f"{registry_dir}/version-{latest}/disease_counts")
    if latest and not new and (counted or not count_diseases):
        return read_registry(spark, registry_dir)

    ids = landed.select(F.col("record_id").alias("landed_id")).distinct()
    ids = F.broadcast(ids) if ids.count() <= FEW_RECORDS else ids
    copies = landed.select("record_id", F.struct(*COPY_ORDER).alias("row"), F.col("received_at").alias("first"), F.lit(1).cast("bigint").alias("n"))
    before = read_registry(spark, registry_dir)
    known = before.select("record_id", F.struct(*COPY_ORDER).alias("row"), F.col("first_received_at").alias("first"), F.col("copies_landed").alias("n"))
    touched = known.join(ids, F.expr(SAME_RECORD), "left_semi") if latest else known
    # Shuffled before they are sorted by id, so that a task sorts its share of the records and not whole files.
    merged = touched.unionByName(copies).repartition("record_id").groupBy("record_id").agg(
        F.max("row").alias("row"), F.min("first").alias("first_received_at"), F.sum("n").alias("copies_landed")
    )
    records = merged.select("record_id", "row.*", "first_received_at", "copies_landed")
    if latest:
        records = records.unionByName(before.join(ids, F.expr(SAME_RECORD), "left_anti").select(*records.columns))
    tables = {
        "records": records.select(*PATIENT_COLUMN_NAMES, "first_received_at", "copies_landed"),
        "days": days_table(spark, held + new),
    }
    if counted or count_diseases:
        tables |= _disease_tables(before, landed, ids, registry_dir, f"{registry_dir}/version-{latest}" if counted else None)
    publish_version(spark, registry_dir, latest + 1, tables)
    return read_registry(spark, registry_dir)


def disease_changes(before: DataFrame, landed: DataFrame, ids: DataFrame) -> DataFrame:
    """Patients that each disease gained and lost on each landed day: ``day``, ``disease``, ``gained``, ``lost``.

    Only records that landed, those in ``ids``, are looked up in the registry ``before``. A day's copies of a record count by the
    latest one; a copy that isn't later than all before it changes nothing.
    """
    row = F.struct(*DISEASE_ORDER).alias("row")
    copies = landed.select("record_id", utc_date("received_at").alias("day"), row)
    known = before.join(ids, F.expr(SAME_RECORD), "left_semi").select("record_id", F.lit(None).cast("date").alias("day"), row)
    daily = copies.unionByName(known).repartition("record_id").groupBy("record_id", "day").agg(F.max("row").alias("row"))
    days = Window.partitionBy("record_id").orderBy(F.col("day").asc_nulls_first())
    states = daily.select(
        "day",
        F.max("row").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("old"),
        F.max("row").over(days.rowsBetween(Window.unboundedPreceding, 0)).alias("new"),
    )
    changed = states.where("day IS NOT NULL AND (old IS NULL OR NOT old.disease <=> new.disease)")
    sides = F.array(F.struct(F.col("new.disease").alias("disease"), F.lit(1).alias("sign")), F.struct("old.disease", F.lit(-1).alias("sign")))
    signed = changed.select("day", F.inline(F.slice(sides, F.lit(1), F.when(F.col("old").isNull(), 1).otherwise(2))))
    return signed.groupBy("day", "disease").agg(F.count_if(F.col("sign") > 0).alias("gained"), F.count_if(F.col("sign") < 0).alias("lost"))


def _disease_tables(before: DataFrame, landed: DataFrame, ids: DataFrame, registry_dir: str, counted: str | None) -> dict[str, DataFrame]:
    """The log of changes and the present counts, brought up to date from the version ``counted``.

    Without such a version the counts start from the registry ``before``, counted once.
    """
    spark = before.sparkSession
    if counted:
        log = spark.read.schema(CHANGES_DDL).parquet(f"{counted}/disease_changes")
        counts = spark.read.schema(COUNTS_DDL).parquet(f"{counted}/disease_counts")
    else:
        log = spark.createDataFrame([], CHANGES_DDL)
        counts = before.groupBy("disease").agg(F.count("*").alias("patient_count"))
    start = counts.select(F.lit(None).cast("date").alias("day"), "disease", F.col("patient_count").alias("gained"), F.lit(0).cast("bigint").alias("lost"))
    so_far = Window.partitionBy("disease").orderBy(F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    changes = start.unionByName(disease_changes(before, landed, ids)).withColumn("patient_count", F.sum(F.col("gained") - F.col("lost")).over(so_far))
    changes = stored(changes, f"{registry_dir}/changes-{uuid.uuid4().hex}")
    last = changes.groupBy("disease").agg(F.max_by("patient_count", F.struct("day")).alias("patient_count"))
    return {"disease_changes": log.unionByName(changes.where("day IS NOT NULL")).coalesce(1), "disease_counts": last.coalesce(1)}


def merge_disease_counts(patients: DataFrame, registry_dir: str) -> DataFrame:
    """Merge landed rows into the registry and keep each disease's patients counted; return the log of changes.

    The log has one row per day and disease (exact text, NULL one of them) that gained or lost patients:
    ``day``, ``disease``, ``gained``, ``lost`` and ``patient_count`` after that day. Counts are brought up to date from
    changed records alone, never counted anew. In a registry that was filled without counts, they start from the
    patients it holds, and the log from the next day that lands.
    """
    merge_landings(patients, registry_dir, count_diseases=True)
    return read_disease_changes(patients.sparkSession, registry_dir)


def read_disease_changes(spark: SparkSession, registry_dir: str) -> DataFrame:
    """The log of a registry's changes by day and disease; see :func:`merge_disease_counts`."""
    return spark.read.schema(CHANGES_DDL).parquet(f"{registry_dir}/version-{latest_version(spark, registry_dir)}/disease_changes")


def read_disease_counts(spark: SparkSession, registry_dir: str) -> DataFrame:
    """The patients that each disease has at present: ``disease`` and ``patient_count``."""
    return spark.read.schema(COUNTS_DDL).parquet(f"{registry_dir}/version-{latest_version(spark, registry_dir)}/disease_counts")

"""Stored sketches of each day's records, from which the distinct records of any range of days follow.

Counts of distinct records can't be added up over days, since a record may land again; sketches can be united. The
store keeps one HyperLogLog sketch per day of ``recorded_at`` and disease, of at most 4 KB. A merge adds the
landings of new days and reads no others; a report reads sketches alone, never patients. Like the registry, the store
is a folder of complete versions, and one merge may run at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicohort.functions.casts import utc_date
from epicohort.plans.registry import days_table, latest_version, merged_days, not_merged, publish_version

SKETCHES_DDL = "day date, disease string, sketch binary"
#: A sketch has 2 to this power counters.
LOG_COUNTERS = 12
#: Standard deviation of an estimate, as a part of the true count. Counts of up to about a hundred are all but exact.
RELATIVE_ERROR = 1.04 / 2 ** (LOG_COUNTERS / 2)


def read_sketches(spark: SparkSession, store_dir: str) -> DataFrame:
    """The latest sketches: ``day``, ``disease`` (exact text, NULL one of them) and ``sketch``."""
    latest = latest_version(spark, store_dir)
    if not latest:
        return spark.createDataFrame([], SKETCHES_DDL)
    return spark.read.schema(SKETCHES_DDL).parquet(f"{store_dir.rstrip('/')}/version-{latest}/sketches")


def merge_sketches(patients: DataFrame, store_dir: str) -> DataFrame:
    """Add the landed rows of days that the store lacks, by whole UTC days of ``received_at``; return all sketches.

    Rows without ``recorded_at`` are kept under the day NULL, which no range holds. Records without an id don't count.
    """
    spark, store_dir = patients.sparkSession, store_dir.rstrip("/")
    latest, held = latest_version(spark, store_dir), merged_days(spark, store_dir)
    landed = patients.where(not_merged(held))
    new = [r.day for r in landed.select(utc_date("received_at").alias("day")).distinct().collect()]
    if new or not latest:
        fresh = landed.groupBy(utc_date("recorded_at").alias("day"), "disease").agg(F.hll_sketch_agg("record_id", LOG_COUNTERS).alias("sketch"))
        both = read_sketches(spark, store_dir).unionByName(fresh).groupBy("day", "disease").agg(F.hll_union_agg("sketch").alias("sketch"))
        # In order of days, so that a report on a range skips the rest of the file.
        publish_version(spark, store_dir, latest + 1, {"sketches": both.orderBy("day"), "days": days_table(spark, held + new)})
    return read_sketches(spark, store_dir)


def distinct_records(sketches: DataFrame, ranges: list[tuple[dt.date, dt.date]], by: tuple[str, ...] = ("disease",)) -> DataFrame:
    """Estimated distinct records that were recorded in each range, first and last day included.

    One row per range and disease with any, none without ranges; with ``by=()`` one per range, over all diseases. Ranges may overlap.
    Columns: ``first_day``, ``last_day``, those of ``by``, and ``est_records``, whose standard deviation is
    :data:`RELATIVE_ERROR` of the true count.
    """
    days = F.col("day")
    held = F.array(*[F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in ranges]).cast("array<struct<first_day: date, last_day: date>>")
    inside = F.inline(F.filter(held, lambda r: days.between(r["first_day"], r["last_day"])))
    needed = sketches.where(days.between(min((a for a, _ in ranges), default=None), max((b for _, b in ranges), default=None)))
    united = needed.select(*by, "sketch", inside).groupBy("first_day", "last_day", *by).agg(F.hll_union_agg("sketch").alias("sketch"))
    return united.select("first_day", "last_day", *by, F.hll_sketch_estimate("sketch").alias("est_records"))


def latest_ranges(sketches: DataFrame, lengths: tuple[int, ...] = (7, 28, 91, 364)) -> list[tuple[dt.date, dt.date]]:
    """Ranges of these numbers of days that end with the last recorded day; none if there is no day."""
    last = sketches.agg(F.max("day")).first()[0]
    return [(last - dt.timedelta(days=n - 1), last) for n in lengths] if last else []

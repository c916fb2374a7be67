"""Streaming versions of the reports, kept current as extract files land.

Row-level jobs (typed load, late records) append to Parquet tables through Spark's file sink, whose
commit log makes every landed file appear exactly once, even across restarts.
Running reports keep their counts in Spark's state store as complete-mode aggregations and, after
every micro-batch, replace their table with the current result; the reports that describe the top
disease keep counts for every disease, so the top disease may change while the stream runs and
the table always describes the current one.

Every job takes the landing (a folder of Parquet extract files, or any streaming DataFrame of raw
records such as :func:`epicohort.streaming.source.landed_csv_records`), the output table path, a
checkpoint folder (default: one per job under ``spark.checkpoint.dir``) and ``files_per_trigger``
(landed files per micro-batch; raise it where many files land per trigger interval), and returns
the started ``StreamingQuery``. By default
the query processes whatever has landed and stops (``availableNow``); pass
``processing_time='1 minute'`` to keep it running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epicohort.functions.casts import age_band, hours_between, utc_date
from epicohort.functions.shares import share_pct
from epicohort.operators.age import age_column
from epicohort.operators.quality import first_landed_copies
from epicohort.operators.ranking import rank_counts
from epicohort.operators.risk import SEGMENT_KEYS, high_risk
from epicohort.schema import DEMOGRAPHIC_DIMENSIONS
from epicohort.sources.extracts import extract_records, rejected_extracts
from epicohort.sources.loaders import load_patients
from epicohort.sources.sinks import child_names
from epicohort.streaming.source import (
    checkpoint_location,
    landed_extract_files,
    landed_patients,
    snapshot_writer,
    start,
    start_report,
)


def _top_of(totals: DataFrame) -> DataFrame:
    """The disease with the largest ``n`` (ties to the smaller name, NULL last), as one row."""
    return totals.orderBy(F.col("n").desc(), F.col("disease").asc_nulls_last()).limit(1).select("disease")


def stream_load_patients(
    spark: SparkSession,
    landing: str | DataFrame,
    out_path: str,
    checkpoint_dir: str | None = None,
    files_per_trigger: int = 1,
    **trigger,
) -> StreamingQuery:
    """Append every landed row, typed, to the patient table; a late row is still loaded."""
    rows = landed_patients(spark, landing, files_per_trigger)
    writer = rows.writeStream.format("parquet").outputMode("append")
    ckpt = checkpoint_location(spark, "load_patients", checkpoint_dir, out_path)
    return start(writer, checkpoint=ckpt, query_name="stream_load_patients", path=out_path, **trigger)


def stream_late_records(
    spark: SparkSession,
    landing: str | DataFrame,
    out_path: str,
    checkpoint_dir: str | None = None,
    files_per_trigger: int = 1,
    max_delay_hours: float = 48.0,
    **trigger,
) -> StreamingQuery:
    """Append rows that landed more than ``max_delay_hours`` after they were recorded."""
    delay = hours_between("recorded_at", "received_at")
    late = (
        landed_patients(spark, landing, files_per_trigger)
        .select("record_id", "source_file", "recorded_at", "received_at", delay.alias("delay_hours"))
        .where(F.col("delay_hours") > F.lit(float(max_delay_hours)))
    )
    writer = late.writeStream.format("parquet").outputMode("append")
    ckpt = checkpoint_location(spark, "late_records", checkpoint_dir, out_path)
    return start(writer, checkpoint=ckpt, query_name="stream_late_records", path=out_path, **trigger)


def stream_dedup_records(
    spark: SparkSession,
    landing: str | DataFrame,
    out_path: str,
    checkpoint_dir: str | None = None,
    files_per_trigger: int = 1,
    **trigger,
) -> StreamingQuery:
    """Write the first landed copy of each record (least ``received_at``, then ``source_file``).

    The table itself tells which records have landed: a batch looks its ids up among those that earlier
    batches wrote, so a copy that lands later is dropped, also after a restart, and no row is kept in memory.
    Every batch reads all ids once; let it take many files where they are small. Within a batch the earliest copy
    wins. Rows without a ``record_id`` are never taken for copies of each other; extracts that have no such
    column give them all. Each batch has its own folder ``batch=<number>`` in the table, which a
    batch repeated after a stop writes again.
    """
    patients, out = landed_patients(spark, landing, files_per_trigger), out_path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = [n for n in child_names(batch.sparkSession, out) if n.startswith("batch=") and int(n[6:]) < batch_id]
        if earlier and "record_id" in batch.columns:
            seen = batch.sparkSession.read.schema("record_id bigint").parquet(*[f"{out}/{n}" for n in earlier])
            batch = batch.join(seen, "record_id", "left_anti")
        first_landed_copies(batch, keep_unnumbered=True).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    ckpt = checkpoint_location(spark, "dedup_records", checkpoint_dir, out_path)
    return start(patients.writeStream.foreachBatch(write), checkpoint=ckpt, query_name="stream_dedup_records", **trigger)


def stream_load_csv_extracts(
    spark: SparkSession,
    landing_dir: str,
    out_path: str,
    checkpoint_dir: str | None = None,
    files_per_trigger: int = 100,
    **trigger,
) -> StreamingQuery:
    """Append the rows of headered CSV extracts, typed, to the patient table, whatever their layout.

    Files that lack a required column load no rows; :func:`stream_rejected_extracts` lists them.
    """
    files = landed_extract_files(spark, landing_dir, files_per_trigger)
    rows = load_patients(extract_records(files, landing_dir))
    writer = rows.writeStream.format("parquet").outputMode("append")
    ckpt = checkpoint_location(spark, "load_csv_extracts", checkpoint_dir, out_path)
    return start(writer, checkpoint=ckpt, query_name="stream_load_csv_extracts", path=out_path, **trigger)


def stream_rejected_extracts(
    spark: SparkSession,
    landing_dir: str,
    out_path: str,
    checkpoint_dir: str | None = None,
    files_per_trigger: int = 100,
    **trigger,
) -> StreamingQuery:
    """Append the CSV extracts that lack required columns: ``file_name``, ``missing_columns``."""
    files = rejected_extracts(landed_extract_files(spark, landing_dir, files_per_trigger), landing_dir)
    writer = files.writeStream.format("parquet").outputMode("append")
    ckpt = checkpoint_location(spark, "rejected_extracts", checkpoint_dir, out_path)
    return start(writer, checkpoint=ckpt, query_name="stream_rejected_extracts", path=out_path, **trigger)


def _complete(
    spark: SparkSession, counts: DataFrame, publish, out_path: str, job: str, checkpoint_dir, **trigger
) -> StreamingQuery:
    writer = counts.writeStream.outputMode("complete").foreachBatch(snapshot_writer(publish, out_path))
    ckpt = checkpoint_location(spark, job, checkpoint_dir, out_path)
    return start_report(spark, writer, checkpoint=ckpt, query_name=f"stream_{job}", **trigger)


def stream_disease_counts(
    spark: SparkSession,
    landing: str | DataFrame,
    out_path: str,
    checkpoint_dir: str | None = None,
    files_per_trigger: int = 1,
    **trigger,
) -> StreamingQuery:
    """Keep the rows-per-disease table current: ``disease``, ``patient_count``."""
    rows = landed_patients(spark, landing, files_per_trigger)
    counts = rows.groupBy("disease").agg(F.count(F.lit(1)).alias("patient_count"))
    return _complete(spark, counts, lambda b: b, out_path, "disease_counts", checkpoint_dir, **trigger)


def stream_top_diseases(
    spark: SparkSession,
    landing: str | DataFrame,
    out_path: str,
    checkpoint_dir: str | None = None,
    files_per_trigger: int = 1,
    k: int = 10,
    **trigger,
) -> StreamingQuery:
    """Keep the top ``k`` diseases current: ``rank``, ``disease``, ``patient_count``."""
    rows = landed_patients(spark, landing, files_per_trigger)
    counts = rows.groupBy("disease").agg(F.count(F.lit(1)).alias("patient_count"))
    return _complete(spark, counts, lambda b: rank_counts(b, k), out_path, "top_diseases", checkpoint_dir, **trigger)


def stream_daily_recorded_counts(
    spark: SparkSession,
    landing: str | DataFrame,
    out_path: str,
    checkpoint_dir: str | None = None,
    files_per_trigger: int = 1,
    **trigger,
) -> StreamingQuery:
    """Rows per (UTC recording day, disease); late rows update past days however late."""
    counts = (
        landed_patients(spark, landing, files_per_trigger)
        .groupBy(utc_date("recorded_at").alias("recorded_date"), "disease")
        .agg(F.count(F.lit(1)).alias("patient_count"))
    )
    return _complete(spark, counts, lambda b: b, out_path, "daily_recorded_counts", checkpoint_dir, **trigger)


def stream_age_bands_by_disease(
    spark: SparkSession,
    landing: str | DataFrame,
    out_path: str,
    checkpoint_dir: str | None = None,
    files_per_trigger: int = 1,
    **trigger,
) -> StreamingQuery:
    """Keep every disease's age-band counts and shares current (NULL band for unreadable years)."""
    counts = (
        landed_patients(spark, landing, files_per_trigger)
        .select("disease", age_band(age_column()).alias("age_group"))
        .groupBy("disease", "age_group")
        .agg(F.count(F.lit(1)).alias("disease_count"))
    )

    def publish(batch: DataFrame) -> DataFrame:
        return batch.withColumn("prevalence_percentage", share_pct("disease_count", "disease"))

    return _complete(spark, counts, publish, out_path, "age_bands_by_disease", checkpoint_dir, **trigger)


def stream_top_disease_demographics(
    spark: SparkSession,
    landing: str | DataFrame,
    out_path: str,
    checkpoint_dir: str | None = None,
    files_per_trigger: int = 1,
    **trigger,
) -> StreamingQuery:
    """Keep the current top disease's four breakdowns current.

    The state holds (disease, dimension, value) counts for every disease; each batch picks the
    top disease from them (its gender counts sum to its rows) and publishes its breakdown.
    """
    pairs = F.inline(
        F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DEMOGRAPHIC_DIMENSIONS])
    )
    counts = (
        landed_patients(spark, landing, files_per_trigger)
        .select("disease", pairs)
        .groupBy("disease", "dimension", "value")
        .agg(F.count(F.lit(1)).alias("patient_count"))
    )

    def publish(batch: DataFrame) -> DataFrame:
        totals = batch.where(F.col("dimension") == "gender").groupBy("disease").agg(F.sum("patient_count").alias("n"))
        rows = batch.join(F.broadcast(_top_of(totals)), on="disease", how="left_semi")
        return rows.select(
            "dimension", "value", "patient_count", share_pct("patient_count", "dimension").alias("percentage")
        )

    return _complete(spark, counts, publish, out_path, "top_disease_demographics", checkpoint_dir, **trigger)


def stream_high_risk_segments(
    spark: SparkSession,
    landing: str | DataFrame,
    out_path: str,
    checkpoint_dir: str | None = None,
    files_per_trigger: int = 1,
    **trigger,
) -> StreamingQuery:
    """Keep the current top disease's high-risk segment summary current.

    The state holds, per (disease, region, income level, gender), all rows and the high-risk
    rows' count and sums; means are sums over counts, so they merge exactly across batches.
    """
    hr = F.coalesce(high_risk(), F.lit(False))
    counts = (
        landed_patients(spark, landing, files_per_trigger)
        .groupBy("disease", *SEGMENT_KEYS)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(hr).alias("high_risk_count"),
            F.sum(F.when(hr, F.col("bmi"))).alias("bmi_sum"),
            F.sum(F.when(hr, F.col("comorbidity"))).alias("comorbidity_sum"),
        )
    )

    def publish(batch: DataFrame) -> DataFrame:
        totals = batch.groupBy("disease").agg(F.sum("rows").alias("n"))
        rows = batch.join(F.broadcast(_top_of(totals)), on="disease", how="left_semi")
        return rows.where(F.col("high_risk_count") > 0).select(
            *SEGMENT_KEYS,
            "high_risk_count",
            (F.col("bmi_sum") / F.col("high_risk_count")).alias("avg_bmi"),
            (F.col("comorbidity_sum") / F.col("high_risk_count")).alias("avg_comorbidity"),
        )

    return _complete(spark, counts, publish, out_path, "high_risk_segments", checkpoint_dir, **trigger)


def stream_watermarked_daily_counts(
    spark: SparkSession,
    landing: str | DataFrame,
    out_path: str,
    checkpoint_dir: str | None = None,
    files_per_trigger: int = 1,
    lateness: str = "48 hours",
    **trigger,
) -> StreamingQuery:
    """Rows per (UTC recording day, disease), each day written once the watermark passes it.

    The watermark trails the latest ``recorded_at`` seen by ``lateness``; a day is final when the
    watermark passes its end, and rows recorded on a closed day are dropped. State stays bounded
    by the open days, unlike :func:`stream_daily_recorded_counts`.
    """
    counts = (
        landed_patients(spark, landing, files_per_trigger)
        .withWatermark("recorded_at", lateness)
        .groupBy(F.window("recorded_at", "1 day"), "disease")
        .agg(F.count(F.lit(1)).alias("patient_count"))
        .select(utc_date(F.col("window.start")).alias("recorded_date"), "disease", "patient_count")
    )
    writer = counts.writeStream.format("parquet").outputMode("append")
    ckpt = checkpoint_location(spark, "watermarked_daily_counts", checkpoint_dir, out_path)
    return start_report(spark, writer, checkpoint=ckpt, query_name="stream_watermarked_daily_counts", path=out_path, **trigger)

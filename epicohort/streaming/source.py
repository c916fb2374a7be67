"""The landed-records stream and the plumbing shared by the streaming jobs."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from epicohort.functions.casts import strip_ws
from epicohort.schema import LANDING_COLUMNS, RAW_PATIENT_DDL
from epicohort.sources.loaders import load_patients
from epicohort.sources.extracts import FILE_DDL
from epicohort.sources.sinks import remove_own, replace_table, session_setting, shared_dir

#: A file may land with a modification time this much older than the newest one and is still read:
#: a hundred years, since copies keep old times and no landed row may be lost.
MAX_FILE_AGE = "36500d"
#: Parts of a running report's state, at most. Every micro-batch has a task for each, and there is one row per group.
STATE_PARTITIONS = 16


def landed_records(spark: SparkSession, landing: str | DataFrame, files_per_trigger: int = 1) -> DataFrame:
    """Raw patient records as a stream, oldest landed file first.

    ``landing`` is a folder (or glob) of landed Parquet extract files, or any streaming DataFrame
    of raw records, such as :func:`landed_csv_records` or a message-bus source. Files are picked
    up in modification-time order, ``files_per_trigger`` per micro-batch, and the schema is fixed
    up front (a stream cannot infer it). The source's offsets live in the query's checkpoint, so
    after a restart every file is read exactly once.
    """
    if isinstance(landing, DataFrame):
        if not landing.isStreaming:
            raise ValueError("landing must be a folder or a streaming DataFrame")
        return landing
    return (
        spark.readStream.schema(RAW_PATIENT_DDL)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", False)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(landing)
    )


def landed_csv_records(
    spark: SparkSession, landing_dir: str, header: Sequence[str], files_per_trigger: int = 1
) -> DataFrame:
    """Raw patient records from headered CSV extract files as they land.

    ``header`` is the extracts' column layout in file order. Spark checks every file's header
    against it, so a file with other or reordered columns fails instead of being read by
    position. Values are read as text, with RFC 4180 quoting. Landing metadata that the extract
    does not carry comes from the file itself: ``source_file`` is its path and ``received_at``
    its modification time; ``record_id`` and ``recorded_at`` are cast when the extract has them.
    """
    schema = StructType([StructField(c, StringType()) for c in header])
    raw = (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", False)
        .option("maxFileAge", MAX_FILE_AGE)
        .csv(landing_dir)
    )

    def landing_column(name: str, dtype: str, from_file: Column | None) -> Column:
        if name in header:
            return strip_ws(F.col(name)).try_cast(dtype).alias(name)
        return (from_file if from_file is not None else F.lit(None)).cast(dtype).alias(name)

    text = [F.col(c) for c in header if c not in LANDING_COLUMNS]
    return raw.select(
        landing_column("record_id", "bigint", None),
        *text,
        landing_column("recorded_at", "timestamp", None),
        landing_column("received_at", "timestamp", F.col("_metadata.file_modification_time")),
        F.col("source_file") if "source_file" in header else F.col("_metadata.file_path").alias("source_file"),
    )


def landed_extract_files(spark: SparkSession, landing_dir: str, files_per_trigger: int = 100) -> DataFrame:
    """Whole CSV extract files as they land, for :mod:`epicohort.sources.extracts` to read."""
    return (
        spark.readStream.format("binaryFile")
        .schema(FILE_DDL)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", False)
        .option("maxFileAge", MAX_FILE_AGE)
        .load(landing_dir)
    )


def landed_patients(spark: SparkSession, landing: str | DataFrame, files_per_trigger: int = 1) -> DataFrame:
    """The landed stream typed as the patient table (same renames and lenient casts as batch)."""
    return load_patients(landed_records(spark, landing, files_per_trigger))


def checkpoint_location(spark: SparkSession, job: str, checkpoint_dir: str | None, out_path: str) -> str:
    """The given checkpoint folder, or one per (job, output table) under the shared folder.

    Keyed by the output too, so the same job feeding two tables never shares progress.
    """
    if checkpoint_dir:
        return checkpoint_dir
    tag = hashlib.sha1(out_path.rstrip("/").encode()).hexdigest()[:12]
    return shared_dir(spark, "epicohort", "streams", job, tag)


def start(
    writer,
    *,
    checkpoint: str,
    query_name: str,
    available_now: bool = True,
    processing_time: str | None = None,
    path: str | None = None,
) -> StreamingQuery:
    """Start a stream writer with its checkpoint; by default process what has landed, then stop."""
    writer = writer.option("checkpointLocation", checkpoint).queryName(query_name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path) if path else writer.start()


def start_report(spark: SparkSession, writer, **options) -> StreamingQuery:
    """Start a running report, as :func:`start` does, with its counts in few parts.

    The session's shuffle partitions suit the landed records. The state has far fewer rows, so with as many parts
    each micro-batch would spend its time on nearly empty ones.
    """
    partitions = "spark.sql.shuffle.partitions"
    with session_setting(spark, partitions, min(int(spark.conf.get(partitions)), STATE_PARTITIONS)):
        return start(writer, **options)


def snapshot_writer(publish: Callable[[DataFrame], DataFrame], out_path: str):
    """A ``foreachBatch`` function that replaces the table at ``out_path`` with ``publish(batch)``.

    Used with complete-mode aggregations: each micro-batch carries the whole current result, so
    replacing the table is idempotent and a batch replayed after a restart writes the same rows.
    Tables that this run has written and replaced are removed; one that was there before is kept
    beside the new one (see :func:`epicohort.sources.sinks.replace_table`).
    """
    written = False

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal written
        # The result may read the batch more than once (a top disease, then its rows); keep the
        # aggregated batch, which is small, rather than recompute it.
        batch.persist()
        try:
            old = replace_table(publish(batch), out_path)
            if old and written:
                remove_own(batch.sparkSession, old)
            written = True
        finally:
            batch.unpersist()

    return write

"""Headered CSV extract files whose column layouts differ from file to file.

Each file's own header says which field is which, in any order and case. A file that lacks a
required column is rejected whole and listed with what it lacks; the others give one raw record
per data row. A quoted field may hold line breaks, so a file is parsed by one task; the files are
spread over tasks, and their rows leave a task in bounded batches.

The module registers itself for pickling by value, so executors need not have it installed.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epicohort.functions.casts import strip_ws
from epicohort.sources.sinks import file_sizes
from epicohort.schema import LANDING_COLUMNS, PATIENT_SOURCE_COLUMNS, RAW_PATIENT_COLUMN_NAMES

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Columns of whole files as Spark reads them.
FILE_DDL = "path string, modificationTime timestamp, length bigint, content binary"
ROWS_PER_BATCH = 10_000


def read_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """All extract files under ``folder``, one row per file."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)


def parsed(content: bytes) -> tuple[dict[str, int], Iterator[list[str]]]:
    """Where each column of a CSV file stands, by lower-case name, and the data rows.

    A leading byte-order mark is skipped. Bytes that are not UTF-8 become replacement characters.
    """
    csv.field_size_limit(sys.maxsize)
    rows = csv.reader(io.StringIO(content.decode("utf-8-sig", "replace"), newline=""))
    at: dict[str, int] = {}
    for i, name in enumerate(next(rows, [])):
        at.setdefault(name.lower(), i)
    return at, filter(None, rows)


def _file_name(folder: str) -> Column:
    """The path of a file below ``folder``, or its whole path if it lies elsewhere."""
    root = re.sub(r"^file:/+", "/", folder).rstrip("/") + "/"
    at = F.instr("path", F.lit(root))
    return F.when(at > 0, F.substring("path", at + len(root), F.length("path"))).otherwise(F.col("path"))


def _utc_time(text: Column) -> Column:
    """An ISO 8601 time or day, in UTC unless it names an offset; NULL if unreadable."""
    text = strip_ws(text)
    text = F.when(text.rlike(r"^\d{4}-\d\d-\d\d$"), F.concat(text, F.lit("T00:00:00"))).otherwise(text)
    return F.when(text.rlike(r"([Zz]|[+-]\d\d:?\d\d)$"), text).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp")


def extract_records(files: DataFrame, folder: str) -> DataFrame:
    """Raw patient records of all files with the required columns, one per data row.

    Empty fields are NULL and other text is unchanged. Landing columns that a file lacks or that are
    unreadable come from the file: ``received_at`` is its modification time, ``source_file`` its path
    below ``folder``; ``record_id`` and ``recorded_at`` are NULL. Other columns are ignored.
    """
    names, required = RAW_PATIENT_COLUMN_NAMES, PATIENT_SOURCE_COLUMNS

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                at, data = parsed(batch.column("content")[i].as_py())
                if any(c not in at for c in required):
                    continue
                places = [at.get(c, -1) for c in names]
                while part := list(islice(data, ROWS_PER_BATCH)):
                    fields = [pa.array([(r[p] or None) if 0 <= p < len(r) else None for r in part], type=pa.string()) for p in places]
                    file = [pa.repeat(batch.column(c)[i], len(part)) for c in ("_file", "_landed")]
                    yield pa.record_batch([*fields, *file], names=[*names, "_file", "_landed"])

    inputs = files.select("content", _file_name(folder).alias("_file"), F.unix_micros("modificationTime").alias("_landed"))
    found = inputs.mapInArrow(rows, ", ".join(f"{c} string" for c in (*names, "_file")) + ", _landed bigint")
    landing = {
        "record_id": strip_ws(F.col("record_id")).try_cast("bigint"),
        "recorded_at": _utc_time(F.col("recorded_at")),
        "received_at": F.coalesce(_utc_time(F.col("received_at")), F.timestamp_micros("_landed")),
        "source_file": F.coalesce("source_file", "_file"),
    }
    return found.select(*[landing[c].alias(c) if c in LANDING_COLUMNS else F.col(c) for c in names])


def rejected_extracts(files: DataFrame, folder: str) -> DataFrame:
    """The files that lack required columns: ``file_name`` and ``missing_columns``.

    Spark's file sources pass over files of zero bytes; :func:`empty_extracts` lists those.
    """
    required = PATIENT_SOURCE_COLUMNS

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers = [parsed(content)[0] for content in batch.column("content").to_pylist()]
            missing = [[c for c in required if c not in at] for at in headers]
            yield pa.record_batch({"file_name": batch.column("_file"), "missing_columns": pa.array(missing, type=pa.list_(pa.string()))})

    inputs = files.select("content", _file_name(folder).alias("_file"))
    return inputs.mapInArrow(check, "file_name string, missing_columns array<string>").where(F.size("missing_columns") > 0)


def empty_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """The files of zero bytes under ``folder``, which lack all columns, as :func:`rejected_extracts` lists files."""
    names = [(name, list(PATIENT_SOURCE_COLUMNS)) for name, size in file_sizes(spark, folder) if not size]
    return spark.createDataFrame(names, "file_name string, missing_columns array<string>")

"""Reading corpus tables, cutting lineage, and walking Arrow batches in bounded pieces."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from epicohort.sources.sinks import shared_dir

#: Bytes of text that one step of a Python task works on.
STEP_BYTES = 4 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read again.

    Later steps read the files, so a lost executor costs no recomputation of what came before,
    and every reader sees the same rows even where the plan above is not repeatable.
    """
    spark = df.sparkSession
    path = shared_dir(spark, "epicohort", "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def steps(batches: Iterable[pa.RecordBatch], column: str, limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs whose ``column`` holds about ``limit`` bytes.

    Every row is in exactly one run; a row above the limit makes a run of its own.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, rows: int = 4096) -> Iterator[pa.Table]:
    """Tables that each hold all rows of one or more values of ``key``; the input is sorted by it.

    At most ``rows`` rows and the rest of the last group are held at a time.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        while batch.num_rows:
            values = batch.column(key)
            if held and held[-1].column(key)[-1] != values[0] and count >= rows:
                yield pa.Table.from_batches(held)
                held, count = [], 0
            if count + batch.num_rows <= rows or not batch.num_rows:
                part, batch = batch, batch.slice(batch.num_rows)
            else:
                # Cut after the last row of the group that crosses the row limit.
                at = min(max(rows - count, 1), batch.num_rows) - 1
                same = pc.equal(values.slice(at), values[at]).to_numpy(zero_copy_only=False)
                stop = at + (len(same) if same.all() else int(np.argmin(same)))
                part, batch = batch.slice(0, stop), batch.slice(stop)
            held.append(part)
            count += part.num_rows
    if held:
        yield pa.Table.from_batches(held)


def list_array(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list array whose lists are consecutive runs of ``values``."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))

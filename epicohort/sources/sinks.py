"""Table writers that publish whole tables or nothing.

A report table is written to a staging folder next to its final path and renamed into place only
after Spark has committed every file, so readers never see a partly written table and a stopped
job can be rerun: a table whose final folder exists is complete. The rename goes through the
Hadoop FileSystem of the target path, so the same code works on local disks, HDFS and other
cluster file systems.

Only folders written in the same run are ever removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


@contextmanager
def session_setting(spark: SparkSession, name: str, value) -> Iterator[None]:
    """Give a session setting another value for what is written or started inside the ``with`` block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path`` on its file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def file_status(spark: SparkSession, path: str):
    """Size and modification time of a file, as its file system gives them."""
    fs, hpath = _fs_path(spark, path)
    return fs.getFileStatus(hpath)


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    The setting is read from the session; there is no machine-local fallback, because a local
    temporary folder is not visible to other executors on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in the folder ``path``; none if there is no such folder."""
    fs, hpath = _fs_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def file_sizes(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Path below ``folder`` and size of each file in it, at any depth."""
    fs, hpath = _fs_path(spark, folder)
    root, files = fs.makeQualified(hpath).toUri().getPath().rstrip("/") + "/", fs.listFiles(hpath, True)
    while files.hasNext():
        file = files.next()
        yield file.getPath().toUri().getPath().removeprefix(root), file.getLen()


def _stage(df: DataFrame, path: str, partition_by: list[str] | None, fmt: str) -> tuple[str, int]:
    """Write ``df`` to a new folder beside ``path``; return that folder and the number of rows."""
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"
    # Rows are counted while they are written, so publishing needs no second pass.
    observation = Observation()
    writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.save(staging)
        return staging, int(observation.get["rows"])
    except Exception:
        remove_own(df.sparkSession, staging)
        raise


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Give a file or folder another name on the same file system; its new parent folder is made."""
    (fs, src), (_, dst) = _fs_path(spark, source), _fs_path(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not rename {source} to {target}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself in this run."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def publish_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> int:
    """Write ``df`` as a complete table at ``path`` and return its row count.

    The table is staged in a sibling folder and renamed into place once committed. If ``path``
    already exists it is left untouched and a ``FileExistsError`` is raised, so a finished table
    is never overwritten by accident; callers that mean to replace use :func:`replace_table`.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(path)
    staging, rows = _stage(df, path, partition_by, fmt)
    try:
        rename(spark, staging, path)
    except Exception:
        remove_own(spark, staging)
        raise
    return rows


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` published as a table at ``path`` and read from there, so that later steps don't compute it again."""
    publish_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet"
) -> str | None:
    """Put ``df`` in place of the table at ``path``: a rerun replaces, never appends.

    The new table is written beside the old one, and only then do the two change places, so a failed
    write leaves the old table as it was. ``df`` may read the old table. The old one is kept under
    the returned name (None if there was none) for its owner to remove.
    """
    return _take_place(df.sparkSession, _stage(df, path, partition_by, fmt)[0], path)


def _take_place(spark: SparkSession, staging: str, path: str) -> str | None:
    """Put a complete folder of this run at ``path``; return the name under which an earlier one is kept."""
    old = None
    try:
        if path_exists(spark, path):
            old = f"{path.rstrip('/')}.replaced-{uuid.uuid4().hex}"
            rename(spark, path, old)
        rename(spark, staging, path)
    except Exception:
        if old and path_exists(spark, old) and not path_exists(spark, path):
            rename(spark, old, path)
        remove_own(spark, staging)
        raise
    return old


def replace_split(df: DataFrame, flag: str, if_true: str, if_false: str) -> None:
    """Write ``df`` in one pass as two tables, by the boolean column ``flag``, which neither table has.

    Each table replaces an earlier one as :func:`replace_table` does. A table without rows has its columns
    all the same. The folders must be on one file system.
    """
    spark = df.sparkSession
    # With a file open for either value, a task writes rows as it reads them; otherwise it sorts them all by the flag first.
    with session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", 2):
        staging, _ = _stage(df, if_true, [flag], "parquet")
    try:
        for value, path in (("true", if_true), ("false", if_false)):
            part = f"{staging}/{flag}={value}"
            if path_exists(spark, part):
                _take_place(spark, part, path)
            else:
                replace_table(spark.createDataFrame([], df.drop(flag).schema), path)
    finally:
        remove_own(spark, staging)

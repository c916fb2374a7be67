"""Tables are published whole or not at all, and never overwritten by accident."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from epicohort.sources import sinks
from epicohort.sources.sinks import path_exists, publish_table, replace_split, replace_table


def test_publish_counts_rows_and_refuses_to_overwrite(spark, scratch):
    path = os.path.join(scratch, "t")
    assert publish_table(spark.range(7), path) == 7
    assert path_exists(spark, path)
    with pytest.raises(FileExistsError):
        publish_table(spark.range(3), path)
    assert spark.read.parquet(path).count() == 7


def test_failed_write_leaves_nothing_behind(spark, scratch):
    path = os.path.join(scratch, "t")
    failing = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="made-up failure"):
        publish_table(failing, path)
    assert os.listdir(scratch) == []


def test_empty_tables_publish_with_their_schema(spark, scratch):
    path = os.path.join(scratch, "t")
    assert publish_table(spark.range(5).where("id < 0"), path) == 0
    assert spark.read.parquet(path).columns == ["id"]


def test_replace_overwrites(spark, scratch):
    path = os.path.join(scratch, "t")
    replace_table(spark.range(4), path)
    replace_table(spark.range(2), path)
    assert spark.read.parquet(path).count() == 2


def test_failed_replacement_leaves_the_old_table(spark, scratch):
    path = os.path.join(scratch, "t")
    replace_table(spark.range(4), path)
    with pytest.raises(Exception, match="made-up failure"):
        replace_table(spark.range(2).select(F.raise_error(F.lit("made-up failure")).alias("id")), path)
    assert spark.read.parquet(path).count() == 4 and os.listdir(scratch) == ["t"]


def test_a_table_can_be_replaced_by_what_is_read_from_it(spark, scratch):
    path = os.path.join(scratch, "t")
    assert replace_table(spark.range(4), path) is None
    old = replace_table(spark.read.parquet(path).where("id > 0"), path)
    assert spark.read.parquet(path).count() == 3 and spark.read.parquet(old).count() == 4


def test_one_write_fills_two_tables(spark, scratch):
    even, odd = os.path.join(scratch, "even"), os.path.join(scratch, "odd")
    replace_table(spark.range(2), odd)
    replace_split(spark.range(9).withColumn("is_even", F.col("id") % 2 == 0), "is_even", even, odd)
    assert {r.id for r in spark.read.parquet(even).collect()} == {0, 2, 4, 6, 8}
    assert {r.id for r in spark.read.parquet(odd).collect()} == {1, 3, 5, 7}
    replace_split(spark.range(3).withColumn("is_even", F.lit(True)), "is_even", even, odd)
    assert spark.read.parquet(even).count() == 3
    assert spark.read.parquet(odd).columns == ["id"] and spark.read.parquet(odd).count() == 0
    assert not [name for name in os.listdir(scratch) if "staging" in name]


def test_two_tables_are_written_without_sorting_their_rows(spark, scratch, monkeypatch):
    """A task may have a file open for each table, so that it needn't sort all its rows in memory."""
    open_files, stage = [], sinks._stage

    def staged(*args):
        open_files.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        return stage(*args)

    monkeypatch.setattr(sinks, "_stage", staged)
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    replace_split(spark.range(9).withColumn("is_even", F.col("id") % 2 == 0), "is_even", f"{scratch}/even", f"{scratch}/odd")
    assert open_files == [2] and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before

"""Distinct records of ranges of days, from stored sketches, against exact counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from table_views import tables_dir

from epicohort.plans import jobs
from epicohort.plans.record_sketches import RELATIVE_ERROR, distinct_records, latest_ranges, merge_sketches, read_sketches


def exact(patients, first, last, *by):
    within = patients.where(F.to_date("recorded_at").between(first, last))
    return {r[:-1]: r[-1] for r in map(tuple, within.groupBy(*by).agg(F.count_distinct("record_id")).collect())}


def test_any_range_is_estimated_from_sketches(spark, scratch):
    patients = jobs.load_patients(spark, tables_dir("0.01"))
    for until in ("2024-06-01", "2025-03-08", "2030-01-01"):
        sketches = merge_sketches(patients.where(F.col("received_at") < until), f"{scratch}/store")
    ranges = [(dt.date(2024, 1, 1), dt.date(2025, 12, 31)), (dt.date(2024, 5, 20), dt.date(2024, 9, 3)), (dt.date(2025, 2, 2), dt.date(2025, 2, 2))]
    for by in ((), ("disease",)):
        found = distinct_records(sketches, ranges, by).collect()
        for first, last in ranges:
            want = exact(patients, first, last, *by)
            got = {tuple(r)[2:-1]: r.est_records for r in found if (r.first_day, r.last_day) == (first, last)}
            assert got.keys() == want.keys()
            assert all(abs(got[k] - n) <= 4 * RELATIVE_ERROR * n for k, n in want.items())


def test_merges_read_new_days_alone(spark, scratch):
    day = dt.datetime(2024, 3, 4, 9)
    late = day + dt.timedelta(days=5)
    schema = "record_id bigint, disease string, recorded_at timestamp, received_at timestamp"
    first = spark.createDataFrame([(1, "x", day, day), (2, None, day, day), (3, "x", None, day), (None, "x", day, day)], schema)
    again = spark.createDataFrame([(1, "x", day, late), (4, "x", day, late)], schema)
    changed = first.withColumn("record_id", F.lit(77).cast("bigint"))  # rows of a merged day are not looked at again

    merge_sketches(first, scratch)
    for _ in range(2):
        sketches = merge_sketches(changed.unionByName(again), scratch)
    ranges = latest_ranges(sketches, (1, 3))
    assert ranges == [(day.date(), day.date()), (dt.date(2024, 3, 2), day.date())]
    found = sorted((str(r.first_day), r.disease or "", r.est_records) for r in distinct_records(sketches, ranges).collect())
    assert found == [("2024-03-02", "", 1), ("2024-03-02", "x", 2), ("2024-03-04", "", 1), ("2024-03-04", "x", 2)]


def test_empty_stores(spark, scratch):
    assert read_sketches(spark, scratch).count() == 0
    schema = "record_id bigint, disease string, recorded_at timestamp, received_at timestamp"
    sketches = merge_sketches(spark.createDataFrame([], schema), f"{scratch}/store")
    assert latest_ranges(sketches) == []
    assert distinct_records(sketches, [(dt.date(2024, 1, 1), dt.date(2024, 1, 2))]).count() == 0
    assert distinct_records(sketches, []).count() == 0

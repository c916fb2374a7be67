"""The log of changes against a full count after each day, and the registry's reads."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from table_views import data_dir

from epicohort.plans import jobs
from epicohort.plans.registry import merge_disease_counts, merge_landings, read_disease_changes, read_disease_counts
from epicohort.schema import PATIENT_COLUMN_NAMES


def recount(rows):
    """The log by its definition: the whole registry counted after each day."""
    order = lambda r: tuple((v is not None, v) for v in (r.received_at, r.source_file, *[r[c] for c in PATIENT_COLUMN_NAMES if c not in ("record_id", "received_at", "source_file")]))
    registry, log = {}, []
    for day in sorted({r.received_at.date() for r in rows}):
        before = {k: r.disease for k, r in registry.items()}
        for r in rows:
            if r.received_at.date() == day and (r.record_id not in registry or order(r) > order(registry[r.record_id])):
                registry[r.record_id] = r
        after = {k: r.disease for k, r in registry.items()}
        changed = [k for k in after if k not in before or before[k] != after[k]]
        gained, lost, size = Counter(after[k] for k in changed), Counter(before[k] for k in changed if k in before), Counter(after.values())
        log += [(day, d, gained[d], lost[d], size[d]) for d in gained.keys() | lost.keys()]
    return log, Counter(r.disease for r in registry.values())


def test_log_equals_a_recount_after_each_day(spark, scratch):
    patients = jobs.load_patients(spark, os.path.join(data_dir(), "odd")).where("received_at < '2024-03-01'")
    # Records that change their disease, also on one day and back again, made up for the test.
    again = patients.where("record_id % 5 = 0").selectExpr(*[{"disease": "IF(record_id % 10 = 0, NULL, 'Other') AS disease", "received_at": "received_at + INTERVAL 7 HOURS AS received_at"}.get(c, c) for c in patients.columns])
    back = patients.where("record_id % 15 = 0").selectExpr(*[{"received_at": "received_at + INTERVAL 9 DAYS AS received_at"}.get(c, c) for c in patients.columns])
    landed = patients.unionByName(again).unionByName(back)
    landed.write.parquet(f"{scratch}/landed")
    landed = spark.read.parquet(f"{scratch}/landed")
    log, counts = recount(landed.collect())
    key = lambda r: (r[0], r[1] is not None, r[1] or "")

    merge_disease_counts(landed.where("received_at < '2024-01-20'"), f"{scratch}/registry")
    merge_disease_counts(landed.where("received_at < '2024-02-03'"), f"{scratch}/registry")
    for _ in range(2):  # a repeated merge changes nothing
        found = merge_disease_counts(landed, f"{scratch}/registry")
        assert sorted(map(tuple, found.collect()), key=key) == sorted(log, key=key)
    assert {r.disease: r.patient_count for r in read_disease_counts(spark, f"{scratch}/registry").collect() if r.patient_count} == dict(counts)

    # A registry without counts gets them at any time, and keeps them whoever merges.
    plain, early = f"{scratch}/plain", landed.where("received_at < '2024-01-20'")
    merge_landings(early, plain)
    assert merge_disease_counts(early, plain).collect() == []
    merge_landings(landed, plain)
    late = [r for r in log if r[0] >= dt.date(2024, 1, 20)]
    assert sorted(map(tuple, read_disease_changes(spark, plain).collect()), key=key) == sorted(late, key=key)
    assert {r.disease: r.patient_count for r in read_disease_counts(spark, plain).collect() if r.patient_count} == dict(counts)


def test_merged_days_are_not_read_again(spark):
    from epicohort.plans.registry import not_merged

    patients = jobs.load_patients(spark, os.path.join(data_dir(), "odd"))
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in (*range(300), *range(310, 320))]
    new = patients.where(not_merged(days))
    plan = new._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters") :].split("\n")[0]
    assert "GreaterThanOrEqual(received_at" in pushed and "LessThan(received_at" in pushed
    assert {r.received_at.date() for r in new.collect()} == {r.received_at.date() for r in patients.collect()} - set(days)

"""Alerts, ratios, costs, forecast accuracy and the registry on small rows worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from epicohort import operators as ops
from epicohort.plans.registry import merge_landings
from epicohort.schema import PATIENT_COLUMN_NAMES, PATIENT_DDL

MONDAY = dt.datetime(2024, 1, 1, 12)


def _patients(spark, *rows: dict):
    usual = {"received_at": MONDAY, "recorded_at": MONDAY, "source_file": "a"}
    return spark.createDataFrame([tuple((usual | r).get(c) for c in PATIENT_COLUMN_NAMES) for r in rows], PATIENT_DDL)


def _cases(week: int, n: int, disease="Alpha", day: int = 0) -> list[dict]:
    at = MONDAY + dt.timedelta(weeks=week, days=day)
    return [{"record_id": 1000 * week + 100 * day + i, "disease": disease, "region": "North", "recorded_at": at} for i in range(n)]


def test_alert_needs_more_than_the_limit(spark):
    # Two cases in each of weeks 0 to 7 (mean 2, deviation 0): 3 cases are above the limit.
    steady = [c for w in range(8) for c in _cases(w, 2)]
    (alert,) = ops.weekly_outbreak_alerts(_patients(spark, *steady, *_cases(8, 3, day=6))).collect()
    assert tuple(alert) == ("Alpha", "North", dt.date(2024, 2, 26), 3, 2.0, 0.0)
    # Four cases in four of the eight weeks: mean 2, deviation 2, limit 6. Equality is no alert.
    uneven = [c for w in range(0, 8, 2) for c in _cases(w, 4)]
    assert ops.weekly_outbreak_alerts(_patients(spark, *uneven, *_cases(8, 6))).count() == 0
    assert ops.weekly_outbreak_alerts(_patients(spark, *uneven, *_cases(8, 7))).count() == 1


def test_alerts_ignore_repeats_and_the_first_eight_weeks(spark):
    rows = [*_cases(0, 1), *_cases(7, 9), *_cases(8, 2, None), *_cases(8, 2, None), *_cases(9, 3, None)]
    (alert,) = ops.weekly_outbreak_alerts(_patients(spark, *rows)).collect()
    assert (alert.disease, alert.cases, alert.baseline_mean) == (None, 3, 0.25)
    assert ops.weekly_outbreak_alerts(_patients(spark)).count() == 0


def test_standardised_ratios(spark):
    def row(country, disease, gender):
        return {"country": country, "disease": disease, "gender": gender, "birth_date": "1990"}

    rows = [row("AA", "x", "F"), row("AA", "y", "F"), row("AA", "x", None), row("BB", "x", "F"), row("BB", "x", "F"), row(None, "y", None)]
    found = {(r.country, r.disease): tuple(r)[2:] for r in ops.standardised_disease_ratios_by_country(_patients(spark, *rows)).collect()}
    # Three of four women and one of two without a gender have x; AA has two women and one without.
    assert found == {
        ("AA", "x"): (2, 2.0, 1.0),
        ("AA", "y"): (1, 1.0, 1.0),
        ("BB", "x"): (2, 1.5, pytest.approx(4 / 3)),
        (None, "y"): (1, 0.5, 2.0),
    }


def test_cost_burden_counts_each_record_once(spark):
    later = MONDAY + dt.timedelta(days=1)
    rows = [
        {"record_id": 1, "disease": "x", "subgroup_id": "S1"},
        {"record_id": 1, "disease": "x", "subgroup_id": "S2", "received_at": later},
        {"record_id": 2, "disease": "x", "subgroup_id": "s1"},
        {"record_id": 3, "disease": "y", "subgroup_id": "S2"},
        {"record_id": 4, "disease": None, "subgroup_id": "S3"},
    ]
    catalog = spark.createDataFrame([("S1", 30), ("S2", 10), ("S3", None)], "subgroup_id string, cost int")
    found = {r.disease: tuple(r)[1:] for r in ops.disease_cost_burden(_patients(spark, *rows), catalog).collect()}
    assert found == {"x": (2, 1, 30, 75.0), "y": (1, 1, 10, 25.0), None: (1, 0, None, None)}


def test_forecast_accuracy(spark):
    # One patient per year in training, so the line is flat at 1; the held-out years have 1 and 3.
    years = ["1981", "1982", "1980", "1985", "1985", "1985"]
    rows = [{"disease": "x", "birth_date": y} for y in years] + [{"disease": "y", "birth_date": "1980"}]
    (found,) = ops.forecast_accuracy_by_disease(_patients(spark, *rows)).collect()
    assert tuple(found) == ("x", 2, pytest.approx(math.sqrt(2)), 1.0, pytest.approx(-1.0))


def test_outlook_has_size_count_and_forecast(spark):
    rows = [{"disease": "x", "birth_date": str(y)} for y in range(1980, 2000)] + [{"disease": "x", "birth_date": "unknown"}]
    found = ops.top_disease_outlook(_patients(spark, *rows)).collect()
    assert [tuple(r) for r in found] == [("x", 21, 20, float(y), 1) for y in range(2026, 2031)]
    with pytest.raises(ops.NoTrainingRowsError):
        ops.top_disease_outlook(_patients(spark))


def test_registry_merges_days_once(spark, scratch):
    days = [MONDAY + dt.timedelta(days=i) for i in range(3)]
    rows = [
        {"record_id": 1, "disease": "old", "received_at": days[0]},
        {"record_id": 1, "disease": "old", "received_at": days[0]},
        {"record_id": 2, "disease": "only", "received_at": days[1]},
        {"record_id": 1, "disease": "new", "received_at": days[2]},
    ]
    landed = _patients(spark, *rows)
    want = [(1, "new", days[0], 3), (2, "only", days[1], 1)]

    def state(registry):
        return sorted((r.record_id, r.disease, r.first_received_at, r.copies_landed) for r in registry.collect())

    for day in [*days, days[1]]:
        registry = merge_landings(landed.where(landed.received_at == day), f"{scratch}/daily")
    assert state(registry) == want
    assert state(merge_landings(landed, f"{scratch}/at-once")) == want

    broken = landed.selectExpr(*[f"IF(record_id > 0, raise_error('made-up failure'), {c}) AS {c}" if c == "region" else c for c in landed.columns])
    later = broken.selectExpr(*[f"{c} + INTERVAL 9 DAYS AS {c}" if c == "received_at" else c for c in landed.columns])
    with pytest.raises(Exception, match="made-up failure"):
        merge_landings(later, f"{scratch}/daily")
    assert state(merge_landings(landed, f"{scratch}/daily")) == want
    assert sorted(os.listdir(f"{scratch}/daily")) == ["version-1", "version-2", "version-3"]

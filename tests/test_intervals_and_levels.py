"""Bootstrap intervals, smoothed ratios and levels of weekly cases, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from table_views import data_dir

from epicohort import operators as ops
from epicohort.operators.levels import level_starts
from epicohort.plans import jobs
from epicohort.schema import PATIENT_DDL

LOOKUP_DDL = "disease string, subgroup_id string, weight double, cause_description string, risk_factor string"


def patients(rows):
    """A patient table from one with some of its columns."""
    typed = rows.sparkSession.createDataFrame([], PATIENT_DDL).schema
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in typed])


def test_intervals_hold_the_true_share_as_often_as_stated(spark):
    # 400 diseases of 300 patients each; every patient is in S1 with probability 0.3.
    drawn = np.random.default_rng(5).random((400, 300)) < 0.3
    rows = [(1000 * d + i, f"d{d}", "S1" if in_s1 else "S2") for d, row in enumerate(drawn) for i, in_s1 in enumerate(row)]
    people = patients(spark.createDataFrame(rows, "record_id bigint, disease string, subgroup_id string"))
    lookup = spark.createDataFrame([(f"d{d}", "S1", 0.3, None, None) for d in range(400)], LOOKUP_DDL)
    found = ops.cause_share_intervals(people, lookup).collect()
    assert len(found) == 400
    assert 0.92 <= sum(r.weight_fits for r in found) / 400 <= 0.975
    # The normal interval of a share has the same width on average.
    width = np.mean([r.high_pct - r.low_pct for r in found])
    assert width == pytest.approx(100 * 2 * 1.96 * np.sqrt(0.3 * 0.7 / 300), rel=0.08)
    thrice = people.unionByName(people).unionByName(people)
    assert {tuple(r) for r in ops.cause_share_intervals(thrice, lookup).collect()} == {tuple(r) for r in found}


def test_intervals_keep_every_lookup_row(spark):
    folder = os.path.join(data_dir(), "odd")
    found = jobs.cause_share_intervals(spark, folder)
    plain = jobs.cause_attribution_by_disease(spark, folder)
    key = lambda r: tuple((v is not None, v) for v in r[:4])
    for a, b in zip(sorted(found.collect(), key=key), sorted(plain.collect(), key=key), strict=True):
        assert tuple(a)[:4] == tuple(b)[:4] and a.actual_contribution_pct == pytest.approx(b.actual_contribution_pct)
        if a.actual_contribution_pct is None:
            assert a.low_pct is a.high_pct is a.weight_fits is None
        else:
            assert 0 <= a.low_pct <= a.actual_contribution_pct <= a.high_pct <= 100
    none = spark.createDataFrame([], PATIENT_DDL)
    assert ops.cause_share_intervals(none, spark.createDataFrame([("x", "S", 1.0, None, None)], LOOKUP_DDL)).first().low_pct is None
    with pytest.raises(ValueError, match="between 0 and 1"):
        ops.cause_share_intervals(none, none, level=95)


def test_smoothing_moves_small_countries_to_the_mean(spark):
    # The disease is twice as common in B and in b as in A and C; c has too few patients to have any.
    sizes = {"A": (4000, 0.1), "B": (4000, 0.2), "C": (4000, 0.1), "b": (20, 0.2), "c": (3, 0)}
    rows = [(c, "x" if i < n * share else "y", "1990") for c, (n, share) in sizes.items() for i in range(n)]
    people = patients(spark.createDataFrame(rows, "country string, disease string, birth_date string"))
    found = {r.country: r for r in ops.smoothed_disease_ratios_by_country(people).where("disease = 'x'").collect()}
    assert found["B"].ratio == pytest.approx(found["b"].ratio) == pytest.approx(1.5, abs=0.01)
    assert found["B"].smoothed_ratio > 1.45 and 1 < found["b"].smoothed_ratio < 1.25
    assert (found["c"].observed_count, found["c"].ratio) == (0, 0.0) and 0.9 < found["c"].smoothed_ratio < 1
    assert ops.smoothed_disease_ratios_by_country(people.where("country = 'A'")).where("smoothed_ratio != 1").count() == 0
    assert ops.smoothed_disease_ratios_by_country(people.limit(0)).count() == 0


def _worth(cases, starts, penalty):
    parts = np.split(np.asarray(cases, dtype=float), starts[1:])
    return sum(p.sum() * np.log(p.mean()) if p.sum() else 0.0 for p in parts) - penalty * (len(parts) - 1)


@pytest.mark.parametrize("min_weeks", [1, 3])
def test_levels_equal_an_exhaustive_search(min_weeks):
    random = np.random.default_rng(3)
    for _ in range(60):
        n = int(random.integers(1, 11))
        cases = random.poisson(random.choice([0.3, 4, 12], n))
        cuts = [[0, *c] for k in range(n) for c in itertools.combinations(range(1, n), k)]
        cuts = [c for c in cuts if len(c) == 1 or min(np.diff([*c, n])) >= min_weeks]
        best = max(_worth(cases, c, 1.5) for c in cuts)
        found = level_starts(cases, 1.5, min_weeks)
        assert found in cuts and _worth(cases, found, 1.5) == pytest.approx(best)


def test_weekly_levels(spark):
    monday = dt.datetime(2024, 1, 1)
    # x: 5 cases a week, 15 from week 20 on, none from week 40 on. y has one case. The last week has a Monday only.
    counts = [5] * 20 + [15] * 20 + [0] * 11
    rows = [("x", 100 * w + i, monday + dt.timedelta(weeks=w, hours=i)) for w, n in enumerate(counts) for i in range(n)]
    rows += [(None, 1, monday + dt.timedelta(weeks=51, hours=-1)), ("x", 9999, monday + dt.timedelta(weeks=51))]
    people = patients(spark.createDataFrame(rows, "disease string, record_id bigint, recorded_at timestamp"))
    found = ops.weekly_case_levels(people.unionByName(people)).collect()
    day = lambda w: (monday + dt.timedelta(weeks=w)).date()
    assert sorted(map(tuple, found), key=lambda r: (r[0] or "", r[1])) == [
        (None, day(0), 51, pytest.approx(1 / 51), None),
        ("x", day(0), 20, 5.0, None),
        ("x", day(20), 20, 15.0, 3.0),
        ("x", day(40), 11, 0.0, 0.0),
    ]
    assert ops.weekly_case_levels(people.limit(0)).count() == 0
    assert ops.weekly_case_levels(people.where("record_id = 9999")).count() == 0  # no whole week


def test_levels_of_many_diseases_are_found_by_several_tasks(spark):
    monday = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(f"d{i}", i, monday + dt.timedelta(days=i)) for i in range(60)]
    people = patients(spark.createDataFrame(rows, "disease string, record_id bigint, recorded_at timestamp"))
    tasks = ops.weekly_case_levels(people).select("disease", F.spark_partition_id().alias("task"))
    assert tasks.select("task").distinct().count() > 1

"""Nowcasts, odds, matched controls and releases against plain Python over the same patients."""

from __future__ import annotations

import datetime as dt
import math
import os
import unicodedata
from collections import Counter, defaultdict

import pytest
from table_views import data_dir, tables_dir

from epicohort import operators as ops
from epicohort.plans import jobs
from epicohort.operators.quality import first_landed_copies

BANDS = ((20, "0-19"), (40, "20-39"), (60, "40-59"), (80, "60-79"), (math.inf, "80+"))
FOLDERS = {"sf0.001": lambda: tables_dir("0.001"), "odd": lambda: os.path.join(data_dir(), "odd")}


def band(age):
    return None if age is None else next(name for edge, name in BANDS if age < edge)


@pytest.fixture(scope="module", params=sorted(FOLDERS))
def folder(request):
    return FOLDERS[request.param]()


@pytest.fixture(scope="module")
def people(spark, folder):
    """First landed copies with their age, and the top disease among them."""
    rows = ops.patient_age(ops.first_landed_copies(jobs.load_patients(spark, folder))).collect()
    ages = {r.record_id: r.age for r in rows}
    firsts = ops.first_landed_copies(jobs.load_patients(spark, folder)).collect()
    counts = Counter(r.disease for r in firsts)
    return firsts, ages, min(counts, key=lambda d: (-counts[d], d is None, d or ""))


def test_nowcast(spark, folder, people):
    as_of, week = dt.datetime(2025, 9, 29), lambda t: t.date() - dt.timedelta(days=t.weekday())
    cases = [(r.disease, week(r.recorded_at), max(0, (week(r.received_at) - week(r.recorded_at)).days // 7), r.received_at < as_of) for r in people[0]]
    growth = {}
    for d in range(1, 14):
        old = [c[2] for c in cases if c[3] and (as_of.date() - c[1]).days > 7 * d]
        growth[d] = sum(x <= d for x in old) / max(1, sum(x < d for x in old)) if any(x < d for x in old) else 1
    want = defaultdict(lambda: [0, 0])
    for disease, start, _, known in cases:
        if 7 <= (as_of.date() - start).days <= 91:
            want[disease, start][0] += known
            want[disease, start][1] += 1
    found = {(r.disease, r.week_start): (r.known_cases, r.final_cases, r.expected_cases) for r in jobs.nowcast_weekly_cases(spark, folder).collect()}
    assert found.keys() == want.keys()
    for (disease, start), (known, final) in want.items():
        expected = known * math.prod(growth[d] for d in range((as_of.date() - start).days // 7, 14))
        assert found[disease, start] == (known, final, pytest.approx(expected))


def test_nowcast_is_nearer_to_the_truth_than_known_cases(spark):
    found = jobs.nowcast_weekly_cases(spark, tables_dir("0.1")).where("week_start >= '2025-09-01'").groupBy().sum().first()
    known, final, expected = found["sum(known_cases)"], found["sum(final_cases)"], found["sum(expected_cases)"]
    assert abs(expected - final) < abs(known - final) / 2
    with pytest.raises(ValueError, match="Monday"):
        ops.nowcast_weekly_cases(None, dt.date(2025, 9, 30))


def test_smoking_odds(spark, folder, people):
    firsts, ages, _ = people
    strata = defaultdict(Counter)
    for r in firsts:
        if r.smoking_status in ("Yes", "No"):
            strata[r.gender, band(ages[r.record_id])][r.disease, r.smoking_status] += 1
    found = {r.disease: tuple(r)[1:] for r in jobs.smoking_odds_by_disease(spark, folder).collect()}
    assert found.keys() == {d for s in strata.values() for d, _ in s}
    for disease, row in found.items():
        terms = []
        for s in strata.values():
            a, b = s[disease, "Yes"], s[disease, "No"]
            c, d = (sum(n for (_, x), n in s.items() if x == y) - mine for y, mine in (("Yes", a), ("No", b)))
            n = a + b + c + d
            terms.append((a, b, a * d / n, b * c / n, (a + d) / n, (b + c) / n))
        r, s = sum(t[2] for t in terms), sum(t[3] for t in terms)
        ratio = r / s if s else None
        error = r and s and math.sqrt(
            sum(p * x for *_, x, _, p, _ in terms) / (2 * r * r) + sum(p * y + q * x for _, _, x, y, p, q in terms) / (2 * r * s) + sum(q * y for _, _, _, y, _, q in terms) / (2 * s * s)
        )
        limits = [ratio * math.exp(z * error) if r and s else None for z in (-1.96, 1.96)]
        assert row == pytest.approx((sum(t[0] for t in terms), sum(t[1] for t in terms), ratio, *limits)), disease


def test_controls(spark, folder, people):
    firsts, ages, top = people
    fold = lambda s: unicodedata.normalize("NFC", s).strip().lower()
    traits = {r.record_id: (ages[r.record_id], r.gender, r.country) for r in firsts}
    disease = {r.record_id: r.disease for r in firsts}
    found = jobs.match_cohort_controls(spark, folder).collect()
    assert sorted(r.record_id for r in found) == sorted(k for k, d in disease.items() if d == top)
    used = [c for r in found for c in r.control_ids]
    assert len(used) == len(set(used))
    free = Counter(traits[k] for k, d in disease.items() if d is not None and fold(d) != fold(top))
    groups = defaultdict(list)
    for r in found:
        assert tuple(r)[1:4] == traits[r.record_id]
        assert all(traits[c] == traits[r.record_id] and fold(disease[c]) != fold(top) for c in r.control_ids)
        groups[traits[r.record_id]].append(len(r.control_ids))
    for group, sizes in groups.items():
        assert sum(sizes) == (0 if None in group else min(free[group], 2 * len(sizes))) and max(sizes) - min(sizes) <= 1
    again = jobs.match_cohort_controls(spark, folder).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, again))


def check_release(rows, k, wanted):
    """Every patient is there, in one of groups that are apart, large enough and can't be cut."""
    lists = [tuple(map(tuple, r[:5])) for r in rows]
    order = lambda v: (v is None, (v or "").encode())
    groups = defaultdict(list)
    for cell, n in wanted.items():
        (home,) = [g for g in set(lists) if all(v in values for v, values in zip(cell, g))]
        groups[home].append((cell, n))
    assert Counter(lists) == {g: sum(n for _, n in cells) for g, cells in groups.items()}
    for group, cells in groups.items():
        assert sum(n for _, n in cells) >= k
        for i, values in enumerate(group):
            assert list(values) == sorted({c[i] for c, _ in cells}, key=order)
            for at in range(1, len(values)):
                below = sum(n for c, n in cells if c[i] in values[:at])
                assert min(below, sum(n for _, n in cells) - below) < k


def test_release(spark, folder, people):
    firsts, ages, top = people
    cohort = Counter((band(ages[r.record_id]), r.gender, r.country, r.region, r.income_level) for r in firsts if r.disease == top)
    found = jobs.release_anonymous_cohort(spark, folder)
    assert found.columns == ["age_groups", "genders", "countries", "regions", "income_levels", "subgroup_id", "smoking_status", "bmi", "comorbidity"]
    check_release(found.collect(), 10, cohort)


def test_release_of_few_patients(spark, scratch):
    rows = [(str(1950 + i % 50), "F", "AA", None, "Low", "S1", "No", 20.0, 1) for i in range(9)]
    frame = spark.createDataFrame(rows, "birth_date string, gender string, country string, region string, income_level string, subgroup_id string, smoking_status string, bmi double, comorbidity int")
    assert ops.release_anonymous_cohort(frame, f"{scratch}/a").collect() == []
    assert ops.release_anonymous_cohort(frame.limit(0), f"{scratch}/b").collect() == []
    assert ops.release_anonymous_cohort(frame, f"{scratch}/c", k=9).count() == 9


def test_copies_are_sorted_after_the_shuffle(spark):
    """A task then sorts its share of the records, not all rows of the files it reads."""
    rows = spark.range(10).selectExpr("id AS record_id", "current_timestamp() AS received_at", "'f' AS source_file", "'x' AS disease")
    plan = first_landed_copies(rows)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Sort" not in plan[plan.index("Exchange") :]


def test_controls_are_found_among_patients_that_were_kept(spark, folder, scratch):
    """The records are read once, for the table of first copies; everything else reads that table."""
    found = jobs.match_cohort_controls(spark, folder, scratch)
    assert found.inputFiles() and all(f"{scratch}/people/" in name for name in found.inputFiles())

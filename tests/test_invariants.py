"""Relations between reports that must hold on any input, checked on the scale-factor tables."""

from __future__ import annotations

import pytest
from table_views import tables_dir
from pyspark.sql import functions as F

from epicohort import operators as ops
from epicohort.plans import jobs


@pytest.fixture(scope="module")
def patients(spark):
    return jobs.load_patients(spark, tables_dir("0.01")).cache()


@pytest.fixture(scope="module")
def groups(spark):
    return jobs.load_disease_groups(spark, tables_dir("0.01")).cache()


def _by_disease(df, value):
    return {r["disease"]: r[value] for r in df.collect()}


def _null_safe_join(left, right, keys):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return left.join(right, cond)


def test_age_breakdowns_sum_to_each_disease(patients):
    sizes = _by_disease(ops.disease_counts(patients), "patient_count")
    by_age = ops.age_gender_by_disease(patients).groupBy("disease").agg(F.sum("count").alias("n"))
    assert _by_disease(by_age, "n") == sizes
    bands = ops.age_bands_by_disease(patients).groupBy("disease").agg(
        F.sum("disease_count").alias("n"), F.sum("prevalence_percentage").alias("pct")
    )
    assert _by_disease(bands, "n") == sizes
    assert all(abs(p - 100.0) < 1e-9 for p in _by_disease(bands, "pct").values())


def test_every_dimension_sums_to_each_disease(patients):
    sizes = _by_disease(ops.disease_counts(patients), "patient_count")
    per_dim = ops.demographics_by_disease(patients).groupBy("disease", "dimension").agg(F.sum("patient_count").alias("n"))
    rows = per_dim.collect()
    assert len(rows) == 4 * len(sizes)
    assert all(r["n"] == sizes[r["disease"]] for r in rows)


def test_smoking_split_sums_to_the_cause_share(patients, groups):
    keys = ["disease", "subgroup_id", "cause_description"]
    causes = ops.cause_attribution_by_disease(patients, groups).dropDuplicates(keys[:2]).select(
        "disease", "subgroup_id", "actual_contribution_pct"
    )
    risk = (
        ops.risk_factor_attribution_by_disease(patients, groups)
        .dropDuplicates(["disease", "subgroup_id", "smoking_status"])
        .groupBy("disease", "subgroup_id")
        .agg(F.sum("actual_contribution_pct").alias("split_total"))
    )
    joined = _null_safe_join(causes, risk, ["disease", "subgroup_id"]).collect()
    assert joined
    for r in joined:
        if r["actual_contribution_pct"] is None:
            assert r["split_total"] is None
        else:
            assert r["split_total"] == pytest.approx(r["actual_contribution_pct"], rel=1e-9)


def test_high_risk_segments_sum_to_the_high_risk_share(patients):
    shares = _by_disease(ops.high_risk_share_by_disease(patients), "high_risk_count")
    segments = ops.high_risk_segments_by_disease(patients).groupBy("disease").agg(F.sum("high_risk_count").alias("n"))
    got = _by_disease(segments, "n")
    assert got == {d: n for d, n in shares.items() if n > 0}


def test_series_total_is_the_current_count(patients):
    series = ops.birth_year_counts(patients).agg(F.sum("patient_count")).collect()[0][0]
    assert ops.current_count(patients).first()["current_count"] == series
    assert series <= ops.cohort_size(patients).first()["total_patients"]


@pytest.mark.parametrize(
    "report",
    [
        lambda p: ops.top_diseases(p),
        lambda p: ops.top_disease_demographics(p),
        lambda p: ops.forecast_by_disease(p),
        lambda p: ops.first_landed_copies(p),
    ],
)
def test_repartitioning_changes_nothing(patients, report):
    def rows(df):
        # Sums of doubles may differ in the last bits with the summation order.
        return sorted(repr(tuple(round(v, 9) if isinstance(v, float) else v for v in r)) for r in df.collect())

    assert rows(report(patients)) == rows(report(patients.repartition(7, "country")))

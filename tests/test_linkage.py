"""Diagnosis codes and links of referral letters. All names and letters are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import unicodedata

import numpy as np
import pytest
from table_views import data_dir, tables_dir

from epicohort import operators as ops
from epicohort.operators.linkage import FIELDS, match_chances, nearest_names
from epicohort.plans import jobs


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def nearest(text, names, k):
    near = sorted((distance(text, n), n) for n in names)
    if near and near[0][0] <= k and (len(near) == 1 or near[1][0] > near[0][0]):
        return near[0][1], near[0][0]


@pytest.mark.parametrize("k", [1, 3])
def test_same_names_as_comparing_all_pairs(spark, k):
    pick = random.Random(k)
    word = lambda low, high: "".join(pick.choice("abc é") for _ in range(pick.randint(low, high)))
    names = {word(0, 12) for _ in range(60)}
    texts = {word(0, 14) for _ in range(300)} | {n[:4] + pick.choice("xyz") + n[5:] for n in names} | {"x" * 5000}
    frames = [spark.createDataFrame([(t,) for t in part], f"{name} string") for part, name in ((texts, "text"), (names, "name"))]
    found = {r["text"]: (r["name"], r["edits"]) for r in nearest_names(*frames, k).collect()}
    want = {t: nearest(t, names, k) for t in texts}
    assert found == {t: n for t, n in want.items() if n}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_codes_of_whole_tables(spark, scratch, folder):
    tables = os.path.join(data_dir(), folder)
    fold = lambda s: " ".join(unicodedata.normalize("NFC", s).lower().split())
    names = {}
    for r in sorted(spark.read.parquet(f"{tables}/disease_catalog.parquet").collect(), key=lambda r: r.disease_id):
        if r.disease_name is not None:
            names.setdefault(fold(r.disease_name), (r.disease_id, r.disease_name))
    found = jobs.code_referral_diagnoses(spark, tables, scratch + "/codes").collect()
    assert len(found) == spark.read.parquet(f"{tables}/referrals.parquet").count()
    unclear = set()
    for r in found:
        best = nearest(fold(r.diagnosis), names, 3) if r.diagnosis is not None else None
        assert tuple(r)[2:] == ((*names[best[0]], best[1]) if best else (None, None, None)), r
        unclear |= {r.diagnosis} - {None} if not best else set()
    assert {r.diagnosis for r in spark.read.parquet(scratch + "/codes/review").collect()} == unclear


def test_chances_follow_the_counts():
    """Counts that follow the model exactly give the model back."""
    true, other, share = np.array([0.95, 0.8, 0.7, 0.9, 0.85]), np.array([0.5, 0.2, 0.4, 0.05, 0.01]), 0.3
    bits = np.arange(32)[:, None] >> np.arange(len(FIELDS)) & 1
    of = lambda p: np.prod(np.where(bits, p, 1 - p), axis=1)
    yes, no = share * of(true), (1 - share) * of(other)
    found = match_chances(dict(enumerate((yes + no) * 1e6)), dict(enumerate(other)))
    assert np.abs(found - yes / (yes + no)).max() < 1e-4


def test_hidden_record_ids_are_found_again(spark, scratch):
    patients = ops.last_landed_copies(jobs.load_patients(spark, tables_dir("0.01")))
    hidden = patients.where("record_id % 7 = 0 AND birth_date LIKE '____-__-__' AND country IS NOT NULL").selectExpr(
        "record_id AS referral_id", "birth_date", "upper(gender) AS gender", "' ' || country AS country", "IF(record_id % 5 = 0, 'moved', region) AS region",
        "smoking_status", "disease AS diagnosis", "CAST(CAST(recorded_at AS date) AS string) AS last_visit",
    )
    catalog = patients.groupBy("disease").count().selectExpr("hash(disease) AS disease_id", "disease AS disease_name")
    found = ops.link_referrals_to_patients(hidden, patients, catalog, f"{scratch}/links").collect()
    linked = [r for r in found if r.record_id is not None]
    assert len(found) == hidden.count()
    assert sum(r.record_id == r.referral_id for r in linked) >= 0.99 * len(linked)
    assert len(linked) >= 0.9 * len(found)


def test_no_candidates_and_equal_candidates(spark, scratch):
    day = dt.datetime(2025, 1, 2, 12)
    person = ("1980-01-01", "F", "AA", "North", "No", "Flu", day)
    patients = spark.createDataFrame([(1, *person), (2, *person)], "record_id bigint, birth_date string, gender string, country string, region string, smoking_status string, disease string, recorded_at timestamp")
    letters = spark.createDataFrame([(7, "1980-01-01", "F", "AA", "North", "No", "flu", "2025-01-02"), (8, "1980-02-31", "F", "AA", None, None, None, None)], "referral_id bigint, birth_date string, gender string, country string, region string, smoking_status string, diagnosis string, last_visit string")
    catalog = spark.createDataFrame([(1, "Flu"), (2, None)], "disease_id bigint, disease_name string")
    found = {r.referral_id: r for r in ops.link_referrals_to_patients(letters, patients, catalog, f"{scratch}/a").collect()}
    assert found[7].record_id is None and found[7].match_probability is not None and found[8].match_probability is None
    found = ops.link_referrals_to_patients(letters, patients.limit(0), catalog, f"{scratch}/b").collect()
    assert [tuple(r)[1:] for r in found] == [(None, None)] * 2


def test_links_keep_the_last_copies_for_all_their_steps(spark, scratch):
    folder = tables_dir("0.001")
    jobs.link_referrals_to_patients(spark, folder, scratch)
    assert spark.read.parquet(f"{scratch}/people").count() == jobs.load_patients(spark, folder).select("record_id").distinct().count()

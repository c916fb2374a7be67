"""Texts and insults are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from epicohort.llm import toxicity as module
from epicohort.llm.toxicity import Examples, toxicity


def made_up(number, seed=1):
    """Random words; a fifth of the texts has insults, whose endings vary."""
    pick = random.Random(seed)
    letters = "abcdefgh"
    word = lambda: "".join(pick.choice(letters) for _ in range(pick.randint(2, 7)))
    out = []
    for i in range(number):
        toxic = i % 5 == 0
        words = [word() for _ in range(pick.randint(30, 120))]
        if toxic:
            for _ in range(pick.randint(2, 6)):
                words.insert(pick.randrange(len(words)), pick.choice(["zorp", "quilm", "vrank"]) + word()[:3])
        out.append((i, " ".join(words), int(toxic)))
    return out


def test_unseen_texts_get_the_right_scores(spark):
    rows = made_up(1200)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int").repartition(4)
    found = toxicity(docs, docs.where("doc_id < 600").select("doc_id", "toxic")).collect()
    assert len(found) == len(rows)
    assert all((r.score >= 0.5) == (r.doc_id % 5 == 0) for r in found)
    for r in found:
        assert 0 <= r.score <= 1 and all(e["key"] < 600 for e in r.evidence)
        assert [e["cosine"] for e in r.evidence] == sorted((e["cosine"] for e in r.evidence), reverse=True)


def test_nearest_are_those_of_comparing_all(monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 7)
    pick = np.random.default_rng(5)
    Row = lambda **k: type("Row", (), k)
    rows = []
    for i in range(300):
        found = sorted(pick.choice(12, pick.integers(0, 5), replace=False).tolist())
        rows.append(Row(found=found, times=pick.integers(1, 5, len(found)).tolist(), words=int(pick.integers(0, 50)), toxic=i % 2, key=i))
    index = Examples(rows, pick.uniform(1, 5, 13))
    dense = np.zeros((len(index.keys), 13))
    for i, key in enumerate(index.keys):
        terms, weights = index.vector(rows[key].found, rows[key].times, rows[key].words)
        dense[i, terms] = weights
    for row in rows[:100]:
        terms, weights = index.vector(row.found, row.times, row.words)
        places, cosines = index.nearest(terms, weights, 9)
        every = dense[:, terms] @ weights
        if len(terms):
            assert cosines == pytest.approx(np.sort(every)[::-1][:9]) and every[places] == pytest.approx(cosines)


def test_odd_rows(spark):
    rows = made_up(300) + [(900, None, None), (901, "", 1), (902, "?!", 0), (None, "abc zorpa", 1), (3, "abc", 0), (904, "zorpa quilmb " * 50_000, None)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id bigint, text string, toxic int, score string, key string")
    labels = docs.select("doc_id", "toxic")
    found = {r.doc_id: r for r in toxicity(docs, labels).collect()}
    assert len(found) == len({r[0] for r in rows}) and toxicity(docs, labels).count() == len(rows)
    assert found[904].score > 0.5 and found[900].score == found[902].score and found[900].evidence == []
    assert {r.score for r in toxicity(docs, labels.where("toxic = 0")).collect()} == {0.0}
    assert {r.score for r in toxicity(docs, labels.where("toxic > 5")).collect()} == {0.0}
    assert toxicity(docs.where("doc_id > 9999"), labels).collect() == []

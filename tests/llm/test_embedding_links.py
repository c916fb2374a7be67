from __future__ import annotations

import numpy as np
import pytest

from epicohort.llm import embedding_links as module
from epicohort.llm.embedding_links import embedding_links


def by_hand(vectors, cosine=0.9):
    keys = [k for k, v in vectors if v and None not in v and np.isfinite(v).all() and np.any(v)]
    unit = np.array([np.array(dict(vectors)[k], dtype=float) for k in keys])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= cosine
    group = {k: k for k, _ in vectors}
    for _ in keys:
        before = dict(group)
        for i, k in enumerate(keys):
            group[k] = min(group[keys[j]] for j in np.flatnonzero(near[i]))
        if before == group:
            break
    links = {k: int(near[i].sum()) - 1 for i, k in enumerate(keys)}
    return {k: (links.get(k, 0), group[k]) for k, _ in vectors}


@pytest.mark.parametrize("cell,piece", [(1000, 4096), (40, 50)])
def test_same_links_as_comparing_all_pairs(spark, monkeypatch, cell, piece):
    monkeypatch.setattr(module, "CELL", cell)
    pick = np.random.default_rng(4)
    centres = pick.standard_normal((150, 24))
    rows = [c for c in centres] + [centres[i % 30] + 0.15 * pick.standard_normal(24) for i in range(300)] + [centres[0]] * 20 + [3 * centres[1]]
    vectors = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(rows)]
    vectors += [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [None] * 24), (9004, []), (9005, [float("inf")] + [1.0] * 23)]
    frame = spark.createDataFrame([(k, v, "x") for k, v in vectors], "vec_id bigint, embedding array<float>, id string")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_links(frame, piece=piece).collect()}
    wanted = by_hand(vectors)
    assert found.keys() == wanted.keys()
    assert all(found[k][0] <= wanted[k][0] for k in wanted)  # no link below the threshold
    assert sum(n for n, _ in found.values()) >= 0.99 * sum(n for n, _ in wanted.values())
    assert sum(found[k] == wanted[k] for k in wanted) >= 0.97 * len(wanted)


def test_empty_table_and_different_lengths(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), (4, [2.0, 0.0])], "vec_id bigint, embedding array<float>")
    found = {r.vec_id: r.component_id for r in embedding_links(frame).collect()}
    assert found[2] == 2 and found[4] == 1
    assert embedding_links(frame.where("vec_id > 9")).collect() == []


@pytest.mark.parametrize("cell", [1000, 30])
def test_finds_pairs_just_above_the_threshold(spark, monkeypatch, cell):
    monkeypatch.setattr(module, "CELL", cell)
    pick = np.random.default_rng(9)
    first, other = pick.standard_normal((2, 1500, 48))
    first /= np.linalg.norm(first, axis=1)[:, None]
    other -= np.einsum("ij,ij->i", first, other)[:, None] * first
    other /= np.linalg.norm(other, axis=1)[:, None]
    cosines = pick.uniform(0.9001, 0.905, 1500)[:, None]
    second = cosines * first + np.sqrt(1 - cosines**2) * other
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.concatenate([first, second]))], "vec_id bigint, embedding array<double>")
    found = {r.vec_id: r.component_id for r in embedding_links(frame).collect()}
    assert np.mean([found[i + 1500] == i for i in range(1500)]) >= 0.98


def test_unrelated_vectors_are_not_fetched_for_comparison():
    planned = module.plan(1_000_000)
    codes = module._bytes(np.random.default_rng(2).standard_normal((2000, module.PROJECTIONS))).astype(np.int16)
    counts = (np.abs(codes[:1000] - codes[1000:]) <= module.WINDOW).sum(axis=1)
    assert counts.max() < planned.collisions

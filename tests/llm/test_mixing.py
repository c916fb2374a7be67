from __future__ import annotations

from collections import defaultdict

import pytest

from pyspark.sql import functions as F

from epicohort.llm import mixing
from epicohort.llm.mixing import MAX_REPEATS, WEIGHTS, mix_sources, pareto_rank


def targets_by_hand(sizes):
    """Share by weight; fix sources at their limit; share again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(order)}
    out, left, free = {}, float(sum(sizes.values())), set(order)
    while free:
        each = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * each >= MAX_REPEATS * sizes[s]}
        if not full:
            return out | {s: weight[s] * each for s in free}
        for s in full:
            out[s] = MAX_REPEATS * sizes[s]
            left -= out[s]
        free -= full
    return out


@pytest.mark.parametrize("counts", [{"a": 900, "b": 30, "c": 20, "é": 400, None: 50}, {"a": 5, "b": 500}, {"only": 40}])
def test_targets_and_words_taken(spark, counts):
    rows = [(f"{s}{i}", "word " * (1 + i % 9), s) for s, n in counts.items() for i in range(n)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id string, text string, source string")).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
        assert 0 <= r.copies <= MAX_REPEATS
    assert len(found) == len(rows)
    assert target == pytest.approx(targets_by_hand(dict(sizes)))
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 9, s


def test_same_choice_as_going_down_the_ranking(spark, monkeypatch):
    monkeypatch.setattr(mixing, "CUTS", 2)
    rows = [(i, "word " * (1 + i * i % 97 + 4000 * (i % 211 == 7)), f"s{i % 7 * (i % 3)}") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    found = {r.doc_id: r for r in mix_sources(docs).withColumn("rank", pareto_rank(F.col("size"), "doc_id", "source")).collect()}
    for source in {r[2] for r in rows}:
        own = sorted((r for r in found.values() if r.source == source), key=lambda r: r["rank"])
        whole = min(r.copies for r in own)
        left, taken, behind = own[0].target - whole * own[0].source_size, set(), 0
        for r in own:
            if r.size <= left and behind < mixing.NEXT:
                left -= r.size
                taken.add(r.doc_id)
            behind += bool(behind) or r.doc_id not in taken
        assert {r.doc_id for r in own if r.copies > whole} == taken, source


def test_same_rows_give_the_same_mix(spark):
    rows = spark.createDataFrame([(i, "a b c " * (i % 5), f"s{i % 4}") for i in range(400)], "doc_id int, text string, source string")
    a, b = ({r.doc_id: r.copies for r in mix_sources(rows.repartition(n)).collect()} for n in (1, 7))
    assert a == b


def test_odd_rows(spark):
    rows = [(1, None, None, "x"), (2, "", "a", "x"), (3, " \t\n", "a", "x"), (4, "one two", "a", "x"), (4, "one two", "a", "x"), (None, "three", None, "x"), (6, "w " * 50_000, "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, target string")
    found = mix_sources(docs).collect()
    assert sorted(r.size for r in found) == [0, 0, 0, 1, 2, 2, 50_000]
    assert dict(mix_sources(docs).dtypes)["target"] == "double"
    clashing = docs.selectExpr("*", "1 AS rank", "2 AS stop", "3 AS _source", "4 AS doc")
    assert {(r["rank"], r.stop, r._source, r.doc) for r in mix_sources(clashing).collect()} == {(1, 2, 3, 4)}
    assert mix_sources(docs.where("doc_id > 99")).collect() == []
    assert all(r.copies == 0 for r in mix_sources(docs.where("doc_id < 4")).collect())

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from epicohort.llm import resampling
from epicohort.llm.resampling import importance_resampling, row_at

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [crc32(w.encode()) % 10_000 for w in WORD.findall(lower)]


def by_hand(docs, target, per_cent, seed):
    """Scores and ranks by their definition, in one sorted list."""
    s, t = (Counter(b for text in texts for b in buckets(text)) for texts in ([d[1] for d in docs], target))
    everything = [sum(c.values()) + 10_000 for c in (s, t)]
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * everything[0] / ((s[b] + 1) * everything[1])))
    out = {}
    for key, text in docs:
        found = buckets(text)
        h = int(sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found)) // len(found) if found else 0
        out[key] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((-v[2], k) for k, v in out.items() if v[0] >= 20)
    for rank, (_, key) in enumerate(able[: len(able) * per_cent // 100], 1):
        out[key][3] = rank
    return out


def test_same_draw_as_sorting_everything(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PIVOTS", 3)
    monkeypatch.setattr(resampling, "PIECE", 40)
    docs = [(i, " ".join(f"W{(i * j) % 97}é,B{j % (3 + i % 5)}" for j in range(i % 60))) for i in range(700)]
    docs += [(800, None), (801, ""), (802, "..."), (803, "x" * 300_000 + " y" * 200_000), (804, "ÀÉ́a_b")]
    target = ["b1 b2 w3é", None, "B1 b1"]
    frame = spark.createDataFrame([(*d, 7) for d in docs], "doc_id bigint, text string, score int").repartition(5)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    found = {r.doc_id: [*r][1:] for r in importance_resampling(frame, goal, 30, 5).collect()}
    assert found == by_hand(docs, target, 30, 5)


def test_every_place_is_found_among_ties(spark):
    rows = [(i % 4, None if i % 7 == 0 else i % 5, i) for i in range(90)]
    frame = spark.createDataFrame(rows, "score bigint, key bigint, place bigint").cache()
    order = sorted(rows, key=lambda r: (-r[0], r[1] is None, r[1] or 0, r[2]))
    for number in (1, 2, 33, 60, 90):
        assert tuple(row_at(frame, number)) == order[number - 1]


def test_repeated_and_null_keys_and_empty_tables(spark):
    text = "word " * 30
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "few words")], "doc_id bigint, text string")
    none = docs.where("doc_id > 9")
    found = importance_resampling(docs, none, 67).collect()
    assert len(found) == 4 and sorted(r.rank for r in found if r.rank) == [1, 2]
    assert importance_resampling(none, docs).collect() == []
    assert all(r.rank is None for r in importance_resampling(docs, docs, 0).collect())


@pytest.mark.parametrize("per_cent", [10, 100])
def test_ranks_are_complete(spark, per_cent):
    docs = spark.range(1000).selectExpr("id AS doc_id", "repeat('some words ', 20) AS text")
    ranks = sorted(r.rank for r in importance_resampling(docs, docs, per_cent).collect() if r.rank)
    assert ranks == [*range(1, 10 * per_cent + 1)]

from __future__ import annotations

import os
import random
import re

import pytest

from epicohort.llm.components import components
from epicohort.llm.near_duplicates import near_duplicates
from epicohort.llm.tables import read_table


def by_hand(docs, percent=85):
    """Compare every pair of sets of word runs, then follow the links."""
    sets = {}
    for key, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    owner = {k: k for k in sets}

    def top(k):
        while owner[k] != k:
            k = owner[k]
        return k

    keys = sorted(k for k in sets if sets[k])
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            x, y = sets[a], sets[b]
            if min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)) and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((top(a), top(b)))
                owner[high] = low
    return {k: (len(sets[k]), top(k)) for k in sets}


def found(frame):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in frame.collect()}


def versions(pick, n, words=120, changes=2):
    """One made-up text and versions of it with a few words changed."""
    base = [f"w{pick.randint(0, 5000)}" for _ in range(words)]
    out = []
    for _ in range(n):
        text = list(base)
        for _ in range(pick.randint(0, changes)):
            text[pick.randrange(words)] = f"x{pick.randint(0, 5000)}"
        out.append(" ".join(text))
    return out


@pytest.mark.parametrize("node", [2000, 12])
def test_same_components_as_comparing_all_pairs(spark, node):
    pick = random.Random(node)
    texts = versions(pick, 70) + [t for _ in range(40) for t in versions(pick, pick.randint(1, 4))]
    texts += [texts[0]] * 30 + [None, "", " \t ", "One two", "one TWO", "one", "É a", "é a", "same " * 30_000]
    docs = list(enumerate(texts))
    pick.shuffle(docs)
    frame = spark.createDataFrame([(k, t, "x") for k, t in docs], "doc_id bigint, text string, id string")
    result = near_duplicates(frame, node=node)
    assert found(result) == by_hand(docs)
    assert all(r.kept == (r.doc_id == r.component_id) for r in result.collect())


def test_isolated_pairs_among_texts_on_one_template(spark):
    # Made-up texts that share 88 of 100 runs, below the limit; a few have one partner above it.
    pick = random.Random(5)
    template, docs = [f"w{i}" for i in range(92)], []
    for i in range(1500):
        own = [f"x{i}_{j}" for j in range(12)]
        docs.append(template + own)
        if i % 25 == 0:
            docs.append(template + own[:-3] + [f"y{i}_{j}" for j in range(3)])
    docs = list(enumerate(map(" ".join, docs)))
    pick.shuffle(docs)
    expected = by_hand(docs)
    assert len({c for _, c in expected.values()}) == 1500
    assert found(near_duplicates(spark.createDataFrame(docs, "doc_id bigint, text string"), node=50)) == expected


@pytest.mark.parametrize("percent", [80, 60, 40])
def test_other_limits(spark, percent):
    pick = random.Random(percent)
    docs = list(enumerate(t for _ in range(60) for t in versions(pick, 5, changes=(100 - percent) // 4)))
    assert found(near_duplicates(spark.createDataFrame(docs, "doc_id bigint, text string"), percent=percent)) == by_hand(docs, percent)


def test_whole_table(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    assert found(near_duplicates(docs)) == by_hand([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def test_empty_table_and_repeated_keys(spark):
    rows = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (1, "other words"), (None, "a b c d e f"), (3, "other words")], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.component_id) for r in near_duplicates(rows).collect()) == [(0, 1), (1, 1), (1, 1), (1, 1), (3, 1)]
    assert near_duplicates(rows.where("doc_id > 9")).collect() == []


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7), (None, 3), (9, 4)]
    got = {r.id: r.component for r in components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in range(500, 560)}, 9: 4, 4: 4}

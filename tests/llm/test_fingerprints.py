from __future__ import annotations

import random

from epicohort.llm.fingerprints import GRAM, WINDOW, fingerprint, likeness, winnow


def by_hand(text, gram, window):
    """Every window looked at on its own, with the hashes of the same grams."""
    hashes = [int(winnow(text[i : i + gram], gram, window)[0][0]) for i in range(max(1, len(text) - gram + 1))]
    kept = []
    for i in range(max(1, len(hashes) - window + 1)):
        part = hashes[i : i + window]
        at = i + max(k for k, h in enumerate(part) if h == min(part))
        if not kept or kept[-1] != at:
            kept.append(at)
    return [(hashes[at], at) for at in kept]


def test_least_hash_of_each_window_rightmost_of_equals():
    pick = random.Random(5)
    for text in ["a" * 60, "ab" * 40, *("".join(pick.choice("abé😂 ") for _ in range(pick.randint(1, 90))) for _ in range(60))]:
        hashes, positions = winnow(text, 4, 6)
        assert list(zip(hashes.tolist(), positions.tolist())) == by_hand(text, 4, 6), text


def test_shared_passage_leaves_a_shared_hash():
    pick = random.Random(6)
    word = lambda n: "".join(pick.choice("abcdefgh ") for _ in range(n))
    for _ in range(50):
        passage = word(GRAM + WINDOW - 1)
        a, b = (set(winnow(word(pick.randint(0, 200)) + passage + word(pick.randint(0, 200)))[0].tolist()) for _ in range(2))
        assert a & b


def test_likeness_is_that_of_the_sets_of_hashes(spark):
    pick = random.Random(7)
    texts = ["".join(pick.choice("abcdefgh ") for _ in range(400)) for _ in range(8)]
    pairs = [(a[:n] + b[n:], a) for a, b in zip(texts, texts[1:]) for n in (0, 100, 300, 390, 400)]
    found = spark.createDataFrame(pairs, "a string, b string").select("a", "b", likeness(fingerprint("a"), fingerprint("b")).alias("near")).collect()
    for r in found:
        x, y = ({h for h, _ in by_hand(t, GRAM, WINDOW)} for t in (r.a, r.b))
        assert r.near == len(x & y) / len(x | y)


def test_columns_with_odd_rows(spark):
    long = "lorem ipsum " * 30_000
    rows = spark.createDataFrame([(1, None, ""), (2, "short", "short"), (3, "left text", "other"), (4, long, long), (5, None, "x")], "id int, a string, b string")
    found = {r.id: r for r in rows.select("id", fingerprint("a").alias("a"), likeness(fingerprint("a"), fingerprint("b")).alias("near")).collect()}
    assert [found[i].near for i in range(1, 6)] == [1.0, 1.0, 0.0, 1.0, 0.0]
    assert found[1].a == "" and found[2].a
    assert rows.where("id > 9").select(fingerprint("a")).collect() == []

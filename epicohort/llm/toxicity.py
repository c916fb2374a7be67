"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over telling word beginnings: those that toxic examples have clearly more
often than others, so that endings don't matter. All other words share one further dimension. The
labelled examples lie in an inverted index that is cut into blocks, each with the largest weight of
every term in it. These maxima bound the cosine that a block can reach, so most blocks are never opened
and the nearest examples are still exact. Near examples vote with more weight than far ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epicohort.llm.tables import list_array, saved, steps

#: Labelled texts that are learnt from, at most.
EXAMPLES = 10_000
#: Lengths of word beginnings that are considered besides whole words, and words in a run that tells copies.
STEMS, RUN = range(3, 9), 5
#: The chance that any beginning is taken for telling by accident.
ACCIDENT = 0.05
#: Examples of a block, examples that vote, the distance that halves a vote, and votes for the overall share.
BLOCK, VOTERS, NEAR, PRIOR = 64, 15, 0.02, 0.05
WORD = re.compile(r"[^\W_]+")


def _words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def _sketch(words: list[str]) -> int:
    """The least hash of the word runs: equal for copies, mostly equal for near copies, else different."""
    return min(crc32(" ".join(words[i : i + RUN]).encode("utf-8", "surrogatepass")) for i in range(max(1, len(words) - RUN + 1)))


def telling_stems(examples: DataFrame) -> list[str]:
    """The word beginnings and words that toxic examples (``text``, ``toxic``) have clearly more often.

    Copies of a text count once. A beginning is telling if the likelihood-ratio test would find such a
    difference by accident in one corpus of twenty; of those that begin with each other, the most
    telling one stays.
    """

    def distinct(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            words = [_words(t) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([pa.array(map(_sketch, words), type=pa.int64()), batch.column("toxic"), pa.array([sorted(set(w)) for w in words], type=pa.list_(pa.string()))], names=["sketch", "toxic", "words"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for toxic, words in zip(batch.column("toxic").to_pylist(), batch.column("words").to_pylist()):
                found[toxic].update({w[:n] for w in words for n in (*STEMS, len(w))} | {""})
        for toxic, some in enumerate(found):
            if some:
                yield pa.record_batch([pa.array(some), pa.array(some.values(), type=pa.int64()), pa.repeat(pa.scalar(toxic, pa.int32()), len(some))], names=["stem", "n", "toxic"])

    once = examples.mapInArrow(distinct, "sketch bigint, toxic int, words array<string>").groupBy("sketch").agg(F.min(F.struct("toxic", "words")).alias("first")).select("first.*")
    counts = once.mapInArrow(count, "stem string, n bigint, toxic int").groupBy("stem").agg(*[F.coalesce(F.sum(F.when(F.col("toxic") == t, F.col("n"))), F.lit(0)).alias(name) for t, name in enumerate("ba")])
    counts = saved(counts, "stems")  # every text counts for the empty beginning, so that row has the totals
    totals = counts.where("stem = ''").first()
    if not totals or not totals.a or not totals.b:
        return []
    a, b, yes, no = F.col("a"), F.col("b"), float(totals.a), float(totals.b)

    def surprise(seen: Column, total: float, share: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / (share * total))).otherwise(0.0)

    has = (a + b) / (yes + no)
    ratio = 2 * (surprise(a, yes, has) + surprise(b, no, has) + surprise(yes - a, yes, 1 - has) + surprise(no - b, no, 1 - has))
    limit = 2 * log(counts.count() / ACCIDENT)
    clear = counts.where((a / yes > b / no) & (F.col("stem") != "")).select("stem", ratio.alias("ratio")).where(F.col("ratio") > limit)
    taken: dict[str, None] = {}
    starts: set[str] = set()  # all beginnings of those taken
    for stem in (r.stem for r in sorted(clear.collect(), key=lambda r: (-round(r.ratio, 6), -len(r.stem), r.stem))):
        begins = [stem[:n] for n in range(1, len(stem) + 1)]
        if stem not in starts and not any(s in taken for s in begins):
            taken[stem] = None
            starts.update(begins)
    return [*taken]


def _counted(docs: DataFrame, stems: list[str]) -> DataFrame:
    """``key``, the telling stems ``found`` in each text, how many ``times``, and the number of other ``words``."""
    place = {s: i for i, s in enumerate(stems)}
    lengths = sorted({len(s) for s in stems})

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(1 << 17)
        def stem(word: str) -> int:
            return next((place[word[:n]] for n in lengths if word[:n] in place), -1)

        for batch in steps(batches, "text"):
            found = [Counter(map(stem, _words(t))) for t in batch.column("text").to_pylist()]
            others = [c.pop(-1, 0) for c in found]
            sizes = [len(c) for c in found]
            lists = [list_array(np.array([x for c in found for x in part(c)], dtype=np.int32), sizes, pa.int32()) for part in (dict.keys, dict.values)]
            yield pa.record_batch([batch.column("key"), *lists, pa.array(others, type=pa.int64())], names=["key", "found", "times", "words"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(count, f"key {kind}, found array<int>, times array<int>, words bigint")


def _log_odds(share: float) -> float:
    share = min(max(share, 1e-6), 1 - 1e-6)
    return log(share / (1 - share))


class Examples:
    """An inverted index of labelled vectors in blocks, with the largest weight of each term in each."""

    def __init__(self, rows: list, rarity: np.ndarray) -> None:
        self.rarity = rarity
        merged: dict[bytes, list] = {}
        for r in rows:  # equal vectors vote as one, with their share of toxic ones
            terms, weights = self.vector(r.found, r.times, r.words)
            one = merged.setdefault(terms.tobytes() + np.round(weights, 12).tobytes(), [terms, weights, [], []])
            one[2].append(r.toxic)
            one[3].append(r.key)
        kept = sorted((m for m in merged.values() if len(m[0])), key=lambda m: (m[0].tolist(), m[1].tolist()))
        self.shares, self.keys = np.array([np.mean(m[2]) for m in kept]), [min(m[3]) for m in kept]
        self.slope, self.shift = 1.0, 0.0
        self.share = float(np.mean([r.toxic for r in rows])) if rows else 0.0
        self.tops, self.blocks = np.zeros((len(rarity), -(-len(kept) // BLOCK))), []
        for b in range(self.tops.shape[1]):
            part = kept[b * BLOCK : (b + 1) * BLOCK]
            terms, weights = np.concatenate([m[0] for m in part]), np.concatenate([m[1] for m in part])
            order = np.argsort(terms, kind="stable")
            self.blocks.append((terms[order], np.repeat(np.arange(len(part)), [len(m[0]) for m in part])[order], weights[order], len(part)))
            np.maximum.at(self.tops[:, b], terms, weights)
        if len(kept) > VOTERS:
            self._calibrate(kept)

    def _calibrate(self, kept: list) -> None:
        """Fit a line through the log odds of votes on the examples themselves, each judged by the others."""
        votes = np.zeros(len(kept))
        for i, (terms, weights, labels, _) in enumerate(kept):
            places, cosines = self.nearest(terms, weights, VOTERS + 1)
            others = (places != i) | (len(labels) > 1)
            votes[i] = _log_odds(self.vote(places[others][:VOTERS], cosines[others][:VOTERS]))
        x, size = np.stack([votes, np.ones(len(votes))]), np.array([len(m[2]) for m in kept], dtype=float)
        line = start = np.array([1.0, 0.0])
        for _ in range(25):  # Newton's method; the start counts as one example
            p = 1 / (1 + np.exp(-(line @ x)))
            line = line - np.linalg.solve((x * (size * p * (1 - p))) @ x.T + np.eye(2), x @ (size * (p - self.shares)) + line - start)
        if np.isfinite(line).all() and line[0] > 0:
            self.slope, self.shift = map(float, line)

    def vector(self, found: list[int], times: list[int], words: int) -> tuple[np.ndarray, np.ndarray]:
        """Terms in order and their weights, of length one; the last term stands for all other words."""
        terms, counts = np.array([*found, *[len(self.rarity) - 1] * (words > 0)], dtype=np.int64), np.array([*times, *[words] * (words > 0)], dtype=float)
        order = np.argsort(terms)
        weights = (1 + np.log(counts[order])) * self.rarity[terms[order]]
        return terms[order], weights / max(1e-300, float(np.sqrt(weights @ weights)))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, number: int = VOTERS) -> tuple[np.ndarray, np.ndarray]:
        """The ``number`` examples with the largest cosine, nearest first, ties in order; and the cosines."""
        places, cosines = np.zeros(0, dtype=np.int64), np.zeros(0)
        if not len(terms):
            return places, cosines
        query = np.zeros(len(self.rarity))
        query[terms] = weights
        bounds = weights @ self.tops[terms]
        for b in np.argsort(-bounds, kind="stable"):
            if len(places) == number and bounds[b] < cosines[-1] - 1e-12:
                break
            posted, owner, weight, size = self.blocks[b]
            found = np.minimum(np.bincount(owner, query[posted] * weight, size), 1)
            places, cosines = np.concatenate([places, b * BLOCK + np.arange(size)]), np.concatenate([cosines, found])
            order = np.lexsort((places, -np.round(cosines, 12)))[:number]
            places, cosines = places[order], cosines[order]
        return places, cosines

    def score(self, vote: float) -> float:
        """The calibrated chance of a vote."""
        return float(1 / (1 + np.exp(-(self.slope * _log_odds(vote) + self.shift))))

    def vote(self, places: np.ndarray, cosines: np.ndarray) -> float:
        """The share of toxic examples among the nearest, near ones counting more."""
        weights = (NEAR / (NEAR + 1 - cosines)) ** 2
        return float((weights @ self.shares[places] + PRIOR * self.share) / (weights.sum() + PRIOR))


def toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", examples: int = EXAMPLES) -> DataFrame:
    """How likely each text is toxic, judged by its nearest labelled examples.

    ``labels`` has ``key`` and ``label`` (1 for toxic, 0 for not); rows without either are left out. Of the
    labelled texts, ``examples`` are learnt from, chosen by a hash of the key. How rare a word beginning
    is comes from all of ``docs``. Returns ``key``, ``score`` (0 to 1) and ``evidence``, the nearest examples with their
    ``key``, ``cosine`` and ``label`` (a share where several examples have equal vectors; the least key stands
    for them). Whole texts are read. A text without words gets the share of toxic examples as its score and
    no evidence. Every text gets that share where all examples have the same label, and 0 without examples.
    Repeated rows get a row each. Other columns are ignored.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic")).where("key IS NOT NULL AND toxic IN (0, 1)")
    chosen = saved(known.orderBy(F.xxhash64("key"), "key", "toxic").limit(examples), "examples")
    stems = telling_stems(texts.join(F.broadcast(chosen), "key").select("text", "toxic"))
    counted = saved(_counted(texts, stems), "stem-counts")

    total, rarity = counted.count(), np.ones(len(stems) + 1)
    for r in counted.select(F.explode("found").alias("stem")).groupBy("stem").count().collect():
        rarity[r.stem] = 1 + log((1 + total) / (1 + r["count"]))
    index = docs.sparkSession.sparkContext.broadcast(Examples(counted.join(F.broadcast(chosen), "key").collect(), rarity))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Examples = index.value

        @lru_cache(1 << 10)
        def judged(found: tuple, times: tuple, words: int) -> tuple[float, list]:
            places, cosines = known.nearest(*known.vector(found, times, words))
            return known.score(known.vote(places, cosines)) if len(places) and 0 < known.share < 1 else known.share, [{"key": known.keys[p], "cosine": c, "label": s} for p, c, s in zip(places, cosines.tolist(), known.shares[places].tolist())]

        for batch in batches:
            # Without telling stems the number of words changes nothing but zero.
            out = [judged(tuple(f), tuple(t), n if f else min(n, 1)) for f, t, n in zip(*(batch.column(c).to_pylist() for c in ("found", "times", "words")))]
            yield pa.record_batch([batch.column("key"), pa.array([s for s, _ in out], type=pa.float64()), pa.array([e for _, e in out], type=evidence)], names=["key", "score", "evidence"])

    kind = texts.schema["key"].dataType.simpleString()
    evidence = pa.list_(pa.struct([("key", pa.int64() if kind in ("bigint", "int") else pa.string()), ("cosine", pa.float64()), ("label", pa.float64())]))
    return counted.mapInArrow(judge, f"key {kind}, score double, evidence array<struct<key: {kind}, cosine: double, label: double>>").withColumnRenamed("key", key)

"""Near-duplicate texts by a chosen-path join over word shingles.

A text is the set of its runs of five words. Texts with equal sets are one class from the start.
The classes' MinHash signatures then send them down random trees: at each node a few places of the
signature are chosen, and classes go on together that have the same minwise token there. A node with
few members is compared exhaustively; a larger one branches again. Similar texts part in one tree with
small probability, so they meet in some of several independent trees almost surely. What meets and
looks alike is confirmed on the full sets.

Thousands of texts on one template don't part in the trees. Among these, two texts that are linked share
one of their rarest shingles, so those with such a shingle in common are compared on the full sets as well.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicohort.llm.components import components
from epicohort.llm.tables import list_array, saved, steps, whole_groups

SHINGLE = 5
#: Links need at least this share of common shingles, in per cent.
PERCENT = 85
#: Places of a signature, independent trees, and levels after which a large node is dealt out.
PLACES, TREES, DEPTH = 64, 8, 3
#: Members of a node that are compared exhaustively.
NODE = 2000
#: Chance that the signatures of two linked texts agree too little to look alike.
UNLIKE = 1e-4
#: Counters that tell common shingles from rare ones.
COUNTERS = 1 << 16
BASE = np.uint64(0x9E3779B97F4A7C15)


class _Words(dict):
    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) > 1_000_000:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


@lru_cache(1)
def _words() -> _Words:
    return _Words()


def shingles(text: str | None) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    Words are runs without ASCII white space, A-Z in lower case. Fewer than five words make one
    shingle; no words make none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(_words().__getitem__, words), dtype=np.uint64, count=len(words))
    size = min(SHINGLE, len(words))
    out = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        out = (out * BASE + hashes[i : len(hashes) - size + 1 + i]) ^ (out >> np.uint64(29))
    return np.unique(out)


@lru_cache(1)
def _factors() -> np.ndarray:
    return np.random.default_rng(2).integers(0, 1 << 63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of a set under each of ``PLACES`` permutations, shortened to 32 bits."""
    least = np.full(PLACES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(hashes), 2048):
        mixed = hashes[start : start + 2048, None] * _factors()
        least = np.minimum(least, (mixed ^ (mixed >> np.uint64(31))).min(axis=0))
    return ((least * BASE) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _digest(shingles: bytes) -> bytes:
    return blake2b(shingles, digest_size=16).digest()


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches, "text"):
        sets = [shingles(t) for t in batch.column("text").to_pylist()]
        yield pa.record_batch(
            {
                "id": batch.column("id"),
                "n_shingles": pa.array([len(s) for s in sets], type=pa.int64()),
                "same": pa.array([_digest(s.tobytes()) for s in sets], type=pa.binary()),
                "signature": list_array(np.concatenate([signature(s) for s in sets]), np.full(len(sets), PLACES), pa.int32()),
            }
        )


@lru_cache
def looks_alike(percent: int) -> int:
    """In how many places the signatures of linked texts agree at least, but for a chance of ``UNLIKE``."""
    share, below = percent / 100, 0.0
    for places in range(PLACES + 1):
        below += comb(PLACES, places) * share**places * (1 - share) ** (PLACES - places)
        if below > UNLIKE:
            return places
    return PLACES


def _branch(members: DataFrame, percent: int) -> DataFrame:
    """Send members (``id``, ``node``, ``signature``) to the children of their nodes.

    A node chooses 1 / similarity places on average, so that linked texts stay together in one child.
    """
    place = lambda n: F.pmod(F.xxhash64("node", F.lit(n)), F.lit(PLACES)).cast("int")
    sure, more = divmod(100, percent)
    places = [place(n) for n in range(1, sure + 2)]
    another = F.pmod(F.xxhash64("node", F.lit(-1)), F.lit(1000)) < 1000 * more // percent
    places = F.when(another, F.array(*places)).otherwise(F.array(*places[:-1]))
    chosen = members.withColumn("place", F.explode(places))
    return chosen.select("id", F.xxhash64("node", "place", F.element_at("signature", F.col("place") + 1)).alias("node"))


def _nodes(classes: DataFrame, node: int, percent: int) -> tuple[DataFrame, DataFrame | None]:
    """``id`` and ``node`` for all nodes of 2 to about ``node`` members, in all trees; and the crowd.

    A node that stays large for ``DEPTH`` levels, as that of one text in thousands of versions, is
    dealt out at random, differently in each tree; its least member goes to every part and so
    holds the parts together. The ``id`` of all its members are the crowd, in which links between
    parts are still to be found.
    """
    signatures = classes.select("id", "signature")
    members = signatures.withColumn("node", F.explode(F.array(*[F.lit(t).cast("bigint") for t in range(TREES)])))
    done = None
    for depth in range(1, DEPTH + 1):
        members = saved(_branch(members, percent), "nodes")
        sizes = members.groupBy("node").agg(F.count("*").alias("size"), F.min("id").alias("least")).where("size > 1")
        sized = members.join(sizes, "node")
        small = sized.where(F.col("size") <= node).select("id", "node")
        done = small if done is None else done.unionByName(small)
        large = sizes.where(F.col("size") > node)
        if large.isEmpty():
            return done, None
        if depth < DEPTH:
            members = members.join(large.select("node"), "node", "left_semi").join(signatures, "id")
    parts = F.ceil(F.col("size") / node)
    part = F.pmod(F.xxhash64("id", "node"), parts)
    dealt = sized.where(F.col("size") > node).select("id", F.xxhash64("node", part).alias("node"))
    least = large.select(F.col("least").alias("id"), "node", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)).alias("part"))
    parts = dealt.unionByName(least.select("id", F.xxhash64("node", "part").alias("node"))).distinct()
    return done.unionByName(parts), dealt.select("id").distinct()


def _alike(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Compare all signatures in each node; link each member to the first of its lookalikes."""
    for table in whole_groups(batches, "node"):
        ids, nodes = table["id"].to_numpy(), table["node"].to_numpy()
        signatures = np.concatenate([c.flatten().to_numpy() for c in table["signature"].chunks]).reshape(-1, PLACES)
        bounds = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1], [True]]))
        a, b = [], []
        for start, stop in zip(bounds[:-1], bounds[1:]):
            left = np.arange(start, stop)
            while len(left) > 1:
                # Everything within reach of the first member, member by member.
                queue, left = [left[0]], left[1:]
                first = queue[0]
                while queue and len(left):
                    near = (signatures[left] == signatures[queue.pop()]).sum(axis=1) >= looks_alike(percent)
                    queue.extend(left[near])
                    a.extend([ids[first]] * int(near.sum()))
                    b.extend(ids[left[near]])
                    left = left[~near]
        yield pa.record_batch({"a": pa.array(a, type=pa.int64()), "b": pa.array(b, type=pa.int64())})


def linked(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the first one that it is linked with, directly or through others.

    Every set is compared with all sets that nothing has reached yet, so components are exact.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(codes, np.cumsum(sizes)[:-1])
    out, marked = list(range(len(sets))), np.zeros(codes.max() + 1, dtype=np.int64)
    left = np.arange(len(sets))
    while len(left) > 1:
        first, left = left[0], left[1:]
        rest, queue = np.concatenate([own[i] for i in left]), [first]
        while queue and len(left):
            at = queue.pop()
            marked[own[at]] = 1
            common = np.add.reduceat(marked[rest], np.cumsum(sizes[left]) - sizes[left])
            marked[own[at]] = 0
            near = 100 * common >= percent * (sizes[at] + sizes[left] - common)
            if near.any():
                for i in left[near]:
                    out[i] = first
                queue.extend(left[near])
                rest = rest[np.repeat(~near, sizes[left])]
                left = left[~near]
    return out


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(COUNTERS - 15)).astype(np.int64)  # a prime


def rarest(shingles: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The rarest shingles of a set, one of which it shares with every set that it is linked with.

    Of two linked sets, the smaller one has a shared shingle even among the first few of them; their
    number is returned too. This holds for any ``counts``; good ones make groups small.
    """
    n = len(shingles)
    order = np.lexsort((shingles, counts[_counter(shingles)]))
    # Linked sets share at least percent of the larger one, and 2 percent / (100 + percent) of the smaller one.
    return shingles[order[: n + percent * n // -100 + 1]], n + 2 * percent * n // -(100 + percent) + 1


def _rare_groups(sets: DataFrame, found: DataFrame, percent: int, node: int) -> DataFrame:
    """``id`` and ``node``: groups in which all linked sets meet that ``found`` has in different components.

    A group has the sets with one rare shingle in common. A large one is dealt into parts, and every two parts
    that may hold a link across components are a group. Its largest component isn't paired with itself.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for s in batch.column("shingles").to_pylist():
                np.add.at(sums, _counter(np.frombuffer(s, dtype=np.uint64)), 1)
        at = np.flatnonzero(sums)
        yield pa.record_batch({"at": pa.array(at), "n": pa.array(sums[at])})

    counts = np.zeros(COUNTERS, dtype=np.int64)
    for r in sets.select("shingles").mapInArrow(count, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).collect():
        counts[r["at"]] = r["n"]

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "shingles"):
            chosen = [rarest(np.frombuffer(s, dtype=np.uint64), counts, percent) for s in batch.column("shingles").to_pylist()]
            lengths = [len(c) for c, _ in chosen]
            yield pa.record_batch(
                {
                    "id": batch.column("id").take(pa.array(np.repeat(np.arange(len(lengths)), lengths))),
                    "shingle": pa.array(np.concatenate([c for c, _ in chosen]).view(np.int64)),
                    "first": pa.array(np.concatenate([np.arange(len(c)) < few for c, few in chosen])),
                }
            )

    own = found.withColumnRenamed("id", "member")
    rare = sets.mapInArrow(choose, "id bigint, shingle bigint, first boolean").join(own, F.col("id") == F.col("member"), "left")
    rare = saved(rare.select("id", "shingle", "first", F.coalesce("component", "id").alias("component")), "rare")

    parts = rare.groupBy("shingle", "component").agg(F.count("*").alias("n"), F.count_if("first").alias("firsts"), F.bit_xor(F.xxhash64("id", "first")).alias("members"))
    largest = lambda c: F.max_by(c, F.struct("n", "component"))
    groups = parts.groupBy("shingle").agg(
        F.sum("n").alias("all"), F.sum("firsts").alias("firsts"), F.bit_xor("members").alias("members"),
        largest("component").alias("main"), largest("n").alias("in_main"), largest("firsts").alias("main_firsts"),
    ).where("all > in_main AND firsts > 0")
    # Shingles that the same sets have in common make one group.
    groups = groups.groupBy("members", "all").agg(F.min_by(F.struct("shingle", "firsts", "main", "in_main", "main_firsts"), "shingle").alias("g")).select("all", "g.*")
    pieces = lambda n: F.ceil(n / node).cast("int")
    groups = groups.select(
        "shingle", "main", (F.col("all") <= node).alias("small"),
        F.array(pieces(F.col("firsts") - F.col("main_firsts")), pieces(F.col("all") - F.col("in_main"))).alias("left"),
        F.array(pieces(F.col("all")), pieces(F.col("main_firsts"))).alias("right"),
    )
    sized = rare.join(groups, "shingle")
    outside = F.col("component") != F.col("main")
    sides = []
    for way, (left, right) in enumerate([(outside & F.col("first"), F.lit(True)), (outside, ~outside & F.col("first"))]):
        lefts, rights = F.col("left")[way], F.col("right")[way]
        both = (lefts > 0) & (rights > 0)
        name = lambda a, b: F.xxhash64("shingle", F.lit(way), a, b)
        mine = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
        sides.append(F.when(both & left, F.transform(F.sequence(F.lit(0), rights - 1), lambda p: name(mine(lefts), p))))
        sides.append(F.when(both & right, F.transform(F.sequence(F.lit(0), lefts - 1), lambda p: name(p, mine(rights)))))
    none = F.array().cast("array<bigint>")
    pairs = F.array_distinct(F.concat(*[F.coalesce(side, none) for side in sides]))
    return sized.select("id", F.explode(F.when(F.col("small"), F.array("shingle")).otherwise(pairs)).alias("node"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT, node: int = NODE) -> DataFrame:
    """Groups of near-duplicate texts: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are linked that share at least ``percent`` of all their distinct shingles.
    ``component_id`` is the least key reachable over links, ``kept`` whether it is the row's own.
    Texts that are null or have no words are linked with nothing. Keys are integers; rows that
    repeat a key are one document, with the links of all its texts. Other columns are ignored.
    """
    docs = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))
    sketches = saved(docs.mapInArrow(_sketch, "id bigint, n_shingles bigint, same binary, signature array<int>"), "sketches")
    classes = saved(sketches.where("n_shingles > 0 AND id IS NOT NULL").groupBy("same").agg(F.min("id").alias("id"), F.first("signature").alias("signature")), "classes")

    nodes, crowd = _nodes(classes, node, percent)
    gathered = nodes.join(classes.select("id", "signature"), "id").repartition("node").sortWithinPartitions("node", "id")
    clusters = saved(components(gathered.mapInArrow(lambda batches: _alike(batches, percent), "a bigint, b bigint")), "clusters")

    # A cluster of usual size is one group; of a larger one, each node of the trees is a group.
    sizes = clusters.groupBy("component").agg(F.count("*").alias("size"))
    sized = clusters.join(sizes, "component")
    groups = sized.where(F.col("size") <= node).select("id", F.col("component").alias("node"))
    large = sized.where(F.col("size") > node)
    groups = groups.unionByName(large.join(nodes, "id").select("id", F.xxhash64("component", "node").alias("node")))

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            found = [shingles(t).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"id": batch.column("id"), "same": pa.array([_digest(f) for f in found], type=pa.binary()), "shingles": pa.array(found, type=pa.binary())})

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "node", 512):
            ids, nodes, found = table["id"].to_numpy(), table["node"].to_numpy(), table["shingles"].to_pylist()
            bounds = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1], [True]]))
            a, b = [], []
            for start, stop in zip(bounds[:-1], bounds[1:]):
                first = linked([np.frombuffer(s, dtype=np.uint64) for s in found[start:stop]], percent)
                a.extend(ids[start + i] for i in first)
                b.extend(ids[start:stop])
            yield pa.record_batch({"a": pa.array(a, type=pa.int64()), "b": pa.array(b, type=pa.int64())})

    # One text of each class is enough: that of the least key.
    first = classes.select("id", "same")

    def sets_of(ids: DataFrame) -> DataFrame:
        texts = docs.join(ids, "id", "left_semi").mapInArrow(sets, "id bigint, same binary, shingles binary")
        return texts.join(first, ["id", "same"]).dropDuplicates(["id", "same"]).select("id", "shingles")

    def links(groups: DataFrame, texts: DataFrame) -> DataFrame:
        return groups.join(texts, "id").repartition("node").sortWithinPartitions("node", "id").mapInArrow(confirm, "a bigint, b bigint")

    found = components(links(groups, sets_of(clusters.select("id"))))
    if crowd is not None:
        texts = saved(sets_of(crowd), "crowd")
        more = links(_rare_groups(texts, found, percent, node), texts)
        found = components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))

    labels = first.join(found.withColumnRenamed("id", "member"), F.col("id") == F.col("member"), "left").select("same", F.coalesce("component", "id").alias("component"))
    rows = sketches.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("same")).alias("own"))
    out = rows.join(labels, F.col("own") == F.col("same"), "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    return out.select(F.col("id").alias(key), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))

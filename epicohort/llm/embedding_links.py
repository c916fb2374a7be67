"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Vectors are projected on many random directions, and each projection is kept as one byte. Two vectors
collide in a projection when one lies in the window around the other, which near vectors do often and
others seldom. Sorting the bytes by the strips that they fall into in a few projections at once brings
near vectors together; there, collisions are counted over all projections. Only vectors with a partner
whose count near vectors reach are fetched whole, to verify the pairs by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import ceil, erf, exp, log, pi, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicohort.llm.components import components
from epicohort.llm.tables import saved, whole_groups

COSINE = 0.9
#: Share of the pairs at exactly ``COSINE`` that the sortings, and then the counts, must not lose.
SORTING_RECALL, COUNT_RECALL = 0.995, 0.999
#: Projections of a vector, and the steps of their bytes for each standard deviation.
PROJECTIONS, STEPS = 64, 32
#: Width of the window to either side of a projection, width of the strips, and the outermost value, in steps.
WINDOW, STRIP, OUTERMOST = 21, 64, 105
#: Vectors that a strip should hold, and most that are compared in one piece.
CELL, PIECE = 1000, 4096
#: Pairs of vectors that are made up to see how many a plan would lose.
TRIALS = 20_000


class Plan(NamedTuple):
    """For each sorting its projections and where their strips start, and the collisions that a pair must reach."""

    projections: np.ndarray
    starts: np.ndarray
    collisions: int


def _bytes(projected: np.ndarray) -> np.ndarray:
    """Projections in steps, from 0 to twice ``OUTERMOST``: no window reaches round from one end to the other."""
    return (np.clip(np.rint(projected * STEPS), -OUTERMOST, OUTERMOST) + OUTERMOST).astype(np.uint8)


def _cells(codes: np.ndarray, projections: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The cell of each row in each sorting: its strips in the sorting's projections, as one number."""
    cells = np.zeros((len(codes), len(projections)), dtype=np.int64)
    for p, start in zip(projections.T, starts.T):
        cells = cells * 1_000_003 + (codes[:, p].astype(np.int64) + start) // STRIP
    return cells


def plan(rows: int, cosine: float = COSINE) -> Plan:
    """Sortings that put about ``CELL`` unrelated vectors in a cell, as many as the wanted recall takes.

    The losses are measured on made-up pairs at exactly ``cosine``.
    """
    pick = np.random.default_rng(7)
    x = STRIP / STEPS / sqrt(2)  # unrelated projections differ with a deviation of sqrt(2)
    together = erf(x / sqrt(2)) - 2 / (sqrt(2 * pi) * x) * (1 - exp(-x * x / 2))
    joint = min(PROJECTIONS, max(1, ceil(log(max(1, rows / CELL)) / -log(together))))
    one, other = pick.standard_normal((2, TRIALS, PROJECTIONS))
    a, b = _bytes(one), _bytes(cosine * one + sqrt(1 - cosine**2) * other)
    counts = np.sort((np.abs(a.astype(np.int16) - b) <= WINDOW).sum(axis=1))
    projections, starts = [], []
    while len(a) > (1 - SORTING_RECALL) * TRIALS:
        projections.append(pick.permutation(PROJECTIONS)[:joint])
        starts.append(pick.integers(STRIP, size=joint))
        apart = (_cells(a, projections[-1][None], starts[-1][None]) != _cells(b, projections[-1][None], starts[-1][None]))[:, 0]
        a, b = a[apart], b[apart]
    return Plan(np.array(projections), np.array(starts), int(counts[int((1 - COUNT_RECALL) * TRIALS)]))


@lru_cache(8)
def _directions(dimensions: int) -> np.ndarray:
    return np.random.default_rng(dimensions).standard_normal((dimensions, PROJECTIONS))


def _normal(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _colliding(group: pa.Table, planned: Plan) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a piece's rows that collide often enough, each in the first sorting that brings it together."""
    codes = np.frombuffer(b"".join(group["codes"].to_pylist()), dtype=np.uint8).reshape(-1, PROJECTIONS)
    part, within, sorting = group["part"].to_numpy(), group["inner"][0].as_py(), group["sorting"][0].as_py()
    columns = np.ascontiguousarray(codes.T)
    cells = None
    for first in range(0, len(codes), 256):
        mine, rest = columns[:, first : first + 256] + np.uint8(WINDOW), columns[:, first:]
        count = np.zeros((mine.shape[1], rest.shape[1]), dtype=np.uint8)
        for p in range(PROJECTIONS):
            count += mine[p, :, None] - rest[p] <= 2 * WINDOW
        a, b = np.nonzero(count >= planned.collisions)
        a, b = a + first, b + first
        keep = (a < b) & (within | (part[a] != part[b]))
        a, b = a[keep], b[keep]
        if len(a) and cells is None:
            cells = _cells(codes, planned.projections[:sorting], planned.starts[:sorting])
        for earlier in range(sorting if len(a) else 0):
            apart = cells[a, earlier] != cells[b, earlier]
            a, b = a[apart], b[apart]
        yield a, b


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    for table in whole_groups(batches, "piece", 512):
        piece = table["piece"].to_numpy()
        bounds = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1], [True]]))
        for start, stop in zip(bounds[:-1], bounds[1:]):
            yield table.slice(start, stop - start)


def embedding_links(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", cosine: float = COSINE, piece: int = PIECE) -> DataFrame:
    """For each vector its links and group: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Vectors with a cosine of at least ``cosine``, in double precision, are linked. ``n_links`` counts
    the other vectors linked directly, ``component_id`` is the least key reachable. Vectors that are
    null, empty, zero, or have null or non-finite components are linked with nothing, and neither are
    vectors of different lengths. Keys are integers; rows that repeat a key count as vectors of their
    own but share a group. Other columns are ignored. Pairs are counted where they are found and
    never written out one by one.
    """
    values = F.col(embedding).cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = saved(vectors.select(F.col(key).cast("bigint").alias("id"), F.when(usable, values).alias("vector")), "vectors")
    # Equal vectors are one class with a size; the others need to know only that.
    classes = saved(rows.where("vector IS NOT NULL AND id IS NOT NULL").groupBy("vector").agg(F.min("id").alias("least"), F.count("*").alias("size")).withColumn("class", F.xxhash64("vector", "least")), "classes")
    planned = plan(classes.count(), cosine)
    sortings = len(planned.projections)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 2048):
                batch = whole.slice(start, 2048)
                vector = batch.column("vector")
                lengths = vector.value_lengths().to_numpy()
                for length in np.unique(lengths):
                    own = np.flatnonzero(lengths == length)
                    flat = vector.take(pa.array(own)).flatten().to_numpy().reshape(len(own), length)
                    # A vector of length 1 has projections of deviation 1.
                    codes = _bytes(_normal(flat) @ _directions(int(length)))
                    yield pa.record_batch({"class": batch.column("class").take(pa.array(own)), "length": pa.array(np.full(len(own), length, dtype=np.int32)), "codes": pa.array([c.tobytes() for c in codes])})

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 2048):
                batch = whole.slice(start, 2048)
                codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), dtype=np.uint8).reshape(-1, PROJECTIONS)
                cells = _cells(codes, planned.projections, planned.starts)
                for sorting in range(sortings):
                    yield pa.record_batch([*batch.columns, pa.array(np.full(len(codes), sorting, dtype=np.int32)), pa.array(cells[:, sorting])], names=["class", "length", "codes", "sorting", "cell"])

    # The bytes are written once: every later step must see the same ones.
    codes = saved(classes.select("class", "vector").mapInArrow(project, "class bigint, length int, codes binary"), "codes")
    placed = codes.mapInArrow(place, "class bigint, length int, codes binary, sorting int, cell bigint")
    # A cell above the limit is cut into parts, and each two parts are compared in a piece.
    cell = ["sorting", "length", "cell"]
    crowded = placed.groupBy(*cell).agg(F.count("*").alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") * 2 / piece).cast("int")
    member = placed.join(crowded, cell).withColumn("parts", F.when(F.col("members") > piece, parts).otherwise(1))
    member = member.withColumn("part", F.pmod(F.xxhash64("class"), "parts").cast("int"))
    member = member.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    member = member.select(
        F.xxhash64(*cell, F.least("part", "other"), F.greatest("part", "other")).alias("piece"), "sorting", "part", (F.col("part") == F.col("other")).alias("inner"), "class", "codes"
    )

    def with_partner(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _pieces(batches):
            found = np.zeros(len(group), dtype=bool)
            for a, b in _colliding(group, planned):
                found[a] = found[b] = True
            if found.any():
                yield from group.filter(pa.array(found)).combine_chunks().to_batches()

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _pieces(batches):
            least, size = group["least"].to_numpy(), group["size"].to_numpy()
            unit = _normal(group["vector"].combine_chunks().flatten().to_numpy().reshape(len(group), -1))
            links, reach = np.zeros(len(unit), dtype=np.int64), np.arange(len(unit))
            pairs, step = [], max(1, (4 << 20) // unit.shape[1])
            for a, b in _colliding(group, planned):
                near = np.concatenate([np.einsum("ij,ij->i", unit[a[i : i + step]], unit[b[i : i + step]]) >= cosine for i in range(0, len(a), step)] or [np.zeros(0, dtype=bool)])
                a, b = a[near], b[near]
                pairs.append((a, b))
                np.add.at(links, a, size[b])
                np.add.at(links, b, size[a])
            a, b = (np.concatenate(x) for x in zip(*pairs))
            while len(a):  # spread the least member over the links
                before = reach.copy()
                np.minimum.at(reach, a, reach[b])
                np.minimum.at(reach, b, reach[a])
                if (before == reach).all():
                    break
            linked = np.flatnonzero(links)
            if len(linked):
                yield pa.record_batch({"class": group["class"].to_numpy()[linked], "links": links[linked], "a": least[reach[linked]], "b": least[linked]})

    columns = member.schema
    partnered = saved(member.repartition("piece").sortWithinPartitions("piece").mapInArrow(with_partner, columns), "partners")
    fetched = partnered.join(classes, "class").repartition("piece").sortWithinPartitions("piece")
    found = saved(fetched.mapInArrow(compare, "class bigint, links bigint, a bigint, b bigint"), "links")
    counts = found.groupBy("class").agg(F.sum("links").alias("links"))
    groups = components(found.select("a", "b")).withColumnRenamed("id", "least")
    whole = classes.join(counts, "class", "left").join(groups, "least", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"), F.coalesce("component", "least").alias("component_id")
    )
    out = rows.join(whole, "vector", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    return out.withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))

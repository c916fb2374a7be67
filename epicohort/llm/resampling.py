"""Resample documents towards a target distribution by importance.

Words are hashed into buckets, and each bucket gains by how much more of the target's words it holds
than of the documents'. A document's weight is its mean gain; with a random part added, the largest
scores are a sample that resembles the target. The cut between drawn and undrawn documents is found by
quickselect: random scored documents are pivots, exact counts above each narrow the range, until the
document at the cut is itself a pivot. Only drawn documents are then sorted and ranked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from epicohort.llm.tables import saved, steps

#: Buckets that words are hashed into, and least words of a document that can be drawn.
BUCKETS, MIN_WORDS = 10_000, 20
#: Pivots of each pass over the scores, and bytes of a text that are split into words at a time.
PIVOTS, PIECE = 31, 1 << 20
#: What stands between words: ASCII other than letters and digits. Capital ASCII letters count as small ones.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def _buckets(text: bytes | None) -> np.ndarray:
    """The bucket of every word of a UTF-8 text, repeats included, whatever its length."""
    plain, found, start = (text or b"").translate(LETTERS), [], 0
    while start < len(plain):
        stop = plain.find(b" ", start + PIECE) if start + PIECE < len(plain) else -1
        stop = len(plain) if stop < 0 else stop
        words = plain[start:stop].split()
        found.append(np.fromiter(map(crc32, words), dtype=np.int64, count=len(words)) % BUCKETS)
        start = stop
    return np.concatenate(found) if found else np.zeros(0, dtype=np.int64)


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many words of all texts fall into each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in steps(batches, "text"):
            for t in batch.column("text").to_pylist():
                total += np.bincount(_buckets(t), minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.record_batch({"bucket": some, "words": total[some]})

    counts, texts = np.zeros(BUCKETS, dtype=np.int64), docs.select(F.col(text).cast("string").cast("binary").alias("text"))
    for r in texts.mapInArrow(count, "bucket bigint, words bigint").groupBy("bucket").agg(F.sum("words").alias("words")).collect():
        counts[r.bucket] = r.words
    return counts


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in the target over its share in the documents, rounded down.

    Every bucket counts one word more than it has, so that empty ones have a gain too.
    """
    ratio = ((target + 1.0) * (docs.sum() + BUCKETS)) / ((docs + 1.0) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def chance(key: str, seed: int) -> Column:
    """A whole random number with the Gumbel distribution, times 1000, that depends only on seed and key."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digits, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("bigint")


def _before(row: Row) -> Column:
    """Whether a scored row comes before ``row``: larger score, then smaller key, null last, then its place."""
    earlier = F.col("place") < row.place
    if row.key is None:
        tied = F.col("key").isNotNull() | earlier
    else:
        tied = F.coalesce((F.col("key") < F.lit(row.key)) | (F.col("key") == F.lit(row.key)) & earlier, F.lit(False))
    return (F.col("score") > row.score) | (F.col("score") == row.score) & tied


def row_at(scored: DataFrame, number: int) -> Row:
    """The ``number``-th row by score, from 1 to the number of rows, found without sorting them.

    ``scored`` has ``score``, ``key`` and ``place``, which differs for each row. Each pass takes random rows
    from the range that is left and counts exactly how many rows come before each; the nearest two are the
    next range. The passes grow with the logarithm of the table.
    """
    left, turn = scored.select("score", "key", "place"), 0
    while True:
        turn += 1
        pivots = left.orderBy(F.xxhash64("place", F.lit(turn)), "place").limit(PIVOTS).collect()
        before = left.agg(*[F.count_if(_before(p)).alias(f"c{i}") for i, p in enumerate(pivots)]).first()
        lower, upper = (-1, None), (None, None)
        for n, pivot in zip(before, pivots):
            if n == number - 1:
                return pivot
            if n < number and n > lower[0]:
                lower = n, pivot
            if n >= number and (upper[0] is None or n < upper[0]):
                upper = n, pivot
        # The plain limits of the score let Parquet skip what is outside the range.
        if upper[1]:
            left = left.where((F.col("score") >= upper[1].score) & _before(upper[1]))
        if lower[1]:
            left = left.where((F.col("score") <= lower[1].score) & ~_before(lower[1]) & (F.col("place") != lower[1].place))
            number -= lower[0] + 1


def ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``rank`` by score, key and place, from 1: sorted in ranges, each behind the rows before it."""
    order = [F.col("score").desc(), F.col("key").asc_nulls_last(), F.col("place")]
    # The high bits of the number are the partition, the low 33 the row's place in it.
    placed = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("number", F.monotonically_increasing_id()), "drawn")
    part, before = F.shiftright("number", 33).alias("part"), Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(part).count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    numbered = placed.withColumn("part", part).join(F.broadcast(starts), "part")
    return numbered.withColumn("rank", F.col("start") + F.col("number").bitwiseAND((1 << 33) - 1) + 1).select(*rows.columns, "rank")


def importance_resampling(docs: DataFrame, target: DataFrame, per_cent: int = 10, seed: int = 0, key: str = "doc_id", text: str = "text", target_text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Draw ``per_cent`` of the documents so that their words resemble those of ``target``.

    Returns ``key``, ``n_features`` (words), ``weight``, ``score`` and ``rank`` for every row of ``docs``; undrawn
    documents have no rank. Only documents with at least ``min_words`` words are counted and drawn. The same
    rows and seed give the same draw; equal scores go to the smaller key, a null key is the last. A null or
    empty text has no words and a weight of 0. Rows that repeat a key are drawn each on their own. An empty
    target or table is allowed. Other columns are ignored.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(docs, text), bucket_counts(target, target_text)))
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").cast("binary").alias("text"))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            sizes, weights = [], []
            for t in batch.column("text").to_pylist():
                found = _buckets(t)
                sizes.append(len(found))
                weights.append(int(gains.value[found].sum()) // max(1, len(found)))
            yield pa.record_batch([batch.column("key"), pa.array(sizes, type=pa.int64()), pa.array(weights, type=pa.int64())], names=["key", "n_features", "weight"])

    weighed = texts.mapInArrow(weigh, f"key {texts.schema['key'].dataType.simpleString()}, n_features bigint, weight bigint")
    scored = saved(weighed.withColumn("score", F.col("weight") + chance("key", seed)).withColumn("place", F.monotonically_increasing_id()), "scored")
    long_enough = F.col("n_features") >= min_words
    number = scored.where(long_enough).count() * per_cent // 100
    if number:
        last = row_at(scored.where(long_enough), number)
        drawn = long_enough & (_before(last) | (F.col("place") == last.place))
        out = ranked(scored.where(drawn)).unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("bigint")))
    else:
        out = scored.withColumn("rank", F.lit(None).cast("bigint"))
    return out.select(F.col("key").alias(key), "n_features", "weight", "score", "rank")

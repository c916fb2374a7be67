"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones. A vector's place in a group of three
letters is marked by rotating it, and the product of the three stands for the group. The sum over a
text's groups is the text's profile; the sum over a language's texts is the language's. A text is in
the language whose profile has the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from epicohort.llm.tables import steps

DIMENSIONS = 1024
#: Labelled rows per language that profiles are made of, at most about; more change little.
ROWS_PER_LANGUAGE = 4_000
#: Prediction for texts without letters.
UNKNOWN = "und"
STEP, BLOCK = 1 << 20, 4096


@lru_cache(1 << 14)
def _letter(code: int) -> np.ndarray:
    """The vector of a letter; code 0 stands for what is between words."""
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


def profiles(texts: list[str | None]) -> np.ndarray:
    """The profile of each text, of length one; zero for texts without letters.

    Only letters count, in lower case; words are padded, so that one letter is enough.
    """
    joined = [np.frombuffer(f"\0{(t or '').lower()}\0".encode("utf-32-le", "surrogatepass"), dtype=np.uint32) for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(j) for j in joined])
    symbols, place = np.unique(np.concatenate(joined), return_inverse=True)
    letter = np.array([chr(c).isalpha() for c in symbols])
    place = np.where(letter[place], place, 0)  # the least symbol is the padding
    kept = (place != 0) | (np.roll(place, 1) != 0)
    kept[0] = True
    place, owner = place[kept], owner[kept]
    middle = np.flatnonzero(place)
    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    if not len(middle):
        return out
    n = len(symbols)
    groups, group = np.unique((place[middle - 1] * n + place[middle]) * n + place[(middle + 1) % len(place)], return_inverse=True)
    vectors = np.stack([_letter(int(c)) for c in symbols])
    first, second = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
    owner = owner[middle]
    for start in range(0, len(groups), BLOCK):  # bounded memory, however many letters a script has
        part = groups[start : start + BLOCK]
        inside = (group >= start) & (group < start + BLOCK)
        counts = np.bincount(owner[inside] * len(part) + group[inside] - start, minlength=len(texts) * len(part))
        bound = first[part // (n * n)] * second[part // n % n] * vectors[part % n]
        out += counts.reshape(len(texts), -1).astype(np.float32) @ bound.astype(np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def language_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """The profile of each language from rows with a known ``lang``; rows without one are left out.

    About ``ROWS_PER_LANGUAGE`` rows of each language are used, chosen by a hash of the text, so
    the cost doesn't grow with the table.
    """
    labelled = labelled.select(F.col(text).cast("string").alias("_text"), F.col(lang).alias("_lang")).where("_lang IS NOT NULL AND _text IS NOT NULL")
    sizes = {r["_lang"]: r["count"] for r in labelled.groupBy("_lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, ROWS_PER_LANGUAGE / n))])
    chosen = labelled.where(F.pmod(F.xxhash64("_text"), F.lit(1_000_003)) < share[F.col("_lang")] * 1_000_003)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in steps(batches, "_text", STEP):
            found = profiles(batch.column("_text").to_pylist())
            langs = np.array(batch.column("_lang").to_pylist(), dtype=object)
            for k in set(langs):
                sums[k] = sums.get(k, 0) + found[langs == k].sum(axis=0, dtype=np.float64)
        for k, v in sums.items():
            yield pa.record_batch({"lang": [k] * DIMENSIONS, "at": pa.array(range(DIMENSIONS), type=pa.int32()), "value": v})

    out = {k: np.zeros(DIMENSIONS) for k in sizes}
    for r in chosen.mapInArrow(add, "lang string, at int, value double").groupBy("lang", "at").agg(F.sum("value").alias("value")).collect():
        out[r.lang][r.at] = r.value
    return {k: v / max(np.linalg.norm(v), 1e-9) for k, v in sorted(out.items())}


def identify_language(docs: DataFrame, known: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with that language's profile (0 to 1).

    Whole texts are read. A text that is null or has no letter gets ``und`` and 0, as does every text
    when no language is known; equal cosines go to the first language by name. Input columns named
    like the new ones are replaced.
    """
    docs = docs.drop(*({"lang_pred", "score"} - {text}))
    names = [*known]
    matrix = np.stack([known[k] for k in names], axis=1).astype(np.float32) if names else np.zeros((DIMENSIONS, 0), dtype=np.float32)
    schema = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, text, STEP):
            found = profiles(batch.column(text).to_pylist())
            cosines = found @ matrix if names else np.zeros((len(found), 1))
            best, some = cosines.argmax(axis=1), found.any(axis=1) & bool(names)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array([names[b] if s else UNKNOWN for b, s in zip(best, some)], type=pa.string()),
                    pa.array(np.where(some, np.clip(cosines.max(axis=1), 0, 1), 0).astype(float)),
                ],
                names=[*batch.schema.names, "lang_pred", "score"],
            )

    return docs.mapInArrow(predict, schema)


def held_out(key: str = "doc_id") -> Column:
    """Whether a row is in the fifth that profiles never learn from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0

"""Document fingerprints by winnowing: a few hashes per text that any shared passage must share.

Every run of ``GRAM`` characters has a rolling hash. Of each ``WINDOW`` neighbouring hashes the
least is kept, the rightmost one of equals, with its position. Two texts that share a passage of at
least ``GRAM + WINDOW - 1`` characters therefore share a kept hash, and no hash of a text is kept
without reason: about two in ``WINDOW + 1`` are.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

GRAM, WINDOW = 16, 32
#: An odd number, so that it has an inverse modulo 2**64, and the multiplier that mixes hashes.
BASE, MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base and of its inverse."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        powers = np.full(size, base, dtype=np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The kept hashes of a text (32 bits each) and their positions, in order of position.

    A text shorter than ``gram`` has one hash, of the whole text; an empty one has none.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    if not len(codes):
        return np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.uint32)
    gram = min(gram, len(codes))
    up, down = _powers(max(1 << 17, 1 << len(codes).bit_length()))
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum((codes + np.uint64(1)) * down[: len(codes)], out=sums[1:])
    hashes = (sums[gram:] - sums[:-gram]) * up[: len(codes) - gram + 1]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(MIX) >> np.uint64(32)
    # The position counts down in the low half, so that the least value is the rightmost of equals.
    least = hashes << np.uint64(32) | (np.uint64(0xFFFFFFFF) - np.arange(len(hashes), dtype=np.uint64))
    window, size = min(window, len(least)), 1
    while size < window:
        step = min(size, window - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    kept = least[np.concatenate([[True], least[1:] != least[:-1]])]
    return (kept >> np.uint64(32)).astype(np.uint32), (np.uint64(0xFFFFFFFF) - (kept & np.uint64(0xFFFFFFFF))).astype(np.uint32)


def _marks(fingerprint: str) -> np.ndarray:
    """Hashes and positions of a fingerprint, one pair in each row."""
    return np.frombuffer(b64decode(fingerprint), dtype=">u4").reshape(-1, 2)


@lru_cache(4)
def _fingerprint(text: str) -> str:
    return b64encode(np.stack(winnow(text), axis=1).astype(">u4").tobytes()).decode()


def _likeness(left: str, right: str) -> float:
    if left == right:
        return 1.0
    x, y = np.unique(_marks(left)[:, 0]), np.unique(_marks(right)[:, 0])
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both / (len(x) + len(y) - both)


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of each text: the kept hashes and positions as pairs of 32-bit
    integers, the larger byte first, in base 64.

    Null and empty texts have an empty fingerprint. Equal texts have equal ones.
    """
    return pd.Series([_fingerprint(t or "") for t in texts], dtype=object)


@F.pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """The share of two fingerprints' distinct hashes that both have: 0 to 1.

    Two empty fingerprints are alike (1); a null counts as empty.
    """
    return pd.Series([_likeness(a or "", b or "") for a, b in zip(left, right)], dtype=float)


def compare_versions(rows: DataFrame, kept: str, prepare: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter) -> DataFrame:
    """Fingerprints of texts and of changed versions, and how alike texts are.

    Reads ``text``, ``changed`` and ``other`` and returns the columns of the schema ``kept``, then
    ``fingerprint``, ``changed_fingerprint``, ``near_changed`` and ``near_other``: the likeness of the
    text's fingerprint to those of the other two. A null text counts as empty. ``prepare`` may make
    the versions from the rows of ``rows`` within the same task, so that they are never stored.
    """
    names = [part.split()[0] for part in kept.split(",")]

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in prepare(batches):
            own, changed, other = ([_fingerprint(t or "") for t in batch.column(c).to_pylist()] for c in ("text", "changed", "other"))
            near = [pa.array(map(_likeness, own, x), type=pa.float64()) for x in (changed, other)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(own, type=pa.string()), pa.array(changed, type=pa.string()), *near],
                names=[*names, "fingerprint", "changed_fingerprint", "near_changed", "near_other"],
            )

    return rows.mapInArrow(compare, f"{kept}, fingerprint string, changed_fingerprint string, near_changed double, near_other double")

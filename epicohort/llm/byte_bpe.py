"""Byte-level BPE over a whole corpus, with every distinct word encoded once.

Texts are exploded into pre-tokens, whose places are kept. The distinct words of each block of
documents are shuffled by word, encoded where equal words meet, and joined back to the blocks, where
the ids are put together in the words' places. So a frequent word costs each block one row, never one
per occurrence, and no vocabulary is ever sent to all executors.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicohort.llm.tables import list_array, saved, steps

#: How a text is cut into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text in a block, and encoded words that a task remembers.
BLOCK_BYTES, REMEMBERED = 32 << 20, 2_000_000
#: Words that are put together at a time, at about; a longer document is put together at once.
WORDS = 1 << 18
#: Stands between words in a dictionary; no UTF-8 text has this byte.
BETWEEN = b"\xff"


def token_bytes(rank_file: str) -> dict[bytes, int]:
    """The token table of a rank file: a token in base 64 and its id in each line."""
    with open(rank_file, "rb") as file:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@lru_cache(1)
def _encoder(lines: bytes):
    import tiktoken

    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
    return tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})  # a word is one piece


def _squeeze(data: bytes) -> bytes:
    """Compressed data; copied passages are found however far apart they are."""
    import zstandard

    params = zstandard.ZstdCompressionParameters.from_level(10, source_size=len(data), window_log=27)
    return zstandard.ZstdCompressor(compression_params=params).compress(data)


def _expand(data: bytes) -> bytes:
    import zstandard

    return zstandard.ZstdDecompressor().decompress(data)


def _pack(numbers: np.ndarray) -> bytes:
    """Small 32-bit integers, compressed; their low halves stand before their high ones."""
    return _squeeze(numbers.astype("<i4").view("<u2").reshape(-1, 2).T.tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(_expand(packed), dtype="<u2").reshape(2, -1).T).view("<i4").ravel()


def _mark_new(places: np.ndarray) -> np.ndarray:
    """Places in a dictionary as 0 where a new word comes in, else 1 more.

    New words come in order, so the zeros tell enough, and they compress much better.
    """
    before = np.concatenate([[-1], np.maximum.accumulate(places)[:-1]]) if len(places) else places
    return np.where(places > before, 0, places + 1)


def _unmark(marked: np.ndarray) -> np.ndarray:
    new = marked == 0
    return np.where(new, np.cumsum(new, dtype=np.int32) - 1, marked - 1)


def _explode(rows: DataFrame, shares: int) -> DataFrame:
    """Texts as places in their block's dictionary of distinct words, and the dictionaries.

    The row of a block with a null ``share`` holds its documents: their keys, and the places and
    number of their words. The dictionary's words are spread over shares by a hash, each a row with
    its words in the dictionary's order; the row with share -1 has the share of each word in turn.
    """

    def explode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        words_of = regex.compile(PATTERN).findall
        number, size, dictionary, keys, places, lengths = 0, 0, {}, [], [], []
        part = TaskContext.get().partitionId()

        def row(share: int | None, keys: pa.Array, data: bytes, sizes: bytes = b"") -> pa.RecordBatch:
            lists = pa.ListArray.from_arrays(pa.array([0, len(keys)], type=pa.int32()), keys)
            return pa.RecordBatch.from_arrays([pa.array([f"{part}-{number}"]), pa.array([share], type=pa.int32()), lists, pa.array([data]), pa.array([sizes])], names=["block", "share", "keys", "data", "sizes"])

        def close() -> Iterator[pa.RecordBatch]:
            none = keys[0].slice(0, 0)
            split: list[list[bytes]] = [[] for _ in range(shares)]
            order = np.empty(len(dictionary), dtype=np.int32)
            for place, word in enumerate(dictionary):
                order[place] = share = crc32(data := word.encode()) % shares
                split[share].append(data)
            for share, words in enumerate(split):
                if words:
                    yield row(share, none, _squeeze(BETWEEN.join(words)))
            yield row(-1, none, _pack(order))
            yield row(None, pa.concat_arrays(keys), _pack(_mark_new(np.concatenate(places))), _pack(np.array(lengths)))

        for batch in steps(batches, "_text"):
            found = [[dictionary.setdefault(w, len(dictionary)) for w in words_of(t or "")] for t in batch.column("_text").to_pylist()]
            keys.append(batch.column("_key"))
            places.append(np.array([i for p in found for i in p], dtype=np.int32))
            lengths += map(len, found)
            size += batch.column("_text").nbytes
            if size >= BLOCK_BYTES:
                yield from close()
                number, size, dictionary, keys, places, lengths = number + 1, 0, {}, [], [], []
        if keys:
            yield from close()

    kind = rows.schema["_key"].dataType.simpleString()
    return rows.mapInArrow(explode, f"block string, share int, keys array<{kind}>, data binary, sizes binary")


def encode(docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of every text: ``key`` and ``ids``.

    Special tokens are not known; their strings are ordinary text. A null or empty text has no ids.
    Repeated rows and null keys are kept as they are; other columns are ignored. The exploded corpus
    is written once under the shared checkpoint folder.
    """
    spark = docs.sparkSession
    with open(rank_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("_text"))
    exploded = saved(_explode(rows, 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))), "words")

    def encode_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known, share = _encoder(ranks.value), {}, None
        for batch in batches:
            for block, own, data in zip(*(batch.column(c).to_pylist() for c in ("block", "share", "data"))):
                if own != share or len(known) > REMEMBERED:
                    known, share = {}, own
                ids = []
                for word in _expand(data).split(BETWEEN):
                    if (found := known.get(word)) is None:
                        found = known[word] = encoder.encode_ordinary(word.decode())
                    ids.append(found)
                yield pa.record_batch({"block": [block], "share": pa.array([own], type=pa.int32()), "data": [_pack(np.array([i for x in ids for i in x]))], "sizes": [_pack(np.array([len(x) for x in ids]))]})

    dictionaries = exploded.where("share >= 0").select("block", "share", "data").repartition("share").sortWithinPartitions("share")
    encoded = dictionaries.mapInArrow(encode_words, "block string, share int, data binary, sizes binary")
    # In each block: the shares of the dictionary's words (-1), the encoded shares, then the documents (null).
    together = exploded.where("share IS NULL OR share < 0").unionByName(encoded, allowMissingColumns=True)
    together = together.repartition("block").sortWithinPartitions("block", F.col("share").asc_nulls_last())

    def put_together(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, ids, counts = None, [], []
        for batch in batches:
            for i in range(batch.num_rows):
                share, keys, data, sizes = (batch.column(c)[i] for c in ("share", "keys", "data", "sizes"))
                if share.as_py() == -1:
                    order, ids, counts = np.argsort(_unpack(data.as_py()), kind="stable"), [], []
                elif share.is_valid:
                    ids.append(_unpack(data.as_py()))
                    counts.append(_unpack(sizes.as_py()))
                else:
                    flat, listed = (np.concatenate([np.zeros(0, dtype=np.int32), *x]) for x in (ids, counts))
                    begins, counts = np.empty(len(order), dtype=np.int64), np.empty(len(order), dtype=np.int64)
                    begins[order], counts[order] = np.cumsum(listed) - listed, listed
                    places, ends = _unmark(_unpack(data.as_py())), np.cumsum(_unpack(sizes.as_py()), dtype=np.int64)
                    start = 0
                    while start < len(ends):
                        done = int(ends[start - 1]) if start else 0
                        stop = max(start + 1, int(np.searchsorted(ends, done + WORDS, side="right")))
                        own = places[done : ends[stop - 1]]
                        size = counts[own]
                        upto = np.concatenate([[0], np.cumsum(size)])
                        found = flat[np.arange(upto[-1]) + np.repeat(begins[own] - upto[:-1], size)]
                        lengths = np.diff(upto[np.concatenate([[0], ends[start:stop] - done])])
                        yield pa.RecordBatch.from_arrays([keys.values.slice(start, stop - start), list_array(found, lengths, pa.int32())], names=["key", "ids"])
                        start = stop

    kind = rows.schema["_key"].dataType.simpleString()
    return together.mapInArrow(put_together, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode(encoded: DataFrame, rank_file: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``ids`` stand for.

    Each id is looked up in the token-byte table, whose size the tokenizer fixes. Null or empty ids
    give no bytes; an id that the table lacks is an error. An input column ``decoded`` is replaced.
    """
    table = token_bytes(rank_file)
    tokens: list[bytes | None] = [None] * (max(table.values()) + 1)
    for token, i in table.items():
        tokens[i] = token
    sent = encoded.sparkSession.sparkContext.broadcast(tokens)
    encoded = encoded.drop("decoded")

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = sent.value.__getitem__
        for whole in batches:
            for start in range(0, whole.num_rows, 1024):
                batch = whole.slice(start, 1024)
                out = [b"".join(map(get, x.values.to_numpy().tolist())) if x.is_valid else b"" for x in batch.column(ids)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, type=pa.large_binary() if sum(map(len, out)) >> 31 else pa.binary())], names=[*batch.schema.names, "decoded"])

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(look_up, f"{names}, decoded binary")

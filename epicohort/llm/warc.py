"""Write pages as sharded WARC archives, and read the archives back.

Records are sorted by key and dealt to shards by key ranges that depend on the data alone, so that
equal input gives equal files, whatever the cluster. Each shard rolls to a new file at a compressed
size. Tasks write under temporary names; a manifest then lists what was written, the files get their
names, and publishing the manifest makes the archive complete. Readers open listed files only, so
leftovers of lost tasks do no harm.

Of records with equal payloads, one is stored and the others point to it as revisits.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterable, Iterator
from hashlib import sha1
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicohort.llm.tables import steps
from epicohort.sources.sinks import publish_table

#: Payload bytes of a shard, compressed bytes at which a file is closed, and keys sampled for ranges.
SHARD_BYTES, ROLL_BYTES, SAMPLE = 64 << 20, 32 << 20, 100_000
#: Shorter payloads are stored each time.
REVISIT_BYTES = 1000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URN = "urn:x-page:"


def full_address(spark: SparkSession, folder: str) -> str:
    """The address of a folder with its file system, as Spark resolves it, for tasks that have no Spark.

    A plain path may lie on a shared file system that only the cluster's settings name.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    address = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "file:///", address))


def _store(address: str):
    """The file system of a full address and the path on it."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(address)


def move_once(store, temporary: str, name: str) -> None:
    """Give a file its name, unless an earlier attempt has done so; raise an error if there is neither."""
    from pyarrow.fs import FileType

    exists = lambda path: store.get_file_info(path).type == FileType.File
    if exists(temporary):
        store.move(temporary, name)
    elif not exists(name):
        raise FileNotFoundError(f"{temporary} is lost, and {name} was never written")


def _digest(data: bytes) -> str:
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def record(key: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str, copy: int = 1) -> bytes:
    """One WARC record with its headers and digests: a response, or a revisit without its payload.

    ``copy`` tells records with the same key apart.
    """
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{URN}{'' if key is None else key}{f'#{copy}' if copy > 1 else ''}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        lines += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <{URN}{refers_to}>"]
    lines += [f"WARC-Payload-Digest: {_digest(payload)}", f"WARC-Block-Digest: {_digest(block)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _ranges(pages: DataFrame, shard_bytes: int) -> list[int]:
    """Keys at which shards begin, from a sample that a hash of the key chooses."""
    rows, size = pages.agg(F.count("*"), F.sum(F.octet_length("html"))).first()
    shards = -(-(size or 0) // shard_bytes)
    if shards < 2:
        return []
    often = max(1, rows // SAMPLE)
    keys = sorted(r.key for r in pages.where(f"key IS NOT NULL AND pmod(xxhash64(key), {often}) = 0").select("key").collect())
    return sorted({keys[i * len(keys) // shards] for i in range(1, shards)}) if keys else []


def write_warc(pages: DataFrame, folder: str, date: str, key: str = "page_id", url: str = "url", html: str = "html", shard_bytes: int = SHARD_BYTES, roll_bytes: int = ROLL_BYTES) -> None:
    """Write every page as a record of the archive in ``folder``, which must not exist yet.

    Keys are integers. Of pages with equal payloads of at least ``REVISIT_BYTES``, the one with the
    largest key keeps the payload. A null page is an empty payload, a null key an empty record
    name, and a null url no url. Repeated keys get a record each. An empty table gives an archive
    without files. ``date`` is the date of all records, so that equal input gives equal bytes.
    """
    pages = pages.select(F.col(key).cast("bigint").alias("key"), F.col(url).cast("string").alias("url"), F.coalesce(F.col(html).cast("string"), F.lit("")).alias("html"))
    ranges = _ranges(pages, shard_bytes)
    digests = pages.where(F.octet_length("html") >= REVISIT_BYTES).select("key", F.sha1(F.col("html").cast("binary")).alias("digest"))
    kept = digests.groupBy("digest").agg(F.max("key").alias("refers_to"), F.count("*").alias("n")).where("n > 1").select("digest", "refers_to")
    revisits = digests.join(kept, "digest").where("key IS NULL OR key <> refers_to").distinct()
    # The revisit's target stands before its page in the order, so pages are shuffled only once.
    rows = revisits.unionByName(pages, allowMissingColumns=True)

    @F.pandas_udf("int")
    def shard(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(np.array(ranges, dtype=np.int64), keys, side="right").astype(np.int32))

    ordered = rows.withColumn("shard", shard(F.coalesce(F.col("key"), F.lit(-(1 << 63)))) if ranges else F.lit(0)).repartition("shard").sortWithinPartitions("shard", "key", F.col("html").asc_nulls_first(), "url")
    run, address = uuid.uuid4().hex, full_address(pages.sparkSession, folder)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(address)
        attempt, file, names = uuid.uuid4().hex, None, []
        shard, number, size, count, targets, at, copy = None, 0, 0, 0, {}, None, 0

        def close():
            nonlocal file
            file.close()
            file = None
            names.append((f"pages-{shard:06d}-{number:04d}.warc.gz", f"{run}/{attempt}-{shard}-{number}", count, size))

        for batch in steps(batches, "html"):
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    if file:
                        close()
                    shard, number = row["shard"], 0
                if row["key"] != at:
                    at, targets, copy = row["key"], {}, 0
                if row["html"] is None:
                    targets[row["digest"]] = row["refers_to"]
                    continue
                if not file:
                    store.create_dir(f"{path}/{run}")
                    file, size, count = store.open_output_stream(f"{path}/{run}/{attempt}-{shard}-{number}", compression=None), 0, 0
                payload = row["html"].encode()
                member = zlib.compressobj(6, zlib.DEFLATED, 31)
                refers_to = targets.get(sha1(payload).hexdigest()) if targets else None
                copy += 1
                data = member.compress(record(row["key"], row["url"], payload, refers_to, date, copy)) + member.flush()
                file.write(data)
                size, count = size + len(data), count + 1
                if size >= roll_bytes:
                    close()
                    number += 1
        if file:
            close()
        if names:
            yield pa.record_batch([pa.array(c) for c in zip(*names)], names=["name", "temporary", "records", "bytes"])

    def rename(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(address)
        for batch in batches:
            for name, temporary in zip(batch.column("name").to_pylist(), batch.column("temporary").to_pylist()):
                move_once(store, f"{path}/{temporary}", f"{path}/{name}")
            yield batch

    schema = "name string, temporary string, records bigint, bytes bigint"
    publish_table(ordered.mapInArrow(write, schema), f"{folder}/{run}-written")
    written = pages.sparkSession.read.parquet(f"{folder}/{run}-written")
    publish_table(written.mapInArrow(rename, schema).select("name", "records", "bytes"), f"{folder}/manifest")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive that :func:`write_warc` made.

    Returns ``key``, ``url``, ``record_type``, ``payload_bytes``, ``payload_digest`` (hexadecimal), both of
    the full payload, ``refers_to`` and ``payload``, which is null for revisits. Every block is checked
    against its digest.
    """
    files = spark.read.parquet(f"{folder}/manifest").select("name")
    address = full_address(spark, folder)
    files = files.repartition(min(files.count(), 10_000) or 1, "name")  # a fixed number: one small row is much work

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(address)
        number = lambda name: int(m[1]) if name and (m := re.match(rf"<{URN}(-?\d+)", name)) else None
        names = ["key", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        for name in (n for b in batches for n in b.column("name").to_pylist()):
            out, held = [], 0
            with gzip.GzipFile(fileobj=store.open_input_stream(f"{path}/{name}", compression=None)) as file:
                while line := file.readline():
                    if line != b"WARC/1.1\r\n":
                        raise ValueError(f"{name}: no record begins with {line[:40]!r}")
                    head = {}
                    while (line := file.readline()) != b"\r\n":
                        field, _, value = line.decode().rstrip("\r\n").partition(": ")
                        head[field] = value
                    block = file.read(int(head["Content-Length"]))
                    if file.read(4) != b"\r\n\r\n" or _digest(block) != head["WARC-Block-Digest"]:
                        raise ValueError(f"{name}: {head['WARC-Record-ID']} is damaged")
                    http, _, payload = block.partition(b"\r\n\r\n")
                    whole = head["WARC-Type"] == "response"
                    digest = sha1(payload).digest() if whole else b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:"))
                    size = len(payload) if whole else int(http.rpartition(b"Content-Length: ")[2])
                    out.append((number(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"], size, digest.hex(), number(head.get("WARC-Refers-To")), payload if whole else None))
                    held += len(payload)
                    if held > 4 << 20:
                        yield pa.record_batch([pa.array(c, type=k) for c, k in zip(zip(*out), kinds)], names=names)
                        out, held = [], 0
            if out:
                yield pa.record_batch([pa.array(c, type=k) for c, k in zip(zip(*out), kinds)], names=names)

    return files.mapInArrow(read, "key bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, payload binary")

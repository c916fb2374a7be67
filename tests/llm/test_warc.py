from __future__ import annotations

import gzip
import os
from hashlib import sha1

import pytest

from epicohort.llm.warc import full_address, move_once, read_warc, write_warc

DATE = "2025-01-01T00:00:00Z"


def expected(pages):
    largest = {}
    for key, _, html in pages:
        if len((html or "").encode()) >= 1000:
            largest[html] = max(largest.get(html, -1), key)
    out = []
    for key, _, html in pages:
        data = (html or "").encode()
        target = largest.get(html, key)
        out.append((key, len(data), sha1(data).hexdigest(), "response" if target == key else "revisit", None if target == key else target))
    return sorted(out)


@pytest.mark.parametrize("shard,roll", [(1 << 26, 1 << 25), (3000, 2000)])
def test_round_trip(spark, scratch, shard, roll):
    copy, odd = "<p>cöpy</p>" * 200, "a\r\n\r\nWARC/1.1\r\n" * 100
    pages = [(i, f"https://example.com/ü {i}?a=b c", ["x" * (i % 7) * 300, copy, "short", odd][i % 4]) for i in range(200)]
    pages += [(900, None, None), (901, "", ""), (2**40, "u", copy), (2**40, "u", copy)]
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id bigint, url string, html string, digest string").repartition(6)
    write_warc(frame, f"{scratch}/a", DATE, shard_bytes=shard, roll_bytes=roll)
    found = read_warc(spark, f"{scratch}/a").collect()
    assert sorted((r.key, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found) == expected(pages)
    texts = {k: h or "" for k, _, h in pages}
    assert all(bytes(r.payload).decode() == texts[r.key] for r in found if r.record_type == "response")
    # Other partitions, same files; every file is a run of compressed records.
    write_warc(frame.repartition(3), f"{scratch}/b", DATE, shard_bytes=shard, roll_bytes=roll)
    files = sorted(f for f in os.listdir(f"{scratch}/a") if f.endswith(".gz"))
    assert files == sorted(f for f in os.listdir(f"{scratch}/b") if f.endswith(".gz")) and (len(files) > 5) == (roll == 2000)
    for f in files:
        data = [open(f"{scratch}/{x}/{f}", "rb").read() for x in "ab"]
        assert data[0] == data[1] and gzip.decompress(data[0]).startswith(b"WARC/1.1\r\n")


def test_empty_table_null_key_and_existing_archive(spark, scratch):
    none = spark.createDataFrame([], "page_id bigint, url string, html string")
    write_warc(none, f"{scratch}/none", DATE)
    assert read_warc(spark, f"{scratch}/none").collect() == []
    with pytest.raises(FileExistsError):
        write_warc(none, f"{scratch}/none", DATE)
    write_warc(spark.createDataFrame([(None, "u", "text")], none.schema), f"{scratch}/null", DATE)
    assert read_warc(spark, f"{scratch}/null").first().key is None


def test_a_lost_file_fails_the_job(scratch):
    from pyarrow.fs import LocalFileSystem

    store = LocalFileSystem()
    open(f"{scratch}/temporary", "w").close()
    for _ in range(2):  # the second attempt finds the file moved
        move_once(store, f"{scratch}/temporary", f"{scratch}/name")
    with pytest.raises(FileNotFoundError, match="lost"):
        move_once(store, f"{scratch}/gone", f"{scratch}/other")


def test_folders_are_resolved_as_spark_does(spark):
    assert full_address(spark, "/some/folder") == "file:///some/folder"
    assert full_address(spark, "file:/some/folder") == "file:///some/folder"


def test_records_of_one_key_have_names_of_their_own(spark, scratch):
    pages = spark.createDataFrame([(1, "u", t) for t in ("a", "b", "a")] + [(None, "u", "c")] * 2, "page_id bigint, url string, html string")
    write_warc(pages, f"{scratch}/a", DATE)
    data = b"".join(gzip.open(f"{scratch}/a/{f}").read() for f in os.listdir(f"{scratch}/a") if f.endswith(".gz"))
    names = [line for line in data.split(b"\r\n") if line.startswith(b"WARC-Record-ID")]
    assert len(set(names)) == len(names) == 5
    assert sorted(r.key or 0 for r in read_warc(spark, f"{scratch}/a").collect()) == [0, 0, 1, 1, 1]

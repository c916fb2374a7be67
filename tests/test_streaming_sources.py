"""Streams over CSV extracts as they land, with landing metadata taken from the files."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from epicohort import streaming
from epicohort.schema import PATIENT_SOURCE_COLUMNS
from epicohort.sources.sinks import session_setting
from epicohort.streaming.source import STATE_PARTITIONS

HEADER = (
    "record_id", "patient_birth_date", "patient_gender", "disease_name", "subgroup_id", "region",
    "income_level", "smoking_status", "bmi", "comorbidity", "country", "recorded_at",
)

# Made-up extract rows; the second file re-sends record 2 and adds a new one.
FIRST = """record_id,patient_birth_date,patient_gender,disease_name,subgroup_id,region,income_level,smoking_status,bmi,comorbidity,country,recorded_at
1,1980-05-01,F,Alpha,S1,North,Low,Yes,31.5,2,AA,2024-01-01 08:00:00
2,1990-01-01,M,Alpha,S2,South,High,No,n/a,1.5,BB,2024-01-01 09:00:00
3,2001-02-03,F,"Beta, type 2",S1,North,Low,Yes, 27.0 ,0,AA,2024-01-01 10:00:00
"""
SECOND = """record_id,patient_birth_date,patient_gender,disease_name,subgroup_id,region,income_level,smoking_status,bmi,comorbidity,country,recorded_at
2,1990-01-01,M,Alpha,S2,South,High,No,n/a,1.5,BB,2024-01-01 09:00:00
4,1975-07-07,M,Alpha,S1,North,Low,Yes,35.0,3,AA,2024-01-02 11:00:00
"""


def _land(folder, name, text, stamp):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    os.utime(path, (stamp, stamp))
    return path


@pytest.fixture()
def landing():
    folder = tempfile.mkdtemp(prefix="csv-landing-")
    _land(folder, "site-1.csv", FIRST, 1_700_000_000)
    _land(folder, "site-2.csv", SECOND, 1_700_000_600)
    return folder


def test_csv_extracts_load_typed_with_file_metadata(spark, landing, scratch):
    source = streaming.landed_csv_records(spark, landing, HEADER)
    query = streaming.stream_load_patients(spark, source, f"{scratch}/typed", checkpoint_dir=f"{scratch}/ckpt")
    query.awaitTermination()
    rows = spark.read.parquet(f"{scratch}/typed").collect()
    assert len(rows) == 5
    by_file = {os.path.basename(r["source_file"]) for r in rows}
    assert by_file == {"site-1.csv", "site-2.csv"}
    assert all(r["received_at"] is not None for r in rows)
    beta = next(r for r in rows if r["record_id"] == 3)
    assert beta["disease"] == "Beta, type 2" and beta["bmi"] == 27.0 and beta["comorbidity"] == 0


def test_csv_extracts_keep_first_copies(spark, landing, scratch):
    source = streaming.landed_csv_records(spark, landing, HEADER)
    query = streaming.stream_dedup_records(spark, source, f"{scratch}/firsts", checkpoint_dir=f"{scratch}/ckpt")
    query.awaitTermination()
    rows = spark.read.parquet(f"{scratch}/firsts").collect()
    assert sorted(r["record_id"] for r in rows) == [1, 2, 3, 4]
    two = next(r for r in rows if r["record_id"] == 2)
    assert os.path.basename(two["source_file"]) == "site-1.csv"


def test_csv_extract_with_other_columns_fails(spark, scratch):
    folder = tempfile.mkdtemp(prefix="csv-landing-")
    reordered = FIRST.replace("record_id,patient_birth_date", "patient_birth_date,record_id", 1)
    _land(folder, "site-9.csv", reordered, 1_700_000_000)
    source = streaming.landed_csv_records(spark, folder, HEADER)
    query = streaming.stream_load_patients(spark, source, f"{scratch}/typed", checkpoint_dir=f"{scratch}/ckpt")
    with pytest.raises(Exception):
        query.awaitTermination()


def test_default_checkpoints_are_kept_apart_per_output(spark, landing, scratch):
    for out in (f"{scratch}/a", f"{scratch}/b"):
        source = streaming.landed_csv_records(spark, landing, HEADER)
        streaming.stream_load_patients(spark, source, out).awaitTermination()
        assert spark.read.parquet(out).count() == 5


def test_a_batch_dataframe_is_not_a_landing(spark, scratch):
    with pytest.raises(ValueError, match="streaming"):
        streaming.stream_load_patients(spark, spark.range(3), f"{scratch}/typed")


def test_file_with_an_old_time_is_still_loaded(spark, landing):
    out, ckpt = (tempfile.mkdtemp(prefix=f"{x}-") for x in ("out", "ckpt"))

    def load():
        rows = streaming.landed_csv_records(spark, landing, HEADER)
        streaming.stream_load_patients(spark, rows, out, checkpoint_dir=ckpt).awaitTermination()
        return sorted(r.record_id for r in spark.read.parquet(out).collect())

    before = load()
    _land(landing, "late.csv", SECOND.replace("\n2,", "\n77,").replace("\n4,", "\n78,"), 1_700_000_000 - 30 * 86_400)
    assert load() == sorted([*before, 77, 78])


def _first_copies(spark, landing, scratch, header=HEADER):
    source = streaming.landed_csv_records(spark, landing, header)
    streaming.stream_dedup_records(spark, source, f"{scratch}/firsts", checkpoint_dir=f"{scratch}/firsts-ckpt").awaitTermination()
    return spark.read.parquet(f"{scratch}/firsts")


def test_first_copies_are_remembered_after_a_restart(spark, landing, scratch):
    assert _first_copies(spark, landing, scratch).count() == 4
    _land(landing, "site-3.csv", SECOND.replace("\n4,", "\n5,"), 1_700_001_200)
    rows = {r.record_id: os.path.basename(r.source_file) for r in _first_copies(spark, landing, scratch).collect()}
    assert rows == {1: "site-1.csv", 2: "site-1.csv", 3: "site-1.csv", 4: "site-2.csv", 5: "site-3.csv"}


def test_rows_without_an_id_are_not_copies_of_each_other(spark, scratch):
    folder = tempfile.mkdtemp(prefix="csv-landing-")
    for i in range(2):
        _land(folder, f"site-{i}.csv", FIRST.replace("\n1,", "\n,").replace("\n3,", "\n,"), 1_700_000_000 + i)
    rows = _first_copies(spark, folder, scratch).collect()
    assert sorted(r.record_id or 0 for r in rows) == [0, 0, 0, 0, 2]


def test_first_copies_keep_times_in_any_time_zone(spark, scratch):
    folder = tempfile.mkdtemp(prefix="csv-landing-")
    # 05:30 and 06:30 UTC are both half past one in New York on the day the clocks go back.
    _land(folder, "a.csv", FIRST.replace("2024-01-01 08:00:00", "2024-11-03T05:30:00Z").replace("2024-01-01 09:00:00", "2024-11-03T06:30:00Z"), 1_700_000_000)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = _first_copies(spark, folder, scratch).selectExpr("record_id", "unix_seconds(recorded_at) AS s").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    times = {r.record_id: r.s for r in found}
    assert times[1] == 1730611800 and times[2] == times[1] + 3600


def test_csv_extracts_of_any_layout(spark, scratch):
    """Made-up extracts: other orders and cases, a byte-order mark, quoting, and files that do not fit."""
    folder = tempfile.mkdtemp(prefix="extracts-")
    os.makedirs(f"{folder}/2025-01-02")
    clinical = "patient_birth_date,patient_gender,disease_name,subgroup_id,region,income_level,smoking_status,bmi,comorbidity,country"
    quoted = '"1980","F","Alpha, ""late""\r\ntype","S1","","Low","No"," 30.5 ","1.9","AA"'
    _land(folder, "2025-01-02/plain (2).csv", f"\ufeff{clinical.upper()}\r\n{quoted}\r\n{quoted}", 1_700_000_000)
    turned = ",".join(["visit_note", "received_at", "record_id", *clinical.split(",")[::-1]])
    _land(folder, "turned.csv", f"{turned}\nx,2025-03-04T10:22:05Z,7,BB,2,n/a,No,Low,North,S2,Beta,M,1990\nx,n/a,,BB,2,1,No,Low,North,S2,Beta,M,1991\n", 1_700_000_100)
    _land(folder, "header-only.csv", clinical, 1_700_000_200)
    _land(folder, "short.csv", clinical.replace(",bmi", "") + "\n1,2,3,4,5,6,7,8,9\n", 1_700_000_300)
    _land(folder, "semicolons.csv", clinical.replace(",", ";") + "\n1;2\n", 1_700_000_400)
    _land(folder, "blank.csv", "\n", 1_700_000_500)

    for job, out in ((streaming.stream_load_csv_extracts, "rows"), (streaming.stream_rejected_extracts, "rejected")):
        for _ in range(2):  # the second run finds nothing new
            job(spark, folder, f"{scratch}/{out}", checkpoint_dir=f"{scratch}/{out}-ckpt", files_per_trigger=2).awaitTermination()

    rows = spark.read.parquet(f"{scratch}/rows").withColumn("at", F.unix_seconds("received_at")).orderBy("birth_date").collect()
    assert [(r.record_id, r.birth_date, r.disease, r.region, r.bmi, r.comorbidity, r.country, r.at, r.source_file) for r in rows] == [
        (None, "1980", 'Alpha, "late"\r\ntype', None, 30.5, 1, "AA", 1_700_000_000, "2025-01-02/plain (2).csv"),
        (None, "1980", 'Alpha, "late"\r\ntype', None, 30.5, 1, "AA", 1_700_000_000, "2025-01-02/plain (2).csv"),
        (7, "1990", "Beta", "North", None, 2, "BB", 1_741_083_725, "turned.csv"),
        (None, "1991", "Beta", "North", 1.0, 2, "BB", 1_700_000_100, "turned.csv"),
    ]
    rejected = {r.file_name: r.missing_columns for r in spark.read.parquet(f"{scratch}/rejected").collect()}
    assert rejected == {"short.csv": ["bmi"], "semicolons.csv": clinical.split(","), "blank.csv": clinical.split(",")}


def test_empty_extracts_are_listed(spark, scratch):
    from epicohort.sources.extracts import empty_extracts

    os.makedirs(f"{scratch}/in/day 1")
    for name, text in (("day 1/a.csv", ""), ("b.csv", "disease_name\n"), ("c.csv", "")):
        with open(f"{scratch}/in/{name}", "w") as f:
            f.write(text)
    assert sorted(r.file_name for r in empty_extracts(spark, f"{scratch}/in").collect()) == ["c.csv", "day 1/a.csv"]


def test_first_copies_are_kept_over_batches(spark, scratch):
    """Made-up records: id 1 lands again in a later file, id 2 twice in one file, and two rows have no id."""
    rows = [[(1, 1, "a"), (2, 3, "c"), (2, 2, "b"), (None, 1, "x")], [(1, 4, "d"), (3, 5, "e"), (None, 1, "x")]]
    for i, part in enumerate(rows):
        path = f"{scratch}/landing/{i}"
        frame = spark.createDataFrame(part, "record_id bigint, day int, country string")
        text = [F.lit(None).cast("string").alias(c) for c in PATIENT_SOURCE_COLUMNS if c != "country"]
        received = F.make_timestamp(F.lit(2024), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0)).alias("received_at")
        frame.select("record_id", "country", received, F.lit("f").alias("source_file"), *text).coalesce(1).write.parquet(path)
        streaming.stream_dedup_records(spark, f"{scratch}/landing/*", f"{scratch}/out", checkpoint_dir=f"{scratch}/ckpt").awaitTermination()
    found = spark.read.parquet(f"{scratch}/out").select("record_id", "country").collect()
    assert sorted((r.record_id or 0, r.country) for r in found) == [(0, "x"), (0, "x"), (1, "a"), (2, "b"), (3, "e")]


@pytest.mark.parametrize("job", [streaming.stream_high_risk_segments, streaming.stream_watermarked_daily_counts])
def test_running_reports_keep_their_state_in_few_parts(spark, landing, scratch, job):
    """Many shuffle partitions, as a large table needs, don't give each micro-batch as many tasks."""
    with session_setting(spark, "spark.sql.shuffle.partitions", 40):
        source = streaming.landed_csv_records(spark, landing, HEADER)
        job(spark, source, f"{scratch}/table", checkpoint_dir=f"{scratch}/ckpt").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    assert len([part for part in os.listdir(f"{scratch}/ckpt/state/0") if part.isdigit()]) == STATE_PARTITIONS

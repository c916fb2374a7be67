"""Where the test tables lie, and DuckDB views over them."""

from __future__ import annotations

import os

import duckdb

TABLES = ("patient_records", "disease_groups", "subgroup_catalog", "disease_catalog")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(sf: str) -> str:
    return os.path.join(data_dir(), f"sf{sf}")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con

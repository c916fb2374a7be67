"""Every deterministic report equals its reference SQL, run in DuckDB on the same tables.

Run on the scale-factor tables and on the small "odd" tables, which add NULLs, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest
from table_views import data_dir, duck_for, tables_dir
from frames import assert_same_rows

from epicohort.operators.reference_sql import BY_REPORT
from epicohort.plans import jobs

FOLDERS = {"sf0.01": lambda: tables_dir("0.01"), "odd": lambda: os.path.join(data_dir(), "odd")}


@pytest.fixture(scope="module", params=sorted(FOLDERS))
def folder(request):
    path = FOLDERS[request.param]()
    con = duck_for(path)
    yield path, con
    con.close()


@pytest.mark.parametrize("name", sorted(BY_REPORT))
def test_report_matches_reference_sql(spark, folder, name):
    path, con = folder
    assert_same_rows(getattr(jobs, name)(spark, path), con, BY_REPORT[name])

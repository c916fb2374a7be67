"""The column casts agree with a plain-Python statement of the same rules on random text."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epicohort.functions import age_year, lenient_double, lenient_int, series_year

WS = " \t\n\r\f\v"
ALPHABET = "0123456789+-.eE aNnIif/,x\t"
texts = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12))


def strip(s: str) -> str:
    return s.strip(WS)


def py_double(s, special=True):
    if s is None:
        return None
    t = strip(s)
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
        return float(t)
    if special and re.fullmatch(r"[+-]?(nan|inf|infinity)", t, flags=re.IGNORECASE):
        return float(t)
    return None


def py_int(s):
    if s is None:
        return None
    t = strip(s)
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", t):
        return None
    whole = t.split(".")[0]
    value = int(whole) if whole not in ("", "+", "-") else 0
    return value if -(2**31) <= value < 2**31 else None


def py_age_year(s):
    if s is None:
        return None
    t = strip(s.split("-")[0])
    if re.fullmatch(r"[+-]?\d+", t):
        value = int(t)
        return value if -(2**31) <= value < 2**31 else None
    return None


def py_series_year(s):
    return None if s is None else py_double(s[:4], special=False)


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=200, max_size=400))
def test_casts_match_the_rules(spark, values):
    # Made-up strings built from digits, signs, dots, exponents and junk characters.
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(
        "s",
        lenient_double("s").alias("d"),
        lenient_int("s").alias("i"),
        age_year("s").alias("a"),
        series_year("s").alias("y"),
    ).collect()
    for r in rows:
        assert same(r["d"], py_double(r["s"])), r
        assert same(r["i"], py_int(r["s"])), r
        assert same(r["a"], py_age_year(r["s"])), r
        assert same(r["y"], py_series_year(r["s"])), r


def test_digit_edge_cases(spark):
    values = ["2147483647", "2147483648", "-2147483648", "-2147483649", "0007", "+0", "1.", ".", "-", "+.5", "1e", "e1"]
    rows = spark.createDataFrame([(v,) for v in values], "s string").select(
        "s", lenient_int("s").alias("i"), lenient_double("s").alias("d"), F.lit(1)
    ).collect()
    for r in rows:
        assert same(r["i"], py_int(r["s"])), r
        assert same(r["d"], py_double(r["s"])), r

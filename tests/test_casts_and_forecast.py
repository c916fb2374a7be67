"""Lenient casts, the two year readers, and the ridge-line forecast on given series."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from epicohort import operators as ops
from epicohort.functions import age_band, age_from_birth_date, age_year, lenient_double, lenient_int, series_year
from epicohort.operators.forecast import _predict, ridge_coefficients


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


BIRTH_DATES = ["1980-05-01", "1980", "1980/05/01", "01-05-1980", "85-01-01", "abc", None, " 1980-05-01", "2030-01-01"]


def test_age_reads_text_before_the_first_hyphen(spark):
    ages = _one_column(spark, BIRTH_DATES, age_from_birth_date)
    assert ages == [45, 45, None, 2024, 1940, None, None, 45, -5]


def test_series_year_reads_the_first_four_characters(spark):
    years = _one_column(spark, BIRTH_DATES, series_year)
    assert years == [1980.0, 1980.0, 1980.0, None, None, None, None, 198.0, 2030.0]


def test_age_year_is_a_32_bit_integer(spark):
    assert _one_column(spark, ["2147483647-1", "2147483648-1", "+12-1", "1.5-1"], age_year) == [
        2147483647, None, 12, None,
    ]


CAST_CASES = [
    # text, as bmi, as comorbidity
    ("1.5", 1.5, 1),
    ("-1.9", -1.9, -1),
    ("  2  ", 2.0, 2),
    (".5", 0.5, 0),
    ("1e2", 100.0, None),
    ("3000000000", 3000000000.0, None),
    ("NaN", float("nan"), None),
    ("n/a", None, None),
    ("", None, None),
    ("27,5", None, None),
    ("1.5d", None, None),
    ("two", None, None),
    (None, None, None),
    ("\t7\n", 7.0, 7),
    ("-.5", -0.5, 0),
]


def test_lenient_double(spark):
    got = _one_column(spark, [c[0] for c in CAST_CASES], lenient_double)
    for (text, want, _), value in zip(CAST_CASES, got):
        if isinstance(want, float) and math.isnan(want):
            assert math.isnan(value), text
        else:
            assert value == want, text


def test_lenient_int(spark):
    got = _one_column(spark, [c[0] for c in CAST_CASES], lenient_int)
    assert got == [c[2] for c in CAST_CASES]


def test_casts_do_not_depend_on_ansi_mode(spark):
    values = [c[0] for c in CAST_CASES]
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = _one_column(spark, values, lenient_int)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert lenient == _one_column(spark, values, lenient_int)


def test_age_bands_put_null_ages_in_no_band(spark):
    df = spark.createDataFrame([(a,) for a in [-5, 0, 19, 20, 39, 40, 59, 60, 79, 80, 120, None]], "a int")
    bands = [r[0] for r in df.select(age_band("a")).collect()]
    assert bands == ["0-19", "0-19", "0-19", "20-39", "20-39", "40-59", "40-59", "60-79", "60-79", "80+", "80+", None]


def _forecast(spark, rows):
    series = spark.createDataFrame(rows, "year double, patient_count bigint")
    coefficients = ridge_coefficients(series, by=(), keyed_split=False)
    return coefficients, _predict(coefficients, (), 2025, 5).orderBy("year")


@pytest.mark.parametrize(
    "rows, slope, counts",
    [
        ([(2021.0, 2), (2022.0, 4), (2023.0, 6), (2024.0, 8)], 1.991096, [11, 13, 15, 17, 19]),
        ([(2021.0, 10), (2022.0, 8), (2023.0, 6), (2024.0, 4)], -1.991096, [0, -1, -3, -5, -7]),
        ([(2000.0, 3), (2001.0, 3), (2002.0, 3)], 0.0, [3, 3, 3, 3, 3]),
        ([(2000.0, 3)], 0.0, [3, 3, 3, 3, 3]),
    ],
)
def test_ridge_line_closed_form(spark, rows, slope, counts):
    coefficients, predictions = _forecast(spark, rows)
    assert coefficients.first()["slope"] == pytest.approx(slope, abs=1e-6)
    assert [r["predicted_count"] for r in predictions.collect()] == counts
    assert [r["year"] for r in predictions.collect()] == [2026.0, 2027.0, 2028.0, 2029.0, 2030.0]


def test_no_training_rows_is_counted_as_zero(spark):
    coefficients, _ = _forecast(spark, [])
    assert coefficients.first()["training_rows"] == 0


def test_closed_form_matches_mllib(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    rows = [(1950.0 + i, (i * 7) % 11 + i // 3) for i in range(40)]
    series = spark.createDataFrame(rows, "year double, patient_count bigint")
    data = VectorAssembler(inputCols=["year"], outputCol="features").transform(series)
    model = LinearRegression(maxIter=10, regParam=0.01, elasticNetParam=0.0, labelCol="patient_count").fit(data)
    coefficients = ridge_coefficients(series, by=(), keyed_split=False).first()
    assert coefficients["slope"] == pytest.approx(model.coefficients[0], rel=1e-9)
    assert coefficients["intercept"] == pytest.approx(model.intercept, rel=1e-9)


def test_keyed_forecast_trains_on_years_not_divisible_by_five(spark):
    rows = [("2019-01-01", "D")] * 3 + [("2020-01-01", "D")] * 50 + [("2021-01-01", "D")] * 5 + [("2022-01-01", "D")] * 7
    patients = spark.createDataFrame(rows, "birth_date string, disease string")
    coefficients = ops.forecast_coefficients_by_disease(patients).first()
    assert coefficients["training_rows"] == 3


def test_random_split_forecast_repeats(spark):
    rows = [(f"{1940 + i % 60}-01-01", "D") for i in range(600)] + [(f"{1990 + i % 7}-02-02", "D") for i in range(90)]
    patients = spark.createDataFrame(rows, "birth_date string, disease string")
    first = ops.forecast_counts_random(patients.repartition(3)).collect()
    second = ops.forecast_counts_random(patients.repartition(5)).collect()
    assert first == second
    assert len(first) == 5


def test_random_split_with_every_year_matches_the_closed_form(spark):
    rows = [(f"{1940 + i % 60}-01-01", "D") for i in range(600)] + [(f"{1990 + i % 7}-02-02", "D") for i in range(90)]
    patients = spark.createDataFrame(rows, "birth_date string, disease string")
    mllib = ops.forecast_counts_random(patients, train_fraction=1.0).collect()
    series = ops.birth_year_counts(patients)
    coefficients = ridge_coefficients(series, by=(), keyed_split=False)
    closed = _predict(coefficients, (), 2025, 5).orderBy("year").collect()
    assert [r["predicted_count"] for r in mllib] == [r["predicted_count"] for r in closed]
    for a, b in zip(mllib, closed):
        assert a["predicted_value"] == pytest.approx(b["predicted_value"], rel=1e-9)

"""Birth-year series and the ridge-line forecast fitted on them.

The series counts a disease's rows per *birth* year, read from the first four characters of the
birth-date text; missing years are not filled. The forecast regresses count on birth year and
extrapolates it to the years after ``as_of_year``, so it is not an incidence forecast, and its
truncated predictions can be negative.

The ridge line has a closed form for one feature (standardised, as MLlib fits it):

    slope     = covar_pop(x, y) / (var_pop(x) * (1 + reg_param / stddev_pop(y)))
    intercept = avg(y) - slope * avg(x)

with slope 0 when y is constant or there is a single training row. That makes the fit a plain
grouped aggregate: one pass fits every disease at once, in parallel, with no model per disease
on the driver. The MLlib estimator is still used for the seeded random split, whose training rows
depend on Spark's sampler.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epicohort.functions.casts import series_year
from epicohort.operators.ranking import TOP_DISEASE, cohort, is_top_disease, top_disease

DEFAULT_REG_PARAM = 0.01


class NoTrainingRowsError(ValueError):
    """The forecast has no birth-year rows to fit on."""


def birth_year_series(patients: DataFrame, by: tuple[str, ...] = ("disease",)) -> DataFrame:
    """Rows per (``by``, birth year); rows whose year is not a number are dropped."""
    years = patients.select(*by, series_year("birth_date").alias("year")).where(F.col("year").isNotNull())
    return years.groupBy(*by, "year").agg(F.count(F.lit(1)).alias("patient_count"))


def birth_year_counts_by_disease(patients: DataFrame) -> DataFrame:
    """Every disease's birth-year series: ``disease``, ``year`` double, ``patient_count``."""
    return birth_year_series(patients)


def birth_year_counts(patients: DataFrame, disease=TOP_DISEASE) -> DataFrame:
    """The cohort's birth-year series, ordered by year: ``year``, ``patient_count``."""
    return birth_year_series(cohort(patients, disease), by=()).orderBy("year")


def current_count(patients: DataFrame, disease=TOP_DISEASE) -> DataFrame:
    """One row: the disease and the total of its birth-year series.

    This is the cohort rows whose year is readable, so it can be below the cohort size, and it
    includes birth years after ``as_of_year``. No row when there are no patients.
    """
    readable = F.count_if(series_year("birth_date").isNotNull()).alias("current_count")
    if is_top_disease(disease):
        counts = cohort(patients, disease).groupBy("disease").agg(readable)
        joined = top_disease(patients).join(counts, on="disease", how="left")
        return joined.select("disease", F.coalesce("current_count", F.lit(0)).cast("bigint").alias("current_count"))
    counts = cohort(patients, disease).agg(readable)
    return counts.select(F.lit(disease).cast("string").alias("disease"), "current_count")


def keyed_training(year: Column | str = "year", modulus: int = 5) -> Column:
    """The reproducible split: train on years not divisible by ``modulus``."""
    y = F.col(year) if isinstance(year, str) else year
    return (y % F.lit(float(modulus))) != F.lit(0.0)


def _fit_columns(reg_param: float) -> list[Column]:
    n = F.count(F.lit(1))
    sy = F.stddev_pop("patient_count")
    slope = F.when((n <= 1) | (sy == 0), F.lit(0.0)).otherwise(
        F.covar_pop("year", "patient_count") / (F.var_pop("year") * (F.lit(1.0) + F.lit(reg_param) / sy))
    )
    return [
        n.alias("training_rows"),
        slope.alias("slope"),
        (F.avg("patient_count") - slope * F.avg("year")).alias("intercept"),
    ]


def ridge_coefficients(
    series: DataFrame,
    by: tuple[str, ...] = ("disease",),
    reg_param: float = DEFAULT_REG_PARAM,
    keyed_split: bool = True,
) -> DataFrame:
    """Slope and intercept per ``by`` group of (``year``, ``patient_count``) rows.

    With ``keyed_split`` only the keyed training years are used; otherwise every row is. Groups
    without training rows get no row. Columns: the ``by`` keys, ``training_rows``, ``slope``,
    ``intercept``.
    """
    rows = series.where(keyed_training()) if keyed_split else series
    return rows.groupBy(*by).agg(*_fit_columns(reg_param))


def forecast_coefficients_by_disease(patients: DataFrame, reg_param: float = DEFAULT_REG_PARAM) -> DataFrame:
    """Each disease's fitted birth-year line: ``training_rows``, ``slope``, ``intercept``."""
    return ridge_coefficients(birth_year_series(patients), reg_param=reg_param)


def forecast_accuracy_by_disease(patients: DataFrame, reg_param: float = DEFAULT_REG_PARAM) -> DataFrame:
    """How well each disease's fitted line predicts the birth years held out of its training.

    One row per disease with a line and at least one held-out year: ``test_years``, ``rmse``, ``mae``
    and ``r2``, which is NULL when all held-out counts are equal and may be negative.
    """
    series = birth_year_series(patients)
    lines = ridge_coefficients(series, reg_param=reg_param).withColumnRenamed("disease", "_fitted")
    tests = series.where(~keyed_training()).join(lines, F.col("disease").eqNullSafe(F.col("_fitted")))
    error = F.col("patient_count") - (F.col("intercept") + F.col("slope") * F.col("year"))
    varied = F.min("patient_count") != F.max("patient_count")
    return tests.groupBy("disease").agg(
        F.count(F.lit(1)).alias("test_years"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.when(varied, 1 - F.avg(error * error) / F.var_pop("patient_count")).alias("r2"),
    )


def _predict(coefficients: DataFrame, by: tuple[str, ...], as_of_year: int, horizon: int) -> DataFrame:
    years = F.explode(F.sequence(F.lit(as_of_year + 1), F.lit(as_of_year + horizon)))
    rows = coefficients.select(*by, "slope", "intercept", years.alias("y"))
    rows = rows.select(*by, "slope", "intercept", F.col("y").cast("double").alias("year"))
    value = F.col("intercept") + F.col("slope") * F.col("year")
    return rows.select(
        *by,
        "year",
        value.alias("predicted_value"),
        value.cast("bigint").alias("predicted_count"),
    )


def forecast_by_disease(
    patients: DataFrame,
    as_of_year: int = 2025,
    horizon: int = 5,
    reg_param: float = DEFAULT_REG_PARAM,
) -> DataFrame:
    """Every disease's counts for the ``horizon`` years after ``as_of_year``, from its own line.

    ``predicted_count`` is ``predicted_value`` truncated toward zero. Diseases without training
    rows get no rows.
    """
    coefficients = forecast_coefficients_by_disease(patients, reg_param)
    return _predict(coefficients, ("disease",), as_of_year, horizon)


def forecast_counts_keyed(
    patients: DataFrame,
    disease=TOP_DISEASE,
    as_of_year: int = 2025,
    horizon: int = 5,
    reg_param: float = DEFAULT_REG_PARAM,
) -> DataFrame:
    """The cohort's forecast from the keyed split; fails when it has no training rows.

    The fit is a global aggregate, so it always yields one row; with no training rows that row
    raises, and the query fails with a clear message instead of returning nothing.
    """
    series = birth_year_series(cohort(patients, disease), by=())
    fit = series.where(keyed_training()).agg(*_fit_columns(reg_param))
    # A filter, so that the query fails whichever columns are asked for.
    trained = F.when(
        F.col("training_rows") == 0,
        F.raise_error(F.lit("forecast has no training rows: the cohort has no readable birth year")).cast("boolean"),
    ).otherwise(True)
    coefficients = fit.where(trained).select("slope", "intercept")
    return _predict(coefficients, (), as_of_year, horizon).orderBy("year")


def forecast_counts_random(
    patients: DataFrame,
    disease=TOP_DISEASE,
    as_of_year: int = 2025,
    horizon: int = 5,
    reg_param: float = DEFAULT_REG_PARAM,
    seed: int = 42,
    train_fraction: float = 0.8,
) -> DataFrame:
    """The cohort's forecast from MLlib's ridge regression on a seeded random split of years.

    The series is bounded (one row per distinct four-character year), so once fully aggregated it
    is moved into a single year-sorted partition before splitting; that makes the seeded split
    repeat whatever the input layout. (A ``repartition``, not a ``coalesce``: the aggregation
    itself stays parallel.) The held-out part is not used. Fitting is an action; scoring stays
    lazy.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    series = birth_year_series(cohort(patients, disease), by=())
    assembler = VectorAssembler(inputCols=["year"], outputCol="features", handleInvalid="skip")
    ordered = series.repartition(1).sortWithinPartitions("year")
    data = assembler.transform(ordered).select("features", F.col("patient_count").cast("double").alias("label"))
    # The fit runs several actions over the split; keep the few series rows instead of rescanning
    # the patients for each of them.
    data.persist()
    try:
        train, _ = data.randomSplit([train_fraction, 1.0 - train_fraction], seed=seed)
        if train.isEmpty():
            raise NoTrainingRowsError("forecast has no training rows: the cohort has no readable birth year")
        model = LinearRegression(maxIter=10, regParam=reg_param, elasticNetParam=0.0).fit(train)
    finally:
        data.unpersist()
    spark = patients.sparkSession
    years = spark.range(as_of_year + 1, as_of_year + horizon + 1).select(F.col("id").cast("double").alias("year"))
    scored = model.transform(assembler.transform(years))
    return scored.select(
        "year",
        F.col("prediction").alias("predicted_value"),
        F.col("prediction").cast("bigint").alias("predicted_count"),
    ).orderBy("year")


def top_disease_outlook(patients: DataFrame, disease=TOP_DISEASE, **options) -> DataFrame:
    """The cohort's size and current count beside its forecast, one row per forecast year.

    ``current_count`` is the cohort's rows with a readable birth year; the forecast is that of
    :func:`forecast_counts_random`, which takes the ``options`` and fails without training rows.
    Columns: ``disease``, ``total_patients``, ``current_count``, ``year``, ``predicted_count``.
    """
    predicted = forecast_counts_random(patients, disease, **options).select("year", "predicted_count")
    totals = cohort(patients, disease).groupBy("disease").agg(
        F.count(F.lit(1)).alias("total_patients"),
        F.count_if(series_year("birth_date").isNotNull()).alias("current_count"),
    )
    return totals.crossJoin(F.broadcast(predicted)).orderBy("year")

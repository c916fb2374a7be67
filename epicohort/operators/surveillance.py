"""Reports for disease surveillance: outbreak alerts, nowcasts, standardised ratios and costs."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epicohort.functions.casts import age_band, utc_date
from epicohort.functions.shares import with_share_of_all
from epicohort.operators.age import age_column
from epicohort.operators.quality import first_landed_copies

#: Weeks before a week that its cases are compared with.
BASELINE_WEEKS = 8


def week_number(ts: str) -> Column:
    """Number of the UTC week of a timestamp; weeks start on Monday, week 0 on 1969-12-29."""
    return F.floor((F.unix_date(utc_date(ts)) + 3) / 7).cast("int")


def week_start(week: str) -> Column:
    """The Monday of a week by its number."""
    return F.date_from_unix_date(F.col(week) * 7 - 3)


def weekly_outbreak_alerts(patients: DataFrame, min_cases: int = 3, deviations: int = 2) -> DataFrame:
    """Weeks in which a disease's new cases in a region rise clearly above the eight weeks before.

    Cases are distinct records per exact disease and region (NULL a value of its own) and week of
    ``recorded_at``; a week without rows has none. A week raises an alert when it has at least
    ``min_cases`` and more than the mean plus ``deviations`` population standard deviations of the
    eight weeks before. The table's first eight weeks have no full baseline and raise none. Columns:
    ``disease``, ``region``, ``week_start``, ``cases``, ``baseline_mean``, ``baseline_sd``.
    """
    weeks = patients.where("recorded_at IS NOT NULL").select("disease", "region", "record_id", week_number("recorded_at").alias("_week"))
    cases = weeks.groupBy("disease", "region", "_week").agg(F.count_distinct("record_id").alias("cases"))
    first = cases.agg(F.min("_week").alias("_first"))
    before = Window.partitionBy("disease", "region").orderBy("_week").rangeBetween(-BASELINE_WEEKS, -1)
    n = F.lit(BASELINE_WEEKS)
    with_baseline = cases.withColumns(
        {
            "_sum": F.coalesce(F.sum("cases").over(before), F.lit(0)),
            "_squares": F.coalesce(F.sum(F.col("cases") * F.col("cases")).over(before), F.lit(0)),
        }
    )
    # Whole numbers: n * cases - sum is n times the rise, and n * squares - sum^2 is n^2 times the
    # variance, so a week that exactly equals the limit is never taken for one above it.
    rise = n * F.col("cases") - F.col("_sum")
    spread = n * F.col("_squares") - F.col("_sum") * F.col("_sum")
    alert = (F.col("cases") >= min_cases) & (rise > 0) & (rise * rise > deviations * deviations * spread)
    recent = with_baseline.where(alert).crossJoin(F.broadcast(first)).where(F.col("_week") >= F.col("_first") + n)
    return recent.select(
        "disease",
        "region",
        week_start("_week").alias("week_start"),
        "cases",
        (F.col("_sum") / n).alias("baseline_mean"),
        (F.sqrt(spread) / n).alias("baseline_sd"),
    )


def nowcast_weekly_cases(patients: DataFrame, as_of: dt.date = dt.date(2025, 9, 29), max_delay: int = 13) -> DataFrame:
    """How many cases each disease's recent weeks will have once late records arrive.

    A case is a record's first landed copy; it belongs to the week of ``recorded_at`` and is known if it
    landed before ``as_of``, a Monday. Past weeks show by how much known cases grow from one week of delay
    to the next, over all diseases. The cases known of each of the last ``max_delay`` weeks are multiplied by
    the growth still to come. Columns: ``disease``, ``week_start``, ``known_cases``, ``expected_cases`` and
    ``final_cases``, all cases that have landed since, by which the estimate can be judged.
    """
    if as_of.weekday():
        raise ValueError(f"as_of must be a Monday: {as_of}")
    now = ((as_of - dt.date(1970, 1, 1)).days + 3) // 7
    week, landed = week_number("recorded_at"), week_number("received_at")
    delay = F.least(F.greatest(landed - week, F.lit(0)), F.lit(max_delay + 1))
    cases = first_landed_copies(patients).select("disease", week.alias("week"), delay.alias("delay"), (landed < now).alias("known"))
    cells = cases.groupBy("disease", "week", "delay", "known").agg(F.count(F.lit(1)).alias("n"))

    def known(d: int, most: int) -> Column:
        """Known cases with at most this delay, of weeks that have had more than ``d`` weeks to report them."""
        return F.sum(F.when(F.col("known") & (F.col("week") < now - d) & (F.col("delay") <= most), F.col("n")))

    growth = cells.agg(F.array(*[F.coalesce(F.try_divide(known(d, d), known(d, d - 1)), F.lit(1.0)) for d in range(1, max_delay + 1)]).alias("growth"))
    weeks = cells.where(F.col("week").between(now - max_delay, now - 1)).groupBy("disease", "week").agg(
        F.coalesce(F.sum(F.when(F.col("known"), F.col("n"))), F.lit(0)).alias("known_cases"), F.sum("n").alias("final_cases")
    )
    to_come = F.slice("growth", now - F.col("week"), F.lit(max_delay + 1) - (now - F.col("week")))
    return weeks.crossJoin(F.broadcast(growth)).select(
        "disease",
        week_start("week").alias("week_start"),
        "known_cases",
        F.aggregate(to_come, F.col("known_cases").cast("double"), lambda x, g: x * g).alias("expected_cases"),
        "final_cases",
    )


def _observed_and_expected(patients: DataFrame) -> DataFrame:
    """Patients of each disease in each country, and how many age and gender there predict; also where there are none.

    The patients are counted once per country, disease, gender and band; everything else works on those counts.
    """
    band = age_band(age_column()).alias("age_group")
    counts = patients.select("country", "disease", "gender", band).groupBy("country", "disease", "gender", "age_group").count()

    def totals(name: str, *keys: str) -> DataFrame:
        return counts.groupBy(*keys).agg(F.sum("count").alias(name)).select(*[F.col(k).alias(f"{name}_{k}") for k in keys], name)

    def same(left: str, right: str) -> Column:
        return reduce(and_, [F.col(f"{left}_{k}").eqNullSafe(F.col(f"{right}_{k}")) for k in ("gender", "age_group")])

    shares = totals("diseased", "disease", "gender", "age_group").join(totals("stratum", "gender", "age_group"), same("diseased", "stratum"))
    expected = totals("residents", "country", "gender", "age_group").join(shares, same("residents", "diseased")).select(
        F.col("residents_country").alias("country"),
        F.col("diseased_disease").alias("disease"),
        F.lit(0).cast("bigint").alias("observed"),
        (F.col("residents") * F.col("diseased") / F.col("stratum")).alias("expected"),
    )
    observed = counts.select("country", "disease", F.col("count").alias("observed"), F.lit(0.0).alias("expected"))
    sums = expected.unionByName(observed).groupBy("country", "disease")
    return sums.agg(F.sum("observed").alias("observed_count"), F.sum("expected").alias("expected_count"))


def standardised_disease_ratios_by_country(patients: DataFrame) -> DataFrame:
    """How common each disease is in each country, against what age and gender there predict.

    ``expected_count`` applies the disease's share among all patients of a gender and age band to the
    country's patients of that gender and band, summed over all of them; ``ratio`` is observed over
    expected. NULL is a value of its own in every key. Countries without the disease have no row.
    """
    found = _observed_and_expected(patients).where("observed_count > 0")
    return found.withColumn("ratio", F.col("observed_count") / F.col("expected_count"))


def smoothed_disease_ratios_by_country(patients: DataFrame) -> DataFrame:
    """The same ratios, made steady where a country has few patients, so that countries can be ranked.

    For each disease, the spread of the true ratios is estimated from all countries: that of the observed ones less
    what chance adds. ``smoothed_ratio`` lies between the country's ratio and that of all countries; ``reliability``,
    0 to 1, says how near to the country's. Countries where the disease is expected but has no patient have a row too,
    with ratio 0. Columns: ``country``, ``disease``, ``observed_count``, ``expected_count``, ``ratio``,
    ``smoothed_ratio``, ``reliability``.
    """
    observed, expected = F.col("observed_count"), F.col("expected_count")
    pairs = _observed_and_expected(patients).where(expected > 0).withColumn("ratio", observed / expected)
    of_disease = Window.partitionBy("disease")
    mean = F.sum(observed).over(of_disease) / F.sum(expected).over(of_disease)
    by_chance = F.col("mean") * F.count(F.lit(1)).over(of_disease) / F.sum(expected).over(of_disease)
    seen = F.sum(expected * (F.col("ratio") - F.col("mean")) ** 2).over(of_disease) / F.sum(expected).over(of_disease)
    spread = pairs.withColumn("mean", mean).withColumn("spread", F.greatest(seen - by_chance, F.lit(0.0)))
    reliability = F.col("spread") / (F.col("spread") + F.col("mean") / expected)
    smoothed = F.col("mean") + F.col("reliability") * (F.col("ratio") - F.col("mean"))
    return spread.withColumn("reliability", reliability).select(
        "country", "disease", "observed_count", "expected_count", "ratio", smoothed.alias("smoothed_ratio"), "reliability"
    )


def disease_cost_burden(patients: DataFrame, subgroup_catalog: DataFrame) -> DataFrame:
    """What each disease's patients cost by the subgroup catalogue, and its share of all costs.

    Each record counts once, by its first landed copy. A patient's cost is that of the catalogue's
    subgroup with exactly the patient's code, unknown without one; unknown costs are not estimated.
    Columns: ``disease``, ``patient_count``, ``costed_patients``, ``total_cost`` and
    ``cost_share_pct``, the last two NULL when no patient's cost is known.
    """
    # These columns decide which copy is the first as far as disease and subgroup go.
    needed = patients.select("record_id", "received_at", "source_file", "birth_date", "gender", "disease", "subgroup_id")
    counts = first_landed_copies(needed).groupBy("disease", "subgroup_id").agg(F.count(F.lit(1)).alias("n"))
    costed = counts.join(subgroup_catalog.select("subgroup_id", "cost"), "subgroup_id", "left")
    by_disease = costed.groupBy("disease").agg(
        F.sum("n").alias("patient_count"),
        F.coalesce(F.sum(F.when(F.col("cost").isNotNull(), F.col("n"))), F.lit(0)).alias("costed_patients"),
        F.sum(F.col("n") * F.col("cost")).alias("total_cost"),
    )
    return with_share_of_all(by_disease, "total_cost", "cost_share_pct")

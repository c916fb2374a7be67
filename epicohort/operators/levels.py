"""Where a disease's weekly cases moved to another level and stayed there."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epicohort.functions.casts import utc_date
from epicohort.operators.surveillance import week_number, week_start

LEVELS_DDL = "disease string, first int, weeks int, mean_cases double, times_before double"


def level_starts(cases: np.ndarray, penalty: float, min_weeks: int = 1) -> list[int]:
    """Where the levels of a series start, for the best of all ways to cut it.

    The best has the greatest Poisson log-likelihood with one mean per level, less ``penalty`` for each change.
    It is built up from the best cuts of every shorter beginning of the series.
    """
    total = np.concatenate([[0.0], np.cumsum(cases)])
    n = len(cases)
    best, start = np.full(n + 1, -np.inf), np.zeros(n + 1, dtype=int)
    best[0] = penalty  # the first level is no change
    for end in range(min(min_weeks, n), n + 1):
        begins = np.arange(0, max(end - min_weeks, 0) + 1)
        level = total[end] - total[begins]
        fit = level * np.log(np.where(level > 0, level, 1.0) / (end - begins))
        value = best[begins] + np.where(level > 0, fit, 0.0) - penalty
        start[end] = np.argmax(value)
        best[end] = value[start[end]]
    starts = [int(start[n])]
    while starts[0]:
        starts.insert(0, int(start[starts[0]]))
    return starts


def weekly_case_levels(patients: DataFrame, min_weeks: int = 4, caution: float = 2.0) -> DataFrame:
    """The levels between which each disease's weekly cases moved, over the weeks that the table covers wholly.

    Cases are distinct records per exact disease (NULL one of them) and week of ``recorded_at``; a week without
    rows has none. The week of the first recorded day counts if that is a Monday, the week of the last if a Sunday. A level lasts ``min_weeks`` or more. A change counts if it makes the series likelier by a factor
    of the number of weeks to the power of ``caution``. Columns: ``disease``, ``week_start``, ``weeks``,
    ``mean_cases``, and ``times_before``, the mean over that of the level before (NULL for the first level and after
    one without cases). The last weeks may look low until late records arrive.

    Each disease is one group, of one row per week, however many patients it has.
    """
    if min_weeks < 1:
        raise ValueError(f"min_weeks must be 1 or more: {min_weeks}")
    day = F.unix_date(utc_date("recorded_at"))
    dated = patients.where("recorded_at IS NOT NULL").select("disease", "record_id", week_number("recorded_at").alias("week"), day.alias("day"))
    cases = dated.groupBy("disease", "week").agg(F.count_distinct("record_id").alias("cases"), F.min("day").alias("from"), F.max("day").alias("to"))
    # Day -3 is the Monday of week 0. There is one row per disease and week, so that one task can find the first and last.
    everything = Window.partitionBy()
    spanned = cases.withColumns({
        "first": F.ceil((F.min("from").over(everything) + 3) / 7).cast("int"),
        "last": (F.floor((F.max("to").over(everything) + 4) / 7) - 1).cast("int"),
    })

    def levels(rows: pd.DataFrame) -> pd.DataFrame:
        first, last = int(rows["first"].iloc[0]), int(rows["last"].iloc[0])
        series = np.zeros(last - first + 1)
        series[rows["week"].to_numpy() - first] = rows["cases"]
        starts = np.array(level_starts(series, caution * np.log(len(series)), min_weeks))
        weeks = np.diff([*starts, len(series)])
        means = np.add.reduceat(series, starts) / weeks
        before = [None, *[m / b if b else None for b, m in zip(means, means[1:])]]
        found = {"disease": rows["disease"].iloc[0], "first": first + starts, "weeks": weeks, "mean_cases": means}
        return pd.DataFrame(found).assign(times_before=pd.Series(before, dtype="Float64"))

    # The series are small but take long to cut, so they are dealt to a fixed number of tasks, which Spark doesn't merge by size.
    tasks = int(patients.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    series = spanned.where("week BETWEEN first AND last").drop("from", "to").repartition(tasks, "disease")
    found = series.groupBy("disease").applyInPandas(levels, LEVELS_DDL)
    return found.select("disease", week_start("first").alias("week_start"), "weeks", "mean_cases", "times_before")

"""Comparing patients who have a disease with others like them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epicohort.functions.casts import age_band
from epicohort.operators.age import age_column
from epicohort.operators.quality import first_landed_copies, normalised_name
from epicohort.operators.ranking import top_disease
from epicohort.sources.sinks import stored

#: Parts in which the patients of one age, gender and country are numbered side by side.
SLICES = 64


def smoking_odds_by_disease(patients: DataFrame) -> DataFrame:
    """How strongly smoking goes with each disease, with differences in age and gender allowed for.

    The odds ratio is that of Mantel and Haenszel over strata of gender and age band, with the 95 %
    interval of Robins, Breslow and Greenland. Each record counts once, by its first landed copy, and only if
    its smoking status is ``Yes`` or ``No``. NULL is a value of its own for disease, gender and band. Columns:
    ``disease``, ``smokers``, ``non_smokers``, ``odds_ratio``, ``ci_low`` and ``ci_high``, NULL where undefined.
    """
    # These columns decide which copy is the first as far as the smoking status goes.
    needed = patients.select("record_id", "received_at", "source_file", "birth_date", "gender", "disease", "subgroup_id", "region", "income_level", "smoking_status")
    smokes = F.col("smoking_status") == "Yes"
    asked = first_landed_copies(needed).where(F.col("smoking_status").isin("Yes", "No")).withColumn("age_group", age_band(age_column()))
    cells = asked.groupBy("disease", "gender", "age_group").agg(F.count_if(smokes).alias("a"), F.count_if(~smokes).alias("b"))
    stratum = Window.partitionBy("gender", "age_group")
    a, b, c, d = F.col("a"), F.col("b"), F.col("c"), F.col("d")
    cells = cells.withColumns({"c": F.sum("a").over(stratum) - a, "d": F.sum("b").over(stratum) - b})
    n = a + b + c + d
    cells = cells.select("disease", "a", "b", ((a + d) / n).alias("p"), ((b + c) / n).alias("q"), (a * d / n).alias("r"), (b * c / n).alias("s"))
    p, q, r, s = (F.col(x) for x in "pqrs")
    sums = cells.groupBy("disease").agg(
        F.sum("a").alias("smokers"), F.sum("b").alias("non_smokers"), F.sum("r").alias("r"), F.sum("s").alias("s"),
        F.sum(p * r).alias("pr"), F.sum(p * s + q * r).alias("mixed"), F.sum(q * s).alias("qs"),
    )
    ratio = F.when(s > 0, r / s)
    error = F.when((r > 0) & (s > 0), F.sqrt(F.col("pr") / (2 * r * r) + F.col("mixed") / (2 * r * s) + F.col("qs") / (2 * s * s)))
    return sums.select("disease", "smokers", "non_smokers", ratio.alias("odds_ratio"), (ratio * F.exp(-1.96 * error)).alias("ci_low"), (ratio * F.exp(1.96 * error)).alias("ci_high"))


def _numbered(rows: DataFrame, group: list[str], number: str) -> DataFrame:
    """``rows`` numbered from 0 within each group, in an order that depends on ``record_id`` alone.

    A large group is numbered in slices, each behind the rows of the slices before it.
    """
    mixed = F.xxhash64("record_id")
    rows = rows.withColumn("slice", F.pmod(mixed, F.lit(SLICES)).cast("int"))
    before = Window.partitionBy(*group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*group, "slice").count().select(*group, "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy(*group, "slice").orderBy(mixed, "record_id")) - 1
    return rows.withColumn("within", within).join(starts, [*group, "slice"]).withColumn(number, F.col("start") + F.col("within")).drop("slice", "within", "start")


def match_cohort_controls(patients: DataFrame, per_case: int = 2, folder: str | None = None) -> DataFrame:
    """For each patient with the top disease, up to ``per_case`` comparable patients without it.

    Each record counts once, by its first landed copy. Controls have the case's exact age, gender and country and
    another disease, whatever the case, white space and Unicode form of its name. They are dealt round by
    round, so no case gets a second one while another has none, and each serves one case at most. Which ones are
    taken depends on record ids alone. Columns: ``record_id``, ``age``, ``gender``, ``country``, ``control_ids``.

    The first copies are read several times. With a ``folder`` they are kept there as a table; without one, all
    records are shuffled again for each time.
    """
    alike = ["age", "gender", "country"]
    people = first_landed_copies(patients).select("record_id", "disease", age_column().alias("age"), "gender", "country")
    people = stored(people, f"{folder}/people") if folder else people
    top = top_disease(people)
    cases = people.join(F.broadcast(top), "disease", "left_semi").drop("disease")
    # Names are compared once per distinct name, not per patient.
    names = people.select("disease").where("disease IS NOT NULL").distinct().withColumn("name", normalised_name("disease"))
    same = names.join(F.broadcast(top.select(normalised_name("disease").alias("name"))), "name", "left_semi").select("disease")
    others = people.where("disease IS NOT NULL").join(same, "disease", "left_anti").drop("disease")

    complete = " AND ".join(f"{c} IS NOT NULL" for c in alike)
    numbered = _numbered(cases.where(complete), alike, "number")
    sizes = numbered.groupBy(*alike).agg(F.count(F.lit(1)).alias("cases"))
    dealt = _numbered(others.where(complete).join(sizes, alike), alike, "place").where(F.col("place") < per_case * F.col("cases"))
    dealt = dealt.groupBy(*alike, (F.col("place") % F.col("cases")).alias("number")).agg(F.sort_array(F.collect_list("record_id")).alias("control_ids"))
    matched = numbered.join(dealt, [*alike, "number"], "left").drop("number")
    rest = cases.where(f"NOT ({complete})").withColumn("control_ids", F.lit(None).cast("array<bigint>"))
    none = F.array().cast("array<bigint>")
    return matched.unionByName(rest).select("record_id", *alike, F.coalesce("control_ids", none).alias("control_ids"))

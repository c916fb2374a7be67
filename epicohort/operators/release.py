"""Patient tables coarse enough to be released: each patient is one of at least k alike."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epicohort.functions.casts import age_band
from epicohort.operators.age import age_column
from epicohort.sources.sinks import stored

#: Traits by which a person could be recognised, and the lists that take their place.
TRAITS = {"age_group": "age_groups", "gender": "genders", "country": "countries", "region": "regions", "income_level": "income_levels"}
#: What is released unchanged.
CLINICAL = ("subgroup_id", "smoking_status", "bmi", "comorbidity")


def _cuts(cells: DataFrame, k: int) -> DataFrame:
    """The most even cut of each group that leaves at least ``k`` patients on both sides: ``group``, ``trait``, ``last``.

    ``last`` is the greatest value of the lower side; NULL stands behind all values, so it is never one.
    """
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("trait"), F.col(t).alias("value")) for i, t in enumerate(TRAITS)])).alias("v")
    counts = cells.select("group", "n", values).groupBy("group", "v.trait", "v.value").agg(F.sum("n").alias("n"))
    up_to = Window.partitionBy("group", "trait").orderBy(F.col("value").asc_nulls_last())
    below, total = F.sum("n").over(up_to.rowsBetween(Window.unboundedPreceding, 0)), F.sum("n").over(Window.partitionBy("group", "trait"))
    smaller = counts.withColumn("smaller", F.least(below, total - below)).where(F.col("smaller") >= k)
    return smaller.groupBy("group").agg(F.max(F.struct("smaller", (-F.col("trait")).alias("trait"), F.col("value").alias("last"))).alias("cut")).select("group", (-F.col("cut.trait")).alias("trait"), "cut.last")


def anonymous_groups(cells: DataFrame, folder: str, k: int) -> DataFrame:
    """``cells`` (the traits and ``n``, the patients who share them) with their ``group``.

    All patients are one group at first. In each pass, every group that can be cut in two, with at least ``k``
    patients on both sides, is cut by one trait. Groups that can't are done. The passes go by the depth of the
    cuts, not by their number; each is a table in ``folder``.
    """
    cells, done, turn = cells.withColumn("group", F.lit("0")), [], 0
    while True:
        cells = stored(cells, f"{folder}/cells-{turn}")
        cuts = stored(_cuts(cells, k), f"{folder}/cuts-{turn}")
        done.append(cells.join(cuts, "group", "left_anti"))
        if cuts.isEmpty():
            return reduce(DataFrame.unionByName, done)
        value = reduce(lambda rest, it: F.when(F.col("trait") == it[0], F.col(it[1])).otherwise(rest), enumerate(TRAITS), F.lit(None).cast("string"))
        upper = F.coalesce(value > F.col("last"), F.lit(True)).cast("int").cast("string")
        cells, turn = cells.join(cuts, "group").withColumn("group", F.concat("group", upper)).drop("trait", "last"), turn + 1


def release_anonymous_cohort(patients: DataFrame, folder: str, k: int = 10) -> DataFrame:
    """The rows of ``patients`` fit for release, each one of at least ``k`` with the same traits.

    Age band, gender, country, region and income level become lists, the values of the patient's group in
    code-point order with NULL last. No two groups could hold the same patient, and no group could be cut
    further. Subgroup, smoking status, BMI and comorbidity stay; ids, birth dates, times and files are left
    out. Fewer than ``k`` patients give no rows. Steps are kept as tables in ``folder``.
    """
    rows = patients.withColumn("age_group", age_band(age_column())).select(*TRAITS, *CLINICAL)
    cells = rows.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n"))
    groups = stored(anonymous_groups(cells, folder, k), f"{folder}/groups")

    def values(trait: str) -> Column:
        null = F.when(F.bool_or(F.col(trait).isNull()), F.array(F.lit(None).cast("string"))).otherwise(F.array().cast("array<string>"))
        return F.concat(F.sort_array(F.collect_set(trait)), null)

    lists = groups.groupBy("group").agg(F.sum("n").alias("size"), *[values(t).alias(name) for t, name in TRAITS.items()]).where(F.col("size") >= k)
    of_cell = groups.join(lists, "group").select(*[F.col(t).alias(f"_{t}") for t in TRAITS], *TRAITS.values())
    same = reduce(and_, [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in TRAITS])
    return rows.join(of_cell, same).select(*TRAITS.values(), *CLINICAL)

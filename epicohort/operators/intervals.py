"""How far chance alone can move the observed shares of causes: a bootstrap in one pass.

A bootstrap draws the patients anew many times. Here each record counts a Poisson(1) number of times in each
draw. Records fall into fixed chunks by a hash of their id, and a chunk's records have the same numbers, so the
patients are counted once per chunk and never copied; the draws work on these counts. All copies of a
record are in one chunk, so records that landed more than once don't make shares look more certain.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Chunks of records. Their number bounds the work per disease and subgroup.
CHUNKS = 1024


@lru_cache(maxsize=1)
def _draws(replicates: int, seed: int) -> np.ndarray:
    """How often each chunk counts in each draw."""
    return np.random.default_rng(seed).poisson(1.0, (CHUNKS, replicates)).astype("float64")


def _drawn(cells: Column, replicates: int, seed: int) -> Column:
    """The count in each draw, from the counts per chunk."""

    @F.pandas_udf("array<double>")
    def drawn(chunks: pd.Series, counts: pd.Series) -> pd.Series:
        draws = _draws(replicates, seed)
        return pd.Series([n @ draws[c] for c, n in zip(chunks, counts)], dtype="object")

    return drawn(cells["chunk"], cells["n"])


def cause_share_intervals(patients: DataFrame, groups: DataFrame, level: float = 0.95, replicates: int = 400, seed: int = 1) -> DataFrame:
    """Cause attribution for every disease, with an interval for each observed share.

    One row per lookup row, with the columns of :func:`~epicohort.operators.attribution.cause_attribution_by_disease`,
    then ``low_pct`` and ``high_pct``, between which the share lies with probability ``level``, and
    ``weight_fits``, whether the published weight lies there too. All three are NULL where no patient has the
    disease and subgroup. Reruns give the same intervals.
    """
    if not 0 < level < 1:
        raise ValueError(f"level must lie between 0 and 1: {level}")
    chunk = F.pmod(F.xxhash64("record_id"), F.lit(CHUNKS)).cast("int").alias("chunk")
    counts = patients.where("disease IS NOT NULL").groupBy("disease", "subgroup_id", chunk).agg(F.count(F.lit(1)).alias("n"))

    # Each disease has one row more, for all of its subgroups, so that the patients are read only once.
    both = F.array(F.struct("subgroup_id", F.lit(False).alias("whole")), F.struct(F.lit(None).cast("string").alias("subgroup_id"), F.lit(True).alias("whole")))
    cells = counts.select("disease", "chunk", "n", F.inline(both)).groupBy("disease", "subgroup_id", "whole", "chunk").agg(F.sum("n").alias("n"))
    listed = cells.groupBy("disease", "subgroup_id", "whole").agg(F.sum("n").alias("n"), F.collect_list(F.struct("chunk", "n")).alias("cells"))
    drawn = listed.select("disease", "subgroup_id", "whole", "n", _drawn(F.col("cells"), replicates, seed).alias("drawn"))
    of_disease = F.first(F.when(F.col("whole"), F.struct("n", "drawn")), ignorenulls=True).over(Window.partitionBy("disease"))
    having = drawn.withColumn("ill", of_disease).where("NOT whole")
    # A draw without any patient of the disease has no share.
    shares = F.array_sort(F.array_compact(F.zip_with("drawn", "ill.drawn", lambda n, all_: F.try_divide(n * 100.0, all_))))
    cut = F.floor(F.size("shares") * F.lit((1 - level) / 2)).cast("int")
    found = having.select("disease", "subgroup_id", (F.col("n") * 100.0 / F.col("ill.n")).alias("actual_contribution_pct"), shares.alias("shares"))
    bounds = found.select(
        "disease", "subgroup_id", "actual_contribution_pct", F.get("shares", cut).alias("low_pct"), F.get("shares", F.size("shares") - 1 - cut).alias("high_pct")
    )
    weight = F.col("weight") * 100.0
    return groups.join(bounds, ["disease", "subgroup_id"], "left").select(
        "disease",
        "subgroup_id",
        "cause_description",
        weight.alias("estimated_contribution_pct"),
        "actual_contribution_pct",
        "low_pct",
        "high_pct",
        weight.between(F.col("low_pct"), F.col("high_pct")).alias("weight_fits"),
    )

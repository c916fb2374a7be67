"""Connected components of a link table, found with joins and grouped minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicohort.llm.tables import saved


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Move links to the least neighbour: of all larger neighbours, or of the smaller ones and itself."""
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    back = links.select(F.col("b").alias("u"), F.col("a").alias("v"))  # a < b: from here the neighbour is smaller
    least = (both.unionByName(back) if larger else back).groupBy("u").agg(F.min("v").alias("m"))
    least = least.select(F.col("u").alias("w"), F.least("u", "m").alias("m"))
    moved = (both if larger else back).join(least, F.col("u") == F.col("w")).select(F.col("m").alias("a"), F.col("v").alias("b"))
    if not larger:
        moved = moved.unionByName(least.select(F.col("m").alias("a"), F.col("w").alias("b")))
    return moved.where("a < b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the least id reachable, for every id in ``links`` (``a``, ``b``).

    Links are moved towards smaller ids in two alternating ways until nothing changes; then each id
    is linked to its component's least id only. The rounds grow with the logarithm of the longest
    chain. Each round is written to the shared checkpoint folder. Ids without a link to another one
    are left out; nulls are no links.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links, before = saved(links, "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not now[0] or now == before:
            return links.select(F.col("b").alias("id"), F.col("a").alias("component")).unionByName(links.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct())
        links, before = saved(_stars(_stars(links, True), False), "links"), now

"""Share-of-total helpers used by every report that prints a percentage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_share_of_all(counts: DataFrame, count_col: str, name: str) -> DataFrame:
    """``counts`` with ``count * 100.0 / total`` as ``name``, over however many groups there are.

    The total is one row, sent to every task, so the groups are never gathered in one. Shares of a
    total of 0 are NULL.
    """
    total = counts.agg(F.sum(count_col).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).withColumn(name, F.try_divide(F.col(count_col) * F.lit(100.0), F.col("_total"))).drop("_total")


def share_pct(count_col: str, *partition_cols: str) -> Column:
    """``count * 100.0 / total``, the total being the sum of ``count_col`` within the partition.

    Applied to already-aggregated rows, so the window only sees one row per group, never the
    raw records, and needs no extra scan for the denominator. The product is taken before the
    division, in doubles.
    """
    w = Window.partitionBy(*partition_cols)
    return F.col(count_col) * F.lit(100.0) / F.sum(count_col).over(w)


def pct_of(count: Column, total: Column) -> Column:
    """``count * 100.0 / total`` in doubles; NULL when either side is NULL."""
    return count * F.lit(100.0) / total

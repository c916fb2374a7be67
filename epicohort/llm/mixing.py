"""Mix sources to target weights: whole copies first, then a Pareto order sample for the rest.

A source whose target is 2.3 times its size gets two copies of every document, and a sample that
holds the remaining 0.3. For the sample, each document has a random number u and a chance of its own to be
included; long documents have a smaller one, so that no single document decides what a source gives.
Documents are ranked by the odds of u over the odds of being included, and taken from the top until the source's
remaining words are used up; a document that would overshoot is passed over for shorter ones behind it.
Everything is expressed with DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epicohort.llm.tables import saved

#: A source may be repeated this often at most.
MAX_REPEATS = 3
#: Weights of the sources in their order, repeating.
WEIGHTS = (5, 2, 1)
#: Cuts of the ranking for each doubling of the rank; their words are summed before single documents are looked at.
CUTS = 512
#: Documents behind the first one that overshoots among which shorter ones are looked for.
NEXT = 100
WORD = r"[^\x20\x09-\x0D]+"


def _random(*columns: str) -> Column:
    """A number above 0 and below 1 that depends only on the columns' values."""
    return (F.pmod(F.xxhash64(F.lit("mixing"), *columns), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """The target of each source: shares of all words by weight, at most ``repeats`` times its own.

    ``sizes`` has ``_source`` and ``source_size``. Sources that reach their limit leave the excess to
    the others. With the sources ordered by limit over weight, those at their limit come first; the
    running sums give the level that the rest share.
    """
    by_name = Window.orderBy(F.col("_source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    limit = F.col("source_size") * repeats
    before = Window.orderBy(limit / F.col("_weight"), F.col("_source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    rest = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0))
    levels = sizes.withColumn("_weight", weight).withColumn("_level", left / rest)
    free = F.when(limit / F.col("_weight") > F.col("_level"), F.col("_level"))
    level = F.max(free).over(everything)  # those behind it would have a lower one
    return levels.select("_source", "source_size", F.least(limit.cast("double"), F.coalesce(level * F.col("_weight"), limit)).alias("target"))


def pareto_rank(size: Column, *key: str) -> Column:
    """The odds of a document's random number over its odds of being included, which fall with its size.

    What all documents of a source have in common is left out, as it changes no order.
    """
    u = _random(*key)
    return u / (1 - u) * size


def _shares(sizes: DataFrame) -> DataFrame:
    """Per source the ``whole`` copies of everything, and the words that are left for the sample (``room``)."""
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.least(F.floor(ratio + 1e-12), F.lit(MAX_REPEATS)).cast("int")
    return source_targets(sizes).withColumn("whole", whole).withColumn("room", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))


def _samples(ranks: DataFrame) -> DataFrame:
    """Per source its targets and its sample: all documents ranked below ``stop``, and those with a rank in ``more``.

    ``ranks`` has ``_source``, ``size`` and ``rank`` of all documents. Cuts of the ranking are summed first,
    so a hot source is many small groups, and only documents near the end of the sample are put in order.
    """
    ranks = ranks.withColumn("cut", F.floor(F.log2("rank") * CUTS))  # null without words
    cuts = ranks.groupBy("_source", "cut").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("docs"))
    shares = _shares(cuts.groupBy("_source").agg(F.sum("words").alias("source_size")))
    above = Window.partitionBy("_source").orderBy("cut").rowsBetween(Window.unboundedPreceding, -1)
    placed = cuts.withColumns({"over": F.coalesce(F.sum("words").over(above), F.lit(0)), "before": F.coalesce(F.sum("docs").over(above), F.lit(0))})
    room = shares.select(F.col("_source").alias("_s"), "room")
    full = placed.join(room, F.col("_source").eqNullSafe(F.col("_s"))).where(F.col("over") + F.col("words") > F.col("room"))
    # From the cut that overshoots on: the words left for it, and the cuts that hold the next documents.
    first = Window.partitionBy("_source").orderBy("cut")
    near = full.withColumns({"left": F.first(F.col("room") - F.col("over")).over(first), "end": F.first(F.col("before") + F.col("docs")).over(first) + NEXT})
    near = near.where(F.col("before") < F.col("end")).select(F.col("_source").alias("_s"), F.col("cut").alias("_c"), "left")

    single = ranks.join(near, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("cut") == F.col("_c"))).groupBy("_source", "rank", "left").agg(F.sum("size").alias("size"))
    by_rank = Window.partitionBy("_source").orderBy("rank")
    summed = single.withColumn("sum", F.sum("size").over(by_rank.rowsBetween(Window.unboundedPreceding, 0)))
    inside = F.max(F.when(F.col("sum") <= F.col("left"), F.col("sum"))).over(Window.partitionBy("_source"))
    rest = summed.withColumn("inside", F.coalesce(inside, F.lit(0))).where("sum > inside").withColumn("left", F.col("left") - F.col("inside"))
    rest = rest.withColumn("place", F.row_number().over(by_rank)).where(F.col("place") <= NEXT)
    ends = rest.groupBy(F.col("_source").alias("_s")).agg(F.min("rank").alias("stop"), F.first("left").alias("left"), F.sort_array(F.collect_list(F.struct("rank", "size"))).alias("next"))
    start = F.struct(F.col("left").alias("left"), F.array().cast("array<double>").alias("more"))

    def fill(state: Column, doc: Column) -> Column:
        fits = doc["size"] <= state["left"]
        left = F.when(fits, state["left"] - doc["size"]).otherwise(state["left"])
        return F.struct(left.alias("left"), F.when(fits, F.array_append(state["more"], doc["rank"])).otherwise(state["more"]).alias("more"))

    ends = ends.select("_s", "stop", F.aggregate("next", start, fill)["more"].alias("more"))
    return shares.join(ends, F.col("_source").eqNullSafe(F.col("_s")), "left").drop("_s", "room")


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Every document with the number of ``copies`` that the mix takes of it.

    Adds ``size`` (words of the text), ``source_size`` and ``target`` (words of the whole source), and
    ``copies``, from 0 to ``MAX_REPEATS``; input columns of these names are replaced, others stay. A source's
    copied words never exceed its target, and fall short of it by less than any document that stands next in the
    ranking has. The same rows give the same mix.

    A null text has size 0. A null source is a source of its own, the last. Rows that repeat a key and its size
    are taken together or not at all. An empty table gives an empty result.
    """
    docs = docs.drop(*({"size", "source_size", "target", "copies"} - {key, text, source}))
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")
    # Input columns stay in a struct, out of the way of the columns added here.
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(source).alias("_source"), size.alias("size"), pareto_rank(size, key, source).alias("rank"))
    # Once written, the samples have a known size, so Spark sends them to the documents where they are small.
    samples = saved(_samples(saved(rows.select("_source", "size", "rank"), "ranks")), "samples").withColumnRenamed("_source", "_s")
    joined = rows.join(samples, F.col("_source").eqNullSafe(F.col("_s")))
    chosen = F.coalesce((F.col("rank") < F.col("stop")) | F.array_contains("more", F.col("rank")), F.lit(True))
    copies = F.col("whole") + ((F.col("size") > 0) & (F.col("whole") < MAX_REPEATS) & chosen).cast("int")
    return joined.select("doc.*", "size", "source_size", "target", copies.alias("copies"))

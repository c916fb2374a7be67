"""Referral letters without record numbers: code their diagnoses, and link them to patients.

Diagnoses are matched to the disease catalogue by edit distance. A name within ``k`` edits of a text
shares at least one of its ``k + 1`` parts with it, at most ``k`` places away, so parts are joined by equality
and only the pairs that they give are compared.

Letters and patients are linked by the model of Fellegi and Sunter: how much each agreement says comes from
the data itself, by expectation-maximisation over the agreement patterns of all candidates.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from epicohort.functions.casts import utc_date
from epicohort.sources.sinks import stored

#: Fields that are compared once country and birth date agree.
FIELDS = ("gender", "region", "smoking_status", "disease", "last_visit")


@F.pandas_udf(StringType())
def folded(texts: pd.Series) -> pd.Series:
    """Composed Unicode in lower case, without outer white space and with single spaces inside."""
    return texts.map(lambda s: None if s is None else " ".join(unicodedata.normalize("NFC", s).lower().split()))


def _parts(text: str, length: Column, k: int, shift: Column | None = None) -> Column:
    """The ``k + 1`` even parts of a name of ``length``, taken from ``text`` ``shift`` places further on."""
    size = F.floor(length / (k + 1)).cast("int")
    longer = k + 1 - length % (k + 1)  # the last parts are one longer

    def part(i: int) -> Column:
        start = size * i + F.greatest(F.lit(i) - longer, F.lit(0)) + (F.lit(0) if shift is None else shift)
        long = size + (longer <= i).cast("int")
        return F.struct(F.lit(i).alias("i"), F.when(start >= 0, F.substring(F.col(text), start + 1, long)).alias("part"))

    return F.array(*[part(i) for i in range(k + 1)])


def nearest_names(texts: DataFrame, names: DataFrame, max_edits: int = 3) -> DataFrame:
    """The one ``name`` that is nearest to each ``text``, and the ``edits`` between them.

    Texts without a name within ``max_edits``, or with several equally near ones, are left out. Both columns hold
    distinct, non-null texts.
    """
    k = max_edits
    keyed = names.withColumn("length", F.char_length("name"))
    keyed = keyed.select("name", "length", F.inline(_parts("name", F.col("length"), k)))
    lengths = F.sequence(F.greatest(F.char_length("text") - k, F.lit(0)), F.char_length("text") + k)
    probes = texts.select("text", F.explode(lengths).alias("length")).withColumn("shift", F.explode(F.sequence(F.lit(-k), F.lit(k))))
    probes = probes.select("text", "length", F.inline(_parts("text", F.col("length"), k, F.col("shift")))).where("part IS NOT NULL").distinct()
    pairs = probes.join(keyed, ["length", "i", "part"]).select("text", "name").distinct()
    near = pairs.withColumn("edits", F.levenshtein("text", "name", k)).where("edits >= 0")
    best = near.groupBy("text", "edits").agg(F.count(F.lit(1)).alias("names"), F.min("name").alias("name"))
    return best.groupBy("text").agg(F.min(F.struct("edits", "names", "name")).alias("best")).where("best.names = 1").select("text", "best.name", "best.edits")


def code_referral_diagnoses(referrals: DataFrame, disease_catalog: DataFrame, max_edits: int = 3) -> DataFrame:
    """Every referral with the catalogue number of its diagnosis, despite up to ``max_edits`` typing slips.

    Case, white space and Unicode form don't matter. ``disease_id`` is the least number with the nearest name,
    ``disease_name`` that row's own text and ``edits`` the distance. All three are NULL without a diagnosis, without a
    name near enough, and where several names are equally near.
    """
    numbers = disease_catalog.where("disease_name IS NOT NULL").withColumn("name", folded("disease_name"))
    numbers = numbers.groupBy("name").agg(F.min(F.struct("disease_id", "disease_name")).alias("row")).select("name", "row.*")
    written = referrals.where("diagnosis IS NOT NULL").select("diagnosis").distinct().withColumn("text", folded("diagnosis"))
    found = nearest_names(written.select("text").distinct(), numbers.select("name"), max_edits).join(numbers, "name")
    codes = written.join(found, "text").select("diagnosis", "disease_id", "disease_name", "edits")
    return referrals.select("referral_id", "diagnosis").join(codes, "diagnosis", "left").select("referral_id", "diagnosis", "disease_id", "disease_name", "edits")


def referral_candidates(referrals: DataFrame, coded: DataFrame, patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of a referral and a patient with equal country and birth date, and how often any pair agrees.

    The first has ``referral_id``, ``record_id`` and ``pattern``, in which the bit ``i`` is set if field ``i`` of
    ``FIELDS`` agrees. The second has ``field`` and ``share``, the share of all referral-patient pairs, candidates or not,
    that agree on it. Texts are compared folded; NULL never agrees; birth dates count only if they are real dates.
    """
    letters = referrals.join(coded.select("referral_id", F.col("disease_name").alias("disease")), "referral_id")
    people = patients.withColumn("last_visit", utc_date("recorded_at").cast("string"))
    columns = ("country", "birth_date", *FIELDS)
    letters = letters.select("referral_id", *[folded(c).alias(c) for c in columns])
    people = people.select("record_id", *[folded(c).alias(f"_{c}") for c in columns])

    def seen(rows: DataFrame, prefix: str, name: str) -> DataFrame:
        values = F.inline(F.array(*[F.struct(F.lit(i).alias("field"), F.col(prefix + f).alias("value")) for i, f in enumerate(FIELDS)]))
        return rows.select(values).groupBy("field", "value").agg(F.count(F.lit(1)).cast("double").alias(name))

    # Pairs are counted from how often each value occurs, not by making them; NULL pairs count as disagreeing.
    both = seen(letters, "", "l").join(seen(people, "_", "p"), ["field", "value"]).groupBy("field").agg(F.sum(F.col("l") * F.col("p")).alias("agree"))
    sizes = letters.agg(F.count(F.lit(1)).alias("letters")).crossJoin(people.agg(F.count(F.lit(1)).alias("people")))
    shares = both.crossJoin(F.broadcast(sizes)).select("field", (F.col("agree") / F.col("letters") / F.col("people")).alias("share"))

    real = F.col("birth_date").rlike(r"^\d{4}-\d\d-\d\d$") & F.col("birth_date").try_cast("date").isNotNull()
    same = (F.col("country") == F.col("_country")) & (F.col("birth_date") == F.col("_birth_date"))
    agrees = [F.coalesce(F.col(f) == F.col(f"_{f}"), F.lit(False)).cast("int") * (1 << i) for i, f in enumerate(FIELDS)]
    return letters.where(real).join(people, same).select("referral_id", "record_id", reduce(Column.__add__, agrees).alias("pattern")), shares


def match_chances(counts: dict[int, int], shares: dict[int, float]) -> np.ndarray:
    """The chance that a candidate is true, for each agreement pattern.

    ``counts`` are the candidates per pattern, ``shares`` how often other pairs agree on each field. The share of true
    candidates and how often they agree on each field are those that make the counts most likely, the best of
    several starts.
    """
    patterns = np.arange(1 << len(FIELDS))
    agree = (patterns[:, None] >> np.arange(len(FIELDS)) & 1).astype(float)
    n = np.array([counts.get(int(p), 0) for p in patterns], dtype=float)
    other = np.array([shares.get(i, 0.0) for i in range(len(FIELDS))])
    of = lambda chances: np.prod(np.where(agree > 0, chances, 1 - chances), axis=1)
    best, out = -np.inf, np.zeros(len(patterns))
    for start, true in ((0.5, 0.9), (0.1, 0.9), (0.9, 0.9), (0.5, 0.6), (0.01, 0.99)):
        share, chances, before = start, np.full(len(FIELDS), true), -np.inf
        for _ in range(200_000):
            yes, no = share * of(chances), (1 - share) * of(other)
            each = np.divide(yes, yes + no, out=np.zeros(len(n)), where=yes + no > 0)
            likely = float(n @ np.log(np.maximum(yes + no, 1e-300)))
            found = n @ each
            after = found / n.sum(), (n * each) @ agree / max(found, 1e-300)
            moved = max(abs(after[0] - share), float(np.abs(after[1] - chances).max()))
            share, chances = after
            if moved < 1e-11:
                break
        if likely > best + 1e-9:
            best, out = likely, each
    return out


def link_referrals_to_patients(referrals: DataFrame, patients: DataFrame, disease_catalog: DataFrame, folder: str, least_chance: float = 0.9) -> DataFrame:
    """Every referral with the patient it most likely is about, and how likely that is.

    ``patients`` has one row per record. ``match_probability`` is the chance that the likeliest candidate is the
    true one, NULL without candidates; ``record_id`` is that candidate's, NULL if several are equally likely or the
    chance is below ``least_chance``. The candidates are kept as a table in ``folder``.
    """
    pairs, shares = referral_candidates(referrals, code_referral_diagnoses(referrals, disease_catalog), patients)
    pairs = stored(pairs, f"{folder}/candidates")
    counts = {r.pattern: r["count"] for r in pairs.groupBy("pattern").count().collect()}
    if not counts:
        return referrals.select("referral_id", F.lit(None).cast("bigint").alias("record_id"), F.lit(None).cast("double").alias("match_probability"))
    chances = match_chances(counts, {r.field: r.share for r in shares.collect()})
    chance = F.element_at(F.array(*[F.lit(float(c)) for c in chances]), F.col("pattern") + 1).alias("chance")
    likely = pairs.groupBy("referral_id", chance).agg(F.count(F.lit(1)).alias("n"), F.min("record_id").alias("record_id"))
    best = likely.groupBy("referral_id").agg(F.max(F.struct("chance", "n", "record_id")).alias("best"))
    sure = (F.col("best.n") == 1) & (F.col("best.chance") >= least_chance)
    linked = best.select("referral_id", F.when(sure, F.col("best.record_id")).alias("record_id"), F.col("best.chance").alias("match_probability"))
    return referrals.select("referral_id").join(linked, "referral_id", "left")

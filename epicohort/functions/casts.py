"""Lenient text-to-number casts and the two birth-year readers.

Patient extracts carry every clinical value as text. These helpers turn that text into numbers
with explicit rules, so results do not depend on the session's ANSI setting: bad text gives NULL
instead of an error, whatever ``spark.sql.ansi.enabled`` says.

Everything here is a native Column expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped around values: space, tab, line feed, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"
# A decimal or scientific number (optional sign, digits with an optional fraction or a bare
# fraction such as ".5", optional exponent), or one of the words a double cast also accepts:
# not-a-number and the infinities.
DOUBLE_PATTERN = r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))$"
# The same without the words.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# A count as written in extracts: optional sign, then digits with an optional fraction, or a bare
# fraction.
COUNT_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """The text without leading or trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def lenient_double(c: Column | str, allow_special: bool = True) -> Column:
    """Text to double; NULL unless the stripped text is a decimal or scientific number.

    ``'1e2'`` gives 100.0, ``'.5'`` 0.5, ``' 31.0 '`` 31.0, ``'NaN'`` NaN (when ``allow_special``),
    and ``'27,5'``, ``'n/a'`` or the empty string NULL. The pattern gate matters: a bare double
    cast would also accept forms such as ``'1.5d'``.
    """
    s = strip_ws(c)
    return F.when(s.rlike(DOUBLE_PATTERN if allow_special else DECIMAL_PATTERN), s.try_cast("double"))


def lenient_int(c: Column | str) -> Column:
    """Text to int the way a lenient SQL cast reads a count: keep the integer part.

    ``'1.5'`` gives 1, ``'-1.9'`` -1, ``'.5'`` 0, ``' 2 '`` 2. Anything else, or a value outside
    the 32-bit range such as ``'3000000000'``, gives NULL.
    """
    s = strip_ws(c)
    whole = F.substring_index(s, ".", 1)
    # A bare fraction such as ".5" or "-.5" has an empty (or sign-only) integer part: zero.
    value = F.coalesce(whole.try_cast("int"), F.when(whole.isin("", "+", "-"), F.lit(0)))
    return F.when(s.rlike(COUNT_PATTERN), value)


def age_year(birth_date: Column | str) -> Column:
    """Year as the age calculation reads it: the text before the first '-', stripped, as an int.

    With no '-' the whole text is used. NULL when that text is not a 32-bit integer or the date
    is NULL: ``'1980-05-01'`` gives 1980, ``'01-05-1980'`` 1, ``'1980/05/01'`` NULL. The integer
    cast itself rejects fractions, exponents and other text, so no pattern is needed.
    """
    return strip_ws(F.substring_index(_col(birth_date), "-", 1)).try_cast("int")


def series_year(birth_date: Column | str) -> Column:
    """Year as the birth-year series reads it: the first four characters, stripped, as a double.

    ``'1980/05/01'`` gives 1980.0, ``' 1980-05-01'`` 198.0 and ``'01-05-1980'`` NULL.
    """
    return lenient_double(F.substring(_col(birth_date), 1, 4), allow_special=False)


def age_from_birth_date(birth_date: Column | str, as_of_year: int = 2025) -> Column:
    """Whole years from the birth year to ``as_of_year``; month and day are ignored.

    No clock is read. Future birth years give negative ages; an unreadable year gives NULL.
    """
    return (F.lit(as_of_year) - age_year(birth_date)).cast("int")


DEFAULT_AGE_EDGES = (20, 40, 60, 80)


def age_band(age: Column | str, edges: tuple[int, ...] = DEFAULT_AGE_EDGES) -> Column:
    """Label an age with its band: below the first edge, between edges, and the open top band.

    With the default edges the bands are ``0-19`` (negative ages included), ``20-39``, ``40-59``,
    ``60-79`` and ``80+``. A NULL age gets a NULL band rather than falling into the top band.
    """
    a = _col(age)
    expr = F.when(a < edges[0], F.lit(f"0-{edges[0] - 1}"))
    for lo, hi in zip(edges, edges[1:]):
        expr = expr.when(a < hi, F.lit(f"{lo}-{hi - 1}"))
    return expr.when(a >= edges[-1], F.lit(f"{edges[-1]}+"))


def age_band_lower_edge(band: Column | str) -> Column:
    """Lower edge of a band label, for ordering bands numerically rather than as text."""
    return F.regexp_extract(_col(band), r"^(\d+)", 1).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in hours, as a double, exact to the microsecond."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(3_600_000_000.0)

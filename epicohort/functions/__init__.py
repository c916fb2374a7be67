"""Column-level helpers: lenient casts, birth-year readers, age bands and shares."""

from epicohort.functions.casts import (
    DEFAULT_AGE_EDGES,
    age_band,
    age_band_lower_edge,
    age_from_birth_date,
    age_year,
    hours_between,
    lenient_double,
    lenient_int,
    series_year,
    strip_ws,
    utc_date,
)
from epicohort.functions.shares import pct_of, share_pct

__all__ = [
    "DEFAULT_AGE_EDGES",
    "age_band",
    "age_band_lower_edge",
    "age_from_birth_date",
    "age_year",
    "hours_between",
    "lenient_double",
    "lenient_int",
    "pct_of",
    "series_year",
    "share_pct",
    "strip_ws",
    "utc_date",
]

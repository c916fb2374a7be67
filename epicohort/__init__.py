"""Patient-cohort analytics on Spark.

Rank diseases by frequency, select the cohort of the most frequent one, break it down by age,
gender, geography and income, compare observed causes and risk factors with published weights,
summarise high-risk segments, extrapolate birth-year counts with a ridge line, and profile the
quality of the landed extracts, in batch or as records stream in.

Layout:

- :mod:`epicohort.sources`: readers, typed loaders, table writers.
- :mod:`epicohort.functions`: column helpers (lenient casts, birth-year readers, age bands).
- :mod:`epicohort.operators`: DataFrame-to-DataFrame reports.
- :mod:`epicohort.plans`: jobs over a folder of tables and report runs that publish tables.
- :mod:`epicohort.streaming`: the same reports kept current with Structured Streaming.
"""

__version__ = "0.1.0"

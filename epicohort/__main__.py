"""Command line: run one report, or the full top-disease report run, over a folder of tables.

    python -m epicohort reports --tables /data/cohort --out /reports/run-1
    python -m epicohort report top_diseases --tables /data/cohort --out /tables/top_diseases
    spark-submit --py-files epicohort.zip epicohort/__main__.py reports --tables ... --out ...

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster settings are whatever
``spark-submit`` or ``spark-defaults.conf`` provide.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from epicohort.plans import jobs, reports
from epicohort.sources.sinks import replace_table


def _report_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and [*inspect.signature(fn).parameters][1:2] == ["tables_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="epicohort", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("reports", help="write all eight top-disease reports and their outcomes")
    run.add_argument("--tables", required=True, help="folder holding patient_records and the lookups, as .parquet or .csv")
    run.add_argument("--out", required=True, help="folder for the report tables (a rerun resumes)")
    one = sub.add_parser("report", help="write one report as a Parquet table")
    one.add_argument("name", choices=_report_names())
    one.add_argument("--tables", required=True)
    one.add_argument("--out", required=True, help="table folder; replaced if it exists")
    csv = sub.add_parser("csv-reports", help="run the reports from CSV extracts of any layout and a CSV lookup")
    csv.add_argument("--extracts", required=True, help="folder of patient extracts")
    csv.add_argument("--groups", required=True, help="the disease-group lookup")
    csv.add_argument("--out", required=True, help="folder for the report tables (a rerun resumes)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"epicohort-{args.command}").getOrCreate()
    if args.command != "report":
        if args.command == "reports":
            outcome = jobs.all_top_disease_reports(spark, args.tables, out_dir=args.out)
        else:
            outcome = reports.run_csv_reports(spark, args.extracts, args.groups, args.out)
        outcome.show(truncate=False)
        return 0 if all(r["status"] == "ok" for r in outcome.collect()) else 1
    replace_table(getattr(jobs, args.name)(spark, args.tables), args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

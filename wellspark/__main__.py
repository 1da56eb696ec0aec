"""Command line: run the scheduled job over a folder of production tables.

    python -m wellspark --input FOLDER --output ROOT [--csv] [--as-of YYYY-MM-DD] [--top-n 200]

Writes one run folder under ROOT (fact table, the analytical tables, the
quality report and the manifest) and prints the status of every table. The
exit status is 1 when any table failed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from wellspark.functions.holdings import rules_from_defaults
from wellspark.plans.delivery import plan_delivery
from wellspark.plans.run import run_all_outputs, run_outputs
from wellspark.session import build_session
from wellspark.sources.tables import read_sources


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wellspark", description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="folder holding the production tables")
    parser.add_argument("--csv", action="store_true", help="the folder holds delivered CSV files")
    parser.add_argument("--output", required=True, help="root folder for run outputs")
    parser.add_argument("--as-of", help="cut-off date of the date rules (default: today)")
    parser.add_argument("--top-n", type=int, default=200, help="rows of the top-wells table")
    parser.add_argument("--master", help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    as_of = dt.date.fromisoformat(args.as_of) if args.as_of else None
    if args.csv:
        plan = plan_delivery(spark, args.input, rules_from_defaults())
        status, run_dir = run_outputs(spark, plan, args.output, as_of, args.top_n, "delivered CSV files")
    else:
        status, run_dir = run_all_outputs(spark, read_sources(spark, args.input), args.output, as_of, args.top_n)
    rows = status.collect()
    for r in rows:
        print(f"{r.tabla:24s} {'ok' if r.ok else 'FAILED':6s} {r.filas if r.filas is not None else '':>10} {r.error or ''}")
    print(run_dir)
    return 0 if all(r.ok for r in rows) else 1


if __name__ == "__main__":
    sys.exit(main())

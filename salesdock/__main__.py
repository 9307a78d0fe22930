"""Command line: run the load jobs against a persistent store, or write a report.

    python -m salesdock reload     --source DIR --store DIR
    python -m salesdock operational --source DIR --store DIR
    python -m salesdock warehouse  --store DIR
    python -m salesdock refresh    --source DIR --store DIR
    python -m salesdock late-lines --source DIR --store DIR --state DIR
    python -m salesdock quarantine --source DIR --store DIR
    python -m salesdock land-csv   --source DIR --store DIR
    python -m salesdock maintain   --store DIR
    python -m salesdock report NAME --store DIR --out DIR

`--source` is the folder of raw extracts, `--store` the root of the published
tables (a shared folder on a cluster). Every load publishes all its tables at
once or none; rerunning after a failure is safe.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from .plans import analytics, load, maintenance, quality, quarantine, refresh, replenishment, reports
from .sources.store import TableStore
from .streaming import late_lines

REPORT_MODULES = (reports, quality, analytics, replenishment)


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and list(inspect.signature(fn).parameters)[:1] == ["w"]:
            return fn
    raise SystemExit(f"unknown report {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salesdock", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    for command in ("reload", "operational", "refresh", "late-lines", "quarantine", "land-csv"):
        p = sub.add_parser(command)
        p.add_argument("--source", required=True)
        p.add_argument("--store", required=True)
        if command == "late-lines":
            p.add_argument("--state", required=True)
    for command in ("warehouse", "maintain"):
        p = sub.add_parser(command)
        p.add_argument("--store", required=True)
    p = sub.add_parser("report")
    p.add_argument("name")
    p.add_argument("--store", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"salesdock-{args.command}").getOrCreate()
    store = TableStore(spark, args.store)
    if args.command == "reload":
        result = load.full_reload_run(spark, args.source, store)
    elif args.command == "operational":
        result = load.operational_load(spark, args.source, store)
    elif args.command == "warehouse":
        result = load.warehouse_load(spark, store)
    elif args.command == "refresh":
        result = refresh.delivery_refresh(spark, args.source, store)
    elif args.command == "quarantine":
        result = quarantine.quarantine_load(spark, args.source, store)
    elif args.command == "land-csv":
        result = quarantine.csv_landing_load(spark, args.source, store)
    elif args.command == "maintain":
        result = maintenance.maintain(store)
    elif args.command == "late-lines":
        outcomes = late_lines.late_lines_incremental_load(spark, args.source, store, args.state)
        result = outcomes.groupBy("Outcome").count()
    else:
        _report(args.name)(store).write.mode("errorifexists").parquet(args.out)
        return
    for row in result.collect():
        print("\t".join(str(v) for v in row))


if __name__ == "__main__":
    main()

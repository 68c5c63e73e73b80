"""Command line: run one job on a folder of support tables and show or save its result.

    python -m ticketscope list
    python -m ticketscope run sla_compliance_by_priority --tables /data/support
    python -m ticketscope run top_customers --tables /data/support --output /data/out/top_customers
    python -m ticketscope run sla_report --tables /data/support --priority High
    python -m ticketscope run open_ticket_aging --tables /data/support --as-of 2025-06-30
    python -m ticketscope run dashboard_engineers --tables /data/support --teams "Security" "Cloud Ops"
    python -m ticketscope run load_support_tables --tables /data/support
    python -m ticketscope run volume_by_industry --tables catalog:support_analytics
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ticketscope import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ticketscope", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet for the six support tables, "
                          "or catalog:<database> for tables stored by load_support_tables")
    run.add_argument("--output", help="write the result as Parquet to this folder instead of printing it")
    run.add_argument("--rows", type=int, default=50, help="rows to print when no output folder is given")
    options = [
        run.add_argument("--priority", help="priority of an SLA report"),
        run.add_argument("--team", help="team of an engineer report"),
        run.add_argument("--as-of", help="reference date, as 2025-06-30"),
        run.add_argument("--limit", type=int, help="rows of a ranked report"),
        run.add_argument("--plans", nargs="+", help="subscription plans shown on the customer page"),
        run.add_argument("--teams", nargs="+", help="teams shown on the engineer page"),
        run.add_argument("--priorities", nargs="+", help="priorities shown on the incident page"),
    ]
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    given = {o.dest: getattr(args, o.dest) for o in options if getattr(args, o.dest) is not None}
    unknown = given.keys() - inspect.signature(getattr(jobs, args.job)).parameters.keys()
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"ticketscope-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables, **given)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

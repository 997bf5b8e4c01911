"""Command line: ``python -m omnimetrics <command>`` (or through spark-submit).

Commands
  refresh   write every metric table of one tenant as one all-or-nothing run
  fanout    write the sales and pairs tables of every product dimension
  metric    write one metric to a Parquet folder
  list      print the metric names
"""

from __future__ import annotations

import argparse
import inspect

from omnimetrics import jobs
from omnimetrics.plans import refresh
from omnimetrics.session import build_session

WHOLE_RUN = {"refresh_all", "dimension_fanout", "overwrite_roundtrip"}


def metric_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in WHOLE_RUN
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="omnimetrics", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("refresh", help="refresh all metric tables of a tenant")
    run.add_argument("--source", required=True, help="folder with the five source tables")
    run.add_argument("--output", required=True, help="root folder of the metric tables")
    run.add_argument("--tenant", default="default")
    run.add_argument("--parallel-writes", type=int, default=8)

    fan = sub.add_parser("fanout", help="write the tables of every product dimension")
    fan.add_argument("--source", required=True)
    fan.add_argument("--output", required=True)

    one = sub.add_parser("metric", help="write one metric as Parquet")
    one.add_argument("name", choices=metric_names())
    one.add_argument("--source", required=True)
    one.add_argument("--output", required=True, help="Parquet folder, replaced if present")

    sub.add_parser("list", help="print the metric names")

    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(metric_names()))
        return
    spark = build_session(master=args.master)
    if args.command == "refresh":
        refresh.refresh_all(
            spark, args.source, args.output, args.tenant, parallelism=args.parallel_writes
        ).show(truncate=False)
    elif args.command == "fanout":
        refresh.dimension_fanout(spark, args.source, args.output).show(truncate=False)
    else:
        getattr(jobs, args.name)(spark, args.source).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()

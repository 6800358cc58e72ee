"""Run one job from the command line or spark-submit.

    python -m tickwright plans.analytics.sector_volatility_top10 /data/warehouse \
        --param since=2025-01-01 --out /data/reports/top10

The job is named by its module path under ``tickwright`` and function name;
``--param`` values are passed as strings; a job's ``as_of`` and ``load_day``
are the current UTC time and day unless given; ``--conf`` sets Spark settings
(jobs that store tables need ``spark.checkpoint.dir``, a shared folder).  With ``--out`` the result is
written as Parquet to that (new) folder, otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import importlib
import inspect
from collections.abc import Callable

from tickwright.session import build_session


def clock_defaults(job: Callable) -> dict[str, str]:
    """The current UTC time for the instants and days that ``job`` takes, so
    that a scheduled run is stamped with its own time."""
    now = _dt.datetime.now(_dt.timezone.utc)
    clock = {"as_of": now.strftime("%Y-%m-%d %H:%M:%S"), "load_day": now.date().isoformat()}
    return {name: clock[name] for name in inspect.signature(job).parameters if name in clock}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickwright")
    parser.add_argument("job", help="e.g. plans.marts.build_marts")
    parser.add_argument("root", help="folder holding the warehouse tables")
    parser.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--conf", action="append", default=[],
                        help="Spark setting key=value, e.g. spark.checkpoint.dir=<shared folder>")
    args = parser.parse_args(argv)
    module_name, func_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"tickwright.{module_name}"), func_name)
    params = clock_defaults(job) | dict(p.split("=", 1) for p in args.param)
    spark = build_session(conf=dict(c.split("=", 1) for c in args.conf))
    result = job(spark, args.root, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

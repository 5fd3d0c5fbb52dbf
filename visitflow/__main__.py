"""Run one batch job and write its result.

    python -m visitflow JOB TABLES OUTPUT [--format parquet] [--master local[8]]

JOB is the name of a job in ``visitflow.plans`` (for example
``daily_site_summary``), TABLES the folder holding ``<table>.parquet`` files,
OUTPUT the folder to write the result to (replaced).
"""

from __future__ import annotations

import argparse
import inspect

from visitflow.plans import audits, exports, index, logs, mining, traffic
from visitflow.session import build_session

MODULES = (audits, exports, index, logs, mining, traffic)


def batch_jobs() -> dict[str, object]:
    """Every public job function of the plan modules, by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = batch_jobs()
    parser = argparse.ArgumentParser(prog="python -m visitflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--stored", help="stored visit table that traffic reports read instead of the messages")
    args = parser.parse_args(argv)
    extra = {"stored": args.stored} if args.stored else {}
    if extra and "stored" not in inspect.signature(jobs[args.job]).parameters:
        parser.error(f"{args.job} doesn't read the stored visit table")
    spark = build_session(args.master, app_name=f"visitflow-{args.job}")
    result = jobs[args.job](spark, args.tables, **extra)
    result.write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()

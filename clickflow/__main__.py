"""Run one job from the command line.

    python -m clickflow JOB FOLDER [--out PATH] [--show N] [--set NAME=VALUE ...]

JOB is the name of any ``<name>_job`` function in ``clickflow.plans`` or
``clickflow.streaming.jobs`` (``python -m clickflow --list`` prints them);
FOLDER holds the input tables as ``<table>.parquet``.  ``--set`` passes
keyword options such as ``start_date=2026-03-01``; comma lists become
integer lists (``funnel=1,2,3``).  The result is written as Parquet to
``--out`` (a new folder) or shown.
"""

import argparse
import importlib
import inspect
import sys

from clickflow.session import get_session

MODULES = [
    "clickflow.plans.action_log",
    "clickflow.plans.categories",
    "clickflow.plans.page_flow",
    "clickflow.plans.page_rank",
    "clickflow.plans.ad_clicks",
    "clickflow.plans.exports",
    "clickflow.plans.shoppers",
    "clickflow.streaming.jobs",
]


def available_jobs() -> dict:
    jobs = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if attr.endswith("_job") and fn.__module__ == name:
                jobs[attr[: -len("_job")]] = fn
    return jobs


def _value(text: str):
    if "," in text:
        return [int(v) for v in text.split(",") if v]
    if text.lstrip("-").isdigit():
        return int(text)
    return text


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="clickflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    options = dict(item.split("=", 1) for item in args.set)
    spark = get_session(f"clickflow-{args.job}")
    result = jobs[args.job](spark, args.folder, **{k: _value(v) for k, v in options.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

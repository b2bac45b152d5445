"""Command line: list the jobs, or run one over a data folder.

    python -m hostlens list
    python -m hostlens run JOB DATA_DIR [--out PATH] [--format parquet|csv|show]
                                        [--param NAME=VALUE]... [--master local[*]]

``--param`` sets an argument of the job, such as ``plugin_id=10079``; lists are
written with commas.

Without ``--master`` the job runs in the session ``spark-submit`` provides.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

AREAS = ["assessment", "cleaning", "coverage", "exposure", "findings", "fingerprints", "imports", "remediation",
         "scans", "search", "web"]


def jobs() -> dict[str, object]:
    found = {}
    for area in AREAS:
        mod = importlib.import_module(f"hostlens.plans.{area}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            returns = str(inspect.signature(fn).return_annotation)
            if fn.__module__ == mod.__name__ and not name.startswith("_") \
                    and params[:2] == ["spark", "data_dir"] and "DataFrame" in returns:
                found[name] = fn
    return found


def job_arguments(job, given: list[str]) -> dict[str, object]:
    """Arguments from ``name=value`` texts, as the types that the job declares."""
    known = dict(list(inspect.signature(job).parameters.items())[2:])
    values: dict[str, object] = {}
    for text in given:
        name, equals, value = text.partition("=")
        if not equals or name not in known:
            raise ValueError(f"bad parameter {text!r}; this job takes {', '.join(known) or 'none'}")
        kind = str(known[name].annotation)
        one = int if "int" in kind else str
        if kind.startswith("bool"):
            values[name] = {"true": True, "false": False}[value.lower()]
        else:
            values[name] = [one(v) for v in value.split(",")] if kind.startswith("list") else one(value)
    return values


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hostlens")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out")
    run.add_argument("--format", choices=["parquet", "csv", "show"], default="show")
    run.add_argument("--param", action="append", default=[])
    run.add_argument("--master")
    args = parser.parse_args(argv)
    table = jobs()
    if args.cmd == "list":
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table:
        print(f"unknown job {args.job!r}; see 'python -m hostlens list'", file=sys.stderr)
        return 2
    try:
        arguments = job_arguments(table[args.job], args.param)
    except (KeyError, ValueError) as error:
        print(error, file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    from hostlens.session import local_session
    spark = local_session(cores=args.master[6:-1] or "*") \
        if args.master and args.master.startswith("local[") else \
        SparkSession.builder.getOrCreate()
    df = table[args.job](spark, args.data_dir, **arguments)
    if args.format == "show" or not args.out:
        df.show(50, truncate=80)
    elif args.format == "csv":
        from hostlens.sinks.csv import write_csv
        write_csv(df, args.out, [], single_file=False)
    else:
        df.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

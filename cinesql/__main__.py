"""Run one job from the command line.

    python -m cinesql --list
    spark-submit --py-files cinesql.zip cinesql/__main__.py top_directors_by_films s3a://bucket/catalog --param k=20
    python -m cinesql grade_cases /data/catalog --local 8 --out /data/graded --format json

Without ``--out`` the first rows are shown; with it the whole result is
written by the cluster (Parquet by default). Parameters are passed as
``name=value`` and converted to the type of the job's default.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from cinesql.operators import execute, grade, guard
from cinesql.plans import benchmark_logs, catalog_queries
from cinesql.session import local_session
from cinesql.sources import cases, catalog, listings
from cinesql.streaming import live_accuracy

MODULES = (catalog, listings, cases, execute, guard, grade, benchmark_logs, catalog_queries, live_accuracy)


def jobs() -> dict:
    """Every public function taking ``(spark, root, ...)``, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def _convert(fn, key: str, text: str):
    default = inspect.signature(fn).parameters[key].default
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(text)
    if isinstance(default, float):
        return float(text)
    if default is None and text.lstrip("-").isdigit():
        return int(text)
    return text


def main(argv=None) -> int:
    """Parse the command line, run one job, then show or write its result."""
    parser = argparse.ArgumentParser(prog="python -m cinesql", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--param", action="append", default=[], help="name=value, may repeat")
    parser.add_argument("--out", help="write the whole result to this new path instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--local", type=int, help="run on a local session with this many cores")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            print(f"{name:34s} {((registry[name].__doc__ or '').strip().splitlines() or [''])[0]}")
        return 0
    if args.job not in registry or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; see --list")
    fn = registry[args.job]
    params = {}
    for item in args.param:
        key, _, value = item.partition("=")
        params[key] = _convert(fn, key, value)
    spark = local_session(args.local) if args.local else SparkSession.builder.appName("cinesql").getOrCreate()
    result = fn(spark, args.root, **params)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

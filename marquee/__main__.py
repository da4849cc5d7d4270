"""Run one job from the command line and write its result as Parquet.

    python -m marquee list
    python -m marquee <job> <tables folder> <output folder> [--master local[8]]

Jobs are the public functions of the ``marquee.plans`` modules that take a
session and a table folder.  The session reads ``spark.checkpoint.dir`` from
the usual Spark configuration (spark-defaults or --conf when launched with
spark-submit).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from pyspark.sql import SparkSession

import marquee.plans


def jobs() -> dict[str, object]:
    """Job name -> function, for every plan function taking (spark, root)."""
    found = {}
    for info in pkgutil.iter_modules(marquee.plans.__path__):
        module = importlib.import_module(f"marquee.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main() -> None:
    parser = argparse.ArgumentParser(prog="marquee", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables", nargs="?", help="folder holding the tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to (replaced)")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    args = parser.parse_args()
    available = jobs()
    if args.job == "list":
        for name, fn in available.items():
            summary = ((fn.__doc__ or "").strip().splitlines() or [""])[0]
            print(f"{name}: {summary}")
        return
    if args.job not in available or not args.tables or not args.output:
        parser.error("give a job from 'list', a tables folder and an output folder")
    builder = SparkSession.builder.appName(f"marquee-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    available[args.job](spark, args.tables).write.mode("overwrite").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()

"""Run one job as an application: ``spark-submit -m quayside`` or ``python -m quayside``.

    python -m quayside <job> <data_dir> [--out PATH] [--format parquet|orc|csv|json]
                       [--mode overwrite|append|ignore|error] [--param key=value ...]

``job`` is the name of a job function in :mod:`quayside.plans`; its result is
written to ``--out`` (or counted when no output is given).  Parameters are
passed to jobs that accept a ``params`` mapping.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from pyspark.sql import SparkSession

from quayside.sinks.files import write_dataset

JOB_MODULES = ["landing_jobs", "landing_runs", "ledger_reports", "ledger_io", "monitoring"]


def find_job(name: str):
    for mod_name in JOB_MODULES:
        mod = importlib.import_module(f"quayside.plans.{mod_name}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_") and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="quayside")
    ap.add_argument("job")
    ap.add_argument("data_dir")
    ap.add_argument("--out")
    ap.add_argument("--format", default="parquet")
    ap.add_argument("--mode", default="error")
    ap.add_argument("--param", action="append", default=[])
    args = ap.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    fn = find_job(args.job)
    spark = SparkSession.builder.appName(f"quayside-{args.job}").getOrCreate()
    kwargs = {"params": params} if params and "params" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.data_dir, **kwargs)
    if args.out:
        write_dataset(result, args.out, args.format, mode=args.mode)
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())

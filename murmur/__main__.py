"""Run one job from the command line.

    python -m murmur daily_positive_share s3a://bucket/landed --output s3a://bucket/reports/daily
    python -m murmur top_words_by_topic /data/landed --show 20
    python -m murmur --list

The job's result is written as Parquet to ``--output`` (an error if the path
exists) or its first rows are printed with ``--show``. The session comes from
``spark-submit`` or the local defaults; jobs that write tables put them under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys


def jobs() -> dict:
    from murmur.plans import dashboard, feeds, messages, model, pages, report, store, streams

    modules = [messages, store, report, feeds, pages, model, streams, dashboard]
    found = {}
    for mod in modules:
        for name in dir(mod):
            fn = getattr(mod, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "")
                    == mod.__name__ and fn.__code__.co_varnames[:2] == ("spark", "base_dir")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m murmur", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("base_dir", nargs="?", help="folder holding the landed tables")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:28s} {doc}")
        return 0
    if args.job not in available or not args.base_dir:
        parser.error(f"unknown job {args.job!r} or missing base_dir; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"murmur {args.job}").getOrCreate()
    result = available[args.job](spark, args.base_dir)
    if args.output:
        result.write.parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one named job from the command line.

    spark-submit --py-files forumlens.zip forumlens/cli.py user_features hdfs:///data/forum
    python -m forumlens top_user_model /data/forum --show 20

The job's result table is written where the job writes it (see the README);
``--show`` prints the first rows of the returned DataFrame and ``--count``
its row count.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame

from forumlens.plans import (
    community_jobs,
    distribution_jobs,
    features_jobs,
    ingest_jobs,
    maintenance_jobs,
    model_jobs,
    streaming_jobs,
    votes_jobs,
)

_MODULES = [
    features_jobs,
    votes_jobs,
    distribution_jobs,
    model_jobs,
    ingest_jobs,
    maintenance_jobs,
    streaming_jobs,
    community_jobs,
]


def available_jobs() -> dict:
    """Public functions of (spark, data_dir) returning a DataFrame in the job modules, by name."""
    jobs = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            returns = getattr(fn, "__annotations__", {}).get("return")
            if (code is not None and code.co_varnames[: code.co_argcount] == ("spark", "data_dir")
                    and returns in ("DataFrame", DataFrame)):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the named job and print what was asked for."""
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="forumlens", description="Run one forum analysis job.")
    parser.add_argument("job", choices=sorted(jobs), metavar="job", help="job name, e.g. user_features")
    parser.add_argument("data_dir", help="folder holding the forum tables as <name>.parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--count", action="store_true", help="print the number of result rows")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"forumlens-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.show:
        result.show(args.show, truncate=False)
    if args.count:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())

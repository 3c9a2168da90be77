"""Run one job and write its result as Parquet.

    python -m statlake JOB DATA_DIR OUT_DIR [--master local[8]]
    python -m statlake --list

Jobs are the public ``(spark, data_dir)`` functions of the plan and
streaming-job modules.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from pyspark.sql import DataFrame, SparkSession

from statlake.plans import activity, churn, community, deals, libsvm, matrix, scores, texts
from statlake.session import build_session
from statlake.streaming import jobs as stream_jobs

MODULES = [activity, scores, churn, community, deals, libsvm, matrix, texts, stream_jobs]


def available_jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] \
                    and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="statlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not (args.data_dir and args.out_dir):
        parser.error("give a listed job, a data folder and an output folder")
    running = SparkSession.getActiveSession()
    spark = build_session(f"statlake-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.data_dir)
    result.write.parquet(os.path.join(args.out_dir, args.job))
    if running is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

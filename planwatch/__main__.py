"""Command line: run one job over a run-log folder and write or show its result.

    python -m planwatch status_board /data/runlog --out /data/reports/board
    python -m planwatch step_report /data/runlog --contexts PROD --plans LP_SALES --days-ago 0 --show 50

Reports are as of now unless ``--as-of`` is given.  Options that a job does not
know are an error, so no report silently ignores a filter.

The session comes from ``spark-submit`` settings (or a local session when run
with plain ``python``); set ``spark.checkpoint.dir`` to a shared folder on a
cluster.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from planwatch import jobs

# Options passed on to the job's parameters of the same name.
JOB_OPTIONS = {
    "contexts": {"nargs": "+", "help": "only these contexts"},
    "plans": {"nargs": "+", "help": "only these plans"},
    "days_ago": {"type": int, "help": "report on the day this many days before the clock"},
    "days_back": {"type": int, "help": "report on starts since this many days before the clock ..."},
    "hour": {"type": int, "help": "... at this hour"},
    "work": {"help": "folder of a streaming job's progress, to continue an earlier run"},
}


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="planwatch", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source", help="folder holding runs, sessions, step_logs, instances and steps as Parquet")
    parser.add_argument("--as-of", help="report clock, 'YYYY-MM-DD HH:MM:SS' (default: now)")
    for name, option in JOB_OPTIONS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", **option)
    parser.add_argument("--out", help="write the result as Parquet to this path (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    fn = getattr(jobs, args.job)
    known = inspect.signature(fn).parameters
    kwargs = {name: value for name in JOB_OPTIONS if (value := getattr(args, name)) is not None}
    if unknown := kwargs.keys() - known.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    if "as_of" in known:
        kwargs["as_of"] = args.as_of or dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S")
    spark = SparkSession.builder.appName(f"planwatch-{args.job}").getOrCreate()
    result = fn(spark, args.source, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

"""Run one job from the command line, as a scheduler would.

    python -m erp_marts <job> --base <extract folder> [--output <path>] [name=value ...]

``name=value`` pairs are the job's business parameters (``as_of=2025-01-01``,
``run_ts=2025-01-01T06:00:00``, ``year=2024``), passed as text; jobs convert
numbers themselves.  Parameters that take several values, like ``doc_nums``,
are separated by commas.  With ``--output`` the result is also written there as
Parquet (overwriting); jobs that maintain their own tables write them anyway.
The session comes from ``spark-submit`` / the cluster configuration.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from erp_marts import jobs
from erp_marts.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="erp_marts")
    parser.add_argument("job", help="job name, e.g. sales_detail or stage_doc_headers")
    parser.add_argument("--base", required=True, help="folder holding <table>.parquet extracts")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("params", nargs="*", help="business parameters as name=value")
    args = parser.parse_intermixed_args(argv)
    fn = getattr(jobs, args.job, None)
    if fn is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job!r}")
    params = dict(p.split("=", 1) for p in args.params)
    known = inspect.signature(fn).parameters
    for name, text in params.items():
        if name in known and isinstance(known[name].default, tuple):
            params[name] = tuple(part.strip() for part in text.split(",") if part.strip())
    spark = build_session(app_name=f"erp_marts.{args.job}")
    df = fn(spark, args.base, **params)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())

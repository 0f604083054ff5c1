"""Run one job from the command line and write or show its result.

    python -m gridcast <job> <base_dir> [--out PATH] [--show N] [--master URL]

``<job>`` is a job name such as ``persistence_lead_time_summary``; ``--out``
writes the result as Parquet, otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse

from gridcast.plans import evaluation, external, grid, ingest, quality, runs, streams

MODULES = [evaluation, external, grid, ingest, quality, runs, streams]


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gridcast")
    parser.add_argument("job")
    parser.add_argument("base_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    from gridcast.session import get_session

    spark = get_session(master=args.master)
    df = find_job(args.job)(spark, args.base_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

"""Run one job from the command line.

    python -m stormcell <job> <folder> [--show N] [--out PATH] [--master URL]

``<job>`` is any job of ``stormcell.plans`` (for example
``monthly_temperature_anomaly``); ``<folder>`` holds the input tables. The
result is shown, or written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import sys

from stormcell.plans import anomalies, climate, forecasts, ingest, rainfall, retail, streams
from stormcell.session import build_session

MODULES = (anomalies, climate, forecasts, ingest, rainfall, retail, streams)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stormcell", description="Run one stormcell job.")
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = find_job(args.job)(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main(sys.argv[1:])

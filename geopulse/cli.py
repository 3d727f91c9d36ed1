"""Command line: run one job over an input folder, for ``spark-submit`` or a scheduler.

    zip -r geopulse.zip geopulse
    spark-submit --py-files geopulse.zip geopulse/cli.py daily_mart_refresh /data/geo/2023-03-01
    spark-submit --py-files geopulse.zip geopulse/cli.py zone_weekly /data/geo/2023-03-01 --output /marts/zone_weekly

Publishing jobs (marts, refresh, merge, rewrites, quarantine, streams) write
their own tables; for the others ``--output`` overwrites a Parquet table with
the result, and without it the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def available_jobs() -> dict:
    """Every job that needs only ``(spark, folder)``, by name."""
    from geopulse.plans import jobs, marts, refresh, streams

    found = {}
    for module in (jobs, marts, refresh, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            needed = [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
            if needed == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    from geopulse.sources.sinks import write_table

    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="geopulse", description="Run one geopulse job over an input folder.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("folder", help="folder holding geo_events, late_events and city_centres")
    parser.add_argument("--output", help="overwrite this Parquet table with the result")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"geopulse-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.folder)
    if args.output:
        write_table(result, args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

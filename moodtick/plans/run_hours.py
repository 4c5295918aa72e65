"""Command-line entry for the hourly job over raw landed JSON.

    spark-submit --py-files moodtick.zip moodtick/plans/run_hours.py \\
        --raw s3://bucket/landing --out s3://bucket/processed --start 2025-09-01T00 --end 2025-09-01T23

Only the hour folders of the requested range are read (post folders
``raw/reddit/cryptocurrency/YYYY/MM/DD/HH`` and tick folders
``raw/coingecko/*/YYYY/MM/DD/HH``), so a run costs what its hours hold, not
what the bucket holds.  History, snapshots and quarantine go under ``--out``.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from moodtick import schemas
from moodtick.plans.hourly import run_hourly_job
from moodtick.session import use_utc
from moodtick.sinks import fs
from moodtick.sources import landed

POST_SOURCE_GLOB = "reddit/cryptocurrency"
TICK_SOURCE_GLOB = "coingecko/*"


def hour_range(start: dt.datetime, end: dt.datetime) -> list[dt.datetime]:
    """Every UTC hour from start to end, both included (bounds may be given in either order)."""
    lo, hi = sorted((start.replace(minute=0, second=0, microsecond=0), end.replace(minute=0, second=0, microsecond=0)))
    hours, h = [], lo
    while h <= hi:
        hours.append(h)
        h += dt.timedelta(hours=1)
    return hours


def hour_folders(spark: SparkSession, raw_root: str, source_glob: str, hours: list[dt.datetime]) -> list[str]:
    root = raw_root.rstrip("/")
    found = []
    for h in hours:
        found.extend(fs.glob_dirs(spark, f"{root}/raw/{source_glob}/{h:%Y/%m/%d/%H}"))
    return found


def read_hours(spark: SparkSession, raw_root: str, source_glob: str, hours: list[dt.datetime], record) -> DataFrame:
    """Landed rows of the given hours (a typed empty table when none landed)."""
    folders = hour_folders(spark, raw_root, source_glob, hours)
    if not folders:
        return spark.createDataFrame([], schemas.POST_FILES if record is schemas.POST_RECORD else schemas.TICK_FILES)
    reader = landed.read_raw_posts if record is schemas.POST_RECORD else landed.read_raw_ticks
    return reader(spark, folders)


def run(spark: SparkSession, raw_root: str, out: str, start: dt.datetime, end: dt.datetime) -> None:
    """Runs the hourly job for every hour in [start, end] from raw landed JSON."""
    use_utc(spark)
    hours = hour_range(start, end)
    posts = read_hours(spark, raw_root, POST_SOURCE_GLOB, hours, schemas.POST_RECORD)
    ticks = read_hours(spark, raw_root, TICK_SOURCE_GLOB, hours, schemas.TICK_RECORD)
    run_hourly_job(spark, posts, ticks, f"{out}/history", f"{out}/snapshots", f"{out}/quarantine",
                   hours=(hours[0], hours[-1]))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--raw", required=True, help="folder holding raw/<source>/YYYY/MM/DD/HH")
    parser.add_argument("--out", required=True, help="folder for history, snapshots and quarantine")
    parser.add_argument("--start", required=True, help="first UTC hour, e.g. 2025-09-01T00")
    parser.add_argument("--end", help="last UTC hour (default: the start hour)")
    args = parser.parse_args(argv)
    start = dt.datetime.fromisoformat(args.start)
    end = dt.datetime.fromisoformat(args.end) if args.end else start
    spark = SparkSession.builder.appName("moodtick-hourly").getOrCreate()
    run(spark, args.raw, args.out, start, end)


if __name__ == "__main__":
    main()

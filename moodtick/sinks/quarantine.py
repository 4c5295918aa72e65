"""The quarantine table: records set aside with a reason, by ingest hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtick.functions.hours import hour_from_key


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Writes rejects (feed, file_key, reason, raw) partitioned by the ingest
    hour of their key, replacing only the hours present, so a rerun of an hour
    leaves one row per rejected record.  Keys without an hour share one
    partition."""
    out = rejects.withColumn("ingest_hour", F.date_format(hour_from_key("file_key"), "yyyy-MM-dd-HH"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("ingest_hour").parquet(path))

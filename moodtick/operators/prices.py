"""Price operators: hourly means and misfiled ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hourly_price(ticks: DataFrame, hour_col: str = "ts_hour") -> DataFrame:
    """Mean of non-NULL prices and the number of ticks (NULL prices included)
    per (coin, hour).  A tick repeated in a second file counts twice."""
    return (ticks.groupBy("coin", F.col(hour_col).alias("ts_hour"))
            .agg(F.avg("price_usd").alias("price_usd"), F.count(F.lit(1)).alias("price_sample_count")))


def misfiled_ticks(valid: DataFrame) -> DataFrame:
    """Valid ticks whose own hour differs from the folder they landed in, with the
    landing lag in seconds (negative when the file was written before the tick time)."""
    lag = (F.unix_micros("landed_at") - F.unix_micros("event_ts")).cast("double") / F.lit(1e6)
    return (valid.where(F.col("event_hour") != F.col("ts_hour"))
            .select("file_key", "coin", "event_ts", "event_hour", F.col("ts_hour").alias("ingest_hour"),
                    lag.alias("lag_seconds")))

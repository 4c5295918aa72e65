"""The hourly history table: Parquet partitioned by coin, year, month, day, hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodtick import schemas
from moodtick.sinks import fs


def write_history(result: DataFrame, path: str, mode: str = "replace") -> None:
    """Writes hourly rows partitioned by coin and hour.

    ``replace`` (default) overwrites only the partitions present in ``result``
    (dynamic partition overwrite), so re-running an hour leaves no duplicates;
    ``append`` keeps earlier rows.  Rows are clustered by partition first so
    each partition is written as one file; the explicit partition count keeps
    adaptive execution from folding the (tiny) result into a single writer task
    that would then create every partition's file in turn.
    """
    out = result.select(*[f.name for f in schemas.HOURLY_RESULT.fields])
    writers = result.sparkSession.sparkContext.defaultParallelism
    clustered = out.repartition(writers, *schemas.HISTORY_PARTITIONS)
    writer = clustered.write.partitionBy(*schemas.HISTORY_PARTITIONS)
    if mode == "replace":
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    elif mode == "append":
        writer.mode("append").parquet(path)
    else:
        raise ValueError(f"unknown history write mode {mode!r}")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history table with declared types (partition strings stay zero-padded)."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schemas.HOURLY_RESULT)
    return (spark.read.schema(schemas.HOURLY_RESULT).parquet(path)
            .select(*[f.name for f in schemas.HOURLY_RESULT.fields]))


def hour_path() -> Column:
    """'YYYY/MM/DD/HH' of a history row, from its partition columns only."""
    return F.concat_ws("/", "year", "month", "day", "hour")


def clear_emptied_hours(spark: SparkSession, path: str, within: Column, result: DataFrame) -> None:
    """Empties the partitions of recomputed hours that the new ``result`` no longer has.

    ``within`` selects the recomputed hours by ``hour_path()``.  Each partition
    is overwritten with an empty result, the same way ``write_history`` replaces
    those it has rows for, so no hour keeps rows from an older computation.
    """
    if not fs.exists(spark, path):
        return
    existing = read_history(spark, path).where(within).select(*schemas.HISTORY_PARTITIONS).distinct()
    gone = existing.join(result.select(*schemas.HISTORY_PARTITIONS).distinct(), schemas.HISTORY_PARTITIONS,
                         "left_anti")
    columns = [f for f in schemas.HOURLY_RESULT.fields if f.name not in schemas.HISTORY_PARTITIONS]
    empty = spark.createDataFrame([], StructType(columns))
    for row in gone.toLocalIterator():
        partition = "/".join(f"{k}={row[k]}" for k in schemas.HISTORY_PARTITIONS)
        empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition}")

"""Stream sources and batch-keyed sinks."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from moodtick.sinks import fs
from moodtick.sources.landed import ANY_AGE


def landed_stream(spark: SparkSession, path: str, schema: StructType,
                  max_files_per_trigger: int | None = None, max_file_age: str = ANY_AGE) -> DataFrame:
    """A stream of landed-row Parquet files (one file per landed object), taken
    oldest first by write time; ``max_file_age`` as in ``read_raw_posts``."""
    # Spark looks up the files of a batch by name, by default in a task for each of them.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(spark.sparkContext.defaultParallelism))
    reader = spark.readStream.schema(schema).option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Writes one micro-batch's rows as ``table/batch_id=<n>``, replacing an
    earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All committed batches of a batch-keyed table (empty when none)."""
    if not fs.exists(spark, table):
        return spark.createDataFrame([], StructType(schema.fields + [StructField("batch_id", LongType())]))
    return spark.read.parquet(table)


def latest_by_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The newest version of each key across batch change sets."""
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    return (changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]))


def start(df: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], output_mode: str = "append",
          available_now: bool = True, processing_time: str | None = None,
          state_partitions: int | None = None) -> StreamingQuery:
    """Starts ``handle`` on every micro-batch with progress checkpointed at
    ``checkpoint``; by default processes what is available and stops.

    ``state_partitions`` sets the number of state-store partitions of a new
    stateful query (size it to the state, not to the input); a restarted query
    keeps the number recorded in its checkpoint.  The query copies the session
    settings when it starts, so the session's own value is restored right away.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handle)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    if state_partitions is None:
        return writer.start()
    conf = df.sparkSession.conf
    before = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", before)

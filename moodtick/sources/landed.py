"""Landed post and tick files.

A landed file is one row per record: its object key ``file_key``, its write
time ``landed_at``, the record's fields and ``corrupt_record`` holding the raw
text of a record that did not parse.  ``read_raw_posts`` / ``read_raw_ticks``
produce that shape from the raw JSON layout
``raw/<source>/YYYY/MM/DD/HH/<file>.json[.gz]``; the other functions work on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StringType, StructType

from moodtick import schemas
from moodtick.functions.hours import hour_from_key, hour_of, parse_iso_time

POST_COLUMNS = ["file_key", "landed_at", "id", "title", "text", "subreddit", "timestamp", "upvotes", "num_comments"]

# The object key starts at the last 'raw/' folder of a file path.
_KEY_REGEX = r".*/(raw/.+)$"


# A file stream skips files that are older than the newest one by more than ``maxFileAge``, a week
# unless set.  Backfilled and renamed files may have any age, so by default none is too old.
ANY_AGE = f"{2**63 - 1}ms"


def _read_raw(spark: SparkSession, root: str | list[str], record: StructType, stream: bool = False,
              max_files_per_trigger: int | None = None, max_file_age: str = ANY_AGE) -> DataFrame:
    schema = StructType(record.fields + [StructField("corrupt_record", StringType())])
    reader = spark.readStream if stream else spark.read
    reader = (reader.schema(schema).option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", "corrupt_record")
              .option("recursiveFileLookup", "true"))
    if stream:
        reader = reader.option("maxFileAge", max_file_age)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.json(root if isinstance(root, str) or stream else list(root))
    return df.select(
        F.regexp_extract(F.col("_metadata.file_path"), _KEY_REGEX, 1).alias("file_key"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        *[F.col(f.name) for f in record.fields],
        F.col("corrupt_record"),
    )


def read_raw_posts(spark: SparkSession, root: str | list[str], stream: bool = False,
                   max_files_per_trigger: int | None = None, max_file_age: str = ANY_AGE) -> DataFrame:
    """Post files under ``root`` (a folder, glob or list of folders; plain or
    gzip JSON, one or many records per file) as landed rows; the landing time
    is the file's write time.

    A stream remembers the names of all files it has read.  Where the folder drops
    files after some time, ``max_file_age`` (at least that time) lets it forget them.
    """
    return _read_raw(spark, root, schemas.POST_RECORD, stream, max_files_per_trigger, max_file_age)


def read_raw_ticks(spark: SparkSession, root: str | list[str], stream: bool = False,
                   max_files_per_trigger: int | None = None, max_file_age: str = ANY_AGE) -> DataFrame:
    """Tick files under ``root``; a file holding a JSON array gives one row per tick."""
    return _read_raw(spark, root, schemas.TICK_RECORD, stream, max_files_per_trigger, max_file_age)


def with_ingest_hour(landed: DataFrame, name: str = "ts_hour") -> DataFrame:
    """Adds the UTC hour named by the file key's hour folders."""
    return landed.withColumn(name, hour_from_key("file_key"))


def scan_posts(landed_posts: DataFrame) -> DataFrame:
    """Valid post observations (corrupt files set aside) with their ingest hour.

    Repeated observations stay separate rows; text is not trimmed or folded.
    """
    return (landed_posts.where(F.col("corrupt_record").isNull())
            .select(*POST_COLUMNS, hour_from_key("file_key").alias("ts_hour")))


def post_quarantine(landed_posts: DataFrame) -> DataFrame:
    """Corrupt post files with their key and raw text, whether or not some field parsed."""
    # Spark reads raw JSON only when a field beside the corrupt text is asked for; no length is negative.
    return (landed_posts.where(F.col("corrupt_record").isNotNull() | (F.length("id") < 0))
            .select(F.lit("posts").alias("feed"), "file_key",
                    F.lit("corrupt").alias("reason"),
                    F.col("corrupt_record").alias("raw")))


def scan_ticks(landed_ticks: DataFrame) -> DataFrame:
    """Every tick with its parsed time, event hour, ingest hour and validity.

    A tick is valid when its record parsed and its time is an ISO-8601 time.
    """
    event_ts = parse_iso_time("timestamp")
    return landed_ticks.select(
        "file_key", "coin", "price_usd",
        event_ts.alias("event_ts"),
        hour_of(event_ts).alias("event_hour"),
        hour_from_key("file_key").alias("ingest_hour"),
        (F.col("corrupt_record").isNull() & event_ts.isNotNull()).alias("is_valid"),
    )


def valid_ticks(landed_ticks: DataFrame) -> DataFrame:
    """Ticks that parsed and carry a valid time, with event and ingest hours and landing time."""
    event_ts = parse_iso_time("timestamp")
    return (landed_ticks.where(F.col("corrupt_record").isNull())
            .select("file_key", "landed_at", "coin", "price_usd", event_ts.alias("event_ts"),
                    hour_from_key("file_key").alias("ts_hour"))
            .where(F.col("event_ts").isNotNull())
            .withColumn("event_hour", hour_of("event_ts")))


def tick_quarantine(landed_ticks: DataFrame) -> DataFrame:
    """Corrupt ticks ('corrupt') and ticks without a valid time ('bad_time')."""
    corrupt = F.col("corrupt_record").isNotNull()
    return (landed_ticks
            .where(corrupt | parse_iso_time("timestamp").isNull())
            .select(F.lit("ticks").alias("feed"), "file_key",
                    F.when(corrupt, F.lit("corrupt")).otherwise(F.lit("bad_time")).alias("reason"),
                    F.when(corrupt, F.col("corrupt_record")).otherwise(F.col("timestamp")).alias("raw")))

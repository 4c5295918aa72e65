"""Declared schemas of the feeds and tables."""

from pyspark.sql.types import (
    ArrayType, DecimalType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# One post record as landed by the post feed.
POST_RECORD = _s(("id", StringType()), ("title", StringType()), ("text", StringType()),
                 ("subreddit", StringType()), ("timestamp", StringType()),
                 ("upvotes", LongType()), ("num_comments", LongType()))

# One price tick as landed by the price feed.
TICK_RECORD = _s(("coin", StringType()), ("price_usd", DoubleType()), ("timestamp", StringType()))

# Landed files as rows: the object key, its write time and the parsed record.
POST_FILES = _s(("file_key", StringType()), ("landed_at", TimestampType()),
                *[(f.name, f.dataType) for f in POST_RECORD.fields], ("corrupt_record", StringType()))
TICK_FILES = _s(("file_key", StringType()), ("landed_at", TimestampType()),
                *[(f.name, f.dataType) for f in TICK_RECORD.fields], ("corrupt_record", StringType()))

QUOTE_RESPONSES = _s(("request_id", StringType()), ("fetched_at", TimestampType()),
                     ("status", IntegerType()), ("body", StringType()))

SUBMISSION_POLLS = _s(("request_id", StringType()), ("polled_at", TimestampType()),
                      ("subreddit", StringType()), ("listing_rank", IntegerType()), ("id", StringType()),
                      ("title", StringType()), ("selftext", StringType()), ("created_utc", DoubleType()),
                      ("score", LongType()), ("num_comments", LongType()))

BUCKET_NOTICES = _s(("message_id", StringType()), ("sent_at", TimestampType()), ("body", StringType()))

JOB_RUNS = _s(("run_id", StringType()), ("name", StringType()), ("state", StringType()),
              ("created_at", TimestampType()), ("updated_at", TimestampType()))

SNAPSHOT_ITEMS = _s(("coin", StringType()), ("current_ts", StringType()), ("price_usd", StringType()),
                    ("price_sample_count", StringType()), ("sentiment_label", StringType()),
                    ("sentiment_score", StringType()))

RUN_WRITES = _s(("write_id", StringType()), ("written_at", TimestampType()), ("store", StringType()),
                ("coin", StringType()), ("ts_hour", TimestampType()))

TABLES = {
    "post_files": POST_FILES, "tick_files": TICK_FILES, "quote_responses": QUOTE_RESPONSES,
    "submission_polls": SUBMISSION_POLLS, "bucket_notices": BUCKET_NOTICES, "job_runs": JOB_RUNS,
    "snapshot_items": SNAPSHOT_ITEMS, "run_writes": RUN_WRITES,
}

# Storage notification body: only the fields the planner reads.
NOTICE_RECORD = StructType([
    StructField("eventTime", StringType()),
    StructField("eventName", StringType()),
    StructField("s3", StructType([
        StructField("bucket", StructType([StructField("name", StringType())])),
        StructField("object", StructType([StructField("key", StringType()), StructField("size", LongType())])),
    ])),
])

# Hourly result and the history table written from it.
HOURLY_RESULT = _s(("coin", StringType()), ("ts_hour", TimestampType()), ("price_usd", DoubleType()),
                   ("price_sample_count", LongType()), ("sentiment_label", StringType()),
                   ("sentiment_score", DoubleType()), ("year", StringType()), ("month", StringType()),
                   ("day", StringType()), ("hour", StringType()))
HISTORY_PARTITIONS = ["coin", "year", "month", "day", "hour"]

# Key-value snapshot store: numbers cross its boundary as decimals.
SNAPSHOT_STORE = _s(("coin", StringType()), ("current_ts", StringType()),
                    ("price_usd", DecimalType(38, 18)), ("price_sample_count", LongType()),
                    ("sentiment_label", StringType()), ("sentiment_score", DecimalType(38, 18)))

QUARANTINE = _s(("feed", StringType()), ("file_key", StringType()), ("reason", StringType()),
                ("raw", StringType()))

SENTIMENT = _s(("sentiment_label", StringType()), ("sentiment_score", DoubleType()))


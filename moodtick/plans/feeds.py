"""Jobs over raw API responses: listings, price quotes and landing them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.functions.hours import epoch_to_iso, format_hour_path, iso_utc
from moodtick.operators import listings
from moodtick.session import new_work_dir, use_utc
from moodtick.sinks import raw_json
from moodtick.sources import api
from moodtick.sources.tables import read_table

POST_SOURCE = "reddit/cryptocurrency"
TICK_SOURCE_PREFIX = "coingecko/"
_JSON_OPTIONS = {"ignoreNullFields": "false"}


def project_post_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Listed submissions in the post record schema of the landing feed."""
    use_utc(spark)
    return api.project_post_payload(read_table(spark, folder, "submission_polls"))


PROJECT_POST_PAYLOAD_SQL = """SELECT request_id, listing_rank, id, title, selftext AS text, subreddit,
       strftime(make_timestamp((created_utc * 1e6)::BIGINT), '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN created_utc <> floor(created_utc)
                 THEN strftime(make_timestamp((created_utc * 1e6)::BIGINT), '.%f') ELSE '' END || '+00:00' AS timestamp,
       score AS upvotes, num_comments FROM submission_polls"""


def newest_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Newest 20 distinct submissions per configured forum across all listings."""
    use_utc(spark)
    return listings.newest_posts(read_table(spark, folder, "submission_polls"))


NEWEST_POSTS_SQL = """SELECT subreddit, rank, id, created_utc, score, num_comments FROM (
  SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY created_utc DESC, id)::INTEGER AS rank FROM (
    SELECT subreddit, id, arg_max(created_utc, (polled_at, request_id)) AS created_utc,
           arg_max(score, (polled_at, request_id)) AS score, arg_max(num_comments, (polled_at, request_id)) AS num_comments
      FROM submission_polls WHERE subreddit IN ('Bitcoin', 'ethereum', 'dogecoin') GROUP BY subreddit, id))
 WHERE rank <= 20"""


def post_records(submissions: DataFrame) -> DataFrame:
    """Submissions as landed post records (compact JSON, NULLs written)."""
    record = F.struct("id", "title", F.col("selftext").alias("text"), "subreddit",
                      epoch_to_iso("created_utc").alias("timestamp"), F.col("score").alias("upvotes"), "num_comments")
    return submissions.select(F.lit(POST_SOURCE).alias("source"), format_hour_path("polled_at").alias("hour_path"),
                              F.to_json(record, _JSON_OPTIONS).alias("record"))


def tick_records(responses: DataFrame) -> DataFrame:
    """Quote responses as landed tick records, one per coin holding a USD price."""
    ticks = api.flatten_price_payload(responses)
    record = F.struct("coin", "price_usd", iso_utc("fetched_at").alias("timestamp"))
    return ticks.select(F.concat(F.lit(TICK_SOURCE_PREFIX), F.col("coin")).alias("source"),
                        format_hour_path("fetched_at").alias("hour_path"),
                        F.to_json(record, _JSON_OPTIONS).alias("record"))


def feed_records(submissions: DataFrame, responses: DataFrame) -> DataFrame:
    return post_records(submissions).unionByName(tick_records(responses))


def land(records: DataFrame, root: str, tag: str | None = None) -> DataFrame:
    """Lands records under ``root`` and returns the manifest of written files
    (path, size, records), itself stored under ``root/_manifest``."""
    tag = tag or uuid.uuid4().hex[:12]
    raw_json.land_records(records, root, tag).write.mode("overwrite").parquet(f"{root}/_manifest/tag={tag}")
    return records.sparkSession.read.parquet(f"{root}/_manifest/tag={tag}")


def land_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Shapes both API feeds into records, lands them as gzip JSON by source and
    hour, and returns the landed records read back from the files."""
    use_utc(spark)
    root = new_work_dir(spark, "landing")
    records = feed_records(read_table(spark, folder, "submission_polls"), read_table(spark, folder, "quote_responses"))
    land(records, root)
    return raw_json.read_landed_records(spark, root)

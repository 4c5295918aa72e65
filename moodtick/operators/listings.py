"""Subreddit listing responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Forums the post feed follows, and how many newest posts it takes from each.
FORUMS = ("Bitcoin", "ethereum", "dogecoin")
POSTS_PER_FORUM = 20


def union_feeds(*frames: DataFrame) -> DataFrame:
    """Concatenates per-forum (or per-source) results, keeping duplicates;
    columns missing from a frame are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def latest_listing(submissions: DataFrame) -> DataFrame:
    """Each (subreddit, id) once, from its latest listing (ties to the greater request id)."""
    latest = F.struct("created_utc", "score", "num_comments")
    return (submissions.groupBy("subreddit", "id")
            .agg(F.max_by(latest, F.struct("polled_at", "request_id")).alias("_l"))
            .select("subreddit", "id", "_l.*"))


def newest_posts(submissions: DataFrame, forums=FORUMS, k: int = POSTS_PER_FORUM) -> DataFrame:
    """Per configured forum (exact name), the k newest distinct submissions."""
    kept = latest_listing(submissions.where(F.col("subreddit").isin(*forums)))
    w = Window.partitionBy("subreddit").orderBy(F.col("created_utc").desc(), F.col("id").asc())
    return (kept.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("subreddit", "rank", "id", "created_utc", "score", "num_comments"))

"""Upvote statistics for the ad-hoc report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Candidate vote columns, in order of preference.
UPVOTE_COLUMNS = ("upvotes", "ups", "score", "upvote_ratio")


def resolve_upvote_column(df: DataFrame, candidates=UPVOTE_COLUMNS) -> str:
    """The column that holds the votes: the earliest of ``candidates`` that ``df`` has."""
    present = set(df.columns)
    column = next(filter(present.__contains__, candidates), None)
    if column is None:
        raise ValueError(f"the input needs one of the columns {', '.join(candidates)}")
    return column


def valid_upvote(df: DataFrame, column: str) -> Column:
    """Not NULL, not NaN and >= 0 (NaN >= 0 is true in Spark, so NaN is tested first)."""
    c = F.col(column)
    ok = c.isNotNull() & (c >= 0)
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        ok = ok & ~F.isnan(c)
    return ok


def upvote_stats(df: DataFrame, column: str | None = None) -> DataFrame:
    """One row: totals, valid count, mean, extremes and the four-bucket histogram,
    from a single conditional aggregate (one scan)."""
    column = column or resolve_upvote_column(df)
    ok = valid_upvote(df, column)
    v = F.when(ok, F.col(column))
    return df.agg(
        F.count(F.lit(1)).alias("total_posts"),
        F.count_if(ok).alias("posts_with_valid_upvotes"),
        F.avg(v).cast("double").alias("average_upvotes"),
        F.max(v).alias("max_upvotes"),
        F.min(v).alias("min_upvotes"),
        F.count_if(ok & (F.col(column) == 0)).alias("posts_with_0_upvotes"),
        F.count_if(ok & (F.col(column) >= 1) & (F.col(column) <= 10)).alias("posts_with_1_to_10_upvotes"),
        F.count_if(ok & (F.col(column) >= 11) & (F.col(column) <= 100)).alias("posts_with_11_to_100_upvotes"),
        F.count_if(ok & (F.col(column) > 100)).alias("posts_with_100_plus_upvotes"),
    ).withColumn("upvote_column_used", F.lit(column))


def upvote_quantiles(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per forum: exact valid count and approximate p50, p90, p99 of upvotes.

    ``percentile_approx`` returns actual values with rank error at most
    1/accuracy of the group size, and merges sketches before the shuffle.
    """
    valid = posts.where(F.col("upvotes").isNotNull() & (F.col("upvotes") >= 0))
    q = F.percentile_approx("upvotes", [0.5, 0.9, 0.99], accuracy)
    return (valid.groupBy("subreddit")
            .agg(F.count(F.lit(1)).alias("valid_rows"), q.alias("_q"))
            .select("subreddit", "valid_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))

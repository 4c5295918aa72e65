"""Joining hourly sentiment to hourly price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtick.functions.hours import partition_strings


def join_sentiment_price(sentiment: DataFrame, prices: DataFrame) -> DataFrame:
    """Inner equi-join on (coin, ts_hour), stamped with the history partition strings.

    Both sides are already aggregated and hash-partitioned on the join keys, so
    the join adds no shuffle; adaptive execution may still broadcast a side it
    measures as small.  Coins without a price (or hours without posts) drop.
    """
    s = sentiment.select("coin", "ts_hour", "sentiment_label", "sentiment_score")
    p = prices.select("coin", "ts_hour", "price_usd", "price_sample_count")
    return (s.join(p, ["coin", "ts_hour"], "inner")
            .select("coin", "ts_hour", "price_usd", "price_sample_count", "sentiment_label", "sentiment_score",
                    *partition_strings("ts_hour")))


def join_coverage(sentiment: DataFrame, prices: DataFrame) -> DataFrame:
    """Per (coin, ts_hour) present on either side: post count, tick count and
    which sides exist ('both', 'posts_only', 'prices_only')."""
    s = sentiment.select("coin", "ts_hour", "post_count", F.lit(True).alias("_posts"))
    p = prices.select("coin", "ts_hour", "price_sample_count", F.lit(True).alias("_prices"))
    j = s.join(p, ["coin", "ts_hour"], "full_outer")
    status = (F.when(F.col("_posts") & F.col("_prices"), F.lit("both"))
              .when(F.col("_posts"), F.lit("posts_only")).otherwise(F.lit("prices_only")))
    return j.select("coin", "ts_hour", F.coalesce("post_count", F.lit(0)).cast("long").alias("post_count"),
                    F.coalesce("price_sample_count", F.lit(0)).cast("long").alias("price_sample_count"),
                    status.alias("status"))


def sentiment_price_lead_lag(hourly: DataFrame) -> DataFrame:
    """Per coin: how well an hour's mean sentiment tracks the price return into
    the next hour.

    Each (coin, hour) row of the hourly result is paired with the same coin's
    row exactly one hour later (no pair across a gap); the return is
    next price / price - 1.  Pearson correlation over the pairs is NULL with
    fewer than two pairs or a constant series.  The window runs over the
    aggregated result, one row per hour of a coin.
    """
    hours = Window.partitionBy("coin").orderBy("ts_hour")
    is_next = F.lead("ts_hour").over(hours) == F.col("ts_hour") + F.expr("INTERVAL 1 HOUR")
    ratio = F.try_divide(F.when(is_next, F.lead("price_usd").over(hours)), F.col("price_usd"))
    pairs = (hourly.select("coin", "sentiment_score", (ratio - F.lit(1.0)).alias("next_return"))
             .where(F.col("sentiment_score").isNotNull() & F.col("next_return").isNotNull()))
    agg = pairs.groupBy("coin").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("sentiment_score").alias("mean_sentiment"),
        F.avg("next_return").alias("mean_next_return"),
        F.covar_samp("sentiment_score", "next_return").alias("_cov"),
        F.stddev_samp("sentiment_score").alias("_ss"), F.stddev_samp("next_return").alias("_sr"))
    corr = F.when((F.col("_ss") > 0) & (F.col("_sr") > 0), F.try_divide(F.col("_cov"), F.col("_ss") * F.col("_sr")))
    return agg.select("coin", "pairs", "mean_sentiment", "mean_next_return", corr.alias("sentiment_return_corr"))

"""How prices, moods and attention move together: daily figures, price moves after posts, votes gained."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtick.functions.coins import COIN_ALIASES
from moodtick.functions.hours import hour_of, parse_iso_time
from moodtick.operators.posts import once_per_post, tag_coin
from moodtick.operators.sentiment import mean_label


def usable_prices(ticks: DataFrame) -> DataFrame:
    """Valid ticks whose price is a finite number above 0 (NaN sorts above infinity)."""
    return ticks.where((F.col("price_usd") > 0) & (F.col("price_usd") < float("inf")))


def daily_coin_report(posts: DataFrame, ticks: DataFrame) -> DataFrame:
    """Per coin and UTC day of landing: opening, highest, lowest and closing price,
    change from the calendar day before, and mean sentiment with each post counted
    once, by its latest observation of the day.

    Both feeds are reduced to one row per coin and day before they meet, so the
    window and the join see days, not rows.
    """
    prices = (usable_prices(ticks).groupBy("coin", F.to_date("ts_hour").alias("day"))
              .agg(F.min_by("price_usd", F.struct("event_ts", "price_usd")).alias("open_usd"),
                   F.max("price_usd").alias("high_usd"), F.min("price_usd").alias("low_usd"),
                   F.max_by("price_usd", F.struct("event_ts", -F.col("price_usd"))).alias("close_usd"),
                   F.count(F.lit(1)).alias("tick_count")))
    days = Window.partitionBy("coin").orderBy("day")
    day_before = F.when(F.lag("day").over(days) == F.date_sub("day", 1), F.lag("close_usd").over(days))
    prices = prices.withColumn("close_change", F.col("close_usd") / day_before - 1)

    latest = once_per_post(posts.withColumn("day", F.to_date("ts_hour")), "day")
    moods = (latest.groupBy("coin", "day")
             .agg(F.count(F.lit(1)).alias("post_count"), F.avg("sentiment_score").alias("sentiment_score"),
                  mean_label().alias("sentiment_label")))
    return (prices.join(moods, ["coin", "day"], "full_outer")
            .select("coin", "day", "open_usd", "high_usd", "low_usd", "close_usd",
                    F.coalesce("tick_count", F.lit(0)).alias("tick_count"), "close_change",
                    F.coalesce("post_count", F.lit(0)).alias("post_count"), "sentiment_score", "sentiment_label"))


def with_price_at(moments: DataFrame, ticks: DataFrame, at: str, name: str) -> DataFrame:
    """Adds to each row of ``moments`` the price of its coin's latest tick at or before ``at``.

    Rows are compared within one coin and hour.  Each hour starts with the price
    carried over from the hours before it, found over one row per coin and hour,
    so a coin that holds most of the rows is still split by hour.
    """
    spot = ticks.select("coin", hour_of("event_ts").alias("_hour"), F.col("event_ts").alias("_at"), "price_usd")
    asked = moments.select(F.struct("*").alias("_row"), "coin", hour_of(at).alias("_hour"), F.col(at).alias("_at"))
    closes = (spot.groupBy("coin", "_hour").agg(F.max_by("price_usd", "_at").alias("_close"))
              .unionByName(asked.select("coin", "_hour", F.lit(None).cast("double").alias("_close")))
              .groupBy("coin", "_hour").agg(F.max("_close").alias("_close")))
    before = Window.partitionBy("coin").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = closes.select("coin", "_hour", F.col("_hour").alias("_at"),
                            F.last("_close", ignorenulls=True).over(before).alias("price_usd"), F.lit(0).alias("_turn"))
    line = (carried.unionByName(spot.withColumn("_turn", F.lit(1)))
            .unionByName(asked.withColumn("_turn", F.lit(2)), allowMissingColumns=True))
    so_far = Window.partitionBy("coin", "_hour").orderBy("_at", "_turn").rowsBetween(Window.unboundedPreceding, 0)
    return (line.withColumn("_price", F.last("price_usd", ignorenulls=True).over(so_far))
            .where(F.col("_turn") == 2).select("_row.*", F.col("_price").alias(name)))


def price_move_after_posts(posts: DataFrame, ticks: DataFrame, horizon: str = "24 hours") -> DataFrame:
    """Per coin and post sentiment: posts, mean price change within ``horizon`` of
    their creation, and after how many of them the price rose.

    A post counts once, by its first observation; it drops when its coin has no
    price yet at its creation or no tick at or after the end of the horizon.
    Posts of one coin, label and moment are counted together before prices are
    looked up.
    """
    timed = posts.withColumn("event_ts", parse_iso_time("timestamp")).where(F.col("event_ts").isNotNull())
    moments = (once_per_post(timed, keep=["event_ts"], latest=False)
               .groupBy("coin", "sentiment_label", "event_ts").agg(F.count(F.lit(1)).alias("posts"))
               .withColumn("until", F.col("event_ts") + F.expr(f"INTERVAL {horizon}")))
    # Posts are tagged with coins of the dictionary only, which bounds the table of last ticks.
    spot = (usable_prices(ticks).where(F.col("coin").isin([coin for coin, _ in COIN_ALIASES]))
            .groupBy("coin", "event_ts").agg(F.min("price_usd").alias("price_usd")))
    last_ticks = spot.groupBy("coin").agg(F.max("event_ts").alias("last_tick"))
    covered = moments.join(F.broadcast(last_ticks), "coin").where("until <= last_tick")
    priced = with_price_at(with_price_at(covered, spot, "event_ts", "price_then"), spot, "until", "price_later")
    change = F.col("price_later") / F.col("price_then") - 1
    return (priced.where(F.col("price_then").isNotNull()).withColumn("change", change)
            .groupBy("coin", "sentiment_label")
            .agg(F.sum("posts").alias("post_count"),
                 (F.sum(F.col("change") * F.col("posts")) / F.sum("posts")).alias("mean_change"),
                 F.sum(F.when(F.col("change") > 0, F.col("posts")).otherwise(0)).alias("risen_posts")))


def votes_gained_by_hour(posts: DataFrame) -> DataFrame:
    """Per coin and ingest hour: observations, posts seen for the first time, votes
    gained since each post's observation before, and the post that gained most.

    Observations of one post are compared within one hour of landing; the count
    it ended earlier hours with is found over one row per post and hour.  So a
    pinned thread polled all month is split by hour.
    """
    seen = (tag_coin(posts.where(F.col("id").isNotNull() & F.col("upvotes").isNotNull())
                     .select("id", "landed_at", "file_key", "upvotes", "ts_hour", "subreddit", "title", "text"))
            .select("id", "landed_at", "file_key", "upvotes", "ts_hour", "coin", hour_of("landed_at").alias("_landed")))
    order = F.struct("landed_at", "file_key")
    ends = (seen.groupBy("id", "_landed").agg(F.max_by("upvotes", order).alias("_end"))
            .select("id", "_landed", F.lag("_end").over(Window.partitionBy("id").orderBy("_landed")).alias("_carried")))
    within = Window.partitionBy("id", "_landed").orderBy("landed_at", "file_key")
    gains = (seen.join(ends, ["id", "_landed"])
             .withColumn("_before", F.coalesce(F.lag("upvotes").over(within), "_carried"))
             .where(F.col("coin").isNotNull()))
    by_post = (gains.groupBy("coin", "ts_hour", "id")
               .agg(F.count(F.lit(1)).alias("_seen"), F.count_if(F.col("_before").isNull()).alias("_new"),
                    F.sum(F.col("upvotes") - F.coalesce("_before", "upvotes")).alias("_gain")))
    return (by_post.groupBy("coin", "ts_hour")
            .agg(F.sum("_seen").alias("observation_count"), F.sum("_new").alias("new_posts"),
                 F.sum("_gain").alias("votes_gained"),
                 F.min_by("id", F.struct(-F.col("_gain"), "id")).alias("top_post_id"),
                 F.max("_gain").alias("top_post_gain")))

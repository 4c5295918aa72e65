"""Dashboard questions over typed snapshots, answered for all coins at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtick.functions.coins import coin_key as coin_key_expr
from moodtick.functions.coins import preferred_position

TimeBound = str | dt.datetime | None


def _ts(value: TimeBound) -> Column | None:
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp")


def in_range(snapshots: DataFrame, start: TimeBound = None, end: TimeBound = None) -> DataFrame:
    """Rows with start <= ts <= end (UTC, both inclusive); reversed bounds are swapped."""
    lo, hi = _ts(start), _ts(end)
    if lo is not None and hi is not None:
        lo, hi = F.least(lo, hi), F.greatest(lo, hi)
    out = snapshots
    if lo is not None:
        out = out.where(F.col("ts") >= lo)
    if hi is not None:
        out = out.where(F.col("ts") <= hi)
    return out


def order_series(df: DataFrame, *keys: str) -> DataFrame:
    """Sorts a result for presentation (coin then time by default); applied at
    the output only, never inside a plan."""
    return df.orderBy(*(keys or ("coin_key", "ts")))


def distinct_coins(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("coin_key").agg(F.min("coin_display").alias("coin_display"))


def time_bounds(snapshots: DataFrame, now: TimeBound = None) -> DataFrame:
    """Earliest and latest snapshot time; [now - 7 days, now] when there is none."""
    now_col = _ts(now) if now is not None else F.current_timestamp()
    b = snapshots.agg(F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"))
    empty = F.col("min_ts").isNull()
    return b.select(F.when(empty, now_col - F.expr("INTERVAL 7 DAYS")).otherwise(F.col("min_ts")).alias("min_ts"),
                    F.when(empty, now_col).otherwise(F.col("max_ts")).alias("max_ts"))


def format_label(label: Column | str) -> Column:
    """First character upper-cased, the rest lower-cased."""
    c = F.col(label) if isinstance(label, str) else label
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def label_distribution(snapshots: DataFrame, start: TimeBound = None, end: TimeBound = None) -> DataFrame:
    """Count per (coin_key, raw label); NULL labels drop; the label is also formatted."""
    return (in_range(snapshots, start, end).where(F.col("sentiment_label").isNotNull())
            .groupBy("coin_key", "sentiment_label").agg(F.count(F.lit(1)).alias("snapshot_count"))
            .select("coin_key", "sentiment_label", format_label("sentiment_label").alias("label_display"),
                    "snapshot_count"))


def filter_coin_range(snapshots: DataFrame, coin: str, start: TimeBound = None, end: TimeBound = None) -> DataFrame:
    """Every row of one coin (compared trimmed and lower-cased) inside the range."""
    key = coin_key_expr(F.lit(coin))
    return in_range(snapshots.where(F.col("coin_key") == key), start, end)


def price_sentiment_series(snapshots: DataFrame) -> DataFrame:
    """(coin_key, ts, series, value) rows; each series drops only its own missing values."""
    pairs = F.array(F.struct(F.lit("price_usd").alias("series"), F.col("price_usd").alias("value")),
                    F.struct(F.lit("sentiment_score").alias("series"), F.col("sentiment_score").alias("value")))
    return (snapshots.select("coin_key", "ts", F.inline(pairs))
            .where(F.col("value").isNotNull()))


def coin_order(snapshots: DataFrame) -> DataFrame:
    """Display position: preferred coins first, the rest by display name then key.

    The window runs over the distinct coins only, a list bounded by the number
    of coins rather than by the data.
    """
    coins = distinct_coins(snapshots)
    w = Window.orderBy(preferred_position("coin_key").asc_nulls_last(), "coin_display", "coin_key")
    return coins.select("coin_key", "coin_display", F.row_number().over(w).cast("int").alias("position"))


def _top(snapshots: DataFrame, k: int, highest: bool) -> DataFrame:
    score = F.col("sentiment_score").desc() if highest else F.col("sentiment_score").asc()
    w = Window.partitionBy("coin_key").orderBy(score, "ts", "current_ts", "coin")
    # row_number <= k becomes a partial per-partition group limit before the
    # shuffle, so a coin holding most rows sends only k rows per partition.
    return (snapshots.where(F.col("sentiment_score").isNotNull())
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("coin_key", "rank", "ts", "current_ts", "sentiment_score", "price_usd", "sentiment_label"))


def top_sentiment(snapshots: DataFrame, k: int = 5) -> DataFrame:
    """Per coin, the k highest scores; ties to the earlier time, then raw text."""
    return _top(snapshots, k, True)


def bottom_sentiment(snapshots: DataFrame, k: int = 5) -> DataFrame:
    """Per coin, the k lowest scores; ties to the earlier time, then raw text."""
    return _top(snapshots, k, False)


def recent_snapshots(snapshots: DataFrame, n: int = 500) -> DataFrame:
    """Per coin, the newest n rows, numbered oldest first."""
    newest = Window.partitionBy("coin_key").orderBy(F.col("ts").desc(), F.col("current_ts").desc(),
                                                    F.col("coin").desc())
    kept = snapshots.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= n)
    oldest = Window.partitionBy("coin_key").orderBy(F.col("_r").desc())
    return kept.select("coin_key", F.row_number().over(oldest).cast("int").alias("position"), "ts", "coin",
                       "price_usd", "price_sample_count", "sentiment_label", "sentiment_score")


def format_snapshot(snapshots: DataFrame) -> DataFrame:
    """Display strings: minute time, two-place score, dollar price, capitalised label.

    ``format_number`` rounds the exact binary value (2.675 -> 2.67) and adds
    thousands separators.
    """
    return snapshots.select(
        "coin", "current_ts",
        F.concat(F.date_format("ts", "yyyy-MM-dd HH:mm"), F.lit(" UTC")).alias("time_text"),
        F.coalesce(F.format_number("sentiment_score", 2), F.lit("n/a")).alias("score_text"),
        F.coalesce(F.concat(F.lit("$"), F.format_number("price_usd", 2)), F.lit("n/a")).alias("price_text"),
        F.coalesce(format_label("sentiment_label"), F.lit("Unknown")).alias("label_text"),
    )


def coin_kpis(snapshots: DataFrame, start: TimeBound = None, end: TimeBound = None) -> DataFrame:
    """Per coin over a range: row count, latest time and its price and sample count
    (even when NULL; ties to the greater raw key), mean score, and the Pearson
    correlation of price and score over complete pairs (NULL for fewer than two
    pairs or a constant series)."""
    rows = in_range(snapshots, start, end)
    both = F.col("price_usd").isNotNull() & F.col("sentiment_score").isNotNull()
    x, y = F.when(both, F.col("price_usd")), F.when(both, F.col("sentiment_score"))
    latest = F.struct(F.col("price_usd").alias("p"), F.col("price_sample_count").alias("c"))
    agg = rows.groupBy("coin_key").agg(
        F.min("coin_display").alias("coin_display"),
        F.count(F.lit(1)).alias("snapshot_count"),
        F.max("ts").alias("latest_ts"),
        F.max_by(latest, F.struct("ts", "coin", "current_ts")).alias("_latest"),
        F.avg("sentiment_score").alias("mean_sentiment"),
        F.covar_samp(x, y).alias("_cov"), F.stddev_samp(x).alias("_sx"), F.stddev_samp(y).alias("_sy"),
    )
    corr = F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))
    return agg.select("coin_key", "coin_display", "snapshot_count", "latest_ts",
                      F.col("_latest.p").alias("latest_price_usd"), F.col("_latest.c").alias("latest_price_sample_count"),
                      "mean_sentiment", F.when(F.col("_sx") > 0, F.when(F.col("_sy") > 0, corr)).alias("price_sentiment_corr"))

"""Dashboard figures of any range of hours from stored hourly moments, without reading snapshots again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtick.functions.hours import hour_of
from moodtick.operators.dashboard import TimeBound, in_range

MOMENTS = """coin_key string, ts timestamp, coin_display string, snapshots long, latest struct<ts: timestamp, coin: string,
    current_ts: string, price_usd: double, price_sample_count: long>, scores long, score_sum double, pairs long, mean_price double,
    mean_score double, price_square double, score_square double, product double, lowest struct<price: double, score: double>,
    highest struct<price: double, score: double>, day date"""


def hourly_moments(snapshots: DataFrame) -> DataFrame:
    """One row per coin and hour (``ts``) of typed snapshots: counts, sums, the latest snapshot, and the
    squares and products of price and score about their means in that hour."""
    both = F.col("price_usd").isNotNull() & F.col("sentiment_score").isNotNull()
    price, score = F.when(both, F.col("price_usd")), F.when(both, F.col("sentiment_score"))
    pairs = F.count(price)
    rows = snapshots.withColumn("_hour", hour_of("ts")).groupBy("coin_key", "_hour").agg(
        F.min("coin_display").alias("coin_display"), F.count(F.lit(1)).alias("snapshots"),
        F.max_by(F.struct("ts", "coin", "current_ts", "price_usd", "price_sample_count"), F.struct("ts", "coin", "current_ts")).alias("latest"),
        F.count("sentiment_score").alias("scores"), F.sum("sentiment_score").alias("score_sum"), pairs.alias("pairs"),
        F.avg(price).alias("mean_price"), F.avg(score).alias("mean_score"), (F.var_pop(price) * pairs).alias("price_square"),
        (F.var_pop(score) * pairs).alias("score_square"), (F.covar_pop(price, score) * pairs).alias("product"),
        F.struct(F.min(price).alias("price"), F.min(score).alias("score")).alias("lowest"),
        F.struct(F.max(price).alias("price"), F.max(score).alias("score")).alias("highest"))
    return rows.withColumnRenamed("_hour", "ts").withColumn("day", F.to_date("ts"))


def write_moments(snapshots: DataFrame, path: str) -> None:
    """Stores the moments of all hours of ``snapshots``, which holds whole days; other days stay as they are."""
    (hourly_moments(snapshots).write.partitionBy("day").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def read_moments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MOMENTS).parquet(path)


def kpis_of_hours(moments: DataFrame, start: TimeBound = None, end: TimeBound = None) -> DataFrame:
    """The result of ``dashboard.coin_kpis`` over the hours from ``start`` to ``end``, both included.

    Squares and products are moved from the hours' means to the mean of the range before they are
    added, which loses no precision however far prices drift.
    """
    of_coin = Window.partitionBy("coin_key")

    def centre(mean: str):
        return F.col(mean) - F.sum(F.col(mean) * F.col("pairs")).over(of_coin) / F.sum("pairs").over(of_coin)

    rows = in_range(moments, start, end).withColumns({"_p": centre("mean_price"), "_s": centre("mean_score")})
    total = rows.groupBy("coin_key").agg(
        F.min("coin_display").alias("coin_display"), F.sum("snapshots").alias("snapshot_count"),
        F.max_by("latest", F.struct("latest.ts", "latest.coin", "latest.current_ts")).alias("_latest"),
        F.try_divide(F.sum("score_sum"), F.sum("scores")).alias("mean_sentiment"),
        F.sum(F.col("price_square") + F.col("pairs") * F.col("_p") ** 2).alias("_pp"),
        F.sum(F.col("score_square") + F.col("pairs") * F.col("_s") ** 2).alias("_ss"),
        F.sum(F.col("product") + F.col("pairs") * F.col("_p") * F.col("_s")).alias("_ps"),
        ((F.min("lowest.price") < F.max("highest.price")) & (F.min("lowest.score") < F.max("highest.score"))).alias("_vary"))
    return total.select("coin_key", "coin_display", "snapshot_count", F.col("_latest.ts").alias("latest_ts"), F.col("_latest.price_usd").alias("latest_price_usd"),
                        F.col("_latest.price_sample_count").alias("latest_price_sample_count"), "mean_sentiment",
                        F.when(F.col("_vary"), F.try_divide(F.col("_ps"), F.sqrt("_pp") * F.sqrt("_ss"))).alias("price_sentiment_corr"))

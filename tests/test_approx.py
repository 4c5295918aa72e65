"""Approximate queries against exact answers computed here."""

import math

from pyspark.sql import functions as F

from moodtick.functions.coins import infer_coin
from moodtick.plans import posts


def test_distinct_posts_within_bounds(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        folder = f"{data_dir}/{scale}"
        got = posts.approx_distinct_posts_hourly(spark, folder)
        exact = (posts.valid_posts(spark, folder).select("ts_hour", "id", infer_coin().alias("coin"))
                 .where(F.col("coin").isNotNull()).groupBy("coin", "ts_hour")
                 .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("d")))
        rows = got.join(exact, ["coin", "ts_hour"], "full_outer").collect()
        assert all(r.observations == r.n for r in rows)
        assert all(r.distinct_posts <= r.observations for r in rows)
        assert all(abs(r.distinct_posts - r.d) <= 0.1 * r.d for r in rows)


def test_upvote_quantiles_are_group_values_near_exact_rank(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = {r.subreddit: r for r in posts.approx_upvote_quantiles(spark, folder).collect()}
    valid = (posts.valid_posts(spark, folder).where(F.col("upvotes") >= 0)
             .groupBy("subreddit").agg(F.sort_array(F.collect_list("upvotes")).alias("v")).collect())
    for r in valid:
        g = got[r.subreddit]
        n = len(r.v)
        assert g.valid_rows == n
        for q, value in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            assert value in r.v
            ranks = [i + 1 for i, x in enumerate(r.v) if x == value]
            target = math.ceil(q * n)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)

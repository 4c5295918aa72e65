"""Physical plans: filters reach the scan, no Python in the flagship, no cartesian product."""

from moodtick.plans import dashboard, hourly, posts


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_is_native_and_pushes_filters(spark, data_dir):
    text = plan_text(hourly.hourly_sentiment_price_plan(spark, f"{data_dir}/sf0.01"))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "IsNull(corrupt_record)" in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(posts.subreddit_coin_counts(spark, f"{data_dir}/sf0.01"))
    assert "landed_at" not in text.split("ReadSchema")[1].split("\n")[0]


def test_a_coins_snapshots_come_in_time_order(spark, data_dir):
    times = [(row.ts, row.current_ts) for row in dashboard.filter_coin_range(spark, f"{data_dir}/sf0.01").collect()]
    assert len(times) > 1 and times == sorted(times)


def test_top_k_limits_before_shuffle(spark, data_dir):
    df = dashboard.top_sentiment(spark, f"{data_dir}/sf0.01")
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text

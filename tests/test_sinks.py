"""Writers: idempotent reruns, store merges, landed files and report files."""

import datetime as dt
import gzip
import json
import os
import tempfile

from pyspark.sql import functions as F

from moodtick import schemas
from moodtick.plans import feeds, hourly, report
from moodtick.sinks import history, raw_json, snapshot_store
from moodtick.sources.tables import read_table


def fresh() -> str:
    return tempfile.mkdtemp(prefix="moodtick-sink-")


def rows(spark, hour, coins):
    data = [(c, hour, 100.0 + i, 2, "neutral", 0.1 * i) for i, c in enumerate(coins)]
    df = spark.createDataFrame(data, "coin string, ts_hour timestamp, price_usd double, price_sample_count long, "
                                     "sentiment_label string, sentiment_score double")
    return df.select("*", F.date_format("ts_hour", "yyyy").alias("year"), F.date_format("ts_hour", "MM").alias("month"),
                     F.date_format("ts_hour", "dd").alias("day"), F.date_format("ts_hour", "HH").alias("hour"))


def test_history_rerun_replaces_hour(spark):
    path = f"{fresh()}/history"
    h9, h10 = dt.datetime(2025, 9, 1, 9), dt.datetime(2025, 9, 1, 10)
    history.write_history(rows(spark, h9, ["bitcoin", "ethereum"]), path)
    history.write_history(rows(spark, h10, ["bitcoin"]), path)
    history.write_history(rows(spark, h9, ["bitcoin", "ethereum"]), path)
    got = history.read_history(spark, path)
    assert got.count() == 3
    assert got.where(F.col("ts_hour") == h9).count() == 2
    assert {r.month for r in got.collect()} == {"09"}


def test_emptied_hour_is_cleared(spark):
    path = f"{fresh()}/history"
    h9 = dt.datetime(2025, 9, 1, 9)
    history.write_history(rows(spark, h9, ["bitcoin", "ethereum"]), path)
    new = rows(spark, h9, ["bitcoin"])
    history.clear_emptied_hours(spark, path, history.hour_path() == "2025/09/01/09", new)
    history.write_history(new, path)
    assert [r.coin for r in history.read_history(spark, path).collect()] == ["bitcoin"]


def test_fully_emptied_hour_reads_empty_and_can_refill(spark):
    path = f"{fresh()}/history"
    h9, h10 = dt.datetime(2025, 9, 1, 9), dt.datetime(2025, 9, 1, 10)
    history.write_history(rows(spark, h9, ["bitcoin", "ethereum"]).unionByName(rows(spark, h10, ["bitcoin"])), path)
    nothing = rows(spark, h9, ["bitcoin"]).limit(0)
    history.clear_emptied_hours(spark, path, history.hour_path() == "2025/09/01/09", nothing)
    history.write_history(nothing, path)
    assert [(r.coin, r.ts_hour) for r in history.read_history(spark, path).collect()] == [("bitcoin", h10)]
    history.write_history(rows(spark, h9, ["ethereum"]), path)
    got = sorted((r.coin, r.ts_hour) for r in history.read_history(spark, path).collect())
    assert got == [("bitcoin", h10), ("ethereum", h9)]


def test_snapshot_upsert_replaces_equal_keys_and_is_repeatable(spark):
    store = f"{fresh()}/store"
    first = snapshot_store.to_items(rows(spark, dt.datetime(2025, 9, 1, 9), ["bitcoin", "ethereum"]),
                                    "2025-09-01T10:00:00.000000")
    snapshot_store.upsert(spark, store, first)
    second = snapshot_store.to_items(rows(spark, dt.datetime(2025, 9, 1, 9), ["bitcoin"]).withColumn("price_usd", F.lit(7.0)),
                                     "2025-09-01T10:00:00.000000")
    snapshot_store.upsert(spark, store, second)
    once = sorted(tuple(r) for r in snapshot_store.read_store_doubles(spark, store).collect())
    snapshot_store.upsert(spark, store, second)
    twice = sorted(tuple(r) for r in snapshot_store.read_store_doubles(spark, store).collect())
    assert once == twice
    assert [(r[0], r[2]) for r in once] == [("bitcoin", 7.0), ("ethereum", 101.0)]


def test_hourly_job_rerun_leaves_no_duplicates(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    work = fresh()
    posts, ticks = read_table(spark, folder, "post_files"), read_table(spark, folder, "tick_files")
    for _ in range(2):
        hourly.run_hourly_job(spark, posts, ticks, f"{work}/h", f"{work}/s", f"{work}/q")
    h = history.read_history(spark, f"{work}/h")
    assert h.count() == h.select("coin", "ts_hour").distinct().count() == hourly.hourly_sentiment_price_plan(spark, folder).count()
    assert snapshot_store.read_store(spark, f"{work}/s").count() == h.count()
    q = spark.read.parquet(f"{work}/q")
    assert q.count() == q.select("feed", "file_key", "raw").distinct().count() > 0


def test_landed_files_round_trip(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    root = fresh()
    records = feeds.feed_records(read_table(spark, folder, "submission_polls"), read_table(spark, folder, "quote_responses"))
    manifest = feeds.land(records, root, "t1").collect()
    assert sum(m.records for m in manifest) == records.count()
    assert all(os.path.getsize(m.path.replace("file:", "")) == m.size_bytes for m in manifest)
    assert all("/raw/" in m.path and m.path.endswith(".json.gz") for m in manifest)
    back = sorted((r.source, r.hour_path, json.dumps(json.loads(r.record), sort_keys=True))
                  for r in raw_json.read_landed_records(spark, root).collect())
    want = sorted((r.source, r.hour_path, json.dumps(json.loads(r.record), sort_keys=True)) for r in records.collect())
    assert back == want
    with gzip.open(manifest[0].path.replace("file:", ""), "rt", encoding="utf-8") as f:
        assert f.readline().startswith("{")


def test_report_files(spark, data_dir):
    out = fresh()
    one = report.run_report(spark, read_table(spark, f"{data_dir}/sf0.001", "post_files"), out).first()
    summary = spark.read.option("header", "true").csv(f"{out}/summary").collect()
    assert [r.metric for r in summary] == ["average_upvotes", "total_posts", "posts_with_valid_upvotes", "upvote_column_used"]
    assert summary[0].value == str(round(one.average_upvotes, 2))
    for name in ("summary", "detailed_stats", "upvote_distribution"):
        assert len([f for f in os.listdir(f"{out}/{name}") if f.endswith(".csv")]) == 1


def test_schema_of_history_is_declared():
    assert [f.name for f in schemas.HOURLY_RESULT.fields][-4:] == ["year", "month", "day", "hour"]

"""Readers of raw landed JSON and report input."""

import gzip
import json
import os
import tempfile

from moodtick.sources import landed
from moodtick.sources.reports import read_report_input


def put(root, key, text):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write(text)


def test_raw_posts_and_ticks(spark):
    root = tempfile.mkdtemp(prefix="moodtick-raw-")
    # Made-up landed records for the test.
    post = {"id": "p1", "title": "BTC outlook", "text": "bullish", "subreddit": "Bitcoin",
            "timestamp": "2024-01-01T08:41:00+00:00", "upvotes": 12, "num_comments": 3}
    put(root, "raw/reddit/cryptocurrency/2024/01/01/09/a.json.gz", json.dumps(post, ensure_ascii=False))
    put(root, "raw/reddit/cryptocurrency/2024/01/01/09/b.json.gz", '{"id":"p2","title":"trunc')
    ticks = [{"coin": c, "price_usd": p, "timestamp": "2024-01-01T09:05:00.412345+00:00"}
             for c, p in (("bitcoin", 42000.5), ("ethereum", None))]
    put(root, "raw/coingecko/markets/2024/01/01/09/c.json.gz", json.dumps(ticks))

    posts = landed.read_raw_posts(spark, f"{root}/raw/reddit/cryptocurrency/*/*/*/*/*")
    valid = landed.scan_posts(posts).collect()
    assert [(r.file_key, r.id, r.upvotes) for r in valid] == [
        ("raw/reddit/cryptocurrency/2024/01/01/09/a.json.gz", "p1", 12)]
    assert str(valid[0].ts_hour) == "2024-01-01 09:00:00"
    bad = landed.post_quarantine(posts).collect()
    assert [(r.file_key.endswith("b.json.gz"), r.raw) for r in bad] == [(True, '{"id":"p2","title":"trunc')]

    t = landed.scan_ticks(landed.read_raw_ticks(spark, f"{root}/raw/coingecko/*/*/*/*/*/*")).collect()
    assert sorted((r.coin, r.price_usd, r.is_valid) for r in t) == [("bitcoin", 42000.5, True), ("ethereum", None, True)]


def test_report_input_auto_detects_csv(spark):
    root = tempfile.mkdtemp(prefix="moodtick-report-")
    with open(os.path.join(root, "part.csv"), "w") as f:
        f.write("id,upvotes\np1,3\np2,5\n")
    df = read_report_input(spark, root, "auto")
    assert df.columns == ["id", "upvotes"] and df.count() == 2


def test_raw_posts_stream_appends_each_file_once(spark):
    from moodtick.streaming import jobs

    root = tempfile.mkdtemp(prefix="moodtick-raw-stream-")
    # Made-up landed posts for the test: two valid files and a truncated one.
    for i, hour in enumerate(("09", "09", "10")):
        post = {"id": f"p{i}", "title": "eth", "text": "rally", "subreddit": "ethereum",
                "timestamp": f"2024-01-01T{hour}:01:00+00:00", "upvotes": i, "num_comments": 0}
        put(root, f"raw/reddit/cryptocurrency/2024/01/01/{hour}/f{i}.json.gz", json.dumps(post))
    put(root, "raw/reddit/cryptocurrency/2024/01/01/10/bad.json.gz", '{"id": "p9", "tit')
    out, bad, ck = f"{root}/out", f"{root}/bad", f"{root}/ck"
    glob = f"{root}/raw/reddit/cryptocurrency/*/*/*/*/*"
    jobs.new_posts(landed.read_raw_posts(spark, glob, stream=True, max_files_per_trigger=2), out, bad, ck).awaitTermination()
    put(root, "raw/reddit/cryptocurrency/2024/01/01/09/late.json.gz", json.dumps({"id": "p7", "text": None}))
    jobs.new_posts(landed.read_raw_posts(spark, glob, stream=True, max_files_per_trigger=2), out, bad, ck).awaitTermination()
    got = spark.read.parquet(out).collect()
    assert sorted(r.id for r in got) == ["p0", "p1", "p2", "p7"]
    assert {r.file_key.split("/")[-1] for r in got} == {"f0.json.gz", "f1.json.gz", "f2.json.gz", "late.json.gz"}
    assert [r.reason for r in spark.read.parquet(bad).collect()] == ["corrupt"]


def test_streams_read_files_much_older_than_the_newest(spark):
    from moodtick.streaming.io import landed_stream

    root = tempfile.mkdtemp(prefix="moodtick-old-files-")
    streams = {"raw": lambda: landed.read_raw_posts(spark, f"{root}/json", stream=True).select("id"),
               "rows": lambda: landed_stream(spark, f"{root}/rows", spark.range(0).selectExpr("'' AS id").schema)}
    for name, age in (("new", 0), ("old", 4000 * 86400)):
        put(root, f"json/{name}.json.gz", json.dumps({"id": name}))
        spark.sql(f"SELECT '{name}' AS id").coalesce(1).write.mode("append").parquet(f"{root}/rows")
        for folder in ("json", "rows"):
            newest = max((f for f in os.scandir(f"{root}/{folder}") if f.name.endswith((".gz", ".parquet"))), key=lambda f: f.stat().st_mtime_ns)
            os.utime(newest.path, (newest.stat().st_mtime - age,) * 2)
        for kind, stream in streams.items():
            stream().writeStream.format("parquet").option("checkpointLocation", f"{root}/ck-{kind}").trigger(availableNow=True).start(f"{root}/out-{kind}").awaitTermination()
    for kind in streams:
        assert sorted(r.id for r in spark.read.parquet(f"{root}/out-{kind}").collect()) == ["new", "old"]


def test_hourly_run_reads_only_its_hours(spark):
    import datetime as dt

    from moodtick.plans import run_hours
    from moodtick.sinks import history

    root = tempfile.mkdtemp(prefix="moodtick-run-")
    # Made-up landed posts and ticks for two hours; only 09 is run.
    for hour in ("09", "10"):
        post = {"id": f"p{hour}", "title": "btc", "text": "rally gains", "subreddit": "Bitcoin",
                "timestamp": f"2024-01-01T{hour}:01:00+00:00", "upvotes": 1, "num_comments": 0}
        put(root, f"raw/reddit/cryptocurrency/2024/01/01/{hour}/p.json.gz", json.dumps(post))
        tick = {"coin": "bitcoin", "price_usd": 40000.0, "timestamp": f"2024-01-01T{hour}:02:00.000001+00:00"}
        put(root, f"raw/coingecko/bitcoin/2024/01/01/{hour}/t.json.gz", json.dumps(tick))
    put(root, "raw/coingecko/bitcoin/2024/01/01/09/bad.json.gz", '{"coin": "bitc')
    out = f"{root}/out"
    run_hours.main(["--raw", root, "--out", out, "--start", "2024-01-01T09"])
    h = history.read_history(spark, f"{out}/history").collect()
    assert [(r.coin, str(r.ts_hour), r.sentiment_label, r.price_sample_count, r.hour) for r in h] == [
        ("bitcoin", "2024-01-01 09:00:00", "positive", 1, "09")]
    q = spark.read.parquet(f"{out}/quarantine").collect()
    assert [(r.feed, r.reason) for r in q] == [("ticks", "corrupt")]
    assert run_hours.hour_range(dt.datetime(2024, 1, 1, 10, 30), dt.datetime(2024, 1, 1, 9)) == [
        dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 1, 10)]

"""The hourly job over several hours, with expected rows written by hand."""

import gzip
import json
import os
import tempfile
import time
from functools import partial

import pytest
from pyspark.sql import functions as F

from moodtick import schemas
from moodtick.plans import hourly, report
from moodtick.sinks import history, raw_json, snapshot_store
from moodtick.sources import api, landed
from moodtick.sources.tables import read_table
from moodtick.streaming import jobs

HOURS = ["09", "10", "11"]


def post(hour: str, text: str) -> tuple[str, dict]:
    return f"raw/reddit/cryptocurrency/2025/09/01/{hour}/{text.replace(' ', '-')}.json.gz", {
        "id": "p", "title": "t", "text": text, "subreddit": "Bitcoin", "timestamp": "2025-09-01T00:00:00+00:00", "upvotes": 1, "num_comments": 0}


def tick(hour: str, price: float) -> tuple[str, dict]:
    return f"raw/coingecko/bitcoin/2025/09/01/{hour}/{price}.json.gz", {"coin": "bitcoin", "price_usd": price, "timestamp": "2025-09-01T00:00:00+00:00"}


def land(root: str, files: list[tuple[str, dict]]) -> None:
    for key, record in files:
        os.makedirs(os.path.dirname(f"{root}/{key}"), exist_ok=True)
        with gzip.open(f"{root}/{key}", "wt") as out:
            json.dump(record, out)


def read(spark, root):
    return (landed.read_raw_posts(spark, f"{root}/raw/reddit/*/*/*/*/*"), landed.read_raw_ticks(spark, f"{root}/raw/coingecko/*/*/*/*/*"))


@pytest.fixture
def root():
    folder = tempfile.mkdtemp(prefix="moodtick-hours-")
    land(folder, [post(h, "so good") for h in HOURS] + [tick(h, 100.0 + int(h)) for h in HOURS])
    return folder


@pytest.fixture
def new_york():
    """The driver's Python process in another time zone than UTC."""
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def run(spark, root, posts, ticks, **options):
    hourly.run_hourly_job(spark, posts, ticks, f"{root}/history", f"{root}/snapshots", f"{root}/quarantine", **options)
    rows = history.read_history(spark, f"{root}/history").select("hour", "price_usd").collect()
    items = snapshot_store.read_store_doubles(spark, f"{root}/snapshots").select("current_ts", "price_usd").collect()
    return sorted(map(tuple, rows)), sorted(map(tuple, items))


def test_every_hour_of_a_run_keeps_its_snapshot(spark, root):
    rows, items = run(spark, root, *read(spark, root))
    assert rows == [("09", 109.0), ("10", 110.0), ("11", 111.0)]
    assert items == [("2025-09-01T10:00:00.000000", 109.0), ("2025-09-01T11:00:00.000000", 110.0), ("2025-09-01T12:00:00.000000", 111.0)]


def test_a_rerun_empties_hours_without_a_new_result(spark, root):
    posts, ticks = read(spark, root)
    run(spark, root, posts, ticks)
    rows, _ = run(spark, root, posts, ticks.where(~F.col("file_key").contains("/10/")), hours=("2025-09-01 09:00:00", "2025-09-01 10:00:00"))
    assert rows == [("09", 109.0), ("11", 111.0)]


def test_late_json_files_recompute_their_hour_in_any_time_zone(spark, root, new_york):
    out = tempfile.mkdtemp(prefix="moodtick-hours-")

    def catch_up():
        streams = (landed.read_raw_posts(spark, f"{root}/raw/reddit/*/*/*/*/*", stream=True), landed.read_raw_ticks(spark, f"{root}/raw/coingecko/*/*/*/*/*", stream=True))
        readers = (jobs.hour_folder_reader(spark, root, "reddit/*", schemas.POST_FILES, partial(landed.read_raw_posts, spark)),
                   jobs.hour_folder_reader(spark, root, "coingecko/*", schemas.TICK_FILES, partial(landed.read_raw_ticks, spark)))
        jobs.recompute_hours(spark, *streams, *readers, f"{out}/history", f"{out}/checkpoint", store_path=f"{out}/store").awaitTermination()
        return sorted((r.hour, r.price_usd) for r in history.read_history(spark, f"{out}/history").collect())

    assert catch_up() == [("09", 109.0), ("10", 110.0), ("11", 111.0)]
    land(root, [tick("09", 111.0)])
    assert catch_up() == [("09", 110.0), ("10", 110.0), ("11", 111.0)]
    assert snapshot_store.read_store(spark, f"{out}/store").count() == 3


def test_merged_snapshots_carry_utc_run_times_in_any_time_zone(spark, data_dir, new_york):
    folder = f"{data_dir}/sf0.001"
    last = hourly.hourly_sentiment_price_plan(spark, folder).agg(F.date_format(F.max("ts_hour") + F.expr("INTERVAL 1 HOUR"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")).first()[0]
    merged = hourly.upsert_snapshots(spark, folder)
    before = read_table(spark, folder, "snapshot_items").select("coin", "current_ts").distinct()
    assert {r.current_ts for r in merged.select("coin", "current_ts").exceptAll(before).collect()} == {last}


def test_a_price_body_with_trailing_text_gives_no_tick(spark):
    quote = '{"bitcoin":{"usd":1.5}}'
    table = spark.createDataFrame([("a", 200, quote), ("b", 200, quote + "<html>"), ("c", 200, quote + quote), ("d", 200, f" {quote}\n")], "request_id string, status int, body string")
    found = api.flatten_price_payload(table.withColumn("fetched_at", F.current_timestamp())).collect()
    assert sorted((r.request_id, r.price_usd) for r in found) == [("a", 1.5), ("d", 1.5)]


def test_a_redelivery_after_weeks_counts_once_and_is_the_last_one(spark):
    root = tempfile.mkdtemp(prefix="moodtick-notices-")
    body = '{"Records":[{"s3":{"bucket":{"name":"b"},"object":{"key":"raw/reddit/x/2025/09/01/09/a.json.gz"}}}]}'
    for sent in ("2025-09-01 10:00:00", "2025-09-21 10:00:00"):
        spark.createDataFrame([("m", sent, body)], "message_id string, sent_at string, body string").withColumn(
            "sent_at", F.col("sent_at").cast("timestamp")).write.mode("append").parquet(f"{root}/notices")
        stream = spark.readStream.schema(schemas.BUCKET_NOTICES).parquet(f"{root}/notices")
        jobs.dirty_hours(stream, f"{root}/seen", f"{root}/changes", f"{root}/rejects", f"{root}/checkpoint").awaitTermination()
    last = spark.read.parquet(f"{root}/changes").orderBy(F.desc("batch_id")).first()
    assert (last.notice_count, str(last.first_sent_at), str(last.last_sent_at)) == (1, "2025-09-01 10:00:00", "2025-09-21 10:00:00")


def test_a_replayed_landing_lands_nothing_twice(spark):
    root = tempfile.mkdtemp(prefix="moodtick-landing-")
    records = spark.range(500).select(F.lit("feed").alias("source"), F.lit("2025/09/01/09").alias("hour_path"),
                                      F.format_string('{"n":%d}', "id").alias("record"))
    no_hour = records.limit(3).withColumn("hour_path", F.lit(None).cast("string"))
    for partitions in (7, 2):
        files = raw_json.land_records(records.union(no_hour).repartition(partitions), root, "batch", records_per_file=100).collect()
        assert len(files) == 6 and sum(f.records for f in files) == 503
    assert raw_json.read_landed_records(spark, root).count() == 500


def test_report_finds_the_format_of_a_path(spark):
    root = tempfile.mkdtemp(prefix="moodtick-report-")
    contents = {"lines": '{"ups":1}\n{"ups":3}\n', "document": '[\n {"ups":1},\n {"ups":3}\n]\n', "csv": 'title,ups\n"a, ""b""\nc",1\nd,3\n'}
    for name, text in contents.items():
        os.makedirs(f"{root}/{name}")
        with open(f"{root}/{name}/part", "w") as out:
            out.write(text)
        found = report.report_from_path(spark, f"{root}/{name}", f"{root}/out").first()
        assert (found.total_posts, found.average_upvotes, found.upvote_column_used) == (2, 2.0, "ups")
    os.makedirs(f"{root}/other")
    with open(f"{root}/other/part", "w") as out:
        out.write("neither one\nnor the other\n")
    with pytest.raises(ValueError):
        report.report_from_path(spark, f"{root}/other", f"{root}/out")


def test_only_decimal_text_is_a_number(spark):
    from moodtick.functions.numbers import to_double
    texts = ["12.5", " -1e3 ", ".5", "7.", "12.5d", "3f", "0x1p3", "NaN", "", "abc", None]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r[0] for r in table.orderBy("i").select(to_double("t")).collect()] == [12.5, -1000.0, 0.5, 7.0] + [None] * 7


def test_hours_are_looked_up_at_once(spark, tmp_path, monkeypatch):
    land(str(tmp_path), [post(hour, f"post {hour}") for hour in HOURS])
    patterns, glob_dirs = [], jobs.fs.glob_dirs
    monkeypatch.setattr(jobs.fs, "glob_dirs", lambda spark, pattern: patterns.append(pattern) or glob_dirs(spark, pattern))
    read_hours = jobs.hour_folder_reader(spark, str(tmp_path), "reddit/*", schemas.POST_FILES, partial(landed.read_raw_posts, spark))
    found = read_hours(["2025/09/01/09", "2025/09/01/11", "2025/09/01/12"])  # nothing landed at 12
    assert sorted(row.text for row in found.select("text").collect()) == ["post 09", "post 11"]
    assert len(patterns) == 1
    assert read_hours([]).isEmpty() and read_hours(["2025/09/01/12"]).isEmpty()

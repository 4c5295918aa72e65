"""Hours that close and notices that are delivered again, over made-up posts, notices and runs in small batches."""

import datetime as dt
import json
import os

import pytest

from moodtick import schemas
from moodtick.streaming import jobs
from moodtick.streaming.final_hours import end_of_input, final_hours
from moodtick.streaming.io import landed_stream
from moodtick.streaming.retries import message_outcomes, retry_notices

START = dt.datetime(2025, 9, 1, 10)


def after(seconds):
    return START + dt.timedelta(seconds=seconds)


def land(df, folder, name, seconds):
    """One file that carries its rows' time, so that a stream takes files in order."""
    df.coalesce(1).write.parquet(f"{folder}/{name}")
    for file in os.scandir(f"{folder}/{name}"):
        os.utime(file, (after(seconds).timestamp(),) * 2)


def landed_post(spark, seconds, text, name="Bitcoin", stamp="2025-09-01T09:30:00Z"):
    row = (f"raw/reddit/cryptocurrency/2025/09/01/10/{seconds}.json.gz", after(seconds), "a", "t", text, name, stamp, 1, 1, None)
    return spark.createDataFrame([row], schemas.POST_FILES)


@pytest.mark.parametrize("files_per_batch, stops", [(1, ()), (100, (3,))])
def test_late_posts_reopen_an_hour(spark, tmp_path, files_per_batch, stops):
    landing = [(0, "rally"), (3599, "x"), (3599 + 3600, "crash"), (7300, "crash"), (40_000, "rally")]
    posts = [landed_post(spark, *one) for one in landing]
    posts.append(end_of_input(posts[-1]))
    for i, post in enumerate(posts):
        land(post, tmp_path / "landing", i, landing[i][0] if i < len(landing) else 90_000)
        if i in stops or i == len(posts) - 1:
            stream = landed_stream(spark, f"{tmp_path}/landing/*", schemas.POST_FILES, files_per_batch)
            final_hours(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint", state_partitions=2).awaitTermination()
    rows = spark.read.parquet(f"{tmp_path}/out").orderBy("revision").collect()
    hour = dt.datetime(2025, 9, 1, 9)
    assert [(r.coin, r.event_hour, r.revision, r.final_at, r.post_count, r.sentiment_label) for r in rows] == [
        ("bitcoin", hour, 1, after(3599 + 3600), 2, "positive"), ("bitcoin", hour, 2, after(7300 + 3600), 4, "negative"),
        ("bitcoin", hour, 3, after(40_000 + 3600), 5, "neutral")]
    assert [r.sentiment_score for r in rows] == pytest.approx([0.5, -0.25, 0.0])


def notice(hour, key="x"):
    path = f"raw/reddit/cryptocurrency/2025/09/01/{hour:02d}/{key}.json.gz"
    return json.dumps({"Records": [{"eventTime": "2025-09-01T10:00:00Z", "s3": {"bucket": {"name": "b"}, "object": {"key": path}}}]})


def test_noticed_files_are_taken_once(spark, tmp_path):
    posts = landed_post(spark, 1, "rally").union(landed_post(spark, 2, "crash")).union(landed_post(spark, 3, "never announced"))
    for i, keys in enumerate([["1"], ["1", "2", "gone"], ["2"]]):
        notices = [(f"{i}-{key}", after(i), notice(10, key)) for key in keys]
        land(spark.createDataFrame(notices, schemas.BUCKET_NOTICES), tmp_path / "landing", i, i)
    stream = landed_stream(spark, f"{tmp_path}/landing/*", schemas.BUCKET_NOTICES, 1)
    jobs.noticed_posts(stream, lambda keys: posts.join(keys, "file_key", "left_semi"), f"{tmp_path}/posts", f"{tmp_path}/quarantine",
                       f"{tmp_path}/checkpoint").awaitTermination()
    taken = spark.read.parquet(f"{tmp_path}/posts").select("text", "batch_id").collect()
    assert sorted(map(tuple, taken)) == [("crash", 1), ("rally", 0)]

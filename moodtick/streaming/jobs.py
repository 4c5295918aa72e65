"""Streaming jobs: new posts, hourly sentiment and price, recomputed hours,
quarantine, dirty hours, event-time sentiment and feed landing."""

from __future__ import annotations

from functools import partial
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from moodtick import schemas
from moodtick.functions.coins import names_a_coin
from moodtick.functions.hours import format_hour_path, hour_from_key, parse_iso_time
from moodtick.operators import operations
from moodtick.operators.posts import score_posts, tag_coin
from moodtick.operators.sentiment import mean_label, sentiment_by_coin
from moodtick.plans import feeds
from moodtick.plans.hourly import hourly_result, run_time_of
from moodtick.session import staged
from moodtick.sinks import fs, history, snapshot_store
from moodtick.sources import landed, notices
from moodtick.streaming.io import read_batches, start, write_batch


NOTICED_KEY = StructType([StructField("file_key", StringType())])


def new_posts(posts_stream: DataFrame, output: str, quarantine: str, checkpoint: str,
              **trigger) -> StreamingQuery:
    """Appends valid landed posts (with their ingest hour) to ``output`` and
    corrupt files to ``quarantine``, batch by batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(landed.scan_posts(batch), output, batch_id)
        rejects = landed.post_quarantine(batch)
        if not rejects.isEmpty():
            write_batch(rejects, quarantine, batch_id)
        batch.unpersist()

    return start(posts_stream, checkpoint, handle, **trigger)


def noticed_posts(notices_stream: DataFrame, read_files: Callable[[DataFrame], DataFrame], output: str, quarantine: str,
                  checkpoint: str, **trigger) -> StreamingQuery:
    """As ``new_posts``, with files found from storage notices instead of folder listings.

    The stream's progress is in notices: it remembers no file names and lists no folder, however
    many files lie there, and a restart goes on with the first notice not yet handled.
    ``read_files`` gets the object keys of a batch as the column ``file_key`` and reads the landed
    rows of these files (files that are gone give no rows).  A file is taken once, however often it
    is announced: ``output`` and ``quarantine`` tell which were.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        taken = [read_batches(spark, table, schema).where(F.col("batch_id") < batch_id).select("file_key")
                 for table, schema in ((output, NOTICED_KEY), (quarantine, NOTICED_KEY))]
        keys = (notices.notice_records(batch).where(F.col("ts_hour").isNotNull()).select(F.col("object_key").alias("file_key")).distinct()
                .join(taken[0].union(taken[1]).distinct(), "file_key", "left_anti").persist())
        if not keys.isEmpty():
            rows = read_files(keys).persist()
            write_batch(landed.scan_posts(rows), output, batch_id)
            write_batch(landed.post_quarantine(rows), quarantine, batch_id)
            rows.unpersist()
        keys.unpersist()

    return start(notices_stream, checkpoint, handle, **trigger)


def hourly_sentiment(posts_stream: DataFrame, changes: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Per-coin sentiment in one-hour windows on ingest time.  Every batch
    re-emits the hours it touched with their updated totals; aggregation state
    is checkpointed, so a restart resumes without double counting.  Late files
    of any age update their hour."""
    agg = sentiment_by_coin(landed.scan_posts(posts_stream))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changes, batch_id)

    return start(agg, checkpoint, handle, output_mode="update", **trigger)


def hourly_price(ticks_stream: DataFrame, changes: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Hourly mean price per coin from landed ticks, updated as ticks arrive."""
    agg = (landed.valid_ticks(ticks_stream).groupBy("coin", "ts_hour")
           .agg(F.avg("price_usd").alias("price_usd"), F.count(F.lit(1)).alias("price_sample_count")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changes, batch_id)

    return start(agg, checkpoint, handle, output_mode="update", **trigger)


def _rejects(posts: DataFrame, ticks: DataFrame) -> DataFrame:
    return landed.post_quarantine(posts).unionByName(landed.tick_quarantine(ticks))


def quarantine(posts_stream: DataFrame, ticks_stream: DataFrame, output: str, checkpoint: str,
               **trigger) -> StreamingQuery:
    """Sets aside corrupt posts and ticks and ticks without a valid time, one row
    each with feed, file key, reason and raw value."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)

    return start(_rejects(posts_stream, ticks_stream), checkpoint, handle, **trigger)


# Reads the landed rows of the given ingest hours ('YYYY/MM/DD/HH'): all files of those hours.
HourReader = Callable[[list[str]], DataFrame]


def hour_folder_reader(spark: SparkSession, root: str, source_glob: str, schema,
                       read: Callable[[list[str]], DataFrame] | None = None) -> HourReader:
    """Reads whole hour folders ``root/raw/<source_glob>/YYYY/MM/DD/HH`` of the
    touched hours only (partition pruning by path).

    ``read`` reads a list of folders; Parquet with ``schema`` by default.  For
    raw JSON files pass ``partial(landed.read_raw_posts, spark)`` or
    ``partial(landed.read_raw_ticks, spark)``.
    """
    def read_hours(hours: list[str]) -> DataFrame:
        # One pattern for all hours: each look-up costs several calls to the JVM.
        paths = fs.glob_dirs(spark, f"{root.rstrip('/')}/raw/{source_glob}/{{{','.join(hours)}}}") if hours else []
        if not paths:
            return spark.createDataFrame([], schema)
        return read(paths) if read else spark.read.schema(schema).parquet(*paths)

    return read_hours


def recompute_hours(spark: SparkSession, posts_stream: DataFrame, ticks_stream: DataFrame, read_posts: HourReader,
                    read_ticks: HourReader, history_path: str, checkpoint: str, quarantine_path: str | None = None,
                    store_path: str | None = None, **trigger) -> StreamingQuery:
    """Late-data handling for the hourly job.

    For every batch of new post or tick files, the ingest hours they name are
    recomputed from all files of those hours (not only the batch), their history
    partitions are replaced and those whose new result is empty are cleared.
    Optionally corrupt records go to a quarantine table and one snapshot per
    result row is upserted under the run time of its hour, so a replayed batch
    replaces its own snapshots.
    """
    def touched(df: DataFrame, feed: str) -> DataFrame:
        return df.select(F.lit(feed).alias("feed"), "file_key", "landed_at", "corrupt_record", "timestamp")

    changes = touched(posts_stream, "posts").unionByName(touched(ticks_stream, "ticks"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("ts_hour", hour_from_key("file_key")).persist()
        hour = format_hour_path("ts_hour")
        hours = [r[0] for r in batch.where(F.col("ts_hour").isNotNull()).select(hour).distinct().collect()]
        if quarantine_path:
            corrupt = F.col("corrupt_record").isNotNull()
            bad_time = (F.col("feed") == "ticks") & parse_iso_time("timestamp").isNull()
            rejects = batch.where(corrupt | bad_time).select(
                "feed", "file_key", F.when(corrupt, F.lit("corrupt")).otherwise(F.lit("bad_time")).alias("reason"),
                F.when(corrupt, F.col("corrupt_record")).otherwise(F.col("timestamp")).alias("raw"))
            write_batch(rejects, quarantine_path, batch_id)
        if hours:
            posts = landed.scan_posts(read_posts(hours)).where(hour.isin(hours))
            ticks = landed.valid_ticks(read_ticks(hours)).where(hour.isin(hours))
            with staged(hourly_result(posts, ticks), f"recompute-{batch_id}") as result:
                history.clear_emptied_hours(spark, history_path, history.hour_path().isin(hours), result)
                history.write_history(result, history_path)
                if store_path:
                    snapshot_store.upsert(spark, store_path, snapshot_store.to_items(result, run_time_of("ts_hour")))
        batch.unpersist()

    return start(changes, checkpoint, handle, **trigger)


def dirty_hours(notices_stream: DataFrame, seen: str, changes: str, rejects: str, checkpoint: str,
                **trigger) -> StreamingQuery:
    """Per ingest hour, the files announced so far.

    Usable records are kept in the table ``seen``, by day, and each batch
    computes the hours it touched again from it.  So a message counts once
    however late it is delivered again, and its last delivery is known.
    Unusable messages go to ``rejects`` with a reason.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(notices.notice_rejects(batch), rejects, batch_id)
        records = (notices.notice_records(batch).where(F.col("ts_hour").isNotNull())
                   .select("message_id", "object_key", "sent_at", "ts_hour",
                           F.date_format("ts_hour", "yyyy-MM-dd").alias("day"), F.lit(batch_id).alias("batch_id")))
        hours = [r[0] for r in records.select(F.col("ts_hour").cast("string")).distinct().collect()]
        if not hours:
            return
        (records.hint("rebalance", "day").write.partitionBy("day", "batch_id").mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(seen))
        touched = (spark.read.schema(records.schema).parquet(seen).where(F.col("day").isin({h[:10] for h in hours}))
                   .where(F.col("ts_hour").cast("string").isin(hours)))
        write_batch(operations.dirty_hours(operations.distinct_records(touched)), changes, batch_id)

    return start(notices_stream, checkpoint, handle, **trigger)


def submit_hour_runs(notices_stream: DataFrame, ledger: str, rejects: str, checkpoint: str,
                     **trigger) -> StreamingQuery:
    """Plans hourly runs as notices arrive and records them in the run ledger.

    The ledger is a batch-keyed table of job runs (``write_batch``; earlier runs
    are its batch -1).  Each batch plans against the runs of the batches before
    it, so an hour with an active run is never submitted again and a replayed
    batch replaces its own runs.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(notices.notice_rejects(batch), rejects, batch_id)
        runs = read_batches(batch.sparkSession, ledger, schemas.JOB_RUNS).where(F.col("batch_id") < batch_id)
        plan = operations.hours_to_run(notices.notice_records(batch), runs)
        write_batch(operations.submitted_runs(plan), ledger, batch_id)

    return start(notices_stream, checkpoint, handle, **trigger)


def event_time_sentiment(posts_stream: DataFrame, ticks_stream: DataFrame, sentiment_out: str, prices_out: str,
                         checkpoint: str, lateness: str = "2 hours", **trigger) -> list[StreamingQuery]:
    """Event-time option: posts deduplicated by id within the watermark, hourly
    windows on each record's own time, each window emitted once, when the
    watermark passes its end.  Ticks get the same windows; ``join_event_windows``
    joins the two final tables."""
    posts = (landed.scan_posts(posts_stream).withColumn("event_ts", parse_iso_time("timestamp"))
             .where(F.col("event_ts").isNotNull() & F.col("id").isNotNull())
             .withWatermark("event_ts", lateness).dropDuplicatesWithinWatermark(["id"]))
    tagged = tag_coin(posts.where(names_a_coin()))
    scored = score_posts(tagged)
    s_agg = (scored.groupBy("coin", F.window("event_ts", "1 hour").alias("w"))
             .agg(F.count(F.lit(1)).alias("post_count"),
                  F.count_if(F.col("sentiment_label") == "positive").alias("positive_count"),
                  F.count_if(F.col("sentiment_label") == "negative").alias("negative_count"),
                  F.avg("sentiment_score").alias("sentiment_score"), mean_label().alias("sentiment_label"))
             .select("coin", F.col("w.start").alias("ts_hour"), "post_count", "positive_count", "negative_count",
                     "sentiment_score", "sentiment_label"))
    ticks = landed.valid_ticks(ticks_stream).withWatermark("event_ts", lateness)
    p_agg = (ticks.groupBy("coin", F.window("event_ts", "1 hour").alias("w"))
             .agg(F.avg("price_usd").alias("price_usd"), F.count(F.lit(1)).alias("price_sample_count"))
             .select("coin", F.col("w.start").alias("ts_hour"), "price_usd", "price_sample_count"))
    return [start(s_agg, f"{checkpoint}/sentiment", lambda b, i: write_batch(b, sentiment_out, i), **trigger),
            start(p_agg, f"{checkpoint}/prices", lambda b, i: write_batch(b, prices_out, i), **trigger)]


def join_event_windows(sentiment: DataFrame, prices: DataFrame) -> DataFrame:
    """Final event-time windows of both feeds joined on (coin, hour)."""
    return (sentiment.join(prices, ["coin", "ts_hour"], "inner")
            .select("coin", "ts_hour", "price_usd", "price_sample_count", "sentiment_label", "sentiment_score"))


def land_feeds(submissions_stream: DataFrame, responses_stream: DataFrame, root: str, checkpoint: str,
               **trigger) -> list[StreamingQuery]:
    """Lands new API responses as post and tick records; file names
    depend on the batch and its records only, so a replayed batch writes its own
    files again and nothing lands twice."""
    def posts(batch: DataFrame, batch_id: int) -> None:
        feeds.land(feeds.post_records(batch), root, f"posts-batch{batch_id:08d}")

    def ticks(batch: DataFrame, batch_id: int) -> None:
        feeds.land(feeds.tick_records(batch), root, f"ticks-batch{batch_id:08d}")

    return [start(submissions_stream, f"{checkpoint}/posts", posts, **trigger),
            start(responses_stream, f"{checkpoint}/ticks", ticks, **trigger)]


def responses_to_history(spark: SparkSession, submissions_stream: DataFrame, responses_stream: DataFrame, root: str,
                         history_path: str, checkpoint: str, **trigger) -> None:
    """Lands the API responses that are available and computes the hours they touch
    again from all landed files; run it again for later responses."""
    for landing in land_feeds(submissions_stream, responses_stream, root, f"{checkpoint}/landing", **trigger):
        landing.awaitTermination()
    feeds_read = {"reddit/cryptocurrency": landed.read_raw_posts, "coingecko/*": landed.read_raw_ticks}
    streams = [read(spark, f"{root}/raw/{source}/*/*/*/*", stream=True) for source, read in feeds_read.items()]
    readers = [hour_folder_reader(spark, root, source, stream.schema, partial(read, spark))
               for (source, read), stream in zip(feeds_read.items(), streams)]
    recompute_hours(spark, *streams, *readers, history_path, f"{checkpoint}/history", **trigger).awaitTermination()

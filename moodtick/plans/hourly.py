"""The hourly job: sentiment per coin and hour joined to the mean price, written
to the history table and the snapshot store; and the jobs built around it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.functions.hours import format_hour_path, hour_from_key, hour_of, iso_local_micros, parse_iso_time
from moodtick.functions.numbers import to_store_decimal
from moodtick.operators import joins, prices as price_ops, sentiment as sentiment_ops
from moodtick.operators.posts import Scorer, lexicon_scorer
from moodtick.plans import sql_parts as q
from moodtick.session import new_work_dir, staged, use_utc
from moodtick.sinks import history, snapshot_store
from moodtick.sinks.quarantine import write_quarantine
from moodtick.sources import landed
from moodtick.sources.snapshots import typed_snapshots
from moodtick.sources.tables import read_table

RESULT_COLUMNS = ["coin", "ts_hour", "price_usd", "price_sample_count", "sentiment_label", "sentiment_score",
                  "year", "month", "day", "hour"]


def hourly_result(valid_posts: DataFrame, valid_ticks: DataFrame, scorer: Scorer = lexicon_scorer) -> DataFrame:
    """The flagship plan over any number of hours: tag, score and aggregate posts,
    average ticks, inner-join on (coin, ts_hour) and stamp the partition strings."""
    sentiment = sentiment_ops.sentiment_by_coin(valid_posts, "ts_hour", scorer)
    prices = price_ops.hourly_price(valid_ticks)
    return joins.join_sentiment_price(sentiment, prices)


def _utc(value) -> F.Column:
    """A UTC time given as text or as a naive UTC datetime, independent of the
    Python process's local zone."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp")


def run_time_of(hour: str) -> F.Column:
    """The run time under which an hour's snapshots are stored: the end of the hour."""
    return iso_local_micros(F.col(hour) + F.expr("INTERVAL 1 HOUR"))


def _in_hours(df: DataFrame, hours: tuple | None) -> DataFrame:
    if hours is None:
        return df
    start, end = hours
    return df.where(F.col("ts_hour").between(_utc(start), _utc(end)))


def run_hourly_job(spark: SparkSession, landed_posts: DataFrame, landed_ticks: DataFrame, history_path: str,
                   store_path: str, quarantine_path: str, hours: tuple | None = None,
                   scorer: Scorer = lexicon_scorer) -> None:
    """Runs the hourly job over the landed files of ``hours`` (inclusive UTC
    range of ingest hours; all hours when None).

    Corrupt and untimed records replace the quarantine partitions of their
    hours, with their file key; the result replaces the history partitions of
    its hours, and partitions without a new result are emptied; one snapshot
    per result row is upserted under (coin, run time).  The run time of an hour
    is its end, so a range of hours leaves the snapshots of one run per hour.
    The result is staged once as a table so both sinks read it without
    recomputing the plan.
    """
    use_utc(spark)
    posts = _in_hours(landed.scan_posts(landed_posts), hours)
    ticks = _in_hours(landed.valid_ticks(landed_ticks), hours)
    rejects = landed.post_quarantine(landed_posts).unionByName(landed.tick_quarantine(landed_ticks))
    write_quarantine(_in_hours(rejects.withColumn("ts_hour", hour_from_key("file_key")), hours).drop("ts_hour"),
                     quarantine_path)

    with staged(hourly_result(posts, ticks, scorer), "hourly") as result:
        within = history.hour_path().between(*(format_hour_path(_utc(h)) for h in hours)) if hours else F.lit(True)
        history.clear_emptied_hours(spark, history_path, within, result)
        history.write_history(result, history_path)
        snapshot_store.upsert(spark, store_path, snapshot_store.to_items(result, run_time_of("ts_hour")))


def hourly_sentiment_price(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship job over every hour of the landed tables; returns the history table it wrote."""
    use_utc(spark)
    work = new_work_dir(spark, "hourly")
    run_hourly_job(spark, read_table(spark, folder, "post_files"), read_table(spark, folder, "tick_files"),
                   f"{work}/history", f"{work}/snapshots", f"{work}/quarantine")
    return history.read_history(spark, f"{work}/history")


def hourly_sentiment_price_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship result without writing anything."""
    use_utc(spark)
    return hourly_result(landed.scan_posts(read_table(spark, folder, "post_files")),
                         landed.valid_ticks(read_table(spark, folder, "tick_files")))


HOURLY_SENTIMENT_PRICE_SQL = f"SELECT * FROM {q.HOURLY_RESULT}"


def event_hour_sentiment_price(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship bucketed by each record's own time instead of its landing hour;
    posts without a valid time drop."""
    use_utc(spark)
    posts = (landed.scan_posts(read_table(spark, folder, "post_files"))
             .withColumn("ts_hour", hour_of(parse_iso_time("timestamp"))).where(F.col("ts_hour").isNotNull()))
    ticks = landed.valid_ticks(read_table(spark, folder, "tick_files")).withColumn("ts_hour", F.col("event_hour"))
    return hourly_result(posts, ticks).select(*RESULT_COLUMNS[:6])


EVENT_HOUR_SENTIMENT_PRICE_SQL = f"""WITH posts AS (
  SELECT date_trunc('hour', {q.iso_time('timestamp')}) AS ts_hour, {q.infer_coin()} AS coin,
         {q.lexicon_score()} AS score FROM post_files WHERE corrupt_record IS NULL),
s AS (SELECT coin, ts_hour, avg(score) AS sentiment_score, {q.mean_label('score')} AS sentiment_label
        FROM posts WHERE coin IS NOT NULL AND ts_hour IS NOT NULL GROUP BY ALL),
p AS (SELECT coin, date_trunc('hour', event_ts) AS ts_hour, avg(price_usd) AS price_usd,
             count(*)::BIGINT AS price_sample_count FROM {q.VALID_TICKS} GROUP BY ALL)
SELECT s.coin, s.ts_hour, p.price_usd, p.price_sample_count, s.sentiment_label, s.sentiment_score
  FROM s JOIN p USING (coin, ts_hour)"""


def join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which (coin, hour) groups have posts, ticks or both: what the inner join drops."""
    use_utc(spark)
    sentiment = sentiment_ops.sentiment_by_coin(landed.scan_posts(read_table(spark, folder, "post_files")))
    prices = price_ops.hourly_price(landed.valid_ticks(read_table(spark, folder, "tick_files")))
    return joins.join_coverage(sentiment, prices)


JOIN_COVERAGE_SQL = f"""SELECT coalesce(s.coin, p.coin) AS coin, coalesce(s.ts_hour, p.ts_hour) AS ts_hour,
       coalesce(s.post_count, 0)::BIGINT AS post_count, coalesce(p.price_sample_count, 0)::BIGINT AS price_sample_count,
       CASE WHEN s.coin IS NOT NULL AND p.coin IS NOT NULL THEN 'both' WHEN s.coin IS NOT NULL THEN 'posts_only'
            ELSE 'prices_only' END AS status
  FROM {q.SENTIMENT_GROUPS} s FULL OUTER JOIN {q.PRICE_GROUPS} p
    ON s.coin = p.coin AND s.ts_hour = p.ts_hour"""


def sentiment_price_lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per coin: correlation of hourly mean sentiment with the next hour's price return."""
    return joins.sentiment_price_lead_lag(hourly_sentiment_price_plan(spark, folder))


SENTIMENT_PRICE_LEAD_LAG_SQL = f"""WITH r AS (SELECT * FROM {q.HOURLY_RESULT}),
pairs AS (
  SELECT a.coin, a.sentiment_score AS s, b.price_usd / a.price_usd - 1 AS ret
    FROM r a JOIN r b ON a.coin = b.coin AND b.ts_hour = a.ts_hour + INTERVAL 1 HOUR
   WHERE a.sentiment_score IS NOT NULL AND a.price_usd IS NOT NULL AND a.price_usd <> 0 AND b.price_usd IS NOT NULL)
SELECT coin, count(*)::BIGINT AS pairs, avg(s) AS mean_sentiment, avg(ret) AS mean_next_return,
       CASE WHEN stddev_samp(s) > 0 AND stddev_samp(ret) > 0 THEN covar_samp(s, ret) / (stddev_samp(s) * stddev_samp(ret))
       END AS sentiment_return_corr
  FROM pairs GROUP BY coin"""


def decimal_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship numbers as the decimals the snapshot writer stores."""
    r = hourly_sentiment_price_plan(spark, folder)
    return r.select("coin", "ts_hour", "price_usd", to_store_decimal("price_usd").alias("price_usd_dec"),
                    "sentiment_score", to_store_decimal("sentiment_score").alias("sentiment_score_dec"))


DECIMAL_ROUND_TRIP_SQL = f"""SELECT coin, ts_hour, price_usd, CAST(CAST(price_usd AS VARCHAR) AS DECIMAL(38,18)) AS price_usd_dec,
       sentiment_score, CAST(CAST(sentiment_score AS VARCHAR) AS DECIMAL(38,18)) AS sentiment_score_dec
  FROM {q.HOURLY_RESULT}"""


def existing_items(snapshot_items: DataFrame) -> DataFrame:
    """Every exported item as a store row: numbers parsed (NULL when not
    numeric), no row dropped."""
    typed = typed_snapshots(snapshot_items, keep_bad_time=True)
    return typed.select("coin", "current_ts", to_store_decimal("price_usd").alias("price_usd"),
                        "price_sample_count", "sentiment_label",
                        to_store_decimal("sentiment_score").alias("sentiment_score"))


def upsert_snapshots(spark: SparkSession, folder: str, hour: dt.datetime | None = None,
                     run_time: dt.datetime | None = None) -> DataFrame:
    """Merges the flagship rows of ``hour`` (default: the latest hour with a
    result), stamped with ``run_time`` (default: one hour after it), into a copy
    of the exported snapshot store; returns the committed store."""
    use_utc(spark)
    store = f"{new_work_dir(spark, 'snapshots')}/store"
    with staged(hourly_sentiment_price_plan(spark, folder), "upsert") as result:
        # Times cross the driver as UTC text, whatever its local zone.
        chosen = _utc(hour or result.agg(F.max("ts_hour").cast("string")).first()[0])
        run_ts = run_time_of("ts_hour") if run_time is None else iso_local_micros(_utc(run_time))
        new = snapshot_store.to_items(result.where(F.col("ts_hour") == chosen), run_ts)
        snapshot_store.upsert(spark, store, existing_items(read_table(spark, folder, "snapshot_items")))
        snapshot_store.upsert(spark, store, new)
    return snapshot_store.read_store_doubles(spark, store)


UPSERT_SNAPSHOTS_SQL = f"""WITH r AS (SELECT * FROM {q.HOURLY_RESULT}),
h AS (SELECT max(ts_hour) AS h FROM r),
new AS (SELECT coin, strftime(h.h + INTERVAL 1 HOUR, '%Y-%m-%dT%H:%M:%S.%f') AS current_ts, price_usd,
               price_sample_count, sentiment_label, sentiment_score FROM r, h WHERE r.ts_hour = h.h),
old AS (SELECT DISTINCT coin, current_ts, {q.number('price_usd')} AS price_usd,
               {q.whole('price_sample_count')} AS price_sample_count, sentiment_label,
               {q.number('sentiment_score')} AS sentiment_score FROM snapshot_items)
SELECT * FROM new
UNION ALL
SELECT * FROM old WHERE NOT EXISTS (SELECT 1 FROM new WHERE new.coin = old.coin AND new.current_ts = old.current_ts)"""


def replay_hourly_runs(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Backfill: runs the hourly job for every ingest hour in ascending order.

    Each hour is its own run: its rows come only from its own hour's files and
    are stamped with run time = hour + 1h.  The rows of all hours are computed
    in one pass (grouping by hour keeps the runs independent) and staged as a
    table, so the inputs are scanned once however many hours there are.  Then
    every hour with a result is committed on its own, oldest first; a restart
    with the same ``store`` resumes after the newest hour that it holds.  Only
    the list of hours (bounded by the time span, not the data) reaches the driver.
    """
    use_utc(spark)
    store = store or f"{new_work_dir(spark, 'replay')}/store"
    done = snapshot_store.read_store(spark, store).agg(F.max("current_ts")).first()[0]
    with staged(hourly_sentiment_price_plan(spark, folder), "replay") as all_runs:
        items = snapshot_store.to_items(all_runs, run_time_of("ts_hour"))
        waiting = items if done is None else items.where(F.col("current_ts") > done)
        for run_time in sorted(r[0] for r in waiting.select("current_ts").distinct().collect()):
            snapshot_store.upsert(spark, store, items.where(F.col("current_ts") == run_time))
    out = snapshot_store.read_store_doubles(spark, store)
    return out.select("coin", F.to_timestamp("current_ts").alias("current_ts"), "price_usd", "price_sample_count",
                      "sentiment_label", "sentiment_score")


REPLAY_HOURLY_RUNS_SQL = f"""SELECT coin, ts_hour + INTERVAL 1 HOUR AS current_ts, price_usd, price_sample_count,
       sentiment_label, sentiment_score FROM {q.HOURLY_RESULT}"""

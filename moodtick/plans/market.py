"""Jobs that set prices beside moods and attention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtick.operators import market
from moodtick.plans import sql_parts as q
from moodtick.session import use_utc
from moodtick.sources import landed
from moodtick.sources.tables import read_table


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return landed.scan_posts(read_table(spark, folder, "post_files"))


def _ticks(spark: SparkSession, folder: str) -> DataFrame:
    return landed.valid_ticks(read_table(spark, folder, "tick_files"))


def daily_coin_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily prices, their change and the day's sentiment per coin."""
    return market.daily_coin_report(_posts(spark, folder), _ticks(spark, folder))


USABLE_PRICES = f"(SELECT * FROM {q.VALID_TICKS} WHERE price_usd > 0 AND isfinite(price_usd))"

DAILY_COIN_REPORT_SQL = f"""WITH p AS (
  SELECT coin, ts_hour::DATE AS day, arg_min(price_usd, (event_ts, price_usd)) AS open_usd, max(price_usd) AS high_usd,
         min(price_usd) AS low_usd, arg_max(price_usd, (event_ts, -price_usd)) AS close_usd, count(*)::BIGINT AS tick_count
    FROM {USABLE_PRICES} GROUP BY ALL),
latest AS (SELECT *, ts_hour::DATE AS day FROM {q.VALID_POSTS} WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, ts_hour::DATE ORDER BY landed_at DESC, file_key DESC) = 1),
s AS (SELECT {q.infer_coin()} AS coin, day, count(*)::BIGINT AS post_count, avg({q.lexicon_score()}) AS sentiment_score,
             {q.mean_label(q.lexicon_score())} AS sentiment_label FROM latest WHERE {q.infer_coin()} IS NOT NULL GROUP BY ALL)
SELECT coalesce(p.coin, s.coin) AS coin, coalesce(p.day, s.day) AS day, p.open_usd, p.high_usd, p.low_usd, p.close_usd,
       coalesce(p.tick_count, 0) AS tick_count, p.close_usd / y.close_usd - 1 AS close_change,
       coalesce(s.post_count, 0) AS post_count, s.sentiment_score,
       s.sentiment_label
  FROM p FULL JOIN s ON p.coin = s.coin AND p.day = s.day
  LEFT JOIN p y ON y.coin IS NOT DISTINCT FROM p.coin AND y.day = p.day - 1"""


def price_move_after_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price change in the 24 hours after posts, per coin and post sentiment."""
    return market.price_move_after_posts(_posts(spark, folder), _ticks(spark, folder))


PRICE_MOVE_AFTER_POSTS_SQL = f"""WITH first_seen AS (
  SELECT *, {q.iso_time('timestamp')} AS event_ts FROM {q.VALID_POSTS}
   WHERE id IS NOT NULL AND {q.iso_time('timestamp')} IS NOT NULL
 QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at, file_key) = 1),
m AS (SELECT {q.infer_coin()} AS coin, {q.sign_label(q.lexicon_score())} AS sentiment_label, event_ts,
             event_ts + INTERVAL 24 HOUR AS until FROM first_seen),
t AS (SELECT coin, event_ts, min(price_usd) AS price FROM {USABLE_PRICES} GROUP BY ALL),
c AS (SELECT m.coin, m.sentiment_label, b.price / a.price - 1 AS change
        FROM m ASOF JOIN t a ON m.coin = a.coin AND m.event_ts >= a.event_ts
               ASOF JOIN t b ON m.coin = b.coin AND m.until >= b.event_ts
       WHERE m.until <= (SELECT max(event_ts) FROM t WHERE t.coin = m.coin))
SELECT coin, sentiment_label, count(*)::BIGINT AS post_count, avg(change) AS mean_change,
       count(*) FILTER (WHERE change > 0)::BIGINT AS risen_posts FROM c GROUP BY ALL"""


def votes_gained_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Votes gained per coin and ingest hour, and the post that gained most."""
    return market.votes_gained_by_hour(_posts(spark, folder))


VOTES_GAINED_BY_HOUR_SQL = f"""WITH g AS (
  SELECT {q.infer_coin()} AS coin, ts_hour, id, upvotes, lag(upvotes) OVER (PARTITION BY id ORDER BY landed_at, file_key) AS b
    FROM {q.VALID_POSTS} WHERE id IS NOT NULL AND upvotes IS NOT NULL),
p AS (SELECT coin, ts_hour, id, count(*) AS n, count(*) FILTER (WHERE b IS NULL) AS fresh,
             sum(upvotes - coalesce(b, upvotes)) AS gain FROM g WHERE coin IS NOT NULL GROUP BY ALL)
SELECT coin, ts_hour, sum(n)::BIGINT AS observation_count, sum(fresh)::BIGINT AS new_posts,
       sum(gain)::BIGINT AS votes_gained, arg_min(id, (-gain, id)) AS top_post_id, max(gain)::BIGINT AS top_post_gain
  FROM p GROUP BY ALL"""

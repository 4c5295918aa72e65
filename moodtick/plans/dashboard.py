"""Dashboard jobs over the snapshot store export, for all coins at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtick.operators import dashboard as dash, moments
from moodtick.plans import sql_parts as q
from moodtick.session import new_work_dir, use_utc
from moodtick.sources import snapshots as snap
from moodtick.sources.tables import read_table


def _items(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "snapshot_items")


def typed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed snapshots without the empty-store check (used by the questions below)."""
    return snap.typed_snapshots(_items(spark, folder))


def scan_snapshots(spark: SparkSession, folder: str, n: int | None = None) -> DataFrame:
    """Typed snapshot rows; fails on missing columns or when no row remains."""
    return snap.scan_snapshots(_items(spark, folder), n)


_num = q.number
_whole = q.whole


def _display(k: str) -> str:
    titled = (f"array_to_string(list_transform(regexp_extract_all(replace({k}, '_', ' '), '(\\p{{L}}+|\\P{{L}}+)'), "
              f"lambda r: upper(left(r, 1)) || lower(substr(r, 2))), '')")
    return (f"(CASE {k} WHEN 'bitcoin' THEN 'Bitcoin' WHEN 'ethereum' THEN 'Ethereum' WHEN 'dogecoin' THEN 'Dogecoin' "
            f"ELSE {titled} END)")


_KEY = r"lower(regexp_replace(coin, '^\s+|\s+$', '', 'g'))"

TYPED_SNAPSHOTS = f"""(SELECT coin, current_ts, {q.iso_time('current_ts')} AS ts, {_KEY} AS coin_key,
       {_display(_KEY)} AS coin_display, {_num('price_usd')} AS price_usd,
       {_whole('price_sample_count')} AS price_sample_count, sentiment_label, {_num('sentiment_score')} AS sentiment_score
  FROM snapshot_items WHERE {q.iso_time('current_ts')} IS NOT NULL)"""

SCAN_SNAPSHOTS_SQL = f"SELECT * FROM {TYPED_SNAPSHOTS}"


def snapshot_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Items the dashboard cannot use, with sorted reason codes."""
    return snap.snapshot_rejects(_items(spark, folder))


def _bad_num(c: str) -> str:
    d = f"try_cast(trim({c}) AS DOUBLE)"
    return f"({c} IS NOT NULL AND ({d} IS NULL OR isnan({d}) OR isinf({d})))"


SNAPSHOT_REJECTS_SQL = f"""SELECT coin, current_ts, reasons FROM (
  SELECT coin, current_ts, list_sort(list_filter([
      CASE WHEN {q.iso_time('current_ts')} IS NULL THEN 'bad_time' END,
      CASE WHEN {_bad_num('price_usd')} THEN 'bad_price' END,
      CASE WHEN {_bad_num('sentiment_score')} THEN 'bad_score' END,
      CASE WHEN price_sample_count IS NOT NULL AND ({_whole('price_sample_count')}) IS NULL THEN 'bad_count' END,
      CASE WHEN sentiment_label IS NULL OR sentiment_label = 'None' THEN 'missing_label' END], lambda x: x IS NOT NULL))
      AS reasons
  FROM snapshot_items) WHERE len(reasons) > 0"""


def distinct_coins(spark: SparkSession, folder: str) -> DataFrame:
    """Coins present in the store with their display names."""
    return dash.distinct_coins(typed(spark, folder))


DISTINCT_COINS_SQL = f"SELECT DISTINCT coin_key, coin_display FROM {TYPED_SNAPSHOTS}"


def time_bounds(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Earliest and latest snapshot time (last seven days when there is none)."""
    return dash.time_bounds(typed(spark, folder), now)


TIME_BOUNDS_SQL = f"SELECT min(ts) AS min_ts, max(ts) AS max_ts FROM {TYPED_SNAPSHOTS}"


def label_distribution(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Snapshot count per coin and raw label, with the display label."""
    return dash.label_distribution(typed(spark, folder), start, end)


LABEL_DISTRIBUTION_SQL = f"""SELECT coin_key, sentiment_label,
       upper(left(sentiment_label, 1)) || lower(substr(sentiment_label, 2)) AS label_display,
       count(*)::BIGINT AS snapshot_count FROM {TYPED_SNAPSHOTS} WHERE sentiment_label IS NOT NULL GROUP BY ALL"""

# The coin and range the table-level filter job shows by default.
DEFAULT_COIN = "bitcoin"


def filter_coin_range(spark: SparkSession, folder: str, coin: str = DEFAULT_COIN, start=None, end=None) -> DataFrame:
    """Snapshots of one coin inside a UTC range (both ends included, swapped if reversed), oldest first."""
    return dash.order_series(dash.filter_coin_range(typed(spark, folder), coin, start, end), "ts", "current_ts")


FILTER_COIN_RANGE_SQL = f"SELECT * FROM {TYPED_SNAPSHOTS} WHERE coin_key = '{DEFAULT_COIN}'"


def price_sentiment_series(spark: SparkSession, folder: str) -> DataFrame:
    """Unaggregated price and sentiment series per coin."""
    return dash.price_sentiment_series(typed(spark, folder))


PRICE_SENTIMENT_SERIES_SQL = f"""SELECT coin_key, ts, 'price_usd' AS series, price_usd AS value FROM {TYPED_SNAPSHOTS}
 WHERE price_usd IS NOT NULL
UNION ALL
SELECT coin_key, ts, 'sentiment_score', sentiment_score FROM {TYPED_SNAPSHOTS} WHERE sentiment_score IS NOT NULL"""


def coin_order(spark: SparkSession, folder: str) -> DataFrame:
    """Display order of the coins."""
    return dash.coin_order(typed(spark, folder))


COIN_ORDER_SQL = f"""SELECT coin_key, coin_display, row_number() OVER (ORDER BY
       CASE coin_key WHEN 'bitcoin' THEN 1 WHEN 'ethereum' THEN 2 WHEN 'dogecoin' THEN 3 END NULLS LAST,
       coin_display, coin_key)::INTEGER AS position
  FROM (SELECT DISTINCT coin_key, coin_display FROM {TYPED_SNAPSHOTS})"""


def top_sentiment(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per coin, the k snapshots with the highest score."""
    return dash.top_sentiment(typed(spark, folder), k)


def _extremes_sql(direction: str) -> str:
    return f"""SELECT coin_key, rank, ts, current_ts, sentiment_score, price_usd, sentiment_label FROM (
  SELECT *, row_number() OVER (PARTITION BY coin_key ORDER BY sentiment_score {direction}, ts, current_ts, coin)::INTEGER
         AS rank FROM {TYPED_SNAPSHOTS} WHERE sentiment_score IS NOT NULL) WHERE rank <= 5"""


TOP_SENTIMENT_SQL = _extremes_sql("DESC")


def bottom_sentiment(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per coin, the k snapshots with the lowest score."""
    return dash.bottom_sentiment(typed(spark, folder), k)


BOTTOM_SENTIMENT_SQL = _extremes_sql("ASC")


def recent_snapshots(spark: SparkSession, folder: str, n: int = 500) -> DataFrame:
    """Per coin, the newest n snapshots, oldest first."""
    return dash.recent_snapshots(typed(spark, folder), n)


RECENT_SNAPSHOTS_SQL = f"""SELECT coin_key, row_number() OVER (PARTITION BY coin_key ORDER BY r DESC)::INTEGER AS position,
       ts, coin, price_usd, price_sample_count, sentiment_label, sentiment_score FROM (
  SELECT *, row_number() OVER (PARTITION BY coin_key ORDER BY ts DESC, current_ts DESC, coin DESC) AS r
    FROM {TYPED_SNAPSHOTS}) WHERE r <= 500"""


def format_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Display strings for each snapshot."""
    return dash.format_snapshot(typed(spark, folder))


def coin_kpis(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Latest price and count, mean sentiment and correlation per coin over a range."""
    return dash.coin_kpis(typed(spark, folder), start, end)


def coin_kpis_of_hours(spark: SparkSession, folder: str, start=None, end=None, store: str | None = None) -> DataFrame:
    """As coin_kpis over whole hours, from stored hourly moments.

    With the ``store`` of an earlier call no snapshot is read; without one the moments are computed first.
    """
    use_utc(spark)
    if store is None:
        store = new_work_dir(spark, "moments")
        moments.write_moments(typed(spark, folder), store)
    return moments.kpis_of_hours(moments.read_moments(spark, store), start, end)


COIN_KPIS_SQL = f"""SELECT coin_key, min(coin_display) AS coin_display, count(*)::BIGINT AS snapshot_count,
       max(ts) AS latest_ts, arg_max(price_usd, (ts, coin, current_ts)) AS latest_price_usd,
       arg_max(price_sample_count, (ts, coin, current_ts)) AS latest_price_sample_count,
       avg(sentiment_score) AS mean_sentiment,
       CASE WHEN stddev_samp(price_usd) FILTER (WHERE sentiment_score IS NOT NULL) > 0
             AND stddev_samp(sentiment_score) FILTER (WHERE price_usd IS NOT NULL) > 0
            THEN corr(price_usd, sentiment_score) END AS price_sentiment_corr
  FROM {TYPED_SNAPSHOTS} GROUP BY coin_key"""


FORMAT_SNAPSHOT_SQL = f"""SELECT coin, current_ts, strftime(ts, '%Y-%m-%d %H:%M') || ' UTC' AS time_text,
       coalesce(format('{{:.2f}}', sentiment_score), 'n/a') AS score_text,
       coalesce('$' || format('{{:,.2f}}', price_usd), 'n/a') AS price_text,
       coalesce(upper(left(sentiment_label, 1)) || lower(substr(sentiment_label, 2)), 'Unknown') AS label_text
  FROM {TYPED_SNAPSHOTS}"""

"""Jobs over landed ticks and raw price responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.operators import prices as price_ops
from moodtick.plans import sql_parts as q
from moodtick.session import new_work_dir, use_utc
from moodtick.sinks.quarantine import write_quarantine
from moodtick.sources import api, landed
from moodtick.sources.tables import read_table


def _ticks(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "tick_files")


def valid_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return landed.valid_ticks(_ticks(spark, folder))


def scan_prices_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed tick with parsed time, event and ingest hours and a validity
    flag; corrupt and untimed ticks are also written to a quarantine table with
    their reason."""
    ticks = _ticks(spark, folder)
    write_quarantine(landed.tick_quarantine(ticks), new_work_dir(spark, "tick-quarantine"))
    return landed.scan_ticks(ticks)


def tick_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return landed.tick_quarantine(_ticks(spark, folder))


SCAN_PRICES_JSON_SQL = f"""SELECT file_key, coin, price_usd, {q.iso_time('timestamp')} AS event_ts,
       date_trunc('hour', {q.iso_time('timestamp')}) AS event_hour, {q.hour_from_key('file_key')} AS ingest_hour,
       (corrupt_record IS NULL AND {q.iso_time('timestamp')} IS NOT NULL) AS is_valid FROM tick_files"""


def hourly_price(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price and tick count per coin and ingest hour over valid ticks."""
    return price_ops.hourly_price(valid_ticks(spark, folder))


HOURLY_PRICE_SQL = f"SELECT coin, ts_hour, price_usd, price_sample_count FROM {q.PRICE_GROUPS}"


def misfiled_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ticks whose own hour differs from their folder's hour, with the landing lag."""
    return price_ops.misfiled_ticks(valid_ticks(spark, folder))


MISFILED_TICKS_SQL = f"""SELECT file_key, coin, event_ts, date_trunc('hour', event_ts) AS event_hour,
       ts_hour AS ingest_hour, (epoch_us(landed_at) - epoch_us(event_ts)) / 1e6 AS lag_seconds
  FROM {q.VALID_TICKS} WHERE date_trunc('hour', event_ts) <> ts_hour"""


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "quote_responses")


def flatten_price_payload(spark: SparkSession, folder: str) -> DataFrame:
    """One USD tick per coin member of each successful price response."""
    return api.flatten_price_payload(_responses(spark, folder))


FLATTEN_PRICE_PAYLOAD_SQL = """WITH ok AS (
  SELECT request_id, fetched_at, unnest(map_entries(json_transform(body, '"MAP(VARCHAR, JSON)"'))) AS m
    FROM quote_responses
   WHERE status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT')
SELECT request_id, m.key AS coin, try_cast(json_extract_string(m.value, '$.usd') AS DOUBLE) AS price_usd, fetched_at
  FROM ok WHERE json_type(m.value) = 'OBJECT' AND json_exists(m.value, '$.usd')"""


def hourly_price_from_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean USD price per coin from raw responses, bucketed by fetch hour."""
    ticks = api.flatten_price_payload(_responses(spark, folder)).withColumn(
        "ts_hour", F.date_trunc("hour", "fetched_at"))
    return price_ops.hourly_price(ticks)


HOURLY_PRICE_FROM_PAYLOADS_SQL = f"""SELECT coin, date_trunc('hour', fetched_at) AS ts_hour, avg(price_usd) AS price_usd,
       count(*)::BIGINT AS price_sample_count FROM ({FLATTEN_PRICE_PAYLOAD_SQL}) GROUP BY ALL"""

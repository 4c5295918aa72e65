"""The snapshot store export: typed rows for the dashboard, and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtick.functions.coins import coin_display, coin_key
from moodtick.functions.hours import parse_iso_time
from moodtick.functions.numbers import is_finite_number, is_whole_number, to_double, to_whole

# Columns the dashboard cannot work without.
REQUIRED_COLUMNS = ("coin", "sentiment_label", "sentiment_score", "price_usd", "current_ts")

SNAPSHOT_COLUMNS = ["coin", "current_ts", "ts", "coin_key", "coin_display", "price_usd", "price_sample_count",
                    "sentiment_label", "sentiment_score"]


def check_columns(items: DataFrame, required=REQUIRED_COLUMNS) -> None:
    missing = sorted(set(required) - set(items.columns))
    if missing:
        raise ValueError(f"Snapshot data is missing required columns: {', '.join(missing)}")


def typed_snapshots(items: DataFrame, keep_bad_time: bool = False) -> DataFrame:
    """Numbers and times coerced, coin key and display name added.

    Numbers that are NULL, empty, non-numeric or NaN become NULL; the sample
    count must be whole.  ``ts`` is the ``timestamp`` column when present, else
    ``current_ts``; rows whose time is not an ISO-8601 date-time drop unless
    ``keep_bad_time``.
    """
    check_columns(items)
    count = F.col("price_sample_count") if "price_sample_count" in items.columns else F.lit(None).cast("string")
    # The time axis is the item's own 'timestamp' when the export has one, else its run time.
    time_col = "timestamp" if "timestamp" in items.columns else "current_ts"
    typed = items.select(
        "coin", "current_ts",
        parse_iso_time(F.col(time_col).cast("string")).alias("ts"),
        coin_key("coin").alias("coin_key"),
        to_double("price_usd").alias("price_usd"),
        to_whole(count).alias("price_sample_count"),
        "sentiment_label",
        to_double("sentiment_score").alias("sentiment_score"),
    ).withColumn("coin_display", coin_display("coin_key"))
    if not keep_bad_time:
        typed = typed.where(F.col("ts").isNotNull())
    return typed.select(*SNAPSHOT_COLUMNS)


def scan_snapshots(items: DataFrame, n: int | None = None, validate: bool = True) -> DataFrame:
    """Typed snapshot rows.  ``n`` must be positive if given; it does not cap the
    read (a cap would drop coins or recent rows arbitrarily).  With ``validate``,
    an empty result raises."""
    if n is not None and n <= 0:
        raise ValueError("The snapshot read size must be a positive integer.")
    typed = typed_snapshots(items)
    if validate and typed.isEmpty():
        raise RuntimeError("No snapshot rows with a valid time; the store holds no usable data.")
    return typed


def snapshot_rejects(items: DataFrame) -> DataFrame:
    """Items the dashboard cannot use, each with its sorted reason codes."""
    check_columns(items)

    def bad_number(c: str):
        return F.col(c).isNotNull() & ~is_finite_number(c)

    count_bad = (F.col("price_sample_count").isNotNull() & ~is_whole_number("price_sample_count")
                 if "price_sample_count" in items.columns else F.lit(False))
    codes = F.array(
        F.when(parse_iso_time("current_ts").isNull(), F.lit("bad_time")),
        F.when(bad_number("price_usd"), F.lit("bad_price")),
        F.when(bad_number("sentiment_score"), F.lit("bad_score")),
        F.when(count_bad, F.lit("bad_count")),
        F.when(F.col("sentiment_label").isNull() | (F.col("sentiment_label") == "None"), F.lit("missing_label")),
    )
    reasons = F.array_sort(F.filter(codes, lambda x: x.isNotNull()))
    return (items.select("coin", "current_ts", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))

"""The upvote report as three headed single-file CSV tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATS_COLUMNS = ["average_upvotes", "total_posts_with_upvotes", "max_upvotes", "min_upvotes"]
DISTRIBUTION_COLUMNS = ["posts_with_0_upvotes", "posts_with_1_to_10_upvotes", "posts_with_11_to_100_upvotes",
                        "posts_with_100_plus_upvotes"]


def summary_rows(stats: DataFrame) -> DataFrame:
    """metric/value rows: mean to two places, total rows, valid rows, column used."""
    pairs = F.array(
        F.struct(F.lit("average_upvotes").alias("metric"), F.round("average_upvotes", 2).cast("string").alias("value")),
        F.struct(F.lit("total_posts").alias("metric"), F.col("total_posts").cast("string").alias("value")),
        F.struct(F.lit("posts_with_valid_upvotes").alias("metric"),
                 F.col("posts_with_valid_upvotes").cast("string").alias("value")),
        F.struct(F.lit("upvote_column_used").alias("metric"), F.col("upvote_column_used").alias("value")),
    )
    return stats.select(F.inline(pairs))


def write_report(stats: DataFrame, output: str) -> None:
    """Overwrites ``summary``, ``detailed_stats`` and ``upvote_distribution`` under ``output``.

    ``stats`` is the one-row result of ``upvote_stats``; ``coalesce(1)`` is
    safe because every table is a handful of rows.
    """
    out = output.rstrip("/")
    detailed = stats.select(F.col("average_upvotes"), F.col("posts_with_valid_upvotes").alias("total_posts_with_upvotes"),
                            "max_upvotes", "min_upvotes")
    for name, df in (("summary", summary_rows(stats)), ("detailed_stats", detailed),
                     ("upvote_distribution", stats.select(*DISTRIBUTION_COLUMNS))):
        df.coalesce(1).write.mode("overwrite").option("header", "true").csv(f"{out}/{name}")

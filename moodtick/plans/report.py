"""The upvote report: totals, valid count, mean, extremes and a histogram."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtick.operators import engagement
from moodtick.session import new_work_dir, use_utc
from moodtick.sinks import report_csv
from moodtick.sources.reports import read_report_input
from moodtick.sources.tables import read_table

REPORT_COLUMNS = ["total_posts", "posts_with_valid_upvotes", "average_upvotes", "max_upvotes", "min_upvotes",
                  "posts_with_0_upvotes", "posts_with_1_to_10_upvotes", "posts_with_11_to_100_upvotes",
                  "posts_with_100_plus_upvotes", "upvote_column_used"]


def run_report(spark: SparkSession, posts: DataFrame, output: str) -> DataFrame:
    """One aggregate over the input, then three CSV tables written from its single row.

    Raises when no row has a valid vote count, before anything is written.
    """
    stats = engagement.upvote_stats(posts)
    row = stats.first()
    if not row or not row["posts_with_valid_upvotes"]:
        raise ValueError("no row has a vote count of zero or more")
    one = spark.createDataFrame([row], stats.schema)
    report_csv.write_report(one, output)
    return one.select(*REPORT_COLUMNS)


def report_from_path(spark: SparkSession, path: str, output: str) -> DataFrame:
    """The report over the JSON or CSV files at ``path``, whose format is found from their content."""
    return run_report(spark, read_report_input(spark, path), output)


def upvote_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report over every landed post row (corrupt rows count in the total only)."""
    use_utc(spark)
    return run_report(spark, read_table(spark, folder, "post_files"), f"{new_work_dir(spark, 'report')}")


UPVOTE_REPORT_SQL = """SELECT count(*)::BIGINT AS total_posts, count(*) FILTER (WHERE upvotes >= 0)::BIGINT
         AS posts_with_valid_upvotes,
       avg(upvotes) FILTER (WHERE upvotes >= 0) AS average_upvotes, max(upvotes) FILTER (WHERE upvotes >= 0) AS max_upvotes,
       min(upvotes) FILTER (WHERE upvotes >= 0) AS min_upvotes,
       count(*) FILTER (WHERE upvotes = 0)::BIGINT AS posts_with_0_upvotes,
       count(*) FILTER (WHERE upvotes BETWEEN 1 AND 10)::BIGINT AS posts_with_1_to_10_upvotes,
       count(*) FILTER (WHERE upvotes BETWEEN 11 AND 100)::BIGINT AS posts_with_11_to_100_upvotes,
       count(*) FILTER (WHERE upvotes > 100)::BIGINT AS posts_with_100_plus_upvotes,
       'upvotes' AS upvote_column_used FROM post_files"""

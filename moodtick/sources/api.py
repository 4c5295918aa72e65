"""Raw API responses: price quotes and subreddit listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtick.functions.hours import epoch_to_iso


def flatten_price_payload(responses: DataFrame, currency: str = "usd") -> DataFrame:
    """One tick per coin member of a successful JSON-object body that holds the
    currency: request_id, coin (as written), price (NULL for JSON null), fetched_at.

    Non-200 rows, bodies that do not parse (truncated, HTML) and members without
    the currency give no rows.
    """
    # As the only element of an array, an object with anything after it does not parse.
    alone = F.concat(F.lit("["), "body", F.lit("]"))
    parsed = F.from_json(alone, "array<map<string,string>>")
    members = F.when(F.try_parse_json(alone).isNotNull() & (F.size(parsed) == 1), parsed[0])
    ok = responses.where(F.col("status") == 200).select("request_id", "fetched_at", members.alias("_m"))
    exploded = ok.select("request_id", "fetched_at", F.explode("_m").alias("coin", "_quote"))
    quote = F.from_json("_quote", "map<string,string>")
    return (exploded.select("request_id", "coin", quote.alias("_q"), "fetched_at")
            .where(F.col("_q").isNotNull() & F.map_contains_key("_q", currency))
            .select("request_id", "coin", F.col("_q")[currency].try_cast("double").alias("price_usd"), "fetched_at"))


def project_post_payload(submissions: DataFrame) -> DataFrame:
    """Listed submissions in the post record schema of the landing feed."""
    return submissions.select(
        "request_id", "listing_rank", "id", "title", F.col("selftext").alias("text"), "subreddit",
        epoch_to_iso("created_utc").alias("timestamp"), F.col("score").alias("upvotes"), "num_comments")

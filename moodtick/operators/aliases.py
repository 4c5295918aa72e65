"""Tagging posts from a table of coins and aliases of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtick.functions.coins import coin_words


def _runs(words: str, n: int) -> Column:
    """All runs of ``n`` neighbouring words, joined by spaces; NULL when there are fewer words."""
    starts = F.sequence(F.lit(1), F.size(words) - n + 1)
    return F.when(F.size(words) >= n, F.transform(starts, lambda start: F.array_join(F.slice(words, start, n), " ")))


def tag_by_alias_table(posts: DataFrame, aliases: DataFrame, key: str = "file_key") -> DataFrame:
    """(``key``, coin) of every post: the coin with the lowest priority number that the post names.

    ``aliases`` has a row (coin, alias, priority) for each alias.  A post names a coin if its
    lower-cased ``subreddit`` is the coin's name, or if an alias stands between two spaces in
    ' title text ', lower-cased.  Equal priorities go to the first coin by name; rows without coin
    or priority do not count.  ``key`` identifies a post.

    The words of a post are joined to the aliases instead of searching its text for each of them,
    so the cost grows with the words of the posts and not with the number of aliases.  Spark
    broadcasts the aliases if they are few and shuffles both sides if not; the hits of a post meet
    in a partial aggregate before any shuffle.
    """
    named = F.min(F.struct("priority", "coin")).alias("found")
    usable = aliases.where(F.col("priority").isNotNull() & F.col("coin").isNotNull())
    by_alias = usable.where(F.col("alias") != "").groupBy("alias").agg(named)
    by_name = usable.groupBy(F.col("coin").alias("forum")).agg(F.min(F.struct("priority", "coin")).alias("by_forum"))
    # An alias of several words can only be found among as many words in a row.
    lengths = sorted(row[0] for row in by_alias.select(F.size(F.split("alias", " "))).distinct().collect())
    runs = [_runs("words", n) for n in lengths]
    names = F.array_distinct(F.flatten(F.array_compact(F.array(*runs)))) if runs else F.array().cast("array<string>")
    split = posts.select(key, F.lower("subreddit").alias("forum"), F.split(coin_words("title", "text"), " ").alias("words"))
    return (split.select(key, "forum", F.explode_outer(names).alias("alias"))
            .join(by_alias, "alias", "left").groupBy(key, "forum").agg(F.min("found").alias("by_word"))
            .join(by_name, "forum", "left")
            .select(key, F.least("by_word", "by_forum").getField("coin").alias("coin")))
